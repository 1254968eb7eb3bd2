"""Customer segmentation from purchase history with MLlib, one row per purchasing customer."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    get,
    lit,
    log1p,
    max_by,
    to_date,
    when,
)

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.functions.shop import map_values
from scoopmart.operators.enrich import filter_dated_tickets
from scoopmart.workspace import checkpoint

log = logging.getLogger(__name__)

# k-means spends most of its iterations on the last few points. Stop it early, then resume from
# its centroids only while a cluster is avoidably empty or too few assignments are stable.
_ROUGH_TOLERANCE = 0.015
_SETTLED_SHARE = 0.985
_CLASSIFIER_ITERATIONS = 200


def customer_clusters(
    tickets: DataFrame, clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Cluster customers with k-means on standardized log frequency, spend and recency.

    Only dated tickets with a positive total are used. Clusters are numbered by ascending purchase
    frequency. The result always meets the convergence criteria: nearly every customer is assigned
    to the nearest centroid, and no cluster is empty if there are enough distinct points.
    """
    customer_stats = checkpoint(
        filter_dated_tickets(tickets)
        .filter("customer_id IS NOT NULL AND total > 0")
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchases"),
            F.expr("double(sum(total) / count(*)) AS avg_ticket"),
            F.max("day").alias("last_day"),
        )
    )
    as_of_date = customer_stats.agg(F.max("last_day")).first()[0]
    rfm_df = customer_stats.withColumn(
        "recency_days", datediff(lit(as_of_date), "last_day")
    )
    rfm_df = rfm_df.drop("last_day")
    if as_of_date is None:
        return rfm_df.withColumn("cluster", lit(0))

    feature_columns = ("purchases", "avg_ticket", "recency_days")
    unscaled = rfm_df.withColumn(
        "logarithms", array_to_vector(array(*map(log1p, feature_columns)))
    )
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    scaled = scaler.fit(unscaled).transform(unscaled)
    points = scaled.withColumn("point", vector_to_array("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=clusters, seed=seed, tol=_ROUGH_TOLERANCE, solver="row")
    assignments, centroids = _run_kmeans_to_convergence(
        k_means.fit(points).transform(points), clusters, len(feature_columns)
    )
    cluster_id_map = {
        old_id: new_id
        for new_id, old_id in enumerate(sorted(centroids, key=centroids.get))
    }
    return assignments.select(
        *rfm_df.columns, map_values("prediction", cluster_id_map, None).alias("cluster")
    )


def segment_classifier(
    customers: DataFrame,
    tickets: DataFrame,
    rules: ShopRules = DEFAULT_RULES,
    seed: int = 7,
) -> DataFrame:
    """Predict each customer's segment from purchase history with multinomial logistic regression.

    A customer is labelled if their segment exactly matches one in ``rules.segments``. A hash of
    the customer id holds out 20% of the labelled customers; see ``compute_holdout_accuracy``.
    ``predicted_segment`` is null if the training set is empty.
    """
    labels = lit(list(rules.segments))
    customer_stats = checkpoint(
        _build_labelled_buyers(customers, tickets, labels, seed)
    )
    train_filter = "label IS NOT NULL AND NOT held_out"
    as_of_date, train_count = customer_stats.selectExpr(
        "max(last_day)", f"count_if({train_filter})"
    ).first()
    output_columns = ("customer_id", "segment", "purchases", "held_out")
    if not train_count:
        return customer_stats.select(
            *output_columns, lit(None).cast("string").alias("predicted_segment")
        )

    feature_exprs = {
        "frequency": "log(purchases)",
        "spend": "log1p(greatest(avg_ticket, 0))",
        "tenure": "log1p(coalesce(datediff(today, first_day), 0))",
        "recency": "log1p(coalesce(datediff(today, last_day), 0))",
        "undated": "double(last_day IS NULL)",
    }
    features_df = customer_stats.withColumn(
        "today", lit(as_of_date).cast("date")
    ).selectExpr(
        "*",
        "double(floor(log2(purchases))) AS doublings",
        *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
    )
    stages = [
        OneHotEncoder(
            inputCol="doublings", outputCol="frequency_band", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=[*feature_exprs, "frequency_band"], outputCol="features"
        ),
        LogisticRegression(
            family="multinomial",
            regParam=0.002,
            maxIter=_CLASSIFIER_ITERATIONS,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(features_df.filter(train_filter))
    if model.stages[-1].summary.totalIterations >= _CLASSIFIER_ITERATIONS:
        log.warning(
            "the segment classifier has not converged in %d passes",
            _CLASSIFIER_ITERATIONS,
        )
    predicted_segment = get(labels, col("prediction").cast("int"))
    return model.transform(features_df).select(
        *output_columns, predicted_segment.alias("predicted_segment")
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size (``held_out``) and prediction ``accuracy``."""
    return predictions.filter("held_out").selectExpr(
        "count(*) AS held_out", "avg(double(predicted_segment = segment)) AS accuracy"
    )


def _build_labelled_buyers(
    customers: DataFrame, tickets: DataFrame, labels: Column, seed: int
) -> DataFrame:
    """Return each buyer's purchase statistics, segment index in ``labels`` and holdout flag."""
    purchase_stats = tickets.groupBy("customer_id").agg(
        count("*").alias("purchases"),
        avg("total").cast("double").alias("avg_ticket"),
        to_date(F.min("ts")).alias("first_day"),
        to_date(F.max("ts")).alias("last_day"),
    )
    label = array_position(labels, col("segment")) - 1
    labelled = customers.select(
        "customer_id", "segment", when(label >= 0, label).alias("label")
    )
    is_holdout = F.expr(f"label IS NOT NULL AND pmod(hash(customer_id, {seed}), 5) = 0")
    return labelled.join(purchase_stats, "customer_id").withColumn(
        "held_out", is_holdout
    )


def _run_kmeans_to_convergence(
    assignments: DataFrame, clusters: int, dimensions: int
) -> tuple[DataFrame, dict[int, list[float]]]:
    """Run k-means to convergence. Each iteration lowers the squared error, so this terminates."""
    centroid_expr = array(
        *(F.expr(f"avg(point[{axis}])") for axis in range(dimensions))
    )
    points = assignments.drop("prediction")
    while True:
        centroids = dict(assignments.groupBy("prediction").agg(centroid_expr).collect())
        nearest = _find_nearest_centroid(centroids)
        if (
            len(centroids) < clusters
            and len(centroids) < points.select("point").distinct().count()
        ):
            empty_cluster_id = min(set(range(clusters)) - set(centroids))
            centroids[empty_cluster_id] = points.agg(
                max_by("point", nearest["distance"])
            ).first()[0]
        else:
            is_stable = (nearest["cluster"] == col("prediction")).cast("double")
            if assignments.agg(avg(is_stable)).first()[0] >= _SETTLED_SHARE:
                return assignments, centroids
        assignments = points.withColumn(
            "prediction", _find_nearest_centroid(centroids)["cluster"]
        )


def _find_nearest_centroid(centroids: dict[int, Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster``."""

    def build_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow(point[{axis}] - ({coord}D), 2)" for axis, coord in enumerate(centroid)
        )

    candidates = (
        f"struct({build_distance_sql(centroid)} AS distance, {cluster_id} AS cluster)"
        for cluster_id, centroid in centroids.items()
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
