"""Tests for k-means convergence, classifier accuracy and the Poisson demand model fit."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoopmart import schemas
from scoopmart.config import SEGMENTS
from scoopmart.operators import demand, segmentation
from scoopmart.queries import customers, operations
from scoopmart.sources.tables import ShopTables
from tests.support import assert_rows_equal, create_dataframe, in_order, run_sql, values


@pytest.fixture(params=["sample_shop", "odd_shop"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "tolerance", [0.015, 1e9], ids=["usual start", "start after one pass"]
)
def test_customers_are_assigned_to_nearest_centroid(
    spark, folder, monkeypatch, tolerance
):
    monkeypatch.setattr(segmentation, "_ROUGH_TOLERANCE", tolerance)
    rows = values(customers.customer_clusters(spark, folder))
    expected_features = run_sql(
        folder,
        """SELECT customer_id, count(*), avg(total), max(max(ts::DATE)) OVER () - max(ts::DATE)
           FROM tickets WHERE customer_id IS NOT NULL AND ts IS NOT NULL AND total > 0
           GROUP BY 1""",
    )
    assert_rows_equal([row[:4] for row in rows], in_order(expected_features.fetchall()))

    points, clusters = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.98
    assert centroids[0, 0] < centroids[3, 0]


@pytest.mark.parametrize("totals", [[], [5], [5, 5, 9], [5] * 200 + [5.01, 900, 9000]])
def test_cluster_count_matches_distinct_points_up_to_four(spark, totals):
    rows = [(i, "2024-01-01", i, "cash", total) for i, total in enumerate(totals)]
    clusters_df = segmentation.customer_clusters(
        create_dataframe(spark, schemas.TICKETS, rows)
    )
    pairs = set(values(clusters_df, "avg_ticket", "cluster"))
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(totals))


def test_empty_clusters_are_reseeded_from_farthest_points(spark):
    points_df = spark.range(30).selectExpr(
        "array(double(id div 10)) AS point", "0 AS prediction"
    )
    _, centroids = segmentation._run_kmeans_to_convergence(
        points_df, clusters=4, dimensions=1
    )
    assert sorted(centroids.values()) == [[0], [1], [2]]


def test_non_convergence_is_reported(spark, odd_shop, monkeypatch, caplog):
    monkeypatch.setattr(demand, "_FIT_ITERATIONS", 2)
    monkeypatch.setattr(segmentation, "_CLASSIFIER_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        operations.demand_factor_model(spark, odd_shop)
    customers.segment_classifier(spark, odd_shop)
    assert "not converged" in caplog.text


def test_two_customers_with_distinct_features_form_two_clusters(spark, tiny_shop):
    clusters_df = customers.customer_clusters(spark, tiny_shop)
    assert values(clusters_df) == [(1, 3, 87, 0, 1), (2, 2, 45, 305, 0)]


def test_classifier_outperforms_purchase_count_baseline(spark, sample_shop, caplog):
    caplog.set_level("INFO", "scoopmart")
    scored_df = customers.segment_classifier(spark, sample_shop)
    labelled = [row for row in scored_df.collect() if row.segment in SEGMENTS]
    holdout = [row for row in labelled if row.held_out]
    bucket_counts = defaultdict(Counter)
    for row in labelled:
        if not row.held_out:
            bucket_counts[row.purchases.bit_length()][row.segment] += 1

    def predict_baseline(row) -> str:
        counts = bucket_counts[row.purchases.bit_length()] or sum(
            bucket_counts.values(), Counter()
        )
        return max(sorted(counts), key=counts.get)

    accuracy = np.mean([row.predicted_segment == row.segment for row in holdout])
    assert len(holdout) == pytest.approx(len(labelled) / 5, rel=0.15)
    assert accuracy > np.mean([predict_baseline(row) == row.segment for row in holdout])
    assert values(segmentation.compute_holdout_accuracy(scored_df)) == [
        (len(holdout), accuracy)
    ]
    assert f"{len(holdout)} held-out customers" in caplog.text


def test_classifier_predicts_known_segment_for_every_buyer(spark, folder):
    rows = values(customers.segment_classifier(spark, folder))
    query = """SELECT customer_id, segment, count(*)
                FROM customers JOIN tickets USING (customer_id) GROUP BY ALL"""
    assert [row[:3] for row in rows] == in_order(run_sql(folder, query).fetchall())
    for _, segment, _, held_out, predicted in rows:
        assert predicted in SEGMENTS
        assert held_out is False or segment in SEGMENTS


def test_holdout_labels_do_not_leak_into_training(spark, sample_shop):
    shop = ShopTables(spark, sample_shop)
    split_df = segmentation.segment_classifier(shop.customers, shop.tickets)
    relabelled_df = split_df.selectExpr(
        "customer_id", "if(held_out, 'vip', 'new') AS segment"
    )
    scored_df = segmentation.segment_classifier(relabelled_df, shop.tickets)
    holdout_only_df = segmentation.segment_classifier(
        split_df.filter("held_out"), shop.tickets
    )

    assert set(values(scored_df, "predicted_segment")) == {("new",)}
    assert set(values(holdout_only_df, "held_out", "predicted_segment")) == {
        (True, None)
    }


def test_demand_factors_maximize_the_poisson_likelihood(spark, folder):
    daily_data = run_sql(
        folder,
        """SELECT count(*), 1, greatest(temperature - 20, 0)::DOUBLE,
                  precipitation > 10 AND precipitation <= 25, precipitation > 25,
                  coalesce(holiday, '') <> '', isodow(day) = 5, isodow(day) > 5
           FROM daily_context JOIN tickets ON ts::DATE = day
           WHERE temperature + precipitation IS NOT NULL
           GROUP BY day, temperature, precipitation, holiday""",
    )
    samples = np.array(daily_data.fetchall(), dtype=float)
    ticket_counts = samples[:, 0]
    design = samples[:, 1:]
    weights = np.r_[np.log(ticket_counts.mean()), np.zeros(6)]
    for _ in range(50):
        rate = np.exp(design @ weights)
        weights += np.linalg.solve(
            (design.T * rate) @ design, design.T @ (ticket_counts - rate)
        )

    terms = [
        "intercept",
        "heat",
        "moderate_rain",
        "heavy_rain",
        "holiday",
        "friday",
        "weekend",
    ]
    expected = [
        (term, np.exp(weight), len(samples)) for term, weight in zip(terms, weights)
    ]
    assert_rows_equal(
        values(operations.demand_factor_model(spark, folder)), in_order(expected), 1e-9
    )


@pytest.mark.parametrize(
    "change",
    [
        {"precipitation": "0"},
        {"holiday": "if(weekday(day) = 4, 'x', '')"},
        {"temperature": "NULL"},
    ],
    ids=["never rains", "holidays are the fridays", "no readings"],
)
def test_rank_deficient_design_returns_no_demand_factors(spark, odd_shop, change):
    shop = ShopTables(spark, odd_shop)
    days_df = shop.daily_context.withColumns(
        {name: F.expr(expr) for name, expr in change.items()}
    )
    assert demand.demand_factor_model(days_df, shop.tickets).collect() == []
