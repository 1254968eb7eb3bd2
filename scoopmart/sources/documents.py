"""Export datasets as JSON Lines for import into a document store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    from_json,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from scoopmart import files

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_GENERIC_OBJECT_TYPE = "map<string, string>"
# Repeated field names make up most of the output and compress well even at the fastest level.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def to_documents(
    rows: DataFrame,
    shapes: Mapping[str, Sequence[str]] | None = None,
    tag: str = "kind",
) -> DataFrame:
    """Serialize each row to a JSON ``document``, preserving nested structs and null fields.

    If given, ``shapes`` maps each value of the discriminator column ``tag`` to a list of columns.
    Each document then contains only its tag and those columns.
    """
    if shapes is None:
        return rows.select(to_json(struct("*"), _JSON_OPTIONS).alias("document"))
    tag_col = col(tag)
    json_exprs = [
        when(tag_col == tag_value, to_json(struct(tag, *columns), _JSON_OPTIONS))
        for tag_value, columns in shapes.items()
    ]
    unknown_tag_error = raise_error(
        concat_ws(" ", lit("no shape is declared for kind"), tag_col)
    )
    return rows.select(coalesce(*json_exprs, unknown_tag_error).alias("document"))


def write_documents(
    rows: DataFrame,
    path: str,
    shapes: Mapping[str, Sequence[str]] | None = None,
    tag: str = "kind",
    compression: str = "none",
) -> None:
    """Overwrite a directory with the JSON documents produced by ``to_documents``.

    ``compression`` is a Spark text codec, such as ``gzip``. This module's readers support them all.
    """
    files.require_safe_to_overwrite(rows.sparkSession, path)
    writer = to_documents(rows, shapes, tag).write.mode("overwrite")
    writer.options(**_FAST_GZIP).text(path, compression=compression)


def read_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON documents into a DataFrame. Missing fields are read as null."""
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(path)
    )


def compute_field_coverage(
    spark: SparkSession, path: str, nested_fields: Sequence[str] = ()
) -> DataFrame:
    """Count, per ``kind``, documents where each leaf ``field`` is present and where it is non-null.

    ``nested_fields`` lists the object-valued fields to flatten into dotted paths.
    """
    documents_df = spark.read.text(path).select(
        from_json("value", _GENERIC_OBJECT_TYPE).alias("document")
    )
    fields_df = documents_df.selectExpr(
        "coalesce(document['kind'], '') AS kind",
        "explode_outer(document) AS (field, value)",
    )
    if nested_fields:
        nested_map = when(
            col("field").isin(*nested_fields), from_json("value", _GENERIC_OBJECT_TYPE)
        )
        fields_df = fields_df.select(
            "*", explode_outer(nested_map).alias("leaf", "leaf_value")
        ).selectExpr(
            "kind",
            "concat_ws('.', field, leaf) AS field",
            "if(leaf IS NULL, value, leaf_value) AS value",
        )
    return fields_df.groupBy("kind", "field").agg(
        count("*").alias("documents"), count("value").alias("filled")
    )
