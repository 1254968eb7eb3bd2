"""Export the stored datasets as documents, using the names an existing dashboard expects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.types import DataType, StructField, StructType

from scoopmart.functions.exact import sum_or_zero
from scoopmart.functions.frames import union_all
from scoopmart.functions.shop import map_values
from scoopmart.plans.warehouse import DATASETS, Warehouse
from scoopmart.session import run_concurrently
from scoopmart.sources.documents import read_documents, write_documents

_AMOUNT_FIELDS = ("total", "total_spent", "summary.total_spent", "revenue")


@dataclass(frozen=True)
class NameMapping:
    """External names for datasets, fields and labels. Unmapped names are left unchanged.

    ``fields`` applies at every nesting level of every dataset; ``fields_in`` overrides it per dataset.
    ``labels`` maps the values of a column, such as ``kind``.
    """

    collections: Mapping[str, str] = field(default_factory=dict)
    fields: Mapping[str, str] = field(default_factory=dict)
    fields_in: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    labels: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def collection(self, dataset: str) -> str:
        return self.collections.get(dataset, dataset)

    def path(self, dataset: str, field_path: str) -> str:
        """Return the external dotted path of a field."""
        field_mapping = {**self.fields, **self.fields_in.get(dataset, {})}
        return ".".join(field_mapping.get(part, part) for part in field_path.split("."))

    def kind(self, kind: str) -> str:
        return self.labels.get("kind", {}).get(kind, kind)

    def apply(self, dataset: str, df: DataFrame) -> DataFrame:
        """Rename a dataset's fields and replace its labels with their external values."""

        def rename_fields(data_type: DataType) -> DataType:
            if not isinstance(data_type, StructType):
                return data_type
            renamed_fields = [
                StructField(self.path(dataset, f.name), rename_fields(f.dataType))
                for f in data_type
            ]
            return StructType(renamed_fields)

        for column in self.labels.keys() & set(df.columns):
            df = df.replace(dict(self.labels[column]), subset=[column])
        return df.select(
            struct("*").cast(rename_fields(df.schema)).alias("row")
        ).select("row.*")


def publish_collections(
    warehouse: Warehouse,
    target: str,
    name_mapping: NameMapping,
    compression: str = "none",
) -> DataFrame:
    """Write each stored dataset as JSON Lines, overwriting ``target/<collection>``.

    Reads the files back and returns the ``documents`` count per ``collection`` and tag, with the
    path and sum of the amount field, if any. See ``write_documents`` for ``compression``.
    """
    if len({name_mapping.collection(name) for name in DATASETS}) < len(DATASETS):
        raise ValueError("two datasets would be published under the same name")
    datasets = warehouse.read_all()

    def publish_dataset(name: str) -> DataFrame:
        path = f"{target}/{name_mapping.collection(name)}"
        df = name_mapping.apply(name, datasets[name])
        columns_by_kind = {
            name_mapping.kind(kind): [
                name_mapping.path(name, column) for column in columns
            ]
            for kind, columns in (DATASETS[name].shapes or {}).items()
        }
        tag_column = name_mapping.path(name, "kind")
        write_documents(df, path, columns_by_kind or None, tag_column, compression)
        written_df = read_documents(warehouse.spark, path, df.schema)
        report_df = _build_publish_report(
            written_df,
            tag_column,
            columns_by_kind,
            [name_mapping.path(name, amount_field) for amount_field in _AMOUNT_FIELDS],
        )
        return report_df.select(
            lit(name_mapping.collection(name)).alias("collection"), "*"
        )

    return union_all(run_concurrently(warehouse.spark, publish_dataset, datasets))


def _build_publish_report(
    written_df: DataFrame,
    tag_column: str,
    columns_by_kind: Mapping[str, Sequence[str]],
    amount_paths: Sequence[str],
) -> DataFrame:
    def find_amount_paths(columns: Sequence[str]) -> list[str]:
        return [path for path in amount_paths if path.partition(".")[0] in columns]

    amount_path_by_kind = {
        kind: next(iter(find_amount_paths(columns)), None)
        for kind, columns in columns_by_kind.items()
    }
    available_paths = find_amount_paths(written_df.columns)
    amount_field = map_values(
        tag_column,
        amount_path_by_kind,
        None if columns_by_kind else next(iter(available_paths), None),
    )
    kind = col(tag_column) if tag_column in written_df.columns else lit("")
    grouped = written_df.groupBy(
        kind.alias(tag_column), amount_field.cast("string").alias("amount_field")
    )
    amount = sum_or_zero(f"coalesce({', '.join([*available_paths, '0'])})").cast(
        "decimal(38,2)"
    )
    return grouped.agg(
        count("*").alias("documents"), amount.alias("amount")
    ).selectExpr(
        f"`{tag_column}`",
        "documents",
        "amount_field",
        "if(amount_field IS NULL, NULL, amount) AS amount",
    )
