"""Input table schemas: data types, length limits, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
MONEY = DecimalType(10, 2)
MEASUREMENT = DecimalType(5, 2)
DATE = DateType()
LOCAL_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` limits string length, in Unicode code points."""

    name: str
    data_type: DataType
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the primary key of the same name in the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A table definition: its name, columns, primary key and foreign keys."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.data_type == TEXT]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )


PRODUCTS = Table(
    "products",
    (
        Field("product_id", BIGINT),
        Field("category", TEXT, 50),
        Field("unit_cost", MONEY),
        Field("list_price", MONEY),
        Field("ingredients", TEXT),
    ),
    key=("product_id",),
)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", BIGINT),
        Field("name", TEXT, 100),
        Field("business_type", TEXT, 50),
        Field("segment", TEXT, 50),
        Field("purchase_frequency", TEXT, 50),
        Field("declared_avg_ticket", MONEY),
        Field("favorite_flavor", TEXT, 50),
        Field("location", TEXT, 255),
    ),
    key=("customer_id",),
)

TICKETS = Table(
    "tickets",
    (
        Field("ticket_id", BIGINT),
        Field("ts", LOCAL_TIMESTAMP),
        Field("customer_id", BIGINT),
        Field("payment_method", TEXT, 50),
        Field("total", MONEY),
    ),
    key=("ticket_id",),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
)

TICKET_LINES = Table(
    "ticket_lines",
    (
        Field("ticket_id", BIGINT),
        Field("product_id", BIGINT),
        Field("flavor_id", BIGINT),
        Field("quantity", INT),
        Field("unit_price", MONEY),
        Field("channel", TEXT, 50),
    ),
    key=("ticket_id", "product_id", "flavor_id"),
    foreign_keys=(
        ForeignKey("ticket_id", "tickets"),
        ForeignKey("product_id", "products"),
    ),
)

SHIFTS = Table(
    "shifts",
    (
        Field("day", DATE),
        Field("shift", TEXT, 20),
        Field("staff", INT),
        Field("payment_method", TEXT, 50),
        Field("hourly_cost", MONEY),
    ),
    key=("day", "shift"),
)

DAILY_CONTEXT = Table(
    "daily_context",
    (
        Field("day", DATE),
        Field("temperature", MEASUREMENT),
        Field("precipitation", MEASUREMENT),
        Field("holiday", TEXT),
    ),
    key=("day",),
)

# The six source tables in dependency order, with parent tables before their children.
SOURCE_TABLES = (PRODUCTS, CUSTOMERS, SHIFTS, DAILY_CONTEXT, TICKETS, TICKET_LINES)

# Source tables that receive new rows as sales are recorded.
APPENDABLE_TABLES = (CUSTOMERS, TICKETS, TICKET_LINES)

HOLIDAY_RULES = Table(
    "holiday_rules",
    (
        Field("rule_id", BIGINT),
        Field("holiday", TEXT),
        Field("month_no", INT),
        Field("day_no", INT),
        Field("exact_date", DATE),
    ),
    key=("rule_id",),
)

# Point-of-sale messages, each a full snapshot of one ticket. Duplicate deliveries are possible.
TICKET_FEED = Table(
    "ticket_feed",
    (Field("message_id", BIGINT), Field("sent_at", LOCAL_TIMESTAMP), *TICKETS.fields),
    key=("message_id",),
)

# Raw CSV lines, numbered in load order and tagged with their target table.
_STAGING_FIELDS = (
    Field("record_id", BIGINT),
    Field("table_name", TEXT),
    Field("file_name", TEXT),
    Field("line_no", INT),
    Field("raw_line", TEXT),
)
CSV_RECORDS = Table("csv_records", _STAGING_FIELDS, key=("record_id",))
CSV_LOOKUPS = Table("csv_lookups", _STAGING_FIELDS, key=("record_id",))

# The staging table that holds the raw CSV lines for each source table.
STAGING_TABLE_BY_SOURCE = {
    PRODUCTS: CSV_LOOKUPS,
    CUSTOMERS: CSV_RECORDS,
    SHIFTS: CSV_LOOKUPS,
    DAILY_CONTEXT: CSV_LOOKUPS,
    TICKETS: CSV_RECORDS,
    TICKET_LINES: CSV_RECORDS,
}
