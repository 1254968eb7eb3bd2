"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

FLAVOR = """
    CASE WHEN product_id BETWEEN 1 AND 75 THEN
        ['vanilla', 'chocolate', 'strawberry', 'mango', 'lime', 'pistachio', 'pecan', 'cajeta',
         'soursop', 'mamey', 'tamarind', 'coconut', 'raspberry', 'corn', 'tequila']
        [(product_id + 4) // 5] END"""

FEE_RATE = """
    CASE payment_method WHEN 'debit' THEN 0.015 WHEN 'credit' THEN 0.03 WHEN 'qr' THEN 0.01
         ELSE 0 END"""

SHIFTS_WITH_HOURS = """(
    SELECT *,
           CASE shift WHEN 'morning' THEN 8 WHEN 'afternoon' THEN 14 WHEN 'night' THEN 20
                ELSE 0 END AS start_hour,
           CASE shift WHEN 'morning' THEN 14 WHEN 'afternoon' THEN 20 WHEN 'night' THEN 24
                ELSE 8 END AS end_hour,
           hourly_cost::DECIMAL(30, 2) * (end_hour - start_hour) * staff AS shift_cost
    FROM shifts)"""

DATED_LINES = """(
    SELECT ticket_lines.*, customer_id, ts::DATE AS day
    FROM ticket_lines JOIN tickets USING (ticket_id) WHERE ts IS NOT NULL)"""

LATEST_MESSAGES = """(
    SELECT * FROM ticket_feed WHERE ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

LINE_REVENUE = "unit_price::DECIMAL(30, 2) * quantity"


def round_ratio(numerator: str, denominator: str = "1", scale: int = 2) -> str:
    """Build SQL for a ratio rounded half to even in integer arithmetic; null if dividing by 0."""
    dividend = f"((({numerator})::DECIMAL(38, 6) * 1000000)::HUGEINT * {10**scale})"
    divisor = f"nullif((({denominator})::DECIMAL(38, 6) * 1000000)::HUGEINT, 0)"
    half_up = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    half_even_correction = (
        f"(2 * abs({dividend}) % (4 * abs({divisor})) = abs({divisor}))::INT"
    )
    sign = f"sign({dividend}) * sign({divisor})"
    return f"(({sign} * ({half_up} - {half_even_correction}))::DOUBLE / {10**scale})"


def mean(expr: str, scale: int = 2) -> str:
    """Build SQL for the rounded mean of the non-null values."""
    return round_ratio(f"sum({expr})", f"count({expr})", scale)


def amount(expr: str) -> str:
    """Build SQL for a monetary sum cast to DOUBLE, defaulting to 0."""
    return f"coalesce(sum({expr}), 0)::DOUBLE"


def whole(expr: str) -> str:
    """Build SQL for an integer sum cast to BIGINT, defaulting to 0."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def place(order_by: str) -> str:
    """Build SQL for the 1-based row number in the given sort order, with nulls last."""
    return f"(row_number() OVER (ORDER BY {order_by}))::INT"


TICKET_MEASURES = f"""
    {amount("total")} AS revenue, count(*) AS tickets, {mean("total")} AS avg_ticket"""
