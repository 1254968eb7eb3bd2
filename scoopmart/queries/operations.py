"""Operations queries: shift workload, staffing and demand drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoopmart.functions.frames import cast_decimals_to_double
from scoopmart.operators import demand, sales, staffing
from scoopmart.queries.sales import HOURLY_TRAFFIC_SQL
from scoopmart.queries.sql_parts import SHIFTS_WITH_HOURS, amount, mean, round_ratio
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables


def shift_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each worked shift's cost and the average demand per employee for its hours."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        staffing.shift_load(tables.shifts, tables.tickets, get_session_rules(spark))
    )


SHIFT_LOAD_SQL = f"""
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM tickets WHERE hour(ts) >= start_hour AND hour(ts) < end_hour)
               AS in_hours,
           (SELECT count(DISTINCT ts::DATE) FROM tickets) AS open_days
    FROM {SHIFTS_WITH_HOURS}
)
SELECT day, shift, start_hour, end_hour, staff, hourly_cost::DOUBLE AS hourly_cost,
       shift_cost::DOUBLE AS shift_cost, {round_ratio("in_hours", "open_days")} AS avg_shift_tickets,
       if(staff = 0, 0, {round_ratio("avg_shift_tickets", "staff")}) AS tickets_per_staff
FROM counted
"""


def shift_actual_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shift's actual tickets, revenue, tickets per employee and labor cost share."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        staffing.shift_actual_load(
            tables.shifts, tables.tickets, get_session_rules(spark)
        )
    )


SHIFT_ACTUAL_LOAD_SQL = f"""
SELECT day, shift, staff, count(ticket_id) AS tickets, {amount("total")} AS revenue,
       if(staff = 0, 0, {round_ratio("count(ticket_id)", "staff")}) AS tickets_per_staff,
       shift_cost::DOUBLE AS shift_cost, {round_ratio("100 * shift_cost", "sum(total)")} AS labor_pct
FROM {SHIFTS_WITH_HOURS}
LEFT JOIN tickets ON ts::DATE = day AND hour(ts) >= start_hour AND hour(ts) < end_hour
GROUP BY day, shift, staff, shift_cost
"""


def peak_hour_staffing(spark: SparkSession, folder: str) -> DataFrame:
    """Compare required and average staffing for each hour of the week."""
    tables = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    traffic = sales.hourly_traffic(tables.tickets, rules)
    return cast_decimals_to_double(
        staffing.peak_hour_staffing(traffic, tables.shifts, rules)
    )


PEAK_HOUR_STAFFING_SQL = f"""
WITH paced AS (
    SELECT *, (100 * avg_tickets)::HUGEINT AS hundredths,
           (SELECT 100 * count(ts) FROM tickets) AS all_hundredths,
           (SELECT sum(staff::BIGINT * (end_hour - start_hour)) FROM {SHIFTS_WITH_HOURS}) AS worked
    FROM ({HOURLY_TRAFFIC_SQL})
)
SELECT hour, weekday, avg_tickets, traffic_class,
       (SELECT {mean("staff")} FROM {SHIFTS_WITH_HOURS}
        WHERE isodow(day) - 1 = weekday AND hour >= start_hour AND hour < end_hour) AS avg_staff,
       if(worked > 0, greatest(2, (hundredths * worked + all_hundredths - 1) // all_hundredths),
          NULL)::BIGINT AS needed_staff
FROM paced
"""


def staffing_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare rule-based baseline staffing with actual staffing for each day and shift."""
    tables = ShopTables(spark, folder)
    return staffing.staffing_baseline(
        tables.daily_context, tables.shifts, get_session_rules(spark)
    )


STAFFING_BASELINE_SQL = """
SELECT day, shift,
       if(shift = 'afternoon', 4, 3) + if(isodow(day) >= 6 OR holiday <> '', 2, 0)
           + if(temperature > 28, 1, 0) AS baseline_staff,
       staff AS actual_staff, staff - baseline_staff AS staff_gap
FROM (SELECT *, unnest(['morning', 'afternoon', 'night']) AS shift FROM daily_context)
LEFT JOIN shifts USING (day, shift)
"""


def expected_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual daily ticket counts with those expected from weather, holiday and weekday."""
    tables = ShopTables(spark, folder)
    return cast_decimals_to_double(
        demand.expected_demand(
            tables.daily_context, tables.tickets, get_session_rules(spark)
        )
    )


EXPECTED_DEMAND_SQL = """
SELECT day,
       (1 + 0.03 * if(temperature > 20, temperature - 20, 0))::DOUBLE
           * CASE WHEN precipitation > 25 THEN 0.6 WHEN precipitation > 10 THEN 0.8 ELSE 1 END
           * if(holiday <> '', 1.85, 1)
           * CASE WHEN isodow(day) >= 6 THEN 1.3 WHEN isodow(day) = 5 THEN 1.15 ELSE 1 END
           AS factor,
       greatest(50, 700 * factor) AS expected_tickets,
       (SELECT count(*) FROM tickets WHERE ts::DATE = day) AS actual_tickets
FROM daily_context
"""


def weather_sales_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize daily sales by temperature band, precipitation band and holiday flag."""
    tables = ShopTables(spark, folder)
    rules = get_session_rules(spark)
    return cast_decimals_to_double(
        demand.weather_sales_effect(tables.daily_context, tables.tickets, rules)
    )


WEATHER_SALES_EFFECT_SQL = f"""
SELECT CASE WHEN temperature IS NULL THEN 'unknown' WHEN temperature <= 20 THEN 'cool'
            WHEN temperature <= 28 THEN 'warm' ELSE 'hot' END AS heat,
       CASE WHEN precipitation IS NULL THEN 'unknown' WHEN precipitation <= 10 THEN 'light'
            WHEN precipitation <= 25 THEN 'moderate' ELSE 'heavy' END AS rain,
       coalesce(holiday <> '', false) AS is_holiday,
       count(DISTINCT day) AS days, count(*) AS tickets, {amount("total")} AS revenue,
       {round_ratio("count(*)", "count(DISTINCT day)")} AS tickets_per_day,
       {round_ratio("coalesce(sum(total), 0)", "count(DISTINCT day)")} AS revenue_per_day
FROM daily_context JOIN tickets ON ts::DATE = day GROUP BY heat, rain, is_holiday
"""


def demand_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit demand multipliers for temperature, precipitation, holidays and weekdays from sales."""
    tables = ShopTables(spark, folder)
    return demand.demand_factor_model(
        tables.daily_context, tables.tickets, get_session_rules(spark)
    )
