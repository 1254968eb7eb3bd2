"""Tests for rounding and quantiles against Python's exact arithmetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction

import pytest

from scoopmart.functions.distinct import count_distinct_ids
from scoopmart.functions.exact import ratio, ceil_ratio, sortable_mean
from scoopmart.functions.frames import create_local_dataframe
from scoopmart.operators.quantiles import exact_quantiles


def build_division_cases() -> list[tuple[Decimal | None, Decimal | None]]:
    rng = random.Random(3)
    small = [
        (Decimal(cents) / 100, Decimal(divisor))
        for cents in range(-60, 61)
        for divisor in (-4, 2, 8)
    ]
    large = [
        (
            Decimal(rng.randint(-(10**17), 10**17)) / 100,
            Decimal(rng.randint(10**5, 10**15)) / 100,
        )
        for _ in range(300)
    ]
    # Quotients just above and below a rounding tie, beyond Spark's native division precision.
    near_ties = [
        (125 * 10**12 + Decimal(cents) / 100, Decimal(10**15)) for cents in (1, -1)
    ]
    undefined = [(Decimal(1), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    return [*small, *large, *near_ties, *undefined]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_ratio_rounds_exact_quotient_half_to_even(spark, places):
    int64_overflow_case = (Decimal(10**20), Decimal("0.03"))
    pairs = create_local_dataframe(
        spark,
        [*build_division_cases(), int64_overflow_case],
        "a decimal(38,2), b decimal(38,2)",
    )
    for a, b, result in pairs.select("*", ratio("a", "b", places)).collect():
        assert result == (
            round(Fraction(a) / Fraction(b), places) if a is not None and b else None
        )


def test_ceil_ratio_returns_ceiling_for_positive_denominators(spark):
    pairs = create_local_dataframe(
        spark, build_division_cases(), "a decimal(38,2), b decimal(38,2)"
    ).dropna()
    for a, b, result in pairs.select("*", ceil_ratio("a", "b")).collect():
        assert result == (math.ceil(Fraction(a) / Fraction(b)) if b > 0 else None)


def test_equal_means_have_equal_sort_keys(spark):
    rows = [("one", Decimal("0.10")), *[("three", Decimal("0.10"))] * 3]
    groups = create_local_dataframe(
        spark, rows, "name string, value decimal(10,2)"
    ).groupBy("name")
    assert len({row[1] for row in groups.agg(sortable_mean("value", 2)).collect()}) == 1


@pytest.mark.parametrize(
    "cents",
    [
        [5],
        [99_999, 100_000],
        [-9_999_999_999, -1, 0, 9_999_999_999],
        [700] * 50 + [1, 2, 300_000],
        random.Random(5).choices(range(-2_000_000, 2_000_000, 7919), k=403),
    ],
    ids=["single", "across bands", "extremes", "one hot amount", "many bands"],
)
def test_quantiles_interpolate_between_sorted_amounts(spark, cents):
    amounts = sorted(Decimal(amount) / 100 for amount in cents)
    rows = [*Counter(amounts).items(), (None, 9)]
    quantiles = {
        f"q{percent}": Decimal(percent) / 100 for percent in (0, 25, 50, 75, 99, 100)
    }
    histogram = create_local_dataframe(spark, rows, "total decimal(10,2), seen bigint")

    result = exact_quantiles(histogram, "total", "seen", quantiles).first()

    for name, quantile in quantiles.items():
        position = quantile * (len(amounts) - 1)
        lower = amounts[math.floor(position)]
        upper = amounts[math.ceil(position)]
        assert result[name] == lower + (upper - lower) * (position % 1)


def test_distinct_id_count_is_exact_across_bitmap_words_and_signs(spark):
    ids = [*range(-130, 130), 63, 64, -64, 2**63 - 1, -(2**63), None]
    rows = [*(("many", id_value) for id_value in ids), ("none", None), (None, 5)]
    keyed_ids = create_local_dataframe(spark, rows, "key string, id bigint")
    counts = count_distinct_ids(keyed_ids, ["key"], "id", "ids")
    assert dict(counts.collect()) == {"many": 262, "none": 0, None: 1}
