"""Reference forecast for a single series in exact rational arithmetic, to validate the Spark job."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction


def add_months(start: date, months: int) -> date:
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    return date(year, month + 1, 1)


def dot(left: Sequence[Fraction], right: Sequence[Fraction]) -> Fraction:
    return sum(a * b for a, b in zip(left, right, strict=True))


def solve_least_squares(
    design_matrix: list[list[Fraction]], target: list[Fraction]
) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination; return None if singular or empty."""
    columns = list(zip(*design_matrix))
    rows = [[dot(a, b) for b in (*columns, target)] for a in columns]
    for i in range(len(rows)):
        pivot_index = next((j for j in range(i, len(rows)) if rows[j][i]), None)
        if pivot_index is None:
            return None
        rows[i], rows[pivot_index] = rows[pivot_index], rows[i]
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [value - row[i] * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row in rows
        ]
        rows[i] = pivot_row
    return [row[-1] for row in rows] or None


@dataclass
class Forecast:
    training_rows: int
    weights: list[list[float]]
    r2: list[float]
    periods: list[tuple]


def forecast(
    history: Sequence[tuple], horizon: int = 3, weekly: bool = False
) -> Forecast | None:
    """Forecast the ``periods`` after ``history``; both hold (start, targets...) in time order."""
    season_length = 52 if weekly else 12
    start_dates = [row[0] for row in history]
    targets = [
        [Fraction(value) for value in column] for column in list(zip(*history))[1:]
    ]
    lag_series = list(targets[0])

    def build_features(t: int) -> list[Fraction]:
        angle = 2 * math.pi * (t if weekly else start_dates[t].month) / season_length
        fourier_terms = [
            round(Fraction(trig_fn(angle)), 14) for trig_fn in (math.sin, math.cos)
        ]
        return [
            Fraction(1),
            Fraction(t),
            *fourier_terms,
            lag_series[t - 1],
            lag_series[t - season_length],
        ]

    design_matrix = [build_features(t) for t in range(season_length, len(history))]
    weights = [
        solve_least_squares(design_matrix, target[season_length:]) for target in targets
    ]
    if weights[0] is None:
        return None

    r2 = []
    for coefs, target in zip(weights, targets):
        observed = target[season_length:]
        ss_tot = sum((value - sum(observed) / len(observed)) ** 2 for value in observed)
        ss_res = sum(
            (value - dot(coefs, row)) ** 2
            for value, row in zip(observed, design_matrix)
        )
        r2.append(float(1 - ss_res / ss_tot) if ss_tot else 1.0)

    periods = []
    for t in range(len(history), len(history) + horizon):
        start_dates.append(
            start_dates[-1] + timedelta(7) if weekly else add_months(start_dates[-1], 1)
        )
        predictions = [max(0, dot(coefs, build_features(t))) for coefs in weights]
        lag_series.append(predictions[0])
        periods.append((start_dates[-1], *map(float, predictions)))
    return Forecast(
        len(design_matrix),
        [[float(w) for w in coefs] for coefs in weights],
        r2,
        periods,
    )
