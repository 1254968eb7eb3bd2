"""Business rule configuration for the shop."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal

# Flavors and categories, in product ID order.
FLAVORS = (
    "vanilla",
    "chocolate",
    "strawberry",
    "mango",
    "lime",
    "pistachio",
    "pecan",
    "cajeta",
    "soursop",
    "mamey",
    "tamarind",
    "coconut",
    "raspberry",
    "corn",
    "tequila",
)
CATEGORIES = ("classic", "premium", "light", "junior", "limited")

# Customer segments assigned by the shop.
SEGMENTS = ("vip", "frequent", "occasional", "new")

# Calendar labels.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Processing fee per payment method, as a fraction of the amount paid.
FEE_RATES = {
    "cash": Decimal("0"),
    "debit": Decimal("0.015"),
    "credit": Decimal("0.03"),
    "transfer": Decimal("0"),
    "qr": Decimal("0.01"),
}

# Start hour (inclusive), end hour (exclusive) and baseline headcount for each shift.
SHIFT_HOURS = {"morning": (8, 14), "afternoon": (14, 20), "night": (20, 24)}
SHIFT_STAFF = {"morning": 3, "afternoon": 4, "night": 3}


@dataclass(frozen=True)
class ShopRules:
    """Labels, rates and thresholds, passed to operators through the ``rules`` argument."""

    flavors: Sequence[str] = FLAVORS
    categories: Sequence[str] = CATEGORIES
    segments: Sequence[str] = SEGMENTS
    month_names: Sequence[str] = MONTH_NAMES
    weekday_names: Sequence[str] = WEEKDAY_NAMES

    # Unlisted payment methods have no fee.
    fee_rates: Mapping[str, Decimal] = field(default_factory=FEE_RATES.copy)

    wholesale_channel: str = "wholesale"
    top_wholesale_customers: int = 100

    # Minimum hourly traffic quantiles for classifying an hour as normal or peak.
    normal_traffic_quantile: Decimal = Decimal("0.50")
    peak_traffic_quantile: Decimal = Decimal("0.75")

    # Unlisted shifts, such as inventory, default to the off hours.
    shift_hours: Mapping[str, Sequence[int]] = field(default_factory=SHIFT_HOURS.copy)
    off_hours: Sequence[int] = (0, 8)
    shift_staff: Mapping[str, int] = field(default_factory=SHIFT_STAFF.copy)
    busy_day_extra_staff: int = 2
    hot_day_extra_staff: int = 1
    minimum_staff: int = 2

    # Weather thresholds, in degrees Celsius and millimetres.
    warm_above: int = 20
    hot_above: int = 28
    moderate_rain_above: int = 10
    heavy_rain_above: int = 25

    # Baseline daily ticket count and demand multipliers for weather and calendar effects.
    base_daily_tickets: int = 700
    minimum_daily_tickets: int = 50
    demand_per_degree: Decimal = Decimal("0.03")
    moderate_rain_factor: Decimal = Decimal("0.8")
    heavy_rain_factor: Decimal = Decimal("0.6")
    holiday_factor: Decimal = Decimal("1.85")
    friday_factor: Decimal = Decimal("1.15")
    weekend_factor: Decimal = Decimal("1.3")

    forecast_months: int = 3
    default_units_per_ticket: Decimal = Decimal("2.0")

    def __post_init__(self) -> None:
        for start, end in self.shift_windows:
            if not 0 <= start < end <= 24:
                raise ValueError(
                    f"shift hours must lie within one day, got {start} to {end}"
                )
        if not 0 <= self.normal_traffic_quantile <= self.peak_traffic_quantile <= 1:
            raise ValueError(
                "traffic quantiles must be ordered and lie between 0 and 1"
            )
        if (len(self.month_names), len(self.weekday_names)) != (12, 7):
            raise ValueError("12 month names and 7 weekday names are needed")
        if not self.flavors or not self.categories:
            raise ValueError("at least one flavor and one category are needed")
        if self.forecast_months < 1:
            raise ValueError("forecast_months must be at least 1")

    @property
    def shift_windows(self) -> list[tuple[int, int]]:
        """The sorted, distinct ``(start, end)`` hours of all shifts, including the off hours."""
        windows = [*self.shift_hours.values(), self.off_hours]
        return sorted({(start, end) for start, end in windows})

    @classmethod
    def from_json(cls, text: str) -> ShopRules:
        """Create rules from a JSON object whose fields override the defaults."""
        return cls(**json.loads(text, parse_float=Decimal))


DEFAULT_RULES = ShopRules()
