"""Dataset definitions: the operators and input tables used to build each dataset."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from scoopmart.config import DEFAULT_RULES, ShopRules
from scoopmart.operators import (
    baskets,
    customers,
    enrich,
    forecast,
    production,
    products,
    sales,
    staffing,
    wholesale,
)
from scoopmart.session import get_session_rules
from scoopmart.sources.tables import ShopTables


@dataclass(frozen=True)
class DatasetBuilder:
    """Builds the warehouse datasets, with one method named after each dataset.

    Gold datasets use the stored sales and catalog when ``silver`` provides them, keyed by dataset
    name. Otherwise everything is computed from the source tables and no stored data is required.
    """

    shop: ShopTables
    rules: ShopRules = DEFAULT_RULES
    silver: Mapping[str, DataFrame] | None = None

    @classmethod
    def over(cls, spark: SparkSession, folder: str) -> DatasetBuilder:
        """Create a builder for a folder of source tables, using the session's rules."""
        return cls(ShopTables(spark, folder), get_session_rules(spark))

    def enrich_tickets(self) -> DataFrame:
        shop = self.shop
        return enrich.enrich_tickets(
            shop.tickets, shop.lines, shop.customers, shop.daily_context, self.rules
        )

    def product_catalog(self) -> DataFrame:
        return enrich.product_catalog(self.shop.products, self.rules)

    def customer_profiles(self) -> DataFrame:
        return enrich.customer_profiles(self.shop.customers, self.shop.tickets)

    def period_sales(self) -> DataFrame:
        return sales.period_sales(self._sales(), self.rules)

    def period_sales_around(self, period: str) -> DataFrame:
        """Return period sales for just the year in a period label such as ``2024-W19``."""
        year = lit(str(period)[:4]).try_cast("int")
        return sales.period_sales(
            self._sales().filter(F.year("ts") == year), self.rules
        )

    def hourly_traffic(self) -> DataFrame:
        return sales.hourly_traffic(self._sales(), self.rules)

    def product_performance(self) -> DataFrame:
        return products.product_performance(self.shop.lines, self._catalog())

    def segment_performance(self) -> DataFrame:
        return customers.segment_performance(self._sales(), self.shop.customers)

    def payment_mix(self) -> DataFrame:
        return sales.payment_mix(self._sales(), self.rules)

    def wholesale_report(self) -> DataFrame:
        shop = self.shop
        return wholesale.wholesale_report(
            wholesale.wholesale_products(shop.lines, self._catalog(), self.rules),
            wholesale.wholesale_customers(
                self._sales(), shop.lines, shop.customers, self.rules
            ),
        )

    def shift_load(self) -> DataFrame:
        return staffing.shift_load(self.shop.shifts, self._sales(), self.rules)

    def basket_report(self) -> DataFrame:
        return baskets.basket_report(
            self._sales(), self.shop.lines, self.shop.customers
        )

    def forecast_sales(self) -> DataFrame:
        models_df = forecast.fit_models(forecast.monthly_history(self._sales()))
        return forecast.forecast_sales(models_df, rules=self.rules)

    def production_plan(self) -> DataFrame:
        basket_df = baskets.mean_basket_size(self.shop.lines)
        return production.production_plan(
            self.product_performance(), self.forecast_sales(), basket_df, self.rules
        )

    def _sales(self) -> DataFrame:
        return self.silver["enrich_tickets"] if self.silver else self.shop.tickets

    def _catalog(self) -> DataFrame:
        return self.silver["product_catalog"] if self.silver else self.product_catalog()
