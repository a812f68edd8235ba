"""Build the data for the dashboard's four KPI cards and four charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tallyhouse.operators.frames import pad_to, union_all
from tallyhouse.plans.marts import Marts
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.duplicates import DIMENSION_CHECKS, enforce_unique_keys
from tallyhouse.reports.customers import activity_by_name
from tallyhouse.reports.money_flow import Slicers, aggregate_by_month
from tallyhouse.storage.tables import store

_POINT_COLUMNS = {
    "visual": "string",
    "label": "string",
    "series": "string",
    "value": MONEY_TOTAL_TYPE,
}


def build_kpi_cards(marts: Marts) -> DataFrame:
    """Return the four KPIs as one row. Customer and account counts include those without transactions."""
    kpis = union_all(
        [
            marts.fact.agg(
                money_sum("amount").alias("total_volume"),
                F.count("*").alias("total_transactions"),
            ),
            marts.customers.agg(
                F.count_distinct("customer_id").alias("total_customers")
            ),
            marts.accounts.agg(F.count_distinct("account_id").alias("total_accounts")),
        ]
    )
    kpi_columns = (
        "total_volume",
        "total_customers",
        "total_transactions",
        "total_accounts",
    )
    return kpis.agg(*(F.max(name).alias(name) for name in kpi_columns))


def build_visuals(marts: Marts) -> DataFrame:
    """Return all card and chart data points as (visual, label, series, value). Each chart sums to its KPI card."""
    kpi_cards = build_kpi_cards(marts).unpivot([], None, "visual", "value")
    # Each aggregate is used by two charts, so the fact table is aggregated once per pair.
    by_name = activity_by_name(marts).selectExpr(f"""stack(2,
            'customer_volume', customer_name, account_type, volume,
            'customer_activity', customer_name, NULL, CAST(transactions AS {MONEY_TOTAL_TYPE})
        ) AS (visual, label, series, value)""")
    by_type = aggregate_by_month(marts.fact).selectExpr(f"""stack(2,
            'money_flow', date_format(month, 'yyyy-MM'), transaction_type, volume,
            'type_distribution', NULL, transaction_type, CAST(transactions AS {MONEY_TOTAL_TYPE})
        ) AS (visual, label, series, value)""")
    charts = (
        by_name.unionByName(by_type)
        .groupBy("visual", "label", "series")
        .agg(money_sum("value").alias("value"))
    )
    return pad_to(kpi_cards, _POINT_COLUMNS).unionByName(charts)


def build_sliced_visuals(warehouse: Warehouse, slicers: Slicers) -> DataFrame:
    """Build all visuals from the stored marts, filtered by `slicers`.

    Raises `DuplicateKeysError` on duplicate dimension keys, since join fan-out would inflate the amounts.
    """
    marts = warehouse.marts()
    enforce_unique_keys(marts, DIMENSION_CHECKS)
    return build_visuals(slicers.apply(marts))


def refresh_dashboard(warehouse: Warehouse) -> DataFrame:
    """Rebuild all visuals from the marts, overwrite the dashboard table in a single write, and return it."""
    visuals = build_sliced_visuals(warehouse, Slicers())
    return store(
        visuals,
        "dashboard",
        warehouse.analytics.folder / "dashboard",
        partition_by=["visual"],
    )
