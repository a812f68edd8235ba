"""Outlier detection for transactions and graph analysis of transfers between accounts."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_or_zero, money_sum
from tallyhouse.operators.graph import (
    connected_components,
    page_rank,
    temporal_reachability,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.temporal import with_trailing_sums
from tallyhouse.storage.scratch import materialize

_EDGE_COLUMNS = ("src", "dst", "weight", "at")


def find_amount_outliers(
    transactions: DataFrame,
    lookback: timedelta,
    min_history: int,
    factor: int | Decimal,
) -> DataFrame:
    """Return transactions above `factor` times their account's mean amount over the preceding `lookback`."""
    eligible = transactions.where(
        "account_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0"
    ).select("transaction_id", "account_id", "created_at", "amount")
    sum_columns = {"history_count": F.lit(1), "history_volume": F.col("amount")}
    with_history = with_trailing_sums(
        eligible, "account_id", "created_at", "transaction_id", lookback, sum_columns
    )
    # Cross-multiply instead of dividing to keep the comparison exact.
    is_outlier = (
        F.col("amount") * F.col("history_count") > F.col("history_volume") * factor
    )
    outliers = with_history.where((F.col("history_count") >= min_history) & is_outlier)
    return outliers.withColumn(
        "history_volume", F.col("history_volume").cast(MONEY_TOTAL_TYPE)
    )


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build graph edges from transfers of a positive amount between two different accounts."""
    transfers = transactions.where(
        "run_type = 'transfer' AND amount > 0 AND account_id <> related_account_id"
    )
    return transfers.select(
        "account_id", "related_account_id", "amount", "created_at"
    ).toDF(*_EDGE_COLUMNS)


def group_linked_accounts(edges: DataFrame) -> DataFrame:
    """Group accounts into connected components, each identified by its lowest account ID."""
    undirected_edges = materialize(
        edges.groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        ).agg(F.sum("weight").alias("weight"))
    )
    components = connected_components(undirected_edges)
    # Attribute each edge to its lower account ID to avoid double counting.
    volumes = undirected_edges.groupBy(F.col("src").alias("vertex")).agg(
        F.sum("weight").alias("weight")
    )
    group_stats = (
        components.join(volumes, "vertex", "left")
        .groupBy("component")
        .agg(
            F.min("vertex").alias("group_id"),
            F.count("*").alias("group_size"),
            money_sum("weight").alias("group_volume"),
        )
    )
    return (
        lookup_join(components, group_stats, "component")
        .drop("component")
        .withColumnRenamed("vertex", "account_id")
    )


def rank_accounts_by_flow(edges: DataFrame, iterations: int) -> DataFrame:
    """Score accounts with PageRank weighted by transfer amount. The scores sum to one."""
    return page_rank(edges, iterations).select(
        F.col("vertex").alias("account_id"),
        "score",
        money_or_zero("weight_in").alias("received"),
    )


def trace_large_transfers(edges: DataFrame, threshold: Decimal) -> DataFrame:
    """Return accounts reachable by a time-ordered path that starts with a transfer above `threshold`."""
    dated = materialize(edges.where("at IS NOT NULL"))
    return temporal_reachability(
        dated, dated.where(F.col("weight") > threshold)
    ).withColumnRenamed("vertex", "account_id")
