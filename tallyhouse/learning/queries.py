"""Queries that train a model on a data directory, save it under `location` and apply the saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, TRANSACTIONS, SourceTable
from tallyhouse.functions.instants import utc_midnight
from tallyhouse.learning import anomalies, forecast, inactivity, segments
from tallyhouse.plans.marts import Marts
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log, read_logs, read_reviews
from tallyhouse.storage.scratch import (
    get_job_folder,
    materialize,
    materialize_with_metric,
)

INACTIVITY_CUTOFF = utc_midnight("2025-06-01")


def customer_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster customers into four segments by transaction count, mean amount and type mix."""
    features = segments.build_customer_features(
        Marts.from_logs(read_logs(spark, data_dir))
    )
    customers, customer_count = materialize_with_metric(features, F.count("*"))
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))
    return segments.assign_segments(
        segments.fit(customers, get_job_folder(spark, "segment_model", location)),
        customers,
    )


def account_inactivity_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = INACTIVITY_CUTOFF,
) -> DataFrame:
    """Predict account inactivity in the 30 days from a cutoff and include the actual outcomes."""
    transactions = materialize(
        _read_current_rows(spark, data_dir, TRANSACTIONS).select(
            "account_id", "created_at"
        )
    )
    model = inactivity.fit(
        transactions, cutoff, get_job_folder(spark, "inactivity_model", location)
    )
    return inactivity.score(
        model, inactivity.build_account_features(transactions, cutoff)
    )


def money_flow_forecast(
    spark: SparkSession, data_dir: str, held_out_days: int = 14
) -> DataFrame:
    """Backtest the daily volume forecast per transaction type, by default on the last two weeks."""
    return forecast.backtest(
        _read_current_rows(spark, data_dir, TRANSACTIONS), held_out_days
    )


def transaction_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    review_above: float = 6.0,
) -> DataFrame:
    """Score transactions against their account's usual amounts, hours and payees, and flag anomalies.

    A score of 6 means that the transaction is about 400 times less likely than a typical one. Returns one
    row per transaction. Those with a `defect`, such as a negative amount, are always flagged for review.
    """
    transactions, accounts = (
        _read_current_rows(spark, data_dir, table) for table in (TRANSACTIONS, ACCOUNT)
    )
    observations = materialize(anomalies.build_observations(transactions, accounts))
    model = anomalies.AccountProfileModel(
        get_job_folder(spark, "habit_model", location)
    )
    model.fit(observations)
    needs_review = (F.col("anomaly_score") > review_above) | F.col("defect").isNotNull()
    return model.score(observations, were_fitted=True).withColumn(
        "needs_review", needs_review
    )


def anomaly_review_yield(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Evaluate anomaly scores against past fraud reviews to help choose a cost-effective review threshold."""
    return anomalies.evaluate_review_thresholds(
        transaction_anomaly_model(spark, data_dir, location),
        read_reviews(spark, data_dir),
    )


def _read_current_rows(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    return get_current_rows(read_log(spark, data_dir, table), table)
