"""Tests that the models are evaluated on held-out data without data leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, TRANSACTIONS
from tallyhouse.functions.instants import timestamp_literal, utc_midnight
from tallyhouse.learning import forecast, inactivity, queries, segments
from tallyhouse.plans.staging import get_current_rows
from tallyhouse.sources.dataset import read_log
from tallyhouse.storage.models import load_model
from tests.comparing import query_reference_rows, rows_of
from tests.made_up import at, make_change, write_data_folder, naive


def read_current_transactions(spark, data_dir: str):
    return get_current_rows(read_log(spark, data_dir, TRANSACTIONS), TRANSACTIONS)


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, large_sample, folder
):
    segmented_df = queries.customer_segments(spark, large_sample, str(folder))
    customers = segmented_df.toPandas()
    features = np.log(customers[["transactions", "mean_amount"]]).join(
        customers[["deposit_share", "transfer_share"]]
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert distances[customers.index, customers.segment].sum() <= 0.55 * scaled.size
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.9

    low_activity_df = segmented_df.where("transactions < 3")
    assert rows_of(
        segments.assign_segments(load_model(folder), low_activity_df.drop("segment"))
    ) == rows_of(low_activity_df)


def test_single_customer_is_assigned_a_segment(spark, tmp_path):
    cases = [
        ("deposit", "10.00"),
        ("transfer", "20.00"),
        ("transfer", "0.00"),
        ("Deposit", "99.00"),
    ]
    rows = [
        make_change(TRANSACTIONS, n, run_type=run_type, amount=amount)
        for n, (run_type, amount) in enumerate(cases)
    ]
    data_dir = write_data_folder(
        tmp_path, account=[make_change(ACCOUNT, 1)], transactions=rows + rows
    )
    assert rows_of(queries.customer_segments(spark, data_dir)) == [
        ("1", 2, 15.0, 0.5, 0.5, 0)
    ]


def test_inactivity_model_auc_and_calibration_on_month_after_cutoff(
    spark, large_sample
):
    accounts = queries.account_inactivity_model(spark, large_sample).toPandas()
    assert compute_roc_auc(accounts.probability, accounts.went_inactive) >= 0.72
    assert accounts.probability.mean() == pytest.approx(
        accounts.went_inactive.mean(), abs=0.15
    )


def test_post_cutoff_transactions_affect_label_but_not_probability(
    spark, awkward_data, folder
):
    cutoff = queries.INACTIVITY_CUTOFF
    transactions = read_current_transactions(spark, awkward_data)
    full_scores, pre_cutoff_scores = (
        rows_of(
            inactivity.score(
                inactivity.fit(df, cutoff, folder),
                inactivity.build_account_features(df, cutoff),
            )
        )
        for df in (
            transactions,
            transactions.where(F.col("created_at") < timestamp_literal(cutoff)),
        )
    )
    assert [row[-1] for row in full_scores] == pytest.approx(
        [row[-1] for row in pre_cutoff_scores], abs=1e-9
    )

    predicate = "account_id IS NOT NULL AND created_at IS NOT NULL"
    reference_rows = query_reference_rows(
        "stg_transactions", awkward_data, "account_id::BIGINT, created_at", predicate
    )
    prior_counts = Counter(
        account for account, time in reference_rows if time < naive(cutoff)
    )
    active = {
        account
        for account, time in reference_rows
        if timedelta(0) <= time - naive(cutoff) < inactivity.HORIZON
    }
    assert [row[:-1] for row in full_scores] == [
        (account, prior_counts[account], account not in active)
        for account in prior_counts
    ]


def test_forecast_beats_four_week_mean_baseline(spark, large_sample):
    volumes = Counter()
    columns = "created_at::DATE, transaction_type, amount"
    for day, transaction_type, amount in query_reference_rows(
        "stg_transactions", large_sample, columns, "amount IS NOT NULL"
    ):
        volumes[day, transaction_type] += amount
    held_out = rows_of(queries.money_flow_forecast(spark, large_sample))
    assert [actual for _, _, actual, _ in held_out] == [
        volumes[row[:2]] for row in held_out
    ]

    baseline_days = [held_out[0][0] - timedelta(days=lag) for lag in range(1, 29)]
    baseline_error = sum(
        abs(actual - sum(volumes[day, kind] for day in baseline_days) / 28)
        for _, kind, actual, _ in held_out
    )
    assert (
        sum(abs(float(actual) - predicted) for _, _, actual, predicted in held_out)
        < baseline_error
    )


@pytest.mark.parametrize("data_dir", ["awkward_data", "sample"], indirect=True)
def test_held_out_amounts_do_not_leak_into_forecast(spark, data_dir):
    transactions = read_current_transactions(spark, data_dir)
    baseline = rows_of(forecast.backtest(transactions).drop("actual_volume"))
    is_held_out = F.col("created_at") >= timestamp_literal(
        utc_midnight(baseline[0][0].isoformat())
    )
    inflated_df = transactions.withColumn(
        "amount", F.col("amount") * F.when(is_held_out, 50).otherwise(1)
    )
    assert rows_of(forecast.backtest(inflated_df).drop("actual_volume")) == baseline
    assert len(baseline) == 42
    assert all(0 <= predicted < float("inf") for *_, predicted in baseline)


def test_old_transactions_affect_forecast(spark, sample):
    transactions = read_current_transactions(spark, sample)
    is_old = F.col("created_at") < timestamp_literal(utc_midnight("2025-01-20"))
    inflated_df = transactions.withColumn(
        "amount", F.col("amount") * F.when(is_old, 3).otherwise(1)
    )
    assert rows_of(forecast.backtest(inflated_df)) != rows_of(
        forecast.backtest(transactions)
    )


def test_new_payee_raises_score_and_invalid_rows_need_review(spark, tmp_path):
    def make_transfer(
        transaction_id: int, day: int, payee: int = 50, **overrides
    ) -> dict:
        return make_change(
            TRANSACTIONS,
            transaction_id,
            at(days=day),
            run_type="transfer",
            related_account_id=payee,
            **overrides,
        )

    invalid_rows = [
        make_transfer(3, 9, amount="-9000.00"),
        make_transfer(4, 9, amount=None),
        make_transfer(5, 9, account_id=None),
    ]
    rows = [
        *(make_transfer(100 + day, day) for day in range(40)),
        make_transfer(2, 50, 51),
        make_transfer(1, 51, 51),
        *invalid_rows,
    ]
    scored_df = queries.transaction_anomaly_model(
        spark, write_data_folder(tmp_path, transactions=rows)
    )
    columns = ("transaction_id", "counterparty_surprise > 2", "defect", "needs_review")
    assert scored_df.count() == len(rows)
    assert rows_of(scored_df, *columns)[:5] == [
        (1, False, None, False),
        (2, True, None, False),
        (3, False, "amount_not_positive", True),
        (4, False, "no_amount", True),
        (5, False, "no_account", True),
    ]


def test_high_scores_are_mostly_confirmed_frauds(spark, large_sample):
    by_threshold = {
        row.threshold: row
        for row in queries.anomaly_review_yield(spark, large_sample).collect()
    }
    baseline = by_threshold[0]
    high_score = by_threshold[6]
    assert (baseline.flagged, baseline.recall) == (
        len(query_reference_rows("stg_transactions", large_sample, "1")),
        1,
    )
    assert high_score.precision > max(0.5, 3 * baseline.precision)
    assert high_score.recall > 5 * high_score.flagged / baseline.flagged


def test_deviations_from_account_baseline_score_highest(spark, tmp_path):
    rng = random.Random(5)
    profiles = {1: (20, 10), 2: (5000, 2)}

    def make_transfer(
        transaction_id: int,
        account: int,
        typical_amount: int,
        hour: int,
        payee: int = 50,
    ) -> dict:
        amount = f"{typical_amount * rng.uniform(0.8, 1.2):.2f}"
        fields = {
            "account_id": account,
            "run_type": "transfer",
            "amount": amount,
            "related_account_id": payee,
        }
        return make_change(
            TRANSACTIONS,
            transaction_id,
            at(days=transaction_id % 90, hours=hour),
            **fields,
        )

    normal = [
        make_transfer(100 * account + n, account, *profile)
        for account, profile in profiles.items()
        for n in range(80)
    ]
    # Synthetic frauds on account 1, each of which would be normal for account 2 or harmless in isolation.
    anomalies = [
        make_transfer(1, 1, 5000, 10),
        make_transfer(2, 1, 20, 2),
        make_transfer(3, 1, 20, 10, 51),
        make_transfer(4, 1, 900, 2, 52),
    ]
    edge_cases = [
        make_change(TRANSACTIONS, 5, run_type=None, created_at=None),
        make_change(TRANSACTIONS, 6, amount="0.00"),
    ]
    data_dir = write_data_folder(
        tmp_path,
        account=[make_change(ACCOUNT, 1)],
        transactions=normal + anomalies + edge_cases + anomalies,
    )

    scored = (
        queries.transaction_anomaly_model(spark, data_dir)
        .toPandas()
        .set_index("transaction_id")
    )
    assert len(scored) == len(normal + anomalies + edge_cases)
    assert set(scored.anomaly_score.nlargest(4).index) == {1, 2, 3, 4}
    assert set(scored.index[scored.needs_review]) == {1, 4, 6}
    top_contributors = scored.filter(like="_surprise").loc[[1, 2, 3]].idxmax(axis=1)
    assert list(top_contributors) == [
        "amount_surprise",
        "timing_surprise",
        "counterparty_surprise",
    ]
