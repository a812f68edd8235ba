"""Transaction anomaly scoring against per-account behavioral profiles.

The score is the sum of three components, each a negative log-likelihood ratio:

- amount: how far the log amount is above the account's mean for that transaction type,
- timing: how rare that transaction type is for the account at this time of day,
- counterparty: a first transfer to a payee, from an account that has paid others but rarely adds new payees.

Profiles with little history are smoothed towards their peer group: all accounts of the same type. Profiles
are plain counts and sums, so fitting is one aggregation and leave-one-out scoring is a subtraction.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.instants import utc_hour
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.parallel import run_concurrently
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.tables import StoredTable

_DAY_PARTS = 6
_PEER_PRIOR_WEIGHT = 5.0
"""Weight of the peer group prior in an account's profile, as a pseudo-count of transactions."""
_MIN_VARIANCE = 0.01
_MAX_THRESHOLD = 20

_PROFILE_KEYS = ["account_id", "kind"]
_PEER_GROUP_KEYS = ["account_type", "kind"]
_PAYEE_KEYS = ["account_id", "payee_id"]
_STATS_COLUMNS = {
    "count": "bigint",
    "total": "double",
    "squares": "double",
    "by_day_part": "array<bigint>",
}
_ACCOUNT_STATS_COLUMNS = {
    **_STATS_COLUMNS,
    "payees": "bigint",
    "opening_payment_id": "bigint",
}


def build_observations(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build features for every current transaction, setting `defect` if it lacks an account or a positive amount."""
    invalid_reason = (
        F.when(F.isnull("account_id"), "no_account")
        .when(F.isnull("amount"), "no_amount")
        .when(F.col("amount") <= 0, "amount_not_positive")
    )
    return lookup_join(
        transactions, accounts.select("account_id", "account_type"), "account_id"
    ).select(
        "transaction_id",
        "account_id",
        "run_type",
        "amount",
        "created_at",
        F.coalesce("account_type", F.lit("")).alias("account_type"),
        F.coalesce("run_type", F.lit("")).alias("kind"),
        F.log("amount").alias("log_amount"),
        F.floor(utc_hour("created_at") * _DAY_PARTS / 24).cast("int").alias("day_part"),
        F.when(F.col("run_type") == "transfer", F.col("related_account_id")).alias(
            "payee_id"
        ),
        invalid_reason.alias("defect"),
    )


class AccountProfileModel:
    """Fitted account, peer group and payee profiles, stored as three tables in a directory."""

    def __init__(self, folder: Folder):
        self.habits = StoredTable(
            folder / "habits",
            {"account_id": "bigint", "kind": "string", **_ACCOUNT_STATS_COLUMNS},
        )
        self.peers = StoredTable(
            folder / "peers",
            {**dict.fromkeys(_PEER_GROUP_KEYS, "string"), **_STATS_COLUMNS},
        )
        self.payees = StoredTable(
            folder / "payees",
            dict.fromkeys([*_PAYEE_KEYS, "first_payment_id"], "bigint"),
        )

    def fit(self, observations: DataFrame) -> None:
        """Fit on the valid rows from `build_observations` and overwrite the stored profiles."""
        observations = observations.where("defect IS NULL")
        booking_order = F.struct(F.isnull("created_at"), "created_at", "transaction_id")
        first_payment = F.min_by(
            "transaction_id", F.when(F.isnotnull("payee_id"), booking_order)
        )
        payment_aggs = [
            F.count_distinct("payee_id").alias("payees"),
            first_payment.alias("opening_payment_id"),
        ]
        by_payee = observations.dropna(subset="payee_id").groupBy(*_PAYEE_KEYS)
        stats_aggs = [
            F.count("*").alias("count"),
            F.sum("log_amount").alias("total"),
            F.sum(F.col("log_amount") ** 2).alias("squares"),
            F.array(
                *(F.count_if(F.col("day_part") == part) for part in range(_DAY_PARTS))
            ).alias("by_day_part"),
        ]
        profiles_by_table = {
            self.habits: observations.groupBy(*_PROFILE_KEYS).agg(
                *stats_aggs, *payment_aggs
            ),
            self.peers: observations.groupBy(*_PEER_GROUP_KEYS).agg(*stats_aggs),
            self.payees: by_payee.agg(first_payment.alias("first_payment_id")),
        }
        run_concurrently(
            observations.sparkSession,
            [partial(table.replace, df) for table, df in profiles_by_table.items()],
        )

    def score(self, observations: DataFrame, were_fitted: bool = False) -> DataFrame:
        """Add the three component scores and their sum, `anomaly_score`.

        With `were_fitted`, each transaction is excluded from its account's profile (leave-one-out), so an
        outlier can't skew its own baseline. Rows with a `defect` are scored on the available features.
        """
        account_stats = self.habits.read().select(
            *_PROFILE_KEYS, F.struct(*_ACCOUNT_STATS_COLUMNS).alias("own")
        )
        peer_stats = self.peers.read().select(
            *_PEER_GROUP_KEYS, F.struct(*_STATS_COLUMNS).alias("peer")
        )
        joined = lookup_join(
            lookup_join(
                lookup_join(observations, account_stats, _PROFILE_KEYS),
                peer_stats,
                _PEER_GROUP_KEYS,
            ),
            self.payees.read(),
            _PAYEE_KEYS,
        )
        excluded_count = (F.lit(were_fitted) & F.isnull("defect")).cast("int")
        component_scores = {
            "amount_surprise": _amount_anomaly_score(excluded_count),
            "timing_surprise": _timing_anomaly_score(excluded_count),
            "counterparty_surprise": _counterparty_anomaly_score(excluded_count),
        }
        scored = joined.withColumns(
            {
                name: F.greatest(value, F.lit(0.0))
                for name, value in component_scores.items()
            }
        )
        total_score = F.expr(" + ".join(component_scores)).alias("anomaly_score")
        transaction_cols = (
            "transaction_id",
            "account_id",
            "run_type",
            "amount",
            "created_at",
        )
        return scored.select(
            *transaction_cols, *component_scores, total_score, "defect"
        )


def evaluate_review_thresholds(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review metrics for transactions scoring at or above each integer `threshold`, up to 20.

    Each transaction is labeled by its latest review with a non-null `is_fraud`. `precision` is the fraud rate
    among flagged transactions that were reviewed, and `recall` is the fraction of all known frauds flagged.
    """
    labels = latest_by_key(
        reviews.where("is_fraud IS NOT NULL"), "transaction_id", ["reviewed_at"]
    )
    threshold = (
        F.floor(F.least("anomaly_score", F.lit(_MAX_THRESHOLD)))
        .cast("int")
        .alias("threshold")
    )
    counts = {
        "flagged": F.count("*"),
        "reviewed": F.count("is_fraud"),
        "frauds": F.count_if("is_fraud"),
    }
    by_threshold = scored.join(labels, "transaction_id", "left").groupBy(threshold)
    cumulative_window = Window.orderBy(F.desc("threshold"))
    cumulative_counts = by_threshold.agg(
        *(count.alias(name) for name, count in counts.items())
    ).withColumns({name: F.sum(name).over(cumulative_window) for name in counts})
    total_frauds = F.max("frauds").over(Window.partitionBy())
    return cumulative_counts.withColumns(
        {
            "precision": F.try_divide("frauds", "reviewed"),
            "recall": F.try_divide("frauds", total_frauds),
        }
    )


def _smoothed_mean(
    account_sum: Column, peer_mean: Column, excluded_count: Column
) -> Column:
    """Return the mean over the account's other transactions, smoothed towards the peer group mean."""
    return (account_sum + _PEER_PRIOR_WEIGHT * peer_mean) / (
        F.zeroifnull("own.count") - excluded_count + _PEER_PRIOR_WEIGHT
    )


def _amount_anomaly_score(excluded_count: Column) -> Column:
    log_amount = F.col("log_amount")
    mean, mean_square = (
        _smoothed_mean(
            F.zeroifnull(f"own.{stat}") - excluded_count * term,
            F.col(f"peer.{stat}") / F.col("peer.count"),
            excluded_count,
        )
        for stat, term in (("total", log_amount), ("squares", log_amount**2))
    )
    return F.when(
        log_amount > mean,
        (log_amount - mean) ** 2
        / (2 * F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))),
    )


def _timing_anomaly_score(excluded_count: Column) -> Column:
    account_count, peer_count = (
        F.get(f"{profile}.by_day_part", F.col("day_part"))
        for profile in ("own", "peer")
    )
    peer_share = (peer_count + 1) / (F.col("peer.count") + _DAY_PARTS)
    return -F.log(
        _smoothed_mean(
            F.zeroifnull(account_count) - excluded_count, peer_share, excluded_count
        )
        * _DAY_PARTS
    )


def _counterparty_anomaly_score(excluded_count: Column) -> Column:
    is_new_payee = F.col("payee_id").isNotNull() & F.expr(
        "coalesce(first_payment_id = transaction_id, true)"
    )
    payee_count, transfer_count = (
        F.zeroifnull(f"own.{stat}") - excluded_count + 1 for stat in ("payees", "count")
    )
    return F.when(
        is_new_payee & F.expr("NOT own.opening_payment_id <=> transaction_id"),
        -F.log(payee_count / transfer_count),
    )
