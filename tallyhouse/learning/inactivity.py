"""Logistic regression model that predicts which accounts will have no transactions in the coming weeks.

The model is trained as of one horizon before the cutoff, where labels are already known, and then
applied at the cutoff. Records created at or after the cutoff never leak into features or training labels.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.instants import DAY, EPOCH, timestamp_literal, to_micros
from tallyhouse.operators.frames import cast_to, literal_rows
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.models import save_model

HORIZON = timedelta(days=30)

_RECENT_DAYS = (7, 30, 90)
_FEATURES = {
    **{f"log_last_{days}": f"ln(1 + last_{days})" for days in _RECENT_DAYS},
    "log_idle_days": "ln(1 + idle_days)",
    "log_daily_rate": "ln(past_transactions / (7 + known_days))",
    "log_overdue": "ln(1 + idle_days * past_transactions / (7 + known_days - idle_days))",
}


def build_account_features(
    transactions: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return features as of `cutoff` and the `went_inactive` label for each account with an earlier transaction."""
    created_at = F.col("created_at")
    days_ago = F.when(
        created_at < timestamp_literal(cutoff),
        (to_micros(cutoff - EPOCH) - F.unix_micros(created_at)) / to_micros(DAY),
    )
    return (
        transactions.where(
            F.col("account_id").isNotNull()
            & (created_at < timestamp_literal(cutoff + horizon))
        )
        .groupBy("account_id")
        .agg(
            F.count(days_ago).alias("past_transactions"),
            F.bool_and(days_ago.isNotNull()).alias("went_inactive"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            *(
                F.count_if(days_ago <= days).alias(f"last_{days}")
                for days in _RECENT_DAYS
            ),
        )
        .where("past_transactions > 0")
        .withColumns({name: F.expr(formula) for name, formula in _FEATURES.items()})
    )


def fit(
    transactions: DataFrame,
    cutoff: datetime,
    folder: Folder,
    horizon: timedelta = HORIZON,
) -> PipelineModel:
    """Train on account inactivity during the `horizon` before `cutoff` and save the model to `folder`."""
    column_types = dict.fromkeys(["went_inactive", *_FEATURES], "double")
    training_data = cast_to(
        build_account_features(transactions, cutoff - horizon, horizon), column_types
    )
    # Add one all-zero example per class so the fit stays defined when history is short or has only one class.
    prior = literal_rows(
        transactions.sparkSession,
        column_types,
        [[label] + [0] * len(_FEATURES) for label in (0, 1)],
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(
            labelCol="went_inactive", probabilityCol="odds", regParam=0.001, maxIter=50
        ),
    ]
    return save_model(
        Pipeline(stages=stages).fit(training_data.unionByName(prior)), folder
    )


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predict the inactivity `probability` for each row returned by `build_account_features`."""
    probability = vector_to_array(F.col("odds"))[1].alias("probability")
    return model.transform(features).select(
        "account_id", "past_transactions", "went_inactive", probability
    )
