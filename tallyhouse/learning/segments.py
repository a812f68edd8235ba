"""Customer segmentation using k-means on transaction count, mean amount and type mix."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import TRANSACTION_TYPES
from tallyhouse.parallel import run_concurrently
from tallyhouse.plans.marts import Marts
from tallyhouse.reports.star import activity_by_account
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.models import save_model


def build_customer_features(marts: Marts) -> DataFrame:
    """Return the count, mean amount and type shares of each customer's positive, known-type transactions."""
    valid_transactions = marts.fact.where(
        (F.col("amount") > 0) & F.col("transaction_type").isin(*TRANSACTION_TYPES)
    )
    count = F.sum("transactions")
    type_shares = [
        (
            F.expr(f"sum(IF(transaction_type = '{name}', transactions, 0))") / count
        ).alias(f"{name}_share")
        for name in ("deposit", "transfer")
    ]
    return (
        activity_by_account(marts._replace(fact=valid_transactions), "transaction_type")
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            count.alias("transactions"),
            (F.sum("volume").cast("double") / count).alias("mean_amount"),
            *type_shares,
        )
    )


def fit(
    customers: DataFrame, folder: Folder, num_segments: int = 4, num_restarts: int = 4
) -> PipelineModel:
    """Fit a scaler and one k-means model per seed, then save the scaler and lowest-cost model to `folder`."""
    preprocessor = Pipeline(
        stages=[
            SQLTransformer(
                statement="SELECT *, ln(transactions) AS log_count, ln(mean_amount) AS log_amount FROM __THIS__"
            ),
            VectorAssembler(
                inputCols=[
                    "log_count",
                    "log_amount",
                    "deposit_share",
                    "transfer_share",
                ],
                outputCol="raw",
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        ]
    ).fit(customers)
    features = preprocessor.transform(customers).select("features")
    # The block solver fails when there are fewer distinct customers than segments.
    k_means = partial(
        KMeans,
        k=num_segments,
        maxIter=40,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, features) for seed in range(num_restarts)
    ]
    best_model = min(
        run_concurrently(customers.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return save_model(PipelineModel([*preprocessor.stages, best_model]), folder)


def assign_segments(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Add the nearest `segment` to rows from `build_customer_features`, including customers unseen in training."""
    return model.transform(customers).select(*customers.columns, "segment")
