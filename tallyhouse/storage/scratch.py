"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.storage.folders import Folder

log = logging.getLogger(__name__)

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. Local sessions fall back to a temporary folder removed on exit."""
    context = spark.sparkContext
    location = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    is_local = context.master.partition("[")[0] == "local"
    if not location:
        if not is_local:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            str(
                Folder(spark, Path(tempfile.gettempdir()).as_uri()).session_child(
                    "tallyhouse"
                )
            )
        )
        location = context.getCheckpointDir()
    folder = Folder(spark, location)
    if not is_local and str(folder).startswith("file:"):
        _warn_of_local_path(str(folder))
    return folder


@cache
def _warn_of_local_path(location: str) -> None:
    log.warning(
        "%s is a local path: it must be a mount that every executor shares", location
    )


def get_job_folder(
    spark: SparkSession, job_name: str, location: str | Folder | None = None
) -> Folder:
    """Return the folder for a job's tables: `location` if given, otherwise a new folder named after the job."""
    folder = (
        Folder(spark, location)
        if location
        else get_shared_folder(spark).new_child(job_name)
    )
    log.info("%s is kept in %s", job_name, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the files written by `materialize` within this context when it exits.

    Outside a scope, intermediate results remain until the application ends, so a stream would never clean them up.
    """
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to shared storage and read them back, passing `options` to the Parquet writer.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the Parquet
    copy also gives downstream steps column pruning and accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    root = get_shared_folder(spark)
    scope = _scope.get()
    folder = (
        scope.enter_context(root.temporary_child("scratch"))
        if scope
        else root.session_child("scratch")
    )
    rows.write.mode("append").options(**options).parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]
