"""Helpers for building, casting and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.bank import Columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_to(df: DataFrame, schema: Columns) -> DataFrame:
    """Select exactly the columns in `schema` and cast them to its types."""
    return df.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items())
    )


def pad_to(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast columns like `cast_to`, filling missing columns with null."""
    existing_columns = set(df.columns)
    sources = {name: name if name in existing_columns else "NULL" for name in schema}
    return df.selectExpr(
        *(
            f"CAST({sources[name]} AS {sql_type}) AS {name}"
            for name, sql_type in schema.items()
        )
    )


def no_rows(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.sql(empty_relation_sql(schema))


def empty_relation_sql(schema: Columns) -> str:
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return f"SELECT {null_columns} WHERE false"


def literal_rows(
    spark: SparkSession, schema: Columns, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding the Python workers that `createDataFrame` starts."""
    structs = [
        F.struct(
            *(
                F.lit(value).cast(schema[name]).alias(name)
                for name, value in zip(schema, row)
            )
        )
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that later filters don't re-evaluate these columns' expensive expressions.

    Catalyst pushes a filter below a projection by inlining the projected expressions, once per reference.
    It can't push a filter below a generator, so the columns are passed through a single-row generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Call `mapInArrow` with the output schema given as an Arrow schema."""
    return df.mapInArrow(func, from_arrow_schema(schema))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition a scan round-robin across the cluster, for per-row work that far outweighs the shuffle cost.

    Input splits can be unbalanced, because all rows of a Parquet row group land in the same split.
    """
    return df.repartition(
        max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has fewer splits than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
