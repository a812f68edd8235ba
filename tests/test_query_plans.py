"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bank import ACCOUNT, TRANSACTIONS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.latest import latest_by_key
from tallyhouse.operators.upsert import upsert
from tallyhouse.plans import queries as plans
from tallyhouse.plans.transform import run_transform
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.queries import get_module_queries
from tallyhouse.reports import queries as reports
from tallyhouse.sources import messages
from tallyhouse.sources.dataset import (
    read_landed_objects,
    read_log,
    read_logs,
    read_messages,
)
from tallyhouse.sources.landed_files import open_files
from tallyhouse.storage.tables import PRUNE_FROM_BYTES_CONF
from tallyhouse.streaming.replay import Inbox
from tests.made_up import at

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}
HUGE_METHOD_LIMIT = 8000


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_staging_partially_deduplicates_before_shuffle(spark, sample):
    steps = re.findall(
        r"Exchange|Partial|Final$",
        get_query_plan(plans.stg_account(spark, sample), "simple"),
        re.MULTILINE,
    )
    assert steps == ["Final", "Exchange", "Partial"]


def test_id_and_start_date_filters_are_pushed_down(spark, sample):
    assert "EqualTo(customer_id,18)" in get_query_plan(
        plans.customer_lookup(spark, sample)
    )
    assert "GreaterThanOrEqual(ts_ms," in get_query_plan(
        reports.money_flow_sliced(spark, sample)
    )


def test_report_prunes_unused_columns(spark, sample):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(reports.money_flow_monthly(spark, sample)),
    )
    assert re.findall(r"(\w+):", schema) == [
        "transaction_id",
        "run_type",
        "amount",
        "ts_ms",
        "landed_at",
        "file_row",
    ]


def test_upsert_does_not_reshuffle_staged_rows(spark, sample):
    log_df = read_log(spark, sample, TRANSACTIONS)
    merged_df = upsert(
        log_df.where("op = 'r'"),
        latest_by_key(log_df, TRANSACTIONS.key),
        [TRANSACTIONS.key],
    )
    assert get_query_plan(merged_df, "simple").count("Exchange") == 2


def test_transform_shuffles_full_transaction_rows_once(
    spark, configure, awkward_data, folder, monkeypatch
):
    configure({**NO_BROADCAST, PRUNE_FROM_BYTES_CONF: 0})
    warehouse = Warehouse(spark, folder)
    logs = read_logs(spark, awkward_data)
    written_dfs = []
    run_transform(warehouse, at(days=1), ["marts"], logs)
    monkeypatch.setattr(warehouse, "replace_fact", written_dfs.append)
    run_transform(warehouse, at(days=2), ["marts"], logs)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan := get_query_plan(*written_dfs)
    )
    assert (
        sum("amount" in columns or "new#" in columns for columns in shuffle_inputs) == 1
    )
    assert (
        sum("amount" in columns for columns in re.findall(r"ReadSchema: (.*)", plan))
        == 1
    )


def test_snapshot_merge_does_not_reshuffle_staged_rows(
    spark, configure, awkward_data, folder, monkeypatch
):
    configure(NO_BROADCAST)
    warehouse = Warehouse(spark, folder)
    merged_dfs = []
    current_df = latest_by_key(read_log(spark, awkward_data, ACCOUNT), ACCOUNT.key)
    warehouse.take_snapshot(ACCOUNT, current_df, at(days=1))
    monkeypatch.setattr(warehouse.snapshots[ACCOUNT], "merge", merged_dfs.append)
    warehouse.take_snapshot(ACCOUNT, current_df, at(days=2))
    assert get_query_plan(*merged_dfs, "simple").count("Exchange") == 2


def test_decode_parses_json_once_without_python_udf_or_shuffle(spark, sample):
    plan = get_query_plan(
        messages.flatten(
            messages.changes(messages.decode(read_messages(spark, sample)))
        )
    )
    assert plan.count("from_json(StructField(pair") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_load_codegen_stays_below_jit_huge_method_limit(spark, configure, awkward_data):
    configure({"spark.sql.adaptive.enabled": False})
    code = get_query_plan(
        open_files(read_landed_objects(spark, awkward_data)).records, "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < HUGE_METHOD_LIMIT
    )


def test_delivered_file_is_splittable_across_tasks(spark, configure, folder):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    Inbox(folder, {"text": "string"}).deliver(
        spark.range(0, 200_000, 1, 1).selectExpr("sha2(string(id), 512) AS text")
    )
    assert (
        spark.read.parquet(f"{folder}/*")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


@pytest.mark.parametrize("name", get_module_queries(reports))
def test_reports_force_broadcast_only_for_top_customers(
    spark, configure, small_sample, name
):
    configure(NO_BROADCAST)
    plan = get_query_plan(getattr(reports, name)(spark, small_sample), "simple")
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert plan.count("BroadcastExchange") == (name == "top_customers_by_volume")


def test_lookup_join_allows_aqe_skew_handling_unlike_plain_join(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 64,
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) AS n"
    )
    dimension_df = latest_by_key(skewed_df.selectExpr("key", "n AS ts_ms"), "key")

    def uses_skew_join(joined_df: DataFrame) -> bool:
        summary_df = joined_df.groupBy("key").agg(F.max("n"), F.max("ts_ms"))
        summary_df.collect()
        return "skew=true" in get_query_plan(summary_df)

    assert uses_skew_join(lookup_join(skewed_df, dimension_df, "key"))
    assert not uses_skew_join(skewed_df.join(dimension_df, "key", "left"))
