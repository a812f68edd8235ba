"""Tests for stored tables and materialized intermediate results."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from tallyhouse.operators.upsert import diff_rows
from tallyhouse.parallel import run_concurrently
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.pruning import build_range_filter
from tallyhouse.storage.scratch import materialize, scratch_scope, get_shared_folder
from tallyhouse.storage.tables import PRUNE_FROM_BYTES_CONF, StoredTable
from tests.comparing import rows_of
from tests.made_up import make_failing_df, make_df

COLUMNS = {"id": "bigint", "value": "string"}


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, COLUMNS, pairs)


@pytest.fixture
def table(folder) -> StoredTable:
    return StoredTable(folder, COLUMNS, ["id"])


def test_merge_upserts_and_deletes_by_key(table, rows):
    table.replace(rows((None, "no key"), (1, "kept"), (2, "old"), (3, "deleted")))
    table.merge(rows((None, "still no key"), (2, "newer"), (4, "added")))
    changes_df = rows((2, "newest"), (3, None))
    table.merge(changes_df, delete_when=changes_df.value.isNull())
    assert rows_of(table.read()) == [
        (None, "still no key"),
        (1, "kept"),
        (2, "newest"),
        (4, "added"),
    ]
    assert rows_of(table.matching(changes_df.select("id"), before=2)) == [
        (2, "newer"),
        (3, "deleted"),
    ]


def test_version_is_written_only_once(table, rows):
    table.merge(rows((1, "first attempt")), version=0)
    table.merge(rows((1, "replay"), (2, "replay")), version=0)
    assert rows_of(table.read()) == [(1, "first attempt")]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.union(rows((2, "new"))))
    assert rows_of(diff_rows(snapshot_df, table.read(), ["id"], "gone")) == [
        (2, "new", False)
    ]


def test_failed_write_leaves_table_and_files_unchanged(table, rows, tmp_path):
    table.replace(rows((1, "old")))
    files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(table.read()))
    assert rows_of(table.read()) == [(1, "old")]
    assert set(tmp_path.rglob("*")) == files


def test_compaction_preserves_rows_and_supersedes_old_folders(folder, rows):
    table = StoredTable(folder, COLUMNS, ["id"], compact_after=2)
    for version in range(4):
        table.merge(rows((version % 3, f"from {version}")))
    assert rows_of(table.read()) == [(0, "from 3"), (1, "from 1"), (2, "from 2")]
    assert len(table.live_folders()) == 2
    assert len(table.superseded_folders()) == 3
    assert not set(table.superseded_folders()) & set(table.live_folders())


def test_small_deltas_do_not_trigger_compaction_of_large_table(spark, folder, rows):
    table = StoredTable(folder, COLUMNS, ["id"], compact_after=1)
    table.replace(spark.range(5000).selectExpr("id", "md5(string(id)) AS value"))
    table.merge(rows((1, "changed")))
    assert len(table.live_folders()) == 2


@pytest.mark.parametrize(
    "value",
    [
        "id",
        "string(id)",
        "'x' || id",
        "timestamp_seconds(id)",
        "date_from_unix_date(id)",
    ],
)
def test_range_filter_covers_all_lookup_values(spark, value):
    source_df = spark.range(-500, 9000).selectExpr(
        f"IF(id = 7, NULL, {value}) AS value", "id"
    )
    lookup_df = source_df.where("id IN (-3, 7, 99, 100) OR id > 8900")
    assert (
        lookup_df.where(build_range_filter(lookup_df, "value")).count()
        == lookup_df.count()
    )
    assert source_df.where(build_range_filter(lookup_df.limit(0), "value")).isEmpty()


def test_state_scan_is_pruned_despite_outlier_key_in_batch(spark, configure, table):
    configure({PRUNE_FROM_BYTES_CONF: 0, "spark.sql.adaptive.enabled": False})
    table.replace(spark.range(0, 1_000_000, 1, 4).selectExpr("id", "'stored' AS value"))
    matched_df = table.matching(
        spark.range(999_900, 1_000_100).union(spark.range(3, 4))
    )
    assert len(matched_df.collect()) == 101
    leaves = matched_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 50_000
    )


def test_truncate_keeps_table_and_drop_removes_it(table, rows):
    table.replace(rows((1, "old")))
    table.truncate()
    assert table.exists()
    assert (table.read().count(), dict(table.read().dtypes)) == (0, COLUMNS)
    table.merge(rows((2, "later")))
    table.drop()
    assert not table.exists()
    assert table.read().isEmpty()


def test_publish_does_not_overwrite_existing_entry(folder):
    (folder / "taken/theirs").create()
    with pytest.raises(FileExistsError), folder.publish("taken") as staging_folder:
        (staging_folder / "ours").create()
    assert (folder / "taken").names() == ["theirs"]


def test_scratch_scope_removes_only_its_own_results_from_shared_folder(spark, rows):
    unscoped_df = materialize(rows((1, "outside")))
    with scratch_scope():
        (scoped_df,) = run_concurrently(
            spark, [lambda: materialize(rows((2, "in a thread")))]
        )
        files = [Folder(spark, file) for file in scoped_df.inputFiles()]
        assert all(
            file.exists() and str(file).startswith(str(get_shared_folder(spark)))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert rows_of(unscoped_df) == [(1, "outside")]


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_concurrent_actions_all_finish_before_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
