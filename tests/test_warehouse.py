from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from ledgerspark.scratch import CHECKPOINT_SETTING, ScratchDir, get_checkpoint_dir
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import PRODUCTS, SNAPSHOTS
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    create_dataframe,
    stopping_after,
    write_parquet,
)

FIRST, SECOND, THIRD = (date(2018, 1, day) for day in (1, 2, 3))
EXISTING_ROWS = [(FIRST, 1, 5, 10), (SECOND, 1, 5, 20), (THIRD, 1, 5, 30)]


@pytest.fixture(params=["written", "adopted"])
def filled(request, warehouse, tmp_path):
    if request.param == "written":
        warehouse.replace(
            SNAPSHOTS, create_dataframe(warehouse.spark, SNAPSHOTS, EXISTING_ROWS)
        )
    else:
        write_parquet(tmp_path / "snapshots.parquet", SNAPSHOTS, EXISTING_ROWS)
        warehouse.create(SNAPSHOTS, adopt=str(tmp_path / "snapshots.parquet"))
    return warehouse


def test_new_table_is_empty_with_declared_schema(warehouse):
    cloned_table = SNAPSHOTS.clone("copy")
    warehouse.create(cloned_table)
    assert warehouse.exists(cloned_table) and not warehouse.exists(SNAPSHOTS)
    assert warehouse.read(cloned_table).isEmpty()
    assert warehouse.read(cloned_table).dtypes == [
        (field.name, field.type) for field in SNAPSHOTS.fields
    ]


def test_read_raises_for_missing_table(warehouse):
    with pytest.raises(FileNotFoundError, match="no table ft_balance_f"):
        warehouse.read(SNAPSHOTS)


def test_create_preserves_rows_of_existing_table(spark, filled):
    filled.create(SNAPSHOTS)
    assert_rows_equal(Warehouse(spark, filled.root).read(SNAPSHOTS), EXISTING_ROWS)


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, filled):
    assert (
        filled.replace_days(
            SNAPSHOTS,
            create_dataframe(spark, SNAPSHOTS, [(FIRST, 2, 5, 11)]),
            [FIRST, SECOND],
        )
        == 1
    )
    assert_rows_equal(filled.read(SNAPSHOTS), [(FIRST, 2, 5, 11), EXISTING_ROWS[2]])
    assert_rows_equal(filled.read(SNAPSHOTS, [SECOND, THIRD]), [EXISTING_ROWS[2]])
    assert filled.filled_days(SNAPSHOTS) == {FIRST, SECOND}


def test_replace_days_rejects_rows_outside_target_partitions(spark, filled):
    with pytest.raises(ValueError, match="2018-01-02"):
        filled.replace_days(
            SNAPSHOTS, create_dataframe(spark, SNAPSHOTS, EXISTING_ROWS[:2]), [FIRST]
        )
    assert_rows_equal(filled.read(SNAPSHOTS), EXISTING_ROWS)


def test_upsert_rewrites_only_affected_partitions(spark, filled):
    unaffected_files = filled.read(SNAPSHOTS, [SECOND, THIRD]).inputFiles()
    filled.upsert(
        SNAPSHOTS,
        create_dataframe(spark, SNAPSHOTS, [(FIRST, 1, None, 12)]).drop("currency_rk"),
    )
    assert_rows_equal(filled.read(SNAPSHOTS), [(FIRST, 1, 5, 12), *EXISTING_ROWS[1:]])
    assert filled.read(SNAPSHOTS, [SECOND, THIRD]).inputFiles() == unaffected_files


def test_append_commits_rows_and_progress_atomically(spark, filled):
    batch_df = create_dataframe(spark, SNAPSHOTS, [(FIRST, 2, 5, 1)])
    with pytest.raises(SimulatedCrash), stopping_after(0):
        filled.append(SNAPSHOTS, batch_df, {"batch": 3})
    assert (filled.read(SNAPSHOTS).count(), filled.progress(SNAPSHOTS)) == (3, {})
    filled.append(SNAPSHOTS, batch_df, {"batch": 3})
    assert (filled.read(SNAPSHOTS).count(), filled.progress(SNAPSHOTS)) == (
        4,
        {"batch": 3},
    )
    assert len(filled.unused_folders(SNAPSHOTS)) == 1


@pytest.mark.parametrize(
    "table", [SNAPSHOTS, SNAPSHOTS.clone("unpartitioned")], ids=lambda table: table.name
)
@patch("ledgerspark.sources.warehouse.MAX_APPENDS", 2)
def test_repeated_appends_are_compacted(spark, warehouse, table):
    rows = [(FIRST, account, 5, 1) for account in range(5)]
    for row in rows:
        warehouse.append(
            table, create_dataframe(spark, table, [row]), {"batch": row[1]}
        )
    assert_rows_equal(warehouse.read(table), rows)
    assert len({Path(file).parent for file in warehouse.read(table).inputFiles()}) <= 2
    assert warehouse.progress(table) == {"batch": 4}


def test_replace_from_same_table_preserves_reader_snapshot(filled):
    original_df = filled.read(SNAPSHOTS)
    filled.replace(SNAPSHOTS, original_df.filter("balance_out > 15"))
    assert_rows_equal(filled.read(SNAPSHOTS), EXISTING_ROWS[1:])
    assert_rows_equal(original_df, EXISTING_ROWS)


def test_failed_write_preserves_existing_rows(filled):
    failing_df = filled.read(SNAPSHOTS).withColumn(
        "balance_out", expr("1 / (balance_out - 30)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        filled.replace(SNAPSHOTS, failing_df)
    assert_rows_equal(filled.read(SNAPSHOTS), EXISTING_ROWS)


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    def commit_concurrent_write(_):
        warehouse.replace(PRODUCTS, create_dataframe(spark, PRODUCTS, [(2,)]))

    with pytest.raises(FileExistsError):
        warehouse.replace(
            PRODUCTS,
            create_dataframe(spark, PRODUCTS, [(1,)]),
            verify=commit_concurrent_write,
        )
    assert_rows_equal(warehouse.read(PRODUCTS).select("product_rk"), [(2,)])


def test_run_log_records_successes_failures_and_interruptions(warehouse):
    with warehouse.log.run("JOB", part=1) as run:
        assert warehouse.log.history("JOB").first().status == "STARTED"
        run.rows_loaded = 7
    with pytest.raises(KeyError), warehouse.log.run("JOB") as run:
        run.rows_loaded = 8
        raise KeyError("счёт")
    with pytest.raises(KeyboardInterrupt), warehouse.log.run("JOB"):
        raise KeyboardInterrupt
    warehouse.log.skip("OTHER")

    interrupted, failed, succeeded = warehouse.log.history("JOB").collect()
    assert (interrupted.recency, interrupted.status, interrupted.end_time) == (
        1,
        "STARTED",
        None,
    )
    assert (failed.status, failed.rows_loaded, failed.error_message) == (
        "ERROR",
        0,
        "'счёт'",
    )
    assert (succeeded.status, succeeded.rows_loaded, succeeded.details) == (
        "SUCCESS",
        7,
        {"part": "1"},
    )
    assert succeeded.start_time < succeeded.end_time <= failed.start_time
    assert succeeded.log_id < failed.log_id < interrupted.log_id


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    sibling_dir = Path(urlparse(ScratchDir(spark).folder).path)
    with ScratchDir(spark) as scratch:
        scratch_dir = Path(urlparse(scratch.folder).path)
        assert scratch.save(spark.range(5)).count() == 5
        assert scratch_dir.parent == Path(urlparse(get_checkpoint_dir(spark)).path)
    assert sibling_dir.exists() and not scratch_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "hdfs:///checkpoints"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///checkpoints"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=cluster_context, conf={}))
