"""Tests that streaming matches batch results despite out-of-order rows, multiple files and crashes at any commit."""

from __future__ import annotations

import shutil
from functools import partial
from itertools import takewhile
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import tables
from ledgerspark.operators.skew import MIN_ROWS_SETTING, get_shuffle_partitions
from ledgerspark.queries import streams
from ledgerspark.queries.common import MONTH, QUARTER
from ledgerspark.queries.sql import read_sql
from ledgerspark.scratch import ScratchDir
from ledgerspark.sources.feeds import POSTING_FEED, SNAPSHOT_FEED
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import continuity, postings, records
from ledgerspark.streaming.batches import StreamSource
from tests.awkward_bank import generate_edge_case_data
from tests.support import (
    register_tables,
    assert_matches_duckdb,
    assert_rows_equal,
    create_dataframe,
    max_partition_size,
    run_sql,
    run_with_crashes,
    saved_plans,
    settings,
    write_parquet,
    write_tables,
)

BANK = generate_edge_case_data(seed=2)
STREAMS = {
    "stream_account_turnover": (
        postings.keep_turnover_current,
        tables.POSTINGS,
        tables.TURNOVER_MART,
    ),
    "stream_account_balances": (
        partial(postings.keep_balances_current, period=QUARTER),
        tables.POSTINGS,
        tables.CURRENT_BALANCES,
    ),
    "stream_posting_dedup": (
        postings.keep_postings_distinct,
        tables.POSTINGS,
        tables.DISTINCT_POSTINGS,
    ),
    "stream_arrival_monitor": (
        postings.monitor_arrivals,
        tables.POSTINGS,
        tables.HOURLY_ARRIVALS,
    ),
    "stream_continuity_breaks": (
        continuity.keep_breaks_current,
        tables.DAILY_BALANCES,
        tables.CURRENT_BREAKS,
    ),
}


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "data", BANK)


@pytest.fixture
def play(warehouse, data_dir, tmp_path):
    """Return a function that streams a table in two file groups. The second includes an empty file and a tiny one."""

    def run_stream(start_stream, source):
        register_tables(warehouse, data_dir)
        rows, input_dir = BANK[source], tmp_path / "inbox"
        midpoint = len(rows) // 2
        for file_group in (
            {"a": rows[:midpoint]},
            {"b": rows[midpoint:-3], "c": [], "d": rows[-3:]},
        ):
            for file_name, file_rows in file_group.items():
                write_parquet(input_dir / f"{file_name}.parquet", source, file_rows)
            assert run_with_crashes(
                lambda: start_stream(
                    warehouse, StreamSource(str(input_dir), files_per_batch=1)
                ).awaitTermination()
            )

    return run_stream


@pytest.mark.parametrize("name", STREAMS)
@pytest.mark.usefixtures("small_hot_keys")
def test_stream_equals_batch(warehouse, data_dir, play, name):
    start_stream, source, target = STREAMS[name]
    play(start_stream, source)
    assert_matches_duckdb(warehouse.read(target).drop("month"), data_dir, name)


def test_upserts_by_sequence_number_and_quarantines_invalid_records_once(
    warehouse, data_dir, play
):
    play(
        partial(records.upsert_arriving_records, feed=SNAPSHOT_FEED),
        tables.FEED_RECORDS,
    )
    assert_matches_duckdb(
        warehouse.read(tables.SNAPSHOTS), data_dir, "stream_balance_upsert"
    )
    columns, invalid_rows = run_sql(
        data_dir, f"from ({read_sql('feed_bad_records')}) where feed = 'ft_balance_f'"
    )
    assert invalid_rows
    assert_rows_equal(warehouse.read(tables.QUARANTINE).select(*columns), invalid_rows)


def test_full_reload_feed_cannot_be_streamed(warehouse, tmp_path):
    with pytest.raises(ValueError, match="record by record"):
        records.upsert_arriving_records(
            warehouse, StreamSource(str(tmp_path)), POSTING_FEED
        )


def test_stream_with_missing_checkpoint_fails_instead_of_skipping_files(
    spark, warehouse, tmp_path
):
    warehouse.replace(
        tables.DISTINCT_POSTINGS,
        create_dataframe(spark, tables.DISTINCT_POSTINGS, []),
        {"distinct_postings": 5},
    )
    write_parquet(
        tmp_path / "inbox" / "a.parquet", tables.POSTINGS, [("2018-01-01", 1, 2)]
    )
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        postings.keep_postings_distinct(
            warehouse, StreamSource(str(tmp_path / "inbox"))
        ).awaitTermination()


@pytest.mark.parametrize(
    "name",
    [*sorted(STREAMS.keys() - {"stream_arrival_monitor"}), "stream_balance_upsert"],
)
def test_detects_checkpoint_loss_after_single_batch(
    spark, warehouse, data_dir, tmp_path, name
):
    upsert_spec = (
        partial(records.upsert_arriving_records, feed=SNAPSHOT_FEED),
        tables.FEED_RECORDS,
    )
    start_stream, source, *_ = STREAMS.get(name, upsert_spec)
    register_tables(warehouse, data_dir)
    stream_source = StreamSource(str(tmp_path / "inbox"))
    write_parquet(tmp_path / "inbox" / "a.parquet", source, BANK[source][::2])
    start_stream(warehouse, stream_source).awaitTermination()

    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("streams"),
    )
    write_parquet(tmp_path / "inbox" / "b.parquet", source, BANK[source][1::2])
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        start_stream(
            Warehouse(spark, str(tmp_path / "restored")), stream_source
        ).awaitTermination()


@pytest.mark.parametrize(
    "name",
    ["stream_account_turnover", "stream_account_balances", "stream_posting_dedup"],
)
def test_late_postings_rewrite_only_affected_files(spark, warehouse, tmp_path, name):
    start_stream, _, target = STREAMS[name]
    initial_rows = [
        ("2018-01-01", account, account + 1, 5, 5) for account in range(200)
    ]
    late_rows = [initial_rows[7], ("2018-01-01", 300, 301, 1, 1)]
    accounts = [
        ("2018-01-01", "2018-12-31", account, "11111", "А", 1, "643")
        for account in range(200)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {tables.POSTINGS: initial_rows + late_rows, tables.ACCOUNTS: accounts},
    )
    register_tables(warehouse, data_dir)
    file_sets = []
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        for batch_id, batch_rows in enumerate((initial_rows, late_rows)):
            write_parquet(
                tmp_path / "inbox" / f"{batch_id}.parquet", tables.POSTINGS, batch_rows
            )
            start_stream(
                warehouse, StreamSource(str(tmp_path / "inbox"))
            ).awaitTermination()
            file_sets.append(set(warehouse.read(target).inputFiles()))
    superseded_files = [
        entry
        for entry in warehouse.unused_folders(target)
        if entry.endswith(".parquet")
    ]
    assert (
        len(file_sets[0]) >= 20
        and 1 <= len(file_sets[0] - file_sets[1]) == len(superseded_files) <= 2
    )
    assert_matches_duckdb(warehouse.read(target), data_dir, name)


def test_stream_query_on_warehouse_requires_arrivals_dir(spark, warehouse, data_dir):
    register_tables(warehouse, data_dir)
    with pytest.raises(ValueError, match="arrivals_dir"):
        streams.stream_account_turnover(spark, warehouse.root)
    turnover = streams.stream_account_turnover(
        spark, warehouse.root, arrivals_dir=f"{data_dir}/ft_posting_f.parquet"
    )
    assert_matches_duckdb(turnover, data_dir, "stream_account_turnover")


def test_balance_stream_rejects_restart_with_different_period(
    warehouse, data_dir, tmp_path
):
    register_tables(warehouse, data_dir)
    (tmp_path / "inbox").mkdir()
    postings.keep_balances_current(
        warehouse, StreamSource(str(tmp_path / "inbox")), QUARTER
    ).awaitTermination()
    with pytest.raises(ValueError, match="another period"):
        postings.keep_balances_current(
            warehouse, StreamSource(str(tmp_path / "inbox")), MONTH
        )


def test_late_rows_add_and_retract_continuity_breaks(warehouse, tmp_path):
    other_account_break = (2, "2018-01-09", 9, 1)
    steps = [
        (
            [
                (1, "2018-01-01", 0, 1),
                (1, "2018-01-05", 2, 3),
                (2, "2018-01-01", 0, 1),
                (2, "2018-01-09", 9, 9),
            ],
            [(1, "2018-01-05", 2, 1)],
        ),
        ([(1, "2018-01-03", 1, 2)], []),
        ([(1, None, 8, 8)], [(1, None, 8, 3)]),
        ([(1, "2018-01-04", 2, 7), (1, "2018-01-06", 3, 8)], [(1, "2018-01-05", 2, 7)]),
        ([(1, "2018-01-07", 8, 8)], [(1, "2018-01-05", 2, 7)]),
        ([(1, "2018-04-01", 6, 8)], [(1, "2018-01-05", 2, 7), (1, "2018-04-01", 6, 8)]),
        ([(1, "2018-03-01", 8, 6)], [(1, "2018-01-05", 2, 7)]),
    ]
    for batch_id, (batch_rows, expected_breaks) in enumerate(steps):
        write_parquet(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            tables.DAILY_BALANCES,
            batch_rows,
        )
        continuity.keep_breaks_current(
            warehouse, StreamSource(str(tmp_path / "inbox"))
        ).awaitTermination()
        assert_rows_equal(
            warehouse.read(tables.CURRENT_BREAKS).drop("month"),
            [*expected_breaks, other_account_break],
        )


def test_arrival_monitor_runs_one_task_per_state_partition(spark, warehouse, tmp_path):
    batch_rows = [
        ("2018-01-01", 1, 2, 5, 5, f"2018-01-02 {hour:02}:30") for hour in range(24)
    ]
    write_parquet(tmp_path / "inbox" / "a.parquet", tables.POSTINGS, batch_rows)
    stream = postings.monitor_arrivals(warehouse, StreamSource(str(tmp_path / "inbox")))
    stream.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(stream.runId)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert get_shuffle_partitions(spark) in {
        stage.numTasks for stage in map(tracker.getStageInfo, stages) if stage
    }
    assert_rows_equal(
        warehouse.read(tables.HOURLY_ARRIVALS).drop("hour_start"), [(1, 1, 1)] * 24
    )


def stream_in_two_batches(warehouse, tmp_path, name):
    """Merge null and non-null sums in both orders over two batches, verify the result and return the captured plans."""
    amounts = {1: (None, None), 2: (None, 5), 3: (5, None), 4: (5, 7)}
    batches = [
        [
            ("2018-01-01", key, 9, pair[index], pair[index])
            for key, pair in amounts.items()
        ]
        for index in (0, 1)
    ]
    accounts = [
        ("2018-01-01", "2018-12-31", account, "11111", "А", 1, "643")
        for account in (*amounts, 9)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        {tables.POSTINGS: batches[0] + batches[1], tables.ACCOUNTS: accounts},
    )
    register_tables(warehouse, data_dir)
    start_stream, _, target = STREAMS[name]
    with saved_plans() as plans:
        for batch_id, batch_rows in enumerate(batches):
            write_parquet(
                tmp_path / "inbox" / f"{batch_id}.parquet", tables.POSTINGS, batch_rows
            )
            start_stream(
                warehouse, StreamSource(str(tmp_path / "inbox"))
            ).awaitTermination()
    assert_matches_duckdb(warehouse.read(target), data_dir, name)
    return plans


def count_aggregation_steps(plan):
    """Return the minimum number of aggregate nodes on a path from a micro-batch scan to the plan root.

    A single aggregation uses two nodes: partial and final.
    """
    aggregate_flags, counts = [], []
    for line in takewhile(bool, plan.splitlines()):
        depth = (len(line) - len(line.lstrip(" :+-"))) // 3
        aggregate_flags[depth:] = ["Aggregate" in line]
        if "Scan ExistingRDD" in line:
            counts.append(sum(aggregate_flags))
    return min(counts)


def test_balance_stream_aggregates_backlog_once(warehouse, tmp_path):
    backlog_plan, *_ = stream_in_two_batches(
        warehouse, tmp_path, "stream_account_balances"
    )
    assert count_aggregation_steps(backlog_plan) == 2


def test_turnover_stream_aggregates_backlog_once(warehouse, tmp_path):
    backlog_plan, *_ = stream_in_two_batches(
        warehouse, tmp_path, "stream_account_turnover"
    )
    assert count_aggregation_steps(backlog_plan) == 2


@pytest.mark.parametrize("name", ["stream_account_turnover", "stream_account_balances"])
@pytest.mark.parametrize(
    "min_hot_rows", [10, 1000], ids=["hot_payer", "ordinary_payer"]
)
def test_backlog_aggregates_are_distributed_across_partitions(
    spark, warehouse, tmp_path, name, min_hot_rows
):
    start_stream, _, target = STREAMS[name]
    batch_rows = [
        ("2018-01-01", account, 0, "5.00000001", "5.00000001")
        for account in range(1, 200)
    ]
    accounts = [
        ("2018-01-01", "2018-12-31", account, "11111", "А", 1, "643")
        for account in range(200)
    ]
    data_dir = write_tables(
        tmp_path / "data", {tables.POSTINGS: batch_rows * 2, tables.ACCOUNTS: accounts}
    )
    register_tables(warehouse, data_dir)
    for file_name in ("a", "b"):
        write_parquet(
            tmp_path / "inbox" / f"{file_name}.parquet", tables.POSTINGS, batch_rows
        )
    original_save = ScratchDir.save
    max_partition_sizes = []

    def save_spy(scratch, df):
        max_partition_sizes.append(max_partition_size(df))
        return original_save(scratch, df)

    with settings(spark, {MIN_ROWS_SETTING: min_hot_rows}), patch.object(
        ScratchDir, "save", save_spy
    ):
        start_stream(
            warehouse, StreamSource(str(tmp_path / "inbox"), files_per_batch=1)
        ).awaitTermination()
    assert max_partition_sizes[0] <= 50
    assert_matches_duckdb(warehouse.read(target), data_dir, name)
