from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark import TaskContext

from dwellmark.functions.times import date_range
from dwellmark.jobs.housekeeping import compact_partitions
from dwellmark.operators.graphs import connected_components
from dwellmark.runtime import ScratchDir, shared_root
from dwellmark.schemas import DATE, LONG, STRING, schema
from dwellmark.warehouse import (
    ConcurrentChange,
    Grain,
    Table,
    Warehouse,
    flat,
    newest_per,
    star,
)
from tests.support import SimulatedCrash, row_counts, day, event, rows, table

NOTES = Table(
    "notes",
    schema(written=DATE, author=STRING, words=LONG, first_words=LONG),
    key=("written", "author"),
    time="written",
    grain=Grain.DAY,
)


def make_notes_df(spark, *records):
    return spark.createDataFrame(
        [(day(date), author, words, words) for date, author, words in records],
        NOTES.schema,
    )


def append_events(warehouse, *timestamps):
    with warehouse.change() as txn:
        txn.append(
            flat.EVENTS,
            table(warehouse.spark, "fact_user_events", map(event, timestamps)),
        )


def input_folder_names(df):
    return {Path(path).parent.name for path in df.inputFiles()}


def test_facts_are_partitioned_by_month_and_pruned_by_date_range(warehouse):
    append_events(warehouse, "01-31 23:59:59", "03-01 00:00:00")
    append_events(warehouse, "02-01 00:00:00", "01-05 12:00:00")
    assert input_folder_names(warehouse.read(flat.EVENTS)) == {
        "month=2026-01-01",
        "month=2026-02-01",
        "month=2026-03-01",
    }
    cross_month_df = warehouse.read(flat.EVENTS, date_range(day("01-31"), day("02-28")))
    assert sorted(rows(cross_month_df, "event_date")) == [
        (day("01-31"),),
        (day("02-01"),),
    ]
    assert input_folder_names(cross_month_df) == {
        "month=2026-01-01",
        "month=2026-02-01",
    }
    recent_df = warehouse.snapshot().read(flat.EVENTS, since=day("02-02"))
    assert rows(recent_df, "event_date") == [(day("03-01"),)]
    assert input_folder_names(recent_df) == {"month=2026-02-01", "month=2026-03-01"}


def test_empty_input_creates_no_partition(warehouse):
    append_events(warehouse)
    assert warehouse.snapshot().is_empty(flat.EVENTS)
    assert rows(warehouse.read(flat.EVENTS)) == []


def test_surrogate_keys_increase_across_writes(warehouse):
    append_events(warehouse, "03-01 10:00:00", "02-01 10:00:00")
    append_events(warehouse, "01-01 10:00:00", "01-01 10:00:00")
    dates_by_key = dict(rows(warehouse.read(flat.EVENTS), "event_id", "event_date"))
    assert min(dates_by_key) == 1
    assert [dates_by_key[key].month for key in sorted(dates_by_key)][2:] == [1, 1]


def test_rows_and_keys_stay_unique_when_tasks_are_retried(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise OSError("executor lost")

    users = spark.range(0, 50_000, 1, 4).toDF("user_id")
    with warehouse.change() as txn:
        txn.append(star.USERS, users.mapInArrow(fail_first_attempt, users.schema))
    counts = warehouse.read(star.USERS).selectExpr(
        "count(*)", "count(DISTINCT user_id)", "count(DISTINCT user_sk)"
    )
    assert rows(counts) == [(50_000, 50_000, 50_000)]


def test_failed_transaction_is_rolled_back(spark, warehouse):
    append_events(warehouse, "03-01 10:00:00")
    with pytest.raises(SimulatedCrash), warehouse.change() as txn:
        txn.append(flat.EVENTS, txn.read(flat.EVENTS))
        txn.append(NOTES, make_notes_df(spark, ("03-01", "a", 1)))
        assert (txn.read(flat.EVENTS).count(), warehouse.read(flat.EVENTS).count()) == (
            2,
            1,
        )
        raise SimulatedCrash
    assert (warehouse.read(flat.EVENTS).count(), warehouse.read(NOTES).count()) == (
        1,
        0,
    )


def test_snapshot_is_isolated_from_later_commits(warehouse):
    append_events(warehouse, "03-01 10:00:00")
    old_snapshot = warehouse.snapshot()
    append_events(warehouse, "03-02 10:00:00")
    assert rows(old_snapshot.read(flat.EVENTS), "event_date") == [(day("03-01"),)]
    assert rows(
        warehouse.snapshot().added_since(old_snapshot, flat.EVENTS), "event_date"
    ) == [(day("03-02"),)]


def test_concurrent_transactions_on_different_tables_both_commit(spark, warehouse):
    with warehouse.change() as txn:
        txn.append(NOTES, make_notes_df(spark, ("03-01", "a", 1)))
        append_events(warehouse, "03-01 10:00:00")
    assert (warehouse.read(flat.EVENTS).count(), warehouse.read("notes").count()) == (
        1,
        1,
    )


def test_conflicting_commit_to_same_table_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentChange), warehouse.change() as txn:
        txn.append(
            flat.EVENTS, table(spark, "fact_user_events", [event("03-02 10:00:00")])
        )
        append_events(warehouse, "03-01 10:00:00")
    assert rows(warehouse.read(flat.EVENTS), "event_date") == [(day("03-01"),)]


def test_upsert_matches_null_keys_and_preserves_kept_columns_and_other_partitions(
    spark, warehouse
):
    with warehouse.change() as txn:
        txn.upsert(
            NOTES,
            make_notes_df(
                spark,
                ("03-01", "a", 1),
                ("03-02", None, 2),
                ("03-02", "b", 3),
                ("03-02", "c", 4),
            ),
        )
    files_before = warehouse.read(NOTES, [day("03-01")]).inputFiles()
    with warehouse.change() as txn:
        updates_df = make_notes_df(
            spark, ("03-02", None, 20), ("03-02", "c", None), ("03-02", "d", 5)
        )
        txn.upsert(NOTES, updates_df, keep=["first_words"], days=[day("03-02")])
    assert set(rows(warehouse.read(NOTES), "author", "words", "first_words")) == {
        ("a", 1, 1),
        (None, 20, 2),
        ("b", 3, 3),
        ("c", None, 4),
        ("d", 5, 5),
    }
    assert warehouse.read(NOTES, [day("03-01")]).inputFiles() == files_before


def test_append_after_registering_external_data_does_not_modify_its_files(
    spark, warehouse, tmp_path
):
    history_dir = tmp_path / "history"
    table(
        spark, "fact_user_events", [event("03-01 10:00:00", event_id=41)]
    ).write.parquet(str(history_dir))
    files_before = sorted(history_dir.iterdir())
    with warehouse.change() as txn:
        txn.adopt(flat.EVENTS, history_dir)
    append_events(warehouse, "03-02 10:00:00")
    assert sorted(rows(warehouse.read(flat.EVENTS), "event_id")) == [(41,), (42,)]
    assert sorted(history_dir.iterdir()) == files_before


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(warehouse):
    append_events(warehouse, "02-01 10:00:00", "03-01 10:00:00")
    append_events(warehouse, "03-02 10:00:00")
    before_df = warehouse.read(flat.EVENTS)
    compact_partitions(warehouse, [flat.EVENTS])
    after_df = warehouse.read(flat.EVENTS)
    assert row_counts(after_df) == row_counts(before_df)
    assert len(after_df.inputFiles()) == 2
    assert len(set(after_df.inputFiles()) & set(before_df.inputFiles())) == 1


def test_supports_paths_with_spaces_and_percent_signs(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "my data" / "100%")
    append_events(warehouse, "03-01 10:00:00")
    assert warehouse.read(flat.EVENTS).count() == 1


def test_scratch_data_is_written_under_shared_root_and_deleted_on_exit(spark):
    with ScratchDir(spark) as scratch:
        (file,) = (
            Path(urlparse(path).path)
            for path in scratch.hold(spark.range(0, 3, 1, 1)).inputFiles()
        )
        assert file.exists()
        assert file.is_relative_to(urlparse(shared_root(spark)).path)
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=spark_context
            )
        )
        == "/shared"
    )


def test_merge_on_read_returns_latest_row_per_key_in_spark_and_duckdb(spark, warehouse):
    versioned_notes = replace(NOTES, qualify=newest_per(*NOTES.key))
    with warehouse.change() as txn:
        txn.append(
            versioned_notes,
            make_notes_df(
                spark, ("03-01", None, 1), ("03-01", "a", 2), ("03-02", "b", 3)
            ),
        )
    for words in (30, 20):
        with warehouse.change() as txn:
            txn.append(versioned_notes, make_notes_df(spark, ("03-01", None, words)))
        assert set(rows(warehouse.read("notes"), "author", "words")) == {
            (None, words),
            ("a", 2),
            ("b", 3),
        }

    snapshot = warehouse.snapshot()
    null_author_df = make_notes_df(spark, ("03-01", None, 0)).select("author")
    assert rows(
        snapshot.read(versioned_notes, [day("03-01")], matching=null_author_df), "words"
    ) == [(20,)]
    files = [
        f"{urlparse(path).path}/*.parquet"
        for _, path in snapshot.folders(versioned_notes)
    ]
    duckdb_result = duckdb.sql(
        f"SELECT words FROM read_parquet({files}) QUALIFY {versioned_notes.qualify} ORDER BY words"
    )
    assert duckdb_result.fetchall() == [(2,), (3,), (20,)]


def test_commit_file_lists_only_its_own_writes(spark, warehouse, tmp_path):
    for words in range(3):
        with warehouse.change() as txn:
            txn.append(NOTES, make_notes_df(spark, ("03-01", "a", words)))
            txn.batches["stream"] = words
    assert (
        len(
            {
                commit_file.stat().st_size
                for commit_file in tmp_path.glob("warehouse/_commits/*.json")
            }
        )
        == 1
    )
    snapshot = Warehouse(spark, warehouse.path).snapshot()
    assert (snapshot.version, snapshot.batches, snapshot.read(NOTES).count()) == (
        3,
        {"stream": 2},
        3,
    )


def test_rows_above_key_scans_only_newer_partitions(warehouse):
    append_events(warehouse, "02-01 10:00:00")
    append_events(warehouse, "03-01 10:00:00", "03-02 10:00:00")
    newer_df = warehouse.snapshot().rows_above(flat.EVENTS, 2)
    assert (rows(newer_df, "event_date"), input_folder_names(newer_df)) == (
        [(day("03-02"),)],
        {"month=2026-03-01"},
    )


def test_rejects_partial_partition_overwrite_and_removal_of_unowned_directories(
    warehouse,
):
    append_events(warehouse, "03-01 10:00:00", "03-02 10:00:00")
    with pytest.raises(
        ValueError, match="folders of their own"
    ), warehouse.change() as txn:
        txn.rewrite(flat.EVENTS, txn.read(flat.EVENTS, [day("03-01")]), [day("03-01")])
    with pytest.raises(KeyError):
        warehouse.folder.remove(flat.EVENTS.name)


def test_connected_components_keeps_only_latest_checkpoint(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dwellmark.runtime.shared_root", lambda _spark: str(tmp_path))
    assert (
        connected_components(
            spark.range(40).selectExpr("id + 1 AS high", "id AS low")
        ).count()
        == 41
    )
    assert len(list(tmp_path.glob("*/*"))) == 1
