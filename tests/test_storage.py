"""Test warehouse commits, draft transactions, partitioning and scratch storage."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from tillhouse.reports.sales import read_period
from tillhouse.storage import compaction
from tillhouse.storage.catalog import BY_ACCOUNTING_MONTH
from tillhouse.storage.compaction import (
    without_rebalance,
    compact,
    get_partition_file_stats,
    compact_small_files,
)
from tillhouse.storage.scratch import materialize, shared_folder
from tillhouse.storage.warehouse import (
    Table,
    Warehouse,
    append,
    replace,
    replace_partitions,
)

NOTES = Table(
    "test",
    "notes",
    "Dated notes.",
    {"id": "int", "accounting_date": "date"},
    ("id",),
    partitioning=BY_ACCOUNTING_MONTH,
)


def create_notes_df(spark, month_by_id):
    return spark.createDataFrame(
        [(note_id, date(2026, month, 1)) for note_id, month in month_by_id.items()],
        list(NOTES.columns),
    )


def read_note_months(warehouse):
    return {
        row.id: row.accounting_date.month for row in warehouse.read(NOTES).collect()
    }


def test_replace_append_and_partition_replace(spark, warehouse):
    warehouse.commit(replace(NOTES, create_notes_df(spark, {1: 1, 2: 2})))
    first_snapshot_df = warehouse.read(NOTES)
    warehouse.commit(append(NOTES, create_notes_df(spark, {3: 2, 4: 3})))
    assert read_note_months(warehouse) == {1: 1, 2: 2, 3: 2, 4: 3}
    warehouse.commit(
        replace_partitions(
            NOTES, create_notes_df(spark, {5: 2, 6: 1}), ["2026-02", "2026-03"]
        )
    )
    assert read_note_months(Warehouse(spark, warehouse.root)) == {1: 1, 5: 2}
    warehouse.commit(replace(NOTES, create_notes_df(spark, {7: 4})))
    assert read_note_months(warehouse) == {7: 4}
    assert first_snapshot_df.count() == 2


def test_failed_draft_rolls_back_rows_and_marks(spark, warehouse):
    warehouse.commit(replace(NOTES, create_notes_df(spark, {1: 1})), marks={"step": 1})
    with pytest.raises(ZeroDivisionError), warehouse.draft() as draft:
        draft.commit(replace(NOTES, create_notes_df(spark, {2: 2})), marks={"step": 2})
        assert (read_note_months(draft), read_note_months(warehouse)) == (
            {2: 2},
            {1: 1},
        )
        raise ZeroDivisionError
    assert (read_note_months(warehouse), warehouse.mark("step")) == ({1: 1}, 1)


def test_conflicting_concurrent_commit_is_rejected(warehouse):
    with pytest.raises(FileExistsError), warehouse.draft() as draft:
        draft.commit(marks={"writer": "slow"})
        warehouse.commit(marks={"writer": "fast"})
    assert warehouse.mark("writer") == "fast"


def test_missing_table_or_column_fails(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(NOTES)
    with pytest.raises(ValueError, match="accounting_date"):
        warehouse.commit(replace(NOTES, spark.range(1)))


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    for month_by_id in ({1: 1, 2: 2}, {3: 2}, {4: 2}):
        warehouse.commit(append(NOTES, create_notes_df(spark, month_by_id)))
    january_folders = warehouse.folders(NOTES, ["2026-01"])
    compact(warehouse, NOTES, max_folders=2)
    assert read_note_months(warehouse) == {1: 1, 2: 2, 3: 2, 4: 2}
    assert warehouse.folders(NOTES)[:-1] == january_folders


def file_counts(warehouse):
    return {
        month: stats.files
        for month, stats in get_partition_file_stats(
            warehouse, NOTES, with_superseded=True
        ).items()
    }


def test_compaction_resumes_after_failure_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    warehouse.commit(replace(NOTES, create_notes_df(spark, {9: 3})))
    warehouse.commit(replace(NOTES, create_notes_df(spark, {1: 1, 2: 2, 3: 3})))
    warehouse.commit(append(NOTES, create_notes_df(spark, {4: 1, 5: 2})))
    monkeypatch.setattr(compaction, "_PARTITIONS_PER_COMMIT", 1)
    january_rewrite = compaction._rewrite(warehouse, NOTES, "2026-01", 1)
    with patch.object(
        compaction, "_rewrite", side_effect=[january_rewrite, OSError]
    ), pytest.raises(OSError):
        compact_small_files(warehouse, NOTES)
    assert compact_small_files(warehouse, NOTES) == ["2026-02"]
    assert (read_note_months(warehouse), warehouse.read(NOTES).count()) == (
        {1: 1, 2: 2, 3: 3, 4: 1, 5: 2},
        5,
    )
    assert file_counts(warehouse) == {"2026-01": 1, "2026-02": 1, "2026-03": 1}
    folders = warehouse.folders(NOTES)
    assert (compact_small_files(warehouse, NOTES), warehouse.folders(NOTES)) == (
        [],
        folders,
    )


def test_compacted_files_are_near_target_size_and_files_from_other_runs_are_retained(
    spark, warehouse
):
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "hash(id) AS id", "DATE'2026-01-01' AS accounting_date"
    )
    warehouse.commit(replace(without_rebalance(NOTES), df))
    reopened_warehouse = Warehouse(spark, warehouse.root)
    assert compact_small_files(reopened_warehouse, NOTES, 50_000) == ["2026-01"]
    stats = get_partition_file_stats(reopened_warehouse, NOTES)["2026-01"]
    assert 25_000 <= stats.size / stats.files <= 50_000
    assert sorted(reopened_warehouse.read(NOTES).collect()) == sorted(df.collect())
    assert file_counts(reopened_warehouse) == {"2026-01": 16 + stats.files}
    assert len(reopened_warehouse.unused_folders()) == 1


def test_reopened_warehouse_reads_latest_commit(spark, warehouse):
    for number in range(20):
        warehouse.commit(marks={"number": number})
        assert Warehouse(spark, warehouse.root).mark("number") == number


def test_date_range_read_prunes_month_partitions(spark, warehouse):
    warehouse.commit(replace(NOTES, create_notes_df(spark, {1: 1, 2: 2, 3: 3, 4: 4})))
    df = read_period(warehouse, NOTES, date(2026, 2, 2), date(2026, 4, 1))
    assert {Path(file).parent.name[-7:] for file in df.inputFiles()} == {
        "2026-02",
        "2026-03",
    }
    assert [row.id for row in df.collect()] == [3]


def test_materialize_writes_to_session_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_cluster_without_checkpoint_dir_raises_error():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
