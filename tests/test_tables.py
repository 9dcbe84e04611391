"""Test that table commits are atomic and idempotent, and never delete another writer's files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    create_df,
    list_scratch_folders,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.errors import InputError, StorageError
from tillguard.schemas import TRANSACTIONS_SCHEMA
from tillguard.sources import commits, scratch, tables
from tillguard.sources.commits import CommitLog
from tillguard.sources.tables import KeyedTable, Table, read_input

SIZE_SCHEMA = {"name": "string", "size": "bigint"}


def create_sizes_df(spark, **sizes):
    return create_df(spark, SIZE_SCHEMA, sizes.items())


def make_folder(folder):
    Path(folder.location).mkdir()


def test_append_adds_rows_and_replace_overwrites_table(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] {here}"), SIZE_SCHEMA)
    assert collect_sorted_tuples(table.read()) == []
    table.append(create_sizes_df(spark, a=1))
    table.append(create_sizes_df(spark, b=2))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("size > 1"))
    table.append(create_sizes_df(spark, c=3))
    assert collect_sorted_tuples(table.read()) == [("b", 2), ("c", 3)]
    assert (
        collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(table.read(before=2))
        == [("a", 1), ("b", 2)]
    )


def test_append_skips_duplicate_commit_number_and_empty_input(spark, tmp_path):
    table = Table(spark, str(tmp_path), SIZE_SCHEMA)
    table.append(create_sizes_df(spark, a=1), number=4)
    table.append(create_sizes_df(spark, a=2), number=4)
    assert table.append(create_sizes_df(spark)) is None
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert len(list(tmp_path.iterdir())) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SIZE_SCHEMA)
    table.replace(create_sizes_df(spark, a=1))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('lost'), 'x') AS name", "id AS size"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_write_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(StorageError, match="other files"):
        Table(spark, str(tmp_path), SIZE_SCHEMA).replace(create_sizes_df(spark, a=1))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_retention_deletes_only_old_commits_from_current_run(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).publish(make_folder)
    second_run_log = CommitLog(spark, str(tmp_path))
    for _ in range(commits.RETAINED_GENERATIONS + 5):
        second_run_log.publish(make_folder)
    retained_names = [
        commits.Commit(commit_number, commits.FULL).name
        for commit_number in (0, *range(6, commits.RETAINED_GENERATIONS + 6))
    ]
    assert sorted(folder.name for folder in tmp_path.iterdir()) == retained_names


def test_date_filtered_reads_prune_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), TRANSACTIONS_SCHEMA, dated_by="inserted_at")
    table.replace(
        create_stored_df(
            spark, [{"inserted_at": at(microseconds=-1)}, {"inserted_at": at()}]
        ),
        regroup=True,
    )
    for pruned_file in tmp_path.glob("*/date=2025-03-06/*.parquet"):
        pruned_file.write_bytes(b"made unreadable for the test")
    assert collect_sorted_tuples(table.read_dates("2025-03-07"), "record_id") == [(2,)]
    assert collect_sorted_tuples(table.read_period(since=at()), "record_id") == [(2,)]
    assert (
        collect_sorted_tuples(table.read_period(at(days=-5), until=at(days=-1))) == []
    )


def test_replace_dates_preserves_other_partitions_and_later_appends(spark, tmp_path):
    table = Table(spark, str(tmp_path), TRANSACTIONS_SCHEMA, dated_by="inserted_at")

    def create_transactions_df(username, *days):
        return create_stored_df(
            spark, [{"username": username, "inserted_at": at(days=day)} for day in days]
        )

    table.replace(create_transactions_df("first", 0, 1))
    table.append(create_transactions_df("added", 1, 2))
    table.replace_dates(create_transactions_df("replaced", 1))
    table.append(create_transactions_df("later", 1))
    assert collect_sorted_tuples(table.read(), "inserted_at", "username") == [
        (at(), "first"),
        (at(days=1), "later"),
        (at(days=1), "replaced"),
        (at(days=2), "added"),
    ]


def test_cached_listing_refreshes_only_after_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    writer = CommitLog(spark, str(tmp_path))
    list_calls = []
    writer.publish(make_folder)
    original_names = writer.root.names
    monkeypatch.setattr(
        writer.root, "names", lambda: list_calls.append(1) or original_names()
    )
    for _ in range(3):
        writer.publish(make_folder, kind=commits.PART)
    assert (len(writer.in_force()), len(list_calls)) == (4, 0)
    CommitLog(spark, str(tmp_path)).publish(make_folder, kind=commits.PART)
    assert (len(writer.in_force()), len(list_calls)) == (5, 1)


def test_timestamps_are_written_with_statistics_and_session_config_is_unchanged(
    spark, tmp_path
):
    Table(spark, str(tmp_path), TRANSACTIONS_SCHEMA).replace(
        create_stored_df(spark, [{}])
    )
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(
        len(TRANSACTIONS_SCHEMA) - 1
    ).statistics.max == at(seconds=1)
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_upserts_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 3)
    table, expected = KeyedTable(spark, str(tmp_path), SIZE_SCHEMA, key=["name"]), {}
    changes = [{"a": 1, "b": 1}, {"a": 2, "c": 2}, {"b": 0}, {"a": 0, "d": 4}, {"b": 5}]
    for commit_number, change in enumerate(changes):
        table.upsert(
            create_sizes_df(spark, **change), commit_number, removed="size = 0"
        )
        assert collect_sorted_tuples(table.read(before=commit_number)) == sorted(
            expected.items()
        )
        expected = {name: size for name, size in (expected | change).items() if size}
    assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(table.changes.commits.in_force()) < len(changes)


def test_read_input_rejects_missing_table_and_optionally_validates_columns(
    spark, tmp_path
):
    with pytest.raises(InputError, match="no table"):
        read_input(spark, str(tmp_path / "absent"), SIZE_SCHEMA)
    Table(spark, str(tmp_path), SIZE_SCHEMA).append(create_sizes_df(spark, a=1))
    with pytest.raises(InputError, match="lacks the columns colour"):
        read_input(spark, str(tmp_path), {"colour": "string"}, check=True)


def test_stage_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.stage(create_sizes_df(spark, a=1)).inputFiles()
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_fits_broadcast_enforces_row_and_byte_thresholds(spark, monkeypatch):
    staged_df = scratch.stage(spark.range(100))
    assert scratch.fits_broadcast(staged_df)
    for threshold_name in ("BROADCAST_ROWS", "BROADCAST_BYTES"):
        with monkeypatch.context() as patch:
            patch.setattr(scratch, threshold_name, 99)
            assert not scratch.fits_broadcast(staged_df)


def test_scratch_space_is_cleaned_up_on_release_and_context_exit(spark):
    initial_folders = list_scratch_folders(spark)
    with scratch.ScratchSpace() as scratch_space:
        first_df = scratch_space.stage(spark.range(1))
        _ = scratch_space.stage(spark.range(2))
        scratch_space.release(first_df, spark.range(3))
        assert len(list_scratch_folders(spark) - initial_folders) == 1
    assert list_scratch_folders(spark) == initial_folders
