"""Tests for the output and idempotency of the store maintenance jobs."""

from itertools import groupby

import pytest

from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    list_files,
    create_df,
    only,
    list_scratch_folders,
    run_named_sql,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.errors import InputError
from tillguard.jobs import store as jobs
from tillguard.jobs.store import Store
from tillguard.operators import cases
from tillguard.plans import inputs
from tillguard.plans.store.queries import lay_out_store
from tillguard.schemas import DECISIONS_SCHEMA, TRANSACTIONS_SCHEMA
from tillguard.sources import scratch

REVIEW_COLUMNS = ("action", "case_status", "reviewed_by", "reviewed_at")


@pytest.fixture
def stored(spark, awkward_folder):
    return inputs.read_store(spark, awkward_folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_initialize_separates_duplicates_and_is_idempotent(
    spark, awkward_folder, stored, store, tmp_path
):
    metrics_df = inputs.metrics(spark, awkward_folder)
    row_counts = only(jobs.initialize(stored, metrics_df, str(tmp_path)))
    assert_same_rows(
        collect_dicts(store.transactions.read()),
        run_named_sql(awkward_folder, "first_stored"),
    )
    assert collect_sorted_tuples(
        store.transactions.read().unionAll(store.duplicates.read())
    ) == collect_sorted_tuples(stored)

    written_files = list_files(tmp_path)
    assert only(jobs.initialize(stored, metrics_df, str(tmp_path))) == row_counts
    assert list_files(tmp_path) == written_files

    rerun_counts_df = jobs.initialize(
        store.transactions.read(), store.metrics.read(), str(tmp_path / "again")
    )
    assert only(rerun_counts_df) == row_counts | {"duplicates_removed": 0}


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_apply_decisions_updates_only_review_columns(
    spark, awkward_folder, stored, store, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    decisions_df = inputs.read_decisions(spark, awkward_folder)
    jobs.apply_decisions(stored, decisions_df, store)
    jobs.apply_decisions(store.transactions.read(), decisions_df, store)
    assert_same_rows(
        collect_dicts(store.transactions.read()),
        run_named_sql(awkward_folder, "apply_review_decisions"),
    )
    assert collect_sorted_tuples(
        store.transactions.read().drop(*REVIEW_COLUMNS)
    ) == collect_sorted_tuples(stored.drop(*REVIEW_COLUMNS))
    assert_same_rows(
        collect_dicts(store.rejected_decisions.read()),
        run_named_sql(awkward_folder, "unapplied_decisions"),
    )


def test_notices_are_queued_once_as_decision_log_grows(
    spark, awkward_folder, stored, store
):
    decisions_df = inputs.read_decisions(spark, awkward_folder)
    for log_df in (
        decisions_df.filter("decided_at < '2025-03-09T00:00:00Z'"),
        decisions_df,
        decisions_df,
    ):
        jobs.queue_notices(stored, log_df, store)
    outbox = collect_dicts(store.outbox.read())
    assert_same_rows(outbox, run_named_sql(awkward_folder, "notice_fields"))
    assert len(store.outbox.commits.in_force()) == 2
    assert len({(notice["kind"], notice["subject"]) for notice in outbox}) == 2
    for notice in outbox:
        expected_substrings = [
            notice["username"],
            notice["transaction_id"],
            f"${notice['amount']:,.2f}",
        ]
        if notice["kind"] == "alert":
            expected_substrings += [
                notice["channel"],
                f"{notice['fraud_probability']:.3f}",
                notice["action"].upper(),
            ]
        assert all(text in notice["body"] for text in expected_substrings)


def test_rescore_preserves_input_columns_and_is_idempotent(
    spark, awkward_folder, stored, store
):
    model = inputs.open_registry(spark, awkward_folder).current()
    result_df = jobs.rescore(stored, model, store)
    first_run_df = store.transactions.read()
    assert collect_sorted_tuples(first_run_df) == collect_sorted_tuples(
        result_df, *TRANSACTIONS_SCHEMA
    )
    score_columns = ("fraud_probability", "prediction", "action", "case_status")
    assert collect_sorted_tuples(
        first_run_df.drop(*score_columns)
    ) == collect_sorted_tuples(stored.drop(*score_columns))
    jobs.rescore(first_run_df, model, store)
    assert collect_sorted_tuples(store.transactions.read()) == collect_sorted_tuples(
        first_run_df
    )


def test_backfill_appends_new_payments_and_is_idempotent(
    spark, awkward_folder, stored, store, tmp_path
):
    store.transactions.replace(stored)
    records_df = inputs.records(spark, awkward_folder)
    model = inputs.open_registry(spark, awkward_folder).current()
    added_rows = collect_sorted_tuples(
        jobs.backfill(records_df, model, store), *TRANSACTIONS_SCHEMA
    )
    assert added_rows
    assert (
        collect_sorted_tuples(store.transactions.read())
        == collect_sorted_tuples(stored) + added_rows
    )
    assert len({row[0] for row in added_rows}) == len(added_rows)
    assert all(row[-1] is not None for row in added_rows)
    rejected_rows = [
        row
        for row in run_named_sql(awkward_folder, "decode_messages")
        if row["reject_reason"]
    ]
    assert store.rejected_messages.read().count() == len(rejected_rows)

    written_files = list_files(tmp_path)
    assert jobs.backfill(records_df, model, store).isEmpty()
    assert list_files(tmp_path) == written_files


def create_pending_cases_df(spark, **days):
    pending_case = {
        "prediction": 1,
        "action": "pending_review",
        "case_status": "pending",
    }
    return create_stored_df(
        spark,
        [
            pending_case
            | {"transaction_id": transaction_id, "inserted_at": at(days=day)}
            for transaction_id, day in days.items()
        ],
    )


def test_review_rewrites_only_affected_date_partitions(spark, store, tmp_path):
    store.transactions.replace(create_pending_cases_df(spark, a=0, b=1, c=1))
    decisions_df = create_df(
        spark, DECISIONS_SCHEMA, [(1, "b", "dismiss", None, "kim", at(days=2))]
    )
    initial_files = list_files(tmp_path)
    jobs.process_review_log(decisions_df.limit(0), store)
    assert list_files(tmp_path) == initial_files

    jobs.process_review_log(decisions_df, store)
    written_files = list_files(tmp_path)
    assert {
        file.parent.name
        for file in set(written_files) - set(initial_files)
        if file.suffix == ".parquet"
    } == {"date=2025-03-08"}
    assert collect_sorted_tuples(
        store.payments(), "transaction_id", "action", "case_status"
    ) == [
        ("a", "pending_review", "pending"),
        ("b", "dismissed", "false_positive"),
        ("c", "pending_review", "pending"),
    ]
    scratch_folders = list_scratch_folders(spark)
    jobs.process_review_log(decisions_df, store)
    assert (list_files(tmp_path), list_scratch_folders(spark)) == (
        written_files,
        scratch_folders,
    )


def test_decide_updates_single_case_without_decision_log(spark, store):
    store.transactions.replace(create_pending_cases_df(spark, a=0, b=1))
    jobs.decide(store, "a", "block", reviewer="kim")
    jobs.decide(store, "a", "set_status", "under_review")
    reviewed_row = only(store.payments().filter("reviewed_at IS NOT NULL"))
    assert [
        reviewed_row[column] for column in ("transaction_id", *REVIEW_COLUMNS[:3])
    ] == ["a", "blocked", "under_review", "analyst"]
    assert collect_sorted_tuples(store.outbox.read(), "transaction_id", "kind") == [
        ("a", "block")
    ]
    with pytest.raises(InputError, match="unknown transaction"):
        jobs.decide(store, "absent", "block")


def test_compaction_merges_small_files_and_rewrites_only_changed_partitions(
    spark, store
):
    table = store.transactions
    for _ in range(3):
        table.append(create_pending_cases_df(spark, a=0, b=1, c=1))
    rows = collect_sorted_tuples(table.read())
    assert table.lay_out(2**20) == ["2025-03-07", "2025-03-08"]
    assert (collect_sorted_tuples(table.read()), len(table.read().inputFiles())) == (
        rows,
        2,
    )
    assert table.lay_out(2**20) == []

    table.append(create_pending_cases_df(spark, **{f"late{n}": 1 for n in range(40)}))
    assert table.lay_out(5000) == ["2025-03-08"]
    assert table.read().count() == 49
    assert len(table.read().inputFiles()) > 2


def test_compaction_preserves_rows_and_sorts_files_by_prediction(
    spark, awkward_folder, empty_folder, stored
):
    layout_df = lay_out_store(spark, awkward_folder)
    transaction_columns = [
        column for column in layout_df.columns if column in TRANSACTIONS_SCHEMA
    ]
    assert collect_sorted_tuples(
        layout_df, *transaction_columns
    ) == collect_sorted_tuples(stored, *transaction_columns)
    rows = collect_sorted_tuples(
        layout_df,
        "insert_date",
        "file_number",
        "row_in_file",
        "prediction",
        "inserted_at",
    )
    for (date, file_number), file_rows in groupby(rows, key=lambda row: row[:2]):
        _, _, row_numbers, predictions, timestamps = zip(*file_rows)
        assert (file_number, row_numbers, {ts.date() for ts in timestamps}) == (
            1,
            tuple(range(1, len(row_numbers) + 1)),
            {date},
        )
        assert list(predictions) == sorted(
            predictions, key=lambda value: (value is not None, value)
        )
    assert lay_out_store(spark, empty_folder).isEmpty()


@pytest.mark.parametrize("limit", [1200, None])
def test_review_queues_support_large_or_no_limit(spark, limit):
    rows = [
        {"prediction": 1, "case_status": "pending" if n % 6 else None}
        for n in range(1, 1501)
    ]
    queue_rows = collect_sorted_tuples(
        cases.get_review_queues(create_stored_df(spark, rows), limit),
        "queue_name",
        "ordinal",
        "record_id",
    )
    expected_ids = {
        "all": range(1500, 0, -1),
        "pending": [n for n in range(1500, 0, -1) if n % 6],
    }
    assert queue_rows == [
        (queue_name, *entry)
        for queue_name, ids in expected_ids.items()
        for entry in enumerate(ids[:limit], 1)
    ]
