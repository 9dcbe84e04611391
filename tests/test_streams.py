"""Test that streaming results match batch results despite out-of-order data, restarts and failures."""

import json
import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    make_amount_model,
    assert_same_rows,
    at,
    collect_dicts,
    list_files,
    make_topic_record,
    only,
    run_sql,
    run_named_sql,
    create_stored_df,
    make_stored_rows,
    collect_sorted_tuples,
    write_table,
)
from tillguard.errors import InputError, LostRecordsError, NoModelError, StorageError
from tillguard.jobs.store import Store, decide
from tillguard.model.registry import Registry
from tillguard.operators.customers import active_customers
from tillguard.plans import inputs
from tillguard.plans.streams.queries import stream_batch_summary
from tillguard.schemas import DECISIONS_SCHEMA, MESSAGES_SCHEMA, TRANSACTIONS_SCHEMA
from tillguard.sources import tables
from tillguard.sources.commits import CommitLog
from tillguard.streaming import views
from tillguard.streaming.ledger import LedgerConsumer
from tillguard.streaming.operation import run_pipeline, sync_store
from tillguard.streaming.replay import replay
from tillguard.streaming.runtime import (
    CATCH_UP,
    BatchView,
    TriggerConfig,
    await_all,
    follow,
    stop_all,
)
from tillguard.streaming.scoring import ScoringStream, score_stream, train_then_score
from tillguard.streaming.sessions import CustomerSessions
from tillguard.streaming.topics import TopicReadOptions, reconcile_record_counts


def deliver_files(folder, table, input_dir):
    """Copy a table's files into ``input_dir`` one at a time. Rows arrive in arbitrary order."""
    input_dir.mkdir()
    for file in sorted(Path(inputs.location(folder, table)).iterdir()):
        yield shutil.copy(file, input_dir)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a helper that injects a failure right after a job's nth commit, then reruns the job."""

    def crash_and_rerun(job, after=1):
        original_publish = CommitLog.publish
        published_commits = []

        def failing_publish(self, *args, **kwargs):
            if len(published_commits) >= after:
                raise OSError("crash staged by the test")
            published_commits.append(original_publish(self, *args, **kwargs))
            if len(published_commits) >= after:
                raise OSError("crash staged by the test")
            return published_commits[-1]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash staged"
        ):
            patch.setattr(CommitLog, "publish", failing_publish)
            job()
        job()

    return crash_and_rerun


@pytest.mark.parametrize(
    ("view_type", "statement"),
    [
        (views.Counters, "stream_counters"),
        (views.Alerts, "alert_states"),
        (views.RecentFeed, "stream_recent_feed"),
        (views.TimeBuckets, "stream_time_buckets"),
        (CustomerSessions, "stream_customer_stats"),
    ],
)
def test_views_recover_from_crash_in_every_batch(
    spark, awkward_folder, tmp_path, crash_once, monkeypatch, view_type, statement
):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 2)

    def create_view():
        return view_type(spark, str(tmp_path / "view"))

    for _ in deliver_files(awkward_folder, "scored_transactions", tmp_path / "inbox"):
        crash_once(
            lambda: await_all(
                [
                    create_view().start(
                        follow(spark, str(tmp_path / "inbox"), TRANSACTIONS_SCHEMA),
                        CATCH_UP,
                    )
                ]
            )
        )
    assert_same_rows(
        collect_dicts(create_view().read()), run_named_sql(awkward_folder, statement)
    )
    if view_type is CustomerSessions:
        assert_same_rows(
            collect_dicts(create_view().read_archive()),
            run_named_sql(awkward_folder, "stream_closed_sessions"),
        )


def test_late_rows_merge_and_reopen_archived_sessions(spark, tmp_path):
    sessions = CustomerSessions(spark, str(tmp_path / "sessions"))

    def process_batch(name, **hours_by_customer):
        rows = [
            {"customer_id": customer_id, "inserted_at": at(hours=hour)}
            for customer_id in hours_by_customer
            for hour in hours_by_customer[customer_id]
        ]
        write_table(
            tmp_path / "inbox" / name, TRANSACTIONS_SCHEMA, make_stored_rows(rows)
        )
        await_all(
            [
                sessions.start(
                    follow(spark, str(tmp_path / "inbox"), TRANSACTIONS_SCHEMA),
                    CATCH_UP,
                )
            ]
        )
        return [
            collect_sorted_tuples(df, "customer_id", "transaction_count")
            for df in (sessions.read(), sessions.read_archive())
        ]

    assert process_batch("first", ana=[0, 48]) == [[("ana", 1)], [("ana", 1)]]
    assert process_batch("expiry", bo=[80]) == [[("bo", 1)], [("ana", 1), ("ana", 1)]]
    assert process_batch("nothing") == [[("bo", 1)], [("ana", 1), ("ana", 1)]]
    assert process_batch("bridge", ana=[24]) == [[("bo", 1)], [("ana", 3)]]
    assert process_batch("revival", ana=[56]) == [[("ana", 4), ("bo", 1)], []]


def test_old_files_are_processed_and_missing_checkpoint_raises(spark, tmp_path):
    counters = views.Counters(spark, str(tmp_path / "view"))

    def catch_up():
        await_all(
            [
                counters.start(
                    follow(spark, str(tmp_path / "inbox"), TRANSACTIONS_SCHEMA),
                    CATCH_UP,
                )
            ]
        )

    for name, age_seconds in (("new", 0), ("old", 400 * 86400)):
        os.utime(
            write_table(
                tmp_path / "inbox" / name, TRANSACTIONS_SCHEMA, make_stored_rows([{}])
            ),
            (0, time.time() - age_seconds),
        )
        catch_up()
    assert only(counters.read())["total_transactions"] == 2

    shutil.copytree(
        tmp_path / "view",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    counters = views.Counters(spark, str(tmp_path / "copy"))
    with pytest.raises(StorageError, match="no checkpoint"):
        catch_up()


def test_alert_payload_matches_source_record(spark, awkward_folder, tmp_path):
    alerts = views.Alerts(spark, str(tmp_path))
    await_all(
        [
            alerts.start(
                inputs.read_stream(spark, awkward_folder, "scored_transactions"),
                CATCH_UP,
            )
        ]
    )
    rows_by_id = {
        row["record_id"]: row
        for row in run_sql(awkward_folder, "FROM scored_transactions").to_pylist()
    }
    for record_id, payload in collect_sorted_tuples(
        alerts.read(), "record_id", "payload"
    ):
        row = {
            column: value
            for column, value in rows_by_id[record_id].items()
            if value is not None
        }
        assert json.loads(payload) == json.loads(
            json.dumps(row, default=lambda ts: f"{ts:%Y-%m-%dT%H:%M:%S.%f}Z")
        )


def test_batch_of_duplicate_messages_writes_nothing(spark, tmp_path):
    Registry(spark, str(tmp_path / "models")).save(make_amount_model())
    duplicate_records = [
        make_topic_record(0, {"transaction_id": "a"}),
        make_topic_record(1, {"transaction_id": "a", "amount_src": 900}, days=400),
    ]
    for name, records in (
        ("first", duplicate_records[:1]),
        ("again", duplicate_records),
        ("empty", []),
    ):
        write_table(tmp_path / "topic" / name, MESSAGES_SCHEMA, records)
        locations = (str(tmp_path / subdir) for subdir in ("topic", "models", "output"))
        stream = score_stream(spark, *locations, CATCH_UP, live_views=False)
    assert collect_sorted_tuples(
        stream.payments.read(), "transaction_id", "amount_src", "action"
    ) == [("a", 0, "allowed")]
    assert (
        len(stream.payments.entries.commits.in_force())
        == stream.batches.read().count()
        == 1
    )


def test_running_stream_loads_new_model_version(spark, tmp_path):
    registry = Registry(spark, str(tmp_path / "models"))
    stream = ScoringStream(spark, str(tmp_path / "out"))
    registry.save(make_amount_model(100))
    (tmp_path / "topic").mkdir()

    def send_and_wait(offset):
        record = make_topic_record(
            offset, {"transaction_id": str(offset), "amount_src": 150}, days=36500
        )
        Path(write_table(tmp_path / "draft", MESSAGES_SCHEMA, [record])).rename(
            tmp_path / "topic" / str(offset)
        )
        deadline = time.monotonic() + 120
        while only(stream.counters.read())["total_transactions"] <= offset:
            assert time.monotonic() < deadline
            assert all(query.isActive for query in queries)
            time.sleep(0.5)

    queries = stream.start(
        follow(spark, str(tmp_path / "topic"), MESSAGES_SCHEMA),
        registry,
        TriggerConfig(0.2),
        follow_releases=True,
    )
    try:
        send_and_wait(0)
        registry.save(make_amount_model(200))
        send_and_wait(1)
        for query in queries:
            query.processAllAvailable()
    finally:
        stop_all(queries)
    assert collect_sorted_tuples(stream.payments.read(), "model_version", "action") == [
        (1, "pending_block"),
        (2, "allowed"),
    ]


def test_retraction_clears_burst_and_watermark_drops_late_payments(spark, tmp_path):
    schema = {**views.VelocityBursts.FIELDS, "weight": "int"}
    bursts = views.VelocityBursts(
        spark, str(tmp_path / "bursts"), at_least=2, max_lateness="1 day"
    )

    def process_batch(name, *entries):
        write_table(
            tmp_path / "inbox" / name,
            schema,
            [("ana", str(ts), 5.0, weight) for ts, weight in entries],
        )
        await_all(
            [bursts.start(follow(spark, str(tmp_path / "inbox"), schema), CATCH_UP)]
        )
        return collect_sorted_tuples(
            bursts.read(), "period_start", "transaction_count", "total_amount"
        )

    assert process_batch("burst", (at(minutes=30), 1), (at(minutes=89), 1)) == [
        (at(minutes=30), 2, 10)
    ]
    assert process_batch("withdrawal", (at(minutes=89), -1), (at(minutes=90), 1)) == []
    assert process_batch("too late", (at(days=-2), 1), (at(days=-2), 1)) == []


@pytest.mark.parametrize("folder", ["awkward_folder", "empty_folder"])
def test_batch_summaries_cover_all_records_in_ascending_id_ranges(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    remaining_rows = run_sql(
        folder, "FROM scored_transactions ORDER BY record_id"
    ).to_pylist()
    summaries = collect_sorted_tuples(stream_batch_summary(spark, folder))
    assert len(summaries) == (3 if remaining_rows else 0)
    for _, first_id, last_id, total, fraud_count, high_risk_count in summaries:
        batch_rows, remaining_rows = remaining_rows[:total], remaining_rows[total:]
        fraud_scores = [
            row["fraud_probability"] or 0
            for row in batch_rows
            if row["prediction"] == 1
        ]
        assert (first_id, last_id) == (
            batch_rows[0]["record_id"],
            batch_rows[-1]["record_id"],
        )
        assert (fraud_count, high_risk_count) == (
            len(fraud_scores),
            sum(score > 0.9 for score in fraud_scores),
        )
    assert remaining_rows == []


def test_replay_splits_two_rows_into_two_batches(spark, tmp_path):
    summaries = views.BatchSummaries(spark, str(tmp_path))
    replay(create_stored_df(spark, [{}, {}]), "record_id", summaries)
    assert collect_sorted_tuples(
        summaries.read(), "batch_id", "first_record_id", "total"
    ) == [(0, 1, 1), (1, 2, 1)]


def test_missing_inputs_fail_before_stream_starts(spark, awkward_folder, tmp_path):
    topic_path = inputs.location(awkward_folder, "wallet_messages")
    missing_path = str(tmp_path / "absent")
    with pytest.raises(NoModelError):
        score_stream(spark, topic_path, missing_path, str(tmp_path))
    with pytest.raises(InputError, match="no dataset"):
        train_then_score(spark, missing_path, topic_path, str(tmp_path))
    with pytest.raises(InputError, match="nothing to follow"):
        score_stream(
            spark,
            missing_path,
            inputs.location(awkward_folder, "saved_models"),
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def payment(offset, transaction_id, amount, **arrival_delay):
    fields = {
        "transaction_id": transaction_id,
        "customer_id": "ana",
        "timestamp": str(at()),
        "amount_src": amount,
    }
    return make_topic_record(offset, fields, **arrival_delay)


@pytest.fixture
def locations(spark, tmp_path):
    """Save a model that flags amounts above 100 and return the topic, model and output paths."""
    Registry(spark, f"{tmp_path}/models").save(make_amount_model())
    return tuple(f"{tmp_path}/{subdir}" for subdir in ("topic", "models", "output"))


def test_retracted_outlier_keeps_aggregates_exact_and_state_excludes_payloads(
    spark, locations
):
    topic_path, _, output_path = locations
    bursts = views.VelocityBursts(spark, f"{output_path}/bursts")
    buckets = views.TimeBuckets(spark, f"{output_path}/buckets")
    initial_records = [
        *(payment(n, str(n), 10.25) for n in range(1, 5)),
        payment(9, "0", 1e18, days=1),
    ]
    for name, records in (
        ("first", initial_records),
        ("earlier", [payment(0, "0", 10.25)]),
    ):
        write_table(f"{topic_path}/{name}", MESSAGES_SCHEMA, records)
        stream = score_stream(spark, *locations, CATCH_UP, more_views=[bursts, buckets])
    assert collect_sorted_tuples(bursts.read(), "total_amount") == [(51.25,)] * 12
    assert (
        only(buckets.read())["avg_amount"],
        only(stream.customers.read())["total_amount"],
    ) == (10.25, 51.25)
    state_df = spark.read.format("statestore").load(
        f"{stream.payments.location}/checkpoint"
    )
    assert "string" not in state_df.schema["value"].dataType.simpleString()


def test_ledger_consumer_reads_incrementally_and_retries_failed_batch_unchanged(
    spark, tmp_path
):
    ledger_table = tables.Table(spark, f"{tmp_path}/entries", {"id": "bigint"})
    batches = []

    class Recorder(BatchView):
        def update(self, batch_df, batch_id):
            batches.append(
                (batch_id, [row_id for (row_id,) in collect_sorted_tuples(batch_df)])
            )
            if len(batches) == 2:
                raise OSError("crash staged by the test")

        def read(self):
            return ledger_table.read()

    def append_commits(*commit_numbers):
        for commit_number in commit_numbers:
            ledger_table.append(
                spark.range(commit_number, commit_number + 1), commit_number
            )

    def catch_up():
        LedgerConsumer(ledger_table, Recorder(f"{tmp_path}/view")).catch_up()

    for commit_numbers in ([], [0, 2], []):
        append_commits(*commit_numbers)
        catch_up()
    append_commits(3, 4)
    with pytest.raises(OSError, match="crash staged"):
        catch_up()
    append_commits(7)
    catch_up()
    assert batches == [(2, [0, 2]), (4, [3, 4]), (4, [3, 4]), (7, [7])]


def test_sync_store_corrects_retracted_payments_except_reviewed_or_preexisting(
    spark, locations, tmp_path
):
    topic_path, _, output_path = locations
    store = Store(spark, f"{tmp_path}/store")
    store.transactions.replace(
        create_stored_df(
            spark, [{"transaction_id": "old", "amount_src": 1, "action": "allowed"}]
        )
    )

    def score_and_sync(day, amount):
        records = [
            payment(10 * day + n, transaction_id, amount, days=day)
            for n, transaction_id in enumerate(("new", "old", "reviewed"))
        ]
        write_table(f"{topic_path}/{day}", MESSAGES_SCHEMA, records)
        score_stream(spark, *locations, CATCH_UP, live_views=False)
        sync_store(output_path, store)

    score_and_sync(day=2, amount=5)
    decide(store, "reviewed", "dismiss")
    original_ids = collect_sorted_tuples(
        store.payments(), "record_id", "transaction_id"
    )
    score_and_sync(day=1, amount=900)
    assert collect_sorted_tuples(
        store.payments(), "transaction_id", "amount_src", "action"
    ) == [
        ("new", 900, "pending_block"),
        ("old", 1, "allowed"),
        ("reviewed", 5, "dismissed"),
    ]
    assert (
        collect_sorted_tuples(store.payments(), "record_id", "transaction_id")
        == original_ids
    )
    written_files = list_files(store.location)
    sync_store(output_path, store)
    assert list_files(store.location) == written_files


def test_pipeline_recovers_from_crash_and_is_idempotent(
    spark, locations, tmp_path, crash_once
):
    topic_path, models_path, _ = locations
    store = Store(spark, f"{tmp_path}/store")
    store.transactions.replace(create_stored_df(spark, [{"transaction_id": "old"}]))
    write_table(f"{topic_path}/only", MESSAGES_SCHEMA, [payment(0, "new", 900)])
    decisions_path = write_table(
        tmp_path / "log", DECISIONS_SCHEMA, [(1, "new", "alert", None, None, at())]
    )
    crash_once(
        lambda: run_pipeline(
            spark, store.location, topic_path, models_path, decisions_path, CATCH_UP
        ),
        after=3,
    )
    run_pipeline(
        spark, store.location, topic_path, models_path, decisions_path, CATCH_UP
    )
    assert collect_sorted_tuples(store.payments(), "transaction_id", "action") == [
        ("new", "alerted"),
        ("old", None),
    ]
    assert collect_sorted_tuples(store.outbox.read(), "transaction_id", "action") == [
        ("new", "pending_block")
    ]


def test_latest_starting_offsets_apply_once_and_offset_gap_fails_stream(
    spark, locations
):
    topic_path = locations[0]
    for name, offsets in (("before", [0, 2]), ("after", [3, 4])):
        write_table(
            f"{topic_path}/{name}",
            MESSAGES_SCHEMA,
            [payment(offset, "same", 900) for offset in offsets],
        )
        stream = score_stream(
            spark,
            *locations,
            CATCH_UP,
            TopicReadOptions("newest", "stop"),
            live_views=False,
        )
    assert collect_sorted_tuples(
        reconcile_record_counts(spark, topic_path, stream.payments)
    ) == [(0, 2, 4, 2, 0, 1, 1, 1, 0)]
    write_table(f"{topic_path}/gap", MESSAGES_SCHEMA, [payment(7, "other", 1)])
    with pytest.raises(LostRecordsError, match="lacks 2 offsets"):
        score_stream(
            spark,
            *locations,
            CATCH_UP,
            TopicReadOptions("newest", "stop"),
            live_views=False,
        )
