"""Tests for the files published by the monitor, summary report and export jobs."""

import csv
from itertools import groupby
from pathlib import Path

import pytest

from tests.support import (
    at,
    collect_dicts,
    only,
    settings,
    run_named_sql,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.jobs import reports
from tillguard.operators import alerts, cases, customers, search
from tillguard.operators.summary import SECTIONS
from tillguard.plans import inputs
from tillguard.schemas import TRANSACTIONS_SCHEMA
from tillguard.sources.commits import CommitLog
from tillguard.sources.exports import read_export


@pytest.fixture
def stored(spark, awkward_folder):
    return inputs.read_store(spark, awkward_folder)


def list_published_files(spark, location, pattern):
    return sorted(Path(CommitLog(spark, str(location)).latest().location).glob(pattern))


def get_ids_newest_first(transactions_df):
    return [
        record_id
        for _, record_id in reversed(
            collect_sorted_tuples(transactions_df, "inserted_at", "record_id")
        )
    ]


def test_export_is_sorted_newest_first_across_files(spark, stored, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        location = reports.export_transactions(stored, "no such type", str(tmp_path))
    assert location.endswith("/all")
    files = list_published_files(spark, location, "*.csv")
    exported_ids = []
    assert len(files) > 1
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == list(TRANSACTIONS_SCHEMA)
        exported_ids += [int(row[0]) for row in rows]
    assert exported_ids == get_ids_newest_first(stored)

    export_df = read_export(spark, location, TRANSACTIONS_SCHEMA)
    assert collect_sorted_tuples(export_df, "ordinal", "record_id") == list(
        enumerate(exported_ids, 1)
    )
    assert collect_sorted_tuples(export_df.drop("ordinal")) == collect_sorted_tuples(
        stored.replace("", None)
    )


def test_export_rerun_overwrites_and_limit_keeps_newest_rows(spark, stored, tmp_path):
    reports.export_transactions(stored, "fraud", str(tmp_path))
    location = reports.export_transactions(stored, "fraud", str(tmp_path), limit=7)
    exported_rows = collect_sorted_tuples(
        read_export(spark, location, TRANSACTIONS_SCHEMA), "ordinal", "record_id"
    )
    assert exported_rows == list(
        enumerate(get_ids_newest_first(stored.filter("prediction = 1"))[:7], 1)
    )


def test_refresh_monitor_replaces_all_panels(spark, awkward_folder, stored, tmp_path):
    metrics_df = inputs.metrics(spark, awkward_folder)
    reports.refresh_monitor(stored.limit(3), metrics_df, str(tmp_path))
    reports.refresh_monitor(stored, metrics_df, str(tmp_path))

    def collect_panel(name, *columns):
        return collect_sorted_tuples(
            reports.read_panel(spark, str(tmp_path), name), *columns
        )

    assert collect_panel("figures", "total_transactions") == [(stored.count(),)]
    assert collect_panel("transactions", "ordinal", "record_id") == list(
        enumerate(get_ids_newest_first(stored)[:30], 1)
    )
    active_alerts = sorted(
        (row["ordinal"], row["transaction_id"])
        for row in run_named_sql(awkward_folder, "recent_alerts")
    )
    assert collect_panel("alerts", "ordinal", "transaction_id") == active_alerts[:20]
    channel_columns = ("channel", "total", "fraud_count")
    expected_channels = {
        tuple(map(row.get, channel_columns))
        for row in run_named_sql(awkward_folder, "fraud_by_channel")
    }
    assert set(collect_panel("channels", *channel_columns)) == expected_channels


def test_summary_orders_sections_and_sorts_channels_by_fraud_count(
    spark, awkward_folder, stored, tmp_path
):
    input_dfs = (
        stored,
        inputs.metrics(spark, awkward_folder),
        inputs.read_notices(spark, awkward_folder),
    )
    summary_df = reports.write_summary(*input_dfs, str(tmp_path))
    (file,) = list_published_files(spark, tmp_path, "*.txt")
    lines = file.read_text(encoding="utf-8").splitlines()
    assert len(lines) == summary_df.count()
    assert [
        section for section, _ in groupby(line.split()[0] for line in lines)
    ] == list(SECTIONS)
    fraud_counts = [int(line.split()[-1]) for line in lines if ": fraud count" in line]
    assert len(fraud_counts) > 3
    assert fraud_counts == sorted(fraud_counts, reverse=True)


def test_alert_expires_after_exactly_one_hour_unless_renewed(spark):
    rows = [
        ("just expired", 1, at()),
        ("still live", 1, at(microseconds=1)),
        ("renewed", 1, at(hours=-5)),
        ("renewed", 1, at(minutes=30)),
        ("renewed", 0, at(hours=1)),
    ]
    transactions_df = create_stored_df(
        spark,
        [
            dict(zip(("transaction_id", "prediction", "inserted_at"), row))
            for row in rows
        ],
    )
    assert only(alerts.alert_counts(transactions_df)) == {
        "total_alerts": 3,
        "active_alerts": 2,
    }
    assert collect_sorted_tuples(
        alerts.recent_alerts(transactions_df), "ordinal", "record_id"
    ) == [(1, 4), (2, 2)]


def test_customer_totals_reset_only_when_gap_exceeds_one_day(spark):
    timestamps_by_customer = {
        "steady": [at(), at(hours=24), at(hours=48)],
        "paused": [at(microseconds=-1), at(hours=24)],
        "gone": [at()],
    }
    rows = [
        {"customer_id": customer_id, "inserted_at": ts}
        for customer_id, timestamps in timestamps_by_customer.items()
        for ts in timestamps
    ]
    active_df = customers.active_customers(create_stored_df(spark, rows))
    assert collect_sorted_tuples(active_df, "customer_id", "transaction_count") == [
        ("paused", 1),
        ("steady", 3),
    ]


def test_search_and_review_queue_apply_query_arguments(stored):
    assert [
        row["record_id"]
        for row in collect_dicts(search.find(stored).orderBy("ordinal"))
    ] == get_ids_newest_first(stored)[:100]
    top_amounts_df = search.find(
        stored, stored.channel == "atm", sort_by="amount_src", limit=2
    )
    assert (
        collect_sorted_tuples(top_amounts_df, "amount_src", "record_id")
        == collect_sorted_tuples(
            stored.filter("channel = 'atm' AND amount_src IS NOT NULL"),
            "amount_src",
            "record_id",
        )[-2:]
    )
    for status in ("all", "under_review"):
        expected_df = cases.get_review_queues(stored, limit=5).filter(
            f"queue_name = '{status}'"
        )
        assert collect_sorted_tuples(
            cases.get_review_queue(stored, status, 5), "ordinal", "record_id"
        ) == collect_sorted_tuples(expected_df, "ordinal", "record_id")
