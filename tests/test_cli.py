"""End-to-end tests of common CLI workflows."""

import re

import pytest

from tests.support import (
    at,
    run_named_sql,
    make_stored_rows,
    collect_sorted_tuples,
    write_table,
)
from tillguard.cli import main
from tillguard.jobs.store import Store
from tillguard.model.calibration import Calibration
from tillguard.model.registry import Registry
from tillguard.plans import inputs
from tillguard.schemas import (
    DATASET_SCHEMA,
    DECISIONS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)


@pytest.fixture
def tillguard(spark, capsys):
    def run(command, *flags, **options):
        arguments = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        assert main([command, *flags, *arguments]) == 0
        return capsys.readouterr().out

    return run


def test_score_and_query_commands(spark, tillguard, awkward_folder, tmp_path):
    dataset, models = (
        inputs.location(awkward_folder, name)
        for name in ("training_transactions", "saved_models")
    )
    tillguard("score", dataset=dataset, models=models, output=tmp_path / "scored")
    tillguard(
        "query", name="score_dataset", data=awkward_folder, output=tmp_path / "query"
    )
    scored_df, query_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("scored", "query")
    )
    assert collect_sorted_tuples(scored_df, *query_df.columns) == collect_sorted_tuples(
        query_df
    )
    assert "under_review" in tillguard("query", name="case_stats", data=awkward_folder)
    assert "The number of cases in each status." in tillguard("list-queries")


def test_load_csv_publish_and_stream_cases(spark, tillguard, awkward_folder, tmp_path):
    lines = [
        line
        for (line,) in collect_sorted_tuples(
            inputs.table(spark, awkward_folder, "dataset_lines"), "line"
        )
    ]
    (tmp_path / "delivery.csv").write_text(
        "\n".join([",".join(DATASET_SCHEMA), *lines]), encoding="utf-8"
    )
    dataset = tmp_path / "dataset"
    topic = tmp_path / "topic"
    accepted_count = sum(
        row["accepted"] for row in run_named_sql(awkward_folder, "load_dataset_files")
    )
    load_stdout = tillguard(
        "load-dataset",
        files=tmp_path / "delivery.csv",
        dataset=dataset,
        quarantine=tmp_path / "broken",
    )
    assert f"|{accepted_count} " in load_stdout

    tillguard("publish", dataset=dataset, topic=topic)
    decisions, models = (
        inputs.location(awkward_folder, name)
        for name in ("review_decisions", "saved_models")
    )
    output = tmp_path / "cases"
    stream_stdout = tillguard(
        "stream-cases",
        "--once",
        topic=topic,
        decisions=decisions,
        models=models,
        output=output,
    )
    assert "|hot " in stream_stdout


def test_init_store_then_retrain_and_calibrate(
    spark, tillguard, awkward_folder, tmp_path
):
    tables = ("scored_transactions", "model_metrics", "training_transactions")
    payments, metrics, dataset = (
        inputs.location(awkward_folder, name) for name in tables
    )
    store = tmp_path / "store"
    (expected_counts,) = run_named_sql(awkward_folder, "initialize_store")
    assert str(expected_counts["duplicates_removed"]) in tillguard(
        "init-store", payments=payments, metrics=metrics, store=store
    )
    tillguard("retrain", dataset=dataset, payments=store, models=tmp_path / "models")
    assert Registry(spark, str(tmp_path / "models")).highest_version() == 1
    tillguard("calibrate", payments=store, output=tmp_path / "calibration")
    assert (
        len(Calibration.load(spark, str(tmp_path / "calibration")).steps.boundaries) > 0
    )


def test_case_review_workflow(tillguard, tmp_path):
    case = {"prediction": 1, "case_status": "pending", "amount_src": 5000}
    rows = [
        case | {"transaction_id": f"case-{day}", "inserted_at": at(days=day)}
        for day in range(3)
    ]
    payments = write_table(
        tmp_path / "payments", TRANSACTIONS_SCHEMA, make_stored_rows(rows)
    )
    store = tmp_path / "store"
    decisions = write_table(
        tmp_path / "log",
        DECISIONS_SCHEMA,
        [(1, "case-1", "block", None, "kim", at(days=5))],
    )

    def list_case_ids(command, **options):
        return list(
            dict.fromkeys(
                re.findall(r"case-\d", tillguard(command, payments=store, **options))
            )
        )

    tillguard("init-store", payments=payments, store=store)
    assert list_case_ids("worklist") == ["case-2", "case-1", "case-0"]
    tillguard("review", decisions=decisions, store=store)
    tillguard("decide", store=store, transaction="case-2", decision="dismiss")
    assert "2025-03-09" in tillguard("lay-out", store=store)
    assert list_case_ids("worklist") == ["case-0"]
    assert "amount_very_high" in tillguard(
        "worklist", payments=store, status="confirmed", limit=5000
    )
    assert list_case_ids("find", since="2025-03-08", until="2025-03-09") == ["case-1"]


@pytest.mark.usefixtures("spark")
def test_user_error_is_reported_on_one_line(tmp_path, capsys):
    assert (
        main(["evaluate", "--dataset", str(tmp_path), "--models", str(tmp_path)]) == 1
    )
    assert (
        capsys.readouterr().err
        == f"tillguard: no model is saved at {tmp_path}; train one first\n"
    )
