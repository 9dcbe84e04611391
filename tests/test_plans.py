"""Tests for physical plan properties that keep queries fast on large tables."""

import re

import pytest

from tests.support import settings
from tillguard.operators.links import shared_identifier_groups
from tillguard.operators.ordered import SLICE_ROWS_CONF
from tillguard.plans import inputs
from tillguard.plans.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan(spark, awkward_folder, capsys):
    def explain(query):
        with settings(
            spark, {SLICE_ROWS_CONF: "50", "spark.sql.maxMetadataStringLength": "10000"}
        ):
            (
                QUERIES[query](spark, awkward_folder)
                if isinstance(query, str)
                else query
            ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "transaction_features",
        "score_dataset",
        "train_test_split",
        "transaction_view",
        "flag_reasons",
        "feature_contributions",
    ],
)
def test_row_level_queries_avoid_shuffles_and_udfs(plan, name):
    assert not re.search("Exchange|Python|UDF", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "find_transactions",
        "recent_transactions",
        "case_review_worklist",
        "recent_alerts",
    ],
)
def test_top_n_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text
    assert "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    ["case_stats", "case_queues", "reason_outcomes", "alert_count", "flag_reasons"],
)
def test_case_queries_push_down_prediction_filter(plan, name):
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(prediction,1.0\)", plan(name))


def test_scans_prune_unused_columns(plan):
    assert (
        "ReadSchema: struct<amount_src:double,prediction:double,fraud_probability:double>"
        in plan("fraud_stats")
    )
    assert "email" not in plan("rescore_store")


def test_lookup_applies_broadcast_semi_join_before_shuffle(spark, plan):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = plan("transaction_lookup").splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "scored_transactions" in line
    )
    exchange_index = max(
        i for i in range(scan_index) if "Exchange hashpartitioning" in lines[i]
    )
    assert any(
        re.search("BroadcastHashJoin .* LeftSemi", line)
        for line in lines[exchange_index:scan_index]
    )


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_folder, plan):
    for query in (
        "case_queues",
        shared_identifier_groups(inputs.dataset(spark, awkward_folder)),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", plan(query))


@pytest.mark.parametrize(
    "name",
    [
        "amount_outliers",
        "activity_after_block",
        "case_customer_history",
        "case_history",
        "rapid_country_changes",
        "message_delivery_audit",
        "ranking_quality",
        "segment_model_quality",
    ],
)
def test_payment_windows_are_partitioned_by_slice(plan, name):
    plan_text = plan(name)
    windows = re.findall(r"- Window \[.*", plan_text)
    assert windows
    assert all("_slice" in window for window in windows)
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_text)
