"""Tests that approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    collect_dicts,
    only,
    run_sql,
    run_named_sql,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.operators import quality, sketches
from tillguard.plans.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(
    params=["sample_folder", "awkward_folder", "blank_folder", "empty_folder"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    return run_sql(folder, f"FROM {name}").to_pylist()


def assert_near_quantile(sorted_values, quantile, estimate):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def assert_roc_curve_close(points, scored_table, exact_auc):
    scores = scored_table["fraud_probability"].to_numpy()
    labels = scored_table["is_fraud"].to_numpy()
    points = sorted(points, key=lambda point: -point["cutoff"])
    for label, count_column in ((1, "true_positives"), (0, "false_positives")):
        sorted_scores = np.sort(scores[labels == label])
        expected_counts = len(sorted_scores) - np.searchsorted(
            sorted_scores, [point["cutoff"] for point in points]
        )
        assert [point[count_column] for point in points] == expected_counts.tolist()
        assert points[-1][count_column] == len(sorted_scores)
    tpr, fpr = (
        [0, *(point[rate] for point in points)]
        for rate in ("fraud_recall", "false_positive_rate")
    )
    assert np.trapezoid(tpr, fpr) == pytest.approx(exact_auc, abs=0.002)


def test_active_customers(spark, folder):
    payments = table(folder, "scored_transactions")
    estimates = collect_dicts(QUERIES["approx_active_customers"](spark, folder))
    assert {day["report_date"]: day["total"] for day in estimates} == Counter(
        row["inserted_at"].date() for row in payments
    )
    for day in estimates:
        for suffix, window_days in (("", 1), ("_7d", 7)):
            recent = [
                row
                for row in payments
                if 0
                <= (day["report_date"] - row["inserted_at"].date()).days
                < window_days
            ]
            flagged = [row for row in recent if row["prediction"] == 1]
            for name, rows in (("customers", recent), ("flagged_customers", flagged)):
                assert day[name + suffix] == len(
                    {row["customer_id"] for row in rows} - {None}
                )


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    payments_df = spark.range(400_000, numPartitions=1).selectExpr(
        "string(id) AS customer_id",
        "timestamp_seconds(id % 2 * 86400) AS inserted_at",
        "1D AS prediction",
    )
    estimates = collect_sorted_tuples(
        sketches.distinct_customers(payments_df).drop("total")
    )
    assert estimates[1][1:] == pytest.approx(
        (200_000, 200_000, 400_000, 400_000), rel=0.03
    )
    duplicated_df = payments_df.unionAll(payments_df.sample(0.5, seed=1)).repartition(7)
    assert (
        collect_sorted_tuples(sketches.distinct_customers(duplicated_df).drop("total"))
        == estimates
    )


def test_amount_quantiles(spark, folder):
    groups = defaultdict(list)
    for row in table(folder, "scored_transactions"):
        if row["amount_src"] is not None:
            groups[row["channel"], row["prediction"] == 1].append(row["amount_src"])
    estimates = collect_dicts(QUERIES["approx_amount_quantiles"](spark, folder))
    assert len(estimates) == len(groups)
    for group in estimates:
        amounts = sorted(groups[group["channel"], group["flagged"]])
        assert (group["row_count"], group["min_amount"], group["max_amount"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile in (50, 90, 99):
            assert_near_quantile(amounts, percentile / 100, group[f"p{percentile}"])


def test_quantiles_of_many_merged_sketches(spark):
    payments_df = spark.range(500_000, numPartitions=60).selectExpr(
        "'web' AS channel",
        "0D AS prediction",
        "double(id * 7919 % 500000) AS amount_src",
    )
    group = only(sketches.amount_quantiles(payments_df))
    for percentile in (50, 90, 99):
        assert_near_quantile(range(500_000), percentile / 100, group[f"p{percentile}"])


def test_message_lateness(spark, folder):
    event_times = {
        row["timestamp"]: row["event_time"]
        for row in run_named_sql(folder, "payment_times")
    }
    delays_by_date = defaultdict(list)
    for row in run_named_sql(folder, "decode_messages"):
        if paid_at := event_times.get(row["timestamp"]):
            microseconds = (row["received_at"] - paid_at) // timedelta(microseconds=1)
            delays_by_date[row["received_at"].date()].append(microseconds / 1e6)
    estimates = collect_dicts(QUERIES["approx_message_lateness"](spark, folder))
    assert len(estimates) == len(delays_by_date)
    for day in estimates:
        delays = sorted(delays_by_date[day["report_date"]])
        assert (day["message_count"], day["max_seconds"]) == (len(delays), delays[-1])
        assert day["over_hour_count"] == sum(delay > 3600 for delay in delays)
        for percentile in (50, 95, 99):
            assert_near_quantile(
                delays, percentile / 100, day[f"p{percentile}_seconds"]
            )


def assert_heavy_hitters(estimated_counts, values):
    exact_counts = Counter(value for value in values if value is not None)
    total = exact_counts.total()
    assert estimated_counts.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.005 * total
    }
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= 0.004 * total
        assert abs(estimate - exact_counts[value]) <= 0.001 * total


def test_heavy_hitters(spark, folder):
    estimates = collect_sorted_tuples(QUERIES["approx_heavy_hitters"](spark, folder))
    payments = table(folder, "training_transactions")
    for column in ("customer_id", "device_id", "ip_address"):
        estimated_counts = {
            value: count for id_type, value, count in estimates if id_type == column
        }
        assert_heavy_hitters(estimated_counts, [row[column] for row in payments])


def test_heavy_hitters_with_high_cardinality_and_mostly_nulls(spark):
    device_id_expr = """CASE
        WHEN id % 5 > 0 THEN NULL WHEN id % 1000 = 0 THEN 'heavy' WHEN id % 1300 = 5 THEN 'light' ELSE string(id)
    END"""
    payments_df = spark.range(1_000_000, numPartitions=12).selectExpr(
        f"{device_id_expr} AS device_id"
    )
    estimated_counts = dict(
        collect_sorted_tuples(
            sketches.heavy_hitters(payments_df, ["device_id"]),
            "id_value",
            "estimated_count",
        )
    )
    assert list(estimated_counts) == ["heavy"]
    assert_heavy_hitters(
        estimated_counts, payments_df.toArrow()["device_id"].to_pylist()
    )


def test_downsampled_curves(spark, folder):
    points = collect_dicts(QUERIES["approx_roc_curve"](spark, folder))
    (exact_metrics,) = run_named_sql(folder, "ranking_quality")
    if exact_metrics["auc_roc"] is None:
        assert points == []
    else:
        scored_table = run_sql(
            folder, f"FROM scored_transactions WHERE {quality.SCORED_AND_LABELLED}"
        )
        assert_roc_curve_close(points, scored_table, exact_metrics["auc_roc"])


def test_downsampled_curves_with_class_imbalance_and_tied_scores(spark):
    scored_df = spark.range(300_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0.5D, id / 300000) AS fraud_probability",
        "double(id > 298000 OR id % 999 = 0) AS is_fraud",
    )
    points = collect_dicts(sketches.downsampled_curves(scored_df))
    scored_table = scored_df.toArrow()
    assert 1000 <= len(points) <= 1200
    exact_auc = only(quality.compute_auc(scored_df, "fraud_probability"))["auc_roc"]
    assert_roc_curve_close(points, scored_table, exact_auc)


def test_curve_is_empty_for_single_class_input(spark):
    assert (
        collect_dicts(
            sketches.downsampled_curves(
                create_stored_df(spark, [{"is_fraud": 1, "fraud_probability": 0.5}])
            )
        )
        == []
    )
