"""Test sliced window scans against a sequential Python scan of each sorted group."""

import random
from itertools import groupby

import pytest

from tests.support import collect_dicts, create_df, settings, collect_sorted_tuples
from tillguard.operators import ordered
from tillguard.operators.ordered import SLICE_ROWS_CONF, OrderedGroups

EVENT_SCHEMA = {"owner": "string", "time": "bigint", "id": "bigint", "value": "bigint"}


@pytest.fixture(scope="module")
def rows():
    """Return rows skewed towards one owner and the null owner, with mostly tied times and mostly null values."""
    rng = random.Random(3)
    return [
        {
            "owner": rng.choice(["large", "large", None, f"small{rng.randrange(60)}"]),
            "time": rng.choice([5, 5, rng.randrange(10)]),
            "id": row_id,
            "value": rng.randrange(-50, 50) if rng.random() < 0.1 else None,
        }
        for row_id in range(600)
    ]


def sort_and_group(rows, keys):
    def get_group_key(row):
        return [str(row[key]) for key in keys]

    sorted_rows = sorted(
        rows, key=lambda row: (get_group_key(row), row["time"], row["id"])
    )
    return [list(group) for _, group in groupby(sorted_rows, get_group_key)]


@pytest.fixture(params=["2", "25", "1000000"])
def slicing(request, spark):
    with settings(spark, {SLICE_ROWS_CONF: request.param}):
        yield


@pytest.mark.usefixtures("slicing")
@pytest.mark.parametrize("keys", [["owner"], []])
def test_window_measures_match_sequential_scan(spark, rows, keys):
    result_df = OrderedGroups(
        create_df(spark, EVENT_SCHEMA, rows), keys, ["time", "id"]
    ).scan(
        total=ordered.sum_before("value"),
        highest=ordered.max_before("value"),
        last=ordered.last_before("value"),
        next_id=ordered.next_value("id"),
        size=ordered.group_sum("1"),
        least=ordered.group_min("value"),
    )
    expected = {}
    for group in sort_and_group(rows, keys):
        for i, row in enumerate(group):
            preceding_values = [
                other["value"] for other in group[:i] if other["value"] is not None
            ]
            expected[row["id"]] = row | {
                "total": sum(preceding_values),
                "highest": max(preceding_values, default=None),
                "last": preceding_values[-1] if preceding_values else None,
                "next_id": group[i + 1]["id"] if i + 1 < len(group) else None,
                "size": len(group),
                "least": min(
                    (other["value"] for other in group if other["value"] is not None),
                    default=None,
                ),
            }
    assert sorted(collect_dicts(result_df), key=lambda row: row["id"]) == [
        expected[row_id] for row_id in sorted(expected)
    ]


@pytest.mark.usefixtures("slicing")
def test_lookahead_spans_multiple_slices(spark, rows):
    groups = OrderedGroups(
        create_df(spark, EVENT_SCHEMA, rows), ["owner"], ["time", "id"]
    )
    expected = sorted(
        (
            row["id"],
            ([other["value"] for other in group[i + 1 : i + 6]] + [None] * 5)[:5],
        )
        for group in sort_and_group(rows, ["owner"])
        for i, row in enumerate(group)
    )
    assert (
        collect_sorted_tuples(groups.upcoming("value", 5, "ahead"), "id", "ahead")
        == expected
    )


@pytest.mark.usefixtures("slicing")
def test_exact_quantiles_use_nearest_rank_method(spark, rows):
    quantiles = {"half": (1, 2), "most": (9, 10)}
    result_df = ordered.exact_quantiles(
        create_df(spark, EVENT_SCHEMA, rows), ["owner"], "id % 97", quantiles
    )
    expected = {}
    for group in sort_and_group(rows, ["owner"]):
        values = sorted(row["id"] % 97 for row in group)
        expected[group[0]["owner"]] = (
            values[-(-len(values) // 2) - 1],
            values[-(-9 * len(values) // 10) - 1],
        )
    assert {
        owner: tuple(quantile_values)
        for owner, *quantile_values in collect_sorted_tuples(result_df)
    } == expected


def test_window_partition_size_is_bounded_under_skew(spark):
    """Window partitions stay small even when half the rows share the same owner and time."""
    skewed_df = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, -1, id % 5000) AS owner", "if(id % 2 = 0, 0, id) AS time", "id"
    )
    slice_size_measure = ordered.WindowMeasure(
        "1",
        ordered.group_sum("1").over,
        ordered.group_sum("1").summary,
        lambda local, _: local,
    )
    with settings(spark, {SLICE_ROWS_CONF: "500"}):
        sizes_df = OrderedGroups(skewed_df, ["owner"], ["time", "id"]).scan(
            window_size=slice_size_measure
        )
    assert sizes_df.groupBy().max("window_size").first()[0] < 1500
