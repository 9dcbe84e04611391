"""Boundary tests for row-level expressions and rules."""

import sys
from datetime import UTC, datetime

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, when

from tests.support import (
    evaluate,
    create_df,
    only,
    settings,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.functions.display import (
    format_fixed_point,
    format_heading,
    format_currency,
)
from tillguard.functions.expressions import double, with_bucket_index
from tillguard.functions.parsing import (
    finite_or_null,
    parse_double,
    parse_flag,
    parse_int,
)
from tillguard.functions.scores import fraud_class_probability, probability_bucket
from tillguard.functions.times import event_time, utc_date, utc_hour, utc_weekday
from tillguard.model.logistic import triage
from tillguard.operators.cases import with_reasons
from tillguard.operators.monitoring import volume_over_time


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


TIMESTAMP_CASES = {
    "2024-01-07T01:02:03.123456": utc(2024, 1, 7, 1, 2, 3, 123456),
    "  2024-01-07 01:02:03 ": utc(2024, 1, 7, 1, 2, 3),
    "2024-01-07T01:02:03.1234567Z": utc(2024, 1, 7, 1, 2, 3, 123456),
    "2024-01-07T01:02:03+05:30": utc(2024, 1, 6, 19, 32, 3),
    "2024-01-07T01:02:03-0800": utc(2024, 1, 7, 9, 2, 3),
    "2024-01-07T01:02": utc(2024, 1, 7, 1, 2),
    "2024-01-07T01:02Z": utc(2024, 1, 7, 1, 2),
    "2024-01-07T01:02+01:00": utc(2024, 1, 7, 0, 2),
    "2024-03-10T02:30:00": utc(2024, 3, 10, 2, 30),
    **dict.fromkeys(
        [
            "2025-02-30T10:15:00",
            "2024-01-07T25:00:00",
            "2024-1-7 1:2:3",
            "2024",
            "now",
            "",
            None,
        ]
    ),
    **dict.fromkeys(
        [
            "2024-01-07T01:02:03 Europe/Paris",
            "2024-01-07T01:02:03\n",
            "2024-01-07T01:02:03+99:00",
        ]
    ),
}


def assert_evaluates_to(spark, expression, data_type, expected):
    assert evaluate(spark, expression, data_type, expected) == list(expected.values())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_is_parsed_as_utc(spark, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_evaluates_to(spark, event_time("x"), "string", TIMESTAMP_CASES)


def test_utc_date_parts_handle_pre_epoch_timestamps(spark):
    expected = {
        utc(1969, 12, 31, 23, 59, 59): "1969-12-31 23 4",
        utc(2024, 1, 7): "2024-01-07 0 1",
    }
    fields = ", ".join(
        f"string({field('x')})" for field in (utc_date, utc_hour, utc_weekday)
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        assert_evaluates_to(spark, f"concat_ws(' ', {fields})", "timestamp", expected)


@pytest.mark.parametrize(("minutes", "start"), [(5, 10), (7, 4)])
def test_time_buckets_are_aligned_to_year_2000(spark, minutes, start):
    stored_df = create_stored_df(spark, [{"inserted_at": utc(2024, 1, 1, 0, 10)}])
    assert only(volume_over_time(stored_df, minutes))["bucket_start"] == utc(
        2024, 1, 1, 0, start
    )


def test_parse_double_accepts_only_decimal_notation(spark):
    valid = {" 12.50 ": 12.5, "-5": -5, "+.5": 0.5, "5.": 5, "1.079e+02": 107.9}
    invalid = [
        "1,250.00",
        "$5",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x1p3",
        "\t5",
        "5\n",
        ".",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        finite_or_null(parse_double("x")),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_parse_int_accepts_only_32_bit_integers(spark):
    valid = {" +7 ": 7, "007": 7, "-2147483648": -(2**31)}
    assert_evaluates_to(
        spark,
        parse_int("x"),
        "string",
        valid | dict.fromkeys(["2147483648", "2.0", "1e3", "٣"]),
    )


def test_parse_flag_matches_only_true_ignoring_case(spark):
    assert_evaluates_to(
        spark,
        parse_flag("x"),
        "string",
        {"TRUE": 1, "tRue": 1, " TRUE": 0, "true\n": 0, "1": 0, "yes": 0, None: 0},
    )
    assert_evaluates_to(spark, parse_flag("x"), "boolean", {True: 1, False: 0, None: 0})


def test_formats_currency_and_headings(spark):
    amounts = {
        1234.5: "$1,234.50",
        -25.5: "$-25.50",
        2.675: "$2.67",
        0.125: "$0.12",
        None: "$0.00",
    }
    assert_evaluates_to(spark, format_currency("x"), "double", amounts)
    assert_evaluates_to(
        spark,
        format_heading("x"),
        "string",
        {"pending_block": "PENDING BLOCK", "": "", None: "-"},
    )


@pytest.mark.parametrize("places", [1, 2, 3, 4])
def test_format_fixed_point_rounds_midpoints_by_binary_value(spark, places):
    midpoints = [
        sign * (10 * n + 5) / 10 ** (places + 1)
        for n in range(2000)
        for sign in (1, -1)
    ]
    assert_evaluates_to(
        spark,
        format_fixed_point("x", places),
        "double",
        {value: f"{value:.{places}f}" for value in midpoints},
    )


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.floats(-1e17, 1e17) | strategies.floats(-1e308, 1e308),
        min_size=100,
        max_size=100,
    )
)
def test_format_currency_matches_python(spark, amounts):
    assert evaluate(spark, format_currency("x"), "double", amounts) == [
        f"${amount:,.2f}" for amount in amounts
    ]


@pytest.mark.parametrize("places", [0, 2, 4])
def test_format_fixed_point_is_exact_for_large_numbers(spark, places):
    numbers = [
        1e15 + 0.125,
        1e15 + 1.5,
        -(2.0**62),
        2.0**63,
        99_999_999_999.99999,
        1e10,
        1e23,
        -sys.float_info.max,
    ]
    assert_evaluates_to(
        spark,
        format_fixed_point("x", places, grouped=True),
        "double",
        {number: f"{number:,.{places}f}" for number in numbers},
    )
    assert_evaluates_to(
        spark,
        format_fixed_point("x", places),
        "double",
        {number: f"{number:.{places}f}" for number in numbers},
    )


def test_double_literals_are_exact(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, 1e22, float("inf")]
    assert list(spark.range(1).selectExpr(*map(double, values)).first()) == values


def test_histogram_buckets_include_their_lower_bound(spark):
    in_range = {
        0.0: "0.0",
        0.3: "0.3",
        0.6: "0.6",
        0.7: "0.7",
        0.29999999999999993: "0.2",
        1.0: "0.9",
        1.005: "0.9",
    }
    assert_evaluates_to(
        spark,
        probability_bucket("x"),
        "double",
        in_range | dict.fromkeys([1.01, -0.1, None], "other"),
    )


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9])
def test_bucket_index_counts_boundaries_at_or_below_value(spark, size):
    boundaries = [2 * (i // 2) + 1 for i in range(size)]
    result_df = with_bucket_index(spark.range(12), "passed", "id", boundaries, "bigint")
    assert collect_sorted_tuples(result_df) == [
        (value, sum(boundary <= value for boundary in boundaries))
        for value in range(12)
    ]


def test_triage_blocks_only_flagged_payments_above_ninety_percent(spark):
    predictions = [(0.0, 0.35), (0.0, 0.95), (1.0, 0.36), (1.0, 0.9), (1.0, 0.91)]
    scored_df = create_df(
        spark, {"prediction": "double", "fraud_probability": "double"}, predictions
    )
    assert [row[2:] for row in collect_sorted_tuples(triage(scored_df))] == [
        ("allowed", None),
        ("allowed", None),
        ("pending_review", "pending"),
        ("pending_review", "pending"),
        ("pending_block", "pending"),
    ]


def test_fraud_probability_is_zero_for_null_and_short_vectors(spark):
    arrays_df = create_df(
        spark, {"values": "array<double>"}, [(None,), ([1.0],), ([0.2, 0.8],)]
    )
    vectors_df = arrays_df.select(
        when(col("values").isNotNull(), array_to_vector("values")).alias("probability")
    )
    assert [
        row[0] for row in vectors_df.select(fraud_class_probability()).collect()
    ] == [0, 0, 0.8]


RULE_BOUNDS = {
    "fraud_probability": {0.7: None, 0.71: "model_confidence"},
    "amount_src": {
        1000: None,
        1000.01: "amount_high",
        3000: "amount_high",
        3000.01: "amount_very_high",
    },
    "risk_score_internal": {
        0.4: None,
        0.41: "risk_elevated",
        0.6: "risk_elevated",
        0.61: "risk_high",
    },
    "ip_risk_score": {0.5: None, 0.51: "ip_risk"},
    "device_trust_score": {
        0: None,
        -0.1: "device_untrusted",
        0.29: "device_untrusted",
        0.3: None,
    },
    "new_device_flag": {0: None, 1: "new_device"},
    "location_mismatch_flag": {0: None, 1: "location_mismatch"},
    "txn_velocity_1h": {
        2.9: None,
        3: "velocity_1h_elevated",
        4.9: "velocity_1h_elevated",
        5: "velocity_1h_high",
    },
    "txn_velocity_24h": {14.9: None, 15: "velocity_24h"},
    "chargeback_history_count": {1: None, 2: "chargebacks"},
    "corridor_risk": {0.5: None, 0.51: "corridor_risk"},
}


def test_reason_codes_trigger_at_rule_thresholds(spark):
    test_cases = [
        (name, value, code)
        for name, bounds in RULE_BOUNDS.items()
        for value, code in bounds.items()
    ]
    cases_df = with_reasons(
        create_stored_df(spark, [{name: value} for name, value, _ in test_cases])
    )
    codes = [
        code for _, code in collect_sorted_tuples(cases_df, "record_id", "reason_codes")
    ]
    assert codes == [code or "combined_signals" for _, _, code in test_cases]


def test_reports_first_four_reasons_with_values(spark):
    case = only(
        with_reasons(
            create_stored_df(
                spark, [{name: max(bounds) for name, bounds in RULE_BOUNDS.items()}]
            )
        )
    )
    assert (
        case["reason_codes"] == "model_confidence; amount_very_high; risk_high; ip_risk"
    )
    sentences = case["reason_text"].split("; ")
    for sentence, value in zip(
        sentences, ["71.0%", "$3,000.01", "0.61", "0.51"], strict=True
    ):
        assert value in sentence
