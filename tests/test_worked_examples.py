"""Boundary tests for each rule, using small inputs and hand-calculated expected values."""

import math

import pytest

from tests.support import (
    at,
    create_df,
    make_topic_record,
    create_stored_df,
    collect_sorted_tuples,
)
from tillguard.operators import (
    audits,
    cases,
    customers,
    decisions,
    drift,
    notices,
    quality,
    signals,
)
from tillguard.schemas import (
    DATASET_SCHEMA,
    DECISIONS_SCHEMA,
    MESSAGES_SCHEMA,
    NOTIFICATIONS_SCHEMA,
)


def make_payment(timestamp, **fields):
    """Build a payment for customer ``ana`` with ``timestamp`` as both its event and insertion time."""
    return {
        "customer_id": "ana",
        "timestamp": str(timestamp),
        "inserted_at": timestamp,
        **fields,
    }


def test_case_audit_trail(spark):
    stored_df = create_stored_df(
        spark,
        [{"transaction_id": "a", "action": "pending_block"}, {"transaction_id": "a"}],
    )
    decision_rows = [
        (9, "a", "set_status", "under_review", None, at(hours=1)),
        (3, "a", "block", "stray", "kim", at(hours=2)),
        (3, "a", "block", "stray", "kim", at(hours=2)),
        (4, "a", "set_status", "pending", "lee", at(hours=2)),
        (5, "a", "set_status", None, "lee", at(hours=3)),
        (6, "A", "dismiss", None, "lee", at(hours=3)),
    ]
    assert collect_sorted_tuples(
        decisions.audit_trail(
            stored_df, create_df(spark, DECISIONS_SCHEMA, decision_rows)
        ).drop("transaction_id", "decision")
    ) == [
        (
            3,
            1,
            2,
            "under_review",
            "confirmed",
            "pending_block",
            "blocked",
            "kim",
            at(hours=2),
            at(hours=2),
        ),
        (
            4,
            1,
            3,
            "confirmed",
            "pending",
            "blocked",
            "blocked",
            "lee",
            at(hours=2),
            None,
        ),
        (
            9,
            1,
            1,
            None,
            "under_review",
            "pending_block",
            "pending_block",
            "analyst",
            at(hours=1),
            at(hours=2),
        ),
    ]


def test_notice_reconciliation(spark):
    actions = [
        ("a", "blocked"),
        ("b", "alerted"),
        ("c", "blocked"),
        ("d", "allowed"),
        ("d", "blocked"),
        ("e", None),
    ]
    stored_df = create_stored_df(
        spark,
        [{"transaction_id": txn_id, "action": action} for txn_id, action in actions],
    )
    sent_notices = [
        ("a", "block"),
        ("a", None),
        ("b", "block"),
        *[("c", "block")] * 2,
        ("d", "block"),
        ("x", None),
        (None, None),
    ]
    notice_rows = [
        {"notice_id": i, "transaction_id": txn_id, "kind": kind}
        for i, (txn_id, kind) in enumerate(sent_notices)
    ]
    assert collect_sorted_tuples(
        notices.reconcile_notices(
            stored_df, create_df(spark, NOTIFICATIONS_SCHEMA, notice_rows)
        )
    ) == [
        ("a", "block", 2, 1, "ok"),
        ("b", "alert", 1, 0, "missing"),
        ("c", "block", 2, 2, "repeated"),
        ("d", None, 1, 0, "unexpected"),
        ("x", None, 1, 0, "unknown_transaction"),
    ]


def test_feature_drift(spark):
    training_df = create_stored_df(
        spark, [{"amount_src": amount, "channel": "web"} for amount in (1, 2)]
    )
    live_df = create_stored_df(
        spark, [{"amount_src": 2, "channel": "web"}, {"amount_src": 2.5}]
    )
    drift_by_feature = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(drift.stability_indexes(training_df, live_df))
    }
    # Bin proportions shift from 3/7, 3/7, 1/7 to 1/7, 3/7, 3/7 for amount, and from 5/6, 1/6 to 1/2, 1/2 for channel.
    assert drift_by_feature["amount_src"] == pytest.approx(
        (2, 2, 3, 4 / 7 * math.log(3))
    )
    assert drift_by_feature["channel"] == pytest.approx((2, 2, 2, math.log(5) / 3))
    assert (
        drift_by_feature["corridor_risk"]
        == drift_by_feature["kyc_tier"]
        == (2, 2, 1, 0)
    )


def test_reviewer_performance(spark):
    reviews = [
        ("confirmed", 1, 0),
        ("confirmed", 0, 10),
        ("false_positive", 0, 20.5),
        ("pending", 1, 30),
        ("confirmed", 2, -1),
    ]
    rows = [
        make_payment(
            at(),
            prediction=1,
            reviewed_by="kim",
            case_status=status,
            is_fraud=label,
            reviewed_at=at(seconds=delay),
        )
        for status, label, delay in reviews
    ]
    other_reviewer_rows = [
        {"prediction": 1, "reviewed_by": "Kim"},
        {"prediction": 0, "reviewed_by": "lee"},
    ]
    assert collect_sorted_tuples(
        cases.analyst_performance(create_stored_df(spark, rows + other_reviewer_rows))
    ) == [
        ("Kim", 1, 0, 0, None, None, None),
        ("kim", 5, 3, 1, 2 / 3, 10, 30),
    ]


@pytest.fixture
def scored(spark):
    rows = [(0.35, 1, 10), (0.35, 0, 20), (87.5, 1, None), (None, 1, 5), (0.9, 2, 5)]
    return create_stored_df(
        spark,
        [
            dict(zip(("fraud_probability", "is_fraud", "amount_src"), row))
            for row in rows
        ],
    )


def test_threshold_sweep(scored):
    threshold_metrics = collect_sorted_tuples(quality.threshold_sweep(scored))
    assert len(threshold_metrics) == 99
    assert threshold_metrics[33:35] == [
        (34, 2, 1, 0, 0, 2 / 3, 1, 0.8, 10),
        (35, 1, 0, 1, 1, 1, 0.5, 2 / 3, 0),
    ]


def test_review_capacity_yield(scored):
    capacity_metrics = collect_sorted_tuples(quality.capacity_yield(scored))
    assert [capacity_metrics[percent - 1] for percent in (33, 34, 66, 67)] == [
        (33, 1, 87.5, 1, 0, 0.5),
        (34, 2, 0.35, 1, 0, 0.5),
        (66, 2, 0.35, 1, 0, 0.5),
        (67, 3, 0.35, 2, 10, 1),
    ]


def test_message_field_audit(spark):
    valid_payload = {
        "transaction_id": "a",
        "channel": "web",
        "amount_src": 5,
        "is_fraud": 1,
        "new_device": "fAlse",
    }
    invalid_payload = {
        "transaction_id": "a",
        "channel": "web ",
        "amount_src": "5",
        "is_fraud": 2,
        "new_device": None,
    }
    records_df = create_df(
        spark,
        MESSAGES_SCHEMA,
        [
            make_topic_record(0, valid_payload),
            make_topic_record(0, valid_payload),
            make_topic_record(1, invalid_payload),
            make_topic_record(2, {"channel": "x"}),
        ],
    )
    counts = {
        row[0]: row[1:] for row in collect_sorted_tuples(audits.field_audit(records_df))
    }
    assert len(counts) == 21
    assert counts["channel"] == counts["amount_src"] == counts["is_fraud"] == (0, 1, 1)
    assert (counts["transaction_id"], counts["new_device"], counts["email"]) == (
        (0, 0, 2),
        (1, 0, 1),
        (2, 0, 0),
    )


def test_velocities(spark):
    timestamps = [
        at(),
        at(hours=1),
        at(hours=1),
        at(hours=1, microseconds=1),
        at(hours=24, microseconds=1),
    ]
    rows = [
        *(
            make_payment(ts, transaction_id=txn_id)
            for ts, txn_id in zip(timestamps, ["a", None, None, "b", "c"])
        )
    ]
    result_df = signals.compute_velocities(
        create_stored_df(spark, [*rows, make_payment(at(), transaction_id="a")])
    )
    assert collect_sorted_tuples(
        result_df, "record_id", "velocity_1h", "velocity_24h"
    ) == [(1, 1, 1), (2, 3, 3), (3, 3, 3), (4, 3, 4), (5, 1, 4)]


def test_device_first_use(spark):
    device_events = [
        ("ana", 0, "FALSE"),
        ("ana", 0, "true"),
        ("ana", 1, "TRUE"),
        ("bo", 0, "FALSE"),
        ("cy", 1, None),
        ("cy", 2, "TRUE"),
    ]
    rows = [
        {
            "customer_id": customer_id,
            "device_id": "d",
            "timestamp": str(at(days=day)),
            "new_device": flag,
        }
        for customer_id, day, flag in device_events
    ]
    assert collect_sorted_tuples(
        signals.device_first_use(create_df(spark, DATASET_SCHEMA, rows))
    ) == [
        ("ana", "d", at(), 3, True, 1, 0),
        ("bo", "d", at(), 1, False, 0, 0),
        ("cy", "d", at(days=1), 2, False, 1, 2),
    ]


def test_rapid_country_changes(spark):
    country_events = [
        (at(), "de"),
        (at(), " DE"),
        (at(minutes=5), "???"),
        (at(hours=1), "fr"),
        (at(hours=2, microseconds=1), "es"),
    ]
    result_df = signals.rapid_country_changes(
        create_stored_df(
            spark,
            [make_payment(ts, ip_country=country) for ts, country in country_events],
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (4, "ana", "fr", at(hours=1), 2, "de", at(), None)
    ]


def test_amount_outliers(spark):
    amounts = [1, 1, 1, 1, 0, -9, 46, 50, 101]
    result_df = signals.amount_outliers(
        create_stored_df(
            spark, [make_payment(at(), amount_src=amount) for amount in amounts]
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (9, "ana", 101, 6, pytest.approx(100 / 6), pytest.approx(6.06), None)
    ]


def test_activity_after_block(spark):
    blocked_rows = [make_payment(at(days=-1), action="blocked", reviewed_at=at())] * 2
    allowed_rows = [
        make_payment(ts, action="allowed")
        for ts in (at(), at(hours=24), at(hours=24, microseconds=1))
    ]
    assert collect_sorted_tuples(
        signals.activity_after_block(
            create_stored_df(spark, blocked_rows + allowed_rows)
        )
    ) == [(4, "ana", None, at(hours=24), 2, at())]


def test_changed_resends(spark):
    sent_messages = [("a", 5, 1), ("a", 5, 2), ("b", 5, 1), ("b", None, 1), ("c", 5, 1)]
    records = [
        make_topic_record(
            i,
            {
                "transaction_id": txn_id,
                "amount_src": amount,
                "ingestion_time": ingestion_time,
            },
            hours=i,
        )
        for i, (txn_id, amount, ingestion_time) in enumerate(sent_messages)
    ]
    result_df = audits.changed_resends(create_df(spark, MESSAGES_SCHEMA, records * 2))
    assert collect_sorted_tuples(result_df) == [
        ("b", 2, "amount_src", at(hours=2), at(hours=3))
    ]


def test_dataset_conflicts(spark):
    rows = [
        ("a", "web", 1),
        ("a", "web", 1),
        ("b", "web", 1),
        ("b", "Web", 0),
        ("b", "web", 0),
        (None, "a", 0),
        (None, "b", 1),
    ]
    dataset_df = create_df(
        spark,
        {"transaction_id": "string", "channel": "string", "is_fraud": "int"},
        rows,
    )
    assert collect_sorted_tuples(audits.dataset_conflicts(dataset_df)) == [
        ("b", 3, "channel; is_fraud", 1, 2)
    ]


def test_open_case_ages(spark):
    case_states = [
        (at(hours=-1, microseconds=1), None),
        (at(hours=-1), "under_review"),
        (at(days=-7), "pending"),
        (at(), "confirmed"),
    ]
    rows = [
        make_payment(
            ts, prediction=1, action="pending_review", case_status=status, amount_src=5
        )
        for ts, status in case_states
    ]
    assert collect_sorted_tuples(
        cases.open_case_ages(create_stored_df(spark, rows))
    ) == [
        ("pending_review", 0, 1, 5, at(hours=-1, microseconds=1)),
        ("pending_review", 1, 1, 5, at(hours=-1)),
        ("pending_review", 168, 1, 5, at(days=-7)),
    ]


def test_reason_rule_lift(spark):
    rows = [(1, 1, 1), (1, 1, 0), (1, 0, 0), (0, 0, 0), (1, 2, 0)]
    stored_df = create_stored_df(
        spark,
        [dict(zip(("new_device_flag", "is_fraud", "prediction"), row)) for row in rows],
    )
    metrics_by_rule = {
        row[0]: row[1:] for row in collect_sorted_tuples(cases.rule_lift(stored_df))
    }
    assert metrics_by_rule["new_device"] == (3, 2, 1, 2 / 3, 4 / 3)
    assert metrics_by_rule["ip_risk"] == (0, 0, 0, None, None)


def test_customer_features_do_not_leak_future_data(spark):
    rows = [
        make_payment(
            at(),
            amount_src=10,
            prediction=1,
            case_status="confirmed",
            reviewed_at=at(hours=24),
        ),
        make_payment(
            at(), prediction=1, case_status="false_positive", reviewed_at=at(days=-3)
        ),
        make_payment(at(hours=24), amount_src=1e18),
        make_payment(at(hours=48, microseconds=1), amount_src=7),
        make_payment(at(hours=49)),
    ]
    result_df = customers.point_in_time_features(create_stored_df(spark, rows)).drop(
        "customer_id", "inserted_at", "is_fraud"
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 0, 0, 0, 0, 0, 0),
        (2, 1, 1, 10, 10, 0, 0),
        (3, 2, 2, 10, 5, 0, 1),
        (4, 0, 0, 0, 0, 1, 1),
        (5, 1, 0, 7, 7, 1, 1),
    ]
