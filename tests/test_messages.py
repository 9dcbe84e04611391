"""Tests for decoding and publishing payment messages. The invalid messages are synthetic."""

import json
import math

import pytest

from tests.support import (
    START,
    collect_dicts,
    create_df,
    make_topic_record,
    only,
    run_sql,
    collect_sorted_tuples,
)
from tillguard.errors import InputError
from tillguard.jobs.ingest import decode_topic, publish
from tillguard.operators.audits import delivery_audit
from tillguard.operators.features import with_features
from tillguard.plans.ingest.queries import publish_transactions
from tillguard.schemas import FEATURES, MESSAGES_SCHEMA, REJECTED_MESSAGES_SCHEMA
from tillguard.sources import kafka
from tillguard.sources.datasets import read_dataset
from tillguard.sources.messages import decode
from tillguard.sources.tables import Table

VALIDATION_CASES = {
    '{"transaction_id": "a"}': None,
    ' \n{ "transaction\\u005fid" : " " }\r\n ': None,
    '{"transaction_id": 7, "amount_src": {"a": [1]}}': None,
    '{"transaction_id": "a", "_whole": 1, "_trouble": "x"}': None,
    f'{{"transaction_id": "a", "long": {"9" * 1200}, "deep": {"[" * 1100}{"]" * 1100}}}': None,
    '{"transaction_id":"a","_whole":1} junk': "malformed",
    "{}": "missing_id",
    " { } ": "missing_id",
    '{"transaction_id": null}': "missing_id",
    '{"transaction_id": ""}': "missing_id",
    '{"Transaction_Id": "a", "inner": {"transaction_id": "a"}}': "missing_id",
    **dict.fromkeys(
        [None, "", " ", "null", "42", '"text"', "}", '[{"transaction_id": "a"}]'],
        "malformed",
    ),
    '{"transaction_id": "a"': "malformed",
    '{"transaction_id": "a", "inner": {"b": 1}': "malformed",
    '{"transaction_id": "a",}': "malformed",
    '{"transaction_id": "a"} trailing': "malformed",
    '{"transaction_id": "a"}{"transaction_id": "b"}': "malformed",
    '{"transaction_id": "a"}}': "malformed",
    "{'transaction_id': 'a'}": "malformed",
    '{"transaction_id": "a", "amount_src": NaN}': "malformed",
    '{"transaction_id": "a", "amount_src": 007}': "malformed",
    '{"transaction_id": "a", "amount_src": [1,,2]}': "malformed",
    '{"transaction_id": "a", "username": "bad \\x escape"}': "malformed",
    '{"transaction_id": "a", "username": "raw\ttab"}': "malformed",
}


def records(spark, values):
    return create_df(
        spark,
        MESSAGES_SCHEMA,
        [make_topic_record(offset, value) for offset, value in enumerate(values)],
    )


def test_decode_requires_single_json_object_with_transaction_id(spark):
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            decode(records(spark, VALIDATION_CASES)), "message_offset", "reject_reason"
        )
    ]
    assert dict(zip(VALIDATION_CASES, reasons, strict=True)) == VALIDATION_CASES


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            "channel",
            {
                '" w\\u00e9b"': " wéb",
                "true": "true",
                "0.0": "0.0",
                "7": "7",
                '""': "",
                "null": None,
            },
        ),
        (
            "corridor_risk",
            {
                "0.25": 0.25,
                "3": 3.0,
                "-1E2": -100.0,
                '"0.25"': None,
                '"NaN"': None,
                "true": None,
            },
        ),
        (
            "is_fraud",
            {
                "1": 1,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                "1e0": None,
                '"1"': None,
            },
        ),
    ],
)
def test_type_mismatch_nulls_only_affected_field(spark, field, expected):
    payloads = [
        f'{{"transaction_id": "a", "{field}": {text}, "amount_src": 5}}'
        for text in expected
    ]
    decoded = collect_sorted_tuples(
        decode(records(spark, payloads)), "message_offset", field, "amount_src"
    )
    assert decoded == [
        (offset, value, 5.0) for offset, value in enumerate(expected.values())
    ]


def test_rejected_messages_are_quarantined_once(spark, tmp_path):
    duplicated_df = records(spark, VALIDATION_CASES).unionAll(
        records(spark, VALIDATION_CASES)
    )
    for _ in range(2):
        assert decode_topic(duplicated_df, str(tmp_path)).count() == len(
            VALIDATION_CASES
        )
    quarantined = collect_sorted_tuples(
        Table(spark, str(tmp_path), REJECTED_MESSAGES_SCHEMA).read(),
        "message_value",
        "reject_reason",
    )
    assert sorted(quarantined, key=str) == sorted(
        ((payload, reason) for payload, reason in VALIDATION_CASES.items() if reason),
        key=str,
    )


def test_published_messages_match_source_rows(spark, awkward_folder):
    def build_expected_payload(row):
        try:
            amount = float(row["amount_src"])
        except (TypeError, ValueError):
            amount = None
        values = row | {"amount_src": amount}
        non_finite_fields = [
            name
            for name, value in values.items()
            if isinstance(value, float) and not math.isfinite(value)
        ]
        return {
            name: value
            for name, value in values.items()
            if value is not None and name not in non_finite_fields
        }

    published = []
    for row in collect_dicts(publish_transactions(spark, awkward_folder)):
        payload = json.loads(row["message_value"])
        assert payload.pop("ingestion_time") > START.timestamp()
        assert row["message_key"] == (payload.get("transaction_id") or None)
        published.append(payload)
    expected = map(
        build_expected_payload,
        run_sql(awkward_folder, "FROM training_transactions").to_pylist(),
    )
    assert sorted(map(json.dumps, published)) == sorted(map(json.dumps, expected))


def test_topic_round_trip_preserves_features(spark, awkward_folder, tmp_path):
    dataset_path = f"{awkward_folder}/training_transactions.parquet"
    publish(spark, dataset_path, str(tmp_path))
    decoded_df = decode(Table(spark, str(tmp_path), MESSAGES_SCHEMA).read())
    feature_dfs = [
        with_features(df.filter("transaction_id != ''"))
        for df in (decoded_df, read_dataset(spark, dataset_path))
    ]
    assert collect_sorted_tuples(
        feature_dfs[0], "transaction_id", *FEATURES
    ) == collect_sorted_tuples(feature_dfs[1], "transaction_id", *FEATURES)


def test_republishing_continues_offsets_and_can_regenerate_ids_and_timestamps(
    spark, awkward_folder, tmp_path
):
    for _ in range(2):
        publish(
            spark,
            f"{awkward_folder}/training_transactions.parquet",
            str(tmp_path),
            limit=40,
            restamp=True,
        )
    topic_df = Table(spark, str(tmp_path), MESSAGES_SCHEMA).read()
    audit = only(delivery_audit(topic_df))
    assert (audit["record_count"], audit["reread_count"], audit["lost_count"]) == (
        80,
        0,
        0,
    )
    payments = collect_dicts(with_features(decode(topic_df)))
    assert len({payment["transaction_id"] for payment in payments}) == 80
    assert all(
        abs((payment["event_time"] - payment["received_at"]).total_seconds()) < 60
        for payment in payments
    )


def test_kafka_record_conversion_round_trip(spark):
    schema = {
        "key": "binary",
        "value": "binary",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
    }
    messages_df = kafka.from_kafka(
        create_df(spark, schema, [(b"k", "é".encode(), 2, 9, START)])
    )
    assert dict(messages_df.dtypes) == MESSAGES_SCHEMA
    assert collect_sorted_tuples(messages_df) == [(9, 2, START, "k", "é")]
    assert collect_sorted_tuples(kafka.to_kafka(messages_df)) == [(b"k", "é".encode())]


def test_parses_kafka_uris():
    assert kafka.Topic.parse("kafka://a.example:9092,b.example:9092/pay") == (
        "a.example:9092,b.example:9092",
        "pay",
    )
    assert kafka.Topic.parse("/data/topic") is None
    with pytest.raises(InputError):
        kafka.Topic.parse("kafka://a.example:9092")


def test_kafka_streams_fail_on_data_loss_by_default():
    def get_offset_options(**overrides):
        options = kafka.Topic("a.example:9092", "pay").stream_options(
            cores=4, **overrides
        )
        return options["startingOffsets"], options["failOnDataLoss"]

    assert get_offset_options() == ("earliest", "true")
    assert get_offset_options(start="newest", on_loss="skip") == ("latest", "false")
