"""Table schemas, defined as mappings from column name to Spark SQL type, in column order."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def pick_columns(schema: ColumnTypes, *names: str) -> dict[str, str]:
    """Return a schema containing only the named columns, in the order given."""
    return {name: schema[name] for name in names}


# Model features. Saved weights, means and standard deviations follow the order of MODEL_INPUTS.
NUMERIC_FEATURES = (
    "amount_src",
    "ip_risk_score",
    "account_age_days",
    "device_trust_score",
    "chargeback_history_count",
    "risk_score_internal",
    "txn_velocity_1h",
    "txn_velocity_24h",
    "corridor_risk",
)
FLAG_FEATURES = ("new_device_flag", "location_mismatch_flag")
TIME_FEATURES = ("hour_of_day", "day_of_week")
CATEGORICAL_FEATURES = ("channel", "ip_country", "kyc_tier")
FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES, *TIME_FEATURES, *CATEGORICAL_FEATURES)
MODEL_INPUTS = (
    *NUMERIC_FEATURES,
    *FLAG_FEATURES,
    *TIME_FEATURES,
    *(f"{name}_index" for name in CATEGORICAL_FEATURES),
)

# A labelled payment, in the column order of the source CSV files.
DATASET_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "timestamp": "string",
    "channel": "string",
    "amount_src": "double",
    "device_id": "string",
    "new_device": "string",
    "ip_address": "string",
    "ip_country": "string",
    "location_mismatch": "string",
    "ip_risk_score": "double",
    "kyc_tier": "string",
    "account_age_days": "int",
    "device_trust_score": "double",
    "chargeback_history_count": "int",
    "risk_score_internal": "double",
    "txn_velocity_1h": "int",
    "txn_velocity_24h": "int",
    "corridor_risk": "double",
    "is_fraud": "int",
}

# A raw line from a source CSV file, with its lineage columns.
LINEAGE_SCHEMA = {"line_id": "bigint", "file_name": "string"}
DATASET_LINES_SCHEMA = {**LINEAGE_SCHEMA, "line": "string"}

# A record from the payment topic.
MESSAGES_SCHEMA = {
    "message_offset": "bigint",
    "shard": "bigint",
    "received_at": "timestamp",
    "message_key": "string",
    "message_value": "string",
}

# The fields of the JSON payload in message_value.
PAYLOAD_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "username": "string",
    "email": "string",
    "timestamp": "string",
    "ingestion_time": "double",
    "channel": "string",
    "amount_src": "double",
    "new_device": "string",
    "ip_country": "string",
    "location_mismatch": "string",
    "ip_risk_score": "double",
    "kyc_tier": "string",
    "account_age_days": "int",
    "device_trust_score": "double",
    "chargeback_history_count": "int",
    "risk_score_internal": "double",
    "txn_velocity_1h": "int",
    "txn_velocity_24h": "int",
    "corridor_risk": "double",
    "is_fraud": "int",
}

REJECTED_MESSAGES_SCHEMA = {**MESSAGES_SCHEMA, "reject_reason": "string"}

# A scored payment in the store, with its review state.
TRANSACTIONS_SCHEMA = {
    "record_id": "bigint",
    **pick_columns(
        PAYLOAD_SCHEMA,
        "transaction_id",
        "customer_id",
        "username",
        "email",
        "timestamp",
    ),
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    **dict.fromkeys(NUMERIC_FEATURES, "double"),
    **dict.fromkeys(FLAG_FEATURES, "int"),
    "prediction": "double",
    "fraud_probability": "double",
    "is_fraud": "double",
    "action": "string",
    "case_status": "string",
    "reviewed_by": "string",
    "reviewed_at": "timestamp",
    "processed_at": "timestamp",
    "inserted_at": "timestamp",
}

DECISIONS_SCHEMA = {
    "decision_id": "bigint",
    "transaction_id": "string",
    "decision": "string",
    "new_status": "string",
    "reviewer": "string",
    "decided_at": "timestamp",
}

NOTIFICATIONS_SCHEMA = {
    "notice_id": "bigint",
    "kind": "string",
    "recipient": "string",
    "username": "string",
    "subject": "string",
    "body": "string",
    "transaction_id": "string",
    "amount": "double",
    "channel": "string",
    "fraud_probability": "double",
    "action": "string",
    "status": "string",
    "created_at": "timestamp",
}

OUTBOX_SCHEMA = {
    "decision_id": "bigint",
    **pick_columns(
        NOTIFICATIONS_SCHEMA,
        "kind",
        "transaction_id",
        "recipient",
        "username",
        "amount",
        "channel",
    ),
    **pick_columns(
        NOTIFICATIONS_SCHEMA,
        "fraud_probability",
        "action",
        "status",
        "created_at",
        "subject",
        "body",
    ),
}

MODELS_SCHEMA = {
    "version": "bigint",
    "saved_at": "timestamp",
    "threshold": "double",
    "intercept": "double",
    "means": "array<double>",
    "stds": "array<double>",
    "weights": "array<double>",
    **{f"{name}_labels": "array<string>" for name in CATEGORICAL_FEATURES},
}

# The index of each value of each categorical feature. Null is indexed last within a feature.
CATEGORY_INDEXES_SCHEMA = {
    "feature": "string",
    "category": "string",
    "category_index": "int",
}

HEADLINE_METRICS = (
    "auc_roc",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
)

METRICS_SCHEMA = {
    "run_id": "bigint",
    "version": "bigint",
    "saved_at": "timestamp",
    "algorithm": "string",
    **dict.fromkeys(HEADLINE_METRICS, "double"),
    "train_size": "bigint",
    "test_size": "bigint",
    "fraud_count": "bigint",
    "legit_count": "bigint",
    "total_count": "bigint",
}
