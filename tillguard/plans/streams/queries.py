"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.expressions import aliased_columns
from tillguard.jobs import store
from tillguard.plans import inputs
from tillguard.schemas import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES
from tillguard.streaming import operation, scoring, topics, views
from tillguard.streaming.cases import LiveCases
from tillguard.streaming.ledger import Ledger
from tillguard.streaming.replay import replay
from tillguard.streaming.runtime import CATCH_UP, View, await_all
from tillguard.streaming.sessions import CustomerSessions

_SCORING_COLUMNS = ("fraud_probability", "prediction", "action")


def _replay_store_into_view(view: View, spark: SparkSession, folder: str) -> DataFrame:
    await_all(
        [view.start(inputs.read_stream(spark, folder, "scored_transactions"), CATCH_UP)]
    )
    return view.read()


def _score_topic(spark: SparkSession, folder: str, **options: bool) -> DataFrame:
    source_path, models_path = (
        inputs.location(folder, name) for name in ("wallet_messages", "saved_models")
    )
    return scoring.score_stream(
        spark,
        source_path,
        models_path,
        inputs.create_workspace(spark),
        CATCH_UP,
        **options,
    ).payments.read()


def stream_score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score and triage the topic with the current model, storing each payment exactly once."""
    return _score_topic(spark, folder).select(
        "transaction_id",
        "customer_id",
        "username",
        "email",
        "timestamp",
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        *FLAG_FEATURES,
        "is_fraud",
        *_SCORING_COLUMNS,
        "case_status",
    )


def stream_model_rollover(spark: SparkSession, folder: str) -> DataFrame:
    """Score each payment in the topic with the model version that was active when it was received."""
    scored_df = _score_topic(spark, folder, follow_releases=True, live_views=False)
    return scored_df.select(
        "transaction_id", "received_at", "model_version", *_SCORING_COLUMNS
    )


def train_then_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline end to end: train a model, use it to score the topic, and store the results."""
    dataset_path, source_path = (
        inputs.location(folder, name)
        for name in ("training_transactions", "wallet_messages")
    )
    stream = scoring.train_then_score(
        spark,
        dataset_path,
        source_path,
        inputs.create_workspace(spark),
        CATCH_UP,
        live_views=False,
    )
    return stream.payments.read().select(
        "transaction_id", "customer_id", "amount_src", "is_fraud", *_SCORING_COLUMNS
    )


def stream_join_running_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the topic from its latest offsets as of the current model's release and reconcile record counts."""
    source_path, models_path = (
        inputs.location(folder, name) for name in ("wallet_messages", "saved_models")
    )
    models_df = inputs.table(spark, folder, "saved_models")
    (released_at_micros,) = models_df.selectExpr(
        "unix_micros(max_by(saved_at, version))"
    ).first()
    read_options = topics.TopicReadOptions(
        "newest", on_loss="skip", at=released_at_micros
    )
    stream = scoring.score_stream(
        spark,
        source_path,
        models_path,
        inputs.create_workspace(spark),
        CATCH_UP,
        read_options,
        live_views=False,
    )
    return topics.reconcile_record_counts(spark, source_path, stream.payments)


def operate_shared_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a store, stream the topic into it, apply decisions, and return payments with notification counts."""
    shared_store = store.Store(spark, inputs.create_workspace(spark))
    store.fill(
        shared_store, inputs.read_store(spark, folder), inputs.metrics(spark, folder)
    )
    max_existing_id = shared_store.highest_record_id()
    input_paths = (
        inputs.location(folder, name)
        for name in ("wallet_messages", "saved_models", "review_decisions")
    )
    operation.run_pipeline(spark, shared_store.location, *input_paths, CATCH_UP)
    notification_counts_df = (
        shared_store.outbox.read().groupBy("transaction_id").count()
    )
    payments_df = shared_store.payments()
    joined_df = payments_df.filter("transaction_id IS NOT NULL").join(
        notification_counts_df, "transaction_id", "left"
    )
    return joined_df.unionByName(
        payments_df.filter("transaction_id IS NULL"), allowMissingColumns=True
    ).select(
        "transaction_id",
        *aliased_columns(
            old_record_id=f"if(record_id <= {max_existing_id}L, record_id, NULL)"
        ),
        "customer_id",
        "amount_src",
        *_SCORING_COLUMNS,
        "case_status",
        "reviewed_by",
        "reviewed_at",
        *aliased_columns(notice_count="coalesce(count, 0)"),
    )


def stream_case_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain live case state from the payment and decision streams, regardless of which arrives first."""
    live_cases = LiveCases(spark, inputs.create_workspace(spark))
    messages_df = inputs.topic(spark, folder)
    decisions_df = inputs.read_stream(spark, folder, "review_decisions")
    await_all(
        [
            live_cases.start(
                messages_df,
                decisions_df,
                inputs.open_registry(spark, folder).current(),
                CATCH_UP,
            )
        ]
    )
    return live_cases.read()


def stream_velocity_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect customers in the topic with five or more payments in a one-hour sliding window."""
    bursts_view = views.VelocityBursts(spark, inputs.create_workspace(spark))
    ledger = Ledger(
        spark,
        inputs.create_workspace(spark),
        bursts_view.FIELDS,
        fields=bursts_view.FIELDS,
    )
    await_all(ledger.start(inputs.topic(spark, folder), CATCH_UP, views=[bursts_view]))
    return bursts_view.read()


def stream_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running totals of scored and flagged payments."""
    return _replay_store_into_view(
        views.Counters(spark, inputs.create_workspace(spark)), spark, folder
    )


def stream_customer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain per-customer totals that expire after 24 hours of inactivity."""
    active_sessions_df = _replay_store_into_view(
        CustomerSessions(spark, inputs.create_workspace(spark)), spark, folder
    )
    return active_sessions_df.select(
        "customer_id",
        "transaction_count",
        "fraud_count",
        "total_amount",
        "avg_amount",
        "last_seen",
    )


def stream_closed_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return archived customer totals, one record per expired session."""
    sessions = CustomerSessions(spark, inputs.create_workspace(spark))
    _replay_store_into_view(sessions, spark, folder)
    return sessions.read_archive()


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one expiring alert per flagged payment; a duplicate replaces the alert and resets its TTL."""
    return _replay_store_into_view(
        views.Alerts(spark, inputs.create_workspace(spark)), spark, folder
    )


def stream_recent_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a live feed of the latest 200 scored payments."""
    return _replay_store_into_view(
        views.RecentFeed(spark, inputs.create_workspace(spark)), spark, folder
    )


def stream_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume and flag counts in five-minute event-time windows, updated as late payments arrive."""
    return _replay_store_into_view(
        views.TimeBuckets(spark, inputs.create_workspace(spark)), spark, folder
    )


def stream_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the store in order and count total, flagged and high-risk payments per batch."""
    summaries = views.BatchSummaries(spark, inputs.create_workspace(spark))
    replay(
        inputs.read_store(spark, folder).select(
            "record_id", "prediction", "fraud_probability"
        ),
        "record_id",
        summaries,
    )
    return summaries.read()
