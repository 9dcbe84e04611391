"""CLI subcommands. Each function's parameters define its command-line options.

``payments`` may be a store, the scoring stream's output, or a plain Parquet table of scored rows.
``notices`` may be a store or a plain notification log. The CLI prints any DataFrame a command returns.
Malformed lines in a CSV ``dataset`` are written to ``quarantine``, and their count is logged.
"""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.errors import InputError
from tillguard.jobs import ingest, reports, training
from tillguard.jobs import store as store_jobs
from tillguard.jobs.store import Store
from tillguard.model.calibration import Calibration
from tillguard.model.logistic import score_and_triage
from tillguard.model.registry import Registry
from tillguard.operators import cases, search
from tillguard.plans.catalog import all_queries
from tillguard.sources.commits import CommitLog
from tillguard.sources.datasets import REQUIRED_COLUMNS, parse_files, read_dataset
from tillguard.sources.kafka import DataLossPolicy, StartingOffsets
from tillguard.sources.messages import read_records
from tillguard.sources.tables import Table, create_df, empty_df, read_input
from tillguard.streaming import operation, scoring, views
from tillguard.streaming.cases import LiveCases
from tillguard.streaming.runtime import TriggerConfig, await_all, follow
from tillguard.streaming.sessions import CustomerSessions
from tillguard.streaming.topics import TopicReadOptions, read_topic_stream

VIEWS = {
    "counters": views.Counters,
    "customers": CustomerSessions,
    "alerts": views.Alerts,
    "feed": views.RecentFeed,
    "buckets": views.TimeBuckets,
    "bursts": views.VelocityBursts,
}
ViewName = Literal["counters", "customers", "alerts", "feed", "buckets", "bursts"]


def _read_payments(spark: SparkSession, location: str) -> DataFrame:
    if (transactions_table := Store(spark, location).transactions).exists():
        return transactions_table.read()
    if (ledger := scoring.ScoringStream(spark, location).payments).entries.exists():
        return ledger.read().select(*schemas.TRANSACTIONS_SCHEMA)
    return read_input(spark, location, schemas.TRANSACTIONS_SCHEMA, check=True)


def _read_optional_input(
    spark: SparkSession, location: str | None, schema: schemas.ColumnTypes
) -> DataFrame:
    return (
        empty_df(spark, schema)
        if location is None
        else read_input(spark, location, schema, check=True)
    )


def _read_notifications(spark: SparkSession, location: str | None) -> DataFrame:
    if location is not None and (store := Store(spark, location)).transactions.exists():
        return store.notification_log()
    return _read_optional_input(spark, location, schemas.NOTIFICATIONS_SCHEMA)


def _build_trigger(interval: float, once: bool) -> TriggerConfig:
    return TriggerConfig(None if once else interval)


def load_dataset(
    spark: SparkSession, files: str, dataset: str, quarantine: str
) -> DataFrame:
    """Load CSV files with headers into a typed dataset and quarantine malformed lines."""
    lines_df = ingest.ingest_csv_batch(
        parse_files(spark, files, list(schemas.DATASET_SCHEMA)), dataset, quarantine
    )
    return lines_df.groupBy("accepted").count()


def train(
    spark: SparkSession,
    dataset: str,
    models: str,
    metrics: str,
    unlabelled: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Train and evaluate a model, register it as the current model, and record its metrics."""
    return training.train_and_save(
        spark, dataset, models, metrics, unlabelled, quarantine
    )


def evaluate(
    spark: SparkSession, dataset: str, models: str, quarantine: str | None = None
) -> DataFrame:
    """Evaluate the current model on the dataset's holdout split."""
    return training.evaluate_saved(spark, dataset, models, quarantine)


def tune(
    spark: SparkSession, dataset: str, models: str, quarantine: str | None = None
) -> DataFrame:
    """Tune regularization with cross-validation and register the best model as the current one."""
    return training.tune_and_save(
        read_dataset(spark, dataset, quarantine=quarantine), Registry(spark, models)
    )


def retrain(
    spark: SparkSession,
    dataset: str,
    payments: str,
    models: str,
    quarantine: str | None = None,
) -> DataFrame:
    """Retrain with resolved cases as additional labels, and show prediction counts for pending cases."""
    input_dfs = (
        read_dataset(spark, dataset, quarantine=quarantine),
        _read_payments(spark, payments),
    )
    return (
        training.retrain_with_verdicts(*input_dfs, Registry(spark, models))
        .groupBy("prediction")
        .count()
    )


def challenge(
    spark: SparkSession, dataset: str, output: str, quarantine: str | None = None
) -> None:
    """Train and save a random forest challenger, and log its ROC AUC alongside the logistic model's."""
    training.train_challenger(
        read_dataset(spark, dataset, quarantine=quarantine), output
    )


def customer_features(spark: SparkSession, payments: str, output: str) -> None:
    """Write point-in-time customer features: totals and known review outcomes just before each payment."""
    reports.write_customer_features(_read_payments(spark, payments), output)


def calibrate(spark: SparkSession, payments: str, output: str) -> None:
    """Fit and save a calibration that maps stored scores to observed fraud rates."""
    Calibration.fit(_read_payments(spark, payments)).save(spark, output)


def score(
    spark: SparkSession,
    dataset: str,
    models: str,
    output: str,
    quarantine: str | None = None,
) -> None:
    """Score and triage labelled or unlabelled payments with the current model."""
    payments = read_dataset(
        spark,
        dataset,
        [name for name in REQUIRED_COLUMNS if name != "is_fraud"],
        quarantine,
    )
    scored_df = score_and_triage(payments, Registry(spark, models).current())
    Table(spark, output, dict(scored_df.dtypes)).replace(scored_df)


def publish(
    spark: SparkSession,
    dataset: str,
    topic: str,
    limit: int | None = None,
    restamp: bool = False,
    quarantine: str | None = None,
) -> None:
    """Publish a dataset's payments to a directory or kafka:// topic."""
    ingest.publish(spark, dataset, topic, limit, restamp, quarantine)


def stream(
    spark: SparkSession,
    topic: str,
    models: str,
    output: str,
    interval: float = 5,
    once: bool = False,
    follow_releases: bool = False,
    start: StartingOffsets = "earliest",
    on_loss: DataLossPolicy | None = None,
) -> DataFrame:
    """Score payments from a topic, and keep the counters, customer totals, alerts and feed up to date."""
    trigger = _build_trigger(interval, once)
    read_options = TopicReadOptions(start, on_loss)
    scoring_stream = scoring.score_stream(
        spark,
        topic,
        models,
        output,
        trigger,
        read_options,
        follow_releases=follow_releases,
    )
    return scoring_stream.counters.read()


def run(
    spark: SparkSession,
    dataset: str,
    topic: str,
    output: str,
    retrain: bool = False,
    interval: float = 5,
    once: bool = False,
    start: StartingOffsets = "earliest",
    on_loss: DataLossPolicy | None = None,
) -> DataFrame:
    """Train a model or reuse the one in the output directory, then score payments from the topic."""
    trigger = _build_trigger(interval, once)
    read_options = TopicReadOptions(start, on_loss)
    scoring_stream = scoring.train_then_score(
        spark, dataset, topic, output, trigger, retrain=retrain, joining=read_options
    )
    return scoring_stream.counters.read()


def stream_cases(
    spark: SparkSession,
    topic: str,
    decisions: str,
    models: str,
    output: str,
    interval: float = 5,
    once: bool = False,
    start: StartingOffsets = "earliest",
    on_loss: DataLossPolicy | None = None,
) -> DataFrame:
    """Maintain live case state from a topic and a directory of incoming decisions."""
    live_cases = LiveCases(spark, output)
    model = Registry(spark, models).current()
    records = read_topic_stream(spark, topic, output, TopicReadOptions(start, on_loss))
    await_all(
        [
            live_cases.start(
                records,
                follow(spark, decisions, schemas.DECISIONS_SCHEMA),
                model,
                _build_trigger(interval, once),
            )
        ]
    )
    return live_cases.read()


def stream_view(
    spark: SparkSession,
    view: Literal["buckets", "bursts"],
    output: str,
    interval: float = 5,
    once: bool = False,
) -> None:
    """Maintain a windowed view of the scoring stream that writes to the output directory."""
    changes_df = scoring.ScoringStream(spark, output).payments.changes()
    await_all(
        [
            VIEWS[view](spark, f"{output}/{view}").start(
                changes_df, _build_trigger(interval, once)
            )
        ]
    )


def operate(
    spark: SparkSession,
    store: str,
    topic: str,
    models: str,
    decisions: str,
    interval: float = 5,
    once: bool = False,
) -> DataFrame:
    """Score a topic into a store, apply incoming decisions, queue notifications and refresh the monitor."""
    operation.run_pipeline(
        spark, store, topic, models, decisions, _build_trigger(interval, once)
    )
    return reports.read_panel(spark, f"{store}/monitor", "figures")


def show_view(spark: SparkSession, view: ViewName, output: str) -> DataFrame:
    """Show the current contents of a live view of the scoring stream."""
    return VIEWS[view](spark, f"{output}/{view}").read()


def init_store(
    spark: SparkSession, payments: str, store: str, metrics: str | None = None
) -> DataFrame:
    """Initialize a store with payments deduplicated by transaction ID."""
    return store_jobs.initialize(
        _read_payments(spark, payments),
        _read_optional_input(spark, metrics, schemas.METRICS_SCHEMA),
        store,
    )


def sync_store(spark: SparkSession, output: str, store: str) -> DataFrame:
    """Insert the scoring stream's new payments into the store, and correct unreviewed ones it retracted."""
    target_store = Store(spark, store)
    operation.sync_store(output, target_store)
    return target_store.sizes()


def lay_out(
    spark: SparkSession, store: str, file_bytes: int = store_jobs.FILE_BYTES
) -> DataFrame:
    """Compact small files in each modified date partition, and list the compacted dates."""
    dates = Store(spark, store).transactions.lay_out(file_bytes)
    return create_df(spark, {"date": "string"}, [{"date": date} for date in dates])


def backfill(spark: SparkSession, records: str, models: str, store: str) -> DataFrame:
    """Score a backlog of topic records and add the new payments to the store."""
    target_store = Store(spark, store)
    store_jobs.backfill(
        read_records(spark, records, check=True),
        Registry(spark, models).current(),
        target_store,
    )
    return target_store.sizes()


def worklist(
    spark: SparkSession, payments: str, status: str = "pending", limit: int = 30
) -> DataFrame:
    """List the latest cases for one status or all statuses, with their reasons and details."""
    return cases.worklist(_read_payments(spark, payments), status, limit)


def decide(
    spark: SparkSession,
    store: str,
    transaction: str,
    decision: Literal["block", "alert", "dismiss", "set_status"],
    new_status: str | None = None,
    reviewer: str | None = None,
) -> None:
    """Apply a decision to one case, and queue a customer notification if required."""
    store_jobs.decide(Store(spark, store), transaction, decision, new_status, reviewer)


def review(spark: SparkSession, decisions: str, store: str) -> None:
    """Queue customer notifications for a decision log, and merge the decisions into the store."""
    store_jobs.process_review_log(
        read_input(spark, decisions, schemas.DECISIONS_SCHEMA, check=True),
        Store(spark, store),
    )


def rescore(spark: SparkSession, models: str, store: str) -> None:
    """Rescore the store with the current model, preserving existing reviews."""
    store_jobs.rescore(
        _read_payments(spark, store),
        Registry(spark, models).current(),
        Store(spark, store),
    )


def find(
    spark: SparkSession,
    payments: str,
    where: str | None = None,
    sort_by: str = "inserted_at",
    limit: int = 100,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter payments by SQL predicate and, for stores only, insertion time. Sort descending by one column."""
    if since is None and until is None:
        return search.find(_read_payments(spark, payments), where, sort_by, limit)
    if not (transactions_table := Store(spark, payments).transactions).exists():
        raise InputError(
            f"only a store can be searched by period, and there is none at {payments}"
        )
    return search.find(
        transactions_table.read_period(since, until), where, sort_by, limit
    )


def monitor(
    spark: SparkSession, payments: str, output: str, metrics: str | None = None
) -> DataFrame:
    """Publish a new snapshot of the monitoring metrics and panels."""
    reports.refresh_monitor(
        _read_payments(spark, payments),
        _read_optional_input(spark, metrics, schemas.METRICS_SCHEMA),
        output,
    )
    return reports.read_panel(spark, output, "figures")


def report(
    spark: SparkSession,
    payments: str,
    output: str,
    metrics: str | None = None,
    notices: str | None = None,
) -> DataFrame:
    """Write the summary report."""
    metrics_df = _read_optional_input(spark, metrics, schemas.METRICS_SCHEMA)
    reports.write_summary(
        _read_payments(spark, payments),
        metrics_df,
        _read_notifications(spark, notices),
        output,
    )
    return spark.read.text(CommitLog(spark, output).latest().pattern)


def export(
    spark: SparkSession,
    payments: str,
    output: str,
    kind: str = "all",
    limit: int | None = None,
) -> None:
    """Export all, fraud or blocked payments as CSV files, newest first."""
    reports.export_transactions(_read_payments(spark, payments), kind, output, limit)


def export_notices(spark: SparkSession, notices: str, output: str) -> None:
    """Export notifications as CSV files, newest first."""
    reports.export_notifications(_read_notifications(spark, notices), output)


def list_queries(spark: SparkSession) -> DataFrame:
    """List the built-in queries and their descriptions."""
    rows = [
        {"name": name, "purpose": query_fn.__doc__}
        for name, query_fn in all_queries().items()
    ]
    return create_df(spark, {"name": "string", "purpose": "string"}, rows)


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a built-in query on a data directory, and print the result or write it as a table."""
    queries = all_queries()
    if name not in queries:
        raise InputError(f"there is no query {name}; list-queries shows them all")
    result_df = queries[name](spark, data)
    if output is None:
        return result_df
    Table(spark, output, dict(result_df.dtypes)).replace(result_df)
    return None


COMMANDS = (
    *(
        load_dataset,
        train,
        evaluate,
        tune,
        retrain,
        challenge,
        customer_features,
        calibrate,
        score,
    ),
    *(publish, stream, run, stream_cases, stream_view, show_view, operate),
    *(init_store, sync_store, lay_out, backfill, worklist, decide, review, rescore),
    *(find, monitor, report, export, export_notices, list_queries, query),
)
