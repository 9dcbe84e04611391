"""The store of scored payments and the jobs that maintain it.

Each job takes its input as a DataFrame, usually ``store.transactions.read()``, and publishes
its result in a single atomic commit. A job that fails partway leaves the store unchanged.
"""

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillguard.errors import InputError
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.functions.times import utc_date
from tillguard.jobs.ingest import quarantine_rejected
from tillguard.model import logistic
from tillguard.operators import decisions as review
from tillguard.operators import uniqueness
from tillguard.operators.monitoring import FLAGGED_COUNT
from tillguard.operators.notices import build_notices
from tillguard.operators.search import bloom_filter_by_ids
from tillguard.schemas import (
    DECISIONS_SCHEMA,
    METRICS_SCHEMA,
    NOTIFICATIONS_SCHEMA,
    OUTBOX_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from tillguard.session import run_concurrently
from tillguard.sources import messages
from tillguard.sources.scratch import (
    ScratchSpace,
    broadcast_if_small,
    fits_broadcast,
    stage,
    transient_staging,
)
from tillguard.sources.tables import Table, single_row_df

# Target file size when optimizing the store's layout.
FILE_BYTES = 256 * 2**20

NOT_REVIEWED = {"reviewed_by": "string(NULL)", "reviewed_at": "timestamp(NULL)"}


class Store:
    """The transactions table and its related tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.transactions = Table(
            spark,
            f"{location}/transactions",
            TRANSACTIONS_SCHEMA,
            dated_by="inserted_at",
            sorted_by=["prediction"],
        )
        self.metrics = Table(spark, f"{location}/metrics", METRICS_SCHEMA)
        self.outbox = Table(spark, f"{location}/outbox", OUTBOX_SCHEMA)
        self.duplicates = Table(spark, f"{location}/duplicates", TRANSACTIONS_SCHEMA)
        self.rejected_messages = Table(
            spark, f"{location}/rejected_messages", REJECTED_MESSAGES_SCHEMA
        )
        self.rejected_decisions = Table(
            spark,
            f"{location}/rejected_decisions",
            {**DECISIONS_SCHEMA, "reject_reason": "string"},
        )

    def require(self) -> None:
        """Raise ``InputError`` if no store exists at the location."""
        if not self.transactions.exists():
            raise InputError(f"there is no store at {self.location}")

    def payments(self) -> DataFrame:
        self.require()
        return self.transactions.read()

    def highest_record_id(self) -> int:
        """Return the maximum record id across the transactions and duplicates tables."""
        return uniqueness.highest_record_id(
            self.transactions.read().unionByName(self.duplicates.read())
        )

    def notification_log(self) -> DataFrame:
        """Return the outbox with the notification log schema. Each decision has at most one notification."""
        return (
            self.outbox.read()
            .withColumnRenamed("decision_id", "notice_id")
            .selectExpr(*NOTIFICATIONS_SCHEMA)
        )

    def sizes(self) -> DataFrame:
        """Return a single row of counts computed from the persisted tables."""
        counts = self.transactions.read().agg(
            *aliased_columns(
                transactions_count="count(*)",
                without_id="count_if(transaction_id IS NULL)",
                flagged_count=FLAGGED_COUNT,
            )
        )
        tables = {"duplicates_removed": self.duplicates, "metrics_count": self.metrics}
        return counts.withColumns(
            {
                name: table.read().groupBy().count().scalar()
                for name, table in tables.items()
            }
        )


def initialize(stored: DataFrame, metrics: DataFrame, location: str) -> DataFrame:
    """Create a store from existing rows, deduplicated to the first row per id, and return its row counts.

    Existing tables are left unchanged, so a rerun only creates the missing ones.
    """
    store = Store(stored.sparkSession, location)
    fill(store, stored, metrics)
    return store.sizes()


def fill(store: Store, stored: DataFrame, metrics: DataFrame) -> None:
    """Write the metrics, transactions and duplicates tables, skipping any that already exist."""
    table_dfs = {store.metrics: metrics}
    if not (store.transactions.exists() and store.duplicates.exists()):
        duplicates = broadcast_if_small(
            stage(uniqueness.find_duplicate_records(stored))
        )
        table_dfs[store.transactions] = stored.join(
            duplicates, "record_id", "left_anti"
        )
        table_dfs[store.duplicates] = stored.join(duplicates, "record_id", "left_semi")
    writes = [
        partial(table.replace, df, regroup=True)
        for table, df in table_dfs.items()
        if not table.exists()
    ]
    run_concurrently(store.spark, writes)


def apply_decisions(stored: DataFrame, decisions: DataFrame, store: Store) -> None:
    """Merge the decisions into the store, and quarantine those that cannot be applied.

    ``stored`` holds the store's current rows, or the initial rows of a new store. In an existing store only
    the affected insertion date partitions are rewritten, so an empty or replayed log writes nothing.
    """
    with ScratchSpace() as scratch:
        effects = scratch.stage(review.net_effects(stored, decisions))
        # Broadcasting a small set of effects preserves the store's file layout. A large set requires
        # a shuffle on the record id, after which the rows must be repartitioned by date.
        use_broadcast = fits_broadcast(effects)
        updates = broadcast(effects) if use_broadcast else effects

        def write_transactions() -> None:
            table = store.transactions
            if not table.exists():
                table.replace(
                    review.apply_effects(stored, updates), regroup=not use_broadcast
                )
            elif dates := _get_insertion_dates(
                review.get_changed_rows(stored, updates)
            ):
                table.replace_dates(
                    review.apply_effects(table.read_dates(*dates), updates),
                    regroup=not use_broadcast,
                )

        unapplied = review.get_unapplied_decisions(decisions, effects)
        newly_unapplied = unapplied.join(
            store.rejected_decisions.read(), "decision_id", "left_anti"
        )
        run_concurrently(
            store.spark,
            [
                write_transactions,
                partial(store.rejected_decisions.append, newly_unapplied),
            ],
        )


def _get_insertion_dates(payments: DataFrame) -> list[str]:
    return [
        date
        for (date,) in payments.selectExpr(f"string({utc_date('inserted_at')})")
        .distinct()
        .collect()
    ]


@transient_staging()
def queue_notices(stored: DataFrame, decisions: DataFrame, store: Store) -> None:
    """Append a notification to the outbox for each block or alert decision that does not have one yet.

    An alert includes the action that it replaces, so this must run before ``apply_decisions``.
    """
    store.outbox.append(
        build_notices(stored, decisions).join(
            store.outbox.read(), "decision_id", "left_anti"
        )
    )


def process_review_log(decisions: DataFrame, store: Store) -> None:
    """Queue customer notifications for a decision log, then apply the decisions to the store."""
    stored = store.payments()
    queue_notices(stored, decisions, store)
    apply_decisions(stored, decisions, store)


def decide(
    store: Store,
    transaction_id: str,
    decision: str,
    new_status: str | None = None,
    reviewer: str | None = None,
) -> None:
    """Apply one decision, using the current time in microseconds as its id. Raise ``InputError`` if it is rejected."""
    now_micros = time.time_ns() // 1000
    values = dict(
        zip(
            DECISIONS_SCHEMA,
            (now_micros, transaction_id, decision, new_status, reviewer),
        )
    )
    decision_df = with_columns(
        single_row_df(store.spark, DECISIONS_SCHEMA, values),
        decided_at=f"timestamp_micros({now_micros}L)",
    )
    if rejected := review.get_unapplied_decisions(
        decision_df, review.net_effects(store.payments(), decision_df)
    ).first():
        raise InputError(
            f"cannot {decision} {transaction_id}: {rejected.reject_reason.replace('_', ' ')}"
        )
    process_review_log(decision_df, store)


def rescore(
    stored: DataFrame, model: logistic.LogisticModel, store: Store
) -> DataFrame:
    """Rescore ``stored`` and overwrite the transactions table. The returned rows also include ``old_action``."""
    rescored = logistic.rescore(stored, model)
    store.transactions.replace(rescored)
    return rescored


def _get_new_records(scored: DataFrame, store: Store) -> DataFrame:
    new_payments = uniqueness.filter_new_payments(scored, store.transactions.read())
    return uniqueness.with_record_ids(new_payments, above=store.highest_record_id())


def append_new(scored: DataFrame, store: Store) -> DataFrame:
    """Append and return the scored payments (one row per id) that are not yet in the store."""
    new_records = stage(
        with_columns(_get_new_records(scored, store), inserted_at="now()")
    )
    store.transactions.append(new_records)
    return new_records


def merge_ledger_entries(entries: DataFrame, store: Store) -> None:
    """Idempotently upsert a batch of weighted ledger entries into the store.

    A new payment is inserted with the ledger's ``inserted_at``, which is part of the join key in later merges.
    If the ledger then retracts it in favour of an earlier message, the row is updated unless it has been reviewed.
    Rows from other sources are never modified.
    """
    table = store.transactions
    retractions = entries.filter("weight < 0")
    active_entries = entries.join(retractions, "record_id", "left_anti").selectExpr(
        *TRANSACTIONS_SCHEMA
    )
    if dates := _get_insertion_dates(retractions):
        stored = table.read_dates(*dates)
        unreviewed = bloom_filter_by_ids(stored, retractions).filter(
            "reviewed_by IS NULL AND reviewed_at IS NULL"
        )
        candidates = unreviewed.selectExpr(
            "record_id", "transaction_id", "inserted_at", "processed_at AS taken_at"
        )
        matched = active_entries.drop("record_id").join(
            candidates, ["transaction_id", "inserted_at"]
        )
        with ScratchSpace() as scratch:
            updates = scratch.stage(
                matched.filter("processed_at != taken_at").drop("taken_at")
            )
            if not updates.isEmpty():
                unchanged = stored.join(
                    broadcast_if_small(updates), "record_id", "left_anti"
                )
                table.replace_dates(unchanged.unionByName(updates))
    table.append(_get_new_records(active_entries, store))


def backfill(
    records: DataFrame, model: logistic.LogisticModel, store: Store
) -> DataFrame:
    """Score a backlog of topic records, then append and return the new payments."""
    decoded = stage(messages.clear_accepted_raw_text(messages.decode(records)))
    scored = with_columns(
        logistic.score_and_triage(messages.deduplicate_messages(decoded), model),
        processed_at="now()",
        **NOT_REVIEWED,
    )
    new_records, _ = run_concurrently(
        store.spark,
        [
            partial(append_new, scored, store),
            partial(quarantine_rejected, decoded, store.rejected_messages),
        ],
    )
    return new_records
