"""Deduplicate topic records into exactly one row per payment.

The first message in arrival order is kept for each payment. Spark's state store holds that message's
position and arrival time per id, but not its payload. The state has no TTL, because a payment can be
resent any number of days later. The cost of a batch depends only on its size, not on the length of the history.

Shards are consumed independently, so an earlier message can be read after a later one was written. The
ledger then appends a retraction (the old row with ``weight`` -1) along with the replacement. Consumers
that multiply by the weight get the same totals as a batch run over the whole topic.
"""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.operators.uniqueness import highest_record_id, with_record_ids
from tillguard.schemas import (
    PAYLOAD_SCHEMA,
    MESSAGES_SCHEMA,
    REJECTED_MESSAGES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    ColumnTypes,
    pick_columns,
)
from tillguard.session import cached, run_concurrently
from tillguard.sources.commits import FULL, Commit, CommitLog
from tillguard.sources.folders import Folder
from tillguard.sources.messages import (
    ACCEPTED,
    ARRIVAL_ORDER,
    decode,
    clear_accepted_raw_text,
)
from tillguard.sources.scratch import stage
from tillguard.sources.tables import Table
from tillguard.streaming.runtime import (
    BatchView,
    TriggerConfig,
    View,
    await_all,
    follow,
    start_query,
    stop_all,
)

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 10_000

_IS_UPDATE = f"{ACCEPTED} AND inserted_at != processed_at"

_METADATA_COLUMNS = {
    **pick_columns(
        TRANSACTIONS_SCHEMA,
        "record_id",
        "transaction_id",
        "processed_at",
        "inserted_at",
    ),
    **pick_columns(MESSAGES_SCHEMA, *ARRIVAL_ORDER),
    "weight": "int",
}


def _coalesce_small_batch(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce by row count so that a small batch does not write one tiny file per state partition."""
    return df.coalesce(math.ceil(row_count / _MIN_ROWS_PER_FILE))


def with_dedup_markers(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Stream all decoded records, plus a marker row for each that is newly rejected or the earliest of its payment.

    Only the markers go through the state store. Their ``inserted_at`` is the time of the batch that first saw
    the id, and ``processed_at`` that of the current batch. They differ if and only if the message replaces another.
    """
    arrival_columns = ", ".join(ARRIVAL_ORDER)
    timestamped = with_columns(
        decode(records, fields=()), processed_at="current_timestamp()"
    )
    dedup_state = timestamped.groupBy(
        "transaction_id",
        *aliased_columns(rejected=f"if({ACCEPTED}, NULL, struct({arrival_columns}))"),
    ).agg(
        *aliased_columns(
            first=f"min(struct({arrival_columns}, processed_at))",
            inserted_at="min(processed_at)",
            last_seen="max(processed_at)",
        )
    )
    markers = dedup_state.filter("first.processed_at = last_seen").select(
        "transaction_id", "first.*", "inserted_at"
    )
    return clear_accepted_raw_text(decode(records, fields)).unionByName(
        markers, allowMissingColumns=True
    )


def _get_marked_records(batch: DataFrame) -> DataFrame:
    """Return the records that have a dedup marker, deduplicated and with ``processed_at`` and ``inserted_at`` set."""
    key_columns = ("transaction_id", *ARRIVAL_ORDER)
    timestamp_aggs = {name: f"max({name})" for name in ("processed_at", "inserted_at")}
    value_columns = ", ".join(
        f"`{name}`"
        for name in batch.columns
        if name not in (*key_columns, *timestamp_aggs)
    )
    merged = batch.groupBy(*key_columns).agg(
        *aliased_columns(
            record=f"max_by(struct({value_columns}), inserted_at IS NULL)",
            **timestamp_aggs,
        )
    )
    return merged.filter("inserted_at IS NOT NULL").select(
        *key_columns, "record.*", *timestamp_aggs
    )


class LedgerConsumer:
    """Updates a view incrementally, reading only the ledger commits after its cursor.

    The cursor is one folder per batch, named after the batch's last commit. The folder is created before the view
    is updated and marked as finished afterwards, so a restart replays an unfinished batch with the same commits.
    """

    def __init__(self, entries: Table, view: BatchView):
        self._entries, self._view = entries, view
        self._cursor = CommitLog(entries.spark, f"{view.location}/cursor")
        self._done, self._begun = [
            -1,
            -1,
            *(commit.number for commit in self._cursor.published()),
        ][-2:]
        if self._finish_mark().exists():
            self._done = self._begun

    def catch_up(self) -> None:
        commits = self._entries.commits.in_force()
        self._finish(commits)
        if commits and commits[-1].number > self._begun:
            self._cursor.publish(Folder.make, number=commits[-1].number)
            self._begun = commits[-1].number
            self._finish(commits)

    def _finish(self, commits: Sequence[Commit]) -> None:
        if self._done < self._begun:
            batch = self._entries.scan(
                [
                    commit
                    for commit in commits
                    if self._done < commit.number <= self._begun
                ]
            )
            self._view.update(batch.drop("commit"), self._begun)
            self._finish_mark().make()
            self._done = self._begun

    def _finish_mark(self) -> Folder:
        return self._cursor.folder(Commit(self._begun, FULL)).child("finished")


class Ledger:
    """A topic's deduplicated payments and rejected messages, stored under one location."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: ColumnTypes,
        fields: Iterable[str] = PAYLOAD_SCHEMA,
    ):
        self.spark = spark
        self.location = location
        self.entries = Table(
            spark, f"{location}/payments", {**columns, **_METADATA_COLUMNS}
        )
        self.quarantine = Table(
            spark, f"{location}/rejected_messages", REJECTED_MESSAGES_SCHEMA
        )
        self._fields = tuple(fields)

    def read(self) -> DataFrame:
        """Return one row per payment, excluding retracted entries."""
        entries = self.entries.read()
        if len(self.entries.commits.in_force()) > 1:
            retracted_ids = stage(entries.filter("weight < 0").select("record_id"))
            entries = entries.join(retracted_ids, "record_id", "left_anti")
        return entries.drop("weight")

    def start(
        self,
        records: DataFrame,
        trigger_config: TriggerConfig,
        enrich: Callable[[DataFrame], DataFrame] = lambda messages: messages,
        views: Sequence[View] = (),
        report: Callable[[DataFrame, int], None] | None = None,
    ) -> list[StreamingQuery]:
        """Start the queries that write the payments in ``records`` and keep ``views`` up to date.

        ``enrich`` transforms a batch of decoded messages into the ledger's columns, and ``report`` is
        called with the entries each batch wrote. A ``BatchView`` is updated as part of each batch. Any other
        view uses Spark's state store, so it runs as a separate query on the ledger's ``changes``.
        """
        view_tasks = [
            LedgerConsumer(self.entries, view).catch_up
            for view in views
            if isinstance(view, BatchView)
        ]
        run_concurrently(self.spark, view_tasks)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(_get_marked_records(batch)) as marked_records:
                written = self._write(marked_records, batch_id, enrich)
            report_tasks = (
                [partial(report, written, batch_id)]
                if report and written is not None
                else []
            )
            run_concurrently(
                self.spark, [*view_tasks, *report_tasks], at_once=len(view_tasks) + 1
            )

        queries = [
            start_query(
                with_dedup_markers(records, self._fields),
                process_batch,
                self.location,
                trigger_config,
            )
        ]
        if trigger_config.stops:
            await_all(queries)
        try:
            for view in views:
                if not isinstance(view, BatchView):
                    queries.append(view.start(self.changes(), trigger_config))
        except BaseException:
            stop_all(queries)
            raise
        return queries

    def changes(self) -> DataFrame:
        """Stream the ledger's weighted entries. Spark's file source lists all commits on every micro-batch."""
        self.entries.commits.root.make()
        return follow(self.spark, self.entries.location, self.entries.columns)

    def _write(
        self, batch: DataFrame, batch_id: int, enrich: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Write a batch's rejected messages and ledger entries, and return the entries if there are any."""
        stats = batch.agg(
            *aliased_columns(
                accepted=f"count_if({ACCEPTED})",
                rejected=f"count_if(NOT {ACCEPTED})",
                oldest_replaced=f"unix_micros(min(if({_IS_UPDATE}, inserted_at, NULL)))",
            )
        ).first()
        log.info(
            "batch %d brought %d payments and %d rejected messages",
            batch_id,
            stats.accepted,
            stats.rejected,
        )

        def write_rejected() -> None:
            if stats.rejected:
                self.quarantine.append(
                    _coalesce_small_batch(
                        batch.filter(f"NOT {ACCEPTED}"), stats.rejected
                    ),
                    batch_id,
                )

        def write_entries() -> DataFrame | None:
            if not stats.accepted:
                return None
            payments = enrich(
                _coalesce_small_batch(batch.filter(ACCEPTED), stats.accepted)
            )
            payments_with_ids = with_record_ids(
                payments, above=self._highest_id(batch_id)
            )
            entries = with_columns(payments_with_ids, weight="1").selectExpr(
                *(f"`{name}`" for name in self.entries.columns)
            )
            if stats.oldest_replaced is not None:
                entries = entries.unionByName(
                    self._withdrawals(batch, batch_id, stats.oldest_replaced)
                )
            return self.entries.read_folder(self.entries.append(entries, batch_id))

        return run_concurrently(self.spark, [write_entries, write_rejected])[0]

    def _withdrawals(
        self, batch: DataFrame, batch_id: int, since_micros: int
    ) -> DataFrame:
        """Return retractions (weight -1) for the entries the batch replaces, all inserted at or after ``since_micros``."""
        prior_commits = self.entries.commits.in_force(batch_id)
        lookback = 1
        while (
            lookback < len(prior_commits)
            and self._written_at(prior_commits[-lookback]) > since_micros
        ):
            lookback *= 2
        recent = (
            self.entries.scan(prior_commits[-lookback:])
            .drop("commit")
            .filter(f"inserted_at >= timestamp_micros({since_micros}L)")
        )
        replaced = recent.join(batch.filter(_IS_UPDATE), "transaction_id", "left_semi")
        return with_columns(
            replaced.join(replaced.filter("weight < 0"), "record_id", "left_anti"),
            weight="-1",
        )

    def _written_at(self, commit: Commit) -> int:
        return (
            self.entries.scan([commit])
            .filter("weight > 0")
            .selectExpr("unix_micros(processed_at)")
            .first()[0]
        )

    def _highest_id(self, batch_id: int) -> int:
        """Return the highest record id before ``batch_id``. Ids increase across commits, so only the last is read."""
        commits = self.entries.commits
        prior_commits = commits.in_force(batch_id)
        return (
            highest_record_id(
                self.entries.read_folder(commits.folder(prior_commits[-1]))
            )
            if prior_commits
            else 0
        )
