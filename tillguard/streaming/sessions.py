"""Live session totals per customer, archived after a day of inactivity.

Spark's ``session_window`` emits a session only once the watermark has passed it, and drops rows that
arrive after that. Here totals must be live and every late row must count, even one that merges two
archived sessions. State is therefore stored in two keyed tables, and each batch merges its partial
aggregates with only the sessions they can affect.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros

from tillguard.functions.expressions import with_columns
from tillguard.functions.sums import (
    REVERSIBLE_SUM_TYPE,
    merge_sums,
    reversible_sum,
    sum_to_double,
    summand,
)
from tillguard.functions.times import SECOND
from tillguard.operators.customers import (
    SESSIONS_SCHEMA,
    is_session_open,
    merge_sessions,
    build_partial_sessions,
    with_mean_amount,
)
from tillguard.policy import IDLE_SECONDS
from tillguard.session import cached, run_concurrently
from tillguard.sources.tables import KeyedTable, Table, single_row_df
from tillguard.streaming.runtime import BatchView

_SESSION_STATE_SCHEMA = {**SESSIONS_SCHEMA, "total_amount": REVERSIBLE_SUM_TYPE}


class CustomerSessions(BatchView):
    """Activity sessions per customer. The latest ``inserted_at`` seen so far is used as the current time."""

    def __init__(
        self, spark: SparkSession, location: str, idle_seconds: int = IDLE_SECONDS
    ):
        super().__init__(
            location, needs=["customer_id", "inserted_at", "prediction", "amount_src"]
        )
        self._spark = spark
        self._idle_seconds = idle_seconds
        self._clock = Table(spark, f"{location}/clock", {"now": "bigint"})
        self._live = KeyedTable(
            spark, f"{location}/live", _SESSION_STATE_SCHEMA, key=["customer_id"]
        )
        # Including last_seen in the key lets filters on it be pushed down to skip old files.
        self._archive = KeyedTable(
            spark,
            f"{location}/archive",
            _SESSION_STATE_SCHEMA,
            key=["customer_id", "first_seen", "last_seen"],
        )

    def read(self) -> DataFrame:
        """Return the totals of customers whose session has not timed out."""
        return with_mean_amount(
            with_columns(self._live.read(), total_amount=sum_to_double("total_amount"))
        )

    def read_archive(self) -> DataFrame:
        """Return the closed sessions."""
        return with_columns(
            self._archive.read(), total_amount=sum_to_double("total_amount")
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        weighted = with_columns(batch, amount=summand("amount_src", "weight"))
        with cached(
            build_partial_sessions(
                weighted, self._idle_seconds, "weight", reversible_sum("amount")
            )
        ) as partial_sessions:
            times = partial_sessions.unionByName(
                self._clock.read(before=batch_id), allowMissingColumns=True
            )
            min_first_seen, now, previous_now = times.selectExpr(
                "unix_micros(min(first_seen))",
                "greatest(unix_micros(max(last_seen)), max(now))",
                "max(now)",
            ).first()
            if min_first_seen is None:
                return
            has_late_data = previous_now is not None and min_first_seen < previous_now
            reopened = (
                self._within_reach(partial_sessions, min_first_seen, batch_id)
                if has_late_data
                else partial_sessions.limit(0)
            )
            live = self._touched_or_expiring(
                partial_sessions,
                now if previous_now is None else previous_now,
                now,
                batch_id,
            )

            sessions = partial_sessions.unionByName(live).unionByName(reopened)
            merged = merge_sessions(
                sessions, self._idle_seconds, merge_sums("total_amount")
            )
            is_open = is_session_open(timestamp_micros(lit(now)), self._idle_seconds)
            with cached(merged.withColumn("open", is_open)) as updates:
                self._publish(updates, reopened, now, batch_id)

    def _touched_or_expiring(
        self, partial_sessions: DataFrame, previous_now: int, now: int, batch_id: int
    ) -> DataFrame:
        """Return the live sessions of the batch's customers, plus those that timed out since the previous batch."""
        previous_cutoff, cutoff = (
            f"timestamp_micros({micros - self._idle_seconds * SECOND}L)"
            for micros in (previous_now, now)
        )

        def get_affected_customer_ids(versions: DataFrame) -> DataFrame:
            expiring = versions.filter(
                f"last_seen >= {previous_cutoff} AND last_seen < {cutoff}"
            )
            return partial_sessions.select("customer_id").unionByName(
                expiring.select("customer_id")
            )

        return self._live.read(batch_id, get_affected_customer_ids)

    def _within_reach(
        self, partial_sessions: DataFrame, min_first_seen: int, batch_id: int
    ) -> DataFrame:
        """Return the archived sessions that late partial sessions starting at or after ``min_first_seen`` might extend."""
        is_recent = f"last_seen >= timestamp_micros({min_first_seen - self._idle_seconds * SECOND}L)"
        return (
            self._archive.read(before=batch_id)
            .filter(is_recent)
            .join(partial_sessions, "customer_id", "left_semi")
        )

    def _publish(
        self, updates: DataFrame, reopened: DataFrame, now: int, batch_id: int
    ) -> None:
        """Upsert the live and archive tables and save the clock. Fully retracted sessions are removed from both."""
        closed = with_columns(
            updates.filter("NOT open AND transaction_count > 0").drop("open"),
            outdated="false",
        )
        archive_changes = closed.unionByName(with_columns(reopened, outdated="true"))
        run_concurrently(
            self._spark,
            [
                partial(
                    self._live.upsert,
                    updates,
                    batch_id,
                    removed="NOT open OR transaction_count = 0",
                ),
                partial(
                    self._archive.upsert, archive_changes, batch_id, removed="outdated"
                ),
                partial(
                    self._clock.replace,
                    single_row_df(self._spark, self._clock.columns, {"now": now}),
                    batch_id,
                ),
            ],
        )
