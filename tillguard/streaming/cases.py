"""Maintain live case state from the payment and decision streams.

A stream-stream join would have to buffer both streams in full, since either side may arrive first. Instead,
the streams are unioned and aggregated by transaction id. The aggregation state holds the earliest message and
the net effect of the decisions, so it has a small, fixed size per key regardless of decision count or timing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.jobs.store import NOT_REVIEWED
from tillguard.model.logistic import LogisticModel, score_and_triage
from tillguard.operators.decisions import (
    NET_EFFECT_AGGS,
    valid_decisions,
    with_review_state,
)
from tillguard.policy import FLAGGED
from tillguard.schemas import TRANSACTIONS_SCHEMA, pick_columns
from tillguard.sources.messages import ACCEPTED, ARRIVAL_ORDER, decode
from tillguard.sources.tables import KeyedTable
from tillguard.streaming.runtime import TriggerConfig, start_query

CASES_SCHEMA = {
    **pick_columns(TRANSACTIONS_SCHEMA, "transaction_id", "fraud_probability"),
    "decision_count": "bigint",
    **pick_columns(
        TRANSACTIONS_SCHEMA, "action", "case_status", "reviewed_by", "reviewed_at"
    ),
}


class LiveCases:
    """Streaming job that maintains one row per payment that is flagged or has at least one decision."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._table = KeyedTable(
            spark, f"{location}/cases", CASES_SCHEMA, key=["transaction_id"]
        )

    def start(
        self,
        records_df: DataFrame,
        decisions: DataFrame,
        model: LogisticModel,
        trigger: TriggerConfig,
    ) -> StreamingQuery:
        payments_df = score_and_triage(
            decode(records_df).filter(ACCEPTED), model
        ).selectExpr(
            "transaction_id",
            f"struct({', '.join(ARRIVAL_ORDER)}, fraud_probability, prediction, action, case_status) AS payment",
        )
        distinct_decisions_df = valid_decisions(decisions).dropDuplicates(
            ["decision_id"]
        )
        state_df = (
            payments_df.unionByName(distinct_decisions_df, allowMissingColumns=True)
            .groupBy("transaction_id")
            .agg(
                *aliased_columns(
                    payment="min(payment)",
                    ever_flagged="max(payment.prediction) = 1",
                    decision_count="count(decision_id)",
                    **NET_EFFECT_AGGS,
                )
            )
        )
        # Decisions without a matching payment remain in state and emit nothing until the payment arrives.
        cases_df = state_df.filter(
            "payment IS NOT NULL AND (ever_flagged OR decision_count > 0)"
        ).select("*", "payment.*")

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Delete a case with no decisions if an earlier, unflagged message for its payment arrives late.
            self._table.upsert(
                batch_df, batch_id, removed=f"NOT {FLAGGED} AND decision_count = 0"
            )

        return start_query(
            with_review_state(with_columns(cases_df, **NOT_REVIEWED)),
            upsert_batch,
            self._location,
            trigger,
        )

    def read(self) -> DataFrame:
        return self._table.read()
