"""Lifetime and per-session customer aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tillguard.functions.expressions import (
    with_columns,
    aliased_columns,
    safe_ratio,
    total,
)
from tillguard.functions.times import SECOND, period, add_seconds
from tillguard.operators.monitoring import OUTCOME_AGGS
from tillguard.operators.ordered import OrderedGroups, max_before, sum_before
from tillguard.policy import FLAGGED, IDLE_SECONDS
from tillguard.schemas import TRANSACTIONS_SCHEMA, pick_columns
from tillguard.sources.scratch import stage

SESSIONS_SCHEMA = {
    "customer_id": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "transaction_count": "bigint",
    "fraud_count": "bigint",
    "total_amount": "double",
}

CUSTOMER_FEATURES_SCHEMA = {
    **pick_columns(
        TRANSACTIONS_SCHEMA, "record_id", "customer_id", "inserted_at", "is_fraud"
    ),
    "earlier_count": "bigint",
    "earlier_flagged": "bigint",
    "earlier_amount": "double",
    "earlier_avg_amount": "double",
    "known_confirmed": "bigint",
    "known_false_positive": "bigint",
}

_CUSTOMER_KEY = "coalesce(customer_id, 'unknown')"


def risk_profiles(transactions: DataFrame) -> DataFrame:
    """Return each customer's lifetime totals, review outcomes and latest KYC tier."""
    return transactions.groupBy(*aliased_columns(customer_id=_CUSTOMER_KEY)).agg(
        *aliased_columns(
            transaction_count="count(*)",
            **OUTCOME_AGGS,
            max_probability="max(fraud_probability)",
            country_count="count(DISTINCT ip_country)",
            kyc_tier="max_by(kyc_tier, if(kyc_tier IS NULL, NULL, struct(inserted_at, record_id)))",
            first_seen="min(inserted_at)",
            last_seen="max(inserted_at)",
        )
    )


def build_partial_sessions(
    transactions: DataFrame,
    idle_seconds: int = IDLE_SECONDS,
    weight: str = "1",
    amount_agg: str = total("amount_src"),
) -> DataFrame:
    """Aggregate each customer's payments into tumbling windows the length of the idle timeout.

    A session cannot time out within a window, so each partial session belongs to exactly one session.
    Even high-volume customers produce one row per window, with partial aggregation before the shuffle.
    ``amount_agg`` is the aggregate expression for ``total_amount``.
    """
    group_keys = aliased_columns(
        customer_id=_CUSTOMER_KEY, period=period("inserted_at", idle_seconds * SECOND)
    )
    partial_sessions = transactions.groupBy(*group_keys).agg(
        *aliased_columns(
            first_seen="min(inserted_at)",
            last_seen="max(inserted_at)",
            transaction_count=total(weight),
            fraud_count=total(weight, where=FLAGGED),
            total_amount=amount_agg,
        )
    )
    return partial_sessions.drop("period")


def merge_sessions(
    partial_sessions: DataFrame,
    idle_seconds: int = IDLE_SECONDS,
    amount_agg: str = "sum(total_amount)",
) -> DataFrame:
    """Merge partial sessions, which may overlap. A gap equal to the idle timeout does not start a new session."""
    window = Window.partitionBy("customer_id").orderBy("first_seen", "last_seen")
    max_expiry = F.max(expr(add_seconds("last_seen", idle_seconds)))
    is_new_session = col("first_seen") > max_expiry.over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = partial_sessions.withColumn("starts", is_new_session).withColumn(
        "session", count_if("starts").over(window)
    )
    merged = sessionized.groupBy("customer_id", "session").agg(
        *aliased_columns(first_seen="min(first_seen)", last_seen="max(last_seen)"),
        *aliased_columns(
            transaction_count="sum(transaction_count)",
            fraud_count="sum(fraud_count)",
            total_amount=amount_agg,
        ),
    )
    return merged.drop("session")


def is_session_open(as_of: Column, idle_seconds: int = IDLE_SECONDS) -> Column:
    """Return whether the session is still within its idle timeout at ``as_of``."""
    return expr(add_seconds("last_seen", idle_seconds)) >= as_of


def with_mean_amount(sessions: DataFrame) -> DataFrame:
    """Add ``avg_amount``."""
    return with_columns(sessions, avg_amount="total_amount / transaction_count")


def active_customers(
    transactions: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Return each customer's open session, if any, as of the latest ``inserted_at``."""
    sessions = merge_sessions(
        build_partial_sessions(transactions, idle_seconds), idle_seconds
    )
    as_of = transactions.agg(F.max("inserted_at")).scalar()
    return with_mean_amount(sessions.filter(is_session_open(as_of, idle_seconds)))


def point_in_time_features(
    transactions: DataFrame, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Compute the customer's session totals and known review outcomes as of just before each payment.

    Payments, session starts and review outcomes are unioned into one event timeline, which avoids
    joining on the customer key or self-joining each payment to earlier ones.
    """
    payments = transactions.selectExpr(
        "record_id",
        f"{_CUSTOMER_KEY} AS customer_id",
        "inserted_at",
        "is_fraud",
        "prediction",
        "amount_src",
    )
    sessions = merge_sessions(
        build_partial_sessions(transactions, idle_seconds), idle_seconds
    )
    closed_cases = transactions.filter(
        f"{FLAGGED} AND reviewed_at IS NOT NULL AND case_status IN ('confirmed', 'false_positive')"
    )
    # On timestamp ties, session starts sort first and reviews last, so payments only count strictly earlier reviews.
    marker_events = sessions.selectExpr(
        "customer_id", "first_seen AS moment", "0 AS turn"
    ).unionByName(
        closed_cases.selectExpr(
            f"{_CUSTOMER_KEY} AS customer_id",
            "greatest(inserted_at, reviewed_at) AS moment",
            "2 AS turn",
            "record_id",
            "case_status",
        ),
        allowMissingColumns=True,
    )
    events = with_columns(payments, moment="inserted_at", turn="1").unionByName(
        stage(marker_events), allowMissingColumns=True
    )
    enriched_events = OrderedGroups(
        events, ["customer_id"], ["unix_micros(moment)", "turn", "record_id"]
    ).scan(
        session=max_before("if(turn = 0, moment, NULL)"),
        known_confirmed=sum_before("int(case_status <=> 'confirmed')"),
        known_false_positive=sum_before("int(case_status <=> 'false_positive')"),
    )
    sessionized = stage(
        enriched_events.filter("turn = 1").drop("moment", "turn", "case_status")
    )
    running_totals = OrderedGroups(
        sessionized,
        ["customer_id", "session"],
        ["unix_micros(inserted_at)", "record_id"],
    ).scan(
        earlier_count=sum_before("1"),
        earlier_flagged=sum_before(f"if({FLAGGED}, 1, 0)"),
        earlier_amount=sum_before("amount_src"),
    )
    return with_columns(
        running_totals, earlier_avg_amount=safe_ratio("earlier_amount", "earlier_count")
    ).selectExpr(*CUSTOMER_FEATURES_SCHEMA)
