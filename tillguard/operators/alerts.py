"""Fraud alerts: one per flagged transaction id, with a TTL that resets when the id is flagged again."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.functions.times import add_seconds
from tillguard.operators.search import top_n
from tillguard.policy import ALERT_SECONDS, FLAGGED

ALERT_CONDITION = f"{FLAGGED} AND transaction_id IS NOT NULL"

_ALERT_DISPLAY_COLUMNS = (
    "record_id",
    "username",
    "email",
    "channel",
    "amount_src",
    "fraud_probability",
)


def _expiry_cutoff(transactions: DataFrame, ttl_seconds: int) -> Column:
    """Return the latest ``inserted_at`` minus the TTL. Alerts raised at or before this time have expired."""
    return transactions.agg(
        expr(add_seconds("max(inserted_at)", -ttl_seconds))
    ).scalar()


def recent_alerts(
    transactions: DataFrame, limit: int = 50, ttl_seconds: int = ALERT_SECONDS
) -> DataFrame:
    """Return the most recent alerts that have not expired."""
    active = transactions.filter(ALERT_CONDITION).filter(
        col("inserted_at") > _expiry_cutoff(transactions, ttl_seconds)
    )
    latest_agg = aliased_columns(
        newest=f"max(struct(inserted_at AS alerted_at, {', '.join(_ALERT_DISPLAY_COLUMNS)}))"
    )
    alerts = (
        active.groupBy("transaction_id")
        .agg(*latest_agg)
        .select("transaction_id", "newest.*")
    )
    recent = top_n(
        alerts.selectExpr("transaction_id", *_ALERT_DISPLAY_COLUMNS, "alerted_at"),
        limit,
        ("alerted_at", "record_id"),
    )
    return with_columns(recent, expires_at=add_seconds("alerted_at", ttl_seconds))


def alert_counts(
    transactions: DataFrame, ttl_seconds: int = ALERT_SECONDS
) -> DataFrame:
    """Return a single row with the total and active alert counts, deduplicated by transaction id."""
    alerts = (
        transactions.filter(ALERT_CONDITION)
        .groupBy("transaction_id")
        .agg(*aliased_columns(alerted_at="max(inserted_at)"))
    )
    alert_states = alerts.withColumn(
        "active", col("alerted_at") > _expiry_cutoff(transactions, ttl_seconds)
    )
    return alert_states.agg(
        *aliased_columns(total_alerts="count(*)", active_alerts="count_if(active)")
    )
