"""Customer notices for blocked and suspicious payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, format_string, upper, when

from tillguard.functions.display import (
    format_fixed_point,
    format_heading,
    format_currency,
)
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.operators.decisions import audit_trail
from tillguard.operators.search import newest
from tillguard.schemas import OUTBOX_SCHEMA

NOTICE_ORDER = ("created_at", "notice_id")

KIND_COUNTS = {
    "total": "count(*)",
    "block_notices": "count_if(kind = 'block')",
    "alert_notices": "count_if(kind = 'alert')",
}

_BLOCK_SUBJECT = "We have stopped a payment from your wallet"
_BLOCK_BODY = """Hello %s,

Payment %s of %s looked like fraud, so we stopped it.

If you meant to make it, get in touch with support and we will release it."""

_ALERT_SUBJECT = "Please check a payment from your wallet"
_ALERT_BODY = """Hello %s,

Payment %s of %s looks unusual to us.

Made through: %s
Chance of fraud: %s
Handled so far as: %s

If it was yours, there is nothing to do. If not, get in touch with support now."""


def build_notices(stored: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build one queued notice per block or alert decision on a stored payment."""
    detail_cols = ("username", "email", "amount_src", "channel", "fraud_probability")
    trail = audit_trail(stored, decisions, detail_cols).filter(
        "decision IN ('block', 'alert')"
    )
    is_alert = "decision = 'alert'"
    notices = with_columns(
        trail,
        kind="decision",
        recipient="coalesce(email, 'unknown@example.com')",
        username="coalesce(username, 'Customer')",
        amount="coalesce(amount_src, 0)",
        channel=f"if({is_alert}, coalesce(channel, 'unknown'), NULL)",
        fraud_probability=f"if({is_alert}, coalesce(fraud_probability, 0), NULL)",
        action=f"if({is_alert}, coalesce(action_before, 'flagged'), 'blocked')",
        status="'queued'",
        created_at="valid_from",
        subject=f"if({is_alert}, '{_ALERT_SUBJECT}', '{_BLOCK_SUBJECT}')",
    )
    payment_args = ("username", "transaction_id", expr(format_currency("amount")))
    alert_args = (
        "channel",
        expr(format_fixed_point("fraud_probability", 3)),
        upper("action"),
    )
    body = when(
        expr(is_alert), format_string(_ALERT_BODY, *payment_args, *alert_args)
    ).otherwise(format_string(_BLOCK_BODY, *payment_args))
    return notices.withColumn("body", body).selectExpr(*OUTBOX_SCHEMA)


def recent_notices(notice_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest notices, with the action formatted for display in the action log."""
    return with_columns(
        newest(notice_log, limit, by=NOTICE_ORDER),
        action_text=format_heading("action", missing="FLAGGED"),
    )


def notice_counts(notice_log: DataFrame) -> DataFrame:
    """Return one row with the total notice count and the count per kind."""
    return notice_log.agg(*aliased_columns(**KIND_COUNTS))


def reconcile_notices(stored: DataFrame, notice_log: DataFrame) -> DataFrame:
    """Reconcile sent notices against those expected from the stored actions.

    Both tables are unioned and aggregated once by transaction id, which avoids a full outer join.
    """
    payments = stored.select("transaction_id", "record_id", "action")
    notices = notice_log.select("transaction_id", "notice_id", "kind")
    per_transaction = (
        payments.unionByName(notices, allowMissingColumns=True)
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            *aliased_columns(
                first_record="min(record_id)",
                first_blocked="min(if(action = 'blocked', record_id, NULL))",
                first_alerted="min(if(action = 'alerted', record_id, NULL))",
                notice_count="count(notice_id)",
                blocks=KIND_COUNTS["block_notices"],
                alerts=KIND_COUNTS["alert_notices"],
            )
        )
    )
    reconciled = per_transaction.selectExpr(
        "transaction_id",
        "CASE first_record WHEN first_blocked THEN 'block' WHEN first_alerted THEN 'alert' END AS expected_kind",
        "notice_count",
        "CASE expected_kind WHEN 'block' THEN blocks WHEN 'alert' THEN alerts ELSE 0 END AS matching_count",
        """CASE
            WHEN first_record IS NULL THEN 'unknown_transaction'
            WHEN expected_kind IS NULL THEN 'unexpected'
            WHEN matching_count = 0 THEN 'missing'
            WHEN matching_count > 1 THEN 'repeated'
            ELSE 'ok'
        END AS finding""",
    )
    return reconciled.filter("expected_kind IS NOT NULL OR notice_count > 0")
