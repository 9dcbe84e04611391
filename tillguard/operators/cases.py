"""Review queues, reason codes and review statistics for cases (flagged payments)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from tillguard.functions.display import format_fixed_point
from tillguard.functions.expressions import with_columns, aliased_columns, total
from tillguard.functions.reasons import (
    REASONS,
    MAX_DISPLAYED_REASONS,
    triggered_reason_codes,
    reason_codes,
    reason_text,
)
from tillguard.functions.times import seconds_between, utc_date
from tillguard.operators.monitoring import with_display_text
from tillguard.operators.ordered import OrderedGroups, exact_quantiles, number_rows
from tillguard.operators.search import STORE_ORDER, newest
from tillguard.policy import CASE_STATUSES, FLAGGED, LABELLED, PENDING_CASE

# Up to this size, Spark applies the limit per partition before the shuffle. Larger queues use ``number_rows``.
_SMALL_QUEUE_LIMIT = 1000
_NEWEST_FIRST = ("~unix_micros(inserted_at)", "~record_id")

SETTLED = "case_status IN ('confirmed', 'false_positive')"
STATUS_OR_PENDING = "coalesce(case_status, 'pending')"

_VERDICT_COUNTS = {
    "confirmed_count": "count_if(case_status = 'confirmed')",
    "false_positive_count": "count_if(case_status = 'false_positive')",
}


def status_counts(transactions: DataFrame) -> DataFrame:
    """Count cases per status, treating null as pending. Every status in ``CASE_STATUSES`` is always included."""
    cases = transactions.filter(FLAGGED).select(
        *aliased_columns(case_status=STATUS_OR_PENDING, cases="1L")
    )
    zero_counts = transactions.sparkSession.range(1).select(
        explode(lit(list(CASE_STATUSES))), lit(0)
    )
    return (
        cases.unionAll(zero_counts)
        .groupBy("case_status")
        .agg(*aliased_columns(case_count="sum(cases)"))
    )


def get_review_queue(
    transactions: DataFrame, status: str | None = None, limit: int | None = 50
) -> DataFrame:
    """Return the latest cases with the given status, ranked in ``ordinal``. None or ``all`` matches any status."""
    cases = transactions.filter(FLAGGED)
    if status not in (None, "", "all"):
        cases = cases.filter(col("case_status") == status)
    if limit is not None and limit <= _SMALL_QUEUE_LIMIT:
        return newest(cases, limit)
    return _latest_cases_per_group(cases, [], limit).select(
        "ordinal", *transactions.columns
    )


def get_review_queues(transactions: DataFrame, limit: int | None = 50) -> DataFrame:
    """Return a queue for each status in ``CASE_STATUSES`` plus an overall queue, identified by ``queue_name``.

    The overall top N is a subset of the per-status top N rows, so it is computed from those.
    """
    known_status = f"if(case_status IN {CASE_STATUSES}, case_status, NULL)"
    by_status = _latest_cases_per_group(
        with_columns(transactions.filter(FLAGGED), queue_name=known_status),
        ["queue_name"],
        limit,
    )
    entries = with_columns(
        by_status.drop("ordinal"), queue_name="explode(array(queue_name, 'all'))"
    )
    return _latest_cases_per_group(
        entries.filter("queue_name IS NOT NULL"), ["queue_name"], limit
    )


def _latest_cases_per_group(
    cases: DataFrame, group_keys: Sequence[str], limit: int | None
) -> DataFrame:
    if limit is not None and limit <= _SMALL_QUEUE_LIMIT:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*map(desc, STORE_ORDER))
        )
        ranked = cases.withColumn("ordinal", row_number)
    else:
        ranked = number_rows(cases, group_keys, _NEWEST_FIRST, "ordinal")
    return ranked if limit is None else ranked.filter(col("ordinal") <= limit)


def with_reasons(cases: DataFrame) -> DataFrame:
    """Add ``reason_codes`` and ``reason_text`` for up to four rules that the payment triggers."""
    return with_columns(cases, reason_codes=reason_codes(), reason_text=reason_text())


def with_details(cases: DataFrame) -> DataFrame:
    """Add the display columns that an analyst needs to review a case."""
    formatted = with_columns(
        with_display_text(cases),
        reason_codes=reason_codes(),
        username="coalesce(username, '?')",
        country="coalesce(upper(ip_country), '-')",
        risk_text=format_fixed_point("risk_score_internal", 2),
        ip_risk_text=format_fixed_point("ip_risk_score", 2),
        device_trust_text=format_fixed_point("device_trust_score", 2),
    )
    return with_columns(
        formatted, case_label="concat_ws(' | ', transaction_id, username, amount_text)"
    )


def worklist(
    transactions: DataFrame, status: str | None = "pending", limit: int | None = 30
) -> DataFrame:
    """Return a review queue formatted for analysts, with each case's reason codes and details."""
    return with_details(get_review_queue(transactions, status, limit)).selectExpr(
        "ordinal",
        "record_id",
        "transaction_id",
        "username",
        "email",
        "channel",
        "country",
        "amount_text",
        "probability_text",
        "action_text",
        "reason_codes",
        "risk_text",
        "ip_risk_text",
        "device_trust_text",
        "txn_velocity_1h",
        "txn_velocity_24h",
        "chargeback_history_count",
        "case_label",
    )


def reason_outcomes(transactions: DataFrame) -> DataFrame:
    """Count how often each reason is triggered, is displayed, and ends in confirmed fraud or a false positive."""
    triggered = transactions.filter(FLAGGED).selectExpr(
        "case_status", f"posexplode({triggered_reason_codes()}) AS (place, reason_code)"
    )
    counts = triggered.groupBy("reason_code").agg(
        *aliased_columns(
            fired_count="count(*)",
            shown_count=f"count_if(place < {MAX_DISPLAYED_REASONS})",
            **_VERDICT_COUNTS,
        )
    )
    return with_columns(
        counts,
        confirmation_rate="try_divide(confirmed_count, confirmed_count + false_positive_count)",
    )


def rule_lift(transactions: DataFrame) -> DataFrame:
    """Compute each rule's precision and lift over all labelled payments, flagged or not.

    ``unflagged_fraud`` counts fraudulent payments that trigger the rule but were not flagged by the model.
    """
    is_fraud = "is_fraud = 1"
    rule_structs = ", ".join(f"""struct(
            '{reason.code}' AS reason_code,
            count_if({reason.condition}) AS fired_count,
            count_if({reason.condition} AND {is_fraud}) AS fraud_count,
            count_if({reason.condition} AND {is_fraud} AND ({FLAGGED}) IS NOT TRUE) AS unflagged_fraud
        )""" for reason in REASONS)
    counts = transactions.filter(LABELLED).agg(
        *aliased_columns(rules=f"array({rule_structs})", base_rate="avg(is_fraud)")
    )
    return with_columns(
        counts.selectExpr("inline(rules)", "base_rate"),
        fraud_share="try_divide(fraud_count, fired_count)",
        lift="try_divide(fraud_count, fired_count * base_rate)",
    ).drop("base_rate")


def open_case_ages(
    transactions: DataFrame, bucket_hours: Sequence[int] = (1, 4, 24, 72, 168)
) -> DataFrame:
    """Aggregate open cases by action and age bucket, labelling each bucket with its lower bound in hours.

    Ages are measured as of the latest ``inserted_at``.
    """
    as_of = transactions.agg(F.max("inserted_at")).scalar()
    open_cases = transactions.filter(
        f"{FLAGGED} AND ({SETTLED}) IS NOT TRUE"
    ).withColumn("now", as_of)
    age_seconds = seconds_between("inserted_at", "now")
    when_clauses = " ".join(
        f"WHEN {age_seconds} >= {3600 * hours} THEN {hours}"
        for hours in sorted(bucket_hours, reverse=True)
    )
    return open_cases.groupBy(
        "action", *aliased_columns(min_age_hours=f"CASE {when_clauses} ELSE 0 END")
    ).agg(
        *aliased_columns(
            case_count="count(*)",
            amount_at_stake=total("amount_src"),
            oldest="min(inserted_at)",
        )
    )


def daily_backlog(transactions: DataFrame) -> DataFrame:
    """Count the cases opened and closed on each UTC date, and those still open at the end of the day."""
    closed_date = (
        f"if({SETTLED}, {utc_date('greatest(inserted_at, reviewed_at)')}, NULL)"
    )
    events = transactions.filter(FLAGGED).selectExpr(
        f"stack(2, {utc_date('inserted_at')}, true, {closed_date}, false) AS (report_date, opens)"
    )
    daily_counts = (
        events.filter("report_date IS NOT NULL")
        .groupBy("report_date")
        .agg(*aliased_columns(opened="count_if(opens)", closed="count_if(NOT opens)"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "still_open", F.sum(expr("opened - closed")).over(Window.orderBy("report_date"))
    )


def analyst_performance(transactions: DataFrame) -> DataFrame:
    """Compute workload, label agreement and exact wait time quantiles per ``reviewed_by``."""
    reviewed = transactions.filter(f"{FLAGGED} AND reviewed_by IS NOT NULL")
    matches_label = "double((case_status = 'confirmed') = (is_fraud = 1))"
    workload = reviewed.groupBy("reviewed_by").agg(
        *aliased_columns(case_count="count(*)", **_VERDICT_COUNTS),
        *aliased_columns(
            agreement=f"avg(if({SETTLED} AND {LABELLED}, {matches_label}, NULL))"
        ),
    )
    wait_quantiles = exact_quantiles(
        reviewed.filter("reviewed_at >= inserted_at"),
        ["reviewed_by"],
        seconds_between("inserted_at", "reviewed_at"),
        {"median_wait_seconds": (1, 2), "p90_wait_seconds": (9, 10)},
    )
    return workload.join(wait_quantiles, "reviewed_by", "left")


def preceding_payments(transactions: DataFrame, count: int = 5) -> DataFrame:
    """Return the customer's ``count`` payments immediately before each pending case.

    Looking ahead from each payment to later cases copies only case ids instead of full payment rows.
    """
    display_columns = (
        "record_id",
        "channel",
        "ip_country",
        "amount_src",
        "action",
        "inserted_at",
    )
    payments = transactions.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        *display_columns,
        f"if({PENDING_CASE}, record_id, NULL) AS case_id",
    )
    history = OrderedGroups(
        payments, ["customer_id"], ["unix_micros(inserted_at)", "record_id"]
    )
    return (
        history.upcoming("case_id", count, "cases")
        .selectExpr("posexplode(cases) AS (skipped, case_record_id)", *display_columns)
        .filter("case_record_id IS NOT NULL")
        .selectExpr("case_record_id", "skipped + 1 AS steps_back", *display_columns)
    )
