"""Case review queries for analysts and their supervisors."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.jobs import store
from tillguard.operators import cases, decisions, notices
from tillguard.plans import inputs
from tillguard.policy import FLAGGED
from tillguard.sources.scratch import stage


def case_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The number of cases in each status."""
    return cases.status_counts(inputs.read_store(spark, folder))


def case_queues(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 50 cases per status and overall."""
    return cases.get_review_queues(inputs.read_store(spark, folder)).select(
        "queue_name",
        "ordinal",
        "record_id",
        "transaction_id",
        "amount_src",
        "fraud_probability",
        "action",
        "case_status",
        "reviewed_by",
        "inserted_at",
    )


def case_review_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 30 pending cases with their flag reasons and details."""
    return cases.worklist(inputs.read_store(spark, folder))


def work_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a store, apply all decisions, and compare the pending queue before and after."""
    target_store = store.Store(spark, inputs.create_workspace(spark))
    store.fill(
        target_store, inputs.read_store(spark, folder), inputs.metrics(spark, folder)
    )

    def get_queue_positions(alias: str) -> DataFrame:
        return cases.get_review_queue(
            target_store.payments(), "pending", limit=None
        ).selectExpr("record_id", f"ordinal AS {alias}")

    before_df = get_queue_positions("ordinal_before")
    store.apply_decisions(
        target_store.payments(), inputs.read_decisions(spark, folder), target_store
    )
    positions_df = before_df.join(
        get_queue_positions("ordinal_after"), "record_id", "full"
    )
    return cases.with_reasons(
        target_store.payments().filter(FLAGGED).join(positions_df, "record_id")
    ).select(
        "record_id",
        "transaction_id",
        "ordinal_before",
        "ordinal_after",
        "username",
        "amount_src",
        "fraud_probability",
        "reason_codes",
        "action",
        "case_status",
        "reviewed_by",
        "reviewed_at",
    )


def flag_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to four reason codes and their descriptions for each flagged payment."""
    reasons_df = cases.with_reasons(inputs.read_store(spark, folder).filter(FLAGGED))
    return reasons_df.select(
        "record_id", "transaction_id", "reason_codes", "reason_text"
    )


def case_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer's five preceding payments for each pending case."""
    return cases.preceding_payments(inputs.read_store(spark, folder))


def apply_review_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the decisions into the store and return every payment's resulting review state."""
    target_store = store.Store(spark, inputs.create_workspace(spark))
    store.apply_decisions(
        inputs.read_store_for_rewrite(spark, folder),
        inputs.read_decisions(spark, folder),
        target_store,
    )
    return target_store.transactions.read().select(
        "record_id",
        "transaction_id",
        "action",
        "case_status",
        "reviewed_by",
        "reviewed_at",
    )


def case_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each case's state before and after every decision, and the time spent in that state."""
    audit_df = decisions.audit_trail(
        inputs.read_store(spark, folder), inputs.read_decisions(spark, folder)
    )
    return audit_df.drop("transaction_id", "decision")


def notice_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Queue a customer notification for each block or alert decision and return the outbox."""
    target_store = store.Store(spark, inputs.create_workspace(spark))
    store.queue_notices(
        inputs.read_store(spark, folder),
        inputs.read_decisions(spark, folder),
        target_store,
    )
    return target_store.outbox.read()


def recent_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 customer notifications for the action log."""
    return notices.recent_notices(inputs.read_notices(spark, folder)).select(
        "ordinal",
        "notice_id",
        "kind",
        "transaction_id",
        "recipient",
        "username",
        "subject",
        "amount",
        "action_text",
        "created_at",
    )


def notification_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count sent notifications, in total and by kind."""
    return notices.notice_counts(inputs.read_notices(spark, folder))


def notice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each blocked or alerted payment has exactly one notification, and report orphaned notifications."""
    return notices.reconcile_notices(
        inputs.read_store(spark, folder), inputs.read_notices(spark, folder)
    )


def reviewer_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each analyst's workload, review time and agreement with the labels."""
    return cases.analyst_performance(inputs.read_store(spark, folder))


def case_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cases opened, closed and still open each day."""
    return cases.daily_backlog(inputs.read_store(spark, folder))


def reason_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each flag reason results in confirmed fraud or a false positive."""
    return cases.reason_outcomes(inputs.read_store(spark, folder))


def reason_rule_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reason rule's fraud lift and how much of the matching fraud the model missed."""
    return cases.rule_lift(inputs.read_store(spark, folder))


def open_case_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the age of unresolved cases and the payment amounts involved."""
    return cases.open_case_ages(inputs.read_store(spark, folder))


def unapplied_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decisions that have no effect on the store, with the reason for each."""
    decisions_df = inputs.read_decisions(spark, folder)
    return decisions.get_unapplied_decisions(
        decisions_df,
        stage(decisions.net_effects(inputs.read_store(spark, folder), decisions_df)),
    )
