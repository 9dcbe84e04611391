"""Queries for the monitoring dashboard and the summary report."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.expressions import with_columns
from tillguard.jobs import reports
from tillguard.operators import alerts, monitoring, search, sketches
from tillguard.plans import inputs
from tillguard.policy import FLAGGED
from tillguard.sources.scratch import stage


def monitor_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the dashboard panels and return the headline metrics."""
    output_dir = inputs.create_workspace(spark)
    reports.refresh_monitor(
        inputs.read_store(spark, folder), inputs.metrics(spark, folder), output_dir
    )
    return reports.read_panel(spark, output_dir, "figures")


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six-section summary report and return its metrics."""
    input_dfs = (
        inputs.read_store(spark, folder),
        inputs.metrics(spark, folder),
        inputs.read_notices(spark, folder),
    )
    return reports.write_summary(*input_dfs, inputs.create_workspace(spark))


def fraud_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall counts, amounts and the flag rate for stored payments."""
    return monitoring.overall_stats(inputs.read_store(spark, folder))


def action_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count blocked, alerted and dismissed payments."""
    return monitoring.action_counts(inputs.read_store(spark, folder))


def fraud_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by flagged payment count."""
    return monitoring.rank_channels(
        stage(monitoring.channel_counts(inputs.read_store(spark, folder)))
    )


def fraud_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate volume, flagged amount and review outcomes over a cube of channel, country and KYC tier."""
    return monitoring.segment_cube(inputs.read_store(spark, folder))


def transactions_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return total count, flagged count and mean amount per five-minute window of insertion time."""
    return monitoring.volume_over_time(inputs.read_store(spark, folder), minutes=5)


def probability_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ten-bucket histogram of the stored fraud probabilities."""
    return monitoring.probability_histogram(inputs.read_store(spark, folder))


def recent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 50 payments and the latest 100 flagged payments."""
    payments_df = inputs.read_store(spark, folder)
    recent_df = with_columns(search.newest(payments_df, 50), list_name="'all'")
    recent_flagged_df = with_columns(
        search.newest(payments_df.filter(FLAGGED), 100), list_name="'fraud'"
    )
    return recent_df.unionAll(recent_flagged_df).select(
        "list_name",
        "ordinal",
        "record_id",
        "transaction_id",
        "customer_id",
        "channel",
        "amount_src",
        "fraud_probability",
        "action",
        "inserted_at",
    )


def transaction_view(spark: SparkSession, folder: str) -> DataFrame:
    """Format all stored payments for display in the dashboard and the case list."""
    return monitoring.with_display_text(inputs.read_store(spark, folder)).selectExpr(
        *reports.DISPLAY_COLUMNS
    )


def recent_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 50 unexpired fraud alerts."""
    return alerts.recent_alerts(inputs.read_store(spark, folder))


def alert_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the payments that ever triggered an alert and the alerts that are still active."""
    return alerts.alert_counts(inputs.read_store(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount quantiles by channel and flag status, for reviewing the amount rules."""
    return sketches.amount_quantiles(inputs.read_store(spark, folder))
