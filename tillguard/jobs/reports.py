"""Jobs that publish the monitoring snapshot, the summary report, customer features and the CSV exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard.operators import cases, customers, monitoring, summary
from tillguard.operators.alerts import recent_alerts
from tillguard.operators.notices import NOTICE_ORDER
from tillguard.operators.ordered import number_rows
from tillguard.operators.search import STORE_ORDER, newest
from tillguard.policy import FLAGGED
from tillguard.session import run_concurrently
from tillguard.sources.commits import CommitLog
from tillguard.sources.exports import write_export
from tillguard.sources.folders import Folder
from tillguard.sources.scratch import stage
from tillguard.sources.tables import Table

EXPORT_TYPES = {"all": "true", "fraud": FLAGGED, "blocked": "action = 'blocked'"}

DISPLAY_COLUMNS = (
    "record_id",
    "username",
    "email",
    "channel",
    "ip_country",
    "amount_text",
    "probability_text",
    "action_text",
    "status_text",
)


def refresh_monitor(stored: DataFrame, metrics: DataFrame, location: str) -> None:
    """Replace the monitoring snapshot. All panels are computed from the same files and published atomically."""
    publish_monitor(stored, metrics, CommitLog(stored.sparkSession, location))


def publish_monitor(
    stored: DataFrame, metrics: DataFrame, commit_log: CommitLog
) -> None:
    """Like ``refresh_monitor``, but reuse a commit log so that a recurring job expires its own old snapshots."""
    panels = {
        "figures": monitoring.headline_metrics(stored, metrics),
        "transactions": monitoring.with_display_text(newest(stored, 30)).select(
            "ordinal", *DISPLAY_COLUMNS
        ),
        "alerts": recent_alerts(stored, 20),
        "channels": monitoring.channel_counts(stored),
        "cases": cases.status_counts(stored),
    }

    def write_panels(folder: Folder) -> None:
        writes = [
            partial(df.write.parquet, folder.child(name).location)
            for name, df in panels.items()
        ]
        run_concurrently(stored.sparkSession, writes)

    commit_log.publish(write_panels)


def read_panel(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a panel of the latest snapshot: ``figures``, ``transactions``, ``alerts``, ``channels`` or ``cases``."""
    return spark.read.parquet(CommitLog(spark, location).latest().child(name).pattern)


def write_summary(
    stored: DataFrame, metrics: DataFrame, notifications: DataFrame, location: str
) -> DataFrame:
    """Publish the summary report as a single text file with one line per metric, and return the metrics."""
    report_metrics = stage(summary.build_report_metrics(stored, metrics, notifications))
    lines = summary.format_report_lines(report_metrics).coalesce(1)
    CommitLog(stored.sparkSession, location).publish(
        lambda folder: lines.write.text(folder.location)
    )
    return report_metrics.drop("place")


def write_customer_features(stored: DataFrame, location: str) -> DataFrame:
    """Publish point-in-time customer features as of just before each payment, overwriting any previous run."""
    feature_table = Table(
        stored.sparkSession, location, customers.CUSTOMER_FEATURES_SCHEMA
    )
    feature_table.replace(customers.point_in_time_features(stored))
    return feature_table.read()


def export_transactions(
    stored: DataFrame, export_type: str, destination: str, limit: int | None = None
) -> str:
    """Export ``all``, ``fraud`` or ``blocked`` payments, and return the export's location.

    An unknown type falls back to ``all``. If ``limit`` is set, only the latest ``limit`` rows are exported.
    """
    export_type = export_type if export_type in EXPORT_TYPES else "all"
    export_df = stored.filter(EXPORT_TYPES[export_type])
    if limit is not None:
        # Filter by row number, because DataFrame.limit would move all selected rows to a single partition.
        ranked = number_rows(
            export_df, [], ["~unix_micros(inserted_at)", "~record_id"], "ordinal"
        )
        export_df = ranked.filter(ranked.ordinal <= limit).drop("ordinal")
    location = f"{destination}/{export_type}"
    write_export(export_df, STORE_ORDER, location)
    return location


def export_notifications(notifications: DataFrame, destination: str) -> str:
    """Export the notification log, and return the export's location."""
    location = f"{destination}/notifications"
    write_export(notifications, NOTICE_ORDER, location)
    return location
