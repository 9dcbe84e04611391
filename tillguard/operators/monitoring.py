"""Monitoring metrics and summaries for stored, scored payments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillguard.functions.display import (
    format_fixed_point,
    format_heading,
    format_currency,
)
from tillguard.functions.expressions import (
    with_columns,
    aliased_columns,
    safe_percent,
    total,
)
from tillguard.functions.scores import probability_bucket
from tillguard.functions.times import time_bucket
from tillguard.policy import FLAGGED, REVIEW_ACTIONS
from tillguard.schemas import CATEGORICAL_FEATURES, HEADLINE_METRICS

FLAGGED_COUNT = f"count_if({FLAGGED})"
FLAGGED_PERCENT = safe_percent(FLAGGED_COUNT, "count(*)")

# Outcome aggregates for a group of payments. All are additive across groups.
OUTCOME_AGGS = {
    "fraud_count": FLAGGED_COUNT,
    "confirmed_count": f"count_if({FLAGGED} AND case_status = 'confirmed')",
    "false_positive_count": f"count_if({FLAGGED} AND case_status = 'false_positive')",
    "total_amount": total("amount_src"),
    "fraud_amount": total("amount_src", where=FLAGGED),
}

ACTION_COUNTS = {action: f"count_if(action = '{action}')" for action in REVIEW_ACTIONS}


def overall_stats(stored: DataFrame) -> DataFrame:
    """Return one row of counts, amounts and the flagged rate, with zeros for an empty store."""
    return stored.agg(
        *aliased_columns(
            total_transactions="count(*)",
            total_fraud=FLAGGED_COUNT,
            total_amount=OUTCOME_AGGS["total_amount"],
            fraud_amount=OUTCOME_AGGS["fraud_amount"],
            avg_amount="coalesce(avg(amount_src), 0)",
            avg_fraud_probability="coalesce(avg(fraud_probability), 0)",
            fraud_rate=FLAGGED_PERCENT,
        )
    )


def action_counts(stored: DataFrame) -> DataFrame:
    """Return one row with the counts of blocked, alerted and dismissed payments."""
    return stored.agg(*aliased_columns(**ACTION_COUNTS))


def table_sizes(stored: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row with the counts of stored payments and recorded training runs."""
    run_count = metrics.agg(count("*")).scalar()
    return stored.agg(*aliased_columns(transactions_count="count(*)")).withColumn(
        "metrics_count", run_count
    )


def channel_counts(stored: DataFrame) -> DataFrame:
    """Return the total count, flagged count and flagged rate per channel."""
    return stored.groupBy("channel").agg(
        *aliased_columns(
            total="count(*)", fraud_count=FLAGGED_COUNT, fraud_rate=FLAGGED_PERCENT
        )
    )


def rank_channels(counts: DataFrame) -> DataFrame:
    """Add ``fraud_rank`` to ``channel_counts`` by descending flagged count. Ties share a rank.

    Misspellings can make channel cardinality high, but n payments give fewer than sqrt(2n) + 1
    distinct counts. Only those pass through the unpartitioned window.
    """
    count_frequencies = counts.groupBy("fraud_count").agg(
        *aliased_columns(channels="count(*)")
    )
    running_total = F.sum("channels").over(Window.orderBy(desc("fraud_count")))
    ranks = count_frequencies.select(
        "fraud_count", (running_total - col("channels") + 1).alias("fraud_rank")
    )
    return counts.join(ranks, "fraud_count").selectExpr(*counts.columns, "fraud_rank")


def segment_cube(stored: DataFrame) -> DataFrame:
    """Aggregate volume and outcomes over every grouping set of channel, country and tier."""
    measures = {"total": "count(*)", **OUTCOME_AGGS}
    # The cube expands its input eightfold, so pre-aggregate to the finest grain first.
    pre_aggregated = stored.groupBy(*CATEGORICAL_FEATURES).agg(
        *aliased_columns(**measures)
    )
    grouping_flags = dict(
        zip(("by_channel", "by_country", "by_tier"), CATEGORICAL_FEATURES)
    )
    cube = pre_aggregated.cube(*CATEGORICAL_FEATURES).agg(
        *aliased_columns(
            **{
                flag: f"grouping({dimension}) = 0"
                for flag, dimension in grouping_flags.items()
            }
        ),
        *aliased_columns(**{name: f"sum({name})" for name in measures}),
    )
    return cube.selectExpr(*grouping_flags, *CATEGORICAL_FEATURES, *measures)


def volume_over_time(
    stored: DataFrame, minutes: int = 5, time_col: str = "inserted_at"
) -> DataFrame:
    """Return counts and mean amount per non-empty time bucket. Supports batch and streaming."""
    measures = {
        "total": "count(*)",
        "fraud_count": FLAGGED_COUNT,
        "avg_amount": "avg(amount_src)",
    }
    buckets = stored.groupBy(time_bucket(time_col, minutes)).agg(
        *aliased_columns(**measures)
    )
    return buckets.selectExpr("window.start AS bucket_start", *measures)


def probability_histogram(stored: DataFrame) -> DataFrame:
    """Count the payments in each non-empty probability bucket."""
    return stored.groupBy(*aliased_columns(bucket=probability_bucket())).agg(
        *aliased_columns(row_count="count(*)")
    )


def with_display_text(stored: DataFrame) -> DataFrame:
    """Add the amount, probability, action and verdict formatted for display in the monitor."""
    return with_columns(
        stored,
        amount_text=format_currency("amount_src"),
        probability_text=format_fixed_point("fraud_probability", 4),
        action_text=format_heading("action"),
        status_text=f"if({FLAGGED}, 'FRAUD', 'Legit')",
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the metrics of the most recently saved training run, if any."""
    return metrics.orderBy(desc("saved_at"), desc("version"), desc("run_id")).limit(1)


def headline_metrics(stored: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row with volume, the legitimate/flagged split, pending cases and the latest model metrics."""
    legit_count = f"count(*) - {FLAGGED_COUNT}"
    stats = stored.agg(
        *aliased_columns(
            total_transactions="count(*)",
            total_fraud=FLAGGED_COUNT,
            total_legit=legit_count,
            fraud_rate=FLAGGED_PERCENT,
            legit_rate=safe_percent(legit_count, "count(*)"),
            avg_amount="coalesce(avg(amount_src), 0)",
            pending_count="count_if(case_status = 'pending')",
        )
    )
    metric_fields = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in HEADLINE_METRICS
    )
    model_metrics = latest_metrics(metrics).selectExpr(
        f"struct(version AS model_version, {metric_fields})"
    )
    return stats.withColumn("model", model_metrics.scalar()).selectExpr(
        *stats.columns, "model.*"
    )
