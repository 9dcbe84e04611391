"""Approximate aggregations using fixed-size, mergeable sketches. Payment rows are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, get, lit, percentile_approx

from tillguard.functions.expressions import (
    typed_literal,
    double,
    aliased_columns,
    with_bucket_index,
)
from tillguard.functions.times import event_time, seconds_between, utc_date
from tillguard.operators.quality import SCORED_AND_LABELLED
from tillguard.policy import FLAGGED

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 4_000

# A theta sketch retains 2 ** _THETA_BITS hashes. Distinct counts are exact below that, with about 0.8% error above.
_THETA_BITS = 14

CURVE_POINTS = 1_000
_QUANTILES_PER_LABEL = 550
_OVERSAMPLING_FACTOR = 4

_MIN_PARTITION_CAP = 2_000


def _approx_quantiles_expr(value_expr: str, probabilities: Sequence[float]) -> str:
    return f"percentile_approx({value_expr}, array({', '.join(f'{p}D' for p in probabilities)}), {QUANTILE_ACCURACY})"


def _cap_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count, since every partition sends one sketch per group to a single merge task."""
    return df.coalesce(
        max(2 * df.sparkSession.sparkContext.defaultParallelism, _MIN_PARTITION_CAP)
    )


def distinct_customers(store_df: DataFrame) -> DataFrame:
    """Estimate distinct paying and flagged customers per UTC date and over a rolling 7-day window."""
    # Sketch the hash instead of the id because theta sketches ignore empty strings.
    customer_hash = "if(customer_id IS NULL, NULL, xxhash64(customer_id))"
    sketch_inputs = {
        "customers": customer_hash,
        "flagged_customers": f"if({FLAGGED}, {customer_hash}, NULL)",
    }
    sketch_exprs = {
        name: f"theta_sketch_agg({expr}, {_THETA_BITS})"
        for name, expr in sketch_inputs.items()
    }
    daily_df = (
        _cap_partitions(store_df)
        .groupBy(*aliased_columns(day=utc_date("inserted_at")))
        .agg(*aliased_columns(total="count(*)", **sketch_exprs))
    )

    same_day_sketches = {name: f"if(age = 0, {name}, NULL)" for name in sketch_inputs}
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({sketch}, {_THETA_BITS}))"
        for name, sketch in (
            same_day_sketches | {f"{name}_7d": name for name in sketch_inputs}
        ).items()
    }
    return (
        daily_df.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*aliased_columns(report_date="date_add(day, age)"))
        .agg(*aliased_columns(total="sum(if(age = 0, total, 0))", **estimate_exprs))
        .filter("total > 0")
    )


def amount_quantiles(store_df: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 amounts per channel and flagged status."""
    amounts_df = _cap_partitions(store_df.filter("amount_src IS NOT NULL"))
    stats_df = amounts_df.groupBy(
        "channel", *aliased_columns(flagged=f"({FLAGGED}) IS TRUE")
    ).agg(
        *aliased_columns(
            row_count="count(*)",
            min_amount="min(amount_src)",
            max_amount="max(amount_src)",
        ),
        *aliased_columns(
            quantiles=_approx_quantiles_expr("amount_src", [0.5, 0.9, 0.99])
        ),
    )
    quantile_columns = aliased_columns(
        p50="quantiles[0]", p90="quantiles[1]", p99="quantiles[2]"
    )
    return stats_df.select("*", *quantile_columns).drop("quantiles")


def message_lateness(messages_df: DataFrame) -> DataFrame:
    """Summarise the delay in seconds from event time to arrival for decoded messages, per UTC arrival date."""
    delays_df = messages_df.select(
        *aliased_columns(
            report_date=utc_date("received_at"),
            delay=seconds_between(event_time(), "received_at"),
        )
    )
    stats_df = (
        _cap_partitions(delays_df)
        .groupBy("report_date")
        .agg(
            *aliased_columns(
                message_count="count(delay)",
                over_hour_count="count_if(delay > 3600)",
                max_seconds="max(delay)",
            ),
            *aliased_columns(
                quantiles=_approx_quantiles_expr("delay", [0.5, 0.95, 0.99])
            ),
        )
    )
    quantile_columns = aliased_columns(
        p50_seconds="quantiles[0]",
        p95_seconds="quantiles[1]",
        p99_seconds="quantiles[2]",
    )
    return (
        stats_df.filter("message_count > 0")
        .select("*", *quantile_columns)
        .drop("quantiles")
    )


def heavy_hitters(
    payments_df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find values that occur in at least a ``min_support`` fraction of a column's non-null rows.

    The frequency error is below ``0.1 * min_support``. There are no false negatives, and no value with
    a frequency below ``0.8 * min_support`` is reported.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(50 / min_support)
    sketch_structs = ", ".join(
        f"struct('{name}' AS id_kind, count({name}) AS size, approx_top_k({name}, {top_k}, {max_items_tracked}) AS top)"
        for name in columns
    )
    return (
        _cap_partitions(payments_df)
        .agg(*aliased_columns(sketches=f"array({sketch_structs})"))
        .selectExpr("inline(sketches)")
        .selectExpr("id_kind", "size", "inline(top) AS (id_value, estimated_count)")
        .filter(
            f"id_value IS NOT NULL AND estimated_count >= {double(0.9 * min_support)} * size"
        )
        .drop("size")
    )


def _choose_cutoffs(label_quantiles: Sequence[Sequence[float]]) -> list[float]:
    """Select evenly spaced quantiles per label, adding oversampled ones if ties leave too few distinct cutoffs."""
    cutoffs = {
        score
        for quantiles in label_quantiles
        for score in quantiles[::_OVERSAMPLING_FACTOR]
    }
    candidates = sorted(
        {score for quantiles in label_quantiles for score in quantiles} - cutoffs
    )
    num_extra = min(CURVE_POINTS - len(cutoffs), len(candidates))
    return sorted(
        cutoffs
        | {candidates[i * len(candidates) // num_extra] for i in range(num_extra)}
    )


def downsampled_curves(scored_df: DataFrame) -> DataFrame:
    """Return a subset of exact ROC and precision-recall points, or no rows unless both labels are present.

    The cutoffs are quantiles of each label's scores. Except for ties, which add no error, neither
    TPR nor FPR changes by more than one quantile between adjacent points. This keeps the downsampled
    ROC AUC within 0.002 of the exact value, regardless of class imbalance.
    """
    labelled_df = scored_df.filter(SCORED_AND_LABELLED)
    num_quantiles = _QUANTILES_PER_LABEL * _OVERSAMPLING_FACTOR
    probabilities = typed_literal(
        [i / num_quantiles for i in range(1, num_quantiles + 1)], "array<double>"
    )
    quantiles = percentile_approx(
        "fraud_probability", probabilities, accuracy=10 * num_quantiles
    )
    quantiles_with_min = array_prepend(quantiles, F.min("fraud_probability"))
    label_rows = (
        _cap_partitions(labelled_df)
        .groupBy("is_fraud")
        .agg(quantiles_with_min.alias("ladder"))
        .collect()
    )
    cutoffs = _choose_cutoffs([row.ladder for row in label_rows])
    bins_df = (
        with_bucket_index(
            labelled_df.filter(lit(len(label_rows) == 2)),
            "reached",
            "fraud_probability",
            cutoffs,
            "double",
        )
        .groupBy("reached")
        .agg(
            *aliased_columns(
                positives="count_if(is_fraud = 1)", negatives="count_if(is_fraud = 0)"
            )
        )
        .withColumn(
            "cutoff", get(typed_literal(cutoffs, "array<double>"), col("reached") - 1)
        )
    )
    # Unpartitioned windows are safe here: there is only one row per cutoff.
    tp, fp = (
        f"sum({label}) OVER (ORDER BY cutoff DESC)"
        for label in ("positives", "negatives")
    )
    return bins_df.select(
        "cutoff",
        *aliased_columns(
            true_positives=tp,
            false_positives=fp,
            fraud_recall=f"{tp} / sum(positives) OVER ()",
            false_positive_rate=f"{fp} / sum(negatives) OVER ()",
            fraud_precision=f"{tp} / ({tp} + {fp})",
        ),
    )
