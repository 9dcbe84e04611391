"""Model quality metrics that compare scores and predictions with labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillguard.functions.expressions import (
    with_columns,
    aliased_columns,
    safe_percent,
    safe_ratio,
    total,
)
from tillguard.functions.scores import probability_bucket
from tillguard.functions.times import utc_date
from tillguard.operators.ordered import OrderedGroups, group_sum, sum_before
from tillguard.policy import FLAGGED, LABELLED
from tillguard.schemas import CATEGORICAL_FEATURES

SCORED_AND_LABELLED = f"{LABELLED} AND fraud_probability IS NOT NULL"
VALID_PROBABILITY_AND_LABEL = f"{LABELLED} AND fraud_probability BETWEEN 0 AND 1"

CONFUSION_CONDITIONS = {
    "true_positives": "prediction = 1 AND is_fraud = 1",
    "false_positives": "prediction = 1 AND is_fraud = 0",
    "true_negatives": "prediction = 0 AND is_fraud = 0",
    "false_negatives": "prediction = 0 AND is_fraud = 1",
}
_CONFUSION_COUNTS = {
    name: f"count_if({condition})" for name, condition in CONFUSION_CONDITIONS.items()
}
_LABEL_CONDITIONS = {"positives": "is_fraud = 1", "negatives": "is_fraud = 0"}


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": safe_ratio(tp, f"{tp} + {fp}"),
        "recall": safe_ratio(tp, f"{tp} + {fn}"),
        "f1": safe_ratio(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def with_confusion_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add metrics derived from the confusion matrix counts. A metric is 0 if its denominator is 0."""
    fraud_metrics = _class_metric_exprs(
        "true_positives", "false_positives", "false_negatives"
    )
    legit_metrics = _class_metric_exprs(
        "true_negatives", "false_negatives", "false_positives"
    )
    fraud_count = "(true_positives + false_negatives)"
    legit_count = "(true_negatives + false_positives)"
    total_count = f"{fraud_count} + {legit_count}"
    accuracy = safe_ratio("true_positives + true_negatives", total_count)

    def weighted_avg_expr(name: str) -> str:
        return safe_ratio(
            f"{fraud_count} * {fraud_metrics[name]} + {legit_count} * {legit_metrics[name]}",
            total_count,
        )

    return with_columns(
        confusion_df,
        accuracy=accuracy,
        weighted_precision=weighted_avg_expr("precision"),
        weighted_recall=accuracy,
        weighted_f1=weighted_avg_expr("f1"),
        **{f"fraud_{name}": expr for name, expr in fraud_metrics.items()},
    )


def classification_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, and weighted and fraud-class metrics."""
    return with_confusion_metrics(scored_df.agg(*aliased_columns(**_CONFUSION_COUNTS)))


def label_counts(predicate: str = "true") -> dict[str, str]:
    """Build aggregate expressions that count fraud, legitimate and unlabelled payments matching ``predicate``."""
    fraud_count, legit_count = (
        f"count_if({predicate} AND {condition})"
        for condition in _LABEL_CONDITIONS.values()
    )
    return {
        "total_count": f"{fraud_count} + {legit_count}",
        "fraud_count": fraud_count,
        "legit_count": legit_count,
        "fraud_percent": safe_percent(fraud_count, f"{fraud_count} + {legit_count}"),
        "unlabelled_count": f"count_if({predicate}) - {fraud_count} - {legit_count}",
    }


def class_balance(payments_df: DataFrame) -> DataFrame:
    """Return one row with the ``label_counts`` of all payments."""
    return payments_df.agg(*aliased_columns(**label_counts()))


def compute_auc(
    labelled_df: DataFrame,
    score_expr: str,
    group_keys: Sequence[str] = (),
    conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the positive and negative counts and the exact ``auc_roc`` and ``auc_pr`` per group.

    The AUCs are null unless both labels are present. Rows matching each of ``conditions`` are counted in the
    same pass. Tied scores are merged into one curve point, and large groups are scanned in slices.
    """
    conditions = {**_LABEL_CONDITIONS, **(conditions or {})}
    sum_exprs = {name: total(name) for name in conditions}
    indicator_exprs = {
        name: f"if({condition}, 1L, 0L)" for name, condition in conditions.items()
    }
    indicators_df = labelled_df.select(
        *group_keys, *aliased_columns(score=score_expr, **indicator_exprs)
    )
    curve_df = OrderedGroups(
        indicators_df, group_keys, ["-score"], merge_ties=sum_exprs
    ).scan(hits=sum_before("positives"), false_alarms=sum_before("negatives"))
    precision = "(hits + positives) / (hits + positives + false_alarms + negatives)"
    previous_precision = f"coalesce(try_divide(hits, hits + false_alarms), {precision})"
    auc_roc = (
        "sum(negatives * (hits + positives / 2)) / sum(positives) / sum(negatives)"
    )
    auc_pr = (
        f"sum(positives * ({precision} + {previous_precision}) / 2) / sum(positives)"
    )
    has_both_labels = "sum(positives) > 0 AND sum(negatives) > 0"
    auc_exprs = {
        "auc_roc": f"if({has_both_labels}, {auc_roc}, NULL)",
        "auc_pr": f"if({has_both_labels}, {auc_pr}, NULL)",
    }
    return curve_df.groupBy(*group_keys).agg(*aliased_columns(**sum_exprs, **auc_exprs))


def full_evaluation(
    labelled_df: DataFrame, score_expr: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the AUCs, the confusion matrix and its derived metrics per group."""
    return with_confusion_metrics(
        compute_auc(labelled_df, score_expr, group_keys, CONFUSION_CONDITIONS)
    )


def segment_quality(scored_df: DataFrame) -> DataFrame:
    """Compute ``full_evaluation`` and the false positive rate for each channel, country and tier."""
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORICAL_FEATURES)
    segments_df = scored_df.filter(
        f"{SCORED_AND_LABELLED} AND prediction IN (0, 1)"
    ).selectExpr(
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (feature, category)",
        "fraud_probability",
        "prediction",
        "is_fraud",
    )
    metrics_df = full_evaluation(
        segments_df, "fraud_probability", ["feature", "category"]
    )
    return with_columns(
        metrics_df, false_positive_rate=safe_ratio("false_positives", "negatives")
    )


def daily_quality(scored_df: DataFrame) -> DataFrame:
    """Compute flag rate, precision and recall per UTC insertion date, plus rolling 7-day precision and recall."""
    count_columns = ("true_positives", "false_positives", "false_negatives")
    daily_df = scored_df.groupBy(
        *aliased_columns(report_date=utc_date("inserted_at"))
    ).agg(
        *aliased_columns(
            total="count(*)", flag_rate=safe_ratio(f"count_if({FLAGGED})", "count(*)")
        ),
        *aliased_columns(**{name: _CONFUSION_COUNTS[name] for name in count_columns}),
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    weekly_window = "OVER (ORDER BY unix_date(report_date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    daily_metrics = _class_metric_exprs(*count_columns)
    weekly_metrics = _class_metric_exprs(
        *(f"sum({name}) {weekly_window}" for name in count_columns)
    )
    return with_columns(
        daily_df,
        fraud_precision=daily_metrics["precision"],
        fraud_recall=daily_metrics["recall"],
        precision_7d=weekly_metrics["precision"],
        recall_7d=weekly_metrics["recall"],
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare the mean predicted probability with the observed fraud rate per probability bucket."""
    by_bucket = scored_df.filter(VALID_PROBABILITY_AND_LABEL).groupBy(
        *aliased_columns(bucket=probability_bucket())
    )
    return by_bucket.agg(
        *aliased_columns(
            row_count="count(*)",
            positives="count_if(is_fraud = 1)",
            mean_probability="avg(fraud_probability)",
            observed_rate="avg(is_fraud)",
            brier_score="avg(power(fraud_probability - is_fraud, 2))",
        )
    )


def _aggregate_by_step(df: DataFrame, step_expr: str, max_step: int) -> DataFrame:
    """Aggregate label counts, fraud amount and minimum score for steps 0 to ``max_step``, including empty steps."""
    binned_df = df.selectExpr(
        f"int({step_expr}) AS step", "is_fraud", "amount_src", "fraud_probability"
    )
    all_steps_df = df.sparkSession.range(max_step + 1, numPartitions=1).selectExpr(
        "int(id) AS step"
    )
    return (
        binned_df.unionByName(all_steps_df, allowMissingColumns=True)
        .groupBy("step")
        .agg(
            *aliased_columns(
                **{
                    name: f"count_if({condition})"
                    for name, condition in _LABEL_CONDITIONS.items()
                }
            ),
            *aliased_columns(
                amount=total("amount_src", where="is_fraud = 1"),
                lowest="min(fraud_probability)",
            ),
        )
    )


def threshold_sweep(scored_df: DataFrame) -> DataFrame:
    """Compute classification metrics for flagging scores strictly above 1%, 2%, ... 99%.

    Each payment is counted once, in the bin of the highest threshold it exceeds. Cumulative sums over
    those 100 bins give the totals for every threshold.
    """
    # Rounding to the nearest percent overshoots by at most one, which an exact comparison corrects.
    nearest_percent = "rint(100 * least(greatest(fraud_probability, 0.01D), 0.99D))"
    highest_exceeded = (
        f"{nearest_percent} - if(fraud_probability > {nearest_percent} / 100, 0, 1)"
    )
    steps_df = _aggregate_by_step(
        scored_df.filter(SCORED_AND_LABELLED), highest_exceeded, 99
    )
    descending_window = "OVER (ORDER BY step DESC)"
    sweep_df = steps_df.select(
        *aliased_columns(
            threshold_percent="step",
            true_positives=f"sum(positives) {descending_window}",
            false_positives=f"sum(negatives) {descending_window}",
            false_negatives="sum(positives) OVER (ORDER BY step) - positives",
            true_negatives="sum(negatives) OVER (ORDER BY step) - negatives",
            caught_amount=f"sum(amount) {descending_window}",
        )
    )
    return with_confusion_metrics(sweep_df.filter("threshold_percent > 0")).selectExpr(
        *sweep_df.columns[:-1],
        "fraud_precision",
        "fraud_recall",
        "fraud_f1",
        "caught_amount",
    )


def capacity_yield(scored_df: DataFrame) -> DataFrame:
    """Compute cumulative gains: the fraud caught by reviewing the top-scoring 1%, 2%, ... 100% of payments."""
    labelled_df = scored_df.filter(SCORED_AND_LABELLED).select(
        "record_id", "fraud_probability", "is_fraud", "amount_src"
    )
    ranked_df = OrderedGroups(
        labelled_df, [], ["-fraud_probability", "~record_id"]
    ).scan(ahead=sum_before("1"), size=group_sum("1"))
    # Unpartitioned windows are safe here: there is only one row per percentile.
    steps_df = _aggregate_by_step(ranked_df, "100 * ahead DIV size + 1", 100)
    cumulative_window = "OVER (ORDER BY step)"
    return steps_df.select(
        *aliased_columns(
            top_percent="step",
            reviewed_count=f"sum(positives + negatives) {cumulative_window}",
            lowest_probability=f"min(lowest) {cumulative_window}",
            caught_count=f"sum(positives) {cumulative_window}",
            caught_amount=f"sum(amount) {cumulative_window}",
            caught_share=safe_ratio(
                f"sum(positives) {cumulative_window}", "sum(positives) OVER ()"
            ),
        )
    ).filter("reviewed_count > 0")
