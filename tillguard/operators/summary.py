"""Build the summary report's metrics and format them as text."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillguard.functions.display import format_fixed_point, format_currency
from tillguard.functions.expressions import (
    with_columns,
    aliased_columns,
    safe_percent,
    safe_ratio,
    total,
)
from tillguard.operators.cases import STATUS_OR_PENDING
from tillguard.operators.monitoring import (
    ACTION_COUNTS,
    FLAGGED_COUNT,
    FLAGGED_PERCENT,
    latest_metrics,
)
from tillguard.operators.notices import KIND_COUNTS, notice_counts
from tillguard.policy import CASE_STATUSES, FLAGGED, REVIEW_ACTIONS
from tillguard.schemas import HEADLINE_METRICS
from tillguard.sources.scratch import stage

# Report sections and their metrics, in display order.
SECTIONS = {
    "overview": ("total_transactions", "total_fraud", "fraud_rate", "avg_amount"),
    "actions": REVIEW_ACTIONS,
    "cases": CASE_STATUSES,
    "channels": ("total", "fraud_count", "fraud_rate"),
    "model": HEADLINE_METRICS,
    "notifications": tuple(KIND_COUNTS),
}


def _entries(
    wide_df: DataFrame, sections: Iterable[str], item: str = "''", rank: str = "0L"
) -> DataFrame:
    """Unpivot the metric columns of the given sections into one row per metric."""
    metric_structs = ", ".join(
        f"""struct(
            '{section}' AS section, {item} AS item, '{metric}' AS metric,
            coalesce(double({metric}), 0) AS figure,
            struct({list(SECTIONS).index(section)} AS section, {rank} AS item, {metric_index} AS metric) AS place
        )"""
        for section in sections
        for metric_index, metric in enumerate(SECTIONS[section])
    )
    return wide_df.selectExpr(f"inline(array({metric_structs}))")


def build_report_metrics(
    store_df: DataFrame, model_metrics_df: DataFrame, notifications_df: DataFrame
) -> DataFrame:
    """Return one row per section, item and metric, with its value in ``figure`` and its sort key in ``place``.

    The store is scanned once and aggregated by channel; overall metrics are rolled up from those aggregates.
    """
    status_count_exprs = {
        status: f"count_if({FLAGGED} AND {STATUS_OR_PENDING} = '{status}')"
        for status in CASE_STATUSES
    }
    channels_df = stage(
        store_df.groupBy(*aliased_columns(channel="coalesce(channel, 'unknown')")).agg(
            *aliased_columns(
                total="count(*)", fraud_count=FLAGGED_COUNT, fraud_rate=FLAGGED_PERCENT
            ),
            *aliased_columns(
                amount="sum(amount_src)",
                amounts="count(amount_src)",
                **ACTION_COUNTS,
                **status_count_exprs,
            ),
        )
    )
    overall_df = channels_df.agg(
        *aliased_columns(
            total_transactions=total("total"),
            total_fraud=total("fraud_count"),
            fraud_rate=safe_percent("sum(fraud_count)", "sum(total)"),
            avg_amount=safe_ratio("sum(amount)", "sum(amounts)"),
            **{name: total(name) for name in (*ACTION_COUNTS, *status_count_exprs)},
        )
    )
    section_dfs = [
        _entries(overall_df, ["overview", "actions", "cases"]),
        _entries(channels_df, ["channels"], item="channel", rank="-fraud_count"),
        _entries(
            latest_metrics(model_metrics_df),
            ["model"],
            item="coalesce(algorithm, 'N/A')",
        ),
        _entries(notice_counts(notifications_df), ["notifications"]),
    ]
    return reduce(DataFrame.unionAll, section_dfs)


def format_report_lines(metrics_df: DataFrame) -> DataFrame:
    """Format the output of ``build_report_metrics`` as a single column of aligned text, in display order."""
    formatted_value = f"""CASE
        WHEN section = 'model' THEN {format_fixed_point("figure", 4)}
        WHEN metric = 'fraud_rate' THEN concat({format_fixed_point("figure", 2)}, '%')
        WHEN metric = 'avg_amount' THEN {format_currency("figure")}
        ELSE {format_fixed_point("figure", 0, grouped=True)}
    END"""
    label = r"concat_ws(': ', nullif(regexp_replace(item, r'\R', ' '), ''), replace(metric, '_', ' '))"
    lines_df = with_columns(
        metrics_df,
        line=f"format_string('%-15s%-45s%18s', section, {label}, {formatted_value})",
    )
    return lines_df.orderBy(
        "place.section", "place.item", "item", "place.metric"
    ).select(col("line"))
