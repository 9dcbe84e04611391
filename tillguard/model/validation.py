"""Model evaluation: version comparison, cross-validation and backtesting."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from tillguard.errors import MissingLabelError
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.functions.times import utc_date
from tillguard.model.encoding import with_category_indexes
from tillguard.model.registry import Registry
from tillguard.model.training import Penalty, fit, fit_models
from tillguard.operators.features import hash_bucket_expr
from tillguard.operators.quality import (
    CONFUSION_CONDITIONS,
    compute_auc,
    with_confusion_metrics,
)
from tillguard.schemas import FEATURES
from tillguard.session import cached, run_concurrently
from tillguard.sources.scratch import stage
from tillguard.sources.tables import create_df, empty_df

PENALTY_GRID = tuple(
    Penalty(*params) for params in product((0.01, 0.03, 0.1), (0.0, 0.5))
)
FOLD_SEED = 7

BACKTEST_SCHEMA = {
    "month_start": "date",
    "train_size": "bigint",
    "test_size": "bigint",
    "positives": "bigint",
    "auc_roc": "double",
    "mean_probability": "double",
}


def compare_models(examples: DataFrame, registry: Registry) -> DataFrame:
    """Compute quality metrics for each ``version`` and count its ``disagreements`` with the current model."""
    current_model = registry.current()
    models = list(registry.models())
    with cached(
        current_model.score(examples).selectExpr(
            *FEATURES, "is_fraud", "prediction AS current"
        )
    ) as baseline:
        predictions = [
            model.score(baseline).selectExpr(
                "model_version AS version",
                "margin",
                "prediction",
                "current",
                "is_fraud",
            )
            for model in models
        ]
        predictions = stage(reduce(DataFrame.unionAll, predictions))
    count_conditions = {
        **CONFUSION_CONDITIONS,
        "disagreements": "prediction != current",
    }
    version_rows = [{"version": model.version} for model in models]
    versions = create_df(examples.sparkSession, {"version": "bigint"}, version_rows)
    metrics = versions.join(
        compute_auc(predictions, "margin", ["version"], count_conditions),
        "version",
        "left",
    )
    return with_confusion_metrics(metrics.fillna(0, subset=list(count_conditions)))


def cross_validate(
    examples: DataFrame, penalties: Sequence[Penalty] = PENALTY_GRID, num_folds: int = 3
) -> dict[Penalty, float]:
    """Return each penalty's mean ROC AUC across folds. Cache ``examples`` first.

    Duplicate payments share a fold, and category encoding and scaling are fitted per training split,
    so nothing leaks from the held-out rows. Single-class folds are skipped because their AUC is undefined.
    """
    examples = with_columns(examples, fold=hash_bucket_expr(num_folds, FOLD_SEED))

    def score_fold(fold: int) -> DataFrame:
        models = fit_models(examples.filter(f"fold != {fold}"), penalties)
        inputs = with_category_indexes(
            examples.filter(f"fold = {fold}"), models[0].labels
        )
        return inputs.selectExpr(
            "fold",
            "is_fraud",
            f"array({', '.join(model.margin for model in models)}) AS margins",
        )

    fold_labels = {
        (row.fold, row.is_fraud)
        for row in examples.select("fold", "is_fraud").distinct().collect()
    }
    valid_folds = [
        fold
        for fold in range(num_folds)
        if {(fold, 0), (fold, 1)} <= fold_labels
        and {label for other, label in fold_labels if other != fold} == {0, 1}
    ]
    if not valid_folds:
        raise MissingLabelError("no fold can be tested with both labels on either side")
    scored_folds = run_concurrently(
        examples.sparkSession, [partial(score_fold, fold) for fold in valid_folds]
    )
    margins = stage(reduce(DataFrame.unionAll, scored_folds)).selectExpr(
        "fold", "is_fraud", "posexplode(margins) AS (setting, margin)"
    )
    auc_rows = compute_auc(margins, "margin", ["setting", "fold"]).collect()
    return {
        penalty: fmean(row.auc_roc for row in auc_rows if row.setting == index)
        for index, penalty in enumerate(penalties)
    }


def backtest(examples: DataFrame) -> DataFrame:
    """Evaluate each UTC month with a model trained on all earlier months. Cache ``examples`` first."""
    dated = with_columns(
        examples.filter("event_time IS NOT NULL"),
        month_start=f"trunc({utc_date('event_time')}, 'month')",
    )
    # Collect months as epoch days, because Python dates cannot represent the years 0 and 10000.
    monthly_counts = dated.groupBy(unix_date("month_start")).agg(
        *aliased_columns(size="count(*)", frauds="count_if(is_fraud = 1)")
    )

    def score_month(month_start: str, train_size: int) -> DataFrame:
        model = fit(dated.filter(f"month_start < {month_start}"))
        return model.score(dated.filter(f"month_start = {month_start}")).selectExpr(
            "month_start",
            f"{train_size}L AS train_size",
            "is_fraud",
            "margin",
            "fraud_probability",
        )

    tasks, row_count, fraud_count = [], 0, 0
    for month in sorted(monthly_counts.collect()):
        if 0 < fraud_count < row_count:
            tasks.append(
                partial(score_month, f"date_from_unix_date({month[0]})", row_count)
            )
        row_count = row_count + month.size
        fraud_count = fraud_count + month.frauds
    if not tasks:
        return empty_df(examples.sparkSession, BACKTEST_SCHEMA)

    scored = stage(
        reduce(DataFrame.unionAll, run_concurrently(examples.sparkSession, tasks))
    )
    monthly_stats = scored.groupBy("month_start", "train_size").agg(
        *aliased_columns(
            test_size="count(*)", mean_probability="avg(fraud_probability)"
        )
    )
    return monthly_stats.join(
        compute_auc(scored, "margin", ["month_start"]), "month_start"
    ).selectExpr(*BACKTEST_SCHEMA)
