"""Jobs that train, evaluate and save models."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import struct

from tillguard.errors import MissingLabelError
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.model.challenger import Forest
from tillguard.model.logistic import LogisticModel
from tillguard.model.registry import Registry
from tillguard.model.training import fit
from tillguard.model.validation import cross_validate
from tillguard.operators.cases import SETTLED
from tillguard.operators.features import (
    IS_TEST_SPLIT,
    IS_TRAIN_SPLIT,
    labelled_examples,
    feature_rows,
    with_features,
)
from tillguard.operators.quality import (
    CONFUSION_CONDITIONS,
    class_balance,
    full_evaluation,
    label_counts,
    compute_auc,
)
from tillguard.policy import LABELLED, PENDING_CASE
from tillguard.schemas import METRICS_SCHEMA
from tillguard.session import cached, run_concurrently
from tillguard.sources.datasets import read_dataset
from tillguard.sources.scratch import stage
from tillguard.sources.tables import Table, create_df, single_row_df

log = logging.getLogger(__name__)

ALGORITHM = "logistic_regression"

RUN_REPORT_SCHEMA = {
    **METRICS_SCHEMA,
    **dict.fromkeys(("unlabelled_count", *CONFUSION_CONDITIONS), "bigint"),
    **dict.fromkeys(
        ("fraud_percent", "auc_pr", "fraud_precision", "fraud_recall", "fraud_f1"),
        "double",
    ),
}
TUNING_REPORT_SCHEMA = {
    "penalty": "double",
    "l1_share": "double",
    "row_count": "bigint",
    "mean_auc_roc": "double",
    "is_best": "boolean",
}


def _get_class_balance(labelled: DataFrame, dataset_name: str = "the dataset") -> Row:
    return _require_both_labels(class_balance(labelled).first(), dataset_name)


def _require_both_labels(balance: Row, dataset_name: str) -> Row:
    if not balance.fraud_count or not balance.legit_count:
        raise MissingLabelError(
            f"{dataset_name} holds {balance.fraud_count} fraudulent and {balance.legit_count} legitimate "
            "payments, but training needs both kinds"
        )
    return balance


def _evaluate_model(model: LogisticModel, labelled: DataFrame) -> DataFrame:
    predictions = stage(
        model.score(labelled.filter(IS_TEST_SPLIT)).select(
            "margin", "prediction", "is_fraud"
        )
    )
    return with_columns(
        full_evaluation(predictions, "margin"), test_size="positives + negatives"
    )


def _get_next_ids(history: Table) -> Row:
    next_id_exprs = {
        name: f"coalesce(max({name}), 0) + 1" for name in ("run_id", "version")
    }
    return history.read().agg(*aliased_columns(**next_id_exprs)).first()


def train_and_save(
    spark: SparkSession,
    dataset: str,
    models: str,
    metrics: str,
    unlabelled: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Train on 80% of the labelled payments, evaluate on the rest, and save the model and its metrics.

    The dataset is read once. Payments without a 0 or 1 label are counted and excluded. If ``unlabelled``
    is set, a second scan writes them there. Malformed CSV lines go to ``quarantine``, as in ``read_dataset``.
    Returns a single row based on ``RUN_REPORT_SCHEMA``.
    """
    payments = read_dataset(spark, dataset, quarantine=quarantine)
    history = Table(spark, metrics, METRICS_SCHEMA)
    with cached(
        feature_rows(payments).drop("transaction_id", "event_time")
    ) as features:
        balances = features.agg(
            *(
                struct(*aliased_columns(**label_counts(condition)))
                for condition in (IS_TRAIN_SPLIT, "true")
            )
        )
        actions = [balances.first, partial(_get_next_ids, history)]
        if unlabelled is not None:
            unlabelled_df = payments.filter(f"({LABELLED}) IS NOT TRUE")
            actions.append(
                partial(
                    Table(spark, unlabelled, dict(payments.dtypes)).replace,
                    unlabelled_df,
                )
            )
        (train_balance, balance), next_ids, *_ = run_concurrently(spark, actions)
        _require_both_labels(train_balance, f"the training side of {dataset}")

        model = fit(features.filter(LABELLED).filter(IS_TRAIN_SPLIT))
        test_metrics = _evaluate_model(model, features.filter(LABELLED)).first()
    model = Registry(spark, models).save(model, at_least_version=next_ids.version)

    run_metadata = {
        "run_id": next_ids.run_id,
        "version": model.version,
        "algorithm": ALGORITHM,
    }
    values = (
        run_metadata
        | balance.asDict()
        | test_metrics.asDict()
        | {"train_size": train_balance.total_count}
    )
    report = single_row_df(spark, RUN_REPORT_SCHEMA, values).drop("saved_at")
    history.append(with_columns(report, saved_at="now()"))
    log.info(
        "saved model %d: %s",
        model.version,
        {name: values[name] for name in report.columns},
    )
    return report


def evaluate_saved(
    spark: SparkSession, dataset: str, models: str, quarantine: str | None = None
) -> DataFrame:
    """Evaluate the current model on the test split without retraining it, and return a single row of metrics."""
    model = Registry(spark, models).current()
    labelled = labelled_examples(read_dataset(spark, dataset, quarantine=quarantine))
    test_metrics = with_columns(
        _evaluate_model(model, labelled), version=f"{model.version}L"
    )
    return test_metrics.withColumn("total_count", labelled.groupBy().count().scalar())


def fit_and_save(labelled: DataFrame, registry: Registry) -> int:
    """Fit a model on all the given examples, save it, and return the training row count."""
    train_size = _get_class_balance(labelled).total_count
    registry.save(fit(labelled))
    return train_size


def tune_and_save(dataset: DataFrame, registry: Registry) -> DataFrame:
    """Cross-validate the penalties, refit the best on all rows and save it, and return the results per penalty."""
    with cached(labelled_examples(dataset)) as labelled:
        row_count = _get_class_balance(labelled).total_count
        aucs = cross_validate(labelled)
        best_penalty = max(aucs, key=lambda penalty: (aucs[penalty], penalty))
        registry.save(fit(labelled, best_penalty))
    results = [
        dict(
            zip(
                TUNING_REPORT_SCHEMA,
                (*penalty, row_count, auc, penalty == best_penalty),
            )
        )
        for penalty, auc in aucs.items()
    ]
    return create_df(dataset.sparkSession, TUNING_REPORT_SCHEMA, results)


def retrain_with_verdicts(
    dataset: DataFrame, stored: DataFrame, registry: Registry
) -> DataFrame:
    """Retrain on the dataset plus resolved cases, save the model, and return the rescored pending cases."""
    resolved_cases = with_columns(
        stored.filter(SETTLED), is_fraud="double(case_status = 'confirmed')"
    )
    train_size = fit_and_save(
        labelled_examples(dataset).unionByName(labelled_examples(resolved_cases)),
        registry,
    )
    rescored = registry.current().score(with_features(stored.filter(PENDING_CASE)))
    return with_columns(rescored, train_size=f"{train_size}L")


def train_challenger(dataset: DataFrame, location: str) -> DataFrame:
    """Train a random forest, save it to ``location``, and score the test split with it and a logistic baseline.

    Returns every labelled payment; rows in the training split have null scores.
    """
    spark = dataset.sparkSession
    score_cols = ("baseline_probability", "challenger_probability")
    with cached(labelled_examples(dataset)) as labelled:
        train_df = labelled.filter(IS_TRAIN_SPLIT)
        _get_class_balance(train_df, "the training side")
        baseline, forest = run_concurrently(
            spark, [partial(fit, train_df), partial(Forest.fit, train_df)]
        )
        scored = forest.score(
            baseline.score(labelled.filter(IS_TEST_SPLIT)), "challenger_probability"
        )
        base_cols = ("transaction_id", "is_fraud", "side")
        test_df = stage(
            with_columns(scored, baseline_probability="fraud_probability").select(
                *base_cols, *score_cols
            )
        )
    auc_df = compute_auc(
        test_df.unpivot("is_fraud", score_cols, "model", "score"), "score", ["model"]
    )
    auc_rows, _ = run_concurrently(
        spark, [auc_df.collect, partial(forest.save, spark, location)]
    )
    log.info(
        "ROC areas on the test side: %s", {row.model: row.auc_roc for row in auc_rows}
    )
    return test_df.unionByName(train_df.select(*base_cols), allowMissingColumns=True)
