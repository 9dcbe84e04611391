"""Queries for feature preparation and for model training, scoring and comparison."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.errors import MissingLabelError
from tillguard.functions.expressions import with_columns
from tillguard.jobs import training
from tillguard.model import encoding, logistic, validation
from tillguard.model.anomalies import anomaly_scores
from tillguard.model.calibration import Calibration
from tillguard.model.registry import Registry
from tillguard.operators.features import labelled_examples, with_train_test_split
from tillguard.operators.quality import (
    CONFUSION_CONDITIONS,
    VALID_PROBABILITY_AND_LABEL,
    class_balance,
)
from tillguard.plans import inputs
from tillguard.policy import FLAGGED
from tillguard.schemas import HEADLINE_METRICS, METRICS_SCHEMA, MODEL_INPUTS
from tillguard.session import cached
from tillguard.sources.tables import Table, create_df, empty_df


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fraudulent, legitimate and unlabelled payments in the dataset."""
    return class_balance(inputs.dataset(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each payment in the dataset to the train or test split."""
    return with_train_test_split(inputs.dataset(spark, folder)).select(
        "transaction_id", "channel", "is_fraud", "side"
    )


def category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category index of each channel, country and KYC tier in the labelled payments."""
    return encoding.category_indexes(labelled_examples(inputs.dataset(spark, folder)))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 16 standardized features for each labelled payment."""
    scaled_df = encoding.standardize(labelled_examples(inputs.dataset(spark, folder)))
    return scaled_df.selectExpr("transaction_id", "is_fraud", *MODEL_INPUTS)


def fit_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on all labelled payments, then reload it and return its weights."""
    registry = Registry(spark, inputs.create_workspace(spark))
    schema = {"term": "string", "weight": "double"}
    try:
        training.fit_and_save(
            labelled_examples(inputs.dataset(spark, folder)), registry
        )
    except MissingLabelError:
        return empty_df(spark, schema)
    model = registry.current()
    terms = zip(("intercept", *MODEL_INPUTS), (model.intercept, *model.weights))
    return create_df(spark, schema, [dict(zip(schema, term)) for term in terms])


def train_and_save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save a model, and return the record appended to the metrics history."""
    output_dir = inputs.create_workspace(spark)
    models_path, metrics_path, unlabelled_path = (
        f"{output_dir}/{name}" for name in ("models", "metrics", "unlabelled")
    )
    Table(spark, metrics_path, METRICS_SCHEMA).replace(inputs.metrics(spark, folder))
    dataset_path = inputs.location(folder, "training_transactions")
    return training.train_and_save(
        spark, dataset_path, models_path, metrics_path, unlabelled_path
    ).select(
        "version",
        "algorithm",
        "total_count",
        "fraud_count",
        "legit_count",
        "fraud_percent",
        "train_size",
        "test_size",
        *HEADLINE_METRICS,
    )


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the current model on the test split."""
    dataset_path, models_path = (
        inputs.location(folder, name)
        for name in ("training_transactions", "saved_models")
    )
    return training.evaluate_saved(spark, dataset_path, models_path).selectExpr(
        "version",
        "total_count",
        "test_size",
        *CONFUSION_CONDITIONS,
        "auc_roc",
        "auc_pr",
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
        "fraud_precision",
        "fraud_recall",
    )


def score_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Score and triage every payment in the dataset with the current model."""
    scored_df = logistic.score_and_triage(
        inputs.dataset(spark, folder), inputs.open_registry(spark, folder).current()
    )
    return scored_df.select(
        "transaction_id",
        "margin",
        "fraud_probability",
        "prediction",
        "action",
        "case_status",
    )


def feature_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three features that most increase the current model's score for each stored case."""
    cases_df = inputs.read_store(spark, folder).filter(FLAGGED)
    return logistic.top_contributions(
        cases_df, inputs.open_registry(spark, folder).current()
    )


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each saved model on all labelled payments and report disagreements with the current model."""
    registry = inputs.open_registry(spark, folder)
    metrics_df = validation.compare_models(
        labelled_examples(inputs.dataset(spark, folder)), registry
    )
    return metrics_df.select(
        "version",
        *CONFUSION_CONDITIONS,
        "fraud_precision",
        "fraud_recall",
        "auc_roc",
        "disagreements",
    )


def tune_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the regularization penalty with three-fold cross-validation and save the best model."""
    return training.tune_and_save(
        inputs.dataset(spark, folder), Registry(spark, inputs.create_workspace(spark))
    )


def backtest_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each month with a model trained on earlier data."""
    with cached(
        labelled_examples(inputs.dataset(spark, folder)).drop("transaction_id", "side")
    ) as labelled_df:
        return validation.backtest(labelled_df)


def retrain_with_review_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain with resolved cases as additional labels and rescore the pending cases."""
    schema = {
        "record_id": "bigint",
        "train_size": "bigint",
        "fraud_probability": "double",
        "prediction": "double",
    }
    input_dfs = (inputs.dataset(spark, folder), inputs.read_store(spark, folder))
    try:
        return training.retrain_with_verdicts(
            *input_dfs, Registry(spark, inputs.create_workspace(spark))
        ).select(*schema)
    except MissingLabelError:
        return empty_df(spark, schema)


def challenger_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test split with both logistic regression and a random forest challenger."""
    scored_df = training.train_challenger(
        inputs.dataset(spark, folder), inputs.create_workspace(spark)
    )
    return with_columns(scored_df, is_fraud="int(is_fraud)")


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and apply a monotonic calibration from stored scores to observed fraud rates."""
    labelled_df = inputs.read_store(spark, folder).filter(VALID_PROBABILITY_AND_LABEL)
    scores_df = labelled_df.select("record_id", "fraud_probability")
    try:
        calibration = Calibration.fit(labelled_df)
    except MissingLabelError:
        return with_columns(scores_df, calibrated_probability="double(NULL)")
    calibration.save(spark, inputs.create_workspace(spark))
    return calibration.apply(scores_df)


def unlabelled_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank allowed payments by anomaly score to detect unknown fraud patterns."""
    return anomaly_scores(inputs.read_store(spark, folder).filter("action = 'allowed'"))
