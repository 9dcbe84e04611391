"""Queries that evaluate stored scores against labels and measure feature drift."""

from pyspark.sql import DataFrame, SparkSession

from tillguard.operators import drift, quality, sketches
from tillguard.plans import inputs
from tillguard.sources.messages import decode, deduplicate_messages


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact areas under the ROC and precision-recall curves."""
    return quality.compute_auc(
        inputs.read_store(spark, folder).filter(quality.SCORED_AND_LABELLED),
        "fraud_probability",
    )


def approx_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ROC and precision-recall curves, downsampled to about 1,000 points."""
    return sketches.downsampled_curves(inputs.read_store(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, weighted metrics and fraud-class metrics."""
    return quality.classification_metrics(inputs.read_store(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report true positives, false negatives and false positives at each alert threshold from 1% to 99%."""
    return quality.threshold_sweep(inputs.read_store(spark, folder))


def review_capacity_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much fraud is captured by reviewing only the top-scoring fraction of payments."""
    return quality.capacity_yield(inputs.read_store(spark, folder))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored probabilities with observed fraud rates."""
    return quality.calibration(inputs.read_store(spark, folder))


def segment_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, false positive rate and ROC AUC for each channel, country and KYC tier."""
    return quality.segment_quality(inputs.read_store(spark, folder)).select(
        "feature",
        "category",
        "positives",
        "negatives",
        "fraud_precision",
        "fraud_recall",
        "false_positive_rate",
        "auc_roc",
    )


def daily_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute flag rate, precision and recall per day and over the trailing week."""
    return quality.daily_quality(inputs.read_store(spark, folder))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each feature between the training data and live payments."""
    live_df = deduplicate_messages(
        decode(inputs.records(spark, folder), drift.DRIFT_FEATURES)
    )
    return drift.stability_indexes(inputs.dataset(spark, folder), live_df)
