"""Isotonic calibration: a monotonic mapping from model scores to observed fraud rates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tillguard.errors import MissingLabelError
from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.operators.quality import VALID_PROBABILITY_AND_LABEL
from tillguard.sources.commits import CommitLog


@dataclass(frozen=True)
class Calibration:
    steps: IsotonicRegressionModel

    @classmethod
    def fit(cls, scored: DataFrame) -> Calibration:
        """Fit an exact least-squares isotonic regression to the labelled payments.

        Spark ML pools score ranges in parallel and then merges only the resulting steps. Equal scores are
        first aggregated into one weighted point, because range partitioning cannot split tied values.
        """
        labelled = scored.filter(VALID_PROBABILITY_AND_LABEL)
        if labelled.isEmpty():
            raise MissingLabelError(
                "no labelled payment has a probability between 0 and 1"
            )
        points = labelled.groupBy(*aliased_columns(score="fraud_probability")).agg(
            *aliased_columns(rate="avg(is_fraud)", size="count(*)")
        )
        estimator = IsotonicRegression(
            featuresCol="score",
            labelCol="rate",
            weightCol="size",
            predictionCol="calibrated_probability",
        )
        return cls(estimator.fit(points))

    def apply(self, scored: DataFrame) -> DataFrame:
        """Add ``calibrated_probability``. Scores between two steps are interpolated."""
        calibrated = self.steps.transform(
            with_columns(scored, score="coalesce(fraud_probability, 0D)")
        ).drop("score")
        return with_columns(
            calibrated,
            calibrated_probability="if(fraud_probability IS NULL, NULL, calibrated_probability)",
        )

    def save(self, spark: SparkSession, location: str) -> None:
        CommitLog(spark, location).publish(
            lambda folder: self.steps.save(folder.location)
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Calibration:
        return cls(
            IsotonicRegressionModel.load(CommitLog(spark, location).latest().location)
        )
