"""A random forest challenger trained on the logistic model's features, to measure the gain from a nonlinear model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.scores import fraud_class_probability
from tillguard.model.encoding import Labels, fit_category_labels, with_category_indexes
from tillguard.model.training import with_feature_vector
from tillguard.schemas import MODEL_INPUTS
from tillguard.session import cached
from tillguard.sources.commits import CommitLog
from tillguard.sources.folders import Folder

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class Forest:
    labels: Labels
    trees: RandomForestClassificationModel

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int = 30, max_depth: int = 7
    ) -> Forest:
        """Train the random forest. The result is deterministic regardless of the input's file layout."""
        labels = fit_category_labels(examples)
        training_cols = (*MODEL_INPUTS, "is_fraud")
        num_partitions = max(_MIN_PARTITIONS, examples.count() // _ROWS_PER_PARTITION)
        # Bagging samples by row position, so partition and sort by value to make the order deterministic.
        # Duplicates are aggregated into one weighted row to avoid partition skew.
        weighted = (
            with_category_indexes(examples, labels).groupBy(*training_cols).count()
        )
        sorted_examples = weighted.repartition(
            num_partitions, *training_cols
        ).sortWithinPartitions(*training_cols)
        estimator = RandomForestClassifier(
            labelCol="is_fraud",
            weightCol="count",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=5,
            impurity="entropy",
            seed=1,
        )
        with cached(
            with_feature_vector(sorted_examples).select("features", "is_fraud", "count")
        ) as vectors:
            return cls(labels, estimator.fit(vectors))

    def score(self, features: DataFrame, output_col: str) -> DataFrame:
        """Add the forest's fraud probability as ``output_col``."""
        probability_only_params = {
            self.trees.predictionCol: "",
            self.trees.rawPredictionCol: "",
        }
        predictions = self.trees.transform(
            with_feature_vector(with_category_indexes(features, self.labels)),
            probability_only_params,
        )
        return predictions.select(
            *features.columns, fraud_class_probability().alias(output_col)
        )

    def save(self, spark: SparkSession, location: str) -> None:
        def write(folder: Folder) -> None:
            self.trees.save(folder.child("trees").location)
            self.labels.as_table(spark).write.parquet(folder.child("labels").location)

        CommitLog(spark, location).publish(write)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Forest:
        folder = CommitLog(spark, location).latest()
        labels = Labels.of(spark.read.parquet(folder.child("labels").pattern))
        return cls(
            labels, RandomForestClassificationModel.load(folder.child("trees").location)
        )
