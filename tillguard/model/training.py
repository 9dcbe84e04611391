"""Train elastic-net logistic regression models."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tillguard.model.encoding import (
    input_array,
    fit_category_labels,
    learn_scaling,
    with_category_indexes,
)
from tillguard.model.logistic import LogisticModel
from tillguard.session import cached, run_concurrently

MAX_ITERATIONS = 100


class Penalty(NamedTuple):
    """Elastic-net parameters: regularization strength and L1 ratio."""

    strength: float = 0.03
    l1_share: float = 0.5


DEFAULT_PENALTY = Penalty()


def with_feature_vector(inputs: DataFrame) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    return inputs.withColumn("features", array_to_vector(input_array()))


def fit_models(
    examples: DataFrame, penalties: Sequence[Penalty]
) -> list[LogisticModel]:
    """Fit one model per penalty, sharing the category encoding and scaling fitted on ``examples``.

    ``examples`` must come from ``with_features`` and contain both classes.
    """
    labels = fit_category_labels(examples)
    estimators = [
        LogisticRegression(
            labelCol="is_fraud",
            family="binomial",
            maxIter=MAX_ITERATIONS,
            regParam=penalty.strength,
            elasticNetParam=penalty.l1_share,
        )
        for penalty in penalties
    ]
    with cached(
        with_feature_vector(with_category_indexes(examples, labels)).select(
            "features", "is_fraud"
        )
    ) as vectors:
        fit_scaler = partial(learn_scaling, vectors, vector_to_array("features"))
        scaling, *spark_models = run_concurrently(
            examples.sparkSession,
            [
                fit_scaler,
                *(partial(estimator.fit, vectors) for estimator in estimators),
            ],
        )
    # Spark ML penalizes weights on the standardized scale but returns them on the original one.
    return [
        LogisticModel(
            labels,
            scaling,
            weights=(spark_model.coefficients.toArray() * scaling.stds).tolist(),
            intercept=spark_model.intercept
            + float(spark_model.coefficients.dot(scaling.means)),
        )
        for spark_model in spark_models
    ]


def fit(examples: DataFrame, penalty: Penalty = DEFAULT_PENALTY) -> LogisticModel:
    """Fit the category encoding, scaling and weights on ``examples``."""
    return fit_models(examples, [penalty])[0]
