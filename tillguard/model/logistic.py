"""The logistic regression model and scoring functions.

A model has only a few dozen parameters, so it is compiled into one SQL expression. Scoring is then a
plain projection inside generated code, with no vectors, Python UDFs or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillguard.functions.expressions import with_columns, double, aliased_columns
from tillguard.functions.scores import TRIAGE_EXPRESSIONS
from tillguard.model.encoding import (
    Labels,
    ScalerStats,
    input_array,
    with_category_indexes,
)
from tillguard.operators.features import with_features
from tillguard.policy import FLAG_THRESHOLD
from tillguard.schemas import MODEL_INPUTS


@dataclass(frozen=True)
class LogisticModel:
    """The fitted parameters needed for scoring. Weights apply to the standardized ``MODEL_INPUTS``."""

    labels: Labels
    scaling: ScalerStats
    weights: Sequence[float]
    intercept: float
    threshold: float = FLAG_THRESHOLD
    version: int = 0

    @property
    def contributions(self) -> dict[str, str]:
        """SQL expressions for each input's contribution to the margin."""
        standardized = self.scaling.standardized()
        return {
            name: f"{double(weight)} * {standardized[name]}"
            for name, weight in zip(MODEL_INPUTS, self.weights, strict=True)
        }

    @property
    def margin(self) -> str:
        """SQL expression for the log odds of fraud."""
        return " + ".join([double(self.intercept), *self.contributions.values()])

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``margin``, ``fraud_probability``, ``prediction`` and ``model_version``."""
        probability = "1 / (1 + exp(-margin))"
        return with_columns(
            with_columns(
                with_category_indexes(features, self.labels), margin=self.margin
            ),
            fraud_probability=probability,
            prediction=f"double({probability} > {double(self.threshold)})",
            model_version=f"{self.version}L",
        )


def triage(scored: DataFrame) -> DataFrame:
    """Add ``action`` and ``case_status``: allow the payment, or open a case to review or block it."""
    return with_columns(scored, **TRIAGE_EXPRESSIONS)


def score_and_triage(payments: DataFrame, model: LogisticModel) -> DataFrame:
    """Compute features for raw payments, then score and triage them."""
    return triage(model.score(with_features(payments)))


def rescore(transactions: DataFrame, model: LogisticModel) -> DataFrame:
    """Rescore stored transactions. Rows reviewed by an analyst keep their action and status."""
    rescored = score_and_triage(
        with_columns(
            transactions,
            **{f"old_{name}": f"`{name}`" for name in transactions.columns},
        ),
        model,
    )
    is_reviewed = "reviewed_by IS NOT NULL OR reviewed_at IS NOT NULL"
    output_exprs = {name: f"old_{name}" for name in transactions.columns}
    output_exprs |= {name: name for name in ("fraud_probability", "prediction")}
    output_exprs |= {
        name: f"if({is_reviewed}, old_{name}, {name})" for name in TRIAGE_EXPRESSIONS
    }
    return rescored.select(
        *aliased_columns(**output_exprs), "model_version", "old_action"
    )


def top_contributions(
    payments: DataFrame, model: LogisticModel, count: int = 3
) -> DataFrame:
    """Return the inputs that raise the margin most for each ``record_id``, breaking ties by input order."""
    # Negate to sort in descending order. Subtracting from zero avoids negative zeros, which would affect ties.
    negated_terms = ", ".join(f"0D - {term}" for term in model.contributions.values())
    terms = with_category_indexes(with_features(payments), model.labels).select(
        "record_id",
        input_array().alias("inputs"),
        *aliased_columns(against=f"array({negated_terms})", margin=model.margin),
    )
    sorted_terms = "sort_array(transform(against, (value, at) -> struct(value, at)))"
    return terms.selectExpr(
        "*", f"posexplode(slice({sorted_terms}, 1, {count})) AS (place, term)"
    ).selectExpr(
        "record_id",
        "place + 1 AS ordinal",
        f"array{MODEL_INPUTS}[term.at] AS feature",
        "inputs[term.at] AS input_value",
        "0D - term.value AS contribution",
        "margin",
    )
