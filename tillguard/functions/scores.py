"""Expressions for extracting, bucketing and triaging fraud probabilities."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from tillguard.policy import FLAGGED, HIGH_RISK

# Histogram bucket bounds. The last bound exceeds 1 so that a probability of exactly 1 is included.
BUCKET_BOUNDS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.01)

# Derive a payment's action and case status from its prediction and fraud_probability.
TRIAGE_EXPRESSIONS = {
    "action": f"""CASE
        WHEN {HIGH_RISK} THEN 'pending_block' WHEN {FLAGGED} THEN 'pending_review' ELSE 'allowed'
    END""",
    "case_status": f"if({FLAGGED}, 'pending', NULL)",
}


def probability_bucket(probability: str = "fraud_probability") -> str:
    """Return the lower bound of the probability's bucket as a string, or ``other`` if null or out of range.

    Bounds are compared one by one because dividing by 0.1 puts values such as 0.3 in the wrong bucket.
    """
    when_clauses = " ".join(
        f"WHEN {probability} < {upper}D THEN '{lower:.1f}'"
        for lower, upper in zip(BUCKET_BOUNDS, BUCKET_BOUNDS[1:])
    )
    return f"CASE WHEN {probability} < 0 THEN 'other' {when_clauses} ELSE 'other' END"


def fraud_class_probability(vector_col: str = "probability") -> Column:
    """Extract the fraud class probability from a Spark ML vector, or 0 if the vector is null or too short."""
    column = col(vector_col)
    return coalesce(when(column.isNotNull(), get(vector_to_array(column), 1)), lit(0.0))
