"""Unsupervised anomaly detection for payments, independent of the classifier."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from tillguard.functions.expressions import with_columns, double, aliased_columns
from tillguard.model.encoding import input_array, learn_scaling
from tillguard.operators.features import with_features
from tillguard.operators.ordered import number_rows
from tillguard.schemas import FLAG_FEATURES, NUMERIC_FEATURES
from tillguard.sources.scratch import stage

_ANOMALY_FEATURES = (*NUMERIC_FEATURES, *FLAG_FEATURES)

# Amounts and counts have long tails. A log transform keeps a few extreme values from dominating.
_LONG_TAILED_FEATURES = (
    "amount_src",
    "account_age_days",
    "chargeback_history_count",
    "txn_velocity_1h",
    "txn_velocity_24h",
)

# Added to the correlation matrix's diagonal to keep it invertible when features are constant or collinear.
_RIDGE = 0.05


def _precision_matrix(standardized: DataFrame) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(_ANOMALY_FEATURES)), 2))
    product_sums_sql = ", ".join(
        f"coalesce(sum({_ANOMALY_FEATURES[i]} * {_ANOMALY_FEATURES[j]}), 0D)"
        for i, j in pairs
    )
    sums, row_count = standardized.agg(
        *aliased_columns(sums=f"array({product_sums_sql})", size="count(*)")
    ).first()
    correlation = np.zeros((len(_ANOMALY_FEATURES), len(_ANOMALY_FEATURES)))
    for (i, j), value in zip(pairs, sums):
        correlation[i, j] = correlation[j, i] = value / max(row_count - 1, 1)
    return np.linalg.inv(correlation + _RIDGE * np.eye(len(_ANOMALY_FEATURES)))


def anomaly_scores(payments: DataFrame) -> DataFrame:
    """Rank payments by Mahalanobis distance from the mean, most anomalous first.

    The distance also detects rare combinations of individually common values. ``main_signal`` names
    the feature that contributes most to it.
    """
    log_exprs = {
        name: f"coalesce(signum({name}) * log1p(abs({name})), 0D)"
        for name in _LONG_TAILED_FEATURES
    }
    log_scaled = with_columns(with_features(payments), **log_exprs)
    scaling = learn_scaling(
        log_scaled, input_array(_ANOMALY_FEATURES), len(_ANOMALY_FEATURES)
    )
    standardized = with_columns(log_scaled, **scaling.standardized(_ANOMALY_FEATURES))
    contributions = (
        f"{name} * ({' + '.join(f'{double(weight)} * {other}' for weight, other in zip(row, _ANOMALY_FEATURES))})"
        for name, row in zip(_ANOMALY_FEATURES, _precision_matrix(standardized))
    )
    scored = with_columns(
        standardized, shares=f"array({', '.join(contributions)})"
    ).select(
        "record_id",
        "transaction_id",
        "customer_id",
        *aliased_columns(
            anomaly_score=f"sqrt(greatest({' + '.join(f'shares[{i}]' for i in range(len(_ANOMALY_FEATURES)))}, 0))",
            main_signal=f"element_at(array{_ANOMALY_FEATURES}, int(array_position(shares, array_max(shares))))",
        ),
    )
    return number_rows(
        stage(scored), [], ["-anomaly_score", "record_id"], "anomaly_rank"
    )
