"""Feature drift between the training data and live payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillguard.functions.expressions import with_columns, aliased_columns, total
from tillguard.operators.features import clean_numerics
from tillguard.operators.ordered import exact_quantiles
from tillguard.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tillguard.sources.scratch import stage

DRIFT_FEATURES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

_DECILES = {f"decile_{k}": (k, 10) for k in range(1, 10)}


def _value_counts(payments: DataFrame) -> DataFrame:
    """Count rows per feature and value. The value is in ``number`` or ``category``, depending on its type."""
    stack_args = [f"'{name}', {name}, string(NULL)" for name in NUMERIC_FEATURES]
    stack_args += [f"'{name}', double(NULL), {name}" for name in CATEGORICAL_FEATURES]
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, category)"
    unpivoted = clean_numerics(payments).selectExpr(stack_expr)
    return unpivoted.groupBy("feature", "number", "category").agg(
        *aliased_columns(copies="count(*)")
    )


def stability_indexes(training: DataFrame, live: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per feature. Returns no rows if either input is empty.

    Numeric features are cleaned as for scoring and binned at the exact training deciles. Categorical
    features are binned by value. Adding 0.5 to every bin count keeps the index finite for empty bins.
    """
    training_counts = stage(_value_counts(training))
    # Small enough to broadcast: one row per numeric feature.
    deciles = broadcast(
        exact_quantiles(
            training_counts, ["feature"], "number", _DECILES, copies="copies"
        )
    )
    bin_expr = " + ".join(f"int({decile} < number)" for decile in _DECILES)
    combined = with_columns(training_counts, is_live="false").unionAll(
        with_columns(_value_counts(live), is_live="true")
    )
    bin_counts = (
        combined.join(deciles, "feature", "left")
        .groupBy("feature", "category", *aliased_columns(bin=bin_expr))
        .agg(
            *aliased_columns(
                trained=total("copies", where="NOT is_live"),
                seen=total("copies", where="is_live"),
            )
        )
    )
    # Each dataset's proportions sum to 1, so the totals cancel out of the log ratio and one pass suffices.
    log_ratio = "ln((seen + 0.5D) / (trained + 0.5D))"
    live_mean, training_mean = (
        f"sum(({count_col} + 0.5D) * {log_ratio}) / sum({count_col} + 0.5D)"
        for count_col in ("seen", "trained")
    )
    psi = bin_counts.groupBy("feature").agg(
        *aliased_columns(
            training_count="sum(trained)",
            live_count="sum(seen)",
            bin_count="count(*)",
            stability_index=f"greatest({live_mean} - {training_mean}, 0)",
        )
    )
    return psi.filter("training_count > 0 AND live_count > 0")
