"""Helpers for aliasing and composing SQL expressions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, from_json, get, lit, when

# Zero-based row index within a partition. Spark stores the partition ID above the lower 33 bits.
ROW_INDEX_IN_PARTITION = (
    "(monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33))"
)


def aliased_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the quotient is undefined."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def safe_percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or 0 if undefined."""
    return safe_ratio(f"100D * ({numerator})", denominator)


def total(value: str, where: str = "true") -> str:
    """Sum ``value`` over the matching rows, defaulting to 0 if there are no non-null values."""
    return f"coalesce(sum(if({where}, {value}, NULL)), 0)"


def double(value: float) -> str:
    """Return a SQL double literal that round-trips to exactly this float."""
    return f"double('{float(value)!r}')"


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type, passed to Spark as a single JSON string regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def with_bucket_index(
    rows: DataFrame,
    output_col: str,
    input_col: str,
    boundaries: Sequence,
    data_type: str,
) -> DataFrame:
    """Add a bucket index: the number of ascending ``boundaries`` <= ``input_col``, or 0 for null input.

    Uses a binary search with one projection per step to stay within generated code. Each step
    holds only the boundaries it can compare against, so every boundary appears in the plan once.
    """
    current_index, steps = "0", {}
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = typed_literal(
            boundaries[(1 << bit) - 1 :: 2 << bit], f"array<{data_type}>"
        )
        in_upper_half = get(midpoints, expr(current_index)) <= col(input_col)
        steps[f"{output_col}_{bit}"] = expr(f"2 * {current_index}") + when(
            in_upper_half, 1
        ).otherwise(0)
        current_index = f"{output_col}_{bit}"
    indexed_df = rows.select(
        "*",
        *(step.alias(name) for name, step in steps.items()),
        *aliased_columns(**{output_col: current_index}),
    )
    return indexed_df.drop(*steps)


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result instead of recomputing it.

    Catalyst inlines projected expressions during predicate pushdown, but it does not push down
    filters on a generator's output.
    """
    return explode(array(value))
