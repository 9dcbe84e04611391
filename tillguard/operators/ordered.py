"""Skew-tolerant window functions: running totals, lead/lag and ranks for groups too large for one task.

A plain window sends a whole group to one task, and one customer or segment can hold a third of all
rows. This module detects skewed groups by sampling and range-partitions each into *slices* of
consecutive rows. The window runs per slice, and cross-slice state comes from a summary with one row
per slice. Other groups are not split, and the rows are shuffled only once.

Slice boundaries are literals in the plan, so a recomputed task assigns every row to the same slice.
They affect only how the work is distributed: results are exact regardless of the sample.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    greatest,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    when,
    zeroifnull,
)

from tillguard.functions.expressions import aliased_columns, with_bucket_index

SLICE_ROWS_CONF = "spark.tillguard.sliceRows"
DEFAULT_SLICE_ROWS = 5_000_000

# Bounds the sample, the boundary list and the broadcast summaries, regardless of input size.
MAX_SLICES = 50_000

_MIN_SLICE_ROWS = 2_000
_SLICES_PER_CORE = 12
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation that can be computed per slice and merged across a group's slices.

    ``over`` evaluates it over a window, and is applied to both rows and slice summaries.
    ``summary`` aggregates a slice's values, given their sort positions. ``merge`` combines the
    result from the row's own slice with the value carried over from the other slices.
    """

    value: str
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: str) -> WindowMeasure:
    """Return a measure for the sum over preceding rows, or 0 for the first row."""
    return WindowMeasure(
        value,
        over=lambda column, window: zeroifnull(
            F.sum(column).over(_preceding_frame(window))
        ),
        summary=lambda column, _: F.sum(column),
        merge=lambda local, carried: local + zeroifnull(carried),
    )


def max_before(value: str) -> WindowMeasure:
    """Return a measure for the maximum over preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: F.max(column).over(_preceding_frame(window)),
        summary=lambda column, _: F.max(column),
        merge=greatest,
    )


def last_before(value: str) -> WindowMeasure:
    """Return a measure for the last non-null value among preceding rows."""
    return WindowMeasure(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda column, position: max_by(
            column, when(column.isNotNull(), position)
        ),
        merge=coalesce,
    )


def next_value(value: str) -> WindowMeasure:
    """Return a measure for the next row's value. ``value`` may be null only in a group's first row."""
    return WindowMeasure(
        value,
        over=lambda column, window: lead(column).over(window),
        summary=min_by,
        merge=coalesce,
    )


def _group_measure(aggregate: Callable[[Column], Column], value: str) -> WindowMeasure:
    return WindowMeasure(
        value,
        over=lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summary=lambda column, _: aggregate(column),
        merge=lambda local, carried: coalesce(carried, local),
    )


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum over the whole group."""
    return _group_measure(F.sum, value)


def group_min(value: str) -> WindowMeasure:
    """Return a measure for the minimum over the whole group."""
    return _group_measure(F.min, value)


class OrderedGroups:
    """A window over ``rows``, partitioned by ``keys`` and sorted ascending by the ``order_by`` expressions.

    Null is treated as a regular key, and empty ``keys`` means a single group. The constructor eagerly
    counts and samples the rows, so expensive input should be staged first.

    Either ``order_by`` must be unique within a group, or ``merge_ties`` must give the aggregates that
    merge tied rows into one. A measure on a merged column must use the same aggregate.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        merge_ties: Mapping[str, str] | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._order = [expr(expression) for expression in order_by]
        self._merge_ties = merge_ties
        self._group = f"xxhash64({', '.join(keys)})" if keys else "0L"
        fields = ", ".join(
            f"{expression} AS o{i}" for i, expression in enumerate(order_by)
        )
        self._position = expr(f"struct({self._group} AS g, {fields})")
        positions = rows.select(self._position.alias("position"))
        self._position_type = positions.dtypes[0][1]
        self._cuts, self._has_many_ties = _sample_boundaries(positions)

    @property
    def is_large(self) -> Column:
        """Whether a row's group is split into slices."""
        group_hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({bound["g"] for bound in self._cuts})
        )
        return expr(f"{self._group} IN ({group_hashes})" if group_hashes else "false")

    def scan(self, **measures: WindowMeasure) -> DataFrame:
        """Return the rows with one additional column per measure."""
        slice_window = self._within_slice()
        rows = self._arranged().withColumns(
            {
                name: measure.over(expr(measure.value), slice_window)
                for name, measure in measures.items()
            }
        )
        if self._cuts:
            summaries = self._per_slice(
                self._sliced(self._rows.filter(self.is_large)),
                *(
                    measure.summary(expr(measure.value), self._position).alias(name)
                    for name, measure in measures.items()
                ),
            )
            cross_slice_window = self._across_slices()
            carried = {
                name: measure.over(col(name), cross_slice_window)
                for name, measure in measures.items()
            }
            rows = self._with_carried(rows, summaries, carried).withColumns(
                {
                    name: measure.merge(col(name), col(f"_carried_{name}"))
                    for name, measure in measures.items()
                }
            )
        return rows.selectExpr(*self._rows.columns, *measures)

    def upcoming(self, value: str, count: int, output_col: str) -> DataFrame:
        """Add an array column of the next ``count`` rows' values, padded with nulls."""
        slice_window = self._within_slice()
        offsets = range(1, count + 1)
        leads = [lead(expr(value), offset).over(slice_window) for offset in offsets]
        rows = self._sliced(self._rows).withColumn(output_col, array(*leads))
        if self._cuts:
            # Spark pushes the row number limit below the shuffle.
            first_rows = (
                self._sliced(self._rows.filter(self.is_large))
                .withColumn("_place", row_number().over(slice_window))
                .filter(f"_place <= {count}")
            )
            summaries = self._per_slice(
                first_rows,
                *aliased_columns(
                    head=f"sort_array(collect_list(struct(_place, {value} AS value))).value"
                ),
            )
            following_values = collect_list("head").over(
                self._across_slices().rowsBetween(1, count)
            )
            remaining_in_slice = (
                F.count("*").over(slice_window.rowsBetween(1, count)).cast("int")
            )
            rows = self._with_carried(
                rows.withColumn("_left", remaining_in_slice),
                summaries,
                {"later": flatten(following_values)},
            )
            elements = ", ".join(
                f"if(_left >= {offset}, {output_col}[{offset - 1}], get(_carried_later, {offset - 1} - _left))"
                for offset in offsets
            )
            rows = rows.withColumn(output_col, expr(f"array({elements})"))
        return rows.selectExpr(*self._rows.columns, output_col)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        positioned = rows.withColumn("_position", when(self.is_large, self._position))
        bucketed = with_bucket_index(
            positioned, "_passed", "_position", self._cuts, self._position_type
        )
        # An unsplit group uses its hash as the slice id, so the leading sort key is always numeric.
        return bucketed.selectExpr(
            *rows.columns, f"if(_position IS NULL, {self._group}, _passed) AS _slice"
        )

    def _arranged(self) -> DataFrame:
        """Assign slices and merge ties, aggregating before the window shuffle when that is worth an extra shuffle."""
        if not self._merge_ties:
            return self._sliced(self._rows)
        group_cols = [
            name for name in self._rows.columns if name not in self._merge_ties
        ]
        merge_aggs = aliased_columns(**self._merge_ties)
        if self._has_many_ties or not self._cuts:
            return self._sliced(self._rows.groupBy(*group_cols).agg(*merge_aggs))
        return (
            self._sliced(self._rows)
            .repartition(*self._keys, "_slice")
            .groupBy(*group_cols, "_slice")
            .agg(*merge_aggs)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self._keys).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy("_slice")

    def _per_slice(self, sliced: DataFrame, *aggs: Column) -> DataFrame:
        return sliced.groupBy(*self._keys, "_slice").agg(*aggs)

    def _with_carried(
        self, rows: DataFrame, summaries: DataFrame, carried: dict[str, Column]
    ) -> DataFrame:
        """Broadcast-join the values carried over from other slices (at most two rows per boundary)."""
        join_keys = [*self._keys, "_slice"]
        columns = {name: col(name) for name in join_keys} | carried
        carryover = summaries.select(
            *(column.alias(f"_carried_{name}") for name, column in columns.items())
        )
        join_condition = reduce(
            and_, (expr(f"{name} <=> _carried_{name}") for name in join_keys)
        )
        return rows.join(broadcast(carryover), join_condition, "left")


def _slice_count(rows: DataFrame, row_count: int) -> int:
    spark = rows.sparkSession
    slices_for_size = math.ceil(
        row_count / int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    )
    parallelism = spark.sparkContext.defaultParallelism
    slices_for_parallelism = min(
        _SLICES_PER_CORE * parallelism, row_count // _MIN_SLICE_ROWS
    )
    return min(max(slices_for_size, slices_for_parallelism), MAX_SLICES)


def _sample_boundaries(positions: DataFrame) -> tuple[list[dict], bool]:
    """Return evenly spaced boundaries for groups that span several slices, and whether ties are frequent."""
    row_count = positions.count()
    num_slices = _slice_count(positions, row_count)
    if num_slices < 3:
        return [], False
    sample_size = min(row_count, num_slices * _SAMPLES_PER_SLICE)
    bounds_expr = f"filter(sort_array(collect_list(position)), (cut, at) -> (at + 1) % {sample_size // num_slices} = 0)"
    mostly_distinct = "size(collect_set(xxhash64(position))) > 0.9 * count(*)"
    sample = (
        positions.sample(sample_size / row_count, seed=0)
        .selectExpr(f"to_json({bounds_expr})", mostly_distinct)
        .first()
    )
    bounds = json.loads(sample[0])
    bounds_per_group = Counter(bound["g"] for bound in bounds)
    has_duplicate_bounds = any(
        bound == next_bound for bound, next_bound in pairwise(bounds)
    )
    return [
        bound for bound in bounds if bounds_per_group[bound["g"]] > 1
    ], has_duplicate_bounds or not sample[1]


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    numbered = OrderedGroups(rows, keys, order_by).scan(**{output_col: sum_before("1")})
    return numbered.withColumn(output_col, col(output_col) + 1)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, tuple[int, int]],
    copies: str = "1L",
) -> DataFrame:
    """Compute each named quantile ``(k, d)`` per group: the value at rank ``ceil(n * k / d)`` of n non-null values.

    ``copies`` is a SQL expression for each row's frequency weight.
    """
    values = rows.selectExpr(*keys, f"{value} AS value", f"{copies} AS copies").filter(
        "value IS NOT NULL"
    )
    ranked = OrderedGroups(
        values, keys, ["value"], merge_ties={"copies": "sum(copies)"}
    ).scan(below=sum_before("copies"), size=group_sum("copies"))
    quantile_aggs = {
        name: f"min(if((below + copies) * {denominator} >= size * {numerator}, value, NULL))"
        for name, (numerator, denominator) in quantiles.items()
    }
    return ranked.groupBy(*keys).agg(*aliased_columns(**quantile_aggs))
