"""Encode and scale features into the model's 16 standardized inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    expr,
    lit,
    nullif,
    posexplode,
    when,
)

from tillguard.functions.expressions import (
    typed_literal,
    with_columns,
    double,
    aliased_columns,
)
from tillguard.operators.ordered import number_rows
from tillguard.schemas import (
    CATEGORICAL_FEATURES,
    CATEGORY_INDEXES_SCHEMA,
    MODEL_INPUTS,
)
from tillguard.sources.scratch import stage
from tillguard.sources.tables import create_df

# Maximum number of labels per feature to inline in a lookup expression, most frequent first.
INLINE_LABELS = 1_000


class Labels(NamedTuple):
    """The labels of each categorical feature, in index order. Null and unseen values map to the last index + 1.

    Only the ``frequent`` labels are held on the driver. Any others stay in ``table``, which has the
    schema of ``category_indexes``, and ``rare_counts`` holds their count per feature.
    """

    frequent: Mapping[str, Sequence[str]]
    rare_counts: Mapping[str, int] = {}
    table: DataFrame | None = None

    @classmethod
    def of(cls, indexes: DataFrame) -> Labels:
        """Load labels from a materialized ``category_indexes`` table."""
        rows = indexes.filter(
            f"category_index < {INLINE_LABELS} OR category IS NULL"
        ).collect()
        frequent = {name: [] for name in CATEGORICAL_FEATURES}
        rare_counts = {}
        for row in sorted(rows, key=lambda row: row.category_index):
            if row.category is not None:
                frequent[row.feature].append(row.category)
            elif row.category_index > INLINE_LABELS:
                rare_counts[row.feature] = row.category_index - INLINE_LABELS
        return cls(frequent, rare_counts, indexes if rare_counts else None)

    def size(self, name: str) -> int:
        return len(self.frequent[name]) + self.rare_counts.get(name, 0)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return all labels as a DataFrame with the schema that ``of`` expects."""
        if self.table is not None:
            return self.table.select(*CATEGORY_INDEXES_SCHEMA)
        rows = [
            dict(zip(CATEGORY_INDEXES_SCHEMA, (name, value, index)))
            for name, values in self.frequent.items()
            for index, value in enumerate([*values, None])
        ]
        return create_df(spark, CATEGORY_INDEXES_SCHEMA, rows)


class ScalerStats(NamedTuple):
    """The mean and the sample standard deviation of each input."""

    means: Sequence[float]
    stds: Sequence[float]

    def standardized(self, inputs: Sequence[str] = MODEL_INPUTS) -> dict[str, str]:
        """Return a z-score SQL expression for each input. Constant inputs map to 0."""
        return {
            name: f"(({name} - {double(mean)}) * {double(1 / std)})" if std else "0D"
            for name, mean, std in zip(inputs, self.means, self.stds, strict=True)
        }


def _category_counts(features: DataFrame) -> DataFrame:
    """Count rows per feature and category. The null category is always included, even with a count of 0."""
    stack_args = ", ".join(f"'{name}', {name}" for name in CATEGORICAL_FEATURES)
    unpivoted = features.selectExpr(
        f"stack({len(CATEGORICAL_FEATURES)}, {stack_args}) AS (feature, category)",
        "1L AS seen",
    )
    null_rows = features.sparkSession.range(1).selectExpr(
        f"explode(array{CATEGORICAL_FEATURES})", "NULL", "0L"
    )
    return (
        unpivoted.unionAll(null_rows)
        .groupBy("feature", "category")
        .agg(*aliased_columns(row_count="sum(seen)"))
    )


def category_indexes(features: DataFrame) -> DataFrame:
    """Index each feature's categories from 0, by descending frequency and then by value, with null last."""
    sort_keys = ["category IS NULL", "-row_count", "category"]
    numbered = number_rows(
        stage(_category_counts(features)), ["feature"], sort_keys, "category_index"
    )
    return with_columns(numbered, category_index="int(category_index - 1)")


def fit_category_labels(features: DataFrame) -> Labels:
    """Fit a model's category labels, using the same ordering as ``category_indexes``."""
    counts = _category_counts(features).filter("category IS NOT NULL")
    top_rows = (
        counts.orderBy(desc("row_count"), "category").limit(INLINE_LABELS + 1).collect()
    )
    if len(top_rows) > INLINE_LABELS:
        return Labels.of(stage(category_indexes(features)))
    return Labels(
        {
            name: [row.category for row in top_rows if row.feature == name]
            for name in CATEGORICAL_FEATURES
        }
    )


def with_category_indexes(features: DataFrame, labels: Labels) -> DataFrame:
    """Add the three category index columns. Only rows with a rare value are shuffled for the lookup join."""
    index_columns = {}
    for name, values in labels.frequent.items():
        position = nullif(
            array_position(typed_literal(list(values), "array<string>"), col(name)),
            lit(0),
        )
        skip_lookup = col(name).isNull() | lit(name not in labels.rare_counts)
        index_columns[f"{name}_index"] = coalesce(
            position - 1, when(skip_lookup, labels.size(name))
        )
    indexed = features.withColumns(index_columns)
    if labels.table is None:
        return indexed

    needs_lookup = expr(
        " OR ".join(f"{name}_index IS NULL" for name in labels.rare_counts)
    )
    rare_rows = indexed.filter(needs_lookup)
    for name in labels.rare_counts:
        # Use a synthetic join key for values that are already indexed, so frequent values do not skew the join.
        join_key = f"if({name}_index IS NULL, {name}, concat_ws(' ', {', '.join(CATEGORICAL_FEATURES)}))"
        lookup = labels.table.filter(col("feature") == name).selectExpr(
            "category AS _key", "category_index AS _found"
        )
        joined = with_columns(rare_rows, _key=join_key).join(lookup, "_key", "left")
        rare_rows = with_columns(
            joined,
            **{f"{name}_index": f"coalesce({name}_index, _found, {labels.size(name)})"},
        )
        rare_rows = rare_rows.drop("_key", "_found")
    return indexed.filter(~needs_lookup).unionByName(rare_rows)


def input_array(inputs: Sequence[str] = MODEL_INPUTS) -> Column:
    """Combine the input columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({name})' for name in inputs)})")


def learn_scaling(
    rows: DataFrame, inputs: Column, width: int = len(MODEL_INPUTS)
) -> ScalerStats:
    """Compute the mean and standard deviation at each position of the ``inputs`` array in one pass."""
    exploded = rows.select(posexplode(inputs).alias("place", "value"))
    # Floating-point error can give a constant column a tiny nonzero std, which would scale noise to unit variance.
    stat_aggs = aliased_columns(
        mean="avg(value)", std="if(min(value) < max(value), stddev_samp(value), 0D)"
    )
    means, stds = [0.0] * width, [0.0] * width
    for index, mean, std in exploded.groupBy("place").agg(*stat_aggs).collect():
        means[index], stds[index] = mean, std
    return ScalerStats(means, stds)


def standardize(features: DataFrame) -> DataFrame:
    """Replace the 16 inputs with z-scores computed over ``features``."""
    inputs = with_category_indexes(features, fit_category_labels(features))
    return with_columns(inputs, **learn_scaling(inputs, input_array()).standardized())
