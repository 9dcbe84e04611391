"""Document row keys and deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    shiftrightunsigned,
    sort_array,
    xxhash64,
)

from tillguard.sources.scratch import stage


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def row_key() -> Column:
    """Hash id and text into a 64-bit join key that matches results to documents even with duplicate or null ids."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def lot(*columns: Column | str) -> Column:
    """Hash the columns to a value in [0, 1). It is deterministic, so a recomputed task samples the same rows."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _sample_fraction(size: int, total: int) -> float:
    """Return a sampling fraction that yields at least ``size`` of ``total`` rows with high probability."""
    return (1.25 * size + 50) / max(total, 1)


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` distinct rows, keeping those with the lowest hash values."""
    row_hash = lot(*df.columns)
    return (
        df.filter(row_hash < _sample_fraction(size, df.count()))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
    )


def sample_per_label(
    examples: DataFrame, label_col: str, size: int, max_labels: int
) -> tuple[dict[str, int], DataFrame]:
    """Return row counts for the ``max_labels`` most frequent labels, and at most ``size`` distinct texts per label.

    The stratified sample has the columns ``label``, an index into the returned labels, and ``text``. Rows with
    a null label or with no letters in their text are excluded.
    """
    valid_examples = examples.select(
        col(label_col).cast("string").alias("name"), col("text").cast("string")
    ).filter(col("name").isNotNull() & col("text").rlike(r"\p{L}"))
    label_counts = valid_examples.groupBy("name").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    top_labels = label_counts.orderBy(desc("rows"), "name").limit(max_labels).collect()
    label_names = lit([row.name for row in top_labels]).cast("array<string>")
    fractions = lit([_sample_fraction(size, row.texts) for row in top_labels]).cast(
        "array<double>"
    )
    indexed = valid_examples.select(
        (array_position(label_names, col("name")) - 1).cast("int").alias("label"),
        "text",
    )
    candidates = stage(
        indexed.filter(lot("text") < get(fractions, col("label"))).distinct()
    )
    # Find each label's cutoff by aggregating only the hashes of the small candidate set.
    cutoff_expr = array_max(F.slice(sort_array(collect_list(lot("text"))), 1, size))
    cutoff_by_label = dict(candidates.groupBy("label").agg(cutoff_expr).collect())
    cutoffs = lit(
        [cutoff_by_label.get(index, 0.0) for index in range(len(top_labels))]
    ).cast("array<double>")
    sample = candidates.filter(lot("text") <= get(cutoffs, col("label")))
    return {row.name: row.rows for row in top_labels}, sample
