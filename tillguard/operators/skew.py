"""Joins that handle skewed keys.

Rows with a *hot* key are distributed across several *salt* values, and the matching lookup row is replicated
for each salt. This limits each task to roughly ``ROWS_PER_SALT`` rows per key, regardless of the session's
adaptive query execution (AQE) settings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillguard.sources.scratch import fits_broadcast

ROWS_PER_SALT = 250_000

# Caps the broadcast list of hot keys. Any key beyond the cap accounts for less than 1/100,000 of all rows.
_MAX_HOT_KEYS = 100_000


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup_df``, salting hot keys. ``lookup_df`` must have one row per ``key``.

    Pass ``key_counts_df`` with each key's row ``count``, if known, to avoid an extra pass over ``rows``.
    The counts only affect how rows are distributed, so estimates are sufficient.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins can be salted")
    key_counts_df = (
        rows.groupBy(key).count() if key_counts_df is None else key_counts_df
    )
    hot_keys_df = (
        key_counts_df.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_MAX_HOT_KEYS)
    )
    salt_counts_df = broadcast(
        hot_keys_df.select(key, ceil(col("count") / ROWS_PER_SALT).alias("_salts"))
    )
    num_salts = coalesce("_salts", lit(1))
    # Include the partition id in the hash so that identical rows can get different salts.
    salt = pmod(xxhash64(*rows.columns, spark_partition_id()), num_salts)
    salted_df = rows.join(salt_counts_df, key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(salt_counts_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def join_staged(
    rows: DataFrame,
    staged_df: DataFrame,
    key: str,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join to a ``stage`` result with one row per ``key``, broadcasting it if small and salting the join otherwise.

    ``count`` is an expression over the staged table that gives each key's row count in ``rows``.
    """
    if fits_broadcast(staged_df):
        return rows.join(staged_df.hint("broadcast"), key, how)
    key_counts_df = (
        None if count is None else staged_df.select(key, expr(count).alias("count"))
    )
    return salted_join(rows, staged_df, key, how, key_counts_df)
