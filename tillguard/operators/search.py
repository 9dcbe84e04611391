"""Search stored payments by id, filter condition or recency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number

from tillguard.functions.expressions import with_columns, aliased_columns

STORE_ORDER = ("inserted_at", "record_id")

# Caps the size of the broadcast Bloom filter. Saturation only sends more false positives to the exact join.
_BLOOM_FILTER_CELLS = 2**22


def top_n(df: DataFrame, limit: int, by: Sequence[str] = STORE_ORDER) -> DataFrame:
    """Return the top ``limit`` rows in descending order, nulls last, numbered from 1 in ``ordinal``.

    Each task keeps only its local top rows, which avoids a full sort.
    """
    sort_order = [desc(name) for name in by]
    top_df = df.orderBy(*sort_order).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("ordinal"), "*"
    )


def newest(df: DataFrame, limit: int, by: Sequence[str] = STORE_ORDER) -> DataFrame:
    """Return the ``top_n`` rows of a large table whose first sort column is a non-null timestamp.

    That column is scanned on its own first to find the cutoff timestamp. The scan of the
    remaining columns then skips files that contain only older rows.
    """
    timestamp_column = by[0]
    cutoff = (
        df.select(timestamp_column)
        .orderBy(desc(timestamp_column))
        .limit(limit)
        .agg(F.min(timestamp_column))
        .scalar()
    )
    return top_n(df.filter(col(timestamp_column) >= cutoff), limit, by)


def find(
    store_df: DataFrame,
    condition: Column | str | None = None,
    sort_by: str = "inserted_at",
    limit: int = 100,
) -> DataFrame:
    """Return matching payments ordered by ``sort_by`` descending, breaking ties by highest ``record_id``."""
    filtered_df = store_df if condition is None else store_df.filter(condition)
    return top_n(filtered_df, limit, by=(sort_by, "record_id"))


def bloom_filter_by_ids(store_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Prefilter the store to the transaction ids in ``ids_df`` without shuffling it. May return false positives.

    Uses a blocked Bloom filter: a table of 64-bit cells, where each id sets four bits in a single cell.
    """
    id_hash = "xxhash64(transaction_id)"
    cell_index = f"{id_hash} & {_BLOOM_FILTER_CELLS - 1}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned({id_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_df = ids_df.groupBy(*aliased_columns(_cell=cell_index)).agg(
        *aliased_columns(_bits=f"bit_or({bitmask})")
    )
    return store_df.join(
        broadcast(bloom_df),
        expr(f"({cell_index}) = _cell AND ({bitmask}) & ~_bits = 0"),
        "left_semi",
    )


def first_stored(
    store_df: DataFrame, ids_df: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest stored row and the number of ``matches`` for each transaction id in ``ids_df``.

    Only rows that pass the Bloom filter are shuffled. Duplicates are aggregated before the exact join,
    so a heavily duplicated id does not cause skew.
    """
    first_value_exprs = {name: f"min_by({name}, record_id)" for name in columns}
    earliest_df = (
        bloom_filter_by_ids(store_df, ids_df)
        .groupBy("transaction_id")
        .agg(
            *aliased_columns(
                matches="count(*)", record_id="min(record_id)", **first_value_exprs
            )
        )
    )
    return earliest_df.join(ids_df, "transaction_id", "left_semi")


def lookup_transactions(
    store_df: DataFrame, ids_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per distinct non-null ``transaction_id`` in ``ids_df``, with 0 matches if it is not stored."""
    distinct_ids_df = (
        ids_df.select("transaction_id").filter("transaction_id IS NOT NULL").distinct()
    )
    joined_df = distinct_ids_df.join(
        first_stored(store_df, distinct_ids_df, columns), "transaction_id", "left"
    )
    return with_columns(joined_df, matches="coalesce(matches, 0)")
