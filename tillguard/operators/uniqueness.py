"""Deduplicate the store by transaction id and assign unique record ids."""

from pyspark.sql import DataFrame

from tillguard.functions.expressions import (
    ROW_INDEX_IN_PARTITION,
    with_columns,
    aliased_columns,
)
from tillguard.operators.search import bloom_filter_by_ids

# Bits reserved for the partition id, enough for about four million tasks.
_MAX_TASKS_BITS = 22


def find_duplicate_records(store_df: DataFrame) -> DataFrame:
    """Return the ``record_id`` of every row that duplicates an earlier transaction id. Null ids are ignored.

    Only the two id columns are shuffled, and the join key is the unique ``record_id``.
    """
    non_null_df = store_df.filter("transaction_id IS NOT NULL")
    earliest_df = non_null_df.groupBy("transaction_id").agg(
        *aliased_columns(record_id="min(record_id)")
    )
    return non_null_df.select("record_id").join(earliest_df, "record_id", "left_anti")


def filter_new_payments(payments_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Return the payments whose transaction id is not already in the store."""
    existing_ids_df = (
        bloom_filter_by_ids(store_df, payments_df).select("transaction_id").distinct()
    )
    return payments_df.join(existing_ids_df, "transaction_id", "left_anti")


def highest_record_id(store_df: DataFrame) -> int:
    """Return the maximum record id, or 0 if the store is empty."""
    return (
        store_df.agg(*aliased_columns(highest="coalesce(max(record_id), 0)"))
        .first()
        .highest
    )


def with_record_ids(payments_df: DataFrame, above: int) -> DataFrame:
    """Assign each row a unique ``record_id`` greater than ``above``, without a shuffle.

    Ids are interleaved across partitions, so they remain unique if a task is retried.
    """
    id_offset = (
        f"shiftleft({ROW_INDEX_IN_PARTITION}, {_MAX_TASKS_BITS}) + spark_partition_id()"
    )
    return with_columns(payments_df, record_id=f"{above + 1}L + {id_offset}")
