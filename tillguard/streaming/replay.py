"""Replay a stored table into a live view in order, to backfill the view or test a change."""

from pyspark.sql import DataFrame

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.sources.scratch import create_scratch_folder
from tillguard.streaming.runtime import TriggerConfig, View, follow


def replay(df: DataFrame, order_column: str, view: View, num_batches: int = 3) -> None:
    """Stream ``df`` into ``view`` in ascending ranges of the integer ``order_column``, one micro-batch per range.

    The ranges have roughly equal row counts and are written in one pass, without a shuffle.
    """
    spark = df.sparkSession
    percentiles = ", ".join(
        f"{step / num_batches}D" for step in range(1, num_batches + 1)
    )
    bounds = (
        df.agg(
            *aliased_columns(
                bounds=f"percentile_approx({order_column}, array({percentiles}))"
            )
        )
        .first()
        .bounds
        or []
    )
    batch_index_expr = " + ".join(
        ["0", *(f"int({order_column} > {bound}L)" for bound in bounds)]
    )

    staging_folder = create_scratch_folder(spark)
    source_folder = create_scratch_folder(spark)
    with_columns(df, delivery=batch_index_expr).write.mode("append").partitionBy(
        "delivery"
    ).parquet(staging_folder.location)
    partition_names = sorted(
        staging_folder.names(), key=lambda name: int(name.partition("=")[2])
    )
    max_files = max(
        (len(staging_folder.child(name).names()) for name in partition_names), default=1
    )

    query = view.start(
        follow(
            spark, source_folder.location, dict(df.dtypes), files_per_batch=max_files
        ),
        TriggerConfig(0),
    )
    try:
        for index, name in enumerate(partition_names):
            staging_folder.part(name).move_to(source_folder.child(str(index)))
            # Wait twice: the first call may return after a file listing that started before the move.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
