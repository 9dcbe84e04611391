"""Sorted CSV exports that preserve strings exactly and timestamps to the microsecond."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillguard.functions.expressions import aliased_columns
from tillguard.schemas import ColumnTypes, to_ddl
from tillguard.sources.commits import CommitLog
from tillguard.sources.folders import Folder

# Spark pads part numbers to five digits, so file name order matches row order up to this many files.
MAX_FILES = 100_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_export(df: DataFrame, sort_columns: Sequence[str], location: str) -> Folder:
    """Replace the previous export with ``df``, sorted by ``sort_columns`` descending across files in name order."""
    spark = df.sparkSession
    sort_order = [desc(name) for name in sort_columns]
    if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES:
        sorted_df = df.repartitionByRange(MAX_FILES, *sort_order).sortWithinPartitions(
            *sort_order
        )
    else:
        sorted_df = df.orderBy(*sort_order)
    writer = sorted_df.write.options(**_CSV_OPTIONS, quoteAll="true")
    return CommitLog(spark, location).publish(
        lambda folder: writer.csv(folder.location)
    )


def read_export(spark: SparkSession, location: str, schema: ColumnTypes) -> DataFrame:
    """Read the latest export, adding each row's position as ``ordinal``.

    A multi-line CSV file is not splittable, so its rows get consecutive ids. Offsetting them by the
    row counts of the preceding files gives global row numbers without another sort or shuffle of the export.
    """
    export_df = (
        spark.read.schema(to_ddl(schema))
        .options(**_CSV_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(CommitLog(spark, location).latest().pattern)
        .selectExpr(
            "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS place"
        )
    )
    # At most MAX_FILES rows, so the unpartitioned window and the broadcast are safe.
    file_stats_df = export_df.groupBy("file").agg(
        *aliased_columns(size="count(*)", last_place="max(place)")
    )
    offset = F.sum("size").over(Window.orderBy("file")) - col("last_place")
    offsets_df = file_stats_df.select("file", offset.alias("shift"))
    return export_df.join(broadcast(offsets_df), "file").selectExpr(
        "place + shift AS ordinal", *schema
    )
