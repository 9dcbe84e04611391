"""Topic consumption: starting offsets, data loss handling and record count reconciliation."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, now, timestamp_micros

from tillguard.errors import LostRecordsError
from tillguard.functions.expressions import with_columns, aliased_columns, total
from tillguard.policy import FLAGGED
from tillguard.schemas import MESSAGES_SCHEMA
from tillguard.sources.folders import Folder
from tillguard.sources.kafka import DataLossPolicy, StartingOffsets, Topic
from tillguard.sources.messages import BYTES_PER_DECODING_TASK
from tillguard.sources.scratch import broadcast_if_small
from tillguard.sources.tables import Table, read_input, repartition_small_file
from tillguard.streaming.ledger import Ledger
from tillguard.streaming.runtime import follow

_IS_READ = "(message_offset <= start_after) IS NOT TRUE"


@dataclass(frozen=True)
class TopicReadOptions:
    """Starting offsets and data loss policy for reading a topic.

    ``newest`` skips the records present when the stream first starts or, for a folder topic, those received
    up to ``at`` (epoch microseconds). If ``on_loss`` is unset, missing offsets fail a Kafka stream but not a
    folder stream, where they may still arrive in a later file. Folder topics are checked for gaps at each startup.
    """

    start: StartingOffsets = "earliest"
    on_loss: DataLossPolicy | None = None
    at: int | None = None


def read_topic_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: TopicReadOptions = TopicReadOptions(),
) -> DataFrame:
    """Stream the records of a folder topic or a ``kafka://`` topic. Starting offsets are persisted under ``output``."""
    if topic := Topic.parse(source):
        return topic.read_stream(spark, options.start, options.on_loss or "stop")
    records = follow(spark, source, MESSAGES_SCHEMA)
    if output is not None:
        offsets_table = _get_starting_offsets_table(spark, output)
        if (
            options.start == "newest"
            and not offsets_table.exists()
            and not Folder(spark, output).names()
        ):
            start_time = (
                now() if options.at is None else timestamp_micros(lit(options.at))
            )
            existing_records = read_input(spark, source, MESSAGES_SCHEMA).filter(
                col("received_at") <= start_time
            )
            offsets_table.replace(
                existing_records.groupBy("shard").agg(
                    *aliased_columns(start_after="max(message_offset)")
                )
            )
        if offsets_table.exists():
            offsets = broadcast_if_small(offsets_table.read())
            records = (
                records.join(offsets, "shard", "left")
                .filter(_IS_READ)
                .selectExpr(*MESSAGES_SCHEMA)
            )
        if options.on_loss == "stop" and (
            gap := _get_offset_counts(spark, source, output)
            .filter("lost_count > 0")
            .first()
        ):
            raise LostRecordsError(
                f"shard {gap.shard} of {source} lacks {gap.lost_count} offsets"
            )
    return repartition_small_file(records, source, BYTES_PER_DECODING_TASK)


def reconcile_record_counts(
    spark: SparkSession, source: str, ledger: Ledger
) -> DataFrame:
    """Return record counts by outcome for each shard of a fully consumed folder topic.

    Each record is counted as skipped, rejected, duplicate or stored. Offsets that never arrived are counted as lost.
    """
    outcomes = [
        _get_offset_counts(spark, source, ledger.location),
        ledger.quarantine.read().selectExpr("shard", "1L AS rejected_count"),
        ledger.read().selectExpr(
            "shard", "1L AS stored_count", f"bigint({FLAGGED}) AS fraud_count"
        ),
    ]
    count_columns = (
        "skipped_count",
        "read_count",
        "rejected_count",
        "stored_count",
        "fraud_count",
        "lost_count",
    )
    shard_counts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outcomes)
        .groupBy("shard")
        .agg(
            *aliased_columns(
                start_after="max(start_after)",
                last_offset="max(last_offset)",
                **{name: total(name) for name in count_columns},
            )
        )
    )
    return with_columns(
        shard_counts, repeat_count="read_count - rejected_count - stored_count"
    ).select(
        "shard",
        "start_after",
        "last_offset",
        "skipped_count",
        "rejected_count",
        "repeat_count",
        "stored_count",
        "fraud_count",
        "lost_count",
    )


def _get_starting_offsets_table(spark: SparkSession, output: str) -> Table:
    return Table(
        spark, f"{output}/_joined/offsets", {"shard": "bigint", "start_after": "bigint"}
    )


def _get_offset_counts(spark: SparkSession, source: str, output: str) -> DataFrame:
    offsets = (
        read_input(spark, source, MESSAGES_SCHEMA)
        .select("shard", "message_offset")
        .distinct()
    )
    offsets_with_start = offsets.join(
        _get_starting_offsets_table(spark, output).read(), "shard", "left"
    )
    read_count_expr = f"count_if({_IS_READ})"
    return offsets_with_start.groupBy("shard", "start_after").agg(
        *aliased_columns(
            last_offset="max(message_offset)",
            skipped_count=f"count(*) - {read_count_expr}",
            read_count=read_count_expr,
            lost_count=f"max(message_offset) - coalesce(start_after, min(message_offset) - 1) - {read_count_expr}",
        )
    )
