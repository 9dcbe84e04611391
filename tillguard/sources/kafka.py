"""Kafka source and sink for the payment topic. Requires the ``spark-sql-kafka-0-10`` package."""

from __future__ import annotations

from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillguard.errors import InputError
from tillguard.functions.expressions import aliased_columns

SCHEME = "kafka://"

# Maximum number of records per cluster core in each micro-batch.
RECORDS_PER_CORE = 250_000

# Where a stream without a checkpoint starts, and how it handles offsets that are no longer available.
StartingOffsets = Literal["earliest", "newest"]
DataLossPolicy = Literal["stop", "skip"]


class Topic(NamedTuple):
    servers: str
    name: str

    @classmethod
    def parse(cls, location: str) -> Topic | None:
        """Parse a ``kafka://host:port[,host:port]/name`` URI. Return None for a non-Kafka location."""
        if not location.startswith(SCHEME):
            return None
        servers, _, name = location.removeprefix(SCHEME).partition("/")
        if not servers or not name:
            raise InputError(f"{location} should look like {SCHEME}host:9092/topic")
        return cls(servers, name)

    def stream_options(
        self,
        cores: int,
        start: StartingOffsets = "earliest",
        on_loss: DataLossPolicy = "stop",
    ) -> dict[str, str]:
        """Build the Kafka reader options. A restart resumes from the checkpoint regardless of ``start``."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": {"earliest": "earliest", "newest": "latest"}[start],
            "failOnDataLoss": {"stop": "true", "skip": "false"}[on_loss],
            "maxOffsetsPerTrigger": str(RECORDS_PER_CORE * cores),
            # Allow a hot Kafka partition to be split across multiple tasks.
            "minPartitions": str(cores),
        }

    def read_stream(
        self,
        spark: SparkSession,
        start: StartingOffsets = "earliest",
        on_loss: DataLossPolicy = "stop",
    ) -> DataFrame:
        """Read the topic as a stream. By default, the stream fails if records expire before they are consumed."""
        options = self.stream_options(
            spark.sparkContext.defaultParallelism, start, on_loss
        )
        return from_kafka(spark.readStream.format("kafka").options(**options).load())

    def write(self, messages_df: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        to_kafka(messages_df).write.format("kafka").options(**options).save()


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the topic record schema."""
    return records_df.select(
        *aliased_columns(
            message_offset="`offset`",
            shard="bigint(`partition`)",
            received_at="`timestamp`",
            message_key="string(key)",
            message_value="string(value)",
        )
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert keyed messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages_df.select(
        *aliased_columns(key="binary(message_key)", value="binary(message_value)")
    )
