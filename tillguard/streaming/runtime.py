"""Helpers for opening streaming sources and running queries."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.errors import InputError, StorageError
from tillguard.functions.expressions import with_columns
from tillguard.schemas import ColumnTypes, to_ddl
from tillguard.session import defaults, is_local
from tillguard.sources.folders import Folder

# Maximum input per cluster core for one file source micro-batch.
BYTES_PER_CORE = 128 * 2**20

# Use RocksDB because state outgrows the heap. Changelog checkpointing keeps commits fast by uploading only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """A processing-time trigger interval. None selects catch-up mode: process all available data, then stop."""

    interval_seconds: float | None = 5

    @property
    def stops(self) -> bool:
        return self.interval_seconds is None

    @property
    def trigger(self) -> dict:
        if self.stops:
            return {"availableNow": True}
        return {"processingTime": f"{round(1000 * self.interval_seconds)} milliseconds"}


LIVE = TriggerConfig()
CATCH_UP = TriggerConfig(None)


class View(Protocol):
    """A materialized view that is kept up to date from a stream."""

    def start(
        self, rows: DataFrame, trigger_config: TriggerConfig
    ) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...


class BatchView(ABC):
    """A view that stores its state in its own tables, so it can receive batches from a stream or a ledger.

    Spark cannot prune columns through ``foreachBatch``, so ``needs`` lists the required ones. None selects all.
    """

    def __init__(self, location: str, needs: Sequence[str] | None = None):
        self.location = location
        self._needed = ["*"] if needs is None else [*needs, "weight"]

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of weighted rows. Batch ids increase, and replaying a batch under the same id is idempotent."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    def start(self, rows: DataFrame, trigger_config: TriggerConfig) -> StreamingQuery:
        return start_query(
            with_default_weight(rows).select(*self._needed),
            self.update,
            self.location,
            trigger_config,
        )


def with_default_weight(rows: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 unless the column already exists, as it does for ledger entries."""
    return rows if "weight" in rows.columns else with_columns(rows, weight="1")


def follow(
    spark: SparkSession,
    location: str,
    schema: ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file, the files that arrive in a folder, or the rows appended to a table."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise InputError(f"there is nothing to follow at {location}")
    parent, separator, name = folder.pattern.rpartition("/")
    # Spark streams a single file only if it is selected by a glob pattern.
    pattern = f"{parent}{separator}{{{name}}}" if folder.is_file() else folder.pattern
    # By default, Spark ignores newly arrived files whose modification time is more than a week old.
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def _require_checkpoint_for_output(folder: Folder) -> None:
    """Raise if output exists without a checkpoint: batch ids would reset and new batches would look like replays."""
    names = folder.names()
    if "checkpoint" not in names and any(folder.child(name).names() for name in names):
        raise StorageError(
            f"{folder.location} holds output but no checkpoint; start in a new location"
        )


def start_query(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    location: str,
    trigger_config: TriggerConfig,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of ``rows`` and checkpoints under ``location``."""
    spark = rows.sparkSession
    _require_checkpoint_for_output(Folder(spark, location))
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_config.trigger)
    )
    # A query copies the session configuration when it starts.
    with defaults(spark, settings):
        return writer.start(checkpointLocation=f"{location}/checkpoint")


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        stop_all(queries)
