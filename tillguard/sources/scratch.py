"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillguard.errors import StorageError
from tillguard.session import is_local
from tillguard.sources.folders import Folder, ManagedFolder

# A staged table within both thresholds is broadcast when that avoids shuffling a much larger table.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 * 2**20


def _scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is None:
        if not is_local(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillguard-"))
        location = sc.getCheckpointDir()
    return Folder(spark, location)


def create_persistent_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty folder that is kept after exit, for output that must be retained but has no configured path."""
    return _scratch_root(spark).new_child(label)


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create an empty folder that is deleted when the application exits."""
    folder = create_persistent_folder(spark, "tillguard")
    folder.remove_at_exit()
    return folder


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and return a DataFrame that reads the staged copy.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the data only if it is actually small.
    """
    return (_TRANSIENT_SCRATCH.get() or ScratchSpace()).stage(rows)


class ScratchSpace(AbstractContextManager):
    """Context manager that tracks temporary staged tables and deletes any that remain on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, ManagedFolder] = {}

    def stage(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        rows.write.mode("append").parquet(folder.location)
        staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)
        self._folders[staged_df] = folder
        return staged_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the staged files of the given DataFrames, ignoring any not staged by this instance."""
        for df in dfs:
            if df in self._folders:
                self._folders.pop(df).remove()

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)


_TRANSIENT_SCRATCH: ContextVar[ScratchSpace | None] = ContextVar(
    "transient scratch", default=None
)


@contextmanager
def transient_staging() -> Iterator[None]:
    """Delete data that ``stage`` writes on this thread when the block exits. Use for jobs that return no DataFrame."""
    with ScratchSpace() as scratch:
        token = _TRANSIENT_SCRATCH.set(scratch)
        try:
            yield
        finally:
            _TRANSIENT_SCRATCH.reset(token)


def fits_broadcast(staged_df: DataFrame) -> bool:
    """Return whether a DataFrame produced by ``stage`` is small enough to broadcast."""
    file_stats_df = staged_df.groupBy(
        "_metadata.file_path", "_metadata.file_size"
    ).count()
    row_count, size_bytes = (
        file_stats_df.groupBy().sum("count", "file_size").fillna(0).first()
    )
    return row_count <= BROADCAST_ROWS and size_bytes <= BROADCAST_BYTES


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast join hint to a staged DataFrame if it is within the broadcast thresholds."""
    return staged_df.hint("broadcast") if fits_broadcast(staged_df) else staged_df
