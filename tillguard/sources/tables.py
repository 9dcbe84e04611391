"""Parquet tables with explicit schemas that support append, overwrite and upsert."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, pmod, xxhash64

from tillguard.errors import InputError
from tillguard.functions.expressions import typed_literal, with_columns, aliased_columns
from tillguard.functions.times import utc_date
from tillguard.schemas import ColumnTypes, to_ddl
from tillguard.session import defaults
from tillguard.sources.commits import DATES, PART, Commit, CommitLog
from tillguard.sources.folders import Folder

# Number of commits between compaction checks on a keyed table.
COMPACTION_INTERVAL = 20

# A Parquet file of this size has enough row groups for Spark to split it without a repartition.
_SPLITTABLE_BYTES = 2**30

# Marks a commit whose date partitions were compacted by ``Table.lay_out``.
_LAYOUT_MARKER = "_laid_out"

# Spark's default timestamp encoding (INT96) has no statistics, which prevents data skipping on time filters.
_PARQUET_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def create_df(
    spark: SparkSession, columns: ColumnTypes, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few rows, such as a model or a report. Missing values are null."""
    rows_literal = typed_literal(
        [dict(row) for row in rows], f"array<struct<{to_ddl(columns)}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def single_row_df(
    spark: SparkSession, columns: ColumnTypes, values: Mapping[str, object]
) -> DataFrame:
    return create_df(spark, columns, [values])


def empty_df(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame that Catalyst can optimize as an empty relation."""
    return create_df(spark, columns, []).limit(0)


def _to_utc(time: datetime) -> datetime:
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)


def require_columns(found: Sequence[str], needed: Sequence[str], location: str) -> None:
    """Raise ``InputError`` if the input at ``location`` is missing any required columns."""
    missing = [name for name in needed if name not in found]
    if missing:
        raise InputError(f"{location} lacks the columns {', '.join(missing)}")


def repartition_small_file(
    rows: DataFrame, location: str, bytes_per_task: int
) -> DataFrame:
    """Repartition a table stored as a single small file to parallelize expensive downstream work.

    Such a file is often a single row group or compressed block, which only one task can read.
    """
    source = Folder(rows.sparkSession, location)
    size_bytes = source.size() if source.is_file() else 0
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // bytes_per_task
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SPLITTABLE_BYTES
        else rows
    )


def read_as_written(
    spark: SparkSession, location: str, needed: Sequence[str]
) -> DataFrame:
    """Read plain Parquet or a job's output using the inferred schema, which must include ``needed``."""
    commit_log = CommitLog(spark, location)
    folders = [commit_log.folder(commit) for commit in commit_log.in_force()] or [
        commit_log.root
    ]
    try:
        df = spark.read.parquet(*(folder.pattern for folder in folders))
    except AnalysisException as error:
        raise InputError(f"there is no Parquet table at {location}") from error
    require_columns(df.columns, needed, location)
    return df


def read_input(
    spark: SparkSession, location: str, columns: ColumnTypes, check: bool = False
) -> DataFrame:
    """Read plain Parquet or a job's output with an explicit schema. ``check`` also validates one file's columns."""
    table = Table(spark, location, columns)
    if not table.commits.root.exists():
        raise InputError(f"there is no table at {location}")
    if check and table.exists():
        read_as_written(spark, location, list(columns))
    return table.read()


class Table:
    """A Parquet table backed by a commit log. It is empty until the first write.

    Plain Parquet files at the location are also supported, as a read-only table.
    With ``dated_by``, data is partitioned by that column's UTC date and each file is sorted by ``sorted_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: ColumnTypes,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.columns = columns
        self.location = location
        self.commits = CommitLog(spark, location)
        self._dated_by = dated_by
        self._sorted_by = sorted_by

    def exists(self) -> bool:
        return bool(self.commits.root.names())

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits with their partition columns: ``commit`` and, if date-partitioned, ``date``."""
        columns = {
            **self.columns,
            "commit": "string",
            **({"date": "date"} if self._dated_by else {}),
        }
        if not commits:
            return empty_df(self.spark, columns)
        root = self.commits.root
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", root.location
        )
        return reader.parquet(
            *(f"{root.pattern}/{path}" for path in self._live_paths(commits))
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one before a given commit. Later writes do not affect the result."""
        if self.commits.holds_other_files():
            return self.read_folder(self.commits.root)
        return self._declared(self.scan(self.commits.in_force(before)))

    def read_dates(self, *dates: str) -> DataFrame:
        """Read the given date partitions, such as ``2025-02-14``. All other partitions are pruned."""
        return self._read_where(col("date").cast("string").isin(*dates))

    def read_period(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows from ``since`` (inclusive) to ``until`` (exclusive). Naive datetimes are treated as UTC.

        Date partitions outside the range are pruned.
        """
        timestamp_col = col(self._dated_by)
        in_range = lit(True)
        if since is not None:
            in_range &= (timestamp_col >= _to_utc(since)) & (
                col("date") >= _to_utc(since).date()
            )
        if until is not None:
            in_range &= (timestamp_col < _to_utc(until)) & (
                col("date") <= (_to_utc(until) - datetime.resolution).date()
            )
        return self._read_where(in_range)

    def read_folder(self, folder: Folder) -> DataFrame:
        """Read a single folder, such as the commit folder returned by ``append`` or ``replace``."""
        return self._declared(
            self.spark.read.schema(to_ddl(self.columns)).parquet(folder.pattern)
        )

    def append(self, rows: DataFrame, number: int | None = None) -> Folder | None:
        """Append rows and return the commit folder. Nothing is committed for empty input or a repeated ``number``."""
        return self.commits.publish(
            lambda folder: self.write(rows, folder),
            kind=PART,
            number=number,
            is_empty=lambda folder: self.read_folder(folder).isEmpty(),
        )

    def replace(
        self, rows: DataFrame, number: int | None = None, *, regroup: bool = False
    ) -> Folder:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Use ``regroup`` when each date's rows are spread across all tasks. It adds a shuffle that
        rebalances by date, producing large files and splitting dates that are too big for one task.
        """
        return self.commits.publish(
            lambda folder: self.write(rows, folder, regroup), number=number
        )

    def replace_dates(self, rows: DataFrame, *, regroup: bool = False) -> Folder:
        """Overwrite only the date partitions present in ``rows`` (dynamic partition overwrite)."""
        return self.commits.publish(
            lambda folder: self.write(rows, folder, regroup), kind=DATES
        )

    def lay_out(self, target_file_bytes: int) -> list[str]:
        """Compact each date partition into files of about ``target_file_bytes`` and return the rewritten dates.

        Partitions that have not changed since their last compaction are skipped.
        """
        root = self.commits.root
        active_partitions = self._date_folders(self.commits.in_force())[0]
        compacted_commits = {
            commit for commit, _ in root.matches(f"*/{_LAYOUT_MARKER}")
        }
        dates_to_compact = {
            date
            for commit, date in active_partitions
            if commit not in compacted_commits
        }
        bytes_by_date = Counter()
        for commit, date in active_partitions:
            bytes_by_date[date] += (
                root.child(f"{commit}/{date}").size() if date in dates_to_compact else 0
            )
        file_counts = {
            date.removeprefix("date="): math.ceil(
                bytes_by_date[date] / target_file_bytes
            )
            for date in sorted(dates_to_compact)
        }

        def write_compacted(folder: Folder) -> None:
            date_col = expr(f"string({utc_date(self._dated_by)})")
            bucket = pmod(
                xxhash64(*self.columns),
                typed_literal(file_counts, "map<string, long>")[date_col],
            )
            # Over-partition so that two buckets of a date rarely hash to the same task, which would merge their files.
            self.write(
                self.read_dates(*file_counts).repartition(
                    4 * sum(file_counts.values()), date_col, bucket
                ),
                folder,
            )
            folder.child(_LAYOUT_MARKER).make()

        if file_counts:
            self.commits.publish(write_compacted, kind=DATES)
        return list(file_counts)

    def write(self, rows: DataFrame, folder: Folder, regroup: bool = False) -> None:
        """Cast ``rows`` to the table schema and write them to the folder of a pending commit."""
        rows = rows.selectExpr(
            *(f"CAST(`{name}` AS {dtype})" for name, dtype in self.columns.items())
        )
        writer = rows.write
        if self._dated_by is not None:
            dated_df = with_columns(rows, date=utc_date(self._dated_by))
            output_df = dated_df.hint("rebalance", "date") if regroup else dated_df
            writer = output_df.sortWithinPartitions(
                "date", *self._sorted_by
            ).write.partitionBy("date")
        with defaults(rows.sparkSession, _PARQUET_CONF):
            writer.parquet(folder.location)

    def _live_paths(self, commits: Sequence[Commit]) -> list[str]:
        """Return the paths to read. A commit is expanded into its date partitions only if some were overwritten."""
        if all(commit.kind != DATES for commit in commits):
            return [commit.name for commit in commits]
        active_partitions, overwritten_partitions = self._date_folders(commits)
        commits_to_expand = {commit for commit, _ in overwritten_partitions}
        return sorted(
            {
                f"{commit}/{date}" if commit in commits_to_expand else commit
                for commit, date in active_partitions
            }
        )

    def _date_folders(
        self, commits: Sequence[Commit]
    ) -> tuple[set[tuple[str, str]], set[tuple[str, str]]]:
        """Return the active and the overwritten partitions, each as a set of (commit, date) folder names."""
        commit_kinds = {commit.name: commit.kind for commit in commits}
        partitions = {
            (commit, date)
            for commit, date in self.commits.root.matches("*/date=*")
            if commit in commit_kinds
        }
        last_overwrite_by_date = {
            date: commit
            for commit, date in sorted(partitions)
            if commit_kinds[commit] == DATES
        }
        overwritten_partitions = {
            (commit, date)
            for commit, date in partitions
            if commit < last_overwrite_by_date.get(date, "")
        }
        return partitions - overwritten_partitions, overwritten_partitions

    def _read_where(self, condition: Column) -> DataFrame:
        return self._declared(self.scan(self.commits.in_force()).filter(condition))

    def _declared(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*(name for name in rows.columns if name not in self.columns))


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append changed rows and reads select the latest version.

    The latest version is the one written last, unless ``newest_by`` specifies other ordering expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: ColumnTypes,
        key: Sequence[str],
        newest_by: str = "commit, NOT removed",
    ):
        self.columns = columns
        self.changes = Table(spark, location, {**columns, "removed": "boolean"})
        self._key = list(key)
        self._newest_by = newest_by

    def read(
        self,
        before: int | None = None,
        key_selector: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, optionally from the snapshot before a given commit.

        ``key_selector`` receives all row versions and returns the keys to read. Only those keys are merged.
        """
        commits = self.changes.commits.in_force(before)
        df = self.changes.scan(commits)
        if key_selector is not None:
            df = df.join(key_selector(df), self._key, "left_semi")
        if len(commits) > 1:
            value_columns = ", ".join(
                name for name in self.changes.columns if name not in self._key
            )
            latest_agg = aliased_columns(
                newest=f"max_by(struct({value_columns}), struct({self._newest_by}))"
            )
            df = df.groupBy(*self._key).agg(*latest_agg).select(*self._key, "newest.*")
        return df.filter("NOT removed").selectExpr(*self.columns)

    def upsert(self, rows: DataFrame, number: int, removed: str = "false") -> None:
        """Upsert rows by key, deleting the keys of rows that match the ``removed`` predicate.

        If one call both deletes and upserts a key, the upsert takes precedence.
        """
        self._compact(before=number)
        self.changes.append(with_columns(rows, removed=removed), number)

    def _compact(self, before: int) -> None:
        """Merge completed commits into one once the deltas reach the base's size, limiting write amplification."""
        commit_log = self.changes.commits
        active_commits = commit_log.in_force(before)
        if not active_commits or len(active_commits) % COMPACTION_INTERVAL:
            return
        base_size, *delta_sizes = (
            commit_log.folder(commit).size() for commit in active_commits
        )
        if sum(delta_sizes) >= base_size:
            self.changes.replace(
                with_columns(self.read(before), removed="false"),
                active_commits[-1].number,
            )
