"""Atomic commits of job output as numbered subdirectories.

Output is written to a hidden staging directory and renamed on completion, so readers never see
partial output and a failed job leaves the previous output intact. A *part* commit appends to earlier
commits, a *full* commit overwrites them, and a *dates* commit overwrites only the date partitions it
contains. Like Spark's streaming checkpoints, this requires atomic renames and a single writer per location.
"""

import re
from bisect import insort
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillguard.errors import InputError, StorageError
from tillguard.sources.folders import Folder, ManagedFolder

# Retain superseded output for this many full commits, to support slow readers and replayed batches.
RETAINED_GENERATIONS = 10

PART, DATES, FULL = "part", "dates", "full"

_COMMIT_NAME_PATTERN = re.compile(rf"commit=(\d+)-({PART}|{DATES}|{FULL})")


class Commit(NamedTuple):
    number: int
    kind: str

    @property
    def name(self) -> str:
        return f"commit={self.number:012d}-{self.kind}"

    @property
    def place(self) -> tuple[int, bool]:
        """Sort key. A full commit sorts after the part commit with the same number, which it may have compacted."""
        return self.number, self.kind == FULL


class CommitLog:
    """Log of the commits published at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.root = Folder(spark, location)
        self._made: dict[Commit, ManagedFolder] = {}
        self._known: list[Commit] = []
        self._known_at: int | None = None

    def published(self) -> list[Commit]:
        """Return all commits in order. A writer reuses its cached listing while the directory's mtime is unchanged."""
        if self._known_at is not None and self._known_at == self.root.modified_at():
            return list(self._known)
        matches = filter(None, map(_COMMIT_NAME_PATTERN.fullmatch, self.root.names()))
        return sorted(
            (Commit(int(match[1]), match[2]) for match in matches),
            key=attrgetter("place"),
        )

    def in_force(self, before: int | None = None) -> list[Commit]:
        """Return the latest full commit and all later ones, considering only numbers below ``before`` if given."""
        commits = [
            commit
            for commit in self.published()
            if before is None or commit.number < before
        ]
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.kind == FULL),
                default=0,
            ) :
        ]

    def holds_other_files(self) -> bool:
        """Return whether the location is non-empty but contains no commits."""
        names = [] if self._made else self.root.names()
        return bool(names) and not any(map(_COMMIT_NAME_PATTERN.fullmatch, names))

    def folder(self, commit: Commit) -> Folder:
        return self.root.child(commit.name)

    def latest(self) -> Folder:
        """Return the directory of the latest commit."""
        commits = self.in_force()
        if not commits:
            raise InputError(f"nothing has been published at {self.root.location}")
        return self.folder(commits[-1])

    def publish(
        self,
        write: Callable[[Folder], object],
        *,
        kind: str = FULL,
        number: int | None = None,
        is_empty: Callable[[Folder], bool] | None = None,
    ) -> Folder | None:
        """Call ``write`` on a staging directory and commit the output unless ``is_empty`` returns True.

        ``number`` defaults to the next commit number. Callers that may retry, such as a stream replaying
        a batch, pass it explicitly to make the commit idempotent: only the first committed attempt is kept.
        """
        if self.holds_other_files():
            raise StorageError(f"{self.root.location} already holds other files")
        commits = self.published()
        next_number = commits[-1].number + 1 if commits else 0
        commit = Commit(next_number if number is None else number, kind)
        target_dir = self.folder(commit)
        attempt_dir = self.root.new_child("_writing")
        try:
            staging_dir = attempt_dir.part("draft")
            write(staging_dir)
            if commit not in commits and not (
                is_empty is not None and is_empty(staging_dir)
            ):
                self._made[commit] = staging_dir.move_to(target_dir)
                insort(commits, commit, key=attrgetter("place"))
        finally:
            attempt_dir.remove()
        expired_commits = self._retire_own_commits()
        self._known, self._known_at = [
            c for c in commits if c not in expired_commits
        ], self.root.modified_at()
        return target_dir if commit in commits else None

    def _retire_own_commits(self) -> set[Commit]:
        """Delete and return the commits published by this instance that are past the retention limit."""
        full_commits = [commit for commit in self._made if commit.kind == FULL]
        if len(full_commits) <= RETAINED_GENERATIONS:
            return set()
        expired_commits = {
            commit
            for commit in self._made
            if commit.place < full_commits[-RETAINED_GENERATIONS].place
        }
        for commit in expired_commits:
            self._made.pop(commit).remove()
        return expired_commits
