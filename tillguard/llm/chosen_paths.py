"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, 2018).

All sets start in one bucket per *run* (independent repetition). A bucket samples 1/threshold sketch positions on
average and is partitioned by the token at each one. Similar sets therefore tend to share a path, while others soon
diverge. Singleton buckets are dropped, small ones are compared by brute force, and oversized ones are split again.
Deeper paths miss more pairs, so each round adds enough runs to restore the target recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from tillguard.functions.expressions import aliased_columns
from tillguard.llm.arrays import (
    from_list_array,
    unpack_binary,
    label_components,
    lengths_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    rebatch_by_key,
)
from tillguard.llm.shingles import SKETCH_DTYPE, SKETCH_TOKENS
from tillguard.llm.workers import Batches, map_batches
from tillguard.operators.skew import join_staged
from tillguard.sources.scratch import ScratchSpace

# Computing bucket sizes requires a shuffle, so they are only checked after this many splits.
_SPLITS_PER_ROUND = 4


@dataclass(frozen=True)
class ChosenPathConfig:
    """Parameters for finding sets with a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold. Buckets of up to
    ``bucket_sets`` sets are compared by brute force. A bucket that is still oversized after ``rounds`` rounds is
    treated as an unsplittable cluster of near-duplicates, and all its sets become candidates for each other.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    bucket_sets: int = 2048
    rounds: int = 3

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.bucket_sets > 1
            and self.rounds > 0
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1, bucket_sets > 1 and rounds > 0"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens required for two sets to be compared exactly."""
        return max(
            int(np.searchsorted(np.cumsum(self._agreement_odds()), self._allowed_loss)),
            1,
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed for pairs at the threshold to share a path of length ``depth`` at the target recall."""
        match_rates = np.arange(self.least_agreement, SKETCH_TOKENS + 1) / SKETCH_TOKENS
        match_pmf = self._agreement_odds()[self.least_agreement :]
        p_extra_branch, branches = math.modf(1 / self.threshold)
        p_miss = np.zeros(len(match_rates))
        for _ in range(depth):
            p_branch_miss = 1 - match_rates * (1 - p_miss)
            p_miss = p_branch_miss**branches * (
                1 - p_extra_branch + p_extra_branch * p_branch_miss
            )
        return next(
            num_runs
            for num_runs in count(1)
            if match_pmf @ p_miss**num_runs <= self._allowed_loss
        )

    def descend(
        self,
        sketches: np.ndarray,
        set_indices: np.ndarray,
        paths: np.ndarray,
        num_splits: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend ``paths[i]`` of sketch ``set_indices[i]`` by ``num_splits`` levels, sampling by each path's hash."""
        if not num_splits:
            return set_indices, paths
        path_hashes = splitmix64(paths)
        offsets = lengths_to_offsets(
            (1 / self.threshold + path_hashes / 2.0**64).astype(np.int64)
        )
        parents = offsets_to_row_indices(offsets)
        samples = splitmix64(
            path_hashes[parents]
            + (np.arange(len(parents)) - offsets[parents]).view(np.uint64)
        )
        tokens = sketches[set_indices[parents], samples % np.uint64(SKETCH_TOKENS)]
        return self.descend(
            sketches, set_indices[parents], samples + tokens, num_splits - 1
        )

    @property
    def _allowed_loss(self) -> float:
        """False negative rate allowed for each round and for the sketch comparison."""
        return (1 - self.recall) / (self.rounds + 1)

    def _agreement_odds(self) -> np.ndarray:
        n, p = SKETCH_TOKENS, self.threshold
        return np.array(
            [
                math.comb(n, k) * float(p) ** k * (1.0 - p) ** (n - k)
                for k in range(n + 1)
            ]
        )


def find_candidate_edges(
    sets: DataFrame, config: ChosenPathConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate edges ``(a, b)`` connecting similar sets. ``sets`` must have ``set_id`` and ``sketch`` columns.

    Each bucket emits a spanning forest of its similar sets rather than all pairs, so there are fewer
    edges than bucket memberships.
    """
    active = sets.select("set_id", "sketch", array().cast("array<long>").alias("paths"))
    small_buckets, num_runs = [], 0
    for depth in range(
        _SPLITS_PER_ROUND, _SPLITS_PER_ROUND * config.rounds + 1, _SPLITS_PER_ROUND
    ):
        new_runs = range(num_runs, config.runs_needed(depth))
        members = _split_buckets(active, config, new_runs, depth)
        sizes = members.groupBy("bucket").agg(
            *aliased_columns(size="count(*)", first_set="min(set_id)")
        )
        bucketed = scratch.stage(
            join_staged(
                members, scratch.stage(sizes.filter("size > 1")), "bucket", count="size"
            )
        )
        small_buckets.append(
            bucketed.filter(col("size") <= config.bucket_sets).select(
                "bucket", "set_id"
            )
        )
        oversized = bucketed.filter(col("size") > config.bucket_sets)
        num_runs = new_runs.stop
        if oversized.isEmpty():
            break
        paths = oversized.groupBy("set_id").agg(
            *aliased_columns(paths="collect_list(bucket)")
        )
        active = sets.select("set_id", "sketch").join(paths, "set_id")

    bucket_sketches = reduce(DataFrame.union, small_buckets).join(
        sets.select("set_id", "sketch"), "set_id"
    )
    cluster_edges = oversized.selectExpr("first_set AS a", "set_id AS b")
    return (
        _compare_within_buckets(bucket_sketches, config.least_agreement)
        .union(cluster_edges)
        .distinct()
    )


def _unpack_sketches(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return unpack_binary(batch["sketch"], SKETCH_DTYPE)[1].reshape(-1, SKETCH_TOKENS)


def _split_buckets(
    active: DataFrame, config: ChosenPathConfig, new_runs: range, depth: int
) -> DataFrame:
    """Assign sets to buckets at ``depth`` by splitting the oversized buckets in ``paths`` and starting the new runs."""
    roots = splitmix64(np.array(new_runs, np.uint64))
    chunk_size = max(int(2**17 * config.threshold**depth / new_runs.stop), 1)

    def assign_buckets(batches: Batches) -> Batches:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            sketches = _unpack_sketches(chunk)
            ids = chunk["set_id"].to_numpy()
            offsets, oversized_paths = from_list_array(chunk["paths"])
            for set_indices, paths in (
                config.descend(
                    sketches,
                    offsets_to_row_indices(offsets),
                    oversized_paths.view(np.uint64),
                    _SPLITS_PER_ROUND,
                ),
                config.descend(
                    sketches,
                    np.repeat(np.arange(len(ids)), len(roots)),
                    np.tile(roots, len(ids)),
                    depth,
                ),
            ):
                yield pa.record_batch(
                    {"bucket": paths.view(np.int64), "set_id": ids[set_indices]}
                )

    return map_batches(active, assign_buckets, "bucket long, set_id long")


def _compare_within_buckets(members: DataFrame, min_matches: int) -> DataFrame:
    """Compare sketches within each bucket, vectorized across buckets, skipping pairs that are already connected."""

    def compare_sketches(batches: Batches) -> Batches:
        for table, offsets in rebatch_by_key(batches, "bucket"):
            sketches = _unpack_sketches(table)
            ids = table["set_id"].to_numpy()
            bucket_ends = offsets[1:][offsets_to_row_indices(offsets)]
            roots = indices = np.arange(len(ids))
            for shift in range(1, np.diff(offsets).max()):
                indices = indices[indices + shift < bucket_ends[indices]]
                unmerged = indices[roots[indices] != roots[indices + shift]]
                match_counts = (sketches[unmerged] == sketches[unmerged + shift]).sum(
                    axis=1, dtype=np.uint8
                )
                similar = unmerged[match_counts >= min_matches]
                if len(similar):
                    roots = label_components(
                        len(ids), roots[similar], roots[similar + shift]
                    )[roots]
            is_non_root = ids[roots] != ids
            yield pa.record_batch({"a": ids[roots][is_non_root], "b": ids[is_non_root]})

    by_bucket = members.repartition("bucket").sortWithinPartitions("bucket", "set_id")
    return map_batches(by_bucket, compare_sketches, "a long, b long")
