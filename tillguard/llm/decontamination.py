"""Detect benchmark contamination in documents using spaced seeds, which tolerate word substitutions.

A *seed* hashes the words selected by a fixed mask and skips those at its gaps, so a substitution changes only
some seeds. Document seeds are joined with benchmark seeds, and each hit is verified by comparing the
surrounding words. A size-bounded Bloom filter of the benchmark seeds discards nearly all document seeds
map-side, before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillguard.functions.expressions import (
    with_columns,
    prevent_inlining,
    aliased_columns,
)
from tillguard.llm.arrays import to_list_array
from tillguard.llm.rows import select_id_and_text, row_key
from tillguard.llm.words import TokenHashes, hash_ngrams, chunk_slices, tokenize
from tillguard.llm.workers import Batches, map_batches
from tillguard.sources.scratch import ScratchSpace, broadcast_if_small, stage

# The Bloom filter has about one 64-bit cell per seed, up to 64 MB. Overfilling it only lets more false
# positives reach the join.
_MAX_BITMAP_CELLS = 2**23

# A seed sets one bit of its cell for each of these shifts.
_BIT_SHIFTS = (40, 46, 52, 58)

_SEED_SCHEMA = "owner long, seed long, place long, length long, context array<int>"

_MERGED_SPANS = """aggregate(
    array_sort(collect_set(span)),
    CAST(array() AS array<struct<start: long, end: long>>),
    (merged, next) -> if(
        next.start <= try_element_at(merged, -1).end,
        array_append(slice(merged, 1, size(merged) - 1), struct(
            element_at(merged, -1).start AS start, greatest(element_at(merged, -1).end, next.end) AS end)),
        array_append(merged, next)))"""


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration. An overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    In a mask, ``#`` marks a hashed word and ``.`` an ignored one. The masks must be lossless: for any set of
    substituted positions, at least one mask must fit in the window without hashing any of them. Benchmark items
    shorter than the window must match exactly and in full. Items shorter than the first mask, which must have
    no gaps, are skipped because their matches are indistinguishable from chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("######", "##..#.#..##")

    def __post_init__(self):
        if (
            not self.masks
            or "." in self.masks[0]
            or not 0 <= self.substitutions < self.window <= 32
        ):
            raise ValueError(
                "need a first mask without gaps, and substitutions < window <= 32"
            )
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss overlaps whose words {substituted} are replaced"
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window containing it."""
        return self.window - 1 - min(offsets[-1] for offsets in self.places)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its overlaps with the benchmark ``text``.

    ``spans`` holds the overlaps as merged, zero-based ranges of word positions with an exclusive ``end``.
    ``overlap_words`` is their total length, and ``item_id`` is the lowest ID of any overlapping benchmark item.

    Matching ignores case and punctuation, and texts are never truncated. Null and empty texts on either side
    never match. Duplicate rows get identical results, duplicate items count once, and IDs may be null.
    Empty input returns no rows, and an empty benchmark flags no documents.
    """
    aggregations = aliased_columns(item_id="min(item_id)", spans=_MERGED_SPANS)
    with ScratchSpace() as scratch:
        overlaps = stage(
            _find_overlaps(documents, benchmark, seed_config, scratch)
            .groupBy("key")
            .agg(*aggregations)
        )
    keyed_docs = select_id_and_text(documents).select("doc_id", row_key().alias("key"))
    return keyed_docs.join(broadcast_if_small(overlaps), "key", "left").selectExpr(
        "doc_id",
        "spans IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(aggregate(spans, 0L, (words, span) -> words + span.end - span.start), 0) AS overlap_words",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seed_config: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    with ScratchSpace() as scratch:
        contaminated_keys = stage(
            _find_overlaps(documents, benchmark, seed_config, scratch)
            .select("key")
            .distinct()
        )
    keyed_docs = documents.select(struct("*").alias("document"), row_key().alias("key"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "key", "left_anti"
    ).select("document.*")


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_config: SpacedSeeds,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return one row per verified seed hit, with the document ``key``, ``item_id`` and word ``span``."""
    items = benchmark.select(
        col("item_id").cast("long").alias("owner"), col("text").cast("string")
    )
    # Deduplicate passages shared by several items, such as instructions, to avoid join fan-out.
    passages = _extract_seeds(items, seed_config).groupBy(
        "seed",
        *aliased_columns(
            item_context="context", width=f"int(least(length, {seed_config.window}))"
        ),
    )
    benchmark_seeds = scratch.stage(
        passages.agg(*aliased_columns(item_id="min(owner)"))
    )
    texts = select_id_and_text(documents).select(row_key().alias("owner"), "text")
    hits = _extract_seeds(
        texts, seed_config, _build_bloom_filter(benchmark_seeds)
    ).join(broadcast_if_small(benchmark_seeds), "seed")

    # Positions outside either text are zero-padded, and their cost always exceeds the mismatch limit.
    mismatch_costs = f"zip_with(context, item_context, (a, b) -> if(a = 0 OR b = 0, {seed_config.window}, int(a != b)))"
    max_mismatches = f"if(width = {seed_config.window}, {seed_config.substitutions}, 0)"
    window_cost = (
        "aggregate(slice(costs, start + 1, width), 0, (total, cost) -> total + cost)"
    )
    valid_starts = expr(
        f"filter(sequence(0, {seed_config.reach}), start -> {window_cost} <= {max_mismatches})"
    )
    scored_hits = hits.select(
        "owner",
        "item_id",
        "place",
        "width",
        prevent_inlining(expr(mismatch_costs)).alias("costs"),
    )
    verified_hits = scored_hits.withColumn(
        "starts", prevent_inlining(valid_starts)
    ).filter("size(starts) > 0")
    context_start = f"place - {seed_config.reach}"
    span = f"struct({context_start} + array_min(starts) AS start, {context_start} + array_max(starts) + width AS end)"
    return with_columns(verified_hits, key="owner", span=span).select(
        "key", "item_id", "span"
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> Broadcast:
    """Build a blocked Bloom filter of the seeds with a Spark aggregation and broadcast it."""
    num_cells = min(2 ** benchmark_seeds.count().bit_length(), _MAX_BITMAP_CELLS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(seed, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        benchmark_seeds.groupBy(*aliased_columns(cell=f"int(seed & {num_cells - 1})"))
        .agg(*aliased_columns(bits=f"bit_or({bitmask})"))
        .toArrow()
    )
    cells = np.zeros(num_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return benchmark_seeds.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    cells = bloom_filter.take(hashes.view(np.int64) & (len(bloom_filter) - 1))
    for shift in _BIT_SHIFTS:
        hits = np.flatnonzero((cells >> (hashes >> shift & 63) & 1).astype(bool))
        indices = indices[hits]
        hashes = hashes[hits]
        cells = cells[hits]
    return indices


def _extract_seeds(
    texts: DataFrame, seed_config: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Extract the seeds that pass the optional Bloom filter, with their context words as non-zero 32-bit hashes."""

    def generate_seeds(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield from _iter_seed_batches(
                    tokenize(batch["text"][chunk]),
                    batch["owner"][chunk],
                    seed_config,
                    bloom_filter,
                )

    return map_batches(texts, generate_seeds, _SEED_SCHEMA)


def _iter_seed_batches(
    words: TokenHashes,
    text_ids: pa.Array,
    seed_config: SpacedSeeds,
    bloom_filter: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-seed_config.reach, seed_config.window)
    for mask_offsets in seed_config.places:
        hashes = hash_ngrams(words.hashes, mask_offsets)
        starts = (
            np.arange(len(hashes))
            if bloom_filter is None
            else _probe_bloom_filter(hashes, bloom_filter.value)
        )
        starts = starts[words.owners[starts] == words.owners[starts + mask_offsets[-1]]]
        text_indices = words.owners[starts]
        context_indices = starts[:, None] + context_offsets
        in_bounds = (context_indices >= words.offsets[text_indices, None]) & (
            context_indices < words.offsets[text_indices + 1, None]
        )
        context = (
            words.hashes.take(context_indices, mode="clip").astype(np.int32) | 1
        ) * in_bounds
        yield pa.record_batch(
            {
                "owner": text_ids.take(text_indices),
                "seed": hashes[starts].view(np.int64),
                "place": starts - words.offsets[text_indices],
                "length": words.counts[text_indices],
                "context": to_list_array(
                    np.arange(len(starts) + 1) * len(context_offsets), context.ravel()
                ),
            }
        )
