"""Word shingle sets, MinHash sketches and exact intersection sizes. Each shingle is a 64-bit hash."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tillguard.llm.arrays import offsets_to_row_indices, splitmix64
from tillguard.llm.words import hash_ngrams, chunk_slices, tokenize

SKETCH_TOKENS = 128
SKETCH_DTYPE = np.dtype("<u2")

_PERMUTATIONS = (
    splitmix64(np.arange(SKETCH_TOKENS, dtype=np.uint64)).astype(np.uint32)
    | np.uint32(1)
)[:, None]
_BATCH_SIZE = 1024


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``width``-word shingles of each text.

    A shorter text yields a single shingle of all its words. A text without words yields a single hash of
    its bytes, with null treated as empty, so it matches only exact duplicates.
    """
    for chunk in chunk_slices(texts):
        words = tokenize(texts[chunk])
        shingles = hash_ngrams(words.hashes, range(width))
        for text_index, (start, end) in enumerate(
            pairwise(words.offsets.tolist()), chunk.start
        ):
            if end - start >= width:
                sorted_shingles = np.sort(shingles[start : end - width + 1])
                yield sorted_shingles[_differs_from_previous(sorted_shingles)]
            elif end > start:
                yield hash_ngrams(words.hashes[start:end], range(end - start))
            else:
                yield np.array(
                    [xxhash.xxh64_intdigest(texts[text_index].as_buffer() or b"")],
                    np.uint64,
                )


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute one MinHash token per permutation. Two sets match on a token with probability equal to their Jaccard similarity."""
    hashes32 = shingles.astype(np.uint32)
    batch_minima = [
        (_PERMUTATIONS * hashes32[start : start + _BATCH_SIZE]).min(axis=1)
        for start in range(0, len(hashes32), _BATCH_SIZE)
    ]
    return np.minimum.reduce(batch_minima).astype(SKETCH_DTYPE)


def count_shared_shingles(
    offsets: np.ndarray, shingles: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute pairwise intersection sizes between the ``left`` and ``right`` sets as a matrix product.

    Shingles that occur in exactly the same sets, such as those of a shared passage, are merged into one weighted
    column. Shingles that occur in only one set are dropped, so entries comparing a set with itself are not meaningful.
    """
    order = np.argsort(shingles)
    set_indices = offsets_to_row_indices(offsets)[order]
    is_first = _differs_from_previous(shingles[order])
    starts = np.flatnonzero(is_first)
    shared = np.flatnonzero(np.diff(starts, append=len(order)) > 1)
    signatures = np.add.reduceat(splitmix64(set_indices.view(np.uint64)), starts)[
        shared
    ]
    _, representatives, weights = np.unique(
        signatures, return_index=True, return_counts=True
    )
    shingle_to_column = np.full(len(starts), -1)
    shingle_to_column[shared[representatives]] = np.arange(len(representatives))
    columns = shingle_to_column[np.cumsum(is_first) - 1]
    set_indices = set_indices[columns >= 0]
    columns = columns[columns >= 0]

    intersection_sizes = np.zeros((left.stop - left.start, right.stop - right.start))
    for batch_start in range(0, len(weights), _BATCH_SIZE):
        batch_weights = weights[batch_start : batch_start + _BATCH_SIZE]
        in_batch = (columns >= batch_start) & (columns < batch_start + _BATCH_SIZE)
        incidence = np.zeros((len(offsets) - 1, len(batch_weights)))
        incidence[set_indices[in_batch], columns[in_batch] - batch_start] = 1
        intersection_sizes += (incidence[left] * batch_weights) @ incidence[right].T
    return intersection_sizes


def _differs_from_previous(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
