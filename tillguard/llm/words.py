"""Vectorized tokenization of texts into 64-bit word hashes.

A word is a lowercased run of letters, marks and digits in any script. Each Han or kana character
is a separate word, because those scripts do not put spaces between words. A null text has no words.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillguard.llm.arrays import lengths_to_offsets, offsets_to_row_indices, splitmix64

# Text is processed in chunks of about this many bytes so that the arrays fit in the CPU cache.
CHUNK_SIZE = 2**18

_SEPARATOR, _JOINING, _STANDALONE = 0, 1, 2
_HASH_BASE = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class TokenHashes:
    """``hashes[offsets[i]:offsets[i + 1]]`` are the word hashes of text ``i``. ``stems`` has one row per stem length."""

    hashes: np.ndarray
    stems: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)


def chunk_slices(texts: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_size`` bytes each. A text is never split, even if it is longer."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    chunk_starts = np.unique(byte_offsets // chunk_size, return_index=True)[1].tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def to_lowercase(texts: pa.Array) -> list[str]:
    """Lowercase the texts. Nulls become empty strings, and invalid UTF-8 bytes become U+FFFD."""
    return [
        (text or b"").decode(errors="replace").lower()
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean mask of the code points that belong to a regex character class."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    mask = np.zeros(len(all_chars), bool)
    for match in regex.finditer(f"{pattern}+", all_chars):
        mask[match.start() : match.end()] = True
    return mask


def tokenize(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> TokenHashes:
    """Hash every word and its prefix of each length in ``stem_lengths``. A shorter word is its own stem."""
    lowercased = to_lowercase(texts)
    joined = " ".join(lowercased) + " "
    starts, hashes, position = [], [], 0
    while position < len(joined):
        end = joined.find(" ", min(position + CHUNK_SIZE, len(joined) - 1)) + 1
        word_starts, word_hashes = _hash_words(
            to_code_points(joined[position:end]), stem_lengths
        )
        starts.append(word_starts + position)
        hashes.append(word_hashes)
        position = end
    offsets = np.searchsorted(
        np.concatenate(starts),
        lengths_to_offsets([len(text) + 1 for text in lowercased]),
    )
    hash_matrix = np.concatenate(hashes, axis=1)
    return TokenHashes(hash_matrix[0], hash_matrix[1:], offsets)


def hash_ngrams(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the ascending ``offsets`` from each start position, skipping incomplete n-grams."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset, factor in zip(
        offsets, splitmix64(np.array(offsets, np.uint64)) | np.uint64(1)
    ):
        combined += hashes[offset : offset + count] * factor
    return splitmix64(combined)


def _hash_words(
    code_points: np.ndarray, stem_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets and polynomial hashes, computed from a single prefix sum over the characters."""
    char_classes = _character_classes().take(code_points)
    is_joining = char_classes == _JOINING
    continues_word = np.concatenate(
        ([False], is_joining[1:] & is_joining[:-1], [False])
    )
    in_word = char_classes != _SEPARATOR
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    powers, inverses = (
        _default_hash_powers()
        if len(code_points) <= 2 * CHUNK_SIZE
        else _hash_powers(len(code_points))
    )
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[: len(code_points)], out=prefix_sums[1:])
    stops = np.stack(
        [ends, *(np.minimum(starts + length, ends) for length in stem_lengths)]
    )
    return starts, splitmix64(
        (prefix_sums.take(stops) - prefix_sums.take(starts)) * inverses.take(starts)
    )


@cache
def _character_classes() -> np.ndarray:
    char_classes = np.where(
        character_class(r"[\p{L}\p{M}\p{N}]"), _JOINING, _SEPARATOR
    ).astype(np.uint8)
    char_classes[character_class(r"[\p{Han}\p{Hiragana}\p{Katakana}]")] = _STANDALONE
    return char_classes


def _hash_powers(count: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


@cache
def _default_hash_powers() -> list[np.ndarray]:
    return _hash_powers(2 * CHUNK_SIZE)
