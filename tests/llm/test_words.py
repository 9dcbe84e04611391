"""Tests for word hashing and array helpers against pure Python references."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings, strategies

from tests.llm.support import prose
from tillguard.llm.arrays import label_components, rebatch_by_key
from tillguard.llm.words import CHUNK_SIZE, chunk_slices, tokenize

CJK_CHAR_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
WORD_PATTERN = regex.compile(
    rf"{CJK_CHAR_PATTERN}|(?:(?!{CJK_CHAR_PATTERN})[\p{{L}}\p{{M}}\p{{N}}])+"
)


def hashes(texts):
    tokens = tokenize(pa.array(texts, pa.string()))
    return [
        tokens.hashes[start:end].tolist() for start, end in pairwise(tokens.offsets)
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.none() | strategies.text("aAbé\u0301ß9 _.\n東の😀", max_size=12),
        min_size=1,
    )
)
def test_words_map_one_to_one_to_hashes(texts):
    expected = [WORD_PATTERN.findall((text or "").lower()) for text in texts]
    pairs = {
        pair
        for words_and_hashes in zip(expected, hashes(texts), strict=True)
        for pair in zip(*words_and_hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


def test_long_texts_and_words_are_not_truncated():
    text = prose(CHUNK_SIZE // 2, seed=1)
    word = "x" * (3 * CHUNK_SIZE)
    assert hashes([text])[0] == [word_hash for (word_hash,) in hashes(text.split())]
    assert (
        len({word_hash for (word_hash,) in hashes([word, word + "y", word + "z"])}) == 3
    )


def test_stems_are_word_prefix_hashes():
    tokens = tokenize(pa.array(["Walking on"]), stem_lengths=[4])
    assert tokens.stems.tolist() == hashes(["walk on"])


def test_chunks_cover_each_text_exactly_once():
    texts = pa.array(["x" * 50, None, "", "y" * 7, "z" * 7, "w"])
    assert [
        text for chunk in chunk_slices(texts, 10) for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()


def test_rebatching_does_not_split_groups_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 4], [4])
    ]
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_key(batches, "key")
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1], [2, 2, 2], [3], [4, 4]]


def test_connected_components_are_labelled_by_min_node_id():
    chain = np.random.default_rng(0).permutation(np.arange(3, 200))
    assert label_components(201, chain[1:], chain[:-1]).tolist() == [
        0,
        1,
        2,
        *[3] * 197,
        200,
    ]
