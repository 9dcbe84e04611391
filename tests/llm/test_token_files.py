"""Tests that token files exactly match the reference tokenizer's output for full texts."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import corpus, make_edge_case_rows, prose
from tests.support import collect_dicts, collect_sorted_tuples
from tillguard.errors import StorageError
from tillguard.llm import queries, token_files, tokenizing
from tillguard.llm.token_files import Shard, read_token_files, write_token_files

TEXT_FRAGMENTS = [
    *"aZsé9.,'! \n\t\x0b\x1c\xa0\u0301\u2003ΣİJ\u030c東😀\0",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def vocabulary(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizing.Encoder(tokenizer.to_str(), "<u2")


def get_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u2").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, text):
    assert encoder.goes_by_word
    assert encode_texts(encoder, [text, "", text[::-1]]) == [
        get_reference_ids(tokenizer, sample) for sample in (text, "", text[::-1])
    ]


def test_full_cache_stops_growing_without_affecting_output(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1)
    text = prose(300, 7, "ru")
    cache_size = len(encoder._known)
    assert encode_texts(encoder, [text]) == [get_reference_ids(tokenizer, text)]
    assert len(encoder._known) == cache_size


@pytest.mark.parametrize(
    ("name", "end_id", "width"),
    [(queries.TOKENIZER_FILE, 2, 2), ("byte_bpe_50k.json", 70_000, 4)],
)
def test_edge_case_rows_round_trip_through_token_files(
    spark, tmp_path, name, end_id, width
):
    rows = [
        *make_edge_case_rows(prose(40_000, 1)),
        *((-n, prose(n, n)) for n in range(40)),
    ]
    output_dir = tmp_path / "odd name"
    tokenizer = Tokenizer.from_file(vocabulary(name))
    manifest = collect_dicts(
        write_token_files(
            corpus(spark, rows), str(output_dir), vocabulary(name), end_id, shards=4
        ).sort("shard")
    )
    (output_dir / "shard-000001-lost.bin").write_bytes(
        b"left by a lost task, as made up for the test"
    )

    token_rows = collect_sorted_tuples(
        read_token_files(spark, str(output_dir)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, lengths, packed_ids = zip(*token_rows)
    assert list(doc_ids) == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert list(starts) == list(accumulate(lengths, initial=0))[:-1]
    actual = [
        (doc_id, np.frombuffer(ids, "<u4").tolist())
        for doc_id, ids in zip(doc_ids, packed_ids)
    ]
    assert sorted(actual, key=str) == sorted(
        ((row[0], [*get_reference_ids(tokenizer, row[1]), end_id]) for row in rows),
        key=str,
    )

    shard_bytes = b"".join(
        (output_dir / f"{entry['name']}.bin").read_bytes() for entry in manifest
    )
    assert len(manifest) == 4
    assert np.frombuffer(shard_bytes, f"<u{width}").tolist() == [
        token for _, ids in actual for token in ids
    ]
    assert (
        Shard(str(output_dir), manifest[-1]["name"], manifest[-1]["id_type"])[
            -1
        ].tolist()
        == actual[-1][1]
    )


def test_large_partition_is_split_into_size_bounded_shards(spark, tmp_path, tokenizer):
    texts = [prose(10, n) for n in range(60)]
    expected = [[*get_reference_ids(tokenizer, text), 2] for text in texts]
    manifest = write_token_files(
        corpus(spark, texts), str(tmp_path), vocabulary(), 2, shards=2, shard_tokens=300
    )
    shard_ids, token_counts, base_offsets = zip(
        *collect_sorted_tuples(manifest, "shard", "n_tokens", "base")
    )
    assert list(shard_ids) == list(range(len(shard_ids))) and len(shard_ids) > 4
    assert max(token_counts) < 600
    assert list(base_offsets) == list(accumulate(token_counts, initial=0))[:-1]
    token_rows = collect_sorted_tuples(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "ids"
    )
    actual = [
        (start, np.frombuffer(ids, "<u4").tolist()) for _, start, ids in token_rows
    ]
    assert actual == list(zip(accumulate(map(len, expected), initial=0), expected))


def test_converts_hadoop_paths_to_arrow_uris():
    hadoop_paths = ["s3a://bucket/odd name", "hdfs://host:8020/s3a://x", "/odd name"]
    expected_uris = ["s3://bucket/odd%20name", "hdfs://host:8020/s3a://x", "/odd name"]
    assert list(map(token_files._to_arrow_uri, hadoop_paths)) == expected_uris


def test_empty_input_writes_no_shards_and_non_empty_output_is_rejected(spark, tmp_path):
    assert write_token_files(
        corpus(spark, []), str(tmp_path), vocabulary(), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(StorageError, match="not empty"):
        write_token_files(corpus(spark, ["text"]), str(tmp_path), vocabulary(), 2)


def test_sample_offsets_and_checksums_match_reference(spark, sample_folder, tokenizer):
    doc_ids, texts = zip(
        *collect_sorted_tuples(
            queries.table(spark, sample_folder, "documents"), "doc_id", "text"
        )
    )
    arrays = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, arrays), initial=0),
        map(len, arrays),
        map(zlib.crc32, arrays),
    )
    assert collect_sorted_tuples(queries.token_files(spark, sample_folder)) == list(
        expected
    )
