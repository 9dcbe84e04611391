"""Encode texts to token ids without truncation, using a tokenizer file from the ``tokenizers`` library."""

import re
import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker stops caching new words once the cached words and their token ids reach this size.
_CACHE_BYTES = 48 * 2**20

_PERIOD_AFTER_LETTER = re.compile(rb"\.(?<=[a-z]\.)")
_COMMA_AFTER_LETTER = re.compile(rb",(?<=[a-z],)")

# A tokenizer is assumed to ignore whitespace if its full-text and per-word encodings of this text match.
_PROBE_TEXT = (
    " It's one,  two.\n\nOf the\tnaïve été (e.g., 3.14)... ΟΔΟΣ 東京 x.y,z\r\n end. "
)

# Latin and Cyrillic letters. No two of them compose into a single character.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x250), *range(0x400, 0x460)])))


class Encoder:
    """Encodes texts to little-endian token ids without adding special tokens.

    The library spends most of its time on normalisation and pre-tokenization. If the tokenizer ignores whitespace,
    a text's ids are the concatenation of its words' ids, so each distinct word is encoded once and cached.
    If it also normalises each letter independently and never splits a run of letters, alphabetic words are passed
    directly to its model. All other tokenizers fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._id_code = np.dtype(id_type).char
        self._spellings = self._letter_spellings()
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = [text.encode() for text in (_PROBE_TEXT, *added_tokens)]
        self.goes_by_word = self._by_word(probe_texts) == [
            self._whole(text) for text in probe_texts
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids. Every call scans the word cache, so pass several megabytes at a time."""
        return (
            self._by_word(texts)
            if self.goes_by_word
            else [self._whole(text) for text in texts]
        )

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        spaced_texts = [
            _COMMA_AFTER_LETTER.sub(b" ,", _PERIOD_AFTER_LETTER.sub(b" .", text))
            for text in texts
        ]
        word_lists = pc.ascii_split_whitespace(
            pa.array(spaced_texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words. Cache misses are encoded, then cached unless the cache is full."""
        match_indices = pc.index_in(self._known["word"], words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = pa.array(
            map(self._word, new_words.to_numpy(zero_copy_only=False)), pa.binary()
        )
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if len(miss_indices) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _word(self, word: bytes) -> bytes:
        try:
            return self._spelled(
                "".join(map(self._spellings.__getitem__, word.decode(errors="replace")))
            )
        except KeyError:
            return self._whole(word)

    def _letter_spellings(self) -> dict[str, str]:
        """Map each letter to its normalised, pre-tokenized form, or return ``{}`` if per-letter mapping is unsupported."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is None or pre_tokenizer is None:
            return {}
        pre_tokens = {
            letter: pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))
            for letter in _LETTERS
        }
        char_map = {
            letter: tokens[0][0]
            for letter, tokens in pre_tokens.items()
            if len(tokens) == 1
        }
        probe_words = (f"a{letter}{letter}Z{letter}" for letter in char_map)
        is_consistent = char_map.keys() >= set("aZ") and all(
            self._spelled("".join(map(char_map.get, word)))
            == self._whole(word.encode())
            for word in probe_words
        )
        return char_map if is_consistent else {}

    def _spelled(self, pre_token: str) -> bytes:
        return self._packed([token.id for token in self._model.tokenize(pre_token)])

    def _whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._id_code}", *ids)


@dataclass(frozen=True)
class EncoderFactory:
    """Lazy encoder factory to broadcast. A worker retains the broadcast and its word cache only while its tasks use it."""

    definition: str
    id_type: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.definition, self.id_type)


def narrowest_id_type(tokenizer_json: str, eos_token_id: int) -> str:
    """Return the NumPy dtype string of the smallest unsigned type, 16- or 32-bit, that fits every token id."""
    max_id = max(eos_token_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    return "<u2" if max_id < 2**16 else "<u4"
