"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split into the longest phrases found in each language's reference text. The phrase count times
the bits needed to encode one phrase estimates the cross-entropy, and the language that minimises it is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillguard.llm.arrays import lengths_to_offsets
from tillguard.llm.rows import select_id_and_text, lot, sample_per_label
from tillguard.llm.suffix_automaton import PhraseParser, to_lanes
from tillguard.llm.words import character_class, to_code_points, to_lowercase
from tillguard.llm.workers import apply_text_udf

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 2048
_PASSAGE_BYTES = 128
_CHUNK_BYTES = 2**20

# A phrase costs one byte for its length in addition to its offset. Without this, a language with little
# reference text would always score best.
_LENGTH_BITS = 8

# Phrases are not independent evidence, so it takes this many bits to double the odds between two languages.
_BITS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one parser per language, ordered by descending frequency."""

    parsers: dict[str, PhraseParser]

    def predictions(self, texts: pa.Array) -> pa.Array:
        normalized = normalize_texts(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.parsers:
            lanes, text_indices = to_lanes(normalized)
            bit_costs = np.stack(
                [
                    np.bincount(
                        text_indices, parser.phrases(lanes, text_indices), len(texts)
                    )
                    * _bits_per_phrase(parser)
                    for parser in self.parsers.values()
                ]
            )
            labels[text_indices] = np.array(list(self.parsers), object)[
                bit_costs.argmin(axis=0)
            ][text_indices]
            scores[text_indices] = (
                1
                / np.exp2((bit_costs.min(axis=0) - bit_costs) / _BITS_PER_DOUBLING).sum(
                    axis=0
                )[text_indices]
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _bits_per_phrase(parser: PhraseParser) -> float:
    return np.log2(parser.known_bytes) + _LENGTH_BITS


def normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase UTF-8 letters, with a single space around every word.

    Texts without letters become empty.
    """
    lowercased = to_lowercase(texts)
    offsets = lengths_to_offsets([len(text) + 1 for text in lowercased])
    code_points = to_code_points(" ".join(lowercased) + " ")
    has_letter = np.logical_or.reduceat(
        character_class(r"\p{L}").take(code_points), offsets[:-1]
    )
    in_word = character_class(r"[\p{L}\p{M}]").take(code_points)
    normalized = np.where(in_word, code_points, np.uint32(ord(" ")))
    keep_mask = in_word | np.roll(in_word, 1)
    normalized[offsets[1:] - 1], keep_mask[offsets[1:] - 1] = ord("\n"), True
    lines = normalized[keep_mask].tobytes().decode("utf-32-le").encode().split(b"\n")
    return [
        b" %b " % line.rstrip() if line_has_letter else b""
        for line, line_has_letter in zip(lines, has_letter)
    ]


def fit_language_model(
    examples: DataFrame,
    known_bytes: int = 32_000,
    sample_texts: int = 256,
    max_languages: int = 128,
) -> LanguageModel:
    """Fit a model on the ``text`` column for the ``max_languages`` most frequent values of ``lang``.

    Each language's reference text is built from the middle passages of at most ``sample_texts`` distinct texts
    and is capped at ``known_bytes``. Rows with a null ``lang`` or no letters are ignored.
    """
    languages, sample = sample_per_label(examples, "lang", sample_texts, max_languages)
    middle_excerpt = expr(
        f"substr(text, greatest((length(text) - {_EXCERPT_CHARACTERS}) div 2, 1), {_EXCERPT_CHARACTERS})"
    )
    excerpts = (
        sample.select("label", lot("text").alias("lot"), middle_excerpt.alias("text"))
        .toArrow()
        .sort_by("lot")
    )
    parsers = {}
    for label_index, language in enumerate(languages):
        normalized = normalize_texts(
            excerpts["text"].filter(excerpts["label"].to_numpy() == label_index)
        )
        passage_starts = range(0, max(map(len, normalized), default=0), _PASSAGE_BYTES)
        reference_text = b"".join(
            text[start : start + _PASSAGE_BYTES]
            for start in passage_starts
            for text in normalized
        )
        if reference_text:
            parsers[language] = PhraseParser(reference_text[:known_bytes])
    return LanguageModel(parsers)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred`` and confidence ``score`` from 0 to 1.

    Texts are never truncated, and ties resolve to the more frequent language. Texts that are null or have no
    letters are labelled ``und`` with score 0, as are all texts if the model has no languages. Duplicate rows
    and null IDs get no special handling. Empty input returns no rows.
    """
    prediction = apply_text_udf(
        documents.sparkSession,
        model.predictions,
        "lang_pred string, score double",
        _CHUNK_BYTES,
    )
    return (
        select_id_and_text(documents)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )
