"""Test cross-parsing against naive substring search, and language identification against held-out labels."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import SYLLABLES, corpus, make_edge_case_rows, prose
from tests.support import collect_dicts, collect_sorted_tuples
from tillguard.llm import queries
from tillguard.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    normalize_texts,
)
from tillguard.llm.suffix_automaton import LANE_BYTES, PhraseParser, to_lanes


def count_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@settings(max_examples=60, deadline=None, database=None)
@given(
    strategies.text("abé", min_size=1, max_size=200),
    strategies.lists(strategies.text("abéz"), min_size=1),
)
def test_suffix_automaton_finds_longest_matches(reference, texts):
    encoded = [text.encode() for text in (*texts, texts[0] * 90, reference)]
    lanes, text_indices = to_lanes(encoded)
    phrase_counts = np.bincount(
        text_indices,
        PhraseParser(reference.encode()).phrases(lanes, text_indices),
        len(encoded),
    )
    assert phrase_counts.tolist() == [
        count_phrases(text, reference.encode()) for text in encoded
    ]


@pytest.mark.parametrize("longest", [3, 7, 100, 3 * LANE_BYTES + 1])
def test_phrases_span_lanes_even_when_parses_never_synchronize(longest):
    texts = [b"a" * length for length in (5000, LANE_BYTES, 0, 2 * LANE_BYTES, 1, 3001)]
    lanes, text_indices = to_lanes(texts)
    phrase_counts = np.bincount(
        text_indices,
        PhraseParser(b"a" * longest).phrases(lanes, text_indices),
        len(texts),
    )
    assert phrase_counts.tolist() == [-(-len(text) // longest) for text in texts]


def test_batch_without_letters_is_undetermined():
    predictions = LanguageModel({"en": PhraseParser(b" ab ")}).predictions(
        pa.array([None, "42"], pa.string())
    )
    assert predictions.to_pylist() == [{"lang_pred": "und", "score": 0}] * 2


def test_normalization_keeps_only_letters():
    texts = pa.array(["Ab,  c9D\nÉ", None, "", "12 \u0301", "x"])
    assert normalize_texts(texts) == [" ab c d é ".encode(), b"", b"", b"", b" x "]


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"en": 80, "de": 20, "ru": 2}
    examples = [
        (n, prose(50, n, lang), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    return fit_language_model(
        corpus(spark, [*examples, *make_edge_case_rows("."), (1, "123", "xx")]),
        known_bytes=8000,
        sample_texts=40,
    )


def test_caps_reference_size_and_identifies_low_resource_languages(spark, model):
    assert list(model.parsers) == ["en", "de", "ru"]
    assert max(parser.known_bytes for parser in model.parsers.values()) == 8000
    languages = [*SYLLABLES] * 20
    held_out_df = corpus(
        spark, [prose(8, 1000 + n, lang) for n, lang in enumerate(languages)]
    )
    assert collect_sorted_tuples(
        identify_languages(held_out_df, model), "doc_id", "lang_pred"
    ) == list(enumerate(languages))


def test_edge_case_rows_are_undetermined_or_classified_without_truncation(spark, model):
    edge_case_df = corpus(
        spark, make_edge_case_rows(f"{prose(20_000, 1)} {prose(150_000, 1, 'de')}")
    )
    predictions = collect_sorted_tuples(identify_languages(edge_case_df, model))
    assert len(predictions) == 9
    assert [row for row in predictions if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (9001, 9002, 9003, None)
    ]
    assert predictions[3] == predictions[4]
    assert (9005, "de", 1) in predictions
    assert identify_languages(edge_case_df.limit(0), model).isEmpty()


def test_breaks_ties_by_language_frequency():
    tied_model = LanguageModel(
        {"common": PhraseParser(b" ab "), "rare": PhraseParser(b" ab ")}
    )
    assert tied_model.predictions(pa.array(["ab"])).to_pylist() == [
        {"lang_pred": "common", "score": 0.5}
    ]


def test_predicts_undetermined_without_training_data(spark):
    assert collect_sorted_tuples(
        identify_languages(
            corpus(spark, ["word"]), fit_language_model(corpus(spark, []))
        )
    ) == [(0, "und", 0)]


def test_predicts_languages_of_held_out_sample_documents(spark, sample_folder):
    true_labels = dict(
        collect_sorted_tuples(
            queries.table(spark, sample_folder, "documents"), "doc_id", "lang"
        )
    )
    predictions = collect_dicts(queries.document_languages(spark, sample_folder))
    assert len(predictions) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        > 0.98
    )
