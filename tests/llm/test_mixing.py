"""Test that fitted sampling rates meet their token targets, or give the closest non-negative solution."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import corpus, make_edge_case_rows, prose
from tests.support import collect_dicts, collect_sorted_tuples
from tillguard.llm import queries
from tillguard.llm.domains import fit_domain_classifier
from tillguard.llm.mixing import fit_mixture, mix_documents, compute_sampling_rates


def make_bilingual_text(en_passages, de_passages, seed):
    """Build a text with the given numbers of 32-word English and German passages."""
    return f"{prose(32 * en_passages, seed)} {prose(32 * de_passages, seed, 'de')}"


def expected_tokens(mixture, texts):
    token_counts, posteriors = mixture.classifier.memberships(pa.array(texts))
    return (mixture.rates(posteriors) * token_counts) @ posteriors


@pytest.fixture(scope="module")
def classifier(spark):
    examples = [
        (n, prose(60, n, lang), lang)
        for lang, count in (("en", 30), ("de", 10))
        for n in range(count)
    ]
    return fit_domain_classifier(
        corpus(spark, [*examples, *make_edge_case_rows(".")]), "lang"
    )


def test_bilingual_text_belongs_to_both_domains(classifier):
    token_counts, posteriors = classifier.memberships(
        pa.array([make_bilingual_text(3, 1, 1), make_bilingual_text(0, 2, 2), None])
    )
    assert (classifier.domains, token_counts.tolist()) == (["en", "de"], [128, 64, 0])
    assert posteriors == pytest.approx(
        np.array([[0.75, 0.25], [0, 1], classifier.priors]), abs=1e-6
    )


def test_expected_token_totals_meet_targets_with_some_zero_rates(spark, classifier):
    texts = [
        make_bilingual_text(en_passages, 4 - en_passages, n)
        for n, en_passages in enumerate([4] * 30 + [2] * 10 + [1] * 5 + [0] * 5)
    ]
    mixture = fit_mixture(
        corpus(spark, texts),
        classifier,
        {"en": 1, "de": 4, "absent": 9},
        4000,
        tolerance=1e-3,
    )
    assert expected_tokens(mixture, texts) == pytest.approx([800, 3200], abs=4)
    rates = [
        rate
        for _, rate in collect_sorted_tuples(
            compute_sampling_rates(corpus(spark, texts), mixture), "doc_id", "rate"
        )
    ]
    assert 0 == rates[0] < rates[30] < rates[40] < rates[45]


def test_infeasible_targets_yield_least_squares_rates(spark, classifier, caplog):
    texts = [make_bilingual_text(4, 0, 1), make_bilingual_text(2, 2, 2)]
    mixture = fit_mixture(
        corpus(spark, texts), classifier, {"de": 1}, total_tokens=128, tolerance=1e-2
    )
    # With the first rate at 0, the objective is (64 r)^2 / 192 + (64 r - 128)^2 / 64, which is minimized at r = 1.5.
    assert expected_tokens(mixture, texts) == pytest.approx([96, 96], abs=0.5)
    assert "misses its targets" in caplog.text


def test_upsamples_edge_case_rows_and_preserves_columns(spark, classifier):
    edge_case_df = corpus(spark, make_edge_case_rows(make_bilingual_text(500, 1500, 1)))
    mixture = fit_mixture(edge_case_df, classifier, {}, total_tokens=2 * (64_000 + 12))
    results = collect_sorted_tuples(
        compute_sampling_rates(edge_case_df, mixture), "doc_id", "n_tokens", "n_copies"
    )
    token_counts = [
        (9001, 0),
        (9002, 0),
        (9003, 1),
        (9004, 3),
        (9004, 3),
        (9005, 2),
        (9005, 64_000),
        (None, 0),
        (None, 3),
    ]
    assert results == [(*row, 2) for row in token_counts]
    assert collect_sorted_tuples(
        mix_documents(edge_case_df, mixture)
    ) == collect_sorted_tuples(edge_case_df.unionAll(edge_case_df))


@pytest.mark.parametrize("texts", [[], [None, ""], ["no label"]])
def test_mixing_is_noop_without_language_labels(spark, texts):
    docs_df = corpus(spark, texts)
    assert collect_sorted_tuples(
        mix_documents(docs_df, queries.fit_language_mixture(docs_df))
    ) == collect_sorted_tuples(docs_df)


def test_rejects_negative_weights(spark, classifier):
    with pytest.raises(ValueError, match="not negative"):
        fit_mixture(corpus(spark, []), classifier, {"en": -1})


def test_sample_mixture_matches_language_weights(spark, sample_folder):
    lang_by_doc_id = dict(
        collect_sorted_tuples(
            queries.table(spark, sample_folder, "documents"), "doc_id", "lang"
        )
    )
    results = collect_dicts(queries.mixing_rates(spark, sample_folder))
    total_tokens = sum(row["n_tokens"] for row in results)
    assert len(results) == len(lang_by_doc_id)
    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        lang_rows = [row for row in results if lang_by_doc_id[row["doc_id"]] == lang]
        assert sum(
            row["rate"] * row["n_tokens"] for row in lang_rows
        ) / total_tokens == pytest.approx(weight, abs=0.01)
        assert sum(
            row["n_copies"] * row["n_tokens"] for row in lang_rows
        ) / total_tokens == pytest.approx(weight, abs=0.05)
