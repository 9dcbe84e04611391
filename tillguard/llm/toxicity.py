"""Toxicity scoring trained only on confirmed toxic documents and unlabelled text.

Moderators confirm toxic content but rarely label clean content. The classifier therefore minimises
the non-negative positive-unlabelled (PU) risk of Kiryo et al. (2017): the loss on clean text is estimated as
the loss on all text minus the toxic share of that loss, and the estimate is clipped at zero.

The features are *terms*: the hashed words and stems of the full text, weighted by length-normalised frequency.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillguard.llm.arrays import from_list_array, offsets_to_row_indices, to_list_array
from tillguard.llm.rows import bounded_sample, select_id_and_text
from tillguard.llm.words import chunk_slices, tokenize
from tillguard.llm.workers import Batches, map_batches, apply_text_udf
from tillguard.session import cached

TOXICITY_THRESHOLD = 0.5

_STEM_LENGTHS = (4, 5, 6, 7)
_TERM_BITS = 22

# Term density is measured per this many words. The same number is added to each text's length for smoothing.
_DENSITY_WORDS = 100

# Feature selection thresholds: total weight in the toxic examples to be a candidate, and deviance to be selected.
_MIN_WEIGHT = 0.4
_MIN_DEVIANCE = 1.0
_CANDIDATES_PER_TERM = 16

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_REG_PARAM = 4e-4


@dataclass(frozen=True)
class Vocabulary:
    """The hashed terms that a classifier uses as features."""

    terms: np.ndarray

    @cached_property
    def _places(self) -> np.ndarray:
        term_to_index = np.zeros(2**_TERM_BITS, np.min_scalar_type(len(self.terms)))
        term_to_index[self.terms] = np.arange(len(self.terms)) + 1
        return term_to_index

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sparse document-term matrix as row indices (ascending), column indices and values."""
        rows, terms, weights = _compute_term_weights(texts, self._places)
        return rows, self._places[terms].astype(np.int32) - 1, weights

    def features(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.find(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        list_arrays = [to_list_array(offsets, columns), to_list_array(offsets, values)]
        return pa.StructArray.from_arrays(list_arrays, ["places", "weights"])


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = self.vocabulary.find(texts)
        return pa.array(
            _sigmoid(
                self.bias
                + np.bincount(rows, self.weights[columns] * values, len(texts))
            )
        )


def fit_toxicity(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    sample_rows: int = 40_000,
    max_terms: int = 8192,
) -> ToxicityModel:
    """Fit a model with the ``doc_id`` values in ``confirmed_toxic`` as positives and all documents as unlabelled data.

    ``prior`` is the fraction of all documents that are toxic. Up to ``max_terms`` terms are selected by comparing
    the toxic examples with the whole corpus. Their weights are fitted on at most ``sample_rows`` confirmed
    and ``sample_rows`` unlabelled documents. Examples are deduplicated by id, keeping the maximum text. With no
    confirmed examples or a prior of 0, every score is 0.
    """
    if not 0 <= prior < 1:
        raise ValueError("the toxic share must be at least 0 and below 1")
    corpus = select_id_and_text(documents)
    ids = corpus.select("doc_id").dropna()
    toxic_ids = bounded_sample(
        ids.join(confirmed_toxic.select("doc_id").distinct(), "doc_id", "left_semi"),
        sample_rows,
    )
    with cached(_get_sampled_texts(corpus, toxic_ids)) as toxic_texts:
        if not prior or not toxic_texts.count():
            return ToxicityModel(Vocabulary(np.zeros(0, int)), np.zeros(0), -np.inf)
        terms, purity = _select_discriminative_terms(
            toxic_texts, corpus.select("text"), prior, max_terms
        )
        features = apply_text_udf(
            corpus.sparkSession,
            Vocabulary(terms).features,
            "places array<int>, weights array<float>",
        )
        positive, unlabelled = (
            texts.select("doc_id", features.alias("found"))
            .select("doc_id", "found.*")
            .toArrow()
            .sort_by("doc_id")
            for texts in (
                toxic_texts,
                _get_sampled_texts(corpus, bounded_sample(ids, sample_rows)),
            )
        )
    weights, bias = _minimise_risk(positive, unlabelled, purity, prior)
    return ToxicityModel(Vocabulary(terms), weights, bias)


def fit_toxicity_to_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from a table of ``doc_id`` and ``toxic``. Negative labels are only used to estimate the prior.

    Labels other than 0 and 1 are ignored, and a document with both counts as toxic.
    """
    valid_labels = labels.select("doc_id", "toxic").filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    toxic_count, labelled_count = doc_labels.selectExpr(
        "count_if(toxic = 1)", "count(*)"
    ).first()
    return fit_toxicity(
        documents,
        doc_labels.filter("toxic = 1"),
        prior=toxic_count / (labelled_count + 1),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    Texts are never truncated. Null and empty texts score the same as any text with no vocabulary terms.
    Duplicate rows and null ids are scored normally, and an empty input returns no rows.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", _score(documents, model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return documents.filter(_score(documents, model) < TOXICITY_THRESHOLD)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.scores, "double")


def _get_sampled_texts(corpus: DataFrame, sampled_ids: DataFrame) -> DataFrame:
    sampled_docs = corpus.join(broadcast(sampled_ids), "doc_id", "left_semi")
    return sampled_docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def _compute_term_weights(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a weight for each distinct term per text. Weights saturate at 1 so a repeated word cannot dominate."""
    tokens = tokenize(texts, _STEM_LENGTHS)
    is_truncated = tokens.stems != tokens.hashes
    terms = (
        np.concatenate([tokens.hashes, ~tokens.stems[is_truncated]])
        >> np.uint64(64 - _TERM_BITS)
    ).view(np.int64)
    text_indices = np.concatenate(
        [
            tokens.owners,
            np.broadcast_to(tokens.owners, is_truncated.shape)[is_truncated],
        ]
    )
    keys = text_indices << _TERM_BITS | terms
    keys, counts = np.unique(
        keys if wanted is None else keys[wanted.take(terms) > 0], return_counts=True
    )
    rows = keys >> _TERM_BITS
    density = (_DENSITY_WORDS * counts / (tokens.counts[rows] + _DENSITY_WORDS)).astype(
        np.float32
    )
    return rows, keys & (2**_TERM_BITS - 1), np.tanh(density)


def _aggregate_term_stats(
    texts: DataFrame, terms: np.ndarray | None = None
) -> DataFrame:
    """Return the total ``weight`` and document frequency (``texts``) per ``term``, an index into ``terms`` if given."""

    def aggregate_partition(batches: Batches) -> Batches:
        vectorize, num_terms = (
            (_compute_term_weights, 2**_TERM_BITS)
            if terms is None
            else (Vocabulary(terms).find, len(terms))
        )
        weights = np.zeros(num_terms)
        doc_counts = np.zeros(num_terms, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                _, term_indices, values = vectorize(batch["text"][chunk])
                np.add.at(weights, term_indices, values.astype(float))
                np.add.at(doc_counts, term_indices, 1)
        seen_terms = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {
                "term": seen_terms,
                "weight": weights[seen_terms],
                "texts": doc_counts[seen_terms],
            }
        )

    partial_stats = map_batches(
        texts.select("text"),
        aggregate_partition,
        "term long, weight double, texts long",
    )
    return partial_stats.groupBy("term").agg(
        F.sum("weight").alias("weight"), F.sum("texts").alias("texts")
    )


def _select_discriminative_terms(
    toxic_texts: DataFrame, corpus: DataFrame, prior: float, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most overrepresented in toxic text and their purity (1 if absent from clean text)."""
    frequent_terms = _aggregate_term_stats(toxic_texts).filter(
        f"texts > 1 AND weight >= {_MIN_WEIGHT}"
    )
    candidates = (
        frequent_terms.orderBy(desc("weight"), "term")
        .limit(_CANDIDATES_PER_TERM * max_terms)
        .toArrow()
    )
    terms = candidates["term"].to_numpy()
    observed = candidates["weight"].to_numpy()
    corpus_weights = (
        _aggregate_term_stats(corpus, terms)
        .toArrow()
        .sort_by("term")["weight"]
        .to_numpy()
    )
    expected = corpus_weights * toxic_texts.count() / corpus.count()

    deviance = observed * np.log(observed / expected) - observed + expected
    discriminative = np.flatnonzero(
        (observed > min(2, prior**-0.5) * expected) & (deviance > _MIN_DEVIANCE)
    )
    selected = discriminative[
        np.argsort(-deviance[discriminative], kind="stable")[:max_terms]
    ]
    lift = (observed[selected] + 0.5) / (expected[selected] + 0.5)
    return terms[selected], np.minimum(np.log(lift) / -np.log(prior), 1)


def compute_risk_gradients(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under sigmoid loss with respect to each example's margin."""
    toxic_weights = prior * is_positive / is_positive.sum()
    clean_weights = ~is_positive / max((~is_positive).sum(), 1) - toxic_weights
    scores = _sigmoid(margins)
    clean_risk = np.sum(clean_weights * scores)
    return (clean_weights * (clean_risk >= 0) - toxic_weights) * scores * (1 - scores)


def _minimise_risk(
    positive: pa.Table, unlabelled: pa.Table, purity: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with Adam. Scaling by purity penalises ambiguous terms more."""
    examples = pa.concat_tables([positive, unlabelled])
    is_positive = np.arange(len(examples)) < len(positive)
    offsets, columns = from_list_array(examples["places"])
    rows = offsets_to_row_indices(offsets)
    columns = columns.astype(np.int64)
    values = from_list_array(examples["weights"])[1] * purity[columns]

    params = np.append(np.zeros(len(purity)), np.log(prior / (1 - prior)))
    first_moment = second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        margins = params[-1] + np.bincount(
            rows, params[columns] * values, len(examples)
        )
        margin_grads = compute_risk_gradients(margins, is_positive, prior)
        weight_grads = (
            np.bincount(columns, margin_grads[rows] * values, len(purity))
            + _REG_PARAM / len(positive) * params[:-1]
        )
        gradient = np.append(weight_grads, margin_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params -= _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1] * purity, float(params[-1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
