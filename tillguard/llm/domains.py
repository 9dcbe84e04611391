"""Soft domain classification: estimate each text's domain proportions from labelled examples."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.rows import sample_per_label
from tillguard.llm.words import TokenHashes, chunk_slices, tokenize
from tillguard.llm.workers import Batches, map_batches

_BUCKET_BITS = 16

# Posteriors are computed per passage and averaged, so a mixed text gets partial membership in each of its domains.
_PASSAGE_WORDS = 32

# Interpolation weight of the pooled word distribution when smoothing each domain's distribution.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words. ``log_likelihoods`` has one row per domain."""

    domains: list[str]
    priors: np.ndarray
    log_likelihoods: np.ndarray

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and domain posteriors. Texts without words fall back to the priors."""
        words = tokenize(texts)
        passage_starts = np.flatnonzero(
            (np.arange(len(words.hashes)) - words.offsets[words.owners])
            % _PASSAGE_WORDS
            == 0
        )
        log_scores = np.add.reduceat(
            self.log_likelihoods.take(_hash_buckets(words), axis=1),
            passage_starts,
            axis=1,
        ).T
        log_scores = log_scores + np.log(self.priors)
        odds = np.exp(log_scores - log_scores.max(axis=1, keepdims=True))
        passage_lengths = np.diff(passage_starts, append=len(words.hashes))

        expected_counts = np.zeros((len(texts), len(self.domains)))
        np.add.at(
            expected_counts,
            words.owners[passage_starts],
            odds * (passage_lengths / odds.sum(axis=1))[:, None],
        )
        expected_counts[words.counts == 0] = self.priors
        return words.counts, expected_counts / expected_counts.sum(
            axis=1, keepdims=True
        )


def fit_domain_classifier(
    examples: DataFrame, label_col: str, sample_texts: int = 1000, max_domains: int = 64
) -> DomainClassifier:
    """Fit a classifier for the ``max_domains`` most frequent values of ``label_col``.

    Training uses at most ``sample_texts`` texts per domain and ignores rows with a null label or no letters.
    If no examples remain, the classifier has a single domain named ``unknown``.
    """
    label_counts, sample = sample_per_label(
        examples, label_col, sample_texts, max_domains
    )
    label_counts = label_counts or {"unknown": 1}
    shape = (len(label_counts), 2**_BUCKET_BITS)

    def count_words(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                words = tokenize(batch["text"][chunk])
                np.add.at(
                    counts,
                    (
                        batch["label"][chunk].to_numpy()[words.owners],
                        _hash_buckets(words),
                    ),
                    1,
                )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "words": counts.take(nonzero_indices)}
        )

    partial_counts = map_batches(sample, count_words, "cell long, words long")
    sparse_counts = (
        partial_counts.groupBy("cell").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.zeros(shape)
    counts.put(sparse_counts["cell"].to_numpy(), sparse_counts["words"].to_numpy())

    domain_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    pooled_probs = (counts.sum(axis=0) + 1) / (counts.sum() + shape[1])
    likelihoods = (1 - _SMOOTHING) * domain_probs + _SMOOTHING * pooled_probs
    priors = np.array(list(label_counts.values())) / sum(label_counts.values())
    return DomainClassifier(
        list(label_counts), priors, np.log(likelihoods).astype(np.float32)
    )


def _hash_buckets(words: TokenHashes) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
