"""Compute sampling rates that give a corpus a target domain mixture, using soft domain assignments.

Document i, with n_i tokens, posteriors p_i and rate r_i, is expected to add r_i n_i p_ik tokens to domain k.
The rates minimise the sum over domains of (expected - target)^2 / (the domain's tokens in the corpus),
subject to r >= 0. Under the token-weighted norm on rates, the objective has curvature at most 1, so
accelerated projected gradient descent needs no line search. Tokens are words, as defined by the ``words`` module.

Each step runs one Spark aggregation that returns a sum per domain. Rates are not materialized between steps:
a step is stored as one residual per domain, and each task replays the steps on its own documents.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    element_at,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from tillguard.llm.arrays import from_list_array, to_list_array
from tillguard.llm.domains import DomainClassifier
from tillguard.llm.rows import select_id_and_text, lot, row_key
from tillguard.llm.workers import Batches, map_batches, apply_text_udf
from tillguard.sources.scratch import ScratchSpace

log = logging.getLogger(__name__)

_SAMPLING_STATS_SCHEMA = "n_tokens long, posteriors array<double>, rate double"


@dataclass(frozen=True)
class Mixture:
    """Map posteriors to sampling rates, using a uniform initial rate and per-step momentum and relative residuals."""

    classifier: DomainClassifier
    first_rate: float = 1.0
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.first_rate)
        for momentum, residuals in self.steps:
            rates, prev_rates = (
                np.maximum(
                    rates + momentum * (rates - prev_rates) - posteriors @ residuals, 0
                ),
                rates,
            )
        return rates

    def assessments(self, texts: pa.Array) -> pa.Array:
        token_counts, posteriors = self.classifier.memberships(texts)
        posterior_lists = to_list_array(
            np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.ravel()
        )
        return pa.StructArray.from_arrays(
            [token_counts, posterior_lists, self.rates(posteriors)],
            ["n_tokens", "posteriors", "rate"],
        )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates on all documents to allocate ``total_tokens`` across domains in proportion to ``weights``.

    The token budget defaults to the corpus size. Domains without a weight get a target of 0, and weights for
    domains unknown to the classifier are redistributed. If no weight remains or the corpus has no tokens, the
    rates are uniform. Fitting stops when every domain is within ``tolerance`` of its target, as a fraction of
    the budget. If the targets are infeasible, a warning is logged and the least-squares solution is returned.
    """
    if not all(
        0 <= value < math.inf for value in (*weights.values(), total_tokens or 0)
    ):
        raise ValueError("weights and the token total must be finite and not negative")
    domain_weights = np.array(
        [weights.get(domain, 0) for domain in classifier.domains], float
    )
    mixture = Mixture(classifier)
    with ScratchSpace() as scratch:
        scored_docs = documents.select(
            _compute_sampling_stats(documents, mixture).alias("found")
        )
        memberships = scratch.stage(
            scored_docs.select("found.n_tokens", "found.posteriors")
        )
        available_tokens = _compute_expected_tokens(memberships, mixture)
        if not available_tokens.any():
            return mixture
        token_budget = available_tokens.sum() if total_tokens is None else total_tokens
        uniform_mixture = Mixture(classifier, token_budget / available_tokens.sum())
        if not domain_weights.any():
            return uniform_mixture
        return _optimize_rates(
            memberships,
            uniform_mixture,
            available_tokens,
            token_budget * domain_weights / domain_weights.sum(),
            tolerance * token_budget,
            max_steps,
        )


def _optimize_rates(
    memberships: DataFrame,
    mixture: Mixture,
    available_tokens: np.ndarray,
    targets: np.ndarray,
    abs_tolerance: float,
    max_steps: int,
) -> Mixture:
    """Add gradient steps until every domain is within ``abs_tolerance`` tokens of its target.

    Stop early if a step without momentum stalls or ``max_steps`` is reached.
    """
    scale = np.maximum(available_tokens, 1)
    steps_since_restart = 0
    has_converged = False
    expected = prev_expected = available_tokens * mixture.first_rate
    while np.abs(expected - targets).max() > abs_tolerance:
        if has_converged or len(mixture.steps) == max_steps:
            log.warning(
                "the mix misses its targets: %s",
                dict(zip(mixture.classifier.domains, expected.tolist())),
            )
            break
        momentum = steps_since_restart / (steps_since_restart + 3)
        residuals = (expected + momentum * (expected - prev_expected) - targets) / scale
        mixture = replace(mixture, steps=(*mixture.steps, (momentum, residuals)))
        expected, prev_expected = (
            _compute_expected_tokens(memberships, mixture),
            expected,
        )

        loss, prev_loss = (
            np.sum((token_counts - targets) ** 2 / scale)
            for token_counts in (expected, prev_expected)
        )
        is_stalled = np.abs(expected - prev_expected).max() <= abs_tolerance / 100
        has_converged = is_stalled and not momentum
        # Momentum only helps when progress is slow, so restart it after an overshoot, a stall or a large drop in loss.
        steps_since_restart = (
            steps_since_restart + 1
            if prev_loss / 4 < loss <= prev_loss and not is_stalled
            else 0
        )
    return mixture


def compute_sampling_rates(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, top ``domain`` and its ``posterior``, ``rate`` and ``n_copies``.

    ``n_copies`` is the stochastically rounded rate, so it equals the rate in expectation. Texts are never
    truncated. A null or empty text has no tokens, and its rate is computed from the domain priors. Ties resolve
    to the more frequent domain. Duplicate rows get identical results, and IDs may be null. Empty input returns no rows.
    """
    scored_docs = select_id_and_text(documents).select(
        "*", _compute_sampling_stats(documents, mixture).alias("found")
    )
    max_posterior = array_max("found.posteriors")
    domain_index = array_position("found.posteriors", max_posterior).cast("int")
    return scored_docs.select(
        "doc_id",
        "found.n_tokens",
        element_at(lit(mixture.classifier.domains), domain_index).alias("domain"),
        max_posterior.alias("posterior"),
        "found.rate",
        _sample_copy_count(col("found.rate"), seed).alias("n_copies"),
    )


def mix_documents(documents: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row ``n_copies`` times (see ``compute_sampling_rates``) with all its columns, without a shuffle."""
    copy_count = _sample_copy_count(
        _compute_sampling_stats(documents, mixture)["rate"], seed
    )
    docs_with_counts = documents.select(
        struct("*").alias("document"), copy_count.alias("copies")
    )
    return (
        docs_with_counts.filter("copies > 0")
        .select("document", explode(expr("sequence(1, copies)")))
        .select("document.*")
    )


def _compute_sampling_stats(documents: DataFrame, mixture: Mixture) -> Column:
    return apply_text_udf(
        documents.sparkSession, mixture.assessments, _SAMPLING_STATS_SCHEMA
    )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    return floor(rate + lot(row_key(), lit(seed)))


def _compute_expected_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    """Return the expected token count per domain under the mixture's sampling rates."""
    num_domains = len(mixture.classifier.domains)

    def sum_tokens(batches: Batches) -> Batches:
        totals = np.zeros(num_domains)
        for batch in batches:
            posteriors = from_list_array(batch["posteriors"])[1].reshape(
                -1, num_domains
            )
            totals += (
                mixture.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(num_domains), "tokens": totals})

    partial_sums = map_batches(memberships, sum_tokens, "domain long, tokens double")
    totals = dict(partial_sums.groupBy("domain").agg(F.sum("tokens")).collect())
    return np.array([totals.get(domain, 0.0) for domain in range(num_domains)])
