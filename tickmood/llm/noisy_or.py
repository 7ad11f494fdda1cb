"""Fit sentence-level scores to document-level labels with a noisy-OR model.

A sentence is toxic with probability ``sigmoid(bias + sum of its feature weights)``, and a
document is clean only if all its sentences are. Training maximises the likelihood of the labels,
with non-negative weights and an L1 penalty that keeps them sparse.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from tickmood.llm.arrays import lengths_to_offsets, run_offsets
from tickmood.llm.sentences import FEATURE_BITS, Sentences

MIN_BIAS = -16.0

_PENALTY = 0.01
# A feature enters the active set only if its gain exceeds this multiple of its penalty, which
# excludes words that merely co-occur with an insult.
_MIN_FEATURE_GAIN = 20
_PASSES = 4
_STEPS_PER_PASS = 60
_STEP_SIZE = 0.5

_SENTENCE_BITS = 63 - FEATURE_BITS


@dataclass(frozen=True)
class FeatureIndex:
    """Inverted index from each feature to the sentences that contain it.

    The posting list of ``features[i]`` is ``holders[bounds[i]:bounds[i + 1]]``, and ``owners`` maps
    each sentence to the index of its text.
    """

    features: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, batches: Iterable[Sentences]) -> Self:
        """Index consecutive batches of texts, using a single buffer with one integer per posting."""
        packed = bytearray()
        text_ids = np.empty(0, np.int64)
        num_texts = 0
        for batch in batches:
            postings = np.sort(
                batch.features << _SENTENCE_BITS | batch.holders + len(text_ids)
            )
            packed += postings[run_offsets(postings)[:-1]].data
            text_ids = np.append(text_ids, batch.owners + num_texts)
            num_texts = num_texts + batch.texts
        if len(text_ids) >> _SENTENCE_BITS:
            raise ValueError(f"{len(text_ids)} sentences are too many for one fit")
        postings = np.frombuffer(packed, np.int64)
        postings.sort()
        sentence_ids = postings.astype(np.int32)
        sentence_ids &= (1 << _SENTENCE_BITS) - 1
        postings >>= _SENTENCE_BITS
        offsets = run_offsets(postings)
        return cls(postings[offsets[:-1]], offsets, sentence_ids, text_ids)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-sentence ``values`` by feature."""
        return np.add.reduceat(
            values.astype(np.float32)[self.holders], self.bounds[:-1]
        )

    def uses(self, selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected features' postings as sentence ids and indices into ``selected``."""
        counts = self.bounds[selected + 1] - self.bounds[selected]
        columns = np.repeat(np.arange(len(selected)), counts)
        positions = (
            np.arange(len(columns))
            + (self.bounds[selected] - lengths_to_offsets(counts)[:-1])[columns]
        )
        return self.holders[positions].astype(np.int64), columns


def fit_noisy_or(
    index: FeatureIndex, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the model and return the bias, the sorted features with nonzero weight, and their weights.

    ``is_toxic`` and ``sample_weights`` have one entry per indexed text. Each pass computes the
    gradient of every feature, then optimises the active set: those with nonzero weight or enough gain.
    """
    text_ids = index.owners
    penalties = _PENALTY * np.sqrt(1 + index.totals(~is_toxic[text_ids]))

    def compute_logit_gradients(logits: np.ndarray) -> np.ndarray:
        """Return the negative log-likelihood gradient with respect to each sentence's logit."""
        hazards = np.logaddexp(0, logits)
        text_hazards = np.clip(np.bincount(text_ids, hazards, len(is_toxic)), 1e-12, 50)
        hazard_grads = sample_weights * np.where(
            is_toxic, -1 / np.expm1(text_hazards), 1
        )
        return hazard_grads[text_ids] * -np.expm1(-hazards)

    weights = np.zeros(len(index.features))
    bias = np.log(
        sample_weights[is_toxic].sum()
        / (sample_weights[text_ids].sum() + sample_weights.sum())
    )
    for _ in range(_PASSES):
        rows, columns = index.uses(np.flatnonzero(weights))
        logits = bias + np.bincount(rows, weights[weights > 0][columns], len(text_ids))
        gains = -index.totals(compute_logit_gradients(logits))
        active_set = np.flatnonzero(
            (weights > 0) | (gains > _MIN_FEATURE_GAIN * penalties)
        )
        rows, columns = index.uses(active_set)
        params = np.append(weights[active_set], bias)
        lower_bounds = np.append(np.zeros(len(active_set)), MIN_BIAS)
        momentum = np.zeros(len(params))
        scale = np.ones(len(params))
        for _ in range(_STEPS_PER_PASS):
            logit_grads = compute_logit_gradients(
                params[-1] + np.bincount(rows, params[columns], len(text_ids))
            )
            weight_grads = (
                np.bincount(columns, logit_grads[rows], len(active_set))
                + penalties[active_set]
            )
            gradient = np.append(weight_grads, logit_grads.sum())
            scale = np.maximum(np.maximum(0.9 * scale, np.abs(gradient)), 1)
            momentum = 0.8 * momentum + 0.2 * gradient / scale
            params = np.maximum(params - _STEP_SIZE * momentum, lower_bounds)
        weights[active_set], bias = params[:-1], params[-1]
    return float(bias), index.features[weights > 0], weights[weights > 0]
