"""A linear-chain conditional random field that tags each word as inside or outside a span.

The score of a tag sequence is the sum of the feature weights of its inside words, plus a transition
weight for each adjacent pair of inside words. With two tags, any transition matrix reduces to this
form. Features are hashes of the lowercased word and its byte prefixes, so the model generalizes to
unseen forms of a stem.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmill.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIER_1,
    spans_to_mask,
    merge_spans,
)
from tripmill.llm.texts import NON_ALPHANUMERIC, Texts, Words, build_span_array

FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6, 7)

_MAX_LOG_ODDS = 60
_TOLERANCE = 1e-9
_STEPS, _STEP_SIZE = 120, 0.4
_RIDGE, _PRIOR_BIAS = 0.1, -8.0


def tokenize_for_tagging(column: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts into alphanumeric tokens, lowercasing ASCII letters."""
    return Texts.of(column).lower().words(NON_ALPHANUMERIC)


def tags_to_spans(words: Words, tags: np.ndarray) -> pa.ListArray:
    """Convert runs of tagged words to character spans for each text."""
    tagged_indices = np.flatnonzero(tags)
    start_indices, end_indices = merge_spans(
        tagged_indices, tagged_indices + 1, words.offsets
    )
    byte_offsets = np.concatenate(
        [words.starts[start_indices], words.ends[end_indices - 1], words.texts.offsets]
    )
    char_offsets = words.texts.characters_before(byte_offsets)
    return build_span_array(
        *np.split(char_offsets, [len(start_indices), 2 * len(start_indices)])
    )


def spans_to_tags(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Tag each word that overlaps one of its text's spans. The inverse of `tags_to_spans`."""
    text_offsets = words.texts.characters_before(words.texts.offsets)
    text_ids = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        text_offsets[text_ids]
        + np.clip(bound.fill_null(0).to_numpy(), 0, np.diff(text_offsets)[text_ids])
        for bound in spans.flatten().flatten()
    )
    start_indices = np.searchsorted(
        words.texts.characters_before(words.ends), starts, side="right"
    )
    end_indices = np.searchsorted(words.texts.characters_before(words.starts), ends)
    non_empty = start_indices < end_indices
    return spans_to_mask(
        len(words.starts),
        *merge_spans(start_indices[non_empty], end_indices[non_empty], words.offsets)
    )


def hash_word_features(words: Words) -> np.ndarray:
    """Return 64-bit feature hashes per word: one row for the full word and one per stem length."""
    prefixes = words.texts.heads(words.starts, words.ends)
    features = np.empty((1 + len(STEM_BYTES), len(prefixes)), np.uint64)
    features[0] = words.hashes()
    for row, length in zip(features[1:], STEM_BYTES):
        np.multiply((prefixes << 64 - 8 * length) + length, MIX_MULTIPLIER_1, out=row)
        row ^= row >> 32
        row *= GOLDEN_GAMMA
    return features


def _get_feature_indices(words: Words) -> np.ndarray:
    return (hash_word_features(words) >> 64 - FEATURE_BITS).view(np.int64)


def _compute_forward_messages(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute forward messages: the factor by which all preceding words scale each word's odds.

    `coupling[t]` is the pairwise potential between words `t` and `t + 1`. Influence decays
    geometrically along the chain, so all messages are updated in one vectorized pass, and later
    passes update only the successors of those that have not converged.
    """
    messages = np.ones(len(odds) + 1)
    messages[1:] = (1 + coupling * odds) / (1 + odds)
    active_indices = np.flatnonzero(np.abs(messages[:-1] - 1) * odds > _TOLERANCE)
    while len(active_indices):
        belief = odds[active_indices] * messages[active_indices]
        new_messages = (1 + coupling[active_indices] * belief) / (1 + belief)
        changed = (
            np.abs(new_messages - messages[active_indices + 1])
            > _TOLERANCE * new_messages
        )
        messages[active_indices + 1] = new_messages
        active_indices = active_indices[changed] + 1
    return messages[:-1]


def forward_backward(
    scores: np.ndarray, transition: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and both it and the next, are in a span.

    `scores` holds each word's emission score, and `offsets` marks the start of each sequence.
    """
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    coupling = np.full(len(odds) + 1, np.exp(transition))
    coupling[offsets] = 1
    forward = _compute_forward_messages(odds, coupling[1:])
    backward_odds = (
        odds * _compute_forward_messages(odds[::-1], coupling[:-1][::-1])[::-1]
    )
    marginals = forward * backward_odds / (1 + forward * backward_odds)
    transition_odds = np.append(backward_odds, 0) * coupling
    transition_odds[offsets] = 0
    return marginals, marginals * transition_odds[1:] / (1 + transition_odds[1:])


@dataclass(frozen=True)
class Tagger:
    """A CRF with hashed feature weights, an inside-tag bias and an inside-to-inside transition."""

    weights: np.ndarray
    bias: float = _PRIOR_BIAS
    transition: float = 0.0

    @classmethod
    def untrained(cls) -> "Tagger":
        return cls(np.zeros(1 << FEATURE_BITS, np.float32), bias=-_MAX_LOG_ODDS)

    @classmethod
    def fit(cls, words: Words, tags: np.ndarray, text_weights: np.ndarray) -> "Tagger":
        """Maximize the weighted likelihood of the words' boolean `tags` with L2 regularization.

        Optimizes with Adam. The gradient is each feature's observed minus expected count.
        """
        if not tags.any():
            return cls.untrained()
        active_features, features = np.unique(
            _get_feature_indices(words), return_inverse=True
        )
        features, sample_weights = features.reshape(-1, len(tags)), text_weights.repeat(
            words.counts
        )
        pair_tags = np.append(tags, False)
        pair_tags[words.offsets] = False
        pair_tags = tags & pair_tags[1:]

        params, first_moment, second_moment = np.zeros((3, len(active_features) + 2))
        for step in range(1, _STEPS + 1):
            scores = params[features].sum(axis=0) + _PRIOR_BIAS + params[-2]
            marginals, pair_marginals = forward_backward(
                scores, params[-1], words.offsets
            )
            errors = sample_weights * (tags - marginals)
            gradient = sum(np.bincount(row, errors, len(params)) for row in features)
            gradient[-2:] = errors.sum(), np.sum(
                sample_weights * (pair_tags - pair_marginals)
            )
            gradient -= _RIDGE * params
            first_moment += 0.2 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.8**step)
                / np.sqrt(second_moment / (1 - 0.95**step) + 1)
            )
            params += _STEP_SIZE * (1 - step / _STEPS) * direction
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[active_features] = params[:-2]
        return cls(weights, _PRIOR_BIAS + params[-2], params[-1])

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is inside a span, given its full text."""
        scores = (
            self.weights.take(_get_feature_indices(words)).sum(axis=0, dtype=np.float64)
            + self.bias
        )
        return forward_backward(scores, self.transition, words.offsets)[0]
