"""A linear-chain conditional random field with two tags (Lafferty, McCallum and Pereira, 2001).

A tag sequence ``y`` has the score ``sum(u[t] * y[t] + c * y[t - 1] * y[t])``. The emission score
``u[t]`` is the weighted sum of token ``t``'s features, and ``c`` is the transition weight: with
two tags, any transition matrix reduces to that single weight and a bias.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnlens.llm.learning import minimize

PREFIX_LENGTHS = range(4, 9)

_REGULARIZATION = 0.05
# Prefix and context features are shared by many words, so they are scaled down to require more
# evidence than the word feature itself.
_SHARED_FEATURE_VALUE = 0.4
_MAX_ITERATIONS = 60
_MAX_LOG_ODDS = 40


@dataclass(frozen=True)
class Chains:
    """Concatenated sequences of lowercase tokens: token ``i`` is ``vocabulary[codes[i]]``.

    ``follows[i]`` is true if token ``i`` is in the same chain as the previous token.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    follows: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, codes: np.ndarray, chain_indices: np.ndarray
    ) -> "Chains":
        """Build chains from encoded tokens and their chain indices, sorted ascending."""
        return cls(vocabulary, codes, np.diff(chain_indices, prepend=-1) == 0)

    def of_previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous token's value (lag), or zero at the start of a chain."""
        return np.roll(values, 1) * self.follows

    def of_next(self, values: np.ndarray) -> np.ndarray:
        """Return the next token's value (lead), or zero at the end of a chain."""
        return np.roll(values * self.follows, -1)


def word_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words, then their ``pref*`` prefixes by length; null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(vocabulary, length, 2**31, "*"),
            None,
        )
        for length in PREFIX_LENGTHS
    ]
    return [vocabulary, *prefixes]


def forward_backward(
    emissions: np.ndarray, transition: float, chains: Chains
) -> tuple[np.ndarray, float, float]:
    """Run the forward-backward algorithm.

    Returns each token's marginal probability of tag 1, the expected number of 1-to-1
    transitions, and the log partition function.
    """
    odds = np.exp(emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(np.clip(transition, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    forward = _forward_messages(odds, transition_factor, chains.follows)
    backward = _forward_messages(
        odds[::-1], transition_factor, np.roll(chains.follows, -1)[::-1]
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = chains.of_previous(forward)
    pair_weights = prev_forward * transition_factor * backward
    expected_pairs = (pair_weights / (1 + prev_forward + backward + pair_weights)).sum()
    return marginal_odds / (1 + marginal_odds), expected_pairs, np.log1p(forward).sum()


@dataclass(frozen=True)
class Crf:
    """A fitted CRF. ``weights`` has one entry per feature, then the bias and transition weight."""

    features: pa.Array
    weights: np.ndarray

    @classmethod
    def fit(cls, chains: Chains, tags: np.ndarray) -> "Crf":
        """Fit by L2-regularized maximum likelihood. If no tag is 1, the model always predicts 0."""
        if not tags.any():
            return cls(pa.array([], pa.string()), np.array([-_MAX_LOG_ODDS, 0.0]))
        features = _select_features(chains, tags)
        indices = _feature_indices(_all_features(chains.vocabulary), features)
        observed_pairs = np.count_nonzero(tags & chains.of_previous(tags))

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = _emission_scores(chains, indices, weights)
            marginals, expected_pairs, log_z = forward_backward(
                emissions, weights[-1], chains
            )
            residuals, coefs = marginals - tags, weights[:-2]
            gold_score = (
                emissions.clip(max=_MAX_LOG_ODDS)[tags].sum()
                + weights[-1] * observed_pairs
            )
            loss = (
                log_z
                - gold_score
                + _REGULARIZATION / 2 * (coefs @ coefs)
                + weights[-1] ** 2 / 2
            )
            coef_gradient = (
                _feature_sums(chains, indices, residuals, len(coefs))
                + _REGULARIZATION * coefs
            )
            return loss, np.append(
                coef_gradient,
                [residuals.sum(), expected_pairs - observed_pairs + weights[-1]],
            )

        initial_weights = np.append(np.zeros(len(features)), [np.log(tags.mean()), 0.0])
        return cls(features, minimize(objective, initial_weights, _MAX_ITERATIONS))

    def marginals(self, chains: Chains) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its whole chain."""
        indices = _feature_indices(_all_features(chains.vocabulary), self.features)
        emissions = _emission_scores(chains, indices, self.weights)
        return forward_backward(emissions, self.weights[-1], chains)[0]


def _all_features(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's own features, then its context features for the next and previous token."""
    context_features = [
        pc.utf8_replace_slice(vocabulary, 0, 0, side) for side in ("after ", "before ")
    ]
    return word_features(vocabulary) + context_features


def _select_features(chains: Chains, tags: np.ndarray) -> pa.Array:
    """Select the features of tokens tagged 1, of words sharing their prefix, and of their context.

    Any other feature would be redundant with the bias.
    """
    *token_features, after, before = _all_features(chains.vocabulary)
    positive_codes = np.unique(chains.codes[tags])
    shortest_prefixes = token_features[1]
    same_prefix_codes = np.flatnonzero(
        pc.is_in(shortest_prefixes, shortest_prefixes.take(positive_codes).drop_null())
    )
    context_codes = np.unique(
        chains.codes[tags | chains.of_next(tags) | chains.of_previous(tags)]
    )
    selected = [
        names.take(np.union1d(positive_codes, same_prefix_codes))
        for names in token_features
    ]
    return (
        pa.concat_arrays(
            [*selected, after.take(context_codes), before.take(context_codes)]
        )
        .drop_null()
        .unique()
    )


def _feature_indices(feature_names: list[pa.Array], features: pa.Array) -> np.ndarray:
    """Map each word's feature names to indices in ``features``, or ``len(features)`` if unknown."""
    indices = pc.index_in(pa.concat_arrays(feature_names), features).fill_null(
        len(features)
    )
    return indices.to_numpy().reshape(len(feature_names), -1)


def _emission_scores(
    chains: Chains, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    word, *prefixes, after, before = np.append(weights[:-2], 0)[indices]
    word_scores = word + _SHARED_FEATURE_VALUE * sum(prefixes) + weights[-2]
    context_scores = chains.of_previous(after[chains.codes]) + chains.of_next(
        before[chains.codes]
    )
    return word_scores[chains.codes] + _SHARED_FEATURE_VALUE * context_scores


def _feature_sums(
    chains: Chains, indices: np.ndarray, values: np.ndarray, num_features: int
) -> np.ndarray:
    """Sum the token values for each feature; the transpose of ``_emission_scores``."""
    word_sums, after_sums, before_sums = (
        np.bincount(chains.codes, shifted_values, indices.shape[1])
        for shifted_values in (
            values,
            chains.of_next(values),
            chains.of_previous(values),
        )
    )
    shared_sums = _SHARED_FEATURE_VALUE * np.concatenate(
        [*[word_sums] * len(PREFIX_LENGTHS), after_sums, before_sums]
    )
    return np.bincount(
        indices.ravel(), np.append(word_sums, shared_sums), num_features + 1
    )[:num_features]


def _forward_messages(
    odds: np.ndarray, transition_factor: float, has_predecessor: np.ndarray
) -> np.ndarray:
    """Compute the forward messages as the odds of tag 1 given the tokens so far.

    Uses vectorized fixed-point iteration: update all tokens at once, then repeat for those whose
    predecessor changed. This converges to the same values as a sequential pass and takes only a
    few iterations, because a token's influence decays quickly with distance.
    """
    messages = odds.copy()
    has_successor = np.append(has_predecessor[1:], False)
    stale_indices = np.flatnonzero(has_predecessor)
    while len(stale_indices):
        prev_messages = messages[stale_indices - 1]
        updated = (
            odds[stale_indices]
            * (1 + transition_factor * prev_messages)
            / (1 + prev_messages)
        )
        changed_indices = stale_indices[
            np.abs(updated - messages[stale_indices]) > 1e-12 * updated
        ]
        messages[stale_indices] = updated
        stale_indices = changed_indices[has_successor[changed_indices]] + 1
    return messages
