"""N-gram counting, and a weighted backoff automaton built from the counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from seekframe.llm.ragged import Ragged, factorize_keys, stable_argsort
from seekframe.llm.words import mix_hashes, split_words

# End-of-text token. As a context, it doubles as the start-of-text marker.
END = 0
# ID of the empty n-gram, which is also the empty-context state.
ROOT = 0
TOKENS_PER_LANE = 128
_END_HASH = np.uint64(1)
_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of a set of texts, with IDs ordered by length, then ``context``, then last ``token``.

    ``context`` and ``suffix`` are the IDs of an n-gram without its last and its first token, respectively. ``levels``
    holds the ID range for each length, starting at 1. The unigram of token ``t`` has ID ``t + 1``.
    """

    texts: Ragged
    levels: list[slice]
    context: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    counts: np.ndarray
    token_hashes: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, count_mask: np.ndarray, order: int) -> NGrams:
        """Extract lowercased word n-grams up to ``order``, counting only the texts selected by ``count_mask``."""
        words = split_words(texts)
        stream = np.insert(
            words.ids.values.astype(np.int32) + 1, words.ids.offsets, END
        )
        tokens = Ragged.of_lengths(stream[1:], words.ids.lengths + 1)
        is_counted = np.repeat(count_mask, tokens.lengths)
        size = len(words.vocabulary) + 2

        levels, ngram_ids = [slice(1, size)], stream + 1
        context = [np.full(size, ROOT, np.int32)]
        suffix = [np.full(size, ROOT, np.int32)]
        token = [np.arange(-1, size - 1, dtype=np.int32)]
        counts = [np.bincount(ngram_ids[1:], is_counted, size)]
        positions = np.arange(len(tokens.values))
        for _ in range(1, order):
            last_tokens = tokens.values[positions]
            codes, first_indices = factorize_keys(
                ngram_ids[positions] * np.int64(size) + last_tokens
            )
            first_positions = positions[first_indices]
            first_id = levels[-1].stop
            levels.append(slice(first_id, first_id + len(first_positions)))
            context.append(ngram_ids[first_positions])
            token.append(last_tokens[first_indices])
            suffix.append(ngram_ids[1:][first_positions])
            counts.append(
                np.bincount(codes, is_counted[positions], len(first_positions))
            )
            if len(levels) < order:
                ngram_ids[1:][positions] = first_id + codes
                positions = positions[last_tokens != END] + 1
        columns = (
            np.concatenate(col, dtype=np.int32, casting="unsafe")
            for col in (context, token, suffix, counts)
        )
        return cls(
            tokens,
            levels,
            *columns,
            mix_hashes(np.append(_END_HASH, words.vocabulary_hashes())),
        )

    def hashes(self, ids: slice | np.ndarray, context_hashes: np.ndarray) -> np.ndarray:
        """Hash the given n-grams from their context hashes. Hashes are stable across blocks; the root's hash is 0."""
        return mix_hashes(
            context_hashes * _ODD_FACTOR + self.token_hashes.take(self.token[ids])
        )

    def followers(self, selected: np.ndarray) -> np.ndarray:
        """For each n-gram below the maximum order, count the ``selected`` n-grams that have it as their context."""
        return np.bincount(self.context[selected], minlength=self.levels[-1].start)


def interpolate_probabilities(
    ngrams: NGrams,
    counts: np.ndarray,
    unigram_mass: int,
    reserved: np.ndarray,
    levels: Sequence[slice | np.ndarray],
) -> np.ndarray:
    """Compute ``P(last token | context)`` for the n-grams in ``levels``. See ``BackoffAutomaton`` for the formula."""
    probs = np.ones(len(counts))
    probs[levels[0]] = (counts[levels[0]] + 1) / unigram_mass
    for level in levels[1:]:
        context = ngrams.context[level]
        backoff_mass = reserved[context]
        probs[level] = (counts[level] + backoff_mass * probs[ngrams.suffix[level]]) / (
            counts[context] + backoff_mass
        )
    return probs


class BackoffAutomaton:
    """A weighted automaton with one state per training context, one arc per observed next token, and failure arcs.

    Given counts ``c`` and a context's ``reserved`` mass ``m``, an arc has probability
    ``(c(h w) + m * P(w | shorter h)) / (c(h) + m)``. The failure arc backs off to the shorter context with weight
    ``m / (c(h) + m)``, so each state's probabilities sum to one. The root has an arc for every token, with
    probability ``(c(w) + 1) / unigram_mass``. All weights are stored as base-10 logarithms.
    """

    def __init__(
        self,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_mass: int,
        reserved: np.ndarray,
    ):
        unigrams, seen = ngrams.levels[0], counts > 0
        is_state = seen & (ngrams.token != END)
        is_state[END + 1] = seen[END + 1]
        is_state[ngrams.levels[-1]] = False
        total_mass = counts[: len(reserved)] + reserved

        probs = interpolate_probabilities(
            ngrams, counts, unigram_mass, reserved, ngrams.levels
        )
        targets = np.where(is_state, np.arange(len(counts), dtype=np.int32), ROOT)
        for level in ngrams.levels[1:]:
            targets[level] = np.where(
                is_state[level], targets[level], targets[ngrams.suffix[level]]
            )

        seen[unigrams] = True
        self._labels = np.int64(unigrams.stop)
        self._memory = len(ngrams.levels) - 1
        seen = np.flatnonzero(seen[1:]) + 1
        sources = ngrams.context[seen]
        self._arcs = sources * self._labels + ngrams.token[seen]
        degrees = np.bincount(sources, None, len(reserved))
        self._first_arcs = np.minimum(
            np.cumsum(degrees) - degrees, len(seen) - 1
        ).astype(np.int32)
        self._needs_search = np.append(False, degrees[1:] > 1)
        self._arc_weights = np.log10(probs[seen])
        self._arc_targets = targets[seen]
        self._failure_weights = np.log10(reserved / total_mass)
        self._failure_targets = ngrams.suffix

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the weights and next states."""
        weights, states, pending = (
            np.zeros(len(states)),
            states.copy(),
            np.arange(len(states)),
        )
        while len(pending):
            state, token = states[pending], tokens[pending]
            arc_keys = state * self._labels + token
            arcs = np.where(state == ROOT, token, self._first_arcs[state])
            # Search the keys in sorted order for better CPU cache locality.
            to_search = np.flatnonzero(self._needs_search[state])
            to_search = to_search[stable_argsort(arc_keys[to_search])]
            arcs[to_search] = (
                np.searchsorted(self._arcs, arc_keys[to_search], "right") - 1
            )
            found = self._arcs[arcs] == arc_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights, states

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token in a left-to-right pass over the concatenated texts.

        The stream is split into lanes that advance in lockstep. A state depends only on the last few tokens, so a
        lane that warms up on those tokens starts in exactly the state that the previous lane ends in.
        """
        num_lanes = -(-len(tokens) // TOKENS_PER_LANE)
        padded = np.pad(tokens, (self._memory, TOKENS_PER_LANE), constant_values=END)
        weights = np.empty((self._memory + TOKENS_PER_LANE, num_lanes))
        states = np.full(num_lanes, ROOT)
        for position in range(len(weights)):
            weights[position], states = self.step(
                states, padded[position::TOKENS_PER_LANE][:num_lanes]
            )
        return weights[self._memory :].T.ravel()[: len(tokens)]
