"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Every history seen in training is a state, and every observed n-gram is an arc out of its history's state. If a word
has no arc, the lookup follows the failure arc to the shorter history, applies the backoff weight and retries.

Unigram probabilities use additive smoothing. A longer history h, seen c(h) times, has a Dirichlet prior centred on the
distribution of the shorter history h', so that the probabilities out of every state sum to 1:

    P(w | h) = (c(h w) + a P(w | h')) / (c(h) + a),   a = prior * sqrt(c(h))

The prior grows with c(h), as does the number of distinct words following h. It depends only on the raw counts,
so the n-grams of a frequent history never need to be shuffled to a single partition.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from rentframe.llm.words import lengths_to_offsets, extend_hashes

# End-of-text token, which also serves as the initial history of the next text.
END_TOKEN_ID = 0

_ROOT = 0
_TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters: the unigram pseudocount and the prior strength for a history seen once."""

    additive: float = 0.1
    prior: float = 40.0

    def word_probabilities(
        self, counts: np.ndarray, tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return smoothed unigram probabilities. `tokens` is the corpus size; unknown words share one extra entry."""
        return (counts + self.additive) / (tokens + self.additive * (vocab_size + 1))


class NGramTrie:
    """Trie of the distinct n-grams in a token stream of complete texts, with nodes ordered by n-gram length.

    Node 0 is the empty n-gram and node 1 + w is the unigram w. A node's `history` drops its last word and its `suffix`
    drops its first. `counts` includes only n-grams ending at positions where the `counted` mask is true.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        counted: np.ndarray,
        word_hashes: np.ndarray,
        order: int,
    ):
        self.order, self.words = order, len(word_hashes)
        self.history = np.zeros(1 + self.words, np.int32)
        self.suffix = np.zeros(1 + self.words, np.int32)
        self.word = np.arange(-1, self.words, dtype=np.int32)
        self.hashes = np.concatenate([np.zeros(1, np.uint64), word_hashes])
        counts = [[0], np.bincount(tokens[counted], minlength=self.words)]
        node_ids = tokens.astype(np.int32) + 1
        for length in range(2, order + 1):
            prev_ids = np.roll(node_ids, 1)
            positions = np.flatnonzero(
                (prev_ids != _ROOT)
                & ((length == 2) | (self.word[prev_ids] != END_TOKEN_ID))
            )
            keys, inverse = np.unique(
                self.arc_keys(prev_ids[positions], tokens[positions]),
                return_inverse=True,
            )
            history, word = (
                part.astype(np.int32) for part in np.divmod(keys, self.words)
            )
            suffix = np.empty(len(keys), np.int32)
            suffix[inverse] = node_ids[positions]
            node_ids = np.full(len(tokens), _ROOT, np.int32)
            node_ids[positions] = len(self.word) + inverse
            counts.append(np.bincount(inverse[counted[positions]], minlength=len(keys)))
            self.hashes = np.concatenate(
                [self.hashes, extend_hashes(self.hashes[history], word_hashes[word])]
            )
            self.history = np.concatenate([self.history, history])
            self.suffix = np.concatenate([self.suffix, suffix])
            self.word = np.concatenate([self.word, word])
        self.counts = np.concatenate(counts)
        self.levels = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets([len(level) for level in counts]))
        ][1:]

    def arc_keys(self, nodes: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Encode each (history node, next word) pair as an integer key. The trie's nodes are sorted by this key."""
        return nodes.astype(np.int64) * self.words + word_ids


class BackoffAutomaton:
    """The subset of a corpus model's states and arcs that is reachable from the texts in one trie."""

    def __init__(
        self,
        trie: NGramTrie,
        counts: np.ndarray,
        tokens: int,
        vocab_size: int,
        smoothing: Smoothing,
    ):
        """Build the automaton from corpus-wide `counts` per trie node. `tokens` is the corpus's total token count."""
        self._trie = trie
        prior = smoothing.prior * np.sqrt(np.maximum(counts, 1))
        probability = np.ones(len(counts))
        target = np.full(len(counts), _ROOT, np.int32)
        for length, nodes in enumerate(trie.levels, start=1):
            history = trie.history[nodes]
            suffix = trie.suffix[nodes]
            if length == 1:
                probability[nodes] = smoothing.word_probabilities(
                    counts[nodes], tokens, vocab_size
                )
            else:
                pseudocounts = prior[history] * probability[suffix]
                probability[nodes] = (counts[nodes] + pseudocounts) / (
                    counts[history] + prior[history]
                )
            is_state = (length < trie.order) & (
                (length == 1) | (trie.word[nodes] != END_TOKEN_ID)
            )
            target[nodes] = np.where(
                is_state, np.arange(nodes.start, nodes.stop), target[suffix]
            )
        seen = np.flatnonzero(counts)
        # Append a maximal sentinel key so that searchsorted always returns a valid index.
        self._arc_keys = np.append(
            trie.arc_keys(trie.history[seen], trie.word[seen]), np.iinfo(np.int64).max
        )
        self._arc_weights = np.log10(probability[seen])
        self._arc_targets = target[seen]
        states = slice(trie.levels[-1].start)
        self._failure_weights = np.log10(
            prior[states] / (counts[states] + prior[states])
        )
        self._failure_weights[_ROOT] = np.log10(
            smoothing.word_probabilities(0, tokens, vocab_size)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream of complete texts, in one left-to-right pass.

        The stream is split into lanes that advance together for vectorisation. A state depends only on the last
        order - 1 tokens, so each lane replays those first to recover the previous lane's final state.
        """
        lane_starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        weights = np.empty((len(lane_starts), _TOKENS_PER_LANE))
        states = np.full(len(lane_starts), _ROOT, np.int32)
        for step in range(1 - self._trie.order, _TOKENS_PER_LANE):
            weights[:, max(step, 0)] = self._advance(
                states, tokens[(lane_starts + step) % len(tokens)]
            )
        return weights.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Advance each state by its input word, in place, and return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = self._trie.arc_keys(states[pending], word_ids[pending])
            arcs = np.searchsorted(self._arc_keys, keys)
            has_arc = self._arc_keys[arcs] == keys
            matched = pending[has_arc]
            unmatched = pending[~has_arc]
            arcs = arcs[has_arc]
            weights[matched] += self._arc_weights[arcs]
            states[matched] = self._arc_targets[arcs]
            weights[unmatched] += self._failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT]
            states[pending] = self._trie.suffix[states[pending]]
        return weights
