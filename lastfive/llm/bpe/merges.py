"""Vectorized encoding of words with a BPE merge table.

Applying merges one at a time is slow, but verifying a candidate is fast: a token sequence is the
encoding of its bytes if and only if each token, and each adjacent pair, is the encoding of its own
bytes. The encoder therefore proposes tokens by greedy longest match, verifies every adjacent pair,
and falls back to exact BPE only for words that fail. Each step is vectorized across all words.

Words are sequences of *symbols*: byte values 0 to 255, plus 256 if marked as end-of-word.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from lastfive.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

NUM_SYMBOLS = 512


class MergeTable:
    """A tokenizer's merge rules, with a trie of the tokens they can produce."""

    def __init__(
        self, symbol_tokens: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ):
        """Build the table from `merges`: (left, right, merged) token ids in priority order."""
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._symbol_tokens = np.array(symbol_tokens, np.int64)
        self._size = int(max(self._symbol_tokens.max(), np.max(merges, initial=0))) + 1
        self._merged, self._never = merged, len(merged)
        self._pairs = pd.Index(left * self._size + right)
        self._left, self._right, self._made_at = np.full((3, self._size), -1)
        self._left[merged], self._right[merged] = left, right
        self._made_at[merged] = ranks = np.arange(len(merged))

        is_ordered = np.maximum(self._made_at[left], self._made_at[right]) < ranks
        if not (is_ordered & (self._made_at[merged] == ranks)).all():
            raise ValueError(
                "Each token needs one merge, listed after those of its parts"
            )
        reachable = self.compatible(left, right, before=ranks)
        self._build_trie(zip(left[reachable], right[reachable], merged[reachable]))

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_ids = offsets_to_parent_indices(token_offsets)
        pair_starts = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[
            word_ids[
                pair_starts[
                    ~self.compatible(tokens[pair_starts], tokens[pair_starts + 1])
                ]
            ]
        ] = True

        lengths = np.diff(offsets)
        fallback_tokens, fallback_offsets = self.merge(
            symbols[np.repeat(failed, lengths)], lengths_to_offsets(lengths[failed])
        )
        encodings = to_list_array(
            np.concatenate([token_offsets, len(tokens) + fallback_offsets[1:]]),
            np.concatenate([tokens, fallback_tokens]).astype(np.int32),
        )
        take_indices = np.arange(len(failed))
        take_indices[failed] = len(failed) + np.arange(failed.sum())
        return encodings.take(take_indices)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match. Return tokens and offsets."""
        token_at = np.full(len(symbols), -1)
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            token_at[starts], starts = self._longest_matches(symbols, starts, ends)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return token_at[token_at >= 0], lengths_to_offsets(token_at >= 0)[offsets]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray | None = None
    ) -> np.ndarray:
        """Check, for each token pair, that no merge ranked below `before` crosses its boundary.

        The merges that built both tokens are undone in reverse order. At each step, the pair at the
        boundary must not take priority over the merge applied next. The leftmost pair wins ties.
        """
        rank_limit = np.full(len(left), self._never) if before is None else before
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[active[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            is_active = ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            undo_left = left_rank > right_rank
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self._right[left], left)[is_active]
            right = np.where(undo_left, right, self._left[right])[is_active]
            active = active[is_active]
        return is_compatible

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each word's lowest-rank merge until none remain. Return tokens and offsets."""
        token_at = self._symbol_tokens[symbols]
        positions = np.arange(len(symbols))
        word_ids = offsets_to_parent_indices(offsets)
        while len(positions):
            tokens = token_at[positions]
            last_indices = np.flatnonzero(np.diff(word_ids, append=-1))
            lengths = np.diff(last_indices, prepend=-1)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[last_indices] = self._never
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, last_indices + 1 - lengths), lengths
            )
            is_active = min_ranks < self._never
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            token_at[positions[pair_starts]] = self._merged[ranks[pair_starts]]
            token_at[positions[pair_starts + 1]] = -1
            is_active[pair_starts + 1] = False
            positions = positions[is_active]
            word_ids = word_ids[is_active]
        return token_at[token_at >= 0], lengths_to_offsets(token_at >= 0)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._size + right)
        return np.where(ranks < 0, self._never, ranks)

    def _build_trie(self, merges: Iterable[tuple[int, int, int]]) -> None:
        """Build the token trie.

        Node ids below `NUM_SYMBOLS` are single symbols. Every other node's id is `NUM_SYMBOLS` plus
        the index of its incoming edge.
        """
        token_symbols = {
            token: [symbol] for symbol, token in enumerate(self._symbol_tokens.tolist())
        }
        node_tokens = dict(enumerate(self._symbol_tokens.tolist()))
        edges = {}
        for left, right, merged in merges:
            if left in token_symbols and right in token_symbols:
                node, *suffix = token_symbols[merged] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in suffix:
                    node = edges.setdefault(
                        node * NUM_SYMBOLS + symbol, NUM_SYMBOLS + len(edges)
                    )
                node_tokens[node] = merged
        self._edges = pd.Index(np.array(list(edges), np.int64))
        self._node_tokens = np.full(NUM_SYMBOLS + len(edges), -1)
        self._node_tokens[list(node_tokens)] = list(node_tokens.values())

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each start position and its exclusive end."""
        nodes, positions = symbols[starts], starts + 1
        tokens = self._node_tokens[nodes]
        match_ends = positions.copy()
        active = np.arange(len(starts))
        while (is_active := positions < ends[active]).any():
            active = active[is_active]
            positions = positions[is_active]
            edges = self._edges.get_indexer(
                nodes[is_active] * NUM_SYMBOLS + symbols[positions]
            )
            active = active[edges >= 0]
            positions = positions[edges >= 0] + 1
            nodes = edges[edges >= 0] + NUM_SYMBOLS
            is_token = self._node_tokens[nodes] >= 0
            tokens[active[is_token]] = self._node_tokens[nodes[is_token]]
            match_ends[active[is_token]] = positions[is_token]
        return tokens, match_ends


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other position in each run of consecutive positions, starting with the first."""
    is_run_start = np.diff(pair_starts, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, pair_starts, 0))
    return pair_starts[(pair_starts - run_start) % 2 == 0]
