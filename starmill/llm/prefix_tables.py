"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that no merge would
have crossed the pair's boundary. So of all tokens that are suffixes of a given prefix, exactly one is compatible
with the last token of the preceding bytes. A prefix table stores that last token for each prefix, and backtracking
through it yields the encoding. Entries remain valid when bytes are appended or when later bytes change.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_NONE = -1
_NO_LIMIT = 1 << 31
_MAX_VECTORIZED_LENGTH = 48


class PrefixCodec:
    """BPE lookup tables built from a token-to-rank mapping.

    An Aho-Corasick automaton enumerates the tokens that end a prefix, longest first. The merge pair that produced
    each token is used to determine which of them is compatible with the preceding token.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = sorted(ranks, key=ranks.get)
        if (
            sorted(ranks.values()) != list(range(len(ranks)))
            or list(map(len, tokens[:256])) != [1] * 256
        ):
            raise ValueError(
                "ranks must count from 0 without gaps, and begin with the 256 single bytes"
            )
        self.lengths = np.array([len(token) for token in tokens])
        self._left, self._right = np.array(
            [_find_merge_pair(token, ranks) for token in tokens]
        ).T.copy()
        # A merge's position in this index is the id of the token it produces.
        self._merges = pd.Index(
            np.where(
                self.lengths > 1,
                self._left << 32 | self._right,
                ~np.arange(len(tokens)),
            )
        )
        states = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        state_ids = {prefix: state_id for state_id, prefix in enumerate(states)}
        self._edges = pd.Index(
            [
                _NONE,
                *[state_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in states[1:]],
            ]
        )
        self._fallback = np.array(
            [_longest_suffix(prefix[1:], state_ids, 0) for prefix in states]
        )
        self._longest = np.array(
            [_longest_suffix(prefix, ranks, _NONE) for prefix in states]
        )
        self._shorter = np.array(
            [_longest_suffix(token[1:], ranks, _NONE) for token in tokens]
        )

    def extend(self, table: Sequence[int], piece: bytes) -> list[int]:
        """Extend the table of any prefix of ``piece`` to cover the whole piece, computing only the new entries."""
        table, state, pair_cache = list(table), 0, {}
        for pos in range(max(len(table) - int(self.lengths.max()), 0), len(piece)):
            while (edge := state << 8 | piece[pos]) not in self._edges:
                state = self._fallback.item(state)
            state = self._edges.get_loc(edge)
            if pos < len(table):
                continue
            token = self._longest.item(state)
            while (prev_end := pos - self.lengths.item(token)) >= 0:
                pair = table[prev_end], token
                if (
                    pair_cache[pair]
                    if pair in pair_cache
                    else pair_cache.setdefault(pair, self._fits(*pair))
                ):
                    break
                token = self._shorter.item(token)
            table.append(token)
        return table

    def tables(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the prefix tables for a batch of concatenated pieces, with one entry per byte.

        All pieces are processed together one byte at a time, and shared prefixes are computed once. The few long
        pieces are then extended individually.
        """
        table = np.empty(len(data), np.int64)
        starts, lengths = offsets[:-1], np.diff(offsets)
        active = np.arange(len(starts))
        prefix_ids = np.zeros(len(starts), np.int64)
        states = np.zeros(1, np.int64)
        for depth in range(min(lengths.max(initial=0), _MAX_VECTORIZED_LENGTH)):
            unfinished = lengths[active] > depth
            active = active[unfinished]
            positions = starts[active] + depth
            prefix_ids, unique_prefixes = pd.factorize(
                prefix_ids[unfinished] << 8 | data[positions]
            )
            states = self._advance(states[unique_prefixes >> 8], unique_prefixes & 0xFF)
            prefix_ends = np.empty(len(unique_prefixes), np.int64)
            prefix_ends[prefix_ids] = positions
            table[positions] = self._last_tokens(states, table, prefix_ends, depth + 1)[
                prefix_ids
            ]
        for piece_idx in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            start, end = offsets[piece_idx : piece_idx + 2]
            table[start:end] = self.extend(
                table[start : start + _MAX_VECTORIZED_LENGTH].tolist(),
                data[start:end].tobytes(),
            )
        return table

    def token_ends(self, table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Backtrack through the prefix tables and return the position of each token's last byte, in order."""
        is_token_end = np.zeros(len(table), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            unfinished = positions >= starts
            starts = starts[unfinished]
            positions = positions[unfinished]
            is_token_end[positions] = True
            positions = positions - self.lengths[table[positions]]
        return np.flatnonzero(is_token_end)

    def _advance(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states << 8 | data)
        if (unmatched := next_states == _NONE).any():
            next_states[unmatched] = self._advance(
                self._fallback[states[unmatched]], data[unmatched]
            )
        return next_states

    def _last_tokens(
        self, states: np.ndarray, table: np.ndarray, positions: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the last token of each ``length``-byte prefix ending at ``positions``.

        This is the longest token that either spans the whole prefix or is compatible with the preceding token.
        """
        tokens = self._longest[states]
        pending = np.arange(len(states))
        while len(pending := pending[self.lengths[tokens[pending]] < length]):
            prev_tokens = table[positions[pending] - self.lengths[tokens[pending]]]
            pending = pending[~self._all_fit(prev_tokens, tokens[pending])]
            tokens[pending] = self._shorter[tokens[pending]]
        return tokens

    def _fits(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes the merges at their boundary in reverse order, checking whether a merge across the boundary would
        have been applied first. Ties go to the leftmost merge.
        """
        rank_limit = _NO_LIMIT
        while (pair := left << 32 | right) not in self._merges or self._merges.get_loc(
            pair
        ) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._right.item(left)
            else:
                rank_limit = right + 1
                right = self._left.item(right)
        return False

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized version of :meth:`_fits`."""
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = _NO_LIMIT
        while len(pair_indices):
            merge_ranks = self._merges.get_indexer(left << 32 | right)
            is_compatible[pair_indices] = (merge_ranks == _NONE) | (
                merge_ranks >= rank_limit
            )
            pending = is_compatible[pair_indices] & (np.maximum(left, right) >= 256)
            pair_indices = pair_indices[pending]
            left = left[pending]
            right = right[pending]
            rank_limit = np.maximum(left, right + 1)
            split_left = left > right
            left = np.where(split_left, self._right[left], left)
            right = np.where(split_left, right, self._left[right])
        return is_compatible


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the ranks of the two tokens that merge to form ``token``."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, _NO_LIMIT), pos)
            for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        )
        if rank > ranks[token]:
            raise ValueError(f"{token!r} is not a merge of tokens of lower rank")
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else (_NONE, _NONE)


def _longest_suffix(data: bytes, lookup: Mapping[bytes, int], default: int) -> int:
    return next(
        (lookup[data[start:]] for start in range(len(data)) if data[start:] in lookup),
        default,
    )
