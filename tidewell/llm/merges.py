"""Byte-pair merges of many short pieces of text at once."""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max


class Merges:
    """``merges`` are pairs of token ids and the id they make, earliest first.
    Ids from ``border`` on are no tokens and merge with nothing."""

    def __init__(self, merges: list[tuple[int, int, int]], border: int):
        left, right, self.made = np.array(merges, np.int64).reshape(-1, 3).T
        pairs, self.border = left << 32 | right, border
        order = np.argsort(pairs)
        self.pairs, self.rank = np.append(pairs[order], NEVER), np.append(order, 0)

    def _turn(self, token: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
        """When the tokens at two places merge: by rank, then from left to right."""
        pair = token[at] << 32 | token[after]
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.rank[found] << 32 | at, NEVER)

    def apply(self, token: np.ndarray) -> np.ndarray:
        """The ids left after all merges. ``token`` has a border before and
        after every piece, and they stay."""
        token, at = token.copy(), np.arange(len(token))
        before, after = at - 1, at + 1
        turn = np.append(self._turn(token, at[:-1], at[1:]), NEVER)
        starts = np.flatnonzero(token >= self.border)
        kept = np.ones(len(token), bool)
        while True:
            # Every piece makes its next merge.
            first = np.minimum.reduceat(turn, starts)
            first = first[first < NEVER]
            if not len(first):
                return token[kept]
            here = first & 0xFFFFFFFF
            gone = after[here]
            token[here] = self.made[first >> 32]
            kept[gone], turn[gone] = False, NEVER
            after[here] = after[gone]
            before[after[here]] = here
            turn[here] = self._turn(token, here, after[here])
            turn[before[here]] = self._turn(token, before[here], here)
