"""Byte-pair tokenizers compiled to deterministic transducers.

The tokens of a text's prefix end in one last token, and the tokens before it
are those of the shorter prefix. So after each character only two things
matter for the future: which suffixes may still grow into a token, and the
last token where each of them starts. These make up a state. A transition
reads one character and is annotated with the change in the number of tokens
emitted and with the last token of the longer prefix.

States and transitions are compiled when a text first needs them and then
reused, so a common character costs one dictionary lookup.
"""

from __future__ import annotations

from collections.abc import Callable

MAX_TRANSITIONS = 1_000_000


class Transducer:
    """``merge_rank(left, right)`` gives the priority (lower is earlier) with
    which two neighbouring tokens join, or None; ``tokens`` are all token
    texts over single-character symbols; ``unknown(char)`` counts the tokens
    of a character that is no token."""

    def __init__(self, tokens, merge_rank: Callable, unknown: Callable[[str], int] = lambda c: 1):
        self.tokens = frozenset(tokens)
        self.growing = frozenset(t[:n] for t in self.tokens for n in range(1, len(t)))
        self.merge_rank, self.unknown = merge_rank, unknown
        self._reset()

    def _reset(self) -> None:
        self.pairs: dict = {}
        self.edges: dict = {}
        self.states: dict = {}
        self.compiled = 0
        self.start = self._state("", ((0, "", 0),))

    def _state(self, suffix: str, starts: tuple) -> dict:
        """A state is the dictionary of its transitions; key None says what it is."""
        return self.states.setdefault((suffix, starts), {None: (suffix, starts)})

    def _edges(self, token: str) -> tuple[list, list] | None:
        """How a token forms: its first and its last part over time, each with
        the priority of the merge that takes it up. None if it never forms."""
        if token not in self.edges:
            parts, first, last = list(token), [], []
            while len(parts) > 1:
                ranks = [(r, i) for i in range(len(parts) - 1)
                         if (r := self.merge_rank(parts[i], parts[i + 1])) is not None]
                if not ranks:
                    break
                rank, i = min(ranks)
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            whole = (token, float("inf"))
            self.edges[token] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self.edges[token]

    def _joins(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their texts meet: no merge
        across the border comes before the merges that take up its two sides."""
        if not (second := self._edges(right)) or not left:
            return bool(second)
        before, after, i, j = self._edges(left)[1], second[0], 0, 0
        while True:
            (a, taken_a), (b, taken_b) = before[i], after[j]
            rank = self.merge_rank(a, b)
            if rank is not None and rank < taken_a and rank <= taken_b:
                return False
            if taken_a == taken_b == float("inf"):
                return True
            if taken_a <= taken_b:
                i += 1
            else:
                j += 1

    def _follows(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._joins(left, right)
        return known

    def _compile(self, state: dict, char: str) -> tuple:
        suffix, starts = state[None]
        self.compiled += 1
        size = len(suffix)
        grown = [(suffix[size - k:] + char, last, count) for k, last, count in starts]
        found = next(((piece, count + 1) for piece, last, count in grown
                      if piece in self.tokens and self._follows(last, piece)), None)
        if found is None:  # nothing joins across an unknown character
            step = (self.start, self.unknown(char), char)
        else:
            token, change = found
            live = [(len(p), last, count - change) for p, last, count in grown if p in self.growing]
            longest = max((k for k, _, _ in live), default=0)
            step = (self._state((suffix + char)[size + 1 - longest:], (*live, (0, token, 0))), change, token)
        state[char] = step
        return step

    def _room(self) -> None:
        if self.compiled > MAX_TRANSITIONS:
            self._reset()

    def count(self, text: str) -> int:
        """How many tokens the text has."""
        self._room()
        state, total = self.start, 0
        for char in text:
            step = state.get(char) or self._compile(state, char)
            state = step[0]
            total += step[1]
        return total

    def split(self, text: str) -> list[str]:
        """The tokens of the text."""
        self._room()
        state, last = self.start, []
        for char in text:
            step = state.get(char) or self._compile(state, char)
            state = step[0]
            last.append(step[2])
        out, at = [], len(last)
        while at:
            out.append(last[at - 1])
            at -= len(out[-1])
        return out[::-1]


class Memo(dict):
    """A bounded memo of a function of short words. When it is full it becomes
    the older half, which the newer one takes words from again as they recur,
    so frequent words stay. Looking up a known word runs no Python code."""

    def __init__(self, function: Callable, most: int = 300_000, longest: int = 48):
        super().__init__()
        self.function, self.most, self.longest, self.older = function, most, longest, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.function(word)
            if len(word) > self.longest:
                return value
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value
