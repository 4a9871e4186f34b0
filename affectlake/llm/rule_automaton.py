"""All secret rules in one deterministic automaton over bytes.

A rule is a head, written as a regular expression, and a tail: one or more
characters of a class.  Such a match ends where the class does, so a single pass
finds the matches of all rules.  Heads may use literals, ``\\xHH``, classes,
groups, ``|`` and the signs ``?``, ``*`` and ``+``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_TAIL = "tail"
#: Bytes a lane covers; all lanes advance together, one byte a step.
_LANE = 256
#: Never part of UTF-8, so it can stand between texts.
BREAK = 0xFF


@dataclass(frozen=True)
class Rule:
    """``least`` counts the characters of the tail; shorter matches are passed over, not shortened."""

    kind: str
    head: str
    tail: str
    least: int
    any_case: bool = False


def _both_cases(chars: frozenset[int]) -> frozenset[int]:
    letters = {c for c in chars if chr(c).isascii() and chr(c).isalpha()}
    return chars | {c ^ 32 for c in letters}


class _Heads:
    """Turns an expression into numbered places: what each reads, and what may follow it."""

    def __init__(self, pattern: str, any_case: bool):
        self.pattern, self.at, self.any_case = pattern, 0, any_case
        self.reads: list[frozenset[int]] = []
        self.after: list[set[int]] = []
        self.empty, self.first, self.last = self._choice()
        if self.at < len(pattern):
            raise ValueError(f"unexpected {pattern[self.at]!r} in {pattern!r}")

    def _next(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def _choice(self):
        empty, first, last = self._sequence()
        while self._next() == "|":
            self.at += 1
            e, f, l = self._sequence()
            empty, first, last = empty or e, first | f, last | l
        return empty, first, last

    def _sequence(self):
        empty, first, last = True, frozenset(), frozenset()
        while self._next() not in ("", "|", ")"):
            e, f, l = self._repeated()
            for place in last:
                self.after[place] |= f
            first, last, empty = first | f if empty else first, last | l if e else l, empty and e
        return empty, first, last

    def _repeated(self):
        empty, first, last = self._atom()
        while self._next() in ("?", "*", "+") and self._next():
            if self._next() != "?":
                for place in last:
                    self.after[place] |= first
            empty = empty or self._next() != "+"
            self.at += 1
        return empty, first, last

    def _atom(self):
        if self._next() == "(":
            self.at += 1
            inner = self._choice()
            if self._next() != ")":
                raise ValueError(f"unclosed group in {self.pattern!r}")
            self.at += 1
            return inner
        chars = self._class() if self._next() == "[" else frozenset({self._char()})
        self.reads.append(_both_cases(chars) if self.any_case else chars)
        self.after.append(set())
        place = frozenset({len(self.reads) - 1})
        return False, place, place

    def _char(self) -> int:
        char = self._next()
        self.at += 1
        if char == "\\":
            char = self._next()
            self.at += 1
            if char == "x":
                self.at += 2
                return int(self.pattern[self.at - 2:self.at], 16)
        if not char or ord(char) > 127:
            raise ValueError(f"only ASCII characters can be read: {self.pattern!r}")
        return ord(char)

    def _class(self) -> frozenset[int]:
        self.at += 1
        chars: set[int] = set()
        while self._next() != "]":
            low = high = self._char()
            if self._next() == "-" and self.pattern[self.at + 1:self.at + 2] != "]":
                self.at += 1
                high = self._char()
            chars |= set(range(low, high + 1))
        self.at += 1
        return frozenset(chars)


class _Search:
    """Leftmost search for one rule.

    A state lists, oldest first, the places that attempts from different starts
    have reached.  In the tail only that match is left.
    """

    def __init__(self, rule: Rule):
        self.rule = rule
        self.heads = _Heads(rule.head, rule.any_case)
        (self.tail,) = _Heads(rule.tail, rule.any_case).reads

    def step(self, state, byte: int):
        if state == _TAIL:
            if byte in self.tail:
                return _TAIL
            state = ()
        h, attempts, seen = self.heads, [], set()
        for places in (*state, None):
            ahead = h.first if places is None else frozenset().union(*(h.after[p] for p in places))
            complete = h.empty if places is None else bool(places & h.last)
            if complete and byte in self.tail:
                if attempts:
                    raise ValueError(f"{self.rule.kind}: an earlier start is still open where a later one matches")
                return _TAIL
            reached = frozenset(p for p in ahead if byte in h.reads[p]) - seen
            if reached:
                attempts.append(reached)
                seen |= reached
        return tuple(attempts)

    def start_before(self, text: bytes, tail: int, floor: int) -> int:
        """Where the head that ends at ``tail`` begins: the first place from ``floor`` on that can begin it."""
        h, start = self.heads, tail
        places, at = h.last, tail - 1
        while at >= floor and places:
            places = frozenset(p for p in places if text[at] in h.reads[p])
            if places & h.first:
                start = at
            places = frozenset(p for p in range(len(h.reads)) if h.after[p] & places)
            at -= 1
        return start


class RuleAutomaton:
    """One table of transitions for all rules, as small as it can be."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.searches = [_Search(r) for r in rules]
        alike: dict[tuple, int] = {}
        sets = [s for search in self.searches for s in (*search.heads.reads, search.tail)]
        self.byte_class = np.array([alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)], np.uint8)
        samples = [int(np.argmax(self.byte_class == c)) for c in range(len(alike))]
        table, tails = self._subsets(samples)
        self._minimise(table, tails)

    def _subsets(self, samples: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Number every combination of search states that some text reaches."""
        steps: list[dict] = [{} for _ in self.searches]
        start = tuple(() for _ in self.searches)
        numbers, states, rows = {start: 0}, [start], []
        for state in states:
            row = []
            for byte in samples:
                after = []
                for search, known, own in zip(self.searches, steps, state, strict=True):
                    if (own, byte) not in known:
                        known[own, byte] = search.step(own, byte)
                    after.append(known[own, byte])
                after = tuple(after)
                if after not in numbers:
                    numbers[after] = len(states)
                    states.append(after)
                row.append(numbers[after])
            rows.append(row)
        return np.array(rows), np.array([[own == _TAIL for own in s] for s in states])

    def _minimise(self, table: np.ndarray, tails: np.ndarray) -> None:
        """Merge states that no text can tell apart: split by what they accept, then by where they lead."""
        block, count = np.unique(tails, axis=0, return_inverse=True)[1].ravel(), 0
        while block.max() + 1 != count:
            count = block.max() + 1
            block = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        first = np.unique(block, return_index=True)[1]
        self.width = table.shape[1]
        self.table = (block[table[first]] * self.width).astype(np.int32).ravel()
        self.tails, self.start = tails[first], int(block[0]) * self.width

    @cached_property
    def _lists(self) -> tuple[list[int], list[int]]:
        return self.table.tolist(), self.byte_class.tolist()

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte.

        Lanes of the data are read side by side as if each began anew.  Then
        each lane is read again from its true state until both agree.
        """
        n = len(data)
        if n == 0:
            return np.zeros(0, np.int32)
        lanes = -(-n // _LANE)
        codes = np.full(lanes * _LANE, self.byte_class[BREAK], np.uint8)
        codes[:n] = self.byte_class[data]
        codes = np.ascontiguousarray(codes.reshape(lanes, _LANE).T)
        seen = np.empty((_LANE, lanes), np.int32)
        state = np.full(lanes, self.start, np.int32)
        for row in range(_LANE):
            state = np.take(self.table, state + codes[row], out=seen[row])
        seen = np.ascontiguousarray(seen.T).ravel()
        table, classes = self._lists
        raw = data.tobytes()
        late = np.flatnonzero(seen[_LANE - 1:-1:_LANE] != self.start) + 1
        waiting = set(late.tolist())
        for lane in late.tolist():
            while lane in waiting:
                waiting.discard(lane)
                at, stop = lane * _LANE, min(n, (lane + 1) * _LANE)
                state = int(seen[at - 1])
                while at < stop:
                    state = table[state + classes[raw[at]]]
                    if seen[at] == state:
                        break
                    seen[at] = state
                    at += 1
                if at == stop < n:
                    lane += 1
                    waiting.add(lane)
        return seen[:n] // self.width

    def matches(self, data: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, rule, end) in bytes of all matches whose tail is long enough, in that order."""
        states, raw, found = self.states(data), None, []
        for rule, search in enumerate(self.searches):
            inside = np.zeros(len(data) + 2, np.int8)
            inside[1:-1] = self.tails[states, rule]
            edges = np.diff(inside)
            starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            raw = data.tobytes() if raw is None else raw
            for i in np.flatnonzero(ends - starts >= search.rule.least).tolist():
                floor = int(ends[i - 1]) if i else 0
                found.append((search.start_before(raw, int(starts[i]), floor), rule, int(ends[i])))
        return sorted(found)
