"""Compile regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are ASCII and may use literals, escapes, classes, groups, ``|``, ``?``, ``*``, ``+`` and
``{m,n}``. A leading ``(?i)`` makes a pattern case-insensitive. Anchors, backreferences and
lookarounds are unsupported because the automaton cannot evaluate them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Safe delimiter between texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63

_LANE_BYTES = 512
_ATOM = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9A-Fa-f]{2}|\\[^0-9AbBZ]|[^\\\[(){|?*+^$]"
)
_GROUP = re.compile(r"\((?:\?:|(?!\?))")
_QUANTIFIER = re.compile(r"[?*+]|\{(\d+)(,?)(\d*)\}")


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    optional: bool = True


class _GlushkovNfa:
    """A Glushkov NFA, with one state for each byte position in the patterns."""

    def __init__(self) -> None:
        self.bytes_at: list[frozenset[int]] = []
        self.steps: set[tuple[int, int]] = set()

    def add(self, pattern: str) -> _Fragment:
        """Parse a pattern, add it to the NFA and return its fragment."""
        self._flags = re.IGNORECASE if pattern.startswith("(?i)") else re.NOFLAG
        self._pattern, self._at = pattern.removeprefix("(?i)"), 0
        fragment = self._alternatives()
        if self._at < len(self._pattern) or not pattern.isascii():
            raise ValueError(f"unsupported syntax in {pattern!r}")
        return fragment

    def _take(self, token: re.Pattern | str) -> re.Match | None:
        match = re.compile(token).match(self._pattern, self._at)
        self._at = match.end() if match else self._at
        return match

    def _alternatives(self) -> _Fragment:
        fragment = _Fragment()
        while next_fragment := self._repeated():
            fragment = self._chain(fragment, next_fragment)
        if self._take(r"\|"):
            fragment = _Fragment(
                *(a | b for a, b in zip(fragment, self._alternatives()))
            )
        return fragment

    def _repeated(self) -> _Fragment | None:
        start, fragment = self._at, self._atom()
        if fragment is None or not (quantifier := self._take(_QUANTIFIER)):
            return fragment
        min_repeats = int(quantifier[1] or quantifier[0] == "+")
        unbounded = quantifier[0] in "*+" or quantifier[0].endswith(",}")
        num_copies = (
            max(min_repeats, 1)
            if unbounded
            else int(quantifier[3] or quantifier[1] or 1)
        )
        copies = [fragment]
        while len(copies) < num_copies:
            self._at = start
            copies.append(self._atom())
        self._at = quantifier.end()
        if unbounded:
            self._chain(copies[-1], copies[-1])
        result = _Fragment()
        for i, copy in reversed(list(enumerate(copies[:num_copies]))):
            result = self._chain(copy, result)
            result = result._replace(optional=result.optional or i >= min_repeats)
        return result

    def _atom(self) -> _Fragment | None:
        if self._take(_GROUP):
            fragment = self._alternatives()
            if not self._take(r"\)"):
                raise ValueError(f"unsupported syntax in {self._pattern!r}")
            return fragment
        if not (atom := self._take(_ATOM)):
            return None
        matched_bytes = re.findall(
            atom[0].encode(), bytes(range(SEPARATOR[0])), self._flags
        )
        self.bytes_at.append(frozenset(b"".join(matched_bytes)))
        position = frozenset([len(self.bytes_at) - 1])
        return _Fragment(position, position, False)

    def _chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.steps.update(
            (source, target) for source in left.last for target in right.first
        )
        return _Fragment(
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
            left.optional and right.optional,
        )


@dataclass(frozen=True)
class Automaton:
    """A DFA stored as a flat transition table. States are row offsets, and the start state is 0.

    Attributes:
        classes: The equivalence class (table column) of each byte. Bytes that no pattern
            distinguishes share a class.
        moves: The next state, indexed by the current state plus the byte class.
        accepts: For each state, a bitmask of the patterns it accepts.
        dead: The state from which nothing can match, or -1 if there is none.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray
    dead: int

    @property
    def state_count(self) -> int:
        """The number of states."""
        return len(self.moves) // (max(self.classes) + 1)

    def longest_match(self, data: bytes, start: int, pattern_index: int) -> int:
        """Return the end offset of a pattern's longest match at ``start``, or ``start`` if none."""
        transitions = self.moves.data
        accepts = self.accepts.data
        classes = self.classes
        state, end = 0, start
        for offset in range(start, len(data)):
            state = transitions[state + classes[data[offset]]]
            if state == self.dead:
                break
            if accepts[state] >> pattern_index & 1:
                end = offset + 1
        return end

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The data is split into lanes that run speculatively from the start state in one vectorized
        pass. Each lane is then rescanned from its actual initial state until the states converge.
        """
        byte_classes = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(
            self.classes
        )
        classes_by_step = (
            np.frombuffer(byte_classes, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        )
        states = np.zeros((_LANE_BYTES + 1, classes_by_step.shape[1]), self.moves.dtype)
        for step, step_classes in enumerate(classes_by_step):
            self.moves.take(
                states[step] + step_classes, out=states[step + 1], mode="clip"
            )
        states = states[1:].T.ravel()[: len(data)]
        transitions = self.moves.data
        states_view = states.data
        offset = 0
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            for offset in range(max(lane_start, offset + 1), len(data)):
                state = transitions[states_view[offset - 1] + byte_classes[offset]]
                if state == states_view[offset]:
                    break
                states_view[offset] = state
        return states


def compile_matcher(patterns: Sequence[str], max_states: int = 50_000) -> Automaton:
    """Compile an anchored DFA that scans forward from an offset and accepts where a match ends."""
    nfa = _GlushkovNfa()
    fragments = [nfa.add(pattern) for pattern in patterns]
    return _determinize(nfa.bytes_at, nfa.steps, fragments, False, max_states)


def compile_finder(patterns: Sequence[str], max_states: int = 50_000) -> Automaton:
    """Compile an unanchored DFA that scans a text in reverse and accepts where a match starts."""
    nfa = _GlushkovNfa()
    fragments = [nfa.add(pattern) for pattern in patterns]
    reversed_edges = {(target, source) for source, target in nfa.steps}
    reversed_fragments = [
        _Fragment(frag.last, frag.first, frag.optional) for frag in fragments
    ]
    return _determinize(
        nfa.bytes_at, reversed_edges, reversed_fragments, True, max_states
    )


def _determinize(
    bytes_at: list[frozenset[int]],
    edges: set[tuple[int, int]],
    fragments: list[_Fragment],
    unanchored: bool,
    max_states: int,
) -> Automaton:
    """Build a DFA by subset construction. Each state is (next NFA positions, accept mask)."""
    if len(fragments) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    follow_sets = defaultdict(set)
    for source, target in edges:
        follow_sets[source].add(target)
    class_ids: dict[frozenset[int], int] = {}
    classes = bytes(
        class_ids.setdefault(
            frozenset(pos for pos, byte_set in enumerate(bytes_at) if byte in byte_set),
            len(class_ids),
        )
        for byte in range(256)
    )
    start_set = frozenset().union(*(frag.first for frag in fragments))
    states = [
        (start_set, sum(frag.optional << bit for bit, frag in enumerate(fragments)))
    ]
    restart_set, nullable_mask = states[0] if unanchored else (frozenset(), 0)
    state_ids = {states[0]: 0}
    next_state_ids = {}
    transitions = []
    for candidates, _ in states:
        for class_positions in class_ids:
            if (active := candidates & class_positions) not in next_state_ids:
                mask = sum(
                    bool(frag.last & active) << bit
                    for bit, frag in enumerate(fragments)
                )
                state = (
                    restart_set.union(*(follow_sets[pos] for pos in active)),
                    mask | nullable_mask,
                )
                next_state_ids[active] = state_ids.setdefault(state, len(states))
                if next_state_ids[active] == len(states):
                    states.append(state)
            transitions.append(next_state_ids[active])
        if len(states) > max_states:
            raise ValueError(
                f"the patterns need over {max_states} states; avoid long counts"
            )
    accepts = np.array([mask for _, mask in states], np.int64)
    return _minimize(classes, np.array(transitions).reshape(len(states), -1), accepts)


def _minimize(
    classes: bytes, transitions: np.ndarray, accepts: np.ndarray
) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining the state partition until it is stable."""
    groups, num_groups = accepts, 0
    while True:
        group_ids: dict[bytes, int] = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(sig.tobytes(), len(group_ids)) for sig in signatures]
        )
        if len(group_ids) == num_groups:
            break
        num_groups = len(group_ids)
    _, representatives = np.unique(groups, return_index=True)
    transitions, accepts, num_classes = (
        groups[transitions[representatives]],
        accepts[representatives],
        transitions.shape[1],
    )
    dead_states = np.flatnonzero(
        (transitions == np.arange(num_groups)[:, None]).all(axis=1) & (accepts == 0)
    )
    return Automaton(
        classes,
        (transitions * num_classes).astype(np.int32).ravel(),
        np.repeat(accepts, num_classes),
        int(dead_states[0]) * num_classes if len(dead_states) else -1,
    )
