"""Compile multiple byte-level regular expressions into a single minimal DFA.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and
``(?i:...)``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit concatenated texts.
SEPARATOR = 0xFF

_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes.

    ``classes`` maps each byte to its equivalence class, and ``transitions[state, class]`` is the
    next state. ``accepts[state]`` has bit ``i`` set if the state accepts pattern ``i``.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    def accepting_positions(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte positions that reach an accepting state, and their pattern bitmasks.

        The input is split into fixed-size lanes that run in lockstep, each speculatively from the
        start state. Each lane is then rerun from the previous lane's final state until it converges
        with its first pass, usually within a few bytes. If a lane never converges, as in a long run
        of whitespace, the following lanes are recomputed sequentially.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = data.ljust(num_lanes * _LANE_BYTES, bytes([SEPARATOR])).translate(
            self.classes
        )
        inputs = (
            np.frombuffer(padded, np.uint8).reshape(num_lanes, _LANE_BYTES).T.copy()
        )
        num_classes = self.transitions.shape[1]
        table = (self.transitions * num_classes).astype(np.int32).ravel()
        states = np.empty(inputs.shape, np.int32)
        state = np.full(num_lanes, self.start * num_classes)
        for step, symbols in enumerate(inputs):
            states[step] = state = table.take(state + symbols)
        active_lanes = np.arange(1, num_lanes)
        state = states[-1, :-1]
        for step, symbols in enumerate(inputs):
            state = table.take(state + symbols[active_lanes])
            differs = state != states[step, active_lanes]
            active_lanes = active_lanes[differs]
            state = state[differs]
            if not len(active_lanes):
                break
            states[step, active_lanes] = state
        if len(active_lanes):
            _propagate_lane_states(active_lanes, states, inputs, table.tolist())
        # States are sorted by accept bitmask, so non-accepting states have the lowest ids.
        hits = np.flatnonzero(
            states >= np.count_nonzero(self.accepts == 0) * num_classes
        )
        positions = hits % num_lanes * _LANE_BYTES + hits // num_lanes
        order = np.argsort(positions)
        return (
            positions[order],
            self.accepts[states.ravel()[hits[order]] // num_classes],
        )

    def matches_from(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield the end offset and pattern bitmask of each match at ``start``, shortest first."""
        state = self.start
        dead_state = self.transitions.item(self.start, self.classes[SEPARATOR])
        for position in range(start, len(data)):
            state = self.transitions.item(state, self.classes[data[position]])
            if state == dead_state:
                return
            if pattern_mask := self.accepts.item(state):
                yield position + 1, pattern_mask


def build_anchored_automaton(patterns: Sequence[str]) -> Automaton:
    """Build an anchored DFA for use with :meth:`Automaton.matches_from`."""
    return _minimise_dfa(
        _ThompsonNFA(patterns, backwards=False).determinised(restart=False)
    )


def build_reverse_automaton(patterns: Sequence[str]) -> Automaton:
    """Build an unanchored DFA that scans reversed text and accepts wherever a match starts."""
    return _minimise_dfa(
        _ThompsonNFA(patterns, backwards=True).determinised(restart=True)
    )


def _propagate_lane_states(
    changed_lanes: np.ndarray, states: np.ndarray, inputs: np.ndarray, table: list
) -> None:
    """Recompute each lane whose predecessor's final state changed, in one sequential pass."""
    is_stale = np.zeros(states.shape[1] + 1, bool)
    is_stale[changed_lanes + 1] = True
    for lane in range(changed_lanes[0] + 1, states.shape[1]):
        if is_stale[lane]:
            state, old_final_state = states.item(-1, lane - 1), states.item(-1, lane)
            states[:, lane] = [
                state := table[state + symbol] for symbol in inputs[:, lane].tolist()
            ]
            is_stale[lane + 1] |= state != old_final_state


class _ThompsonNFA:
    """An NFA built by Thompson's construction. All patterns share start state 0."""

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        self._backwards = backwards
        self._free: list[list[int]] = [[]]
        self._reads: dict[int, tuple[list[bool], int]] = {}
        parsed = [_parser.parse(pattern.encode()) for pattern in patterns]
        self._ends = [
            self._add(nodes, self._state(0), nodes.state.flags) for nodes in parsed
        ]
        if self._closure([0]) & set(self._ends):
            raise ValueError("A pattern must not match the empty text.")

    def determinised(self, restart: bool) -> Automaton:
        """Convert to a DFA by subset construction. With ``restart``, matching is unanchored."""
        match_matrix = np.array([byte_mask for byte_mask, _ in self._reads.values()]).T
        _, representatives, classes = np.unique(
            match_matrix, axis=0, return_index=True, return_inverse=True
        )
        successors = {
            state: self._closure([target]) for state, (_, target) in self._reads.items()
        }
        sources_by_class = [
            {s for s, (byte_mask, _) in self._reads.items() if byte_mask[byte]}
            for byte in representatives
        ]
        subsets = [self._closure([0])]
        restart_states = subsets[0] if restart else frozenset()
        subset_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            targets = [
                restart_states.union(*(successors[s] for s in subset & sources))
                for sources in sources_by_class
            ]
            for target in targets:
                if target not in subset_ids:
                    subset_ids[target] = len(subsets)
                    subsets.append(target)
            transitions.append([subset_ids[target] for target in targets])
        accepts = [
            sum(1 << i for i, end in enumerate(self._ends) if end in s) for s in subsets
        ]
        byte_classes = classes.astype(np.uint8).tobytes()
        return Automaton(
            byte_classes, np.array(transitions), np.array(accepts, object), 0
        )

    def _state(self, *predecessors: int) -> int:
        self._free.append([])
        for predecessor in predecessors:
            self._free[predecessor].append(len(self._free) - 1)
        return len(self._free) - 1

    def _add(self, nodes: _parser.SubPattern, state: int, flags: int) -> int:
        """Add the NFA fragment for a parsed pattern at ``state`` and return its end state."""
        for node in reversed(nodes) if self._backwards else nodes:
            match node[0].name, node[1]:
                case "LITERAL" | "NOT_LITERAL" | "IN" | "ANY", _:
                    regex = _compiler.compile(
                        _parser.SubPattern(_parser.State(), [node]), flags
                    )
                    byte_mask = [
                        b != SEPARATOR and bool(regex.match(bytes([b])))
                        for b in range(256)
                    ]
                    source, state = self._state(state), self._state()
                    self._reads[source] = byte_mask, state
                case "SUBPATTERN", (_, flags_on, flags_off, subpattern):
                    state = self._add(
                        subpattern, state, (flags | flags_on) & ~flags_off
                    )
                case "BRANCH", (_, branches):
                    state = self._state(
                        *(self._add(branch, state, flags) for branch in branches)
                    )
                case "MAX_REPEAT", (min_count, max_count, subpattern):
                    for _ in range(min_count):
                        state = self._add(subpattern, state, flags)
                    if max_count == _parser.MAXREPEAT:
                        state = self._state(state)
                        self._free[self._add(subpattern, state, flags)].append(state)
                    else:
                        for _ in range(max_count - min_count):
                            state = self._state(
                                state, self._add(subpattern, state, flags)
                            )
                case name, _:
                    raise ValueError(f"An automaton cannot express {name}.")
        return state

    def _closure(self, states: list[int]) -> frozenset[int]:
        for state in states:
            states.extend(
                target for target in self._free[state] if target not in states
            )
        return frozenset(states)


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm, refining the state partition until it is stable."""
    _, representatives, block_ids = np.unique(
        automaton.accepts, return_index=True, return_inverse=True
    )
    while True:
        signatures = np.column_stack([block_ids, block_ids[automaton.transitions]])
        num_blocks = len(representatives)
        _, representatives, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == num_blocks:
            transitions = block_ids[automaton.transitions[representatives]]
            accepts = automaton.accepts[representatives]
            return Automaton(
                automaton.classes, transitions, accepts, int(block_ids[automaton.start])
            )
