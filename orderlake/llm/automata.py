"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# Delimits texts that are scanned together. This byte never occurs in UTF-8, and no pattern can match it.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 200_000
_LANE_BYTES = 256


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0.

    ``moves[state, classes[byte]]`` is the next state, and ``accepts[state]`` is a bitmask of the accepted patterns.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the bytes that lead to an accepting state, and the pattern bitmask for each.

        The input is split into lanes that are scanned in lockstep, each speculatively starting in state 0. A lane
        whose actual start state differs is rescanned only until it converges with its previously computed states.
        """
        n_lanes = -(-len(data) // _LANE_BYTES)
        padded = np.pad(
            data, (0, n_lanes * _LANE_BYTES - len(data)), constant_values=SEPARATOR
        )
        symbols_by_step = np.ascontiguousarray(
            self.classes[padded].reshape(n_lanes, _LANE_BYTES).T
        )
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        states = np.zeros((_LANE_BYTES + 1, n_lanes), self.moves.dtype)
        for step, symbols in enumerate(symbols_by_step):
            states[step + 1] = transitions.take(states[step] * n_classes + symbols)

        while len(stale_lanes := np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1):
            states[0, stale_lanes] = states[-1, stale_lanes - 1]
            for step, symbols in enumerate(symbols_by_step):
                next_states = transitions.take(
                    states[step, stale_lanes] * n_classes + symbols[stale_lanes]
                )
                changed = next_states != states[step + 1, stale_lanes]
                states[step + 1, stale_lanes] = next_states
                if not len(stale_lanes := stale_lanes[changed]):
                    break

        step, lane = np.divmod(
            np.flatnonzero((self.accepts != 0)[states[1:]]), max(n_lanes, 1)
        )
        positions = lane * _LANE_BYTES + step
        order = np.argsort(positions)
        return positions[order], self.accepts[states[step + 1, lane]][order]


class Matcher:
    """Finds the end offset of a pattern's longest match from a given start offset."""

    def __init__(self, pattern: str):
        automaton = compile_patterns([pattern])
        self._moves = automaton.moves[:, automaton.classes].tolist()
        self._accepts = automaton.accepts.tolist()

    def end(self, data: memoryview, start: int) -> int:
        transitions = self._moves
        accepts = self._accepts
        dead_state = self._moves[0][SEPARATOR]
        state, end = 0, start
        for position, byte in enumerate(data[start:], start + 1):
            state = transitions[state][byte]
            if accepts[state]:
                end = position
            elif state == dead_state:
                break
        return end


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Compile patterns into one DFA using Thompson's construction, subset construction and Moore's minimisation.

    Matches are anchored at the first byte unless ``anywhere`` is set. With ``backwards``, the DFA reads reversed
    input and accepts at the start of each match. Patterns use Python's bytes regex syntax, without anchors,
    lookarounds, backreferences or lazy quantifiers.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"at most {MAX_PATTERNS} patterns fit into one automaton")
    nfa = _NFA(backwards)
    if anywhere:
        nfa.reads[0] = (frozenset(range(256)), 0)
    accept_masks = {}
    for index, pattern in enumerate(patterns):
        tree = _parser.parse(pattern.encode())
        if tree.getwidth()[0] == 0:
            raise ValueError(f"{pattern!r} matches the empty text")
        accept_masks[nfa.add(tree, nfa.after(0), tree.state.flags)] = 1 << index
    return _minimise_dfa(_nfa_to_dfa(nfa, accept_masks))


class _NFA:
    """An NFA whose nodes have at most one byte-set transition (``reads``), plus epsilon transitions (``skips``)."""

    def __init__(self, backwards: bool):
        self.reads: dict[int, tuple[frozenset[int], int]] = {}
        self.skips: list[list[int]] = [[]]
        self._backwards = backwards

    def after(self, *nodes: int) -> int:
        """Add and return a node with an epsilon transition from each of ``nodes``."""
        for node in nodes:
            self.skips[node].append(len(self.skips))
        self.skips.append([])
        return len(self.skips) - 1

    def add(self, tree: _parser.SubPattern, node: int, flags: int) -> int:
        """Attach a parsed pattern to ``node`` and return its end node."""
        for opcode, argument in reversed(tree.data) if self._backwards else tree.data:
            if opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, argument)]), flags
                )
                source, node = self.after(node), self.after()
                self.reads[source] = (
                    frozenset(b"".join(byte_regex.findall(bytes(range(SEPARATOR))))),
                    node,
                )
            elif opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, body = argument
                node = self.add(body, node, (flags | add_flags) & ~del_flags)
            elif opcode is _parser.BRANCH:
                node = self.after(
                    *[self.add(branch, node, flags) for branch in argument[1]]
                )
            elif opcode is _parser.MAX_REPEAT:
                node = self._add_repeat(*argument, node, flags)
            else:
                raise ValueError(f"an automaton cannot express {opcode}")
        return node

    def _add_repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        node: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            node = self.add(body, node, flags)
        exits = [self.after(node)]
        if max_count == _parser.MAXREPEAT:
            self.skips[self.add(body, exits[0], flags)].append(exits[0])
        else:
            for _ in range(max_count - min_count):
                exits.append(self.add(body, exits[-1], flags))
        return self.after(*exits)

    def closure(self, nodes: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(nodes)
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += self.skips[node]
        return frozenset(visited)


def _nfa_to_dfa(nfa: _NFA, accept_masks: dict[int, int]) -> Automaton:
    """Build a DFA by subset construction, grouping bytes with identical transitions into equivalence classes."""
    byte_sets = {
        frozenset([SEPARATOR]),
        *(byte_set for byte_set, _ in nfa.reads.values()),
    }
    memberships = [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
    _, representatives, classes = np.unique(
        memberships, axis=0, return_index=True, return_inverse=True
    )

    kernels = [frozenset([0])]
    state_ids = {frozenset([0]): 0}
    transitions, accepts = [], []
    for kernel in kernels:
        nodes = nfa.closure(kernel)
        edges = [nfa.reads[node] for node in nodes if node in nfa.reads]
        targets = [
            frozenset(node for byte_set, node in edges if byte in byte_set)
            for byte in representatives.tolist()
        ]
        for target in targets:
            if state_ids.setdefault(target, len(kernels)) == len(kernels):
                kernels.append(target)
        if len(kernels) > MAX_STATES:
            raise ValueError(
                f"the patterns need more than {MAX_STATES} states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
        accepts.append(sum(accept_masks.get(node, 0) for node in nodes))
    return Automaton(
        classes.astype(np.uint8),
        np.array(transitions, np.int32),
        np.array(accepts, np.int64),
    )


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    groups, n_groups = automaton.accepts, 0
    while True:
        signatures = np.column_stack([groups, groups[automaton.moves]])
        _, representatives, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == n_groups:
            break
        n_groups = len(representatives)
    retained_states = np.sort(representatives)
    new_ids = np.searchsorted(retained_states, representatives[groups]).astype(np.int32)
    return Automaton(
        automaton.classes,
        new_ids[automaton.moves[retained_states]],
        automaton.accepts[retained_states],
    )
