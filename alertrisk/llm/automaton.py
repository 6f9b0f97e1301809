"""Compile multiple regular expressions into a single minimal DFA over bytes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _parser

import numpy as np

# Never occurs in valid UTF-8 and matches no pattern, so it can delimit texts that are scanned together.
BARRIER_BYTE = 0xFF
MAX_STATES = 50_000
MAX_PATTERNS = 62
_LANE_BYTES = 128


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA. State 0 is the start state; bit ``i`` of ``marks[state]`` is set if pattern ``i`` matched."""

    byte_classes: bytes
    moves: np.ndarray
    marks: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, anchored: bool, backwards: bool = False
    ) -> Automaton:
        """Build the DFA by subset construction and minimisation. Unless ``anchored``, a match may start at any byte.

        Patterns may use literals, character classes, groups, alternation, greedy quantifiers and scoped flags.
        """
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"an automaton holds at most {MAX_PATTERNS} patterns")
        nfa = _NFA(backwards)
        trees = [_parser.parse(pattern.encode()) for pattern in patterns]
        final_states = [
            nfa.add(tree, nfa.branch_from(0), tree.state.flags) for tree in trees
        ]
        byte_classes, transitions, subsets = nfa.determinise(anchored)
        masks = np.array(
            [
                sum(1 << i for i, final in enumerate(final_states) if final in subset)
                for subset in subsets
            ]
        )
        return cls(byte_classes, *_minimise_dfa(transitions, masks))

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of ``data``.

        The input is split into lanes that run speculatively, in lockstep, from the start state. Each lane is
        then rescanned from the previous lane's final state until the two runs converge. They may never converge
        inside a long token, so corrections that extend past their lane are finished in one sequential scan.
        """
        classes = np.frombuffer(
            data.translate(self.byte_classes) + bytes(-len(data) % _LANE_BYTES),
            np.uint8,
        )
        lanes = np.ascontiguousarray(classes.reshape(-1, _LANE_BYTES).T)
        transitions = self.moves.ravel()
        num_classes = self.moves.shape[1]
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            current = states[step] = transitions.take(current * num_classes + column)
        states = states.T.ravel()
        cursors = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for _ in range(_LANE_BYTES):
            corrected = self.moves[states[cursors - 1], classes[cursors]]
            changed = corrected != states[cursors]
            states[cursors] = corrected
            cursors = cursors[changed & (cursors + 1 < len(data))] + 1
        self._walk_on(
            cursors.tolist(), memoryview(classes), memoryview(states[: len(data)])
        )
        return states[: len(data)]

    def _walk_on(
        self, cursors: list[int], classes: memoryview, states: memoryview
    ) -> None:
        """Correct ``states`` in place, scanning from each of the ascending ``cursors``. No byte is corrected twice."""
        transitions = memoryview(self.moves.ravel())
        num_classes = self.moves.shape[1]
        for cursor in cursors:
            state = states[cursor - 1]
            for position in range(cursor, len(states)):
                state = transitions[state * num_classes + classes[position]]
                if state == states[position]:
                    break
                states[position] = state


class _NFA:
    """An NFA built by Thompson's construction from the syntax trees of Python's regex parser."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self._states = 1
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._steps: list[tuple[int, list[bool], int]] = []

    def branch_from(self, *states: int) -> int:
        """Create and return a state with an epsilon transition from each of ``states``."""
        for state in states:
            self._skips[state].append(self._states)
        self._states += 1
        return self._states - 1

    def add(self, tree: _parser.SubPattern, state: int, flags: int) -> int:
        """Append the subpattern ``tree`` after ``state`` and return its end state."""
        for opcode, operand in reversed(tree.data) if self._backwards else tree.data:
            if opcode is _parser.SUBPATTERN:
                _, add_flags, del_flags, subpattern = operand
                state = self.add(subpattern, state, (flags | add_flags) & ~del_flags)
            elif opcode is _parser.BRANCH:
                state = self.branch_from(
                    *[
                        self.add(branch, self.branch_from(state), flags)
                        for branch in operand[1]
                    ]
                )
            elif opcode is _parser.MAX_REPEAT:
                state = self._repeat(*operand, state, flags)
            elif opcode in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                byte_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(opcode, operand)]), flags
                )
                byte_mask = [
                    byte != BARRIER_BYTE and bool(byte_regex.match(bytes([byte])))
                    for byte in range(256)
                ]
                self._steps.append((state, byte_mask, state := self.branch_from()))
            else:
                raise ValueError(f"an automaton cannot express {str(opcode).lower()}")
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: _parser.SubPattern,
        state: int,
        flags: int,
    ) -> int:
        for _ in range(min_count):
            state = self.add(body, state, flags)
        if max_count == _parser.MAXREPEAT:
            loop_state = self.branch_from(state)
            self._skips[self.add(body, loop_state, flags)].append(loop_state)
            return self.branch_from(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(body, exit_states[-1], flags))
        return self.branch_from(*exit_states)

    def determinise(
        self, anchored: bool
    ) -> tuple[bytes, np.ndarray, list[frozenset[int]]]:
        """Run subset construction; return the byte classes, the transition table and each DFA state's NFA states."""
        byte_masks = np.array([[False] * 256, *(edge[1] for edge in self._steps)])
        _, representatives, byte_classes = np.unique(
            byte_masks, axis=1, return_index=True, return_inverse=True
        )
        subsets = [self._closure([0])]
        state_ids, transitions = {subsets[0]: 0}, []
        for subset in subsets:
            out_edges = [edge for edge in self._steps if edge[0] in subset]
            for byte in representatives:
                target = self._closure(
                    dst for _, byte_mask, dst in out_edges if byte_mask[byte]
                )
                target = target if anchored else target | subsets[0]
                if state_ids.setdefault(target, len(subsets)) == len(subsets):
                    subsets.append(target)
                transitions.append(state_ids[target])
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
                )
        return (
            byte_classes.astype(np.uint8).tobytes(),
            np.reshape(transitions, (len(subsets), -1)),
            subsets,
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self._skips[state]
        return frozenset(visited)


def _minimise_dfa(
    transitions: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm: group states by match mask, then by successor groups until stable."""
    groups, num_groups = match_masks, 0
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        _, first_states, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == num_groups:
            reps = np.sort(first_states)
            return (
                np.searchsorted(reps, first_states[groups[transitions[reps]]]).astype(
                    np.int32
                ),
                match_masks[reps],
            )
        num_groups = len(first_states)
