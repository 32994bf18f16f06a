"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, classes, groups, `(?i:...)`, `|`, `?`, `*`, `+` and `{m,n}`.
They are combined into a Glushkov position automaton, determinised by subset construction and
minimised by Moore's partition refinement algorithm.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np

from shoptally.llm.texts import byte_table

MAX_PATTERNS = 64
MAX_STATES = 100_000

_TOKEN = re.compile(
    r"\[(?:\\.|[^\]\\])+\]|\\x\w\w|\\.|\(\?i?:|\{\d+,?\d*\}|.", re.DOTALL
)
_COUNTED_QUANTIFIER = re.compile(r"\{(\d+)(,?)(\d*)\}")
_QUANTIFIER_BOUNDS = {"?": (0, 1), "*": (0, None), "+": (1, None)}
_UNSUPPORTED = re.compile(r"[\^$?*+]|\\[AbBZ1-9]")


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Bit `i` of `accepts[state]` is set if it accepts pattern `i`."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead: int | None

    def states(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes that are scanned in one vectorised pass, each speculatively
        from the start state. Each lane is then rescanned from its actual initial state until the
        two runs converge.
        """
        lane_size = isqrt(len(data)) + 1
        symbols = data.translate(self.byte_classes).ljust(lane_size * lane_size, b"\0")
        lanes = np.frombuffer(symbols, np.uint8).reshape(lane_size, lane_size).T.copy()
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        history = np.empty((lane_size, lane_size), np.int32)
        state = np.zeros(lane_size, np.int32)
        for step, step_symbols in enumerate(lanes):
            history[step] = state = table.take(state * num_classes + step_symbols)
        states = history.T.ravel()
        states_view = memoryview(states)
        table_view = memoryview(table)
        for offset in range(lane_size, len(data), lane_size):
            while offset < len(data):
                actual_state = table_view[
                    states_view[offset - 1] * num_classes + symbols[offset]
                ]
                if actual_state == states_view[offset]:
                    break
                states_view[offset] = actual_state
                offset += 1
        return states[: len(data)]

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return every `end` for which `data[start:end]` is accepted, in ascending order."""
        table = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state, ends = 0, [start] if accepts[0] else []
        for offset in range(start, len(data)):
            state = table[state, self.byte_classes[data[offset]]]
            if state == self.dead:
                break
            if accepts[state]:
                ends.append(offset + 1)
        return ends


def compile_patterns(
    patterns: Sequence[str], *, anywhere: bool = False, backward: bool = False
) -> Automaton:
    """Compile patterns into a DFA, anchored at the first byte read unless `anywhere` is set.

    With `backward`, the DFA reads reversed input and therefore accepts at match start positions.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(anywhere, backward)
    final_masks = [nfa.add_pattern(_parse(pattern)) for pattern in patterns]
    byte_classes, transitions, accepts = _determinise(nfa, final_masks)
    transitions, accepts = _minimise(transitions, accepts)
    is_dead = (transitions == np.arange(len(accepts))[:, None]).all(axis=1) & (
        accepts == 0
    )
    dead_state = int(is_dead.argmax()) if is_dead.any() else None
    return Automaton(byte_classes, transitions, accepts, dead_state)


def _parse(pattern: str) -> tuple:
    """Parse a pattern into a syntax tree.

    Nodes are `("byte", table)`, `("any", nodes)` for alternation, `("all", nodes)` for
    concatenation and `("repeat", node, min_count, max_count)`.
    """
    tokens = deque(_TOKEN.findall(pattern) + [")"])

    def parse_group(flags: str) -> tuple:
        branches = [[]]
        while tokens:
            token, nodes = tokens.popleft(), branches[-1]
            if token == ")":
                return "any", [("all", branch) for branch in branches]
            if token == "|":
                branches.append([])
            elif token.startswith("("):
                nodes.append(parse_group("(?i)" if token == "(?i:" else flags))
            elif (
                (bounds := _parse_quantifier(token))
                and nodes
                and nodes[-1][0] != "repeat"
            ):
                nodes.append(("repeat", nodes.pop(), *bounds))
            elif bounds or _UNSUPPORTED.fullmatch(token) or not token.isascii():
                raise ValueError(f"{token!r} isn't supported in {pattern!r}")
            else:
                nodes.append(("byte", byte_table((flags + token).encode())))
        raise ValueError(f"unclosed group in {pattern!r}")

    tree = parse_group("")
    if tokens:
        raise ValueError(f"unopened group in {pattern!r}")
    return tree


def _parse_quantifier(token: str) -> tuple[int, int | None] | None:
    if match := _COUNTED_QUANTIFIER.fullmatch(token):
        min_count, comma, max_count = match.groups()
        return int(min_count), (
            None if comma and not max_count else int(max_count or min_count)
        )
    return _QUANTIFIER_BOUNDS.get(token)


class _Fragment(NamedTuple):
    """A subpattern's first and last position sets, and whether it can match the empty string."""

    optional: bool
    first: int
    last: int


class _PositionAutomaton:
    """A Glushkov NFA with one state per byte class occurrence. State sets are bitmasks."""

    def __init__(self, anywhere: bool, backward: bool):
        self.reads = [bytes([1] * 256)]
        self.follow = [int(anywhere)]
        self._backward = backward

    def add_pattern(self, tree: tuple) -> int:
        """Attach a pattern to the start state and return the bitmask of its accepting states."""
        return self._join([_Fragment(False, 1, 1), self._add(tree)]).last

    def _add(self, node: tuple) -> _Fragment:
        match node:
            case "byte", table:
                position_mask = 1 << len(self.reads)
                self.reads.append(table)
                self.follow.append(0)
                return _Fragment(False, position_mask, position_mask)
            case "any", branches:
                optional, first, last = zip(*map(self._add, branches))
                return _Fragment(any(optional), sum(first), sum(last))
            case "all", children:
                fragments = [self._add(child) for child in children]
                return self._join(fragments[::-1] if self._backward else fragments)
            case "repeat", body, min_count, max_count:
                copies = [
                    self._add(body)
                    for _ in range(
                        max(min_count, 1) if max_count is None else max_count
                    )
                ]
                if max_count is None:
                    self._link(copies[-1].last, copies[-1].first)
                optional_copies = [
                    copy._replace(optional=True) for copy in copies[min_count:]
                ]
                return self._join(copies[:min_count] + optional_copies)

    def _join(self, fragments: list[_Fragment]) -> _Fragment:
        optional, first, last = True, 0, 0
        for fragment in fragments:
            self._link(last, fragment.first)
            first |= fragment.first if optional else 0
            last = fragment.last | (last if fragment.optional else 0)
            optional &= fragment.optional
        return _Fragment(optional, first, last)

    def _link(self, sources: int, targets: int) -> None:
        for source in _members(sources):
            self.follow[source] |= targets


def _members(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _determinise(
    nfa: _PositionAutomaton, final_masks: list[int]
) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
    byte_masks = [
        sum(table[byte] << position for position, table in enumerate(nfa.reads))
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _members(subset):
            reachable |= nfa.follow[position]
        targets = [reachable & class_mask for class_mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"the patterns need more than {MAX_STATES} states")
    accepts = [
        sum(
            bool(subset & final_mask) << index
            for index, final_mask in enumerate(final_masks)
        )
        for subset in subsets
    ]
    return (
        bytes(map(class_masks.index, byte_masks)),
        np.array(transitions),
        np.array(accepts, np.uint64),
    )


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    blocks = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        block_ids = {}
        refined = np.array(
            [block_ids.setdefault(row.tobytes(), len(block_ids)) for row in signatures]
        )
        if refined.max() == blocks.max():
            representatives = np.unique(refined, return_index=True)[1]
            return (
                refined[transitions[representatives]].astype(np.int32),
                accepts[representatives],
            )
        blocks = refined
