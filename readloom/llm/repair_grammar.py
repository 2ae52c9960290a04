"""Minimum-cost repair of a batch of role sequences, using a shared grammar.

A sequence has one letter per row: the role's initial ``s``, ``u`` or ``a``, or ``o`` for any other
role. Upper case marks a truncated row, and ``x`` a row that must be deleted. Re-Pair (Larsson and
Moffat, 2000) compresses the sequences into grammar rules. Each rule gets one min-plus *transfer*
matrix, which holds the cost of moving between any two dialogue states across the rule's rows. Each
entry's audit (edit script) is a *rope*: a string, or the pair of ropes from the rule's two halves.

Insertions are attached to the following row, so no audit of a rule is a prefix of another audit of
that rule. The order of concatenated audits therefore follows from the order of their halves. Each
matrix row is kept in ASCII order of its audits, so ties are broken without comparing ropes.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED = STATES = range(4)

# Automaton for the dialogue pattern (s?(ua)+)?, and the insertions that complete it from each state.
_TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_CLOSING_EDITS = {START: "", BRIEFED: "II", ASKED: "I", ANSWERED: ""}

Rope = str | tuple

# A terminal (letter) or a nonterminal (rule id).
Symbol = str | int

# For each start state, the reachable end states with their minimum cost and its first audit.
TransferMatrix = list[list[tuple[int, int, Rope]]]


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for a truncated row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def re_pair_compress(
    sequences: Iterable[str],
) -> tuple[list[tuple[Symbol, Symbol]], list[list[Symbol]]]:
    """Replace the most frequent pair until none repeats; return the rules and compressed sequences."""
    symbols: list[Symbol | None] = [None]
    starts = []
    for sequence in sequences:
        starts.append(len(symbols))
        symbols += [*sequence, None]
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))
    occurrences: dict[tuple, set[int]] = defaultdict(set)
    for pos in range(len(symbols) - 1):
        occurrences[symbols[pos], symbols[pos + 1]].add(pos)
    queue: list[tuple[int, str, tuple]] = []

    def enqueue(pairs: Iterable[tuple]) -> None:
        for pair in pairs:
            if len(occurrences[pair]) > 1 and None not in pair:
                heapq.heappush(queue, (-len(occurrences[pair]), repr(pair), pair))

    enqueue(occurrences)
    rules = []
    while queue:
        neg_count, _, pair = heapq.heappop(queue)
        if len(occurrences[pair]) < -neg_count:
            enqueue([pair])
            continue
        new_pairs = set()
        for pos in sorted(occurrences.pop(pair)):
            # In a run of one symbol, the previous replacement may have consumed this position.
            if symbols[pos] is None:
                continue
            left = prev_pos[pos]
            right = next_pos[pos]
            after_pair = next_pos[next_pos[pos]]
            occurrences[symbols[left], symbols[pos]].discard(left)
            occurrences[symbols[right], symbols[after_pair]].discard(right)
            symbols[pos], symbols[right] = len(rules), None
            next_pos[pos], prev_pos[after_pair] = after_pair, pos
            for pair_pos in (left, pos):
                new_pairs.add(
                    new_pair := (symbols[pair_pos], symbols[next_pos[pair_pos]])
                )
                occurrences[new_pair].add(pair_pos)
        rules.append(pair)
        enqueue(new_pairs)

    def iter_symbols(pos: int) -> Iterator[Symbol]:
        while symbols[pos] is not None:
            yield symbols[pos]
            pos = next_pos[pos]

    return rules, [list(iter_symbols(start)) for start in starts]


def build_transfer_matrices(
    sequences: Iterable[str], costs: EditCosts
) -> dict[str, TransferMatrix]:
    """Build the matrix for each distinct, non-empty sequence, computing each rule's matrix once."""
    distinct = sorted(set(sequences))
    rules, compressed = re_pair_compress(distinct)
    matrices: dict[Symbol, TransferMatrix] = {
        letter: _build_row_matrix(letter, costs) for letter in "suaoSUAOx"
    }
    for rule_id, (left, right) in enumerate(rules):
        matrices[rule_id] = product(matrices[left], matrices[right])
    return {
        key: reduce(product, map(matrices.get, symbols))
        for key, symbols in zip(distinct, compressed)
    }


def product(left: TransferMatrix, right: TransferMatrix) -> TransferMatrix:
    """Return the min-plus product of the matrices for two consecutive segments of rows."""
    return [
        _min_cost_per_state(
            (end, left_cost + right_cost, (left_rope, right_rope))
            for middle, left_cost, left_rope in paths
            for end, right_cost, right_rope in right[middle]
        )
        for paths in left
    ]


def find_min_cost_repair(
    matrix: TransferMatrix, before: int, after: int | None, costs: EditCosts
) -> tuple[int, Rope]:
    """Return the minimum cost and its first audit between states. ``after=None`` ends the dialogue."""
    if after is None:
        paths = [
            (
                cost + costs.insert * len(_CLOSING_EDITS[end]),
                (rope, _CLOSING_EDITS[end]),
            )
            for end, cost, rope in matrix[before]
        ]
        return min(paths, key=lambda path: path[0])
    return next((cost, rope) for end, cost, rope in matrix[before] if end == after)


def flatten_rope(rope: Rope) -> str:
    """Concatenate a rope's leaves into a string."""
    leaves, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            leaves.append(node)
        else:
            stack += reversed(node)
    return "".join(leaves)


def steps(
    sequence: str, audit: str, state: int
) -> Iterator[tuple[str, int | None, str | None]]:
    """Yield each edit in an audit with its row index and assigned role, where applicable."""
    row_idx = 0
    for edit in audit:
        role = _expected_role(state) if edit in "IR" else None
        yield edit, None if edit == "I" else row_idx, role
        if edit != "D":
            state = _TRANSITIONS[state, (role or sequence[row_idx].lower())[0]]
        row_idx += edit != "I"


def find_boundary_states(
    segments: Sequence[TransferMatrix], before: int, after: int | None, costs: EditCosts
) -> list[tuple[int, int | None]]:
    """Return the start and end state of each consecutive segment in the minimum-cost repair."""
    tagged = [
        [[(end, cost, str(end)) for end, cost, *_ in paths] for paths in matrix]
        for matrix in segments
    ]
    end_states = flatten_rope(
        find_min_cost_repair(reduce(product, tagged), before, after, costs)[1]
    )
    inner_states = [int(end) for end in end_states[: len(segments) - 1]]
    return list(zip([before, *inner_states], [*inner_states, after]))


def _expected_role(state: int) -> str:
    return "assistant" if state == ASKED else "user"


def _build_row_matrix(letter: str, costs: EditCosts) -> TransferMatrix:
    penalty = costs.truncated * letter.isupper()
    matrix = []
    for state in STATES:
        paths = []
        # A third insertion would only revisit a state reachable with fewer insertions.
        for insertions in ("", "I", "II"):
            insert_cost = costs.insert * len(insertions)
            next_state = _TRANSITIONS[state, _expected_role(state)[0]]
            paths.append((state, insert_cost + costs.delete, insertions + "D"))
            if (state, letter.lower()) in _TRANSITIONS:
                paths.append(
                    (
                        _TRANSITIONS[state, letter.lower()],
                        insert_cost + penalty,
                        insertions + "K",
                    )
                )
            if letter != "x":
                paths.append(
                    (next_state, insert_cost + costs.rerole + penalty, insertions + "R")
                )
            state = next_state
        matrix.append(_min_cost_per_state(sorted(paths, key=lambda path: path[2])))
    return matrix


def _min_cost_per_state(
    paths: Iterable[tuple[int, int, Rope]],
) -> list[tuple[int, int, Rope]]:
    """Return the first minimum-cost path to each end state, preserving input order."""
    best: dict[int, tuple[int, int, Rope]] = {}
    for path in paths:
        end, cost, _ = path
        if end not in best or cost < best[end][1]:
            best.pop(end, None)
            best[end] = path
    return list(best.values())
