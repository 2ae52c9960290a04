"""Reference implementation of conversation repair: row by row, with full audit strings."""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256
from itertools import pairwise

from readloom.llm.repair_grammar import EditCosts

# Maps a role prefix to the minimal state that determines which roles may follow.
REDUCED_ROLE_PATTERNS = {"s": "s", "u": "u", "su": "u", "ua": "ua", "uau": "u"}


def find_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        if not (stripped := text.strip(" \t\n\x0b\x0c\r")):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_repair(rows, faults, costs=EditCosts()):
    """Return the cost, audit string and (role, text) pairs of the minimum-cost repair."""

    @cache
    def repair_suffix(index, state, consecutive_inserts):
        def try_edit(edit, cost, role, text, rows_consumed):
            if next_state := REDUCED_ROLE_PATTERNS.get(
                state + role[:1] if role else "none"
            ):
                suffix_cost, audit, repaired = repair_suffix(
                    index + rows_consumed,
                    next_state,
                    0 if rows_consumed else consecutive_inserts + 1,
                )
                yield cost + suffix_cost, edit + audit, ((role, text), *repaired)

        candidates = [(float("inf"), "", ())]
        for role in ("user", "assistant") if consecutive_inserts < 4 else ():
            candidates += try_edit("I", costs.insert, role, "", 0)
        if index == len(rows):
            return min(
                candidates + [(0, "", ())] * bool(re.fullmatch("(s?(ua)+)?", state))
            )
        suffix_cost, audit, repaired = repair_suffix(index + 1, state, 0)
        candidates.append((costs.delete + suffix_cost, "D" + audit, repaired))
        if faults[index] not in ("blank", "duplicate"):
            (_, original_role, text), penalty = rows[index], costs.truncated * bool(
                faults[index]
            )
            candidates += try_edit("K", penalty, original_role, text, 1)
            for role in ("user", "assistant"):
                candidates += try_edit("R", costs.rerole + penalty, role, text, 1)
        return min(candidates)

    for index in range(len(rows), -1, -1):
        best_repair = repair_suffix(index, "", 0)
    return best_repair


def build_digest_row(rows):
    """Compute the repair report and checksum for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(
        key=lambda r: (
            r[0] is not None,
            r[0] or 0,
            r[1],
            sha256(r[2].encode()).digest(),
        )
    )
    turn_numbers = {turn for turn, *_ in rows} - {None}
    faults = find_faults(rows)
    cost, audit, repaired = cheapest_repair(rows, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
    )
