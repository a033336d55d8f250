"""Repair the structure of conversations with the fewest edits, and say what they were.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn.  Its turns are aligned to the alternating role string of every
length that the cost of the best repair allows, as in the edit distance of
Wagner and Fischer.  Only a band around the diagonal is filled in (Ukkonen): it
widens until it holds the cheapest repair.  Equally cheap ones are told apart by
their audits, one letter an edit: D(elete), I(nsert), K(eep), R(erole).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\x0c\r"
FAR = 1 << 30
# Alignments of this many turns at most are remembered, as they recur.
SHORT = 24
RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
REPORTED = 4096


def _tables(turns: list[tuple[str, int]], budget: int) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Least costs of turns ``i`` and later, by how much of the role string is left.

    Entry ``k`` of row ``i`` stands for ``len(turns) - i - low + k`` roles left.
    The second table is for repairs that have yet to keep a system turn.
    """
    low, width = budget // DELETE + 1, budget // DELETE + budget // INSERT + 3
    steps = INSERT * np.arange(width)
    left = np.arange(width) - low
    rest, system = [np.where(left < 0, FAR, INSERT * left)], [np.full(width, FAR)]
    for initial, penalty in reversed(turns):
        left = left + 1
        after, later = (np.append(table[-1][1:], FAR) for table in (rest, system))
        role = np.where(left % 2 == 0, "u", "a")
        match = np.where(left > 0, rest[-1] + np.where(role == initial, 0, REROLE) + penalty, FAR)
        best = np.where(left < 0, FAR, np.minimum(after + DELETE, match))
        rest.append(np.minimum(np.minimum.accumulate(best - steps) + steps, FAR))
        kept = np.where(left >= 2, after + penalty, FAR) if initial == "s" else FAR
        system.append(np.minimum(np.minimum(later + DELETE, kept), FAR))
    return rest[::-1], system[::-1], low


def _backtrace(facts: str, turns: list[tuple[str, int]], tables: tuple[list[np.ndarray], list[np.ndarray], int], left: int, system: bool) -> str:
    """The first audit in the alphabet among the cheapest ones with ``left`` roles."""
    rest, waiting, low = tables
    cost = lambda table, i, r: table[i][k] if 0 <= (k := r - len(turns) + i + low) < len(table[i]) else FAR
    audit, at, i = [], 0, 0
    while at < len(facts) or left:
        if at < len(facts) and facts[at] == "-":
            audit.append("D")
            at += 1
            continue
        table = waiting if system else rest
        if at < len(facts) and cost(table, i, left) == cost(table, i + 1, left) + DELETE:
            audit.append("D")
        elif system:
            audit.append("K")
            system = False
        elif at == len(facts) or (left and cost(rest, i, left) == cost(rest, i, left - 1) + INSERT):
            audit.append("I")
            left -= 1
            continue
        else:
            audit.append("K" if turns[i][0] == "ua"[left % 2] else "R")
            left -= 1
        at, i = at + 1, i + 1
    return "".join(audit)


def align(facts: str) -> tuple[int, str]:
    """Cost and audit of the best repair.

    A turn is given as its role's initial, in upper case if its text is
    unfinished, or as ``-`` if it must go; ``?`` and ``!`` stand for other roles.
    """
    turns = [(f.lower(), UNFINISHED * (f.isupper() or f == "!")) for f in facts if f != "-"]
    budget = 8
    while True:
        tables = _tables(turns, budget)
        left = np.arange(len(tables[0][0])) + len(turns) - tables[2]
        costs = np.where((left >= 0) & (left % 2 == 0), np.stack([tables[0][0], tables[1][0]]), FAR)
        best = int(costs.min())
        if best <= budget:
            break
        budget *= 2
    audits = (_backtrace(facts, turns, tables, int(left[k]), bool(system)) for system, k in zip(*np.nonzero(costs == best)))
    return best + DELETE * facts.count("-"), min(audits)


_align_short = lru_cache(1 << 15)(align)


def repaired(rows: list[tuple[str, str]], audit: str) -> Iterator[str]:
    """The turns that the edits of ``audit`` leave or add, as ``role:text``."""
    following, expected = iter(rows), "u"
    for edit in audit:
        role, text = (ROLES[expected], "") if edit == "I" else next(following)
        if edit == "D":
            continue
        role = ROLES[expected] if edit == "R" else role
        expected = "a" if role[0] == "u" else "u"
        yield f"{role}:{text}"


def judge(turns: list[int | None], rows: list[tuple[str, str]]) -> tuple:
    """What is wrong with one conversation, and its best repair."""
    seen, facts = set(), []
    count = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            count[fault] += 1
        known = role[:1] in ("s", "u", "a")
        facts.append("-" if fault in ("blank", "duplicate") else (role[0] if known else "?") if not fault else role[0].upper() if known else "!")
    initials = [role[:1] for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = (_align_short if len(facts) <= SHORT else align)("".join(facts))
    digest = hashlib.sha256()
    for k, turn in enumerate(repaired(rows, audit)):
        digest.update(("\n" * (k > 0) + turn).encode("utf-8", "surrogatepass"))
    return gaps, *count.values(), illegal, cost, audit, digest.hexdigest()


def repair(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation in ``turns`` (``conv_id, turn, role, text``) or ``ids`` (``conv_id``).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault; ``illegal`` counts neighbours
    whose roles must not follow each other.  ``cost`` and ``audit`` describe the
    cheapest repair, and ``repaired_sha256`` is the hash of the repaired turns.

    Turns go by number, nulls first, then by role and text.  A null role or text
    counts as one space, and rows with a null id form one conversation.  Ids
    without turns get zeros, an empty audit and the hash of an empty text.  A
    conversation is read by one task, since its hash covers it in order.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    if ids is not None:
        rows = rows.unionByName(ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RESULT.split(", ")]
        pack = lambda found: pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], schema)
        schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])
        found = []
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, group in groupby(each, key=lambda row: row[0]):
            own = [row for row in group if row[2] is not None]
            found.append((conv_id, *judge([row[1] for row in own], [row[2:] for row in own])))
            if len(found) == REPORTED:
                yield pack(found)
                found = []
        yield pack(found)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(judged, RESULT)
