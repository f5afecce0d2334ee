"""Repair of damaged conversations by the cheapest edits, with an audit of each edit.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn. Every turn is kept, given another
role or deleted, and empty turns can be inserted anywhere. Among the cheapest
repairs the one whose audit, the initials of its edits in order, comes first
in ASCII order is taken.

The search goes through the turns once and holds, for each place in the
pattern that the repaired turns can have reached, the best audit so far. Audits
are linked nodes: each holds its last edit and the audit before it, so those
with a common beginning share it. To tell which of two equally cheap audits
comes first, their longest common prefix is found by jumping back over 1, 2,
4, ... edits at a time and comparing rolling hashes. Each hash belongs to one
audit only: a node that meets its hash in use checks that it continues the same
audit by the same edit, and else takes the next free hash.

Only one small code per turn reaches Python; the texts stay in the JVM and are
shuffled once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What each edit costs, and what a truncated turn adds unless it is deleted.
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
FAULTS = ["blank", "duplicate", "truncated"]

#: Places in the pattern: nothing yet, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The places that each role can follow, and the place it leads to.
_BEFORE = {"s": [_START], "u": [_START, _SYSTEM, _ASSISTANT], "a": [_USER]}
_PLACE = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audits:
    """Edit histories as linked nodes that share their beginnings; node 0 is the empty one."""

    def __init__(self, prime: int = _PRIME):
        self.prime = prime
        self.edit, self.role, self.row, self.length, self.hash = [""], [""], [-1], [0], [0]
        self.back: list[list[int]] = [[]]
        self.by_hash = {0: 0}

    def add(self, before: int, edit: str, role: str, row: int) -> int:
        """The node of audit ``before`` followed by ``edit``, which gives turn ``row`` its ``role``."""
        h = (self.hash[before] * _BASE + ord(edit)) % self.prime
        while (known := self.by_hash.get(h)) is not None:
            if self.length[known] and self.back[known][0] == before and self.edit[known] == edit:
                return known
            h += 1
        node = self.by_hash[h] = len(self.edit)
        back = [before]
        while len(self.back[back[-1]]) >= len(back):
            back.append(self.back[back[-1]][len(back) - 1])
        self.edit.append(edit)
        self.role.append(role)
        self.row.append(row)
        self.length.append(self.length[before] + 1)
        self.hash.append(h)
        self.back.append(back)
        return node

    def _cut(self, node: int, length: int) -> int:
        """The audit's first ``length`` edits."""
        extra = self.length[node] - length
        while extra:
            step = extra.bit_length() - 1
            node, extra = self.back[node][step], extra - (1 << step)
        return node

    def first(self, a: int, b: int) -> int:
        """The one of two audits that comes first in ASCII order."""
        common = min(self.length[a], self.length[b])
        x, y = self._cut(a, common), self._cut(b, common)
        if self.hash[x] == self.hash[y]:
            return a if self.length[a] == common else b
        for step in reversed(range(len(self.back[x]))):
            if step < len(self.back[x]) and self.hash[self.back[x][step]] != self.hash[self.back[y][step]]:
                x, y = self.back[x][step], self.back[y][step]
        return a if self.edit[x] < self.edit[y] else b

    def edits(self, node: int) -> list[tuple[str, str, int]]:
        """All edits of an audit in order, each with the role and the turn it concerns."""
        found = []
        while node:
            found.append((self.edit[node], self.role[node], self.row[node]))
            node = self.back[node][0]
        return found[::-1]


def cheapest_edits(codes: str, prime: int = _PRIME) -> tuple[int, list[tuple[str, str, int]]]:
    """Cost and edits (initial, role initial, turn or -1) of the best repair.

    ``codes`` has one character per turn: ``-`` if it must be deleted, else its role's
    initial, in upper case if it is truncated; any other character fits nowhere as it is.
    """
    audits = Audits(prime)
    best: list[tuple[int, int] | None] = [(0, 0), None, None, None]

    def offer(to: list, place: int, before: tuple[int, int] | None, edit: str, role: str, row: int, extra: int = 0) -> None:
        if before is None:
            return
        cost = before[0] + COST[edit] + extra
        held = to[place]
        if held is None or cost <= held[0]:
            node = audits.add(before[1], edit, role, row)
            to[place] = (cost, node if held is None or cost < held[0] else audits.first(held[1], node))

    def insert() -> None:
        # A user turn first, so that an inserted pair is found too; longer chains only cost more.
        for role in "ua":
            for place in _BEFORE[role]:
                offer(best, _PLACE[role], best[place], INSERT, role, -1)

    insert()
    for row, code in enumerate(codes):
        then: list[tuple[int, int] | None] = [None] * 4
        role, extra = code.lower(), TRUNCATED_COST if code.isupper() else 0
        for place in range(4):
            offer(then, place, best[place], DELETE, "", row)
        if code != "-":
            for fit in "sua":
                if fit == role or fit != "s":
                    for place in _BEFORE[fit]:
                        offer(then, _PLACE[fit], best[place], KEEP if fit == role else REROLE, fit, row, extra)
        best = then
        insert()
    ends = [b for b in (best[_START], best[_ASSISTANT]) if b is not None]
    cost = min(c for c, _ in ends)
    nodes = [node for c, node in ends if c == cost]
    return cost, audits.edits(nodes[0] if len(nodes) == 1 else audits.first(*nodes))


def _repairs(codes: pd.Series) -> pd.DataFrame:
    cost, edits = zip(*map(cheapest_edits, codes)) if len(codes) else ((), ())
    return pd.DataFrame({"cost": cost, "edits": [[{"edit": e, "role": r, "row": i} for e, r, i in found] for found in edits]})


def _fault(text: Column, repeat: Column) -> Column:
    """A turn's first fault: no visible character, role and text seen before, no full stop at the end."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(repeat > 1, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are taken by number, null ones first, those with equal numbers by role and text.
    Returns conv_id; ``gaps``, missing turn numbers between the first and the last; counts of ``blank``,
    ``duplicate`` and ``truncated`` turns, each turn counted for its first fault; ``illegal``, neighbours
    whose roles can't follow each other; ``cost``; ``audit``; and ``repaired``, an array of (role, text).
    Blank and duplicate turns are always deleted. Null roles and texts count as one space; only the first
    letter of a role says what it is. Rows that are repeated are duplicates, a null conv_id is a conversation of its own, an
    empty table gives no rows, and other columns are ignored. A conversation is one row of the result and has to fit into one.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    text_or_space = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = (turns.select("conv_id", "turn", text_or_space("role"), text_or_space("text")).repartition("conv_id")
            .withColumns({"at": F.row_number().over(by_turn), "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by_turn))})
            .withColumn("fault", _fault(F.col("text"), F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("at")))))
    initial = F.substring("role", 1, 1)
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(~initial.isin("s", "u", "a"), F.when(F.col("fault").isNull(), "x").otherwise("X"))
            .when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial))
    seen = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in FAULTS],
        F.sort_array(F.collect_list(F.struct("at", initial.alias("initial"), code.alias("code"), "role", "text"))).alias("turns"))
    initials = F.col("turns.initial")
    pairs = F.zip_with(F.slice(initials, F.lit(1), F.size(initials) - 1), F.slice(initials, F.lit(2), F.size(initials)), lambda a, b: F.concat(a, b))
    repaired = F.transform(F.filter("r.edits", lambda e: e["edit"] != DELETE), lambda e: F.struct(
        F.when(e["edit"] == KEEP, F.get("turns", e["row"])["role"]).when(e["role"] == "u", "user").otherwise("assistant").alias("role"),
        F.when(e["row"] >= 0, F.get("turns", e["row"])["text"]).otherwise("").alias("text")))
    repair = F.pandas_udf(_repairs, "cost long, edits array<struct<edit:string,role:string,row:int>>")
    return (seen.withColumn("r", repair(F.array_join("turns.code", "")))
            .select("conv_id", "gaps", *FAULTS, F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                    "r.cost", F.array_join("r.edits.edit", "").alias("audit"), repaired.alias("repaired")))
