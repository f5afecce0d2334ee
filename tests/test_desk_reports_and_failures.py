"""Desk reports and build failures against plain Python over whole tables, and against made-up cases."""

import datetime as dt
import difflib
import json
import os
import random
import re

import numpy as np
import pytest

from pricewell import schemas
from pricewell.operators import failures, runlogs
from pricewell.operators.prices import prices_stage

UP, DOWN = ("rose", "gained", "climbed"), ("fell", "slipped", "dropped")
MONTHS = "January February March April May June July August September October November December".split()


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def wording(text, results):
    values = []
    for result in results:
        lines = [line.split(" | ") for line in result.split("\n")]
        if {"ticker", "ret_5d"} <= set(lines[0]):
            t, m = lines[0].index("ticker"), lines[0].index("ret_5d")
            values += [(c[t], float(c[m])) for c in lines[1:] if len(c) > max(t, m) and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", c[m])]
    every, found = [v for _, v in values], []
    for match in re.finditer(r"(?<=\S) (rose|gained|climbed|fell|slipped|dropped|led|was the biggest gainer|was the biggest loser)\b", text, re.I):
        subject = re.search(r"\S+$", text[:match.start()])[0]
        own, phrase = [v for t, v in values if t == subject], match[1].lower()
        holds = (any(v > 0 for v in own) if phrase in UP else any(v < 0 for v in own) if phrase in DOWN
                 else any(v == (min if phrase.endswith("loser") else max)(every) for v in own))
        found.append((match.start() - len(subject), subject, phrase, "not_found" if not own else "supported" if holds else "contradicted"))
    return found


def closes(text):
    date = r"(\d{4}-\d\d-\d\d|(?:" + "|".join(MONTHS) + r") \d{1,2}, \d{4})(?!\d)"
    for m in re.finditer(r"(?<=\S) closed at \$(\d(?:,?\d)*(?:\.\d+)?) on " + date, text, re.I):
        ticker = re.search(r"\S+$", text[:m.start()])[0]
        try:
            day = dt.date.fromisoformat(m[2]) if m[2][0].isdigit() else dt.datetime.strptime(m[2].title(), "%B %d, %Y").date()
        except ValueError:
            continue
        yield m.start() - len(ticker), ticker, m[1].replace(",", ""), day


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        above = row[:]
        for j, y in enumerate(b):
            row[j + 1] = above[j] + 1 if x == y else max(above[j + 1], row[j])
    return row[-1]


def run(name, results, nodes, at="2026-01-01"):
    """A made-up run log: results as (id, status, message), nodes as id: (type, needed ids)."""
    manifest = {i: {"resource_type": kind, "depends_on": {"nodes": needs}} for i, (kind, needs) in nodes.items()}
    return (name, json.dumps({"metadata": {"generated_at": at}, "results": [{"unique_id": i, "status": s, "message": m} for i, s, m in results]}), json.dumps({"nodes": manifest}))


def test_reach_over_shared_paths_and_loops(spark):
    nodes = {"a": ("model", []), "b": ("model", ["a"]), "c": ("model", ["a", "b"]), "d": ("model", ["b", "c", "e"]), "e": ("model", ["d"]),
             "t": ("test", ["a"]), "u": ("model", ["t"]), "v": ("test", []), "w": (None, ["e"])}
    logs = [run("1", [("a", "error", None), ("a", "error", None), ("t", "FAIL", None), ("d", "Runtime Error", None), ("v", "fail", None), ("b", "success", None)], nodes),
            ("2", None, "{}"), ("3", "{\"results\": [{\"unique_id\": \"a\", \"status\": \"fail\"}]}", None)]
    found = runlogs.failure_reach(spark.createDataFrame(logs, schemas.RUN_ARTIFACTS)).collect()
    from_a = {("b", 1), ("c", 1), ("d", 2), ("e", 3), ("w", 4)}
    expected = {("1", f, *r) for f in "at" for r in from_a} | {("1", "d", "e", 1), ("1", "d", "w", 2)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def groups(messages):
    """Groups of messages linked by chains, by comparing all pairs."""
    left, found = [tuple(m.split(" ")) for m in messages], []
    while left:
        group, front = [], [left.pop()]
        while front:
            a = front.pop()
            group.append(" ".join(a))
            near = [b for b in left if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= len(a) // 4]
            left = [b for b in left if b not in near]
            front += near
        found.append(frozenset(group))
    return set(found)


def test_failure_kinds(spark):
    logs = [run("1", [("a", "error", "Error in  model ab (x/ab.sql) line 7"), ("b", "fail", "Got 3 results"), ("b", "fail", " "), ("c", "error", None)], {}, "2026-01-02"),
            run("2", [("a", "error", "Error in model cd (x/ab.sql) line 12"), ("b", "fail", "Got 17 results"), ("d", "warn", "Got 1 results")], {}, "2026-01-01"),
            run("3", [("a", "error", "Error in model cd (x/cd.sql) line 12"), ("b", "fail", "got 17 results")], {}, None)]
    found = failures.failure_kinds(spark.createDataFrame(logs, schemas.RUN_ARTIFACTS))
    assert sorted(map(tuple, found.collect())) == [
        ("Error in model * * line *", 3, 3, 1, "2026-01-01", "2026-01-02"), ("Got * results", 2, 2, 1, "2026-01-01", "2026-01-02"), ("got * results", 1, 1, 1, None, None)]
    assert failures.failure_kinds(spark.createDataFrame([], schemas.RUN_ARTIFACTS)).count() == 0
