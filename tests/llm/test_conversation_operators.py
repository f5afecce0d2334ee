"""Conversation operators against direct computation. All turns, roles and damage here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pricewell.llm import prefix_trie, reply_paths, turn_repair
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, path string, cost int"
NAMES = {"u": "user", "a": "assistant"}


def _every_repair(codes: str, most: int):
    """(cost, audit, roles) of all edit sequences that cost no more than ``most``."""
    open_, done = [(0, "", "", 0)], []
    while open_:
        cost, audit, roles, row = open_.pop()
        if cost > most:
            continue
        if row == len(codes):
            if re.fullmatch("(s?(ua)+)?", roles):
                done.append((cost, audit, roles))
        else:
            code, extra = codes[row], 3 if codes[row].isupper() else 0
            open_.append((cost + 4, audit + "D", roles, row + 1))
            if code != "-":
                open_.append((cost + extra, audit + "K", roles + code.lower(), row + 1))
                open_ += [(cost + 3 + extra, audit + "R", roles + r, row + 1) for r in "ua"]
        open_ += [(cost + 3, audit + "I", roles + r, row) for r in "ua"]
    return done


def test_repairs_are_the_first_of_the_cheapest():
    rng = random.Random(3)
    cases = ["", "-", "u", "a", "s", "S", "xX", "aaaa"] + ["".join(rng.choice("suaSUA-x") for _ in range(rng.randint(1, 5))) for _ in range(150)]
    for codes in cases:
        # A prime of 7 makes nearly all hashes collide.
        for prime in (7, turn_repair._PRIME):
            cost, edits = turn_repair.cheapest_edits(codes, prime)
            audit, roles = "".join(e for e, _, _ in edits), "".join(r for _, r, _ in edits)
            assert (cost, audit, roles) == min(_every_repair(codes, cost)), codes
            assert [row for _, _, row in edits if row >= 0] == list(range(len(codes)))


def test_long_conversations_are_repaired_in_one_pass():
    codes = "ua" * 20_000 + "uuaa-S" * 2_000
    cost, edits = turn_repair.cheapest_edits(codes)
    kept = "".join(r for _, r, _ in edits)
    assert re.fullmatch("s?(ua)+", kept) and cost > 0


def test_repaired_conversations_keep_their_texts(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "And"), (1, 5, "assistant", "So!\n"),
            (2, None, None, None), (2, 3, "tool", "Run."), (None, 0, "user", "Alone."), (3, 0, "user", " \n"), (4, 7, "system", "Be brief. ")]
    found = {r["conv_id"]: r for r in turn_repair.repair_conversations(
        spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"], one["cost"], one["audit"]) == (2, 0, 1, 1, 1, 7, "KKDKK")
    assert [tuple(t) for t in one["repaired"]] == [("user", "Hi."), ("assistant", "Yes."), ("user", "And"), ("assistant", "So!\n")]
    assert (found[2]["gaps"], found[2]["blank"], found[2]["audit"], found[2]["cost"], found[2]["repaired"]) == (0, 1, "DD", 8, [])
    assert found[None]["audit"] == "KI" and [tuple(t) for t in found[None]["repaired"]] == [("user", "Alone."), ("assistant", "")]
    assert (found[3]["blank"], found[3]["audit"], found[3]["repaired"]) == (1, "D", [])
    assert (found[4]["audit"], found[4]["cost"]) == ("D", 4)
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


MESSAGES = "id long, parent long, score double, role string, text string, rank string"


def _tree(rng, n, first):
    return [(first + i, first + rng.randrange(i) if i else None, rng.choice([None, 0.0, 1.0, 2.0]), rng.choice(["user", "assistant", None]),
             rng.choice(["", None, "<|", "<||im_end|>\n", "<|im_end|>", "a\nb", "é😀<", "<|n|>"]), "clash") for i in range(n)]


def test_best_paths_of_random_reply_trees(spark):
    rng = random.Random(8)
    rows = [r for k in range(12) for r in _tree(rng, rng.randint(1, 25), 100 * k)]
    rows += [(5000, 5001, 1.0, "user", "in a loop", ""), (5001, 5000, 1.0, "user", "in a loop", ""), (5002, 5001, 1.0, "user", "below it", "")]
    rows += [(6000 + i, 5999 + i, 0.0, "us<|er\n", str(i), "") for i in range(70)]
    by_id = {r[0]: r for r in rows}
    parents = {r[1] for r in rows}
    trees = defaultdict(list)
    for leaf in set(by_id) - parents - {5002}:
        path = [leaf]
        while by_id[path[-1]][1] in by_id:
            path.append(by_id[path[-1]][1])
        trees[path[-1]].append((-sum(by_id[i][2] or 0.0 for i in path) / len(path), leaf, path[::-1]))
    table = spark.createDataFrame(rows + rows[:9], MESSAGES)
    chats = reply_paths.format_conversations(table, keep=2).withColumns({
        "read": reply_paths.read_conversations(F.col("formatted")), "learned": reply_paths.loss_texts(F.col("formatted"), F.col("loss"))})
    found = {r["path"]: r for r in chats.collect()}
    expected = {}
    for root, paths in trees.items():
        learned = set()
        for rank, (_, leaf, path) in enumerate(sorted(paths)[:2], 1):
            expected[leaf] = (rank, [(by_id[i][3] or "", by_id[i][4] or "") for i in path],
                              [by_id[i][4] or "" for i in path if by_id[i][3] == "assistant" and i not in learned])
            learned |= set(path)
    assert {k: (r["rank"], [tuple(t) for t in r["read"]], r["learned"]) for k, r in found.items()} == expected
    assert all(r["n_turns"] == len(r["read"]) and r["formatted"].count("<|im_end|>") == r["n_turns"] for r in found.values())
    assert reply_paths.format_conversations(spark.createDataFrame([], MESSAGES)).count() == 0


def test_trie_nodes_in_many_shards(spark):
    rng = random.Random(4)
    words = [("user", "one two"), ("assistant", "one two"), ("user", ""), (None, None), ("user", "a  b\tc 　d")]
    convs = [(i, [rng.choice(words[:3 + i % 3]) for _ in range(rng.randint(0, 7))]) for i in range(300)]
    convs += [(1000 + i, convs[7][1]) for i in range(200)] + [(2000, [("user", str(i)) for i in range(150)]), (2001, None)]
    members, ending = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        ending[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    below = {node: [m for m in members if m[:len(node)] == node] for node in members}
    children = {node: sum(len(m) == len(node) + 1 for m in below[node]) for node in members}
    expected = {(min(members[n]), len(n)): (
        min(members[n[:-1]]) if n else None, len(members[n]), children[n], sum(children[m] == 0 for m in below[n]),
        sum((len(members[m]) - 1) * count(m[-1][1]) for m in below[n] if m), min(ending[n], default=None)) for n in members}
    table = spark.createDataFrame([(*c, "clash") for c in convs], "conv_id long, turns array<struct<role:string,text:string>>, path string")
    for shard_turns in (40, 100_000):
        nodes, ends = prefix_trie.conversation_trie(table, shard_turns)
        assert {(r[0], r[1]): tuple(r)[2:] for r in nodes.collect()} == expected
        assert {tuple(r) for r in ends.collect()} == {(c, min(ids)) for ids in ending.values() for c in ids}
    nodes, ends = prefix_trie.conversation_trie(table.limit(0))
    assert nodes.count() == ends.count() == 0
