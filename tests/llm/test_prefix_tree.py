import random
from collections import defaultdict
from hashlib import sha256

import pytest

from streamtally.llm import places, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth string, digest string"
BRANCHES = "conv_id long, base_id long, shared int"


def plain_tree(turns: list[tuple], branches: list[tuple]) -> list[tuple]:
    """Every conversation put together in full, and every prefix compared as text."""
    own = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(rows)] for c, rows in own.items()}
    whole = dict(own)
    for conv_id, base, shared in branches:
        if conv_id in own:
            whole[conv_id] = own.get(base, [])[:shared] + own[conv_id][shared:]
    members = defaultdict(list)
    for conv_id in sorted(whole):
        for depth in range(len(whole[conv_id]) + 1):
            members[tuple(whole[conv_id][:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in members:
        if prefix:
            children[prefix[:-1]] += 1
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1]) if prefix else 0
    found = []
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(prefix))
        found.append((convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs),
                      children[prefix], leaves[prefix], saved[prefix], sha256(ends.encode()).hexdigest()))
    return found


def compare(spark, turns: list[tuple], branches: list[tuple]) -> None:
    table = spark.createDataFrame([(*t, "own", "own") for t in turns], TURNS)
    found = prefix_tree.prefix_tree(table, spark.createDataFrame(branches, BRANCHES)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_tree(turns, branches)))


def test_matches_comparing_whole_conversations(spark):
    # Chat turns made up for this test.
    draw = random.Random(11)
    turns = [(conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["hi", "é", "", None, "no " * 9]))
             for conv in range(120) for turn in range(draw.randrange(1, 7))]
    turns += [(500, None, "user", "first"), (500, 3, "user", "b"), (500, 3, "user", "a"), (500, 3, "user", "a"),
              (None, 0, "user", "no conversation"), (501, 0, "user", "long " * 50_000), (502, 0, "us", "erhi"),
              (503, 0, "user", "hi")]
    branches = [(c, c - c % 10, c % 5) for c in range(0, 120, 2)] + [(500, 999, 2), (501, 0, 4), (777, 0, 1)]
    compare(spark, turns, branches)


def test_blocks_of_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(places, "BLOCK", 8)
    draw = random.Random(12)
    turns = [(conv, turn, "user", "same" if turn < 30 else draw.choice("ab"))
             for conv in range(6) for turn in range(50)]
    compare(spark, turns, [(4, 5, 20), (3, 3, 10)])


def test_many_equal_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "IDS_PER_PART", 7)
    compare(spark, [(conv, turn, "user", "same") for conv in range(95, 305) for turn in (0, 1)], [])


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS), spark.createDataFrame([], BRANCHES)).count() == 0


def test_equal_fingerprints_of_different_turns_fail(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_turn_hashes", lambda digest: [prefix_tree.F.lit(1).cast("long")] * 2)
    turns = spark.createDataFrame([(1, 0, "user", "a", "", ""), (2, 0, "user", "b", "", "")], TURNS)
    with pytest.raises(ValueError):
        prefix_tree.prefix_tree(turns, spark.createDataFrame([], BRANCHES))
