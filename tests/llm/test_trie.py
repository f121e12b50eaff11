import hashlib
import random
import re

import pytest

from riskloom.llm import trie
from riskloom.llm.common import set_up

SCHEMA = "conv_id long, turn int, role string, text string, path string"


def brute_force(rows, ids=()):
    turns = {i: [] for i in ids}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(x[2:] for x in sorted(v)) for c, v in turns.items()}
    members = {}
    for c, path in convs.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(c)
    found = []
    for node, inside in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in members) for x in below)
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((min(inside), len(node), parent, len(inside), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


# Chat turns made up for the test.
def made_up():
    pick = random.Random(4)
    rows = [(c, t, pick.choice(["user", None]), pick.choice(["a b", "c", "", None]), "x") for c in range(60) for t in range(pick.randrange(1, 6))]
    rows += [(c, t, "user", f"copied {t}", None) for c in range(100, 140) for t in range(4)]
    return rows + [(None, 1, "user", "nobody's", None), (7, None, "user", "first", None), (7, None, "user", "first", None), (-5, 0, "", "a b\tc", None)]


@pytest.mark.parametrize("container", [2, 10, 10_000])
def test_equals_brute_force(spark, monkeypatch, container):
    monkeypatch.setattr(trie, "CONTAINER", container)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    set_up(spark)
    rows = made_up()
    df, ids = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7,), (900,), (901,)], "conv_id long")
    assert sorted((tuple(r) for r in trie.prefix_trie(df, ids).collect()), key=repr) == brute_force(rows, [7, 900, 901])


def test_no_conversation_and_none_with_a_turn(spark):
    set_up(spark)
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(none).count() == 0
    only = spark.createDataFrame([(3,)], "conv_id long")
    assert [tuple(r) for r in trie.prefix_trie(none, only).collect()] == brute_force([], [3])
