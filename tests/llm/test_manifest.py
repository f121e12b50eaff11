import hashlib

import pytest
from pyspark.sql import functions as F

from riskloom.llm import manifest
from riskloom.llm.common import set_up

SCHEMA = "doc_id long, lang string, text string, tree string, at int"
ODD = [(None, None, None, "x", 1), (3, "de", "", "x", 1), (3, "de", "", "x", 1), (3, "de", "b", None, 2), (1, "", "é|:", "x", None)]
ROWS = ODD + [(i, "en", f"text {i}", None, None) for i in range(40, 0, -1)]


def combined(*nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def leaf(row):
    return combined(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row[:3]))


def levels(nodes):
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([combined(*made[-1][i : i + 2]) for i in range(0, len(made[-1]), 2)])
    return made


def brute_force(rows):
    """Leaf, subroot, root and digest of the siblings for every row."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = [levels([x[2] for x in sorted(groups[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    found = []
    for group, tree in enumerate(trees):
        for i, own in enumerate(tree[0]):
            path = [(i, level) for level in tree[:-1]] + [(group, level) for level in top[:-1]]
            depth = [*range(len(tree) - 1), *range(len(top) - 1)]
            siblings = [level[(at >> d) ^ 1] for (at, level), d in zip(path, depth) if (at >> d) ^ 1 < len(level)]
            found.append((own, tree[-1][0], top[-1][0], combined(*siblings)))
    return sorted(found)


@pytest.mark.parametrize("height", [1, 2, 12])
@pytest.mark.parametrize("n", [1, 2, len(ROWS)])
def test_equals_brute_force(spark, monkeypatch, height, n):
    monkeypatch.setattr(manifest, "LEVELS", height)
    set_up(spark)
    df = spark.createDataFrame(ROWS[:n], SCHEMA).withColumn("size", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    made = manifest.manifest(df, "lang", "doc_id", "size")
    rows = made.select("size", "subroot", "root", manifest.proof_digest(), manifest.folded("size"), manifest.folded(F.sha2("text", 256))).collect()
    assert sorted(tuple(r)[:4] for r in rows) == brute_force(ROWS[:n])
    assert all(r[4] == r["root"] and r[5] != r["root"] for r in rows)


def test_empty_table(spark):
    set_up(spark)
    df = spark.createDataFrame([], SCHEMA).withColumn("digest", F.sha2("text", 256))
    assert manifest.manifest(df, "lang", "doc_id", "digest").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 21])
def test_places_in_the_log(n):
    nodes = levels([combined(str(i)) for i in range(n)])
    log = manifest.completion_log(nodes[0], len(nodes) - 1)
    assert len(log) == sum(map(len, nodes))
    assert all(log[manifest.place(level, i, n)] == x for level, row in enumerate(nodes) for i, x in enumerate(row))
