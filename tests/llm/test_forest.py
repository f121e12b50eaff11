import numpy as np

from riskloom.llm import forest
from riskloom.llm.common import set_up

SCHEMA = "vec_id long, embedding array<float>, kept string"


def expected(rows, least=0.9):
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    root = list(range(len(good)))
    for _ in range(len(good)):
        new = [min([root[i], *(root[j] for j in np.flatnonzero(near[i]))]) for i in range(len(good))]
        if new == root:
            break
        root = new
    found = {i: (0, i) for i, _, _ in rows}
    return found | {good[i][0]: (int(near[i].sum()), good[root[i]][0]) for i in range(len(good))}


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    set_up(spark)
    monkeypatch.setattr(forest, "LEAF_ROWS", 40)
    monkeypatch.setattr(forest, "BLOCK_ROWS", 60)
    random = np.random.default_rng(1)
    centres = random.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.15 * random.standard_normal(16)).tolist(), "x") for i in range(300)]
    rows += [(i, random.standard_normal(16).tolist(), "x") for i in range(300, 600)]
    rows += [(i, centres[0].tolist(), "x") for i in range(600, 680)]  # copies
    rows += [(i, (2 * centres[1] + 0.01 * random.standard_normal(16)).tolist(), "x") for i in range(680, 850)]  # one dense group
    rows += [(900, None, "x"), (901, [0.0] * 16, "x"), (902, [None] * 16, "x"), (903, [float("nan")] * 16, "x"), (904, [1.0], "x")]
    got = {r["vec_id"]: r for r in forest.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = expected(rows[:-1]) | {904: (0, 904)}
    assert set(got) == set(want)
    links, found = sum(n for n, _ in want.values()), sum(r["n_links"] for r in got.values())
    assert 0.99 * links <= found <= links
    assert all(got[i]["n_links"] <= want[i][0] for i in want)
    assert np.mean([got[i]["component_id"] == want[i][1] for i in want]) > 0.99
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_empty_and_unusable_tables(spark):
    assert forest.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [tuple(r) for r in forest.near_vectors(spark.createDataFrame([(5, None, "x")], SCHEMA)).collect()] == [(5, 0, 5, True)]


def test_vectors_of_doubles(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 1.0])]
    got = forest.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [(1, 1, 1), (2, 1, 1), (3, 0, 3)]
