import random

from riskloom.llm.common import set_up
from riskloom.operators.components import connected_components


def test_chains_stars_and_repeated_links(spark):
    set_up(spark)
    chain = list(range(100, 160))
    random.Random(1).shuffle(chain)
    links = [*zip(chain, chain[1:]), *((7, i) for i in range(8, 40)), (3, 3), (2, 1), (1, 2), (1, 2)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {2: 1} | {i: 7 for i in range(8, 40)} | {i: 100 for i in range(101, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
