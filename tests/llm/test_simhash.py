import itertools
import os
import random
import re

import pytest
import xxhash

from riskloom.llm import simhash
from riskloom.llm.common import set_up


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(prints, distance):
    root = {x: x for x in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= distance:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {x: find(x) for x in prints}


def test_masks_cover_every_pair_within_the_distance():
    for distance in (1, 2):
        masks = simhash.covering_masks(distance)
        for bits in itertools.combinations(range(64), distance):
            changed = sum(1 << i for i in bits)
            assert any(mask & changed == 0 for mask in masks)
            assert all(mask.bit_count() > 20 for mask in masks)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_connect_exactly_what_all_pairs_connect(spark, distance):
    set_up(spark)
    draw = random.Random(distance)
    prints = set()
    for _ in range(30):
        x = draw.getrandbits(64)
        for _ in range(12):
            prints.add(x)
            for _ in range(draw.choice([1, 2, 2, 3, 4])):
                x ^= 1 << draw.randrange(64)
    df = spark.createDataFrame([(simhash.signed(x),) for x in prints], "bits long")
    found = simhash.connected_components(simhash.fingerprint_links(df, distance)).collect()
    got = {r["node"] % 2**64: r["component"] % 2**64 for r in found}
    groups = lambda roots: sorted(sorted(x for x in prints if roots.get(x, x) == r) for r in {roots.get(x, x) for x in prints})
    assert groups(got) == groups(components(prints, distance))


def test_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text")
    #: Made-up rows: no text, white space only, other spacing and case, a repeated row.
    odd = [(9001, None), (9002, ""), (9003, " \t\x0b"), (9004, "One two"), (9005, "one\n TWO"), (9005, "one\n TWO"), (9006, "É é\x85x")]
    df = docs.unionByName(spark.createDataFrame(odd, docs.schema))
    texts = {r["doc_id"]: r["text"] or "" for r in df.collect()}
    prints = {i: plain_fingerprint(x) for i, x in texts.items()}
    roots = components(set(prints.values()), 2)
    least = {}
    for i, x in sorted(prints.items()):
        least.setdefault(roots[x], i)
    got = simhash.near_duplicates(df).collect()
    assert len(got) == df.count()
    for row in got:
        i = row["doc_id"]
        assert row["fingerprint"] == f"{prints[i]:016x}"
        assert row["component_id"] == least[roots[prints[i]]]
    kept = simhash.drop_near_duplicates(df)
    assert sorted({r["doc_id"] for r in kept.collect()}) == sorted(set(least.values()))


def test_an_empty_table_gives_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
