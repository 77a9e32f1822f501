"""SimHash fingerprints and near-duplicate groups against brute force, on made-up texts."""

import numpy as np
import pytest
import xxhash

from fitloom.llm import simhash
from fitloom.llm.components import connected_components


def _slow_fingerprint(text, k=4):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _groups(nodes, pairs):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b  c\td e\x0bf é É", "x " * 5000 + "y"])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) == _slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    base = rng.integers(-(2**63), 2**63 - 1, 40)
    fps = set(base.tolist())
    for _ in range(400):  # chains and dense groups around some of them
        x = int(rng.choice(list(fps)))
        for bit in rng.choice(64, rng.integers(1, 7), replace=False):
            x ^= int(np.array([1 << int(bit)], np.uint64).view(np.int64)[0])
        fps.add(x)
    fps = sorted(fps)
    pairs = [(a, b) for i, a in enumerate(fps) for b in fps[:i] if bin((a ^ b) & (2**64 - 1)).count("1") <= max_bits]
    links = simhash.close_pairs(spark.createDataFrame([(x,) for x in fps], "fp long"), max_bits)
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert {x: got.get(x, x) for x in fps} == _groups(fps, pairs)


def test_components_of_a_long_chain_and_empty(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(60)] + [(7, 7), (100, 101)], "a long, b long")
    got = {r.node: r.root for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 101: 100}
    assert connected_components(chain.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text.replace("word7 ", "other "), "b"), (3, text, "c"), (9, "something else entirely", "d"),
            (9, "something else entirely", "e"), (None, text, "f"), (None, "only here without an id", "g"), (11, None, "h"), (12, "", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    assert bin(simhash.fingerprint(text, 4) ^ simhash.fingerprint(rows[1][1], 4)).count("1") <= 4
    kept = simhash.drop_near_duplicates(docs)
    got = kept.collect()
    assert kept.columns == docs.columns
    assert sorted([(r.doc_id is None, r.doc_id or 0) for r in got]) == [(False, 3), (False, 9), (False, 11), (True, 0)]
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (None, 3), (9, 9), (None, None), (11, 11), (12, 11)}
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
