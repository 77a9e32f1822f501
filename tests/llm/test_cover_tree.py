"""Dual-tree search against brute force, on made-up vectors."""

import math
import tracemalloc

import numpy as np
import pytest

from fitloom.llm import cover_tree


@pytest.mark.parametrize("clusters", [0, 12])
def test_exact_top_k(spark, monkeypatch, clusters):
    monkeypatch.setattr(cover_tree, "BLOCK", 300)
    monkeypatch.setattr(cover_tree, "ASKED", 40)
    rng = np.random.default_rng(clusters)
    x = rng.normal(size=(900, 8))
    if clusters:
        x = 4 * rng.normal(size=(clusters, 8))[rng.integers(clusters, size=900)] + 0.02 * x
    x[100:400] = x[100]  # many ties
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x.astype(np.float32).astype(float))]
    odd = [(None, [1.0] * 8, 0), (2000, None, 0), (2010, [None] + [1.0] * 7, 0), (2020, [math.nan] * 8, 0), (2030, [math.inf] * 8, 0), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    got = {}
    for r in cover_tree.top_inner_products(table, "vec_id % 10 = 0", k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(1024 * x.astype(np.float32).astype(float)).astype(np.int64)
    for q in range(0, 900, 10):
        s = whole @ whole[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-s[i], i))[:7]
        assert got.pop(q) == [(n + 1, i, int(s[i])) for n, i in enumerate(best)]
    assert not got
    assert cover_tree.top_inner_products(table.limit(0), "true").count() == 0
    assert cover_tree.top_inner_products(table.where("vec_id < 3"), "vec_id = 0").count() == 2


def test_tree_covers_its_points():
    x = np.concatenate([np.random.default_rng(1).normal(size=(60, 4)) * 0.01 + 10 * c for c in np.eye(4)])

    def check(node):
        assert np.sqrt(((x[node.rows] - node.centre) ** 2).sum(1)).max() <= node.radius + 1e-9
        assert not node.children or sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
        return 1 + sum(map(check, node.children))

    assert check(cover_tree.cover_tree(x, np.arange(len(x)))) >= 5


def test_groups_do_not_grow_with_the_queries(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "BLOCK", 500)
    monkeypatch.setattr(cover_tree, "ASKED", 100)
    points, asked = cover_tree.block_pairs(spark.range(2000).withColumnRenamed("id", "vec_id"), "vec_id % 2 = 0")
    for rows, most, times in ((points, 500, 10), (asked, 100, 4)):
        sizes = [r["count"] for r in rows.groupBy("part", "block").count().collect()]
        assert len(sizes) == 40 and max(sizes) < 1.5 * most
        assert rows.groupBy("vec_id").count().where(f"count <> {times}").count() == 0


def test_memory_of_an_undivided_pair_is_limited():
    x = np.floor(1024 * np.random.default_rng(5).normal(size=(4000, 64)))
    tracemalloc.start()
    cover_tree.dual_search(x, np.arange(len(x)), x, 10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6  # all scores at once are 128 MB
