"""Exact top-k inner products by dual-tree search over cover trees.

Vectors and queries are dealt to blocks of limited size; each pair of blocks meets
in a group of its own, so no group grows with the table.  There, queries and vectors each form a cover tree: a node's points lie within its
radius of its centre, and sibling centres lie further apart than that.  The best
score possible between two nodes follows from their centres and radii, so node
pairs that cannot reach the worst kth score of the query group are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors of a block, and the fewest points per child for which a node is divided.
BLOCK, CHILD = 8192, 16
#: Queries of a block, and how many of them are scored at once.
ASKED, AT_ONCE = 4096, 256


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``, divided among ``children`` unless it is a leaf."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def cover_tree(x: np.ndarray, rows: np.ndarray) -> Node:
    """Cover tree over ``x[rows]``; a child's radius is at most half its parent's.

    Where points are spread so evenly that children would hold fewer than
    ``CHILD`` points on average, the node stays a leaf.
    """
    centre = x[rows[0]]
    radius = float(np.sqrt(((x[rows] - centre) ** 2).sum(1).max()))
    node = Node(rows, centre, radius)
    if radius == 0 or len(rows) < 2 * CHILD:
        return node
    left, groups = rows, []
    while len(left):
        if len(groups) * CHILD > len(rows):
            return node
        near = ((x[left] - x[left[0]]) ** 2).sum(1) <= (radius / 2) ** 2
        groups.append(left[near])
        left = left[~near]
    node.children = [cover_tree(x, g) for g in groups]
    return node


def dual_search(queries: np.ndarray, own: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows and scores of each query's ``k`` best points, as keys ``score * len(x) - row``, best first.

    Ties go to the smaller row.  ``own`` is the row that a query itself has in
    ``x``, or -1; it takes no part.  Missing places hold the smallest integer.
    """
    n, none = len(x), np.iinfo(np.int64).min
    best = np.full((len(queries), k), none)
    norm = lambda v: float(np.sqrt((v * v).sum()))

    def bound(q: Node, r: Node) -> float:
        return float(q.centre @ r.centre) + norm(q.centre) * r.radius + norm(r.centre) * q.radius + q.radius * r.radius

    def visit(q: Node, r: Node) -> None:
        worst = int(best[q.rows, -1].min())
        if worst != none and (math.floor(bound(q, r) + 1e-3) + 1) * n <= worst:
            return
        if r.children and (not q.children or r.radius >= q.radius):
            for child in sorted(r.children, key=lambda c: -bound(q, c)):
                visit(q, child)
        elif q.children:
            for child in q.children:
                visit(child, r)
        else:
            for at in range(0, len(q.rows), AT_ONCE):
                rows = q.rows[at : at + AT_ONCE]
                keys = (queries[rows] @ x[r.rows].T).astype(np.int64) * n - r.rows
                keys[own[rows][:, None] == r.rows] = none
                both = np.concatenate([best[rows], keys], axis=1)
                best[rows] = -np.sort(-np.partition(both, both.shape[1] - k, axis=1)[:, -k:], axis=1)

    if len(queries) and n:
        visit(cover_tree(queries, np.arange(len(queries))), cover_tree(x, np.arange(n)))
    return best


def block_pairs(points: DataFrame, query_ids: str) -> tuple[DataFrame, DataFrame]:
    """``points`` and the queries among them, each row once for every pair (``part``, ``block``) that it takes part in.

    ``part`` counts the blocks of queries, ``block`` those of vectors.
    """
    asked = points.where(query_ids)
    blocks, parts = (-(-rows.count() // most) or 1 for rows, most in ((points, BLOCK), (asked, ASKED)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    return (points.withColumn("block", dealt(blocks)).withColumn("part", every(parts)),
            asked.withColumn("part", dealt(parts)).withColumn("block", every(blocks)))


def top_inner_products(vectors: DataFrame, query_ids: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``query_ids`` is a condition on
    ``vec_id``.  Components become ``floor(scale * x)`` and scores are exact
    integers (below 2^49).  Ties go to the smaller id.  Vectors that are null,
    or hold a null or non-finite component, take no part, nor do rows without
    an id.  Of rows that share an id the smallest vector counts.  Only vectors
    of equal length are compared.
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    points = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
              .groupBy("vec_id").agg(F.min(whole).alias("v")).withColumn("size", F.size("v")))
    dealt, asked = block_pairs(points, query_ids)

    def search(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(queries):
            own = own.sort_values("vec_id", ignore_index=True)
            ids, asking = own["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            at = np.minimum(np.searchsorted(ids, asking), len(ids) - 1)
            keys = dual_search(np.stack(queries["v"]), np.where(ids[at] == asking, at, -1), np.stack(own["v"]), k)
            query, place = np.nonzero(keys != np.iinfo(np.int64).min)
            score = -(-keys[query, place] // len(ids))
            found.append((asking[query], ids[score * len(ids) - keys[query, place]], score))
        a, b, c = found[0] if found else ([], [], [])
        return pd.DataFrame({"query_id": a, "vec_id": b, "score": c}, dtype="int64")

    near = (dealt.groupBy("part", "block", "size").cogroup(asked.groupBy("part", "block", "size"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    return near.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")
                           ).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")

