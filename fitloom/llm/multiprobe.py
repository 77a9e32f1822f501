"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

A hash puts a vector's projection on a random direction into one of many equal
cells; the cells of several hashes together name a bucket, and several tables
of buckets hold every vector.  A near vector often lies just across the border
of a cell.  So each query visits, besides its own bucket, perturbed ones in the
order of how probably a neighbour lies there, until the tables together hold it
with the probability asked for.  The candidates of all tables are ranked by
their exact distances.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed

TABLES, HASHES = 4, 10
#: Width of a cell in standard deviations of a neighbour's projection.
CELL = 3.0
#: Queries whose true neighbours set the scale of the cells.
SAMPLE = 64
#: Vectors of one bucket, and queries of one bucket, that meet in a task; places that tasks hold on average.
VECTORS, QUERIES, PLACES = 8192, 4096, 30_000


def _projections(x: np.ndarray, radius: float) -> np.ndarray:
    """Place of each vector on every direction, counted in cells: ``(vector, table, hash)``."""
    width = x.shape[1]
    rng = np.random.default_rng([11, width])
    axes = [np.linalg.qr(rng.normal(size=(width, HASHES)))[0] for _ in range(TABLES)]
    cell = CELL * radius / math.sqrt(width)
    return np.stack([x @ a / cell + rng.uniform(size=a.shape[1]) for a in axes], axis=1)


def _codes(cells: np.ndarray, width: int) -> np.ndarray:
    """One number per bucket, from its cells along the last axis and its table along the one before the last."""
    code = np.full(cells.shape[:-1], width, np.uint64) * np.uint64(TABLES)
    code += np.arange(TABLES, dtype=np.uint64).reshape(TABLES, *[1] * (cells.ndim - 3))
    for i in range(cells.shape[-1]):
        code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + cells[..., i].astype(np.int64).view(np.uint64)
    return ((code ^ code >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)).view(np.int64)


def buckets(x: np.ndarray, radius: float) -> np.ndarray:
    """The bucket of each vector in every table."""
    return _codes(np.floor(_projections(x, radius)), x.shape[1])


def probes(x: np.ndarray, radius: float, success: float) -> list[np.ndarray]:
    """Buckets that each query visits, so that a neighbour at ``radius`` is in one of them with probability ``success``."""
    place = _projections(x, radius)
    cells = np.floor(place)
    edge = (cells[..., None] + np.arange(-1, 3) - place[..., None]) * CELL
    below = 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(edge / math.sqrt(2)))
    chance = np.diff(below, axis=-1)  # of the cell before, the own one and the next
    # The best buckets start with the best cells of the first hashes; 2 ** HASHES of them are more than any query needs.
    best, moves = np.ones((*cells.shape[:2], 1)), np.zeros((*cells.shape[:2], 1, 0), np.int8)
    for i in range(cells.shape[2]):
        every = (best[..., None] * chance[:, :, None, i]).reshape(*cells.shape[:2], -1)
        order = np.argsort(-every, axis=-1, kind="stable")[..., : 1 << HASHES]
        best = np.take_along_axis(every, order, -1)
        moves = np.concatenate([np.take_along_axis(moves, order[..., None] // 3, 2), (order[..., None] % 3 - 1).astype(np.int8)], -1)
    wanted = 1 - (1 - success) ** (1 / TABLES)
    visit = np.cumsum(best, -1) - best < wanted
    codes = _codes((cells[:, :, None] + moves), x.shape[1])
    return [np.unique(c[v]) for c, v in zip(codes, visit, strict=True)]


def _stack(vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equal width, with their vectors as one array of doubles."""
    sizes = vectors.str.len().to_numpy()
    for width in np.unique(sizes):
        rows = np.flatnonzero(sizes == width)
        yield rows, np.stack(vectors.iloc[rows]).astype(np.float64)


def _each(column: Column, kind: str, compute) -> Column:
    """``compute``, from a block of vectors to a list of arrays, for every vector of ``column``."""

    @F.pandas_udf(kind)
    def run(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        for rows, x in _stack(vectors):
            for at in range(0, len(rows), 64):
                for row, found in zip(rows[at : at + 64], compute(x[at : at + 64]), strict=True):
                    out[row] = found
        return pd.Series(out)

    return run(column)


def neighbour_radius(points: DataFrame, asked: DataFrame, k: int) -> float:
    """A distance within which nine in ten queries have their ``k`` nearest, from ``SAMPLE`` queries and all ``points``."""
    chosen = [np.array(r.v, np.float64) for r in asked.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(chosen), k + 1), np.inf)
        for batch in batches:
            for _, x in _stack(batch["v"]):
                for i, q in enumerate(chosen):
                    if len(q) == x.shape[1]:
                        best[i] = np.sort(np.append(best[i], ((x - q) ** 2).sum(1)))[: k + 1]
        i, j = np.nonzero(np.isfinite(best))
        yield pd.DataFrame({"i": i, "d": np.sqrt(best[i, j])})

    ranked = points.select("v").mapInPandas(nearest, "i int, d double").withColumn("n", F.expr("row_number() over (partition by i order by d)"))
    far = [r.d for r in ranked.where(F.col("n") <= k + 1).groupBy("i").agg(F.max("d").alias("d")).collect() if r.d]
    return float(np.quantile(far, 0.9)) if far else 1.0


def _rank(own: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of the vectors ``own`` for each query of ``asked``, among those in a bucket that it visits."""
    out = []
    if len(own) and len(asked):
        own = own.sort_values("code", ignore_index=True)
        code, ids = own["code"].to_numpy(), own["id"].to_numpy()
        for rows, x in _stack(own["v"]):
            norms = np.einsum("ij,ij->i", x, x)
            for query, q, visited in zip(asked["asking"], asked["q"], asked["codes"], strict=True):
                q = np.asarray(q, np.float64)
                if len(q) != x.shape[1]:
                    continue
                first, last = np.searchsorted(code[rows], visited), np.searchsorted(code[rows], visited, "right")
                n = last - first
                at = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
                at = at[np.unique(ids[rows[at]], return_index=True)[1]]  # once, whatever the tables that hold it
                if len(at) > k:  # leave out what is surely further away; rounding moves a square by far less than the margin
                    rough = norms[at] - 2 * (x[at] @ q)
                    at = at[rough <= np.partition(rough, k - 1)[k - 1] + 1e-9 * (q @ q + norms[at].max())]
                exact, id_ = np.sqrt(((x[at] - q) ** 2).sum(1)), ids[rows[at]]
                best = np.lexsort([id_, exact])[:k]
                out.append((np.full(len(best), query), id_[best], exact[best]))
    a, b, c = map(np.concatenate, zip(*out, strict=True)) if out else ([], [], [])
    return pd.DataFrame({"asking": np.asarray(a, np.int64), "id": np.asarray(b, np.int64), "score": np.asarray(c, np.float64)})


def _meet(points: DataFrame, asked: DataFrame, places: DataFrame, visits: DataFrame, k: int) -> DataFrame:
    """``asking, id, score``: exact distances of each query's ``k`` nearest among the vectors in buckets that it visits.

    ``places`` has ``id, code`` of all vectors, ``visits`` has ``asking, code``.
    A bucket with too many vectors or queries is cut into parts, and each part
    of the one meets each part of the other.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = places.select("code", one.alias("n"), none.alias("m")).union(visits.select("code", none, one))
    sizes = (both.groupBy("code").agg(F.sum("n").alias("n"), F.sum("m").alias("m")).where("n > 0 and m > 0")
             .selectExpr("code", "n", "m", f"(n - 1) div {VECTORS} + 1 as parts", f"(m - 1) div {QUERIES} + 1 as turns"))
    sizes = checkpointed(sizes)  # stored, so that a join can split a bucket of many rows
    load = sizes.agg(F.coalesce(F.sum(F.expr("n * turns + m * parts")), none)).first()[0]
    task = F.pmod(F.xxhash64("code", "part", "turn"), F.lit(load // PLACES + 1)).alias("task")
    dealt = lambda column, n: F.pmod(F.xxhash64(column), F.col(n))
    every = lambda n: F.explode(F.sequence(none, F.col(n) - 1))
    own = places.join(sizes, "code").withColumn("part", dealt("id", "parts")).withColumn("turn", every("turns"))
    asking = visits.join(sizes, "code").withColumn("turn", dealt("asking", "turns")).withColumn("part", every("parts"))
    own = own.select("id", "code", task).join(points.select("id", "v"), "id")
    asking = asking.groupBy("asking", task).agg(F.collect_list("code").alias("codes")).join(asked.select(F.col("id").alias("asking"), F.col("v").alias("q")), "asking")
    near = (own.groupBy("task").cogroup(asking.groupBy("task"))
            .applyInPandas(lambda a, b: _rank(a, b, k), "asking long, id long, score double"))
    return near.groupBy("asking", "id").agg(F.min("score").alias("score"))


def nearest_neighbours(vectors: DataFrame, query_ids: str, k: int = 10, success: float = 0.93) -> DataFrame:
    """``query_id, rank, vec_id, score``: ``k`` near other vectors of each query by Euclidean distance.

    ``vectors`` has ``vec_id`` and ``embedding``; ``query_ids`` is a condition on
    ``vec_id``.  A true neighbour is found with a probability of about
    ``success``.  A query for which too few are found is compared with all
    vectors, so each has ``k`` rows, or all others if there are fewer.  Ties go
    to the smaller id.  Vectors that are null or zero, or hold a null or
    non-finite component, take no part, nor do rows without an id; of rows
    that share an id the smallest vector counts.  Only vectors of equal length
    are compared.
    """
    usable = (~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .groupBy("vec_id").agg(F.min("embedding").alias("v")))
    rows = checkpointed(rows)
    # Equal vectors are searched as one; besides itself, a query can only need the first k of each.
    copies = checkpointed(rows.withColumn("n", F.expr("row_number() over (partition by v order by vec_id)")).where(F.col("n") <= k + 1)
                          .withColumn("id", F.expr("min(vec_id) over (partition by v)")))
    points = copies.where("n = 1").select("id", "v")
    asking = checkpointed(rows.where(query_ids).join(points, "v").select("vec_id", "id"))
    asked = checkpointed(points.join(asking.select("id").distinct(), "id"))

    radius = neighbour_radius(points, asked, k)
    code = lambda column: F.explode(column).alias("code")
    places = points.select("id", code(_each(F.col("v"), "array<long>", lambda x: buckets(x, radius))))
    visits = checkpointed(asked.select(F.col("id").alias("asking"), code(_each(F.col("v"), "array<long>", lambda x: probes(x, radius, success)))))
    near = checkpointed(_meet(points, asked, places, visits, k + 1))

    # Queries that found less than there is are compared with all vectors of their length.
    there = points.groupBy(F.size("v").alias("size")).agg(F.least(F.count("*"), F.lit(k + 1)).alias("most"))
    found = near.groupBy("asking").agg(F.count("*").alias("found")).withColumnRenamed("asking", "id")
    short = asked.withColumn("size", F.size("v")).join(there, "size").join(found, "id", "left").where("coalesce(found, 0) < most")
    short = checkpointed(short.select("id", "v"))
    if not short.isEmpty():
        blocks = F.lit(points.count() // VECTORS + 1)
        rest = _meet(points, short, points.select("id", F.pmod(F.xxhash64("id"), blocks).alias("code")),
                     short.select(F.col("id").alias("asking"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("code")), k + 1)
        near = near.join(short.select(F.col("id").alias("asking")), "asking", "left_anti").unionByName(rest)

    order = "row_number() over (partition by {} order by score, vec_id)"
    near = near.withColumn("n", F.expr("row_number() over (partition by asking order by score, id)")).where(F.col("n") <= k + 1).drop("n")
    members = near.join(copies.select("id", "vec_id"), "id").withColumn("n", F.expr(order.format("asking"))).where(F.col("n") <= k + 1)
    pairs = (members.select(F.col("asking").alias("id"), "vec_id", "score")
             .join(asking.select("id", F.col("vec_id").alias("query_id")), "id").where("vec_id <> query_id"))
    return pairs.withColumn("rank", F.expr(order.format("query_id"))).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
