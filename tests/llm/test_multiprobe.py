import numpy as np
import pytest
from fitloom.llm import multiprobe

SCHEMA = "vec_id long, embedding array<float>, score string, id long"


def search(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, "mine", 7) for i, v in rows], SCHEMA)
    found = multiprobe.nearest_neighbours(frame, "vec_id % 10 = 0", **options)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    return sorted(map(tuple, found.collect()))


def brute(rows, k):
    x = {i: np.array(v, np.float32).astype(np.float64) for i, v in rows
         if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = []
    for q in sorted(i for i in x if i % 10 == 0):
        near = sorted((float(np.sqrt(((x[i] - x[q]) ** 2).sum())), i) for i in x if i != q and len(x[i]) == len(x[q]))
        out += [(q, r, i, d) for r, (d, i) in enumerate(near[:k], 1)]
    return out


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    x = np.concatenate([rng.normal(size=(1500, 32)), centres[rng.integers(0, 40, 2500)] + 0.2 * rng.normal(size=(2500, 32))])
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    got, want = search(spark, rows), brute(rows, 10)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    near = {(q, i): d for q, _, i, d in want}
    hits = [(q, i, d) for q, _, i, d in got if (q, i) in near]
    assert len(hits) >= 0.9 * len(want)
    assert all(d == pytest.approx(near[q, i], rel=1e-14) for q, i, d in hits)


def test_copies_ties_and_odd_rows(spark):
    """Few rows: every query sees all others, so the result is exact."""
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(0, 45)] + [(100 + i, [float(i % 4), 1.0, -1.0]) for i in range(20)]
    rows += [(200, [0.0, 0.0, 0.0]), (210, None), (220, []), (230, [1.0, None, 2.0]), (240, [1.0, float("nan"), 2.0]),
             (250, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0]), (260, [1.0, 2.0]), (261, [3.0, 2.0]), (270, [5.0])]
    assert search(spark, rows, k=6) == [pytest.approx(r) for r in brute(rows, 6)]


def test_a_bucket_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(multiprobe, "VECTORS", 50)
    monkeypatch.setattr(multiprobe, "QUERIES", 7)
    monkeypatch.setattr(multiprobe, "PLACES", 100)
    rng = np.random.default_rng(2)
    rows = [(i, (1 + 1e-4 * rng.normal(size=4)).tolist()) for i in range(400)] + [(1000 + i, rng.normal(size=4).tolist()) for i in range(300)]
    got, want = search(spark, rows, k=5), brute(rows, 5)
    assert len(got) == len(want) and len({r[:3] for r in got} & {r[:3] for r in want}) >= 0.9 * len(want)


def test_empty_table(spark):
    assert search(spark, []) == []
