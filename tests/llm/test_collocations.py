import re
from collections import Counter

import numpy as np
import pytest
from fitloom.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string"


def expected(rows, least, top):
    """The same ranking with plain counters."""
    f, n = {}, Counter()
    for _, lang, text, _ in rows:
        lang = "und" if lang is None else lang
        counts = f.setdefault(lang, Counter())
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                counts.update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
            if any(100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vocabulary = np.array(["red", "Fox", "über", "a\x1cb", "tea", "of", "the", "House,", "end.", "İs", "x\ty", "😀"])
    weights = np.arange(1, 13) / 78
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 40), p=weights)) for _ in range(300)]
    texts += ["new york city hall is far\nnew york"] * 40 + ["", None, "  ", "word " * 3000]
    return [(i, ["en", "fr", None][i % 3], t, "mine") for i, t in enumerate(texts)]


def test_ranking_equals_plain_counts(spark, rows):
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=30, top=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 30, 25)


def test_an_empty_sample_only_costs_passes(spark, rows):
    """With hardly any document in the sample, all phrases are found through the border."""
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = lambda share: sorted(map(tuple, collocations.frequent_phrases(docs, 20, share).collect()))
    few, many = counts(10**9), counts(1)
    assert few == many and len(few) == len(set(few)) > 100


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
