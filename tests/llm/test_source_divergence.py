import re
from collections import Counter

import numpy as np
import pytest
from fitloom.llm import source_divergence

SCHEMA = "doc_id long, lang string, source string, text string, term string"


def expected(rows, least, top):
    """All sums taken term by term over dense counts."""
    groups, in_docs = {}, {}
    for _, lang, source, text, _ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in terms]
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        in_docs.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in in_docs[lang].items() if n >= least]
        total = sum(sources.values(), Counter())

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 1000000000 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(total)
        for s in sources:
            pair = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            term = [(q[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"{a}{b}" for a in ("Tea", "fox", "über", "ÉTÉ", "i", "日本") for b in ("", "s", "ox", "-x", "7up")])
    made = []
    for i in range(600):
        source = [None, "s1", "s2", "s3", "s4", "src"][min(i % 9, 5)]
        chosen = rng.choice(vocabulary[: 6 + 4 * (i % 7)], rng.integers(0, 30))
        made.append((i, ["en", "fr", None][i % 3], source, " ".join(chosen), "mine"))
    return made + [(None, "de", "s1", "zu selten", None), (1, "de", "s2", None, None), (1, "de", "s3", "", None)]


@pytest.mark.parametrize("block", [10, 2_000_000])
def test_equals_dense_sums(spark, rows, block, monkeypatch):
    monkeypatch.setattr(source_divergence, "ROWS", 2)
    got = source_divergence.source_divergence(spark.createDataFrame(rows, SCHEMA), least=30, top=6, block=block)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 30, 6)


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
