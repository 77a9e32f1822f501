"""Repeated sentence spans against brute force, on texts made up for the tests."""

import random

from fitloom.llm.sentence_spans import PIECE, drop_repeated_spans


def _slow(rows, least):
    """Remove, document by document, pieces under any span seen before; spans compared as word lists."""
    seen, out = set(), []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0))
    texts = dict.fromkeys(range(len(rows)))
    for i in order:
        text = rows[i][1]
        if text is None:
            continue
        pieces = PIECE.findall(text)
        assert "".join(pieces) == text
        full = [k for k, p in enumerate(pieces) if p.split()]
        words = [pieces[k].lower().split() for k in full]
        spans = set()
        for a in range(len(full)):
            for b in range(a + 2, len(full) + 1):
                n = sum(map(len, words[a:b]))
                if n >= least and (b == a + 2 or n - len(words[b - 1]) < least or n - len(words[a]) < least):
                    spans.add((a, b))
        gone = set()
        for a, b in sorted(spans):
            key = tuple(w for x in words[a:b] for w in x)
            if key in seen:
                gone |= set(range(full[a], full[b - 1] + 1))
            seen.add(key)
        texts[i] = "".join(p for k, p in enumerate(pieces) if k not in gone)
    return [texts[i] for i in range(len(rows))]


def test_matches_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["alpha", "beta", "gamma", "delta", "Epsilon", "zeta", "éta"]) + str(rng.randint(0, 40))
    sentence = lambda: " ".join(word() for _ in range(rng.randint(1, 12))) + rng.choice([". ", "! ", ".\n", "?  ", "\n"])
    passages = ["".join(sentence() for _ in range(8)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [sentence() for _ in range(rng.randint(0, 10))]
        for _ in range(rng.randint(0, 2)):
            parts.insert(rng.randint(0, len(parts)), rng.choice(passages))
        rows.append((i, "".join(parts), "x"))
    rows += [(90, "", "x"), (91, None, "x"), (92, "... !\n", "x"), (93, "again and again. " * 300, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, h string").repartition(5)
    out = drop_repeated_spans(docs, min_words=10)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {r[0]: t for r, t in zip(rows, _slow(rows, 10), strict=True)}


def test_a_single_shared_sentence_stays(spark):
    shared = " ".join(f"w{i}" for i in range(25)) + "."
    rows = [(i, f"Number {i} begins so. {shared} Number {i} ends.") for i in range(3)]
    assert sorted(map(tuple, drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == rows


def test_first_stays_and_copies_share_their_fate(spark):
    passage = " ".join(f"w{i}" for i in range(30)) + ". " + " ".join(f"v{i}" for i in range(25)) + "."
    rows = [(7, "Own start. " + passage, 9), (2, passage + " Own end.", 9), (7, "Own start. " + passage, 9), (None, passage, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = sorted((r.doc_id or 99, r.text, r.n_chars) for r in drop_repeated_spans(docs).collect())
    assert got == [(2, rows[1][1], len(rows[1][1])), (7, "Own start. ", 11), (7, "Own start. ", 11), (99, "", 0)]
    assert drop_repeated_spans(docs.limit(0)).count() == 0
