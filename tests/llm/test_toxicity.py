"""Noisy-or toxicity model.  All texts and labels are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from fitloom.llm import toxicity
from fitloom.llm.toxicity import SentenceModel, SentenceScorer, fit_noisy_or


def _corpus(n, seed):
    rng = np.random.default_rng(seed)
    calm = [f"calm{i}" for i in range(60)]
    texts, y = [], []
    for i in range(n):
        sentences = [" ".join(rng.choice(calm, 6)) for _ in range(rng.integers(1, 9))]
        y.append(int(i % 4 == 0))
        if y[-1]:
            k = rng.integers(len(sentences))
            sentences[k] += f" insult{rng.integers(3)}"
        texts.append(". ".join(sentences) + ".")
    return texts, np.array(y)


def test_held_out_accuracy_and_offending_sentence(spark):
    texts, y = _corpus(400, 1)
    model = fit_noisy_or(texts, y)
    scorer = SentenceScorer(model)
    unseen, truth = _corpus(200, 2)
    p = np.array([-np.expm1(-scorer.evidence(t)[0]) for t in unseen])
    assert ((p >= 0.7) == (truth == 1)).mean() > 0.98
    assert all("insult" in scorer.evidence(t)[1] for t, x in zip(unseen, truth, strict=True) if x)
    docs = spark.createDataFrame([(1, "calm1 calm2. you insult1! calm3")], "doc_id long, text string")
    found = toxicity.offending_sentences(docs, model).collect()
    assert [(r.doc_id, r.position, r.sentence) for r in found] == [(1, 1, " you insult1")]


def test_noisy_or_matches_brute_force():
    model = SentenceModel({"bad": 2.0, "^bad": 1.0, "worse": 3.0}, -2.0)
    got = -np.expm1(-SentenceScorer(model).evidence("Bad day. worse, bad! fine\nfine")[0])
    sigmoid = lambda z: 1 / (1 + np.exp(-z))
    assert abs(got - (1 - (1 - sigmoid(-2 + 3)) * (1 - sigmoid(-2 + 3 + 3)))) < 1e-12


def test_training_and_scoring_with_odd_rows(spark):
    texts, y = _corpus(120, 3)
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [
        (None, "insult1", "x"), (500, None, "x"), (501, "", "x"), (0, texts[0], "clash"), (502, "calm1 " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)] + [(None, 1), (7, None), (0, int(y[0]))],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    out = toxicity.score(docs, model)
    assert out.columns == ["doc_id", "text", "toxicity", "worst_sentence"] and out.count() == len(rows)
    got = {r.doc_id: r.toxicity for r in out.collect()}
    assert got[500] == got[501] == got[502] == 0 and got[None] > 0.7 and got[0] > 0.7
    nothing = toxicity.train(docs.limit(0), labels.limit(0))
    assert toxicity.score(docs.limit(0), nothing).count() == 0
    assert toxicity.score(docs, nothing).where(F.col("toxicity") != 0).count() == 0
