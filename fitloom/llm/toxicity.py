"""Toxicity by multiple-instance learning.

A document is a bag of sentences.  Each sentence has a probability from a
logistic model over its words; the document's probability is their noisy-or,
``1 - prod(1 - p)``.  Training sees document labels only, yet the fitted model
points at the sentences that make a document toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
PREFIX = 5
MEMO = 500_000


@dataclass(frozen=True)
class SentenceModel:
    """Weights of words and of first letters (``^abcde``), and the bias of the sentence classifier."""

    weights: dict[str, float]
    bias: float


def word_features(word: str) -> tuple[str, str]:
    """A word and its first letters, which tie inflected forms together."""
    return word, "^" + word[:PREFIX]


class SentenceScorer(dict):
    """Word weights by word, worked out when a word is first seen."""

    def __init__(self, model: SentenceModel):
        super().__init__()
        self.w, self.bias = model.weights, model.bias

    def __missing__(self, word: str) -> float:
        value = sum(self.w.get(f, 0.0) for f in word_features(word))
        if len(self) >= MEMO:
            self.clear()
        self[word] = value
        return value

    def evidence(self, text: str | None) -> tuple[float, str | None]:
        """Noisy-or evidence ``-log(1 - P)`` of a text, and the sentence that adds most to it.

        Sentences without a weighted word add nothing, so a long harmless
        text scores like a short one.
        """
        text = text or ""
        if not any(map(self.__getitem__, set(WORD.findall(text.lower())))):
            return 0.0, None
        total, top, worst = 0.0, 0.0, None
        for sentence in SENTENCE.split(text):
            weights = [v for v in map(self.__getitem__, set(WORD.findall(sentence.lower()))) if v]
            if weights:
                e = float(np.logaddexp(0.0, self.bias + sum(weights)))
                total += e
                if e > top:
                    top, worst = e, sentence
        return total, worst


def _bags(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Feature names; then the features in sentences, the sentence of each, the document of each sentence."""
    features, sentence_of, doc_of, known, ids = [], [], [], {}, {}
    for d, text in enumerate(texts):
        for sentence in SENTENCE.split(text or ""):
            for w in (words := set(WORD.findall(sentence.lower()))):
                pair = known.get(w)
                if pair is None:
                    pair = known[w] = [ids.setdefault(f, len(ids)) for f in word_features(w)]
                features += pair
            sentence_of += [len(doc_of)] * (2 * len(words))
            doc_of.append(d)
    return list(ids), np.array(features, np.int64), np.array(sentence_of, np.int64), np.array(doc_of, np.int64)


def telling_features(feature: np.ndarray, doc: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Mask of the features over-represented among positive documents (chi-squared at least ``least``)."""
    pairs = np.unique(feature * len(y) + doc)
    f, label = pairs // len(y), y[pairs % len(y)]
    n, k = np.bincount(f), np.bincount(f, label)
    share = y.mean()
    expected = n * share * (1 - share) * (1 - n / len(y)) + 1e-9
    return (n >= 2) & (k > n * share) & ((k - n * share) ** 2 / expected >= least)


def fit_noisy_or(texts: list[str], labels: np.ndarray, epochs: int = 300,
                 step: float = 0.2, penalty: float = 1e-4, least: float = 12.0) -> SentenceModel:
    """Fit sentence weights to document labels by AdaGrad on the noisy-or likelihood.

    Only features that tell the labels apart get a weight, and no word speaks
    for harmlessness, so padding cannot hide an offending sentence.  Without both
    labels there is nothing to learn; the model then scores every text 0.
    """
    y, b = np.asarray(labels, float), -1.0
    if not len(y) or y.min() == y.max():
        return SentenceModel({}, b)
    names, feature, sentence, doc = _bags(texts)
    if not names:
        return SentenceModel({}, b)
    keep = telling_features(feature, doc[sentence], y, least)[feature]
    used, feature = np.unique(feature[keep], return_inverse=True)
    bags, sentence = np.unique(sentence[keep], return_inverse=True)
    doc = doc[bags]
    v, seen, seen_b = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for _ in range(epochs):
        z = b + np.bincount(sentence, v[feature], len(doc))
        level = np.bincount(doc, np.logaddexp(0, z), len(y))
        slope = np.where(y == 1, -1 / np.expm1(np.clip(level, 1e-3, 50)), 1.0) / len(y)
        g = slope[doc] / (1 + np.exp(-z))
        gv = np.bincount(feature, g[sentence], len(used)) + penalty * v / len(y)
        gb = g.sum()
        seen, seen_b = seen + gv * gv, seen_b + gb * gb
        v = np.maximum(v - step * gv / np.sqrt(seen), 0)
        b -= step * gb / np.sqrt(seen_b)
    return SentenceModel({names[i]: float(x) for i, x in zip(used, v, strict=True) if x >= 0.5}, float(b))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 10_000,
          label: str = "toxic") -> SentenceModel:
    """Fit the model on labelled documents, inside one task.

    ``labels`` holds ``doc_id`` and a 0/1 column; a document labelled twice
    counts as 1 if any label says so, null labels are left out.  At most about
    ``max_documents`` labelled documents are used, chosen by a hash of their
    id; the driver receives only the weights of the words that tell the
    labels apart.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("_y")))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The chosen labels are bounded by max_documents, so they fit a broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "_y")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "_y": []}), *batches])
        rows = rows.fillna({"text": ""}).sort_values(["text", "_y"])
        model = fit_noisy_or(rows["text"].tolist(), rows["_y"].to_numpy(float))
        yield pd.DataFrame({"f": [list(model.weights)], "w": [list(model.weights.values())], "b": [model.bias]})

    got = sample.repartition(1).mapInPandas(fit, "f array<string>, w array<double>, b double").first()
    if got is None:  # no labelled document at all
        return SentenceModel({}, -1.0)
    return SentenceModel(dict(zip(got["f"], got["w"], strict=True)), got["b"])


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Columns of ``docs`` plus ``toxicity`` (0 to 1) and ``worst_sentence``.

    Every whole text is scored.  Null and empty texts hold no sentence: they
    score 0 and have no worst sentence.  Columns of these names in ``docs``
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity", "worst_sentence")

    @F.pandas_udf("p double, s string")
    def rate(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = SentenceScorer(shared.value)
        for batch in texts:
            found = [scorer.evidence(t) for t in batch]
            yield pd.DataFrame({"p": [-np.expm1(-e) for e, _ in found], "s": [s for _, s in found]})

    packed = kept.select(F.struct("*").alias("row"), rate("text").alias("r"))
    return packed.select("row.*", F.col("r.p").alias("toxicity"), F.col("r.s").alias("worst_sentence"))


def offending_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """One row per sentence whose own probability reaches ``threshold``: ``doc_id, position, sentence, p``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = SentenceScorer(shared.value)
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                for i, s in enumerate(SENTENCE.split(text or "")):
                    p = -np.expm1(-scorer.evidence(s)[0])
                    if p >= threshold:
                        out.append((doc, i, s, float(p)))
            yield pd.DataFrame(out, columns=["doc_id", "position", "sentence", "p"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(locate, f"doc_id {kind}, position int, sentence string, p double")
