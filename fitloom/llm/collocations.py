"""Recurring phrases by sampling with a negative border, and how firmly their words belong together.

A sample of the documents proposes phrases.  A pass over the whole corpus then
counts them together with their negative border: every phrase that is not
proposed although its parts are.  Where a border phrase turns out to be
frequent, longer phrases around it may have been overlooked, and a further pass
counts these, however long they grow.  That closes the search: any phrase left
out has a part that was counted and is not frequent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fitloom.llm.common import checkpointed

LONGEST = 4
#: Words that a task holds at once.
CHUNK = 1_500_000
#: Proposed phrases are marked in a bitmap of this many bits, whatever their number.
#: Phrases that share a bit are counted without need, which changes no result.
BITS = 26
#: Stands for the end of a piece; this byte is never part of UTF-8.
END = b"\xff"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_UPPER + b"\t" + _ENDS, _UPPER.lower() + b" " + END * len(_ENDS))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """Words of a text with A-Z in lower case; ``END`` stands wherever a piece ends."""
    return text.encode().translate(_PLAIN).replace(END, b" \xff ").split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _numbered(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word (0 for ``END``), and by number its text and its hash."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    number[END]  # the first
    code = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    return code, np.array([w.decode("utf-8", "replace") for w in number], object), _hashes(list(number))


def tally(lang: str, words: list[bytes], proposed: np.ndarray | None) -> Iterator[pd.DataFrame]:
    """Phrases of up to ``LONGEST`` words whose parts are all ``proposed``, with their counts.

    Without ``proposed`` all phrases count.  The empty phrase comes with the
    number of all words.
    """
    code, names, own = _numbered(words)
    text, hashes = names, _hashes([lang.encode()])[0] * _STEP + own
    counts = np.bincount(code, minlength=len(names))
    yield pd.DataFrame({"lang": lang, "phrase": np.append(text[1:], ""), "f": np.append(counts[1:], len(code) - counts[0])})
    gram = code  # by place: number of the phrase that begins there
    known = np.arange(len(names)) > 0
    if proposed is not None:
        known &= _marked(proposed, hashes)
    for n in range(2, LONGEST + 1):
        fine = np.append(known, False)[gram]
        at = np.flatnonzero(fine[:-1] & fine[1:])
        if not len(at):
            return
        pair, back, counts = np.unique(gram[at] << 32 | code[at + n - 1], return_inverse=True, return_counts=True)
        head, tail = pair >> 32, pair & 0xFFFFFFFF
        text, hashes = text[head] + " " + names[tail], hashes[head] * _STEP + own[tail]
        yield pd.DataFrame({"lang": lang, "phrase": text, "f": counts})
        gram = np.full(len(fine) - 1, -1, np.int64)
        gram[at] = back
        known = np.ones(len(pair), bool) if proposed is None else _marked(proposed, hashes)


def tally_around(lang: str, words: list[bytes], proposed: np.ndarray, found: np.ndarray) -> Iterator[pd.DataFrame]:
    """Phrases that :func:`tally` left out although each of their parts may be frequent, with their counts.

    A part may be if it is ``proposed``, was ``found`` frequent in the border,
    or is itself counted here.
    """
    code, names, own = _numbered(words)
    hashes = _hashes([lang.encode()])[0] * _STEP + own[code]
    known = (code > 0) & _marked(proposed, hashes)
    maybe = known | (code > 0) & _marked(found, hashes)
    for n in range(2, LONGEST + 1):
        counted, maybe = known[:-1] & known[1:], maybe[:-1] & maybe[1:]
        new = maybe & ~counted
        if len(at := np.flatnonzero(new)):
            text = names[code[at]]
            for i in range(1, n):
                text = text + " " + names[code[at + i]]
            number, text = pd.factorize(text)
            yield pd.DataFrame({"lang": lang, "phrase": text, "f": np.bincount(number)})
        hashes = hashes[:-1] * _STEP + own[code[n - 1 :]]
        known = counted & _marked(proposed, hashes)
        maybe &= new | known | _marked(found, hashes)


def phrase_counts(texts: DataFrame, proposed: Broadcast | None = None, found: Broadcast | None = None) -> DataFrame:
    """``lang, phrase, f`` over all of ``texts`` (``lang, text``), for the phrases that :func:`tally` takes.

    With ``found``, for those of :func:`tally_around`.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bitmaps = [b.value for b in (proposed, found) if b] or [None]
        count_words = tally_around if found else tally
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = words_of(text)
                held[lang] += words
                held[lang].append(END)
                size += len(words) + 1
                if size > CHUNK:
                    for key in list(held):
                        yield from count_words(key, held.pop(key), *bitmaps)
                    size = 0
        for key in list(held):
            yield from count_words(key, held.pop(key), *bitmaps)

    return texts.mapInPandas(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


@F.pandas_udf(LongType())
def _slot(langs: pd.Series, phrases: pd.Series) -> pd.Series:
    """Bit that stands for a phrase."""
    out = []
    for lang, phrase in zip(langs, phrases, strict=True):
        h = xxhash.xxh64_intdigest(lang)
        for word in phrase.encode().split(b" "):
            h = h * int(_STEP) + xxhash.xxh64_intdigest(word) & 0xFFFFFFFFFFFFFFFF
        out.append(h >> 64 - BITS)
    return pd.Series(out, dtype="int64")


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """Bitmap of ``phrases``: of one size, whatever their number."""
    slots = phrases.select(_slot("lang", "phrase").alias("s"))
    parts = slots.groupBy(F.expr("s div 32768").alias("part")).agg(F.expr("bitmap_construct_agg(s % 32768)").alias("bits"))
    bitmap = np.zeros(1 << BITS - 3, np.uint8)
    for r in parts.toLocalIterator():
        bitmap[r.part * 4096 : (r.part + 1) * 4096] = np.frombuffer(r.bits, np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, least: int = 30, share: int = 16) -> DataFrame:
    """``lang, phrase, f``: every phrase of up to four words that occurs ``least`` times in its language.

    One document in ``share`` makes up the sample; it bears on the number of
    passes only.  The empty phrase counts all words of a language.  Null
    texts are empty, a null ``lang`` is ``und``.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(share)) == 0)
    proposed = _bitmap(phrase_counts(sample).where((F.col("f") >= max(2, least // share)) & (F.col("phrase") != "")))
    proposed_everywhere = sc.broadcast(proposed)
    every = checkpointed(phrase_counts(texts, proposed_everywhere).where(F.col("f") >= least))
    found = _bitmap(every.where(f"phrase <> '' and size(split(phrase, ' ')) < {LONGEST}")) & ~proposed
    if found.any():
        every = every.union(checkpointed(phrase_counts(texts, proposed_everywhere, sc.broadcast(found)).where(F.col("f") >= least)))
    return every


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to four words.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language; the score is two million times
    ``a / (l + r)``, rounded down.  A phrase is left out if a longer one
    around it occurs at least 80% as often.  Tables without a frequent phrase
    give no rows.
    """
    known = checkpointed(frequent_phrases(docs, least))
    words = F.split("phrase", " ")
    longer = known.withColumn("w", words).where("size(w) > 1")
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    cuts = longer.select("lang", "phrase", F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    sides = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
             .join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # Every phrase of two or more words inside a longer one, with the count of the most frequent longer one.
    inner = F.expr("filter(flatten(transform(sequence(1, size(w) - 1), i -> transform(sequence(2, size(w)), "
                   "s -> if(i + s - 1 <= size(w) and s < size(w), array_join(slice(w, i, s), ' '), null)))), x -> x is not null)")
    around = (longer.where("size(w) > 2").select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("around")))
    kept = scored.join(around, ["lang", "phrase"], "left").where("around is null or 100 * around < 80 * a")
    totals = known.where("phrase = ''").select("lang", F.col("f").alias("n"))
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").alias("score"))
    ranked = rows.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)"))
    return (ranked.where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
