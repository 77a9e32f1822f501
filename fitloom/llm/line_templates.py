"""Removal of recurring lines by a tree of line templates.

Lines are parsed like log messages.  A tree of fixed depth sorts them by number
of tokens and by their first tokens; lines of one leaf differ in their variable
fields only if most of their other fields recur.  A template that recurs in many
documents is boilerplate and is dropped from all but the first of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed, replace_text

DIGIT = re.compile(rb"\d")
WILD = b"<*>"
FIELDS = 8


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data, 42) - (1 << 63)


def _field(data: bytes) -> int:
    """A short hash; fields are compared within one leaf and place only."""
    return xxhash.xxh32_intdigest(data, 42) - (1 << 31)


def _key() -> Column:
    """Names a document in joins; rows that agree in id and text share every decision."""
    return F.xxhash64("doc_id", "text")


def parse_line(line: str, depth: int) -> tuple[int, list[int]] | None:
    """Leaf of a line in the tree, and hashes of its fields; None for a blank line.

    Tokens with a digit are variable from the start.  What follows the first
    ``depth`` tokens is dealt to at most eight fields of neighbouring tokens.
    """
    tokens = line.encode().split()
    if not tokens:
        return None
    if DIGIT.search(line.encode()):
        tokens = [WILD if DIGIT.search(t) else t for t in tokens]
    leaf = _hash(b"%d " % len(tokens) + b" ".join(tokens[:depth]))
    rest = tokens[depth:]
    n = min(FIELDS, len(rest))
    return leaf, [_field(b" ".join(rest[len(rest) * i // n : len(rest) * (i + 1) // n])) for i in range(n)]


def marks(line: str) -> list[int]:
    """Two hashes that tell a line from others and of which a small edit leaves at least one.

    Each is of the longest word in one half of the line, with its neighbours.
    """
    words, found = line.encode().split(), []
    for part in (words[: (len(words) + 1) // 2], words[len(words) // 2 :]):
        sizes = list(map(len, part))
        at = sizes.index(max(sizes))
        found.append(_hash(b" ".join(part[max(0, at - 1) : at + 2])))
    return found


def parse_documents(docs: DataFrame, depth: int) -> DataFrame:
    """One row per distinct line of a document: ``doc_id, k, leaf, fields, line, mark_a, mark_b, size``.

    ``line`` is a hash of the whole line, and ``size`` its length.
    """

    @F.pandas_udf("leaf array<long>, fields array<array<int>>, line array<long>, mark_a array<long>, mark_b array<long>, size array<int>")
    def parse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                lines = [(x, p) for x in dict.fromkeys((text or "").split("\n")) if (p := parse_line(x, depth))]
                found = [marks(x) for x, _ in lines]
                out.append(([p[0] for _, p in lines], [p[1] for _, p in lines], [_hash(x.encode()) for x, _ in lines],
                            [a for a, _ in found], [b for _, b in found], [len(x) for x, _ in lines]))
            yield pd.DataFrame(out, columns=["leaf", "fields", "line", "mark_a", "mark_b", "size"])

    parsed = docs.select("doc_id", _key().alias("k"), parse("text").alias("p"))
    return parsed.select("doc_id", "k", F.explode(F.arrays_zip(
        "p.leaf", "p.fields", "p.line", "p.mark_a", "p.mark_b", "p.size")).alias("x")).select("doc_id", "k", "x.*")


def companies(lines: DataFrame) -> DataFrame:
    """``k, own, first, second``: what tells each document from unrelated ones.

    Lines are ranked by how many lines of the corpus have the same marks, in
    powers of two.  The rarest that make up a tenth of the text, and all more
    common ones, are candidates; the first two in order of rank and hash are
    taken.  Lines shared with other documents are thus passed over for the
    document's own, while copies, with some words or a short line changed,
    agree.  ``first`` is the company of all lines but ``own``, whose company is ``second``.
    """
    each = lines.select("k", "line", "size", F.explode(F.array("mark_a", "mark_b")).alias("mark"))
    often = each.groupBy("mark").agg(F.count("*").alias("n")).where("n > 3")
    level = F.coalesce(F.floor(F.log2("n")), F.lit(1)).cast("int")  # a line has two marks, perhaps equal
    # Dealt out by document once, for both aggregations and the join that follows.
    ranked = (each.join(often, "mark", "left").select("k", "line", "size", level.alias("level"), "mark").repartition("k")
              .groupBy("k", "line").agg(F.max(F.struct("level", "mark")).alias("m"), F.first("size").alias("size")))
    found = ranked.groupBy("k").agg(
        F.sort_array(F.collect_list(F.struct("m.level", "m.mark", "line"))).alias("all"), F.sum("size").alias("whole"),
        F.sort_array(F.collect_list(F.struct("m.level", "size"))).alias("sizes"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("level"))
    step = lambda acc, x: F.struct((acc["n"] + x["size"]).alias("n"), F.when(
        10 * acc["n"] < F.col("whole"), x["level"]).otherwise(acc["level"]).alias("level"))
    # Within an array of one element, the rank is worked out once and not for every line.
    rank = F.array(F.aggregate("sizes", start, step, lambda acc: acc["level"]))
    own = F.get(F.transform(rank, lambda at: F.slice(F.filter("all", lambda x: x["level"] >= at), 1, 2)), F.lit(0))
    picked = found.select("k", own.alias("own"))
    return picked.select("k", F.get("own.line", F.lit(0)).alias("own"), F.get("own.mark", F.lit(0)).alias("first"),
                         F.coalesce(F.get("own.mark", F.lit(1)), F.lit(0)).alias("second"))


def recurring_lines(docs: DataFrame, depth: int = 4, least: int = 10, similarity: float = 0.6) -> DataFrame:
    """``k, line`` of each line to drop.

    A field is fixed in its place if at least ``least`` documents have it
    there, else variable; a line belongs to a template if ``similarity`` of
    its fields, the leading tokens counting as one, are fixed.  A template
    recurs if at least ``least`` documents with different company have it.
    Copies agree in company (see ``companies``) and count once, so they neither make their own text
    boilerplate nor shield a line that unrelated documents share.
    """
    lines = checkpointed(parse_documents(docs, depth))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("leaf")
    company = F.when(F.col("line") == F.col("own"), F.col("second")).otherwise(F.col("first")).alias("company")
    known = checkpointed(lines.join(leaves, "leaf").join(companies(lines), "k")
                         .select("doc_id", "k", "leaf", "fields", "line", company))

    texts = known.groupBy("leaf", "line", "fields").agg(F.count("*").alias("n"))
    fields = texts.select("leaf", "line", "n", F.posexplode_outer("fields").alias("place", "field"))
    fixed = (fields.where("field is not null").groupBy("leaf", "place", "field").agg(F.sum("n").alias("seen"))
             .where(F.col("seen") >= least))
    shaped = (fields.join(fixed, ["leaf", "place", "field"], "left").groupBy("leaf", "line")
              .agg(F.count("field").alias("all"), F.count("seen").alias("same"),
                   F.expr("bit_xor(xxhash64(place, field)) filter (where seen is not null)").alias("template"))
              .where((F.col("same") + 1) >= similarity * (F.col("all") + 1))
              .select("leaf", "line", F.coalesce("template", F.lit(0)).alias("template")))

    found = known.join(shaped, ["leaf", "line"]).select("doc_id", "k", "leaf", "line", "template", "company")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "k")
    recurring = (found.groupBy("leaf", "template", "company").agg(F.min(order).alias("first"))
                 .groupBy("leaf", "template").agg(F.count("*").alias("companies"), F.min("first").alias("first"))
                 .where(F.col("companies") >= least)
                 .select("leaf", "template", F.col("first.k").alias("fk")))
    return found.join(recurring, ["leaf", "template"]).where("k <> fk").select("k", "line")


def drop_recurring_lines(docs: DataFrame, depth: int = 4, least: int = 10, similarity: float = 0.6) -> DataFrame:
    """``docs`` without lines whose template recurs across documents; every row stays.

    The first document (smallest ``doc_id``) with a template keeps its lines.
    Other lines, blank ones included, stay as they are, and ``n_chars``, if
    there, follows the new text.  A text that loses all lines becomes empty; null stays null.
    """
    dropped = (recurring_lines(docs, depth, least, similarity).groupBy("k")
               .agg(F.collect_set("line").alias("drop")))
    marked = docs.select(_key().alias("k"), F.struct("*").alias("row")).join(dropped, "k", "left")
    text = F.col("row.text")
    # xxhash64 is signed; the parser shifts the unsigned hash by 2^63, which flips the top bit.
    kept = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains(
        "drop", F.xxhash64(x).bitwiseXOR(F.lit(-(1 << 63)))))
    return marked.select(*replace_text(marked, F.when(F.col("drop").isNull(), text).otherwise(F.array_join(kept, "\n"))))
