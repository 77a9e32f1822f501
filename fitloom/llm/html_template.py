"""Main text of web pages by deducing the template that the pages of a host share.

A page is a series of tokens: its elements by path, and its text blocks by path
and wording.  Tokens that occur equally often on every page of a host have the
same occurrence vector and form an equivalence class.  Each class is judged by
its own vector, so a host may have several layouts.  Valid classes nest along
the element paths and make up the template.  What the template does not explain
fills its slots; the slots outside menus, notices and the like hold the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br".split())
ASIDE = set("head nav footer aside form script style noscript template menu button select textarea iframe svg "
            "dialog".split())
_ROLES = (r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|cookies?|consent|notice|"
          r"popup|modal|newsletter|subscribe|social|share|related|comments?|disqus|complementary|contentinfo|search)")
#: A class, id or role that marks an element beside the article, as ``site-footer`` and ``comments-area`` do.
#: ``no-sidebar`` or ``has-comments`` describe the page around it.
ROLE = re.compile(rf"(?!(?:no|not|has|have|with|without|show|hide)[_-])(?:{_ROLES}(?:[_-].*)?|.*[_-]{_ROLES})", re.I)
SPACE = re.compile(r"\s+")
#: Templates of up to so many tokens in all (8 bytes each) are sent to every task, and pages stay where they lie.
SENT = 1_000_000
#: A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")


class PageParser(HTMLParser):
    """Text blocks of a page as ``(path, beside the article?, text)``, in page order, and its element paths."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # name, path, beside the article?
        self.blocks: list[tuple[str, bool, str]] = []
        self.paths: Counter[str] = Counter()
        self.text: list[str] = []

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text:
            _, path, beside = next((o for o in reversed(self.open) if o[0] not in INLINE), ("", "", False))
            self.blocks.append((path, beside, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in ("p", "li") and any(o[0] == tag for o in self.open[-4:]):
            self.handle_endtag(tag) if tag == "p" else None  # a new paragraph ends an open one
        _, path, beside = self.open[-1] if self.open else ("", "", False)
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        inside = any(o[0] in ("article", "main") for o in self.open)
        beside = beside or tag in ASIDE or (tag == "header" and not inside) or (
            tag not in ("html", "body", "article", "main") and any(map(ROLE.fullmatch, marks.split())))
        path = f"{path}/{tag}.{marks}" if tag not in INLINE else path
        self.open.append((tag, path, beside))
        if tag not in INLINE:
            self.paths[path] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def parse(html: str | None) -> PageParser:
    page = PageParser()
    page.feed(CUT_TAG.sub("", html or ""))
    page.close()
    page.end_block()
    return page


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def page_tokens(page: PageParser) -> list[dict[str, int]]:
    """Hashed tokens of a page with the element around each, their number and the length of their text.

    Text beside the article is left out, because it is not read anyway.
    """
    texts = Counter((path, text) for path, beside, text in page.blocks if not beside)
    return ([{"token": _hash(p), "parent": _hash(p.rpartition("/")[0]), "n": n, "size": 0} for p, n in page.paths.items()]
            + [{"token": _hash(f"{p}\n{t}"), "parent": _hash(p), "n": n, "size": n * len(t)} for (p, t), n in texts.items()])


def valid_text(tokens: pd.DataFrame, cover: float = 0.9, filled: float = 0.8) -> list[int]:
    """Text tokens of a host that belong to its template.

    ``tokens`` has one row per frequent token: ``token, parent, size`` (length
    of text, 0 for an element), ``pages`` (how many have it), ``vector`` and
    ``room`` (mean length of the text on those pages).

    A class is valid if it holds markup: pages of one layout share elements as
    well as wording, while a text quoted on some pages has a vector of its own.
    A class of text alone nests in the class of the element around it if it
    covers ``cover`` of that element's pages, so a few damaged pages do no harm.
    A valid class leaves slots to fill: where its text makes up more than
    ``filled`` of its pages, they are near copies of one article and keep it.
    """
    rows = list(tokens.itertuples(index=False))
    elements = {t.token: t for t in rows if t.size == 0}
    markup = {t.vector: t for t in elements.values()}
    held = defaultdict(list)
    for text in (t for t in rows if t.size > 0):
        around = elements.get(text.parent)
        if text.vector in markup:
            held[text.vector].append(text)
        elif around is not None and text.pages >= cover * around.pages:
            held[around.vector].append(text)
    return sorted(t.token for vector, texts in held.items()
                  if sum(t.size for t in texts) <= filled * markup[vector].room for t in texts)


def templates(pages: DataFrame, least: int = 10, share: float = 0.1) -> DataFrame:
    """``host`` and the hashes of its template's text tokens; hosts without a template are left out.

    A class counts from ``least`` pages of different content on, if these are
    ``share`` of the host's.  Pages that agree in all text outside menus,
    notices and the like are copies and count as one page.  Occurrence vectors
    are compared by a sum of hashes over (page, count), so no vector is gathered.
    A host has at most 1 / ``share`` times as many frequent tokens as an
    average page, so its classes are judged together.
    """

    @F.pandas_udf("content long, chars long, tokens array<struct<token long, parent long, n int, size int>>")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for html in batch:
                page = parse(html)
                content = [text for _, beside, text in page.blocks if not beside]
                out.append((_hash("\n".join(content)), sum(map(len, content)), page_tokens(page)))
            yield pd.DataFrame(out, columns=["content", "chars", "tokens"])

    def judge(key: tuple, frequent: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [key[0]], "template": [valid_text(frequent)]})

    parsed = pages.select("host", F.xxhash64("url", "html").alias("page"), tokens("html").alias("p"))
    contents = checkpointed(parsed.groupBy("host", F.col("p.content").alias("page"))
                            .agg(F.min_by("p", "page").alias("p")).select("host", "page", "p.chars", "p.tokens"))
    seen = contents.select("host", "page", "chars", F.explode("tokens").alias("t"))
    vectors = seen.groupBy("host", "t.token").agg(
        F.count("*").alias("pages"), F.expr("bit_xor(xxhash64(page, t.n))").alias("vector"), F.avg("chars").alias("room"),
        F.first("t.parent").alias("parent"), F.max("t.size").alias("size")).where(F.col("pages") >= least)
    # The tokens of a large host are dealt to several tasks until only its frequent ones are left.
    parts = 16
    hosts = (contents.groupBy("host").agg(F.count("*").alias("all")).where(F.col("all") >= least)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    frequent = (vectors.withColumn("part", F.pmod("token", F.lit(parts)).cast("int")).join(hosts, ["host", "part"])
                .where(F.col("pages") >= share * F.col("all")))
    return (frequent.select("host", "token", "parent", "size", "pages", "vector", "room").groupBy("host")
            .applyInPandas(judge, "host string, template array<long>").where(F.size("template") > 0))


def main_text(html: str | None, template: set[int]) -> str:
    """Blocks of the article, one per line: text beside it and text of the template left out.

    Where ``article`` or ``main`` elements hold at least half of the text, the
    rest is left out; an ``article`` with less is a teaser and is left out itself.
    """
    slots = [(path, text) for path, beside, text in parse(html).blocks
             if not beside and not (template and _hash(f"{path}\n{text}") in template)]
    for name in ("article", "main"):
        inside = [(path, text) for path, text in slots if f"/{name}." in path]
        outside = [(path, text) for path, text in slots if f"/{name}." not in path]
        if inside and sum(len(text) for _, text in inside) >= sum(len(text) for _, text in outside):
            slots = inside
            break
        if name == "article":
            slots = outside
    return "\n".join(text for _, text in slots)


def extract_text(pages: DataFrame, least: int = 10, share: float = 0.1) -> DataFrame:
    """``page_id, url, text`` of every page; null and empty pages give an empty text.

    Pages without a readable address belong to one nameless host.  Layouts of
    fewer than ``least`` different pages have no template; there only elements decide.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, set() if t is None else set(t.tolist()))
                          for h, t in zip(html, template, strict=True)], dtype=object)

    # Stored first, so that its size is known, and a join by host can split the pages of a large one among tasks.
    shared = checkpointed(templates(named, least, share))
    if (shared.agg(F.sum(F.size("template") + 8)).first()[0] or 0) <= SENT:
        shared = F.broadcast(shared)
    return (named.join(shared, "host", "left")
            .select("page_id", "url", text("html", "template").alias("text")))
