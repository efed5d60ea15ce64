"""Main text of web pages by site style trees.

The pages of a host share a template. Merging their element trees gives, for each
place in the template, the contents that pages have there. A place whose contents
hardly vary tells readers nothing: its importance is the entropy of its contents,
from 0 (the same everywhere) to 1 (different on every page). Pages with the same
contents count once, or an article with many copies would pass for template.
Unimportant branches
are removed from each page, along with those that HTML itself marks as being
beside the content: menus, forms, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.operators.joins import bounded_broadcast

# A place is judged if this many pages of its host have it, and this share of them.
LEAST_PAGES = 10
LEAST_SHARE = 0.1
LEAST_IMPORTANCE = 0.3

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select|title|object)"
    r"\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*+>",
    re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that run within a block of text, and those without content.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
             "small span strike strong sub sup time tt u var wbr br img".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements and class words that mark what stands beside the content.
BESIDE = set("nav header footer aside menu button dialog fieldset".split())
BESIDE_WORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header login menu modal nav navbar navigation newsletter notice popup "
    "promo promotion related replies reply search share sharing sidebar signup social sponsored "
    "subscribe toolbar widget".split())
# Readers' answers can be longer than the article, and each can be an article itself.
ANSWERS = set("comment comments replies reply".split())
# Class words that tell what an element has or lacks, not what it is.
AROUND = re.compile(r"(?:^|(?<=[\s_-]))(?:no|has|with|without)[_-]\S*")


class Element(NamedTuple):
    """An open element, and what it and those around it are."""

    place: str
    article: bool
    beside: bool
    marked: tuple[int, ...]  # forms and elements with a class word for asides, numbered
    answer: bool


def _elements(html: str) -> Iterator[tuple[Element, str]]:
    """Each block of text with the element that holds it."""
    stack = [("", Element("", False, False, (), False))]
    held: list[str] = []
    at = 0
    for m in MARKUP.finditer(html):
        held.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in INLINE:
            held.append(" " if tag == "br" else "")
            continue
        if not tag and not m[1]:
            continue
        if text := " ".join(unescape("".join(held)).split()):
            yield stack[-1][1], text
        held = []
        if not tag or tag in EMPTY:
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        # A new block ends an open paragraph; a new item ends the one before it.
        if stack[-1][0] == "p" or stack[-1][0] == tag and tag in ("li", "td", "tr", "dd", "dt"):
            stack.pop()
        names = " ".join(x for n in NAMES.findall(m[4]) for x in n if x).lower()
        words = set(re.split(r"[\s_-]+", AROUND.sub("", names))) & BESIDE_WORDS if names else set()
        if tag in ("html", "body", "main"):
            words = set()
        elif tag == "article":
            words &= ANSWERS
        own = stack[-1][1]
        stack.append((tag, Element(
            f"{own.place}/{tag}" + (f".{names}" if names else ""),
            own.article or tag in ("article", "main"), own.beside or tag in BESIDE,
            (*own.marked, m.start()) if words or tag == "form" else own.marked,
            own.answer or not words.isdisjoint(ANSWERS))))
    if text := " ".join(unescape("".join([*held, html[at:]])).split()):
        yield stack[-1][1], text


def blocks(html: str | None) -> list[tuple[str, bool, bool, str]]:
    """(place, inside an article, beside the content, text) of each block of text.

    A place is the path of open elements with their classes. White space counts
    as one space; blocks without text are left out. A form or an element with a
    class word for asides is a plain container if it holds most of the page's
    text, or of its articles' text if it has any.
    """
    found = list(_elements(html or ""))
    main = [x for x in found if not x[0].beside]
    main = [x for x in main if not x[0].answer] or main
    main = [x for x in main if x[0].article] or main
    sizes: Counter[int] = Counter()
    for element, text in main:
        for marked in element.marked:
            sizes[marked] += len(text)
    most = sum(len(text) for _, text in main) / 2
    return [(x.place, x.article, x.beside or any(sizes[m] <= most for m in x.marked), text)
            for x, text in found]


def main_text(html: str | None, unimportant: set[str]) -> str:
    """The page's blocks without branches that are unimportant or beside the content.

    If the page has an article, only its blocks count.
    """
    own = [(article, text) for place, article, beside, text in blocks(html)
           if not beside and place not in unimportant]
    inside = [text for article, text in own if article]
    return "\n\n".join(inside or [text for _, text in own])


def unimportant_places(pages: DataFrame) -> DataFrame:
    """``host`` and ``places``: the host's places whose contents hardly vary.

    ``pages`` has ``host`` and ``html``.
    """
    @F.pandas_udf("array<struct<place string, content long>>")
    def contents(html: pd.Series) -> pd.Series:
        out = []
        for page in html:
            texts: dict[str, list[str]] = {"": [""]}
            for place, _, beside, text in blocks(page):
                if not beside:
                    texts.setdefault(place, []).append(text)
            hashed = pd.util.hash_array(
                np.array(["\n".join(t) for t in texts.values()], object), categorize=False)
            out.append([{"place": p, "content": h} for p, h in
                        zip(texts, hashed.view("int64").tolist(), strict=True)])
        return pd.Series(out, dtype=object)

    different = pages.select("host", contents("html").alias("nodes")).distinct()
    nodes = different.select("host", F.explode("nodes").alias("node"))
    same = nodes.groupBy("host", "node").agg(F.count("*").alias("n"))
    entropy = (F.log("pages") - F.col("weight") / F.col("pages")) / F.log("pages")
    places = same.groupBy("host", F.col("node.place").alias("place")).agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weight"))
    whole = places.where("place = ''").select("host", F.col("pages").alias("all_pages"))
    return (places.where((F.col("pages") >= LEAST_PAGES) & (F.col("place") != ""))
            .where(entropy < LEAST_IMPORTANCE).join(whole, "host")
            .where(F.col("pages") >= LEAST_SHARE * F.col("all_pages"))
            .groupBy("host").agg(F.collect_set("place").alias("places")))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                      output: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``output``.

    Null and empty pages, and pages without main text, get the empty string.
    Pages without a URL form a host of their own. Repeated rows are kept.
    """
    host = F.coalesce(F.lower(F.regexp_extract(pages[url], r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    places = stored(unimportant_places(pages.select(host.alias("host"), pages[html].alias("html"))))

    @F.pandas_udf("string")
    def extract(html: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, set() if own is None else set(own))
                          for page, own in zip(html, places, strict=True)], dtype=object)

    # A page has few places, so few of a host's can be on a tenth of its pages.
    rows = pages.withColumn("__host", host).join(
        bounded_broadcast(places.select(F.col("host").alias("__host"),
                                        F.col("places").alias("__places"))), "__host", "left")
    return rows.withColumn(output, extract(html, "__places")).drop("__host", "__places")
