"""Main text of web pages by the maximum-scoring run of words and tags.

Articles are long runs of words with few tags; menus, link lists and notices are
the reverse.  Each word therefore scores above zero and each tag below it, by
how often they occur inside and outside the articles of pages that mark theirs
(the labelled pages), and one pass over a page finds the contiguous region with
the highest sum.  The region grows to the element that holds it, unless that is
the whole page, and parts that say themselves that they are no article text -
forms, adverts, comments and the like - are left out.
"""

from __future__ import annotations

import re
from html import unescape
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.corpus import read_table

# A comment, declaration or tag; attribute values may hold ">" if a quote stands right behind the "=".
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*))|([^\s=/"']+)""")

# Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that stand in a line of text; all others begin and end a block.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
# Elements whose content is not markup.
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements that are never article text, and those that are not unless an article holds them.
_NEVER = set("script style textarea title iframe noembed noframes noscript template head nav footer aside form button "
             "select option dialog menu svg canvas object audio video map".split())
_NEVER_OUTSIDE = {"header"}
_ARTICLE = {"article", "main"}
# Elements that may hold a whole article.
_HOLDERS = _ARTICLE | {"section", "div", "td", "body"}
# An open element of the first kind ends where one of the second begins.
_ENDED_BY = {
    "p": set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
             "ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
}
# Words in class, id or role that name what is no article text.
_ASIDE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "complementary contentinfo cookie cookies consent dialog disqus footer gdpr masthead menu modal nav navbar "
                   "navigation newsletter notice notices popup promo promoted promotion recommended related replies search "
                   "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that only say which part of the page such an element is.
_PART_WORDS = set("area bar bottom box button buttons center container content form group header holder icon icons inner item items "
                  "left link links list main message outer page panel post posts right row section site slot stories text title top "
                  "unit wrap wrapper".split())


class Block(NamedTuple):
    text: str
    tags: list[str]         # start and end tags since the block before
    path: tuple[int, ...]   # numbers of the open elements that may hold an article
    words: int
    linked: int             # words inside links
    article: bool           # inside an element that marks the article


def _set_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _NEVER or tag in _NEVER_OUTSIDE and not in_article:
        return True
    if not attributes.strip() or tag in ("html", "body"):
        return False
    found = {(m[1] or m[5]).lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" \
            or re.search(r"display\s*:\s*none", found.get("style", ""), re.I):
        return True
    names = f"{found.get('class', '')} {found.get('id', '')} {found.get('role', '')}".split()
    if tag in _ARTICLE:  # its classes often list what else the page has
        return any(name.lower() in ("comment", "comments") for name in names)
    parts = [{part.lower() for part in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)} for name in names]
    return any(p & _ASIDE_WORDS and p <= _ASIDE_WORDS | _PART_WORDS for p in parts)     # "share-box", but not "share-price"


def page_blocks(html: str) -> tuple[list[Block], dict[int, str]]:
    """The page's text blocks in order, without parts set aside, and the tag of each numbered element.

    An end tag closes the innermost element of its name; one that has none is
    ignored.  References are decoded and white space in a block becomes one space.
    """
    blocks: list[Block] = []
    holders: dict[int, str] = {}
    stack: list[tuple[str, int, bool]] = []     # tag, number, set aside
    text: list[str] = []
    tags: list[str] = []
    counts = [0, 0]
    aside = links = articles = number = at = 0

    def end_block() -> None:
        nonlocal text, tags, counts
        joined = " ".join("".join(text).split())
        if joined:
            path = tuple(n for tag, n, _ in stack if tag in _HOLDERS)
            blocks.append(Block(joined, tags, path, joined.count(" ") + 1, counts[1], articles > 0))
            tags = []
        text, counts = [], [0, 0]

    def add(piece: str) -> None:
        if piece and not aside:
            piece = unescape(piece)
            text.append(piece)
            counts[1] += len(piece.split()) if links else 0

    def close(depth: int) -> None:
        nonlocal aside, links, articles
        while len(stack) > depth:
            tag, _, was_aside = stack.pop()
            aside -= was_aside
            links -= tag == "a"
            articles -= tag in _ARTICLE

    while found := _MARKUP.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if tag not in _INLINE:
            end_block()
        if not aside:
            tags.append(tag)
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if stack and tag in _ENDED_BY.get(stack[-1][0], ()):
            close(len(stack) - 1)
        if tag in _VOID or found[3].endswith("/") and tag not in _RAW and tag in ("svg", "path"):
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        number += 1
        set_aside = _set_aside(tag, found[3], articles > 0)
        stack.append((tag, number, set_aside))
        aside += set_aside
        links += tag == "a"
        articles += tag in _ARTICLE
        if tag in _HOLDERS:
            holders[number] = tag
    add(html[at:])
    end_block()
    return blocks, holders


def best_region(scores: list[float]) -> tuple[int, int]:
    """First and last position of the contiguous run with the highest sum."""
    best, region, total, start = float("-inf"), (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, (start, k)
    return region


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The page's article as one line of text; empty for a page without any."""
    blocks, holders = page_blocks(html or "")
    if not blocks:
        return ""
    word, link, other = weights["word"], weights["linked word"], weights["other tag"]
    # the tags that lead up to a block count before its words; a run may begin between them
    scores = [s for b in blocks for s in (sum(weights.get(t, other) for t in b.tags), (b.words - b.linked) * word + b.linked * link)]
    first, last = (k // 2 for k in best_region(scores))
    shared = [a for a, b in zip(blocks[first].path, blocks[last].path) if a == b]
    marked = [n for n in shared if holders[n] in _ARTICLE]
    if marked:
        return " ".join(b.text for b in blocks if marked[-1] in b.path)
    whole_page = not shared or holders[shared[-1]] == "body"
    return " ".join(b.text for k, b in enumerate(blocks)
                    if first <= k <= last or not whole_page and shared[-1] in b.path and 2 * b.linked <= b.words)


def learn_weights(pages: DataFrame, about_pages: int = 5000) -> dict[str, float]:
    """Scores of words and tags, from pages that mark their article.

    A token's score is the logarithm of its share of all tokens inside articles
    over its share outside, kept above zero for words and below it for tags.
    About ``about_pages`` marked pages, chosen by a hash of their id, take part;
    there are only as many different tokens as HTML has tags.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("page_id", "html")
    share = min(1.0, about_pages / max(1, pages.count()))
    chosen = marked.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    known = sorted(_INLINE | _NEVER | _HOLDERS | set("h1 h2 h3 h4 h5 h6 p ul ol li table tr th br img hr pre blockquote".split()))

    def tokens(batches):
        for batch in batches:
            found: dict[tuple[str, bool], int] = {}
            for html in batch["html"]:
                inside = False
                for m in re.finditer(r"<(/?)([a-zA-Z][^\s/>]*)[^>]*>|[^\s<]+", html):
                    tag = (m[2] or "").lower()
                    key = ("word" if not tag else tag if tag in known else "other tag", inside)
                    found[key] = found.get(key, 0) + 1
                    inside = not m[1] if tag in _ARTICLE else inside
            yield pd.DataFrame([(t, i, n) for (t, i), n in found.items()], columns=["token", "inside", "n"])

    rows = chosen.mapInPandas(tokens, "token string, inside boolean, n long").groupBy("token", "inside").agg(F.sum("n")).collect()
    counts = {(token, inside): n for token, inside, n in rows}
    totals = {side: sum(n for (_, i), n in counts.items() if i == side) + 1 for side in (True, False)}

    def ratio(token: str) -> float:
        return log((counts.get((token, True), 0) + 1) / totals[True]) - log((counts.get((token, False), 0) + 1) / totals[False])

    word = max(ratio("word"), 0.1)
    weights = {tag: min(ratio(tag), -word) for tag in [*known, "other tag"]}
    return weights | {"word": word, "linked word": -word}


def extract_pages(pages: DataFrame) -> DataFrame:
    """pages(page_id, url, html) -> (page_id, url, text, n_chars), one row per page.

    The whole html counts; NULL is an empty page.  ``n_chars`` is the number of
    code points.  Repeated rows give equal results.
    """
    weights = learn_weights(pages)

    def texts(batches):
        for batch in batches:
            found = [main_text(html, weights) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": found, "n_chars": list(map(len, found))})

    # ids travel as text: pandas would round large numbers in a column that has a NULL
    return (pages.select(F.col("page_id").cast("string").alias("page_id"), "url", "html")
            .mapInPandas(texts, "page_id string, url string, text string, n_chars long").withColumn("page_id", F.col("page_id").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text."""
    return extract_pages(read_table(spark, data_dir, "pages"))
