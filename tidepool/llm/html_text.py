"""Main text of web pages, found by agreement among the pages of a host.

The pages of a host share a template, so the article sits in the same place of
each. Every page scores its containers, named by their path of generalised
tags and classes (digits become ``#``), and votes for the best one. Spark counts
the votes by host, and each page is then extracted from the container that its
host agrees on. A page that has no such container uses its own best one.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.staging import join_staged, stage

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

# Elements whose content is not page text.
OPAQUE = {"script", "style", "noscript", "template", "iframe", "object", "svg", "math", "canvas",
          "title", "textarea", "select", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
        "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
          "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
# Page furniture, by element and by a word of the class, id or role.
FURNITURE = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "head"}
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "contentinfo", "complementary", "cookie", "cookies", "consent", "disqus", "footer",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "respond", "search", "share", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "widget"}
COMMENT_WORDS = {"comment", "comments", "disqus", "respond"}
ARTICLE_WORDS = {"article", "content", "entry", "post", "story"}
# An open element of the key is ended by the start of one of the values.
ENDED_BY = {"li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
            "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

# Containers nested deeper count as part of the one at this depth.
MOST_LEVELS = 60


def _describe(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """The generalised name of an element, its naming words, and whether it is
    hidden."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    words = set(re.split(r"[^a-z]+", " ".join(found.get(k, "")
                                              for k in ("class", "id", "role")).lower()))
    kind = ".".join(sorted(re.sub(r"\d+", "#", found.get("class", "")).split()))
    return f"{tag}.{kind}" if kind else tag, words - {""}, (
        "hidden" in found or found.get("aria-hidden", "").lower() == "true")


def blocks(html: str | None) -> list[tuple[str, str, int]]:
    """The page's blocks of text in order: container path, text, and how many
    characters are links. Page furniture is left out. A form, or an element that only a
    word names as furniture, stays if it holds the article: a heading or element of one,
    or a class for one, and most of the page's text. Among reader comments only the
    page's heading or main element is a sign of the article.

    Character references are decoded and white space runs become one space.
    Unclosed tags, comments and elements end with the page.
    """
    found: list[tuple[str, str, int]] = []
    # Tag, path, dropped, article level, and the elements around that a word names as furniture.
    open_tags: list[tuple[str, str, bool, float, tuple[int, ...]]] = []
    named: list[tuple[int, ...]] = []  # those around each block
    holders: set[int] = set()  # those with an article
    comments: set[int] = set()  # those with reader comments
    inside: Counter[str] = Counter()  # open elements by tag
    parts: list[str] = []
    links = 0
    html = html or ""

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            found.append((open_tags[-1][1] if open_tags else "", text, min(links, len(text))))
            named.append(open_tags[-1][4] if open_tags else ())
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text and not (open_tags and open_tags[-1][2]):
            text = unescape(text)
            parts.append(text)
            if inside["a"]:
                links += len(text.strip())

    def close(tag: str) -> None:
        if inside[tag]:
            at = next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag)
            if any(t not in INLINE for t, *_ in open_tags[at:]):
                flush()
            inside.subtract(t for t, *_ in open_tags[at:])
            del open_tags[at:]

    at = 0
    while at < len(html):
        match = TOKEN.search(html, at)
        if not match:
            add(html[at:])
            break
        add(html[at:match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            close(tag)
            continue
        attributes = match[3] or match[6] or ""
        if tag in ("svg", "math") and attributes.endswith("/"):
            continue
        if tag in OPAQUE:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag not in INLINE:
            close("p")
            flush()
            if open_tags and tag in ENDED_BY.get(open_tags[-1][0], ()):
                inside[open_tags.pop()[0]] -= 1
        elif tag in ("br", "img", "wbr"):
            add("" if tag == "wbr" else " ")
        if tag in VOID:
            continue
        name, words, hidden = _describe(tag, attributes)
        _, path, dropped, level, around = open_tags[-1] if open_tags else ("", "", False, 0, ())
        root = tag in ("html", "body", "main", "article")
        own_header = tag == "header" and level > 0
        level += tag in ("main", "article") or bool(words & ARTICLE_WORDS and tag in CONTAINERS)
        dropped = dropped or hidden or not root and not own_header and tag in FURNITURE
        if not root and not own_header and tag not in INLINE and (tag == "form" or words & FURNITURE_WORDS):
            around = (*around, at)
            if words & COMMENT_WORDS:
                comments.add(at)
        if not dropped and around and (
                tag in ("h1", "main") or comments.isdisjoint(around)
                and (tag == "article" and not words & FURNITURE_WORDS
                     or ARTICLE_WORDS & set(name.lower().split(".")[1:]))):
            holders.update(around)
        if tag in CONTAINERS and path.count("/") < MOST_LEVELS:
            path = f"{path}/{name}"
        open_tags.append((tag, path, dropped, level, around))
        inside[tag] += 1
    flush()
    sizes: Counter[int] = Counter()
    for (_, text, linked), elements in zip(found, named, strict=True):
        sizes.update(dict.fromkeys(elements, len(text) - linked))
    total = sum(len(text) - linked for _, text, linked in found)
    kept = {e for e in holders if 2 * sizes[e] > total}
    return [block for block, elements in zip(found, named, strict=True) if kept.issuperset(elements)]


def text_sizes(found: list[tuple[str, str, int]]) -> Counter[str]:
    """Characters outside links in each container path of a page."""
    own: Counter[str] = Counter()
    for path, block, links in found:
        own[path] += len(block) - links
    text: Counter[str] = Counter()
    for path, size in own.items():
        steps = path.split("/")
        for depth in range(2, len(steps) + 1):
            text["/".join(steps[:depth])] += size
    return text


def names_article(path: str) -> bool:
    step = path.rpartition("/")[2]
    return (re.match("(article|main)([.]|$)", step) is not None
            or bool(ARTICLE_WORDS & set(re.split("[^a-z]+", step))))


def scores(found: list[tuple[str, str, int]]) -> dict[str, float]:
    """A score for each container path of a page: its share of the page's text
    outside links, more for elements that name an article, and a little more
    for each level of depth, so that a container with nearly all of the text
    beats the one around it."""
    text = text_sizes(found)
    total = max(text.values(), default=0)
    if not total:
        return {}
    return {path: size / total + 0.3 * names_article(path) + 0.1 * path.count("/")
            for path, size in text.items()}


def whole_article(found: list[tuple[str, str, int]], path: str) -> str:
    """The outermost container around ``path`` that names an article, if it has text
    that ``path`` lacks, such as a headline or lead; else ``path``."""
    text, steps = text_sizes(found), path.split("/")
    around = ("/".join(steps[:depth]) for depth in range(2, len(steps)))
    return next((p for p in around if names_article(p) and text[p] > text[path]), path)


def best_container(found: list[tuple[str, str, int]]) -> str | None:
    """The path with the highest score, or the article around it; of equals the last
    in alphabetical order. None for a page without text."""
    own = scores(found)
    return whole_article(found, max(own, key=lambda p: (own[p], p))) if own else None


def text_below(html: str | None, agreed: str | None) -> str:
    """The blocks below the agreed container, or below the page's own best one
    where the page lacks it, one to a line."""
    found = blocks(html)
    inside = lambda root: [b for path, b, _ in found if path == root or path.startswith(f"{root}/")]
    chosen = inside(agreed) and inside(whole_article(found, agreed)) if agreed else []
    if not chosen:
        best = best_container(found)
        chosen = inside(best) if best else [b for _, b, _ in found]
    return "\n".join(chosen)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null and for text without one."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))


def agreed_containers(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``host, container``: the path with the most votes; of equals the last in
    alphabetical order. Hosts without text have no row."""
    def vote(htmls: pd.Series) -> pd.Series:
        return pd.Series([best_container(blocks(h)) for h in htmls], dtype=object)

    votes = F.pandas_udf(vote, "string").asNondeterministic()
    return (pages.select(host_of(F.col(url)).alias("host"), votes(F.col(html)).alias("path"))
            .where("path is not null")
            .groupBy("host", "path").count()
            .groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("container")))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html",
                      column: str = "text") -> DataFrame:
    """``pages`` with the main text of each page; a column of that name is
    replaced. Null, empty and textless pages give an empty text. Repeated pages
    vote and are extracted each."""
    def extract(htmls: pd.Series, agreed: pd.Series) -> pd.Series:
        return pd.Series([text_below(h, a) for h, a in zip(htmls, agreed, strict=True)],
                         dtype=object)

    containers = stage(agreed_containers(pages, url, html).toDF("_host", "_container"))
    placed = join_staged(pages.withColumn("_page_host", host_of(F.col(url))), containers,
                         F.col("_page_host") == F.col("_host"))
    extracted = F.pandas_udf(extract, "string")
    return (placed.withColumn(column, extracted(F.col(html), F.col("_container")))
            .drop("_page_host", "_host", "_container"))
