"""Main text of web pages, found by the consensus of each host's pages.

Every page names the container that seems to hold its article. Containers are written as paths of
tags and classes without numbers, such as ``html>body>div.post``. The pages of a host vote, and each
page is then extracted again from the containers at the path that won. A page without such a
container, or without a host, follows its own choice.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
left out wherever they stand. An element that is only described by such a word, or a form, stays if it
holds the page's article or most of its unlinked text. Defined results: NULL or empty html gives an empty text; unclosed or
misplaced tags are tolerated; repeated rows are extracted alike; an empty table gives an empty
result; other columns are ignored. Pages of any length are read whole.
"""

from __future__ import annotations

import html as html_entities
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.llm.text import broadcast_if_small
from shoplens.llm.url_rules import url_host
from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.tables import load_table

# Elements that never hold article text.
SKIPPED_TAGS = set("""aside audio button canvas datalist dialog fieldset footer head header
    iframe input label menu nav noscript object option select svg template textarea video""".split())
# Words in a class or id that mark an element as something else than the article.
SKIPPED_WORDS = set("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments commentlist consent cookie cookies discussion disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice notification pagination popup promo promoted promotion related
    replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar
    widget""".split())
# Reader comments go even if they are most of the text; words of the second kind only say what a page has.
COMMENTS = set("comment comments commentlist discussion disqus replies reply respond".split())
STATES = re.compile(r"(?<!\S)(?:has|no|with|without|category|tag)-\S+|\S+-(?:open|closed)(?!\S)")
# On these elements such words describe the page rather than the element.
WHOLE_PAGE_TAGS = {"html", "body", "main"}
INLINE_TAGS = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rp rt
    s samp small span strike strong sub sup time tt u var wbr br img""".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
# Blocks of text, which are parts of a container rather than containers.
TEXT_TAGS = set("""p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody
    tfoot tr td th caption address center hr""".split())
# A start tag of the first kind ends an open element of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# The part of a container's text that one inner container must hold to be preferred to it.
INNER_SHARE = 0.6
# Up to so many hosts the winning paths are sent to every executor.
BROADCAST_HOSTS = 200_000

MARKUP = re.compile(r"""(?is)<!--.*?(?:-->|\Z)
    | <(script|style|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    | <(/?)([a-z][^\s/>]*+)([^>]*+)>
    | <[!?][^>]*+>""", re.X)
NAMES = re.compile(r"""(?is)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")

# Headings and unlinked text of so many characters beside a container belong to its article.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = 60

Block = tuple[tuple[str, ...], str, int]


class Heading(str):
    """Text of a heading."""


def _described(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The element's name in a path, whether its content is left out, and whether it is unless it
    holds the article."""
    if "=" not in attributes:
        return tag, tag in SKIPPED_TAGS, tag == "form"
    names = {k.lower(): a or b or c for k, a, b, c in NAMES.findall(attributes)}
    marks = " ".join(names.values()).lower()
    first = re.sub(r"[\d_-]+", "", names.get("class", "").split(" ")[0].lower())
    doubtful = tag == "form" or (
        tag not in WHOLE_PAGE_TAGS and not SKIPPED_WORDS.isdisjoint(re.split(r"[^a-z]+", marks)))
    skipped = tag in SKIPPED_TAGS or (doubtful and not COMMENTS.isdisjoint(
        re.split(r"[^a-z]+", STATES.sub("", marks))))
    return f"{tag}.{first}" if first else tag, skipped, doubtful


def text_blocks(page: str) -> list[Block]:
    """Blocks of text in page order: path of the container, text, and length of its links.

    A block ends where a block-level element begins or ends.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    linked = at = skipping = links = 0
    path: tuple[str, ...] = ()
    # Open elements: tag, path outside, whether skipped, doubtful elements outside.
    stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...]]] = []
    # Doubtful elements around the present place and each block; of all, whether they stand in an
    # article and whether they hold one.
    around: tuple[int, ...] = ()
    block_around: list[tuple[int, ...]] = []
    in_article: list[bool] = []
    holds_article: set[int] = set()
    free_article = False

    def end_block() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(html_entities.unescape("".join(parts)).split()):
                heading = any(tag in HEADINGS for tag, *_ in stack)
                blocks.append((path, Heading(text) if heading else text, linked))
                block_around.append(around)
            parts.clear()
            linked = 0

    def close(depth: int) -> None:
        nonlocal path, skipping, links, around
        while len(stack) > depth:
            tag, path, skipped, around = stack.pop()
            skipping -= skipped
            links -= tag == "a"

    def open_at(tags: set[str]) -> int | None:
        return next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in tags), None)

    for m in MARKUP.finditer(page):
        if not skipping and m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        inline = tag in INLINE_TAGS
        if not inline:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if m[2] or m[5]:
            if (depth := open_at({tag})) is not None:
                close(depth)
            continue
        if not inline and (depth := open_at({"p"})) is not None and not skipping:
            close(depth)
        if tag in CLOSES and stack and stack[-1][0] in CLOSES[tag]:
            close(len(stack) - 1)
        if tag in VOID_TAGS:
            continue
        name, skipped, doubtful = _described(tag, m[4] or m[7] or "")
        outside = around
        if doubtful and not skipped and not skipping:
            around = (*around, len(in_article))
            in_article.append(open_at({"article"}) is not None)
        if tag == "article" and not skipped and not skipping:
            holds_article.update(around)
            free_article |= not around
        stack.append((tag, path, skipped, outside))
        skipping += skipped
        links += tag == "a"
        if not inline and tag not in TEXT_TAGS:
            path = (*path, name)
    if not skipping:
        parts.append(page[at:])
    end_block()
    if not in_article:
        return blocks
    weights: Counter[int] = Counter()
    for (_, text, linked), elements in zip(blocks, block_around, strict=True):
        for i in elements:
            weights[i] += max(0, len(text) - linked)
    half = sum(max(0, len(text) - linked) for _, text, linked in blocks) / 2

    def stays(i: int) -> bool:
        if in_article[i]:
            return weights[i] > half
        if i in holds_article:
            return weights[i] > half or not free_article
        return weights[i] > half and not free_article and not holds_article

    kept = {i for i in range(len(in_article)) if stays(i)}
    return [b for b, elements in zip(blocks, block_around, strict=True) if kept.issuperset(elements)]


def main_container(blocks: list[Block]) -> tuple[str, ...]:
    """The path of the container that seems to hold the article.

    From the outermost container, follow the inner one that holds most of the unlinked text, down
    to an ``article`` or to where the text spreads out.
    """
    weights: Counter[tuple[str, ...]] = Counter()
    for path, text, linked in blocks:
        for depth in range(len(path) + 1):
            weights[path[:depth]] += max(0, len(text) - 2 * linked)
    best: tuple[str, ...] = ()
    while not (best and best[-1].startswith("article")):
        inner = [p for p in weights if len(p) == len(best) + 1 and p[:-1] == best]
        top = max(inner, key=lambda p: (weights[p], p), default=None)
        if top is None or weights[top] <= INNER_SHARE * weights[best]:
            break
        best = top
    return best if best and best[-1].startswith("article") else _with_lead(blocks, best)


def _with_lead(blocks: list[Block], best: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost container around ``best`` that adds only headings and unlinked prose to it."""
    found, size = best, sum(b[0][:len(best)] == best for b in blocks)
    for depth in range(len(best) - 1, 0, -1):
        inside = [b for b in blocks if b[0][:depth] == best[:depth]]
        if not all(b[0][:len(best)] == best or isinstance(b[1], Heading) or (not b[2] and len(b[1]) >= PROSE)
                   for b in inside):
            break
        if len(inside) > size:
            found, size = best[:depth], len(inside)
    return found


def text_at(blocks: list[Block], path: tuple[str, ...]) -> str:
    """Text of the containers at ``path``, or of the page's own choice where it has none."""
    if not any(p[:len(path)] == path for p, _, _ in blocks):
        path = main_container(blocks)
    return "\n\n".join(text for p, text, _ in blocks if p[:len(path)] == path)


@F.pandas_udf(StringType())
def page_vote(pages: pd.Series) -> pd.Series:
    """Path of each page's main container, or NULL for a page without text."""
    found = (text_blocks(p or "") for p in pages)
    return pd.Series([">".join(main_container(b)) if b else None for b in found], dtype=object)


@F.pandas_udf(StringType())
def page_text(pages: pd.Series, paths: pd.Series) -> pd.Series:
    """Text at each page's given path (NULL: the page's own choice)."""
    return pd.Series([
        text_at(b, tuple(path.split(">")) if path else main_container(b))
        for b, path in zip((text_blocks(p or "") for p in pages), paths, strict=True)], dtype=object)


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The path that most pages of each host voted for, as ``host`` and ``winner``."""
    votes = pages.select(url_host(F.col(url_col)).alias("host"), page_vote(html_col).alias("path"))
    counted = votes.where("host <> '' and path is not null").groupBy("host", "path").agg(
        F.count("*").alias("n"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("n", "path")).alias("winner"))


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """Per page its id, url, main ``text`` and ``n_chars`` (code points)."""
    ensure_checkpoint_dir(pages.sparkSession)
    winners = broadcast_if_small(host_paths(pages, url_col, html_col).checkpoint(), BROADCAST_HOSTS)
    rows = pages.select(F.col(id_col), F.col(url_col), F.col(html_col).alias("_html"),
                        url_host(F.col(url_col)).alias("host"))
    found = rows.join(winners, "host", "left").select(
        id_col, url_col, page_text("_html", "winner").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def run_page_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_texts(load_table(spark, input_dir, "pages"))
