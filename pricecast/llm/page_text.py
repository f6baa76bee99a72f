"""Main text of web pages, from the containers that the pages of a host agree on.

Every page scores its containers by the running text below them.  The scores
of a host's pages are summed by path of tags and classes, and the best path
tells where all of them keep their article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.storage import written

# A quoted value ends where a space, a slash or the tag's end follows.  Tags that are broken, by a quote
# without its partner for one, end at the next angle bracket.  No part is read twice, so odd pages take no longer.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/><"']*+)((?>(?:[^<>"']++|"[^"]*+"(?=[\s/>])|'[^']*+'(?=[\s/>]))*+(?=>))|[^<>]*+)>?|<[!?][^<>]*+>?""", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*["']?\s*([^\s"'>]+)""", re.IGNORECASE)

_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th caption address summary".split())
_CONTAINERS = set("html body main article section div ul ol dl table thead tbody tfoot tr figure details center hgroup form".split())
_ASIDE = set("head nav header footer aside button select fieldset label datalist dialog menu".split())
#: Whole class names, ids and roles that mark what isn't the article.  Parts of a name don't: "has-sidebar" is the page beside one.
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|nav|navbar|navigation|menu|breadcrumbs?|header|footer|sidebar|side"
    r"|comments?|replies|disqus(_thread)?|related|share|social|newsletter|subscribe|popup|modal|widget|search|login|contentinfo|complementary"
    r"|(site|page|main|top|primary|secondary|mobile)[_-](nav|navbar|navigation|menu|footer)|site[_-]header|widget[_-]area"
    r"|(ads?|cookies?|consent|newsletter)[_-](banner|bar|box|notice|consent|popup|modal|slot|unit|container|wrapper|signup|form)"
    r"|comments?[_-](area|list|section|form|respond)|related[_-](posts|articles|stories|links)|(share|social)[_-](share|buttons|links|icons|bar)"
    r"|(more|latest|recent|top|popular|trending|recommended|featured|other)[_-](stories|posts|articles|news|links|reads?|videos)|read[_-]more|recommended|trending",
    re.IGNORECASE)
#: Never beside the article by their names, which tell of the whole page, the article or a table's rows.
_UNNAMED = set("html body main article h1 h2 h3 h4 h5 h6 thead tbody tfoot tr th caption".split())
#: Within an article, what is named so holds its title.
_IN_ARTICLES = {"header"}
#: Elements whose end tag may be missing, and what closes them.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}


class Block(NamedTuple):
    """A paragraph or the like: the path of its containers, its text, its tag, and the number of the form it is in."""

    path: str
    text: str
    tag: str = ""
    form: int = 0


def _beside_article(tag: str, attributes: str, path: str) -> bool:
    """Whether an element below ``path`` is a menu, an advert or the like, by its tag or its names."""
    within = "/article" in path or "/main" in path
    if tag == "header" and within:
        return False  # it holds the title
    if tag in _ASIDE:
        return True
    if not attributes or tag in _UNNAMED:
        return False
    names = {kind.lower(): (a or b or c).lower().split() for kind, a, b, c in _NAMES.findall(attributes)}
    if tag == "section" or tag in _TEXT_BLOCKS - {"td"} or "section" in names.get("class", ()):
        names.pop("id", None)  # a link target named after a heading, such as "discussion" or "search"
    return any(_ASIDE_NAMES.fullmatch(n) and not (within and n in _IN_ARTICLES) for found in names.values() for n in found)


def split_page(html: str) -> tuple[list[Block], set[str]]:
    """Text blocks of a page in order, and the paths where menus, adverts and other parts beside the article have theirs."""
    found: list[Block] = []
    aside: set[str] = set()
    stack: list[tuple[str, str, bool]] = []  # tag, path below it, beside the article
    text: list[str] = []
    forms = form = 0
    whole = {0}  # forms that hold the article, as on pages that are one form

    def finish() -> None:
        if text:
            words = " ".join(unescape("".join(text)).split())
            tag, path, beside = stack[-1] if stack else ("", "", False)
            if words and beside:
                aside.add(path)
            elif words:
                found.append(Block(path, words, tag, form))
            text.clear()

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _TEXT_BLOCKS and tag not in _CONTAINERS and tag not in _ASIDE:
            continue  # inline parts stay with the sentence around them
        finish()
        if m[2]:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
            if tag == "form":
                form = 0
            continue
        if tag == "form" and not form:
            forms += 1
            form = forms
        elif tag in ("article", "main", "h1"):
            whole.add(form)
        if stack and (stack[-1][0] == "p" or stack[-1][0] in _CLOSED_BY.get(tag, ())):
            stack.pop()
        path, beside = stack[-1][1:] if stack else ("", False)
        # The end tag of head may be missing, so body starts anew.
        beside = tag != "body" and (beside or _beside_article(tag, m[4], path))
        if tag in _CONTAINERS:
            kind = _CLASS.search(m[4])
            path += f"/{tag}" + (re.sub(r"\d+", "", "." + kind[1]) if kind else "")
        stack.append((tag, path, beside))
    text.append(html[at:])
    finish()
    if forms:
        sizes = Counter()
        for block in found:
            sizes[block.form] += len(block.text)
        whole |= {f for f, size in sizes.items() if 2 * size > sizes.total()}
        aside |= {b.path for b in found if b.form not in whole}
        found = [b for b in found if b.form in whole]
    return found, aside


def blocks(html: str) -> list[Block]:
    """Text blocks of a page in order, without those beside the article."""
    return split_page(html)[0]


def scores(found: list[Block]) -> dict[str, float]:
    """The running text below each container path; what is nested deeper counts less, named articles more."""
    total: dict[str, float] = defaultdict(float)
    for path, text, *_ in found:
        weight = float(len(text))
        while path:
            name = path.rpartition("/")[2]
            total[path] += weight * (1.5 if re.match(r"article|main|\w+\.\S*(article|content|post|entry|story)", name) else 1.0)
            weight *= 0.8
            path = path.rpartition("/")[0]
    return total


def _inside(path: str, top: str) -> bool:
    return path == top or path.startswith(f"{top}/")


def whole_article(top: str, aside: set[str]) -> str:
    """The container of the whole article around ``top``, which may hold only its longest part.

    That is the nearest article or main, or else the widest container that
    adds no menu, advert or the like.
    """
    if named := re.match(r".*/(?:article|main)(?![^./])[^/]*", top):
        return named[0]
    while top:
        wider = top.rpartition("/")[0]
        if any(_inside(path, wider) and not _inside(path, top) for path in aside):
            break
        top = wider
    return top


def main_text(html: str, path: str | None) -> str:
    """The whole article around ``path``, or around the page's own best container if it has no such path.

    Headings and paragraphs directly in the containers around the article
    belong to it, as titles and leads often stand there.
    """
    found, aside = split_page(html)
    if not found:
        return ""
    if not path or not any(_inside(b.path, path) for b in found):
        ranked = scores(found)
        path = max(ranked, key=ranked.get) if ranked else ""
    top = whole_article(path, aside)
    return "\n\n".join(b.text for b in found if _inside(b.path, top) or b.tag in _TEXT_BLOCKS and _inside(top, b.path))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and ``text``, its blocks joined by empty lines.

    Pages without a url vote as one host.  A null or empty page, or one
    without an article, has an empty text.  Repeated rows are kept.
    """
    rows = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/?#]*//([^/?#]*)", 1)).alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for path, score in scores(blocks(html or "")).items():
                    votes[host, path] += score
            yield pa.record_batch([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                   pa.array(votes.values(), pa.float64())], names=["host", "path", "score"])

    # Agreement is one short row per host; it is stored, so that the planner knows its size.
    votes = rows.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    agreed = written(votes.groupBy("host", "path").agg(F.sum("score").alias("score")).groupBy("host").agg(
        F.max_by("path", F.struct(F.round("score", 3), "path")).alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", path) for html, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.join(agreed, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, f"page_id {kind}, url string, text string")
