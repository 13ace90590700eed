"""Main text of web pages, found where the pages of a host agree that it is.

Pages of one host share their layout. Each page scores its containers by the text in them that is neither link nor
boilerplate, and votes for the smallest one that still holds nearly all of it. Votes are for paths: the tags and classes
from the root to the container, without what differs from page to page, such as numbers. Spark adds the votes up by
host, and each page is then read again with the paths that won on its host. A page too
short to tell its article from a notice thereby follows the others; one without any winning path keeps its own choice.

Only votes are shuffled, already counted by task. The winners of all hosts are stored before pages are joined with them, so
Spark knows their size, broadcasts them only if they are small, and can split a host with very many pages otherwise.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamkeep.llm.tables import store

#: Paths with a smaller share of a host's votes do not win, so a host has 20 winning paths at most.
LEAST_SHARE = 0.05
#: A container goes on to the one inside it that holds this share of its text.
NEARLY_ALL = 0.8

#: Elements that never hold main text.
SKIPPED_TAGS = set("nav aside footer form script style noscript template iframe object svg math canvas audio video map button "
                   "select textarea input dialog menu head title".split())
#: Elements whose content is not markup.
RAW_TAGS = set("script style textarea title noscript iframe template".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text and do not end a block.
INLINE_TAGS = set("script style template noscript iframe object svg math canvas audio video map button select textarea a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q s samp small "
                  "span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold an article. Paths consist of these.
CONTAINERS = set("html body main article section div td center".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Open elements that the start of another one ends; an open paragraph ends at any block.
ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
            "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Words in classes, ids and roles of elements that hold menus, notices, adverts, comments and the like.
SKIPPED_NAMES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar footer sidebar aside complementary widget widgets "
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices notification alert popup modal overlay dialog newsletter subscribe subscription signup login search share sharing "
    "social related recommended recommendations comment comments disqus respond reply replies contentinfo".split())
COMMENT_NAMES = {"comment", "comments", "reply", "replies"}
HEADER_NAMES = {"header", "masthead"}

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[!?/a-zA-Z][^>]*(?:>|\Z))""", re.S)
NAMES = re.compile(r"""(?<!\S)(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """An open element of a page. ``path`` is that of the nearest container, ``size`` the length of text that votes count."""

    __slots__ = ("tag", "parent", "path", "skipped", "header", "size", "title", "greatest")

    def __init__(self, tag: str, attributes: str = "", parent: Element | None = None):
        names = {n.lower(): "".join(v) for n, *v in NAMES.findall(attributes)} if attributes else {}
        words = {w.lower() for n in ("class", "id", "role") if n in names for w in WORD.findall(names[n])}
        # Pages and articles are often named after what else they have.
        telling = COMMENT_NAMES if tag in ("article", "main") else () if tag in ("html", "body") else SKIPPED_NAMES
        self.tag, self.parent, self.size, self.title, self.greatest = tag, parent, 0, False, None
        self.skipped = (tag in SKIPPED_TAGS or not words.isdisjoint(telling) or "hidden" in names
                        or names.get("aria-hidden") == "true" or bool(parent and parent.skipped))
        self.header = tag == "header" or tag in ("div", "section") and not words.isdisjoint(HEADER_NAMES) or bool(parent and parent.header)
        self.path = parent.path if parent else ""
        if tag in CONTAINERS:
            classes = sorted(set(re.sub(r"\d+", "", names.get("class", "")).split()))
            self.path += "/" + ".".join([tag, *classes])


def read_page(html: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """Elements of a page in order, and its blocks of text, each with the element that holds it, without skipped ones."""
    top = Element("")
    elements, blocks, parts = [top], [], []
    link, size, at = False, 0, 0

    def end_block():
        nonlocal size
        text = " ".join("".join(parts).split())
        if text:
            holder = top
            while holder.tag in INLINE_TAGS:
                holder = holder.parent
            blocks.append((text, holder))
            holder.size += 0 if holder.header else size
            holder.title = holder.tag == "h1"
        parts.clear()
        size = 0

    while at < len(html):
        found = TAG.search(html, at)
        start = found.start() if found else len(html)
        if start > at and not top.skipped:
            parts.append(unescape(html[at:start]))
            size += 0 if link else len(parts[-1].strip())
        at = found.end() if found else start
        if not found or not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        inline = tag in INLINE_TAGS
        if not inline:
            end_block()
        if tag == "a":
            link = not closing
        if closing:
            opened = top
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            if opened.parent:
                top = opened.parent
            continue
        if tag in RAW_TAGS:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
        if tag in VOID_TAGS:
            parts.append(" " if tag == "br" else "")
            continue
        if not inline:
            ended = ENDED_BY.get(tag, {"p"})
            while top.tag in ended or top.tag in INLINE_TAGS:
                top = top.parent
        element = Element(tag, found[3], top)
        if not inline or element.skipped:
            top = element
            elements.append(element)
    end_block()
    return elements, blocks


def own_choice(elements: list[Element]) -> str:
    """Path of the smallest container with nearly all counted text of its page, and with the title if there is one."""
    for element in reversed(elements[1:]):  # those inside come after those around them
        outer = element.parent
        outer.size += element.size
        outer.title |= element.title
        inner = element if element.tag in CONTAINERS else element.greatest
        if inner and (outer.greatest is None or inner.size >= outer.greatest.size):
            outer.greatest = inner
    chosen = elements[0]
    while chosen.tag not in ("article", "main") and (inner := chosen.greatest) and inner.size >= NEARLY_ALL * chosen.size and (
            inner.title or not chosen.title):
        chosen = inner
    return chosen.path


def text_within(html: str, winners: list[str]) -> str:
    """Text of the containers with the first winning path that the page has text in, else with its own choice, one block a line."""
    elements, blocks = read_page(html)
    for path in [*winners, own_choice(elements)]:
        whole_page = path.rpartition("/")[2].partition(".")[0] in ("", "html", "body")
        inside = [text for text, holder in blocks if (holder.path + "/").startswith(path + "/")
                  and (not holder.header or holder.tag in HEADINGS and not whole_page)]
        if inside:
            return "\n".join(inside)
    return ""


def winning_paths(pages: DataFrame) -> DataFrame:
    """The paths that win on each ``host`` of ``pages``, most votes first, from each page's ``html``."""

    def vote(batches):
        votes = Counter()
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                elements, blocks = read_page(html)
                if blocks:
                    votes[host, own_choice(elements)] += 1
        hosts, paths = zip(*votes) if votes else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.int64())], ["host", "path", "votes"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    votes = store(votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")), "votes")
    hosts = store(votes.groupBy("host").agg(F.sum("votes").alias("all")), "hosts")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("votes")).alias("rank"), "path")))
    return store(votes.join(hosts, "host").where(F.col("votes") >= LEAST_SHARE * F.col("all"))
                 .groupBy("host").agg(ranked["path"].alias("winners")), "winners")


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every row of ``pages``.

    The text has one line per block, such as a heading or a paragraph, with single spaces between words and
    character references decoded. It is empty for pages without main text and for null pages. Pages whose address is null or
    has no host vote together. Repeated rows vote and are returned each time; other columns are ignored; an empty table
    gives no rows.
    """
    host = F.lower(F.coalesce(F.try_parse_url(F.col(url), F.lit("HOST")), F.lit("")))
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    joined = named.join(winning_paths(named), "host", "left").select("key", "url", "html", "winners")

    def extract(batches):
        for batch in batches:
            texts = [text_within(h, w or []) for h, w in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["key", "url", "text"])

    kind = pages.schema[key].dataType.simpleString()
    return joined.mapInArrow(extract, f"key {kind}, url string, text string").select(F.col("key").alias(key), F.col("url").alias(url), "text")
