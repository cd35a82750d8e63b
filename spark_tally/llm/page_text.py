"""Main text of web pages, by the container that the pages of a host agree on.

Each page scores its containers: a block of text counts for the element that holds it, half as
much for the next one out, and link text counts against.  The best container is widened to the outermost
one around it that adds more text than links, but not beyond the article element, so that titles, leads and
sections beside the longest part stay.  It then votes for its path of tags and classes, with numbers in names
generalised so that ``post-12`` and ``post-13`` are one.  The votes are added up per host, and every
page is extracted again from the container with its host's winning path.  So what stands beside the article on
a few pages only, such as an advert without a telling name, does not come into the text.  A page without that path
uses its own container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tally.llm.tables import stored
from spark_tally.session import read_table

#: Elements whose text nobody reads as text of the page.
UNREAD = set("script style noscript template iframe object svg canvas head title button select textarea".split())
#: Elements that stand around an article.
AROUND = set("nav header footer aside dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
FURNITURE = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|banner|cookies?|consent|notice|popup|modal|"
    r"newsletter|subscribe|comments?|replies|disqus|sidebar|side|menu|nav|navigation|navbar|breadcrumbs?|"
    r"footer|header|masthead|share|social|related|recommended|widget|login|search|pagination|toc)(?:$|[\s_-]|\d)",
    re.I,
)
ARTICLE = {"article", "main"}
CONTAINERS = {"article", "main", "section", "div", "td", "body"}
BLOCKS = CONTAINERS | set(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table tr th figure figcaption address hr html".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_NUMBER = re.compile(r"\d+")
_ARTICLE_PATH = re.compile(r"/(?:article|main)[^/]*$")


class _Blocks(HTMLParser):
    """Text blocks of a page, each with its chain of open containers."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, int, bool, str]] = [("", -1, False, "")]  # tag, parent, furniture, classes
        self.open: list[tuple[str, int]] = []  # tag, element
        self.unread = 0
        self.texts: list[tuple[int, str, bool]] = []  # element, text, inside a link; an element of -1 ends a block
        self.feed(html)
        self.close()
        self.containers: list[tuple[str, int]] = [("", -1)]  # path, parent
        self.blocks: list[tuple[int, str, int]] = []  # container, text, letters inside links
        self.settle()

    def handle_starttag(self, tag, attrs):
        if tag in ("br", "wbr"):
            self.handle_data(" " if tag == "br" else "")
            return
        if tag == "body" and self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")  # its end tag was left out
        if tag in BLOCKS or tag in UNREAD | AROUND | {"form"}:
            self.texts.append((-1, "", False))
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and any(t == tag for t, _ in self.open[-3:]):
            self.handle_endtag(tag)
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        furniture = tag in AROUND or tag == "form" or any(FURNITURE.search(v) for v in names.values())
        parent = self.open[-1][1] if self.open else 0
        self.elements.append((tag, parent, furniture and tag not in ("html", "body", *ARTICLE), names.get("class", "")))
        self.open.append((tag, len(self.elements) - 1))
        self.unread += tag in UNREAD

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.texts.append((-1, "", False))
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.unread -= sum(t in UNREAD for t, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in CONTAINERS and tag not in CONTAINERS | UNREAD | AROUND | {"form"}:
                return  # a stray end tag closes nothing outside its container

    def handle_data(self, data):
        if not self.unread:
            near = [t for t, _ in self.open[-3:]]
            linked = "a" in near and "h1" not in near  # a title often links to its own page
            self.texts.append((self.open[-1][1] if self.open else 0, data, linked))

    def settle(self) -> None:
        """Leave out the furniture and put the rest into blocks and containers.

        An element with the name of furniture is none if it holds the article: a form around the whole page, or
        the article's own header with the title.
        """
        count = len(self.elements)
        letters, holds_main, holds_title = [0] * count, [False] * count, [False] * count
        for at, text, _ in self.texts:
            if at >= 0 and not text.isspace():
                letters[at] += len(text)
        title = "h1" if any(e[0] == "h1" for e in self.elements) else "h2"
        for i in range(count - 1, 0, -1):
            tag, parent, _, _ = self.elements[i]
            letters[parent] += letters[i]
            holds_main[parent] |= holds_main[i] or tag == "main"
            holds_title[parent] |= holds_title[i] or tag == title

        skipped, in_article, container = [False] * count, [False] * count, [0] * count
        for i, (tag, parent, furniture, classes) in enumerate(self.elements[1:], 1):
            if furniture:
                if in_article[parent]:
                    furniture = not (holds_title[i] and (tag == "header" or "header" in classes))
                elif tag not in AROUND:
                    furniture = not (holds_main[i] or holds_title[i] and 2 * letters[i] > letters[0])
            skipped[i] = skipped[parent] or furniture
            in_article[i] = in_article[parent] or tag in ARTICLE
            container[i] = container[parent]
            if tag in CONTAINERS and not skipped[i]:
                name = ".".join([tag, *sorted(classes.split())])
                self.containers.append((f"{self.containers[container[parent]][0]}/{_NUMBER.sub('#', name)}", container[parent]))
                container[i] = len(self.containers) - 1

        parts, linked, home = [], 0, 0
        for at, text, in_link in [*self.texts, (-1, "", False)]:
            if at >= 0:
                if not skipped[at]:
                    parts.append(text)
                    linked += len(text) * in_link
                    home = container[at]
            elif parts:
                text = " ".join("".join(parts).split())
                if text:
                    self.blocks.append((home, text, linked))
                parts, linked = [], 0

    def scores(self) -> list[float]:
        """Score of each container from the blocks in and just below it."""
        found = [0.0] * len(self.containers)
        for at, text, linked in self.blocks:
            worth = len(text) - 2.0 * linked
            while at >= 0 and worth:
                found[at] += worth
                at, worth = self.containers[at][1], worth / 2
        return found

    def best(self) -> int:
        scores = self.scores()
        return max(range(len(scores)), key=scores.__getitem__)

    def own(self) -> int:
        """The best container, widened to the outermost one around it that adds more text than links."""
        letters, linked = [0] * len(self.containers), [0] * len(self.containers)
        for at, text, links in self.blocks:
            letters[at] += len(text)
            linked[at] += links
        for i in range(len(self.containers) - 1, 0, -1):
            parent = self.containers[i][1]
            letters[parent] += letters[i]
            linked[parent] += linked[i]
        widest = at = self.best()
        while (parent := self.containers[at][1]) >= 0 and not _ARTICLE_PATH.search(self.containers[widest][0]):
            if letters[parent] - letters[at] > 2 * (linked[parent] - linked[at]):
                widest = parent
            at = parent
        return widest

    def text(self, path: str | None) -> str:
        """Blocks inside the containers with this path, or else inside the page's own."""
        inside = [False] * len(self.containers)
        wanted = {i for i, (p, _) in enumerate(self.containers) if p == path} or {self.own()}
        for i, (_, parent) in enumerate(self.containers):
            inside[i] = i in wanted or parent >= 0 and inside[parent]
        return "\n\n".join(text for at, text, _ in self.blocks if inside[at])


def _vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for host, html in zip(frame["host"], frame["html"]):
            page = _Blocks(html or "")
            path = page.containers[page.own()][0]
            if page.blocks and path:
                rows.append((host, path, 1))
        yield pd.DataFrame(rows, columns=["host", "path", "votes"])


def host_of(url: Column) -> Column:
    """Host of an address in lower case; empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """Return (host, path): the container path with most votes among a host's pages, ties by name."""
    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInPandas(
        _vote, "host string, path string, votes long"
    )
    counts = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return counts.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_text(html: Column, path: Column) -> Column:
    """Main text of a page: blocks with single spaces, joined by empty lines; empty if there is none."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([_Blocks(h or "").text(p) for h, p in zip(pages, paths)], dtype=object)

    return extract(html, path)


def page_texts(pages: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    Null and empty pages have an empty text.  Pages without a host share one vote.  Repeated rows come
    back as often as they came in; other columns are ignored.
    """
    pages = pages.select("page_id", "url", "html")
    # Stored, so that Spark knows the size before it chooses how to join the pages.
    paths = stored(host_paths(pages), "paths").withColumnRenamed("host", "its_host")
    texts = pages.join(paths, host_of(F.col("url")) == F.col("its_host"), "left").select(
        "page_id", "url", extract_text(F.col("html"), F.col("path")).alias("text")
    )
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
