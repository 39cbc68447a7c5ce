"""Extract the main text of web pages by paths that the pages of a host agree on.

Every page scores its containers by the running text they hold and names the
best one by its path of tags and classes, digits taken out. The pages of a
host vote; each page is then read again, and its text is taken from the
containers on the winning path, or from its own best one if it has none there.

Forms, and elements whose names speak of menus, notices and the like, are left
out unless they hold most of the page's text: a wrapper named "has-sidebar" or
a form around the whole page is no menu.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.batches import slices, small_batches, texts_of
from tally.session import scratch_path
from tally.sources.tables import load_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+'|["'])*+)>?|<[!?/][^>]*>?""",
                 re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that never hold the article's text.
SKIPPED_TAGS = frozenset(
    "head script style noscript template nav header footer aside button select textarea iframe svg "
    "object canvas dialog menu".split())
#: Words in a class, id or role that mark menus, notices, adverts, comments and the like,
#: or an element that merely holds or lacks one.
SKIPPED_NAMES = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo promotion nav navbar navigation menu breadcrumb "
    "breadcrumbs header masthead footer sidebar complementary banner cookie cookies consent gdpr notice popup modal "
    "overlay newsletter subscribe subscription signup share sharing social related recommended comment comments "
    "respond replies disqus pagination pager widget toolbar".split())
#: Words that name reader comments, and words beside them that speak of the page: that it has
#: or takes comments, or is filed under that word.
COMMENT_NAMES = frozenset("comment comments commentlist respond replies disqus".split())
STATE_NAMES = frozenset("has have no with without show hide open opened closed on off enabled disabled allow "
                        "type category tag".split())
RAW_TAGS = frozenset("script style textarea template noscript iframe title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that another one of their kind or a block closes.
SELF_CLOSING = {"p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
                "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
                "option": frozenset(["option"])}
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre td th dd dt".split())


class Page:
    """The containers of a page and its blocks of text, menus and the like left out."""

    def __init__(self, source: str):
        self.tag, self.path, self.parent = ["html"], ["html"], [0]
        self.marked, self.weight = [False], [1.0]  # by name or as a form; what a character counts
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.open = [(0, False)]  # container and whether it is skipped
        self._parts: list[str] = []
        self._link, self._linked = False, 0
        at = 0
        while m := TAG.search(source, at):
            if m.start() > at:
                self._text(source[at:m.start()])
            at = m.end()
            if name := m[2]:
                name = name.lower()
                if m[1]:
                    self._close(name)
                else:
                    self._start(name, m[3])
                    if name in RAW_TAGS:
                        end = re.compile(f"</{name}", re.IGNORECASE).search(source, at)
                        at = end.start() if end else len(source)
        self._text(source[at:])
        self._flush()
        self._leave_out_marked()

    def _leave_out_marked(self) -> None:
        """Drop the blocks of marked containers that do not hold most of the page's text."""
        held = [0.0] * len(self.tag)
        for node, text, linked in self.blocks:
            held[node] += self.weight[node] * max(0, len(text) - 2 * linked)
        for node in range(len(held) - 1, 0, -1):
            held[self.parent[node]] += held[node]
        out = [False] * len(held)
        for node in range(1, len(held)):
            out[node] = out[self.parent[node]] or self.marked[node] and 2 * held[node] <= held[0]
        self.blocks = [b for b in self.blocks if not out[b[0]]]

    def _text(self, text: str) -> None:
        if not self.open[-1][1]:
            self._parts.append(text)
            if self._link:
                self._linked += len(text)

    def _flush(self) -> None:
        if self._parts:
            if text := " ".join(html.unescape("".join(self._parts)).split()):
                self.blocks.append((self.open[-1][0], text, min(self._linked, len(text))))
            self._parts = []
        self._linked = 0

    def _start(self, name: str, attributes: str) -> None:
        names = [next(filter(None, g), "").lower() for g in NAMES.findall(attributes)] if attributes else []
        article = name in ("article", "main")
        parts = [re.findall("[a-z]+", part) for n in names for part in n.split()]
        listed = [[w in SKIPPED_NAMES for w in part] for part in parts]
        skipped = name in SKIPPED_TAGS or not article and any(
            not COMMENT_NAMES.isdisjoint(part) and STATE_NAMES.isdisjoint(part) for part in parts)
        named = any(map(any, listed))
        if name in INLINE_TAGS and not skipped and not named:
            self._link |= name == "a"
            return
        self._flush()
        self._link = False
        if name in VOID_TAGS or name in ("html", "body"):
            return
        if name in SELF_CLOSING or name not in INLINE_TAGS:
            closes = SELF_CLOSING.get(name, SELF_CLOSING["p"])
            while len(self.open) > 1 and self.tag[self.open[-1][0]] in closes:
                self.open.pop()
        above, hidden = self.open[-1]
        self.tag.append(name)
        self.parent.append(above)
        first = re.sub("[0-9]+", "", names[0].split()[0]) if names and names[0].split() else ""
        self.path.append(f"{self.path[above]}>{name}" + (f".{first}" if first else ""))
        self.marked.append(name == "form" or named and not article)
        # A name of listed words only, as "cookie-notice", says what the element is: its text counts little.
        little = any(part and all(part) for part in listed)
        self.weight.append(min(3, self.weight[above] * (0.1 if little else 3 if article else 1)))
        self.open.append((len(self.tag) - 1, hidden or skipped))

    def _close(self, name: str) -> None:
        if name == "a":
            self._link = False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[depth][0]] == name:
                self._flush()
                del self.open[depth:]
                return
        if name not in INLINE_TAGS:
            self._flush()

    def best_path(self) -> str | None:
        """The path of the container with the most running text: a paragraph counts in full for
        the element around it and half for the next; articles count threefold."""
        score: dict[int, float] = {}
        for node, text, linked in self.blocks:
            worth = max(0, len(text) - 2 * linked)
            if self.tag[node] in PARAGRAPHS:
                node = self.parent[node]
            score[node] = score.get(node, 0) + worth
            if node:
                above = self.parent[node]
                score[above] = score.get(above, 0) + worth / 2
        if not score:
            return None
        boost = lambda n: 3 if self.tag[n] in ("article", "main") else 1
        return self.path[max(score, key=lambda n: (score[n] * boost(n), -n))]

    def text(self, path: str | None) -> str:
        """All text on and below ``path``, or below the page's own best path if there is none."""
        inside = [False] * len(self.path)
        for wanted in (path, self.best_path()):
            for n, p in enumerate(self.path):
                inside[n] = p == wanted or n > 0 and inside[self.parent[n]]
            if found := [text for node, text, _ in self.blocks if inside[node]]:
                return " ".join(found)
        return ""


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) of each page.

    Pages without a host share one vote. Null and empty pages have the empty text; repeated
    rows are read each; ids may be null; other columns are ignored.
    """
    spark = pages.sparkSession
    small_batches(spark)
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        host.alias("host"), F.col(html_col).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            paths = [Page(t).best_path() for t in texts_of(part.column("html"))]
            yield pa.RecordBatch.from_arrays([part.column("host"), pa.array(paths, pa.string())], ["host", "path"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [Page(t).text(p) for t, p in zip(texts_of(part.column("html")), part.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    winners = (rows.select("host", "html").mapInArrow(vote, "host string, path string").where("path is not null")
                   .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
                   .groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path")))
    # Written so that Spark knows its size: small enough, it is broadcast and no page is shuffled.
    path = scratch_path(spark, "host-paths")
    winners.write.parquet(path)
    return (rows.join(spark.read.schema("host string, path string").parquet(path), "host", "left")
                .select("page_id", "url", "html", "path")
                .mapInArrow(read, "page_id long, url string, text string, n_chars long"))


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the pages table."""
    return extract_main_text(load_table(spark, root, "pages"))
