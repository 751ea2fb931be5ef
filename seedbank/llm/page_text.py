"""The main text of web pages, from the containers that the pages of a host agree on."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize

_TAG = re.compile(r"""<(?:!--|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|/?[a-zA-Z][^>]*>)""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

# Elements that do not interrupt a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup, and those that never hold an article's text.
_RAW = frozenset("script style textarea title noscript iframe xmp template".split())
_ASIDE = _RAW | frozenset("head nav header footer aside button select option svg canvas object dialog menu".split())
# Elements that an article can be the content of.
_CONTAINERS = frozenset("html body main article section div td center".split())
# Words in a class, id or role that mark a page's furniture.
_FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pagination paywall popup promo promoted related replies respond share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
# Those of them that mark readers' comments, which can be longer than the article.
_COMMENTS = frozenset("comment comments disqus replies respond".split())
# Classes that tell what a page has or allows, not what the element is: has-sidebar, comments-open.
_STATE = re.compile(r"(?<!\S)(?:(?:has|is|no|with|without)[-_]\S+|\S+[-_](?:active|allowed|closed|disabled|enabled|off|on|open))(?!\S)")
# Elements that hold the article and are no furniture, whatever their classes.
_WHOLE = frozenset("html body main article".split())

# Headings are named after their text and code is coloured by classes, so their names say nothing of furniture.
_NAMED_FREELY = frozenset("h1 h2 h3 h4 h5 h6 pre code".split())

# Start tags that end an open element of the same kind.
_REPEATING = frozenset("p li td th tr dt dd option".split())


class _Open(NamedTuple):
    """An open element: its tag, its number, and whether it is or lies in a link, a form or code."""

    name: str
    node: int
    link: bool = False
    form: bool = False
    code: bool = False


class Page:
    """A page's blocks of text and the containers they stand in.

    Elements are numbered in page order: ``parents``, ``paths`` (numbers that stand for the tags and
    classes of the containers down to them, digits replaced) and ``hidden`` (furniture, or inside it) describe
    them; ``own`` counts their characters outside links, without those of elements inside.
    Forms and elements with a furniture word are judged once the page is read, as one around the
    article is no furniture.
    """

    def __init__(self, source: str | None) -> None:
        self.parents, self.paths, self.hidden, self.own = [-1], [0], [False], [0]
        self._steps: dict[tuple[int, str], int] = {}  # numbers of the paths, by the path above and the last label
        self.containers = [True]
        self.blocks: list[tuple[int, list[tuple[int, str]]]] = []
        self._marks: dict[int, bool] = {}  # elements that may be furniture, and whether they may be comments
        self._heads: list[tuple[int, bool]] = []  # main elements (true) and first-level headings
        self._text: list[tuple[int, str]] = []
        self._open = [_Open("", 0)]
        self._names: Counter[str] = Counter()  # tags of the open elements
        self._read(source or "")
        if self._marks:
            self._hide_furniture()

    def _read(self, source: str) -> None:
        at, last = 0, source.rfind(">") + 1  # no tag ends after it
        while found := _TAG.search(source, at, last):
            self._add_text(source[at : found.start()])
            at = found.end()
            name = (found[2] or "").lower()
            if found[0] == "<!--":
                end = source.find("-->", at)
                at = end + 3 if end >= 0 else len(source)
            elif name and found[1]:
                self._close(name)
            elif name:
                self._start(name, found[3])
                if name in _RAW:
                    end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(source, at)
                    at = end.start() if end else len(source)
        self._add_text(source[at:].partition("<!--")[0])
        self._end_block()

    def _add_text(self, text: str) -> None:
        node = self._open[-1].node
        if text and not self.hidden[node]:
            self._text.append((node, text))
            if not self._open[-1].link:
                text = text.strip()
                # Spaces and the signs between links are no text.
                if len(text) > 20 or text and any(map(str.isalnum, html.unescape(text))):
                    self.own[node] += len(text)

    def _end_block(self) -> None:
        if self._text:
            self.blocks.append((self._open[-1].node, self._text))
            self._text = []

    def _within(self) -> list[int]:
        """The characters outside links in each element and all inside it."""
        within = self.own.copy()
        for k in range(len(within) - 1, 0, -1):
            within[self.parents[k]] += within[k]
        return within

    def _hide_furniture(self) -> None:
        """Hides marked elements, but none that holds the main element or most of the page's text.

        Comments can hold most of it too; they are the article if they hold the heading or all text.
        """
        within = self._within()
        main, headed = set(), set()
        for k, is_main in self._heads:
            seen = main if is_main else headed
            while k > 0 and k not in seen:
                seen.add(k)
                k = self.parents[k]
        for k in range(1, len(self.parents)):
            if self.hidden[self.parents[k]]:
                self.hidden[k] = True
            elif k in self._marks and k not in main:
                self.hidden[k] = 2 * within[k] <= within[0] or self._marks[k] and k not in headed and within[k] < within[0]
            if self.hidden[k]:
                self.own[k] = 0

    def _close(self, name: str) -> None:
        if name not in _INLINE:
            self._end_block()
        if self._names[name]:
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].name == name:
                    return self._leave(k)
                if name in _INLINE and self._open[k].name not in _INLINE:
                    return None
        return None

    def _leave(self, k: int) -> None:
        """Close the k-th open element and all inside it."""
        self._names.subtract(x.name for x in self._open[k:])
        del self._open[k:]

    def _start(self, name: str, attributes: str) -> None:
        if name not in _INLINE:
            self._end_block()
        if name in _VOID:
            return
        if name in _REPEATING and self._names[name]:
            for k in range(len(self._open) - 1, 0, -1):
                if self._open[k].name == name:
                    self._leave(k)
                    break
                if self._open[k].name not in _INLINE:
                    break
        above = self._open[-1]
        parent = above.node
        marks = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)} if attributes.strip() else {}
        furniture = name in _ASIDE or name in ("label", "legend") and above.form
        words = set()
        code = above.code or name in ("pre", "code")
        if marks and not furniture and not code and name not in _WHOLE and name not in _NAMED_FREELY:
            # Sites make ids from titles, so only an id that is such a word as a whole marks furniture.
            named = " ".join(v for k, v in marks.items() if k != "id" or v.strip() in _FURNITURE)
            words = _FURNITURE.intersection(re.findall("[a-z]+", named))
            if words:
                words = _FURNITURE.intersection(re.findall("[a-z]+", _STATE.sub("", named)))
        self._names[name] += 1
        link, form = above.link or name == "a", above.form or name == "form"
        if name in _INLINE and not furniture and not words:
            self._open.append(_Open(name, parent, link, form, code))
            return
        container = name in _CONTAINERS
        label = re.sub(r"\d+", "#", ".".join([name, *sorted(marks.get("class", "").split())])).replace("/", "|")
        node = len(self.parents)
        self._open.append(_Open(name, node, link, form, code))
        if words or name == "form":
            self._marks[node] = not _COMMENTS.isdisjoint(words)
        if name in ("main", "h1") and not self.hidden[parent]:
            self._heads.append((node, name == "main"))
        self.parents.append(parent)
        self.hidden.append(self.hidden[parent] or furniture)
        path = self.paths[parent]
        self.paths.append(self._steps.setdefault((path, label), len(self._steps) + 1) if container else path)
        self.containers.append(container)
        self.own.append(0)

    def best_path(self) -> str:
        """The smallest container outside which there are only links and furniture."""
        within = self._within()
        best = 0
        if within[0]:
            for k, n in enumerate(within):
                if n == within[0] and self.containers[k]:
                    best = k
        labels, at = [], self.paths[best]
        steps = list(self._steps)
        while at:
            at, label = steps[at - 1]
            labels.append(f"/{label}")
        return "".join(reversed(labels))

    def text(self, agreed: list[str] | None) -> str:
        """The blocks inside the page's best container, or inside the one its host's pages agree on.

        ``agreed`` has the path that most pages name, then wider ones that several name. A page
        keeps its own if that is one of them or lies in a main or article element; others take
        the first if they have text there.
        """
        path = self.best_path()
        inside = self._inside(path)
        if agreed and path not in agreed and not re.search(r"/(?:main|article)(?![^./])", path):
            usual = self._inside(agreed[0])
            if any(n and k for n, k in zip(self.own, usual, strict=True)):
                inside = usual
        blocks = ("".join(text for k, text in parts if not self.hidden[k]) for node, parts in self.blocks if inside[node])
        return " ".join(word for block in blocks for word in html.unescape(block).split())

    def _inside(self, path: str) -> list[bool]:
        wanted: int | None = 0
        for label in path.split("/")[1:]:
            wanted = self._steps.get((wanted, label))
        inside = [False] * len(self.parents)
        for k, parent in enumerate(self.parents):
            inside[k] = parent >= 0 and inside[parent] or self.containers[k] and self.paths[k] == wanted
        return inside


def extract_page_text(pages: DataFrame, most_hosts: int = 100_000) -> DataFrame:
    """The main text of every page, without menus, notices, adverts, forms and comments.

    Every page names the smallest container outside which it has only links and furniture, as a
    path of tags and classes with digits replaced. The pages of a host vote, and the text is taken
    from the containers with the winning path, so text that one page alone has beside its article
    is cut. Where several pages name a wider container, as for articles with an introduction
    beside their body, these pages keep it, and so does a page with all its text in one main or
    article element. Pages without text in the winning container, or
    without a host in their ``url``, use their own. Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by one space.

    Returns ``page_id``, ``url`` and ``text`` for each row, repeated or not; ``text`` is empty for
    a null or empty ``html``. Other columns are ignored. The winning paths are broadcast for up to
    ``most_hosts`` hosts and joined by shuffling the pages beyond that.
    """
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [Page(x.as_py()).best_path() for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    votes = rows.where("host <> '' and html <> ''").select("host", "html").mapInArrow(vote, "host string, path string")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    named = counted.groupBy("host").agg(
        F.max_by("path", F.struct("n", "path")).alias("path"), F.collect_list(F.when(F.col("n") > 1, F.col("path"))).alias("several")
    )
    wider = F.filter("several", lambda x: F.startswith(F.col("path"), F.concat(x, F.lit("/"))))
    winners = materialize(named.select("host", F.concat(F.array("path"), wider).alias("paths")), "host_paths")
    if winners.count() <= most_hosts:
        winners = F.broadcast(winners)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(x.as_py()).text(paths.as_py()) for x, paths in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    out = rows.select("page_id", "url").schema.add("text", "string")
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(extract, out)
