"""Main text of web pages by tree scoring.

Every text block passes points for its length and commas to the elements around
it, discounted by the share of its text that is links. The element with the
most points is the article's container; what stands beside it is kept with it
unless most of it is links. Menus, adverts, forms, notices and reader comments inside are left out by
tag, role and name, except where such an element is wrapped around the article.

Inside an article names prove less: headings get ids from their words, code and
search results mark single words. A block there is left out for its class only if
the class says nothing else, for any other name only if most of its text is links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.encoding import as_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var".split())
HEAD_ONLY = frozenset("head title meta link base style script noscript template".split())
# Elements whose text is never shown as part of a page.
SILENT = frozenset(
    "head title script style noscript template iframe object svg canvas audio video button select textarea".split())
# Elements that hold boilerplate unless they are wrapped around the article.
DROPPED = frozenset("nav aside footer form dialog menu".split())
DROPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
# Words in class names and ids that mark boilerplate.
DROPPED_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion banner comment "
    "comments disqus respond cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "subscription signup login menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead social "
    "share sharing related recommended recommendations pager pagination toolbar search hidden".split())
# Boilerplate that can be longer than the article, so its length proves nothing.
LENGTHY = frozenset("nav aside footer dialog menu".split())
LENGTHY_NAMES = frozenset(
    "comment comments disqus respond cookie cookies consent gdpr related recommended recommendations footer".split())
# Words that say nothing about what an element holds.
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box buttons container content form holder icons inner item items left links list module "
    "outer panel right row section slot thread top unit widget wrap wrapper".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as ``has-sidebar`` describe the page, not the element.
STATE = re.compile(r"(?:no|has|with|without|is)[-_]")
# An open element that a new one of the same family ends.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
# Levels that a block's points climb, and the share that arrives at each.
SHARES = (1.0, 0.5, 0.25, 0.125, 0.0625)


class Element:
    __slots__ = ("tag", "parent", "silent", "marked", "doubtful", "lengthy", "dropped", "main", "letters", "linked",
                 "points", "in_article")

    def __init__(self, tag: str, parent: Element | None):
        self.tag, self.parent = tag, parent
        self.silent = tag in SILENT or (parent is not None and parent.silent)
        self.in_article = tag in ARTICLE or (parent is not None and parent.in_article)
        # Marked as boilerplate, marked if it is mostly links, and boilerplate of a lengthy kind.
        self.marked = self.doubtful = self.lengthy = self.dropped = self.main = False
        self.letters = self.linked = 0  # of text outside and inside links
        self.points = 0.0


class PageTree(HTMLParser):
    """Text blocks of a page in order, each with its element. Unclosed and
    misplaced tags are repaired as browsers do for the common cases."""

    def __init__(self, use_names: bool):
        super().__init__(convert_charrefs=True)
        self.use_names = use_names
        self.root = Element("#root", None)
        self.elements = [self.root]
        self.open = [self.root]
        self.count: Counter[str] = Counter()
        # Each block's pieces: the element around them, the text and whether it is linked.
        self.found: list[tuple[Element, list[tuple[Element, str, bool]]]] = []
        self.parts: list[tuple[Element, str, bool]] = []

    def _mark(self, e: Element, attrs: list[tuple[str, str | None]]) -> None:
        a = dict(attrs)
        role = (a.get("role") or "").lower()
        e.main = e.tag == "main" or role == "main"
        e.marked = (e.tag in DROPPED or (e.tag == "header" and not e.parent.in_article) or "hidden" in a
                    or a.get("aria-hidden") == "true" or role in DROPPED_ROLES
                    or "display:none" in (a.get("style") or "").replace(" ", "").lower())
        e.lengthy = e.tag in LENGTHY
        if self.use_names and e.tag not in ("html", "body", "main"):
            self._mark_by_name(e, (a.get("class") or "").split(), (a.get("id") or "").split())

    def _mark_by_name(self, e: Element, classes: list[str], ids: list[str]) -> None:
        words = lambda names: [{w.lower() for w in NAME_WORDS.findall(n)} for n in names if not STATE.match(n)]
        known = {"comment", "comments"} if e.tag == "article" else DROPPED_NAMES
        found = set().union(*words(classes + ids)) & known
        if not found or e.tag in INLINE or e.tag in HEADINGS:
            return
        if e.parent.in_article:
            plain = words(classes) + [w for w in words(ids) if w & LENGTHY_NAMES - {"related"}]
            found = set().union(*(w & known for w in plain if w <= known | NEUTRAL_NAMES))
        e.marked = e.marked or bool(found)
        e.doubtful = not e.marked
        e.lengthy = e.lengthy or bool(found & LENGTHY_NAMES)

    def _settle_doubtful(self) -> None:
        """Mark the doubtful elements that hold more linked than other text."""
        plain, linked = ({e: getattr(e, c) for e in self.elements} for c in ("letters", "linked"))
        for e in reversed(self.elements[1:]):
            plain[e.parent] += plain[e]
            linked[e.parent] += linked[e]
            e.marked = e.marked or e.doubtful and linked[e] > plain[e]

    def _unmark_wrappers(self) -> None:
        """Elements around the article are no boilerplate, whatever their tag or
        name. The article is the page's <main>, else its longest <article>, else
        whatever holds most of the text."""
        for e in reversed(self.elements[1:]):
            if not e.lengthy:
                e.parent.letters += e.letters
        outside, beyond = self.root.letters, {self.root: False}
        for e in self.elements[1:]:
            e.dropped = e.marked or e.parent.dropped
            beyond[e] = e.lengthy or beyond[e.parent]
            if e.marked and not e.parent.dropped and not e.lengthy:
                outside -= e.letters
        mains = [e for e in self.elements if e.main and e.letters]
        articles = [e for e in self.elements if e.tag == "article" and e.letters and not beyond[e]]
        article = None
        if mains:
            article = max(mains, key=lambda e: (not e.dropped, e.letters))
        elif articles:
            article = max(articles, key=lambda e: e.letters)
            article = article if article.letters >= outside else None
        else:
            for e in self.elements:
                if e.marked and not beyond[e] and 2 * e.letters > self.root.letters:
                    e.marked = False
        while article is not None:
            article.marked = False
            article = article.parent

    def blocks(self) -> list[tuple[Element, str, float]]:
        """The text blocks outside boilerplate: element, text and share of links."""
        if any(e.doubtful for e in self.elements):
            self._settle_doubtful()
        if any(e.marked for e in self.elements):
            self._unmark_wrappers()
            for e in self.elements[1:]:
                e.dropped = e.marked or e.parent.dropped
        out = []
        for element, parts in self.found:
            parts = [p for p in parts if not p[0].dropped]
            text = " ".join("".join(t for _, t, _ in parts).split())
            if text:
                out.append((element, text, min(1.0, sum(len(t) for _, t, linked in parts if linked) / len(text))))
        return out

    def flush(self) -> None:
        if self.parts:
            self.found.append((next(e for e in reversed(self.open) if e.tag not in INLINE), self.parts))
            self.parts = []

    def _pop_to(self, place: int) -> None:
        for e in self.open[place:]:
            self.count[e.tag] -= 1
        del self.open[place:]

    def _end_open(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless another block lies between."""
        if any(self.count[t] for t in tags):
            for place in range(len(self.open) - 1, 0, -1):
                if self.open[place].tag in tags:
                    return self._pop_to(place)
                if self.open[place].tag not in INLINE and self.open[place].tag != "p":
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append((self.open[-1], " ", False))
            return
        if tag not in INLINE and tag not in ("img", "wbr"):
            self.flush()
            if tag not in HEAD_ONLY and self.count["head"]:
                self._pop_to(next(i for i, e in enumerate(self.open) if e.tag == "head"))
            self._end_open({"p"})
            self._end_open(ENDED_BY.get(tag, set()))
        if tag not in VOID:
            e = Element(tag, self.open[-1])
            if not e.silent:
                self._mark(e, attrs)
            self.elements.append(e)
            self.open.append(e)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # the slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.count[tag]:
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                return self._pop_to(place)
            if tag in INLINE and self.open[place].tag not in INLINE:
                return None  # a stray end tag does not close the block around it
        return None

    def handle_data(self, data: str) -> None:
        e = self.open[-1]
        if not e.silent:
            linked = self.count["a"] > 0
            self.parts.append((e, data, linked))
            if linked:
                e.linked += len(data.strip())
            else:
                e.letters += len(data.strip())


def _article(tree: PageTree, blocks: list[tuple[Element, str, float]]) -> list[str]:
    """The texts of the blocks that belong to the article."""
    scored: dict[Element, None] = {}
    for block, text, links in blocks:
        points = (1 + text.count(",") + len(text) / 100) * (1 - links)
        # A paragraph passes its points on; a block of loose text keeps them.
        e = block.parent if block.tag == "p" or block.tag[0] == "h" and block.tag[1:].isdigit() else block
        for share in SHARES:
            if e is None:
                break
            e.points += points * share
            scored[e] = None
            e = e.parent
    best = max(scored, key=lambda e: e.points, default=tree.root)
    outer, e = None, best
    while e is not None:
        outer = e if e.tag in ARTICLE else outer
        e = e.parent
    length, linked = Counter(), Counter()
    for e, text, links in blocks:
        length[e] += len(text)
        linked[e] += len(text) * links
    for e in reversed(tree.elements[1:]):
        length[e.parent] += length[e]
        linked[e.parent] += linked[e]
    if outer is not None:
        around = outer.parent
        # So do other articles, as of a page in several parts.
        kept = {outer} | {e for e in tree.elements if e.tag == "article" and e.parent is around and 2 * linked[e] <= length[e]}
        # Paragraphs and headings beside the article belong to it as well.
        beside = lambda e, links: e.parent is around and e.tag in ("p", "h1", "h2", "h3") and links < 0.25
    else:
        while best.parent is not None and length[best.parent] == length[best]:
            best = best.parent  # nothing else in there
        around = best.parent
        kept = {best} | {e for e in tree.elements if e.parent is around and 2 * linked[e] <= length[e]}
        beside = lambda e, links: e is around and links <= 0.5
    for e in tree.elements:
        if e.parent in kept:
            kept.add(e)
    return [text for e, text, links in blocks if e in kept or beside(e, links)]


def main_text(html: str) -> str:
    """The page's article, one line per block; empty if the page has no text."""
    for use_names in (True, False):  # names are ignored where they would leave nothing
        tree = PageTree(use_names)
        tree.feed(html)
        tree.close()
        tree.flush()
        blocks = tree.blocks()
        if blocks:
            break
    return "\n".join(_article(tree, blocks))


def extract(html: Column) -> Column:
    """Main text of a page column. Null pages give an empty text."""
    @F.arrow_udf("string")
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in as_texts(pages)], pa.string())

    return run(html)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` (its code points) in place of the
    HTML. Rows stay as they are otherwise, repeated ones too; columns already
    named ``text`` or ``n_chars`` are replaced."""
    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return pages.select(*rest, extract(F.col(html_col)).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
