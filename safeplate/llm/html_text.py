"""Main text of web pages by the maximum-scoring subsequence.

A page is a row of words and tags. Words score above zero and tags below, by how often each is found inside and
outside the content of pages that label it with ``article`` or ``main``; words under a name like "menu" or "advert"
score nothing. One linear scan finds the stretch with the largest sum. It is then rounded to whole elements: to all
content elements that it reaches, or to the element around it if little else is in there. Menus, adverts and the like
inside that region are left out, but a name never removes what holds most of the page.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from safeplate.llm.tables import bounded_sample, read_corpus

#: The start of a tag, comment or declaration, with all of a tag whose quotes hold no angle brackets.
MARKUP = re.compile(
    r"""<(?P<end>/?)(?P<name>[a-z][^\s/<>]*)(?P<attributes>(?:[^<>"']|"[^"<>]*"|'[^'<>]*')*+)(?P<closed>>)?
      | <!--(?P<comment>) | <[!?]""", re.IGNORECASE | re.VERBOSE)
QUOTE_OR_END = re.compile("[\"'>]")
#: Elements whose content is no text of the page.
RAW = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
       for name in ("script", "style", "noscript", "template", "svg", "iframe", "textarea")}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

CONTENT = {"article", "main"}
#: Elements that hold blocks of text, unlike those that are one.
SECTIONS = CONTENT | {"body", "div", "section", "td"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the article's text, and those that seldom do.
NEVER_CONTENT = set("nav footer menu dialog button select head".split())
BOILERPLATE = NEVER_CONTENT | {"aside", "form"}
#: First or last part of a class, id or role that marks menus, notices, adverts, reader comments and the like.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply respond share sharing sidebar social sponsor sponsored subscribe".split())
WORD = "a word"
#: Share of an element's words from which the best stretch stands for the whole element.
MOST = 0.9


def _has_boilerplate_name(name: str, attributes: str) -> bool:
    if name in BOILERPLATE:
        return True
    if name in ("html", "body", "main") or "=" not in attributes:
        return False
    for values in NAMED.findall(attributes):
        for value in "".join(values).lower().split():
            parts = re.split(r"[-_]+", value)
            if (parts[0] in BOILERPLATE_NAMES or parts[-1] in BOILERPLATE_NAMES) and not {"has", "with", "no"} & {*parts}:
                return True
    return False


class TagEnds:
    """Where tags with angle brackets or open quotes in their attributes end. All searches together take linear time."""

    def __init__(self, page: str) -> None:
        self._page = page
        self._last = {quote: page.rfind(quote) for quote in "\"'"}
        self._endless: set[int] = set()  # places outside quotes from which no end follows

    def after(self, at: int) -> int:
        """Just after the end of the tag whose attributes go on at ``at``; an end in quotes counts if no other follows."""
        place, passed = at, []
        while place not in self._endless:
            passed.append(place)
            found = QUOTE_OR_END.search(self._page, place)
            if found is None:
                break
            if found[0] == ">":
                return found.end()
            closing = self._page.find(found[0], found.end()) if found.start() < self._last[found[0]] else found.start()
            place = closing + 1
        self._endless.update(passed)
        end = self._page.find(">", at)
        return end + 1 if end >= 0 else len(self._page)


class Page:
    """The tags and texts of a page in order, without scripts, styles and comments.

    ``tokens`` has a name for each tag and an empty one for each text. ``words`` counts the words of each token, and 0
    in ``boilerplate``. ``labels`` are the places of the outermost content elements outside boilerplate.
    """

    def __init__(self, page: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        self.elements: list[list] = []  # first token, end, name, whether its name is one of boilerplate
        self._read(page)
        n_words = [0 if name else len(text.split()) for name, text in self.tokens]
        self.boilerplate = self._marked_boilerplate(n_words)
        self.words = [0 if b else n for n, b in zip(n_words, self.boilerplate, strict=True)]
        self.labels = self._outermost([e for e in self.elements if e[2] in CONTENT and not self.boilerplate[e[0]]])

    def _read(self, page: str) -> None:
        ends, opened, depth, at = TagEnds(page), [], Counter(), 0
        while found := MARKUP.search(page, at):
            if found.start() > at:
                self.tokens.append(("", page[at : found.start()]))
            at, name = found.end(), (found["name"] or "").lower()
            if found["comment"] is not None:
                end = page.find("-->", at)
                at = end + 3 if end >= 0 else len(page)
                continue
            attributes = found["attributes"] or ""
            if not found["closed"]:
                at = ends.after(at)
                attributes += page[found.end() : at]
            if not name:
                continue
            self.tokens.append((name, ""))
            if found["end"]:
                while depth[name]:
                    closed = opened.pop()
                    depth[closed[2]] -= 1
                    closed[1] = len(self.tokens)
                    if closed[2] == name:
                        break
            elif name in RAW:
                end = RAW[name].search(page, at)
                at = end.end() if end else len(page)
            elif name not in VOID:
                opened.append([len(self.tokens) - 1, 0, name, _has_boilerplate_name(name, attributes)])
                self.elements.append(opened[-1])
                depth[name] += 1
        if at < len(page):
            self.tokens.append(("", page[at:]))
        for element in opened:
            element[1] = len(self.tokens)

    @staticmethod
    def _outermost(elements: list[list]) -> list[tuple[int, int]]:
        places: list[tuple[int, int]] = []
        for start, end, *_ in elements:
            if not places or start >= places[-1][1]:
                places.append((start, end))
        return places

    def covered(self, places: list[tuple[int, int]]) -> list[bool]:
        change = [0] * (len(self.tokens) + 1)
        for start, end in places:
            change[start] += 1
            change[end] -= 1
        return [depth > 0 for depth in accumulate(change[:-1])]

    def _marked_boilerplate(self, n_words: list[int]) -> list[bool]:
        """Which tokens stand under a boilerplate name that doesn't hold most of the page's content.

        Content is what labelled elements hold, first those under no such name; else it is all words.
        """
        named = [e for e in self.elements if e[3]]
        under = self.covered([(e[0], e[1]) for e in named])
        labelled = [e for e in self.elements if e[2] in CONTENT]
        inside = self.covered(self._outermost(labelled))
        clear = self.covered(self._outermost([e for e in labelled if not under[e[0]]]))
        for content in (clear, inside, [True] * len(n_words)):
            held = [0, *accumulate(n * c for n, c in zip(n_words, content, strict=True))]
            if held[-1]:
                break
        headers = [e for e in self.elements if e[2] == "header" and not inside[e[0]]]
        return self.covered([(e[0], e[1]) for e in named + headers
                             if e[2] in NEVER_CONTENT or 2 * (held[e[1]] - held[e[0]]) <= held[-1]])


def learn_weights(pages: DataFrame, max_pages: int = 2_000, column: str = "html") -> dict[str, float]:
    """Scores of words and tags: the log of how much more frequent each is inside labelled content than outside.

    Uses at most about ``max_pages`` pages that label their content. Words score 0.1 at least and tags -0.05 at
    most. Without labelled pages only these bounds are left.
    """
    labelled = pages.where(F.col(column).rlike("(?i)<(article|main)[ >]")).select(F.col(column).alias("page"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in map(Page, batch["page"]):
                inside = page.covered(page.labels)
                for (name, text), is_in, dropped in zip(page.tokens, inside, page.boilerplate, strict=True):
                    counts[name or WORD, is_in and not dropped] += 1 if name else len(text.split())
        yield pd.DataFrame([(n, i, c) for (n, i), c in counts.items()], columns=["name", "inside", "n"])

    counts = (bounded_sample(labelled, "page", max_pages).mapInPandas(count, "name string, inside boolean, n long")
              .groupBy("name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                                   F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outside")).collect())
    inside, outside = (sum(r[k] for r in counts) + len(counts) for k in ("inside", "outside"))
    scores = {r["name"]: math.log((r["inside"] + 1) / inside * outside / (r["outside"] + 1)) for r in counts}
    return {WORD: max(0.1, scores.pop(WORD, 1.0))} | {n: min(-0.05, s) for n, s in scores.items()}


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the stretch with the largest sum; of length 0 if no score is above 0."""
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def content_places(page: Page, weights: dict[str, float]) -> list[tuple[int, int]]:
    """Where the content of a page lies: the best stretch of its tokens, rounded to whole elements."""
    first, last = best_stretch([weights.get(name, -1.0) if name else weights[WORD] * n
                                for (name, _), n in zip(page.tokens, page.words, strict=True)])
    held = [0, *accumulate(page.words)]

    def words(start: int, end: int) -> int:
        return held[max(start, end)] - held[start]

    reached = [(start, end) for start, end in page.labels if words(max(start, first), min(end, last))]
    if 2 * sum(words(max(start, first), min(end, last)) for start, end in reached) > words(first, last):
        return reached
    around = [(e[0], e[1]) for e in page.elements if e[2] in SECTIONS and e[0] <= first and last <= e[1]]
    if around and words(first, last) >= MOST * words(*around[-1]):
        return [around[-1]]
    return [(first, last)]


def main_text(html_page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the page's content, one a line; empty if there is none."""
    page = Page(html_page or "")
    chosen = [page.tokens[i] for start, end in content_places(page, weights) for i in range(start, end)
              if not page.boilerplate[i]]
    blocks, pieces = [], []
    for name, text in [*chosen, ("p", "")]:
        if not name:
            pieces.append(text)
        elif name == "br":
            pieces.append(" ")
        elif name not in INLINE:
            if block := " ".join(html.unescape("".join(pieces)).split()):
                blocks.append(block)
            pieces = []
    return "\n".join(blocks)


def extract_content(pages: DataFrame, weights: dict[str, float], column: str = "html",
                    name: str = "content") -> DataFrame:
    """``pages`` with the main text of each page in column ``name``, which replaces a column of that name.

    A null or empty page, and one without words outside menus and the like, gives an empty text.
    """

    def texts(values: pd.Series) -> pd.Series:
        return values.map(lambda page: main_text(page, weights))

    return pages.withColumn(name, F.pandas_udf(texts, "string")(F.col(column)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_corpus(spark, root, "pages").select("page_id", "url", "html")
    return (extract_content(pages, learn_weights(pages)).drop("html").withColumnRenamed("content", "text")
            .withColumn("n_chars", F.char_length("text").cast("long")))
