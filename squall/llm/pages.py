"""Extract the main text of web pages.

The standard library's parser streams a page's tags and texts, which are gathered into lines: blocks of text
with the number of tags they took.  Long text with few tags is content, short text with many is menus and the
like.  The ratio of text to tags is smoothed over neighbouring lines with a Gaussian, so that a short paragraph
between long ones counts as they do, and a threshold between the two clusters of ratios marks the content.
Whole regions are kept or dropped, never single lines.  An article that the page marks is the text, unless the
ratios find more content outside it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.texts import map_texts
from squall.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split())
REGIONS = frozenset("article main section div body html".split())
#: Elements that never hold main text.
DROPPED = frozenset("""head script style noscript template iframe object svg canvas audio video nav footer aside
    button select textarea label legend datalist output dialog menu""".split())
#: A new one ends an open one of its kind.
SELF_ENDING = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th"}
DROPPED_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert alertdialog".split())
#: Words that make a class or id the name of a side part.
DROPPED_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo
    sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice popup
    modal overlay newsletter subscribe subscription signup login share sharing social related recommended comment
    comments commentlist respond disqus pagination pager widget""".split())
#: Words that may stand beside them in such a name; with any other, as in has-sidebar, it names something else.
PLAIN_NAMES = frozenset("""area article bar block blog bottom box button buttons container desktop form group holder inner
    item items left link links list main mobile outer page panel post posts primary reader readers right secondary section
    site slot story top unit user users visitor visitors wrap wrapper""".split())
#: Ids here are made from the text, and classes may tell the parts of program code.
UNNAMED = frozenset("h1 h2 h3 h4 h5 h6 pre code".split())
NAMED, MARKED = 1, 2


def names_side_part(names: str) -> bool:
    """Whether one of the names, as a whole, is that of a side part."""
    for name in names.lower().split():
        words = set(re.findall("[a-z]+", name))
        if not words.isdisjoint(DROPPED_NAMES) and words <= DROPPED_NAMES | PLAIN_NAMES:
            return True
    return False


@dataclass(frozen=True, slots=True)
class _Place:
    """Where in a page a text stands.  An open element hands this on to all that it holds."""

    dropped: int = 0
    region: int = 0
    article: bool = False
    side: int = 0  #: the number of an article in a part that is a side part by its name only
    form: int = 0
    link: bool = False


@dataclass(frozen=True, slots=True)
class _Line:
    text: str
    tags: int
    linked: int  #: characters in links
    place: _Place


class _Lines(HTMLParser):
    """The lines of a page outside dropped elements.

    What is known of an open element stands in its own entry, and the number of open elements of each tag is kept.
    So each tag takes the same time however deep it lies, and unmatched ones are passed over at once.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.regions, self.articles, self.forms = [], 0, 0, 0
        #: tag, place, and the number of the innermost block up to it, of each open element; the page itself is first
        self.open, self.there = [("", _Place(), 0)], Counter()
        self._begin()

    def _begin(self):
        self.parts, self.tags, self.linked = [], 0, 0

    def _end_line(self):
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(_Line(text, self.tags, self.linked, self.open[-1][1]))
            self._begin()

    def _drops(self, tag, attributes, place):
        if tag in DROPPED or "hidden" in attributes or attributes.get("role") in DROPPED_ROLES:
            return MARKED
        if tag in ("html", "body", "article", "main") or tag in UNNAMED or self.open[-1][0] in UNNAMED:
            return 0
        if tag == "header":
            return 0 if place.article else MARKED
        return NAMED * names_side_part(f"{attributes.get('class') or ''} {attributes.get('id') or ''}")

    def _close(self, index):
        """Close the open elements from this one on."""
        if self.open[-1][2] >= index:
            self._end_line()
        for tag, *_ in self.open[index:]:
            self.there[tag] -= 1
        del self.open[index:]

    def _enter(self, tag, attributes):
        place = self.open[-1][1]
        if tag in REGIONS:
            self.regions += 1
            place = replace(place, region=self.regions)
        if tag == "a":
            place = replace(place, link=True)
        elif tag == "form" and not place.form:
            self.forms += 1
            place = replace(place, form=self.forms)
        if place.dropped == MARKED:
            return place
        own = self._drops(tag, attributes, place)
        if tag in ("article", "main") and not own:
            if place.dropped:
                return replace(place, dropped=0, article=True, side=self.regions if tag == "article" else 0)
            if tag == "article" and not place.side:
                self.articles += 1
            return replace(place, article=True)
        return replace(place, dropped=own) if own > place.dropped else place

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            block = self.open[-1][2]
            if self.open[block][0] in SELF_ENDING.get(tag, "p").split():
                self._close(block)
            self._end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            self.there[tag] += 1
            self.open.append((tag, self._enter(tag, dict(attrs)), len(self.open) if tag in BLOCKS else self.open[-1][2]))

    def handle_endtag(self, tag):
        self.tags += 1
        if self.there[tag]:
            index = len(self.open) - 1
            while self.open[index][0] != tag:
                index -= 1
            self._close(index)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    # Browsers pass over these up to their end, or to that of the page; the parser would stop or look again and again.

    def _pass_over(self, i, end):
        at = self.rawdata.find(end, i)
        return at + len(end) if at >= 0 else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        return self._pass_over(i, ">")

    def parse_comment(self, i, report=1):
        short = re.compile("<!---?>").match(self.rawdata, i)
        return short.end() if short else self._pass_over(i + 4, "-->")

    def handle_data(self, data):
        place = self.open[-1][1]
        if not place.dropped:
            self.parts.append(data)
            if place.link:
                self.linked += len(data.strip())

    def close(self):
        super().close()
        self._end_line()

    def main_lines(self) -> list[_Line]:
        """The lines without forms, and without articles in side parts, such as comments and teasers.

        A form stays if an article lies in it or if it has more text than the rest: it then wraps the page.  On a
        page with no other article, one in a side part that is longer than all the rest is what the page is about.
        """
        side, form, wrapping = Counter(), Counter(), set()
        for line in self.lines:
            side[line.place.side] += len(line.text)
            form[line.place.form] += len(line.text)
            if line.place.article:
                wrapping.add(line.place.form)
        total, inside = form.total(), {line.place.form for line in self.lines if line.place.article and not line.place.form}
        stays = {number for number in form if not number or 2 * form[number] > total or number in wrapping and not inside}
        return [line for line in self.lines if line.place.form in stays and (
            not line.place.side or not self.articles and side[line.place.side] > side[0])]


def content_threshold(ratios: np.ndarray) -> float:
    """The border between the two clusters of ratios: halfway between their means, found by iteration."""
    border = ratios.mean()
    for _ in range(20):
        high = ratios >= border
        if high.all():
            break
        moved = (ratios[high].mean() + ratios[~high].mean()) / 2
        if moved == border:
            break
        border = moved
    return float(border)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    reach = int(3 * sigma)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma**2))
    total = np.convolve(np.ones(len(ratios)), weights, "full")[reach:reach + len(ratios)]
    return np.convolve(ratios, weights, "full")[reach:reach + len(ratios)] / total


def content_lines(lines: list[_Line]) -> list[int]:
    """Which lines are content by their ratios of text to tags.

    A region (a section or division with its lines) is content if its smoothed ratios reach the threshold on average.
    Others are dropped only if links make up most of their text, or if such a region parts them from all content.
    """
    ratios = smoothed(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    border = content_threshold(ratios)
    count, total, length, linked = Counter(), Counter(), Counter(), Counter()
    for ratio, line in zip(ratios, lines):
        region = line.place.region
        count[region] += 1
        total[region] += ratio
        length[region] += len(line.text)
        linked[region] += line.linked
    content = {region for region in count if total[region] >= border * count[region]}
    kept = [line.place.region in content or 2 * linked[line.place.region] <= length[line.place.region] for line in lines]
    at = [i for i, line in enumerate(lines) if line.place.region in content] or [0, len(lines) - 1]
    first, last = at[0], at[-1]
    while first > 0 and kept[first - 1]:
        first -= 1
    while last < len(lines) - 1 and kept[last + 1]:
        last += 1
    return [i for i in range(first, last + 1) if kept[i]]


def main_text(html: str | None) -> str:
    """The page's main text, its blocks parted by an empty line; empty if there is none.

    It is the article that the page marks, with its lists of links.  If there is none, or if the ratios find more
    content outside it, it is what they find, and the article.
    """
    parser, end = _Lines(), (html or "").rfind(">") + 1
    parser.feed((html or "")[:end] + re.split("<[a-zA-Z/!?]", (html or "")[end:], maxsplit=1)[0])  # no tag is open at the end
    parser.close()
    lines = parser.main_lines()
    if not lines:
        return ""
    marked = {i for i, line in enumerate(lines) if line.place.article}
    content = set(content_lines(lines))
    if sum(len(lines[i].text) for i in marked) < sum(len(lines[i].text) for i in content - marked):
        marked |= content
    return "\n\n".join(lines[i].text for i in sorted(marked or content))


def extract_text(pages: DataFrame, html: str = "html", kept: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``kept`` columns and ``text``, the main text of each whole page; empty for null and empty pages."""
    return map_texts(pages, html, list(kept), "text string", lambda: lambda value: (main_text(value),))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
