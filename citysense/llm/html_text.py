"""Main text of web pages by line-block distribution.

Markup is turned into lines, one per block element.  Scripts, forms, menus,
footers, adverts and other parts that their element, role or class names give
away lose their text, and links count as text without length.  The lengths of the remaining lines, summed over a sliding window,
rise steeply where a part of the article begins and fall where it ends: the
main text is every stretch from a surge to the next dive, with the few short
lines, such as list items, between two stretches.  A stretch begins and ends
with a long line; short lines beside it, such as titles and closing words, join
it if they lie in the same element of the page.  If the densest window lies in
an <article> or <main> element, its whole text is taken.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citysense.llm.tables import PAGES
from citysense.sources.tables import read_table

WINDOW_LINES = 3
# A window with fewer characters than this share of the densest one lies outside the text.
DIVE_SHARE = 0.05
# So many lines between two stretches of text belong to it.
BRIDGED_LINES = 8

# Elements whose content is no markup, and is left out as a whole.
RAW = frozenset("script style noscript template textarea select svg iframe title".split())
TAG_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
TAG_STOP = re.compile("[>\"']")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's own text.
OUTSIDE = frozenset("nav footer aside form menu button dialog head".split())
OUTSIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
# Class names and ids that mark what is not the article: such a word alone, last, or first before a word for a part.
_MARKED = ("ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|modal|nav|"
           "navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget")
_PART = ("area|articles|bar|block|body|bottom|box|buttons?|container|content|form|icons|inner|items?|left|links|list|main|overlay|posts|"
         "right|section|slot|text|top|unit|wrap|wrapper")
OUTSIDE_NAMES = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|without)[_-])"
    rf"(?:(?:[^\s_-]+[_-]+)*(?:{_MARKED})|(?:{_MARKED})[_-]+(?:{_PART}))(?:[_-]*\d+)?(?=$|\s)", re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
BODY = frozenset(("article", "main"))
SPACE = re.compile(r"\s+")


def tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """The page's markup in order: where it starts and ends, whether it closes, tag name and attributes.

    Comments, declarations and raw elements have an empty name.  The scan only moves forward, so that its time grows
    with the page's length whatever the markup; what is left open at the end of the page runs to its end.
    """
    at, unpaired = 0, set()
    while (start := page.find("<", at)) >= 0:
        name = TAG_NAME.match(page, start)
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            end = end + 3 if end >= 0 else 0
        elif page.startswith(("<!", "<?"), start):
            end = page.find(">", start) + 1
        elif not name:
            at = start + 1
            continue
        else:
            at = name.end()
            while (stop := TAG_STOP.search(page, at)) and stop[0] != ">":
                close = -1 if stop[0] in unpaired else page.find(stop[0], stop.end())
                if close < 0:  # no such quote follows, for later tags neither
                    unpaired.add(stop[0])
                at = max(close + 1, stop.end())
            end = stop.end() if stop else 0
        tag, closing = (name[1].lower(), page[start + 1] == "/") if name else ("", False)
        attributes = page[name.end():end - 1] if name and end else ""
        if end and tag in RAW and not closing:
            ending = re.compile(rf"</{tag}\s*>", re.I).search(page, end)
            end, tag = ending.end() if ending else 0, ""
        end = end or len(page)
        at = end
        yield start, end, closing, tag, attributes


def _is_outside(tag: str, attributes: str, in_body: bool, by_name: bool) -> bool:
    if tag in OUTSIDE or (tag == "header" and not in_body):
        return True
    if not by_name or not attributes or tag in ("html", "body", *BODY):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if value.lower() in OUTSIDE_ROLES if name.lower() == "role" else OUTSIDE_NAMES.search(value):
            return True
    return False


def text_lines(page: str, by_name: bool = True) -> tuple[list[str], list[int], list[int], list[int]]:
    """One line per block: its text, its length without links, the body element it is in, and its parent element.

    Body elements (<article>, <main>) are numbered from 1; 0 is outside all of them.  So are parents; 0 stands for the
    page itself.  `by_name` leaves out elements that their class name or id gives away.
    """
    lines: list[str] = []
    weights: list[int] = []
    bodies: list[int] = []
    parents: list[int] = []
    parts: list[str] = []
    # Open block elements: name, number, and outside the article and body element as they were before.
    stack: list[tuple[str, int, bool, int]] = []
    still_open = Counter()
    outside, body, count, blocks, linked, in_link, at = False, 0, 0, 0, 0, False, 0

    def close_line(whole: bool = False) -> None:
        """End a line; `whole` if it may be all that the innermost element holds."""
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:  # white space between tags is no line
            lines.append(text)
            weights.append(max(0, len(text) - linked))
            bodies.append(body)
            own = [0, 0, *(x[1] for x in stack[-2:])]
            parents.append(own[-2] if whole and own[-1] == blocks else own[-1])
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not outside:
            parts.append(text)
            linked += len(text) if in_link else 0

    for start, end, closing, tag, attributes in tags(page):
        take(page[at:start])
        at = end
        if not tag:
            continue
        if tag == "a":
            in_link = not closing
        if tag in VOID:
            if tag == "br":  # a line break inside a block is white space
                take(" ")
            elif tag not in INLINE:
                close_line()
            continue
        hides = not closing and _is_outside(tag, attributes, body > 0, by_name)
        if tag in INLINE and not hides and not any(tag == x[0] for x in stack[-8:]):
            continue
        close_line(whole=bool(closing))
        if not closing:
            blocks += 1
            still_open[tag] += 1
            stack.append((tag, 0 if tag in ("html", "body") else blocks, outside, body))
            outside = outside or hides
            if tag in BODY and not outside and not body:
                count += 1
                body = count
        elif still_open[tag]:
            while True:  # elements left open inside this one end with it
                name, _, outside, body = stack.pop()
                still_open[name] -= 1
                if name == tag:
                    break
    take(page[at:])
    close_line()
    return lines, weights, bodies, parents


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty for a page without text."""
    lines, weights, bodies, parents = text_lines(page or "")
    if not lines:  # names that hide everything are no evidence
        lines, weights, bodies, parents = text_lines(page or "", by_name=False)
    if not any(weights):
        return "\n".join(x for x, body in zip(lines, bodies) if body)
    sums = np.convolve(weights, np.ones(WINDOW_LINES, dtype=np.int64))[WINDOW_LINES // 2:][:len(weights)]
    peak = int(np.argmax(sums))
    dense = np.flatnonzero(sums >= max(1, DIVE_SHARE * sums[peak]))
    ends = np.flatnonzero(np.diff(dense) > BRIDGED_LINES + 1)
    stretches = list(zip(dense[[0, *(ends + 1)]].tolist(), (dense[[*ends, -1]] + 1).tolist()))
    surge, dive = next(x for x in stretches if x[0] <= peak < x[1])
    longest = surge + int(np.argmax(weights[surge:dive]))
    inside = bodies[longest] or next((b for b in bodies[surge:dive] if b), 0)
    if inside:
        return "\n".join(x for x, b in zip(lines, bodies) if b == inside)
    return "\n".join(x for surge, dive in stretches for x in lines[slice(*_trimmed(surge, dive, weights, parents, sums[peak]))])


def _trimmed(surge: int, dive: int, weights: list[int], parents: list[int], most: int) -> tuple[int, int]:
    """The stretch from its first to its last long line, and on over short lines in the same element as any long one."""
    long = [n for n in range(surge, dive) if weights[n] >= DIVE_SHARE * most]
    if not long:
        return surge, dive
    around = {parents[n] for n in long} - {0}
    surge, dive = long[0], long[-1] + 1
    while surge and parents[surge - 1] in around:
        surge -= 1
    while dive < len(parents) and parents[dive] in around:
        dive += 1
    return surge, dive


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """`pages` with `text`, the main text, and `n_chars`, its length; the html itself is left out.

    A NULL or empty page, or one without an article, gives an empty text.  Broken markup never fails.  Repeated rows
    are all kept; an empty table gives an empty result.  Input columns named like the two results are replaced.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("text", "n_chars", column.lower())]
    return pages.select(*kept, extracted(F.coalesce(F.col(column), F.lit(""))).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Url, main text and its length for every page."""
    return extract_text(read_table(spark, root, PAGES).select("page_id", "url", "html"))
