"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
SURGE = 80

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|title|textarea|iframe|svg|object|select|button|annotation)\b"""
    r""".*?(?:</(?P=raw)\s*>|\Z)"""
    # A value is quoted only after an equals sign.  A tag that never ends takes the rest of the page, read once.
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""", re.I | re.S)
_END = re.compile(r"</([a-z][a-z0-9:-]*+)\s*+>", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr "
                    # The parts of a formula, which stays in its line.
                    "math semantics mi mn mo ms mtext mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle "
                    "mspace mtable mtr mtd".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = frozenset("nav header footer aside form menu dialog".split())
_APART = frozenset("nav footer aside menu dialog".split())
_REMARKS = "comments?|disqus|replies|related|aside|complementary|nav|navigation|navbar|menu|breadcrumbs?|footer|contentinfo"
_NAMES = (_REMARKS + "|ads?|adverts?|advertisements?|advertising|sponsored|banner|promo|header|sidebar|notice|cookies?|consent"
          "|alert|popup|modal|newsletter|subscribe|signup|login|share|social|form|search")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAMED = re.compile(rf"(?<!\S)(?:{_NAMES})(?:[-_]+(?:{_NAMES}))*(?!\S)", re.I)
_NAMED_APART = re.compile(rf"(?<!\S)(?:{_REMARKS})(?!\S)", re.I)
_ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 section".split())


def _names(element: str, attributes: str) -> str:
    """The classes, role and id of an element; the id of a heading or section is only an anchor."""
    return " ".join(a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes)
                    if key.lower() != "id" or element not in _ANCHORED)


def page_lines(html: str, wrapped: bool = False) -> tuple[list[str], list[int], bool, bool]:
    """The text lines of a page, the length of each that is not link text, and whether an article is marked.
    The last value says whether ``wrapped`` could change them.

    A block element is a line.  Boilerplate elements and the borders of an article
    leave ``WINDOW`` empty lines, so that the text on either side is apart.  If the page
    marks an article or main part, lines outside it are empty.  A boilerplate element
    that wraps the main part is no boilerplate; with ``wrapped``, neither is one that
    wraps an article, unless it holds comments, links or the like.

    Without a marked part, a boilerplate element inside the element that holds most of
    the text leaves no empty lines.
    """
    lines: list[str] = []
    sizes: list[int] = []
    inside: list[bool] = []
    places: list[int] = []
    above, opened = [0], [("", 0)]
    still: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = article = 0
    skipping, depth, articles = "", 0, 0
    posts, apart, hidden = 0, False, False
    ends: dict[str, int] = {}  # where the last end tag of each name starts

    def end_line(gap: int = 0) -> None:
        nonlocal linked
        line = " ".join("".join(parts).split())
        parts.clear()
        if line or gap:
            lines.extend([line] + [""] * gap)
            sizes.extend([max(len(line) - linked, 0)] + [0] * gap)
            inside.extend([article > 0] * (1 + gap))
            places.extend([opened[-1][1]] * (1 + gap))
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not skipping:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if links else 0

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        closes = bool(token["close"])
        # A block ends an open paragraph, and the end of an article ends what is open in it.
        if skipping == "p" and not closes and name not in _INLINE | _VOID:
            skipping = ""
        elif (skipping and not closes and not articles and name != skipping
              and (name == "main" and not article or name == "article" and wrapped and not posts and not apart)):
            skipping = ""
        elif skipping and name != skipping and name in ("article", "main"):
            hidden = hidden or name == "article" and not (closes or articles or posts or apart)
            articles += -1 if closes else 1
            skipping = skipping if articles >= 0 else ""
        if skipping:
            if name == skipping and not token["attributes"].endswith("/"):
                depth += -1 if closes else 1
                skipping = skipping if depth else ""
        elif name == "a":
            links = 0 if closes else 1
        elif name == "br":
            parts.append(" ")
        elif (not closes and name not in _VOID and name not in ("html", "body", "article", "main")
              and (name in _BOILERPLATE or _NAMED.search(_names(name, token["attributes"])))
              or name == "article" and not closes and _NAMED.search(_names(name, token["attributes"]))):
            # An element that never ends hides nothing.
            ends = ends or {end[1].lower(): end.start() for end in _END.finditer(html)} or {"": 0}
            if ends.get(name, -1) >= at:
                end_line(WINDOW)
                skipping, depth, articles = name, 1, 0
                apart = name in _APART or bool(_NAMED_APART.search(_names(name, token["attributes"])))
        elif name in ("article", "main"):
            end_line(WINDOW)
            article = max(article + (-1 if closes else 1), 0)
            posts = max(posts + (-1 if closes else 1), 0) if name == "article" else posts
        elif name not in _INLINE:
            end_line()
            if opened[-1][0] == "p":
                opened.pop()
                still["p"] -= 1
            if closes and still[name]:
                last = ""
                while last != name:
                    last = opened.pop()[0]
                    still[last] -= 1
            elif not closes and name not in _VOID:
                above.append(opened[-1][1])
                opened.append((name, len(above) - 1))
                still[name] += 1
    add(html[at:])
    end_line()
    marked = any(i and s for i, s in zip(inside, lines))
    if marked:
        lines = [s if i else "" for i, s in zip(inside, lines)]
        sizes = [len(s) for s in lines]
    else:
        within = _main_element(above, places, sizes)
        kept = [k for k, s in enumerate(lines) if s or not within[places[k]]]
        lines, sizes = [lines[k] for k in kept], [sizes[k] for k in kept]
    return lines, sizes, marked, hidden


def _main_element(above: list[int], places: list[int], sizes: list[int]) -> list[bool]:
    """Which elements lie in the innermost one that holds over half of the text, in more than one line.

    ``above`` has the parent of each element, ``places`` the element of each line.
    """
    held, count = [0] * len(above), [0] * len(above)
    for place, size in zip(places, sizes):
        held[place] += size
        count[place] += size > 0
    for k in range(len(above) - 1, 0, -1):
        held[above[k]] += held[k]
        count[above[k]] += count[k]
    main = max(k for k in range(len(above)) if not k or 2 * held[k] > held[0] and count[k] > 1)
    within = [False] * len(above)
    for k in range(main, len(above)):
        within[k] = k == main or within[above[k]]
    return within


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line.

    Text lengths are summed over windows of ``WINDOW`` lines.  Text surges where a sum
    passes a threshold and dives where a sum falls to nothing; the lines between are
    kept.  The threshold is one character within a marked article, else ``SURGE``
    characters outside links, or a fifth of the highest sum on a page of short lines.
    """
    if not html:
        return ""
    lines, sizes, marked, hidden = page_lines(html)
    text = _dense_text(lines, sizes, marked)
    if hidden and len(text) < len(html) // 2:
        # An article that boilerplate elements wrap is the page's own if it holds most of the text.
        inner = _dense_text(*page_lines(html, True)[:3])
        text = inner if len(inner) > len(text) * (2 if marked else 1) else text
    return text


def _dense_text(lines: list[str], sizes: list[int], marked: bool) -> str:
    if not lines:
        return ""
    text = np.array(sizes)
    sums = np.convolve(text, np.ones(WINDOW, int))[WINDOW - 1:]
    least = 1 if marked else min(SURGE, max(sums.max() // 5, 1))
    surges, dives = np.flatnonzero(sums >= least).tolist(), [*np.flatnonzero(sums == 0).tolist(), len(sums)]
    kept: list[str] = []
    start = 0
    while surges and start <= surges[-1]:
        surge = surges[bisect_left(surges, start)]
        dive = dives[bisect_left(dives, surge)]
        kept += [s for s in lines[surge:dive] if s]
        start = dive + 1
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` (code points).

    Null and empty pages, and pages without an article, give an empty text.  Every row
    is kept, repeated rows too; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
