"""Main text of web pages, told from boilerplate by comparing neighbouring pages.

A page is cut into text lines, one per block.  Pages of a host are put in order
of their URL path, where neighbours mostly share a template.  The lines of
neighbours are aligned by longest common subsequence, and lines that both have
(menus, notices, standing phrases) are deleted.

Two checks keep articles whole.  Markup that names its purpose decides first:
lines inside ``article`` or ``main`` stay even if a neighbour quotes them, unless
a second one has them too, as with a notice that stands in every article, and
lines inside menus, forms, adverts and the like go even if no neighbour has them,
unless such an element wraps the page's content.
And a neighbour that differs in nothing, or in little beside the long lines that
both have, is a copy of the page, not a page with the same template.  It deletes
nothing; the next pages that are no copies are compared instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketflow.llm.text import whole_row
from docketflow.llm.url_filter import url_host, url_path
from docketflow.sources.work import store

#: A copy shares more than this part of the text that is in long lines or its own.
COPY_SHARE = 0.8
#: Pairs of lines that are aligned in one table; longer pages are halved until they fit.
MAX_CELLS = 1 << 22
#: Characters from which a line is long: a sentence or more, seldom a menu entry.
LONG_LINE = 80
#: A line's number ends in its length, up to this.
_MAX_LENGTH = (1 << 12) - 1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>?)"
    r"|<[!?/][^>]*>?", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

_BLOCKS = frozenset("""address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
#: Elements that are boilerplate wherever they stand.
_BOILERPLATE = frozenset("aside button dialog footer header menu nav".split())
#: Elements that are boilerplate unless they hold the main content.
_DOUBTFUL = frozenset(("fieldset", "form"))
#: Words in a class, id or role that name boilerplate; the same holds for these.
_BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs consent
contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup promo
promoted search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that name what readers or other articles say, which can be longer than the article.
_TALK_NAMES = frozenset("comment comments disqus related respond".split())
_NO_END = frozenset(("hr", "br", "img", "input", "meta", "link", "wbr"))
#: Elements that a new block ends if they were left open.
_ENDED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))

BOILERPLATE, OPEN, ARTICLE = 0, 1, 2
#: What the markup of an element says about it.
_IS_PAGE, _IS_MAIN, _IS_ARTICLE, _IS_BOILERPLATE, _IS_DOUBTFUL, _IS_TALK = range(6)


def page_lines(html: str | None) -> list[tuple[int, str]]:
    """(zone, text) of each block of a page that has text, in page order.

    The zone is that of the innermost element whose markup tells: ``ARTICLE``,
    ``BOILERPLATE``, or else ``OPEN``.
    """
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    # Elements whose markup tells something, the page first.
    kinds, parents, prose, titled = [_IS_PAGE], [0], [0], [False]
    inside = at = 0
    linked = False
    html = html or ""

    def add(text: str) -> None:
        parts.append(unescape(text) if "&" in text else text)
        if not linked:
            prose[inside] += len(text.strip())

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            lines.append((inside, text))

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            linked = not token[2]
        if name not in _BLOCKS:
            continue
        end_block()
        linked = False
        if token[2]:
            if any(opened == name for opened, _ in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            while stack and stack[-1][0] in _ENDED_BY_BLOCK:
                stack.pop()
            outer = stack[-1][1] if stack else 0
            if name not in _NO_END:
                kind = _kind(name, token[4])
                if kind != _IS_PAGE:
                    kinds.append(kind)
                    parents.append(outer)
                    prose.append(0)
                    titled.append(False)
                    outer = len(kinds) - 1
                titled[outer] |= name == "h1"
                stack.append((name, outer))
        inside = stack[-1][1] if stack else 0
    if at < len(html):
        add(html[at:])
    end_block()
    zones = _zones(kinds, parents, prose, titled)
    return [(zones[element], text) for element, text in lines]


def _kind(name: str, attributes: str) -> int:
    if name == "main":
        return _IS_MAIN
    if name == "article":
        return _IS_ARTICLE
    if name in _BOILERPLATE:
        return _IS_BOILERPLATE
    if "=" in attributes and name not in ("html", "body"):
        words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z0-9]+", "".join(m.groups("")).lower())}
        if not _TALK_NAMES.isdisjoint(words):
            return _IS_TALK
        if not _BOILERPLATE_NAMES.isdisjoint(words):
            return _IS_DOUBTFUL
    return _IS_DOUBTFUL if name in _DOUBTFUL else _IS_PAGE


def _zones(kinds: list[int], parents: list[int], prose: list[int], titled: list[bool]) -> list[int]:
    """The zone of each element; ``prose`` is the length of its text outside links.

    A form, or an element with a name like ``has-sidebar``, can wrap the whole
    content.  It does if it has no less prose than what stands beside it in
    plain elements, and at least half of that of any other such element there.
    Comments can be longer than their article, so elements named like these must
    have the title as well, or all there is.  ``main`` is never boilerplate.  An
    ``article`` in a named element that wraps less may be a teaser or the
    content: it is left open, for a marked article or the neighbours to decide.
    """
    held, plain, most = prose[:], prose[:], [0] * len(kinds)
    for k in range(len(kinds) - 1, 0, -1):
        outer, kind = parents[k], kinds[k]
        if kind == _IS_BOILERPLATE:
            continue
        held[outer] += held[k]
        titled[outer] |= titled[k]
        if kind in (_IS_MAIN, _IS_ARTICLE):
            plain[outer] += held[k]
        else:
            most[outer] = max(most[outer], held[k])
    named = -1  # boilerplate by its name only
    zones = [OPEN]
    for k in range(1, len(kinds)):
        outer, kind = parents[k], kinds[k]
        zone = zones[outer]
        if kind == _IS_MAIN:
            zone = ARTICLE
        elif kind == _IS_BOILERPLATE:
            zone = BOILERPLATE
        elif kind == _IS_ARTICLE:
            zone = {BOILERPLATE: BOILERPLATE, named: OPEN}.get(zone, ARTICLE)
        elif zone not in (BOILERPLATE, named):
            wraps = held[k] >= plain[outer] and 2 * held[k] >= most[outer]
            if kind == _IS_TALK:
                wraps = wraps and (titled[k] or held[k] == held[outer])
            if not wraps:
                zone = BOILERPLATE if kind == _IS_TALK else named
        elif kind == _IS_TALK:
            zone = BOILERPLATE
        zones.append(zone)
    return [max(zone, BOILERPLATE) for zone in zones]


def main_lines(html: str | None) -> tuple[list[str], bool]:
    """A page's lines as far as its own markup tells, and whether it marks an
    article: the lines of that, or else all that are not boilerplate."""
    lines = page_lines(html)
    marked = any(zone == ARTICLE for zone, _ in lines)
    return [text for zone, text in lines if zone == (ARTICLE if marked else OPEN)], marked


def _common_lengths(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length of the longest common subsequence of ``x`` and every end of ``y``."""
    best = np.zeros(len(y) + 1, np.int32)
    for value in x[::-1]:
        step = np.maximum(best[:-1], best[1:] + (y == value))
        best[:-1] = np.maximum.accumulate(step[::-1])[::-1]
    return best


def common_lines(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions in ``a`` and in ``b`` of one longest common subsequence."""
    if set(a.tolist()).isdisjoint(b.tolist()):
        return [], []
    # Lines that only one side has can be in no common subsequence.
    left, right = np.flatnonzero(np.isin(a, b)), np.flatnonzero(np.isin(b, a))
    x, y = a[left], b[right]
    if len(x) * len(y) > MAX_CELLS and len(x) > 1:
        # Where the halves of one side meet on the other follows from lengths alone.
        half = len(x) // 2
        meet = int((_common_lengths(x[:half][::-1], y[::-1])[::-1] + _common_lengths(x[half:], y)).argmax())
        first, second = common_lines(x[:half], y[:meet]), common_lines(x[half:], y[meet:])
        return (left[first[0] + [k + half for k in second[0]]].tolist(),
                right[first[1] + [k + meet for k in second[1]]].tolist())
    best = np.zeros((len(x) + 1, len(y) + 1), np.int32)
    for k in range(len(x) - 1, -1, -1):
        step = np.maximum(best[k + 1, :-1], best[k + 1, 1:] + (y == x[k]))
        best[k, :-1] = np.maximum.accumulate(step[::-1])[::-1]
    i = j = 0
    pairs: tuple[list[int], list[int]] = ([], [])
    while i < len(x) and j < len(y):
        if x[i] == y[j]:
            pairs[0].append(int(left[i]))
            pairs[1].append(int(right[j]))
            i, j = i + 1, j + 1
        elif best[i + 1, j] >= best[i, j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def line_number(text: str) -> int:
    """A hash of a line with its length in the last 12 bits."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 13 << 12 | min(len(text), _MAX_LENGTH)


def are_copies(a: np.ndarray, b: np.ndarray, shared: tuple[list[int], list[int]]) -> bool:
    """Whether one of two pages has no lines of its own, or little text in them
    compared with the long lines that both have."""
    own = min(int((np.delete(lines, places) & _MAX_LENGTH).sum()) for lines, places in zip((a, b), shared))
    length = a[shared[0]] & _MAX_LENGTH
    both = int(length[length >= LONG_LINE].sum())
    return own == 0 or both > COPY_SHARE * (both + own)


def shared_lines(pages: DataFrame) -> DataFrame:
    """row, shared: the positions among ``main_lines`` that a page shares with
    a neighbour, for pages that have any.

    ``pages`` has row (a hash of url and html), url and html.  Pages with a marked
    article have each other for neighbours, two on either side; two of these
    must have a line, and only lines at the article's start or end count.  Repeated pages of a host stand behind the first of them.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines, marked = zip(*map(main_lines, batch["html"])) if len(batch) else ((), ())
            yield pd.DataFrame({"row": batch["row"], "host": batch["host"], "marked": marked, "path": batch["path"],
                                "lines": [[line_number(t) for t in page] for page in lines]})

    measured = store(pages.select("row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
                     .mapInPandas(measure, "row long, host string, marked boolean, path string, lines array<long>")
                     .filter(F.size("lines") > 0), "page-lines")
    template = measured.groupBy("host", "marked", "lines").agg(F.min("path").alias("path"), F.min("row").alias("first"))
    # Neighbours within a range of the order come from a window over that range,
    # and the last page of the range before from one row per range.
    ordered = store(template.repartitionByRange("host", "marked", "path", "first")
                    .withColumn("range", F.spark_partition_id()), "page-order")
    by_path = Window.partitionBy("range").orderBy("host", "marked", "path", "first")
    page = F.struct("host", "marked", "lines")
    last = ordered.groupBy("range").agg(F.max_by(page, F.struct("host", "marked", "path", "first")).alias("last"))
    carried = last.select("range", F.lag("last").over(Window.orderBy("range")).alias("carried"))

    @F.pandas_udf("boolean")
    def differs(lines: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([other is None or not are_copies(mine, other, common_lines(mine, other))
                          for mine, other in zip(lines, others)], dtype=bool)

    # Copies in a row form a group; groups are numbered in order.
    begun = store(ordered.withColumn("before", F.lag(page).over(by_path)).join(carried, "range", "left")
                  .withColumn("before", F.coalesce("before", "carried"))
                  .withColumn("before", F.when((F.col("before.host") == F.col("host"))
                                                 & (F.col("before.marked") == F.col("marked")), F.col("before.lines")))
                  .select("range", "host", "marked", "path", "first", "lines",
                          differs("lines", "before").cast("long").alias("begins")),
                  "page-copies")
    earlier = (begun.groupBy("range").agg(F.sum("begins").alias("groups"))
               .select("range", F.sum("groups").over(Window.orderBy("range")).alias("upto"), "groups")
               .select("range", (F.col("upto") - F.col("groups")).alias("earlier")))
    grouped = (begun.withColumn("place", F.sum("begins").over(by_path.rowsBetween(Window.unboundedPreceding, 0)))
               .join(earlier, "range").withColumn("group", F.col("place") + F.col("earlier")))
    # One page stands for its group and is a neighbour of every page in the groups beside it.
    beside = F.when(F.col("marked"), F.array(*map(F.lit, (-2, -1, 1, 2)))).otherwise(F.array(F.lit(-1), F.lit(1)))
    near = (grouped.groupBy("host", "marked", "group").agg(F.min_by("lines", "first").alias("lines"))
            .withColumn("beside", F.explode(beside))
            .groupBy("host", "marked", (F.col("group") + F.col("beside")).alias("group"))
            .agg(F.collect_list("lines").alias("near")))  # four pages at most

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for first, marked, lines, near in batch.itertuples(index=False):
                times = np.zeros(len(lines), int)
                for other in near:
                    shared = common_lines(lines, other)
                    if shared[0] and not are_copies(lines, other, shared):
                        times[shared[0]] += 1
                common = times >= (2 if marked else 1)
                if marked:
                    # Inside an article, standing headings belong to it; notices stand before or after it.
                    common &= np.logical_and.accumulate(common) | np.logical_and.accumulate(common[::-1])[::-1]
                gone = np.flatnonzero(common)
                if len(gone):
                    rows.append((first, gone))
            yield pd.DataFrame(rows, columns=["first", "shared"])

    shared = (grouped.join(near, ["host", "marked", "group"]).select("first", "marked", "lines", "near")
              .mapInPandas(align, "first long, shared array<int>"))
    members = (measured.join(template.withColumnRenamed("path", "first_path"), ["host", "marked", "lines"])
               .select("row", "first"))
    return members.join(shared, "first").select("row", "shared").distinct()


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with text: the main text, its lines joined by line feeds (a
    column of this name is replaced).

    ``pages`` has url and html.  A null or empty page has an empty text.  A page
    with a null URL has the other such pages for neighbours.
    """
    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, shared in batches:
            yield pd.Series(["\n".join(_without(main_lines(page)[0], gone)) for page, gone in zip(html, shared)],
                            dtype=object)

    keyed = pages.select(whole_row(pages.drop("text")), F.xxhash64("url", "html").alias("row"))
    shared = store(shared_lines(keyed.select("row", "kept.url", "kept.html")), "shared-lines")
    return keyed.join(shared, "row", "left").select("kept.*", text("kept.html", "shared").alias("text"))


def _without(lines: list[str], gone: np.ndarray | None) -> list[str]:
    if gone is None:
        return lines
    dropped = set(gone.tolist())
    return [line for k, line in enumerate(lines) if k not in dropped]
