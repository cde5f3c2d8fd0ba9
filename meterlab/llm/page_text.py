"""Main text of web pages by differencing pages with neighbouring URLs, checked against markup.

Each page is cut into blocks of text; menus, footers, adverts and the like are left out by their
markup. All other lines are compared: the pages of a host stand in the order of their URL paths, each
is aligned with the nearest page of other content by their longest common subsequence, and lines that
both share are deleted as boilerplate. Sentences that markup names as the article always stay; other
lines of the article go only if they are the smaller part of it, as pages that share most of their
articles are versions of one text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import chain, groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from meterlab.llm.postings import bucket_count

#: Order of the pages.
KEY = ["host", "path", "url", "page"]
#: The end of a sentence.
SENTENCE = re.compile(r"""[.!?…。！？]["'”’»)\]]*$""")
#: Elements without text of their own, with all they hold.
_HIDDEN = "script|style|noscript|template|svg|iframe|object|textarea|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""",
    re.DOTALL | re.IGNORECASE,
)
#: Elements that begin and end a block of text.
_BLOCK = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol "
    "option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_BOILERPLATE = set("nav header footer aside form button select menu dialog".split())
_MAIN = {"article", "main"}
#: Words in class, id and role attributes that mark boilerplate.
_NAMED = re.compile(
    r"""(?:class|id|role)\s*=\s*["']?[^"'>]*?\b(?:ads?|advert\w*|banner|sponsor\w*|promo|nav\w*|menu"""
    r"""|breadcrumbs?|header|footer|sidebar|cookies?|consent|notice|popup|modal|newsletter|comments?"""
    r"""|disqus|share|social|related)\b""",
    re.IGNORECASE,
)
_KEPT, _OPEN, _DROPPED = 1, 0, -1


def page_blocks(page: str) -> list[tuple[str, bool]]:
    """Text blocks of a page in order, and whether markup settles that they are main text.

    Boilerplate is left out. An element left open ends with the element around it.
    """
    blocks: list[tuple[str, bool]] = []
    text: list[str] = []
    stack: list[tuple[str, int]] = []
    state, at = _OPEN, 0

    def close() -> None:
        if text and state != _DROPPED and (line := " ".join(html.unescape("".join(text)).split())):
            blocks.append((line, state == _KEPT))
        text.clear()

    for token in _TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "br":
            text.append(" ")
        if name in _BLOCK:
            close()
        if not name or name in _EMPTY or token[4].endswith("/"):
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                state = stack[depth][1]
                del stack[depth:]
        elif name in _BLOCK or name in _BOILERPLATE:
            stack.append((name, state))
            inner_header = name == "header" and state == _KEPT  # an article's own heading
            if name in _BOILERPLATE and not inner_header or _NAMED.search(token[4]):
                state = _DROPPED
            elif name in _MAIN and state == _OPEN:
                state = _KEPT
    text.append(page[at:])
    close()
    return blocks


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """Indices of the lines of ``own`` in a longest common subsequence with ``other``."""
    both = set(own) & set(other)
    places = [i for i, line in enumerate(own) if line in both]
    own, other = [own[i] for i in places], [line for line in other if line in both]
    lengths = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
    for i in range(len(own) - 1, -1, -1):
        for j in range(len(other) - 1, -1, -1):
            same = own[i] == other[j]
            lengths[i][j] = lengths[i + 1][j + 1] + 1 if same else max(lengths[i + 1][j], lengths[i][j + 1])
    i = j = 0
    shared = set()
    while i < len(own) and j < len(other):
        if own[i] == other[j]:
            shared.add(places[i])
            i, j = i + 1, j + 1
        elif lengths[i + 1][j] >= lengths[i][j + 1]:
            i += 1
        else:
            j += 1
    return shared


def main_text(lines: list[str], article: list[bool], other: list[str] | None) -> str:
    """The lines of a page without those that it shares with another page.

    A sentence inside the article is text, whoever else has it, and stays.
    """
    cut = {i for i in shared_lines(lines, other or []) if not (article[i] and SENTENCE.search(lines[i]))}
    inside = {i for i, kept in enumerate(article) if kept}
    if 2 * sum(len(lines[i]) for i in cut & inside) >= sum(len(lines[i]) for i in inside):
        cut -= inside
    return "\n".join(line for i, line in enumerate(lines) if i not in cut)


def _split_pages(pages: DataFrame) -> DataFrame:
    """Lines of each page in place of its html, and whether markup names them as the article."""
    columns = pages.columns
    names = [*(name for name in columns if name != "html"), "lines", "article"]
    fields = [f"{name} {pages.schema[name].dataType.simpleString()}" for name in names[:-2]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                rows = batch.slice(begin, 500)
                found = [page_blocks(page or "") for page in rows.column(columns.index("html")).to_pylist()]
                lines = pa.array([[line for line, _ in blocks] for blocks in found], pa.list_(pa.string()))
                article = pa.array([[kept for _, kept in blocks] for blocks in found], pa.list_(pa.bool_()))
                kept = [rows.column(columns.index(name)) for name in names[:-2]]
                yield pa.RecordBatch.from_arrays([*kept, lines, article], names=names)

    return pages.mapInArrow(run, ", ".join([*fields, "lines array<string>", "article array<boolean>"]))


class Run(NamedTuple):
    """Neighbouring pages of a host with equal lines; each of ``rows`` is a page, its url and article marks."""

    part: int
    host: str
    lines: list[str]
    path: str
    rows: list[list]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    run = None
    for batch in batches:
        for part, host, lines, path, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if run is None or (part, host, lines) != (run.part, run.host, run.lines):
                if run:
                    yield run
                run = Run(part, host, lines, path, [])
            run.rows.append(row)
    if run:
        yield run


def _parts(keys: DataFrame, parts: int) -> tuple[DataFrame, list[Row]]:
    """Cut the pages, given by host, path, url and page, into ranges of equal size.

    Returns the first and last page of each host in each part, and the first key of each part. Only
    addresses are sorted here, not pages. The number of parts follows the size of all pages.
    """
    part = F.spark_partition_id().alias("part")
    placed = keys.repartitionByRange(parts, *KEY).select(part, *KEY)
    key = F.struct(*KEY)
    edges = placed.groupBy("part", "host").agg(F.min(key).alias("first"), F.max(key).alias("last")).checkpoint()
    starts = edges.groupBy("part").agg(F.min("first").alias("first")).orderBy("part").select("part", "first.*").collect()
    return edges, starts


def _carried(pages: DataFrame, edges: DataFrame, starts: list[Row]) -> dict[tuple[int, str], tuple[Run | None, Run | None]]:
    """For each part of a host in several parts, the nearest other pages before and after that part.

    At most two hosts of a part go on in others, and only their outer pages are read.
    """
    several = edges.groupBy("host").agg(F.countDistinct("part").alias("parts")).where("parts > 1").select("host")
    outer = edges.join(several, "host").select("part", F.explode(F.array("first", "last")).alias("key")).select("part", "key.*")
    wanted = F.broadcast(outer.select("page").distinct())  # up to four pages for each part
    lines = {row["page"]: row["lines"] for row in _split_pages(pages.join(wanted, "page", "left_semi")).toLocalIterator()}
    number = {row["part"]: i for i, row in enumerate(starts)}
    rows = sorted(outer.collect(), key=lambda row: (row["host"], row["part"]))
    carried = {}
    for host, group in groupby(rows, lambda row: row["host"]):
        found = [Run(number[row["part"]], host, lines.get(row["page"], []), row["path"], []) for row in group]
        for i in range(0, len(found), 2):
            before = next((found[k] for k in range(i - 1, -1, -1) if found[k].lines != found[i].lines), None)
            after = next((page for page in islice(found, i + 2, None) if page.lines != found[i + 1].lines), None)
            carried[found[i].part, host] = before, after
    return carried


def _nearest(run: Run, others: list[Run | None]) -> list[str] | None:
    """Lines of the page whose path begins most like that of ``run``, among those of its host."""
    near = [other for other in others if other and other.host == run.host]
    near.sort(key=lambda other: len(commonprefix([run.path, other.path])))
    return near[-1].lines if near else None


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """``text`` and its length ``n_chars`` for every row of ``pages`` (columns url, html).

    Blocks are joined by a line end, white space inside a block becomes one space. A null or empty
    page has an empty text, a null url stands on a host of its own with the others. A page whose
    host has no page of other content keeps all its lines.
    """
    named = pages.select(F.col(id_column).alias("page"), F.col("url").cast("string"), "html")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^\w+://[^/?#]*([^?#]*)", 1), F.lit(""))
    named = named.withColumns({"host": host, "path": path})
    edges, starts = _parts(named.select(*KEY), bucket_count(named, "html"))
    carried = _carried(named, edges, starts)
    kinds = {name: named.schema[name].dataType for name in KEY}
    bounds = F.array(*(F.struct(*(F.lit(row[name]).cast(kinds[name]).alias(name) for name in KEY)) for row in starts[1:]))
    part = F.size(F.filter(bounds, lambda start: start <= F.struct(*KEY))) if len(starts) > 1 else F.lit(0)
    dealt = _split_pages(named.withColumn("part", part)).repartitionById(max(1, len(starts)), "part")
    ordered = dealt.sortWithinPartitions("part", *KEY).select("part", "host", "lines", "path", "page", "url", "article")
    page = named.schema["page"].dataType
    types = [to_arrow_type(page), pa.string(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=[id_column, "url", "text", "n_chars"])

        done: list[tuple] = []
        before, current = None, None
        for following in chain(_runs(batches), [None]):
            if current:
                outer = carried.get((current.part, current.host), (None, None))
                sides = [
                    run if run and (run.part, run.host) == (current.part, current.host) else edge
                    for run, edge in zip((before, following), outer, strict=True)
                ]
                near = _nearest(current, sides)
                for number, url, article in current.rows:
                    text = main_text(current.lines, article, near)
                    done.append((number, url, text, len(text)))
                    if len(done) == 500:
                        yield batch(done)
                        done = []
            before, current = current, following
        if done:
            yield batch(done)

    return ordered.mapInArrow(run, f"`{id_column}` {page.simpleString()}, url string, text string, n_chars long")
