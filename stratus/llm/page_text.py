"""Extract the main text of web pages from what neighbouring pages share and from their markup.

Every page is told apart from its site's template by comparison: the pages of a host are ordered by URL
path, and each page is aligned with the nearest of its two neighbours by a longest common subsequence
of lines. What both have is template. The markup then says how much goes with it: an article is
deleted only if all its lines are shared, like a teaser that stands on every page, and stays whole
otherwise; where no article is named, each line is judged alone.

Only hashes of lines are compared across pages. They are ordered by ranges of (host, path), so that a
host with any share of all pages is spread over many tasks; the ends of each range are lent to the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.columns import broadcast_few, pack, unpack
from stratus.llm.page_lines import read_parts
from stratus.sources.store import materialize

TABLE_BITS = 1 << 28  # of an alignment table held at once; longer pages are aligned in halves

_URL = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://(?:[^/?#@]*@)?([^/?#]*))?([^#]*)"
_OUTLINE = "host string, path string, page_hash long, lines array<string>, parts array<int>"
_PLACE = ("host", "path", "page_hash")
_FOUND = pa.schema({"host": pa.string(), "lines": pa.list_(pa.int64()), "parts": pa.list_(pa.int32()), "template": pa.list_(pa.int32())})


def _steps(a: list, b: list) -> Iterator[int]:
    """After each item of `a`, a number whose j-th bit is 0 where the common length grows at b[j]."""
    masks: dict = {}
    for j, item in enumerate(b):
        masks[item] = masks.get(item, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    for item in a:
        hits = row & masks.get(item, 0)
        row = ((row + hits) | (row - hits)) & full
        yield row


def _lengths(a: list, b: list) -> np.ndarray:
    """Length of the longest common subsequence of `a` and b[:j], for every j."""
    *_, row = _steps(a, b)
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(b)].astype(np.int64))])


def common_positions(a: list, b: list) -> list[int]:
    """Positions in `a` of a longest common subsequence of both."""
    first = len(os.path.commonprefix([a, b]))
    last = len(os.path.commonprefix([a[first:][::-1], b[first:][::-1]]))
    x, y = a[first : len(a) - last], b[first : len(b) - last]
    found = []
    if len(x) > 1 and len(x) * len(y) > TABLE_BITS:
        half = len(x) // 2
        cut = int(np.argmax(_lengths(x[:half], y) + _lengths(x[half:][::-1], y[::-1])[::-1]))
        found = common_positions(x[:half], y[:cut]) + [half + i for i in common_positions(x[half:], y[cut:])]
    elif x and y:
        rows, i, j = list(_steps(x, y)), len(x), len(y)
        while i and j:
            if x[i - 1] == y[j - 1]:
                i, j = i - 1, j - 1
                found.append(i)
            elif rows[i - 1] >> (j - 1) & 1:
                j -= 1
            else:
                i -= 1
    return [*range(first), *sorted(first + i for i in found), *range(len(a) - last, len(a))]


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page, and the part of possible main text that each belongs to."""
    for batch in batches:
        lines, parts = zip(*[read_parts(html.as_py()) for html in batch.column("html")], strict=True) if batch.num_rows else ((), ())
        read = [pa.array(lines, pa.list_(pa.string())), pa.array(parts, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in _PLACE], *read], [*_PLACE, "lines", "parts"])


def _neighbours(outlines: DataFrame) -> DataFrame:
    """Every page with the pages before and after it on its host.

    Pages of one host with the same lines count as one, so that a page never meets its own copy.
    """
    same = outlines.groupBy("host", "lines").agg(F.min(F.struct("path", "page_hash")).alias("p"), F.collect_set("parts").alias("markings"))
    pages = same.select("host", "p.path", "p.page_hash", "lines", "markings")
    ranges = materialize(pages.repartitionByRange(*_PLACE).sortWithinPartitions(*_PLACE)).withColumn("part", F.spark_partition_id())
    page = F.struct(*_PLACE, "lines")
    ends = ranges.groupBy("part").agg(F.min(page).alias("first"), F.max(page).alias("last"))
    order = Window.orderBy("part")  # one row per range
    lent = [
        ends.select(f"{end}.*", to("part").over(order).alias("part")).where("part IS NOT NULL")
        for end, to in (("first", F.lag), ("last", F.lead))
    ]
    near = Window.partitionBy("part").orderBy(*_PLACE)
    beside = lambda side: F.when(side("host").over(near) == F.col("host"), side(F.struct("path", "lines")).over(near))
    placed = ranges.unionByName(lent[0], True).unionByName(lent[1], True)
    return placed.withColumns({"before": beside(F.lag), "after": beside(F.lead)}).where("markings IS NOT NULL").drop("part")


def _template(parts: list[int], shared: set[int]) -> list[int]:
    """The lines of those parts that the neighbour has too, none if that would be all of them."""
    own = {part for i, part in enumerate(parts) if i not in shared} - {-1}
    return [i for i, part in enumerate(parts) if part >= 0 and part not in own] if own else []


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of possible main text that are template, by what each page shares with the nearer neighbour."""
    for batch in batches:
        found = []
        for page in batch.to_pylist():
            beside = [p for p in (page["before"], page["after"]) if p]
            nearest = max(beside, key=lambda p: len(os.path.commonprefix([p["path"], page["path"]])), default={"lines": []})
            shared = set(common_positions(page["lines"], nearest["lines"]))
            cuts = [(parts, _template(parts, shared)) for parts in page["markings"]]
            found += [{"host": page["host"], "lines": page["lines"], "parts": parts, "template": cut} for parts, cut in cuts if cut]
        yield pa.RecordBatch.from_pylist(found, _FOUND)


def _text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, template in zip(batch.column("html"), batch.column("template").to_pylist(), strict=True):
            left_out = set(template or ())
            lines, parts = read_parts(html.as_py())
            texts.append("\n".join(line for i, line in enumerate(lines) if parts[i] >= 0 and i not in left_out))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def extract_text(pages: DataFrame, url_column: str = "url", html: str = "html") -> DataFrame:
    """`pages` with `text`: the blocks of main text in page order, joined by line breaks.

    A page that shares no part of its main text with its neighbour, or all of it, keeps every line of its
    articles or, if the markup names none, every line that is not in a menu, header, footer, sidebar, form,
    notice, advert or comment.
    A null or empty page has an empty text. Pages without a URL count as one host. An input column
    named `text` is replaced.
    """
    address = F.coalesce("url", F.lit(""))
    packed = pack(pages, url=url_column, html=html).withColumns({
        "host": F.lower(F.regexp_extract(address, _URL, 1)), "path": F.regexp_extract(address, _URL, 2), "page_hash": F.xxhash64("html"),
    })
    outlines = packed.select(*_PLACE, "html").mapInArrow(_outline, _OUTLINE)
    outlines = materialize(outlines.withColumn("lines", F.transform("lines", lambda line: F.xxhash64(line))))
    template = _neighbours(outlines).mapInArrow(_compare, "host string, lines array<long>, parts array<int>, template array<int>")
    answers = outlines.join(broadcast_few(materialize(template)), ["host", "lines", "parts"]).groupBy("host", "page_hash").agg(F.first("template").alias("template"))
    joined = packed.drop("path").join(broadcast_few(materialize(answers)), ["host", "page_hash"], "left").drop("host", "page_hash")
    schema = joined.withColumn("text", F.lit("")).schema
    return unpack(joined.mapInArrow(_text, schema), pages, ("text",), url=url_column, html=html)
