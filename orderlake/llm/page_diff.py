"""Extract the main text of web pages by removing the lines each shares with its nearest neighbour by URL."""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lag,
    lead,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    struct,
    substring,
    unhex,
)
from xxhash import xxh3_64_digest

from orderlake.llm.batches import Batches, split_batches, map_batches, map_texts
from orderlake.llm.corpus import sanitize_text
from orderlake.llm.html_lines import FURNITURE, PROSE, UNMARKED, page_lines
from orderlake.operators.running import with_range_blocks
from orderlake.sources.scratch import materialize

# Group 1 captures the host; group 2 captures the path and query string. The scheme is optional.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page, with one line per ``html`` block.

    Pages are sorted by path within each host. A host may use several templates, so pages with the same first line
    are grouped together. Each page is paired with whichever adjacent page shares the longer path prefix. Their lines
    are aligned by longest common subsequence (LCS), and the shared template lines are removed and counted in
    ``n_shared_lines``. Markup-based rules then refine the result:

    - Paragraphs marked as article content are retained, since two articles may quote the same text.
    - A neighbour that also shares the article is treated as a duplicate, and the other neighbour is used instead.
    - Marked boilerplate is removed even if it is not shared, since user comments and rotating ads never are. So is
      unmarked text around a marked article. These lines are counted in ``n_other_lines``.

    Only the markup rules apply if a page is the only one on its host or its URL is null or has no host. Null or empty
    HTML yields empty text. Duplicate rows and ids are preserved, other columns are ignored, and empty input returns
    no rows. Only line hashes are sorted and aligned, in evenly sized blocks to avoid skew from large hosts.
    """
    url_pages = pages.select(
        "page_id",
        "url",
        nullif(lower(regexp_extract("url", _URL, 1)), lit("")).alias("host"),
        regexp_extract(sanitize_text("url"), _URL, 2).alias("path"),
        sanitize_text("html"),
    )
    join_key = unhex(md5(concat_ws("#", "host", "path", F.hex("outline")))).alias(
        "identity"
    )
    outlines = map_texts(
        url_pages.select("host", "path", "html"),
        _hash_page_lines,
        "outline binary",
        "html",
    )
    paired = _with_neighbours(
        _with_layout(outlines.filter("host IS NOT NULL AND length(outline) > 0"))
    )
    aligned = map_batches(
        paired.select(join_key, "*"),
        _align_with_neighbours,
        "identity binary, shared array<array<int>>",
    )
    shared_lines = materialize(aligned)

    parsed = map_texts(
        url_pages,
        _compress_page_lines,
        "outline binary, zones string, lines binary",
        "html",
    )
    joined = parsed.select(join_key, "page_id", "url", "zones", "lines").join(
        shared_lines, "identity", "left"
    )
    text_schema = "text string, n_shared_lines bigint, n_other_lines bigint"
    return map_batches(
        joined.drop("identity"),
        _rebuild_page_texts,
        f"{pages.select('page_id', 'url').schema.toDDL()}, {text_schema}",
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence of ``left`` and ``right``."""
    common = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common]
    a, b = (
        np.array([item for item in items if item in common], np.int64)
        for items in (left, right)
    )
    return [positions[index] for index in _hirschberg_alignment(a, b, 0)]


def _hirschberg_alignment(a: np.ndarray, b: np.ndarray, offset: int) -> list[int]:
    """Compute LCS positions in linear space using Hirschberg's algorithm (1975)."""
    if np.array_equal(a, b):
        return list(range(offset, offset + len(a)))
    if len(a) <= 1 or len(b) == 0:
        return [offset] if len(a) and a[0] in b else []
    mid = len(a) // 2
    split = np.argmax(
        _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
    )
    return _hirschberg_alignment(a[:mid], b[:split], offset) + _hirschberg_alignment(
        a[mid:], b[split:], offset + mid
    )


def _lcs_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``a`` and each prefix of ``b``."""
    lengths = np.zeros(len(b) + 1, np.int32)
    for item in a:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b == item)), out=lengths[1:]
        )
    return lengths


def _with_layout(outlines: DataFrame) -> DataFrame:
    """Deduplicate pages and add ``layout``: the first line's hash, or null if no other page on the host shares it."""
    pages = materialize(outlines.distinct()).withColumn(
        "opening", substring("outline", 1, 8)
    )
    layouts = (
        pages.groupBy("host", "opening")
        .count()
        .filter("count > 1")
        .withColumn("layout", col("opening"))
    )
    return pages.join(materialize(layouts), ["host", "opening"], "left").select(
        "host", "layout", "path", "outline"
    )


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the previous (``before``) and next (``after``) page on the same host.

    Each block's first and last rows are replicated to the adjacent blocks so lag and lead work across boundaries.
    """
    blocks = with_range_blocks(outlines, outlines.columns, "block")
    pages = blocks.select(
        "block", struct(*outlines.columns).alias("page"), lit(True).alias("is_own")
    )
    boundaries = pages.groupBy("block").agg(
        F.min("page").alias("first"), F.max("page").alias("last")
    )
    replicas = boundaries.selectExpr(
        "stack(2, block - 1, first, block + 1, last) AS (block, page)",
        "false AS is_own",
    )
    window = Window.partitionBy("block", "page.host").orderBy("page")
    return (
        pages.unionByName(replicas)
        .withColumns(
            {"before": lag("page").over(window), "after": lead("page").over(window)}
        )
        .filter("is_own")
        .select("page.*", "before", "after")
    )


def _hash_lines(lines: list[str]) -> bytes:
    return b"".join(xxh3_64_digest(line.encode()) for line in lines)


def _hash_page_lines(pages: pa.Array) -> list[list[bytes]]:
    return [[_hash_lines(page_lines(html)[0]) for html in pages.to_pylist()]]


def _compress_page_lines(pages: pa.Array) -> list[tuple]:
    """Parse pages into line hashes, zones and compressed lines.

    Compression keeps the only shuffle of page text smaller than the stored pages.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    parsed = map(page_lines, pages.to_pylist())
    return list(
        zip(
            *(
                (_hash_lines(lines), zones, compress("\n".join(lines).encode()))
                for lines, zones in parsed
            )
        )
    )


def _align_with_neighbours(batches: Batches) -> Batches:
    """Yield the positions of the lines a page shares with each neighbour, nearest neighbour first."""

    def get_line_hashes(page: dict) -> list[int]:
        return np.frombuffer(page["outline"], np.int64).tolist()

    def find_shared_positions(page: dict) -> list[list[int]]:
        def distance(other: dict) -> tuple[bool, int]:
            return other["layout"] != page["layout"], -len(
                commonprefix([page["path"], other["path"]])
            )

        neighbours = sorted(filter(None, (page["before"], page["after"])), key=distance)
        return [
            longest_common_subsequence(get_line_hashes(page), get_line_hashes(other))
            for other in neighbours
        ]

    for batch in split_batches(batches, "outline"):
        positions = pa.array(
            map(find_shared_positions, batch.to_pylist()),
            pa.list_(pa.list_(pa.int32())),
        )
        yield pa.record_batch({"identity": batch["identity"], "shared": positions})


def _rebuild_page_texts(batches: Batches) -> Batches:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in split_batches(batches, "lines"):
        results = [
            _main_text(
                decompress(page["lines"]).decode().split("\n"),
                page["zones"],
                page["shared"] or [],
            )
            for page in batch.select(["lines", "zones", "shared"]).to_pylist()
        ]
        columns = [batch["page_id"], batch["url"], *map(pa.array, zip(*results))]
        yield pa.record_batch(
            columns, ["page_id", "url", "text", "n_shared_lines", "n_other_lines"]
        )


def _main_text(
    lines: list[str], zones: str, shared_positions: list[list[int]]
) -> tuple[str, int, int]:
    def content_length(positions: list[int]) -> int:
        return sum(len(lines[pos]) for pos in positions if zones[pos] != FURNITURE)

    diffs = [
        [pos for pos, zone in enumerate(zones) if pos not in shared or zone == PROSE]
        for shared in map(set, shared_positions)
    ]
    max_length = max(map(content_length, diffs), default=0)
    candidates = next(
        (diff for diff in diffs if 2 * content_length(diff) > max_length),
        list(range(len(zones))),
    )

    retained = [pos for pos in candidates if zones[pos] != FURNITURE]
    article_positions = [pos for pos in retained if zones[pos] != UNMARKED]
    if 2 * content_length(article_positions) >= content_length(retained):
        retained = article_positions
    return (
        "\n".join(lines[pos] for pos in retained),
        len(zones) - len(candidates),
        len(candidates) - len(retained),
    )
