"""Deduplicate lines across documents using an index that supports incremental inserts and deletes."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, conv, count, length, lit, substring
from xxhash import xxh3_128_digest

from orderlake.llm.batches import Batches, split_batches, map_batches
from orderlake.llm.corpus import doc_id, row_key, sanitize_text
from orderlake.llm.cuckoo import CuckooFilter
from orderlake.sources import files
from orderlake.sources.scratch import materialize

LINES_PER_SHARD = 1_000_000
MIN_SHARDS = 16
MAX_BROADCAST_BYTES = 64 << 20

_TABLES = {
    "references": "line binary, doc_id bigint",
    "counts": "line binary, holders bigint, keeper bigint",
    "filters": "shard bigint, stored binary",
}


@dataclass(frozen=True)
class LineRule:
    """Thresholds for treating a line as repeated.

    A line is repeated if it has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents. Lines are compared by 128-bit hash after trimming ASCII whitespace and lowercasing ASCII letters.
    """

    min_length: int = 40
    min_documents: int = 5

    def hashes(self, text: bytes) -> list[bytes | None]:
        """Return the hash of each line in ``text``, or None for lines shorter than ``min_length``."""
        lines = map(bytes.strip, text.lower().split(b"\n"))
        min_chars = self.min_length
        byte_bound = 4 * self.min_length
        return [
            (
                xxh3_128_digest(line)
                if len(line) >= byte_bound or len(line.decode()) >= min_chars
                else None
            )
            for line in lines
        ]

    def is_repeated(self) -> Column:
        return col("holders") >= self.min_documents


@dataclass(frozen=True)
class LineIndex:
    """Inverted index from lines to documents. Updates return a new index and modify neither this one nor any text.

    ``references`` maps each line of sufficient length to the documents containing it. ``counts`` stores each line's
    exact document frequency (``holders``) and largest document id (``keeper``). ``filters`` stores one cuckoo filter
    of repeated lines per shard: a line is inserted when its count reaches the rule's threshold and deleted when it
    falls below. Documents are identified by id, with nulls ordered first, so rows that share an id count once.
    """

    rule: LineRule
    shards: int
    references: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        rule: LineRule = LineRule(),
        shards: int | None = None,
    ) -> LineIndex:
        """Build an index from ``documents``. Set ``shards`` if the index will grow far beyond its initial size."""
        references = materialize(_build_references(documents, rule).distinct())
        counts = materialize(_count_references(references))
        repeated = counts.filter(rule.is_repeated())
        shards = shards or max(MIN_SHARDS, repeated.count() // LINES_PER_SHARD)
        return cls(
            rule,
            shards,
            references,
            counts,
            materialize(_build_filters(_with_shard(repeated, shards))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LineIndex:
        settings = json.loads(files.read_text(spark, f"{path}/index.json"))
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLES.items()
        }
        return cls(LineRule(**settings["rule"]), settings["shards"], **tables)

    def save(self, path: str) -> None:
        """Write the index, including all updates, to a new directory that persists after the application exits."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"rule": asdict(self.rule), "shards": self.shards}
        files.write_text(
            self.counts.sparkSession, f"{path}/index.json", json.dumps(settings)
        )

    def insert(self, documents: DataFrame) -> LineIndex:
        """Add documents to the index. Inserts are idempotent; to replace a document's text, delete it first."""
        incoming_refs = materialize(_build_references(documents, self.rule).distinct())
        existing_refs = self.references.join(incoming_refs, "line", "left_semi")
        new_refs = materialize(incoming_refs.subtract(existing_refs))
        partial_counts = self.counts.join(new_refs, "line", "left_semi").unionByName(
            _count_references(new_refs)
        )
        totals = partial_counts.groupBy("line").agg(
            F.sum("holders").alias("holders"), F.max("keeper").alias("keeper")
        )
        return self._updated(self.references.unionByName(new_refs), new_refs, totals)

    def delete(self, documents: DataFrame) -> LineIndex:
        """Remove documents by ``doc_id``, as if they had never been added. Unknown ids are ignored."""
        deleted_ids = materialize(
            documents.select(doc_id().alias("leaving")).distinct()
        )
        is_deleted = col("doc_id").eqNullSafe(col("leaving"))
        affected = materialize(
            self.references.join(deleted_ids, is_deleted, "left_semi")
            .select("line")
            .distinct()
        )
        remaining = self.references.join(deleted_ids, is_deleted, "left_anti")
        return self._updated(
            remaining,
            affected,
            _count_references(remaining.join(affected, "line", "left_semi")),
        )

    def drop_repeated_lines(
        self, documents: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Remove each repeated line from every document except its ``keeper``.

        Returns ``doc_id``, the deduplicated ``text``, the original line count ``n_lines``, and ``n_dropped``.

        The cuckoo filters rule out nearly all lines map-side; the rest are checked against the exact counts. Null or
        empty text counts as one empty line. Duplicate rows and ids are preserved, other columns are ignored, and
        empty input returns no rows.
        """
        rule = self.rule
        texts = documents.select(row_key(), sanitize_text())
        lines_to_drop = (
            self._suspects(texts, max_broadcast_bytes)
            .join(self.counts.filter(rule.is_repeated()), "line")
            .filter(~col("key.doc_id").eqNullSafe(col("keeper")))
            .groupBy("key")
            .agg(collect_set("line").alias("lost"))
        )

        def drop_lines(
            text: bytes, drop_hashes: Iterable[bytes] | None
        ) -> tuple[bytes, int, int]:
            if not drop_hashes:
                return text, text.count(b"\n") + 1, 0
            lines, drop_hashes = text.split(b"\n"), set(drop_hashes)
            retained = [
                line
                for line, h in zip(lines, rule.hashes(text), strict=True)
                if h not in drop_hashes
            ]
            return b"\n".join(retained), len(lines), len(lines) - len(retained)

        def deduplicate_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                deduped, n_lines, n_dropped = zip(
                    *map(drop_lines, _texts_as_bytes(batch), batch["lost"].to_pylist())
                )
                columns = [
                    batch["doc_id"],
                    pa.array(deduped, pa.string()),
                    pa.array(n_lines),
                    pa.array(n_dropped),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "text", "n_lines", "n_dropped"]
                )

        joined = texts.join(materialize(lines_to_drop), "key", "left").select(
            "key.doc_id", "text", "lost"
        )
        return map_batches(
            joined,
            deduplicate_batches,
            "doc_id bigint, text string, n_lines bigint, n_dropped bigint",
        )

    def _suspects(self, texts: DataFrame, max_broadcast_bytes: int) -> DataFrame:
        """Return candidate repeated lines: filter matches, plus all lines in shards beyond the broadcast limit."""
        max_filter_bytes = self.filters.agg(F.max(length("stored"))).first()[0] or 1
        rule = self.rule
        shards = self.shards
        n_broadcast_shards = max_broadcast_bytes // max_filter_bytes
        filter_rows = self.filters.filter(col("shard") < n_broadcast_shards).collect()
        filters = texts.sparkSession.sparkContext.broadcast(
            {shard: bytes(table) for shard, table in filter_rows}
        )

        def find_candidates(batches: Batches) -> Batches:
            filters_by_shard = {
                shard: CuckooFilter(table) for shard, table in filters.value.items()
            }
            for batch in split_batches(batches):
                lines = _extract_line_hashes(batch, "key", rule)
                shard_ids, hashes = _split_hashes(lines["line"].to_pylist())
                shard_ids %= shards
                is_candidate = shard_ids >= n_broadcast_shards
                for shard, cuckoo in filters_by_shard.items():
                    is_candidate[shard_ids == shard] = cuckoo.contains(
                        hashes[shard_ids == shard]
                    )
                yield lines.filter(is_candidate)

        return map_batches(
            texts, find_candidates, f"line binary, {texts.select('key').schema.toDDL()}"
        )

    def _updated(
        self, references: DataFrame, affected: DataFrame, new_counts: DataFrame
    ) -> LineIndex:
        """Replace the counts of ``affected`` lines and update the filters for those that crossed the threshold."""
        new_counts = materialize(new_counts)
        is_repeated = self.rule.is_repeated()
        counts = self.counts.join(affected, "line", "left_anti").unionByName(new_counts)
        before = (
            self.counts.filter(is_repeated)
            .join(affected, "line", "left_semi")
            .select("line", lit(-1))
        )
        after = new_counts.filter(is_repeated).select("line", lit(1).alias("change"))
        changes = (
            after.union(before)
            .groupBy("line")
            .agg(F.sum("change").alias("change"))
            .filter("change != 0")
        )

        by_shard = self.filters.groupBy("shard").cogroup(
            _with_shard(changes, self.shards).groupBy("shard")
        )
        filters = materialize(by_shard.applyInArrow(_update_filter, _TABLES["filters"]))
        full_shards = filters.filter("stored IS NULL")
        if not full_shards.isEmpty():
            members = _with_shard(counts.filter(is_repeated), self.shards).join(
                full_shards, "shard", "left_semi"
            )
            filters = materialize(
                filters.filter("stored IS NOT NULL").unionByName(
                    _build_filters(members)
                )
            )
        return replace(self, references=references, counts=counts, filters=filters)


def drop_repeated_lines(documents: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Index the documents and deduplicate them against themselves; see ``LineIndex.drop_repeated_lines``."""
    return LineIndex.of(documents, rule).drop_repeated_lines(documents)


def _texts_as_bytes(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _extract_line_hashes(
    batch: pa.RecordBatch, key_col: str, rule: LineRule
) -> pa.RecordBatch:
    """Return one row per distinct ``line`` hash in each text, with its ``key_col`` value. Short lines are skipped."""
    hash_sets = [set(rule.hashes(text)) - {None} for text in _texts_as_bytes(batch)]
    keys = batch[key_col].take(
        np.repeat(np.arange(len(batch)), [len(hashes) for hashes in hash_sets])
    )
    return pa.record_batch(
        {"line": pa.array(chain.from_iterable(hash_sets), pa.binary()), key_col: keys}
    )


def _build_references(documents: DataFrame, rule: LineRule) -> DataFrame:
    def extract_references(batches: Batches) -> Batches:
        return (
            _extract_line_hashes(batch, "doc_id", rule)
            for batch in split_batches(batches)
        )

    return map_batches(
        documents.select(doc_id(), sanitize_text()),
        extract_references,
        _TABLES["references"],
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("line").agg(
        count("*").alias("holders"), F.max("doc_id").alias("keeper")
    )


def _with_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn(
        "shard", conv(F.hex(substring("line", 1, 4)), 16, 10).cast("bigint") % shards
    )


def _split_hashes(line_hashes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into a shard key (first four bytes) and a filter key (last eight bytes)."""
    buffer = b"".join(line_hashes)
    return (
        np.frombuffer(buffer, ">u4")[::4].astype(np.int64),
        np.frombuffer(buffer, "<i8")[1::2],
    )


def _filter_hashes(line_hashes: pa.ChunkedArray) -> np.ndarray:
    return np.sort(_split_hashes(line_hashes.to_pylist())[1])


def _build_filters(members: DataFrame) -> DataFrame:
    def build_shard_filter(rows: pa.Table) -> pa.Table:
        filter_bytes = CuckooFilter.holding(_filter_hashes(rows["line"])).to_bytes()
        return pa.table({"shard": rows["shard"][:1], "stored": [filter_bytes]})

    return (
        members.select("shard", "line")
        .groupBy("shard")
        .applyInArrow(build_shard_filter, _TABLES["filters"])
    )


def _update_filter(
    shard: tuple[pa.Scalar, ...], current: pa.Table, changes: pa.Table
) -> pa.Table:
    """Apply deletes and inserts to a shard's filter. ``stored`` is null if the filter runs out of capacity."""
    is_insert = changes["change"].to_numpy() > 0
    inserts, deletes = (
        _filter_hashes(changes["line"].filter(mask)) for mask in (is_insert, ~is_insert)
    )
    if len(current):
        cuckoo = CuckooFilter(current["stored"][0].as_py())
        cuckoo.delete(deletes)
        filter_bytes = cuckoo.to_bytes() if cuckoo.insert(inserts) else None
    else:
        filter_bytes = CuckooFilter.holding(inserts).to_bytes()
    return pa.table(
        {"shard": [shard[0].as_py()], "stored": pa.array([filter_bytes], pa.binary())}
    )
