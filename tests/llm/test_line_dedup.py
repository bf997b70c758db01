from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.cuckoo import CuckooFilter
from orderlake.llm.line_dedup import LineIndex, LineRule, drop_repeated_lines
from orderlake.plain_sql import load_statements
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    query_documents,
)


def reference_dedup(rows, min_documents: int = 5) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < min_documents
            or doc_id == max(doc_ids - {None}, default=None)
        )

    def deduplicate_lines(doc_id: int | None, lines: list[str]) -> tuple:
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        return (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )

    return [
        deduplicate_lines(doc_id, (text or "").split("\n")) for doc_id, text in rows
    ]


def make_overlapping_rows(doc_ids: range, line_count: int) -> list[tuple[int, str]]:
    rng = random.Random(doc_ids.start)
    return [
        (doc_id, "\n".join(prose(rng.randrange(line_count), 9) for _ in range(8)))
        for doc_id in doc_ids
    ]


def test_cuckoo_filter_membership_after_inserts_and_deletes():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 30_000)
    )
    cuckoo = CuckooFilter.holding(members[:20_000])
    assert (
        cuckoo.insert(members[20_000:])
        and cuckoo.contains(members).all()
        and cuckoo.contains(non_members).sum() < 15
    )
    cuckoo.delete(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).sum() < 15
    )
    cuckoo.delete(members[1::2])
    assert not any(cuckoo.to_bytes())
    assert not CuckooFilter.holding(members[:10]).insert(non_members[:100])


def test_sample_documents_match_reference_sql(spark, medium_dir):
    expected = query_documents(medium_dir, load_statements()["deduplicated_lines"])
    assert_same_rows(
        collect_sorted_rows(queries.deduplicated_lines(spark, medium_dir)), expected
    )
    assert any(n_dropped for _, _, n_dropped, _ in expected)


def test_thresholds_count_code_points_and_documents(spark):
    long = "é" * 39 + "x"
    short = "é" * 39
    rare = "r" * 40
    rows = [
        (doc_id, f"{long}\n{short}\n{rare}\n{rare}\n \t{short}X\r")
        for doc_id in range(4)
    ]
    rows += [(4, f"{long}\n{long}\n{short}"), (5, "É" * 39 + "x")]
    expected = [(doc_id, f"{short}\n{rare}\n{rare}", 5, 2) for doc_id in range(4)]
    assert collect_sorted_rows(drop_repeated_lines(make_documents(spark, rows))) == [
        *expected,
        (*rows[4], 3, 0),
        (*rows[5], 1, 0),
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 200])
def test_result_is_unchanged_when_filters_are_not_broadcast(spark, max_broadcast_bytes):
    rows = make_overlapping_rows(range(60), 100)
    documents = make_documents(spark, rows)
    assert collect_sorted_rows(
        LineIndex.of(documents).drop_repeated_lines(documents, max_broadcast_bytes)
    ) == reference_dedup(rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    def assert_index_matches(index: LineIndex, rows: list[tuple]) -> None:
        assert collect_sorted_rows(
            index.drop_repeated_lines(make_documents(spark, rows))
        ) == reference_dedup(rows)
        fingerprint_count = sum(
            np.count_nonzero(np.frombuffer(filter_bytes, "<u2"))
            for _, filter_bytes in index.filters.collect()
        )
        assert fingerprint_count == index.counts.filter("holders >= 5").count()

    initial_rows = make_overlapping_rows(range(20), 40)
    new_rows = make_overlapping_rows(range(20, 300), 400)
    initial_index = LineIndex.of(make_documents(spark, initial_rows), shards=3)
    initial_index.insert(make_documents(spark, initial_rows[:5] + new_rows)).save(
        f"{tmp_path}/grown"
    )
    expanded_index = LineIndex.load(spark, f"{tmp_path}/grown")
    assert_index_matches(expanded_index, initial_rows + new_rows)

    reduced_index = expanded_index.delete(
        make_documents(spark, [*new_rows[100:], (999, None)])
    )
    assert_index_matches(reduced_index, initial_rows + new_rows[:100])
    restored_index = reduced_index.delete(make_documents(spark, new_rows))
    assert_index_matches(restored_index, initial_rows)
    assert collect_sorted_rows(restored_index.counts) == collect_sorted_rows(
        initial_index.counts
    )


def test_each_edge_case_row_produces_one_output_row(spark):
    result = drop_repeated_lines(
        make_edge_case_documents(spark), LineRule(min_documents=2)
    )
    assert Counter(collect_sorted_rows(result)) == Counter(
        reference_dedup(EDGE_CASE_ROWS, min_documents=2)
    )


def test_empty_index_accepts_inserts_with_null_ids(spark):
    empty_index = LineIndex.of(make_documents(spark, []), LineRule(min_documents=2))
    assert empty_index.drop_repeated_lines(make_documents(spark, [])).isEmpty()
    documents = make_documents(spark, [(None, prose(1)), (1, prose(1))])
    assert collect_sorted_rows(
        empty_index.insert(documents).drop_repeated_lines(documents)
    ) == [(None, "", 1, 1), (1, prose(1), 1, 0)]
