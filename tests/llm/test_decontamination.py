from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from orderlake.llm import corpus, decontamination, queries
from orderlake.llm.decontamination import (
    SpacedSeeds,
    benchmark_overlaps,
    decontaminate,
    flag_contaminated,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
)


def make_benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


def tokenize_words(text: str) -> list[str]:
    return re.findall(r"\w+", text.casefold())


def overlaps(document: str, item: str) -> bool:
    """Check for an overlap by brute force, trying every alignment and window."""
    doc_words = tokenize_words(document)
    item_words = tokenize_words(item)
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if len(item_words) >= 8 and any(
            sum(matches[start : start + 13]) >= min(11, len(item_words))
            for start in range(len(item_words))
        ):
            return True
    return False


@pytest.mark.parametrize(
    "limits", [{}, {"MAX_SIEVE_CELLS": 1}, {"MAX_CONTEXTS": 0}], ids=str
)
def test_overlaps_for_altered_excerpts_match_brute_force(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(decontamination, name, limit)
    rng = random.Random(3)
    items = [prose(900 + length, length) for length in (5, 8, 10, 12, 20, 40)]

    def generate_document(doc_id: int) -> str:
        # Randomly replace words to produce inexact excerpts.
        words = rng.choice(items).split()[rng.choice([0, 0, 3]) :][: rng.randint(8, 25)]
        altered = [
            "zzz" if rng.random() < 0.12 else rng.choice([word, f"{word.upper()}!"])
            for word in words
        ]
        return " ".join(
            [
                prose(doc_id, rng.choice([0, 9])),
                *altered,
                prose(-doc_id - 5000, rng.choice([0, 9])),
            ]
        )

    rows = [(doc_id, generate_document(doc_id)) for doc_id in range(300)]
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id in range(len(items))
        if overlaps(text, items[item_id])
    ]
    result = benchmark_overlaps(
        make_documents(spark, rows), make_benchmark(spark, enumerate(items))
    )
    assert (
        collect_sorted_rows(result, "key.doc_id", "item_id") == expected
        and 50 < len(expected) < 250
    )


def test_splitting_seeds_of_common_phrase_preserves_overlaps(spark, monkeypatch):
    rng = random.Random(5)

    def generate_text_with_phrase() -> str:
        colors = [
            "red",
            "green",
            "blue",
            "black",
            "white",
            "grey",
            "pink",
            "brown",
            "gold",
            "teal",
            "tan",
            "lime",
        ]
        prefix, suffix = (rng.choices(colors, k=rng.randint(0, 3)) for _ in range(2))
        return " ".join(
            [*prefix, "which of the following answers is the best", *suffix]
        )

    items = [(item_id or None, generate_text_with_phrase()) for item_id in range(150)]
    items = [(item_id, text) for item_id, text in items if len(text.split()) > 9]
    rows = [(doc_id, generate_text_with_phrase()) for doc_id in range(250)]
    documents = make_documents(spark, rows)
    benchmark = make_benchmark(spark, items)
    split_overlaps = collect_sorted_rows(
        benchmark_overlaps(documents, benchmark),
        "key.doc_id",
        "item_id",
        "first_word",
        "last_word",
    )
    assert len({text for _, text in items}) > decontamination.MAX_CONTEXTS
    monkeypatch.setattr(decontamination, "MAX_CONTEXTS", len(items))
    unsplit_overlaps = collect_sorted_rows(
        benchmark_overlaps(documents, benchmark),
        "key.doc_id",
        "item_id",
        "first_word",
        "last_word",
    )
    expected = {
        doc_id
        for doc_id, text in rows
        if any(overlaps(text, item) for _, item in items)
    }
    assert (
        split_overlaps == unsplit_overlaps
        and {row[0] for row in split_overlaps} == expected
        and 10 < len(expected) < 90
    )


def test_overlap_span_is_reported_as_word_offsets(spark):
    documents = make_documents(spark, [(1, f"one two three {prose(7, 20)} four")])
    result = benchmark_overlaps(
        documents, make_benchmark(spark, [(9, prose(7, 20)), (5, prose(7, 20))])
    )
    assert collect_sorted_rows(result, "item_id", "first_word", "last_word") == [
        (5, 3, 22)
    ]


def test_flags_only_sample_documents_containing_benchmark_item(spark, medium_dir):
    items = [
        " ".join(tokenize_words(text))
        for (text,) in read_sample_rows(medium_dir, "benchmark", ("text",))
    ]
    texts = [
        (doc_id, " ".join(tokenize_words(text)))
        for doc_id, text in read_sample_rows(medium_dir)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert (
        collect_sorted_rows(
            queries.contaminated_documents(spark, medium_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("########",))


@pytest.mark.parametrize("broadcast_keys", [0, corpus.MAX_BROADCAST_KEYS])
def test_edge_case_rows_are_flagged_and_filtered_by_their_own_text(
    spark, small_partitions, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    item_texts = (prose(1), prose(2), prose(4))
    benchmark = make_benchmark(
        spark,
        [
            (None, item_texts[0]),
            (1, item_texts[1]),
            (1, item_texts[2]),
            (2, None),
            (3, ""),
        ],
    )
    flags = collect_sorted_rows(
        flag_contaminated(make_edge_case_documents(spark), benchmark)
    )
    assert Counter(flags) == Counter(
        (doc_id, text in item_texts, int(text in item_texts))
        for doc_id, text in EDGE_CASE_ROWS
    )
    decontaminated = decontaminate(make_edge_case_documents(spark), benchmark)
    assert decontaminated.dtypes == make_edge_case_documents(spark).dtypes
    assert Counter(collect_sorted_rows(decontaminated, "doc_id", "text")) == Counter(
        row for row in EDGE_CASE_ROWS if row[1] not in item_texts
    )


def test_empty_tables(spark):
    assert decontaminate(
        make_edge_case_documents(spark), make_benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(
        make_documents(spark, []), make_benchmark(spark, [(1, prose(1))])
    ).isEmpty()
