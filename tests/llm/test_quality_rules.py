from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.quality_rules import (
    BASE_SIGNALS,
    LabelModel,
    drop_low_quality,
    score_quality,
    text_signals,
)
from orderlake.plain_sql import load_statements
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_sample_rows,
    query_documents,
)


def reference_signals(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(byte in b"#*$%&|<>" for byte in data)
    return (
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "🙂#\n", "a\x0b"], k=rng.randint(0, 60))))
        for n in range(200)
    ]
    rows += EDGE_CASE_ROWS
    signals = text_signals(make_documents(spark, rows))
    expected = Counter((doc_id, *reference_signals(text)) for doc_id, text in rows)
    assert Counter(collect_sorted_rows(signals, "doc_id", *BASE_SIGNALS)) == expected


def test_sample_verdicts_match_sql_and_held_out_labels(spark, medium_dir):
    verdicts = queries.quality_verdicts(spark, medium_dir)
    expected = query_documents(medium_dir, load_statements()["base_text_signals"])
    assert_same_rows(
        collect_sorted_rows(verdicts, "doc_id", *BASE_SIGNALS, "base_failed"), expected
    )

    assert verdicts.filter("base_failed AND kept").isEmpty()
    kept_by_id = dict(
        collect_sorted_rows(verdicts.filter("NOT base_failed"), "doc_id", "kept")
    )
    labels = [
        row
        for row in read_sample_rows(medium_dir, "labels", ("doc_id", "quality"))
        if row[0] in kept_by_id
    ]
    pass_rates = [
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality == label])
        for label in (0, 1)
    ]
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(4)
    accuracies = (0.95, 0.85, 0.7, 0.6)
    labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((40_000, 4)) < accuracies, labels, -labels) * (
        rng.random((40_000, 4)) < 0.8
    )
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 4)
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )
    assert model.posterior((1, 0, -1, -1)) > 0.5 > model.posterior((-1, 0, 1, 1))


def test_tolerates_single_negative_vote_but_rejects_low_quality_text(spark):
    # Text deliberately corrupted for this test.
    noisy_texts = [
        prose(1).replace(" ", " | "),
        prose(2).upper().replace(" ", "!! "),
        prose(3).replace(" ", "$$$ "),
    ]
    texts = [
        *noisy_texts,
        prose(4, 100) + " $5 & $6 & $7 & $8 & $9 & 10% & 20%",
        *map(prose, range(10, 60)),
    ]
    scored_df = score_quality(make_documents(spark, enumerate(texts)))
    assert collect_sorted_rows(scored_df.filter("NOT kept"), "doc_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert -1 in scored_df.filter("doc_id = 3").first().votes


def test_clean_corpus_is_retained_and_signals_need_no_udf_or_shuffle(spark, medium_dir):
    assert (
        drop_low_quality(
            make_documents(spark, enumerate(map(prose, range(100))))
        ).count()
        == 100
    )
    plan = (
        text_signals(spark.read.parquet(f"{medium_dir}/documents.parquet"))
        ._jdf.queryExecution()
        .toString()
    )
    assert not [node for node in ("Python", "Arrow", "Exchange") if node in plan]


def test_quality_filter_handles_edge_cases_and_preserves_schema(spark):
    filtered_df = drop_low_quality(make_edge_case_documents(spark))
    assert filtered_df.dtypes == make_edge_case_documents(spark).dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        -8,
        4,
        6,
        6,
        7,
        7,
    ]
    assert score_quality(make_documents(spark, [])).isEmpty()
