"""Tests for the review comment classifier and theme extraction. All review text is synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import product

import pytest

from orderlake.ml.comments import comment_dissatisfaction_model
from orderlake.ml.themes import comment_themes
from orderlake.plain_sql import load_statements
from orderlake.plans import source
from tests.comparing import (
    area_under_curve,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.shops import review, write_shop

LATER = datetime(2020, 7, 1)


def test_dissatisfaction_model_meets_minimum_holdout_auc(spark, large_dir):
    predictions = collect_sorted_rows(comment_dissatisfaction_model(spark, large_dir))
    expected_sql = f"""SELECT review_id, order_id, (review_score <= 2)::INT FROM ({load_statements()["ratings"]})
        WHERE has_comment = 1 AND review_score <> 3 AND review_creation_date >= '{LATER}'"""
    assert_same_rows(
        [row[:3] for row in predictions], fetch_sql_rows(large_dir, expected_sql)
    )
    assert area_under_curve([row[2:] for row in predictions]) >= 0.85


def test_prediction_uses_normalized_tokens_from_full_message(spark, tmp_path):
    train = [
        review("bad", "o1", 1, "péssimo, não chegou"),
        review("good", "o2", 5, "ótimo, chegou cedo"),
    ]
    messages = {
        "accented": "Péssimo!",
        "shouted": "PESSIMO",
        "pleased": "ótimo",
        "empty": "",
        "long": "blá " * 10_000,
        "long and sour": "blá " * 10_000 + "péssimo",
    }
    holdout = [
        review(review_id, score=4, message=message, answered=LATER)
        for review_id, message in messages.items()
    ]
    predictions_df = comment_dissatisfaction_model(
        spark, write_shop(tmp_path, {source.REVIEWS: train + holdout * 2})
    )
    probs = dict(
        collect_sorted_rows(predictions_df, "review_id", "unhappy_probability")
    )
    assert predictions_df.count() == len(messages)
    assert (
        1
        >= probs["accented"]
        == probs["shouted"]
        > probs["empty"]
        > probs["pleased"]
        >= 0
    )
    assert probs["long and sour"] > probs["long"]


def test_probability_defaults_to_half_without_training_data(spark, tmp_path):
    data_dir = write_shop(
        tmp_path, {source.REVIEWS: [review(message="ótimo", answered=LATER)]}
    )
    assert_same_rows(
        collect_sorted_rows(comment_dissatisfaction_model(spark, data_dir)),
        [("r1", "o1", 0, 0.5)],
    )
    assert collect_sorted_rows(comment_themes(spark, data_dir)) == [
        (1, "otimo", 1, 5.0, 0.0)
    ]


def test_recovers_known_themes_and_counts_each_review_once_per_theme(spark, tmp_path):
    rated_messages = [
        *[(1, "Entrega atrasada. ENTREGA ATRASADA!")] * 4,
        *[(2, "produto quebrado")] * 3,
        *[(5, "A qualidade é excelente")] * 5,
        (3, "qualidade excelente; mas a entrega foi atrasada"),
        (10, "produto quebrado"),
        (4, "🙂"),
        (4, "nan"),
    ]
    reviews = [
        review(f"r{i}", score=score, message=message)
        for i, (score, message) in enumerate(rated_messages)
    ]
    themes = collect_sorted_rows(
        comment_themes(
            spark, write_shop(tmp_path, {source.REVIEWS: reviews * 2}), themes=3
        )
    )
    assert_same_rows(
        [
            (rank, *sorted((top_terms or "").split()), *rest)
            for rank, top_terms, *rest in themes
        ],
        [
            (1, "atrasada", "entrega", 5, 1.4, 0.8),
            (2, "produto", "quebrado", 4, 2.0, 1.0),
            (3, "excelente", "qualidade", 6, 28 / 6, 0.0),
            (4, 1, 4.0, 0.0),
        ],
    )


def test_themes_cover_all_reviews_with_large_sparse_vocabulary(
    spark, tmp_path, empty_dir
):
    vocabulary = [
        "zz" + "".join(letters) for letters in product("bcdfghjklmnpqrs", repeat=3)
    ]
    messages = [
        " ".join(vocabulary[start : start + 6]) for start in range(0, 3000, 6)
    ] * 4
    reviews = [review(f"r{i}", message=message) for i, message in enumerate(messages)]
    themes = comment_themes(
        spark, write_shop(tmp_path, {source.REVIEWS: reviews})
    ).collect()
    assert len(themes) == 8 and all(theme.top_terms for theme in themes)
    assert sum(theme.review_count for theme in themes) == len(reviews)
    assert comment_themes(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("sample", ["medium_dir", "large_dir"])
def test_complaint_types_form_distinct_low_rated_themes(spark, request, sample):
    themes = sorted(
        comment_themes(spark, request.getfixturevalue(sample))
        .dropna(subset="top_terms")
        .collect()
    )
    keywords_by_topic = {
        "late": {"atraso", "esperando", "rastreio"},
        "broken": {"defeito", "fragil", "torto", "trincado"},
        "wrong": {"diferente", "faltava", "modelo", "trocado"},
    }
    complaints = [
        set(theme.top_terms.split()) for theme in themes if theme.average_score < 2.6
    ]
    actual = {
        tuple(
            topic for topic, keywords in keywords_by_topic.items() if keywords & terms
        )
        for terms in complaints
    }
    assert (
        actual == {("late",), ("broken",), ("wrong",)} and themes[-1].average_score > 4
    )
