from __future__ import annotations

import json
import math
import random
import shutil
import statistics
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, when
from orderlake.jobs import predict
from orderlake.ml import baselines, evaluation, metrics, training
from orderlake.ml.features import FEATURES, delay_features
from orderlake.ml.model import ALERT_THRESHOLD, DelayModel, ClassifierSpec
from orderlake.ml.risk import DEFAULT_RISK
from orderlake.plain_sql import load_statements
from orderlake.plans import gold, source
from orderlake.plans.source import APPROVED_AT, SHIPPED_AT, ESTIMATED_DELIVERY_AT
from orderlake.shop import Shop
from orderlake.sources.lake import Lake
from tests.comparing import (
    area_under_curve,
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.shops import (
    NOON,
    change,
    customer,
    item,
    order,
    make_valid_tables,
    product,
    values,
    write_shop,
)

STATEMENTS = load_statements()


def test_features_use_fallbacks_for_missing_values(spark, tmp_path):
    pending_kwargs = {"status": "processing", "days_late": None}
    tables = make_valid_tables() | {
        source.CUSTOMERS: [customer(), customer("far", zip_prefix="99999", state=None)],
        source.PRODUCTS: [product(), product("inside out", "new", 7, -1, 1, 1)],
        source.ORDERS: [
            order("past", days_late=3),
            order("backwards", "far", **pending_kwargs, **{SHIPPED_AT: NOON}),
            order("unapproved", **pending_kwargs, **{APPROVED_AT: None}),
            order("waiting", **pending_kwargs, **{SHIPPED_AT: None}),
        ],
        source.ITEMS: [
            item("backwards", 1, "inside out", price=None),
            *map(item, ("past", "unapproved", "waiting")),
        ],
    }
    common_features = (1, 100.0, 10.0, 500.0, 1000.0, 0.0, 500 / 1001, 0, 1.0, 1.0)
    assert collect_sorted_rows(delay_features(spark, write_shop(tmp_path, tables))) == [
        (
            "backwards",
            1,
            0.0,
            10.0,
            7.0,
            -1.0,
            0.0,
            0.0,
            0,
            DEFAULT_RISK,
            DEFAULT_RISK,
            24.0,
        ),
        ("unapproved", *common_features, 24.0),
        ("waiting", *common_features, 23.0),
    ]


def test_roc_auc_gives_half_credit_for_ties(spark):
    rng = random.Random(2)
    samples = [
        (rng.randrange(2), rng.choice((0.5, round(rng.random(), 2))))
        for _ in range(400)
    ]
    rows = [*(("mixed", *pair) for pair in samples), ("punctual", 0, 0.3)]
    auc_df = metrics.roc_auc(
        values(spark, "kind string, is_delayed int, score double", rows),
        "score",
        ["kind"],
    )
    late_count = sum(label for label, _ in samples)
    assert_same_rows(
        collect_sorted_rows(auc_df),
        [
            ("mixed", 400, late_count, area_under_curve(samples)),
            ("punctual", 1, 0, None),
        ],
    )


def test_permille_bucketing_is_exact_at_boundaries(spark):
    boundaries = [(k / 1000, k) for k in range(1001)] + [
        (math.nextafter(k / 1000, 0), k - 1) for k in range(1, 1001)
    ]
    df = values(spark, "probability double, expected int", boundaries)
    assert df.filter(
        evaluation.highest_permille(col("probability")) != col("expected")
    ).isEmpty()


@pytest.fixture(scope="module")
def trained(spark, large_dir, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Train and save a random forest; return the lake directory and holdout (order_id, label, probability) rows."""
    lake_dir = str(tmp_path_factory.mktemp("trained"))
    return lake_dir, collect_sorted_rows(
        training.train_delay_model(spark, large_dir, lake_dir)
    )


def test_random_forest_meets_minimum_holdout_auc(trained, large_dir):
    _, holdout = trained
    expected_sql = f"SELECT DISTINCT order_id, is_delayed FROM ({STATEMENTS['delay_training_set']}) WHERE split = 'holdout'"
    assert_same_rows(
        [row[:2] for row in holdout], fetch_sql_rows(large_dir, expected_sql)
    )
    assert all(0 <= probability <= 1 for *_, probability in holdout)
    assert area_under_curve([row[1:] for row in holdout]) >= 0.78


def test_saved_model_includes_risk_tables_from_all_deliveries(
    spark, trained, large_dir
):
    risks = DelayModel.load(spark, f"{trained[0]}/model").risks
    for key_column, query_name in {
        "route_key": "route_risk",
        "category": "category_risk",
    }.items():
        expected = fetch_sql_rows(
            large_dir, f"SELECT {key_column}, risk FROM ({STATEMENTS[query_name]})"
        )
        assert_same_rows(collect_sorted_rows(risks.tables[key_column]), expected)


def test_handling_time_and_route_risk_have_highest_importance(spark, trained):
    importance = dict(
        Lake.at(spark, trained[0]).gold.read(gold.FEATURE_IMPORTANCE).collect()
    )
    assert importance.keys() == set(FEATURES) and sum(
        importance.values()
    ) == pytest.approx(1)
    assert set(sorted(importance, key=importance.get)[-2:]) == {
        "handling_time_h",
        "risk_route",
    }


def test_metrics_and_threshold_tuning_match_holdout_predictions(
    spark, trained, large_dir
):
    lake_dir, holdout = trained
    late_count = sum(label for _, label, _ in holdout)

    def count_tp_fp(threshold: float) -> tuple[int, int]:
        labels = [
            label for _, label, probability in holdout if probability >= threshold
        ]
        return sum(labels), len(labels) - sum(labels)

    actual = evaluation.delay_model_metrics(spark, large_dir).first()
    assert (actual.order_count, actual.late_orders, actual.tp, actual.fp) == (
        len(holdout),
        late_count,
        *count_tp_fp(ALERT_THRESHOLD),
    )
    assert (
        actual.recall_late >= 0.39
        and actual.precision_late >= 2 * late_count / len(holdout)
        and actual.f1_late >= 0.32
    )

    sweep = sorted(
        evaluation.tune_alert_threshold(spark, large_dir, lake_dir).collect()
    )
    assert [(row.true_alerts, row.false_alerts) for row in sweep] == [
        count_tp_fp(k / 1000) for k in range(1001)
    ]
    (best,) = (row for row in sweep if row.is_best)
    assert best == max(sweep, key=lambda row: row.f1) and best.f1 >= 0.32
    saved_config = json.loads(
        Path(lake_dir, "model", evaluation.TUNED_CONFIGURATION).read_text()
    )
    assert (saved_config["best_threshold"], saved_config["features"]) == (
        best.threshold_permille / 1000,
        list(FEATURES),
    )


def test_scores_all_orders_with_features_and_ranks_alerts(spark, trained, large_dir):
    lake_dir, _ = trained
    critical_df = predict.critical_orders(spark, large_dir, lake_dir)
    predictions = Lake.at(spark, lake_dir).gold.read(gold.PREDICTIONS).collect()
    hours = dict(
        fetch_sql_rows(
            large_dir,
            f"SELECT order_id, handling_time_h FROM ({STATEMENTS['delay_features']})",
        )
    )
    assert sorted(row.order_id for row in predictions) == sorted(hours)
    assert all(
        alert == (probability >= ALERT_THRESHOLD)
        for _, probability, alert in predictions
    )

    median_hours = statistics.median(hours.values())
    slow_probs, fast_probs = (
        [
            prob
            for order_id, prob, _ in predictions
            if (hours[order_id] > median_hours) == is_slow
        ]
        for is_slow in (True, False)
    )
    assert statistics.mean(slow_probs) > statistics.mean(fast_probs)

    sorted_alerts = sorted(
        (-probability, order_id)
        for order_id, probability, alert in predictions
        if alert
    )
    ranks = {order_id: rank for rank, (_, order_id) in enumerate(sorted_alerts, 1)}
    details = fetch_sql_rows(
        large_dir,
        f"""SELECT order_id, order_status, order_estimated_delivery_date, regiao, location_full,
            count(*), coalesce(sum(price + freight_value), 0)
        FROM shop_orders JOIN shop_order_items USING (order_id) JOIN ({STATEMENTS["dim_clientes"]}) USING (customer_id)
        GROUP BY ALL""",
    )
    expected = [
        (order_id, ranks.get(order_id), *rest)
        for order_id, *rest in details
        if order_id in hours
    ]
    assert_same_rows(
        collect_sorted_rows(critical_df.drop("probabilidade_atraso")), expected
    )


def test_backtest_trains_only_on_data_available_before_each_quarter(spark, large_dir):
    quarters = collect_sorted_rows(evaluation.delay_model_backtest(spark, large_dir))
    items = fetch_sql_rows(
        large_dir,
        f"""SELECT order_id, is_delayed, order_purchase_timestamp AS bought, order_delivered_customer_date AS delivered
        FROM ({STATEMENTS["described_items"]}) WHERE bought IS NOT NULL AND delivered IS NOT NULL""",
    )
    quarter_starts = [datetime(2020, month, 1) for month in (1, 4, 7, 10)] + [
        datetime(2021, 1, 1)
    ]
    assert len(quarters) == 4
    for quarter, *counts, auc in quarters:
        start, end = quarter_starts[quarter - 1 : quarter + 1]
        test_labels = {
            order_id: label
            for order_id, label, purchased_at, _ in items
            if start <= purchased_at < end
        }
        assert counts == [
            sum(max(timestamps) < start for _, _, *timestamps in items),
            len(test_labels),
            sum(test_labels.values()),
        ]
        assert auc >= 0.72


def test_model_selection_saves_candidate_with_highest_validation_auc(
    spark, medium_dir, lake, tmp_path
):
    candidates = {
        "blind": ClassifierSpec("random_forest", {"numTrees": 1, "maxDepth": 0}),
        "stump": ClassifierSpec("boosted_trees", {"maxIter": 1, "maxDepth": 1}),
        "logistic": evaluation.CANDIDATES["logistic"],
    }
    lake.gold.write(
        gold.FEATURE_IMPORTANCE,
        values(spark, gold.FEATURE_IMPORTANCE.ddl, [("price", 1.0)]),
    )
    leaderboard = evaluation.delay_model_selection(
        spark, medium_dir, str(tmp_path / "lake"), candidates
    ).collect()
    (best,) = (row for row in leaderboard if row.is_best)
    assert (
        best == max(leaderboard, key=lambda row: row.validation_auc)
        and best.holdout_auc >= 0.6
    )
    assert [
        (row.validation_auc, row.holdout_auc)
        for row in leaderboard
        if row.candidate == "blind"
    ] == [(0.5, None)]
    assert DelayModel.load(spark, lake.model_folder).family == best.family
    assert not lake.gold.read(gold.FEATURE_IMPORTANCE).isEmpty()


def test_logistic_baseline_matches_newton_raphson_solution(spark, medium_dir):
    columns = f"is_delayed, class_weight, {', '.join(FEATURES)}"
    train_sql = f"SELECT {columns} FROM ({STATEMENTS['delay_training_set']}) WHERE split = 'train'"
    rows = np.array(fetch_sql_rows(medium_dir, train_sql))
    labels = rows[:, 0]
    weights = rows[:, 1] / len(rows)
    features = rows[:, 2:]
    inputs = np.column_stack(
        [(features - features.mean(0)) / features.std(0), np.ones(len(rows))]
    )
    penalty = np.diag([0.01] * len(FEATURES) + [0])
    coefficients = np.zeros(len(FEATURES) + 1)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ coefficients))
        gradient = inputs.T @ (weights * (probs - labels)) + penalty @ coefficients
        coefficients -= np.linalg.solve(
            (inputs.T * weights * probs * (1 - probs)) @ inputs + penalty, gradient
        )
    expected = dict(zip((*FEATURES, "intercept"), np.exp(coefficients), strict=True))
    assert dict(
        baselines.delay_logistic_baseline(spark, medium_dir).collect()
    ) == pytest.approx(expected, rel=1e-6)


def test_constant_feature_has_unit_odds_ratio_and_zero_importance(spark, tmp_path):
    slow_handling = {SHIPPED_AT: NOON + timedelta(days=9)}
    orders = [
        order(f"o{n}", days_late=2, **slow_handling) if n < 40 else order(f"o{n}")
        for n in range(130)
    ]
    items = [item(row["order_id"], price="0.10") for row in orders]
    data_dir = write_shop(
        tmp_path, make_valid_tables() | {source.ORDERS: orders, source.ITEMS: items}
    )
    odds_ratios = dict(baselines.delay_logistic_baseline(spark, data_dir).collect())
    assert odds_ratios["handling_time_h"] > 1 and {
        odds_ratios[name] for name in FEATURES if name != "handling_time_h"
    } == {1}
    importance = dict(training.delay_feature_importance(spark, data_dir).collect())
    assert importance == dict.fromkeys(FEATURES, 0) | {"handling_time_h": 1}


def test_training_is_independent_of_holdout_labels_and_partitioning(spark, medium_dir):
    spark.range(1).observe(Observation(), count("*")).collect()
    history = training.History.of(Shop.open(spark, medium_dir))
    is_train = training.purchased_before(history.holdout_start)
    label = when(is_train, col("is_delayed")).otherwise(1 - col("is_delayed"))
    altered_history = replace(
        history,
        deliveries=history.deliveries.withColumn("is_delayed", label).repartition(5),
    )
    original_scores, altered_scores = (
        collect_sorted_rows(history.score_holdout(DelayModel.fit(variant.examples)))
        for variant in (history, altered_history)
    )
    assert_same_rows(original_scores, altered_scores)


@pytest.mark.parametrize(
    ("past", "probability"), [([], DEFAULT_RISK), ([order("past")], 0.0)]
)
def test_scores_orders_when_history_has_no_late_deliveries(
    spark, tmp_path, past, probability
):
    tables = {
        source.ORDERS: [*past, order(status="shipped", days_late=None)],
        source.ITEMS: [item("past"), item()],
    }
    data_dir = write_shop(tmp_path, make_valid_tables() | tables)
    assert_same_rows(
        collect_sorted_rows(predict.predict_order_delays(spark, data_dir)),
        [("o1", probability, 0)],
    )
    assert baselines.delay_logistic_baseline(spark, data_dir).isEmpty()


def test_alert_outcomes_use_latest_order_state(spark, tmp_path):
    latest_states = {
        "late": order("late", days_late=1),
        "punctual": order("punctual", days_late=1 - 1 / 86400),
        "unpromised": order("unpromised", **{ESTIMATED_DELIVERY_AT: None}),
        "canceled": order("canceled", status="canceled", days_late=None),
        "postponed": order(
            "postponed",
            status="shipped",
            days_late=None,
            bought=NOON + timedelta(minutes=1),
        ),
    }
    alert_flags = {
        "late": 1,
        "punctual": 1,
        "unpromised": 0,
        "canceled": 1,
        "postponed": 0,
        "silent": 0,
    }
    snapshot = [
        order(order_id, status="shipped", days_late=None) for order_id in alert_flags
    ]
    change_feed = [
        change(10 + i, state, NOON + timedelta(days=11))
        for i, state in enumerate(latest_states.values())
    ]
    data_dir = write_shop(
        tmp_path,
        {
            source.ORDERS: snapshot,
            source.CHANGES: [*change_feed * 2, change(1, snapshot[0])],
        },
    )
    predictions_df = values(
        spark,
        gold.PREDICTIONS.ddl,
        [(order_id, 0.5, alert) for order_id, alert in alert_flags.items()],
    )
    Lake.at(spark, f"{tmp_path}/lake").gold.write(gold.PREDICTIONS, predictions_df)
    assert collect_sorted_rows(
        predict.delay_alert_outcomes(spark, data_dir, f"{tmp_path}/lake")
    ) == [
        ("canceled", 0.5, 1, "closed", 240, None),
        ("late", 0.5, 1, "late", 240, "hit"),
        ("postponed", 0.5, 0, "open", 240, None),
        ("punctual", 0.5, 1, "on_time", 240, "false_alarm"),
        ("silent", 0.5, 0, "overdue", 240, "miss"),
        ("unpromised", 0.5, 0, "on_time", None, "quiet"),
    ]
