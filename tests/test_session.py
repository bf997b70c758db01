from __future__ import annotations

import pytest

from orderlake.session import StepsFailedError, apply_job_defaults, run_concurrently


def test_job_defaults_do_not_override_caller_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "9")
    apply_job_defaults(session)
    assert (
        float(session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor"))
        == 9
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_all_steps_run_and_nested_failures_preserve_step_names(spark):
    completed = []

    def fail() -> None:
        raise OSError("made-up failure")

    steps = {
        "outer": lambda: run_concurrently(spark, {"inner": fail}),
        "plain": fail,
        "fine": lambda: completed.append(1),
    }
    with pytest.raises(StepsFailedError) as exc_info:
        run_concurrently(spark, steps)
    assert list(exc_info.value.failures) == ["inner", "plain"] and completed


def test_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "daily run")
    try:
        assert run_concurrently(
            spark, {"step": lambda: sc.getLocalProperty("owner")}
        ) == {"step": "daily run"}
    finally:
        sc.setLocalProperty("owner", None)
