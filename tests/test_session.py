"""Tests for running a background task concurrently with a `with` block."""

from threading import Event

import pytest

from clipkeep.session import alongside


def test_background_task_runs_concurrently_and_inherits_local_properties(spark):
    sc, block_started = spark.sparkContext, Event()

    def task():
        return (
            block_started.wait(60),
            sc.getLocalProperty("owner"),
            spark.range(3).count(),
        )

    sc.setLocalProperty("owner", "nightly")
    try:
        with alongside(spark, task) as future:
            block_started.set()
    finally:
        sc.setLocalProperty("owner", None)
    assert future.result() == (True, "nightly", 3)


def test_background_task_exception_propagates(spark):
    with pytest.raises(ZeroDivisionError), alongside(spark, lambda: 1 / 0):
        pass


def test_waits_for_background_task_when_block_raises(spark):
    with pytest.raises(KeyError), alongside(spark, spark.range(3).count) as future:
        raise KeyError
    assert future.done()
