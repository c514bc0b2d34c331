"""Tests for SparkSession helpers: pickling by value, concurrent actions and temporary config overrides."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from tillsight.models.purchase_outlook import expected_purchases
from tillsight.operators.tile_product import multiply_shard
from tillsight.session import (
    run_concurrently,
    session_settings,
    register_module_by_value,
)


@pytest.mark.parametrize("task_code", [expected_purchases, multiply_shard])
def test_executor_code_unpickles_without_package_installed(task_code):
    register_module_by_value(task_code.__module__)
    script = "import pickle, sys; sys.modules['tillsight'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task_code), check=True
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert spark.conf.getAll == original_conf
