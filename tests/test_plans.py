"""Plan shape of every batch job: no Python evaluation on the data path, no cartesian
products or nested-loop joins, and filters reaching the scans."""

import inspect

import pytest

import lakeweave.plans.entrypoints as jobs
from lakeweave.plans.retail import RetailModel
from tests.conftest import data_dir

STORED_DATASETS = [*RetailModel.SILVER_TABLES, *RetailModel.GOLD_TABLES]
STORING = {"silver_refresh", "gold_refresh", "run_telemetry_audit", "orders_topic_ingest", "inventory_topic_ingest", "live_stock_levels", "tag_assignment"}
STORING |= set(STORED_DATASETS)
BATCH_JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in STORING
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", BATCH_JOBS + STORED_DATASETS)
def test_plan_shape(spark, name):
    """Datasets that a job stores are checked before they are written."""
    folder = data_dir("sf0.01")
    df = getattr(RetailModel(spark, folder), name) if name in STORED_DATASETS else getattr(jobs, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_topic_filter_reaches_the_scan(spark):
    plan = jobs.staged_transactions(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,order-stream-v2)]" in plan


def test_dimension_scan_reads_only_needed_columns(spark):
    plan = jobs.revenue_by_region(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    product_scans = [line for line in plan.splitlines() if "raw_products" in line and "ReadSchema" in line]
    assert product_scans and all("product_name" not in line for line in product_scans)


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = jobs.top_products_by_region(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
