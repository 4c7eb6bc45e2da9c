"""Approximate reports stay within their stated error of the exact answers."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from lakeweave.functions import utc_month_start
from lakeweave.plans import reports
from lakeweave.plans.retail import RetailModel
from tests.conftest import data_dir


def test_approx_distinct_customers_within_five_percent(spark):
    sales = RetailModel(spark, data_dir("sf0.01")).fact_sales.cache()
    approx = reports.approx_customers_by_store_month(sales)
    exact = sales.withColumn("month", utc_month_start(F.col("transaction_date"))).groupBy("store_id", "month").agg(
        F.count_distinct("customer_id").alias("exact")
    )
    exact = exact.withColumnsRenamed({"store_id": "s", "month": "m"})
    cond = approx["store_id"].eqNullSafe(exact["s"]) & approx["month"].eqNullSafe(exact["m"])
    joined = approx.join(exact, cond, "full_outer").collect()
    assert all(r.approx_customers is not None and r.exact is not None for r in joined)
    for r in joined:
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_are_values_near_target_rank(spark):
    sales = RetailModel(spark, data_dir("sf0.01")).fact_sales
    q = reports.approx_revenue_quantiles_by_region(sales).collect()
    values = {}
    for r in sales.select("data_region", "total_revenue").collect():
        if r.total_revenue is not None:
            values.setdefault(r.data_region, []).append(r.total_revenue)
    for row in q:
        v = sorted(values[row.data_region])
        n = len(v)
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in v
            lo = sum(1 for x in v if x < got) + 1
            hi = sum(1 for x in v if x <= got)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_baskets_are_worked_out_once(spark, tmp_path):
    day = datetime(2026, 1, 5, tzinfo=timezone.utc)
    rows = [("c", "s", "p1", day), ("c", "s", "p2", day), ("c", "s", "p2", day), ("d", "s", "p1", day), (None, "s", "p1", day), ("c", "s", "p3", None)]
    spark.createDataFrame(rows, "customer_id string, store_id string, product_id string, transaction_date timestamp").write.parquet(str(tmp_path / "sales"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # Without adaptive execution the plan shows what is reused before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = reports.products_bought_together(spark.read.parquet(str(tmp_path / "sales")))
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert [tuple(row) for row in pairs.collect()] == [("p1", "p2", 1, 1.0)]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1
