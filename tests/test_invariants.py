"""Laws that hold on the sf0.01 tables."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeweave.plans import reports
from lakeweave.plans.retail import RetailModel
from tests.conftest import data_dir


def test_valid_and_quarantined_partition_staged(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    staged, valid, quarantined = m.staged_transactions, m.silver_transactions, m.quarantine_transactions
    assert valid.count() + quarantined.count() == staged.count()
    assert valid.select("transaction_id").distinct().count() == valid.count()
    assert quarantined.filter(F.col("transaction_id").isNull()).count() <= 1
    assert valid.join(quarantined, "transaction_id", "left_semi").count() == 0


def test_history_has_one_open_version_and_no_gaps(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    for history, key in ((m.silver_customers, "customer_id"), (m.silver_products, "product_id")):
        open_per_key = history.groupBy(key).agg(F.count_if(F.col("__END_AT").isNull()).alias("open"))
        assert open_per_key.filter("open != 1").count() == 0
        w = Window.partitionBy(key).orderBy("__START_AT")
        chained = history.withColumn("_next", F.lead("__START_AT").over(w))
        assert chained.filter(~F.col("__END_AT").eqNullSafe(F.col("_next"))).count() == 0
        assert history.filter(F.col("__END_AT") <= F.col("__START_AT")).count() == 0


def test_fact_sales_law_per_feed(spark):
    m = RetailModel(spark, data_dir("sf0.01"))
    orphans = {r.source_type: r for r in reports.orphan_transactions_report(m.silver_transactions, m.dim_products, m.dim_stores).collect()}
    facts = {r.source_type: r["count"] for r in m.fact_sales.join(m.silver_transactions.select("transaction_id", "source_type"), "transaction_id").groupBy("source_type").count().collect()}
    for feed, row in orphans.items():
        assert row.valid - row.dropped_unknown_product == facts.get(feed, 0)
