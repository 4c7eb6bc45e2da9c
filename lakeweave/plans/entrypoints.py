"""Job entry points: each takes a session and the folder of raw tables and returns the
job's result as a DataFrame.

Batch datasets and reports return their (lazy) definition; jobs that store tables write
under the session's lakehouse root (see ``lakeweave.session.lakehouse_root``) and return
what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeweave.functions import date_format_class, parse_timestamp, utc_days_between
from lakeweave.functions.parsing import ISO_FORMATS
from lakeweave.operators.change_feed import change_feed
from lakeweave.operators.governance import (
    Entitlements,
    TableRef,
    effective_tags,
    governed_read as governed_read_op,
    mask_name_columns as mask_name_columns_op,
    mask_pii_columns as mask_pii_columns_op,
    rejected_tags,
    row_filter_by_country as row_filter_by_country_op,
    row_filter_by_region as row_filter_by_region_op,
)
from lakeweave.operators.history import versions_as_of
from lakeweave.plans import governance, gold, reports, silver, telemetry
from lakeweave.plans.retail import RetailModel
from lakeweave.sources.lakehouse import row_counts
from lakeweave.plans.refresh import log_refresh_telemetry, publish_dataset, refresh_gold, refresh_silver
from lakeweave.session import lakehouse_root
from lakeweave.sources.audit import AuditLog
from lakeweave.sources.lakehouse import Lakehouse
from lakeweave.sources.raw import RawTables
from lakeweave.streaming.stock import LiveStock
from lakeweave.streaming.ingest import ingest_topic, message_log_stream, read_bronze
from lakeweave.sources.topic import INVENTORY_PAYLOAD, MESSAGE_ID, ORDER_PAYLOAD, ORDER_TOPIC, decode, distinct_messages, message_problem

DEFAULT_PIPELINE = "retail-gold"
DEFAULT_AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)


def _model(spark: SparkSession, folder: str) -> RetailModel:
    return RetailModel(spark, folder)


# ---- silver -------------------------------------------------------------------------

def staged_transactions(spark, folder):
    return _model(spark, folder).staged_transactions


def silver_transactions(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "silver_transactions")


def quarantine_transactions(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "quarantine_transactions")


def silver_stores(spark, folder):
    return _model(spark, folder).silver_stores


def silver_returns(spark, folder):
    return _model(spark, folder).silver_returns


def silver_inventory(spark, folder):
    return _model(spark, folder).silver_inventory


def silver_customers(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "silver_customers")


def silver_products(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "silver_products")


def store_history(spark, folder):
    return silver.store_history(RawTables(spark, folder)["raw_stores"])


def expectation_metrics(spark, folder):
    m = _model(spark, folder)
    return silver.expectation_metrics(m.staged_transactions, m.raw["raw_returns"], m.raw["raw_customers"], m.raw["raw_products"])


def quarantine_summary(spark, folder):
    m = _model(spark, folder)
    return silver.quarantine_summary(m.staged_transactions, m.clock)


# ---- gold ---------------------------------------------------------------------------

def dim_customers(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "dim_customers")


def dim_products(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "dim_products")


def dim_stores(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "dim_stores")


def dim_calendar(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "dim_calendar")


def fact_sales(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "fact_sales")


def fact_returns(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "fact_returns")


def fact_inventory_snapshot(spark, folder):
    return publish_dataset(*_workspace(spark), _model(spark, folder), "fact_inventory_snapshot")


# ---- reports ------------------------------------------------------------------------

def revenue_by_region(spark, folder):
    return reports.revenue_by_region(_model(spark, folder).fact_sales)


def sales_by_store_month(spark, folder):
    return reports.sales_by_store_month(_model(spark, folder).fact_sales)


def approx_customers_by_store_month(spark, folder):
    return reports.approx_customers_by_store_month(_model(spark, folder).fact_sales)


def approx_revenue_quantiles_by_region(spark, folder):
    return reports.approx_revenue_quantiles_by_region(_model(spark, folder).fact_sales)


def top_products_by_region(spark, folder):
    return reports.top_products_by_region(_model(spark, folder).fact_sales)


def return_rate_by_product(spark, folder):
    m = _model(spark, folder)
    return reports.return_rate_by_product(m.fact_sales, m.fact_returns)


def reorder_alerts(spark, folder):
    return reports.reorder_alerts(_model(spark, folder).fact_inventory_snapshot)


def sales_as_sold(spark, folder):
    m = _model(spark, folder)
    return gold.sales_as_sold(m.silver_transactions, m.silver_products, m.silver_customers)


def stock_cover(spark, folder):
    m = _model(spark, folder)
    return reports.stock_cover(m.fact_inventory_snapshot, m.fact_sales)


def products_bought_together(spark, folder):
    return reports.products_bought_together(_model(spark, folder).fact_sales)


def sales_load_reconciliation(spark, folder):
    m = _model(spark, folder)
    files = silver.batch_transactions(m.raw["raw_transactions"], F.col("_source_file").alias("source"))
    orders = silver.stream_transactions(m.orders).withColumn("source", F.lit(ORDER_TOPIC))
    columns = ["source", "transaction_id"]
    landed = files.select(*columns).unionByName(orders.select(*columns))
    return reports.sales_load_reconciliation(landed, m.staged_transactions, m.dim_products, silver.TRANSACTION_RULES)


def customer_sales_summary(spark, folder):
    m = _model(spark, folder)
    return reports.customer_sales_summary(m.fact_sales, m.dim_customers)


def sales_by_day_of_week(spark, folder):
    m = _model(spark, folder)
    return reports.sales_by_day_of_week(m.fact_sales, m.dim_calendar)


def orphan_transactions_report(spark, folder):
    m = _model(spark, folder)
    return reports.orphan_transactions_report(m.silver_transactions, m.dim_products, m.dim_stores)


def unmatched_country_stores(spark, folder):
    return reports.unmatched_country_stores(_model(spark, folder).dim_stores)


# ---- history ------------------------------------------------------------------------

def customers_as_of(spark, folder, instant: datetime = DEFAULT_AS_OF):
    return versions_as_of(_model(spark, folder).silver_customers, instant)


def customer_change_feed(spark, folder):
    """Changes of the customer dimension between the previous load and the latest one. Only
    customers of the latest load can have changed, so only their history is built."""
    raw = RawTables(spark, folder)["raw_customers"]
    loaded = F.col("_ingestion_timestamp")
    latest = F.timestamp_micros(F.lit(raw.agg(F.max(F.unix_micros(loaded))).first()[0]).cast("bigint"))
    touched = raw.join(raw.where(loaded == latest).select("customer_id").distinct(), "customer_id", "left_semi")
    old = gold.dim_customers(silver.silver_customers(touched.where(loaded < latest)))
    new = gold.dim_customers(silver.silver_customers(touched))
    return change_feed(old, new.select(raw.columns + ["__START_AT", "__END_AT"]), ["customer_id"], ignore=("_ingestion_timestamp",))


def product_price_summary(spark, folder):
    h = _model(spark, folder).silver_products
    return h.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.min_by("product_retail_price", "__START_AT").alias("first_price"),
        F.max_by("product_retail_price", F.when(F.col("__END_AT").isNull(), F.lit(1))).alias("current_price"),
        F.min("product_retail_price").alias("min_price"),
        F.max("product_retail_price").alias("max_price"),
    )


def history_load_activity(spark, folder):
    m = _model(spark, folder)

    def activity(history, key, entity):
        first = F.min("__START_AT").over(Window.partitionBy(key))
        return (
            history.select(key, "__START_AT")
            .withColumn("_first", first)
            .groupBy(F.col("__START_AT").alias("load_time"))
            .agg(
                F.count_if(F.col("__START_AT") == F.col("_first")).cast("long").alias("new_keys"),
                F.count_if(F.col("__START_AT") != F.col("_first")).cast("long").alias("changed_keys"),
            )
            .select(F.lit(entity).alias("entity"), "load_time", "new_keys", "changed_keys")
        )

    return activity(m.silver_customers, "customer_id", "customers").unionByName(
        activity(m.silver_products, "product_id", "products")
    )


# ---- bronze profiles ----------------------------------------------------------------

def bronze_row_counts(spark, folder):
    raw = RawTables(spark, folder)
    tables = {
        name: raw[name]
        for name in ("raw_transactions", "raw_returns", "raw_stores", "raw_regions", "raw_calendar", "raw_customers", "raw_products")
    }
    log = raw["topic_messages"]
    counts = row_counts(tables)
    per_topic = log.filter(F.col("topic").isin("order-stream-v2", "inventory-stream-v2")).groupBy("topic").agg(
        F.count(F.lit(1)).cast("long").alias("row_count")
    )
    topics = spark.createDataFrame([("order-stream-v2",), ("inventory-stream-v2",)], "topic string")
    topic_counts = topics.join(per_topic, "topic", "left").select(
        F.concat(F.lit("topic_messages:"), F.col("topic")).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
    )
    return counts.unionByName(topic_counts)


def duplicate_delivery_report(spark, folder):
    """Repeated log rows and redelivered payloads per topic. Only hashes of the payloads are
    shuffled."""
    log = RawTables(spark, folder)["topic_messages"]
    messages = log.groupBy(*MESSAGE_ID).agg(F.count("*").alias("copies"), F.min(F.sha2("value", 256)).alias("payload"))
    payloads = F.count_distinct("payload") + F.max(F.col("payload").isNull().cast("int"))
    return messages.groupBy("topic").agg(
        F.sum("copies").alias("log_rows"),
        F.count("*").alias("messages"),
        payloads.cast("long").alias("distinct_payloads"),
        (F.count("*") - payloads).alias("redeliveries"),
    )


def undecodable_messages(spark, folder):
    messages = distinct_messages(RawTables(spark, folder)["topic_messages"])
    return messages.groupBy("topic", message_problem().alias("problem")).agg(F.count(F.lit(1)).cast("long").alias("messages"))


def late_message_report(spark, folder):
    messages = distinct_messages(RawTables(spark, folder)["topic_messages"])
    orders = decode(messages.filter(F.col("topic") == "order-stream-v2"), ORDER_PAYLOAD).select(
        "_source", "kafka_timestamp", F.col("transaction_date").alias("business_text")
    )
    stock = decode(messages.filter(F.col("topic") == "inventory-stream-v2"), INVENTORY_PAYLOAD).select(
        "_source", "kafka_timestamp", F.col("inventory_date").alias("business_text")
    )
    both = orders.unionByName(stock)
    business = parse_timestamp(F.col("business_text"), ISO_FORMATS)
    days = utc_days_between(business, F.col("kafka_timestamp"))
    bucket = (
        F.when(business.isNull(), F.lit("unknown"))
        .when(days < 0, F.lit("early"))
        .when(days == 0, F.lit("0"))
        .when(days <= 2, F.lit("1-2"))
        .when(days <= 7, F.lit("3-7"))
        .when(days <= 30, F.lit("8-30"))
        .otherwise(F.lit(">30"))
    )
    return both.groupBy(F.col("_source").alias("topic"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("long").alias("messages")
    )


def date_format_profile(spark, folder):
    raw = RawTables(spark, folder)
    tx = raw["raw_transactions"].select(
        F.explode(
            F.array(
                F.struct(F.lit("transaction_date").alias("column_name"), date_format_class(F.col("transaction_date")).alias("c")),
                F.struct(F.lit("stock_date").alias("column_name"), date_format_class(F.col("stock_date")).alias("c")),
            )
        ).alias("p")
    ).select(F.lit("raw_transactions").alias("table_name"), "p.column_name", F.col("p.c").alias("format_class"))
    rt = raw["raw_returns"].select(
        F.lit("raw_returns").alias("table_name"),
        F.lit("return_date").alias("column_name"),
        date_format_class(F.col("return_date")).alias("format_class"),
    )
    return tx.unionByName(rt).groupBy("table_name", "column_name", "format_class").agg(
        F.count(F.lit(1)).cast("long").alias("rows")
    )


# ---- telemetry ----------------------------------------------------------------------

def refresh_run_status(spark, folder, pipeline_name: str = DEFAULT_PIPELINE):
    return telemetry.refresh_run_status(RawTables(spark, folder)["run_events"], pipeline_name, datetime.now(timezone.utc))


def refresh_rows_processed(spark, folder, pipeline_name: str = DEFAULT_PIPELINE):
    return telemetry.refresh_rows_processed(RawTables(spark, folder)["run_events"], pipeline_name)


def run_summary(spark, folder):
    return telemetry.run_summary(RawTables(spark, folder)["run_events"])


def latest_state_event(spark, folder):
    return telemetry.latest_state_event(RawTables(spark, folder)["run_events"])


def expectation_results_by_run(spark, folder):
    return telemetry.expectation_results_by_run(RawTables(spark, folder)["run_events"])


def flow_durations(spark, folder):
    return telemetry.flow_durations(RawTables(spark, folder)["run_events"])


# ---- governance ---------------------------------------------------------------------

def _gov(spark, folder):
    raw = RawTables(spark, folder)
    return raw, effective_tags(raw["object_tags"]), Entitlements(raw["access_grants"])


def tag_assignment(spark, folder):
    """Effective tags; rejected assignments are stored with their reason in a side table."""
    tags = RawTables(spark, folder)["object_tags"]
    lakehouse, _ = _workspace(spark)
    lakehouse.write(rejected_tags(tags), "audit", "rejected_tag_assignments", "Tag assignments outside the vocabulary")
    return effective_tags(tags)


def rejected_tag_assignments(spark, folder):
    return rejected_tags(RawTables(spark, folder)["object_tags"])


def tag_compliance_audit(spark, folder):
    raw = RawTables(spark, folder)
    return governance.tag_compliance_audit(raw["catalog_objects"], raw["object_tags"])


def pii_tag_coverage(spark, folder):
    return governance.pii_tag_coverage(RawTables(spark, folder)["object_tags"])


def required_objects_check(spark, folder):
    return governance.required_objects_check(RawTables(spark, folder)["catalog_objects"])


def row_filter_by_country(spark, folder, user: str = "ca@example.com"):
    raw, tags, ents = _gov(spark, folder)
    return row_filter_by_country_op(_model(spark, folder).dim_stores, TableRef("gold", "dim_stores"), user, tags, ents)


def row_filter_by_region(spark, folder, user: str = "mx@example.com"):
    raw, tags, ents = _gov(spark, folder)
    return row_filter_by_region_op(_model(spark, folder).dim_stores, user, ents)


def mask_pii_columns(spark, folder, user: str = "guest@example.com"):
    raw, tags, ents = _gov(spark, folder)
    return mask_pii_columns_op(_model(spark, folder).dim_customers, TableRef("gold", "dim_customers"), user, tags, ents)


def mask_name_columns(spark, folder, user: str = "ca@example.com"):
    raw, tags, ents = _gov(spark, folder)
    return mask_name_columns_op(_model(spark, folder).dim_customers, user, ents)


def governed_read(spark, folder, user: str = "mx@example.com"):
    raw, tags, ents = _gov(spark, folder)
    return governed_read_op(_model(spark, folder).dim_customers, TableRef("gold", "dim_customers"), user, tags, ents)


def governed_preview(
    spark,
    folder,
    user: str = "ca@example.com",
    columns=("customer_id", "first_name", "customer_address", "customer_country"),
    n: int = 10,
):
    """The first ``n`` rows by customer id of the user's governed view (a top-n read)."""
    raw, tags, ents = _gov(spark, folder)
    view = governed_read_op(_model(spark, folder).dim_customers, TableRef("gold", "dim_customers"), user, tags, ents)
    return view.orderBy(F.col("customer_id").cast("string").asc_nulls_first()).limit(n).select(*columns)


def visible_rows_by_country(spark, folder, user: str = "ca@example.com"):
    m = _model(spark, folder)
    raw = m.raw
    tables = {
        "dim_stores": (m.dim_stores, TableRef("gold", "dim_stores"), "store_country"),
        "dim_customers": (m.dim_customers, TableRef("gold", "dim_customers"), "customer_country"),
    }
    return governance.visible_rows_by_country(tables, user, raw["object_tags"], raw["access_grants"])


def access_matrix(spark, folder):
    m = _model(spark, folder)
    return governance.access_matrix(m.dim_stores, m.dim_customers, m.raw["object_tags"], m.raw["access_grants"])


def territory_sales_by_user(spark, folder):
    m = _model(spark, folder)
    return governance.territory_sales_by_user(m.fact_sales, m.raw["access_grants"])


def store_country_normalization(spark, folder):
    m = _model(spark, folder)
    return governance.store_country_normalization(m.dim_stores, m.raw["object_tags"], m.raw["access_grants"])


def mask_verification(spark, folder):
    m = _model(spark, folder)
    return governance.mask_verification(m.silver_customers, m.raw["object_tags"], m.raw["access_grants"])


def governance_report(spark, folder):
    """The eight governance results. ``lakeweave.plans.governance.enforce`` turns a failed
    check into an error after the report is stored (see the refresh workflow)."""
    m = _model(spark, folder)
    raw = m.raw
    return governance.governance_report(spark, raw["catalog_objects"], raw["object_tags"], raw["access_grants"], m.silver_customers)


# ---- jobs that store tables ---------------------------------------------------------

def _workspace(spark):
    lakehouse = Lakehouse(spark, lakehouse_root(spark))
    return lakehouse, AuditLog(spark, lakehouse.folder("audit", "audit_logs"))


def silver_refresh(spark, folder):
    return refresh_silver(*_workspace(spark), _model(spark, folder))


def gold_refresh(spark, folder):
    lakehouse, audit = _workspace(spark)
    model = _model(spark, folder)
    refresh_silver(lakehouse, audit, model)
    return refresh_gold(lakehouse, audit, model.raw["raw_calendar"])


def run_telemetry_audit(spark, folder, pipeline_name: str = DEFAULT_PIPELINE):
    lakehouse, audit = _workspace(spark)
    log_refresh_telemetry(RawTables(spark, folder)["run_events"], pipeline_name, audit, datetime.now(timezone.utc))
    return audit.read_written()


def _topic_ingest(spark, folder, topic, payload, target):
    lakehouse, audit = _workspace(spark)
    records = message_log_stream(spark, RawTables(spark, folder).path("topic_messages"))
    path = lakehouse.folder("bronze", target)
    clock = datetime.now(timezone.utc)
    with audit.task("bronze_kafka_ingestion", target) as run:
        result = ingest_topic(records, topic, payload, path, lakehouse.checkpoint(target), clock)
        run.records_processed = result.rows_written
    return read_bronze(spark, path)


def orders_topic_ingest(spark, folder):
    return _topic_ingest(spark, folder, "order-stream-v2", ORDER_PAYLOAD, "raw_orders")


def inventory_topic_ingest(spark, folder):
    return _topic_ingest(spark, folder, "inventory-stream-v2", INVENTORY_PAYLOAD, "raw_inventory")


def live_stock_levels(spark, folder):
    live = LiveStock(_workspace(spark)[0])
    live.update(message_log_stream(spark, RawTables(spark, folder).path("topic_messages")))
    return live.levels()
