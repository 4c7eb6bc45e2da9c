"""Silver datasets: typed, deduplicated and validated views of the bronze inputs.

Every builder takes DataFrames and returns a DataFrame; storage happens in
``lakeweave.plans.refresh``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweave.functions import id_text, parse_timestamp, strict_int, surrogate_key
from lakeweave.operators.dedup import asc, desc, first_per_key
from lakeweave.operators.history import scd2_history
from lakeweave.operators.joins import lookup_left_join
from lakeweave.operators.quality import Rule, quarantine, expect_or_drop, rule_counts
from lakeweave.sources.topic import (
    INVENTORY_PAYLOAD,
    INVENTORY_TOPIC,
    ORDER_PAYLOAD,
    ORDER_TOPIC,
    decode,
    topic_messages,
)

BATCH_SOURCE = "BATCH_CSV"
STREAM_SOURCE = "KAFKA_STREAM"

# Quality rules per dataset, in evaluation order.
TRANSACTION_RULES = [
    Rule("valid_id", "transaction_id IS NOT NULL"),
    Rule("valid_quantity", "quantity > 0"),
]
RETURN_RULES = [Rule("valid_quantity", "quantity > 0")]
CUSTOMER_RULES = [Rule("valid_id", "customer_id IS NOT NULL")]
PRODUCT_RULES = [Rule("valid_id", "product_id IS NOT NULL")]

CUSTOMER_TRACKED = [
    "customer_address",
    "customer_city",
    "customer_state_province",
    "marital_status",
    "yearly_income",
    "member_card",
]
# Further order among a customer's documents of one load that agree on every tracked
# column (repeated documents, some with fields missing).
CUSTOMER_TIE_BREAK = [
    "first_name",
    "last_name",
    "customer_postal_code",
    "customer_country",
    "birthdate",
    "gender",
    "total_children",
    "email",
    "phone",
    "_source_system",
]
PRODUCT_TRACKED = ["product_retail_price", "product_cost"]
STORE_TRACKED = ["region_id", "store_type", "total_sqft", "grocery_sqft"]

# Which of the rows with one transaction id is kept.
STAGED_ORDER = [desc("quantity"), asc("transaction_date"), asc("customer_id"), asc("product_id"), asc("store_id")]
STOCK_KEYS = ["store_id", "product_id", "inventory_date"]
STOCK_ORDER = [desc("kafka_timestamp"), desc("partition"), desc("offset")]
STOCK_COLUMNS = ["inventory_date", "store_id", "product_id", "stock_on_hand", "reorder_flag"]

STAGED_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "store_id",
    "quantity",
    "transaction_date",
    "source_type",
]


def batch_transactions(raw_transactions: DataFrame, *further: Column) -> DataFrame:
    """Conform landed CSV sales rows; the id joins store, customer, product and raw date.
    ``further`` columns of the landed rows come last."""
    return raw_transactions.select(
        surrogate_key("batch", F.col("store_id"), F.col("customer_id"), F.col("product_id"), F.col("transaction_date")).alias(
            "transaction_id"
        ),
        id_text(F.col("customer_id")).alias("customer_id"),
        id_text(F.col("product_id")).alias("product_id"),
        id_text(F.col("store_id")).alias("store_id"),
        strict_int(F.col("quantity")).alias("quantity"),
        parse_timestamp(F.col("transaction_date")).alias("transaction_date"),
        F.lit(BATCH_SOURCE).alias("source_type"),
        *further,
    )


def decoded_orders(topic_log: DataFrame) -> DataFrame:
    """Distinct order-topic messages, decoded."""
    return decode(topic_messages(topic_log, ORDER_TOPIC), ORDER_PAYLOAD)


def stream_transactions(orders: DataFrame) -> DataFrame:
    """Conform decoded order messages. The id is ``order_id`` when the payload layout has
    it; otherwise a synthetic id of customer, product and raw date."""
    if "order_id" in orders.columns:
        tx_id = F.col("order_id").cast("string")
    else:
        tx_id = surrogate_key("stream", F.col("customer_id"), F.col("product_id"), F.col("transaction_date"))
    return orders.select(
        tx_id.alias("transaction_id"),
        id_text(F.col("customer_id")).alias("customer_id"),
        id_text(F.col("product_id")).alias("product_id"),
        id_text(F.col("store_id")).alias("store_id"),
        F.col("quantity").cast("int").alias("quantity"),
        parse_timestamp(F.col("transaction_date")).alias("transaction_date"),
        F.lit(STREAM_SOURCE).alias("source_type"),
    )


def staged_transactions(raw_transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Landed sales and decoded order messages unified, one row per transaction id (NULL is one id).

    The survivor of a repeated id has the highest quantity (NULL last), then the earliest
    date, then the smallest customer, product and store ids (NULLs last).
    """
    unified = batch_transactions(raw_transactions).unionByName(stream_transactions(orders))
    return first_per_key(unified, ["transaction_id"], STAGED_ORDER).select(*STAGED_COLUMNS)


def identified_transactions(raw_transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of ``staged_transactions`` that have an id, for plans that need no others.

    Few rows share an id, so they are compared after the shuffle only. Dropping some before it
    too would make every task sort all the rows that it reads.
    """
    unified = batch_transactions(raw_transactions).unionByName(stream_transactions(orders))
    dealt = unified.where(F.col("transaction_id").isNotNull()).repartition("transaction_id")
    return first_per_key(dealt, ["transaction_id"], STAGED_ORDER).select(*STAGED_COLUMNS)


def silver_transactions(staged: DataFrame) -> DataFrame:
    return expect_or_drop(staged, TRANSACTION_RULES)


def quarantine_transactions(staged: DataFrame, clock: datetime) -> DataFrame:
    return quarantine(staged, TRANSACTION_RULES, clock)


def silver_stores(raw_stores: DataFrame, raw_regions: DataFrame) -> DataFrame:
    """One row per store (latest load wins) with region attributes; a repeated region
    cannot multiply a store because regions are deduplicated first."""
    stores = first_per_key(raw_stores, ["store_id"], [desc("_ingestion_timestamp")])
    regions = first_per_key(raw_regions, ["region_id"], [desc("_ingestion_timestamp")]).select(
        "region_id", "sales_region", "sales_district"
    )
    joined = lookup_left_join(stores, regions, "region_id")
    return joined.select(
        id_text(F.col("store_id")).alias("store_id"),
        id_text(F.col("region_id")).alias("region_id"),
        "store_type",
        "store_name",
        "store_city",
        "store_state",
        "store_country",
        "sales_region",
        "sales_district",
        F.col("total_sqft").try_cast("int").alias("total_sqft"),
        F.col("grocery_sqft").try_cast("int").alias("grocery_sqft"),
    )


def mapped_returns(raw_returns: DataFrame) -> DataFrame:
    """Typed, distinct returns before the quantity rule."""
    return raw_returns.select(
        parse_timestamp(F.col("return_date")).alias("return_date"),
        id_text(F.col("product_id")).alias("product_id"),
        id_text(F.col("store_id")).alias("store_id"),
        strict_int(F.col("quantity")).alias("quantity"),
    ).distinct()


def silver_returns(raw_returns: DataFrame) -> DataFrame:
    """Typed distinct returns with a positive quantity; rejects are dropped, not quarantined."""
    return expect_or_drop(mapped_returns(raw_returns), RETURN_RULES)


def decoded_inventory(topic_log: DataFrame) -> DataFrame:
    """Distinct inventory-topic messages, decoded, with their partition and offset."""
    return decode(topic_messages(topic_log, INVENTORY_TOPIC), INVENTORY_PAYLOAD, keep_position=True)


def typed_inventory(decoded: DataFrame) -> DataFrame:
    """Typed stock from decoded inventory messages, with their broker time and position.

    The date column is chosen once for the payload layout: ``inventory_date`` when the
    layout has it, else ``stock_date``.
    """
    date_col = "inventory_date" if "inventory_date" in decoded.columns else "stock_date"
    return decoded.select(
        parse_timestamp(F.col(date_col)).alias("inventory_date"),
        id_text(F.col("store_id")).alias("store_id"),
        id_text(F.col("product_id")).alias("product_id"),
        F.col("stock_on_hand").cast("int").alias("stock_on_hand"),
        F.col("reorder_flag").cast("int").alias("reorder_flag"),
        "kafka_timestamp",
        "partition",
        "offset",
    )


def silver_inventory(decoded: DataFrame) -> DataFrame:
    """Stock, one row per store, product and parsed date (NULL equal to NULL): the latest
    message by broker time, then partition, then offset."""
    return first_per_key(typed_inventory(decoded), STOCK_KEYS, STOCK_ORDER).select(*STOCK_COLUMNS)


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer type-2 history keyed by id, sequenced by load time."""
    return scd2_history(
        expect_or_drop(raw_customers, CUSTOMER_RULES),
        ["customer_id"],
        "_ingestion_timestamp",
        CUSTOMER_TRACKED,
        tie_break=CUSTOMER_TIE_BREAK,
    )


def silver_products(raw_products: DataFrame) -> DataFrame:
    """Product type-2 history keyed by id, tracking retail price and cost."""
    return scd2_history(
        expect_or_drop(raw_products, PRODUCT_RULES), ["product_id"], "_ingestion_timestamp", PRODUCT_TRACKED
    )


def store_history(raw_stores: DataFrame) -> DataFrame:
    """Store type-2 history across landed store files, tracking type, region and size.

    Rows without an id form one history. There may be many of them, so repeats within a load
    are dropped before the shuffle.
    """
    once = first_per_key(raw_stores, ["store_id", "_ingestion_timestamp"], [desc(c) for c in STORE_TRACKED])
    return scd2_history(once, ["store_id"], "_ingestion_timestamp", STORE_TRACKED)


def expectation_metrics(staged: DataFrame, raw_returns: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Passed and failed counts for every quality rule on the rows it guards."""
    return (
        rule_counts(staged, TRANSACTION_RULES, "silver_transactions")
        .unionByName(rule_counts(mapped_returns(raw_returns), RETURN_RULES, "silver_returns"))
        .unionByName(rule_counts(raw_customers, CUSTOMER_RULES, "silver_customers"))
        .unionByName(rule_counts(raw_products, PRODUCT_RULES, "silver_products"))
    )


def quarantine_summary(staged: DataFrame, clock: datetime) -> DataFrame:
    """Quarantined staged rows per feed and failed-rule combination, with their share of
    the feed's staged rows."""
    q = quarantine_transactions(staged, clock)
    groups = q.groupBy("source_type", "quarantine_reasons").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    totals = staged.groupBy("source_type").agg(F.count(F.lit(1)).alias("_staged"))
    return groups.join(totals, "source_type", "left").select(
        "source_type", "quarantine_reasons", "rows", (F.col("rows") / F.col("_staged")).cast("double").alias("share")
    )
