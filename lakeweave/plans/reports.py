"""Analytics over the star schema.

Each report aggregates its fact before any further join, so joins see one row per group
rather than one per transaction, and Spark's partial aggregation combines hot keys
(a large store, a frequent customer) inside each map task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeweave.functions import parse_timestamp, utc_day, utc_month_start
from lakeweave.operators.dedup import asc, desc, first_per_key
from lakeweave.operators.quality import Rule, all_pass, evaluate_rules

# Size of the distinct-customer sketch (log2 of its buckets). A DataSketches HLL sketch
# counts small sets exactly (coupon list and set modes) and, once it switches to buckets,
# has a relative standard error of about 1.04 / sqrt(2 ** 14) = 0.8%, so estimates stay well
# inside a 5% band. Sketches merge, so Spark aggregates partially before the shuffle.
DISTINCT_SKETCH_LG_K = 14
# Rank accuracy of the revenue quantile sketch (rank error about n / accuracy).
QUANTILE_ACCURACY = 10_000
COUNTRY_VOCABULARY = ("USA", "Canada", "Mexico")


def money_sum(column: str):
    """Sum of a money column, accumulated as an exact decimal so the result does not depend
    on how rows are partitioned, returned as double."""
    return F.sum(F.col(column).cast("decimal(38,10)")).cast("double")


def revenue_by_region(sales: DataFrame) -> DataFrame:
    return sales.groupBy("data_region").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        money_sum("total_revenue").alias("revenue"),
        money_sum("total_profit").alias("profit"),
    )


def sales_by_store_month(sales: DataFrame) -> DataFrame:
    return (
        sales.withColumn("month", utc_month_start(F.col("transaction_date")))
        .groupBy("store_id", "month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("transactions"),
            F.sum("quantity").cast("long").alias("units"),
            money_sum("total_revenue").alias("revenue"),
            money_sum("total_profit").alias("profit"),
        )
    )


def approx_customers_by_store_month(sales: DataFrame, lg_k: int = DISTINCT_SKETCH_LG_K) -> DataFrame:
    sketch = F.hll_sketch_agg(F.col("customer_id"), lg_k)
    return (
        sales.withColumn("month", utc_month_start(F.col("transaction_date")))
        .groupBy("store_id", "month")
        .agg(F.hll_sketch_estimate(sketch).cast("long").alias("approx_customers"))
    )


def approx_revenue_quantiles_by_region(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("total_revenue", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("data_region").agg(q.alias("_q")).select(
        "data_region",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_products_by_region(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per region (ties by product id text).

    The rank filter lets Spark limit each region's candidates inside each map task
    before the shuffle.
    """
    per_product = sales.groupBy("data_region", "product_id").agg(money_sum("total_revenue").alias("revenue"))
    w = Window.partitionBy("data_region").orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last())
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("data_region", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")
    )


def return_rate_by_product(sales: DataFrame, returns: DataFrame) -> DataFrame:
    sold = sales.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("sold_units"))
    returned = returns.groupBy("product_id").agg(F.sum("returned_quantity").cast("long").alias("returned_units"))
    joined = sold.join(returned, "product_id", "full_outer")
    sold_units = F.coalesce(F.col("sold_units"), F.lit(0)).cast("long")
    returned_units = F.coalesce(F.col("returned_units"), F.lit(0)).cast("long")
    return joined.select(
        "product_id",
        sold_units.alias("sold_units"),
        returned_units.alias("returned_units"),
        F.when(sold_units != 0, returned_units.cast("double") / sold_units.cast("double")).alias("return_rate"),
    )


def reorder_alerts(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("store_id", "inventory_date").agg(
        F.count(F.lit(1)).cast("long").alias("products"),
        F.count_if(F.col("reorder_flag") == 1).cast("long").alias("flagged"),
        F.sum("stock_on_hand").cast("long").alias("stock_on_hand"),
    )


def customer_sales_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("transactions"),
        money_sum("total_revenue").alias("revenue"),
    )
    cards = customers.select("customer_id", "member_card")
    return per_customer.join(cards, "customer_id", "left").select("customer_id", "member_card", "transactions", "revenue")


def sales_by_day_of_week(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per calendar year and weekday. Sales are summed per UTC day first, so the
    calendar join sees one row per day."""
    per_day = (
        sales.filter(F.col("transaction_date").isNotNull())
        .groupBy(utc_day(F.col("transaction_date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("total_revenue").cast("decimal(38,10)")).alias("rev"))
    )
    days = calendar.select(
        utc_day(parse_timestamp(F.col("calendar_date"), ("M/d/yyyy",))).alias("day"), "day_of_week", "calendar_year"
    ).filter(F.col("day").isNotNull())
    one_per_day = first_per_key(days, ["day"], [asc("calendar_year"), asc("day_of_week")])
    joined = per_day.join(one_per_day, "day", "inner")
    return joined.groupBy("calendar_year", "day_of_week").agg(
        F.sum("n").cast("long").alias("transactions"), F.sum("rev").cast("double").alias("revenue")
    )


def orphan_transactions_report(transactions: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per feed: valid rows, rows dropped for an unknown product, kept rows with an unknown
    store, and kept rows whose known store has no sales region."""
    known_products = products.select("product_id", F.lit(True).alias("_has_product"))
    known_stores = stores.select("store_id", F.lit(True).alias("_has_store"), "sales_region")
    joined = transactions.select("source_type", "product_id", "store_id").join(
        known_products, "product_id", "left"
    ).join(known_stores, "store_id", "left")
    kept = F.col("_has_product").isNotNull()
    return joined.groupBy("source_type").agg(
        F.count(F.lit(1)).cast("long").alias("valid"),
        F.count_if(~kept).cast("long").alias("dropped_unknown_product"),
        F.count_if(kept & F.col("_has_store").isNull()).cast("long").alias("unknown_store"),
        F.count_if(kept & F.col("_has_store").isNotNull() & F.col("sales_region").isNull()).cast("long").alias("no_region"),
    )


def unmatched_country_stores(stores: DataFrame, vocabulary=COUNTRY_VOCABULARY) -> DataFrame:
    """Stores whose country text matches no entitlement value exactly, with the vocabulary
    value it would match after trimming and case folding."""
    country = F.col("store_country")
    folded = F.lower(F.trim(country))
    suggestion = None
    for value in vocabulary:
        term = F.when(folded == F.lit(value.lower()), F.lit(value))
        suggestion = term if suggestion is None else suggestion.when(folded == F.lit(value.lower()), F.lit(value))
    return stores.filter(country.isNull() | ~country.isin(list(vocabulary))).select(
        "store_id", "store_country", suggestion.alias("suggested_country")
    )


def stock_cover(stock: DataFrame, sales: DataFrame, window: timedelta = timedelta(days=90)) -> DataFrame:
    """How long the latest counted stock of each product lasts in each store, in days, at the
    rate of sale of the ``window`` before the count. Rows without a store count as one store."""
    keys = ["store_id", "product_id"]
    latest = first_per_key(stock, keys, [desc("inventory_date")])
    counted = latest.select(*[F.col(c).alias(f"_{c}") for c in keys], F.unix_micros("inventory_date").alias("_counted"))
    same = F.col("store_id").eqNullSafe(F.col("_store_id")) & (F.col("product_id") == F.col("_product_id"))
    # One counted row per store and product, so the period only filters what the keys joined.
    age = F.col("_counted") - F.unix_micros("transaction_date")
    recent = sales.join(counted, same).where((age >= 0) & (age < window // timedelta(microseconds=1)))
    sold = recent.groupBy("_store_id", "_product_id").agg(F.sum("quantity").alias("_sold"))
    units = F.coalesce("_sold", F.lit(0)).cast("bigint")
    return latest.join(sold, same, "left").select(
        *keys,
        "inventory_date",
        "stock_on_hand",
        "reorder_flag",
        units.alias("units_sold"),
        F.when(units > 0, F.col("stock_on_hand") * F.lit(window / timedelta(days=1)) / units).alias("days_of_cover"),
    )


def sales_load_reconciliation(landed: DataFrame, staged: DataFrame, products: DataFrame, rules: list[Rule]) -> DataFrame:
    """What became of every landed row, per source: published in the sales fact, quarantined, or
    without a known product.

    ``landed`` has ``source`` and the ``transaction_id`` that staging gives each row; ``staged``
    the one row kept per id. A row shares the fate of its id. Rows are counted per source and
    id before they are traced, so repeated rows and rows without an id stay few.
    """
    groups = landed.groupBy("source", "transaction_id").agg(F.count(F.lit(1)).alias("rows"))
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    judged = evaluate_rules(staged, rules)
    fate = F.when(~all_pass(rules), "quarantined").when(F.col("_known"), "published").otherwise("no_product")
    fates = judged.where("transaction_id IS NOT NULL").join(known, "product_id", "left").select("transaction_id", fate.alias("fate"))
    traced = groups.join(fates, "transaction_id", "left").withColumn("fate", F.coalesce("fate", F.lit("quarantined")))
    counts = [F.coalesce(F.sum(F.when(F.col("fate") == f, F.col("rows"))), F.lit(0)).alias(f) for f in ("published", "quarantined", "no_product")]
    total = F.sum("rows")
    return traced.groupBy("source").agg(total.alias("rows_landed"), *counts, (total - F.count(F.lit(1))).alias("repeats"))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share baskets (what one customer buys in one store on one day), and
    how much more often than chance they do."""
    basket = ["customer_id", "store_id", "day"]
    bought = sales.select("customer_id", "store_id", utc_day(F.col("transaction_date")).alias("day"), "product_id")
    # Every step below needs all columns of the same rows, so that Spark works them out and shuffles
    # them once: the joins find their NULL checks in place, and counting baskets looks at their products.
    items = bought.where(" AND ".join(f"{c} IS NOT NULL" for c in bought.columns)).distinct()
    sizes = items.groupBy(*basket).agg(F.count("product_id").alias("_size"))
    baskets = sizes.agg(F.count_if(F.col("_size") > 0)).scalar()
    held = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_held"))
    pairs = (
        items.withColumnRenamed("product_id", "product_a")
        .join(items.withColumnRenamed("product_id", "product_b"), basket)
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(held.toDF(f"product_{side}", f"_{side}"), f"product_{side}")
    lift = F.col("baskets") * baskets.cast("double") / (F.col("_a") * F.col("_b"))
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))
