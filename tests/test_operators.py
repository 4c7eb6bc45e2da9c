import datetime as dt

from pyspark.sql import functions as F

from lakeweave.operators.change_feed import apply_change_feed, apply_row_changes, change_feed, row_changes
from lakeweave.operators.dedup import asc, desc, first_per_key
from lakeweave.operators.quality import Rule, evaluate_rules, quarantined_rows, rule_counts, valid_rows
from lakeweave.plans import gold, reports, silver
from tests.compare import multiset

RULES = [Rule("valid_id", "transaction_id IS NOT NULL"), Rule("valid_quantity", "quantity > 0")]
CLOCK = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_sales_measures(spark):
    tx = spark.createDataFrame([("t1", "c", "p1", "s", 10, None), ("t2", "c", "p2", "s", 2, None)],
                               "transaction_id string, customer_id string, product_id string, store_id string, quantity int, transaction_date timestamp")
    products = spark.createDataFrame([("p1", 25.0, 15.0), ("p2", 100.0, 60.0)], "product_id string, product_retail_price double, product_cost double")
    stores = spark.createDataFrame([], "store_id string, store_country string, sales_region string")
    rows = {r.transaction_id: (r.total_revenue, r.total_profit) for r in gold.fact_sales(tx, products, stores).collect()}
    assert rows == {"t1": (250.0, 100.0), "t2": (200.0, 80.0)}


def test_return_cost_and_unknown_product_vanishes(spark):
    ret = spark.createDataFrame([(None, "p1", "s", 5), (None, "p2", "s", 1), (None, "p9", "s", 3)],
                                "return_date timestamp, product_id string, store_id string, quantity int")
    products = spark.createDataFrame([("p1", 12.5), ("p2", 40.0)], "product_id string, product_cost double")
    stores = spark.createDataFrame([], "store_id string, store_country string, sales_region string")
    got = sorted(r.total_return_cost for r in gold.fact_returns(ret, products, stores).collect())
    assert got == [40.0, 62.5]


def test_quality_rules_split_staged_rows(spark):
    staged = spark.createDataFrame(
        [("a", 5), ("b", 0), ("c", -3), ("d", 12), (None, 2), ("e", None), (None, None)],
        "transaction_id string, quantity int",
    )
    ev = evaluate_rules(staged, RULES)
    valid = valid_rows(ev, RULES)
    quarantined = quarantined_rows(ev, RULES, CLOCK)
    assert sorted(r.transaction_id for r in valid.collect()) == ["a", "d"]
    reasons = {(r.transaction_id, r.quantity): r.quarantine_reasons for r in quarantined.collect()}
    assert reasons[(None, None)] == "Failed expectation: transaction_id IS NOT NULL; Failed expectation: quantity > 0"
    assert reasons[("e", None)] == "Failed expectation: quantity > 0"
    assert valid.count() + quarantined.count() == staged.count()
    counts = {r.rule_name: (r.passed_records, r.failed_records) for r in rule_counts(staged, RULES, "x").collect()}
    assert counts == {"valid_id": (5, 2), "valid_quantity": (3, 4)}


def test_first_per_key_order_and_null_key(spark):
    df = spark.createDataFrame(
        [("k", 1, "b"), ("k", 3, "z"), ("k", 3, "a"), (None, 1, "x"), (None, None, "y"), (None, 5, "w")],
        "key string, q int, tag string",
    )
    got = {r.key: (r.q, r.tag) for r in first_per_key(df, ["key"], [desc("q"), asc("tag")]).collect()}
    assert got == {"k": (3, "a"), None: (5, "w")}


def test_union_and_dedup_keeps_three_of_four(spark):
    staged_batch = spark.createDataFrame(
        [("2/1/1997", None, 1, 10, 100, "2"), ("1997-01-03", None, 2, 11, 100, "1")],
        "transaction_date string, stock_date string, product_id long, customer_id long, store_id long, quantity string",
    ).withColumns({"_source_file": F.lit("f.csv"), "_ingestion_timestamp": F.current_timestamp()})
    value = b'{"order_id": "o1", "transaction_date": "2025-01-01", "product_id": 3, "customer_id": 12, "store_id": 101, "quantity": 4}'
    log = spark.createDataFrame(
        [(b"k", value, "order-stream-v2", 0, 5, dt.datetime(2025, 1, 1), 0),
         (b"k", value, "order-stream-v2", 0, 6, dt.datetime(2025, 1, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    staged = silver.staged_transactions(staged_batch, silver.decoded_orders(log))
    assert staged.count() == 3
    assert {r.source_type for r in staged.collect()} == {"BATCH_CSV", "KAFKA_STREAM"}


def test_sales_with_an_id_are_compared_after_the_shuffle_only(spark):
    landed = spark.createDataFrame(
        [("1997-01-03", 2, 11, 100, "1"), ("1997-01-03", 2, 11, 100, "5"), (None, None, None, 100, "x")],
        "transaction_date string, product_id long, customer_id long, store_id long, quantity string",
    )
    orders = spark.createDataFrame(
        [("o1", "2025-01-01", 3, 12, 101, 4), ("o1", "2025-01-02", 3, 12, 101, 4), (None, "2025-01-01", 3, 12, 101, 9), ("batch-100", None, 1, 1, 1, 1)],
        "order_id string, transaction_date string, product_id long, customer_id long, store_id long, quantity int",
    )
    identified = silver.identified_transactions(landed, orders)
    # What Spark does before the shuffle stands below it in the plan.
    plan = identified._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1
    below = plan.split("Exchange hashpartitioning(transaction_id")[1]
    assert "Sort" not in below and "WindowGroupLimit" not in below
    staged = silver.staged_transactions(landed, orders)
    assert sorted(map(str, identified.collect())) == sorted(map(str, staged.where("transaction_id IS NOT NULL").collect()))
    assert identified.count() == 3


def test_store_lookup_is_not_multiplied(spark):
    ts1, ts2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    stores = spark.createDataFrame(
        [(1, 10, "A", "S1", "c", "st", "USA", 100, 50, "f", ts1), (2, 20, "B", "S2", "c", "st", "Canada", None, 5, "f", ts1)],
        "store_id long, region_id long, store_type string, store_name string, store_city string, store_state string, "
        "store_country string, total_sqft long, grocery_sqft long, _source_file string, _ingestion_timestamp timestamp",
    )
    regions = spark.createDataFrame(
        [(10, "North", "D1", "f", ts1), (10, "North", "D1 NEW", "g", ts2), (20, "South", "D2", "f", ts1)],
        "region_id long, sales_region string, sales_district string, _source_file string, _ingestion_timestamp timestamp",
    )
    got = {r.store_id: r.sales_district for r in silver.silver_stores(stores, regions).collect()}
    assert got == {"1": "D1 NEW", "2": "D2"}


def test_change_feed_round_trip(spark):
    schema = "customer_id string, card string, _ingestion_timestamp int"
    old = spark.createDataFrame([("1", "A", 1), ("2", "B", 1), ("3", None, 1), ("4", "D", 1)], schema)
    new = spark.createDataFrame([("1", "A", 2), ("2", "X", 2), ("3", None, 2), ("5", "E", 2)], schema)
    feed = change_feed(old, new, ["customer_id"], ignore=("_ingestion_timestamp",))
    kinds = sorted((r._change_type, r.customer_id) for r in feed.collect())
    assert kinds == [("delete", "4"), ("insert", "5"), ("update_postimage", "2"), ("update_preimage", "2")]
    applied = apply_change_feed(old, feed, ["customer_id"]).drop("_ingestion_timestamp")
    assert multiset(applied.collect()) == multiset(new.drop("_ingestion_timestamp").collect())


def test_top_products_ranks_without_gaps(spark):
    sales = spark.createDataFrame(
        [("R", str(p), float(p % 4)) for p in range(15)] + [(None, "1", 9.0)],
        "data_region string, product_id string, total_revenue double",
    )
    out = reports.top_products_by_region(sales).collect()
    r = sorted((x.rank, x.product_id) for x in out if x.data_region == "R")
    assert [k for k, _ in r] == list(range(1, 11))
    assert r[0] == (1, "11")
    assert [x.product_id for x in out if x.data_region is None] == ["1"]


def test_changes_of_rows_without_a_key(spark):
    schema = "day string, note string, _ingestion_timestamp int"
    old = spark.createDataFrame([("a", None, 1), ("a", None, 1), ("a", None, 2), ("b", "x", 1), ("c", "y", 1)], schema)
    new = spark.createDataFrame([("a", None, 9), ("b", "x", 9), ("b", "x", 9), ("b", "x", 9), ("d", "y", 9)], schema)
    feed = row_changes(old, new, ignore=("_ingestion_timestamp",))
    kinds = sorted((r._change_type, r.day) for r in feed.collect())
    assert kinds == [("delete", "a"), ("delete", "a"), ("delete", "c"), ("insert", "b"), ("insert", "b"), ("insert", "d")]
    plain = "_ingestion_timestamp"
    applied = apply_row_changes(old.drop(plain), feed.drop(plain))
    assert multiset(applied.collect()) == multiset(new.drop(plain).collect())
    assert row_changes(old, old.repartition(3)).count() == 0


def test_sales_take_the_versions_of_their_own_date(spark):
    def day(n):
        return dt.datetime(2026, 1, n)

    products = spark.createDataFrame(
        [(1, 10.0, 4.0, day(5), day(9)), (1, 12.0, None, day(9), None), (2, None, 1.0, day(5), None)],
        "product_id long, product_retail_price double, product_cost double, __START_AT timestamp, __END_AT timestamp",
    )
    customers = spark.createDataFrame(
        [(7, "Gold", day(3), day(9)), (7, None, day(9), None)], "customer_id long, member_card string, __START_AT timestamp, __END_AT timestamp"
    )
    sales = [
        ("early", "7", "1", day(1)), ("open", "7", "1", day(5)), ("switch", "7", "1", day(9)), ("undated", "7", "1", None),
        ("stranger", "8", "1", day(8)), ("nobody", None, "2", day(8)), ("unknown product", "7", "3", day(8)),
    ]
    transactions = spark.createDataFrame(
        [(i, c, p, "s", 2, d) for i, c, p, d in sales],
        "transaction_id string, customer_id string, product_id string, store_id string, quantity int, transaction_date timestamp",
    )
    found = {r.transaction_id: tuple(r)[6:] for r in gold.sales_as_sold(transactions, products, customers).collect()}
    assert found == {
        "early": (10.0, 4.0, 20.0, 12.0, 24.0, "Gold"),
        "open": (10.0, 4.0, 20.0, 12.0, 24.0, "Gold"),
        "switch": (12.0, None, 24.0, None, 24.0, None),
        "undated": (12.0, None, 24.0, None, 24.0, None),
        "stranger": (10.0, 4.0, 20.0, 12.0, 24.0, None),
        "nobody": (None, 1.0, None, None, None, None),
    }


def test_payload_layouts_without_the_usual_column(spark):
    """An older producer's messages have no order id, and name the stock date otherwise."""
    orders = spark.createDataFrame(
        [("2026-01-02", 1, 2, 3, 4)], "transaction_date string, customer_id long, product_id long, store_id long, quantity int"
    )
    assert silver.stream_transactions(orders).first().transaction_id == "stream-1-2-2026-01-02"
    stock = spark.createDataFrame(
        [("2026-01-02", 1, 2, 3, 0, CLOCK, 0, 0)],
        "stock_date string, store_id long, product_id long, stock_on_hand int, reorder_flag int, kafka_timestamp timestamp, partition int, offset long",
    )
    assert silver.silver_inventory(stock).first().inventory_date == dt.datetime(2026, 1, 2)
