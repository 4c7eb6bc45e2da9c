"""Gold star schema: four dimensions and three facts.

Facts join their required product dimension with an inner join (unknown or non-current
products vanish) and the optional store dimension with a left join (NULL attributes).
Measures use current prices, unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweave.operators.history import current_versions
from lakeweave.operators.joins import as_of_join

# Table properties published with each gold table. With change_capture, the rows changed
# since the previous version are stored beside the table.
GOLD_PROPERTIES = {
    "dim_customers": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "high", "change_capture": "true"},
    "dim_products": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "low", "change_capture": "true"},
    "dim_stores": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "low", "change_capture": "true"},
    "dim_calendar": {"quality": "gold", "owner_team": "DataEngineering", "data_sensitivity": "low", "change_capture": "true"},
    "fact_sales": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "medium", "change_capture": "true"},
    "fact_returns": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "medium", "change_capture": "true"},
    "fact_inventory_snapshot": {"quality": "gold", "owner_team": "Analytics", "data_sensitivity": "medium", "change_capture": "true"},
}
GOLD_COMMENTS = {
    "dim_customers": "Current customer versions from the type-2 history",
    "dim_products": "Current product versions from the type-2 history",
    "dim_stores": "Stores enriched with sales region and district",
    "dim_calendar": "Calendar days as landed",
    "fact_sales": "Valid sales at current prices with store country and sales region",
    "fact_returns": "Distinct valid returns at current cost with store country and sales region",
    "fact_inventory_snapshot": "Stock per store, product and date with product name and store attributes",
}
FACT_CLUSTER_KEYS = ["store_id", "product_id"]
# Keys by which changed rows are matched; rows of tables without one are counted.
CAPTURE_KEYS = {
    "dim_customers": ["customer_id"],
    "dim_products": ["product_id"],
    "dim_stores": ["store_id"],
    "fact_sales": ["transaction_id"],
    "fact_inventory_snapshot": ["store_id", "product_id", "inventory_date"],
}


def _with_text_id(df: DataFrame, key: str) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) if c == key else F.col(c) for c in df.columns])


def dim_customers(customer_history: DataFrame) -> DataFrame:
    return _with_text_id(current_versions(customer_history), "customer_id")


def dim_products(product_history: DataFrame) -> DataFrame:
    return _with_text_id(current_versions(product_history), "product_id")


def dim_stores(silver_stores: DataFrame) -> DataFrame:
    return silver_stores


def dim_calendar(raw_calendar: DataFrame) -> DataFrame:
    return raw_calendar


def _store_attributes(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_country", F.col("sales_region").alias("data_region"))


def fact_sales(transactions: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    prices = products.select("product_id", "product_retail_price", "product_cost")
    joined = transactions.join(prices, "product_id", "inner").join(_store_attributes(stores), "store_id", "left")
    revenue = F.col("quantity") * F.col("product_retail_price")
    return joined.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        "transaction_date",
        "store_country",
        "data_region",
        revenue.alias("total_revenue"),
        (revenue - F.col("quantity") * F.col("product_cost")).alias("total_profit"),
    )


def sales_as_sold(transactions: DataFrame, product_history: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Sales at the price, cost and membership card of their own date, beside their revenue at
    today's price. Sales of unknown products are left out, as in the sales fact."""
    date = F.col("transaction_date")
    priced = as_of_join(transactions, product_history, "product_id", date, ["product_retail_price", "product_cost"], "_product", "inner")
    sold = as_of_join(priced, customer_history, "customer_id", date, ["member_card"], "_customer")
    price, cost = F.col("_product.product_retail_price"), F.col("_product.product_cost")
    revenue = F.col("quantity") * price
    return sold.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "store_id",
        "quantity",
        "transaction_date",
        price.alias("price_at_sale"),
        cost.alias("cost_at_sale"),
        revenue.alias("revenue_at_sale"),
        (revenue - F.col("quantity") * cost).alias("profit_at_sale"),
        (F.col("quantity") * F.col("_product.current.product_retail_price")).alias("current_revenue"),
        F.col("_customer.member_card").alias("member_card_at_sale"),
    )


def fact_returns(returns: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    costs = products.select("product_id", "product_cost")
    joined = returns.join(costs, "product_id", "inner").join(_store_attributes(stores), "store_id", "left")
    return joined.select(
        "return_date",
        "store_id",
        "product_id",
        F.col("quantity").alias("returned_quantity"),
        (F.col("quantity") * F.col("product_cost")).alias("total_return_cost"),
        "store_country",
        "data_region",
    )


def fact_inventory_snapshot(inventory: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    names = products.select("product_id", "product_name")
    joined = inventory.join(names, "product_id", "inner").join(_store_attributes(stores), "store_id", "left")
    return joined.select(
        "inventory_date",
        "store_id",
        "product_id",
        "stock_on_hand",
        "reorder_flag",
        "product_name",
        "store_country",
        "data_region",
    )
