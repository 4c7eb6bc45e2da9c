"""The retail model over one folder of raw tables.

``RetailModel`` wires the silver and gold builders to the raw inputs. DataFrames are
built lazily and reused, so a report that needs a fact and a dimension plans each of them
once; Spark then reuses identical exchanges inside the final plan.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.plans import gold, silver
from lakeweave.sources.lakehouse import Lakehouse
from lakeweave.sources.raw import RawTables
from lakeweave.streaming.ingest import read_bronze


class RetailModel:
    def __init__(self, spark: SparkSession, folder: str, clock: datetime | None = None):
        self.raw = RawTables(spark, folder)
        self.clock = clock or datetime.now(timezone.utc)

    # messages
    @cached_property
    def orders(self) -> DataFrame:
        return silver.decoded_orders(self.raw["topic_messages"])

    @cached_property
    def stock(self) -> DataFrame:
        return silver.decoded_inventory(self.raw["topic_messages"])

    # silver
    @cached_property
    def staged_transactions(self) -> DataFrame:
        return silver.staged_transactions(self.raw["raw_transactions"], self.orders)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return silver.silver_transactions(silver.identified_transactions(self.raw["raw_transactions"], self.orders))

    @cached_property
    def quarantine_transactions(self) -> DataFrame:
        return silver.quarantine_transactions(self.staged_transactions, self.clock)

    @cached_property
    def silver_stores(self) -> DataFrame:
        return silver.silver_stores(self.raw["raw_stores"], self.raw["raw_regions"])

    @cached_property
    def silver_returns(self) -> DataFrame:
        return silver.silver_returns(self.raw["raw_returns"])

    @cached_property
    def silver_inventory(self) -> DataFrame:
        return silver.silver_inventory(self.stock)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.raw["raw_customers"])

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.raw["raw_products"])

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.silver_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.silver_products)

    @cached_property
    def dim_stores(self) -> DataFrame:
        return gold.dim_stores(self.silver_stores)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        return gold.dim_calendar(self.raw["raw_calendar"])

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_transactions, self.dim_products, self.dim_stores)

    @cached_property
    def fact_returns(self) -> DataFrame:
        return gold.fact_returns(self.silver_returns, self.dim_products, self.dim_stores)

    @cached_property
    def fact_inventory_snapshot(self) -> DataFrame:
        return gold.fact_inventory_snapshot(self.silver_inventory, self.dim_products, self.dim_stores)

    SILVER_TABLES = (
        "silver_transactions",
        "quarantine_transactions",
        "silver_stores",
        "silver_returns",
        "silver_inventory",
        "silver_customers",
        "silver_products",
    )
    GOLD_TABLES = (
        "dim_customers",
        "dim_products",
        "dim_stores",
        "dim_calendar",
        "fact_sales",
        "fact_returns",
        "fact_inventory_snapshot",
    )


class IngestedRetailModel(RetailModel):
    """The retail model over the bronze tables that the ingests filled. Returns are not
    ingested; they are read in place from ``folder``.

    Customers and products come from the log of their snapshots, so that their history spans
    every load.
    """

    LANDED = {"raw_transactions": "raw_transactions_bronze", "raw_stores": "stores", "raw_regions": "regions", "raw_calendar": "calendar"}
    SNAPSHOTS = {"raw_customers": "raw_customers_bronze", "raw_products": "raw_products_bronze"}

    def __init__(self, lakehouse: Lakehouse, folder: str, clock: datetime | None = None):
        super().__init__(lakehouse.spark, folder, clock)
        self.lakehouse = lakehouse
        spark = lakehouse.spark
        tables = {name: read_bronze(spark, lakehouse.folder("bronze", table)) for name, table in self.LANDED.items()}
        # Landed CSV is text throughout.
        tables["raw_calendar"] = tables["raw_calendar"].withColumn("calendar_year", F.col("calendar_year").try_cast("bigint"))
        for name, table in self.SNAPSHOTS.items():
            loads = spark.read.option("mergeSchema", True).parquet(lakehouse.folder("bronze", f"{table}_changes"))
            tables[name] = loads.drop("load")
        self.raw = {"raw_returns": self.raw["raw_returns"], **tables}

    @cached_property
    def orders(self) -> DataFrame:
        return read_bronze(self.lakehouse.spark, self.lakehouse.folder("bronze", "raw_orders"))

    @cached_property
    def stock(self) -> DataFrame:
        messages = self.lakehouse.spark.read.parquet(self.lakehouse.folder("bronze", "raw_inventory"))
        return messages.withColumnsRenamed({"_partition": "partition", "_offset": "offset"})
