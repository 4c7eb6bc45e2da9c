"""Stock levels kept up to date from the stock counts and the orders of a message log.

Counts and orders are kept by key, so late, corrected and repeated messages find what they
replace, and a run reads only new messages. The levels follow from these two tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweave.functions import utc_day
from lakeweave.operators.dedup import desc, first_per_key
from lakeweave.operators.quality import expect_or_drop
from lakeweave.plans import silver
from lakeweave.sources.keyed import BucketedTable
from lakeweave.sources.lakehouse import Lakehouse
from lakeweave.streaming.ingest import drain


@dataclass
class LiveStock:
    lakehouse: Lakehouse

    def _table(self, name: str, keys: list[str]) -> BucketedTable:
        return BucketedTable(self.lakehouse.spark, self.lakehouse.folder("silver", name), keys)

    @property
    def counts(self) -> BucketedTable:
        return self._table("live_stock_counts", silver.STOCK_KEYS)

    @property
    def orders(self) -> BucketedTable:
        return self._table("live_stock_orders", ["transaction_id"])

    def update(self, messages: DataFrame) -> None:
        """Take in the new messages of a stream of both topics."""

        def apply(batch: DataFrame, _: int) -> None:
            self.counts.merge(silver.typed_inventory(silver.decoded_inventory(batch)), silver.STOCK_ORDER)
            self.orders.merge(silver.stream_transactions(silver.decoded_orders(batch)), silver.STAGED_ORDER)

        drain(messages, self.lakehouse.checkpoint("live_stock"), apply)

    def levels(self) -> DataFrame:
        """Per store and product: the latest count, what was sold on later days, and the stock
        that should be left."""
        keys = ["store_id", "product_id"]
        counted = first_per_key(self.counts.read().dropna(subset=silver.STOCK_KEYS), keys, [desc("inventory_date")])
        sales = expect_or_drop(self.orders.read(), silver.TRANSACTION_RULES).select(*keys, "quantity", "transaction_date")
        later = sales.join(counted, keys).where(utc_day(F.col("transaction_date")) > utc_day(F.col("inventory_date")))
        sold = later.groupBy(*keys).agg(F.sum("quantity").alias("_sold"))
        since = F.coalesce("_sold", F.lit(0)).cast("bigint")
        left = F.col("stock_on_hand") - since
        return counted.join(sold, keys, "left").select(
            *keys,
            F.col("inventory_date").alias("counted_at"),
            F.col("stock_on_hand").alias("counted_stock"),
            since.alias("sold_since"),
            left.alias("estimated_stock"),
            (left <= 0).alias("sold_out"),
        )
