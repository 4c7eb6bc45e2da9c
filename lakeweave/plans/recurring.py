"""The refresh that runs again and again over arriving data.

Each run ingests what landed since the last one into bronze. Silver follows the bronze tables as
streams: it reads only their new files, and updates only the buckets of the transactions, stock
records, customers and products that these touch. Tables that are rebuilt whole (stores, returns
and gold) are rebuilt only if a table that they are made from has changed. So a run without new
data writes no table.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.operators.quality import expect_or_drop, quarantine
from lakeweave.plans import gold, silver
from lakeweave.plans.ingest import CsvSource, ExportSource, TopicSource, run_ingestion
from lakeweave.plans.refresh import publish
from lakeweave.plans.settings import Settings
from lakeweave.sources.audit import AuditLog
from lakeweave.sources.external import register_csv_table
from lakeweave.sources.keyed import BucketedTable
from lakeweave.sources.lakehouse import Lakehouse
from lakeweave.sources.raw import last_change, path_exists
from lakeweave.sources.topic import INVENTORY_PAYLOAD, ORDER_PAYLOAD
from lakeweave.streaming.history import HistoryStore, maintain_history
from lakeweave.streaming.ingest import drain, message_log_stream, read_bronze, table_stream

PAYLOADS = {"orders": ORDER_PAYLOAD, "inventory": INVENTORY_PAYLOAD}


class RecurringRefresh:
    """One lakehouse fed from one landing folder; see ``lakeweave.plans.settings`` for its layout."""

    def __init__(self, lakehouse: Lakehouse, audit: AuditLog, landing: str, settings: Settings | None = None):
        self.lakehouse, self.audit, self.landing = lakehouse, audit, landing.rstrip("/")
        self.settings = settings or Settings.read()
        self.spark: SparkSession = lakehouse.spark

    # ---- bronze

    def ingest(self, clock: datetime) -> DataFrame:
        """Take what landed since the last run; one audit row per source."""
        chosen = self.settings
        csv = [CsvSource(f"{self.landing}/{s['folder']}", s["target"], s["folder"]) for s in chosen.csv_folders]

        def messages() -> DataFrame:
            return message_log_stream(self.spark, f"{self.landing}/{chosen.message_log}", recursive=True)

        topics = [TopicSource(s["topic"], PAYLOADS[s["payload"]], s["target"], s["target"], messages) for s in chosen.topics]
        exports = [
            ExportSource(f"{self.landing}/{s['folder']}", s["target"], s["task"], s["source_system"], s["schema"]) for s in chosen.collections
        ]
        report = run_ingestion(self.spark, self.lakehouse, self.audit, csv, topics, exports, clock)
        missing = len(csv) + len(topics) + len(exports) - report.count()
        if missing:
            raise RuntimeError(f"{missing} sources were not ingested; see the audit log")
        return report

    def bronze(self, table: str) -> DataFrame:
        return read_bronze(self.spark, self.lakehouse.folder("bronze", table))

    # ---- silver

    @cached_property
    def transactions(self) -> BucketedTable:
        """One row per transaction id, before the quality rules."""
        return BucketedTable(self.spark, self.lakehouse.folder("silver", "transactions_by_id"), ["transaction_id"])

    @cached_property
    def stock(self) -> BucketedTable:
        return BucketedTable(self.spark, self.lakehouse.folder("silver", "stock_by_day"), silver.STOCK_KEYS)

    @cached_property
    def customers(self) -> HistoryStore:
        return HistoryStore(self.spark, self.lakehouse.folder("silver", "customer_history"), ["customer_id"])

    @cached_property
    def products(self) -> HistoryStore:
        return HistoryStore(self.spark, self.lakehouse.folder("silver", "product_history"), ["product_id"])

    def _new_rows(self, table: str) -> DataFrame | None:
        """A bronze table as a stream of the files added since the last run."""
        path = self.lakehouse.folder("bronze", table)
        if not path_exists(self.spark, path):
            return None
        schema = self.spark.read.option("mergeSchema", True).parquet(path).drop("batch", "load").schema
        return table_stream(self.spark, path, schema)

    def _follow(self, table: str, apply: Callable[[DataFrame], None]) -> None:
        rows = self._new_rows(table)
        if rows is not None:
            drain(rows, self.lakehouse.checkpoint(f"silver_{table}"), lambda batch, _: apply(batch))

    def _follow_transactions(self) -> None:
        """Sales of both feeds in one stream: each merge writes the buckets it touches anew, and
        a delivery of either feed touches nearly all of them."""
        feeds = {"raw_transactions_bronze": silver.batch_transactions, "raw_orders": silver.stream_transactions}
        found = {table: rows for table in feeds if (rows := self._new_rows(table)) is not None}
        if found:
            sales = reduce(DataFrame.unionByName, [feeds[table](rows).select(*silver.STAGED_COLUMNS) for table, rows in found.items()])
            # A checkpoint belongs to its feeds. With a further one all rows are merged again, which changes nothing.
            checkpoint = self.lakehouse.checkpoint("silver_transactions_of_" + "_and_".join(found))
            drain(sales, checkpoint, lambda batch, _: self.transactions.merge(batch, silver.STAGED_ORDER))

    def _merge_stock(self, rows: DataFrame) -> None:
        positioned = rows.withColumnsRenamed({"_partition": "partition", "_offset": "offset"})
        self.stock.merge(silver.typed_inventory(positioned), silver.STOCK_ORDER)

    def refresh_silver(self) -> None:
        with self.audit.task("silver_refresh", "silver_refresh"):
            self._follow_transactions()
            self._follow("raw_inventory", self._merge_stock)
            for table, store, tracked, ties in (
                ("raw_customers_bronze", self.customers, silver.CUSTOMER_TRACKED, silver.CUSTOMER_TIE_BREAK),
                ("raw_products_bronze", self.products, silver.PRODUCT_TRACKED, []),
            ):
                loads = self._new_rows(f"{table}_changes")
                if loads is not None:
                    maintain_history(loads, store, self.lakehouse.checkpoint(f"silver_{table}"), "_ingestion_timestamp", tracked, ties)
            self._rebuild("silver_stores", ["stores", "regions"], lambda: silver.silver_stores(self.bronze("stores"), self.bronze("regions")))
            self._rebuild("silver_returns", [], self._returns, f"{self.landing}/{self.settings.returns_file}")

    def _returns(self) -> DataFrame:
        """Returns, read in place from their CSV file."""
        landed = register_csv_table(self.spark, "returns_in_place", f"{self.landing}/{self.settings.returns_file}", infer_schema=False)
        return expect_or_drop(silver.mapped_returns(landed), self.settings.rules_of("silver_returns"))

    def _rebuild(self, name: str, bronze: list[str], build: Callable[[], DataFrame], *inputs: str, source: DataFrame | None = None) -> None:
        """Publish a table anew if a bronze table or another input changed since its last version."""
        layer = "silver" if name.startswith("silver") else "gold"
        since = self.lakehouse.written_at(layer, name)
        if since is None or last_change(self.spark, *[self.lakehouse.folder("bronze", table) for table in bronze], *inputs) > since:
            publish(self.lakehouse, name, build(), source)

    def silver_transactions(self) -> DataFrame:
        return expect_or_drop(self.transactions.read(), self.settings.rules_of("silver_transactions"))

    def quarantine_transactions(self, clock: datetime) -> DataFrame:
        return quarantine(self.transactions.read(), self.settings.rules_of("silver_transactions"), clock)

    # ---- gold

    def refresh_gold(self) -> None:
        lake, stores, returns = self.lakehouse, self.lakehouse.path("silver", "silver_stores"), self.lakehouse.path("silver", "silver_returns")
        with self.audit.task("gold_refresh", "gold_refresh"):
            self._rebuild("dim_customers", [], lambda: gold.dim_customers(self.customers.current()), self.customers.history.path)
            self._rebuild("dim_products", [], lambda: gold.dim_products(self.products.current()), self.products.history.path)
            self._rebuild("dim_stores", [], lambda: gold.dim_stores(lake.read("silver", "silver_stores")), stores)
            self._rebuild("dim_calendar", ["calendar"], self._calendar)
            dimensions = [lake.path("gold", "dim_products"), lake.path("gold", "dim_stores")]
            for name, build, rows, source in (
                ("fact_sales", gold.fact_sales, self.silver_transactions(), self.transactions.path),
                ("fact_returns", gold.fact_returns, lake.read("silver", "silver_returns"), returns),
                ("fact_inventory_snapshot", gold.fact_inventory_snapshot, self.stock.read().select(*silver.STOCK_COLUMNS), self.stock.path),
            ):
                known = lake.read("gold", "dim_products"), lake.read("gold", "dim_stores")
                self._rebuild(name, [], lambda: build(rows, *known), source, *dimensions, source=rows)

    def _calendar(self) -> DataFrame:
        # Landed CSV is text throughout.
        return gold.dim_calendar(self.bronze("calendar").withColumn("calendar_year", F.col("calendar_year").try_cast("bigint")))

    # ---- the whole run

    def run(self, clock: datetime) -> DataFrame:
        """Ingest and refresh everything; returns (table_name, row_count) for all tables."""
        self.ingest(clock)
        self.refresh_silver()
        self.refresh_gold()
        return self.sizes(clock)

    def sizes(self, clock: datetime) -> DataFrame:
        sources = [*self.settings.csv_folders, *self.settings.topics, *self.settings.collections]
        tables = {s["target"]: self.bronze(s["target"]) for s in sources}
        tables |= {
            "silver_transactions": self.silver_transactions(),
            "quarantine_transactions": self.quarantine_transactions(clock),
            "silver_inventory": self.stock.read(),
            "silver_customers": self.customers.current(),
            "silver_products": self.products.current(),
        }
        tables |= {name: self.lakehouse.read("silver", name) for name in ("silver_stores", "silver_returns")}
        tables |= {name: self.lakehouse.read("gold", name) for name in gold.GOLD_PROPERTIES}
        # Counted now: the next run changes the tables in place.
        counts = [(name, table.count()) for name, table in tables.items()]
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")
