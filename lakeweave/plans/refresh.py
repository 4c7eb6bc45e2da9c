"""Refresh workflows: rebuild silver and gold and record each run.

Silver evaluates the quality rules once over the staged transactions and stores that
evaluated set; the valid table and the quarantine are both read from it. Gold reads the
stored silver tables and writes dimensions before facts, facts clustered by store and
product. Every table is written as a new version (see ``Lakehouse``), so a rerun replaces
rather than appends and the previous snapshot stays available for change capture.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweave.operators.change_feed import change_feed, row_changes
from lakeweave.operators.quality import RuleTally, evaluate_rules, expect_or_drop, quarantined_rows, rule_counts, valid_rows
from lakeweave.plans import gold, silver, telemetry
from lakeweave.plans.retail import RetailModel
from lakeweave.sources.audit import AuditLog, TaskRun
from lakeweave.sources.lakehouse import Lakehouse

SILVER_COMMENTS = {
    "silver_transactions": "Unified batch and stream sales passing the quality rules",
    "quarantine_transactions": "Staged sales failing a quality rule, with reasons",
    "silver_stores": "Stores with sales region and district",
    "silver_returns": "Typed distinct returns with a positive quantity",
    "silver_inventory": "Latest stock per store, product and day",
    "silver_customers": "Customer type-2 history",
    "silver_products": "Product type-2 history",
}
SILVER_PROPERTIES = {"quality": "silver"}

# Suffix of the task name under which refresh telemetry is audited (pipeline name + suffix).
TELEMETRY_TASK_SUFFIX = "_dlt_run"


def publish(lakehouse: Lakehouse, name: str, df: DataFrame, source: DataFrame | None = None) -> int:
    """Store a silver or gold table with its comment, properties and layout; returns its rows.
    ``source`` is the stored table that a fact is made from."""
    if name in SILVER_COMMENTS:
        return lakehouse.write(df, layer_of(name), name, SILVER_COMMENTS[name], SILVER_PROPERTIES)
    layout = gold.FACT_CLUSTER_KEYS if name.startswith("fact_") else None
    rows = lakehouse.write(df, "gold", name, gold.GOLD_COMMENTS[name], gold.GOLD_PROPERTIES[name], layout, source)
    old, new, loaded = lakehouse.previous("gold", name), lakehouse.read("gold", name), ("_ingestion_timestamp",)
    if old is not None:
        keys = gold.CAPTURE_KEYS.get(name)
        changes = change_feed(old, new, keys, loaded) if keys else row_changes(old, new, loaded)
        lakehouse.write(changes, "gold", f"{name}_changes", f"Rows of {name} changed by its latest refresh")
    return rows


def layer_of(name: str) -> str:
    if name == "quarantine_transactions":
        return "audit"
    return "silver" if name in SILVER_COMMENTS else "gold"


def record_rule_counts(lakehouse: Lakehouse, counts: DataFrame, clock: datetime) -> None:
    lakehouse.write(
        counts.withColumn("evaluated_at", F.lit(clock).cast("timestamp")),
        "audit",
        "expectation_results",
        "Passed and failed rows per quality rule, as of the latest write",
        {"quality": "audit"},
    )


def publish_dataset(lakehouse: Lakehouse, audit: AuditLog, model: RetailModel, name: str) -> DataFrame:
    """Build one table of the model, store it with the counts of its quality rules, and
    return it as stored. Sales of unknown products are logged as failed records."""
    spark = lakehouse.spark
    with audit.task("publish_dataset", name) as run:
        if name in ("silver_transactions", "fact_sales"):
            tally = RuleTally(silver.TRANSACTION_RULES, "silver_transactions")
            valid = expect_or_drop(tally.watch(model.staged_transactions), tally.rules)
            run.records_processed = publish(lakehouse, "silver_transactions", valid)
            record_rule_counts(lakehouse, tally.counts(spark), model.clock)
        if name == "fact_sales":
            valid = lakehouse.read("silver", "silver_transactions")
            sales = gold.fact_sales(valid, model.dim_products, model.dim_stores)
            staged, run.records_processed = run.records_processed, publish(lakehouse, name, sales, valid)
            run.records_failed = staged - run.records_processed
        elif name != "silver_transactions":
            run.records_processed = publish(lakehouse, name, getattr(model, name))
        if name == "silver_customers":
            record_rule_counts(lakehouse, rule_counts(model.raw["raw_customers"], silver.CUSTOMER_RULES, name), model.clock)
        if name == "silver_products":
            record_rule_counts(lakehouse, rule_counts(model.raw["raw_products"], silver.PRODUCT_RULES, name), model.clock)
    return lakehouse.read(layer_of(name), name)


def refresh_silver(lakehouse: Lakehouse, audit: AuditLog, model: RetailModel) -> DataFrame:
    """Rebuild every silver table and the quarantine; report (table_name, row_count).

    The rules are evaluated once: a working copy of the staged rows holds their outcome, and
    both the valid table and the quarantine read it. It is removed at the end.
    """
    spark, clock, rules = lakehouse.spark, model.clock, silver.TRANSACTION_RULES
    with audit.task("silver_refresh", "silver_refresh") as run:
        staged = RuleTally(rules, "silver_transactions")
        returns = RuleTally(silver.RETURN_RULES, "silver_returns")
        lakehouse.write(evaluate_rules(staged.watch(model.staged_transactions), rules), "work", "staged_evaluated")
        evaluated = lakehouse.read("work", "staged_evaluated")
        tables = {
            "silver_transactions": valid_rows(evaluated, rules),
            "quarantine_transactions": quarantined_rows(evaluated, rules, clock),
            "silver_stores": model.silver_stores,
            "silver_returns": expect_or_drop(returns.watch(silver.mapped_returns(model.raw["raw_returns"])), returns.rules),
            "silver_inventory": model.silver_inventory,
            "silver_customers": model.silver_customers,
            "silver_products": model.silver_products,
        }
        counts = {name: publish(lakehouse, name, df) for name, df in tables.items()}
        lakehouse.discard("work", "staged_evaluated")
        rule_results = (
            staged.counts(spark)
            .union(returns.counts(spark))
            .union(rule_counts(model.raw["raw_customers"], silver.CUSTOMER_RULES, "silver_customers"))
            .union(rule_counts(model.raw["raw_products"], silver.PRODUCT_RULES, "silver_products"))
        )
        record_rule_counts(lakehouse, rule_results, clock)
        run.records_processed = sum(counts.values())
        run.records_failed = counts["quarantine_transactions"]
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def refresh_gold(lakehouse: Lakehouse, audit: AuditLog, raw_calendar: DataFrame) -> DataFrame:
    """Rebuild the four dimensions and three facts from stored silver; report row counts.

    Transactions dropped for an unknown product are logged as the run's failed records.
    """
    with audit.task("gold_refresh", "gold_refresh") as run:

        def s(name: str) -> DataFrame:
            return lakehouse.read("silver", name)

        dims = {
            "dim_customers": gold.dim_customers(s("silver_customers")),
            "dim_products": gold.dim_products(s("silver_products")),
            "dim_stores": gold.dim_stores(s("silver_stores")),
            "dim_calendar": gold.dim_calendar(raw_calendar),
        }
        counts = {name: publish(lakehouse, name, df) for name, df in dims.items()}
        products, stores = lakehouse.read("gold", "dim_products"), lakehouse.read("gold", "dim_stores")
        for name, build, source in (
            ("fact_sales", gold.fact_sales, s("silver_transactions")),
            ("fact_returns", gold.fact_returns, s("silver_returns")),
            ("fact_inventory_snapshot", gold.fact_inventory_snapshot, s("silver_inventory")),
        ):
            counts[name] = publish(lakehouse, name, build(source, products, stores), source)
        run.records_processed = sum(counts.values())
        run.records_failed = s("silver_transactions").count() - counts["fact_sales"]
    return lakehouse.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def log_refresh_telemetry(events: DataFrame, pipeline_name: str, audit: AuditLog, clock: datetime) -> TaskRun:
    """Write one audit row summarising a table-refresh pipeline from its event log."""
    summary = telemetry.refresh_summary(events, pipeline_name, clock)
    run = TaskRun(
        pipeline_name,
        f"{pipeline_name}{TELEMETRY_TASK_SUFFIX}",
        summary["start_time"],
        summary["execution_status"],
        summary["records_processed"],
        summary["records_failed"],
    )
    audit.append(run)
    return run
