"""The scheduled workflow: three ingests, then silver from the ingested tables, gold, run
telemetry and governance verification, in order. Each step's outcome is reported; a failed step stops
the workflow and is raised after the report is built."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeweave.plans import governance
from lakeweave.plans.ingest import CollectionSource, CsvSource, TopicSource, run_ingestion
from lakeweave.plans.refresh import log_refresh_telemetry, refresh_gold, refresh_silver
from lakeweave.plans.retail import IngestedRetailModel
from lakeweave.sources.audit import AuditLog
from lakeweave.sources.lakehouse import Lakehouse
from lakeweave.sources.raw import RawTables


class WorkflowFailed(RuntimeError):
    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


def run_workflow(
    spark: SparkSession,
    raw_folder: str,
    lakehouse: Lakehouse,
    audit: AuditLog,
    csv_sources: list[CsvSource],
    topic_sources: list[TopicSource],
    collection_sources: list[CollectionSource],
    telemetry_pipeline: str = "retail-gold",
    clock: datetime | None = None,
) -> DataFrame:
    """Run every step; return (step, status, detail) rows, or raise ``WorkflowFailed``."""
    clock = clock or datetime.now(timezone.utc)
    raw = RawTables(spark, raw_folder)
    steps = []

    def report() -> DataFrame:
        return spark.createDataFrame(steps, "step string, status string, detail string")

    def step(name, action):
        try:
            detail = action()
        except Exception as exc:
            steps.append((name, "FAILED", str(exc)))
            raise WorkflowFailed(f"workflow step {name} failed: {exc}", report()) from exc
        steps.append((name, "SUCCESS", detail))

    def ingest():
        counts = run_ingestion(spark, lakehouse, audit, csv_sources, topic_sources, collection_sources, clock).collect()
        expected = len(csv_sources) + len(topic_sources) + len(collection_sources)
        if len(counts) < expected:
            raise RuntimeError(f"{expected - len(counts)} ingest sources failed")
        return ", ".join(f"{r['target_table']}={r['rows_ingested']}" for r in counts)

    def silver():
        rows = refresh_silver(lakehouse, audit, IngestedRetailModel(lakehouse, raw_folder, clock)).collect()
        return ", ".join(f"{r['table_name']}={r['row_count']}" for r in rows)

    def gold():
        rows = refresh_gold(lakehouse, audit, IngestedRetailModel(lakehouse, raw_folder).raw["raw_calendar"]).collect()
        return ", ".join(f"{r['table_name']}={r['row_count']}" for r in rows)

    def telemetry():
        run = log_refresh_telemetry(raw["run_events"], telemetry_pipeline, audit, clock)
        return f"{run.status} with {run.records_processed} rows"

    def verify():
        result = governance.governance_report(
            spark,
            raw["catalog_objects"],
            raw["object_tags"],
            raw["access_grants"],
            lakehouse.read("silver", "silver_customers"),
        )
        lakehouse.write(result, "audit", "governance_report", "Governance check results", {"quality": "audit"})
        governance.enforce(lakehouse.read("audit", "governance_report"))
        return f"{result.filter(F.col('passed')).count()} checks passed"

    for name, action in (("ingest", ingest), ("silver", silver), ("gold", gold), ("telemetry", telemetry), ("verify", verify)):
        step(name, action)
    return report()
