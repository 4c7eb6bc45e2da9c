"""Run telemetry from a table-refresh event log.

Events are deduplicated by id (repeated rows are copies) and every summary is a single
grouped aggregation with conditional ``max_by``, so the log is read once and nothing is
iterated on the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE = "$.pipeline_state_change.state"
FLOW_STATUS = "$.flow_progress.status"
OUTPUT_ROWS = "$.flow_progress.metrics.num_output_rows"
DROPPED_ROWS = "$.flow_progress.data_quality.dropped_records"
EXPECTATIONS = "$.flow_progress.data_quality.expectations"

TERMINAL_FOR_STATUS = ("COMPLETED", "FAILED")
TERMINAL_FOR_RUNS = ("COMPLETED", "FAILED", "CANCELED")


def distinct_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["id"])


def _state() -> Column:
    return F.get_json_object(F.col("details"), STATE)


def _long_at(path: str) -> Column:
    """A JSON integer at ``path`` as a 64-bit integer; strings, decimals and absent
    values are NULL."""
    *parents, leaf = path.removeprefix("$.").split(".")
    ddl = f"{leaf} bigint"
    for name in reversed(parents):
        ddl = f"{name} struct<{ddl}>"
    value = F.from_json(F.col("details"), ddl)
    for name in parents + [leaf]:
        value = value[name]
    return value


def _latest(cond: Column, value: Column) -> Column:
    """``value`` of the latest event (greatest timestamp, then id) satisfying ``cond``."""
    return F.max_by(F.when(cond, value), F.when(cond, F.struct(F.col("timestamp"), F.col("id"))))


def refresh_run_status(events: DataFrame, pipeline_name: str, clock: datetime) -> DataFrame:
    """Start of the latest INITIALIZING event and state of the latest COMPLETED or FAILED
    event over the whole log (clock and 'UNKNOWN' when absent)."""
    state = _state()
    ev = distinct_events(events).filter(
        (F.col("origin_pipeline_name") == pipeline_name) & (F.col("event_type") == "pipeline_state_change")
    )
    agg = ev.agg(
        _latest(state == "INITIALIZING", F.col("timestamp")).alias("start_time"),
        _latest(state.isin(*TERMINAL_FOR_STATUS), state).alias("execution_status"),
    )
    return agg.select(
        F.lit(pipeline_name).alias("pipeline_name"),
        F.coalesce(F.col("start_time"), F.lit(clock).cast("timestamp")).alias("start_time"),
        F.coalesce(F.col("execution_status"), F.lit("UNKNOWN")).alias("execution_status"),
    )


def refresh_rows_processed(events: DataFrame, pipeline_name: str) -> DataFrame:
    ev = distinct_events(events).filter(
        (F.col("origin_pipeline_name") == pipeline_name) & (F.col("event_type") == "flow_progress")
    )
    return ev.agg(F.coalesce(F.sum(_long_at(OUTPUT_ROWS)), F.lit(0)).cast("long").alias("rows_processed")).select(
        F.lit(pipeline_name).alias("pipeline_name"), "rows_processed"
    )


def refresh_summary(events: DataFrame, pipeline_name: str, clock: datetime) -> dict:
    """Status, start, rows processed and rows dropped of one pipeline, as one driver-side
    record (a single aggregated row) for the audit log."""
    state = _state()
    ev = distinct_events(events).filter(F.col("origin_pipeline_name") == pipeline_name)
    is_state = F.col("event_type") == "pipeline_state_change"
    is_flow = F.col("event_type") == "flow_progress"
    row = ev.agg(
        _latest(is_state & (state == "INITIALIZING"), F.col("timestamp")).alias("start_time"),
        _latest(is_state & state.isin(*TERMINAL_FOR_STATUS), state).alias("status"),
        F.coalesce(F.sum(F.when(is_flow, _long_at(OUTPUT_ROWS))), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(is_flow, _long_at(DROPPED_ROWS))), F.lit(0)).cast("long").alias("dropped"),
    ).collect()[0]
    return {
        "start_time": row["start_time"] or clock,
        "execution_status": row["status"] or "UNKNOWN",
        "records_processed": int(row["rows"]),
        "records_failed": int(row["dropped"]),
    }


def run_summary(events: DataFrame) -> DataFrame:
    """Per pipeline run: start, end, duration, final state and rows written."""
    state = _state()
    is_state = F.col("event_type") == "pipeline_state_change"
    terminal = is_state & state.isin(*TERMINAL_FOR_RUNS)
    ev = distinct_events(events).filter(F.col("origin_update_id").isNotNull())
    agg = ev.groupBy(
        F.col("origin_pipeline_name").alias("pipeline_name"), F.col("origin_update_id").alias("update_id")
    ).agg(
        F.min(F.when(is_state & (state == "INITIALIZING"), F.col("timestamp"))).alias("start_time"),
        _latest(terminal, F.col("timestamp")).alias("end_time"),
        _latest(terminal, state).alias("status"),
        F.coalesce(F.sum(F.when(F.col("event_type") == "flow_progress", _long_at(OUTPUT_ROWS))), F.lit(0))
        .cast("long")
        .alias("rows_processed"),
    )
    return agg.select(
        "pipeline_name",
        "update_id",
        "start_time",
        "end_time",
        ((F.unix_micros("end_time") - F.unix_micros("start_time")).cast("double") / 1e6).alias("duration_seconds"),
        F.coalesce(F.col("status"), F.lit("UNKNOWN")).alias("status"),
        "rows_processed",
    )


def latest_state_event(events: DataFrame) -> DataFrame:
    ev = distinct_events(events).filter(F.col("event_type") == "pipeline_state_change")
    best = ev.groupBy(F.col("origin_pipeline_name").alias("pipeline_name")).agg(
        F.max_by(
            F.struct(
                F.col("id").alias("event_id"),
                F.col("timestamp").alias("event_time"),
                _state().alias("state"),
                F.col("origin_update_id").alias("update_id"),
            ),
            F.struct(F.col("timestamp"), F.col("id")),
        ).alias("_e")
    )
    return best.select("pipeline_name", "_e.*")


def expectation_results_by_run(events: DataFrame) -> DataFrame:
    schema = "array<struct<name:string,dataset:string,passed_records:bigint,failed_records:bigint>>"
    ev = distinct_events(events).filter(F.col("event_type") == "flow_progress")
    items = ev.select(
        F.col("origin_update_id").alias("update_id"),
        F.explode(F.from_json(F.get_json_object(F.col("details"), EXPECTATIONS), schema)).alias("e"),
    )
    return items.groupBy("update_id", F.col("e.dataset").alias("dataset"), F.col("e.name").alias("rule_name")).agg(
        F.sum("e.passed_records").cast("long").alias("passed_records"),
        F.sum("e.failed_records").cast("long").alias("failed_records"),
    )


def flow_durations(events: DataFrame) -> DataFrame:
    status = F.get_json_object(F.col("details"), FLOW_STATUS)
    finished = status.isin("COMPLETED", "FAILED")
    ev = distinct_events(events).filter(
        (F.col("event_type") == "flow_progress") & F.col("origin_flow_name").isNotNull()
    )
    agg = ev.groupBy(F.col("origin_update_id").alias("update_id"), F.col("origin_flow_name").alias("flow_name")).agg(
        F.min(F.when(status == "QUEUED", F.col("timestamp"))).alias("queued_at"),
        _latest(finished, F.col("timestamp")).alias("finished_at"),
        _latest(finished, status).alias("final_status"),
    )
    return agg.select(
        "update_id",
        "flow_name",
        "queued_at",
        "finished_at",
        "final_status",
        ((F.unix_micros("finished_at") - F.unix_micros("queued_at")).cast("double") / 1e6).alias("seconds"),
    )
