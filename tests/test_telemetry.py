import datetime as dt
import json

from lakeweave.plans import telemetry

# Event rows are made up for the tests.
SCHEMA = ("id string, event_type string, timestamp timestamp, level string, message string, origin_pipeline_id string, "
          "origin_pipeline_name string, origin_update_id string, origin_flow_name string, details string")
CLOCK = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def ev(i, kind, minute, run, details, pipeline="p", flow=None):
    return (f"e{i:03d}", kind, dt.datetime(2026, 1, 1, 0, minute), "INFO", "", "pid", pipeline, run, flow, json.dumps(details))


def state(s):
    return {"pipeline_state_change": {"state": s}}


def progress(status, rows=None, expectations=None, dropped=None):
    body = {"status": status}
    if rows is not None:
        body["metrics"] = {"num_output_rows": rows}
    if expectations is not None or dropped is not None:
        body["data_quality"] = {"expectations": expectations or [], "dropped_records": dropped or 0}
    return {"flow_progress": body}


def events(spark):
    rows = [
        ev(1, "pipeline_state_change", 0, "r1", state("INITIALIZING")),
        ev(2, "pipeline_state_change", 1, "r1", state("INITIALIZING")),
        ev(3, "flow_progress", 2, "r1", progress("QUEUED"), flow="f"),
        ev(4, "flow_progress", 5, "r1", progress("COMPLETED", 10, [{"name": "q", "dataset": "d", "passed_records": 8, "failed_records": 2}], 2), flow="f"),
        ev(4, "flow_progress", 5, "r1", progress("COMPLETED", 10, [{"name": "q", "dataset": "d", "passed_records": 8, "failed_records": 2}], 2), flow="f"),
        ev(5, "pipeline_state_change", 6, "r1", state("COMPLETED")),
        ev(6, "pipeline_state_change", 10, "r2", state("INITIALIZING")),
        ev(7, "flow_progress", 11, "r2", progress("RUNNING")),
        ev(8, "flow_progress", 12, "r2", progress("COMPLETED", "many")),
        ev(9, "pipeline_state_change", 20, "r3", state("CANCELED")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_status_and_rows_over_whole_log(spark):
    s = telemetry.refresh_run_status(events(spark), "p", CLOCK).first()
    assert s.start_time == dt.datetime(2026, 1, 1, 0, 10) and s.execution_status == "COMPLETED"
    assert telemetry.refresh_rows_processed(events(spark), "p").first().rows_processed == 10
    summary = telemetry.refresh_summary(events(spark), "p", CLOCK)
    assert summary["records_failed"] == 2 and summary["records_processed"] == 10


def test_empty_log_defaults(spark):
    empty = spark.createDataFrame([], SCHEMA)
    s = telemetry.refresh_run_status(empty, "p", CLOCK).first()
    assert s.execution_status == "UNKNOWN" and s.start_time == CLOCK.replace(tzinfo=None)
    assert telemetry.refresh_rows_processed(empty, "p").first().rows_processed == 0


def test_run_summary_and_flows(spark):
    runs = {r.update_id: r for r in telemetry.run_summary(events(spark)).collect()}
    assert runs["r1"].status == "COMPLETED" and runs["r1"].duration_seconds == 360.0 and runs["r1"].rows_processed == 10
    assert runs["r2"].status == "UNKNOWN" and runs["r2"].end_time is None
    assert runs["r3"].status == "CANCELED" and runs["r3"].start_time is None
    flows = telemetry.flow_durations(events(spark)).collect()
    assert [(f.flow_name, f.seconds, f.final_status) for f in flows] == [("f", 180.0, "COMPLETED")]
    exp = telemetry.expectation_results_by_run(events(spark)).collect()
    assert [(e.update_id, e.passed_records, e.failed_records) for e in exp] == [("r1", 8, 2)]
    latest = telemetry.latest_state_event(events(spark)).first()
    assert latest.state == "CANCELED" and latest.event_id == "e009"
