import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeweave.sources.audit import AuditLog
from lakeweave.sources.topic import ORDER_PAYLOAD

CLOCK = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def record(offset, payload, partition=0, topic="order-stream-v2"):
    value = payload if payload is None or isinstance(payload, bytes) else json.dumps(payload).encode()
    return (b"k", value, topic, partition, offset, dt.datetime(2025, 1, 1, 0, offset % 60), 0)


def test_audit_task_logs_failure_and_reraises(spark, tmp_path):
    audit = AuditLog(spark, str(tmp_path / "audit"))
    with audit.task("p", "ok") as run:
        run.records_processed = 5
    with pytest.raises(ValueError):
        with audit.task("p", "bad"):
            raise ValueError("boom")
    rows = {r.task_name: r for r in audit.read().collect()}
    assert rows["ok"].execution_status == "SUCCESS" and rows["ok"].records_processed == 5
    assert rows["bad"].execution_status == "FAILED" and rows["bad"].error_message == "boom"
    assert "ValueError" in rows["bad"].stack_trace and rows["bad"].end_time >= rows["bad"].start_time


def test_message_values_are_read_with_their_json_type(spark):
    from lakeweave.sources.topic import message_problem, parse_object

    # Payloads made up for the test, broken ones included.
    cases = {
        b'{"order_id": "a", "store_id": 1, "product_id": 2}': (("a", 1), "ok"),
        b'{"order_id": 5, "store_id": "1"}': ((None, None), "missing_fields"),
        b'{"order_id": {"x": 1}, "store_id": 1.5}': ((None, None), "missing_fields"),
        b'{"order_id": "a"} more': (None, "not_json"),
        b'{"order_id": "a"': (None, "not_json"),
        b'{"order_id": "a"}}': (None, "not_json"),
        b'{"order_id": "\xff"}': (None, "not_json"),
        b"[1]": (None, "not_json"),
        b"": (None, "not_json"),
    }
    rows = spark.createDataFrame([(v,) for v in cases], "value binary")
    got = rows.select("value", parse_object(F.col("value"), "order_id string, store_id bigint").alias("o"), message_problem().alias("p"))
    assert {bytes(r.value): (r.o and tuple(r.o), r.p) for r in got.collect()} == cases


def test_a_message_is_parsed_once(spark):
    from lakeweave.sources.topic import ORDER_PAYLOAD, decode, message_problem

    log = spark.createDataFrame([], "key binary, value binary, topic string, timestamp timestamp")
    for rows in (decode(log, ORDER_PAYLOAD), log.select(message_problem().alias("problem"))):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
