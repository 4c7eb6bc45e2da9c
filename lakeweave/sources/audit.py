"""Audit log: one row per task run, appended after the task's own data write.

Wrap a task in ``AuditLog.task`` and set the counters of the ``TaskRun`` it yields. An
exception marks the run as failed, is logged with its stack trace, and goes on to the caller.
"""

from __future__ import annotations

import traceback
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUDIT_SCHEMA = """
    log_id string, pipeline_name string, task_name string, execution_status string,
    start_time timestamp, end_time timestamp, duration_seconds double,
    records_processed bigint, records_failed bigint, error_message string, stack_trace string,
    executed_by string, log_timestamp timestamp
"""


@dataclass
class TaskRun:
    pipeline: str
    task: str
    started: datetime
    status: str = "SUCCESS"
    records_processed: int = 0
    records_failed: int = 0
    error: BaseException | None = None


class AuditLog:
    def __init__(self, spark: SparkSession, path: str, clock: Callable[[], datetime] | None = None):
        self.spark = spark
        self.path = path
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self.written: list[str] = []

    @contextmanager
    def task(self, pipeline: str, task: str) -> Iterator[TaskRun]:
        run = TaskRun(pipeline, task, self.clock())
        try:
            yield run
        except BaseException as error:
            run.status, run.error = "FAILED", error
            raise
        finally:
            self.append(run)

    def append(self, run: TaskRun) -> None:
        log_id = str(uuid.uuid4())
        start, end = (F.lit(t).cast("timestamp") for t in (run.started, self.clock()))
        values = {
            "log_id": F.lit(log_id),
            "pipeline_name": F.lit(run.pipeline),
            "task_name": F.lit(run.task),
            "execution_status": F.lit(run.status),
            "start_time": start,
            "end_time": end,
            "duration_seconds": (F.unix_micros(end) - F.unix_micros(start)) / 1e6,
            "records_processed": F.lit(run.records_processed).cast("bigint"),
            "records_failed": F.lit(run.records_failed).cast("bigint"),
            "error_message": F.lit(run.error and str(run.error)).cast("string"),
            "stack_trace": F.lit(run.error and "".join(traceback.format_exception(run.error))).cast("string"),
            "executed_by": F.current_user(),
            "log_timestamp": end,
        }
        row = self.spark.range(1, numPartitions=1).select(*[value.alias(name) for name, value in values.items()])
        row.write.mode("append").parquet(self.path)
        self.written.append(log_id)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)

    def read_written(self) -> DataFrame:
        """The rows that this object appended, without those of other runs."""
        return self.read().where(F.col("log_id").isin(self.written))
