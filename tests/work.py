"""Collect input, shuffle and memory metrics for a block of code from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class WorkloadMetrics:
    """Input and shuffle write totals across tasks, plus per-task maxima of shuffle read, input size and peak memory."""

    rows_read: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    task_rows: int = 0
    task_input_bytes: int = 0
    task_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[WorkloadMetrics]:
    """Yield metrics for the Spark jobs run inside the block. The values are populated when the block exits."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = WorkloadMetrics()
    (event_log,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus.waitUntilEmpty()
    start_offset = event_log.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with event_log.open("rb") as log_file:
        log_file.seek(start_offset)
        task_end_events = [
            line
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            and line[-1:] == b"\n"
        ]
    assert task_end_events, "no task was logged"
    for task_metrics in filter(
        None, (json.loads(line).get("Task Metrics") for line in task_end_events)
    ):
        metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
        metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics.task_rows = max(
            metrics.task_rows,
            task_metrics["Shuffle Read Metrics"]["Total Records Read"],
        )
        metrics.task_input_bytes = max(
            metrics.task_input_bytes, task_metrics["Input Metrics"]["Bytes Read"]
        )
        metrics.task_memory = max(
            metrics.task_memory, task_metrics["Peak Execution Memory"]
        )
