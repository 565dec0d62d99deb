"""Collect Spark input, shuffle and output metrics for a code block from the session's event log."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

_METRICS = {
    "rows_read": ("Input Metrics", "Records Read"),
    "rows_written": ("Output Metrics", "Records Written"),
    "rows_shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    "bytes_shuffled": ("Shuffle Write Metrics", "Shuffle Bytes Written"),
}
_TAG = "feedloom.test.meter"


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for a single uncompressed event log, excluding large query plan events."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            [
                "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
                "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
                "SparkListenerTaskStart",
                "SparkListenerStageSubmitted",
                "SparkListenerStageCompleted",
            ]
        ),
    }


@dataclass
class TaskMetrics:
    """Metrics summed across all tasks."""

    totals: Counter = field(default_factory=Counter)


@contextmanager
def metered(spark) -> Iterator[TaskMetrics]:
    """Collect task metrics for jobs run in the block. The yielded object is populated on exit."""
    sc = spark.sparkContext
    metrics = TaskMetrics()
    tag = uuid.uuid4().hex
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    start_offset = log_path.stat().st_size
    sc.setLocalProperty(_TAG, tag)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_TAG, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]

    jobs = [
        event
        for event in events
        if "Stage IDs" in event and event["Properties"].get(_TAG) == tag
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    for event in events:
        if "Task Metrics" in event and event["Stage ID"] in stage_ids:
            metrics.totals.update(
                {
                    name: event["Task Metrics"][group][key]
                    for name, (group, key) in _METRICS.items()
                }
            )
            metrics.totals["bytes_collected"] += event["Task Metrics"]["Result Size"]
