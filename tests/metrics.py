"""Collect shuffle read and write metrics for a block of code from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Total shuffle records written and the maximum shuffle records read by a single task."""

    shuffled_rows: int = 0
    largest_task_rows: int = 0


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the enclosed block, populated only after the block exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    folder = tempfile.mkdtemp(dir=folder)
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(Path(folder).as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty(60_000)
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (metrics := ShuffleMetrics())
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    for line in Path(folder, "events").read_bytes().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            records_read = task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            metrics.largest_task_rows = max(metrics.largest_task_rows, records_read)
