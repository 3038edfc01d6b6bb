"""Helpers for checkpointing, temporary Spark settings and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

MAX_BROADCAST_BYTES = 8 << 20

# Maps (session, config key) to the number of active `size_limit` contexts and the value to restore.
_limits: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_limits_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session falls back to a temporary folder: on a cluster, what is written there
    would be invisible to other machines and lost with the one that wrote it.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="frostbay-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique path under the shared directory."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_folder(spark)}/frostbay-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize `frame` and add a broadcast hint if it is small; otherwise joins shuffle."""
    frame = materialize(frame)
    size_bytes = frame.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(frame) if size_bytes <= MAX_BROADCAST_BYTES else frame


def file_bytes(frame: DataFrame) -> int:
    """Return the input size of `frame` from Spark's existing file listing. Runs no job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    nodes = [leaves.apply(index) for index in range(leaves.size())]
    return sum(
        node.relation().sizeInBytes()
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    is_unset = spark.conf.get(name, None) is None
    if is_unset:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(name)


@contextmanager
def size_limit(spark: SparkSession, name: str, most_bytes: int) -> Iterator[None]:
    """Cap a size config at `most_bytes` until the last context capping it, in any thread, exits."""
    key = (spark, name)
    with _limits_lock:
        ref_count, original = _limits.get(key) or (0, spark.conf.get(name, None))
        parse_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        )
        spark.conf.set(
            name,
            most_bytes if original is None else min(most_bytes, parse_bytes(original)),
        )
        _limits[key] = (ref_count + 1, original)
    try:
        yield
    finally:
        with _limits_lock:
            ref_count, original = _limits.pop(key)
            if ref_count > 1:
                _limits[key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is raised afterwards.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
