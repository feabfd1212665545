"""Utilities for checkpointing, broadcasting and running Spark jobs concurrently."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendscope.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Lookup tables here have only a few columns, so these limits cap a broadcast at about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 32 * 2**20

MAX_CONCURRENT_JOBS = 8

# DataFrames that only read from a checkpoint and do not need to be checkpointed again.
_CHECKPOINTED: WeakSet[DataFrame] = WeakSet()

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendscope-"))
    return sc.getCheckpointDir()


def get_work_dir(spark: SparkSession, *names: str) -> str:
    """Return a deterministic path for the library's files under the shared directory."""
    return posixpath.join(get_shared_dir(spark), "spendscope", *names)


def unique_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return get_work_dir(spark, f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so it survives executor loss.

    A DataFrame that is already checkpointed is returned unchanged.
    """
    if frame in _CHECKPOINTED:
        return frame
    spark = frame.sparkSession
    shared_dir = get_shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    checkpointed_df = frame.checkpoint()
    _CHECKPOINTED.add(checkpointed_df)
    return checkpointed_df


def checkpoint_columns(frame: DataFrame, *columns: str) -> DataFrame:
    """Select and checkpoint columns for repeated reads, reusing the input's checkpoint if any."""
    projected_df = frame.select(*columns)
    if frame in _CHECKPOINTED:
        _CHECKPOINTED.add(projected_df)
    return checkpoint(projected_df)


def fits_broadcast(frame: DataFrame) -> bool:
    """Scan a narrow DataFrame and return whether it is small enough to broadcast."""
    size_exprs = [
        F.sum(F.octet_length(name)) for name, dtype in frame.dtypes if dtype == "string"
    ]
    num_rows, *text_bytes = frame.agg(F.count("*"), *size_exprs).first()
    return (
        num_rows <= MAX_BROADCAST_ROWS
        and sum(filter(None, text_bytes)) <= MAX_BROADCAST_TEXT_BYTES
    )


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint a narrow lookup table and, if small enough, broadcast it to avoid a shuffle."""
    checkpointed_df = checkpoint(frame)
    return (
        F.broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same SparkContext and configuration but isolated session state."""
    # Unlike ``newSession``, cloning preserves configuration set at runtime.
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


def observe_metrics(
    frame: DataFrame, *aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame to write and an Observation whose metrics are available after the write.

    The DataFrame is bound to a session from :func:`clone_session`, because in Spark 4.1 a session
    that has observed a write is no longer serializable.
    """
    empty_df = (
        clone_session(frame.sparkSession).createDataFrame([], frame.schema).limit(0)
    )
    observation = Observation()
    # A union inherits the session of its left DataFrame.
    return empty_df.union(frame).observe(observation, *aggregates), observation


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so their Spark jobs run concurrently.

    Results are returned in input order. Threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent zero-argument callables concurrently with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
