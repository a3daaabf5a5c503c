"""Session construction and lineage cutting.

``build_session`` gives the settings the jobs are tuned for (AQE on, UTC
session time zone, no web UI).  ``materialize`` cuts the lineage of a small
intermediate that several later stages read, by writing it as a table in
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark import InheritableThread, StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def build_session(
    master: str | None = None,
    app_name: str = "retailkit",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the retail jobs.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not
    given.  Adaptive execution coalesces small shuffle outputs and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or ``None`` if unset."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the result.

    With a checkpoint folder configured, the rows are written there as a
    Parquet table in a new folder and read back.  A lost executor then never
    forces the upstream scan and shuffle to rerun, and the plan runs once:
    an eager ``DataFrame.checkpoint`` counts the rows in one job and
    recomputes them in a second to write the checkpoint.  The table read
    back also carries file sizes for adaptive execution and prunes columns.
    Without a checkpoint folder, the rows are persisted in memory and on
    local disk instead, and lost blocks are recomputed from lineage.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/materialized-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.parquet(path)
    log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


class cached:
    """Context manager that persists a DataFrame for a block of driver-side steps.

    For intermediates read by several small jobs whose results are collected
    inside the block: lost blocks are recomputed from lineage, and the cache
    is released when the block ends, so nothing returned may depend on it.
    """

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist(StorageLevel.MEMORY_AND_DISK)

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def run_concurrently(*tasks: Callable[[], object]) -> list[tuple[bool, object]]:
    """Run independent driver-side tasks in their own threads and wait for all.

    For chains of small, latency-bound Spark jobs (such as two model fits on
    the same table): jobs submitted from different threads run at the same
    time, so the chains overlap instead of queueing.  Threads inherit the
    caller's local properties.  Returns ``(True, value)`` or
    ``(False, exception)`` per task, in order.
    """
    results: list[tuple[bool, object]] = [(False, RuntimeError("not run"))] * len(tasks)

    def runner(i: int, task: Callable[[], object]) -> None:
        try:
            results[i] = (True, task())
        except Exception as err:
            results[i] = (False, err)

    threads = [InheritableThread(target=runner, args=(i, t)) for i, t in enumerate(tasks)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    return results


def values_of(results: list[tuple[bool, object]]) -> list:
    """The values of :func:`run_concurrently`, raising the first task's exception if any failed."""
    for ok, value in results:
        if not ok:
            raise value
    return [value for _, value in results]
