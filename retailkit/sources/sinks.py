"""Writers for the job outputs: Parquet tables, headed CSV folders and SQL tables.

All writers replace earlier output at their target, so a rerun after a
failure leaves exactly one copy of the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def output_folder(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir``, or a new folder under the session's checkpoint folder."""
    root = checkpoint_dir(spark)
    if not out_dir and not root:
        raise ValueError("pass out_dir or set spark.checkpoint.dir")
    return out_dir or f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV part files with a header line.

    Earlier output at ``path`` is replaced.  No row-number column is added and
    integer columns are written as integers.  An empty ``df`` still gives a
    part file holding the header.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def write_table(
    df: DataFrame,
    url: str,
    table: str = "cltv_prediction",
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace SQL table ``table`` at JDBC ``url`` with the rows of ``df``.

    Credentials and the driver class come from the caller in ``properties``,
    never from code.  Each partition opens its own connection; pass
    ``num_partitions`` to bound how many connections the database sees.
    The DataFrame index is never written, since a DataFrame has none.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=dict(properties or {}))
