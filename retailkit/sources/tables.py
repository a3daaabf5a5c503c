"""Readers for the Parquet tables the jobs consume.

Each reader applies the explicit schema from :mod:`retailkit.schema`, so
column pruning and filter pushdown reach the Parquet scan, and a NaN unit
price is turned into a SQL null: Spark orders NaN above every number, so
``NaN > 0`` would otherwise be true.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import (
    ARRIVING_SCHEMA,
    LIBRARY_PARAMETER_SCHEMA,
    LIBRARY_VALUE_SCHEMA,
    LINE_COLUMNS,
    LINE_SCHEMA,
    RULE_SCHEMA,
    SNAPSHOT_SCHEMA,
    WORKBOOK_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def _nan_to_null(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines with the eight-column line schema."""
    df = spark.read.schema(LINE_SCHEMA).parquet(path)
    return _nan_to_null(df, ("price",)).select(*LINE_COLUMNS)


def read_arriving(spark: SparkSession, path: str) -> DataFrame:
    """Delivered invoice lines: ``batch_id``, ``arrived_at`` and the eight line columns."""
    df = spark.read.schema(ARRIVING_SCHEMA).parquet(path)
    return _nan_to_null(df, ("price",))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The ordered segment rule table: ``rule_id``, ``pattern``, ``segment``."""
    return spark.read.schema(RULE_SCHEMA).parquet(path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Run configurations: analysis time, country and model settings."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """A table of spreadsheet files: ``file_name`` and the raw ``content`` bytes."""
    return spark.read.schema(WORKBOOK_SCHEMA).parquet(path)


def read_binary_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Spreadsheet files straight from a folder, one row per file, as ``file_name, content``."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    return df.select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), F.col("content")
    )


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """``invoice_lines`` of a table folder."""
    return read_lines(spark, table_path(folder, "invoice_lines"))


def arriving(spark: SparkSession, folder: str) -> DataFrame:
    """``arriving_lines`` of a table folder."""
    return read_arriving(spark, table_path(folder, "arriving_lines"))


def rules(spark: SparkSession, folder: str) -> DataFrame:
    """``segment_rules`` of a table folder."""
    return read_rules(spark, table_path(folder, "segment_rules"))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """``snapshots`` of a table folder."""
    return read_snapshots(spark, table_path(folder, "snapshots"))


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """``workbooks`` of a table folder."""
    return read_workbook_files(spark, table_path(folder, "workbooks"))


def library_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """``library_parameters`` of a table folder: model parameters stored from another library's run."""
    return spark.read.schema(LIBRARY_PARAMETER_SCHEMA).parquet(table_path(folder, "library_parameters"))


def library_values(spark: SparkSession, folder: str) -> DataFrame:
    """``library_values`` of a table folder: lifetime values stored from the same run."""
    return spark.read.schema(LIBRARY_VALUE_SCHEMA).parquet(table_path(folder, "library_values"))
