"""Batch and stream readers for the input tables.

A table lives at ``{root}/{name}.parquet``: one Parquet file, or a folder
of files (optionally Hive-partitioned, e.g. the billing export by
``partition_date``). Every read names its schema, so no job depends on
inference and the scan reads only the leaves a plan uses.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.timeparts import as_utc, window_start_date
from spendlens.sources import schemas
from spendlens.sources.storage import is_directory


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one input table with its explicit schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of one input table, file by file.

    A folder is watched as it is. A table stored as a single file is read
    through its parent folder with a file-name filter, since the file source
    only watches folders.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


# Flattened line items: the columns every report reads.
ITEM_COLUMNS = [
    "project_id", "service", "sku", "invoice_month", "cost", "currency", "export_time", "partition_date",
]


def flatten_billing(billing: DataFrame, *extra: str) -> DataFrame:
    """Nested billing fields to the flat line-item columns; NULLs pass
    through. ``extra`` names further columns to keep as they are."""
    return billing.select(
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service"),
        F.col("sku.description").alias("sku"),
        F.col("invoice.month").alias("invoice_month"),
        "cost",
        "currency",
        "export_time",
        "partition_date",
        *extra,
    )


def billing_window_filter(billing: DataFrame, as_of: datetime, lookback_days: int) -> DataFrame:
    """Rows whose ingestion partition starts inside the window and that had
    been exported by ``as_of`` (so a past report can be replayed).

    The partition bound is a date literal, which becomes a partition filter
    on a partitioned table and a pushed Parquet filter otherwise.
    """
    first_day = window_start_date(as_of, lookback_days)
    return billing.where(
        (F.col("partition_date") >= F.lit(first_day)) & (F.col("export_time") <= F.lit(as_utc(as_of)))
    )


def read_billing(spark: SparkSession, root: str, as_of: datetime, lookback_days: int = 32) -> DataFrame:
    """Line items of the last ``lookback_days`` partitions before ``as_of``, flattened."""
    return flatten_billing(billing_window_filter(read_table(spark, root, "billing_export"), as_of, lookback_days))
