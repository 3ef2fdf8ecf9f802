"""Streaming views of the budget notification topic: de-duplicated
messages and the per-budget status board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators import notifications as N
from spendlens.sources.schemas import BUDGET_MESSAGES
from spendlens.streaming.partials import compact_partials, read_partials, start_partial_stream

UNIQUE_PARTIAL = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("attributes", BUDGET_MESSAGES["attributes"].dataType),
    T.StructField("data", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("min_attempt", T.IntegerType()),
    T.StructField("first_deliveries", T.LongType()),
])

_LAST = T.StructType([
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("cost_amount", T.DoubleType()),
    T.StructField("budget_amount", T.DoubleType()),
    T.StructField("currency_code", T.StringType()),
])
BOARD_PARTIAL = T.StructType([
    T.StructField("budget_display_name", T.StringType()),
    T.StructField("cost_interval_start", T.TimestampType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("last", _LAST),
])


def unique_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("message_id").agg(
        F.any_value("publish_time").alias("publish_time"),
        F.any_value("attributes").alias("attributes"),
        F.any_value("data").alias("data"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivery_attempt").alias("min_attempt"),
        F.count_if(F.col("delivery_attempt").isNull()).alias("first_deliveries"),
    )


def start_unique(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partial_stream(stream, unique_partial, out_path, checkpoint, available_now)


def merge_unique(partials: DataFrame) -> DataFrame:
    """Re-aggregate per-message partials into per-message partials."""
    return partials.groupBy("message_id").agg(
        F.any_value("publish_time").alias("publish_time"),
        F.any_value("attributes").alias("attributes"),
        F.any_value("data").alias("data"),
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.min("min_attempt").alias("min_attempt"),
        F.sum("first_deliveries").cast("long").alias("first_deliveries"),
    )


def compact_unique(spark: SparkSession, out_path: str, checkpoint: str) -> int | None:
    return compact_partials(spark, out_path, checkpoint, UNIQUE_PARTIAL, merge_unique)


def unique_notifications(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per message id over every batch so far."""
    merged = merge_unique(read_partials(spark, out_path, UNIQUE_PARTIAL))
    return merged.select(
        "message_id", "publish_time", "attributes", "data", "deliveries",
        F.when(F.col("first_deliveries") > 0, F.lit(None)).otherwise(F.col("min_attempt")).cast("int").alias("first_attempt"),
    )


def board_partial(batch: DataFrame) -> DataFrame:
    return N.latest_per_message(N.decode_notifications(batch))


def start_board(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partial_stream(stream, board_partial, out_path, checkpoint, available_now)


def merge_board(partials: DataFrame) -> DataFrame:
    """Re-aggregate per-message board partials (one row per budget, interval and message)."""
    return partials.groupBy("budget_display_name", "cost_interval_start", "message_id").agg(F.max("last").alias("last"))


def compact_board(spark: SparkSession, out_path: str, checkpoint: str) -> int | None:
    return compact_partials(spark, out_path, checkpoint, BOARD_PARTIAL, merge_board)


def status_board(spark: SparkSession, out_path: str) -> DataFrame:
    """Latest report and distinct message count per (budget, interval)."""
    partials = read_partials(spark, out_path, BOARD_PARTIAL).drop("batch_id")
    return N.status_board(partials)
