"""Streaming spend aggregates over the billing export: hourly, rolling 24
hours and month to date, plus the flattened ingest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.categories import cost_category
from spendlens.functions.money import from_micros, sum_micros, to_micros
from spendlens.streaming.partials import compact_partials, read_partials, start_partial_stream

HOURLY_KEY = ["window_start", "project_id", "currency"]
MTD_KEY = ["invoice_month", "project_id", "currency", "cost_category"]

_PARTIAL_VALUES = [T.StructField("micros", T.LongType()), T.StructField("lines", T.LongType())]
HOURLY_PARTIAL = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    *_PARTIAL_VALUES,
])
MTD_PARTIAL = T.StructType([
    T.StructField("invoice_month", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("cost_category", T.StringType()),
    *_PARTIAL_VALUES,
])


def hourly_partial(batch: DataFrame) -> DataFrame:
    """Cost and lines per UTC clock hour of export, project and currency."""
    return batch.groupBy(
        F.date_trunc("hour", F.col("export_time")).alias("window_start"),
        F.col("project.id").alias("project_id"),
        "currency",
    ).agg(sum_micros(F.col("cost")).alias("micros"), F.count(F.lit(1)).alias("lines"))


def mtd_partial(batch: DataFrame) -> DataFrame:
    """Cost and lines per invoice month, project, currency and category."""
    return batch.groupBy(
        F.col("invoice.month").alias("invoice_month"),
        F.col("project.id").alias("project_id"),
        "currency",
        cost_category(F.col("service.description")).alias("cost_category"),
    ).agg(sum_micros(F.col("cost")).alias("micros"), F.count(F.lit(1)).alias("lines"))


def start_hourly(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partial_stream(stream, hourly_partial, out_path, checkpoint, available_now)


def start_mtd(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start_partial_stream(stream, mtd_partial, out_path, checkpoint, available_now)


def merge_sums(key: list[str]):
    """Re-aggregation of cost and line partials by ``key`` (for compaction)."""

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*key).agg(F.sum("micros").alias("micros"), F.sum("lines").alias("lines"))

    return merge


def compact_hourly(spark: SparkSession, out_path: str, checkpoint: str) -> int | None:
    return compact_partials(spark, out_path, checkpoint, HOURLY_PARTIAL, merge_sums(HOURLY_KEY))


def compact_mtd(spark: SparkSession, out_path: str, checkpoint: str) -> int | None:
    return compact_partials(spark, out_path, checkpoint, MTD_PARTIAL, merge_sums(MTD_KEY))


def _merge(partials: DataFrame, key: list[str]) -> DataFrame:
    return partials.groupBy(*key).agg(
        from_micros(F.sum("micros")).alias("cost"), F.sum("lines").cast("long").alias("lines")
    )


def hourly_spend(spark: SparkSession, out_path: str) -> DataFrame:
    """Current hourly cost per project and currency."""
    return _merge(read_partials(spark, out_path, HOURLY_PARTIAL), HOURLY_KEY)


def rolling_24h_spend(spark: SparkSession, out_path: str, hours: int = 24) -> DataFrame:
    """Cost over [s, s + 24h) for every whole hour s, from the hourly partials.

    An hour enters the window that starts 23 hours before it and leaves the one
    that starts an hour after it. Running sums over these changes give every
    window of a project and currency, so only hourly rows are shuffled, once,
    and not each of them 24 times."""
    hourly = read_partials(spark, out_path, HOURLY_PARTIAL).repartition("project_id", "currency")
    enters = F.col("window_start") - F.make_interval(hours=F.lit(hours - 1))
    leaves = F.col("window_start") + F.make_interval(hours=F.lit(1))
    changes = hourly.select(
        "project_id", "currency", "micros", "lines",
        F.explode(F.array(F.struct(enters.alias("start"), F.lit(1).alias("sign")),
                          F.struct(leaves.alias("start"), F.lit(-1).alias("sign")))).alias("change"),
    ).select("project_id", "currency", "micros", "lines", "change.*")
    in_order = Window.partitionBy("project_id", "currency").orderBy("start")
    steady = changes.select(
        "project_id", "currency", "start",
        F.lead("start").over(in_order).alias("until"),
        F.sum(F.col("sign") * F.col("micros")).over(in_order).alias("micros"),
        F.sum(F.when(F.col("micros").isNotNull(), F.col("sign"))).over(in_order).alias("priced"),
        F.sum(F.col("sign") * F.col("lines")).over(in_order).alias("lines"),
    ).where((F.col("until") > F.col("start")) & (F.col("lines") > 0))
    hour = F.make_dt_interval(hours=F.lit(1))
    return steady.select(
        F.explode(F.sequence(F.col("start"), F.col("until") - hour, hour)).alias("window_start"),
        "project_id", "currency",
        F.when(F.col("priced") > 0, from_micros(F.col("micros"))).alias("cost"), "lines",
    )


def mtd_spend(spark: SparkSession, out_path: str) -> DataFrame:
    """Current invoice-month cost per project, currency and category."""
    return _merge(read_partials(spark, out_path, MTD_PARTIAL), MTD_KEY)


INGEST_COLUMNS = [
    "billing_account_id", "project_id", "service", "sku_id", "invoice_month", "usage_start_time", "export_time",
    "cost", "currency", "cost_type", "partition_date", "credits_total",
]


def flatten_for_ingest(billing: DataFrame) -> DataFrame:
    """Line items flattened for the ingest table; values copied unchanged."""
    credits = F.aggregate(
        F.col("credits"), F.lit(0).cast("long"), lambda acc, c: acc + F.coalesce(to_micros(c["amount"]), F.lit(0))
    )
    return billing.select(
        "billing_account_id",
        F.col("project.id").alias("project_id"),
        F.col("service.description").alias("service"),
        F.col("sku.id").alias("sku_id"),
        F.col("invoice.month").alias("invoice_month"),
        "usage_start_time",
        "export_time",
        "cost",
        "currency",
        "cost_type",
        "partition_date",
        F.coalesce(from_micros(credits), F.lit(0.0)).alias("credits_total"),
    )


def start_ingest(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append flattened line items to a Parquet table partitioned by
    ingestion day. The file sink commits each batch in its own log, so a
    restart neither loses nor repeats a file's rows."""
    writer = (
        flatten_for_ingest(stream)
        .writeStream.format("parquet")
        .partitionBy("partition_date")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)


INGEST_SCHEMA = T.StructType([
    T.StructField("billing_account_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("sku_id", T.StringType()),
    T.StructField("invoice_month", T.StringType()),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("export_time", T.TimestampType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("cost_type", T.StringType()),
    T.StructField("credits_total", T.DoubleType()),
    T.StructField("partition_date", T.DateType()),
])


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingest table as committed by the stream."""
    return spark.read.schema(INGEST_SCHEMA).parquet(out_path).select(*INGEST_COLUMNS)
