"""The daily cost table behind the dashboards, kept current load by load.

The export arrives by ingestion day, and a day's lines also concern earlier days
of use. The table therefore stores what each ingestion day adds, in a partition
of its own: loading a day again replaces exactly that, whether it has grown, was
corrected or broke off half-way. Reading the table adds up those shares, which
are far fewer than line items.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import from_micros, sum_micros
from spendlens.functions.timeparts import local_date
from spendlens.operators.breakdowns import credits_micros
from spendlens.sources import outbox
from spendlens.sources.storage import exists

KEY = ["usage_day", "project_id", "service", "currency"]
SHARE_SCHEMA = T.StructType([
    T.StructField("usage_day", T.DateType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("micros", T.LongType()),
    T.StructField("credit_micros", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("last_export_time", T.TimestampType()),
    T.StructField("partition_date", T.DateType()),
])


def ingestion_days(table: DataFrame) -> list[date]:
    """The ingestion days of a table, ascending."""
    return sorted(r[0] for r in table.select("partition_date").distinct().collect())


def load_days(billing: DataFrame, path: str, days: list[date], tz: str) -> None:
    """Load whole ingestion days into the table at ``path``, replacing what
    these days had added before, also where a day now has no lines. Local days
    are those of ``tz``, which must be the same for all loads of a table."""
    shares = (
        billing.where(F.col("partition_date").isin(days))
        .groupBy(
            "partition_date", local_date(F.col("usage_start_time"), tz).alias("usage_day"),
            F.col("project.id").alias("project_id"), F.col("service.description").alias("service"), "currency",
        )
        .agg(
            sum_micros(F.col("cost")).alias("micros"),
            F.sum(credits_micros(F.col("credits"))).alias("credit_micros"),
            F.count(F.lit(1)).alias("lines"),
            F.max("export_time").alias("last_export_time"),
        )
    )
    outbox.write_run(shares.repartition("partition_date"), path, "partition_date")
    spark = billing.sparkSession
    stored = set(ingestion_days(billing.where(F.col("partition_date").isin(days))))
    for day in days:
        folder = f"{path}/partition_date={day}"
        if day not in stored and exists(spark, folder):
            spark.createDataFrame([], T.StructType(SHARE_SCHEMA.fields[:-1])).write.mode("overwrite").parquet(folder)


def refresh(billing: DataFrame, path: str, tz: str) -> list[date]:
    """Load the ingestion days that the table at ``path`` does not have, a month
    at a time, and its last day again, which may have been incomplete. Returns
    the days loaded."""
    stored = set(ingestion_days(read_shares(billing.sparkSession, path)))
    due = [day for day in ingestion_days(billing) if day not in stored or day == max(stored)]
    for month in sorted({(day.year, day.month) for day in due}):
        load_days(billing, path, [day for day in due if (day.year, day.month) == month], tz)
    return due


def read_shares(spark: SparkSession, path: str) -> DataFrame:
    """What each ingestion day added to each row of the table."""
    return outbox.read_runs(spark, path, SHARE_SCHEMA)


def daily_costs(spark: SparkSession, path: str) -> DataFrame:
    """The table: cost, credits and lines per local day of use, project, service
    and currency. NULL and empty text are groups of their own."""
    return read_shares(spark, path).groupBy(*KEY).agg(
        from_micros(F.sum("micros")).alias("cost"),
        from_micros(F.sum("credit_micros")).alias("credits"),
        F.sum("lines").alias("lines"),
        F.max("last_export_time").alias("last_export_time"),
    )
