"""Spend snapshots for every report day of a date range, in one pass.

Running the daily snapshot once per day would scan 32 days of partitions
per report day. Instead each line item is read once: rows are first
pre-aggregated by everything that decides which reports see them (key,
invoice month, ingestion day, first report that sees the export, and two
day-window flags), and only those small partial sums are fanned out to the
at most ~33 report days whose windows contain them.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.categories import cost_category
from spendlens.functions.money import sum_micros
from spendlens.functions.timeparts import local_month, local_report_moment, window_start_date
from spendlens.operators.joins import checked_broadcast
from spendlens.operators.spend import SNAPSHOT_KEY, floor_micros
from spendlens.sources.tables import flatten_billing

REPORT_HOUR = 9


def _report_wall_time(day: Column) -> Column:
    """09:00 on a date as a wall-clock timestamp (the session is in UTC)."""
    return day.cast("timestamp") + F.expr(f"INTERVAL {REPORT_HOUR} HOURS")


def report_moment(day: Column, tz: str) -> Column:
    """UTC instant of the 09:00 local report on a local date column."""
    return F.to_utc_timestamp(_report_wall_time(day), tz)


def snapshot_history(
    billing: DataFrame, tz: str, first: date, last: date, floor: float = 0.1, lookback_days: int = 32
) -> DataFrame:
    """``report_date`` plus the snapshot columns (micros) for each report day.

    Equal, day by day, to the snapshot at 09:00 local on that day.
    """
    first_moment = local_report_moment(first, tz)
    last_moment = local_report_moment(last, tz)
    rows = billing.where(
        (F.col("partition_date") >= F.lit(window_start_date(first_moment, lookback_days)))
        & (F.col("export_time") <= F.lit(last_moment))
    )
    items = flatten_billing(rows).withColumn("cost_category", cost_category(F.col("service")))
    local = F.from_utc_timestamp(F.col("export_time"), tz)
    local_day = F.to_date(local)
    seen_from = F.when(local <= _report_wall_time(local_day), local_day).otherwise(F.date_add(local_day, 1))
    items = items.withColumn("r0", seen_from)
    day_hours = F.expr("INTERVAL 24 HOURS")
    items = items.withColumn("d0", F.col("export_time") > report_moment(F.col("r0"), tz) - day_hours).withColumn(
        "d1", F.col("export_time") > report_moment(F.date_add(F.col("r0"), 1), tz) - day_hours
    )
    partial = items.groupBy(*SNAPSHOT_KEY, "invoice_month", "partition_date", "r0", "d0", "d1").agg(
        sum_micros(F.col("cost")).alias("micros")
    )
    start = F.greatest(F.col("r0"), F.lit(first))
    stop = F.least(F.lit(last), F.date_add(F.col("partition_date"), lookback_days + 1))
    fanned = partial.where(start <= stop).withColumn("report_date", F.explode(F.sequence(start, stop)))
    days = checked_broadcast(report_day_bounds(fanned.sparkSession, tz, first, last, lookback_days))
    fanned = fanned.join(days, "report_date")
    in_month = (F.col("invoice_month") == F.col("month")) & (F.col("partition_date") >= F.col("month_from"))
    in_day = (F.col("partition_date") >= F.col("day_from")) & (
        ((F.col("report_date") == F.col("r0")) & F.col("d0"))
        | ((F.col("report_date") == F.date_add(F.col("r0"), 1)) & F.col("d1"))
    )
    snap = (
        fanned.where(in_month)
        .groupBy("report_date", *SNAPSHOT_KEY)
        .agg(F.sum("micros").alias("month_micros"), F.sum(F.when(in_day, F.col("micros"))).alias("day_micros"))
        .where(F.col("month_micros") > F.lit(floor_micros(floor)))
    )
    return snap.withColumn(
        "day_micros",
        F.when(F.col("project_id").isNull() | F.col("currency").isNull(), F.lit(None)).otherwise(F.col("day_micros")),
    )


def report_days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def report_day_bounds(spark: SparkSession, tz: str, first: date, last: date, lookback_days: int) -> DataFrame:
    """One row per report day: its invoice month and the first ingestion
    dates inside its month window and its 48-hour window. Computed from the
    parameters alone, one row per day of the range."""
    rows = []
    for day in report_days(first, last):
        moment = local_report_moment(day, tz)
        rows.append((day, local_month(moment, tz), window_start_date(moment, lookback_days), window_start_date(moment, 2)))
    return spark.createDataFrame(rows, "report_date date, month string, month_from date, day_from date")
