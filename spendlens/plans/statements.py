"""Monthly cost statements per team that are never restated.

A month's statement is issued on a fixed day of the next month. Cost that is
exported later goes on the next statement that is still open, so a line stands on
exactly one. Statements are stored by month; a run computes only those that were
open when the last run ended, from the lines that can still stand on them.
"""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import from_micros, to_micros
from spendlens.functions.timeparts import as_utc, local_date, local_report_moment
from spendlens.operators.breakdowns import credits_micros, team_label
from spendlens.operators.joins import stored_dimension
from spendlens.sources import outbox

STATEMENT_SCHEMA = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("team", T.StringType()),
    T.StructField("current_micros", T.LongType()),
    T.StructField("prior_micros", T.LongType()),
    T.StructField("credit_micros", T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("exported_until", T.TimestampType()),
    T.StructField("statement_month", T.StringType()),
])


def issue_time(month: str, tz: str, close_day: int) -> datetime:
    """When the statement of a ``yyyyMM`` month is issued: the start of day
    ``close_day`` of the next month in ``tz``."""
    year, number = divmod(int(month[:4]) * 12 + int(month[4:]), 12)
    return local_report_moment(date(year, number + 1, close_day), tz, time(0))


def statement_month(invoice_month: Column, export_time: Column, tz: str, close_day: int) -> Column:
    """The first month from the line's invoice month on whose statement had not
    been issued when the line was exported."""
    still_open = F.date_format(F.date_sub(local_date(export_time, tz), close_day - 1), "yyyyMM")
    return F.greatest(invoice_month, still_open)


def _last_issued(stored: DataFrame, tz: str, close_day: int) -> str | None:
    """The last stored month whose lines had all been exported when it was stored."""
    months = stored.groupBy("statement_month").agg(F.max("exported_until").alias("until")).collect()
    return max((m.statement_month for m in months if as_utc(m.until) >= issue_time(m.statement_month, tz, close_day)), default=None)


def issue_statements(billing: DataFrame, path: str, tz: str, close_day: int = 5) -> list[str]:
    """Bring the statements at ``path`` up to date and return the months written.

    Issued statements stay as they are. Those still open are written again from all
    their lines, so repeating a run changes nothing. Lines must arrive in the order of
    their export, and ``tz`` and ``close_day`` be the same for all runs.
    """
    if not 1 <= close_day <= 28:
        raise ValueError(f"close_day must be a day of every month, not {close_day}")
    last = _last_issued(read_statements(billing.sparkSession, path), tz, close_day)
    if last:
        # Exactly the lines of later statements, as a filter that reaches the scan.
        billing = billing.where((F.col("export_time") >= F.lit(issue_time(last, tz, close_day))) | (F.col("invoice.month") > last))
    month = statement_month(F.col("invoice.month"), F.col("export_time"), tz, close_day)
    current, micros = F.col("invoice.month").eqNullSafe(month), to_micros(F.col("cost"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    due = stored_dimension(
        billing.groupBy(month.alias("statement_month"), "currency", team_label(F.col("labels")).alias("team")).agg(
            total(F.when(current, micros)).alias("current_micros"), total(F.when(~current, micros)).alias("prior_micros"),
            total(credits_micros(F.col("credits"))).alias("credit_micros"), F.count(F.lit(1)).alias("lines"), F.max("export_time").alias("exported_until"),
        )
    )
    until = due.agg(F.max("exported_until")).first()[0]
    months = sorted(m.statement_month for m in due.select("statement_month").distinct().collect())
    # In order, so that a run that breaks off leaves no gap before an issued month.
    for written in months:
        rows = due.where(F.col("statement_month") == written).withColumn("exported_until", F.lit(until))
        outbox.write_run(rows.coalesce(1), path, "statement_month")
    return months


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Statements as stored, in micro-units."""
    return outbox.read_runs(spark, path, STATEMENT_SCHEMA)


def team_statements(spark: SparkSession, path: str) -> DataFrame:
    """All statements: cost of the month itself, cost of other months that came too
    late for theirs, and credits. A NULL team collects unlabelled cost."""
    money = lambda column, name: from_micros(F.col(column)).alias(name)
    return read_statements(spark, path).select(
        "statement_month", "currency", "team", money("current_micros", "current_cost"), money("prior_micros", "prior_cost"),
        money("credit_micros", "credits"), "lines",
    )
