"""Proposals for next month's budgets, from each project's own cost."""

from __future__ import annotations

import calendar
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, to_micros
from spendlens.functions.timeparts import as_utc, local_month
from spendlens.operators.joins import checked_broadcast

#: Share of projects whose cost should stay within the proposal.
COVERAGE = 0.9
#: Days of a period that is compared with the one before.
PERIOD = 14


def budget_plan(billing: DataFrame, as_of: datetime, tz: str, coverage: float = COVERAGE) -> DataFrame:
    """Budget proposed for the month of ``as_of`` for every billed project.

    The cost of the last four weeks is carried forward to the length of the month
    and raised by a margin. The margin is measured, not set: it is how much the cost of the last two weeks exceeded that of the two
    before in all but ``1 - coverage`` of the projects. Projects with less than 5 in the
    first of these periods say little about it and are left out. Only lines
    exported by ``as_of`` are used.
    """
    now = as_utc(as_of)
    local = now.astimezone(ZoneInfo(tz))
    days = calendar.monthrange(local.year, local.month)[1]
    last_month = local_month(local.replace(day=1) - timedelta(days=1), tz)
    since = lambda back: F.col("usage_start_time") >= F.lit(now - timedelta(days=back))
    total = lambda condition, name: F.coalesce(F.sum(F.when(condition, to_micros(F.col("cost")))), F.lit(0)).alias(name)
    named = F.col("project.id").isNotNull() & (F.col("project.id") != "")
    costs = billing.where(named & (F.col("export_time") <= F.lit(now))).groupBy(F.col("project.id").alias("project_id"), "currency").agg(
        total(F.col("invoice.month") == last_month, "last_month"), total(since(PERIOD), "late"), total(since(2 * PERIOD), "both")
    )
    early = F.col("both") - F.col("late")
    margin = costs.where(early >= 5_000_000).agg(
        F.greatest(F.percentile_approx(F.col("late") / early, coverage, 10_000), F.lit(1.0)).alias("margin")
    )
    expected = from_micros(F.greatest("both", F.lit(0))) / (2 * PERIOD) * days
    # One row for all projects, joined on a constant.
    return costs.withColumn("all", F.lit(1)).join(checked_broadcast(margin.withColumn("all", F.lit(1))), "all").select(
        "project_id", "currency", from_micros(F.col("last_month")).alias("last_month_cost"),
        F.greatest(F.ceil(expected * F.coalesce("margin", F.lit(1.0))), F.lit(1)).cast("long").alias("proposed_units"),
    )
