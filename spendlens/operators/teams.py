"""Budgets of teams, whose cost is spread over several projects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, sum_micros
from spendlens.operators.breakdowns import team_label
from spendlens.operators.budgets import flag_pace
from spendlens.operators.joins import checked_broadcast
from spendlens.operators.spend import in_invoice_month


def team_pace(items: DataFrame, team_budgets: DataFrame, as_of: datetime, tz: str, highlight_at: float = 0.8) -> DataFrame:
    """Month cost of every budgeted team against its budgets, with pace flags.

    ``items`` are line items of the 32-day window with their ``labels``. Budgets of
    one team and currency add up; a currency in which a budgeted team spends without
    a budget has a row too, so that spend outside the budgets shows. Names compare exactly.
    """
    per_project = (
        in_invoice_month(items, as_of, tz)
        .groupBy(team_label(F.col("labels")).alias("team"), "currency", "project_id")
        .agg(sum_micros(F.col("cost")).alias("micros"))
    )
    budgeted = team_budgets.where(F.col("team").isNotNull())
    spent = per_project.join(checked_broadcast(budgeted.select("team").distinct()), "team", "left_semi").select(
        "team", "currency", F.nullif("project_id", F.lit("")).alias("project_id"), "micros", F.lit(None).cast("long").alias("units")
    )
    planned = budgeted.select("team", "currency", F.lit(None).cast("string").alias("project_id"), F.lit(0).cast("long").alias("micros"), "units")
    usage = spent.unionByName(planned).groupBy("team", "currency").agg(
        F.count_distinct("project_id").alias("projects"),
        from_micros(F.coalesce(F.sum("micros"), F.lit(0))).alias("month_total"),
        F.sum("units").alias("budget_units"),
    )
    measurable = (F.col("budget_units") != 0) & (F.col("month_total") != 0)
    usage = usage.withColumn("used_ratio", F.when(measurable, F.col("month_total") / F.col("budget_units")))
    return flag_pace(usage, as_of, tz, highlight_at)
