"""Budgets: the current listing, budget use, gaps and pace flags.

The budget listing is a dimension (one row per budget of an account); it
is never line-item sized. Joins against it are left to Spark's adaptive
planner, which broadcasts it once its measured size is under the broadcast
threshold and shuffles otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros
from spendlens.functions.timeparts import month_progress
from spendlens.operators.joins import checked_broadcast

# A whole-unit amount: an optionally signed decimal integer, spaces around it allowed.
_UNITS_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def parse_units(units_text: Column) -> Column:
    """Budget units read as a decimal integer; NULL when empty or not an integer."""
    digits = F.regexp_extract(units_text, _UNITS_PATTERN, 1)
    return F.when(units_text.rlike(_UNITS_PATTERN), digits.try_cast("long"))


def latest_budgets(budgets: DataFrame) -> DataFrame:
    """One budget per display name, from the row with the largest ``seq``."""
    chosen = budgets.groupBy("display_name").agg(
        F.max_by(F.struct("name", "amount"), F.col("seq")).alias("b")
    )
    specified = F.col("b.amount.specified_amount")
    return chosen.select(
        F.col("display_name").alias("project_id"),
        F.col("b.name").alias("budget_name"),
        parse_units(specified["units"]).alias("budget_units"),
        specified["currency_code"].alias("budget_currency"),
        specified.isNotNull().alias("has_specified_amount"),
    )


def superseded_budgets(budgets: DataFrame) -> DataFrame:
    """Budget rows hidden by a later row with the same display name."""
    current = budgets.groupBy("display_name").agg(
        F.max("seq").alias("current_seq"),
        F.max_by(F.struct("name", F.col("amount.specified_amount.units").alias("units")), F.col("seq")).alias("cur"),
    )
    return (
        budgets.join(current, "display_name")
        .where(F.col("seq") < F.col("current_seq"))
        .select(
            "name",
            "display_name",
            "seq",
            F.col("cur.name").alias("superseded_by"),
            F.col("amount.specified_amount.units").alias("units"),
            F.col("cur.units").alias("current_units"),
        )
    )


def budget_utilisation(summary: DataFrame, latest: DataFrame) -> DataFrame:
    """Attach the current budget to each (project, currency) month total.

    ``used_ratio`` is NULL without a budget or when units or total are NULL
    or 0; ``used_pct`` rounds it to a whole percent, halves to even. A
    currency mismatch is noted, never converted.
    """
    joined = summary.join(checked_broadcast(latest, store=True), "project_id", "left")
    units = F.col("budget_units")
    month = F.col("month_micros")
    ratio = F.when(
        units.isNull() | (units == 0) | month.isNull() | (month == 0), F.lit(None).cast("double")
    ).otherwise(from_micros(month) / units)
    currency_differs = F.col("budget_currency").isNull() | ~F.col("budget_currency").eqNullSafe(F.col("currency"))
    return (
        joined.withColumn("used_ratio", ratio)
        .withColumn("used_pct", F.rint(F.col("used_ratio") * 100).cast("long"))
        .withColumn("currency_mismatch", F.col("used_ratio").isNotNull() & currency_differs)
    )


def budget_gaps(summary: DataFrame, latest: DataFrame) -> DataFrame:
    """Spending (project, currency) rows whose budget use cannot be measured,
    with the reason: no budget, no specified amount, or unusable units."""
    reason = (
        F.when(F.col("_matched").isNull(), F.lit("no_budget"))
        .when(~F.col("has_specified_amount"), F.lit("no_specified_amount"))
        .when(F.col("budget_units").isNull() | (F.col("budget_units") == 0), F.lit("unusable_amount"))
    )
    return (
        summary.join(checked_broadcast(latest.withColumn("_matched", F.lit(True)), store=True), "project_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("_matched")
    )


def pace_flags(usage: DataFrame, progress: Column, highlight_at: float = 0.8) -> DataFrame:
    """``flagged``: budget use at or ahead of the month's progress.
    ``highlighted``: budget use at or past ``highlight_at``. Independent;
    both false for a NULL ratio."""
    ratio = F.col("used_ratio")
    return (
        usage.withColumn("month_progress", progress.cast("double"))
        .withColumn("flagged", F.coalesce(ratio >= F.col("month_progress"), F.lit(False)))
        .withColumn("highlighted", F.coalesce(ratio >= F.lit(highlight_at), F.lit(False)))
    )


def flag_pace(usage: DataFrame, as_of: datetime, tz: str, highlight_at: float = 0.8) -> DataFrame:
    """``pace_flags`` with the month progress of the report moment ``as_of`` in ``tz``."""
    return pace_flags(usage, F.lit(month_progress(as_of, tz)), highlight_at)


def progress_of_day(day: Column) -> Column:
    """Month progress of a local date column: day of month over days in month."""
    return F.dayofmonth(day) / F.dayofmonth(F.last_day(day))


def budget_burn_down(daily: DataFrame, latest: DataFrame) -> DataFrame:
    """Cumulative month cost per project and usage day against its budget.

    ``daily`` has project_id, currency, usage_day and day_micros; only
    projects with a usable budget are kept. The running sum is a window per
    (project, currency) over that project's days of one month."""
    usable = latest.where(F.col("budget_units").isNotNull() & (F.col("budget_units") != 0)).select(
        "project_id", "budget_units"
    )
    running = Window.partitionBy("project_id", "currency").orderBy("usage_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        daily.join(checked_broadcast(usable, store=True), "project_id")
        .withColumn("cumulative_micros", F.sum("day_micros").over(running))
        .select(
            "project_id",
            "currency",
            "usage_day",
            from_micros(F.col("day_micros")).alias("day_cost"),
            from_micros(F.col("cumulative_micros")).alias("cumulative_cost"),
            "budget_units",
            (from_micros(F.col("cumulative_micros")) / F.col("budget_units")).alias("used_ratio"),
        )
    )
