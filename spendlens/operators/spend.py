"""Month-to-date and last-24-hour spend, the summaries built on it, and the
SKU drill-down.

Money is carried between operators as exact ``*_micros`` longs (see
``spendlens.functions.money``); the ``public_*`` helpers turn a frame into
its published double columns.

Scale notes: only the first aggregate sees line-item volume, and it is a
hash aggregate with a partial (map-side) step, so one very hot project costs
one partial row per task rather than a skewed shuffle. Every later step
works on about one row per project, currency and category.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.categories import cost_category
from spendlens.functions.money import MICROS, from_micros, micros_to_cents_half_up, sum_micros, to_micros
from spendlens.functions.timeparts import as_utc, local_day_text, local_month, window_start_date

SNAPSHOT_KEY = ["project_id", "currency", "cost_category"]
NO_PROJECT = "<none>"


def floor_micros(floor: float) -> int:
    return int(round(floor * MICROS))


def in_invoice_month(items: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    """Rows invoiced to the month that ``as_of`` falls in, in zone ``tz``."""
    return items.where(F.col("invoice_month") == F.lit(local_month(as_of, tz)))


def recent_condition(as_of: datetime) -> Column:
    """Exported in the rolling 24 hours before ``as_of`` (strictly after the
    start), from partitions starting at most 48 hours before it."""
    as_of = as_utc(as_of)
    return (F.col("export_time") > F.lit(as_of - timedelta(hours=24))) & (
        F.col("partition_date") >= F.lit(window_start_date(as_of, 2))
    )


def recently_exported(items: DataFrame, as_of: datetime) -> DataFrame:
    return items.where(recent_condition(as_of))


def categorize(items: DataFrame) -> DataFrame:
    return items.withColumn("cost_category", cost_category(F.col("service")))


def material(agg: DataFrame, column: str = "month_micros", floor: float = 0.1) -> DataFrame:
    """Keep aggregated groups whose exact amount is strictly above ``floor``."""
    return agg.where(F.col(column) > F.lit(floor_micros(floor)))


def month_to_date(items: DataFrame, as_of: datetime, tz: str, floor: float = 0.1) -> DataFrame:
    """Month cost per project, currency and category, above the floor."""
    agg = (
        categorize(in_invoice_month(items, as_of, tz))
        .groupBy(*SNAPSHOT_KEY)
        .agg(sum_micros(F.col("cost")).alias("month_micros"))
    )
    return material(agg, "month_micros", floor)


def last_day_spend(items: DataFrame, as_of: datetime, tz: str) -> DataFrame:
    """Last-24-hour cost per project, currency and category. No floor."""
    return (
        categorize(recently_exported(in_invoice_month(items, as_of, tz), as_of))
        .groupBy(*SNAPSHOT_KEY)
        .agg(sum_micros(F.col("cost")).alias("day_micros"))
    )


def spend_snapshot_joined(items: DataFrame, as_of: datetime, tz: str, floor: float = 0.1) -> DataFrame:
    """The snapshot in its defining form: month groups left-joined to day
    groups, where NULL keys never match. Two aggregates over one input;
    ``spend_snapshot`` computes the same rows in one pass."""
    month = month_to_date(items, as_of, tz, floor)
    day = last_day_spend(items, as_of, tz)
    cond = [month[k] == day[k] for k in SNAPSHOT_KEY]
    return month.join(day, cond, "left").select(*[month[k] for k in SNAPSHOT_KEY], "month_micros", "day_micros")


def spend_snapshot(
    items: DataFrame, as_of: datetime, tz: str, null_safe: bool = False, floor: float = 0.1
) -> DataFrame:
    """Month-to-date and last-24-hour cost per (project, currency, category).

    ``items`` are line items of the 32-day window (``read_billing``). The day
    rows are a subset of the month rows, so one conditional aggregate
    replaces the month/day join. Without ``null_safe`` a group whose project
    or currency is NULL gets a NULL day cost, as an equi-join would give.
    """
    recent = recent_condition(as_of)
    agg = (
        categorize(in_invoice_month(items, as_of, tz))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            sum_micros(F.col("cost")).alias("month_micros"),
            F.sum(F.when(recent, to_micros(F.col("cost")))).alias("day_micros"),
        )
    )
    agg = material(agg, "month_micros", floor)
    if not null_safe:
        agg = agg.withColumn(
            "day_micros",
            F.when(F.col("project_id").isNull() | F.col("currency").isNull(), F.lit(None)).otherwise(
                F.col("day_micros")
            ),
        )
    return agg


def net_spend_snapshot(items: DataFrame, as_of: datetime, tz: str, floor: float = 0.1) -> DataFrame:
    """The spend snapshot with credits beside cost.

    ``items`` are line items of the 32-day window carrying ``credit_micros``
    (a row's credits in micro-units, 0 for none). Groups and the floor are
    those of ``spend_snapshot`` (on gross cost); credits are summed over the
    same month and day rows, and net = cost + credits (credits are <= 0).
    """
    recent = recent_condition(as_of)
    agg = (
        categorize(in_invoice_month(items, as_of, tz))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            sum_micros(F.col("cost")).alias("month_micros"),
            F.sum("credit_micros").alias("month_credit_micros"),
            F.sum(F.when(recent, to_micros(F.col("cost")))).alias("day_micros"),
            F.sum(F.when(recent, F.col("credit_micros"))).alias("day_credit_micros"),
        )
    )
    agg = material(agg, "month_micros", floor)
    unnamed = F.col("project_id").isNull() | F.col("currency").isNull()
    return agg.select(
        *SNAPSHOT_KEY,
        from_micros(F.col("month_micros")).alias("month_cost"),
        from_micros(F.col("month_credit_micros")).alias("month_credits"),
        from_micros(F.col("month_micros") + F.col("month_credit_micros")).alias("month_net"),
        F.when(unnamed, F.lit(None)).otherwise(from_micros(F.col("day_micros"))).alias("day_cost"),
        F.when(unnamed, F.lit(None)).otherwise(from_micros(F.col("day_micros") + F.col("day_credit_micros"))).alias("day_net"),
    )


def public_snapshot(snapshot: DataFrame, *keys: str) -> DataFrame:
    return snapshot.select(
        *keys,
        *SNAPSHOT_KEY,
        from_micros(F.col("month_micros")).alias("month_cost"),
        from_micros(F.col("day_micros")).alias("day_cost"),
    )


def _category_map(micros: Column) -> Column:
    """Map of cost category to amount, keys in name order; NULL amounts are left out."""
    entry = F.when(micros.isNotNull(), F.struct(F.col("cost_category").alias("key"), from_micros(micros).alias("value")))
    return F.map_from_entries(F.array_sort(F.collect_list(entry)))


def project_summary(snapshot: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per project and currency: day cost by category, day total, month total.

    NULL and empty project ids fold into one ``<none>`` group and are summed.
    ``keys`` are extra leading grouping columns (a report date, say).
    """
    project = F.coalesce(F.nullif(F.col("project_id"), F.lit("")), F.lit(NO_PROJECT))
    per_category = (
        snapshot.withColumn("project_id", project)
        .groupBy(*keys, "project_id", "currency", "cost_category")
        .agg(F.sum("month_micros").alias("month_micros"), F.sum("day_micros").alias("day_micros"))
    )
    return per_category.groupBy(*keys, "project_id", "currency").agg(
        _category_map(F.col("day_micros")).alias("day_costs"),
        F.coalesce(F.sum("day_micros"), F.lit(0)).alias("day_micros"),
        F.sum("month_micros").alias("month_micros"),
    )


def currency_totals(snapshot: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """All-project totals per currency, summed from the floored snapshot.

    Every category present in a currency's snapshot rows gets a day entry,
    0 when all its day costs are NULL.
    """
    per_category = snapshot.groupBy(*keys, "currency", "cost_category").agg(
        F.coalesce(F.sum("day_micros"), F.lit(0)).alias("day_micros"),
        F.sum("month_micros").alias("month_micros"),
    )
    return per_category.groupBy(*keys, "currency").agg(
        _category_map(F.col("day_micros")).alias("day_costs"),
        F.sum("day_micros").alias("day_micros"),
        F.sum("month_micros").alias("month_micros"),
    )


def with_totals_as_doubles(df: DataFrame) -> DataFrame:
    return df.withColumn("day_total", from_micros(F.col("day_micros"))).withColumn(
        "month_total", from_micros(F.col("month_micros"))
    )


def sku_drilldown(items: DataFrame, tz: str, project_id: str | None = None, floor: float = 0.1) -> DataFrame:
    """Cost per local export day, service, SKU and currency, rounded to cents
    (halves away from zero, computed exactly) and kept above ``floor``.

    ``items`` are line items of the 8-day window. With ``project_id`` one
    project is selected; without it every project is grouped in one pass and
    ``project_id`` leads the key.
    """
    if project_id is not None:
        items = items.where(F.col("project_id") == F.lit(project_id))
        key = []
    else:
        key = ["project_id"]
    grouped = items.groupBy(
        *key, local_day_text(F.col("export_time"), tz).alias("day"), "service", "sku", "currency"
    ).agg(sum_micros(F.col("cost")).alias("micros"))
    cents = micros_to_cents_half_up(F.col("micros"))
    return (
        grouped.withColumn("cents", cents)
        .where(F.col("cents") > F.lit(int(round(floor * 100))))
        .select(*key, "day", "service", "sku", (F.col("cents") / F.lit(100.0)).alias("cost"), "currency")
    )


def rank_drilldown(drilldown: DataFrame) -> DataFrame:
    """Number one project's drill-down rows: newest day first, then cost
    descending, then service, SKU and currency ascending with NULLs first.

    The window has no partition key, so it runs in one task; it is applied
    only to one project's rounded rows (days x services x SKUs)."""
    order = Window.orderBy(
        F.col("day").desc(),
        F.col("cost").desc(),
        F.col("service").asc_nulls_first(),
        F.col("sku").asc_nulls_first(),
        F.col("currency").asc_nulls_first(),
    )
    return drilldown.withColumn("rank", F.row_number().over(order))
