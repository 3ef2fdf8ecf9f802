"""Daily and hourly cost series, rolling sums, spikes, smoothing and exact
distributions.

Series are built from per-(project, currency, day) sums, so a window or a
grouped function sees one row per day of one project: bounded by the
calendar, never by line-item volume or by how hot a project is.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.money import from_micros, sum_micros
from spendlens.functions.timeparts import local_date
from spendlens.operators.joins import checked_dimension
from spendlens.session import ensure_rdd_checkpoint_dir


def _named(billing: DataFrame) -> DataFrame:
    pid = F.col("project.id")
    return billing.where(pid.isNotNull() & (pid != ""))


def daily_micros(billing: DataFrame, tz: str) -> DataFrame:
    """Exact cost (micros) and lines per (project, currency, local usage day)."""
    return billing.groupBy(
        F.col("project.id").alias("project_id"), "currency",
        local_date(F.col("usage_start_time"), tz).alias("usage_day"),
    ).agg(sum_micros(F.col("cost")).alias("day_micros"), F.count(F.lit(1)).alias("lines"))


def daily_project_cost(billing: DataFrame, tz: str) -> DataFrame:
    return daily_micros(billing, tz).select(
        "project_id", "currency", "usage_day", from_micros(F.col("day_micros")).alias("cost"), "lines"
    )


def _day_number(day: str = "usage_day"):
    return F.unix_date(F.col(day))


def rolling_7day_cost(billing: DataFrame, tz: str) -> DataFrame:
    """Trailing seven-calendar-day cost for every project-day with lines."""
    days = daily_micros(billing, tz)
    trailing = Window.partitionBy("project_id", "currency").orderBy(_day_number()).rangeBetween(-6, 0)
    return days.select(
        "project_id", "currency", "usage_day",
        from_micros(F.col("day_micros")).alias("day_cost"),
        from_micros(F.sum("day_micros").over(trailing)).alias("cost_7d"),
    )


def hourly_cost_profile(billing: DataFrame, tz: str) -> DataFrame:
    """Cost by local hour of usage per service and currency, with active days."""
    local = F.from_utc_timestamp(F.col("usage_start_time"), tz)
    per_day = billing.groupBy(
        F.col("service.description").alias("service"), "currency", F.hour(local).alias("hour"), F.to_date(local).alias("day")
    ).agg(sum_micros(F.col("cost")).alias("micros"), F.count(F.lit(1)).alias("lines"))
    return per_day.groupBy("service", "currency", "hour").agg(
        from_micros(F.sum("micros")).alias("cost"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("days"),
    ).select("service", "currency", F.col("hour").cast("int").alias("hour"), "cost", "lines", "days")


def sku_unit_cost(billing: DataFrame, tz: str) -> DataFrame:
    """Effective unit cost per SKU, local usage day, currency and usage unit."""
    agg = billing.groupBy(
        F.col("sku.id").alias("sku_id"), local_date(F.col("usage_start_time"), tz).alias("usage_day"), "currency",
        F.col("usage.unit").alias("unit"),
    ).agg(sum_micros(F.col("cost")).alias("micros"), F.sum("usage.amount").alias("usage"))
    cost = from_micros(F.col("micros"))
    return agg.select(
        "sku_id", "usage_day", "currency", "unit", cost.alias("cost"), "usage",
        F.when(F.col("usage").isNull() | (F.col("usage") == 0), F.lit(None).cast("double")).otherwise(cost / F.col("usage")).alias("unit_cost"),
    )


def sku_price_changes(unit_costs: DataFrame, min_change: float = 0.1) -> DataFrame:
    """Days on which a SKU's effective unit cost (per currency and usage
    unit) moved by more than ``min_change`` (a share) against the previous
    day that had a unit cost. ``unit_costs`` is the ``sku_unit_cost`` output;
    the window runs over one SKU's days."""
    priced = unit_costs.where(F.col("unit_cost").isNotNull())
    order = Window.partitionBy("sku_id", "currency", "unit").orderBy("usage_day")
    with_prev = priced.withColumn("prev_day", F.lag("usage_day").over(order)).withColumn(
        "prev_unit_cost", F.lag("unit_cost").over(order)
    )
    change = (F.col("unit_cost") - F.col("prev_unit_cost")) / F.abs(F.col("prev_unit_cost"))
    return with_prev.where(
        F.col("prev_unit_cost").isNotNull() & (F.col("prev_unit_cost") != 0) & (F.abs(change) > F.lit(min_change))
    ).select("sku_id", "currency", "unit", "usage_day", "unit_cost", "prev_day", "prev_unit_cost", change.alias("change"))


def distinct_skus_per_project(billing: DataFrame) -> DataFrame:
    """Exact distinct SKUs and services per (project, invoice month).

    Pre-aggregated to distinct (SKU, service) pairs first, so the distinct
    counts expand only those pairs."""
    pairs = billing.groupBy(
        F.col("project.id").alias("project_id"), F.col("invoice.month").alias("invoice_month"),
        F.col("sku.id").alias("sku_id"), F.col("service.description").alias("service"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("project_id", "invoice_month").agg(
        F.count_distinct("sku_id").alias("skus"), F.count_distinct("service").alias("services")
    )


def project_day_costs(billing: DataFrame, tz: str) -> DataFrame:
    """Exact cost per (named project, service, currency, local usage day)."""
    return _named(billing).groupBy(
        F.col("project.id").alias("project_id"), F.col("service.description").alias("service"), "currency",
        local_date(F.col("usage_start_time"), tz).alias("day"),
    ).agg(from_micros(sum_micros(F.col("cost"))).alias("cost"))


def exact_quantiles(
    values: DataFrame, group: list[str], value: str, quantiles: dict[str, tuple[int, int]], accuracy: int = 10_000
) -> DataFrame:
    """Exact inverse-distribution quantiles per group without ranking a whole
    group in one task.

    For quantile p = num/den the answer is the k-th smallest value with
    k = ceil(p * n), computed in integers. Approximate summaries (rank error
    about n / ``accuracy``) give, per group and quantile, a bracket of values
    around it; one pass counts the values below the bracket and inside it,
    and only the values inside (about 4n / ``accuracy`` of them) are ranked.
    A bracket that misses the k-th value, which the summary's error bound
    rules out, falls back to ranking that group's values in full, so the
    result is exact either way.
    """
    # The values are read three times (summary, counts, candidates); store
    # them once so their upstream aggregate is not recomputed each time.
    ensure_rdd_checkpoint_dir(values.sparkSession)
    values = values.checkpoint()
    names = list(quantiles)
    margin = 2.0 / accuracy
    probes: list[float] = []
    for name in names:
        num, den = quantiles[name]
        probes += [max(num / den - margin, 0.0), min(num / den + margin, 1.0)]
    summary = values.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probes, accuracy).alias("q")
    )
    bounds = summary.select(
        *group,
        "n",
        F.explode(
            F.array(*[
                F.struct(
                    F.lit(name).alias("quantile"),
                    F.expr(f"(n * {quantiles[name][0]} + {quantiles[name][1] - 1}) div {quantiles[name][1]}").alias("k"),
                    F.col("q")[2 * i].alias("lo"),
                    F.col("q")[2 * i + 1].alias("hi"),
                )
                for i, name in enumerate(names)
            ])
        ).alias("b"),
    ).select(*[F.col(g).alias(f"_g_{g}") for g in group], "n", "b.*")
    # One row per group and quantile; the per-quantile statistics below have
    # exactly as many rows, so one count bounds both broadcasts.
    bounds, small = checked_dimension(bounds, store=True)
    probe = values.join(F.broadcast(bounds) if small else bounds, _renamed_cond(values, bounds, group))
    v = F.col(value)
    stats = probe.groupBy(*group, "quantile").agg(
        F.first("k").alias("k"),
        F.count_if(v < F.col("lo")).alias("below"),
        F.count_if((v >= F.col("lo")) & (v <= F.col("hi"))).alias("inside"),
    )
    ok = (F.col("below") < F.col("k")) & (F.col("k") <= F.col("below") + F.col("inside"))
    stats = stats.select(
        *[F.col(g).alias(f"_s_{g}") for g in group], F.col("quantile").alias("_s_q"),
        ok.alias("ok"), F.when(ok, F.col("k") - F.col("below")).otherwise(F.col("k")).alias("target"),
    )
    stats = F.broadcast(stats) if small else stats
    cond = F.col("quantile") == F.col("_s_q")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    candidates = probe.join(stats, cond).where(~F.col("ok") | ((v >= F.col("lo")) & (v <= F.col("hi"))))
    order = Window.partitionBy(*group, "quantile").orderBy(v)
    picked = candidates.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == F.col("target"))
    return picked.groupBy(*group).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("quantile") == name, v)).alias(name) for name in names],
    )


def _renamed_cond(values: DataFrame, bounds: DataFrame, group: list[str]):
    cond = values[group[0]].eqNullSafe(bounds[f"_g_{group[0]}"])
    for g in group[1:]:
        cond = cond & values[g].eqNullSafe(bounds[f"_g_{g}"])
    return cond


def daily_cost_percentiles(billing: DataFrame, tz: str) -> DataFrame:
    """Exact p50, p90 and p99 of project-day cost per service and currency:
    the smallest value with at least that share of the values at or below
    it (see ``exact_quantiles``)."""
    days = project_day_costs(billing, tz)
    q = exact_quantiles(days, ["service", "currency"], "cost", {"p50": (50, 100), "p90": (90, 100), "p99": (99, 100)})
    return q.select("service", "currency", F.col("n").alias("project_days"), "p50", "p90", "p99")


def daily_cost_spikes(billing: DataFrame, tz: str, factor: float = 3.0, min_cost: float = 1.0) -> DataFrame:
    """Project-days costing more than ``factor`` times the mean of the seven
    days before (missing days count 0), once seven days of history exist."""
    days = daily_micros(_named(billing), tz)
    group = Window.partitionBy("project_id", "currency")
    before = group.orderBy(_day_number()).rangeBetween(-7, -1)
    with_base = (
        days.withColumn("first_day", F.min("usage_day").over(group))
        .withColumn("baseline", from_micros(F.coalesce(F.sum("day_micros").over(before), F.lit(0))) / F.lit(7.0))
        .withColumn("day_cost", from_micros(F.col("day_micros")))
    )
    spikes = with_base.where(
        (F.datediff("usage_day", "first_day") >= 7)
        & (F.col("day_cost") > F.lit(factor) * F.col("baseline"))
        & (F.col("day_cost") >= F.lit(min_cost))
    )
    return spikes.select(
        "project_id", "currency", "usage_day", "day_cost", "baseline",
        F.when(F.col("baseline") <= 0, F.lit(None).cast("double")).otherwise(F.col("day_cost") / F.col("baseline")).alias("ratio"),
    )


def dense_daily(days: DataFrame) -> DataFrame:
    """Fill each (project, currency) series with 0-cost rows for every
    calendar day between its first and last day with cost.

    One pass over the daily rows: each row also emits the empty days up to
    the group's next day with cost (found with ``lead``), so the series is
    never rebuilt from a separate span table joined back."""
    order = Window.partitionBy("project_id", "currency").orderBy("usage_day")
    gap_end = F.coalesce(F.date_sub(F.lead("usage_day").over(order), 1), F.col("usage_day"))
    return (
        days.withColumn("_to", gap_end)
        .withColumn("_day", F.explode(F.sequence("usage_day", "_to")))
        .select(
            "project_id", "currency",
            F.col("_day").alias("usage_day"),
            F.when(F.col("_day") == F.col("usage_day"), F.col("day_micros")).otherwise(F.lit(0)).alias("day_micros"),
        )
    )


_SMOOTHED = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("usage_day", T.DateType()),
    T.StructField("day_cost", T.DoubleType()),
    T.StructField("level", T.DoubleType()),
])


def smoothed_daily_cost(billing: DataFrame, tz: str, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily cost per (project, currency).

    The level is a recursion over consecutive days, which no built-in
    window expresses, so each series (one row per calendar day of one
    project) is smoothed in a grouped pandas function fed by Arrow."""
    days = dense_daily(daily_micros(_named(billing), tz).drop("lines")).select(
        "project_id", "currency", "usage_day", from_micros(F.col("day_micros")).alias("day_cost")
    )

    def smooth(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("usage_day")
        series["level"] = series["day_cost"].ewm(alpha=alpha, adjust=False).mean()
        return series

    return days.groupBy("project_id", "currency").applyInPandas(smooth, schema=_SMOOTHED)
