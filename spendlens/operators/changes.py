"""Why and when cost changed: usage against price between two months, and the
days on which a project's daily cost moved to a lasting new level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import from_micros, to_micros
from spendlens.operators.series import daily_micros, dense_daily


def cost_change_drivers(billing: DataFrame, month: str, previous: str) -> DataFrame:
    """Cost and usage of each project's SKUs in two invoice months, and how much
    of the change came from usage and how much from the unit cost.

    The usage effect values the change of usage at the old unit cost, the price
    effect is the rest. Without usage in both months there is no unit cost to
    compare, and all of the change counts as usage.
    """
    now, before = (F.col("invoice.month") == F.lit(m) for m in (month, previous))
    pick = lambda condition, value: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    sums = billing.where(now | before).groupBy(
        F.col("project.id").alias("project_id"), F.col("sku.id").alias("sku_id"), "currency", F.col("usage.unit").alias("unit")
    ).agg(
        from_micros(pick(before, to_micros(F.col("cost")))).alias("previous_cost"),
        from_micros(pick(now, to_micros(F.col("cost")))).alias("cost"),
        pick(before, F.col("usage.amount")).alias("previous_usage"),
        pick(now, F.col("usage.amount")).alias("usage"),
    )
    priced = (F.col("usage") > 0) & (F.col("previous_usage") > 0)
    at_old_price = F.col("usage") * F.col("previous_cost") / F.nullif(F.col("previous_usage"), F.lit(0.0))
    old_price_change = (F.col("usage") - F.col("previous_usage")) * F.col("previous_cost") / F.nullif(F.col("previous_usage"), F.lit(0.0))
    return sums.select(
        "*",
        F.when(priced, old_price_change).otherwise(F.col("cost") - F.col("previous_cost")).alias("usage_effect"),
        F.when(priced, F.col("cost") - at_old_price).otherwise(0.0).alias("price_effect"),
    )


def level_starts(values: np.ndarray, min_days: int, strictness: float) -> list[int]:
    """Where the runs of the best cut of a daily series begin.

    The best cut has the least total of squared distances to the mean of each
    run, plus a price per run that grows with the noise from day to day. Every
    run has at least ``min_days`` days. Of equally good cuts the one with fewer runs counts, then
    the one that changes earlier.
    """
    n = len(values)
    if n < 2 * min_days:
        return [0]
    price = strictness * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2))
    # Best cut of the days from each start to the end: total, runs, next start.
    best: list[tuple[float, int, int]] = [(math.inf, 0, n)] * n + [(0.0, 0, n)]
    for start in range(n - min_days, -1, -1):
        for end in [*range(start + min_days, n - min_days + 1), n]:
            distance = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            total, runs = max(distance, 0.0) + price + best[end][0], best[end][1] + 1
            close = math.isclose(total, best[start][0], rel_tol=1e-9, abs_tol=1e-12)
            if (close and runs < best[start][1]) or (not close and total < best[start][0]):
                best[start] = (total, runs, end)
    starts = [0]
    while best[starts[-1]][2] < n:
        starts.append(best[starts[-1]][2])
    return starts


def cost_change_points(billing: DataFrame, tz: str, min_days: int, strictness: float) -> DataFrame:
    """The runs of days on which each project's daily cost stayed on one level.

    Levels are told apart on a logarithmic scale, so a doubling counts alike for
    small and large projects. One group is the calendar of one project.
    """

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("usage_day", ignore_index=True)
        cost = series["day_micros"].to_numpy(float) / 1e6
        starts = level_starts(np.log1p(np.maximum(cost, 0)), min_days, strictness)
        ends = [*starts[1:], len(cost)]
        means = [cost[a:b].mean() for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({
            "project_id": series["project_id"].iloc[0], "currency": series["currency"].iloc[0],
            "first_day": series["usage_day"].iloc[starts].to_numpy(), "last_day": series["usage_day"].iloc[[b - 1 for b in ends]].to_numpy(),
            "daily_cost": means, "previous_daily_cost": [None, *means[:-1]],
        })

    named = billing.where(F.col("project.id") != "")
    return dense_daily(daily_micros(named, tz)).groupBy("project_id", "currency").applyInPandas(
        runs, "project_id string, currency string, first_day date, last_day date, daily_cost double, previous_daily_cost double"
    )
