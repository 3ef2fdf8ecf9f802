"""Cost levels against every possible cut of short series, and the budget plan
against the month that followed."""

from __future__ import annotations

import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators.changes import level_starts
from spendlens.sources.tables import read_table


def cuts(n: int, least: int):
    """All ways to cut n days into runs of at least ``least`` days, or one run."""
    def further(start):
        yield [start]
        for end in range(start + least, n - least + 1):
            yield from ([start, *rest] for rest in further(end))

    return list(further(0))


@pytest.mark.parametrize("seed", range(40))
def test_levels_equal_best_of_all_cuts(seed):
    chance = np.random.default_rng(seed)
    n, least, strictness = int(chance.integers(1, 17)), int(chance.integers(1, 5)), float(chance.choice([0.0, 0.5, 2.0]))
    values = np.repeat(chance.integers(0, 4, n), chance.integers(1, 6, n))[:n] + chance.choice([0.0, 0.3]) * chance.random(n)
    noise = np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0.0

    def total(starts):
        runs = [values[a:b] for a, b in zip(starts, [*starts[1:], n], strict=True)]
        return round(sum(((run - run.mean()) ** 2).sum() for run in runs) + strictness * noise * math.log(n) * len(runs), 9)

    assert level_starts(values, least, strictness) == min(cuts(n, least), key=lambda starts: (total(starts), len(starts), starts))


def test_levels_tile_the_series(spark, data_root):
    root = str(data_root / "sf0.01")
    runs, days = jobs.cost_change_points(spark, root).toPandas(), jobs.smoothed_daily_cost(spark, root).toPandas()
    for key, series in days.groupby(["project_id", "currency"]):
        mine = runs[(runs.project_id == key[0]) & (runs.currency == key[1])].sort_values("first_day").reset_index()
        assert mine.first_day[0] == series.usage_day.min() and mine.last_day.iloc[-1] == series.usage_day.max()
        assert all((b - a).days == 1 for a, b in zip(mine.last_day, mine.first_day[1:]))
        for run in mine.itertuples():
            inside = series[(series.usage_day >= run.first_day) & (series.usage_day <= run.last_day)]
            assert inside.day_cost.mean() == pytest.approx(run.daily_cost)
    assert runs.groupby(["project_id", "currency"]).size().max() > 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_proposals_cover_the_next_month_without_waste(spark, data_root, folder):
    root = str(data_root / folder)
    actual = read_table(spark, root, "billing_export").where("invoice.month = '202612'").groupBy(F.col("project.id").alias("project_id"), "currency").agg(F.sum("cost").alias("actual"))
    rows = jobs.budget_plan(spark, root).join(actual, ["project_id", "currency"]).where("actual >= 10").collect()
    assert len(rows) >= 20
    assert sum(r.proposed_units >= r.actual for r in rows) >= 0.8 * len(rows)
    assert median(r.proposed_units / r.actual for r in rows) <= 1.6
