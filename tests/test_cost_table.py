"""The daily cost table is the same however its days are loaded."""

from __future__ import annotations

import random
from datetime import date, timedelta

import builders as B
import pytest

from spendlens import jobs
from spendlens.plans import cost_table
from spendlens.sources.tables import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("loads", [2, 5])
def test_any_split_of_days_gives_one_pass(spark, data_root, tmp_path, loads):
    billing = read_table(spark, str(data_root / "odd"), "billing_export")
    days = cost_table.ingestion_days(billing)
    random.Random(loads).shuffle(days)
    for k in range(loads):
        cost_table.load_days(billing, str(tmp_path / "split"), days[k::loads], jobs.DEFAULT_TZ)
    cost_table.load_days(billing, str(tmp_path / "split"), days[:3], jobs.DEFAULT_TZ)
    cost_table.load_days(billing, str(tmp_path / "once"), days, jobs.DEFAULT_TZ)
    assert rows(cost_table.daily_costs(spark, str(tmp_path / "split"))) == rows(cost_table.daily_costs(spark, str(tmp_path / "once")))


def line(day: str, cost: float, used: str):
    return B.billing_row("p", "s", "k", cost, "AUD", f"{day}T05:00:00", "202612", usage_start_time=B.ts(f"{used}T05:00:00"))


def test_reload_replaces_what_a_day_had_added(spark, tmp_path):
    path, tz = str(tmp_path), "UTC"
    first, second = date(2026, 12, 1), date(2026, 12, 2)
    before = [line("2026-12-01", 1.0, "2026-12-01"), line("2026-12-02", 2.0, "2026-12-01"), line("2026-12-02", 4.0, "2026-12-02")]
    cost_table.load_days(B.billing(spark, before), path, [first, second], tz)
    costs = lambda: {r.usage_day: (r.cost, r.lines) for r in cost_table.daily_costs(spark, path).collect()}
    assert costs() == {first: (3.0, 2), second: (4.0, 1)}
    corrected = B.billing(spark, [line("2026-12-02", 8.0, "2026-12-01")])
    cost_table.load_days(corrected, path, [second], tz)
    assert costs() == {first: (9.0, 2)}
    # The day was withdrawn altogether.
    cost_table.load_days(corrected.limit(0), path, [second], tz)
    assert costs() == {first: (1.0, 1)}


def test_refresh_loads_new_days_and_the_last_one_again(spark, tmp_path):
    path, export = str(tmp_path), [line(f"2026-{m}-{d:02}", 1.0, f"2026-{m}-{d:02}") for m, d in ((11, 30), (12, 1), (12, 2))]
    days = [date(2026, 11, 30) + timedelta(days=k) for k in range(4)]
    assert cost_table.refresh(B.billing(spark, export), path, "UTC") == days[:3]
    export += [line("2026-12-02", 1.0, "2026-12-02"), line("2026-12-03", 1.0, "2026-11-30")]
    assert cost_table.refresh(B.billing(spark, export), path, "UTC") == days[2:]
    assert {r.usage_day: r.lines for r in cost_table.daily_costs(spark, path).collect()} == {days[0]: 2, days[1]: 1, days[2]: 2}
