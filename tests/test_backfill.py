"""The one-pass backfill equals the snapshot run separately for every
report day, including days whose report windows are 23 or 25 hours apart
around a daylight-saving change. The billing rows are made up for the test."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from builders import billing, billing_row
from spendlens.functions.timeparts import local_month, local_report_moment
from spendlens.operators import spend as S
from spendlens.plans.backfill import report_days, snapshot_history
from spendlens.sources.tables import billing_window_filter, flatten_billing

TZ = "Australia/Sydney"


@pytest.mark.parametrize("first, last", [(date(2026, 9, 28), date(2026, 10, 9)), (date(2027, 3, 30), date(2027, 4, 8))])
def test_backfill_equals_daily_snapshots(spark, first, last):
    rng = random.Random(first.toordinal())
    start = local_report_moment(first, TZ) - timedelta(days=34)
    rows = []
    for i in range(1500):
        export = start + timedelta(minutes=rng.randrange(0, 60 * 24 * 46))
        if rng.random() < 0.15:
            export = local_report_moment(first + timedelta(days=rng.randrange(0, 12)), TZ) + timedelta(
                microseconds=rng.choice([-1, 0, 1])
            ) - timedelta(hours=rng.choice([0, 24]))
        month = local_month(export, TZ)
        if rng.random() < 0.1:
            month = str(int(month) - 1) if not month.endswith("01") else str(int(month) - 89)
        rows.append(billing_row(
            rng.choice(["p1", "p2", "p3", None, ""]), rng.choice(["Cloud Storage", "svc", None]), "s",
            round(rng.uniform(-0.05, 3.0), 6), rng.choice(["AUD", "USD"]), export.strftime("%Y-%m-%dT%H:%M:%S.%f"),
            month,
        ))
    bill = billing(spark, rows)
    got = S.public_snapshot(snapshot_history(bill, TZ, first, last), "report_date")
    expected = None
    for day in report_days(first, last):
        as_of = local_report_moment(day, TZ)
        snap = S.public_snapshot(S.spend_snapshot(flatten_billing(billing_window_filter(bill, as_of, 32)), as_of, TZ))
        snap = snap.select(F.lit(day).alias("report_date"), *snap.columns)
        expected = snap if expected is None else expected.unionByName(snap)
    def key(r):
        return repr((r.report_date, r.project_id, r.currency, r.cost_category))

    a = sorted(got.collect(), key=key)
    b = sorted(expected.collect(), key=key)
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert (x.report_date, x.project_id, x.currency, x.cost_category) == (y.report_date, y.project_id, y.currency, y.cost_category)
        assert x.month_cost == pytest.approx(y.month_cost, abs=1e-9)
        assert (x.day_cost is None) == (y.day_cost is None)
        if x.day_cost is not None:
            assert x.day_cost == pytest.approx(y.day_cost, abs=1e-9)
