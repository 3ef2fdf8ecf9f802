"""Team statements over several runs, team budgets, commitments and projects that
could be switched on again, on made-up lines."""

from __future__ import annotations

import builders as B
import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators.budgets import latest_budgets
from spendlens.operators.commitments import commitment_plan
from spendlens.operators.teams import team_pace
from spendlens.plans import statements
from spendlens.sources import schemas
from spendlens.sources.tables import flatten_billing, read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def line(cost: float, exported: str, month: str | None, team: str | None = "web", project: str = "p", **more):
    return B.billing_row(project, "s", "k", cost, "AUD", exported, month, labels=[{"key": "team", "value": team}] if team else [], **more)


def test_statements_of_a_growing_export_equal_one_run(spark, data_root, tmp_path):
    billing = read_table(spark, str(data_root / "odd"), "billing_export")
    grown, once = str(tmp_path / "grown"), str(tmp_path / "once")
    issued = {}
    for until in ("2026-11-20", "2026-12-04 12:59:59", "2026-12-04 13:00:00", "2026-12-28", "2028-01-01"):
        for _ in range(2):
            statements.issue_statements(billing.where(F.col("export_time") <= F.lit(until).cast("timestamp")), grown, jobs.DEFAULT_TZ)
        found = statements.team_statements(spark, grown)
        for month, before in issued.items():
            assert rows(found.where(F.col("statement_month") == month)) == before
        last = statements._last_issued(statements.read_statements(spark, grown), jobs.DEFAULT_TZ, 5)
        if last:
            issued[last] = rows(found.where(F.col("statement_month") == last))
    statements.issue_statements(billing, once, jobs.DEFAULT_TZ)
    assert issued and rows(statements.team_statements(spark, grown)) == rows(statements.team_statements(spark, once))
    assert found.agg(F.sum("lines")).first()[0] == billing.count()


def test_late_cost_goes_on_the_next_open_statement(spark, tmp_path):
    export = [
        line(1.0, "2026-12-04T23:59:59", "202611"), line(2.0, "2026-12-05T00:00:00", "202611"), line(4.0, "2026-12-04T00:00:00", "202612"),
        line(8.0, "2026-12-04T00:00:00", None), line(16.0, "2026-12-06T00:00:00", "202612", team=None),
    ]
    assert statements.issue_statements(B.billing(spark, export), str(tmp_path), "UTC") == ["202611", "202612"]
    found = {(r.statement_month, r.team): (r.current_cost, r.prior_cost, r.lines) for r in statements.team_statements(spark, str(tmp_path)).collect()}
    assert found == {("202611", "web"): (1.0, 8.0, 2), ("202612", "web"): (4.0, 2.0, 2), ("202612", None): (16.0, 0.0, 1)}
    assert statements.issue_statements(B.billing(spark, export), str(tmp_path), "UTC") == ["202612"]


def test_statements_of_an_empty_export(spark, tmp_path):
    assert statements.issue_statements(B.billing(spark, []), str(tmp_path / "none"), "UTC") == []
    assert statements.team_statements(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError):
        statements.issue_statements(B.billing(spark, []), str(tmp_path), "UTC", close_day=31)


def test_team_budgets_add_up_and_names_are_exact(spark):
    at = "2026-12-10T00:00:00"
    items = [line(30.0, at, "202612", project="a"), line(50.0, at, "202612", project="b"), line(1.0, at, "202612", project=""), line(9.0, at, "202612", team="Web"), line(9.0, at, "202611")]
    budgets = [("1", "web", "AUD", 60), ("2", "web", "AUD", 40), ("3", "web", "AUD", None), ("4", "web", "USD", None), ("5", "idle", "AUD", 5)]
    found = team_pace(flatten_billing(B.billing(spark, items), "labels"), spark.createDataFrame(budgets, schemas.TEAM_BUDGETS), B.ts("2026-12-15T00:00:00"), "UTC")
    got = {(r.team, r.currency): (r.projects, r.month_total, r.budget_units, r.used_ratio, r.flagged, r.highlighted) for r in found.collect()}
    assert got == {
        ("web", "AUD"): (2, 81.0, 100, 0.81, True, True), ("web", "USD"): (0, 0.0, None, None, False, False), ("idle", "AUD"): (0, 0.0, 5, None, False, False),
    }


@pytest.mark.parametrize("discount", [0.0, 0.25, 0.5, 1.0])
def test_no_other_commitment_is_cheaper(spark, discount):
    costs = [3.0, 0.0, 5.0, 5.0, -2.0, 8.0, 1.0, 5.0]
    lines = [line(c, f"2026-12-10T{hour:02}:30:00", "202612") for hour, c in enumerate(costs)] + [line(99.0, "2026-12-10T03:00:00", "202612", cost_type="tax")]
    (found,) = commitment_plan(B.billing(spark, lines), discount).collect()
    total = lambda c: c * (1 - discount) * len(costs) + sum(max(s - c, 0) for s in costs)
    best = min((total(c / 2), c / 2) for c in range(20))
    assert (found.hours, found.committed_cost, found.commitment, found.uncommitted_cost) == (8, *best, total(0))
