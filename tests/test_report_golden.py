"""The daily report on a hand-worked example: every number below was
worked out by hand from the report's rules, not produced by the code."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from builders import billing, billing_row, budget_row, budgets, ts
from spendlens.operators import budgets as B
from spendlens.operators import digest as D
from spendlens.operators import spend as S
from spendlens.plans import daily_report as R
from spendlens.sources.tables import billing_window_filter, flatten_billing

AS_OF = ts("2024-04-15T00:00:00")
TZ = "UTC"


@pytest.fixture(scope="module")
def golden(spark):
    rows = [
        billing_row("alpha", "svc-vm", "vm", 60.00, "AUD", "2024-04-10T12:00:00", "202404"),
        billing_row("alpha", "svc-vm", "vm", 20.00, "AUD", "2024-04-14T12:00:00", "202404"),
        billing_row("alpha", "Cloud Storage", "disk", 5.00, "AUD", "2024-04-14T00:00:00", "202404"),
        billing_row("alpha", "svc-vm", "vm", 999.00, "AUD", "2024-04-01T06:00:00", "202403"),
        billing_row("beta", None, "misc", 150.50, "AUD", "2024-04-14T06:00:00", "202404"),
        billing_row("beta", "Cloud Storage", "disk", 0.10, "AUD", "2024-04-14T06:00:00", "202404"),
        billing_row("gamma", "svc-vm", "vm", 50.00, "USD", "2024-04-14T06:00:00", "202404"),
        billing_row(None, "svc-support", "plan", 7.00, "AUD", "2024-04-14T06:00:00", "202404"),
        billing_row("delta", "Cloud Storage", "disk", 0.104, "AUD", "2024-04-12T06:00:00", "202404"),
        billing_row("eps", "svc-vm", "vm", 3.00, "AUD", "2024-04-05T06:00:00", "202404"),
        billing_row("eps", "svc-vm", "vm", -1.00, "AUD", "2024-04-14T06:00:00", "202404"),
    ]
    bill = billing(spark, rows)
    listing = budgets(spark, [
        budget_row("b1", "alpha", 10, seq=1),
        budget_row("b2", "alpha", 100, seq=2),
        budget_row("b3", "beta", 1000, seq=3),
        budget_row("b4", "gamma", 100, seq=4),
        budget_row("b5", "eps", 0, seq=5),
    ])
    items = flatten_billing(billing_window_filter(bill, AS_OF, 32))
    return bill, items, listing


def test_snapshot(golden):
    _, items, _ = golden
    got = {
        (r.project_id, r.currency, r.cost_category): (r.month_cost, r.day_cost)
        for r in S.public_snapshot(S.spend_snapshot(items, AS_OF, TZ)).collect()
    }
    assert got == {
        ("beta", "AUD", "Compute Cost"): (150.5, 150.5),
        ("gamma", "USD", "Compute Cost"): (50.0, 50.0),
        ("alpha", "AUD", "Compute Cost"): (80.0, 20.0),
        ("eps", "AUD", "Compute Cost"): (2.0, -1.0),
        ("alpha", "AUD", "Storage Cost"): (5.0, None),
        (None, "AUD", "Compute Cost"): (7.0, None),
        ("delta", "AUD", "Storage Cost"): (0.104, None),
    }


def test_snapshot_null_safe_keeps_unnamed_day_cost(golden):
    _, items, _ = golden
    row = S.public_snapshot(S.spend_snapshot(items, AS_OF, TZ, null_safe=True)).where(F.col("project_id").isNull()).first()
    assert row.day_cost == 7.0


def test_fused_snapshot_equals_join_form(golden):
    _, items, _ = golden
    fused = S.public_snapshot(S.spend_snapshot(items, AS_OF, TZ)).collect()
    joined = S.public_snapshot(S.spend_snapshot_joined(items, AS_OF, TZ)).collect()
    assert sorted(map(tuple, fused), key=repr) == sorted(map(tuple, joined), key=repr)


def test_digest_lines(golden):
    _, items, listing = golden
    frames = R.report_frames(items, listing, AS_OF, TZ)
    assert frames.progress == 0.5
    lines = [(r.section, r.line_no, r.page_no, r.label, r.text)
             for r in R.report_lines(frames).orderBy("section", "line_no").collect()]
    assert lines == [
        ("flagged", 1, 0, "*alpha*", "*C: 20.00* / *T: 85.00 (85%)*"),
        ("flagged", 2, 0, "gamma", "C: 50.00 USD / T: 50.00 USD (50% (mismatch currency, budget: AUD | total: USD))"),
        ("projects", 1, 0, "_All projects:_", "C: 170 S: <0.01 / T: 245"),
        ("projects", 2, 0, "_All projects:_", "C: 50.00 USD / T: 50.00 USD"),
        ("projects", 3, 0, "beta", "C: 150 / T: 150 (15%)"),
        ("projects", 4, 0, "<none>", "No daily cost / T: 7.00"),
        ("projects", 5, 0, "delta", "No daily cost / T: 0.10"),
        ("projects", 6, 0, "eps", "C: <0.01 / T: 2.00"),
    ]


def test_budget_gaps(golden):
    _, items, listing = golden
    frames = R.report_frames(items, listing, AS_OF, TZ)
    gaps = {(r.project_id, r.reason) for r in B.budget_gaps(frames.summary, B.latest_budgets(listing)).collect()}
    assert gaps == {("<none>", "no_budget"), ("delta", "no_budget"), ("eps", "unusable_amount")}


def test_drilldown(golden):
    bill, _, _ = golden
    items = flatten_billing(billing_window_filter(bill, AS_OF, 8))
    alpha = S.rank_drilldown(S.sku_drilldown(items, TZ, "alpha")).orderBy("rank").collect()
    assert [(r.day, r.sku, r.cost, r.rank) for r in alpha] == [
        ("2024-04-14", "vm", 20.0, 1), ("2024-04-14", "disk", 5.0, 2), ("2024-04-10", "vm", 60.0, 3)
    ]
    assert S.sku_drilldown(items, TZ, "delta").count() == 0


def test_pages_frame_and_legend(golden):
    _, items, listing = golden
    pages = R.daily_report(items, listing, AS_OF, TZ, run_key="r1").orderBy("section", "page_no").collect()
    assert [(p.section, p.page_no, p.n_lines) for p in pages] == [("flagged", 0, 2), ("projects", 0, 6)]
    flagged = pages[0]
    assert flagged.labels.split("\n") == ["*Flagged Projects*", "*alpha*", "gamma", "*--------------------*"]
    assert flagged.texts.split("\n")[0] == "*24h cost/Month cost (% used)*"
    assert "50%" in flagged.legend
    assert pages[1].legend is None


def test_no_spend_gives_no_pages(golden, spark):
    _, items, listing = golden
    empty = items.where(F.lit(False))
    assert R.daily_report(empty, listing, AS_OF, TZ, run_key="r").count() == 0


def test_no_flagged_project_gives_placeholder(golden):
    _, items, listing = golden
    only_beta = items.where(F.col("project_id") == "beta")
    frames = R.report_frames(only_beta, listing, AS_OF, TZ)
    flagged = R.report_lines(frames).where(F.col("section") == "flagged").collect()
    assert [(r.label, r.text) for r in flagged] == [("No flagged projects", "-")]


def test_single_flagged_project_still_reported(golden):
    _, items, listing = golden
    only_alpha = items.where(F.col("project_id") == "alpha")
    pages = R.daily_report(only_alpha, listing, AS_OF, TZ, run_key="r").collect()
    assert {p.section for p in pages} == {"flagged", "projects"}


@pytest.mark.parametrize(
    "amount, text",
    [(-1.0, "<0.01"), (0.0, "<0.01"), (0.01, "0.01"), (0.125, "0.12"), (2.675, "2.67"), (100.0, "100.00"),
     (100.5, "100"), (1234.5, "1234")],
)
def test_amount_format(spark, amount, text):
    from spendlens.functions.money import digest_amount

    assert spark.range(1).select(digest_amount(F.lit(amount)).alias("a")).first().a == text


@pytest.mark.parametrize(
    "as_of, tz, month, progress",
    [("2024-01-31T22:00:00", "Australia/Sydney", "202402", 1 / 29), ("2024-04-30T10:00:00", "UTC", "202404", 1.0)],
)
def test_month_and_pace(as_of, tz, month, progress):
    from spendlens.functions.timeparts import local_month, month_progress

    assert local_month(ts(as_of), tz) == month
    assert month_progress(ts(as_of), tz) == pytest.approx(progress)


def test_pace_flag_boundaries(spark):
    usage = spark.createDataFrame([(0.85,), (0.5,), (None,)], "used_ratio double")
    rows = B.pace_flags(usage, F.lit(1.0)).orderBy("used_ratio").collect()
    assert [(r.flagged, r.highlighted) for r in rows] == [(False, False), (False, False), (False, True)]


def test_used_pct_rounds_half_to_even(spark):
    summary = spark.createDataFrame([("p", "AUD", 12_500_000)], "project_id string, currency string, month_micros long")
    latest = spark.createDataFrame([("p", 100, "AUD")], "project_id string, budget_units long, budget_currency string")
    assert B.budget_utilisation(summary, latest).first().used_pct == 12


def _paged(spark, n_lines: int, chars: int):
    label_len = chars // n_lines
    rendered = spark.createDataFrame(
        [("project", f"p{i:02d}", "AUD", False, 0.0, float(n_lines - i), 1.0, "x" * (label_len - 1), "y")
         for i in range(n_lines)],
        "kind string, project_id string, currency string, flagged boolean, used_ratio double, day_total double, "
        "month_total double, label string, text string",
    )
    lines = D.digest_lines(rendered, 2000).where(F.col("section") == "projects")
    counts = lines.groupBy("page_no").count().orderBy("page_no").collect()
    return [c["count"] for c in counts]


def test_pagination_uneven(spark):
    assert _paged(spark, 10, 7000) == [3, 3, 3, 1]


def test_pagination_even(spark):
    assert _paged(spark, 9, 7000) == [3, 3, 3]


def test_rank_projects(golden):
    _, items, listing = golden
    frames = R.report_frames(items, listing, AS_OF, TZ)
    ranked = D.rank_projects(D.render_lines(frames.flags, frames.totals))
    got = [(r.section, r.rank, r.project_id) for r in ranked.orderBy("section", "rank").collect()]
    assert got == [
        ("flagged", 1, "alpha"), ("flagged", 2, "gamma"),
        ("projects", 1, "beta"), ("projects", 2, "<none>"), ("projects", 3, "delta"), ("projects", 4, "eps"),
    ]


def test_outbox_replaces_only_the_same_run(spark, tmp_path):
    from spendlens.sources.outbox import read_runs, write_outbox

    path = str(tmp_path / "outbox")
    page = spark.createDataFrame([("a",)], "text string")
    write_outbox(page, path, "r1")
    write_outbox(page.union(page), path, "r2")
    write_outbox(spark.createDataFrame([("b",)], "text string"), path, "r1")
    stored = read_runs(spark, path, "text string, run_key string")
    assert sorted((r.run_key, r.text) for r in stored.collect()) == [("r1", "b"), ("r2", "a"), ("r2", "a")]


def test_report_job_replaces_its_run(spark, data_root, tmp_path):
    from spendlens import jobs

    root, outbox_path = str(data_root / "sf0.001"), str(tmp_path / "pages")
    first = jobs.daily_cost_report(spark, root, run_key="k1", outbox_path=outbox_path).count()
    jobs.daily_cost_report(spark, root, run_key="k2", outbox_path=outbox_path)
    again = jobs.daily_cost_report(spark, root, run_key="k1", outbox_path=outbox_path)
    assert first > 0 and again.count() == first
    stored = spark.read.parquet(outbox_path)
    assert stored.where(F.col("run_key") == "k1").count() == first
    assert stored.where(F.col("run_key") == "k2").count() == first
