"""Conservation laws between queries, on the given tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spendlens import jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_project_totals_add_up_to_currency_totals(spark, data_root, folder):
    root = str(data_root / folder)
    per_project = {r.currency: r.t for r in jobs.project_summary(spark, root).groupBy("currency").agg(F.sum("month_total").alias("t")).collect()}
    totals = {r.currency: r.month_total for r in jobs.currency_totals(spark, root).collect()}
    assert per_project.keys() == totals.keys()
    for c, t in totals.items():
        assert math.isclose(per_project[c], t, rel_tol=1e-12, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_levels_add_up(spark, data_root, folder):
    rows = jobs.cost_rollup(spark, str(data_root / folder)).groupBy("invoice_month", "currency", "level").agg(
        F.sum("cost").alias("c"), F.sum("lines").alias("n")
    ).collect()
    by_group: dict = {}
    for r in rows:
        by_group.setdefault((r.invoice_month, r.currency), {})[r.level] = (r.c, r.n)
    for levels in by_group.values():
        assert sorted(levels) == [0, 1, 2, 3]
        for level in (1, 2, 3):
            assert math.isclose(levels[level][0], levels[0][0], abs_tol=1e-6) and levels[level][1] == levels[0][1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_shares_add_up_to_one(spark, data_root, folder):
    sums = jobs.cost_share_by_service(spark, str(data_root / folder)).where(F.col("share").isNotNull()).groupBy(
        "project_id", "currency", "invoice_month"
    ).agg(F.sum("share").alias("s")).collect()
    assert sums and all(math.isclose(r.s, 1.0, abs_tol=1e-9) for r in sums)


@pytest.mark.parametrize("folder", FOLDERS)
def test_allocation_spends_exactly_the_unattributed_cost(spark, data_root, folder):
    root = str(data_root / folder)
    allocated = jobs.unattributed_cost_allocation(spark, root).groupBy("billing_account_id", "invoice_month", "currency").agg(
        F.sum("allocated").alias("a")
    )
    unattributed = (
        jobs.invoice_month_totals(spark, root)
        .where(F.col("project_id").isNull() | (F.col("project_id") == ""))
        .groupBy("billing_account_id", "invoice_month", "currency").agg(F.sum("cost").alias("u"))
    )
    keys = ["billing_account_id", "invoice_month", "currency"]
    cond = [allocated[k].eqNullSafe(unattributed[k]) for k in keys]
    rows = allocated.join(unattributed, cond).collect()
    assert rows and all(math.isclose(r.a, r.u, rel_tol=1e-9, abs_tol=1e-6) for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_digest_line_on_one_page(spark, data_root, folder):
    lines = jobs.digest_lines(spark, str(data_root / folder))
    pages = jobs.daily_cost_report(spark, str(data_root / folder), run_key=f"laws-{folder}")
    assert lines.count() == lines.select("section", "line_no").distinct().count()
    assert pages.agg(F.sum("n_lines")).first()[0] == lines.count()
    per_page = {(r.section, r.page_no): r.n_lines for r in pages.collect()}
    counted = {(r.section, r.page_no): r["count"] for r in lines.groupBy("section", "page_no").count().collect()}
    assert per_page == counted


@pytest.mark.parametrize("buckets", [1, 2, 7])
def test_two_step_top_k_equals_one_step(spark, data_root, buckets):
    from spendlens.operators.breakdowns import top_projects_by_month
    from spendlens.sources.tables import read_table

    billing = read_table(spark, str(data_root / "sf0.01"), "billing_export")
    one = sorted(map(tuple, top_projects_by_month(billing, k=4, buckets=1).collect()), key=repr)
    many = sorted(map(tuple, top_projects_by_month(billing, k=4, buckets=buckets).collect()), key=repr)
    assert one == many and len(one) > 0


def test_results_do_not_depend_on_input_order(spark, data_root):
    from spendlens.operators import breakdowns, spend
    from spendlens.sources.tables import read_billing, read_table

    root = str(data_root / "odd")
    as_of = jobs.DEFAULT_AS_OF
    items = read_billing(spark, root, as_of, 32)
    shuffled = items.orderBy(F.rand(11)).repartition(7)
    a = spend.public_snapshot(spend.spend_snapshot(items, as_of, jobs.DEFAULT_TZ)).collect()
    b = spend.public_snapshot(spend.spend_snapshot(shuffled, as_of, jobs.DEFAULT_TZ)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    billing = read_table(spark, root, "billing_export")
    c = breakdowns.invoice_month_totals(billing).collect()
    d = breakdowns.invoice_month_totals(billing.orderBy(F.rand(5)).repartition(5)).collect()
    assert sorted(map(tuple, c), key=repr) == sorted(map(tuple, d), key=repr)
