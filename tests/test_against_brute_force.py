"""Queries without a SQL statement, checked against brute force or against
the error allowances they promise, on the given tables."""

from __future__ import annotations

import base64
import binascii
import json
import math
import statistics

import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.sources.tables import read_table


def python_reason(data: str) -> str | None:
    """Reject reason by the standard library's strict decoders."""
    try:
        raw = base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return "bad_base64"
    if len(data) % 4:
        return "bad_base64"
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        body = json.loads(text)
    except ValueError:
        return "bad_json"
    if not isinstance(body, dict):
        return "bad_json"
    for key in ("costAmount", "budgetAmount"):
        v = body.get(key)
        if isinstance(v, bool) or not isinstance(v, (int, float)) or not math.isfinite(v):
            return "bad_amount"
    return None


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_decoding_matches_standard_library(spark, data_root, folder):
    root = str(data_root / folder)
    raw = {r.message_id + "|" + str(r.delivery_attempt): r.data for r in read_table(spark, root, "budget_messages").collect()}
    got = {r.message_id + "|" + str(r.delivery_attempt): r.reject_reason for r in jobs.decoded_notifications(spark, root).collect()}
    assert got == {k: python_reason(v) for k, v in raw.items()}


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_skus_within_allowance(spark, data_root, folder):
    root = str(data_root / folder)
    exact = {(r.project_id, r.invoice_month): r.skus for r in jobs.distinct_skus_per_project(spark, root).collect()}
    approx = {(r.project_id, r.invoice_month): r.skus_estimate for r in jobs.approx_distinct_skus(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_quantiles_rank_error(spark, data_root):
    root = str(data_root / "sf0.1")
    days = (
        read_table(spark, root, "billing_export")
        .where(F.col("project.id").isNotNull() & (F.col("project.id") != ""))
        .groupBy(F.col("project.id"), F.col("service.description").alias("service"), "currency",
                 F.to_date(F.from_utc_timestamp("usage_start_time", jobs.DEFAULT_TZ)).alias("d"))
        .agg(F.sum("cost").alias("c"))
    )
    values: dict = {}
    for r in days.collect():
        values.setdefault((r.service, r.currency), []).append(r.c)
    for r in jobs.approx_daily_cost_quantiles(spark, root).collect():
        xs = sorted(values[(r.service, r.currency)])
        n = len(xs)
        assert r.project_days == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n - 1e-9)
            lo = sum(1 for x in xs if x < v - 1e-6) + 1
            hi = sum(1 for x in xs if x <= v + 1e-6)
            allowed = max(1, math.ceil(0.01 * n))
            assert lo - allowed <= target <= hi + allowed, (r.service, r.currency, p)


def test_approx_top_skus_allowance(spark, data_root):
    root = str(data_root / "sf0.1")
    per_sku = read_table(spark, root, "billing_export").groupBy("currency", F.col("sku.id").alias("sku")).agg(
        F.sum("cost").alias("c")
    )
    exact: dict = {}
    for r in per_sku.collect():
        exact.setdefault(r.currency, {})[r.sku] = r.c
    listed: dict = {}
    for r in jobs.approx_top_skus(spark, root).collect():
        listed.setdefault(r.currency, []).append((r.rank, r.sku_id, r.est_cost))
    for currency, skus in exact.items():
        total = sum(skus.values())
        rows = sorted(listed.get(currency, []))
        assert len(rows) <= 20 and [r[0] for r in rows] == list(range(1, len(rows) + 1))
        names = {r[1] for r in rows}
        for sku, c in skus.items():
            if c / total >= 0.02:
                assert sku in names
        for _, sku, est in rows:
            assert skus[sku] / total >= 0.01
            assert abs(est - skus[sku]) <= 0.01 * abs(total)
        ests = [r[2] for r in rows]
        assert ests == sorted(ests, reverse=True)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_month_end_forecast_quality(spark, data_root, folder):
    root = str(data_root / folder)
    actual = {
        (r.pid, r.currency): r.c
        for r in read_table(spark, root, "billing_export")
        .where(F.col("invoice.month") == "202612")
        .groupBy(F.col("project.id").alias("pid"), "currency").agg(F.sum("cost").alias("c")).collect()
    }
    rows = jobs.month_end_forecast(spark, root).collect()
    assert sum(1 for r in rows if r.forecast >= r.mtd_cost) >= 0.95 * len(rows)
    errors = [abs(r.forecast - actual[(r.project_id, r.currency)]) / actual[(r.project_id, r.currency)]
              for r in rows if actual.get((r.project_id, r.currency), 0) >= 100]
    assert errors and statistics.median(errors) <= 0.35
