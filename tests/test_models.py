"""Learned views: structural guarantees on the given tables."""

from __future__ import annotations

import builders as B
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.sources.tables import read_table


def _named_projects(spark, root):
    bill = read_table(spark, root, "billing_export")
    return {r.p for r in bill.where(F.col("project.id").isNotNull() & (F.col("project.id") != ""))
            .select(F.col("project.id").alias("p")).distinct().collect()}


def test_every_project_gets_one_cluster(spark, data_root):
    root = str(data_root / "sf0.01")
    rows = jobs.project_spend_clusters(spark, root).collect()
    assert sorted(r.project_id for r in rows) == sorted(_named_projects(spark, root))
    sizes: dict = {}
    for r in rows:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
        assert 0 <= r.cluster < 5 and 0 <= r.top_service_share <= 1.0 + 1e-9
    assert all(r.cluster_size == sizes[r.cluster] for r in rows)


def test_anomaly_scores_cover_dense_series(spark, data_root):
    root = str(data_root / "odd")
    scored = jobs.spend_anomaly_model(spark, root)
    assert scored.count() == scored.select("project_id", "currency", "usage_day").distinct().count()
    spans = scored.groupBy("project_id", "currency").agg(
        F.count(F.lit(1)).alias("n"), F.datediff(F.max("usage_day"), F.min("usage_day")).alias("span")
    )
    assert spans.where(F.col("n") != F.col("span") + 1).count() == 0
    first_days = scored.groupBy("project_id", "currency").agg(F.min("usage_day").alias("d0"))
    early = scored.join(first_days, ["project_id", "currency"]).where(F.datediff("usage_day", "d0") < 14)
    assert early.where(F.col("score").isNotNull()).count() == 0
    assert scored.where(F.col("is_anomaly")).count() > 0


def test_big_spikes_are_anomalous(spark, data_root):
    """Most days costing over eight times the week before score as
    anomalous; on a volatile project the model asks for a bigger jump, so
    not all of them."""
    root = str(data_root / "sf0.1")
    spikes = jobs.daily_cost_spikes(spark, root).where(F.col("ratio") > 8)
    scored = jobs.spend_anomaly_model(spark, root)
    joined = spikes.join(scored, ["project_id", "currency", "usage_day"]).where(F.col("score").isNotNull())
    total = joined.count()
    if total:
        assert joined.where(F.col("is_anomaly")).count() >= 0.7 * total


def test_forecast_breaches_exceed_budget(spark, data_root):
    root = str(data_root / "sf0.1")
    rows = jobs.forecast_budget_breaches(spark, root).collect()
    assert rows and all(r.forecast > r.budget_units and r.forecast >= r.mtd_cost for r in rows)
    assert all(r.already_over == (r.mtd_cost > r.budget_units) for r in rows)
