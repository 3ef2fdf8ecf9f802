"""Plan shape: filters reach the scan, partitions are pruned, the report
reads the fact table once per branch and runs no Python."""

from __future__ import annotations

import re
import shutil
import tempfile
from pathlib import Path

import pytest

from spendlens import jobs
from spendlens.sources.tables import read_table


def plan_text(df) -> str:
    """The formatted physical plan, scan metadata in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_filters_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.billing_window(spark, str(data_root / "sf0.01")))
    assert "PushedFilters: [IsNotNull(partition_date), IsNotNull(export_time), GreaterThanOrEqual(partition_date," in plan
    assert "LessThanOrEqual(export_time," in plan


def test_snapshot_reads_only_needed_leaves(spark, data_root):
    plan = plan_text(jobs.spend_snapshot(spark, str(data_root / "sf0.01")))
    assert "ReadSchema: struct<service:struct<description:string>,project:struct<id:string>,export_time:timestamp,cost:double,currency:string,invoice:struct<month:string>,partition_date:date>" in plan
    assert "EqualTo(invoice.month,202612)" in plan
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1


def test_digest_is_built_from_the_stored_snapshot(spark, data_root):
    """The one scan of the billing export has happened when the lines are planned."""
    plan = plan_text(jobs.digest_lines(spark, str(data_root / "sf0.001")))
    assert "Scan parquet" not in plan


@pytest.mark.parametrize("name", ["daily_cost_report", "pace_history", "cap_actions_batch", "daily_cost_percentiles"])
def test_no_python_in_plans(spark, data_root, name):
    df = getattr(jobs, name)(spark, str(data_root / "sf0.001"))
    plan = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.fixture(scope="module")
def partitioned_root(spark, data_root):
    """The sf0.01 tables with the billing export stored Hive-partitioned by ingestion day."""
    root = Path(tempfile.mkdtemp(prefix="spendlens-partitioned-"))
    src = data_root / "sf0.01"
    for name in ["budgets", "billing_status", "cap_ledger", "budget_messages"]:
        shutil.copy(src / f"{name}.parquet", root / f"{name}.parquet")
    read_table(spark, str(src), "billing_export").write.partitionBy("partition_date").parquet(
        str(root / "billing_export.parquet")
    )
    yield root
    shutil.rmtree(root, ignore_errors=True)


def test_partitioned_export_is_pruned(spark, partitioned_root, data_root):
    df = jobs.billing_window(spark, str(partitioned_root))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(partition_date" in plan and "(partition_date#" in plan
    flat = jobs.billing_window(spark, str(data_root / "sf0.01"))
    assert df.exceptAll(flat.select(*df.columns)).count() == 0
    assert flat.exceptAll(df.select(*flat.columns)).count() == 0


def test_partitioned_snapshot_equals_flat(spark, partitioned_root, data_root):
    a = jobs.spend_snapshot(spark, str(partitioned_root))
    b = jobs.spend_snapshot(spark, str(data_root / "sf0.01"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_root):
    root = str(data_root / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.project_summary(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.project_summary(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b) > 0
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_duplicate_audit_fallback_is_exact(spark, data_root, monkeypatch):
    """With too many repeated hashes to broadcast, the audit groups the whole
    table by full value and gives the same answer."""
    from spendlens.operators import audits

    billing = read_table(spark, str(data_root / "odd"), "billing_export")
    selected = sorted(map(tuple, audits.duplicate_line_audit(billing).collect()))
    monkeypatch.setattr(audits, "checked_dimension", lambda df, max_rows=0, store=False: (df, False))
    whole = sorted(map(tuple, audits.duplicate_line_audit(billing).collect()))
    assert selected == whole and any(r[3] > 0 for r in whole)


def test_checked_broadcast_respects_its_bound(spark):
    from pyspark.sql import functions as F

    from spendlens.operators.joins import checked_broadcast

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumn("k", F.col("id") % 10)
        dim = spark.range(10).withColumnRenamed("id", "k")
        small = plan_text(facts.join(checked_broadcast(dim, max_rows=10), "k"))
        large = plan_text(facts.join(checked_broadcast(dim, max_rows=9), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large and "SortMergeJoin" in large
