"""The command-line entry point runs a job and stores its result."""

from __future__ import annotations

from datetime import datetime

import pytest

from spendlens import __main__ as cli
from spendlens import jobs


def test_cli_stores_job_result(spark, data_root, tmp_path):
    out = str(tmp_path / "snapshot")
    root = str(data_root / "sf0.001")
    cli.main(["spend_snapshot", root, out, "--as-of", "2026-12-14T22:00:00+00:00", "--tz", "Australia/Sydney"], spark)
    stored = spark.read.parquet(out)
    expected = jobs.spend_snapshot(spark, root)
    assert stored.count() == expected.count() > 0
    assert stored.exceptAll(expected).count() == 0


def test_cli_rejects_unknown_parameters(spark, data_root, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["label_inventory", str(data_root / "sf0.001"), str(tmp_path / "x"), "--as-of", "2026-12-14"], spark)


def test_cli_takes_every_parameter_of_a_job(spark, data_root, tmp_path):
    root, project = str(data_root / "sf0.001"), jobs.project_activity(spark, str(data_root / "sf0.001")).where("project_id <> 'atlas-core-prod'").first()[0]
    out = cli.main(["project_sku_drilldown", root, str(tmp_path / "d"), "--project-id", project, "--as-of", "2026-12-20"], spark)
    expected = jobs.project_sku_drilldown(spark, root, datetime(2026, 12, 20), project_id=project)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())
    out = cli.main(["top_skus_per_project", root, str(tmp_path / "t"), "--month", "202611", "--k", "2"], spark)
    assert spark.read.parquet(out).count() == jobs.top_skus_per_project(spark, root, "202611", 2).count()


def test_capping_resumes_from_its_ledger(spark, data_root, tmp_path):
    command = lambda job, out: [job, str(data_root / "sf0.001"), str(tmp_path / out), "--ledger-path", str(tmp_path / "ledger")]
    first, again = (spark.read.parquet(cli.main(command("budget_cap_stream", out), spark)).collect() for out in ("first", "again"))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert spark.read.parquet(cli.main(command("request_caps", "batch"), spark)).count() == 0


def test_every_job_is_listed():
    assert "daily_cost_report" in cli.job_names() and "budget_cap_stream" in cli.job_names()
