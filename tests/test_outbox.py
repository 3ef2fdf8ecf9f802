"""Stored runs of the outbox."""

from __future__ import annotations

from spendlens.sources import outbox


def test_a_rerun_without_rows_replaces_the_run(spark, tmp_path):
    path = str(tmp_path / "outbox")
    pages = spark.createDataFrame([(1, "a"), (2, "b")], "page int, text string")
    outbox.write_outbox(pages, path, "monday")
    outbox.write_outbox(pages, path, "tuesday")
    outbox.write_outbox(pages.where("page > 9"), path, "monday")
    stored = outbox.read_runs(spark, path, pages.selectExpr("*", "'' AS run_key").schema)
    assert [(r.run_key, r.page) for r in stored.orderBy("page").collect()] == [("tuesday", 1), ("tuesday", 2)]
