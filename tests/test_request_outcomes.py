"""What became of the requests in the cap ledger."""

from __future__ import annotations

from datetime import datetime

from spendlens.operators import audits


def test_all_four_outcomes(spark):
    at = datetime(2026, 12, 1)
    ledger = spark.createDataFrame(
        [(p, 1, f"m-{p}", at, "run") for p in ("off", "again", "on", "gone")] + [("on", 1, "later", datetime(2026, 12, 2), "run")],
        "project_id string, enable_epoch long, message_id string, requested_at timestamp, run_key string",
    )
    status = spark.createDataFrame(
        [("off", False, True, 1, at), ("again", True, True, 2, at), ("on", True, True, 1, at)],
        "project_id string, billing_enabled boolean, lookup_ok boolean, enable_epoch long, checked_at timestamp",
    )
    spent = spark.createDataFrame([("on", 1, 3, at)], "project_id string, enable_epoch long, lines_after long, last_usage timestamp")
    rows = audits.cap_request_outcomes(audits.ledger_requests(ledger), status, spent).collect()
    assert {r.project_id: (r.outcome, r.message_id, r.lines_after) for r in rows} == {
        "off": ("disabled", "m-off", 0), "again": ("re_enabled", "m-again", 0), "on": ("still_enabled", "m-on", 3), "gone": ("unknown", "m-gone", 0),
    }
