"""One ledger for all capping jobs: restarts, replays and the order of the jobs
never repeat or lose a request. All notifications built here are made up."""

from __future__ import annotations

from pathlib import Path

import builders as B
import pytest
from pyspark.sql import functions as F

from spendlens import jobs
from spendlens.operators import notifications as N
from spendlens.sources import schemas
from spendlens.sources.cap_ledger import CapLedger
from spendlens.sources.tables import read_table, table_path
from spendlens.streaming import cap_stream
from spendlens.streaming.partials import run_to_completion

PAIR = ["project_id", "enable_epoch"]


def over(message_id: str, project: str, hour: int = 1):
    payload = {"budgetDisplayName": project, "costAmount": 110.01, "budgetAmount": 100.0, "currencyCode": "USD"}
    return B.message_row(message_id, f"2026-12-01T{hour:02}:00:00", B.envelope(payload))


def pairs(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*PAIR).collect())


def messages(spark, *rows):
    return N.over_budget(N.decode_notifications(B.messages(spark, list(rows))))


def test_replay_keeps_requests_after_the_project_was_disabled(spark, tmp_path):
    ledger, status = CapLedger(spark, str(tmp_path / "ledger")), str(tmp_path / "status")
    batch = B.messages(spark, [over("m1", "a"), over("m2", "b"), B.message_row("m3", "2026-12-01T03:00:00", "!!")])
    B.status(spark, [B.status_row("a", True), B.status_row("b", True)]).write.parquet(status)
    cap_stream.cap_batch(batch, 0, status, ledger, "s")
    before = ledger.requests().collect()
    assert {r.project_id for r in before} == {"a", "b"}
    B.status(spark, [B.status_row("a", False), B.status_row("b", True)]).write.mode("overwrite").parquet(status)
    cap_stream.cap_batch(batch, 0, status, ledger, "s")
    assert sorted(ledger.requests().collect()) == sorted(before)
    assert ledger.alerts().count() == 2 and cap_stream.quarantined(spark, ledger, "s").count() == 1
    # Switched on again, the project is in its next epoch and may be capped anew.
    B.status(spark, [B.status_row("a", True, epoch=1), B.status_row("b", True)]).write.mode("overwrite").parquet(status)
    cap_stream.cap_batch(B.messages(spark, [over("m4", "a"), over("m5", "b")]), 1, status, ledger, "s")
    assert pairs(ledger.entries()) == [("a", 0), ("a", 1), ("b", 0)]


def test_broken_attempt_is_decided_again(spark, tmp_path):
    ledger = CapLedger(spark, str(tmp_path))
    billed = N.still_billed(messages(spark, over("m1", "a")), B.status(spark, []))
    ledger.request(billed, "run 1/2")
    (tmp_path / "requests" / "run_key=run 1%2F2" / "_SUCCESS").unlink()
    assert pairs(ledger.request(billed, "run 1/2")) == [("a", 0)]
    assert ledger.requests().count() == 1
    assert ledger.request(billed, "another run").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("stream_first", [True, False])
def test_order_and_split_do_not_matter(spark, data_root, tmp_path, folder, stream_first):
    root = str(data_root / folder)
    ledger = CapLedger(spark, str(tmp_path / "ledger"))
    ledger.import_entries(read_table(spark, root, "cap_ledger"))
    inbox, waiting = tmp_path / "inbox", tmp_path / "waiting"
    inbox.mkdir()
    read_table(spark, root, "budget_messages").repartition(5).write.parquet(str(waiting))

    def stream(files: list[Path]):
        for f in files:
            f.rename(inbox / f.name)
        source = spark.readStream.schema(schemas.BUDGET_MESSAGES).option("maxFilesPerTrigger", 2).parquet(str(inbox))
        run_to_completion(cap_stream.start_cap_stream(source, table_path(root, "billing_status"), ledger))

    if not stream_first:
        jobs.request_caps(spark, root, ledger.path)
    files = sorted(waiting.glob("*.parquet"))
    stream(files[:3])
    stream(files[3:])
    stream([])
    made = ledger.requests().count()
    assert jobs.request_caps(spark, root, ledger.path).count() == 0 and ledger.requests().count() == made
    expected = jobs.cap_actions_batch(spark, root).select(*PAIR).union(read_table(spark, root, "cap_ledger").select(*PAIR)).distinct()
    assert pairs(ledger.entries()) == pairs(expected)
    rejected = jobs.decoded_notifications(spark, root).where(F.col("reject_reason").isNotNull()).count()
    assert cap_stream.quarantined(spark, ledger).count() == rejected


def test_shared_ledger_resumes(spark, data_root, tmp_path):
    root, path = str(data_root / "odd"), str(tmp_path / "ledger")
    first = jobs.shared_cap_ledger(spark, root, path).collect()
    assert sorted(jobs.shared_cap_ledger(spark, root, path).collect()) == sorted(first)
    given = {(r.project_id, r.enable_epoch): r for r in read_table(spark, root, "cap_ledger").collect()}
    earlier = {(r.project_id, r.enable_epoch): r for r in first if r.earlier}
    assert earlier.keys() == given.keys()
    assert all(earlier[k].asDict() | {"earlier": None} == r.asDict() | {"earlier": None} for k, r in given.items())
    breaches = {(r.message_id, r.project_id, r.enable_epoch) for r in jobs.billed_breaches(spark, root).collect()}
    assert all((r.message_id, r.project_id, r.enable_epoch) in breaches and r.requested_at for r in first if not r.earlier)
