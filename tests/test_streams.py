"""Streams: results equal the batch answer however the files are split
into micro-batches, and a restart or a replayed batch changes nothing."""

from __future__ import annotations

import shutil
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendlens.operators import notifications as N
from spendlens.sources import schemas
from spendlens.sources.tables import read_table, table_path
from spendlens.streaming import spend_streams
from spendlens.streaming import notification_streams as NS
from spendlens.streaming.partials import run_to_completion, write_batch_partition


def _split_copy(spark, source_root: Path, name: str, pieces: int, dest: Path) -> Path:
    """Write a table as several files (one per piece) into its own folder."""
    df = read_table(spark, str(source_root), name)
    folder = dest / f"{name}.parquet"
    df.repartition(pieces).write.parquet(str(folder))
    return folder


def _stream(spark, folder: Path, name: str, per_batch: int = 1):
    return spark.readStream.schema(schemas.TABLES[name]).option("maxFilesPerTrigger", per_batch).parquet(str(folder))


def _files(folder: Path) -> list[Path]:
    return sorted(folder.glob("*.parquet"))


@pytest.fixture()
def work():
    path = Path(tempfile.mkdtemp(prefix="spendlens-stream-"))
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_ingest_restart_neither_loses_nor_repeats(spark, data_root, work):
    root = data_root / "sf0.01"
    full = _split_copy(spark, root, "billing_export", 3, work / "all")
    inbox = work / "inbox"
    inbox.mkdir()
    out, ckpt = str(work / "table"), str(work / "ckpt")
    for f in _files(full):
        shutil.copy(f, inbox / f.name)
        run_to_completion(spend_streams.start_ingest(_stream(spark, inbox, "billing_export"), out, ckpt))
    run_to_completion(spend_streams.start_ingest(_stream(spark, inbox, "billing_export"), out, ckpt))
    ingested = spend_streams.read_ingested(spark, out)
    assert ingested.count() == read_table(spark, str(root), "billing_export").count()
    expected = spend_streams.flatten_for_ingest(read_table(spark, str(root), "billing_export"))
    assert ingested.exceptAll(expected.select(*spend_streams.INGEST_COLUMNS)).count() == 0


def test_partial_streams_equal_batch_in_any_split(spark, data_root, work):
    root = data_root / "odd"
    full = _split_copy(spark, root, "billing_export", 5, work / "all")
    out, ckpt = str(work / "mtd"), str(work / "mtd_ckpt")
    run_to_completion(spend_streams.start_mtd(_stream(spark, full, "billing_export", per_batch=2), out, ckpt))
    streamed = spend_streams.mtd_spend(spark, out)
    batch = spend_streams.mtd_partial(read_table(spark, str(root), "billing_export")).select(
        *spend_streams.MTD_KEY, (F.col("micros") / 1e6).alias("cost"), "lines"
    )
    cols = spend_streams.MTD_KEY + ["lines"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_unique_notifications_across_batches(spark, data_root, work):
    root = data_root / "odd"
    full = _split_copy(spark, root, "budget_messages", 4, work / "all")
    out, ckpt = str(work / "uniq"), str(work / "uniq_ckpt")
    run_to_completion(NS.start_unique(_stream(spark, full, "budget_messages"), out, ckpt))
    streamed = NS.unique_notifications(spark, out)
    batch = N.unique_messages(read_table(spark, str(root), "budget_messages"))
    cols = ["message_id", "deliveries", "first_attempt"]
    assert _rows(streamed, cols) == _rows(batch, cols)


@pytest.mark.parametrize("view", ["hourly", "rolling"])
def test_hourly_streams_count_late_rows(spark, data_root, work, view):
    """Files arrive in random order, so later batches hold earlier export
    times; every row is still counted in its window."""
    root = data_root / "odd"
    full = _split_copy(spark, root, "billing_export", 6, work / "all")
    out, ckpt = str(work / "hourly"), str(work / "hourly_ckpt")
    run_to_completion(spend_streams.start_hourly(_stream(spark, full, "billing_export", per_batch=1), out, ckpt))
    billing = read_table(spark, str(root), "billing_export")
    if view == "hourly":
        streamed = spend_streams.hourly_spend(spark, out)
        batch = spend_streams.hourly_partial(billing)
    else:
        streamed = spend_streams.rolling_24h_spend(spark, out)
        batch = spend_streams.hourly_partial(billing).select(
            F.explode(F.sequence(F.lit(0), F.lit(23))).alias("k"), "window_start", "project_id", "currency", "lines"
        ).withColumn("window_start", F.col("window_start") - F.make_interval(hours=F.col("k"))).groupBy(
            *spend_streams.HOURLY_KEY
        ).agg(F.sum("lines").alias("lines"))
    cols = spend_streams.HOURLY_KEY + ["lines"]
    assert _rows(streamed, cols) == _rows(batch.select(*spend_streams.HOURLY_KEY, F.col("lines").cast("long")), cols)


def test_rolling_windows_move_hourly_rows_once(spark, work):
    """Windows are right across gaps and at exactly 24 hours' distance, and the
    plan shuffles each hour's row, not its 24 copies."""
    day = datetime(2026, 3, 1)
    hours = [(0, "a", 5, 1), (1, "a", -2, 1), (24, "a", 7, 2), (60, "a", 1, 1), (3, None, None, 1)]
    rows = [(day + timedelta(hours=h), project, "EUR", micros, lines) for h, project, micros, lines in hours]
    write_batch_partition(spark.createDataFrame(rows, spend_streams.HOURLY_PARTIAL), str(work / "hourly"), 0)
    expected = {}
    for hour, project, _, micros, lines in rows:
        for k in range(24):
            cost, n = expected.get((hour - timedelta(hours=k), project), (None, 0))
            cost = cost if micros is None else (cost or 0) + micros
            expected[hour - timedelta(hours=k), project] = (cost, n + lines)
    rolling = spend_streams.rolling_24h_spend(spark, str(work / "hourly"))
    plan = rolling._jdf.queryExecution().executedPlan().toString()
    found = [((r.window_start, r.project_id), (r.cost if r.cost is None else round(r.cost * 1e6), r.lines)) for r in rolling.collect()]
    assert len(found) == len(expected) and dict(found) == expected
    assert plan.count("Exchange hashpartitioning") == 1


def test_compaction_keeps_results(spark, data_root, work):
    """Compacting between runs, including twice, leaves the merged result
    unchanged and later batches still count."""
    root = data_root / "odd"
    full = _split_copy(spark, root, "billing_export", 6, work / "all")
    files = _files(full)
    inbox = work / "inbox"
    inbox.mkdir()
    out, ckpt = str(work / "mtd"), str(work / "mtd_ckpt")
    for i, f in enumerate(files):
        shutil.copy(f, inbox / f.name)
        run_to_completion(spend_streams.start_mtd(_stream(spark, inbox, "billing_export"), out, ckpt))
        if i in (1, 3):
            assert spend_streams.compact_mtd(spark, out, ckpt) is not None
    assert spend_streams.compact_mtd(spark, out, ckpt) is not None
    assert spend_streams.compact_mtd(spark, out, ckpt) is None
    streamed = spend_streams.mtd_spend(spark, out)
    batch = spend_streams.mtd_partial(read_table(spark, str(root), "billing_export"))
    cols = spend_streams.MTD_KEY + ["lines"]
    assert _rows(streamed, cols) == _rows(batch, cols)

    uniq_out, uniq_ckpt = str(work / "uniq"), str(work / "uniq_ckpt")
    msgs = _split_copy(spark, root, "budget_messages", 3, work / "msgs")
    run_to_completion(NS.start_unique(_stream(spark, msgs, "budget_messages"), uniq_out, uniq_ckpt))
    NS.compact_unique(spark, uniq_out, uniq_ckpt)
    got = NS.unique_notifications(spark, uniq_out)
    want = N.unique_messages(read_table(spark, str(root), "budget_messages"))
    assert _rows(got, ["message_id", "deliveries", "first_attempt"]) == _rows(want, ["message_id", "deliveries", "first_attempt"])
