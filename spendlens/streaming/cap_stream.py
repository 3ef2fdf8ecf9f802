"""Continuous budget capping.

Each micro-batch of raw notifications is decoded (bad messages go to a
quarantine table with their reason), reduced to over-budget breaches,
matched to a fresh read of the billing status table, and handed to the cap
ledger, which requests a disable for every project and enable epoch that no
job has requested before. The checkpoint lies in the ledger's folder: a stream
of the same name goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.operators import notifications as N
from spendlens.sources import schemas
from spendlens.sources.cap_ledger import CapLedger
from spendlens.streaming.partials import read_partials, write_batch_partition

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField(c, t) for c, t in [
        ("message_id", T.StringType()), ("publish_time", T.TimestampType()), ("data", T.StringType()),
        ("delivery_attempt", T.IntegerType()), ("reject_reason", T.StringType()),
    ]]
)


def _folder(ledger: CapLedger, name: str) -> str:
    return f"{ledger.path}/streams/{name}"


def cap_batch(batch: DataFrame, batch_id: int, status_path: str, ledger: CapLedger, name: str) -> None:
    """Process one micro-batch of raw notifications (see module doc)."""
    decoded = N.decode_notifications(batch, passthrough=("data",)).persist()
    try:
        rejected = decoded.where(F.col("reject_reason").isNotNull()).select(*[f.name for f in QUARANTINE_SCHEMA.fields])
        write_batch_partition(rejected, f"{_folder(ledger, name)}/quarantine", batch_id)
        status = batch.sparkSession.read.schema(schemas.BILLING_STATUS).parquet(status_path)
        ledger.request(N.still_billed(N.over_budget(decoded), status), f"{name}-batch-{batch_id}")
    finally:
        decoded.unpersist()


def start_cap_stream(
    raw_stream: DataFrame, status_path: str, ledger: CapLedger, name: str = "notifications", available_now: bool = True
) -> StreamingQuery:
    """Start or resume capping on a stream of raw notification envelopes.
    Streams of different sources need names of their own."""
    writer = raw_stream.writeStream.foreachBatch(
        lambda batch, batch_id: cap_batch(batch, batch_id, status_path, ledger, name)
    ).option("checkpointLocation", f"{_folder(ledger, name)}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantined(spark: SparkSession, ledger: CapLedger, name: str = "notifications") -> DataFrame:
    """Messages the stream could not use, with the reason."""
    return read_partials(spark, f"{_folder(ledger, name)}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
