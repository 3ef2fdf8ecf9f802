"""Exactly-once streaming aggregates without an unbounded state store.

Each micro-batch is reduced to partial aggregates (a hash aggregate with a
map-side step) and stored under its ``batch_id``; a replayed batch
overwrites its own partition, and the checkpoint makes a restart resume
after the last committed batch. The current result is a merge of the
stored partials, which are far smaller than the input. Nothing is ever
dropped as late: a late row simply lands in a later batch's partial and
merges into the same key.

A long-running stream compacts its partials: ``compact_partials`` merges
every batch up to the last one committed in the checkpoint into one new
snapshot folder, and readers use the newest complete snapshot plus the
batches after it. Snapshots are written once and never changed; nothing is
deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.sources.storage import exists, numbered_children


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``batch_id``, replacing a replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_partial_stream(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``partial`` on every micro-batch and store the result by batch id."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(partial(batch), out_path, batch_id)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COMPACTED = "_compacted"


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The newest batch id the stream has committed in its checkpoint."""
    commits = numbered_children(spark, f"{checkpoint}/commits")
    return commits[-1][0] if commits else None


def _latest_snapshot(spark: SparkSession, out_path: str) -> tuple[int, str] | None:
    complete = []
    for upto, path in numbered_children(spark, f"{out_path}/{COMPACTED}", "upto="):
        if exists(spark, f"{path}/_SUCCESS"):
            complete.append((upto, path))
    return complete[-1] if complete else None


def read_partials(spark: SparkSession, out_path: str, schema: T.StructType) -> DataFrame:
    """All stored partials: the newest complete snapshot, if any, and every
    batch after it (empty when no batch has produced rows yet)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    try:
        batches = spark.read.schema(full).parquet(out_path)
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        batches = spark.createDataFrame([], full)
    snapshot = _latest_snapshot(spark, out_path)
    if snapshot is None:
        return batches
    upto, path = snapshot
    merged = spark.read.schema(schema).parquet(path).withColumn("batch_id", F.lit(upto).cast("long"))
    return merged.unionByName(batches.where(F.col("batch_id") > upto))


def compact_partials(
    spark: SparkSession,
    out_path: str,
    checkpoint: str,
    schema: T.StructType,
    merge: Callable[[DataFrame], DataFrame],
) -> int | None:
    """Merge the stored partials up to the last committed batch into a new
    snapshot and return that batch id (None when there is nothing new).

    ``merge`` re-aggregates partial rows into partial rows of the same
    schema. Only committed batches are covered, so a batch replayed after a
    restart is always read from its own folder.
    """
    upto = last_committed_batch(spark, checkpoint)
    latest = _latest_snapshot(spark, out_path)
    if upto is None or (latest is not None and latest[0] >= upto):
        return None
    covered = read_partials(spark, out_path, schema).where(F.col("batch_id") <= upto).drop("batch_id")
    merge(covered).select(*[f.name for f in schema.fields]).write.mode("errorifexists").parquet(
        f"{out_path}/{COMPACTED}/upto={upto}"
    )
    return upto


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now stream and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
