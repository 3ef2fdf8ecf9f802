"""What each of several document filters removes, in every order of applying
them.

The documents arrive as a stream of files. Four of the filters judge a text by
itself; the fifth fails a text that a document with a smaller id also has, so a
late file can clear a document that an earlier one had failed. The smallest id
of every text is therefore kept as a table that each micro-batch reads and adds
to, and when it changes, the counters take back what they held for the document
that had it before. Every micro-batch stores its changes under its own number: a
repeated one replaces them. The orders are laid out over the counters, of which
there are few, not over the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.session import fresh_folder
from spendlens.sources.storage import is_directory
from spendlens.streaming.partials import read_partials, write_batch_partition

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]

_GROUP = ["part", "failed", "good", "toxic"]
_FIRST = StructType().add("id", "long").add("part", "string").add("failed", "string").add("good", "integer").add("toxic", "integer")
_TEXTS = StructType().add("text_key", "binary").add("first", _FIRST).add("before", _FIRST)
_COUNTS = StructType(_FIRST.fields[1:]).add("documents", "long")


def failed_filters(text: Column) -> Column:
    """The letters of the filters that the text fails by itself: A under 200
    words, B less than half of the words distinct, C more than 3% capitals A-Z,
    D any of ``#$%&*|``. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    few = F.size(words) < 200
    repetitive = 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)
    loud = 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text)
    marked = text.rlike("[#$%&*|]")
    return F.concat_ws("", *[F.when(fails, name) for name, fails in zip(FILTERS, (few, repetitive, loud, marked), strict=False)])


def _judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: a key of its text, and its id, part, failed filters and labels."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = documents.select(
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"),
        "doc_id",
        F.coalesce("lang", F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("failed"),
    )
    # A missing id sorts after all others.
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.join(known, "doc_id", "left").select("text_key", key.alias("id"), "part", "failed", zero("good"), zero("toxic"))


def _count_batch(rows: DataFrame, batch_id: int, folder: str) -> None:
    """Add one micro-batch to the smallest ids and to the counters. Every
    document counts as a copy (E); the first of each text is then corrected."""
    spark = rows.sparkSession
    rows = rows.persist()
    try:
        fresh = rows.groupBy("text_key").agg(F.min(F.struct("id", *_GROUP)).alias("first"))
        known = read_partials(spark, f"{folder}/texts", _TEXTS).where(F.col("batch_id") < batch_id)
        known = known.groupBy("text_key").agg(F.min("first").alias("before"))
        changed = fresh.join(known, "text_key", "left").where("before IS NULL OR first < before")
        write_batch_partition(changed, f"{folder}/texts", batch_id)

        changed = read_partials(spark, f"{folder}/texts", _TEXTS).where(F.col("batch_id") == batch_id)
        corrections = changed.select(F.inline(F.array(
            F.struct(F.col("first").alias("row"), F.lit(1).alias("sign")),
            F.struct(F.col("before").alias("row"), F.lit(-1).alias("sign")),
        ))).where("row IS NOT NULL")
        copy = F.concat("failed", F.lit("E")).alias("failed")
        corrections = corrections.select("row.*", "sign").groupBy(*_GROUP).agg(F.sum("sign").alias("documents")).persist()
        counts = (
            rows.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("documents"))
            .unionByName(corrections.withColumn("documents", -F.col("documents")))
            .withColumn("failed", copy)
            .unionByName(corrections)
        )
        write_batch_partition(counts.groupBy(*_GROUP).agg(F.sum("documents").alias("documents")), f"{folder}/counts", batch_id)
        corrections.unpersist()
    finally:
        rows.unpersist()


def failure_counts(documents: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Run a stream of ``documents`` to its end and count them by ``part`` (their
    language, a missing one as empty text), ``failed`` (letters of the filters they fail) and labels.

    E fails a document whose text a smaller id has. Of rows that share id and
    text, and of equal texts without any id, one counts as the first. A
    document without a label is neither good nor toxic. ``folder`` keeps the
    state: a run that was stopped goes on where it was.
    """
    writer = _judged(documents, labels).writeStream.foreachBatch(lambda rows, batch_id: _count_batch(rows, batch_id, folder))
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    counts = read_partials(documents.sparkSession, f"{folder}/counts", _COUNTS)
    return counts.groupBy(*_GROUP).agg(F.sum("documents").alias("documents")).where("documents > 0")


def filter_interactions(counts: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of
    ``failure_counts``: documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter, but were gone before), ``unique_fails``
    (fail its filter only), ``good_lost`` and ``toxic_lost`` (removed ones with
    that label), and ``shapley``, what its filter removes summed over all
    orders. Parts without documents have no rows."""
    steps = (
        counts.withColumn("filter_order", F.explode(F.lit(ORDERS)))
        .withColumn("step", F.explode(F.lit(list(range(1, len(FILTERS) + 1)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("left(filter_order, step - 1) <> translate(left(filter_order, step - 1), failed, '')"))
        .withColumn("fails", F.expr("contains(failed, filter)"))
    )
    total = lambda condition, name: F.sum(F.when(condition, F.col("documents")).otherwise(0)).alias(name)
    removed = F.expr("fails AND NOT gone")
    # In the orders of all filters, each filter that a document fails comes first equally often.
    share = F.when(F.col("fails"), F.col("documents") * F.lit(len(ORDERS)) / F.length("failed")).otherwise(0)
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.expr("NOT fails AND NOT gone"), "kept"),
        total(removed, "removed"),
        total(F.expr("fails AND gone"), "redundant"),
        total(F.col("failed") == F.col("filter"), "unique_fails"),
        total(removed & (F.col("good") == 1), "good_lost"),
        total(removed & (F.col("toxic") == 1), "toxic_lost"),
        F.sum(share).cast("long").alias("shapley"),
    )


def stream_documents(spark: SparkSession, path: str, batches: int = 4) -> DataFrame:
    """The table at ``path`` (a Parquet file or a folder of them) as a stream of
    about ``batches`` micro-batches of whole files."""
    stored = spark.read.parquet(path)
    reader = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", -(-len(stored.inputFiles()) // batches) or 1)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """``filter_interactions`` of the stored documents at ``path``."""
    return filter_interactions(failure_counts(stream_documents(spark, path, batches), labels, fresh_folder(spark, "filter-audit")))
