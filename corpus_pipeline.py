"""Cleaning of a document corpus, from raw texts to a mix of sources.

Each stage takes the documents that the stage before kept and returns those
that it keeps, so any stage can be run again from the stored result before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.decontamination import benchmark_overlaps
from spendlens.llm.lines import keep_lines, repeated_line_bitmaps
from spendlens.llm.mixing import document_key, mix_sources
from spendlens.llm.similarity import similar_groups
from spendlens.llm.texts import table
from spendlens.llm.toxicity import toxicity_scores
from spendlens.operators.joins import checked_broadcast
from spendlens.session import fresh_folder

TOXIC = 0.5


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, where no name can
    clash with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order."""
    return rows.select([F.col(c) if c in ("doc_id", "text") else F.col("_others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic. One without a text has no score
    above that of an empty text, and one without an id is scored like any other."""
    scored = toxicity_scores(_packed(docs), table(spark, sf_dir, "labels"), F.lit(True))
    return _unpacked(scored.where(F.col("score") < TOXIC), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier one. A document of
    which nothing is left goes, one that was empty or null before stays;
    ``n_chars`` follows the text. Documents without an id come last."""
    rows = _packed(docs)
    kept = keep_lines(rows, repeated_line_bitmaps(rows))
    kept = _unpacked(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")), docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def _by_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ids that tell apart the texts of rows that share an id or
    have none. Ids keep their order; rows without one come last."""
    return docs.select(F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id by text is a ``doc_id`` of ``dropped``."""
    gone = dropped.select(F.col("doc_id.id").alias("_id"), F.col("doc_id.text_key").alias("_key")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_key"]), "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group whose
    five-word shingles agree to 0.8 or more. Each row counts by its own text; one
    without an id stays only if its group has no ids."""
    groups = similar_groups(_by_text(docs), size=5, threshold=80)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark. Each row counts by its own
    text, also without an id."""
    return _without(docs, benchmark_overlaps(_by_text(docs), table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies``, how often to take each,
    and ``taken``, the words that makes. Columns of these names are replaced.

    A null text is taken like others but adds no words; a null source is a source
    of its own. Rows that repeat id and text are returned once, with all their copies.
    """
    picked = mix_sources(docs).groupBy("tie").agg(F.sum("copies").alias("copies"), F.sum("taken").alias("taken"), F.count(F.lit(1)).alias("_rows"))
    found = docs.drop("copies", "taken").withColumn("_tie", document_key()).join(checked_broadcast(picked.where("copies > 0"), store=True), F.col("_tie") == F.col("tie"))
    # Only texts that are there more than once have to meet.
    once = found.where("_rows = 1").unionByName(found.where("_rows > 1").dropDuplicates(["_tie"]))
    return once.drop("_tie", "tie", "_rows")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on ``documents``, each result stored as Parquet in the shared
    folder of the session."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
