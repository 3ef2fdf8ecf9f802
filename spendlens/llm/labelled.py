"""Labelled training rows for the text classifiers."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """crc32 of the value as text, modulo ``folds``; a null counts as empty."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, usable: Column, max_rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled
    documents for which ``usable`` holds. The choice depends on the hash of
    the id alone, so reruns agree. Ids labelled both ways are left out."""
    rows = (
        labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_most"))
        .where("label = _most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        .select("doc_id", "label")
    )
    # At most max_rows small rows, so the broadcast is bounded.
    return documents.select("doc_id", "text").join(F.broadcast(rows), "doc_id").select("text", "label")


def collect(rows: DataFrame) -> pa.Table:
    """The bounded training rows, in an order that does not depend on tasks."""
    found = rows.toArrow().combine_chunks()
    return found.take(pc.sort_indices(found, sort_keys=[(c, "ascending") for c in found.column_names]))
