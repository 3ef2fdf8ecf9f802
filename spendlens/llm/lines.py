"""Removal of lines that already stand in an earlier document.

Line hashes are range-partitioned and sorted by hash, document and position, so
one pass over a partition sees the first document of every line before the
others. A line that stands in very many documents spans several partitions;
what each partition needs to know of the ones before it is one id. The result
is a compressed bitmap of kept lines for each document that loses any.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.texts import LOWER, SPACE, column_bytes, extended, prefix_hashes, runs, slices, span_hashes
from spendlens.session import ensure_rdd_checkpoint_dir

_NOT_NEWLINE = np.ones(256, np.uint8)
_NOT_NEWLINE[10] = 0
_KEY = ["_hi", "_lo"]


def _line_keys(texts: pa.Array, shortest: int) -> tuple[np.ndarray, ...]:
    """Text index, line number, lines of its text and two hashes of each line
    whose stripped text has at least ``shortest`` code points."""
    data, offsets = column_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    text_of_break = np.searchsorted(offsets, breaks, side="right") - 1
    lines = np.bincount(text_of_break, minlength=len(texts)) + 1
    first_break = np.searchsorted(breaks, offsets)
    starts, ends, _ = runs(data, offsets, (~SPACE).astype(np.uint8))
    # A line runs from its first word to its last one.
    text = np.searchsorted(offsets, starts, side="right") - 1
    line = np.searchsorted(breaks, starts)
    new = np.ones(len(starts), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    heads = np.flatnonzero(new)
    tails = np.append(heads[1:], len(starts))[: len(heads)] - 1
    begin, end, text, line = starts[heads], ends[tails], text[heads], line[heads]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[end] - points[begin] >= shortest
    begin, end, text, line = begin[long], end[long], text[long], line[long]
    hi = span_hashes(prefix_hashes(data, LOWER), begin, end)
    lo = span_hashes(prefix_hashes(data, LOWER ^ 0x80), begin, end)
    return text, line - first_break[text], lines[text], hi, lo


def repeated_line_bitmaps(documents: DataFrame, shortest: int = 10) -> DataFrame:
    """Which lines to keep, for every document that loses any: ``doc_id``,
    ``text_key`` (a hash of the text), ``n_lines`` and ``keep``, a
    zlib-compressed bitmap with one bit per line.

    A line is compared without white space at its ends and without regard to
    the case of A-Z. If it has at least ``shortest`` code points and stands in
    several documents, it stays only in the one with the smallest id. Rows that
    share an id are one document; a null id comes last.
    """
    spark = documents.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def keys(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                text, line, lines, hi, lo = _line_keys(batch.column("text"), shortest)
                rows = batch.select(["doc_id", "text_key"]).take(pa.array(text))
                new = [pa.array(line.astype(np.int32)), pa.array(lines.astype(np.int32)), pa.array(hi.view(np.int64)), pa.array(lo.view(np.int64))]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], ["doc_id", "text_key", "line", "n_lines", *_KEY])

    order = [*_KEY, F.asc_nulls_last("doc_id"), "text_key", "line"]
    rows = (
        documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
        .mapInArrow(keys, f"doc_id {id_type}, text_key long, line int, n_lines int, _hi long, _lo long")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint()
    )
    known = _first_documents(rows)

    def repeats(batches):
        last, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            hi, lo = (batch.column(c).to_numpy() for c in _KEY)
            ids = batch.column("doc_id")
            new = np.ones(len(hi), bool)
            new[1:] = (hi[1:] != hi[:-1]) | (lo[1:] != lo[:-1])
            if last is None:
                last, first = known.get(batch.column("_part")[0].as_py(), (None, None))
            new[0] = (hi[0], lo[0]) != last
            heads = np.flatnonzero(new)
            # The id of the first row of each line; the batch may begin within a line.
            firsts = pa.concat_arrays([pa.array([first], ids.type), ids.take(pa.array(heads))]).take(pa.array(np.cumsum(new)))
            last, first = (hi[-1], lo[-1]), firsts[-1].as_py()
            same = pc.fill_null(pc.equal(ids, firsts), False)
            both_null = pc.and_(pc.is_null(ids), pc.is_null(firsts))
            drop = pc.invert(pc.or_(same, both_null))
            yield batch.select(["doc_id", "text_key", "line", "n_lines"]).filter(drop)

    def pack(batches):
        for batch in batches:
            maps = []
            for n, dropped in zip(batch.column("n_lines").to_pylist(), batch.column("dropped"), strict=True):
                bits = np.ones(n, bool)
                bits[dropped.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(bits).tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(maps, pa.binary())], ["doc_id", "text_key", "n_lines", "keep"])

    return (
        rows.mapInArrow(repeats, f"doc_id {id_type}, text_key long, line int, n_lines int")
        .groupBy("doc_id", "text_key")
        .agg(F.max("n_lines").alias("n_lines"), F.collect_list("line").alias("dropped"))
        .mapInArrow(pack, f"doc_id {id_type}, text_key long, n_lines int, keep binary")
    )


def _first_documents(rows: DataFrame) -> dict[int, tuple]:
    """For each partition that begins within a line: that line and the id of
    its first document. Built from one row per partition."""

    def edges(batches):
        begin = end = None
        for batch in batches:
            if batch.num_rows:
                hi, lo = (batch.column(c).to_numpy() for c in _KEY)
                begin = begin or batch.slice(0, 1)
                if end is None or (hi[-1], lo[-1]) != tuple(end.column(c)[0].as_py() for c in _KEY):
                    end = batch.slice(int(np.argmax((hi == hi[-1]) & (lo == lo[-1]))), 1)
        if begin:
            yield pa.RecordBatch.from_arrays([*begin.columns, *end.columns[1:]], ["part", "hi", "lo", "id", "last_hi", "last_lo", "last_id"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"part int, hi long, lo long, id {id_type}, last_hi long, last_lo long, last_id {id_type}"
    known, line, first = {}, None, None
    for e in sorted(rows.select("_part", *_KEY, "doc_id").mapInArrow(edges, schema).collect(), key=lambda e: e.part):
        if (e.hi, e.lo) == line:
            known[e.part] = line, first
        if (e.last_hi, e.last_lo) != line:
            line, first = (e.last_hi, e.last_lo), e.last_id
    return known


def keep_lines(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with the lines of ``text`` that ``bitmaps`` keeps, and the
    columns ``n_lines`` (before) and ``n_dropped``. A null text is one empty
    line and stays null."""
    left = documents.drop("n_lines", "n_dropped").withColumn("_text_key", F.xxhash64("text"))
    right = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("keep").alias("_keep"))
    joined = left.join(right, left["doc_id"].eqNullSafe(right["_id"]) & (left["_text_key"] == right["_key"]), "left").drop("_id", "_key", "_text_key")

    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                texts, totals, dropped = batch.column("text").to_pylist(), [], []
                for k, keep in enumerate(batch.column("_keep").to_pylist()):
                    total = 1 + (texts[k] or "").count("\n")
                    kept = total
                    if keep is not None:
                        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=total)
                        kept = int(bits.sum())
                        texts[k] = "\n".join(x for x, b in zip(texts[k].split("\n"), bits.tolist(), strict=True) if b)
                    totals.append(total)
                    dropped.append(total - kept)
                out = batch.drop_columns(["_keep"])
                out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())], [*out.schema.names, "n_lines", "n_dropped"])

    return joined.mapInArrow(cut, extended(joined.drop("_keep").schema, n_lines="long", n_dropped="long"))
