"""Removal of passages that also stand elsewhere in the corpus, byte for byte.

Sorting every suffix of a corpus would move many times its size. Here only
suffixes at anchors are moved. Anchors depend on nothing but the bytes around
them, so equal passages have equal anchors, and every passage of the given
length has one near its start. Suffixes are dealt out in ranges, whose bounds are
sampled, and sorted by their leading bytes and a fingerprint of what follows, so
that equal ones stand side by side. One that stands in very many places spans
several ranges; the last suffix of a range is compared with the first of the next.
Where the bytes all around an anchor are equal too, the matter is settled; only at
the ragged edges of a repeated passage are the suffixes at all positions
compared, to find the exact byte where it begins or ends.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.filters import may_hold
from spendlens.llm.texts import column_bytes, extended, mix, prefix_hashes, slices, span_hashes, stored
from spendlens.session import ensure_rdd_checkpoint_dir

#: Bytes hashed to choose anchors, and positions among which the least hash is one.
GRAM = 16
#: Leading bytes by which suffixes are sorted first.
HEAD = 4
#: Bytes of text hashed at a time; the arrays of hashes take many times their size.
PIECE = 1 << 18
_KEY = ["head", "suffix", "around"]
_SUFFIX = "head int, suffix long, around long, row long, place int"


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every window of ``width`` values."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def _anchors(sums: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Positions whose following bytes have the least hash of some ``width``
    positions in a row, all within one text."""
    n = len(sums) - GRAM
    if n < width:
        return np.zeros(0, np.int64)
    starts = np.arange(n)
    hashes = span_hashes(sums, starts, starts + GRAM) | np.uint64(1)
    least = _sliding(hashes, width, np.minimum)
    # No window reaches from one text into the next.
    reach = np.zeros(len(sums) + 1, np.int32)
    for edge in offsets[1:-1]:
        reach[max(0, edge - width - GRAM + 2)] += 1
        reach[edge] -= 1
    least[np.cumsum(reach)[: len(least)] > 0] = 0
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), width, np.maximum)[:n] == hashes)


def _heads(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first bytes of the suffixes at some positions, as numbers in byte order."""
    head = np.zeros(len(at), np.uint32)
    for k in range(HEAD):
        head = head << np.uint32(8) | data[at + k]
    return (head ^ np.uint32(1 << 31)).view(np.int32)


def _repeated(suffixes: DataFrame) -> DataFrame:
    """``row`` and ``place`` of the suffixes that stand in several places.

    ``settled``: one with equal surroundings exists. ``open``: one with other
    surroundings exists. Of a run of suffixes with equal surroundings only those at
    its ends are open, which is enough for others to be compared with.
    """
    order = [*_KEY, "row", "place"]
    in_order = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def compare(batches):
        # The last row waits for its successor, with what its predecessor said of it.
        held, said = None, np.zeros((2, 1), bool)
        edge = 1
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            head, suffix, around = (rows.column(c).to_numpy() for c in _KEY)
            same = (head[1:] == head[:-1]) & (suffix[1:] == suffix[:-1])
            alike = same & (around[1:] == around[:-1])
            links = np.stack([alike, same & ~alike])
            flags = np.concatenate([said, links], axis=1) | np.pad(links, ((0, 0), (0, 1)))
            if rows.num_rows > 1:
                yield found(rows.slice(0, rows.num_rows - 1), flags[:, :-1], edge)
                edge = 0
            held, said = rows.slice(rows.num_rows - 1), flags[:, -1:]
        if held is not None:
            yield found(held, said, edge or 2)

    def found(rows, flags, edge):
        """Rows that repeat, and the first and last of a range in any case. Only
        these are compared again and keep their key."""
        edges = np.zeros(rows.num_rows, np.int32)
        edges[0] = edge
        key = [pc.if_else(pa.array(edges > 0), rows.column(c), None) for c in _KEY]
        columns = [*key, *rows.columns[len(_KEY) :], pa.array(flags[0]), pa.array(flags[1]), pa.array(edges)]
        return pa.RecordBatch.from_arrays(columns, [*rows.schema.names, "settled", "open", "edge"]).filter(pa.array(flags.any(axis=0) | (edges > 0)))

    repeats = stored(in_order.mapInArrow(compare, f"{_SUFFIX}, part int, settled boolean, open boolean, edge int"))
    columns = ["row", "place", "settled", "open"]
    # Two rows per range.
    edges = [e.asDict() for e in repeats.where("edge > 0").orderBy("part", "edge").collect()]
    for last, first in zip(edges, edges[1:], strict=False):
        if last["part"] != first["part"] and (last["head"], last["suffix"]) == (first["head"], first["suffix"]):
            link = "settled" if last["around"] == first["around"] else "open"
            last[link] = first[link] = True
    types = pa.schema([("row", pa.int64()), ("place", pa.int32()), ("settled", pa.bool_()), ("open", pa.bool_())])
    # As an Arrow table: a list of rows would start further Python workers on the executors.
    at_edges = pa.Table.from_pylist([{c: e[c] for c in columns} for e in edges if e["settled"] or e["open"]], types)
    return repeats.where("edge = 0").select(columns).unionByName(suffixes.sparkSession.createDataFrame(at_edges))


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """``row`` (the hash of id and text) and ``spans``, a list of [start, end)
    byte ranges that may overlap, for every document with a string of
    ``length`` bytes that also starts anywhere else, itself included."""
    ensure_rdd_checkpoint_dir(documents.sparkSession)
    width = length // 4
    lead = length - width + 1
    texts = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text").where(F.octet_length("text") >= length)

    def suffixes(batches):
        for whole in batches:
            for batch in slices(whole, "text", PIECE):
                data, offsets = column_bytes(batch.column("text"))
                sums = prefix_hashes(data)
                at = _anchors(sums, offsets, width - GRAM + 1)
                text = np.searchsorted(offsets, at, side="right") - 1
                fits = at + lead <= offsets[text + 1]
                at, text = at[fits], text[fits]
                start, end = np.maximum(offsets[text], at - width), np.minimum(offsets[text + 1], at + length)
                around = mix(span_hashes(sums, start, end) + (at - start).astype(np.uint64))
                yield listed(batch, data, offsets, at, text, span_hashes(sums, at, at + lead), around)

    def listed(batch, data, offsets, at, text, suffix, around):
        longs = [pa.array(_heads(data, at)), pa.array(suffix.view(np.int64)), pa.array(around.view(np.int64))]
        return pa.RecordBatch.from_arrays([*longs, batch.column("row").take(pa.array(text)), pa.array((at - offsets[text]).astype(np.int32))], [*_KEY, "row", "place"])

    anchors = _repeated(texts.mapInArrow(suffixes, _SUFFIX))

    def edges(batches):
        for whole in batches:
            for batch in slices(whole, "text", PIECE):
                data, offsets = column_bytes(batch.column("text"))
                sums, near = prefix_hashes(data), np.zeros(len(data) + 1, np.int32)
                for k, places in enumerate(batch.column("places")):
                    places = places.values.to_numpy() + offsets[k]
                    np.add.at(near, np.maximum(offsets[k], places - width), 1)
                    np.add.at(near, places + 1, -1)
                at = np.flatnonzero(np.cumsum(near)[:-1] > 0)
                text = np.searchsorted(offsets, at, side="right") - 1
                fits = at + length <= offsets[text + 1]
                at, text = at[fits], text[fits]
                yield listed(batch, data, offsets, at, text, span_hashes(sums, at, at + length), np.zeros(len(at), np.uint64))

    ragged = anchors.where("open").groupBy(F.col("row").alias("_row")).agg(F.collect_list("place").alias("places")).checkpoint()
    near, _ = may_hold(texts, "row", ragged, "_row")
    exact = _repeated(near.join(ragged.hint("merge"), near["row"] == ragged["_row"]).select("row", "text", "places").mapInArrow(edges, _SUFFIX))
    settled = anchors.where("settled").select("row", F.struct((F.col("place") - width).alias("start"), (F.col("place") + length).alias("end")).alias("span"))
    found = exact.select("row", F.struct(F.col("place").alias("start"), (F.col("place") + length).alias("end")).alias("span"))
    return settled.unionByName(found).groupBy("row").agg(F.collect_list("span").alias("spans"))


def remove_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept`` (the bytes that stay) and ``kept_sha256``.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, judged on the texts as they are given. Texts are UTF-8
    bytes, a null text has none, and strings never reach into another text.
    """
    spans = stored(repeated_spans(documents, length).withColumnRenamed("row", "_row"))
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def cut(batches):
        for whole in batches:
            for batch in slices(whole, "text", PIECE):
                columns = [[], [], [], [], []]
                for text, found in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                    data = np.frombuffer((text or "").encode(), np.uint8)
                    covered = np.zeros(len(data) + 1, np.int32)
                    if found.is_valid:
                        start, end = (found.values.field(k).to_numpy() for k in range(2))
                        np.add.at(covered, np.maximum(0, start), 1)
                        np.add.at(covered, np.minimum(end, len(data)), -1)
                    gone = np.cumsum(covered)[:-1] > 0
                    kept = data[~gone].tobytes()
                    runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                    for column, value in zip(columns, (len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()), strict=True):
                        column.append(value)
                types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    # Only texts that may lose something are moved to their spans and cut. The merge
    # join keeps that apart from the filter before it: every function in Python
    # that a stage holds takes a worker, and its memory, for each running task.
    near, whole = may_hold(rows, "row", spans, "_row")
    joined = near.join(spans.hint("merge"), near["row"] == spans["_row"], "left").select("doc_id", "text", "spans")
    shorter = joined.mapInArrow(cut, extended(documents.select("doc_id").schema, n_bytes="long", n_removed="long", n_spans="long", kept="binary", kept_sha256="string"))
    kept, none = F.coalesce("text", F.lit("")).cast("binary"), F.lit(0).cast("long")
    return shorter.unionByName(whole.select("doc_id", F.octet_length(kept).cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), kept.alias("kept"), F.sha2(kept, 256).alias("kept_sha256")))
