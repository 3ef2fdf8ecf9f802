"""Groups of documents whose word shingles nearly agree, exactly.

The shingles of a document are ordered from rare to frequent. Two documents
that agree to a threshold share some among the first few of both, so only
these are joined. Pairs that the sizes, the places of the shared shingles, a
sketch of the whole sets or the number of shared shingles rule out are dropped,
and the others are verified once on their whole sets.

Documents with equal sets are one node of the join. Within a family of near
copies not every pair is needed to see that it hangs together: each document is
first compared with the most central one of every shingle it shares, and after
that only pairs that are not yet connected are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.components import components
from spendlens.llm.filters import may_hold
from spendlens.llm.texts import LOWER, column_bytes, mix, shingle_hashes, slices, stored, words
from spendlens.session import ensure_rdd_checkpoint_dir

#: A shingle counts as frequent if more than one document in so many has it.
FREQUENT_SHARE = 5000
FREQUENT_LEAST = 32
#: Shingles that two documents must share among the first ones of both.
SHARED = 4
#: Longs of a sketch, which has one bit for each range of hashes: whether the
#: set has an odd number of shingles there.
SKETCH = 8


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = words(*column_bytes(texts), LOWER)
    for start, end in zip(first[:-1], first[1:], strict=True):
        yield np.unique(shingle_hashes(hashes[start:end], size))


def _set_id(shingles: np.ndarray) -> int:
    """A fingerprint of the whole set."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _sketch(shingles: np.ndarray) -> np.ndarray:
    ranges = (shingles >> np.uint64(64 - (64 * SKETCH - 1).bit_length())).astype(np.int64)
    return np.packbits((np.bincount(ranges, minlength=64 * SKETCH) & 1).astype(bool)).view(np.int64)


def _least_apart(x: str, y: str) -> Column:
    """How many shingles at least stand in only one of two sets, by their
    sketches: a bit differs only if the sets do in its range."""
    return sum((F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(SKETCH)), F.lit(0))


def _needed(n: Column, m: Column, threshold: int) -> Column:
    """Shingles that sets of these sizes must share to reach the threshold."""
    return F.ceil(threshold * (n + m) / (100 + threshold) - 1e-9)


def _longs(values: list[np.ndarray]) -> pa.Array:
    return pa.array(np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64))


def _frequent(documents: DataFrame, size: int, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that stand in many documents, and in how many.

    Every batch of documents reports what repeats in it, and the sums over all
    batches count. At most FREQUENT_SHARE times the mean set size can pass, at
    any number of documents, which bounds what is sent to every task.
    """

    def repeated(batches):
        for batch in batches:
            found = np.sort(np.concatenate([np.zeros(0, np.uint64), *(s for part in slices(batch, "text") for s in _sets(part.column("text"), size))]))
            edges = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1], [True]])) if len(found) else np.zeros(1, np.int64)
            counts = np.diff(edges)
            often = counts >= 4
            yield pa.RecordBatch.from_arrays([_longs([found[edges[:-1][often]]]), pa.array(counts[often].astype(np.int64))], ["shingle", "n"])

    sums = documents.select("text").mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = sums.where(F.col("n") > max(FREQUENT_LEAST, total // FREQUENT_SHARE)).toArrow()
    shingles, counts = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def similar_groups(documents: DataFrame, size: int = 4, threshold: int = 85) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct shingles of
    ``size`` words) and ``component_id``.

    Two documents are linked if 100 times the shingles they share is at least
    ``threshold`` times those that either has; ``component_id`` is the smallest
    id that links lead to. Case of A-Z does not count. A text of fewer words is
    one shingle; one without words, or null, has none and is linked with
    nothing. Rows that share an id are one document.
    """
    spark = documents.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")

    def describe(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = [(len(s), _set_id(s) if len(s) else None, _sketch(s)) for s in _sets(batch.column("text"), size)]
                sizes, keys, sketches = zip(*sets, strict=True)
                columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_id", "sketch"])

    described = texts.mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set_id long, sketch array<long>").checkpoint()
    sketches = described.where("set_id is not null").select("set_id", "sketch").dropDuplicates(["set_id"]).checkpoint()
    known_frequent = spark.sparkContext.broadcast(_frequent(texts, size, described.count()))

    def prefixes(batches):
        frequent, counts = known_frequent.value
        for whole in batches:
            seen = set()
            for batch in slices(whole, "text"):
                chosen, rows = [], []
                for s in _sets(batch.column("text"), size):
                    key = _set_id(s) if len(s) else None
                    if key is None or key in seen:
                        continue
                    seen.add(key)
                    at = np.searchsorted(frequent, s)
                    at[at == len(frequent)] = 0
                    often = np.where(frequent[at] == s, counts[at], 0) if len(frequent) else np.zeros(len(s), np.int64)
                    first = min(len(s), len(s) - -(-threshold * len(s) // 100) + SHARED)
                    chosen.append(s[np.argsort(often, kind="stable")[:first]])
                    rows.append((key, len(s), first))
                ids, sizes, lengths = (np.array([r[k] for r in rows], np.int64) for k in range(3))
                place = np.concatenate([np.zeros(0, np.int64), *(np.arange(n) for n in lengths)])
                yield pa.RecordBatch.from_arrays(
                    [_longs(chosen), pa.array(np.repeat(ids, lengths)), pa.array(np.repeat(sizes, lengths).astype(np.int32)), pa.array(place.astype(np.int32))], ["shingle", "set_id", "n", "place"]
                )

    def shared(batches):
        """Of rows sorted by shingle, band and place, those whose shingle several
        sets have, each with the first one of its shingle and band, the centre."""
        held, passed, centre = None, False, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            shingle, key = rows.column("shingle").to_numpy(), rows.column("set_id").to_numpy()
            new = np.ones(len(key), bool)
            new[1:] = (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1])
            rows, shingle = rows.filter(pa.array(new)), shingle[new]
            same = np.zeros(len(shingle) + 1, bool)
            same[1:-1] = shingle[1:] == shingle[:-1]
            keep = same[:-1] | same[1:]
            band = rows.column("band").to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], ~same[1:-1] | (band[1:] != band[:-1])]))
            first = np.repeat(starts, np.diff(np.append(starts, len(band))))
            centres = [rows.column(c).to_numpy()[first] for c in ("set_id", "n", "place")]
            if centre is not None:
                for values, value in zip(centres, centre, strict=True):
                    values[first == 0] = value
            centre = [values[-1] for values in centres]
            found = pa.RecordBatch.from_arrays([*rows.columns[:4], *(pa.array(c) for c in centres)], [*rows.schema.names[:4], "c_set_id", "c_n", "c_place"])
            yield found.slice(int(passed)).filter(pa.array(keep[int(passed) :]))
            # The last row stays to be compared with the next batch.
            held, passed = rows.slice(rows.num_rows - 1), bool(keep[-1])

    schema = "shingle long, set_id long, n int, place int"
    # Sets of one band may agree by their sizes.
    band = F.floor(F.log(F.col("n").cast("double")) / -np.log(threshold / 100)).cast("int")
    in_order = texts.mapInArrow(prefixes, schema).repartition("shingle").withColumn("band", band).sortWithinPartitions("shingle", "band", "place", "set_id")
    centred = stored(in_order.mapInArrow(shared, f"{schema}, c_set_id long, c_n int, c_place int"))
    entries = centred.select("shingle", "set_id", "n", "place")

    leading = entries.groupBy("set_id").agg(F.collect_list("shingle").alias("leading")).checkpoint()

    def candidates(joined: DataFrame) -> DataFrame:
        """Pairs that may agree, of rows x and y that share a shingle: by their
        sizes, by what is left of both after their first shared shingle, by their
        sketches, and by how many of their leading shingles they share."""
        n, m, i, j = (F.col(c) for c in ("x.n", "y.n", "x.place", "y.place"))
        needed = _needed(n, m, threshold)
        pairs = joined.where((100 * F.least(n, m) >= threshold * F.greatest(n, m)) & (F.least(n - i, m - j) >= needed)).select(
            F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b"), F.least(F.lit(SHARED), needed).alias("least"), (n + m - 2 * needed).alias("apart")
        )
        s, t = (sketches.select(F.col("set_id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
        pairs = pairs.distinct().join(s, "a").join(t, "b").where(_least_apart("sketch_a", "sketch_b") <= F.col("apart")).select("a", "b", "least")
        p, q = (leading.select(F.col("set_id").alias(c), F.col("leading").alias(f"leading_{c}")) for c in "ab")
        return pairs.join(p, "a").join(q, "b").where(F.size(F.array_intersect("leading_a", "leading_b")) >= F.col("least")).select("a", "b")

    x, y = F.struct("set_id", "n", "place").alias("x"), F.struct(*(F.col(f"c_{c}").alias(c) for c in ("set_id", "n", "place"))).alias("y")
    first = candidates(centred.where("set_id <> c_set_id").select(x, y)).checkpoint()

    def gather(batches):
        """One text for each set; other texts under the same id are left out."""
        seen = set()
        for whole in batches:
            for batch in slices(whole, "text"):
                right = []
                for s, key in zip(_sets(batch.column("text"), size), batch.column("set_id").to_pylist(), strict=True):
                    right.append(key not in seen and len(s) > 0 and _set_id(s) == key)
                    if right[-1]:
                        seen.add(key)
                yield batch.filter(pa.array(right, pa.bool_()))

    def verify(batches):
        for whole in batches:
            for batch in slices(whole, "x"):
                linked = [_agree(x, y, threshold) for x, y in zip(*(_sets(batch.column(c), size) for c in "xy"), strict=True)]
                yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def verified(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        holders = described.where("doc_id is not null").join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("_id")).checkpoint()
        near, _ = may_hold(texts, "doc_id", holders, "_id")
        # Texts are moved, not their sets, which take twice the space. Rows with one id meet in one task.
        near = near.repartition("doc_id")
        chosen = stored(near.join(holders, near["doc_id"] == holders["_id"]).select("set_id", "text").mapInArrow(gather, "set_id long, text string"))
        x, y = (chosen.select(F.col("set_id").alias(a), F.col("text").alias(x)) for a, x in ("ax", "by"))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(verify, "a long, b long").checkpoint()

    links = verified(first)
    known = components(links)

    # Pairs that are not connected yet: one side is outside the shingle's largest component.
    own = entries.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    parts = own.groupBy("shingle", "component").agg(F.count("*").alias("k")).groupBy("shingle").agg(F.max(F.struct("k", "component")).alias("top"), F.count("*").alias("parts"))
    split = own.join(parts.where("parts > 1").select("shingle", F.col("top.component").alias("largest")), "shingle").join(sketches, "set_id").checkpoint()
    x, y = split.where("component <> largest").alias("x"), split.alias("y")
    n, m = F.col("x.n"), F.col("y.n")
    near = _least_apart("x.sketch", "y.sketch") <= n + m - 2 * _needed(n, m, threshold)
    rest = candidates(x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & near))
    links = links.unionByName(verified(rest.join(first, ["a", "b"], "left_anti").checkpoint()))

    # Rows with one id are one document, whatever their texts.
    ids = described.where("doc_id is not null and set_id is not null")
    doubled = ids.groupBy("doc_id").agg(F.min("set_id").alias("b"), F.max("set_id").alias("_most")).where("b <> _most")
    links = links.unionByName(ids.join(doubled, "doc_id").select(F.col("set_id").alias("a"), "b"))
    known = components(links)
    rows = described.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _agree(x: np.ndarray, y: np.ndarray, threshold: int) -> bool:
    """Whether two sorted sets reach the threshold. Sizes of equal ranges of
    the hashes bound how much they can share before they are compared."""
    cuts = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    apart = np.abs(np.diff(np.r_[0, np.searchsorted(x, cuts), len(x)]) - np.diff(np.r_[0, np.searchsorted(y, cuts), len(y)])).sum()
    most = (len(x) + len(y) - apart) // 2
    if 100 * most < threshold * (len(x) + len(y) - most):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= threshold * (len(x) + len(y) - both)
