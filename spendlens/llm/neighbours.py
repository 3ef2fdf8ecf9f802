"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments, and every code is filed under each of
them. Two codes that differ in at most 4r + 3 bits agree with one another in
some segment up to r bits. So a search looks up the query's own segments, then
those one bit away, then two, and may stop for a query as soon as its k-th best
distance is covered by the radius searched so far.

Equal codes are one entry of the index, which holds no more of their ids than
an answer can use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.session import ensure_rdd_checkpoint_dir

BITS = 64
SEGMENTS = 4
WIDTH = BITS // SEGMENTS


def sign_code(vector: str) -> Column:
    """The signs of up to 64 dimensions as a 64-bit code: bit i is set if
    dimension i is above 0. A null or longer vector has no code."""
    bits = F.transform(vector, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(F.coalesce(b, F.lit(0).cast("long"))))
    return F.when(F.size(vector).between(1, BITS), code)


def _segments(code: Column) -> Column:
    low = F.lit((1 << WIDTH) - 1).cast("long")
    return F.array(*(F.struct(F.lit(s).alias("segment"), F.shiftrightunsigned(code, s * WIDTH).bitwiseAND(low).alias("value")) for s in range(SEGMENTS)))


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``neighbour_id`` and ``distance`` (differing bits)
    of the ``k`` nearest rows of every query, itself left out.

    Both tables have ``id`` and ``code``. Of equal distances the smaller id
    comes first. Rows without id or code take no part; repeated rows count
    once; with fewer than ``k`` other rows all of them are returned.
    """
    ensure_rdd_checkpoint_dir(rows.sparkSession)
    best = Window.partitionBy("code").orderBy("id")
    codes = (
        rows.select("id", "code").dropna().distinct()
        .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
        .groupBy("code").agg(F.collect_list("id").alias("ids")).checkpoint()
    )
    held = codes.agg(F.sum(F.size("ids"))).first()[0] or 0
    index = codes.select("code", "ids", F.inline(_segments(F.col("code")))).checkpoint()
    asked = queries.select("id", "code").dropna().distinct()
    active = asked.select(F.col("code").alias("query")).distinct().checkpoint()
    nearest = Window.partitionBy("query").orderBy("distance", "id")
    found, results = None, []
    for radius in range(WIDTH + 1):
        # All values that differ from the query's own in as many bits as the radius.
        # As one literal they are parsed once, not for every row.
        flips = F.split(F.lit(",".join(str(m) for m in range(1 << WIDTH) if m.bit_count() == radius)), ",").cast("array<long>")
        own = active.select("query", F.inline(_segments(F.col("query"))))
        probes = own.select("query", "segment", "value", F.explode(flips).alias("flip")).select("query", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
        new = probes.join(index, ["segment", "value"]).select("query", "code", "ids").distinct()
        near = new.select("query", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"), F.explode("ids").alias("id"))
        near = near if found is None else near.unionByName(found)
        found = near.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).drop("rank").checkpoint()
        enough = min(k + 1, held)
        state = found.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("worst"))
        done = state.where((F.col("n") >= enough) & (F.col("worst") < SEGMENTS * (radius + 1))).select("query")
        if radius == WIDTH:
            done = active
        results.append(found.join(done, "query", "left_semi"))
        active = active.join(done, "query", "left_anti").checkpoint()
        found = found.join(active, "query", "left_semi")
        if active.isEmpty():
            break
    everything = results[0]
    for part in results[1:]:
        everything = everything.unionByName(part)
    answers = asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(everything, "query").where("id <> query_id")
    ranked = answers.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("neighbour_id"), "distance")
