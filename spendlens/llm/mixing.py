"""A mix of sources at target weights, by dependent rounding.

Every document of a source should be taken the same, usually fractional,
number of times. The whole part is taken as it is. The fractions are paired:
one of the two gives mass to the other until one is 0 or 1, with chances that
keep both expectations, so the number taken hardly strays from its target.
Each group of documents leaves at most one fraction, and the fractions left
meet again in a tree of ever fewer groups until one remains for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import checked_broadcast
from spendlens.session import ensure_rdd_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 128
_NEAR = 1e-9


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def document_key(seed: int = 17) -> Column:
    """What tells documents apart in the mix: a hash of id and text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source``, ``documents``, ``source_size`` and ``target``, a row per source.

    Sources in code point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size. No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    # Windows over one row per source.
    order = Window.orderBy(F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source"))
    upto, before = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(upto), F.lit(0))) / F.sum("_weight").over(before)
    return (
        sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).cast("double"))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_level", level)
        .withColumn("target", F.least("_limit", F.col("_weight") * F.max("_level").over(everything)))
        .select("source", "documents", "source_size", "target")
    )


def _chance(seed: int, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _round(groups: DataFrame, seed: int) -> DataFrame:
    """Pair the fractions of each group in order of size. ``done`` gets the
    documents that are decided, ``held`` the one that keeps a fraction."""
    item = "struct<size:bigint,tie:bigint,doc_id:{0},copies:int,p:double>".format(groups.schema["items"].dataType.elementType["doc_id"].dataType.simpleString())

    def pair(state: Column, new: Column) -> Column:
        held = state["held"]
        total = held["p"] + new["p"]
        u = _chance(seed, held["tie"], new["tie"], held["size"])
        over = total >= 1 - _NEAR
        held_wins = u < F.when(over, (1 - new["p"]) / (2 - total)).otherwise(held["p"] / total)
        # Over 1, the winner is taken and the other keeps the rest; else the loser is left out.
        decided = F.when(over == held_wins, held).otherwise(new)
        other = F.when(over == held_wins, new).otherwise(held)
        settled = decided.withField("copies", decided["copies"] + over.cast("int")).withField("p", F.lit(0.0))
        rest = other.withField("p", F.when(over, F.greatest(total - 1, F.lit(0.0))).otherwise(total))
        next_state = F.struct(F.array_append(state["done"], settled).alias("done"), rest.alias("held"))
        # A fraction that has come down to 0 or up to 1 is settled by the next pair in the same way.
        return F.when(total <= _NEAR, F.struct(F.array_append(state["done"], held).alias("done"), new.alias("held"))).otherwise(next_state)

    start = F.struct(F.array().cast(f"array<{item}>").alias("done"), F.col("items")[0].alias("held"))
    return groups.withColumn("r", F.aggregate(F.slice("items", 2, F.size("items")), start, pair)).select("source", "salt", "r.done", "r.held")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (its source's), ``copies`` to take and
    ``taken`` (words taken, repeats counted).

    The sum of ``taken`` over a source comes near its target, and no document
    is taken more than ``most`` times, rounded up. Choices depend on hashes of
    ids and texts, so reruns agree. Null texts have size 0; a null source is a
    source of its own.
    """
    ensure_rdd_checkpoint_dir(documents.sparkSession)
    sized = documents.select("doc_id", "source", word_count().alias("size"), document_key(seed).alias("tie")).checkpoint()
    targets = source_targets(sized, weights, share, most).checkpoint()
    largest = targets.agg(F.max("documents")).first()[0] or 0
    exact = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    few = checked_broadcast(targets.select(F.col("source").alias("_source"), "documents", exact.alias("_exact")))
    whole = F.floor(F.col("_exact") + _NEAR)
    items = sized.join(few, F.col("source").eqNullSafe(F.col("_source"))).select(
        "source",
        F.pmod("tie", F.ceil(F.col("documents") / GROUP)).alias("salt"),
        F.struct("size", "tie", "doc_id", whole.cast("int").alias("copies"), F.greatest(F.col("_exact") - whole, F.lit(0.0)).alias("p")).alias("item"),
    )
    decided, groups = [], largest / GROUP
    while True:
        ordered = F.reverse(F.array_sort(F.collect_list("item"))).alias("items")
        rounded = _round(items.groupBy("source", "salt").agg(ordered), seed + len(decided)).checkpoint()
        decided.append(rounded.select("source", F.explode("done").alias("item")))
        items = rounded.select("source", F.floor(F.col("salt") / GROUP).alias("salt"), F.col("held").alias("item"))
        if groups <= 1:
            break
        groups /= GROUP
    last = F.col("item").withField("copies", F.col("item.copies") + (_chance(seed, F.col("item.tie")) < F.col("item.p")).cast("int"))
    everything = items.select("source", last.alias("item"))
    for part in decided:
        everything = everything.unionByName(part)
    back = checked_broadcast(targets.select(F.col("source").alias("_source"), "source_size", "target"))
    return everything.select("source", "item.*").join(back, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "tie"
    )
