"""The prefix tree of conversations: which ones begin with the same turns, and
how much text need not be processed again for that.

A node is a distinct sequence of first turns. Conversations are laid out by the
order of their turns over shards, so that those of one node stand side by side.
In a shard, a padded matrix of turn ids is sorted, and a node of depth d starts
at every row that differs from the one before in one of the first d columns.
Each figure of a node is then a plain sum or minimum over its rows. A node that
runs over the border of a shard is put together from its parts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.joins import checked_broadcast
from spendlens.session import ensure_rdd_checkpoint_dir

#: Turns that one shard holds in memory, about 30 bytes each.
SHARD_TURNS = 500_000

#: Columns of the matrix that are compared at a time; only conversations that
#: are longer take part in the next ones.
PANEL = 16

_PAD = -1
_NOTHING = hashlib.sha256().hexdigest()
_FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = (
    "shard int, node_shard int, depth long, conv_id long, parent_conv_id long, parent_shard int, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order: two hashes of role
    and text, and the length of the text in code points.

    A null ``turn`` comes first; turns of one number are ordered by role. A null
    role or text counts as empty. Rows without a ``conv_id`` are left out. One
    conversation has to fit into a task, at about 30 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    half = lambda *columns: F.shiftrightunsigned(F.xxhash64(*columns), 1)
    key = F.struct(half(role, text).alias("hi"), half(text, role, F.lit(1)).alias("lo"), F.length(text).alias("length"))
    rows = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), key.alias("key")).alias("at"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at"))["key"].alias("turns"))


def _shared(a: Column, b: Column) -> Column:
    """Length of the common beginning of two arrays."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


class _Shard:
    """The sorted conversations of one shard. ``before`` holds for each the
    number of turns that it shares with the one before, ``after`` with the next."""

    def __init__(self, rows: pa.Table, before: int, after: int):
        turns = rows["turns"].combine_chunks()
        offsets = turns.offsets.to_numpy()
        flat = turns.flatten()
        keys = np.stack([flat.field("hi").to_numpy(), flat.field("lo").to_numpy()])
        starts, lengths, ids = offsets[:-1] - offsets[0], np.diff(offsets), rows["conv_id"].to_numpy()

        def matrix(which: np.ndarray, base: int) -> np.ndarray:
            """Turn ids of the rows from turn ``base`` on, a column of the matrix
            in each pair of lines; shorter rows are padded."""
            width = min(PANEL, int(lengths[which].max()) - base)
            at = np.arange(base, base + width)[:, None]
            inside = at < lengths[which]
            cells = np.where(inside, starts[which] + at, 0)
            return np.where(inside[:, None], keys[:, cells].swapaxes(0, 1), _PAD).reshape(2 * width, -1)

        by_id = np.argsort(ids, kind="stable")
        panels = -(-lengths[by_id] // PANEL)
        by_panel = by_id[np.argsort(panels, kind="stable")]
        edges = np.searchsorted(np.sort(panels), np.arange(panels.max() + 2))
        order = by_id[:0]
        for panel in range(int(panels.max()), 0, -1):
            order = np.concatenate([by_panel[edges[panel] : edges[panel + 1]], order])
            order = order[np.lexsort(matrix(order, (panel - 1) * PANEL)[::-1])]
        order = np.concatenate([by_panel[: edges[1]], order])

        same = np.zeros(len(order), np.int64)
        left, base = np.flatnonzero(np.minimum(lengths[order[1:]], lengths[order[:-1]]) > 0) + 1, 0
        while len(left):
            both = matrix(np.concatenate([order[left], order[left - 1]]), base)
            changed = (both[:, : len(left)] != both[:, len(left) :]).reshape(-1, 2, len(left)).any(axis=1)
            started = np.logical_or.accumulate(changed, axis=0)
            same[left] += (~started).sum(axis=0)
            base += PANEL
            left = left[~started[-1] & (np.minimum(lengths[order[left]], lengths[order[left - 1]]) > base)]
        self.ids, self.lengths, self.starts = ids[order], lengths[order], starts[order]
        shortest = np.minimum(self.lengths[1:], self.lengths[:-1])
        self.before = np.concatenate([[before], np.minimum(same[1:], shortest)])
        self.after = np.append(self.before[1:], after)
        self.text = np.concatenate([[0], np.cumsum(flat.field("length").to_numpy(), dtype=np.int64)])

    def levels(self):
        """For each depth: the first row of every node and the figures of the
        nodes, as sums over their rows."""
        rows = np.arange(len(self.ids))
        leaf = self.after < self.lengths
        for depth in range(int(self.lengths.max()) + 1):
            rows = rows[self.lengths[rows] >= depth]
            before, length = self.before[rows], self.lengths[rows]
            first = before < depth
            first[0] = True
            heads = np.flatnonzero(first)
            # A row repeats the turns that it shares with the one before.
            upto = self.starts[rows] + np.maximum(before, max(depth, 1) - 1)
            repeated = self.text[upto] - self.text[self.starts[rows] + max(depth, 1) - 1]
            figures = {
                "n_convs": np.diff(np.append(heads, len(rows))),
                "n_children": np.add.reduceat(((length > depth) & (before <= depth)).astype(np.int64), heads),
                "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), heads),
                "saved_tokens": np.add.reduceat(repeated, heads),
            }
            ending = np.add.reduceat((length == depth).astype(np.int64), heads)
            yield depth, rows[heads], np.minimum.reduceat(self.ids[rows], heads), figures, ending


def _first_shards(shard: int, borders: dict[int, tuple[int, int]]) -> np.ndarray:
    """For each depth at which a node runs on from an earlier shard into this
    one: the shard in which it starts."""
    earlier = sorted((s for s in borders if s < shard), reverse=True)
    level = borders[shard][0]
    out = np.empty(level + 1, np.int64)
    for s in earlier:
        further = min(level, *borders[s])
        out[further + 1 : level + 1] = s
        level = further
        if level < 0:
            break
    return out


def _shard_nodes(rows: pa.Table, borders: dict[int, tuple[int, int]]):
    """The nodes of one shard. ``node_shard`` is set for those that other shards
    share, and ``parent_shard`` if that is so for the parent."""
    shard = rows["shard"][0].as_py()
    before = borders[shard][0]
    after = min(((s, b[0]) for s, b in borders.items() if s > shard), default=(0, -1))[1]
    begun = _first_shards(shard, borders)
    held = _Shard(rows, before, after)
    parents = None
    for depth, heads, smallest, figures, ending in held.levels():
        node_shard = np.full(len(heads), -1)
        if after >= depth and heads[-1] + figures["n_convs"][-1] == len(held.ids):
            node_shard[-1] = shard
        if before >= depth and heads[0] == 0:
            node_shard[0] = begun[depth]
        ends = [_NOTHING] * len(heads)
        for k in np.flatnonzero((ending > 0) | (node_shard >= 0)).tolist():
            ids = ",".join(map(str, held.ids[heads[k] : heads[k] + ending[k]].tolist()))
            ends[k] = ids if node_shard[k] >= 0 else hashlib.sha256(ids.encode()).hexdigest()
        if parents is None:
            parent, parent_shard = np.full(len(heads), -1), np.full(len(heads), -1)
            known = np.zeros(len(heads), bool)
        else:
            above = np.searchsorted(parents[0], heads, side="right") - 1
            parent, parent_shard = parents[1][above], parents[2][above]
            known = parent_shard < 0
        parents = heads, smallest, node_shard
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(heads), shard), pa.int32()),
            pa.array(node_shard, pa.int32(), mask=node_shard < 0),
            pa.array(np.full(len(heads), depth), pa.int64()),
            pa.array(smallest, pa.int64()),
            pa.array(parent, pa.int64(), mask=~known),
            pa.array(parent_shard, pa.int32(), mask=parent_shard < 0),
            *[pa.array(figures[name], pa.int64()) for name in _FIGURES],
            pa.array(ends, pa.string()),
        ], [field.split()[0] for field in _NODE.split(", ")])


def _ends_digests(parts: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each shared node, read in order of the
    shards, so that the ids of a node are never held together."""

    def digests(batches):
        node, running, sep = None, None, ""
        for batch in batches:
            out = []
            for key in zip(*(batch.column(c).to_pylist() for c in ("node_shard", "depth", "ends")), strict=True):
                if key[:2] != node:
                    if node:
                        out.append((*node, running.hexdigest()))
                    node, running, sep = key[:2], hashlib.sha256(), ""
                if key[2]:
                    running.update((sep + key[2]).encode())
                    sep = ","
            yield rows(out)
        if node:
            yield rows([(*node, running.hexdigest())])

    def rows(found):
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())], ["node_shard", "depth", "ends_sha256"])

    order = ["node_shard", "depth", "shard"]
    return parts.select(*order, "ends").repartition("node_shard", "depth").sortWithinPartitions(*order).mapInArrow(digests, "node_shard int, depth long, ends_sha256 string")


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every node of the prefix tree of ``sequences`` (see ``turn_sequences``).

    ``conv_id`` is the smallest conversation that begins with the ``depth`` turns
    of the node, ``parent_conv_id`` that of the node above (null for the root,
    which has no turns). ``n_convs`` counts such conversations, ``n_children`` the
    distinct next turns, ``n_leaves`` the nodes below or at this one that have no
    next turn. ``saved_tokens`` is what the node and all below it repeat: the
    code points of the last turn, once for every conversation but the first.
    ``ends_sha256`` is a checksum of the ids of the conversations that end here,
    in ascending order. No conversations give no nodes.
    """
    ensure_rdd_checkpoint_dir(sequences.sparkSession)
    stored = sequences.select("conv_id", "turns").checkpoint()
    turns = stored.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    # The id is part of the key, so that many copies of one conversation fill several shards.
    sharded = stored.repartitionByRange(turns // SHARD_TURNS + 1, "turns", "conv_id").withColumn("shard", F.spark_partition_id()).checkpoint()
    edges = sharded.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    # One row per shard: what it shares with the one before, and its first row with its last.
    last = F.lag("last").over(Window.orderBy("shard"))
    measured = edges.select("shard", F.when(last.isNotNull(), _shared(F.col("first"), last)).otherwise(-1).alias("border"), _shared(F.col("first"), F.col("last")).alias("inner"))
    borders = {r.shard: (r.border, r.inner) for r in measured.collect()}

    def nodes(batches):
        held = [b for b in batches if b.num_rows]
        if held:
            yield from _shard_nodes(pa.Table.from_batches(held), borders)

    found = sharded.mapInArrow(nodes, _NODE).checkpoint()
    parts = found.where("node_shard IS NOT NULL")
    whole = parts.groupBy("node_shard", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_shard").alias("parent_shard"), *[F.sum(c).alias(c) for c in _FIGURES])
    whole = whole.join(_ends_digests(parts), ["node_shard", "depth"]).checkpoint()
    above = whole.select(F.col("node_shard").alias("parent_shard"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    columns = ["depth", "conv_id", "parent_conv_id", "parent_shard", *_FIGURES, "ends_sha256"]
    own = found.where("node_shard IS NULL").withColumnRenamed("ends", "ends_sha256").select(columns)
    every = own.unionByName(whole.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    every = every.join(checked_broadcast(above), ["parent_shard", "depth"], "left")
    return every.select("conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *_FIGURES, "ends_sha256")
