"""Joins of line-item-sized frames with per-project dimensions.

A dimension here (budgets, billing status, cap requests, a ledger) grows
with the number of projects, not with billing volume. It is broadcast only
after its row count has been checked against a bound; above the bound the
join stays a shuffle join, where adaptive execution splits skewed
partitions. Broadcasting an unchecked side, or waiting for adaptive
execution to switch strategy after the large side has already been
shuffled, is what this avoids.

A dimension computed by aggregates or joins is first stored with
``checkpoint()`` in the session's shared checkpoint folder (``store=True``),
so counting it and joining it do not compute it twice, and a lost executor
cannot take it with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import ensure_rdd_checkpoint_dir

MAX_BROADCAST_ROWS = 2_000_000


def stored_dimension(dimension: DataFrame) -> DataFrame:
    """A checkpointed copy of a computed dimension, written once to the
    shared checkpoint folder."""
    ensure_rdd_checkpoint_dir(dimension.sparkSession)
    return dimension.checkpoint()


def checked_dimension(
    dimension: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, store: bool = False
) -> tuple[DataFrame, bool]:
    """The dimension ready for reuse, and whether it has at most ``max_rows``
    rows (counting stops after ``max_rows + 1``). ``store`` checkpoints a
    dimension computed by aggregates or joins first, so the count does not
    compute it a second time; a plain table read is counted as it is."""
    ready = stored_dimension(dimension) if store else dimension
    return ready, ready.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(dimension: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, store: bool = False) -> DataFrame:
    """``dimension`` marked for broadcast if it has at most ``max_rows`` rows."""
    ready, small = checked_dimension(dimension, max_rows, store)
    return F.broadcast(ready) if small else ready
