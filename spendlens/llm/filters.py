"""A filter of fixed size that spares rows a shuffle before a selective join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 16 MB at every size of the input.
BITS = 1 << 27


def _bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(BITS))


def may_hold(rows: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among the wanted ones, and all other rows.
    The first holds every wanted row, and few others while there are far fewer
    keys than bits; the join that follows decides."""
    bit = wanted.select(_bit(wanted_key).alias("bit"))
    words = bit.groupBy(F.floor(F.col("bit") / 8).alias("place")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1), (F.col("bit") % 8).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(BITS // 8, np.uint8)
    table[words["place"].to_numpy()] = words["bits"].to_numpy()
    known = rows.sparkSession.sparkContext.broadcast(table)

    def select(held: int) -> DataFrame:
        def passing(batches):
            for batch in batches:
                bit = batch.column("_bit").to_numpy()
                found = (known.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
                yield batch.drop_columns(["_bit"]).filter(pa.array(found == held))

        return rows.withColumn("_bit", _bit(key)).mapInArrow(passing, rows.schema)

    return select(1), select(0)
