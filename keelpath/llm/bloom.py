"""A Bloom filter of fixed size: tasks drop most rows that a later join would drop anyway."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS, PARTS = 1 << 26, 128


def collect_filter(keys: DataFrame) -> np.ndarray:
    """The filter (8 MB) of a column ``key`` of evenly spread 64-bit numbers.

    Tasks set the bits and put them together to ``PARTS`` pieces, which is all that leaves them.
    """
    bit = lambda shifted: F.pmod(shifted, F.lit(BITS))
    bits = keys.select(F.explode(F.array(bit(F.col("key")), bit(F.shiftrightunsigned("key", 32)))).alias("bit"))
    cells = bits.groupBy(F.floor(F.col("bit") / 8).alias("at")).agg(F.expr("bit_or(1 << cast(bit % 8 AS int))").alias("bits"))
    size = BITS // 8 // PARTS

    def piece(rows: pa.Table) -> pa.Table:
        at, out = rows["at"].to_numpy(), np.zeros(size, np.uint8)
        out[at % size] = rows["bits"]
        return pa.table({"part": [int(at[0]) // size], "bytes": [out.tobytes()]}, pa.schema([("part", pa.int64()), ("bytes", pa.binary())]))

    found = cells.groupBy(F.floor(F.col("at") / size)).applyInArrow(piece, "part long, bytes binary").toArrow()
    out = np.zeros((PARTS, size), np.uint8)
    for part, content in zip(*found.to_pydict().values()):
        out[part] = np.frombuffer(content, np.uint8)
    return out.reshape(-1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For unsigned 64-bit ``keys``, whether the filter may have been built from them."""
    out = np.ones(len(keys), bool)
    for shift in (0, 32):
        at = ((keys >> np.uint64(shift)) % np.uint64(BITS)).astype(np.int64)
        out &= (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
    return out
