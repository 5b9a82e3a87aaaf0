"""Per-vessel neighbours (previous fix, last fix) computed without one task per vessel.

A track is one vessel's fixes in track order.  ``lag``/``lead`` over
``Window.partitionBy(vessel)`` would send a vessel's whole history to a single task, and a
busy ferry alone can hold a tenth of all rows.  Instead the track is cut into time chunks:

1. ``lag``/``lead`` run over ``Window.partitionBy(vessel, chunk)``, so a vessel spreads
   over as many tasks as it has chunks;
2. each chunk's last row is the row the window finds without a successor;
3. a window over that small chunk table (one row per vessel and chunk) finds the previous
   chunk's last row and whether a chunk is the vessel's last;
4. the chunk table is joined back on (vessel, chunk); the large side keeps its
   partitioning, only the chunk table moves.

The first row of a chunk takes the previous chunk's last row as its predecessor, which is
the exact predecessor in the whole track because chunks are disjoint time ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Track order: by time, then by the remaining position fields so that ties are broken the
# same way in every run.  Rows equal in all of these are interchangeable.
TRACK_ORDER: tuple[str, ...] = ("ts", "lat", "lon", "sog", "cog", "name")

PREV = "_prev"
IS_LAST = "_is_last"
NEXT_CHUNK = "_next_chunk"
_CHUNK = "_chunk"
_PREV_IN = "_prev_in_chunk"
_HAS_NEXT = "_has_next_in_chunk"


def order_columns(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def chunk_id(ts: Column, chunk_s: int) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(chunk_s))


def with_neighbours(
    df: DataFrame,
    key: str | Sequence[str] = "mmsi",
    order: Sequence[str] = TRACK_ORDER,
    carry: Sequence[str] = ("ts", "lat", "lon", "sog", "cog"),
    chunk_s: int = 3600,
    previous: bool = True,
    last: bool = False,
    time_col: str = "ts",
) -> DataFrame:
    """Attach ``_prev`` (struct of ``carry`` of the previous row in track order, NULL on a
    track's first row) and/or ``_is_last`` (true on exactly one row per track) with
    ``_next_chunk`` (the number of the next row's time chunk, NULL on a track's last row).

    ``order`` must start with ``time_col``, which must not be NULL."""
    if not order or order[0] != time_col:
        raise ValueError("track order must start with the time column")
    if not previous and not last:
        return df
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_columns(order))
    staged = df.withColumn(_CHUNK, chunk_id(F.col(time_col), chunk_s))
    if previous:
        staged = staged.withColumn(_PREV_IN, F.lag(F.struct(*[F.col(c) for c in carry])).over(w))
    staged = staged.withColumn(_HAS_NEXT, F.lead(F.lit(1)).over(w).isNotNull())

    # A chunk's tail is its row without a successor, read off the window output, so the
    # input is not computed a second time for it.
    cw = Window.partitionBy(*keys).orderBy(_CHUNK)
    chunks = staged.filter(~F.col(_HAS_NEXT)).select(
        *keys, _CHUNK, F.struct(*[F.col(c) for c in carry]).alias("_tail")
    )
    chunk_cols = [*[F.col(k) for k in keys], F.col(_CHUNK)]
    if previous:
        chunk_cols.append(F.lag(F.col("_tail")).over(cw).alias("_prev_chunk_tail"))
    if last:
        chunk_cols.append(F.lead(F.col(_CHUNK)).over(cw).alias("_later_chunk"))
    chunks = chunks.select(*chunk_cols)

    joined = staged.join(chunks, [*keys, _CHUNK], "inner")
    if previous:
        joined = joined.withColumn(PREV, F.coalesce(F.col(_PREV_IN), F.col("_prev_chunk_tail")))
    if last:
        joined = joined.withColumn(NEXT_CHUNK, F.when(F.col(_HAS_NEXT), F.col(_CHUNK)).otherwise(F.col("_later_chunk")))
        joined = joined.withColumn(IS_LAST, F.col(NEXT_CHUNK).isNull())
    return joined.drop(_CHUNK, _PREV_IN, _HAS_NEXT, "_prev_chunk_tail", "_later_chunk")


def with_running_sum(
    df: DataFrame,
    value: Column,
    out: str,
    key: str | Sequence[str] = "mmsi",
    order: Sequence[str] = TRACK_ORDER,
    chunk_s: int = 3600,
    time_col: str = "ts",
) -> DataFrame:
    """Add ``out``, the running sum of ``value`` over each track in track order, current
    row included.

    A parallel prefix sum: running sums inside each (track, chunk), plus the total of all
    earlier chunks of the track, taken from the small chunk table."""
    if not order or order[0] != time_col:
        raise ValueError("track order must start with the time column")
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys, _CHUNK).orderBy(*order_columns(order)).rowsBetween(Window.unboundedPreceding, 0)
    staged = df.withColumn(_CHUNK, chunk_id(F.col(time_col), chunk_s)).withColumn("_v", value)
    staged = staged.withColumn("_in_chunk", F.sum("_v").over(w))
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = staged.groupBy(*keys, _CHUNK).agg(F.sum("_v").alias("_chunk_total"))
    chunks = chunks.select(*keys, _CHUNK, F.coalesce(F.sum("_chunk_total").over(before), F.lit(0)).alias("_offset"))
    return (
        staged.join(chunks, [*keys, _CHUNK], "inner")
        .withColumn(out, F.col("_offset") + F.col("_in_chunk"))
        .drop(_CHUNK, "_v", "_in_chunk", "_offset")
    )
