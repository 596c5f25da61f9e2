"""Row positions without a global window.

A window with no ``partitionBy`` runs in one task. These helpers number rows
across a whole frame, or within a key that may hold a large share of all rows,
using only bounded per-task work:

* ``ordered_positions`` range-partitions the frame, numbers rows inside each
  partition and adds the sizes of the partitions before it. The table of
  partition sizes has one row per partition, so broadcasting it is safe.
* ``key_positions`` numbers rows within a key by splitting each key's series
  into time chunks: chunk sizes are counted (with map-side combining), their
  running totals per key give each chunk's offset, and rows are numbered
  within their chunk.
* ``time_blocks`` cuts only very long series, at times that are read from the
  sizes of their chunks, so the rows themselves need no numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def ordered_positions(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based consecutive positions of the rows in ``order``.

    Ties in ``order`` get distinct positions in an unspecified order, so callers
    pass a unique ordering. The range-partitioned, numbered frame is
    checkpointed once so that the partition sizes and the row numbers come from
    the same evaluation.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = _cols(order)
    numbered = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = materialize(numbered)
    numbered = (numbered
                .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def chunk_of(ts: Column, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def key_positions(df: DataFrame, key: str | Sequence[str], time_col: str, tiebreak: Sequence[str],
                  name: str = "series_pos", chunk_seconds: int = 3600) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``key`` ordered by
    (``time_col``, *``tiebreak``).

    No task holds more than one key's rows of one ``chunk_seconds`` interval,
    so a key carrying a large share of the data is still spread over many tasks.
    """
    keys = [key] if isinstance(key, str) else list(key)
    with_chunk = df.withColumn("_chunk", chunk_of(F.col(time_col), chunk_seconds))
    sizes = with_chunk.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_chunk",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(F.col(time_col), *_cols(tiebreak))
    return (with_chunk.join(offsets, [*keys, "_chunk"])
            .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long"))
            .drop("_chunk", "_offset"))


def with_history_blocks(df: DataFrame, key: str, pos_col: str, history: int,
                        block_rows: int = 65536) -> DataFrame:
    """Split each key's series into blocks of ``block_rows`` positions and copy
    the last ``history`` rows of every block into the next one as context.

    Adds ``_block`` and ``_context`` (true for the copies). A row-frame window
    over ``partitionBy(key, "_block").orderBy(pos_col)`` reaching back at most
    ``history`` rows then sees the same rows as one over the whole series;
    callers drop the ``_context`` rows afterwards.
    """
    if history >= block_rows:
        raise ValueError("history must be shorter than a block")
    at = F.col(pos_col) - 1
    copies = F.when(at % block_rows >= block_rows - history, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (df.select("*", F.explode(copies).alias("_context"))
            .withColumn("_block", F.floor(at / block_rows).cast("long") + F.col("_context").cast("long")))


def time_blocks(df: DataFrame, key: str, time_col: str, history: int, ahead_seconds: int,
                block_rows: int = 65536, chunk_seconds: int = 21_600) -> DataFrame:
    """Split the series of keys with over ``block_rows`` rows into blocks of whole time chunks.

    Adds ``_block`` and ``_context``: true for rows copied from other blocks, so
    that each block also has at least the ``history`` distinct rows before it and
    all rows up to ``ahead_seconds`` after it. A shorter series is one block.
    Repeated copies of a row may still be in ``df``; they don't count as history.
    """
    parts = 64
    at = F.floor(F.pmod(F.unix_seconds(time_col), F.lit(chunk_seconds)) * parts / chunk_seconds).cast("int")
    seen = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), at)))
    chunks = (df.groupBy(key, chunk_of(F.col(time_col), chunk_seconds).alias("_chunk"))
              .agg(F.count(F.lit(1)).alias("_size"), seen.cast("long").alias("_seen")))
    series, upto = Window.partitionBy(key), Window.partitionBy(key).orderBy("_chunk")
    chunks = (chunks.withColumn("_all", F.sum("_size").over(series)).where(F.col("_all") > block_rows)
              .withColumn("_own", F.floor((F.sum("_size").over(upto) - F.col("_size")) / block_rows))
              .withColumn("_through", F.sum("_seen").over(upto)))
    later = series.orderBy("_through").rangeBetween(0, history + parts)
    earlier = upto.rangeBetween(-(ahead_seconds // chunk_seconds + 1), 0)
    blocks = F.array_union(F.collect_set("_own").over(later), F.collect_set("_own").over(earlier))
    # Only very long series have rows here, so this table is small beside the data.
    long_series = materialize(chunks.select(key, "_chunk", "_own", blocks.alias("_blocks")))
    only = F.array(F.lit(0).cast("long"))
    return (df.withColumn("_chunk", chunk_of(F.col(time_col), chunk_seconds))
            .join(long_series, [key, "_chunk"], "left")
            .withColumn("_block", F.explode(F.coalesce("_blocks", only)))
            .withColumn("_context", F.col("_block") != F.coalesce("_own", F.lit(0)))
            .drop("_chunk", "_own", "_blocks"))


def running_total(df: DataFrame, order: Sequence[str | Column], weight_col: str, name: str,
                  block_rows: int = 65536) -> DataFrame:
    """Add ``name``: the sum of ``weight_col`` over all rows before each row in
    ``order`` (exclusive running total), without a global window.

    Rows are numbered with ``ordered_positions`` and cut into blocks of
    ``block_rows``; totals run within each block, and the block sums (one row
    per block) give each block's starting offset.
    """
    ranked = ordered_positions(df, order, "_rank").withColumn(
        "_blk", F.floor(F.col("_rank") / block_rows).cast("long"))
    within = Window.partitionBy("_blk").orderBy("_rank").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("_blk").agg(F.sum(weight_col).alias("_blk_sum"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_blk", F.coalesce(F.sum("_blk_sum").over(before), F.lit(0)).alias("_blk_start"))
    return (ranked.join(starts, "_blk")
            .withColumn(name, (F.col("_blk_start")
                               + F.coalesce(F.sum(weight_col).over(within), F.lit(0))).cast("long"))
            .drop("_rank", "_blk", "_blk_start"))
