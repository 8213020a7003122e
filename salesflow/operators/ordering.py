"""Global order without a single-partition window.

``Window.orderBy(...)`` with no partition key moves every row to one task.
These helpers number rows and build running sums over a total order while
keeping the work spread out:

1. range-partition the rows on the full order key (balanced by sampling, so a
   hot key value cannot overload one task as long as the order key is a total
   order), sort within each partition and take each row's local position;
2. cut lineage with a reliable checkpoint so both passes see the same
   partition assignment;
3. count rows (or sum values) per partition -- one small row per partition --
   and turn the counts into offsets on the driver, bounded by the number of
   partitions, not by the data;
4. add the offset of a row's partition to its local position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_cols(order_cols):
    return [c if isinstance(c, Column) else F.col(c) for c in order_cols]


def range_chunks(df: DataFrame, order_cols: list, num_chunks: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``order_cols`` and add ``_chunk`` (partition
    index, increasing with the order) and ``_local`` (0-based position inside
    the chunk).  The result is checkpointed so its chunks are stable."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _sort_cols(order_cols)
    ranged = (df.repartitionByRange(num_chunks, *cols) if num_chunks
              else df.repartitionByRange(*cols))
    mid = F.monotonically_increasing_id()
    ranged = (ranged.sortWithinPartitions(*cols)
              .withColumn("_mid", mid)
              .withColumn("_chunk", F.shiftright(F.col("_mid"), _LOCAL_BITS).cast("int"))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_chunk").cast("long"), _LOCAL_BITS))
              .drop("_mid"))
    return ranged.checkpoint(eager=True)


def _offsets_column(chunk_totals: list[tuple[int, int]], chunk_col: str = "_chunk") -> Column:
    """Exclusive prefix sums of per-chunk totals as an array lookup."""
    if not chunk_totals:
        return F.lit(0).cast("long")
    size = max(c for c, _ in chunk_totals) + 1
    totals = [0] * size
    for c, n in chunk_totals:
        totals[c] = n
    offsets, run = [], 0
    for n in totals:
        offsets.append(run)
        run += n
    arr = F.array(*[F.lit(o).cast("long") for o in offsets])
    return F.element_at(arr, F.col(chunk_col) + 1)


def global_row_number(df: DataFrame, order_cols: list, name: str = "rn",
                      num_chunks: int | None = None, keep_chunk: bool = False) -> DataFrame:
    """Add a 1-based row number following ``order_cols``, which must be a
    total order (ties would be numbered arbitrarily)."""
    return numbered_rows(df, order_cols, name, num_chunks, keep_chunk)[0]


def numbered_rows(df: DataFrame, order_cols: list, name: str = "rn",
                  num_chunks: int | None = None,
                  keep_chunk: bool = False) -> tuple[DataFrame, int]:
    """``global_row_number`` plus the total number of rows."""
    chunks = range_chunks(df, order_cols, num_chunks)
    counts = [(r[0], r[1]) for r in chunks.groupBy("_chunk").count().collect()]
    out = chunks.withColumn(name, _offsets_column(counts) + F.col("_local") + 1).drop("_local")
    total = sum(n for _, n in counts)
    return (out if keep_chunk else out.drop("_chunk")), total


def keyed_running_sum(df: DataFrame, keys: list[str], order_cols: list, value: str,
                      name: str = "running_total", num_chunks: int | None = None) -> DataFrame:
    """Running sum of ``value`` per key along a total order, skew-safe.

    Rows are cut into balanced range chunks of the global order.  Inside a
    (key, chunk) group the running sum is an ordinary window; a hot key is
    spread over many chunks, so no task holds more than one chunk of it.
    The sums of earlier chunks of the same key come from a small table of
    per-(key, chunk) totals, prefix-summed per key and joined back.  Keys
    are packed into one struct so that a null key value forms its own group
    and still matches in the join.
    """
    if not keys:
        raise ValueError("keyed_running_sum needs at least one key")
    chunks = range_chunks(df.withColumn("_key", F.struct(*keys)), order_cols, num_chunks)
    cols = _sort_cols(order_cols)
    inner = Window.partitionBy("_key", "_chunk").orderBy(*cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = chunks.withColumn("_within", F.sum(value).over(inner))
    totals = chunks.groupBy("_key", "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = totals.select("_key", "_chunk", F.sum("_chunk_sum").over(before).alias("_carry"))
    # either part is null where it has no value to add, as in a chunk that begins with nulls
    return (within.join(carried, ["_key", "_chunk"], "inner")
            .withColumn(name, F.coalesce(F.col("_carry") + F.col("_within"), "_carry", "_within"))
            .drop("_carry", "_within", "_chunk", "_local", "_key"))


def prefix_sum_by_bucket(df: DataFrame, bucket: str, order_col: str, value: str,
                         name: str) -> DataFrame:
    """Cumulative sum of ``value`` along ``order_col`` across buckets.

    Meant for already-aggregated series with a bounded bucket size, such as
    one row per second bucketed by day (at most 86,400 rows a bucket): a
    running window per bucket, plus the running total of earlier buckets.
    The bucket totals are read off the same windowed frame, so both branches
    share one shuffle and the input is computed once; the table of bucket
    totals has one row per bucket and is broadcast back.
    """
    inner = Window.partitionBy(bucket).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(bucket)
    within = (df.withColumn("_within", F.sum(value).over(inner))
              .withColumn("_bucket_total", F.sum(value).over(whole)))
    totals = within.groupBy(bucket).agg(F.max("_bucket_total").alias("_b"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(bucket, F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_carry"))
    return (within.join(F.broadcast(carried), bucket, "inner")
            .withColumn(name, F.col("_carry") + F.col("_within"))
            .drop("_carry", "_within", "_bucket_total"))
