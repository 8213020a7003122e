"""Count windows and time windows over an ordered feed.

Count windows are defined on a 1-based position ``rn`` in arrival order
(see ``ordering.global_row_number``).  With length ``L`` and slide ``S``,
window ``k`` (k >= 1) ends at row ``k*S`` and holds rows
``max(1, k*S-L+1) .. k*S``; a row belongs to windows ``ceil(rn/S)`` through
``floor((rn+L-1)/S)``.  A window is emitted once its last row exists.  Every
row is expanded to its windows and the windows are summed with an ordinary
grouped aggregation, so no window needs its neighbours.

Time windows use Spark's ``window`` (aligned to the Unix epoch, start
inclusive, end exclusive), which works the same in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window_range(rn, length: int, slide: int):
    lo = F.ceil(rn / F.lit(slide)).cast("long")
    hi = F.floor((rn + F.lit(length - 1)) / F.lit(slide)).cast("long")
    return lo, hi


def count_windows(numbered: DataFrame, value: str, length: int, slide: int,
                  rn: str = "rn") -> DataFrame:
    """Sum and row count of every complete count window: window_id, win_sum,
    row_count.  ``numbered`` carries a gap-free 1-based ``rn``."""
    lo, hi = _window_range(F.col(rn), length, slide)
    ids = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    exploded = numbered.select(F.col(rn), F.col(value), F.explode(ids).alias("window_id"))
    return (exploded.groupBy("window_id")
            .agg(F.sum(value).alias("win_sum"), F.count(F.lit(1)).alias("row_count"),
                 F.max(rn).alias("_last"))
            .where(F.col("_last") == F.col("window_id") * F.lit(slide))
            .drop("_last"))


def tumbling_count_windows(numbered: DataFrame, value: str, size: int,
                           rn: str = "rn") -> DataFrame:
    """Sum of each full window of ``size`` rows; a trailing partial window
    is not emitted: window_id, win_sum."""
    wid = (F.floor((F.col(rn) - 1) / F.lit(size)) + 1).cast("long")
    return (numbered.groupBy(wid.alias("window_id"))
            .agg(F.sum(value).alias("win_sum"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == size).drop("_n"))


def count_window_deltas(numbered: DataFrame, value: str, length: int, slide: int,
                        rn: str = "rn") -> DataFrame:
    """Net change of each emitted sliding count window against the one
    before it: window_id, win_sum, delta.

    A row adds its value at the first window holding it and takes it away at
    the window after its last, so summing these signed contributions per
    window gives the delta without comparing neighbouring windows (which
    would break across gaps)."""
    lo, hi = _window_range(F.col(rn), length, slide)
    signed = F.array(F.struct(lo.alias("window_id"), F.col(value).alias("d")),
                     F.struct((hi + 1).alias("window_id"), (-F.col(value)).alias("d")))
    contrib = (numbered.where(lo <= hi).select(F.explode(signed).alias("c"))
               .groupBy(F.col("c.window_id").alias("window_id"))
               .agg(F.sum("c.d").alias("delta")))
    sums = count_windows(numbered, value, length, slide, rn)
    return (sums.join(contrib, "window_id", "left")
            .select("window_id", "win_sum", F.coalesce("delta", F.lit(0)).cast("long").alias("delta")))


def time_windows(df: DataFrame, ts: str, value: str, duration: str,
                 slide: str | None = None) -> DataFrame:
    """Sum and row count per time window holding at least one row:
    window_start, window_end, win_sum, row_count."""
    w = F.window(ts, duration, slide) if slide else F.window(ts, duration)
    return (df.groupBy(w.alias("w"))
            .agg(F.sum(value).alias("win_sum"), F.count(F.lit(1)).alias("row_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "win_sum", "row_count"))


# --- what changes from one sliding time window to the next -----------------

def _window_starts(ts: str, length: int, slide: int) -> tuple[Column, Column]:
    """First and last start, in microseconds, of the windows that hold a row."""
    at = F.unix_micros(ts)
    last = at - F.pmod(at, F.lit(slide * 1_000_000))
    before = at - length * 1_000_000  # a window that starts here has just ended
    return before - F.pmod(before, F.lit(slide * 1_000_000)) + slide * 1_000_000, last


def window_changes(df: DataFrame, ts: str, length: int, slide: int) -> DataFrame:
    """``df`` with a row for each window that a row lies in or has just left:
    ``window_start``, and whether it ``entered`` or ``expired`` there.

    Windows take ``length`` seconds and start every ``slide`` seconds.  A row enters the
    first window that holds it, and expires in the one after the last."""
    first, last = _window_starts(ts, length, slide)
    starts = F.sequence(first, last + slide * 1_000_000, F.lit(slide * 1_000_000))
    return (df.withColumn("_first", first).withColumn("_last", last).where("_first <= _last")
            .withColumn("_start", F.explode(starts))
            .select(*df.columns, F.timestamp_micros("_start").alias("window_start"),
                    (F.col("_start") == F.col("_first")).alias("entered"), (F.col("_start") > F.col("_last")).alias("expired")))


def time_window_deltas(df: DataFrame, ts: str, value: str, length: int, slide: int) -> DataFrame:
    """Per sliding time window: number and sum of the rows that enter and expire, their
    difference ``delta``, and ``win_sum``.  A window that rows have only left has a row too,
    so all deltas up to a window add up to its sum."""
    total = lambda which: F.sum(F.when(which, F.col(value)).otherwise(0))
    entered, expired = F.col("entered"), F.col("expired")
    return (window_changes(df.select(ts, value), ts, length, slide).groupBy("window_start")
            .agg(F.count_if(entered).alias("entered_count"), total(entered).alias("entered_amt"),
                 F.count_if(expired).alias("expired_count"), total(expired).alias("expired_amt"),
                 total(~expired).alias("win_sum"))
            .select("window_start", "entered_count", "entered_amt", "expired_count", "expired_amt",
                    (F.col("entered_amt") - F.col("expired_amt")).alias("delta"), "win_sum"))
