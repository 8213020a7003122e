"""The per-second cumulative revenue curve and views of it.

The curve has one point per second in which orders arrived: the grand total
of all orders up to the end of that second.  Orders are first summed per
second (map-side partial aggregation), then a running sum is taken per day
(at most 86,400 rows per day) and each day is offset by the total of earlier
days, so no single task ever sees the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.keys import SECOND_KEY_FORMAT, chart_value
from salesflow.operators.ordering import keyed_running_sum, prefix_sum_by_bucket


def running_total_curve(orders: DataFrame, ts_col: str = "received_at") -> DataFrame:
    """Curve points: x_time, ts, amt_sum."""
    per_second = (orders.groupBy(F.date_trunc("second", F.col(ts_col)).alias("ts"))
                  .agg(F.sum("amt").alias("_amt"))
                  .withColumn("_day", F.to_date("ts")))
    curve = prefix_sum_by_bucket(per_second, "_day", "ts", "_amt", "amt_sum")
    return curve.select(F.date_format("ts", SECOND_KEY_FORMAT).alias("x_time"), "ts", "amt_sum")


def series_peak(curve: DataFrame) -> DataFrame:
    """Per UTC day: the highest point and its x_time, earliest on a tie."""
    # max over (amt_sum, -epoch seconds) picks the earliest x_time among ties
    best = F.max(F.struct(F.col("amt_sum"), (-F.unix_seconds("ts")).alias("_neg"),
                          F.col("x_time")))
    return (curve.groupBy(F.to_date("ts").alias("day")).agg(best.alias("_p"))
            .select("day", F.col("_p.amt_sum").alias("peak_amt"),
                    F.col("_p.x_time").alias("peak_time")))


def curve_day_summary(curve: DataFrame) -> DataFrame:
    """Per UTC day: closing total, revenue added that day, peak and points."""
    best = F.max(F.struct(F.col("amt_sum"), (-F.unix_seconds("ts")).alias("_neg"),
                          F.col("x_time")))
    per_day = (curve.groupBy(F.to_date("ts").alias("day"))
               .agg(F.max(F.struct("ts", "amt_sum")).alias("_close"), best.alias("_p"),
                    F.count(F.lit(1)).alias("points")))
    # one row per day: a small table, so a plain ordered window is fine
    prev = Window.orderBy("day")
    return per_day.select(
        "day", F.col("_close.amt_sum").alias("close_amt"),
        (F.col("_close.amt_sum") - F.coalesce(F.lag("_close.amt_sum").over(prev), F.lit(0)))
        .alias("day_amt"),
        F.col("_p.amt_sum").alias("peak_amt"), F.col("_p.x_time").alias("peak_time"),
        "points")


def chart_points(curve: DataFrame) -> DataFrame:
    """Chart form of each point: value in ten-thousands, clock label, hour."""
    return curve.select("x_time", chart_value(F.col("amt_sum")).alias("chart_value"),
                        F.substring("x_time", 10, 8).alias("label"),
                        F.substring("x_time", 10, 2).alias("hour"))


def day_grid(spark, curve: DataFrame, day: str) -> DataFrame:
    """One slot per second of ``day`` (UTC), with the curve value at exactly
    that second or null; values are not carried forward."""
    slots = (spark.range(0, 86400).select(F.col("id").cast("int").alias("slot"))
             .withColumn("ts", F.timestamp_seconds(
                 F.unix_seconds(F.to_timestamp(F.lit(day))) + F.col("slot"))))
    day_points = curve.where(F.to_date("ts") == F.lit(day).cast("date")).select("ts", "amt_sum")
    return (slots.join(day_points, "ts", "left")
            .select("slot", F.date_format("ts", SECOND_KEY_FORMAT).alias("x_time"), "amt_sum"))


def points_as_of(orders: DataFrame, polls: DataFrame, batch_range: tuple) -> DataFrame:
    """request_id, point_amt: revenue up to the end of each poll's lagged second
    from batches up to its committed one, if any of them has an order in it.

    The batches up to any one are a union of dyadic blocks, one per set bit of
    their number.  Every block has its own running total over seconds, and a
    poll adds up those of its blocks; all blocks so used have even numbers.
    """
    low, high = batch_range if batch_range[0] is not None else (0, 0)
    sums = (orders.groupBy("batch_id", F.date_trunc("second", "received_at").alias("_lagged"))
            .agg(F.sum("amt").alias("_amt")))
    opened = sums.groupBy("_lagged").agg(F.min("batch_id").alias("_first"))
    asked = polls.join(opened, "_lagged").where("_first <= committed_batch")

    def blocks(position: Column, odd: int) -> Column:
        numbers = [F.shiftright(position, level) for level in range((high - low + 1).bit_length())]
        return F.explode(F.array_compact(F.array(*[
            F.when(n.bitwiseAND(F.lit(1)) == odd, F.struct(F.lit(level).alias("level"), (n - odd).alias("block")))
            for level, n in enumerate(numbers)]))).alias("_b")

    facts = (sums.select(blocks(F.col("batch_id") - low, 0), "_lagged", "_amt")
             .groupBy("_b.level", "_b.block", "_lagged").agg(F.sum("_amt").alias("_amt")))
    probes = (asked.select(blocks(F.col("committed_batch") - low + 1, 1), "_lagged", "request_id")
              .select("_b.level", "_b.block", "_lagged", "request_id"))
    # within a second, sums come before polls: their request_id is null
    summed = keyed_running_sum(facts.unionByName(probes, allowMissingColumns=True), ["level", "block"],
                               ["_lagged", "request_id", "level", "block"], "_amt", "_upto")
    return summed.where("request_id is not null").groupBy("request_id").agg(F.sum("_upto").alias("point_amt"))
