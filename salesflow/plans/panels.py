"""Further panels of the sales dashboard, and reports for those who run it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.text import SIGNED_DIGITS, split_keep_empty, strict_bigint
from salesflow.operators.deliveries import committed_orders, latest_attempts, pick_copy
from salesflow.operators.ordering import keyed_running_sum
from salesflow.operators.ranking import top_k
from salesflow.session import ensure_checkpoint_dir
from salesflow.sources.tables import read_table

PROVINCES = 100  # 'P' and two digits
BROADCAST_BANDS = 100_000  # of 56 bytes
MESSAGE = ["batch_id", "topic_partition", "msg_offset"]


def province_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces by revenue, from the regional producer's ``amount<TAB>province<TAB>user``
    messages in the order feed."""
    fields = split_keep_empty(F.col("value"), "\t")
    rows = latest_attempts(read_table(spark, data_dir, "order_msgs")).where(F.size(fields) == 3).select(
        *MESSAGE, "received_at", "value", strict_bigint(fields[0], SIGNED_DIGITS).alias("amt"),
        fields[1].alias("province"), fields[2].alias("buyer"))
    orders = pick_copy(rows.where(F.col("amt").isNotNull() & F.col("province").rlike(r"\AP[0-9]{2}\z") & (F.col("buyer") != "")),
                       MESSAGE, ["received_at", "value", "amt", "province", "buyer"])
    per_buyer = orders.groupBy("province", "buyer").agg(F.sum("amt").alias("amt"), F.count(F.lit(1)).alias("orders"))
    totals = per_buyer.groupBy("province").agg(
        F.sum("amt").alias("amt_sum"), F.sum("orders").alias("order_count"), F.count(F.lit(1)).alias("buyers"))
    return top_k(totals, [F.col("amt_sum").desc(), F.col("province").asc()], PROVINCES).select(
        "rank", "province", "amt_sum", "order_count", "buyers")


def _timed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return committed_orders(read_table(spark, data_dir, "order_msgs"), "produced_at")


def sales_trend_panel(spark: SparkSession, data_dir: str, interval: str = "5 minutes") -> DataFrame:
    """Revenue per five minutes of order time, and the part of it that arrived after the
    interval had ended.  An order without a producer's time has that of its arrival."""
    orders = _timed_orders(spark, data_dir).select(
        F.window(F.coalesce("produced_at", "received_at"), interval).alias("_w"), "received_at", "amt")
    late = F.when(F.col("received_at") >= F.col("_w.end"), F.col("amt")).otherwise(0)
    return orders.groupBy(F.col("_w.start").alias("interval_start")).agg(
        F.sum("amt").alias("amt_sum"), F.count(F.lit(1)).alias("order_count"), F.sum(late).alias("late_amt"))


def feed_latency_report(spark: SparkSession, data_dir: str, lag_us: int = 2_000_000) -> DataFrame:
    """How long orders take from the producer to the dashboard, per topic partition and
    hour, and how many take longer than the lag with which the dashboard reads its curve.

    Percentiles are exact.  Delays are first counted in bands two percent wide; only those
    in the bands that hold a percentile are put in order.  Their running counts are split
    over tasks, so an hour with much of the feed is no single task's work."""
    group = ["topic_partition", "hour"]
    delay = F.unix_micros("received_at") - F.unix_micros("produced_at")
    ensure_checkpoint_dir(spark)
    delays = (_timed_orders(spark, data_dir).where(F.col("produced_at").isNotNull())
              .select("topic_partition", F.date_trunc("hour", "received_at").alias("hour"), delay.alias("delay")).checkpoint())
    band = (F.signum("delay") * F.floor(F.log1p(F.abs("delay")) * 50)).cast("int")  # grows with the delay
    bands = delays.groupBy(*group, band.alias("band")).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > lag_us).alias("late"))
    whole = Window.partitionBy(*group)
    bands = bands.select("*", F.sum("n").over(whole.orderBy("band")).alias("upto"), F.sum("n").over(whole).alias("order_count"),
                         F.sum("late").over(whole).alias("late_count"))
    reaches = lambda percent: F.col("upto") * 100 >= F.col("order_count") * percent
    holds = lambda percent: reaches(percent) & ((F.col("upto") - F.col("n")) * 100 < F.col("order_count") * percent)
    wanted = bands.where(holds(50) | holds(95) | holds(99)).select(
        *group, "band", "order_count", "late_count", (F.col("upto") - F.col("n")).alias("before")).checkpoint()
    if wanted.count() <= BROADCAST_BANDS:  # most delays are then dropped where they are read
        wanted = F.broadcast(wanted)
    near = delays.withColumn("band", band).join(wanted, [*group, "band"])
    counts = near.groupBy(*group, "band", "order_count", "late_count", "before", "delay").agg(F.count(F.lit(1)).alias("n"))
    ranked = keyed_running_sum(counts, [*group, "band"], [*group, "delay"], "n", "upto").withColumn("upto", F.col("before") + F.col("upto"))
    percentile = lambda percent: F.min(F.when(reaches(percent), F.col("delay"))).alias(f"p{percent}_us")
    return (ranked.groupBy(*group, "order_count", "late_count").agg(percentile(50), percentile(95), percentile(99))
            .select(*group, "order_count", "p50_us", "p95_us", "p99_us", "late_count"))


def day_close_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's closing revenue as foreseen at every full hour: revenue so far, scaled by
    how much of their revenue all earlier days had made by that hour.  Null while they
    had made none."""
    orders = committed_orders(read_table(spark, data_dir, "order_msgs"))
    hours = orders.groupBy(F.to_date("received_at").alias("day"), F.hour("received_at").alias("h")).agg(F.sum("amt").alias("amt"))
    marks = hours.groupBy("day").agg(F.sum("amt").alias("close_amt"), *[
        F.sum(F.when(F.col("h") < hour, F.col("amt")).otherwise(0)).alias(f"_{hour}") for hour in range(1, 24)])
    rows = marks.select("day", "close_amt", F.explode(F.array(*[
        F.struct(F.lit(hour).alias("hour"), F.col(f"_{hour}").alias("so_far_amt")) for hour in range(1, 24)])).alias("_m"))
    earlier = Window.partitionBy("hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    rows = rows.select("day", "_m.*", "close_amt").select(
        "*", F.sum("close_amt").over(earlier).alias("_whole"), F.sum("so_far_amt").over(earlier).alias("_part"))
    forecast = F.when(F.col("_part") > 0, F.col("so_far_amt").cast("double") * F.col("_whole") / F.col("_part"))
    return rows.select("day", "hour", "so_far_amt", forecast.alias("forecast_amt"), "close_amt")
