"""Jobs over the raw shop order feed: parsing, filters, sampling, keys,
re-encoding and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.keys import second_key as second_key_expr
from salesflow.operators import feed
from salesflow.operators.deliveries import committed_orders, latest_attempts, pick_copy
from salesflow.operators.parse import parse_shop_orders as parse_orders
from salesflow.sources.tables import read_table

ORDER_COLS = ["topic_partition", "msg_offset", "batch_id", "attempt", "shop_id", "amt"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_msgs")


def parse_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row parsed into shop_id and amt, or a rejection reason."""
    return parse_orders(_feed(spark, data_dir)).select(
        "topic_partition", "msg_offset", "batch_id", "attempt", "shop_id", "amt", "reason")


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected feed rows with their raw body and reason."""
    parsed = parse_orders(_feed(spark, data_dir), keep_body=True)
    return parsed.where(F.col("reason").isNotNull()).select(
        "topic_partition", "msg_offset", "batch_id", "attempt", "reason", "value")


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_orders(_feed(spark, data_dir)).where(F.col("reason").isNull()).select(*ORDER_COLS)


def filter_at_least(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Accepted orders with amount at least ``n``."""
    return feed.at_least(_accepted(spark, data_dir), "amt", n)


def filter_at_most(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Accepted orders with amount at most ``n``."""
    return feed.at_most(_accepted(spark, data_dir), "amt", n)


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose body is not null, unchanged."""
    return feed.not_null(_feed(spark, data_dir), "value")


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.004,
                seed: int = 42) -> DataFrame:
    """About 0.4% of feed rows, picked independently and reproducibly."""
    return feed.sample_rows(_feed(spark, data_dir), fraction, seed)


def second_key(spark: SparkSession, data_dir: str, lag_ms: int = 2000) -> DataFrame:
    """Per-second arrival key of every feed row, plain and lagged."""
    return _feed(spark, data_dir).select(
        "topic_partition", "msg_offset", "attempt",
        second_key_expr(F.col("received_at")).alias("x_time"),
        second_key_expr(F.col("received_at"), lag_ms).alias("lagged_key"))


def encode_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders re-encoded in the producer's ``shop<TAB>amount`` form."""
    acc = _accepted(spark, data_dir)
    return acc.select("topic_partition", "msg_offset", "attempt",
                      F.concat_ws("\t", "shop_id", F.col("amt").cast("string")).alias("value"))


def feed_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accepted, rejected and accepted revenue per batch attempt."""
    return feed.batch_metrics(parse_orders(_feed(spark, data_dir)))


def shop_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: rows, accepted, distinct shops, hottest shop."""
    return feed.skew_report(parse_orders(_feed(spark, data_dir)))


def order_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed messages per UTC day and outcome (accepted or the reason).  A message
    with an accepted copy is accepted, whatever its other copies look like."""
    parsed = parse_orders(latest_attempts(_feed(spark, data_dir)), keep_body=True).withColumn("rejected", F.col("reason").isNotNull())
    messages = pick_copy(parsed, ["batch_id", "attempt", "topic_partition", "msg_offset"], ["received_at", "value", "reason", "rejected"],
                         order=("rejected", "received_at"))
    return (messages.groupBy(F.to_date("received_at").alias("day"),
                           F.coalesce("reason", F.lit("accepted")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def union_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per committed batch, its revenue and its order count, as one untagged
    bag of (batch_id, v) rows."""
    orders = committed_orders(_feed(spark, data_dir))
    # one aggregation pass feeds both streams; explode emits the two rows
    both = orders.groupBy("batch_id").agg(F.sum("amt").alias("_s"),
                                          F.count(F.lit(1)).alias("_c"))
    return both.select("batch_id", F.explode(F.array("_s", "_c")).alias("v"))


def shop_partition_profile(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Committed orders routed by shop into hash partitions: rows and shops
    per partition, to size the shop-keyed shuffle and spot a hot shop."""
    return feed.partition_profile(committed_orders(_feed(spark, data_dir)), "shop_id", partitions)
