"""Jobs on how the three message feeds were delivered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import offsets
from salesflow.sources.tables import read_table

FEEDS = ("order_msgs", "sales_msgs", "sentence_msgs")


def _all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = [read_table(spark, data_dir, name).select(F.lit(name).alias("feed"), "topic_partition", "msg_offset", "value") for name in FEEDS]
    return reduce(DataFrame.unionByName, feeds)


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, messages, missing, repeated and conflicting messages per topic partition."""
    return offsets.delivery_audit(_all_feeds(spark, data_dir))


def missing_message_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges of offsets that never arrived, per topic partition, to ask the topic for again."""
    return offsets.missing_ranges(_all_feeds(spark, data_dir))
