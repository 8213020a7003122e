"""Topic sources in the feed layout.

Kafka rows carry ``partition``, ``offset``, ``timestamp`` and a binary
``value``; the feed tables use ``topic_partition``, ``msg_offset``,
``received_at`` and a string body, and the micro-batch id comes from the
streaming epoch.  Needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def decode_messages(kafka_rows: DataFrame) -> DataFrame:
    """Kafka columns to the feed layout: msg_offset, topic_partition,
    received_at, value (as text)."""
    return kafka_rows.select(F.col("offset").cast("long").alias("msg_offset"),
                             F.col("partition").cast("int").alias("topic_partition"),
                             F.col("timestamp").alias("received_at"),
                             F.col("value").cast("string").alias("value"))


def with_batch_id(feed: DataFrame, epoch: int) -> DataFrame:
    """Stamp a decoded micro-batch with its batch id (inside foreachBatch)."""
    return feed.withColumn("batch_id", F.lit(int(epoch)).cast("long"))
