"""The sentence producer: stamp sentences with their send time and publish
them to a topic as key and value strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.functions.keys import stamp_text


def stamp_messages(df: DataFrame, key_col: str, text_col: str, time_col: str) -> DataFrame:
    """``key`` and ``value``: the stamp of the send time (``yyyy.MM.dd_HH:mm:ss.``
    plus zero-padded milliseconds), a space, then the text unchanged."""
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.concat(stamp_text(F.col(time_col)), F.lit(" "), F.col(text_col)).alias("value"))


def publish_to_topic(df: DataFrame, bootstrap_servers: str, topic: str,
                     checkpoint: str | None = None):
    """Write key/value string rows to a Kafka topic.

    A streaming frame starts a query (``checkpoint`` required); a batch
    frame is written once.  Needs the Spark Kafka connector on the
    classpath."""
    kv = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kv.isStreaming:
        return (kv.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).start())
    (kv.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None
