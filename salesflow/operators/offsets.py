"""Which messages of a topic arrived: counts, repeats and missing ranges.

Topics have few partitions, so nothing here is dealt by partition alone: offsets are
cut into blocks, each block is searched by itself, and only one row per block meets
the others of its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000  # offsets

TOPIC_PARTITION = ["feed", "topic_partition"]


def _blocks(msgs: DataFrame, block: int) -> DataFrame:
    return msgs.withColumn("block", F.floor(F.col("msg_offset") / block))


def delivery_audit(msgs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per feed and topic partition: ``row_count``, ``first_offset``, ``last_offset``, and the
    numbers of ``messages``, of ``missing`` ones between the two offsets, of ``repeated`` ones
    and of ``conflicting`` ones, whose rows carry different values.

    msgs: feed, topic_partition, msg_offset, value.  A null value differs from every text;
    texts are compared by 128 bits of hashes."""
    one, two = F.xxhash64("value"), F.xxhash64(F.lit("value"), "value")
    differ = ((F.min(one) != F.max(one)) | (F.min(two) != F.max(two))
              | ((F.count("value") > 0) & (F.count("value") < F.count(F.lit(1)))))
    messages = (_blocks(msgs, block).groupBy(*TOPIC_PARTITION, "block", "msg_offset")
                .agg(F.count(F.lit(1)).alias("rows"), differ.alias("differ")))
    found = messages.groupBy(*TOPIC_PARTITION).agg(
        F.sum("rows").alias("row_count"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("rows") > 1).alias("repeated"), F.count_if("differ").alias("conflicting"))
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return found.select(*TOPIC_PARTITION, "row_count", "first_offset", "last_offset", "messages", missing.alias("missing"), "repeated", "conflicting")


def missing_ranges(msgs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Ranges of offsets that no row carries, between those that some do:
    feed, topic_partition, ``first_missing``, ``last_missing``."""
    offsets = _blocks(msgs.select(*TOPIC_PARTITION, "msg_offset"), block).distinct()
    within = Window.partitionBy(*TOPIC_PARTITION, "block").orderBy("msg_offset")
    across = Window.partitionBy(*TOPIC_PARTITION).orderBy("block")
    inner = offsets.withColumn("before", F.lag("msg_offset").over(within))
    ends = offsets.groupBy(*TOPIC_PARTITION, "block").agg(F.min("msg_offset").alias("msg_offset"), F.max("msg_offset").alias("last"))
    outer = ends.withColumn("before", F.lag("last").over(across))
    columns = [*TOPIC_PARTITION, (F.col("before") + 1).alias("first_missing"), (F.col("msg_offset") - 1).alias("last_missing")]
    gap = F.col("msg_offset") - F.col("before") > 1
    return inner.where(gap).select(*columns).unionByName(outer.where(gap).select(*columns))
