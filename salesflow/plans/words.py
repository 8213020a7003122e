"""Jobs over the stamped sentence feed: tokens, word counts and word
lookups answered from the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import feed
from salesflow.operators.cells import cells_as_map, store_puts, store_with_deletes
from salesflow.operators.lookups import lookup_inner, request_tokens
from salesflow.operators.parse import (
    distinct_messages, parse_stamped_sentences as parse_stamped, tokenize_messages,
)
from salesflow.operators.ranking import top_k, top_k_per_group
from salesflow.sources.tables import read_table

WORD_TABLE = "word_counts"
DEFAULT_TERMS = ["the cart", "price deal", "order shop"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_msgs")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every distinct message, split exactly at single spaces."""
    msgs = distinct_messages(_feed(spark, data_dir).select("topic_partition", "msg_offset",
                                                           "batch_id", "received_at", "value"))
    return tokenize_messages(msgs.where(F.col("value").isNotNull()))


def parse_stamped_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp, stamp time and sentence text of every message with a body."""
    return parse_stamped(_feed(spark, data_dir))


def filter_within_terms(spark: SparkSession, data_dir: str,
                        terms: list[str] | None = None) -> DataFrame:
    """Tokens that occur inside at least one of the given terms."""
    return feed.within_terms(word_tokens(spark, data_dir), "token", terms or DEFAULT_TERMS)


def word_count_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored count per word over all messages: word, count."""
    return (word_tokens(spark, data_dir).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most frequent tokens, ties by word."""
    counts = word_count_service(spark, data_dir)
    return top_k(counts, [F.col("count").desc(), F.col("word").asc()], n).select(
        "rank", "word", "count")


def _word_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_tokens(read_table(spark, data_dir, "poll_requests"), "words")


def lookup_state_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested words that have a stored count, with the count."""
    hits = lookup_inner(_word_requests(spark, data_dir).withColumnRenamed("token", "word"),
                        word_count_service(spark, data_dir), "word", "word")
    return hits.select("request_id", "pos", "word", "count")


def bottomn_requested(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per request, the requested words with the smallest stored counts."""
    words = (_word_requests(spark, data_dir).select("request_id", F.col("token").alias("word"))
             .distinct())
    hits = lookup_inner(words, word_count_service(spark, data_dir), "word", "word")
    ranked = top_k_per_group(hits, ["request_id"], [F.col("count").asc(), F.col("word").asc()], n)
    return ranked.select("request_id", "rank", "word", "count")


def _word_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = store_puts(read_table(spark, data_dir, "cell_mutations"))
    return cells.where(F.col("table_name") == WORD_TABLE)


def kv_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested word key with its stored cells as a map (empty on a miss)."""
    maps = cells_as_map(_word_cells(spark, data_dir))
    toks = _word_requests(spark, data_dir).withColumnRenamed("token", "row_key")
    empty = F.create_map().cast("map<string,string>")
    return (toks.join(maps, "row_key", "left")
            .select("request_id", "pos", "row_key", F.coalesce("cells", empty).alias("cells")))


def lookup_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence that has a stored info:count cell, with its value."""
    counts = (_word_cells(spark, data_dir)
              .where((F.col("family") == "info") & (F.col("qualifier") == "count"))
              .select(F.col("row_key").alias("token"), "value"))
    return (word_tokens(spark, data_dir).join(counts, "token", "inner")
            .select("topic_partition", "msg_offset", "pos", "token", "value"))


def lookup_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each requested word still has any cell after deletes."""
    log = read_table(spark, data_dir, "cell_mutations").where(F.col("table_name") == WORD_TABLE)
    keys = store_with_deletes(log).select("row_key").distinct().withColumn("_hit", F.lit(True))
    toks = _word_requests(spark, data_dir).withColumnRenamed("token", "row_key")
    return (toks.join(keys, "row_key", "left")
            .select("request_id", "pos", "row_key", F.coalesce("_hit", F.lit(False)).alias("found")))
