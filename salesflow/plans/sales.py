"""Jobs over the comma-delimited sales feed: parsing, per-batch aggregates,
count and time windows, running totals per city and daily revenue.

Unless said otherwise each message ``(topic_partition, msg_offset)`` counts
once, in the smallest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators import aggregates as A
from salesflow.operators import windows as W
from salesflow.operators.ordering import global_row_number, keyed_running_sum, numbered_rows
from salesflow.operators.parse import distinct_messages, parse_sales_csv as parse_sales
from salesflow.operators.ranking import top_k_per_group
from salesflow.sources.tables import read_table

ARRIVAL = ["received_at", "topic_partition", "msg_offset"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_msgs")


def parse_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales feed row parsed, with a reason for each rejected one."""
    return parse_sales(_feed(spark, data_dir))


def accepted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales, each message once in the smallest batch with an accepted copy."""
    parsed = parse_sales(_feed(spark, data_dir), keep_body=True)
    return distinct_messages(parsed.where(F.col("reason").isNull()).drop("reason")).drop("value")


def agg_batch_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per sales batch, 0 for a batch without an accepted message."""
    return A.batch_sums(_feed(spark, data_dir), accepted_sales(spark, data_dir))


def agg_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per city within each batch."""
    return A.group_sum(accepted_sales(spark, data_dir), ["batch_id", "city"])


def agg_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per product within each batch."""
    return A.group_count(accepted_sales(spark, data_dir), ["batch_id", "product"])


def agg_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count per city and batch in one pass."""
    return A.group_sum_count(accepted_sales(spark, data_dir), ["batch_id", "city"])


def agg_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue up a city-then-product tree."""
    return A.hierarchy_rollup(accepted_sales(spark, data_dir), ["city", "product"]).select(
        "depth", "city", "product", "amt_sum", "is_leaf", "sibling_rank")


def topn_per_batch(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The three cities with the most revenue in each batch."""
    sums = agg_group_sum(spark, data_dir)
    ranked = top_k_per_group(sums, ["batch_id"],
                             [F.col("amt_sum").desc(), F.col("city").asc_nulls_last()], n)
    return ranked.select("batch_id", "rank", "city", "amt_sum")


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_row_number(accepted_sales(spark, data_dir).select(*ARRIVAL, "amt"), ARRIVAL)


def win_tumbling_count(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Sum of every three consecutive accepted messages in arrival order."""
    return W.tumbling_count_windows(_numbered(spark, data_dir), "amt", size)


def win_sliding_count(spark: SparkSession, data_dir: str, length: int = 4,
                      slide: int = 3) -> DataFrame:
    """Sum of the last four accepted messages after every third message."""
    out = W.count_windows(_numbered(spark, data_dir), "amt", length, slide)
    return out.select("window_id", "win_sum", F.col("row_count").cast("int").alias("row_count"))


def win_sliding_delta(spark: SparkSession, data_dir: str, length: int = 4,
                      slide: int = 3) -> DataFrame:
    """Net change between consecutive sliding count windows, with the sums."""
    return W.count_window_deltas(_numbered(spark, data_dir), "amt", length, slide)


def win_tumbling_time(spark: SparkSession, data_dir: str, duration: str = "5 seconds") -> DataFrame:
    """Revenue per five-second window of arrival time."""
    return W.time_windows(accepted_sales(spark, data_dir), "received_at", "amt", duration)


def win_sliding_time(spark: SparkSession, data_dir: str, duration: str = "4 seconds",
                     slide: str = "3 seconds") -> DataFrame:
    """Revenue over the last four seconds, every three seconds."""
    return W.time_windows(accepted_sales(spark, data_dir), "received_at", "amt", duration, slide)


def sliding_window_changes(spark: SparkSession, data_dir: str, length: int = 4, slide: int = 3) -> DataFrame:
    """What enters and what expires as the four-second window moves on, with the sums."""
    return W.time_window_deltas(accepted_sales(spark, data_dir), "received_at", "amt", length, slide)


def grouped_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted message with its city's running revenue after it."""
    acc = accepted_sales(spark, data_dir).select(*ARRIVAL, "city", "amt")
    out = keyed_running_sum(acc, ["city"], ARRIVAL, "amt", "running_total")
    return out.select("topic_partition", "msg_offset", "city", "amt", "running_total")


def totals_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """All per-city totals as one map value, with its number of entries.

    The map is the specified output, so its entries (one per city, already
    aggregated) meet in one row."""
    acc = accepted_sales(spark, data_dir).where(F.col("city").isNotNull())
    per_city = acc.groupBy("city").agg(F.sum("amt").alias("total"))
    entries = F.sort_array(F.collect_list(F.struct("city", "total")))
    return per_city.agg(entries.alias("_e")).select(
        F.map_from_entries("_e").alias("totals"), F.size("_e").cast("int").alias("entries"))


def daily_sales_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per day key, as the daily table holds them."""
    acc = accepted_sales(spark, data_dir)
    return acc.groupBy("day").agg(F.sum("amt").alias("amt_sum"),
                                  F.count(F.lit(1)).alias("order_count"))


def sales_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table: one row per distinct accepted message."""
    acc = accepted_sales(spark, data_dir)
    return acc.select("topic_partition", "msg_offset", F.col("day").alias("order_date"),
                      F.col("amt").alias("order_amt"))


def src_table_replay(spark: SparkSession, data_dir: str, batch_size: int = 8,
                     cycles: int = 2) -> DataFrame:
    """The sales feed replayed in order as batches of at most ``batch_size``
    rows, cycling ``cycles`` times."""
    order = [F.col("received_at"), F.col("topic_partition"), F.col("msg_offset"),
             F.col("value").asc_nulls_first()]
    numbered, total = numbered_rows(_feed(spark, data_dir).select(
        "received_at", "topic_partition", "msg_offset", "value"), order, name="seq")
    per_cycle = -(-total // batch_size)
    cyc = F.explode(F.sequence(F.lit(0), F.lit(cycles - 1))).alias("cycle")
    return (numbered.select(cyc, "seq", "value")
            .select(F.col("cycle").cast("int").alias("cycle"), "seq",
                    (F.col("cycle").cast("long") * F.lit(per_cycle)
                     + F.floor((F.col("seq") - 1) / F.lit(batch_size))).cast("long")
                    .alias("replay_batch"),
                    "value"))


def product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its revenue, its orders and its place by either."""
    totals = (accepted_sales(spark, data_dir).where(F.col("product").isNotNull()).groupBy("product")
              .agg(F.sum("amt").alias("amt_sum"), F.count(F.lit(1)).alias("order_count")))
    placed = global_row_number(totals, [F.col("amt_sum").desc(), F.col("product")], "revenue_rank")
    placed = global_row_number(placed, [F.col("order_count").desc(), F.col("product")], "popularity_rank")
    return placed.select("product", "amt_sum", "order_count", F.col("revenue_rank").cast("int").alias("revenue_rank"),
                         F.col("popularity_rank").cast("int").alias("popularity_rank"))
