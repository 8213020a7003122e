"""Shop revenue: totals, leaderboards, labels and the grand total.

All totals are built from the committed accepted orders of the order feed
(``deliveries.committed_orders``).  Aggregations per shop use Spark's partial
aggregation, so a shop holding a large share of the orders is summed on the
map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.ordering import keyed_running_sum
from salesflow.operators.ranking import top_k
from salesflow.operators.lookups import attach_names

GRAND_TOTAL_KEY = "kfk-all"


def shop_totals(orders: DataFrame) -> DataFrame:
    """Per-shop revenue and order count: shop_id, amt_sum, order_count."""
    return orders.groupBy("shop_id").agg(F.sum("amt").alias("amt_sum"),
                                         F.count(F.lit(1)).alias("order_count"))


def top_shops(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` shops with the most revenue, numeric order, ties by shop_id."""
    totals = orders.groupBy("shop_id").agg(F.sum("amt").alias("amt_sum"))
    ranked = top_k(totals, [F.col("amt_sum").desc(), F.col("shop_id").asc()], n)
    return ranked.select("rank", "shop_id", "amt_sum")


def leaderboard(orders: DataFrame, names: DataFrame) -> DataFrame:
    """Full leaderboard table: shop_id, shop_name, amt_sum, order_count."""
    return attach_names(shop_totals(orders), names).select(
        "shop_id", "shop_name", "amt_sum", "order_count")


def leaderboard_top(board: DataFrame, n: int = 6) -> DataFrame:
    """First ``n`` rows of a leaderboard, ranked from 1."""
    ranked = top_k(board, [F.col("amt_sum").desc(), F.col("shop_id").asc()], n)
    return ranked.select("rank", "shop_id", "shop_name", "amt_sum", "order_count")


def opaque_totals(orders: DataFrame) -> DataFrame:
    """Shop totals as the opaque (retry-replacing) store holds them.

    ``value`` is the committed total, ``batch_id`` the last batch holding an
    order of the shop and ``prev_value`` the total before that batch, or null
    when the shop first appears in it.
    """
    per_batch = orders.groupBy("shop_id", "batch_id").agg(F.sum("amt").alias("delta"))
    last = F.max(F.struct("batch_id", "delta"))
    agg = per_batch.groupBy("shop_id").agg(
        F.sum("delta").alias("value"), last.alias("_last"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        F.col("shop_id").alias("key"), "value",
        F.when(F.col("_n") > 1, F.col("value") - F.col("_last.delta")).alias("prev_value"),
        F.col("_last.batch_id").alias("batch_id"))


def transactional_totals(first_touch: DataFrame) -> DataFrame:
    """Shop totals under the transactional discipline from per-(shop, batch)
    first-touch deltas: key, value, batch_id."""
    return first_touch.groupBy("shop_id").agg(
        F.sum("delta").alias("value"), F.max("batch_id").alias("batch_id")
    ).withColumnRenamed("shop_id", "key")


def at_least_once_totals(accepted: DataFrame) -> DataFrame:
    """Shop totals when every delivery is added: key, value."""
    return accepted.groupBy(F.col("shop_id").alias("key")).agg(F.sum("amt").alias("value"))


def grand_total(orders: DataFrame, key: str = GRAND_TOTAL_KEY) -> DataFrame:
    """One row: the total of all orders under ``key``, 0 when there is none,
    and the largest batch holding an order."""
    return orders.agg(F.coalesce(F.sum("amt"), F.lit(0)).cast("long").alias("value"),
                      F.max("batch_id").alias("batch_id")
                      ).select(F.lit(key).alias("key"), "value", "batch_id")


def change_feed(orders: DataFrame) -> DataFrame:
    """After each batch, the new cumulative total of every shop it touched.

    Rows are aggregated per (shop, batch) first; the running total per shop
    then runs over balanced chunks of the batch order, so a shop present in
    every batch is still spread over many tasks.
    """
    per_batch = orders.groupBy("shop_id", "batch_id").agg(F.sum("amt").alias("delta"))
    out = keyed_running_sum(per_batch, ["shop_id"], ["batch_id", "shop_id"], "delta", "value")
    return out.select("batch_id", "shop_id", "value")


def overwrite_totals(base: DataFrame, corrections: DataFrame, batch: int) -> DataFrame:
    """Set the stored total of corrected shops outright, stamped ``batch``.

    ``base`` has key, value, batch_id; ``corrections`` has key, value.  Shops
    without a correction keep their row; corrected shops missing from the
    base are inserted.
    """
    fixed = corrections.select("key", "value", F.lit(batch).cast("long").alias("batch_id"))
    kept = base.select("key", "value", "batch_id").join(fixed.select("key"), "key", "left_anti")
    return kept.unionByName(fixed)
