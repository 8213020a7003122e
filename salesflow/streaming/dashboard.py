"""The live dashboard as streams that touch only what a micro-batch touches.

Two streams keep their state in Spark's state store and append to Parquet tables
through Spark's own file sink, which writes every micro-batch exactly once:

* ``changes``: which orders count, keyed by feed batch.  The state holds the orders of
  each batch that count.  When a batch is retried, revised or completed, the stream
  writes what that changes per shop, second and interval of order time, as signed sums.
* ``shop_totals``: keyed by shop, from those changes.  The state holds what each batch
  brought the shop.  Shops that change get a new row; the newest one holds.

Leaderboard, grand total, curve and sales trend are read from these tables.  Rejected messages go
to ``quarantine`` with their reason.  State is never dropped, so a retry counts
however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from salesflow.operators import curve as C
from salesflow.operators import state as ST
from salesflow.operators.lookups import attach_names
from salesflow.operators.parse import parse_shop_orders
from salesflow.operators.shops import GRAND_TOTAL_KEY
from salesflow.session import use_rocksdb_state
from salesflow.sources.tables import read_table_stream

ORDER = "attempt int, topic_partition int, msg_offset long, at long, made long, value string, shop_id string, amt long"
ORDER_COLUMNS = [c.split()[0] for c in ORDER.split(", ")]
CHANGE = "batch_id long, shop_id string, at_second long, interval_start long, amt long, orders long"
SUMMED = ["shop_id", "at_second", "interval_start"]
INTERVAL = 300  # seconds of order time in one point of the sales trend
UNKNOWN = 2**63 - 1  # sorts after every known order time
TOTAL = "key string, value long, prev_value long, batch_id long, orders long, version long"
NO_SHOP = ""  # stands for the rejected messages of an attempt, which can replace an earlier attempt too


class CountedOrders(StatefulProcessor):
    """Keyed by feed batch: the orders that count, and what a micro-batch changes.

    Each message counts once in an attempt, by its earliest accepted copy.  Of a batch
    the last attempt counts; with ``first_touch``, for each shop the first one that
    holds an order of it, as if a stamped shop skipped all later ones."""

    def __init__(self, first_touch: bool):
        self.first_touch = first_touch

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.orders = handle.getListState("orders", ORDER)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        before = pd.DataFrame(list(self.orders.get()), columns=ORDER_COLUMNS)
        now = pd.concat([before, *(r[ORDER_COLUMNS] for r in rows)]).sort_values(["at", "value", "made"])
        now = now.drop_duplicates(["attempt", "topic_partition", "msg_offset"])
        counted = now.groupby("shop_id")["attempt"].transform("min") if self.first_touch else now["attempt"].max()
        now = now[now["attempt"] == counted]
        self.orders.put(list(now.itertuples(index=False, name=None)))

        signed = pd.concat([before.assign(orders=-1), now.assign(orders=1)])
        signed["amt"] *= signed["orders"]
        signed["at_second"] = signed["at"] // 1_000_000
        made = signed["made"].where(signed["made"] != UNKNOWN, signed["at"])
        signed["interval_start"] = made // (INTERVAL * 1_000_000) * INTERVAL
        sums = signed[signed["shop_id"] != NO_SHOP].groupby(SUMMED, as_index=False)[["amt", "orders"]].sum()
        sums = sums[(sums["amt"] != 0) | (sums["orders"] != 0)]
        if before.empty:  # the batch has arrived, even if nothing of it counts
            sums = pd.concat([sums, pd.DataFrame([[NO_SHOP, 0, 0, 0, 0]], columns=sums.columns)])
        if len(sums):
            yield sums.assign(batch_id=key[0])[["batch_id", *SUMMED, "amt", "orders"]]

    def close(self) -> None:
        pass


class ShopTotals(StatefulProcessor):
    """Keyed by shop: its total, the last batch with an order of it, and the total before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "value long, orders long, batches long, last long, version long")
        self.batches = handle.getMapState("batches", "batch_id long", "amt long, orders long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        changes = pd.concat(rows).groupby("batch_id")[["amt", "orders"]].sum()
        value, orders, batches, last, version = self.total.get() if self.total.exists() else (0, 0, 0, -1, 0)
        for batch, amt, count in changes.itertuples(name=None):
            known = self.batches.containsKey((batch,))
            old = self.batches.getValue((batch,)) if known else (0, 0)
            left = old[1] + count
            if left:
                self.batches.updateValue((batch,), (old[0] + amt, left))
                last = max(last, batch)
            elif known:
                self.batches.removeKey((batch,))
            value, orders, batches = value + amt, orders + count, batches + bool(left) - known
        if batches and not self.batches.containsKey((last,)):
            last = max(k[0] for k in self.batches.keys())
        last = last if batches else -1
        self.total.update((int(value), int(orders), int(batches), int(last), int(version) + 1))
        before = value - self.batches.getValue((last,))[0] if batches > 1 else None
        yield pd.DataFrame({"key": [key[0]], "value": [value], "prev_value": pd.array([before], "Int64"), "batch_id": [last],
                            "orders": [orders], "version": [version + 1]})

    def close(self) -> None:
        pass


def _run(rows: DataFrame, name: str, checkpoint: str, out: str, available_now: bool):
    writer = rows.writeStream.format("parquet").option("path", f"{out}/{name}").option("checkpointLocation", f"{checkpoint}/{name}")
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_shop_dashboard(spark: SparkSession, feed_path: str, checkpoint: str, out: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True, first_touch: bool = False) -> list:
    """Start the dashboard over a folder that receives Parquet files of the order feed.

    ``checkpoint`` keeps the streams' progress and state, ``out`` receives the tables.
    With ``available_now`` the call processes what is there and returns the finished
    queries; otherwise they keep running.  With ``first_touch``, a shop ignores
    retries of a batch it is already stamped with.
    """
    use_rocksdb_state(spark)
    feed = read_table_stream(spark, feed_path, "order_msgs", max_files_per_trigger)
    parsed = parse_shop_orders(feed, keep_body=True)
    queries = [_run(parsed.where("reason is not null").drop("shop_id", "amt"), "quarantine", checkpoint, out, available_now)]

    accepted = F.col("reason").isNull()
    orders = parsed.select(
        "batch_id", "attempt", *(F.when(accepted, F.col(c)).otherwise(-1).alias(c) for c in ("topic_partition", "msg_offset")),
        F.unix_micros("received_at").alias("at"), F.coalesce(F.unix_micros("produced_at"), F.lit(UNKNOWN)).alias("made"), F.when(accepted, F.col("value")).otherwise("").alias("value"),
        F.coalesce("shop_id", F.lit(NO_SHOP)).alias("shop_id"), F.coalesce("amt", F.lit(0)).alias("amt"))
    changes = orders.groupBy("batch_id").transformWithStateInPandas(CountedOrders(first_touch), CHANGE, "append", "none")
    queries.append(_run(changes, "changes", checkpoint, out, available_now))

    if not available_now:
        queries[-1].processAllAvailable()  # the table must exist before it can be read as a stream
    stored = spark.readStream.schema(CHANGE).parquet(f"{out}/changes").where(F.col("shop_id") != NO_SHOP)
    totals = stored.groupBy("shop_id").transformWithStateInPandas(ShopTotals(), TOTAL, "append", "none")
    return [*queries, _run(totals, "shop_totals", checkpoint, out, available_now)]


def _newest_totals(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.schema(TOTAL).parquet(f"{out}/shop_totals")
    newest = rows.groupBy("key").agg(F.max(F.struct("version", "value", "prev_value", "batch_id", "orders")).alias("row"))
    return newest.select("key", "row.*").where("orders > 0").drop("version")


def read_shop_totals(spark: SparkSession, out: str) -> DataFrame:
    """key, value, prev_value, batch_id of every shop with a counted order."""
    return _newest_totals(spark, out).select("key", "value", "prev_value", "batch_id")


def read_leaderboard(spark: SparkSession, out: str, names: DataFrame) -> DataFrame:
    """shop_id, shop_name, amt_sum, order_count."""
    totals = _newest_totals(spark, out).select(F.col("key").alias("shop_id"), F.col("value").alias("amt_sum"), F.col("orders").alias("order_count"))
    return attach_names(totals, names).select("shop_id", "shop_name", "amt_sum", "order_count")


def read_grand_total(spark: SparkSession, out: str) -> DataFrame:
    """One row: key, value, batch_id."""
    return _newest_totals(spark, out).agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"), F.max("batch_id").alias("batch_id")).select(F.lit(GRAND_TOTAL_KEY).alias("key"), "*")


def _changes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(CHANGE).parquet(f"{out}/changes")


def read_curve(spark: SparkSession, out: str) -> DataFrame:
    """x_time, ts, amt_sum for every second with a counted order."""
    seconds = (_changes(spark, out).where(F.col("shop_id") != NO_SHOP).groupBy("at_second")
               .agg(F.sum("amt").alias("amt"), F.sum("orders").alias("orders")).where("orders > 0"))
    return C.running_total_curve(seconds.select(F.timestamp_seconds("at_second").alias("received_at"), "amt"))


def read_sales_trend(spark: SparkSession, out: str) -> DataFrame:
    """interval_start, amt_sum, order_count, late_amt: revenue per five minutes of order time,
    and the part of it that arrived after them."""
    late = F.when(F.col("at_second") >= F.col("interval_start") + INTERVAL, F.col("amt")).otherwise(0)
    return (_changes(spark, out).where(F.col("shop_id") != NO_SHOP).groupBy(F.timestamp_seconds("interval_start").alias("interval_start"))
            .agg(F.sum("amt").alias("amt_sum"), F.sum("orders").alias("order_count"), F.sum(late).alias("late_amt")).where("order_count > 0"))


def read_resumed_totals(spark: SparkSession, out: str, stored: DataFrame) -> DataFrame:
    """Totals of a dashboard that took up the work of a stopped run: key, value.

    ``stored`` (key, value, prev_value, batch_id) is what that run left behind, its last
    batch half written.  What it holds of batches that the streams have read again is
    undone; ``value`` counts everything once."""
    changes = _changes(spark, out)
    deltas = (changes.where(F.col("shop_id") != NO_SHOP).groupBy(F.col("shop_id").alias("key"), "batch_id")
              .agg(F.sum("amt").alias("delta"), F.sum("orders").alias("orders")).where("orders > 0"))
    return ST.resume_batches(stored, deltas, changes.select("batch_id"))
