"""A live watch for shops that stop selling.

Each shop has a timer that runs from its last order.  When the feed's clock passes it,
an alert is written while the shop is still silent; its next order writes the alert
again, with the time it resumed.  State and timers are in the checkpoint, so a restart
neither loses nor repeats alerts.

Orders count as soon as they arrive, also those of an attempt that is retried later: they
show that the shop is selling.  An order that arrives more than ``delay`` late is not
waited for.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from salesflow.operators.parse import is_shop_order
from salesflow.functions.text import field, split_keep_empty
from salesflow.session import use_rocksdb_state
from salesflow.sources.tables import read_table_stream

ALERT = "shop_id string, last_at long, resumed_at long"  # microseconds


class SilentShop(StatefulProcessor):
    """Keyed by shop: its last order, and a timer for the alert."""

    def __init__(self, seconds: int):
        self.seconds = seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "at long")

    def _due(self, last: int) -> int:
        return last // 1000 + self.seconds * 1000 + 1  # in milliseconds; a gap of just ``seconds`` is none

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = pd.concat(r["at"] for r in rows).sort_values()
        if key[0] is None:  # rejected messages only move the clock
            return
        before = self.last.get()[0] if self.last.exists() else None
        if before is not None:
            self.handle.deleteTimer(self._due(before))
            times = pd.concat([pd.Series([before]), times]).sort_values()
        long = times.diff().shift(-1) > self.seconds * 1_000_000
        last = int(times.iloc[-1])
        self.last.update((last,))
        self.handle.registerTimer(self._due(last))
        if long.any():
            yield pd.DataFrame({"shop_id": key[0], "last_at": times[long.values], "resumed_at": times.shift(-1)[long.values].astype("int64")})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"shop_id": [key[0]], "last_at": [self.last.get()[0]], "resumed_at": pd.array([None], "Int64")})

    def close(self) -> None:
        pass


def run_silence_alerts(spark: SparkSession, feed_path: str, checkpoint: str, out: str, seconds: int = 600, delay: str = "0 seconds",
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the watch over a folder that receives Parquet files of the order feed."""
    use_rocksdb_state(spark)
    feed = read_table_stream(spark, feed_path, "order_msgs", max_files_per_trigger).withWatermark("received_at", delay)
    shop = F.when(is_shop_order(F.col("value")), field(split_keep_empty(F.col("value"), "\t"), 1))
    orders = feed.select(shop.alias("shop_id"), "received_at", F.unix_micros("received_at").alias("at"))
    alerts = orders.groupBy("shop_id").transformWithStateInPandas(SilentShop(seconds), ALERT, "append", "eventTime")
    writer = alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_silence_alerts(spark: SparkSession, out: str, seconds: int = 600) -> DataFrame:
    """shop_id, last_order_at, alert_at, and resumed_at once the shop sells again."""
    alerts = spark.read.schema(ALERT).parquet(out).groupBy("shop_id", "last_at").agg(F.max("resumed_at").alias("resumed_at"))
    return alerts.select("shop_id", F.timestamp_micros("last_at").alias("last_order_at"),
                         F.timestamp_micros(F.col("last_at") + seconds * 1_000_000).alias("alert_at"), F.timestamp_micros("resumed_at").alias("resumed_at"))
