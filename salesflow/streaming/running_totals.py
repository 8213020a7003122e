"""Running revenue per city as a stream, in order of arrival whatever order files come in.

A message can reach the stream after later ones.  It then belongs further up in its
city's order, and every total after it changes.  To keep that cheap, a city's order is cut
into slots of time:

* the state holds the messages of one city and slot.  A micro-batch writes the totals
  within the slot again, from the first new message on; the newest ones hold.
* what earlier slots add is summed when the table is read, from one total per slot.

So a late message costs its own slot, and a city with much of the feed is spread over
its slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from salesflow.streaming import sinks
from salesflow.streaming.feeds import MESSAGE_KEY, read_sales_stream

ARRIVAL = ["at", *MESSAGE_KEY]
MESSAGE = "at long, topic_partition int, msg_offset long, amt long"
RUNNING = "city string, slot long, topic_partition int, msg_offset long, amt long, within long, slot_total long, version long"


class SlotTotals(StatefulProcessor):
    """Keyed by city and slot: its messages, and their running total within the slot."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.messages = handle.getListState("messages", MESSAGE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = [*ARRIVAL, "amt"]
        before = pd.DataFrame(list(self.messages.get()), columns=columns).astype("int64")
        new = pd.concat([r[columns] for r in rows])
        self.messages.appendList(list(new.itertuples(index=False, name=None)))
        now = pd.concat([before.assign(new=False), new.assign(new=True)]).sort_values(ARRIVAL)
        now["within"] = now["amt"].cumsum()
        total = now["within"].iloc[-1]
        changed = now[now["new"].cummax()]
        yield changed.assign(city=key[0], slot=key[1], slot_total=total, version=len(now))[[c.split()[0] for c in RUNNING.split(", ")]]

    def close(self) -> None:
        pass


def run_running_totals(spark: SparkSession, feed_path: str, checkpoint: str, out: str, slot_seconds: int = 60,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over a folder that receives Parquet files of the sales feed.

    One task holds the messages of one city and slot; choose ``slot_seconds`` so that
    they fit.  It must stay the same for a checkpoint."""
    accepted = read_sales_stream(spark, feed_path, max_files_per_trigger).where(F.col("reason").isNull())
    at = F.unix_micros("received_at")
    messages = accepted.select("city", F.floor(at / (slot_seconds * 1_000_000)).alias("slot"), at.alias("at"), *MESSAGE_KEY, "amt")
    running = messages.groupBy("city", "slot").transformWithStateInPandas(SlotTotals(), RUNNING, "append", "none")
    return sinks.append_rows(running, f"{out}/running_totals", checkpoint, available_now)


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """Each accepted message with its city's revenue up to and including it."""
    rows = spark.read.schema(RUNNING).parquet(f"{out}/running_totals").withColumn("_slot", F.struct("city", "slot"))
    slots = rows.groupBy("_slot").agg(F.max_by("slot_total", "version").alias("_total"))
    earlier = Window.partitionBy("_slot.city").orderBy("_slot.slot").rowsBetween(Window.unboundedPreceding, -1)
    before = slots.select("_slot", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    newest = Window.partitionBy(*MESSAGE_KEY).orderBy(F.col("version").desc())
    return (rows.withColumn("_row", F.row_number().over(newest)).where("_row = 1").join(before, "_slot")
            .select(*MESSAGE_KEY, "city", "amt", (F.col("_before") + F.col("within")).alias("running_total")))
