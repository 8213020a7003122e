"""Streams that watch the feeds, and user functions over window changes."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from salesflow.operators.silence import silences
from salesflow.operators.udfs import apply_window_changes
from salesflow.plans import sales
from salesflow.sources.tables import ORDER_MSGS
from salesflow.streaming import feeds
from salesflow.streaming.silence import read_silence_alerts, run_silence_alerts
from tests.test_streaming import same_rows, split_feed


def test_alerts_are_written_while_a_shop_is_silent_and_survive_a_restart(spark, tmp_path):
    feed, where = str(tmp_path / "feed"), (str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    start, offset = dt.datetime(2026, 11, 3, 10, tzinfo=dt.timezone.utc), iter(range(100))

    def arrive(*orders):
        rows = [(next(offset), 0, 1, 1, start + dt.timedelta(minutes=m), None, v) for m, v in orders]
        spark.createDataFrame(rows, ORDER_MSGS).coalesce(1).write.mode("append").parquet(feed)
        run_silence_alerts(spark, feed, *where)
        found = read_silence_alerts(spark, where[1]).orderBy("shop_id", "last_order_at")
        minutes = lambda c: (F.unix_seconds(c) - int(start.timestamp())) / 60
        return [tuple(r) for r in found.select("shop_id", minutes("last_order_at"), minutes("alert_at"), minutes("resumed_at")).collect()]

    assert arrive((0, "7\t1"), (10, "7\t1"), (1, "8\t1")) == []
    # the clock moves on by a rejected message
    assert arrive((15, "bad")) == [("8", 1, 11, None)]
    assert arrive((25, "7\t5"), (26, "8\t5"), (50, "8\t1")) == [("7", 10, 20, 25), ("7", 25, 35, None), ("8", 1, 11, 26), ("8", 26, 36, 50)]
    orders = spark.read.parquet(feed).where("value <> 'bad'").select(F.split("value", "\t")[0].alias("shop_id"), "received_at")
    batch = silences(orders, "shop_id", "received_at", 600, F.lit(start + dt.timedelta(minutes=50)))
    same_rows(read_silence_alerts(spark, where[1]), batch)


def test_window_changes_stream_equals_the_batch_plan(spark, sf_small, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    split_feed(os.path.join(sf_small, "sales_msgs.parquet"), feed, ["received_at"], 3)
    feeds.run_window_changes(spark, feed, str(tmp_path / "checkpoint"), out, max_files_per_trigger=1)
    same_rows(feeds.read_window_changes(spark, out), sales.sliding_window_changes(spark, sf_small))


def test_deltas_add_up_to_the_window_sums(spark, sf_small):
    rows = sales.sliding_window_changes(spark, sf_small, length=9, slide=2).orderBy("window_start").collect()
    total = 0
    for row in rows:
        total += row.delta
        assert total == row.win_sum
    assert total == 0  # all rows have left the last window


def test_a_user_function_gets_entering_and_expiring_rows(spark):
    df = spark.sql("select timestamp_seconds(s) as t, s as v, 'x' as k from values (0), (1), (3), (20) as x(s)")
    tell = lambda start, entering, expiring: pd.DataFrame(
        {"start": [int(start.timestamp()) if start.tzinfo else int(start.tz_localize("UTC").timestamp())], "came": [sorted(entering["v"].tolist())], "went": [sorted(expiring["v"].tolist())]})
    found = apply_window_changes(df, "t", 4, 3, "start long, came array<long>, went array<long>", tell).orderBy("start").collect()
    assert [(r.start, r.came, r.went) for r in found] == [
        (-3, [0], []), (0, [1, 3], []), (3, [], [0, 1]), (6, [], [3]), (18, [20], []), (21, [], [20])]
