"""Reports over a feed of orders invented for these tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from salesflow.plans import panels
from salesflow.sources.tables import ORDER_MSGS

START = dt.datetime(2026, 11, 3, 10, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("broadcast_bands", [100_000, 0])
def test_latency_percentiles_are_exact_though_few_delays_are_put_in_order(spark, tmp_path, monkeypatch, broadcast_bands):
    rng = random.Random(4)
    draws = [lambda: int(rng.lognormvariate(13, 1)), lambda: rng.randrange(-3000, 3000), lambda: rng.choice([5, 5, 2_000_000, 2_000_001]),
             lambda: int(10 ** rng.uniform(0, 11))]
    rows, delays = [], defaultdict(list)
    for offset in range(6000):
        hour = rng.choice([0, 0, 0, 1, 2, 3])  # half of the orders in one hour
        delay, partition = draws[hour](), offset % 2
        received = START + dt.timedelta(hours=hour, microseconds=rng.randrange(3_600_000_000))
        rows.append((offset, partition, offset // 500, 1, received, received - dt.timedelta(microseconds=delay), "7\t1"))
        delays[partition, hour].append(delay)
    rows += [(9000, 0, 0, 1, START, None, "7\t1"), (9001, None, 0, 1, START, START, "7\t1"), (9002, 0, 0, 1, START, START, "bad")]
    rows += rows[:50]  # delivered twice
    rows.append((9003, 5, 0, 1, START, START, "7\t1"))
    delays[5, 0].append(0)
    spark.createDataFrame(rows, ORDER_MSGS).repartition(3).write.parquet(f"{tmp_path}/order_msgs.parquet")

    ordered = []
    running_sum = panels.keyed_running_sum
    monkeypatch.setattr(panels, "keyed_running_sum", lambda df, *args: ordered.append(df.count()) or running_sum(df, *args))
    monkeypatch.setattr(panels, "BROADCAST_BANDS", broadcast_bands)
    found = {(r.topic_partition, int((r.hour.astimezone(dt.timezone.utc) - START).total_seconds()) // 3600): tuple(r)[2:]
             for r in panels.feed_latency_report(spark, str(tmp_path)).collect()}
    nearest = lambda values, percent: sorted(values)[-(-len(values) * percent // 100) - 1]
    assert found == {k: (len(v), *(nearest(v, p) for p in (50, 95, 99)), sum(d > 2_000_000 for d in v)) for k, v in delays.items()}
    assert sum(ordered) < 1000


def test_latency_of_an_empty_feed(spark, tmp_path):
    spark.createDataFrame([], ORDER_MSGS).write.parquet(f"{tmp_path}/order_msgs.parquet")
    assert panels.feed_latency_report(spark, str(tmp_path)).collect() == []
