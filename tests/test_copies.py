"""Damaged copies of messages, late files, and values at the edge of their types."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from salesflow.operators import deliveries
from salesflow.operators.deliveries import committed_orders
from salesflow.operators.feed import sample_rows
from salesflow.operators.validation import order_amount
from salesflow.plans import sales
from salesflow.streaming import feeds

NOON = datetime(2026, 11, 2, 12)


def test_a_damaged_copy_does_not_hide_a_good_order(spark):
    rows = [(0, 7, 1, 1, NOON, "12"), (0, 7, 1, 1, NOON + timedelta(seconds=1), "1007\t5")]
    msgs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, batch_id long, attempt int, received_at timestamp, value string")
    assert [(r.shop_id, r.amt) for r in committed_orders(msgs).collect()] == [("1007", 5)]


@pytest.mark.parametrize("few_attempts, shuffles", [(4, 2), (2, 3)])
def test_a_shop_keeps_the_first_attempt_that_touched_it(spark, monkeypatch, few_attempts, shuffles):
    rng = random.Random(6)
    # bodies invented for this test; equal amounts are written in several ways
    bodies = ["7\t5", "7\t+5", "7\t05\tx", "07\t5", "8\t-3", "8\t40", "9\t1", "9", "x\t1", "9\t1.5", "", None]
    rows = [(rng.randrange(2), rng.randrange(9), rng.randrange(30), rng.choice([1, 1, 2, 5, None]), NOON + timedelta(seconds=rng.randrange(2)), rng.choice(bodies))
            for _ in range(3000)]
    msgs = spark.createDataFrame(rows, "topic_partition int, msg_offset long, batch_id long, attempt int, received_at timestamp, value string")

    copies, sums = defaultdict(list), defaultdict(lambda: defaultdict(int))
    for partition, offset, batch, attempt, at, body in rows:
        if body in bodies[:7]:
            copies[partition, offset, batch, attempt].append((at, body))
    for (_, _, batch, attempt), found in copies.items():
        shop, amount = min(found)[1].split("\t")[:2]
        sums[shop, batch][attempt or 0] += int(amount)  # one without a number comes first

    monkeypatch.setattr(deliveries, "FEW_ATTEMPTS", few_attempts)
    deltas = deliveries.first_touch_deltas(msgs)
    plan = deltas._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert len(plan) == shuffles + 1
    assert "shop_id" not in plan[-1]  # copies are shuffled before their bodies are parsed
    assert {(r.shop_id, r.batch_id): r.delta for r in deltas.collect()} == {k: v[min(v)] for k, v in sums.items()}


def test_sixteen_digit_amounts_are_kept(spark):
    texts = spark.createDataFrame([("-1234567890123456",), ("-9999999999999999.999",)], "t string")
    found = [r[0] for r in texts.select(order_amount(F.col("t"))[0]).collect()]
    assert [str(x) for x in found] == ["-1234567890123456.00", "None"]


def test_samples_do_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 2000).alias("id"))
    one, many = (sorted(r.id for r in sample_rows(rows.repartition(n), 0.1, 3).collect()) for n in (1, 7))
    assert one == many and 300 < len(one) < 500


def test_a_file_that_arrives_days_late_counts(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/sales_msgs.parquet")
    cut = feed.agg(F.expr("percentile_approx(received_at, 0.1)")).first()[0]
    folder = str(tmp_path / "feed")
    run = lambda: feeds.run_sales_orders(spark, folder, str(tmp_path / "chk"), str(tmp_path / "out"), max_files_per_trigger=1)
    feed.where(F.col("received_at") > F.lit(cut)).coalesce(1).write.parquet(folder)
    run()
    feed.where(F.col("received_at") <= F.lit(cut)).coalesce(1).write.mode("append").parquet(folder)
    run()
    key = ["topic_partition", "msg_offset"]
    found = feeds.read_sales_orders(spark, str(tmp_path / "out"))
    want = sales.sales_orders_append(spark, odd_dir)
    assert found.count() == found.select(key).distinct().count() == want.count()
    assert found.select(key).exceptAll(want.select(key)).isEmpty()
