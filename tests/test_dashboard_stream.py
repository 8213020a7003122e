"""The dashboard streams must end where the batch plans are, whatever the split into
micro-batches, across restarts and revised retries."""

import os

import pytest

from salesflow.plans import dashboard, panels
from salesflow.sources.tables import ORDER_MSGS, read_table
from salesflow.streaming import dashboard as live
from tests.test_streaming import same_rows, split_feed


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_dashboard_equals_the_batch_plans_after_a_restart(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    feed, source = str(tmp_path / "feed"), os.path.join(data, "order_msgs.parquet")
    where = str(tmp_path / "checkpoint"), str(tmp_path / "out")
    # an order that tears batches apart and lets some retries arrive first
    order = ["msg_offset", "attempt"] if folder == "odd_dir" else ["batch_id", "attempt", "received_at"]
    split_feed(source, feed, order, 4, first=2)
    live.run_shop_dashboard(spark, feed, *where, max_files_per_trigger=1)
    split_feed(source, feed, order, 4)
    live.run_shop_dashboard(spark, feed, *where)
    live.run_shop_dashboard(spark, feed, *where)  # nothing new
    out = where[1]
    same_rows(live.read_shop_totals(spark, out), dashboard.shop_dashboard_opaque(spark, data))
    same_rows(live.read_curve(spark, out), dashboard.running_total_curve(spark, data))
    same_rows(live.read_grand_total(spark, out), dashboard.state_grand_total(spark, data))
    same_rows(live.read_leaderboard(spark, out, read_table(spark, data, "shop_names")), dashboard.full_leaderboard(spark, data))
    same_rows(live.read_sales_trend(spark, out), panels.sales_trend_panel(spark, data))
    stored = read_table(spark, data, "stored_totals").withColumnRenamed("shop_id", "key")
    same_rows(live.read_resumed_totals(spark, out, stored), dashboard.dashboard_restart(spark, data))
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.count() > 0 and rejected.where("reason is null").count() == 0


def test_shops_ignore_retries_of_a_batch_they_are_stamped_with(spark, odd_dir, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    split_feed(os.path.join(odd_dir, "order_msgs.parquet"), feed, ["received_at"], 2)
    live.run_shop_dashboard(spark, feed, str(tmp_path / "checkpoint"), out, max_files_per_trigger=1, first_touch=True)
    same_rows(live.read_shop_totals(spark, out).select("key", "value", "batch_id"), dashboard.shop_dashboard_transactional(spark, odd_dir))


def test_a_retry_takes_back_what_the_first_attempt_brought(spark, tmp_path):
    feed, where = str(tmp_path / "feed"), (str(tmp_path / "checkpoint"), str(tmp_path / "out"))
    message = lambda offset, batch, attempt, value: spark.sql(
        f"select {offset}L, 0, {batch}L, {attempt}, timestamp'2026-11-03 12:00:0{attempt}', null, '{value}'").collect()[0]
    totals = lambda: sorted(map(tuple, live.read_shop_totals(spark, where[1]).collect()))
    steps = [
        ([message(1, 1, 1, "11\t10"), message(2, 2, 1, "11\t5"), message(3, 2, 1, "12\t4")], [("11", 15, 10, 2), ("12", 4, None, 2)]),
        ([message(2, 2, 2, "11\t7")], [("11", 17, 10, 2)]),  # the retry no longer holds shop 12
        ([message(2, 2, 3, "11\tbad")], [("11", 10, None, 1)]),  # nor, at last, anything that counts
    ]
    for rows, want in steps:
        spark.createDataFrame(rows, ORDER_MSGS).coalesce(1).write.mode("append").parquet(feed)
        live.run_shop_dashboard(spark, feed, *where)
        assert totals() == want


def test_running_streams_pick_up_new_files(spark, sf_small, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    source = os.path.join(sf_small, "order_msgs.parquet")
    split_feed(source, feed, ["batch_id"], 2, first=1)
    queries = live.run_shop_dashboard(spark, feed, str(tmp_path / "checkpoint"), out, available_now=False)
    try:
        split_feed(source, feed, ["batch_id"], 2)
        for query in queries:
            query.processAllAvailable()
        same_rows(live.read_shop_totals(spark, out), dashboard.shop_dashboard_opaque(spark, sf_small))
    finally:
        for query in queries:
            query.stop()
