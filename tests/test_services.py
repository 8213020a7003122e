"""The poll service against a direct computation of what was committed."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from salesflow.operators import curve
from salesflow.operators.ordering import keyed_running_sum
from salesflow.operators.ranking import top_k_as_of
from salesflow.plans import dashboard
from tests.conftest import data_root
from tests.oracle import duck

BRUTE_FORCE = """
WITH latest AS (SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id),
rows AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.batch_id, m.attempt, m.topic_partition, m.msg_offset
                                   ORDER BY m.value IS NULL, m.received_at, m.value) AS ck
    FROM order_msgs m JOIN latest USING (batch_id, attempt)) WHERE ck = 1),
commits AS (
  SELECT batch_id, max(max(received_at)) OVER (ORDER BY batch_id) AS committed_at
  FROM order_msgs JOIN latest USING (batch_id, attempt) GROUP BY batch_id),
amts AS (
  SELECT batch_id, TRY_CAST(string_split(value, chr(9))[2] AS BIGINT) AS amt FROM rows
  WHERE value IS NOT NULL AND len(string_split(value, chr(9))) >= 2
    AND regexp_full_match(string_split(value, chr(9))[1], '[0-9]+')
    AND regexp_full_match(string_split(value, chr(9))[2], '[+-]?[0-9]+')
    AND TRY_CAST(string_split(value, chr(9))[2] AS BIGINT) IS NOT NULL)
SELECT p.request_id,
       (SELECT max(c.batch_id) FROM commits c WHERE c.committed_at <= p.requested_at) AS committed_batch,
       CAST(coalesce((SELECT sum(a.amt) FROM amts a JOIN commits c USING (batch_id)
                      WHERE c.committed_at <= p.requested_at), 0) AS BIGINT) AS grand_total
FROM poll_requests p WHERE p.function_name = 'all_Amt'
"""


def test_grand_total_polls_see_only_committed_batches(spark):
    path = os.path.join(data_root(), "sf0.001")
    got = {r.request_id: (r.committed_batch, r.grand_total)
           for r in dashboard.dashboard_poll_service(spark, path)
           .where("function_name = 'all_Amt'").collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(path).execute(BRUTE_FORCE).fetchall()}
    assert got == want


def test_partition_profile_keeps_each_shop_in_one_partition(spark):
    from salesflow.operators.deliveries import committed_orders
    from salesflow.plans import orders
    from salesflow.sources.tables import read_table
    path = os.path.join(data_root(), "sf0.01")
    prof = orders.shop_partition_profile(spark, path, 8).collect()
    committed = committed_orders(read_table(spark, path, "order_msgs"))
    assert sum(r.row_count for r in prof) == committed.count()
    assert sum(r.distinct_keys for r in prof) == committed.select("shop_id").distinct().count()
    assert len(prof) <= 8


COMMITTED_ORDERS = """
WITH latest AS (SELECT batch_id, max(attempt) AS attempt FROM order_msgs GROUP BY batch_id),
rows AS (
  SELECT * FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.batch_id, m.attempt, m.topic_partition, m.msg_offset
                                   ORDER BY m.value IS NULL, m.received_at, m.value) AS ck
    FROM order_msgs m JOIN latest USING (batch_id, attempt)) WHERE ck = 1),
orders AS (
  SELECT batch_id, received_at, string_split(value, chr(9))[1] AS shop_id,
         TRY_CAST(string_split(value, chr(9))[2] AS BIGINT) AS amt FROM rows
  WHERE value IS NOT NULL AND len(string_split(value, chr(9))) >= 2
    AND regexp_full_match(string_split(value, chr(9))[1], '[0-9]+')
    AND regexp_full_match(string_split(value, chr(9))[2], '[+-]?[0-9]+')
    AND TRY_CAST(string_split(value, chr(9))[2] AS BIGINT) IS NOT NULL)
"""
TOP_TEN = COMMITTED_ORDERS + """
SELECT shop_id, any_value(shop_name), CAST(sum(amt) AS BIGINT) AS amt_sum FROM orders LEFT JOIN shop_names USING (shop_id)
WHERE batch_id <= ? GROUP BY shop_id ORDER BY amt_sum DESC, shop_id LIMIT 10
"""
CURVE_POINT = COMMITTED_ORDERS + """
SELECT CASE WHEN max(date_trunc('second', received_at)) = p.at THEN CAST(sum(amt) AS BIGINT) END
FROM orders, (SELECT date_trunc('second', requested_at - INTERVAL 2 SECOND) AS at FROM poll_requests WHERE request_id = ?) p
WHERE batch_id <= ? AND date_trunc('second', received_at) <= p.at GROUP BY p.at
"""


def test_curve_points_as_of_a_batch_match_plain_sums(spark):
    rng = random.Random(4)
    start = datetime(2026, 1, 5)
    second = lambda n: start + timedelta(seconds=n)
    orders = [(rng.randrange(3, 40), rng.randrange(30), rng.randrange(-5, 50)) for _ in range(200)]
    polls = [(f"p{i}", rng.choice([None, *range(3, 40)]), rng.randrange(32)) for i in range(150)]
    got = {r.request_id: r.point_amt for r in curve.points_as_of(
        spark.createDataFrame([(b, second(s), a) for b, s, a in orders], "batch_id long, received_at timestamp, amt long"),
        spark.createDataFrame([(i, b, second(s)) for i, b, s in polls],
                              "request_id string, committed_batch long, _lagged timestamp"), (3, 39)).collect()}
    want = {i: sum(a for b, s, a in orders if b <= upto and s <= at) for i, upto, at in polls
            if upto is not None and any(b <= upto and s == at for b, s, _ in orders)}
    assert want and got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curve_polls_see_only_committed_batches(spark, folder):
    path = os.path.join(data_root(), folder)
    con = duck(path)
    rows = dashboard.dashboard_poll_service(spark, path).where("function_name = 'xtime_Amt'").collect()
    assert rows
    for r in rows:
        want = con.execute(CURVE_POINT, [r.request_id, r.committed_batch]).fetchone()
        assert r.point_amt == (want[0] if want else None), r.request_id


def test_ranking_polls_see_the_top_ten_as_committed(spark):
    import json
    path = os.path.join(data_root(), "sf0.001")
    con = duck(path)
    rows = (dashboard.dashboard_poll_service(spark, path)
            .where("function_name = 'shop_ranking'").collect())
    assert rows
    for r in rows:
        if r.committed_batch is None:
            assert r.ranking == "[]"
            continue
        want = [{"shop_id": s, "shop_name": name, "amt_sum": a}
                for s, name, a in con.execute(TOP_TEN, [r.committed_batch]).fetchall()]
        assert json.loads(r.ranking) == want, r.request_id


def test_running_sum_holds_over_nulls_in_later_chunks(spark):
    rows = [("a", 0, None), ("a", 1, 5), *(("a", i, None) for i in range(2, 40)), ("a", 40, 2)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    got = keyed_running_sum(df, ["k"], ["at"], "v", "total", num_chunks=8).orderBy("at").collect()
    assert [r.total for r in got] == [None, *[5] * 39, 7]


def test_top_k_as_of_over_a_wide_range(spark):
    rnd, wide = random.Random(8), 2**20
    held = [(i, rnd.randrange(99), *sorted(rnd.randrange(-9, wide + 9) for _ in "se")) for i in range(300)]
    held += [(300, 50, 0, wide), (301, 99, 7, 7), (302, 99, 8, 9), (303, 60, wide - 1, 2**62)]
    points = [0, 7, 8, 9, wide - 1, *(rnd.randrange(wide) for _ in range(40))]
    top = top_k_as_of(spark.createDataFrame(held, "id long, amt long, s long, e long"), "s", "e", [F.desc("amt"), F.asc("id")],
                      spark.createDataFrame([(p,) for p in sorted(set(points))], "p long"), "p", 3, point_range=(0, wide - 1))
    got = {(r.p, r["rank"]): r.id for r in top.collect()}
    assert got == {(p, n): i for p in points for n, (_, i) in enumerate(sorted((-a, i) for i, a, s, e in held if s <= p < e)[:3], 1)}
    # generated code for longer expressions isn't compiled, and runs many times slower
    assert len(top._jdf.queryExecution().optimizedPlan().toString()) < 20_000
