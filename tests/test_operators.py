"""Operators on small rows built here, including odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from salesflow.functions.keys import chart_value, money_text, second_key, stamp_text
from salesflow.functions.text import java_split_tokens
from salesflow.operators import curve as C
from salesflow.operators import shops as S
from salesflow.operators import windows as W
from salesflow.operators.deliveries import committed_orders, first_touch_deltas
from salesflow.operators.feed import sample_rows, within_terms
from salesflow.operators.lookups import asof_latest, lagged_second
from salesflow.operators.ordering import global_row_number, keyed_running_sum
from salesflow.operators.parse import parse_sales_csv, parse_shop_orders, parse_stamped_sentences
from salesflow.operators.ranking import sort_records, top_k
from salesflow.operators.validation import validate_order_lines
from salesflow.sources.tables import CELL_MUTATIONS, FEED_MSGS, LOG_LINES, ORDER_MSGS

T0 = dt.datetime(2026, 11, 3, 12, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def order_rows(spark, rows):
    """rows: (batch_id, attempt, offset, value, second)"""
    data = [(off, 0, b, a, ts(sec), ts(sec), v) for b, a, off, v, sec in rows]
    return spark.createDataFrame(data, ORDER_MSGS)


# ---- parsing -------------------------------------------------------------

def test_java_split_tokens(spark):
    df = spark.createDataFrame([(" a  b  ",), ("   ",), ("",), ("x",), (None,)], "s string")
    got = [r[0] for r in df.select(java_split_tokens(F.col("s"))).collect()]
    assert got == [["", "a", "", "b"], [], [""], ["x"], None]


def test_parse_shop_orders_rules(spark):
    bodies = ["1007\t5", "001007\t5", "1007\t+5", "1007\t-3", "1007 \t5", "1007\t5\r",
              "１００７\t5", "35\tP03\tu07", None, "", "1007", "1007\t99999999999999999999",
              "1007\t5\textra", "1007\t1.5"]
    df = order_rows(spark, [(1, 1, i, b, i) for i, b in enumerate(bodies)])
    got = {r.msg_offset: (r.shop_id, r.amt, r.reason) for r in parse_shop_orders(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [
        ("1007", 5, None), ("001007", 5, None), ("1007", 5, None), ("1007", -3, None),
        (None, None, "shop"), (None, None, "amount"), (None, None, "shop"),
        (None, None, "amount"), (None, None, "null"), (None, None, "short"),
        (None, None, "short"), (None, None, "amount"), ("1007", 5, None), (None, None, "amount")]


def test_parse_sales_csv_shapes(spark):
    bodies = ["2026-11-03 10:00:00,8,Loze,kit", '2026-11-03 10:00:00,4,"Lo, ze",kit',
              "2026-11-03,2", "2026-11-31 10:00:00,2,A,B", "x,+2", ",3"]
    data = [(i, 0, 1, ts(i), b) for i, b in enumerate(bodies)]
    rows = parse_sales_csv(spark.createDataFrame(data, FEED_MSGS)).orderBy("msg_offset").collect()
    assert (rows[0].day, rows[0].event_ts, rows[0].amt, rows[0].city) == \
        ("2026-11-03", dt.datetime(2026, 11, 3, 10), 8, "Loze")
    # no quote handling: the quoted comma shifts city and product
    assert (rows[1].city, rows[1].product, rows[1].reason) == ('"Lo', ' ze"', None)
    assert (rows[2].day, rows[2].event_ts, rows[2].city) == ("2026-11-03", None, None)
    assert rows[3].event_ts is None and rows[3].amt == 2
    assert rows[4].reason == "amount"          # no '+' sign in this feed
    assert (rows[5].day, rows[5].amt) == ("", 3)


def test_parse_stamped_sentences(spark):
    bodies = ["2026.11.03_12:00:05.000000123 the cart", "nostamp", "2026.11.03_12:00:05.123000000 x"]
    data = [(i, 0, 1, ts(i), b) for i, b in enumerate(bodies)]
    rows = parse_stamped_sentences(spark.createDataFrame(data, FEED_MSGS)).orderBy("msg_offset").collect()
    assert rows[0].stamp_ts == dt.datetime(2026, 11, 3, 12, 0, 5, 123000)
    assert rows[0].sentence == "the cart"
    assert (rows[1].stamp, rows[1].sentence, rows[1].stamp_ts) == ("nostamp", None, None)
    assert rows[2].stamp_ts is None


def test_stamp_text_pads_milliseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 3, 12, 0, 5, 123456),)], "t timestamp")
    assert df.select(stamp_text(F.col("t"))).first()[0] == "2026.11.03_12:00:05.000000123"


# ---- formats and keys ----------------------------------------------------

def test_money_and_chart_formats(spark):
    df = spark.createDataFrame([(29949510,), (0,), (-1,), (10502450,)], "a bigint")
    rows = df.select(money_text(F.col("a")), chart_value(F.col("a"))).collect()
    assert [r[0] for r in rows] == ["29,949,510.00", "0.00", "invalid value", "10,502,450.00"]
    assert [float(r[1]) for r in rows] == [2994.95, 0.0, 0.0, 1050.25]


def test_second_key_with_lag_crosses_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 4, 0, 0, 1, 500000),)], "t timestamp")
    row = df.select(second_key(F.col("t")), second_key(F.col("t"), 2000)).first()
    assert tuple(row) == ("20261104-00:00:01", "20261103-23:59:59")


# ---- deliveries and stores ----------------------------------------------

@pytest.mark.parametrize("retry_amount,expected", [(5, (15, 15, 20)), (7, (17, 15, 22))])
def test_retry_disciplines(spark, retry_amount, expected):
    rows = [(1, 1, 1, "11\t10", 0), (2, 1, 2, "11\t5", 1), (2, 2, 2, f"11\t{retry_amount}", 2)]
    msgs = order_rows(spark, rows)
    opaque = S.opaque_totals(committed_orders(msgs)).first()
    trans = S.transactional_totals(first_touch_deltas(msgs)).first()
    accepted = parse_shop_orders(msgs).where("reason is null")
    least_once = S.at_least_once_totals(accepted).first()
    assert (opaque.value, trans.value, least_once.value) == expected
    assert (opaque.prev_value, opaque.batch_id) == (10, 2)


def test_revised_batch_leaves_no_trace_of_failed_attempt(spark):
    rows = [(1, 1, 1, "11\t10", 0), (2, 1, 2, "12\t5", 1), (2, 2, 3, "11\t1", 2)]
    got = {r.key: (r.value, r.prev_value, r.batch_id)
           for r in S.opaque_totals(committed_orders(order_rows(spark, rows))).collect()}
    assert got == {"11": (11, 10, 2)}


def test_leaderboard_ranks_numerically(spark):
    df = spark.createDataFrame([("a", 999), ("b", 1000), ("c", 1000)], "shop_id string, amt bigint")
    assert [r.shop_id for r in S.top_shops(df, 10).collect()] == ["b", "c", "a"]
    text = top_k(df.withColumn("t", F.col("amt").cast("string")), [F.col("t").desc(), "shop_id"], 3)
    assert [r.shop_id for r in text.orderBy("rank").collect()] == ["a", "b", "c"]


def test_sort_records_numbers_every_row(spark):
    df = spark.createDataFrame([(str(i), i % 7) for i in range(50)], "shop_id string, n bigint")
    got = sort_records(df, "n", descending=False).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 51))
    assert [(r.n, r.shop_id) for r in got] == sorted((i % 7, str(i)) for i in range(50))


def test_term_filter_runs_term_contains_word(spark):
    df = spark.createDataFrame([("apple",), ("Apple",), ("red apples",), ("",)], "token string")
    assert [r.token for r in within_terms(df, "token", ["red apple"]).collect()] == ["apple", ""]


# ---- curve and lookups ---------------------------------------------------

def test_curve_and_asof_lookup(spark):
    rows = [(1, 1, 1, "11\t5", 0), (1, 1, 2, "11\t7", 0), (1, 1, 3, "12\t3", 2)]
    curve = C.running_total_curve(committed_orders(order_rows(spark, rows)))
    assert [r.amt_sum for r in curve.orderBy("ts").collect()] == [12, 15]
    polls = spark.createDataFrame([(1, ts(3)), (2, ts(-5)), (3, ts(4))], "request_id long, at timestamp")
    polls = polls.select("request_id", lagged_second(F.col("at"), 2000).alias("lagged"))
    exact = polls.join(curve.select(F.col("ts").alias("lagged"), "amt_sum"), "lagged", "left")
    assert {r.request_id: r.amt_sum for r in exact.collect()} == {1: None, 2: None, 3: 15}
    asof = asof_latest(polls, "lagged", curve.select("ts", "amt_sum"), "ts", ["amt_sum"])
    assert {r.request_id: r.amt_sum for r in asof.collect()} == {1: 12, 2: None, 3: 15}


def test_asof_carries_across_buckets(spark):
    points = spark.createDataFrame([(ts(0), 1), (ts(7200), 2)], "t timestamp, v long")
    probes = spark.createDataFrame([(1, ts(3600)), (2, ts(7300)), (3, ts(-10))], "id long, p timestamp")
    got = {r.id: r.v for r in asof_latest(probes, "p", points, "t", ["v"]).collect()}
    assert got == {1: 1, 2: 2, 3: None}


# ---- windows -------------------------------------------------------------

AMOUNTS = [10, 20, 40, 80, 10, 20, 40, 80, 10, 20]


def numbered_amounts(spark):
    return spark.createDataFrame([(i + 1, a) for i, a in enumerate(AMOUNTS)], "rn long, amt long")


def test_count_windows_worked_case(spark):
    df = numbered_amounts(spark)
    tumbling = W.tumbling_count_windows(df, "amt", 3).orderBy("window_id").collect()
    assert [r.win_sum for r in tumbling] == [70, 110, 130]
    sliding = W.count_windows(df, "amt", 4, 3).orderBy("window_id").collect()
    assert [(r.win_sum, r.row_count) for r in sliding] == [(70, 3), (150, 4), (150, 4)]
    deltas = W.count_window_deltas(df, "amt", 4, 3).orderBy("window_id").collect()
    assert [r.delta for r in deltas] == [70, 80, 0]


def test_count_windows_with_gap_slide(spark):
    # slide longer than the window: rows between windows belong to none
    df = numbered_amounts(spark)
    got = W.count_windows(df, "amt", 2, 3).orderBy("window_id").collect()
    assert [(r.window_id, r.win_sum) for r in got] == [(1, 60), (2, 30), (3, 90)]
    deltas = W.count_window_deltas(df, "amt", 2, 3).orderBy("window_id").collect()
    assert [r.delta for r in deltas] == [60, -30, 60]


# ---- distributed numbering ----------------------------------------------

def test_global_row_number_matches_sort(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["f1", "f2", "f3"]), i, rnd.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "f string, line long, v long").repartition(7)
    got = global_row_number(df, ["f", "line"], num_chunks=5).collect()
    want = {(f, line): i + 1 for i, (f, line, _) in enumerate(sorted(rows))}
    assert {(r.f, r.line): r.rn for r in got} == want


def test_keyed_running_sum_with_hot_key_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(4000):
        key = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", None])
        rows.append((i, key, rnd.randint(-5, 50)))
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(6)
    got = {r.seq: r.running_total
           for r in keyed_running_sum(df, ["k"], ["seq"], "v", num_chunks=8).collect()}
    totals, want = {}, {}
    for seq, key, v in rows:
        totals[key] = totals.get(key, 0) + v
        want[seq] = totals[key]
    assert got == want


# ---- cell store ----------------------------------------------------------

def mutations(spark, rows):
    """rows: (op, row_key, version, value, second)"""
    data = [(i + 1, 1, ts(sec), "t", op, key, "info", "q", ver, val)
            for i, (op, key, ver, val, sec) in enumerate(rows)]
    return spark.createDataFrame(data, CELL_MUTATIONS)


def replay(rows):
    cells = {}
    for op, key, ver, val, sec in sorted(rows, key=lambda r: r[4]):
        eff = ver if (ver or 0) > 0 else int((ts(sec) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        versions = cells.setdefault(key, {})
        if op == "put":
            versions[eff] = val
        elif ver is not None and ver > 0:
            versions.pop(ver, None)
        elif versions:
            versions.pop(max(versions))
    return {k: (max(v), v[max(v)]) for k, v in cells.items() if v}


# ---- validation and sampling ---------------------------------------------

def test_validation_rules_and_dead_letters(spark):
    lines = ["1\t15.0\t2026-11-02 00:00:56\t6\tu", "2\t100.001\t2026-11-02", "3\t25.995\t3026-11-02",
             "", "4\tabc\t2026", "5\t 99.5 \t2026\r", "6\t100\t2026", "7\t-1.005\t2026"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], LOG_LINES)
    got = [(r.status, r.reason, r.attempts, None if r.amount is None else str(r.amount))
           for r in validate_order_lines(df).orderBy("line_no").collect()]
    assert got == [("accepted", None, 1, "15.00"), ("dead", "amount", 3, None),
                   ("dead", "date", 3, "26.00"), ("dead", "short", 3, None),
                   ("dead", "amount", 3, None), ("accepted", None, 1, "99.50"),
                   ("accepted", None, 1, "100.00"), ("accepted", None, 1, "-1.01")]


def test_sample_rows_is_reproducible_and_bounded(spark):
    n, p = 200_000, 0.004
    df = spark.range(n).withColumn("dup", F.lit(1))
    a = sorted(r.id for r in sample_rows(df, p, 5).collect())
    b = sorted(r.id for r in sample_rows(df, p, 5).collect())
    assert a == b
    assert abs(len(a) - p * n) <= 5 * (p * n) ** 0.5 + 5
    assert set(a) <= set(range(n))


def test_hierarchy_rollup_small_tree(spark):
    from salesflow.operators.aggregates import hierarchy_rollup
    df = spark.createDataFrame([("x", "p", 5), ("x", "q", 7), ("y", "p", 12), (None, "p", 100)],
                               "city string, product string, amt long")
    got = {(r.depth, r.city, r.product): (r.amt_sum, r.is_leaf, r.sibling_rank)
           for r in hierarchy_rollup(df, ["city", "product"]).collect()}
    assert got == {(0, None, None): (24, False, 1), (1, "x", None): (12, False, 1),
                   (1, "y", None): (12, False, 2), (2, "x", "q"): (7, True, 1),
                   (2, "x", "p"): (5, True, 2), (2, "y", "p"): (12, True, 1)}


def test_top_k_as_of_matches_brute_force(spark):
    from salesflow.operators.ranking import top_k_as_of
    rnd = random.Random(1)
    intervals = []
    for shop in range(40):
        start = rnd.randint(0, 30)
        while start < 150:
            nxt = start + rnd.randint(1, 40)
            intervals.append((f"s{shop}", start, nxt if nxt < 150 else 10 ** 12, rnd.randint(-50, 1000)))
            start = nxt
    probes = [(i, rnd.randint(-5, 170)) for i in range(60)]
    iv = spark.createDataFrame(intervals, "shop string, s long, e long, v long")
    pr = spark.createDataFrame(probes, "pid long, p long")
    got = {}
    for r in top_k_as_of(iv, "s", "e", [F.col("v").desc(), F.col("shop").asc()], pr, "p", 5).collect():
        got.setdefault(r.pid, []).append((r["rank"], r.shop, r.v))
    for pid, p in probes:
        live = sorted((-v, shop) for shop, s, e, v in intervals if s <= p < e)[:5]
        assert sorted(got.get(pid, [])) == [(i + 1, shop, -nv) for i, (nv, shop) in enumerate(live)]


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_numbering_and_running_sums_do_not_depend_on_chunking(spark, chunks):
    rnd = random.Random(chunks)
    rows = [(i, rnd.choice(["a", "b", "hot", "hot"]), rnd.randint(-3, 9)) for i in range(700)]
    df = spark.createDataFrame(rows, "seq long, k string, v long").repartition(rnd.randint(1, 9))
    numbered = {r.seq: r.rn for r in global_row_number(df, ["seq"], num_chunks=chunks).collect()}
    assert numbered == {i: i + 1 for i in range(700)}
    sums = {r.seq: r.running_total
            for r in keyed_running_sum(df, ["k"], ["seq"], "v", num_chunks=chunks).collect()}
    totals, want = {}, {}
    for seq, k, v in rows:
        totals[k] = totals.get(k, 0) + v
        want[seq] = totals[k]
    assert sums == want
