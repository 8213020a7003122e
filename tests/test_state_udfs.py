"""Incremental merges and user hooks on small rows."""

import pandas as pd
import pytest
from pyspark.sql import types as T

from salesflow.operators import state as ST
from salesflow.operators import udfs as U


def deltas(spark, pairs):
    return spark.createDataFrame(pairs, "key string, delta long")


@pytest.mark.parametrize("retry,expected", [(5, (15, 15, 20)), (7, (15, 17, 22))])
def test_merges_worked_cases(spark, retry, expected):
    # total 10 after batch 1; batch 2 adds 5, then is delivered again with `retry`
    skip = spark.createDataFrame([("s", 10, 1)], "key string, value long, batch_id long")
    revised = spark.createDataFrame([("s", 10, None, 1, None)],
                                    "key string, value long, prev_value long, batch_id long, "
                                    "prev_batch_id long")
    least = spark.createDataFrame([("s", 10)], "key string, value long")
    for attempt, amt in ((1, 5), (2, retry)):
        d = deltas(spark, [("s", amt)])
        skip = ST.merge_skip_replayed(skip, d, 2)
        revised = ST.merge_revised_batch(revised, d, 2, is_retry=attempt > 1)
        least = ST.merge_at_least_once(least, d)
    assert (skip.first().value, revised.first().value, least.first().value) == expected


def test_revised_batch_rolls_back_keys_of_the_failed_attempt(spark):
    state = spark.createDataFrame([("a", 10, None, 1, None)],
                                  "key string, value long, prev_value long, batch_id long, "
                                  "prev_batch_id long")
    state = ST.merge_revised_batch(state, deltas(spark, [("a", 3), ("b", 4)]), 2, is_retry=False)
    state = ST.merge_revised_batch(state, deltas(spark, [("c", 1)]), 2, is_retry=True)
    got = {r.key: (r.value, r.batch_id) for r in state.collect()}
    assert got == {"a": (10, 1), "c": (1, 2)}


def test_apply_increments(spark):
    counters = spark.createDataFrame([("x", 5), ("y", 1)], "row_key string, count long")
    inc = spark.createDataFrame([("x", 2), ("x", -1), ("z", 0)], "row_key string, delta long")
    got = {r.row_key: r["count"] for r in ST.apply_increments(counters, inc).collect()}
    assert got == {"x": 6, "y": 1, "z": 0}


def test_row_hooks(spark):
    df = spark.createDataFrame([(i, f"w{i % 3}") for i in range(30)], "n long, w string")
    kept = U.keep_rows(df, lambda b: b["n"] % 2 == 0, ["n"])
    assert kept.count() == 15
    schema = T.StructType([T.StructField("double", T.LongType()), T.StructField("tag", T.StringType())])
    derived = U.append_columns(df, lambda b: pd.DataFrame({"double": b["n"] * 2, "tag": b["w"] + "!"}),
                               ["n", "w"], schema)
    assert {(r.n, r.double, r.tag) for r in derived.collect()} == {(i, 2 * i, f"w{i % 3}!") for i in range(30)}
    out_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("k", T.LongType())])
    exploded = U.flat_map(df, lambda b: b.loc[b.index.repeat(b["n"] % 3)].assign(k=1)[["n", "k"]],
                          out_schema)
    assert exploded.count() == sum(i % 3 for i in range(30))


def test_combine_per_group_matches_sum_with_hot_group(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i) for i in range(3000)] + [(None, 5)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("total", T.LongType())])
    got = {r.k: r.total for r in U.combine_per_group(df, ["k"], "v", 0, lambda a, b: a + b, schema).collect()}
    want = {}
    for k, v in rows:
        want[k] = want.get(k, 0) + v
    assert got == want


def test_fold_per_key_in_order(spark):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), ("a", 2, "w")]
    df = spark.createDataFrame(rows, "k string, seq long, s string")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("joined", T.StringType())])
    got = U.fold_per_key(df, "k", ["seq"], lambda: "", lambda acc, rec: acc + rec["s"],
                         lambda k, acc: {"k": k, "joined": acc}, schema)
    assert {r.k: r.joined for r in got.collect()} == {"a": "ywx", "b": "z"}


def test_group_and_window_hooks(spark):
    df = spark.createDataFrame([(1, 10), (1, 20), (2, 5)], "window_id long, amt long")
    schema = T.StructType([T.StructField("window_id", T.LongType()), T.StructField("s", T.LongType())])
    fn = lambda p: pd.DataFrame({"window_id": [p["window_id"].iloc[0]], "s": [p["amt"].sum()]})
    assert {r.window_id: r.s for r in U.apply_per_window(df, "window_id", fn, schema).collect()} == {1: 30, 2: 5}
    assert U.apply_per_group(df, ["window_id"], fn, schema).count() == 2


def test_an_accumulator_sees_a_large_group_batch_by_batch(spark):
    df = spark.range(60_000).selectExpr("if(id < 50000, 'hot', 'cold') as k", "id as v")
    update = lambda state, batch: (state[0] + 1, state[1] + sum(batch["v"].to_pylist()))
    finish = lambda key, state: {"k": key[0], "batches": state[0], "total": state[1]}
    found = {r.k: r for r in U.aggregate_batches(df, ["k"], lambda: (0, 0), update, finish, "k string, batches long, total long").collect()}
    assert {k: r.total for k, r in found.items()} == {"hot": sum(range(50_000)), "cold": sum(range(50_000, 60_000))}
    assert found["hot"].batches > 1
