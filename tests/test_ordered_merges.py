"""Merges of many ordered batches against a plain loop over the batches."""

import random

import pytest

from salesflow.operators import offsets, state

DELTAS = "key string, batch_id long, delta long"


@pytest.fixture(scope="module")
def feed():
    rng = random.Random(3)
    stored = {f"s{i}": (rng.randrange(100), rng.randrange(1, 9), rng.choice([None, rng.randrange(50)])) for i in range(60)}
    deltas = {(f"s{rng.randrange(80)}", rng.randrange(3, 12)): rng.randrange(-5, 20) for _ in range(150)}
    return stored, deltas, [b for b in range(3, 12) if b != 7]


def tables(spark, feed):
    stored, deltas, batches = feed
    return (spark.createDataFrame([(k, *v) for k, v in stored.items()], "key string, value long, batch_id long, prev_value long"),
            spark.createDataFrame([(*k, d) for k, d in deltas.items() if k[1] != 7], DELTAS),
            spark.createDataFrame([(b,) for b in batches * 2], "batch_id long"))


def test_batches_skip_keys_that_carry_their_stamp(spark, feed):
    stored, deltas, _ = feed
    state_table, delta_table, _ = tables(spark, feed)
    want = {k: v[:2] for k, v in stored.items()}
    for (key, batch), delta in sorted(deltas.items(), key=lambda x: x[0][1]):
        value, stamp = want.get(key, (0, None))
        if batch != 7 and stamp != batch:
            want[key] = value + delta, batch
    found = state.merge_batches_skip_replayed(state_table, delta_table).collect()
    assert {r.key: (r.value, r.batch_id) for r in found} == want
    assert len(found) == len(want)


def test_a_stopped_batch_is_undone_before_it_is_applied(spark, feed):
    stored, deltas, batches = feed
    want = dict(stored)
    for batch in batches:
        for key, (_, stamp, before) in list(want.items()):
            if stamp == batch:
                want[key] = before, None, None
                if before is None:
                    del want[key]
        for (key, b), delta in deltas.items():
            if b == batch:
                want[key] = want.get(key, (0,))[0] + delta, batch, want.get(key, (None,))[0]
    found = state.resume_batches(*tables(spark, feed)).collect()
    assert {r.key: r.value for r in found} == {k: v[0] for k, v in want.items()}
    assert len(found) == len(want)


def test_batches_of_nothing_change_nothing(spark, feed):
    state_table, delta_table, batches = tables(spark, feed)
    kept = state.merge_batches_skip_replayed(state_table, delta_table.limit(0))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, state_table.select("key", "value", "batch_id").collect()))
    assert state.resume_batches(state_table, delta_table.limit(0), batches.limit(0)).count() == state_table.count()


def test_missing_ranges_do_not_depend_on_blocks(spark):
    rng = random.Random(1)
    have = sorted(set(rng.sample(range(5, 400), 150)) | {5, 399})
    rows = [("f", 0, o, "x") for o in have] + [("f", 0, 5, "x"), ("f", 1, 7, "y"), ("g", 0, 3, None), ("g", 0, 3, "z")]
    msgs = spark.createDataFrame(rows, "feed string, topic_partition int, msg_offset long, value string")
    want = [("f", 0, a + 1, b - 1) for a, b in zip(have, have[1:]) if b - a > 1]
    for block in (7, 1000):
        assert sorted(map(tuple, offsets.missing_ranges(msgs, block).collect())) == want
    audit = {(r.feed, r.topic_partition): r for r in offsets.delivery_audit(msgs).collect()}
    assert audit["f", 0].missing == sum(b - a + 1 for _, _, a, b in want)
    assert (audit["f", 0].repeated, audit["f", 0].conflicting) == (1, 0)
    assert (audit["g", 0].row_count, audit["g", 0].messages, audit["g", 0].conflicting) == (2, 1, 1)
