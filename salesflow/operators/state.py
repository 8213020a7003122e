"""Incremental merges of one delivery's per-key deltas into stored totals.

The stored table has one row per key.  A delivery is one attempt of one
batch; its deltas are summed per key first (map-side), so a merge touches one
row per key and is a single full outer join of the stored table with the
deltas -- the stored table's keys are the only thing shuffled, and with the
table bucketed or partitioned by key the join is co-located.

Three disciplines:

* ``merge_skip_replayed``: a key already stamped with the batch ignores the
  delivery (exact when a retry repeats its batch);
* ``merge_revised_batch``: a retry replaces the earlier attempt's
  contribution, keys only the earlier attempt touched are rolled back;
* ``merge_at_least_once``: every delivery adds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_deltas(orders: DataFrame, key: str = "shop_id", value: str = "amt") -> DataFrame:
    """Per-key delta of one delivery: key, delta."""
    return orders.groupBy(F.col(key).alias("key")).agg(F.sum(value).alias("delta"))


def merge_skip_replayed(state: DataFrame, deltas: DataFrame, batch_id: int) -> DataFrame:
    """state: key, value, batch_id.  Keys stamped with ``batch_id`` keep their
    value; others add their delta and take the stamp."""
    j = state.join(deltas, "key", "full_outer")
    touched = F.col("delta").isNotNull()
    stamped = F.col("batch_id") == F.lit(batch_id)
    apply = touched & ~F.coalesce(stamped, F.lit(False))
    return j.select(
        "key",
        F.when(apply, F.coalesce("value", F.lit(0)) + F.col("delta")).otherwise(F.col("value"))
        .cast("long").alias("value"),
        F.when(apply, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("long").alias("batch_id"))


def merge_revised_batch(state: DataFrame, deltas: DataFrame, batch_id: int,
                        is_retry: bool) -> DataFrame:
    """state: key, value, prev_value, batch_id, prev_batch_id.

    A key already stamped with ``batch_id`` starts again from its value
    before that batch, so a retry replaces the earlier attempt.  On a retry,
    a stamped key the retry does not touch is rolled back to its previous
    value and batch (and dropped if the failed attempt created it); its
    value before that earlier batch is not kept, so ``prev_value`` becomes
    null there."""
    j = state.join(deltas, "key", "full_outer")
    touched = F.col("delta").isNotNull()
    stamped = F.coalesce(F.col("batch_id") == F.lit(batch_id), F.lit(False))
    base = F.when(stamped, F.col("prev_value")).otherwise(F.col("value"))
    base_batch = F.when(stamped, F.col("prev_batch_id")).otherwise(F.col("batch_id"))
    rolled_back = stamped & ~touched & F.lit(is_retry)
    out = j.select(
        "key",
        F.when(touched, F.coalesce(base, F.lit(0)) + F.col("delta"))
        .when(rolled_back, F.col("prev_value")).otherwise(F.col("value")).cast("long").alias("value"),
        F.when(touched, base).when(rolled_back, F.lit(None))
        .otherwise(F.col("prev_value")).cast("long").alias("prev_value"),
        F.when(touched, F.lit(batch_id)).when(rolled_back, F.col("prev_batch_id"))
        .otherwise(F.col("batch_id")).cast("long").alias("batch_id"),
        F.when(touched, base_batch).when(rolled_back, F.lit(None))
        .otherwise(F.col("prev_batch_id")).cast("long").alias("prev_batch_id"),
        rolled_back.alias("_rolled"))
    # a key created by the failed attempt alone disappears with it
    return out.where(~(F.col("_rolled") & F.col("batch_id").isNull())).drop("_rolled")


def merge_at_least_once(state: DataFrame, deltas: DataFrame) -> DataFrame:
    """state: key, value.  Every delivery adds its delta."""
    j = state.join(deltas, "key", "full_outer")
    return j.select("key", (F.coalesce("value", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                    .cast("long").alias("value"))


def apply_increments(counters: DataFrame, increments: DataFrame, key: str = "row_key") -> DataFrame:
    """Add summed increments to stored counters: key, count."""
    deltas = increments.groupBy(key).agg(F.sum("delta").alias("_d"))
    j = counters.join(deltas, key, "full_outer")
    return j.select(key, (F.coalesce("count", F.lit(0)) + F.coalesce("_d", F.lit(0)))
                    .cast("long").alias("count"))


# --- many ordered batches at once, without a loop over them ---------------
#
# Batches apply in ascending order and stamp the keys they touch, so only the
# stamp that a key starts with can ever meet its own batch again, and only if no
# earlier batch touches the key first.  That leaves one comparison per key.


def _touched(batch_deltas: DataFrame) -> DataFrame:
    """Per key: sum of its deltas, its last batch, and its first batch with that one's delta."""
    return batch_deltas.groupBy("key").agg(
        F.sum("delta").alias("_sum"), F.max("batch_id").alias("_last"), F.min(F.struct("batch_id", "delta")).alias("_first"))


def merge_batches_skip_replayed(state: DataFrame, batch_deltas: DataFrame) -> DataFrame:
    """``merge_skip_replayed`` for all of ``batch_deltas`` (key, batch_id, delta; one row
    per key and batch) in order of ``batch_id``.  state: key, value, batch_id."""
    both = state.select("key", "value", "batch_id").join(_touched(batch_deltas), "key", "full_outer")
    skipped = F.when(F.col("batch_id") == F.col("_first.batch_id"), F.col("_first.delta"))
    return both.select(
        "key", (F.coalesce("value", F.lit(0)) + F.coalesce("_sum", F.lit(0)) - F.coalesce(skipped, F.lit(0))).alias("value"),
        F.coalesce("_last", "batch_id").alias("batch_id"))


def resume_batches(state: DataFrame, batch_deltas: DataFrame, batches: DataFrame) -> DataFrame:
    """Totals after a run that stopped while it wrote a batch is taken up again: key, value.

    state: key, value, prev_value, batch_id.  Each of ``batches`` (batch_id), in order,
    first takes back what the stopped run had written of it: keys stamped with it return
    to ``prev_value``, or vanish if that is null, also where the batch has nothing for
    them.  Then its ``batch_deltas`` (key, batch_id, delta) are added."""
    repeated = state.join(batches.select("batch_id").distinct(), "batch_id", "left_semi").select("key", F.lit(True).alias("_again"))
    both = state.join(repeated, "key", "left").join(_touched(batch_deltas), "key", "full_outer")
    taken_back = F.col("_again") & (F.col("_first").isNull() | (F.col("batch_id") <= F.col("_first.batch_id")))
    base = F.when(taken_back, F.col("prev_value")).otherwise(F.col("value"))
    return (both.select("key", base.alias("_base"), "_sum").where("_base is not null or _sum is not null")
            .select("key", (F.coalesce("_base", F.lit(0)) + F.coalesce("_sum", F.lit(0))).alias("value")))
