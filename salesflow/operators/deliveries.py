"""Which deliveries of a retried micro-batch count.

A feed row is one delivery of a message to a micro-batch attempt.  Batches
can be retried: a retry may repeat its batch or carry revised contents, and
the highest attempt of a batch is the one that completed.  These operators
pick the rows that count under the two commit disciplines the dashboard jobs
support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.parse import is_shop_order, parse_shop_orders

FEW_ATTEMPTS = 4  # that get a column each


def latest_attempts(msgs: DataFrame) -> DataFrame:
    """Rows of the committed (highest) attempt of each batch.

    The highest attempt per batch is a small aggregate (one row per batch);
    the semi join against it is planned by AQE, which broadcasts it when its
    measured size allows and otherwise splits skewed batches.
    """
    latest = msgs.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return msgs.join(latest, ["batch_id", "attempt"], "left_semi")


def committed_deliveries(msgs: DataFrame) -> DataFrame:
    """``latest_attempts`` with each message once."""
    return dedupe_deliveries(latest_attempts(msgs))


def commit_times(msgs: DataFrame, block: int = 10_000) -> DataFrame:
    """batch_id, committed_at: when the last row of a batch's committed attempt was read,
    but never before a batch with a smaller id.

    The running maximum is taken in blocks of ids, and over one row per block."""
    read = (msgs.groupBy("batch_id").agg(F.max(F.struct("attempt", "received_at")).alias("_last"))
            .select("batch_id", F.col("_last.received_at").alias("_read"), F.floor(F.col("batch_id") / block).alias("_block")))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = read.groupBy("_block").agg(F.max("_read").alias("_all")).select("_block", F.max("_all").over(earlier).alias("_before"))
    within = F.max("_read").over(Window.partitionBy("_block").orderBy("batch_id"))
    return (read.withColumn("_within", within).join(blocks, "_block")
            .select("batch_id", F.greatest("_within", "_before").alias("committed_at")))


def accepted_orders(msgs: DataFrame, *more: str) -> DataFrame:
    """Shop orders of the feed, each message once in each delivery, with the columns ``more``.

    Only good copies are chosen from, so a damaged copy never hides a good one.
    Copies are shuffled with their raw body alone, which is parsed once one is chosen."""
    good = msgs.select("topic_partition", "msg_offset", "batch_id", "attempt", "received_at", "value", *more).where(is_shop_order(F.col("value")))
    return parse_shop_orders(dedupe_deliveries(good)).drop("reason")


def dedupe_deliveries(msgs: DataFrame) -> DataFrame:
    """One row per message within each delivery (batch_id, attempt).

    Copies of a message should be identical, but a copy can arrive with a
    lost (null) body; the copy kept is the one with a body, then the
    earliest arrival, then the smallest body text, so the choice never
    depends on row order.
    """
    keys = [c for c in ("batch_id", "attempt", "topic_partition", "msg_offset")
            if c in msgs.columns]
    rest = [c for c in msgs.columns if c not in keys]
    return pick_copy(msgs, keys, rest)


def pick_copy(msgs: DataFrame, keys: list[str], cols: list[str],
              order: tuple[str, ...] = ("received_at",)) -> DataFrame:
    """One row per ``keys``: the copy with a non-null ``value`` first, then
    the smallest ``order`` columns, then the smallest value, then the smallest
    other columns that aren't null.

    ``row_number() == 1`` over the key is planned with a per-partition group
    limit before the shuffle, so repeated copies of a hot key are trimmed on
    the map side, and only one sort is needed."""
    lead = [F.col(c).asc() for c in order if c in cols]
    tail = [F.col(c).asc_nulls_last() for c in cols if c not in order and c != "value"]
    if "value" in cols:
        lead = [F.col("value").isNull().asc()] + lead
        tail = [F.col("value").asc()] + tail
    w = Window.partitionBy(*keys).orderBy(*(lead + tail)) if lead + tail else \
        Window.partitionBy(*keys).orderBy(*keys)
    return (msgs.select(*keys, *cols).withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def committed_orders(msgs: DataFrame, *more: str) -> DataFrame:
    """Accepted shop orders of the committed deliveries.

    Columns: topic_partition, msg_offset, batch_id, attempt, received_at,
    shop_id, amt and ``more``, such as produced_at.
    """
    return accepted_orders(latest_attempts(msgs), *more)


def first_touch_deltas(msgs: DataFrame) -> DataFrame:
    """Per (shop, batch) delta under the transactional discipline.

    Deliveries are applied in (batch_id, attempt) order, and a shop already
    stamped with a batch ignores any later delivery of that batch.  So each
    shop keeps, for each batch, the delta of the lowest attempt that touched
    it; within a delivery each message counts once.

    While the feed has few different attempt numbers, each is summed in a column
    of its own, so that orders are shuffled by shop and batch only once.
    """
    orders = accepted_orders(msgs)
    attempts = [r[0] for r in msgs.select("attempt").distinct().limit(FEW_ATTEMPTS + 1).collect()]
    if attempts and len(attempts) <= FEW_ATTEMPTS:
        attempts.sort(key=lambda a: (a is not None, a))
        deltas = [F.sum(F.when(F.col("attempt").eqNullSafe(a), F.col("amt"))) for a in attempts]
        return orders.groupBy("shop_id", "batch_id").agg(F.coalesce(*deltas).alias("delta"))
    per_delivery = orders.groupBy("shop_id", "batch_id", "attempt").agg(F.sum("amt").alias("delta"))
    first = F.min(F.struct("attempt", "delta"))
    return (per_delivery.groupBy("shop_id", "batch_id").agg(first.alias("_f"))
            .select("shop_id", "batch_id", F.col("_f.delta").alias("delta")))
