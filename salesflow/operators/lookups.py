"""Lookups of stream or request rows against stored state and dimensions.

Every join here is a lookup by key.  Nothing is hinted: adaptive execution
broadcasts a side once its measured size allows, and otherwise splits skewed
keys of a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.text import java_split_tokens


def attach_names(totals: DataFrame, names: DataFrame, key: str = "shop_id") -> DataFrame:
    """Left-join display names on an exact key match; unknown ids keep their
    row with a null name."""
    dim = names.select(F.col("shop_id").alias(key), "shop_name")
    return totals.join(dim, key, "left")


def request_tokens(requests: DataFrame, function_name: str) -> DataFrame:
    """Tokens of the requests for one function, one row per token with its
    1-based position; repeats are kept.  Requests with null args give none."""
    reqs = requests.where((F.col("function_name") == function_name) & F.col("args").isNotNull())
    return (reqs.select("request_id",
                        F.posexplode(java_split_tokens(F.col("args"))).alias("_p", "token"))
            .select("request_id", (F.col("_p") + 1).cast("int").alias("pos"), "token"))


def lookup_left(tokens: DataFrame, state: DataFrame, token_col: str, key_col: str) -> DataFrame:
    """Every token with the state row stored under it, or nulls on a miss."""
    return tokens.join(state.withColumnRenamed(key_col, token_col), token_col, "left")


def lookup_inner(tokens: DataFrame, state: DataFrame, token_col: str, key_col: str) -> DataFrame:
    """Tokens that hit a stored key, with its state; misses are dropped."""
    return tokens.join(state.withColumnRenamed(key_col, token_col), token_col, "inner")


def lagged_second(ts: Column, lag_ms: int) -> Column:
    """``ts`` minus ``lag_ms`` milliseconds, truncated to the second."""
    shifted = F.timestamp_micros(F.unix_micros(ts) - F.lit(lag_ms * 1000))
    return F.date_trunc("second", shifted)


def asof_latest(probes: DataFrame, probe_ts: str, points: DataFrame, point_ts: str,
                carry: list[str], bucket_unit: str = "hour") -> DataFrame:
    """For each probe row, the latest point at or before its time.

    Probes and points are unioned and bucketed by ``bucket_unit``; inside a
    bucket a running ``last(..., ignorenulls)`` carries the latest point to
    each probe.  A probe whose bucket has no earlier point takes the last
    point of the nearest earlier bucket from a small per-bucket table.  No
    pairs are formed, so the work stays linear in probes plus points.
    ``carry`` names the point columns returned (null when no point exists).
    """
    packed = F.struct(F.col(point_ts).alias("_pt"), *[F.col(c) for c in carry])
    pts = points.select(F.col(point_ts).alias("_t"), F.lit(0).alias("_kind"),
                        packed.alias("_point"))
    probe_cols = [c for c in probes.columns]
    prb = probes.select(F.col(probe_ts).alias("_t"), F.lit(1).alias("_kind"),
                        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"))
    u = (pts.unionByName(prb, allowMissingColumns=True)
         .withColumn("_b", F.date_trunc(bucket_unit, F.col("_t"))))
    w = Window.partitionBy("_b").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("_lp", F.last("_point", ignorenulls=True).over(w))
    buckets = u.groupBy("_b").agg(F.max(F.when(F.col("_kind") == 0, F.col("_point"))).alias("_bl"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_b", F.last("_bl", ignorenulls=True).over(before).alias("_carry"))
    hits = (u.where(F.col("_kind") == 1).join(carried, "_b", "left")
            .withColumn("_res", F.coalesce("_lp", "_carry")))
    return hits.select(*[F.col("_probe")[c].alias(c) for c in probe_cols],
                       *[F.col("_res")[c].alias(c) for c in carry])
