"""Grouped aggregates of the sales feed: per batch, per group and up a
category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_sums(batches: DataFrame, accepted: DataFrame) -> DataFrame:
    """One total per batch in ``batches``; 0 for a batch with no accepted row."""
    sums = accepted.groupBy("batch_id").agg(F.sum("amt").alias("_s"))
    return (batches.select("batch_id").distinct().join(sums, "batch_id", "left")
            .select("batch_id", F.coalesce("_s", F.lit(0)).cast("long").alias("amt_sum")))


def group_sum(df: DataFrame, keys: list[str], value: str = "amt") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias("amt_sum"))


def group_count(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"))


def group_sum_count(df: DataFrame, keys: list[str], value: str = "amt") -> DataFrame:
    """Sum and count in one pass (one aggregation, final per group)."""
    return df.groupBy(*keys).agg(F.sum(value).alias("amt_sum"),
                                 F.count(F.lit(1)).alias("order_count"))


def hierarchy_rollup(df: DataFrame, levels: list[str], value: str = "amt") -> DataFrame:
    """Sums up a category tree with depth, leaf flag and sibling rank.

    ``rollup`` gives every node in one aggregation; ``grouping_id`` tells
    the depth.  Siblings (same parent) are ranked by the sum descending,
    then by name.  Rows with a null level are left out of the tree.
    """
    clean = df.dropna(subset=list(levels))
    depth_max = len(levels)
    agg = (clean.rollup(*levels)
           .agg(F.sum(value).alias("amt_sum"), F.grouping_id().alias("_gid")))
    # grouping_id has a 1 bit for every rolled-up level; depth counts kept levels
    depth = F.lit(depth_max) - F.bit_count(F.col("_gid"))
    agg = agg.withColumn("depth", depth.cast("int"))
    name = F.coalesce(*[F.col(c) for c in reversed(levels)])
    parent = F.struct(F.col("depth"), *[
        F.when(F.col("depth") > i + 1, F.col(c)) for i, c in enumerate(levels)])
    w = Window.partitionBy(parent).orderBy(F.col("amt_sum").desc(), name.asc_nulls_first())
    return agg.select(
        "depth", *levels, F.col("amt_sum").cast("long").alias("amt_sum"),
        (F.col("depth") == depth_max).alias("is_leaf"),
        F.row_number().over(w).cast("int").alias("sibling_rank"))
