"""Operators over the raw order feed: filters, sampling, observation and
quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from salesflow.session import ensure_checkpoint_dir

COPIES = 10_000  # equal rows that are numbered in one go
BROADCAST_ROWS = 1_000_000  # of 16 bytes


def at_least(df: DataFrame, col: str, n) -> DataFrame:
    """Rows with ``col >= n`` (inclusive)."""
    return df.where(F.col(col) >= F.lit(n))


def at_most(df: DataFrame, col: str, n) -> DataFrame:
    """Rows with ``col <= n`` (inclusive)."""
    return df.where(F.col(col) <= F.lit(n))


def not_null(df: DataFrame, *cols: str) -> DataFrame:
    """Rows where every named column is non-null; others pass unchanged."""
    return df.dropna(subset=list(cols))


def within_terms(df: DataFrame, col: str, terms: list[str]) -> DataFrame:
    """Rows whose ``col`` occurs as a substring of at least one term.

    The test runs term-contains-word, case-sensitively, so the empty string
    is kept and a word that merely contains a term is not."""
    arr = F.array(*[F.lit(t) for t in terms])
    return df.where(F.exists(arr, lambda t: F.contains(t, F.col(col))))


def sample_rows(df: DataFrame, fraction: float = 0.004, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw hashes the row, its number among equal rows and the seed, so it
    doesn't depend on how files are split or tasks are run."""
    draw = lambda copy: F.shiftrightunsigned(F.xxhash64("_row", copy, F.lit(seed)), 11) / F.lit(float(1 << 53))
    hashed = df.withColumn("_row", F.xxhash64(*df.columns))
    # only hashes are shuffled to count equal rows; a very common row is numbered in blocks
    copies = (hashed.groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / COPIES))))
              .withColumn("_copy", F.explode(F.sequence(F.col("_block") * COPIES + 1, F.least("_n", (F.col("_block") + 1) * COPIES)))))
    drawn = copies.where(draw(F.col("_copy").cast("int")) < fraction).groupBy("_row").agg(F.count(F.lit(1)).alias("_wanted"))
    ensure_checkpoint_dir(df.sparkSession)
    drawn = drawn.checkpoint()
    if drawn.count() <= BROADCAST_ROWS:  # the feed is then filtered where it is read
        drawn = F.broadcast(drawn)
    same = Window.partitionBy("_row").orderBy(F.lit(0))
    return (hashed.join(drawn, "_row").withColumn("_copy", F.row_number().over(same))
            .where("_copy <= _wanted").select(*df.columns))


def observe_feed(parsed: DataFrame, name: str = "feed") -> tuple[DataFrame, Observation]:
    """Attach running metrics to a parsed feed without changing its rows.

    Returns the observed frame and an ``Observation`` whose ``get`` gives
    rows, accepted, rejected and accepted revenue once an action has run.
    """
    obs = Observation(name)
    ok = F.col("reason").isNull()
    observed = parsed.observe(
        obs, F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("amt"))), F.lit(0)).alias("amt_sum"))
    return observed, obs


def batch_metrics(parsed: DataFrame) -> DataFrame:
    """Per (batch_id, attempt): rows, accepted, rejected, accepted revenue."""
    ok = F.col("reason").isNull()
    return parsed.groupBy("batch_id", "attempt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(ok, F.col("amt"))), F.lit(0)).cast("long").alias("amt_sum"))


def skew_report(parsed: DataFrame, part_col: str = "topic_partition",
                key_col: str = "shop_id") -> DataFrame:
    """Per partition: rows, accepted rows, distinct keys, the hottest key
    (most accepted rows, ties to the smallest key) and its share."""
    ok = F.col("reason").isNull()
    rows = parsed.groupBy(part_col).agg(F.count(F.lit(1)).alias("row_count"),
                                        F.count(F.when(ok, 1)).alias("accepted_count"))
    per_key = parsed.where(ok).groupBy(part_col, key_col).agg(F.count(F.lit(1)).alias("_n"))
    hottest = per_key.groupBy(part_col).agg(
        F.count(F.lit(1)).alias("distinct_shops"),
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(key_col).alias("_k"))).alias("_top"))
    return (rows.join(hottest, part_col, "left")
            .select(part_col, "row_count", "accepted_count",
                    F.coalesce("distinct_shops", F.lit(0)).cast("long").alias("distinct_shops"),
                    F.col("_top._k").alias("top_shop"),
                    (-F.col("_top._neg") / F.col("accepted_count")).cast("double").alias("top_share")))


def partition_profile(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Route rows by ``key`` into ``num_partitions`` hash partitions (as a
    keyed shuffle would) and report rows and distinct keys per partition:
    the skew a key-based routing produces."""
    routed = df.repartition(num_partitions, key).withColumn("partition", F.spark_partition_id())
    return routed.groupBy("partition").agg(F.count(F.lit(1)).alias("row_count"),
                                           F.count_distinct(key).alias("distinct_keys"))
