"""Keys that fall silent: gaps between their events that are too long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def silences(events: DataFrame, key: str, ts: str, seconds: int, until: Column) -> DataFrame:
    """Every gap of more than ``seconds`` after an event of a key: key, ``last_at``,
    ``alert_at`` and ``resumed_at``, which is null for a gap that still lasts at ``until``.

    Within spans of ``seconds`` no gap can be too long, so only the first and the last
    event of each span are compared, and a key with very many events is no burden."""
    span = F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
    ends = events.groupBy(key, span.alias("_span")).agg(F.min(ts).alias("_first"), F.max(ts).alias("last_at"))
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_span"))
    alert = F.col("last_at") + F.make_interval(secs=F.lit(seconds))
    return (ends.withColumn("resumed_at", following).withColumn("alert_at", alert)
            .where(F.coalesce("resumed_at", until) > F.col("alert_at"))
            .select(key, "last_at", "alert_at", "resumed_at"))
