"""Hooks for users' own row, group and stateful logic, on Arrow batches.

Built-in column expressions cover every result in this package; these hooks
are for logic that cannot be written as expressions.  All of them move data
to Python in Arrow batches (pandas), never one row at a time.

Choosing a hook at scale: ``keep_rows``, ``append_columns`` and ``flat_map``
work row-locally and scale like any projection.  ``combine_per_group`` runs
an associative combine in two phases (within each input partition, then per
group), so a hot group is pre-reduced before the shuffle.  ``fold_per_key``
streams each key's rows in order through a fold, holding one key's state
at a time.  ``apply_per_group`` and ``apply_per_window`` hand a whole group
to one call and suit groups of bounded size (for example windows).
"""

from __future__ import annotations

from typing import Any, Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType, StructType

from salesflow.operators.windows import window_changes


def keep_rows(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series],
              columns: list[str]) -> DataFrame:
    """Rows for which ``predicate`` (a frame of ``columns`` -> booleans) is True."""
    @pandas_udf(BooleanType())
    def _keep(batch: pd.DataFrame) -> pd.Series:
        return predicate(batch).fillna(False).astype(bool)
    return df.where(_keep(F.struct(*columns)))


def append_columns(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   columns: list[str], schema: StructType) -> DataFrame:
    """Append the fields ``fn`` computes (one output row per input row)."""
    @pandas_udf(schema)
    def _derive(batch: pd.DataFrame) -> pd.DataFrame:
        return fn(batch)
    return df.withColumn("_new", _derive(F.struct(*columns))).select("*", "_new.*").drop("_new")


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
             schema: StructType) -> DataFrame:
    """Zero or more output rows per input row, batch by batch."""
    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(_run, schema)


def combine_per_group(df: DataFrame, keys: list[str], value: str, zero,
                      combine: Callable, schema: StructType) -> DataFrame:
    """Associative aggregate per group in two phases.

    ``combine(a, b)`` merges two partial results and ``zero`` is its
    identity.  Phase one reduces each input partition per group (pandas
    ``groupby``), phase two merges the partials per group; a hot group
    reaches phase two as one partial per input partition.
    """
    out_name = schema.fieldNames()[-1]

    def _fold(values: Iterable):
        acc = zero
        for v in values:
            acc = combine(acc, v)
        return acc

    def _partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = []
        for batch in batches:
            parts.append(batch.groupby(keys, dropna=False)[value].agg(lambda s: _fold(s)))
        if parts:
            merged = pd.concat(parts)
            res = merged.groupby(level=list(range(len(keys))), dropna=False).agg(lambda s: _fold(s))
            yield res.rename(out_name).reset_index().rename(columns={value: out_name})

    partial_schema = schema
    partials = df.select(*keys, value).mapInPandas(_partial, partial_schema)

    def _final(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys}
        row[out_name] = _fold(pdf[out_name])
        return pd.DataFrame([row])
    return partials.groupBy(*keys).applyInPandas(_final, schema)


def fold_per_key(df: DataFrame, key: str, order: list[str], init: Callable[[], object],
                 step: Callable[[object, dict], object], finish: Callable[[object, object], dict],
                 schema: StructType) -> DataFrame:
    """A sequential fold over each key's rows in ``order``.

    Rows are hash-partitioned by key and sorted by (key, order) inside each
    partition; the fold streams through them keeping one key's state, and
    ``finish(key, state)`` gives the output row of a key."""
    cols = df.columns

    def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, out = object(), None, []
        started = False
        for batch in batches:
            for rec in batch.to_dict("records"):
                k = rec[key]
                if not started or k != current:
                    if started:
                        out.append(finish(current, state))
                    current, state, started = k, init(), True
                state = step(state, rec)
            if out:
                yield pd.DataFrame(out)
                out = []
        if started:
            yield pd.DataFrame([finish(current, state)])
    return (df.repartition(key).sortWithinPartitions(key, *order).select(*cols)
            .mapInPandas(_run, schema))


def apply_per_group(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                    schema: StructType) -> DataFrame:
    """Run ``fn`` on each whole group; for groups of bounded size."""
    return df.groupBy(*keys).applyInPandas(fn, schema)


def aggregate_batches(df: DataFrame, keys: list[str], start: Callable[[], Any], update: Callable[[Any, pa.RecordBatch], Any],
                      finish: Callable[[tuple, Any], dict], schema: StructType | str) -> DataFrame:
    """Aggregate each group with an accumulator of the user's own.

    ``start()`` makes it, ``update(accumulator, batch)`` returns it after some rows of the
    group, and ``finish(key, accumulator)`` gives the group's row.  Rows come batch by
    batch, so a group may be larger than a worker's memory."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accumulator = start()
        for batch in batches:
            accumulator = update(accumulator, batch)
        yield pa.RecordBatch.from_pylist([finish(tuple(k.as_py() for k in key), accumulator)])

    return df.groupBy(*keys).applyInArrow(run, schema)


def apply_per_window(df: DataFrame, window_col: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: StructType) -> DataFrame:
    """Run ``fn`` on the rows of each window (a window id or ``window``
    struct column assigned beforehand)."""
    return df.groupBy(window_col).applyInPandas(fn, schema)


def apply_window_changes(df: DataFrame, ts: str, length: int, slide: int, schema: StructType | str,
                         fn: Callable[[pd.Timestamp, pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Run ``fn(window_start, entering, expiring)`` for each sliding time window that rows
    enter or leave.  Windows take ``length`` seconds and start every ``slide`` seconds;
    what one task holds is bounded by the rows of two windows."""
    columns = df.columns

    def run(window: pd.DataFrame) -> pd.DataFrame:
        rows = window[columns]
        return fn(window["window_start"].iloc[0], rows[window["entered"]], rows[window["expired"]])

    changes = window_changes(df, ts, length, slide).where("entered or expired")
    return changes.groupBy("window_start").applyInPandas(run, schema)
