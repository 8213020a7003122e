"""Removes lines that many documents repeat, and can take documents back.

An index keeps which lines each document refers to, how many documents refer to
each line, and, for lines that are referred to often enough to go, sharded cuckoo
filters.  Adding or removing documents changes the counts; a line whose count
crosses the limit enters its shard's filter or leaves it.  Cleaning asks the filters
first, so only the few lines that may be repeated are looked up in the counts,
which decide.

Lines are told apart by a 128-bit hash of their key: the line without ASCII white
space at its ends, A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import cuckoo
from salesflow.llm.storage import stored

LINE = ["high", "low"]
SHIPPED_FILTERS = 64 << 20  # bytes; larger filters stay where they are


class LineIndex(NamedTuple):
    """Written tables; every change returns a new index and leaves the old one."""
    references: DataFrame  # doc_id, high, low: a row for each document and line key
    counts: DataFrame  # high, low, documents
    filters: DataFrame  # shard, cells: the lines that ``least_documents`` hold
    least_documents: int
    least_length: int
    shards: int


def empty_index(spark: SparkSession, least_documents: int = 3, least_length: int = 20, shards: int = 256) -> LineIndex:
    """An index of no documents.  Keys under ``least_length`` characters are never
    repeated lines.  More ``shards`` keep each one's changes small."""
    none = lambda schema: spark.createDataFrame([], schema)
    return LineIndex(none("doc_id long, high long, low long"), none("high long, low long, documents long"),
                     none("shard int, cells binary"), least_documents, least_length, shards)


def _line_hashes(text: bytes | None, least_length: int) -> list[bytes | None]:
    """Hash of each line's key, or None for short ones."""
    out = []
    for line in (text or b"").split(b"\n"):
        key = line.strip().lower()  # of bytes: ASCII only
        long_enough = len(key) >= least_length and (key.isascii() or len(key.decode("utf-8", "replace")) >= least_length)
        out.append(xxhash.xxh3_128_digest(key) if long_enough else None)
    return out


def _references(docs: DataFrame, least_length: int) -> DataFrame:
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set(_line_hashes(t.as_py(), least_length)) - {None} for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            high, low = np.frombuffer(b"".join(h for f in found for h in f), "i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "high": high.copy(), "low": low.copy()})

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(lines, "doc_id long, high long, low long").distinct()


def _changed(index: LineIndex, references: DataFrame, difference: DataFrame, sign: int) -> LineIndex:
    """The index with ``difference`` counted in (``sign`` 1) or out (-1)."""
    counts = (index.counts.select(*LINE, F.col("documents").alias("before"), "documents")
              .unionByName(difference.select(*LINE, F.lit(0).cast("long").alias("before"), F.lit(sign).cast("long").alias("documents")))
              .groupBy(*LINE).agg(F.sum("before").alias("before"), F.sum("documents").alias("documents")))
    counts = stored(counts, "line-counts")
    was, now = F.col("before") >= index.least_documents, F.col("documents") >= index.least_documents
    crossing = counts.where(was != now).select(_shard(index.shards), "low", now.alias("enters"))
    filters = crossing.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(_update_filter, "shard int, cells binary")
    return index._replace(references=references, counts=counts.where("documents > 0").drop("before"), filters=stored(filters, "line-filters"))


def _shard(shards: int):
    return F.pmod("high", F.lit(shards)).cast("int").alias("shard")


def _update_filter(crossing: pa.Table, old: pa.Table) -> pa.Table:
    cells = old["cells"][0].as_py() if old.num_rows else None
    if crossing.num_rows:
        hashes, enters = crossing["low"].to_numpy().view("u8"), crossing["enters"].to_numpy()
        cells = cuckoo.insert(cuckoo.delete(cells, hashes[~enters]), hashes[enters])
    shard = (crossing if crossing.num_rows else old)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "cells": pa.array([cells], pa.binary())})


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index with the lines of ``docs`` (``doc_id``, ``text``).

    Rows that share a ``doc_id`` are one document; lines of it that the index knows
    already aren't counted again, so a replayed batch changes nothing.
    """
    new = stored(_references(docs, index.least_length).join(index.references, ["doc_id", *LINE], "left_anti"), "line-references")
    return _changed(index, index.references.unionByName(new), new, 1)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents with the ``doc_id`` of ``ids`` had never been added."""
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id"))
    gone = index.references.join(ids, "doc_id", "left_semi")
    left = stored(index.references.join(ids, "doc_id", "left_anti"), "line-references")
    return _changed(index, left, gone, -1)


def _possibly_repeated(index: LineIndex) -> DataFrame:
    """References that the filters don't rule out.  All of them, if the filters are
    too large to be sent to every executor: the counts decide anyway."""
    if (index.filters.agg(F.sum(F.length("cells"))).first()[0] or 0) > SHIPPED_FILTERS:
        return index.references
    filters, shards = {r["shard"]: r["cells"] for r in index.filters.collect()}, index.shards
    shipped = index.references.sparkSession.sparkContext.broadcast(filters)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch["high"].to_numpy() % shards
            order = np.argsort(shard, kind="stable")
            low, maybe = batch["low"].to_numpy().view("u8"), np.zeros(len(order), bool)
            for rows in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(rows):
                    maybe[rows] = cuckoo.contains(shipped.value.get(int(shard[rows[0]])), low[rows])
            yield batch.filter(pa.array(maybe))

    return index.references.mapInArrow(ask, index.references.schema)


def remove_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``doc_id`` (a long), ``n_lines``, ``n_dropped`` and ``kept_text`` of every row.

    A line that ``least_documents`` documents of the index hold stays in the one with
    the largest ``doc_id`` only, there as often as it stands.  Other lines stay as they
    are.  A null or empty text is one empty line.  Rows without a ``doc_id``, and
    documents that the index doesn't know, keep all lines.
    """
    repeated = index.counts.where(F.col("documents") >= index.least_documents).select(*LINE)
    found = stored(_possibly_repeated(index).join(repeated, LINE), "repeated-lines")
    # written, so that its size is known and a common line's references needn't be dealt by line again
    keepers = stored(found.groupBy(*LINE).agg(F.max("doc_id").alias("keeper")), "line-keepers")
    drops = (found.join(keepers, LINE).where("doc_id < keeper").groupBy("doc_id")
             .agg(F.collect_list(F.struct(*LINE)).alias("drops")))
    least_length = index.least_length

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, drops in zip(batch["text"], batch["drops"]):
                text = text.as_py() or b""
                kept, n = text, text.count(b"\n") + 1
                dropped = 0
                if drops.is_valid:
                    fields = drops.values.flatten()
                    gone = set(np.stack([f.to_numpy() for f in fields], axis=1).astype("i8").view("V16").ravel().tolist())
                    keep = [h not in gone for h in _line_hashes(text, least_length)]
                    kept = b"\n".join(line for line, k in zip(text.split(b"\n"), keep) if k)
                    dropped = n - sum(keep)
                rows.append((n, dropped, kept))
            n, dropped, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_lines", "n_dropped", "kept_text"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return (texts.join(drops, "doc_id", "left").mapInArrow(remove, "doc_id long, n_lines long, n_dropped long, kept_text binary")
            .withColumn("kept_text", F.col("kept_text").cast("string")))
