"""Removes passages that an earlier document already holds.

Texts are paths in a de Bruijn graph: every run of ``window`` words is an edge.
An edge found in several documents belongs to the smallest of them.  Edges that
follow each other in a document and in the same source without branching off are
compacted to one span with coordinates in both, and a span is removed only after
the source's words at those coordinates have been compared.

Most edges occur once, and those are never shuffled.  Of the shorter runs within
a window the one with the least hash is its anchor; equal windows have equal
anchors, so only windows whose anchor occurs in two documents are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHOR_WORDS = 5
ANCHOR_BITS = np.uint64(2**48 - 1)  # a chance match only adds a window to look at


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").split()  # bytes: only ASCII white space splits


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words from the hashes of single words."""
    count = len(words) - n + 1
    out = words[:count].copy()
    for k in range(1, n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k:k + count]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _edges_and_anchors(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window of a text, and the hash of its anchor."""
    words = _words(text)
    if len(words) < window:
        return np.empty(0, "u8"), np.empty(0, "u8")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    n, short = len(words) - window + 1, min(ANCHOR_WORDS, window)
    runs = _run_hashes(hashes, short) & ANCHOR_BITS
    anchors = runs[:n].copy()
    for k in range(1, window - short + 1):
        np.minimum(anchors, runs[k:k + n], out=anchors)
    return hashes, anchors


def _table(columns: dict[str, list[np.ndarray]], like: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: np.concatenate([np.empty(0, like), *v]).astype(like) for k, v in columns.items()})


def _shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id`` and the ``anchors`` it shares with another document."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_edges_and_anchors(t.as_py(), window)[1]) for t in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found])
            yield _table({"anchor": found, "doc_id": [ids]}, "i8")

    # sorted by document, an anchor's neighbours tell whether another one has it; no group is held in memory
    found = texts.mapInArrow(anchors, "anchor long, doc_id long")
    same = Window.partitionBy("anchor").orderBy("doc_id")
    shared = (F.lag("doc_id").over(same) < F.col("doc_id")) | (F.lead("doc_id").over(same) > F.col("doc_id"))
    # of equal rows in a row, one borders on the next document
    return found.withColumn("shared", shared).where("shared").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))


def _repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """Windows (``doc_id``, ``at``) that a smaller ``source`` has at ``source_at``."""
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, places, ids = [], [], []
            for doc_id, text, shared in zip(batch["doc_id"].to_pylist(), batch["text"], batch["anchors"]):
                words, anchors = _edges_and_anchors(text.as_py(), window)
                at = np.flatnonzero(np.isin(anchors, shared.values.to_numpy().view("u8")))
                if len(at):
                    hashes.append(_run_hashes(words, window)[at].view("i8"))
                    places.append(at)
                    ids.append(np.full(len(at), doc_id))
            yield _table({"edge": hashes, "doc_id": ids, "at": places}, "i8")

    candidates = texts.join(_shared_anchors(texts, window).hint("shuffle_hash"), "doc_id")
    found = candidates.mapInArrow(edges, "edge long, doc_id long, at long")
    same = Window.partitionBy("edge").orderBy("doc_id", "at")
    so_far = same.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (found.withColumn("source", F.first("doc_id").over(so_far)).withColumn("source_at", F.first("at").over(so_far))
            .withColumn("again", F.lag(F.struct("doc_id", "at")).over(same).eqNullSafe(F.struct("doc_id", "at")))  # repeated rows
            .where("source < doc_id and not again")
            .select("doc_id", F.col("at").cast("int").alias("at"), "source", F.col("source_at").cast("int").alias("source_at")))


def _compacted(edges: DataFrame, window: int) -> DataFrame:
    """Nonbranching paths of edges as spans of ``n`` words from ``start``, with
    the same words from ``source_start`` in ``source``."""
    along = Window.partitionBy("doc_id").orderBy("at", "source_at")
    follows = ((F.col("at") - F.lag("at").over(along) == 1) & (F.col("source") == F.lag("source").over(along))
               & (F.col("source_at") - F.lag("source_at").over(along) == 1))
    paths = edges.withColumn("turn", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("turn").over(along))
    return paths.groupBy("doc_id", "path").agg(
        F.min("at").alias("start"), (F.max("at") - F.min("at") + window).alias("n"),
        F.first("source").alias("source"), F.min("source_at").alias("source_start")).drop("path")


def _with_source_words(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """``spans`` with ``words``, a digest of the source's words at the span."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, asked in zip(batch["doc_id"].to_pylist(), batch["text"], batch["asked"].to_pylist()):
                words = _words(text.as_py())
                rows += [(doc_id, a["source_start"], a["n"], _digest(words, a["source_start"], a["n"])) for a in asked]
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["source", "source_start", "n", "words"])

    asked = (spans.select("source", "source_start", "n").distinct().groupBy(F.col("source").alias("doc_id"))
             .agg(F.collect_list(F.struct("source_start", "n")).alias("asked")))
    digests = texts.join(asked.hint("shuffle_hash"), "doc_id").mapInArrow(
        digest, "source long, source_start int, n int, words binary")
    return spans.join(digests, ["source", "source_start", "n"])


def _digest(words: list[bytes], start: int, n: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[start:start + n]))


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``doc_id`` (a long), ``n_words``, ``n_removed`` and ``kept_text`` of every row.

    A word goes if a window of ``window`` words around it also starts in a
    document with a smaller ``doc_id``; all windows are judged on the input.
    Words are runs without ASCII white space; the kept ones are joined by one
    space.  A null text has no words.  Rows without a ``doc_id`` keep all words
    and are no one's source.
    """
    rows = docs.select("doc_id", "text")
    if dict(rows.dtypes)["doc_id"] != "bigint":  # a cast in the plan would deal the texts once more
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = rows.where("doc_id is not null").repartition("doc_id")  # dealt once; all steps read this exchange
    spans = _compacted(_repeated_edges(texts, window), window)
    removable = (_with_source_words(spans, texts).groupBy("doc_id")
                 .agg(F.collect_list(F.struct("start", "n", "words")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                words = _words(text.as_py())
                keep = np.ones(len(words), bool)
                for s in spans or ():
                    if _digest(words, s["start"], s["n"]) == s["words"]:
                        keep[s["start"]:s["start"] + s["n"]] = False
                kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8")))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    unnamed = rows.where("doc_id is null").withColumn("spans", F.lit(None).cast(removable.schema["spans"].dataType))
    return (texts.join(removable.hint("shuffle_hash"), "doc_id", "left").unionByName(unnamed)
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_text string"))
