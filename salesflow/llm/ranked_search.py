"""Ranked lexical search: the best documents for every item of a query table.

A document is the vector of its terms' impacts, an item the vector of its terms'
weights, and a score is their inner product.  Each task orders its documents by the
length of their vectors and cuts them into buckets.  By Cauchy-Schwarz, a bucket whose
longest vector is too short for an item's current limit is skipped with all after it.
Inside a bucket, the direction a good enough vector must have bounds single coordinates.
The survivors are scored exactly, in integers.

The longest vectors of every batch are searched first, which gives each item a limit
for the search over all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import stored

# ASCII letters, digits and all other characters beyond ASCII make terms; A to Z become lower case
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
CHUNK = 1 << 20  # bytes of a text that are split at once
BLOCK_TERMS = 50_000  # different terms of the items that are searched for in one pass
BUCKET_ROWS = 256
FOCUS = 3  # coordinates that are bounded for each item
SLACK = 1e-9  # for rounding


def term_counts(text: bytes | None) -> Counter[bytes]:
    """How often each term stands in a text."""
    counts, rest = Counter(), (text or b"").translate(TERM_BYTES)
    start = 0
    while start < len(rest):
        end = rest.find(b" ", start + CHUNK)
        end = len(rest) if end < 0 else end
        counts.update(rest[start:end].split())
        start = end
    return counts


class Items(NamedTuple):
    """The items of one pass, as sparse vectors."""
    ids: list[int | None]
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray  # score that a document must reach to be of use


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and ``term`` for every different term of each item."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(term_counts(t.as_py())) for t in batch["text"]]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(rows)), pa.array([t for f in found for t in f], pa.binary())], ["item_id", "term"])

    texts = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(split, "item_id long, term binary").distinct()


def _profiles(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and the numbers and counts of the terms that
    ``vocabulary`` has too."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shipped.value
        known = numbers.keys()
        for batch in batches:
            lengths, terms, times = [], [], []
            for text in batch["text"]:
                counts = term_counts(text.as_py())
                shared = counts.keys() & known
                lengths.append(counts.total())
                terms.append([numbers[t] for t in shared])
                times.append([counts[t] for t in shared])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                ["doc_id", "length", "terms", "times"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(profile, "doc_id long, length long, terms array<int>, times array<int>")


def _bucket_hits(impacts: np.ndarray, norms: np.ndarray, items: Items, lengths: np.ndarray,
                 limits: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each item that the bucket can matter to: its place, the documents that reach
    its limit, and their scores.  ``impacts`` has a row for each term, and a column for
    each document, the longest first."""
    for i in np.flatnonzero((lengths > 0) & (lengths * norms[0] >= limits)):
        terms, weights = items.terms[i], items.weights[i]
        # an angle to the item as small as the limit needs leaves a range for each coordinate
        needed = limits[i] / (lengths[i] * norms)
        able = needed <= 1
        needed = np.minimum(needed, 1)
        for f in np.argsort(-weights, kind="stable")[:FOCUS]:
            share, value = weights[f] / lengths[i], impacts[terms[f]] / norms
            spread = np.sqrt((1 - min(share * share, 1)) * (1 - needed * needed)) + SLACK
            able &= (value >= share * needed - spread) & ((value <= share * needed + spread) | (share >= needed))
        rows = np.flatnonzero(able)
        scores = weights @ impacts[terms[:, None], rows]
        good = (scores >= limits[i]) & (scores > 0)
        if good.any():
            yield i, rows[good], scores[good]


def _search(profiles: DataFrame, items: Items, n_terms: int, count: int, documents: int, total: int,
            longest_only: bool = False) -> DataFrame:
    """``item_id``, ``doc_id``, ``score`` and ``rank`` of each item's best documents, or of
    the best among the first bucket of every batch."""
    shipped = profiles.sparkSession.sparkContext.broadcast(items)
    size = max(1, min(BUCKET_ROWS, (1 << 24) // n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shipped.value
        lengths = np.array([np.sqrt(np.square(w.astype("f8")).sum()) for w in items.weights]) * (1 + SLACK)
        limits = items.limits.copy()
        best = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(items.ids)
        for batch in batches:
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
            terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy().astype("i8")
            m = 50 + 50 * batch["length"].to_numpy() * documents // max(total, 1)
            impact = 1_000_000_000 * times // (1000 * times + 20 * m[row])
            norms = np.sqrt(np.bincount(row, np.square(impact.astype("f8")), len(sizes)))
            order = np.argsort(-norms, kind="stable")[:np.count_nonzero(norms)]
            ids = batch["doc_id"].to_numpy()
            for at in range(0, len(order), size):
                rows = order[at:at + size]
                if (lengths * norms[rows[0]] < limits).all():
                    break  # all further vectors are shorter
                n = sizes[rows]
                flat = np.repeat(starts[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
                impacts = np.zeros((n_terms, len(rows)), "i4")
                impacts[terms[flat], np.repeat(np.arange(len(rows)), n)] = impact[flat]
                for i, found, scores in _bucket_hits(impacts, norms[rows], items, lengths, limits):
                    scores, docs = np.concatenate([best[i][0], scores]), np.concatenate([best[i][1], ids[rows[found]]])
                    first = np.lexsort((docs, -scores))[:count]
                    best[i] = scores[first], docs[first]
                    if len(first) == count:
                        limits[i] = max(limits[i], best[i][0][-1])
                if longest_only:
                    break
        scores, docs = (np.concatenate(c) for c in zip(*best))
        items_found = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
        yield pa.RecordBatch.from_arrays([pa.array(items.ids, pa.int64()).take(pa.array(items_found)), pa.array(docs), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])

    hits = profiles.mapInArrow(search, "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def best_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` (above 0) of the ``count`` best
    ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Equal scores are ranked by ascending ``doc_id``.  Rows of ``items`` that share an id
    are one item with the terms of all; items without terms have no results.  Rows of
    ``docs`` without a ``doc_id`` take no part; repeated ones count as documents each.

    A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its impact
    ``1e9 * tf div (1000 * tf + 20 * m)``, where ``m`` is 50 plus 50 times the document's
    length over the average one.  Items are searched for in passes of about
    ``BLOCK_TERMS`` terms, so what is sent to the executors doesn't grow.
    """
    terms = stored(_item_terms(items), "item-terms")
    passes = -(-terms.count() // BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(passes):
        wanted = {}
        for row in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            wanted.setdefault(row["item_id"], []).append(bytes(row["term"]))
        if wanted:
            found = found.unionByName(_one_pass(docs, wanted, count))
    return found


def _one_pass(docs: DataFrame, wanted: dict[int | None, list[bytes]], count: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in wanted.values() for t in terms}))}
    profiles = stored(_profiles(docs, vocabulary), "term-profiles")
    documents, total = profiles.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary))
    for term, n in profiles.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype("i8")
    terms = [np.array([vocabulary[t] for t in own]) for own in wanted.values()]
    items = Items(list(wanted), terms, [weights[t] for t in terms], np.zeros(len(wanted)))
    search = lambda items, **options: _search(profiles, items, len(vocabulary), count, documents, total, **options)
    limits = {r["item_id"]: r["score"] for r in search(items, longest_only=True).where(F.col("rank") == count).collect()}
    items = items._replace(limits=np.array([float(limits.get(i, 0)) for i in items.ids]))
    return search(items).select("item_id", "rank", "doc_id", "score")
