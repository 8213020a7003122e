"""Near-duplicates by SimHash fingerprints and pivot distances.

Fingerprints that differ in at most d bits agree in at least two of d + 2 blocks
of bits, so distinct fingerprints meet under each pair of blocks.  Those that
meet are compared through a table of their Hamming distances to reference
fingerprints: a pair whose distances to any pivot differ by more than d cannot
be within d bits (triangle inequality) and is discarded.  Survivors are
verified, and linked fingerprints grouped to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import connected_components
from salesflow.llm.rows import keep_rows, text_key
from salesflow.llm.storage import stored

PIVOTS = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)
CROWD = 20_000  # fingerprints under one key that are compared in one task


def simhash(text: str | None, words: int) -> int:
    """64-bit fingerprint; a bit is set if it is in over half of the hashes of
    the text's shingles, repeats included.  0 for a text without words."""
    split = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space count
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum(np.fromiter(map(len, split), "i8", len(split)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(split) - words + 1)]
    shingles = [joined[a:b] for a, b in zip(starts.tolist(), ends[min(words, len(split)) - 1:].tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype="u4") > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``fingerprint`` (as a signed long) of each row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), words) for t in batch["text"]], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(prints)],
                                             ["doc_id", "text_key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
            .mapInArrow(compute, "doc_id long, text_key long, fingerprint long"))


def links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between fingerprints under equal keys (sorted).  Of the links
    within a group, those that hold its components together are returned."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype("i1")
    group = np.arange(len(keys))  # smallest known member of each one's component
    out, lag = [], 1
    at = np.flatnonzero(keys[1:] == keys[:-1])
    while len(at):
        left, right = at, at + lag
        for part in (slice(0, 2), slice(2, None)):  # most pairs fall at the first pivots
            near = np.abs(table[left, part] - table[right, part]).max(axis=1) <= distance
            left, right = left[near], right[near]
        near = (np.bitwise_count(prints[left] ^ prints[right]) <= distance) & (group[left] != group[right])
        for i, j in zip(left[near].tolist(), right[near].tolist()):
            a, b = i, j
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            if a != b:
                group[max(a, b)] = min(a, b)
                out.append((i, j))
        if near.any():
            while not np.array_equal(flat := group[group], group):
                group = flat
        lag += 1
        at = at[at + lag < len(keys)]
        at = at[keys[at] == keys[at + lag]]
    return out


def linked_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within
    ``distance`` bits, directly or through others."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y)).cast("long")))
                     for n, (x, y) in enumerate(combinations(masks, 2))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key"))
    # a crowded key is split to parts, and every two parts meet in a task of their own
    crowded = stored(keyed.groupBy("key").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1"), "crowded")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.col("key"))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least(mine, other), F.greatest(mine, other))))
    dealt = keyed.join(crowded, "key", "left").select("fingerprint", F.explode(meets).alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, "i8"), np.empty(0, "u8")

        def found(until: int) -> pa.RecordBatch:
            pairs = np.array(links_within(keys[:until], prints[:until], distance), "i8").reshape(-1, 2)
            both = prints[:until].view("i8")[pairs]
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy().view("u8")])
            if len(keys) and keys[0] != keys[-1]:
                until = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
                yield found(until)
                keys, prints = keys[until:], prints[until:]
        if len(keys):
            yield found(len(keys))

    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``text_key``, ``fingerprint`` (16
    hexadecimal digits), ``component_id`` (smallest ``doc_id`` among all texts
    linked to it) and ``kept``, true for one row of each component.

    Null texts count as empty; texts without words are linked to each other.
    A null ``doc_id`` is passed over for ids and kept only where all are null.
    """
    prints = stored(fingerprints(docs, words).withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    distinct = stored(prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("row", order).alias("row")), "distinct-fingerprints")
    roots = connected_components(linked_pairs(distinct, distance))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "doc_id", "row"))
    groups = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min_by("row", order).alias("keep_row"))
    found = rooted.join(groups, "root").select("fingerprint", "component_id", "keep_row")
    return prints.join(found, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", (F.col("row") == F.col("keep_row")).alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``docs`` with one row of each component of near-duplicates."""
    return keep_rows(docs, stored(near_copies(docs, words, distance), "near-copies"))
