"""Packs documents into training sequences of a fixed length.

A document longer than a sequence is cut from its end, so that only its first
piece can be short.  Full pieces are sequences of their own; the others are
dealt to partitions, and each partition packs its pieces best fit decreasing.

Dual-feasible functions give a lower bound on the sequences that a partition's
pieces need.  A partition that meets its bound is certified: no packing of its
pieces is smaller.  Partitions with a gap pool their pieces, are dealt anew into
fewer, larger partitions, and pack again while that helps.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import stored
from salesflow.llm.tokenizing import text_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int) -> DataFrame:
    """Pieces of at most ``size`` ids of every document, null texts as empty."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_file), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                rows += [(doc_id.as_py(), i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


@functools.cache
def dual_feasible(size: int, steps: int = 64) -> np.ndarray:
    """Rows of functions f over lengths 0..size, scaled so that f(size) = 1:
    lengths that share a sequence never sum to more than 1 under f.

    Two families: lengths above size - e count in full and those below e not
    at all; and lengths rounded down to k-ths, unless they are exact ones.
    """
    x = np.arange(size + 1)
    out = [x / size]
    for e in np.unique(np.linspace(1, size // 2, min(4 * steps, size // 2 or 1)).astype(int)):
        out.append(np.where(x > size - e, 1.0, np.where(x < e, 0.0, x / size)))
    for k in range(1, steps + 1):
        out.append(np.where(x * (k + 1) % size == 0, x / size, x * (k + 1) // size / k))
    return np.array(out)


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """Lower bound on the sequences that these lengths need."""
    counts = np.bincount(lengths, minlength=size + 1)
    return int(np.ceil((dual_feasible(size) @ counts).max() - 1e-6))


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each length, and the number of sequences.

    Open sequences are kept by the room they have left; a bit set of the rooms
    in use finds the tightest fit at once.
    """
    sequence, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, n = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        if fitting := rooms >> need:
            room = need + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n = size, n, n + 1
        sequence[i], offset[i] = at, size - room
        if left := room - need:
            by_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, n


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = 1024, end_id: int = 2,
                   pieces_per_partition: int = 100_000) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` and ``certified`` of every piece of every document.

    ``certified`` tells whether the partition that packed a piece met its bound.  Those
    that didn't exchange their pieces and pack again for as long as that saves
    sequences.  Few pieces make one partition, which leaves nothing to exchange: cut
    into several, each could leave a sequence half empty.

    Other columns of ``docs`` don't matter.  Null ids and repeated rows are
    packed like any other row.  An empty table gives no rows.
    """
    pieces = stored(cut_pieces(docs, tokenizer_file, size, end_id), "pieces")
    columns = pieces.columns
    full = (pieces.where(F.col("length") == size)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")).withColumn("certified", F.lit(True)))
    done, first_id, turn = [full], 0, 0
    rest, used = pieces.where(F.col("length") < size), None  # what has a gap, and the sequences it takes
    waiting = rest.count()
    while waiting:
        # each turn pools what is left into partitions up to four times as large
        parts = max(1, round(waiting / (pieces_per_partition << min(turn, 2))))
        packed = stored(_pack_partitions(rest.select(*columns), size, parts, first_id, turn), "packed")
        counts = {r["certified"]: (r["pieces"], r["sequences"]) for r in packed.groupBy("certified").agg(
            F.count("*").alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences")).collect()}
        if used is not None and sum(n for _, n in counts.values()) >= used:
            done.append(rest)  # the exchange saved nothing
            break
        rest = packed.where("not certified")
        waiting, used = counts.get(False, (0, 0))
        done.append(packed.where("certified"))
        if parts == 1:
            done.append(rest)
            break
        first_id, turn = first_id + parts, turn + 1
    return functools.reduce(DataFrame.unionByName, done)


def _pack_partitions(pieces: DataFrame, size: int, parts: int, first_id: int, turn: int) -> DataFrame:
    """``pieces`` dealt to ``parts`` partitions at random, each packed by itself."""
    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, n = best_fit_decreasing(lengths, size)
        part = table["_part"][0].as_py()
        certified = n == least_sequences(lengths, size)
        return (table.drop_columns(["_part"])
                .append_column("sequence_id", pa.array(((first_id + part) << 32) + sequence))
                .append_column("offset", pa.array(offset))
                .append_column("certified", pa.array(np.full(len(lengths), certified))))

    dealt = pieces.withColumn("_part", F.pmod(
        F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(parts)).cast("long"))
    return dealt.groupBy("_part").applyInArrow(pack, PIECES + ", sequence_id long, offset long, certified boolean")
