"""Token ids of documents in seekable binary files.

A file is a series of zstandard frames, one per document, followed by two
skippable frames that every zstandard reader passes over:

* the document index: one ``(has_id, doc_id)`` pair per document;
* the seek table of the zstandard seekable format: compressed size, plain size
  and checksum of each document's frame, then a fixed footer.

A reader fetches the tail of the file, finds the frames of the documents it
wants and decompresses only those.  Ids are little-endian unsigned integers,
16 bits wide where the vocabulary fits, else 32; the index says which.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.storage import open_file, write_new_file
from salesflow.llm.tokenizing import text_encoder

SKIPPABLE_INDEX, SKIPPABLE_SEEK_TABLE = 0x184D2A50, 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
INDEX_ENTRY = np.dtype([("has_id", "u1"), ("doc_id", "<i8")])
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")  # frames, descriptor (bit 7: checksums), magic

MANIFEST_SCHEMA = "part int, path string, documents long, tokens long"


class TokenFileWriter:
    """Writes one file; documents come in the order they are to be read."""

    def __init__(self, uri: str, width: int):
        self._out = write_new_file(uri)
        self._width = width
        self._packer = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._index, self._seek = bytearray(), bytearray()
        self.documents = self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        plain = ids.astype(f"<u{self._width}").tobytes()
        frame = self._packer.compress(plain)
        self._out.write(frame)
        self._index += struct.pack("<Bq", doc_id is not None, doc_id or 0)
        self._seek += struct.pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)
        self.documents += 1
        self.tokens += len(ids)

    def close(self) -> None:
        self._out.write(struct.pack("<IIB", SKIPPABLE_INDEX, len(self._index) + 1, self._width) + self._index)
        table = self._seek + FOOTER.pack(self.documents, 0x80, SEEKABLE_MAGIC)
        self._out.write(struct.pack("<II", SKIPPABLE_SEEK_TABLE, len(table)) + table)
        self._out.close()


class TokenFileReader:
    """Reads single documents of a file by their position in it."""

    def __init__(self, uri: str):
        self._file = open_file(uri)
        size = self._file.size()
        n, flags, magic = FOOTER.unpack(self._file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE_MAGIC or flags != 0x80:
            raise ValueError(f"{uri} has no seek table")
        seek_at = size - FOOTER.size - n * SEEK_ENTRY.itemsize
        self._seek = np.frombuffer(self._file.read_at(n * SEEK_ENTRY.itemsize, seek_at), SEEK_ENTRY)
        index_at = seek_at - 8 - n * INDEX_ENTRY.itemsize - 1
        index = self._file.read_at(n * INDEX_ENTRY.itemsize + 1, index_at)
        self._width = index[0]
        self._index = np.frombuffer(index, INDEX_ENTRY, offset=1)
        self._starts = np.concatenate([[0], np.cumsum(self._seek["packed"], dtype="i8")])
        if self._starts[-1] != index_at - 8:
            raise ValueError(f"{uri} is damaged: its frames don't end where its index begins")
        self._unpacker = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self._index)

    def doc_id(self, i: int) -> int | None:
        return int(self._index["doc_id"][i]) if self._index["has_id"][i] else None

    def find(self, doc_ids: Iterable[int]) -> list[int]:
        """Positions of the documents with these ids."""
        return np.flatnonzero(np.isin(self._index["doc_id"], list(doc_ids)) & (self._index["has_id"] == 1)).tolist()

    def ids(self, i: int) -> np.ndarray:
        """Ids of one document; only its frame is read and decompressed."""
        entry = self._seek[i]
        frame = self._file.read_at(int(entry["packed"]), int(self._starts[i]))
        plain = self._unpacker.decompress(frame, max_output_size=int(entry["plain"]))
        if len(plain) != entry["plain"] or xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {i} fails its checksum")
        return np.frombuffer(plain, f"<u{self._width}").astype("<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and write them in ascending
    ``doc_id`` order, one file per range of ids; returns the manifest.

    Texts are whole; a null text is an empty one, and each document ends with
    ``end_id``.  Null ids come first, and rows that share an id all stay.  A
    task that runs twice writes a second file; the manifest, itself written by
    Spark's commit protocol, names only the files of the runs that counted.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, out = text_encoder(tokenizer_file), TaskContext.get().partitionId(), None
        end = struct.pack("<I", end_id)
        width = 2 if max(encoder.vocabulary - 1, end_id) < 1 << 16 else 4
        uri = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tok.zst"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                out = out or TokenFileWriter(uri, width)
                out.add(doc_id.as_py(), np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [uri], "documents": [out.documents], "tokens": [out.tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(encode, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a folder, with the number of ids in the files before each."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
            .withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False,
                     batch_ids: int = 1_000_000) -> DataFrame:
    """Every document of a folder: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens``, ``ids_crc32`` over its ids as little-endian
    unsigned 32-bit integers and, on request, the ``ids``."""
    manifest = read_manifest(spark, folder)
    kinds = [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = pa.schema(kinds + [("ids", pa.list_(pa.int64()))] * with_ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            reader, start, rows, held = TokenFileReader(row["path"]), row["start"], [], 0
            for i in range(len(reader)):
                ids = reader.ids(i)
                rows.append((reader.doc_id(i), start, len(ids), zlib.crc32(ids.tobytes()), ids)[:len(schema)])
                start += len(ids)
                held += len(ids)
                if held >= batch_ids or i == len(reader) - 1:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0

    files = manifest.select("path", "start").repartition(max(1, manifest.count()))
    spec = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return files.mapInArrow(decode, spec)
