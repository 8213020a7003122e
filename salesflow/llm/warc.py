"""Web archives as zstandard-compressed WARC files.

Such a file begins with a skippable frame that holds a compression dictionary,
and goes on with one frame per record.  A page whose payload another page has
too is written as a revisit record: its headers, and a reference to the
response that holds the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.storage import open_file, stored, write_new_file

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = struct.pack("<I", 0xFD2FB528)
DICTIONARY_BYTES, SAMPLES = 32_768, 200
READ_BYTES = 4 << 20
MANDATORY = {"warc-type", "warc-record-id", "warc-date", "content-length"}
PAGE_URN = "urn:x-page:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{PAGE_URN}{refers_to}>", "WARC-Profile": IDENTICAL}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on the samples, or made of them where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        raw = b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b" ")
        return zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 1000, captured_at: datetime | None = None) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``), one archive per task.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the largest ``page_id`` is the response and the others revisit it.  A
    null html is an empty payload.  Records are dated ``captured_at``, or now.  Repeated
    rows are records each; an empty table gives no archive.  The table ``folder/archives`` names the
    files of the tasks that counted, should a task run twice.
    """
    date = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"))
    size = F.octet_length("payload")
    same = F.sha2("payload", 256)
    repeated = stored(rows.where(size >= least_revisit).groupBy(same.alias("same"))
                      .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-pages")
    # payloads move only where repeated ones are too many to broadcast
    joined = (rows.join(repeated, (same == F.col("same")) & (size >= least_revisit), "left")
              .select("page_id", "url", "payload", F.sha1("payload").alias("digest"),
                      F.when(F.col("page_id") != F.col("response_id"), F.col("response_id"))
                      .when(F.col("page_id").isNull(), F.col("response_id")).alias("refers_to")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, packer = None, None
        uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "refers_to")]
            records = [_record(*row, date) for row in zip(*columns)]
            if not out and records:
                dictionary = _dictionary(records[:SAMPLES])
                out = write_new_file(uri)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes())
                packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
            for record in records:
                out.write(packer.compress(record))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [uri]})

    joined.mapInArrow(write, "path string").write.parquet(f"{folder}/archives")


def read_records(uri: str) -> Iterator[bytes]:
    """Decoded frames of an archive in order, one record each.  The file is read
    in blocks; memory is bounded by the largest record."""
    with open_file(uri) as file:
        head = file.read(8)
        data, unpacker = head, zstandard.ZstdDecompressor()
        if len(head) == 8 and (sizes := struct.unpack("<II", head))[0] == DICTIONARY_FRAME:
            dictionary, data = file.read(sizes[1]), b""
            if dictionary.startswith(ZSTD_FRAME):  # dictionaries may be compressed themselves
                dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        while data or (data := file.read(READ_BYTES)):
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                if not data and not (data := file.read(READ_BYTES)):
                    raise ValueError(f"{uri} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data
            yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record, after checking its
    version, its lengths and, for a response, the payload's digest."""
    head, blank, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    warc = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    if not blank or not version.startswith("WARC/1.") or not MANDATORY <= warc.keys():
        raise ValueError(f"not a WARC record: {record[:40]!r}")
    length = int(warc["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{warc['warc-record-id']} has {len(rest) - 4} bytes instead of {length}")
    http_head, _, payload = rest[:length].partition(b"\r\n\r\n")
    http = {k.lower(): v for k, _, v in (line.partition(": ") for line in http_head.decode("utf-8").split("\r\n")[1:])}
    if warc["warc-type"] == "response":
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if len(payload) != int(http["content-length"]) or digest != warc["warc-payload-digest"]:
            raise ValueError(f"the payload of {warc['warc-record-id']} is damaged")
    return warc, http, payload


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix(f"<{PAGE_URN}").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of a folder's archives.  ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-1) are those of the full payload, also
    for revisits, whose ``payload`` is null."""
    files = spark.read.schema("path string").parquet(f"{folder}/archives")
    names = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], list(names))

        for path in (p for b in batches for p in b["path"].to_pylist()):
            for record in read_records(path):
                warc, http, payload = parse_record(record)
                kind = warc["warc-type"]
                digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                rows.append((_page_id(warc["warc-record-id"]), warc["warc-target-uri"], kind, _page_id(warc.get("warc-refers-to")),
                             int(http["content-length"]), digest, payload if with_payload and kind == "response" else None))
                held += len(record)
                if held > READ_BYTES:
                    yield batch()
                    rows, held = [], 0
        if rows:
            yield batch()

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORDS)
