import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesflow.llm import packing, token_files, warc
from salesflow.llm.storage import fresh_folder, open_fs
from salesflow.llm.tokenizing import TextEncoder, default_tokenizer_file


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_tokenizer_on_odd_texts(plain_ids):
    encoder = TextEncoder(default_tokenizer_file(), memo_size=5)
    for text in ["", " ", "a  b\n\n c ", "it's we'll I'D 'sx", "naïve café\xa0x\x85y ²½ ª", "日本語 текст 1२३", "\x1c\x1d a\x1fb",
                 "x<|endoftext|>y", "tail  ", " wide　space", "é́ 🙂🙂 ok", "a_b __c 12ab34"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain_ids(text), text


def test_an_added_token_in_a_text_keeps_its_id():
    encoder = TextEncoder(default_tokenizer_file())
    ids = np.frombuffer(encoder.encode("one<|endoftext|> two"), "<u4").tolist()
    assert ids.count(50256) == 1 and len(ids) == 3


def test_token_files_round_trip_in_order(spark, docs, nothing, plain_ids):
    folder = fresh_folder(spark, "test-tokens")
    manifest = token_files.write_token_files(docs, folder, default_tokenizer_file(), end_id=0).collect()
    found = sorted(token_files.read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert sorted(r.ids for r in found) == sorted(plain_ids(r.text) + [0] for r in docs.collect())
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)
    wanted = next(r for r in found if r.doc_id == 7)
    readers = [token_files.TokenFileReader(m.path) for m in manifest]
    assert [r.ids(i).tolist() for r in readers for i in r.find([7])] == [wanted.ids]
    empty = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(nothing, empty, default_tokenizer_file())
    assert token_files.read_token_files(spark, empty).count() == 0


def test_a_damaged_token_file_is_refused(tmp_path):
    path = str(tmp_path / "x.tok.zst")
    out = token_files.TokenFileWriter(path, 4)
    out.add(1, np.arange(1000))
    out.close()
    data = bytearray(open(path, "rb").read())
    data[40] ^= 1  # damaged on purpose
    damaged = tmp_path / "y.tok.zst"
    damaged.write_bytes(data)
    with pytest.raises(Exception):
        token_files.TokenFileReader(str(damaged)).ids(0)


def test_packing_keeps_every_id_once(spark, docs, nothing, plain_ids):
    found = packing.pack_documents(docs, default_tokenizer_file(), size=256, pieces_per_partition=4).collect()
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, plain_ids(r.text) + [2])
    assert sum(r.length for r in found) == sum(len(plain_ids(r.text)) + 1 for r in docs.collect())
    for r in found:
        assert r.length == 256 or r.piece == 0
        if r.doc_id is not None:
            assert r.ids_crc32 == zlib.crc32(np.array(texts[r.doc_id][r.start:r.start + r.length], "<u4").tobytes())
    by_sequence = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert packing.pack_documents(nothing, default_tokenizer_file()).count() == 0


def fewest_sequences(lengths, size):
    """By trying every placement; for a few pieces only."""
    best = len(lengths)

    def place(left, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not left:
            best = len(rooms)
            return
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in rooms[:i]:
                place(left[1:], [*rooms[:i], room - left[0], *rooms[i + 1:]])
        place(left[1:], [*rooms, size - left[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_packings_of_a_few_pieces_are_best_or_nearly():
    rng, worse = np.random.default_rng(4), 0
    for _ in range(150):
        lengths = rng.integers(1, 21, 10)
        best, used = fewest_sequences(lengths.tolist(), 20), packing.best_fit_decreasing(lengths, 20)[2]
        assert packing.least_sequences(lengths, 20) <= best <= used <= best + 1
        worse += used > best
    assert worse <= 5


def test_partitions_with_gaps_exchange_pieces_while_that_helps(spark):
    rng = np.random.default_rng(9)
    texts = [(i, "a " * int(n)) for i, n in enumerate(rng.integers(5, 60, 600))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    used = {}
    for pieces in (20, 10_000):
        found = packing.pack_documents(docs, default_tokenizer_file(), size=64, pieces_per_partition=pieces).collect()
        assert len(found) == len({(r.doc_id, r.piece) for r in found})
        used[pieces] = len({r.sequence_id for r in found})
        lengths = [r.length for r in found]
        assert len({(r.sequence_id, r.offset) for r in found}) == len(found)
    assert packing.least_sequences(np.array(lengths), 64) <= used[10_000] <= used[20] <= used[10_000] * 1.1


def test_bounds_never_exceed_a_packing_and_certify_tight_ones():
    rng = np.random.default_rng(2)
    for size, low, high in ((100, 1, 100), (100, 34, 67), (1024, 200, 600), (7, 1, 7)):
        lengths = rng.integers(low, high + 1, 300)
        assert packing.least_sequences(lengths, size) <= packing.best_fit_decreasing(lengths, size)[2]
    assert packing.least_sequences(np.full(10, 51), 100) == 10
    assert packing.least_sequences(np.full(9, 34), 100) == 5


def test_archives_round_trip_with_revisits(spark):
    big = "<p>" + "é" * 600
    rows = [(1, "http://a/ b", big), (2, "http://b", big), (9, None, big), (3, "u", "x"), (4, "u", "x"), (5, "u", None),
            (6, "u", ""), (7, "u", "\r\n\r\nWARC/1.1\r\n" * 50_000), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = fresh_folder(spark, "test-archives")
    warc.write_archives(pages.repartition(2), folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: 9, 2: 9, None: 9}
    for i, _, html in rows:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].record_type == "revisit" or found[i].payload == payload
    empty = fresh_folder(spark, "test-archives")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_damaged_records_are_refused(spark, tmp_path):
    record = warc._record(1, "u", b"hello", hashlib.sha1(b"hello").hexdigest(), None, "2026-11-02T00:00:00Z")
    assert warc.parse_record(record)[2] == b"hello"
    for damaged in (record[:-1], record.replace(b"hello", b"hallo"), b"x" + record, record.replace(b"WARC-Date", b"X-Date")):  # damaged on purpose
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
    assert os.path.isabs(open_fs("file:/tmp/x")[1])
