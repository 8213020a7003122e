"""Searches and the line index against plain versions, on rows invented for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import cover_tree, cuckoo, hard_negatives, line_index, ranked_search
from tests.llm.conftest import prose


# --- hard negatives

def plain_negatives(rows, positives=5, negatives=10):
    """``rows``: usable (id, integer vector, label)."""
    out = []
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, vector, label in rows:
        if anchor % 100:
            continue
        ranked = sorted((-dot(vector, v), i, k) for i, v, k in rows if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [(i, -s) for s, i, k in ranked if k != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(anchor, positive, n, i, -minus, s) for n, (i, s) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(900):
        centre = centres[i % 4]
        size = rng.choice([0.2, 1, 3])  # lengths differ
        rows.append((i, [size * (c + rng.gauss(0, 0.4)) for c in centre], rng.choice([i % 4, rng.randrange(4)])))
    rows += [(1000 + i, rows[3][1], 1) for i in range(300)]  # a large group of equal vectors
    return rows


def quantised(rows):
    return [(i, [math.floor(256 * x) for x in v], k) for i, v, k in rows]


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_hard_negatives_equal_a_plain_search(spark, vectors, shard_rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    nan, inf = float("nan"), float("inf")
    odd = [(None, [1.0] * 6, 1), (2000, None, 1), (2001, [1.0] * 6, None), (2002, [1.0, None], 1), (2003, [nan] * 6, 1),
           (2004, [inf] * 6, 2), (2100, [0.0] * 6, 2), (7, vectors[7][1], vectors[7][2])]
    table = spark.createDataFrame([(*r, "x") for r in vectors + odd], "vec_id long, embedding array<double>, label int, vector string")
    usable = hard_negatives.usable_vectors(table, F.col("vec_id"), F.col("embedding"), F.col("label"))
    found = hard_negatives.mine_hard_negatives(usable, F.col("vec_id") % 100 == 0).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()
    want = plain_negatives(quantised(vectors) + [(2100, [0] * 6, 2)])
    assert len(want) > 300
    assert sorted(map(tuple, found)) == want


def test_hard_negatives_of_an_empty_table(spark):
    usable = hard_negatives.usable_vectors(spark.createDataFrame([], "vec_id long, e array<float>, label int"), F.col("vec_id"), F.col("e"), F.col("label"))
    assert hard_negatives.mine_hard_negatives(usable, F.col("vec_id") % 100 == 0).count() == 0


@pytest.mark.parametrize("spread", [True, False])
def test_queries_that_descend_a_tree_together_find_what_each_would_alone(spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 48))
    vectors = np.floor(100 * (rng.normal(size=(3000, 48)) if spread else centres[np.arange(3000) % 12] + 0.1 * rng.normal(size=(3000, 48))))
    vectors[:40] = vectors[0]  # equal scores
    vectors[40] = 0
    ids, labels = rng.permutation(3000), np.arange(3000) % 12 // 3
    tree = cover_tree.build(vectors, ids, labels)
    split = tree.children > 0  # only where that leaves parts worth opening
    assert split[0] and ((tree.end - tree.start)[split] >= cover_tree.PART * tree.children[split]).all()
    asked = np.arange(0, 3000, 40)
    least, most = np.where(asked % 3, -np.inf, 1000.0), np.where(asked % 7, np.inf, 30_000.0)
    for same in (True, False):
        query, found, score = cover_tree.best_in_window(tree, vectors[asked], 6, labels[asked], same, ids[asked], least, most)
        want = []
        for k, i in enumerate(asked):
            rows = [(-s, n) for s, n, label in zip(vectors @ vectors[i], ids, labels)
                    if (label == labels[i]) == same and n != ids[i] and least[k] <= s <= most[k]]
            want += [(k, n, -s) for s, n in sorted(rows)[:6]]
        assert list(zip(query, found, score)) == want


# --- ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_ranking(docs, items, count):
    terms = [(i, Counter(TERM.findall(lower_ascii(t)))) for i, t in docs if i is not None]
    n_docs, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    holders = Counter(t for _, c in terms for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(TERM.findall(lower_ascii(text)))
    out = []
    for item, own in wanted.items():
        scored = []
        for doc, counts in terms:
            m = 100 - 50 + 50 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                        for t in own)
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -minus) for rank, (minus, doc) in enumerate(sorted(scored)[:count], 1)]
    return sorted(out, key=str)


def test_ranking_equals_a_plain_one(spark, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET_ROWS", 4)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)  # several passes
    monkeypatch.setattr(ranked_search, "CHUNK", 100)
    items = [(i, prose(i, 8) + " École stone9") for i in range(9)] + [(3, "river river MUSIC"), (None, "window 12"), (20, None), (21, "!?"), (22, "nowhere")]
    table = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, term int")
    for count in (3, 50):
        found = [tuple(r) for r in ranked_search.best_documents(docs, table, count).collect()]
        rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
        want = plain_ranking(rows, items, count)
        assert len(want) > 10
        assert sorted(found, key=str) == want


def test_ranking_of_empty_tables(spark, docs, nothing):
    items = spark.createDataFrame([(1, "river stone")], "item_id long, text string")
    assert ranked_search.best_documents(nothing, items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


# --- line index

def plain_lines(docs, indexed=None):
    key = lambda line: lower_ascii(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, text in indexed or docs:
        if doc is not None:
            for line in (text or "").split("\n"):
                if len(key(line)) >= 20:
                    holders[key(line)].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or doc not in holders[key(x)] or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(8)
    common = [prose(i, 6) for i in range(30)] + ["short line", "é" * 19, "é" * 20, ""]
    texts = []
    for i in range(200):
        own = [prose(1000 + i * 9 + k, 5) for k in range(rng.randrange(6))]
        lines = own + rng.choices(common, k=rng.randrange(5)) + ["Subscribe to our NEWSLETTER today"] * (i % 3 > 0)
        rng.shuffle(lines)
        texts.append((i, "\n".join(rng.choice(["", "  ", "\t"]) + (x.upper() if rng.random() < 0.2 and x.isascii() else x) + rng.choice(["", "\r"]) for x in lines)))
    return texts + [(200, None), (201, ""), (202, "\n\n"), (None, common[0]), (5, texts[5][1]), (203, "\n".join([common[1]] * 3000))]


def cleaned(docs, index):
    return sorted((tuple(r) for r in line_index.remove_repeated_lines(docs, index).collect()), key=str)


def test_lines_equal_a_plain_version(spark, pages, monkeypatch):
    docs = spark.createDataFrame([(*r, 1) for r in pages], "doc_id int, text string, high int").repartition(5)
    index = line_index.add_documents(line_index.empty_index(spark, shards=7), docs)
    want = plain_lines(pages)
    assert sum(r[2] for r in want) > 200
    assert cleaned(docs, index) == want
    monkeypatch.setattr(line_index, "SHIPPED_FILTERS", 0)  # without the filters' help
    assert cleaned(docs, index) == want


def test_documents_can_be_added_twice_and_taken_back(spark, pages):
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    first, second = [r for r in pages if (r[0] or 0) % 2], [r for r in pages if not (r[0] or 0) % 2]
    one = line_index.add_documents(line_index.empty_index(spark, shards=7), table(first))
    both = line_index.add_documents(line_index.add_documents(one, table(second)), table(second[:50]))
    assert cleaned(table(pages), both) == plain_lines(pages)
    back = line_index.remove_documents(both, table(second))
    assert cleaned(table(first), back) == plain_lines(first)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, one.counts.collect()))


def test_lines_of_an_empty_table(spark, nothing):
    index = line_index.add_documents(line_index.empty_index(spark), nothing)
    assert cleaned(nothing, index) == []


def test_cuckoo_filters_grow_and_forget():
    hashes = np.array([int.from_bytes(hashlib.sha256(str(i).encode()).digest()[:8]) for i in range(40_000)], "u8")
    cells = cuckoo.insert(cuckoo.insert(None, hashes[:15_000]), hashes[15_000:])
    assert cuckoo.contains(cells, hashes).all()
    cells = cuckoo.delete(cells, hashes[:30_000])
    assert cuckoo.contains(cells, hashes[30_000:]).all()
    assert cuckoo.contains(cells, hashes[:30_000]).mean() < 0.01
    assert cuckoo.delete(cells, hashes[30_000:]) == b""
