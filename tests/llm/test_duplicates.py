import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

from salesflow.llm import exact_dedup, repeated_spans, rows, simhash
from salesflow.llm.components import connected_components

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def normal(text):
    return (text or "").translate(LOWER)


def test_exact_copies_match_a_plain_grouping(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[normal(r.text)].append(r.doc_id)
    want = Counter()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    found = exact_dedup.exact_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_copies_keeps_one_row_of_each_text_and_all_columns(docs, nothing):
    out = exact_dedup.drop_exact_copies(docs)
    assert out.columns == docs.columns
    kept = [normal(r.text) for r in out.collect()]
    assert len(kept) == len(set(kept)) == len({normal(r.text) for r in docs.collect()})
    assert exact_dedup.drop_exact_copies(nothing).count() == 0


def test_chunks_with_one_hash_and_two_digests_get_two_identifiers(spark):
    chunk = "struct<hash:long,digest:binary>"
    clash = spark.createDataFrame([(1, [(7, b"a"), (8, b"c")]), (2, [(7, b"b"), (8, b"c")]), (3, [(7, b"a"), (8, b"c")])],
                                  f"row long, chunks array<{chunk}>")
    ids = {r.row: r.ids for r in exact_dedup.verified_lists(clash).collect()}
    assert ids[1] == ids[3] != ids[2]


def fingerprint(text):
    words = WORD.findall(normal(text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs, nothing):
    rows_ = docs.collect()
    prints = [fingerprint(r.text) for r in rows_]
    group = list(range(len(prints)))
    for _ in prints:
        for i, x in enumerate(prints):
            for j, y in enumerate(prints):
                if (x ^ y).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r.doc_id for r, h in zip(rows_, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, f"{p:016x}", least[g]) for r, p, g in zip(rows_, prints, group))
    found = simhash.near_copies(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == len(set(group))
    assert simhash.near_copies(nothing).count() == 0
    assert simhash.drop_near_copies(docs).columns == docs.columns


def test_links_are_complete_also_under_crowded_keys(spark, monkeypatch):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(0, 2**63, 20)}
    for x in list(prints):
        for _ in range(15):  # a chain of near copies
            x ^= sum(1 << int(b) for b in rng.choice(63, 3, replace=False))
            prints.add(x)
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    want = {(x, y) for x in prints for y in prints if x < y and (x ^ y).bit_count() <= 4}

    def roots(links):
        group = {x: x for x in prints}
        for _ in prints:
            before = dict(group)
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
            if before == group:
                return group

    for crowd in (20_000, 3):
        monkeypatch.setattr(simhash, "CROWD", crowd)
        links = [(r.a, r.b) for r in simhash.linked_pairs(table, 4).collect()]
        assert {tuple(sorted(x)) for x in links} <= want
        assert roots(links) == roots(want)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 40)}


def test_repeated_passages_match_all_windows(docs, nothing):
    texts = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    first = {}
    for i, words in texts:
        for k in range(len(words) - 12):
            if i is not None:
                run = tuple(words[k:k + 13])
                first[run] = min(first.get(run, i), i)
    want = Counter()
    for i, words in texts:
        keep = [True] * len(words)
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k:k + 13])] < i:
                keep[k:k + 13] = [False] * 13
        want[i, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)] += 1
    assert sum(n[2] > 0 for n in want) >= 4
    assert Counter(tuple(r) for r in repeated_spans.remove_repeats(docs).collect()) == want
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_kept_rows_survive_names_in_use(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (2, "b", 6)], "doc_id long, text string, _n int")
    decisions = docs.select("doc_id", rows.text_key().alias("text_key")).selectExpr("*", "doc_id = 1 as kept")
    assert [tuple(r) for r in rows.keep_rows(docs, decisions).collect()] == [(1, "a", 5)]
