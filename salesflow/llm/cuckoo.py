"""Cuckoo filters on numpy arrays: sets of 64-bit hashes that can forget.

A filter is a stack of tables of 4,096 buckets with four 16-bit fingerprints each.
A hash may stand in either of two buckets; where both are full it moves others on.
Full filters grow by a table.  Unlike in a Bloom filter, an inserted hash can be
deleted again.  ``contains`` never misses an inserted hash; about one in 8,000
others is found by chance in each table.
"""

from __future__ import annotations

import numpy as np

BUCKETS, SLOTS = 4096, 4
LOAD = BUCKETS * SLOTS * 17 // 20  # above this, finding a place takes too many moves
MOVES = 200


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint, never 0, and first bucket."""
    prints = (hashes >> np.uint64(48)).astype("u2")
    return np.where(prints == 0, np.uint16(1), prints), (hashes & np.uint64(BUCKETS - 1)).astype("i8")


def _other(at: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The other bucket of fingerprints that may stand in ``at``."""
    return at ^ ((prints.astype("i8") * 0x5BD1E995 >> 7) & (BUCKETS - 1))


def _turns(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts by ``keys``, and each row's number among equal ones."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    return order, np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))


def _nth(slots: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Position of the ``n``-th set flag of each row."""
    return np.argsort(~slots, axis=1, kind="stable")[np.arange(len(n)), np.minimum(n, SLOTS - 1)]


def _fill(table: np.ndarray, prints: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put fingerprints into ``table``; returns those left without a place."""
    for move in range(MOVES):
        if not len(prints):
            break
        order, turn = _turns(at)
        prints, at = prints[order], at[order]
        free = table[at] == 0
        room = free.sum(axis=1)
        fits = turn < room
        table[at[fits], _nth(free, turn)[fits]] = prints[fits]
        pushes = turn == room  # one in each full bucket takes another's place
        slot = move % SLOTS
        moved = table[at[pushes], slot]
        table[at[pushes], slot] = prints[pushes]
        prints[pushes] = moved
        prints, at = prints[~fits], at[~fits]
        at = _other(at, prints)
    return prints, at


def _tables(cells: bytes | None) -> list[np.ndarray]:
    return list(np.frombuffer(cells or b"", "u2").reshape(-1, BUCKETS, SLOTS).copy())


def insert(cells: bytes | None, hashes: np.ndarray) -> bytes:
    """The filter with ``hashes`` added, one copy of each."""
    tables, (prints, at) = _tables(cells), _places(hashes)
    while len(prints):
        room = LOAD - np.count_nonzero(tables[-1]) if tables else 0
        if room <= 0:
            tables.append(np.zeros((BUCKETS, SLOTS), "u2"))
            room = LOAD
        left, left_at = _fill(tables[-1], prints[:room].copy(), at[:room])
        if len(left):  # this one is as good as full
            tables.append(np.zeros((BUCKETS, SLOTS), "u2"))
        prints, at = np.concatenate([left, prints[room:]]), np.concatenate([left_at, at[room:]])
    return b"".join(t.tobytes() for t in tables)


def delete(cells: bytes | None, hashes: np.ndarray) -> bytes:
    """The filter without one copy of each of ``hashes``, all inserted before."""
    tables, (prints, at) = _tables(cells), _places(hashes)
    for table in tables:
        for _ in range(2):
            order, turn = _turns(prints, at)
            prints, at = prints[order], at[order]
            same = table[at] == prints[:, None]
            found = turn < same.sum(axis=1)
            table[at[found], _nth(same, turn)[found]] = 0
            prints, at = prints[~found], at[~found]
            at = _other(at, prints)
    return b"".join(t.tobytes() for t in tables if t.any())


def contains(cells: bytes | None, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may have been inserted."""
    prints, at = _places(hashes)
    found = np.zeros(len(hashes), bool)
    for table in np.frombuffer(cells or b"", "u2").reshape(-1, BUCKETS, SLOTS):
        found |= (table[at] == prints[:, None]).any(axis=1) | (table[_other(at, prints)] == prints[:, None]).any(axis=1)
    return found
