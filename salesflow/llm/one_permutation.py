"""Fingerprints of documents by one-permutation MinHash.

Every shingle is hashed once.  The top bits of the hash name a bin and each bin
keeps its least hash, so one pass replaces hundreds of permutations.  An empty
bin borrows from bins drawn by a fixed random sequence until it meets a filled
one (optimal densification).  Four low-order bits of each bin are stored, sixteen
bins to a long; chance agreement of so few bits is taken out of the likeness.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIN_BITS, KEPT_BITS = 8, 4
BINS = 1 << BIN_BITS
SHIFT = 64 - BIN_BITS
PER_LONG = 64 // KEPT_BITS
DRAWS = 16
_EVERY_FOURTH_BIT = 0x1111111111111111


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Hashes of all runs of ``words`` words; a shorter text is one run, and a
    text without words has none."""
    split = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    return let(split, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]))))


def _bin(value: Column) -> Column:
    return F.shiftright(value, SHIFT)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << SHIFT) - 1)) == F.lit((1 << SHIFT) - 1)


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])


def bin_minima(hashes: Column) -> Column:
    """The least hash of each bin, in bin order.  Each bin also gets its own
    largest possible value, which is what an empty one is left with."""
    ends = _longs([((b - BINS // 2) << SHIFT) | ((1 << SHIFT) - 1) for b in range(BINS)])
    return let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(s, i - 1)))))


def densify(minima: Column) -> Column:
    """Fill empty bins.  All texts share the draws, so equal sets borrow alike.
    Should all draws of a bin meet empty ones, it takes the filled bin that a
    hash of both ranks first, which is what endless drawing would come to."""
    rng = random.Random(20)
    draws = [F.array(*[F.lit(rng.randrange(BINS)) for _ in range(BINS)]) for _ in range(DRAWS)]

    def fill(m: Column, filled: Column) -> Column:
        def borrowed(p: Column) -> Column:
            drawn = [F.get(m, F.get(d, p)) for d in draws]
            ranked = F.transform(filled, lambda v: F.struct(F.xxhash64(_bin(v), p).alias("rank"), v.alias("value")))
            return F.coalesce(*[F.when(~_is_empty(v), v) for v in drawn], F.array_min(ranked)["value"])

        return F.transform(m, lambda v, p: F.when(_is_empty(v), borrowed(p)).otherwise(v))

    return let(minima, lambda m: let(F.filter(m, lambda v: ~_is_empty(v)), lambda filled: fill(m, filled)))


def fingerprint(text: Column) -> Column:
    """Packed fingerprint of a text as an array of longs; empty for a text
    without words, and for a null one."""
    def pack(filled: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_LONG)), lambda at: F.aggregate(
            F.slice(filled, at, PER_LONG), F.lit(0).cast("long"),
            lambda acc, v: F.shiftleft(acc, KEPT_BITS).bitwiseOR(v.bitwiseAND(F.lit(2**KEPT_BITS - 1)))))

    return let(shingle_hashes(F.coalesce(text, F.lit(""))), lambda h: F.when(
        F.size(h) > 0, let(densify(bin_minima(h)), pack)).otherwise(F.array().cast("array<bigint>")))


def as_text(packed: Column) -> Column:
    """A fingerprint in hexadecimal digits, one per bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1.

    Unequal bins still agree in their stored bits once in 2^bits cases; the
    estimate removes that share.  Two texts without words are alike, a text
    with words and one without are not.
    """
    def differing(x: Column) -> Column:
        folded = x
        for k in range(1, KEPT_BITS):
            folded = folded.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(folded.bitwiseAND(F.lit(_EVERY_FOURTH_BIT)))

    apart = F.aggregate(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + differing(x))
    chance = 2.0**-KEPT_BITS
    agreeing = 1 - apart / F.lit(float(BINS))
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))))
