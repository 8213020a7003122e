"""Strict text parsing: delimited fields, integers, tokens and stamps.

Feeds arrive as raw strings.  These helpers read them without trimming or
guessing, so that a padded, full-width or carriage-return-terminated field is
rejected instead of silently accepted.  Regular expressions end in ``\\z``
because Java's ``$`` also matches before a final line terminator such as
``\\r``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# ASCII digits only; a leading sign where allowed.
UNSIGNED_DIGITS = r"^[0-9]+\z"
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
MINUS_DIGITS = r"^-?[0-9]+\z"


def split_keep_empty(col: Column, sep: str) -> Column:
    """Split on every occurrence of a one-character separator, keeping
    empty fields (including trailing ones)."""
    return F.split(col, _regex_literal(sep), -1)


def field(fields: Column, n: int) -> Column:
    """1-based field ``n`` of a split array, or null when it is absent."""
    return F.get(fields, n - 1)


def ascii_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    ``translate`` deletes the ten digits; anything left over (a space, a
    carriage return, a full-width digit) makes the text fail.  This is a
    plain string pass, cheaper than a regular expression per row.
    """
    return (F.length(col) > 0) & (F.translate(col, "0123456789", "") == "")


_SIGNS = {SIGNED_DIGITS: ("+", "-"), MINUS_DIGITS: ("-",), UNSIGNED_DIGITS: ()}


def strict_bigint(col: Column, pattern: str = SIGNED_DIGITS) -> Column:
    """Parse text as a BIGINT only when it is exactly an integer of the
    given shape (``SIGNED_DIGITS``: optional ``+``/``-``; ``MINUS_DIGITS``:
    optional ``-``; ``UNSIGNED_DIGITS``: digits only).

    Returns null for anything else, including values outside BIGINT.
    """
    signs = _SIGNS[pattern]
    body = col
    if signs:
        body = F.when(F.substring(col, 1, 1).isin(*signs), F.substring(col, F.lit(2), F.length(col) - 1)
                      ).otherwise(col)
    return F.when(ascii_digits(body), col.try_cast("bigint"))


def java_split_tokens(col: Column, sep: str = " ") -> Column:
    """Tokens of a string split the way Java's ``String.split`` does.

    Every single separator splits; inner and leading empty tokens are kept,
    trailing empty tokens are dropped.  A string made only of separators gives
    no token, and the empty string gives one empty token.  ``sep`` must be a
    space for the trailing-trim shortcut (Spark's ``rtrim`` removes spaces).
    """
    if sep != " ":
        raise ValueError("java_split_tokens supports the space separator only")
    trimmed = F.rtrim(col)
    return (F.when(col.isNull(), F.lit(None))
            .when(col == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def before_first(col: Column, sep: str = " ") -> Column:
    """Text before the first ``sep``, or the whole text if there is none."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substring(col, F.lit(1), pos - 1)).otherwise(col)


def after_first(col: Column, sep: str = " ") -> Column:
    """Text after the first ``sep``, unchanged, or null if there is none."""
    pos = F.instr(col, sep)
    return F.when(pos > 0, F.substring(col, pos + 1, F.lit(2147483647)))


def drop_one_trailing_cr(col: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(col.endswith("\r"),
                  F.substring(col, F.lit(1), F.length(col) - 1)).otherwise(col)


def _regex_literal(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
