"""Ordered validation rules with bounded retries and a dead-letter outcome.

A record is checked against rules in order; the first failed rule names the
reason.  A failed record is retried up to ``max_attempts`` attempts in all;
each retry re-runs the rules on the still-failing records only, and records
that still fail after the last attempt are dead-lettered with their reason
and true attempt count.  Rules here are deterministic, so a failure fails
every retry, but the loop is what a job with flaky checks needs too.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.parse import split_log_fields


def first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def retry_dead_letter(df: DataFrame, check: Callable[[DataFrame], Column],
                      max_attempts: int = 3) -> DataFrame:
    """Run ``check`` (returning a reason or null) up to ``max_attempts`` times
    on failing rows.  Adds ``status`` ('accepted' or 'dead'), ``reason`` and
    ``attempts``.  All attempts are made in one pass over the rows."""
    tries = [f"_try{n}" for n in range(1, max_attempts + 1)]
    out = df.withColumn(tries[0], check(df))
    for last, this in zip(tries, tries[1:]):
        out = out.withColumn(this, F.when(F.col(last).isNotNull(), check(out)))
    passed = F.coalesce(*[F.when(F.col(t).isNull(), F.lit(n)) for n, t in enumerate(tries, 1)])
    return (out.withColumn("reason", F.col(tries[-1]))
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("dead"))
            .withColumn("attempts", F.coalesce(passed, F.lit(max_attempts)))
            .drop(*tries))


AMOUNT_SHAPE = r"^-?[0-9]+(\.[0-9]+)?\z"


def order_amount(text: Column) -> tuple[Column, Column]:
    """(amount rounded half up to 2 places, exceeds-100 flag) of a decimal
    text that has already matched ``AMOUNT_SHAPE``.

    Only the first three decimals are needed to round half up to two places,
    and the comparison with 100 is made on the digits, so arbitrarily long
    amounts neither overflow nor round across the limit."""
    neg = text.startswith("-")
    int_part = F.regexp_extract(text, r"^-?0*([0-9]*)", 1)
    frac = F.regexp_extract(text, r"\.([0-9]+)\z", 1)
    int_val = F.when(F.length(int_part) == 0, F.lit(0)).otherwise(
        F.when(F.length(int_part) <= 6, int_part.cast("int")))
    over = (~neg) & ((F.length(int_part) > 3) | (int_val > 100)
                     | ((int_val == 100) & frac.rlike("[1-9]")))
    short = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")),
                     F.when(F.length(int_part) == 0, F.lit("0")).otherwise(int_part),
                     F.lit("."), F.rpad(F.substring(frac, 1, 3), 3, "0"))
    amount = F.when(F.length(int_part) <= 16,
                    F.round(short.cast("decimal(21,3)"), 2).try_cast("decimal(18,2)"))
    return amount, over


def checked_order_lines(lines: DataFrame, max_attempts: int = 3) -> DataFrame:
    """``validate_order_lines`` with the ``fields`` of each line."""
    t = split_log_fields(lines)
    f = F.col("fields")
    amt_text = F.trim(F.get(f, 1))
    shaped = amt_text.rlike(AMOUNT_SHAPE)
    amount, over = order_amount(amt_text)
    t = t.select("file_name", "line_no", "fields",
                 F.when((F.size(f) >= 3) & shaped & ~over, amount).alias("amount"),
                 (~shaped | over).alias("_bad_amount"),
                 F.get(f, 2).startswith("3").alias("_bad_date"))

    def check(df: DataFrame) -> Column:
        return first_failed_rule([("short", F.size("fields") < 3),
                                  ("amount", F.col("_bad_amount")),
                                  ("date", F.col("_bad_date"))])

    return retry_dead_letter(t, check, max_attempts).drop("_bad_amount", "_bad_date")


def validate_order_lines(lines: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Order log lines checked by the rules short, amount (parses and is at
    most 100), date (does not start with '3'); accepted lines keep their
    amount.  Returns file_name, line_no, status, reason, attempts, amount."""
    return checked_order_lines(lines, max_attempts).select(
        "file_name", "line_no", "status", "reason", F.col("attempts").cast("int").alias("attempts"), "amount")
