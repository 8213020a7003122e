"""Parsing of raw feed messages and log lines into typed rows.

Every parser keeps one output row per input row and never raises on bad
input: a message that breaks a rule gets the name of the first rule it broke
in ``reason`` and nulls in its parsed columns, so a job can route it to a
quarantine table (``split_rejected``) while the accepted rows flow on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.functions.text import (
    MINUS_DIGITS, SIGNED_DIGITS, ascii_digits, after_first, before_first,
    drop_one_trailing_cr, field, java_split_tokens, split_keep_empty,
    strict_bigint,
)

SECOND_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
STAMP_SHAPE = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}\.000000[0-9]{3}\z"


def _first_failure(*rules: tuple[str, Column]) -> Column:
    """Name of the first rule whose failure condition holds, else null."""
    expr = None
    for name, failed in rules:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def parse_shop_orders(msgs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse ``shop_id<TAB>amount`` order messages.

    Rules, in order: ``null`` (no body), ``short`` (fewer than 2 fields),
    ``shop`` (field 1 is not ASCII digits), ``amount`` (field 2 is not an
    optionally signed ASCII integer within BIGINT).  Shop ids stay text, so
    leading zeros are kept; fields after the second are ignored.  A message
    from the regional producer (``amount<TAB>province<TAB>user``) fails
    ``amount`` because its second field is a province.  With ``keep_body``
    the raw ``value`` travels along, for quarantine tables.
    """
    keep = [c for c in ("topic_partition", "msg_offset", "batch_id", "attempt",
                        "received_at", "produced_at") if c in msgs.columns]
    if keep_body:
        keep.append("value")
    # split once; the rules below read the two fields by name
    fields = split_keep_empty(F.col("value"), "\t")
    staged = msgs.select(*keep, F.col("value").isNull().alias("_null"),
                         F.size(fields).alias("_n"),
                         field(fields, 1).alias("_shop"), field(fields, 2).alias("_amt"))
    amt = strict_bigint(F.col("_amt"), SIGNED_DIGITS)
    staged = staged.select(*keep, "_null", "_n", "_shop", amt.alias("_amount"))
    reason = _first_failure(
        ("null", F.col("_null")),
        ("short", F.col("_n") < 2),
        ("shop", ~ascii_digits(F.col("_shop"))),
        ("amount", F.col("_amount").isNull()),
    )
    ok = reason.isNull()
    return staged.select(*keep,
                         F.when(ok, F.col("_shop")).alias("shop_id"),
                         F.when(ok, F.col("_amount")).alias("amt"),
                         reason.alias("reason"))


def is_shop_order(value: Column) -> Column:
    """Whether a message body passes all rules of ``parse_shop_orders``."""
    fields = split_keep_empty(value, "\t")
    return F.coalesce(ascii_digits(field(fields, 1)) & strict_bigint(field(fields, 2), SIGNED_DIGITS).isNotNull(), F.lit(False))


def parse_sales_csv(msgs: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss,amount,city,product`` sales messages.

    Split on every comma with no quote handling.  Rules: ``null``, ``short``
    (fewer than 2 fields), ``amount`` (field 2 is not an optional ``-`` and
    ASCII digits within BIGINT).  ``day`` is the first ten characters of the
    date field; ``event_ts`` is that field as a UTC time when it has exactly
    the ``yyyy-MM-dd HH:mm:ss`` shape and names a real time.  With
    ``keep_body`` the raw ``value`` travels along.
    """
    base = ["topic_partition", "msg_offset", "batch_id", "received_at"] + ["value"] * keep_body
    fields = split_keep_empty(F.col("value"), ",")
    staged = msgs.select(*base, F.col("value").isNull().alias("_null"),
                         F.size(fields).alias("_n"), field(fields, 1).alias("_date"),
                         field(fields, 2).alias("_amt"), field(fields, 3).alias("_city"),
                         field(fields, 4).alias("_product"))
    staged = staged.withColumn("_amount", strict_bigint(F.col("_amt"), MINUS_DIGITS))
    reason = _first_failure(
        ("null", F.col("_null")),
        ("short", F.col("_n") < 2),
        ("amount", F.col("_amount").isNull()),
    )
    staged = staged.withColumn("_reason", reason)
    ok = F.col("_reason").isNull()
    date_text = F.col("_date")
    event_ts = F.when(date_text.rlike(SECOND_SHAPE),
                      F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd HH:mm:ss")))
    return staged.select(*base,
                         F.when(ok, F.substring(date_text, 1, 10)).alias("day"),
                         F.when(ok, event_ts).alias("event_ts"),
                         F.when(ok, F.col("_amount")).alias("amt"),
                         F.when(ok, F.col("_city")).alias("city"),
                         F.when(ok, F.col("_product")).alias("product"),
                         F.col("_reason").alias("reason"))


def parse_stamped_sentences(msgs: DataFrame) -> DataFrame:
    """Split ``<stamp> <sentence>`` messages; null bodies are dropped.

    The stamp is ``yyyy.MM.dd_HH:mm:ss.`` plus nine digits holding
    zero-padded milliseconds; ``stamp_ts`` is null for any other shape or an
    impossible time.
    """
    stamp = before_first(F.col("value"))
    base = F.try_to_timestamp(F.substring(stamp, 1, 19), F.lit("yyyy.MM.dd_HH:mm:ss"))
    millis = F.substring(stamp, 27, 3).cast("int")
    stamp_ts = F.when(stamp.rlike(STAMP_SHAPE),
                      F.timestamp_micros(F.unix_micros(base) + millis * F.lit(1000)))
    return (msgs.where(F.col("value").isNotNull())
            .select("topic_partition", "msg_offset",
                    stamp.alias("stamp"), stamp_ts.alias("stamp_ts"),
                    after_first(F.col("value")).alias("sentence")))


def distinct_messages(msgs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message ``(topic_partition, msg_offset)``.

    The copy kept is one with a body when any copy has one, then the one in
    the smallest batch, then the earliest arrival, then the smallest body.
    The choice is a min over a struct, so it never depends on row order.
    """
    from salesflow.operators.deliveries import pick_copy
    cols = [c for c in (keep or msgs.columns)
            if c not in ("topic_partition", "msg_offset")]
    return pick_copy(msgs, ["topic_partition", "msg_offset"], cols,
                     order=("batch_id", "received_at"))


def tokenize_messages(msgs: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per space-separated token, numbered by ``pos`` from 1."""
    return (msgs.select("topic_partition", "msg_offset",
                        F.posexplode(java_split_tokens(F.col(text_col))).alias("_p", "token"))
            .select("topic_partition", "msg_offset",
                    (F.col("_p") + 1).cast("int").alias("pos"), "token"))


def split_log_fields(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Add ``fields``: the line split on ``sep`` after one trailing CR is removed."""
    return lines.withColumn("fields", split_keep_empty(drop_one_trailing_cr(F.col("line")), sep))


def calendar_day(text: Column) -> Column:
    """``text`` as a date when it has exactly the ``yyyy-MM-dd`` shape and names
    a real calendar date in years 1 to 9999, else null."""
    valid_shape = text.rlike(DAY_SHAPE) & (F.substring(text, 1, 4) != "0000")
    return F.when(valid_shape, F.try_to_date(text, "yyyy-MM-dd"))


def day_key(lines: DataFrame, time_field: int = 3) -> DataFrame:
    """Day key of each log line with at least ``time_field`` fields.

    ``day_text`` is the first ten characters of the time field; ``day`` is that
    text as a date (see ``calendar_day``).
    """
    t = split_log_fields(lines)
    text = F.substring(field(F.col("fields"), time_field), 1, 10)
    return (t.where(F.size("fields") >= time_field)
            .select("file_name", "line_no", text.alias("day_text"),
                    calendar_day(text).alias("day")))


def split_rejected(parsed: DataFrame, reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split a parsed frame into (accepted, rejected) by its reason column."""
    return (parsed.where(F.col(reason_col).isNull()),
            parsed.where(F.col(reason_col).isNotNull()))
