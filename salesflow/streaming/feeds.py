"""Streaming jobs over the sales, sentence and user feeds.

* ``run_word_count``: sentence feed -> tokens -> count per word, kept in
  Spark's state store and upserted into a keyed table every micro-batch.
* ``run_daily_sales``: sales feed -> revenue and order count per day key,
  upserted per micro-batch; rejected messages go to quarantine.
* ``run_sales_orders``: sales feed -> one orders-table row per distinct
  accepted message.
* ``run_user_enrichment``: user stream joined to the department bridge and
  departments (static tables, reloaded before the stream starts).

* ``run_line_count``: every line of arriving log files under one global number.
* ``run_order_validation``: order log files -> accepted orders and dead letters.
* ``run_count_windows``, ``run_time_windows``, ``run_window_changes``: windows
  over the accepted sales.

Each message (topic_partition, msg_offset) counts once, however late it or a
repeated delivery of it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.parse import parse_sales_csv, tokenize_messages
from salesflow.operators.validation import validate_order_lines
from salesflow.operators.windows import time_windows, time_window_deltas
from salesflow.plans.users import enrich_users
from salesflow.sources.tables import read_table_stream
from salesflow.sources.text import number_lines, read_log_lines_stream
from salesflow.streaming import sinks

MESSAGE_KEY = ["topic_partition", "msg_offset"]


def _once(rows: DataFrame) -> DataFrame:
    """Each message once, however late it or its copies arrive.

    Without a watermark no key is ever forgotten; the state store keeps one
    small key per message.  Rows are filtered before, so that a damaged copy
    never takes the place of a good one."""
    return rows.dropDuplicates(MESSAGE_KEY)


def read_sales_stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """The parsed sales feed, with each accepted and each rejected message once."""
    parsed = parse_sales_csv(read_table_stream(spark, path, "sales_msgs", max_files))
    return (parsed.withColumn("_good", F.col("reason").isNull())
            .dropDuplicates([*MESSAGE_KEY, "_good"]).drop("_good"))


def run_word_count(spark: SparkSession, feed_path: str, checkpoint: str, out: str,
                   max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Count every token of the sentence feed, stamp included, across batches.

    The per-word counts live in the streaming state; each micro-batch emits
    the words it changed (update mode) and writes them as that epoch's
    changes of the ``word_counts`` table."""
    feed = read_table_stream(spark, feed_path, "sentence_msgs", max_files_per_trigger)
    msgs = _once(feed.where(F.col("value").isNotNull()))
    counts = (tokenize_messages(msgs)
              .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count")))

    def body(df: DataFrame, epoch: int) -> None:
        sinks.append_epoch(df, f"{out}/word_counts", epoch)
    return sinks.for_each_epoch(counts, body, checkpoint, available_now, "update")


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current stored count of every word."""
    return sinks.newest_rows(spark, f"{out}/word_counts", ["word"])


def run_daily_sales(spark: SparkSession, feed_path: str, checkpoint: str, out: str,
                    max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Revenue and order count per day key, upserted each micro-batch.

    Two queries share the de-duplicated feed: one appends rejected messages
    to quarantine, the other keeps the per-day totals in state and writes the
    days each batch changed.  Late messages count toward their own day."""
    parsed = read_sales_stream(spark, feed_path, max_files_per_trigger)
    rejected = parsed.where(F.col("reason").isNotNull())
    days = (parsed.where(F.col("reason").isNull()).groupBy("day")
            .agg(F.sum("amt").alias("amt_sum"), F.count(F.lit(1)).alias("order_count")))

    def write_days(df: DataFrame, epoch: int) -> None:
        sinks.append_epoch(df, f"{out}/daily_sales", epoch)

    q1 = sinks.append_rows(rejected, f"{out}/quarantine", f"{checkpoint}/quarantine", available_now)
    q2 = sinks.for_each_epoch(days, write_days, f"{checkpoint}/daily", available_now, "update")
    return q1, q2


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/daily_sales", ["day"])


def run_sales_orders(spark: SparkSession, feed_path: str, checkpoint: str, out: str,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Append each accepted sales message to the orders table and each rejected
    one to quarantine."""
    parsed = read_sales_stream(spark, feed_path, max_files_per_trigger)
    orders = parsed.where(F.col("reason").isNull()).select(*MESSAGE_KEY, F.col("day").alias("order_date"), F.col("amt").alias("order_amt"))
    return (sinks.append_rows(parsed.where(F.col("reason").isNotNull()), f"{out}/quarantine", f"{checkpoint}/quarantine", available_now),
            sinks.append_rows(orders, f"{out}/orders", f"{checkpoint}/orders", available_now))


def read_sales_orders(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/orders")


def run_user_enrichment(spark: SparkSession, users_path: str, bridge: DataFrame,
                        departments: DataFrame, checkpoint: str, out: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Enrich arriving user rows with department names and append them.

    The department and bridge tables are reloaded from the given frames into
    fresh folders before the stream starts, then joined to every
    micro-batch."""
    bridge_t = spark.read.parquet(sinks.write_fresh(bridge, f"{out}/dimensions", "user_department"))
    dept_t = spark.read.parquet(sinks.write_fresh(departments, f"{out}/dimensions", "department"))
    users = read_table_stream(spark, users_path, "app_users", max_files_per_trigger)

    return sinks.append_rows(enrich_users(users, bridge_t, dept_t), f"{out}/users", checkpoint, available_now)


def read_enriched_users(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/users")


def run_line_count(spark: SparkSession, folder: str, checkpoint: str, out: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Number every line of the log files in ``folder`` with one global count.

    Each run picks up the files added since the last run; their lines are
    numbered in (file name, line) order after every line counted before,
    which is the global order when log files are rotated under increasing
    names.  The number of lines so far is kept next to them."""
    from salesflow.operators.ordering import numbered_rows

    stream = read_log_lines_stream(spark, folder, max_files_per_trigger)

    def body(df: DataFrame, epoch: int) -> None:
        lines = number_lines(df.withColumn("_mid", F.monotonically_increasing_id()))
        offset = sinks.previous_epoch(spark, f"{out}/line_totals", epoch, "lines long").agg(F.coalesce(F.max("lines"), F.lit(0))).first()[0]
        numbered, total = numbered_rows(lines, ["file_name", "line_no"], name="_n")
        result = numbered.select("file_name", "line_no", "line",
                                 (F.col("_n") + F.lit(int(offset))).alias("num"))
        sinks.append_epoch(result, f"{out}/lines", epoch)
        sinks.append_epoch(spark.createDataFrame([(offset + total,)], "lines long"), f"{out}/line_totals", epoch)
    return sinks.for_each_epoch(stream, body, checkpoint, available_now)


def read_numbered_lines(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/lines", ["file_name", "line_no"])


def run_count_windows(spark: SparkSession, feed_path: str, checkpoint: str, out: str,
                      length: int = 4, slide: int = 3, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Sliding count windows (``length`` rows every ``slide`` rows) over the
    accepted sales in arrival order, as a stream.

    Each micro-batch numbers its rows after the rows counted before (arrival
    order within the batch: received_at, topic_partition, msg_offset), adds
    the last ``length + slide - 1`` rows kept from earlier batches (enough
    for a window and the one before it), and emits every
    window whose last row arrived in this batch.  Windows are computed with
    the same grouped aggregation as the batch form; only the short tail
    crosses batches."""
    from salesflow.operators.ordering import numbered_rows
    from salesflow.operators.windows import count_window_deltas

    parsed = read_sales_stream(spark, feed_path, max_files_per_trigger)
    accepted = parsed.where(F.col("reason").isNull()).select(
        "received_at", "topic_partition", "msg_offset", "amt")
    # a window needs its last `length` rows and its delta the previous window's
    keep = length + slide - 1

    def body(df: DataFrame, epoch: int) -> None:
        tail = sinks.previous_epoch(spark, f"{out}/tail", epoch, "rn long, amt long")
        offset = tail.agg(F.coalesce(F.max("rn"), F.lit(0))).first()[0]
        numbered, total = numbered_rows(df, ["received_at", "topic_partition", "msg_offset"])
        rows = numbered.select((F.col("rn") + F.lit(int(offset))).alias("rn"), "amt")
        frame = tail.unionByName(rows)
        windows = count_window_deltas(frame, "amt", length, slide)
        first_new = (int(offset) // slide) + 1
        emitted = windows.where(F.col("window_id") >= F.lit(first_new))
        if int(offset) == 0:
            emitted = windows
        sinks.append_epoch(emitted, f"{out}/windows", epoch)
        sinks.append_epoch(frame.where(F.col("rn") > F.lit(int(offset) + total - keep)),
                           f"{out}/tail", epoch)
    return sinks.for_each_epoch(accepted, body, checkpoint, available_now)


def read_count_windows(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/windows", ["window_id"])


def run_time_windows(spark: SparkSession, feed_path: str, checkpoint: str, out: str,
                     duration: str = "5 seconds", slide: str | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    """Revenue per window of arrival time, tumbling or every ``slide``.

    Each micro-batch writes the windows it changed, so a late message still
    counts toward its own windows."""
    accepted = read_sales_stream(spark, feed_path, max_files_per_trigger).where(F.col("reason").isNull())
    windows = time_windows(accepted, "received_at", "amt", duration, slide)

    def body(df: DataFrame, epoch: int) -> None:
        sinks.append_epoch(df, f"{out}/time_windows", epoch)
    return sinks.for_each_epoch(windows, body, checkpoint, available_now, "update")


def read_time_windows(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/time_windows", ["window_start", "window_end"])


def run_window_changes(spark: SparkSession, feed_path: str, checkpoint: str, out: str, length: int = 4, slide: int = 3,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """What enters and expires in each sliding window of arrival time, in seconds."""
    accepted = read_sales_stream(spark, feed_path, max_files_per_trigger).where(F.col("reason").isNull())

    def body(df: DataFrame, epoch: int) -> None:
        sinks.append_epoch(df, f"{out}/window_changes", epoch)
    return sinks.for_each_epoch(time_window_deltas(accepted, "received_at", "amt", length, slide), body, checkpoint, available_now, "update")


def read_window_changes(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/window_changes", ["window_start"])


def run_order_validation(spark: SparkSession, folder: str, checkpoint: str, out: str, max_attempts: int = 3,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Validate the lines of arriving order log files into two tables:
    ``accepted_orders`` with their amounts, and ``dead_letters`` with the whole
    line, the first rule it broke and the attempts made."""
    stream = read_log_lines_stream(spark, folder, max_files_per_trigger)

    def body(df: DataFrame, epoch: int) -> None:
        lines = number_lines(df.withColumn("_mid", F.monotonically_increasing_id())).persist()
        try:
            checked = validate_order_lines(lines, max_attempts)
            accepted = checked.where("status = 'accepted'").select("file_name", "line_no", "amount")
            dead = (checked.where("status = 'dead'").select("file_name", "line_no", "reason", "attempts")
                    .join(lines, ["file_name", "line_no"]))
            sinks.append_epoch(accepted, f"{out}/accepted_orders", epoch)
            sinks.append_epoch(dead, f"{out}/dead_letters", epoch)
        finally:
            lines.unpersist()
    return sinks.for_each_epoch(stream, body, checkpoint, available_now)


def read_accepted_orders(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/accepted_orders", ["file_name", "line_no"])


def read_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    return sinks.newest_rows(spark, f"{out}/dead_letters", ["file_name", "line_no"])
