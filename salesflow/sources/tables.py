"""Declared schemas of the raw inputs and readers over a folder of tables.

Each input is stored as ``<folder>/<name>.parquet``.  Reading with a declared
schema (rather than inferring one) keeps streaming and batch forms of a job on
the same types and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesflow.session import apply_sql_conf

_ts = T.TimestampType()

# Message feeds as they come off a topic: one row per delivery of a message.
ORDER_MSGS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("received_at", _ts),
    T.StructField("produced_at", _ts),
    T.StructField("value", T.StringType()),
])

FEED_MSGS = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", _ts),
    T.StructField("value", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

POLL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("requested_at", _ts),
])

APP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("create_date", T.LongType()),
])

USER_DEPTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("dept_id", T.LongType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dept_id", T.LongType()),
    T.StructField("dept_name", T.StringType()),
])

SHOP_NAMES = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("shop_name", T.StringType()),
])

# Shop totals as an earlier run of the dashboard left them.
STORED_TOTALS = T.StructType([
    T.StructField("shop_id", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("prev_value", T.LongType()),
])

CELL_MUTATIONS = T.StructType([
    T.StructField("mutation_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", _ts),
    T.StructField("table_name", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "order_msgs": ORDER_MSGS,
    "sales_msgs": FEED_MSGS,
    "sentence_msgs": FEED_MSGS,
    "order_log_lines": LOG_LINES,
    "service_log_lines": LOG_LINES,
    "poll_requests": POLL_REQUESTS,
    "app_users": APP_USERS,
    "user_depts": USER_DEPTS,
    "departments": DEPARTMENTS,
    "shop_names": SHOP_NAMES,
    "cell_mutations": CELL_MUTATIONS,
    "stored_totals": STORED_TOTALS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Results of this library are defined in UTC, so reading also pins the
    session time zone (and adaptive execution) before any expression that
    depends on it is analysed.
    """
    apply_sql_conf(spark)
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one input as a stream.

    ``path`` is a folder (or a single file) that keeps receiving new Parquet
    files; ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    apply_sql_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
