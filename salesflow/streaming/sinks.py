"""Parquet tables that streams append to.

``append_rows`` hands a stream to Spark's own file sink, which writes every
micro-batch exactly once.  It takes streams whose rows are final.

A stream that has to work on its micro-batch as a whole, or that updates earlier rows,
appends with ``append_epoch`` to a table with a key.  After a failure Spark runs a
micro-batch again, and the same rows are appended once more; ``newest_rows`` reads
the newest row of each key, so repeats and updates need no rewriting or removing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.session import use_rocksdb_state


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def append_rows(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start a query that appends the rows of a stream to ``table``."""
    use_rocksdb_state(rows.sparkSession)
    return _run(rows.writeStream.format("parquet").option("path", table), checkpoint, available_now)


def for_each_epoch(rows: DataFrame, body, checkpoint: str, available_now: bool = True, output_mode: str = "append"):
    """Start a query that calls ``body(rows, epoch)`` for every micro-batch."""
    use_rocksdb_state(rows.sparkSession)
    return _run(rows.writeStream.outputMode(output_mode).foreachBatch(body), checkpoint, available_now)


def append_epoch(rows: DataFrame, table: str, epoch: int) -> None:
    """Append the rows of one micro-batch to ``table``."""
    rows.write.mode("append").parquet(f"{table}/epoch={epoch}")


def previous_epoch(spark: SparkSession, table: str, epoch: int, schema: str) -> DataFrame:
    """What the micro-batch before ``epoch`` left in ``table``; nothing before the first."""
    if epoch == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/epoch={epoch - 1}").distinct()


def newest_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The newest row of each key."""
    rows = spark.read.parquet(table)
    others = [F.col(c) for c in rows.columns if c not in (*keys, "epoch")]
    newest = Window.partitionBy(*keys).orderBy(F.col("epoch").desc(), *others)
    return rows.withColumn("_row", F.row_number().over(newest)).where("_row = 1").drop("_row", "epoch")


def write_fresh(df: DataFrame, root: str, name: str) -> str:
    """Write a table to a new folder under ``root`` and return its path
    (for inputs reloaded at each start, such as dimension tables)."""
    path = f"{root.rstrip('/')}/run={uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000) -> None:
    """Append rows to a relational table through Spark's JDBC writer; rows
    should carry their batch id so a replayed batch can be replaced."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def print_stream(df: DataFrame, num_rows: int = 20, truncate: bool = False,
                 output_mode: str = "append"):
    """Print every micro-batch to the console (development and demos)."""
    return (df.writeStream.format("console").outputMode(output_mode)
            .option("numRows", num_rows).option("truncate", truncate).start())
