"""Relational reads through Spark's JDBC source.

Parameters become a WHERE clause in the pushed-down query, and a numeric
partition column splits the read across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, table: str, where: str | None = None,
               properties: dict | None = None, partition_column: str | None = None,
               lower_bound: int | None = None, upper_bound: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Rows of ``table`` (optionally filtered by ``where``) as typed columns."""
    source = f"(SELECT * FROM {table} WHERE {where}) t" if where else table
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, source, properties=props)


def target_schema(spark: SparkSession, url: str, table: str,
                  properties: dict | None = None):
    """Column names and types of a target table (reads no rows)."""
    return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t",
                           properties=dict(properties or {})).schema
