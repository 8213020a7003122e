"""User enrichment through the user-to-department bridge, and the
relational reads and writes around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.sources.tables import read_table

# Target column list of the users table that conformed rows are written to.
USERS_TARGET = T.StructType([
    T.StructField("create_date", T.DateType()),
    T.StructField("dept_name", T.StringType()),
    T.StructField("USER_ID", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("note", T.StringType()),
])


def enrich_users(users: DataFrame, bridge: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (user row, matching department): user_id, user_name,
    dept_name, create_date (UTC date of the epoch-millisecond value).

    The bridge grows with the users, so it is joined by shuffle; adaptive
    execution broadcasts the department table where it is small."""
    depts = departments.select("dept_id", "dept_name")
    return (users.join(bridge.select("user_id", "dept_id"), "user_id", "inner")
            .join(depts, "dept_id", "inner")
            .select("user_id", "user_name", "dept_name",
                    F.to_date(F.timestamp_millis(F.col("create_date"))).alias("create_date")))


def user_enrichment_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user row enriched with its department names."""
    return enrich_users(read_table(spark, data_dir, "app_users"),
                        read_table(spark, data_dir, "user_depts"),
                        read_table(spark, data_dir, "departments"))


def users_of_department(enriched: DataFrame, dept_name: str | None) -> DataFrame:
    """The parameterised read: rows of one department, or all for null."""
    if dept_name is None:
        return enriched
    return enriched.where(F.col("dept_name") == F.lit(dept_name))


def src_jdbc_query(spark: SparkSession, data_dir: str,
                   dept_name: str | None = "Engineering") -> DataFrame:
    """Users of one department from the enriched users table."""
    return users_of_department(user_enrichment_append(spark, data_dir), dept_name)


def conform_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """Map fields onto a target column list by case-insensitive name, casting
    to the target type; a target column without a field is null and fields
    without a target column are dropped."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in target.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def sink_jdbc_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched users conformed to the users table's columns."""
    return conform_to(user_enrichment_append(spark, data_dir), USERS_TARGET)
