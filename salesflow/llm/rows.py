"""Carrying decisions about documents back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_key() -> Column:
    """Tells apart rows that share a ``doc_id``; null texts have a key too."""
    return F.xxhash64("text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose (``doc_id``, ``text_key``) is ``kept`` in
    ``decisions``, which has a row for each row of ``docs``.

    One of several identical rows stays.  Columns are those of ``docs``.
    """
    keys = (decisions.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
            .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows")).where("_kept"))
    out = docs.join(keys, docs["doc_id"].eqNullSafe(keys["_id"]) & (F.xxhash64(docs["text"]) == keys["_text"]), "left_semi")
    if keys.where("_rows > 1").isEmpty():
        return out
    n = free_name(docs, "_n")
    same = Window.partitionBy("doc_id", text_key()).orderBy(F.lit(0))
    return out.withColumn(n, F.row_number().over(same)).where(F.col(n) == 1).drop(n)
