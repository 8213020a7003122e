"""Log files read as lines, with their file name and 1-based line number.

``spark.read.text`` splits large files into blocks read by different tasks.
Inside a block the lines keep their order, so a line's number is the number
of lines in earlier blocks of the same file plus its position in its block.
Block sizes come from a small table (one row per file block), so no file is
ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no, line for every line of the text files at ``path``."""
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_mid")))
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Number lines per file from (file_name, _block, _mid) positions."""
    blocks = raw.groupBy("file_name", "_block").agg(F.min("_mid").alias("_first"),
                                                    F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select("file_name", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, ["file_name", "_block"])
            .select("file_name",
                    (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def read_log_lines_stream(spark: SparkSession, folder: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files in ``folder`` as a stream of (file_name, line) rows;
    each file arrives whole in one micro-batch, where ``number_lines`` can
    number it."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"),
                                      F.col("_metadata.file_block_start").alias("_block"),
                                      F.col("value").alias("line"))
