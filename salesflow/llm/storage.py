"""Files and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from salesflow.session import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for one run, below ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Cuts lineage like a checkpoint, but column-wise and compressed; lost
    executors cost nothing, since later stages read the files again.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_fs(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI (local, HDFS or an object store)."""
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def write_new_file(uri: str):
    """Open a new file for writing, making its folder where needed."""
    system, path = open_fs(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str):
    """Open a file for random reads."""
    system, path = open_fs(uri)
    return system.open_input_file(path)
