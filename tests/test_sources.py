"""Readers on files and rows built here."""

import os

from pyspark.sql import functions as F

from salesflow.sources.kafka import decode_messages
from salesflow.sources.text import read_log_lines


def test_log_lines_are_numbered_per_file_across_blocks(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    expected = {}
    for f in range(3):
        # made-up service log lines, including empty and space-padded ones
        lines = [f"host{f}\t2026-11-0{f + 2} 00:{i % 60:02d}\tsvc{i % 4}" if i % 17 else ""
                 for i in range(2000 + f * 500)]
        lines[5] = "trailing  "
        path = folder / f"svc-{f}.log"
        path.write_text("\n".join(lines) + "\n")
        expected.update({(f"svc-{f}.log", i + 1): line for i, line in enumerate(lines)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = read_log_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {(os.path.basename(r.file_name), r.line_no): r.line for r in rows}
    assert got == expected


def test_decode_kafka_layout(spark):
    df = spark.createDataFrame([(b"1007\t5", 3, 42, "2026-11-03 10:00:00")],
                               "value binary, partition int, offset long, timestamp string")
    row = decode_messages(df.withColumn("timestamp", F.to_timestamp("timestamp"))).first()
    assert (row.value, row.topic_partition, row.msg_offset) == ("1007\t5", 3, 42)
