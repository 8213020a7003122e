"""A wide-column store that a stream of mutations keeps up to date.

The state holds, for each cell, its versions and the log of its writes.  Writes that
are later than all before them are applied to the versions.  A late one makes the cell
replay its log, and one that the log has already changes nothing, so the store never
depends on how the mutations arrive.  Cells that a micro-batch touches get a new row in
a Parquet table, through Spark's own file sink; the newest row holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from salesflow.operators.cell_replay import apply_write, write_columns
from salesflow.operators.cells import CELL, Versions
from salesflow.session import use_rocksdb_state
from salesflow.sources.tables import read_table_stream

WRITE = "at long, mutation_id long, op string, version long, written long, value string"
WRITE_COLUMNS = [c.split()[0] for c in WRITE.split(", ")]
STORED = ("table_name string, row_key string, family string, qualifier string, version long, value string, "
          "present boolean, change long, replayed boolean, rejected array<long>")


class StoredCell(StatefulProcessor):
    """Keyed by cell; one row for each micro-batch that changes it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.log = handle.getListState("log", WRITE)
        self.cell = handle.getValueState("cell", "versions string, at long, mutation_id long, change long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = sorted({w[:2]: w for r in rows for w in r[WRITE_COLUMNS].itertuples(index=False, name=None)}.values())
        versions, *last, change = self.cell.get() if self.cell.exists() else ("{}", -2**63, 0, 0)
        versions = Versions({int(k): v for k, v in json.loads(versions).items()})
        late = new[0][:2] <= tuple(last)
        if late:
            known = {tuple(w)[:2]: tuple(w) for w in self.log.get()}
            added = [w for w in new if w[:2] not in known]
            if not added:
                return
            new, versions = sorted([*known.values(), *added], key=lambda w: w[:2]), Versions()
            self.log.put(new)
        else:
            self.log.appendList(new)
        rejected = [mutation for _, mutation, *write in new if not apply_write(versions, *write)]
        self.cell.update((json.dumps(versions), new[-1][0], new[-1][1], change + 1))
        newest = versions.newest()
        yield pd.DataFrame({**{c: [k] for c, k in zip(CELL, key)}, "version": pd.array([newest], "Int64"), "value": [versions.get(newest)],
                            "present": [bool(versions)], "change": [change + 1], "replayed": [late], "rejected": [rejected]})

    def close(self) -> None:
        pass


def run_cell_store(spark: SparkSession, log_path: str, checkpoint: str, out: str, max_files_per_trigger: int | None = None,
                   available_now: bool = True):
    """Start the store over a folder that receives Parquet files of mutations."""
    use_rocksdb_state(spark)
    log = read_table_stream(spark, log_path, "cell_mutations", max_files_per_trigger)
    writes = log.select(*CELL, F.unix_micros("written_at").alias("at"), "mutation_id", *write_columns())
    cells = writes.groupBy(*CELL).transformWithStateInPandas(StoredCell(), STORED, "append", "none")
    writer = cells.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_cells(spark: SparkSession, out: str) -> DataFrame:
    """The cells of the store: table_name, row_key, family, qualifier, version, value.
    Filters on the key reach the scan."""
    newest = F.max(F.struct("change", "version", "value", "present")).alias("cell")
    return (spark.read.schema(STORED).parquet(out).groupBy(*CELL).agg(newest).where("cell.present")
            .select(*CELL, "cell.version", "cell.value"))


def read_rejected(spark: SparkSession, out: str) -> DataFrame:
    """Increments that could not be applied: mutation_id and their cell."""
    rows = spark.read.schema(STORED).parquet(out)
    since = rows.where("replayed").groupBy(*CELL).agg(F.max("change").alias("since"))  # a replay judges all anew
    return (rows.where(F.size("rejected") > 0).join(since, CELL, "left").where("since is null or change >= since")
            .select(F.explode("rejected").alias("mutation_id"), *CELL))
