"""Versioned Parquet tables with all-or-nothing publication.

A ``TableStore`` keeps named tables under one root folder on shared storage.

* ``publish`` writes every table of a run under ``<root>/<table>/run=<id>`` and
  then appends one commit record to ``<root>/_commits``. Readers resolve the
  latest committed run, so a run that fails part way leaves the previous
  tables readable and unchanged, and a rerun replaces all tables together.
* ``write_batch`` adds one batch of rows to an append-only table under a new
  folder ``<root>/<table>/batch=<id>-<attempt>``. A batch counts only once a
  committed snapshot lists its folder, and batch ids are derived from the
  batch's bounds, so a batch written again after a failure is still counted
  once. Nothing is ever overwritten or deleted.

Written tables cut the lineage of what follows them: later steps read the
stored files, so a lost executor recomputes from storage, not from the raw
inputs. Older runs stay on storage; retention is left to the operator.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampNTZType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    return _now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_log(self, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    # -------------------------------------------------------------- snapshots

    def begin(self) -> "Run":
        return Run(self, new_run_id())

    def publish(self, tables: dict[str, DataFrame]) -> str:
        run = self.begin()
        for name, df in tables.items():
            run.write(name, df)
        run.commit()
        return run.run_id

    def latest_run(self, table: str | None = None) -> str | None:
        log = self._read_log(COMMITS, _COMMIT_SCHEMA)
        if log is None:
            return None
        if table is not None:
            log = log.where(F.array_contains("tables", table))
        row = log.agg(F.max_by("run_id", F.struct("committed_at", "run_id"))).first()
        return row[0] if row else None

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.latest_run(name)
        if run_id is None:
            raise LookupError(f"no committed run holds table {name!r} under {self.root}")
        return self.spark.read.parquet(f"{self.path(name)}/run={run_id}")

    def _commit(self, run_id: str, tables: list[str]) -> None:
        record = self.spark.createDataFrame([(run_id, tables, _now())], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self.path(COMMITS))

    # -------------------------------------------------------------- batches

    @staticmethod
    def batch_folder(batch_id: str) -> str:
        """A fresh folder name for one attempt at writing a batch."""
        return f"batch={batch_id}-{uuid.uuid4().hex[:8]}"

    def write_batch(self, name: str, folder: str, df: DataFrame) -> DataFrame:
        """Write one batch of an append-only table into a new folder and return
        it read back. Nothing is overwritten: an attempt that fails before its
        snapshot is committed leaves a folder that no snapshot lists and no
        reader opens.
        """
        path = f"{self.path(name)}/{folder}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def read_batches(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path(name)}/{f}" for f in sorted(folders)])


class Run:
    """One publication: tables written here become visible together on commit."""

    def __init__(self, store: TableStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.tables: list[str] = []

    def write(self, name: str, df: DataFrame, folder_per: str | None = None) -> DataFrame:
        """Write a table of this run and return it read back from storage.

        With ``folder_per`` each value of that column gets a folder of its own.
        """
        path = f"{self.store.path(name)}/run={self.run_id}"
        df.write.mode("errorifexists").parquet(path, partitionBy=folder_per)
        self.tables.append(name)
        reader = self.store.spark.read
        return (reader.schema(df.schema) if folder_per else reader).parquet(path)

    def commit(self) -> None:
        self.store._commit(self.run_id, list(self.tables))
