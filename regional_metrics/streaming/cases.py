"""Case releases as a stream of arriving files.

Each micro-batch holds one or more releases (all rows of a source file). The
sink upserts their cells into the stored case table by (day, region_key): the
value of the latest release wins, so a release delivered again changes
nothing and an older release arriving late never overwrites newer values.
After each batch the latest-day summary is recomputed from the stored table,
which is bounded by days x region keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regional_metrics.plans import cases as cs
from regional_metrics.plans.store import TableStore
from regional_metrics.sources.tables import CASE_DAY_COLUMN, CASE_FILE_COLUMN, read_case_releases
from regional_metrics.streaming.sink import SnapshotSink, run_available


def case_release_stream(spark: SparkSession, source: str, schema: T.StructType | None = None,
                        files_per_trigger: int = 1) -> DataFrame:
    """Streaming rows of release files in ``source``. Without a schema, the
    schema of the files already present is read once and checked."""
    if schema is None:
        schema = release_schema(spark, source)
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(source))


def release_schema(spark: SparkSession, source: str) -> T.StructType:
    schema = read_case_releases(spark, source).schema
    if CASE_DAY_COLUMN not in schema.names or CASE_FILE_COLUMN not in schema.names:
        raise ValueError("release files need Date and source_file columns")
    return schema


class CaseStream:
    """Runs the release stream into a ``TableStore``; ``run`` may be called
    again after a stop and continues from the checkpoint."""

    TABLES = ["case_table", "case_summary"]

    def __init__(self, spark: SparkSession, source: str, store: TableStore, region_keys: DataFrame,
                 schema: T.StructType | None = None, files_per_trigger: int = 1):
        self.spark = spark
        self.source = source
        self.store = store
        self.region_keys = region_keys.select("region_key")
        self.schema = schema
        self.files_per_trigger = files_per_trigger
        self.checkpoint = f"{store.root}/_checkpoint/cases"

    def _apply(self, batch: DataFrame, epoch: int, current: dict | None, run) -> None:
        cols = ["day", "region_key", "release", "cases"]
        cells = cs.release_cells(batch, self.region_keys).select(*cols)
        if current is not None:
            cells = current["case_table"].select(*cols).unionByName(cells)
        merged = run.write("case_table", cs.merge_releases(cells))
        run.write("case_summary", cs.case_summary(merged))

    def run(self) -> None:
        sink = SnapshotSink(self.spark, self.store, self.TABLES, self._apply)
        stream = case_release_stream(self.spark, self.source, self.schema, self.files_per_trigger)
        run_available(stream, sink, self.checkpoint)

    def table(self) -> DataFrame:
        return self.store.read("case_table")

    def summary(self) -> DataFrame:
        return self.store.read("case_summary")
