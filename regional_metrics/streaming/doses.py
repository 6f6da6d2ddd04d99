"""Dose records as a stream of arriving files.

The stream reads new files of the dose folder with the declared schema and hands
each micro-batch to an idempotent sink. The sink drops lines that an earlier
batch brought, by looking up their keys among the stored ones with the same
``loaded_at``, so files may arrive in any order and no state is held between
batches. It keeps these current:

* ``dose_totals``: n per (day, region_code, dose) over valid lines, regions 1..47.
  A late line adds to its own day, however old; the table is bounded by
  days x regions x doses, so it is rewritten whole on each batch.
* ``coverage``: cumulative doses and coverage per region code 0..47 and dose.
* ``dose_quarantine``: the rejected lines, appended one folder per epoch.
* ``dose_lines``: the keys of all lines seen, appended likewise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regional_metrics.functions.expressions import coverage_pct
from regional_metrics.operators.lookups import attach_population
from regional_metrics.operators.rollups import daily_totals, national_rollup
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.store import TableStore
from regional_metrics.sources.tables import DOSE_RECORDS_SCHEMA
from regional_metrics.streaming.sink import SnapshotSink, run_available

TOTAL_KEYS = ["day", "region_code", "dose"]
QUARANTINE_BATCHES = T.StructType([T.StructField("batch_id", T.StringType())])


def dose_line_stream(spark: SparkSession, source: str, files_per_trigger: int = 64) -> DataFrame:
    """Streaming dose lines from ``source``, a folder of Parquet files read in arrival order."""
    return (spark.readStream.schema(DOSE_RECORDS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(source))


def coverage_current(totals: DataFrame, population: DataFrame,
                     region_codes=vac.ALL_CODES) -> DataFrame:
    """Cumulative doses and coverage per region code and dose from the totals.

    Every code gets a row for every dose found (0 when it has none); code 0 sums
    all regions; ``last_day`` is the latest fact day overall.
    """
    per = totals.groupBy("region_code", "dose").agg(F.sum("n").cast("long").alias("cum_n"),
                                                  F.max("day").alias("last_day"))
    with_nation = national_rollup(per.drop("last_day"), keys=("dose",), measure="cum_n")
    codes = F.array(*[F.lit(c) for c in region_codes])
    zeros = (with_nation.select("dose").distinct()
             .select("dose", F.explode(codes).alias("region_code"))
             .withColumn("cum_n", F.lit(0).cast("long")))
    filled = (zeros.unionByName(with_nation.select("dose", "region_code", "cum_n"))
              .groupBy("region_code", "dose").agg(F.sum("cum_n").cast("long").alias("cum_n")))
    last = per.groupBy("region_code", "dose").agg(F.max("last_day").alias("last_day"))
    out = attach_population(filled.join(last, ["region_code", "dose"], "left"), population)
    everything = Window.partitionBy()  # 48 x doses rows
    return out.select("region_code", "dose", "cum_n",
                      coverage_pct("cum_n", "population").alias("pct"),
                      F.max("last_day").over(everything).alias("last_day"))


class DoseStream:
    """Runs the dose stream into a ``TableStore``; ``run`` may be called again
    after a stop and continues from the checkpoint."""

    TABLES = ["dose_totals", "coverage", "quarantine_batches"]

    def __init__(self, spark: SparkSession, source: str, store: TableStore, population: DataFrame,
                 files_per_trigger: int = 64):
        self.spark = spark
        self.source = source
        self.store = store
        self.population = population
        self.files_per_trigger = files_per_trigger
        self.checkpoint = f"{store.root}/_checkpoint/doses"

    def _apply(self, batch: DataFrame, epoch: int, current: dict | None, run) -> None:
        batch_id = self.store.batch_folder(f"epoch-{epoch:08d}")
        if current is not None:
            batch = self._unseen(batch, [r[0] for r in current["quarantine_batches"].collect()])
        self.store.write_batch("dose_lines", batch_id, batch.select(*vac.LINE_KEY, "loaded_at"))
        self.store.write_batch("dose_quarantine", batch_id, vac.quarantine(batch))
        delta = daily_totals(vac.fact_counts(batch))
        if current is not None:
            delta = daily_totals(current["dose_totals"].unionByName(delta), TOTAL_KEYS)
        totals = run.write("dose_totals", delta)
        run.write("coverage", coverage_current(totals, self.population))
        quarantined = self.spark.createDataFrame([(batch_id,)], QUARANTINE_BATCHES)
        if current is not None:
            quarantined = current["quarantine_batches"].unionByName(quarantined)
        run.write("quarantine_batches", quarantined)

    def _unseen(self, batch: DataFrame, folders: list[str]) -> DataFrame:
        """Lines whose key no earlier batch brought. Copies share their ``loaded_at``,
        so only stored keys between the batch's bounds are read. Mostly there are none, or those of
        a few files; lines of other files aren't compared."""
        low, high = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        seen = self.store.read_batches("dose_lines", folders).where(
            F.col("loaded_at").isNull() | F.col("loaded_at").between(F.lit(low), F.lit(high)))
        if seen.isEmpty():
            return batch
        files = F.broadcast(seen.select("source_file").distinct())
        again = batch.join(files, "source_file", "left_semi").join(seen.select(*vac.LINE_KEY), vac.LINE_KEY, "left_anti")
        return batch.join(files, "source_file", "left_anti").unionByName(again)

    def run(self) -> None:
        sink = SnapshotSink(self.spark, self.store, self.TABLES, self._apply, keep=False)
        run_available(dose_line_stream(self.spark, self.source, self.files_per_trigger), sink, self.checkpoint)

    def totals(self) -> DataFrame:
        return self.store.read("dose_totals")

    def coverage(self) -> DataFrame:
        return self.store.read("coverage")

    def quarantine(self) -> DataFrame | None:
        ids = [r[0] for r in self.store.read("quarantine_batches").collect()]
        return self.store.read_batches("dose_quarantine", ids) if ids else None
