"""Incremental dose loading and coverage grid updates on a ``TableStore``.

Both keep a ``loads`` table in their snapshot: one row per applied batch with
its bounds ``(low, high]`` on ``loaded_at``. A batch's rows are written to an
append-only table first; the snapshot that lists the batch is committed last,
and that commit is what advances the watermark. A run that stops before the
commit leaves the previous snapshot in force, and running it again writes the
batch to a fresh folder that the next commit lists, so no line is lost or
counted twice and nothing is overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regional_metrics.operators import rollups
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.store import TableStore

LOADS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("low", T.TimestampNTZType()),
    T.StructField("high", T.TimestampNTZType()),
    T.StructField("folder", T.StringType()),
])

_DAILY_KEYS = ["day", "region_code", "dose"]


def _stamp(ts) -> str:
    return "start" if ts is None else ts.strftime("%Y%m%dT%H%M%S%f")


def batch_id(low, high) -> str:
    """Deterministic id of the batch of lines loaded in ``(low, high]``."""
    return f"{_stamp(low)}--{_stamp(high)}"


def lines_after(records: DataFrame, low) -> DataFrame:
    if low is None:
        return records
    return records.where(F.col("loaded_at") > F.lit(low).cast("timestamp_ntz"))


def lines_up_to(records: DataFrame, high) -> DataFrame:
    return records.where(F.col("loaded_at") <= F.lit(high).cast("timestamp_ntz"))


def newest_load(records: DataFrame):
    return records.agg(F.max("loaded_at")).first()[0]


class _Snapshots:
    """Shared snapshot handling: the applied batches and the watermark."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark = spark
        self.store = store

    def run_id(self) -> str | None:
        return self.store.latest_run("loads")

    def loads(self) -> list[tuple]:
        rid = self.run_id()
        if rid is None:
            return []
        return [tuple(r) for r in self.store.read("loads", rid).collect()]

    def watermark(self):
        highs = [row[2] for row in self.loads() if row[2] is not None]
        return max(highs) if highs else None

    def folder_of(self, bid: str) -> str | None:
        return next((row[3] for row in self.loads() if row[0] == bid), None)

    def loads_frame(self, rows: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame(rows, LOADS_SCHEMA)


class DoseLoads(_Snapshots):
    """Append-only dose fact and quarantine tables loaded batch by batch."""

    def load(self, records: DataFrame, watermark=None) -> DataFrame:
        """The valid lines loaded after ``watermark`` (all when None).

        Whatever the watermark, the lines that the store lacks are appended first
        as one batch, with their rejected lines in quarantine. So no line is lost
        when the watermark is ahead of the store, nor stored twice when it is
        behind.
        """
        current = self.watermark()
        missing = lines_after(records, current)
        high = newest_load(missing)
        if high is not None:
            loads, bid = self.loads(), batch_id(current, high)
            folder = self.store.batch_folder(bid)
            batch = self.store.write_batch("dose_facts", folder, vac.dose_facts(missing))
            self.store.write_batch("dose_quarantine", folder, vac.quarantine(missing))
            self.store.publish({"loads": self.loads_frame(loads + [(bid, current, high, folder)])})
            if current is None or (watermark is not None and watermark >= current):
                return lines_after(batch, watermark)  # the batch has all lines asked for
        return vac.dose_facts(lines_after(records, watermark))

    def facts(self) -> DataFrame | None:
        folders = [row[3] for row in self.loads()]
        return self.store.read_batches("dose_facts", folders) if folders else None


class CoverageGrid(_Snapshots):
    """A stored coverage grid kept current from batches of late dose lines.

    The snapshot holds the daily totals (bounded by days x regions x doses),
    the grid and the rows the last update changed. Applying a batch scans only
    the batch's lines; the rest of the work is bounded by the grid's size.
    """

    def rebuild(self, records: DataFrame, population: DataFrame, high) -> None:
        """Build the snapshot from all lines loaded up to ``high``."""
        bid = batch_id(None, high)
        folder = self.store.batch_folder(bid)
        base = lines_up_to(records, high)
        facts = self.store.write_batch("dose_facts", folder, vac.dose_facts(base))
        daily = rollups.daily_totals(facts)
        doses = vac.doses_found(daily)
        grid = vac.coverage_series(daily, population, doses)
        self.store.publish({"daily_totals": daily, "coverage_grid": grid,
                            "last_update": grid.limit(0),
                            "loads": self.loads_frame([(bid, None, high, folder)])})

    def apply(self, records: DataFrame, population: DataFrame, watermark) -> DataFrame:
        """Apply the lines loaded after ``watermark``; return the grid rows that
        changed (every row on or after the batch's earliest day)."""
        rid = self.run_id()
        loads = self.loads()
        new = lines_after(records, watermark)
        high = newest_load(new)
        if high is None:
            return self.store.read("coverage_grid", rid).limit(0)
        bid = batch_id(watermark, high)
        if self.folder_of(bid) is not None:
            return self.store.read("last_update", rid)
        if watermark != self.watermark():
            raise ValueError("the batch must start at the stored grid's watermark")
        folder = self.store.batch_folder(bid)
        batch = self.store.write_batch("dose_facts", folder, vac.dose_facts(new))
        earliest = batch.agg(F.min("day")).first()[0]
        old_daily = self.store.read("daily_totals", rid)
        old_grid = self.store.read("coverage_grid", rid)
        if earliest is None:  # only rejected lines: nothing changes but the watermark
            changed = old_grid.limit(0)
            daily, grid = old_daily, old_grid
        else:
            daily = rollups.daily_totals(old_daily.unionByName(rollups.daily_totals(batch)), _DAILY_KEYS)
            old_doses = vac.doses_found(old_daily)
            doses = vac.doses_found(daily)
            series = vac.coverage_series(daily, population, doses)
            changed = series.where(F.col("day") >= F.lit(earliest))
            if doses == old_doses:
                grid = old_grid.where(F.col("day") < F.lit(earliest)).unionByName(changed)
            else:  # a new dose number adds rows on earlier days too
                grid = series
        self.store.publish({"daily_totals": daily, "coverage_grid": grid, "last_update": changed,
                            "loads": self.loads_frame(loads + [(bid, watermark, high, folder)])})
        return self.store.read("last_update")


def as_timestamp(value) -> dt.datetime | None:
    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))
