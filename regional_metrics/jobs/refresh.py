"""End-to-end jobs that write their tables and return the report they refresh.

Each job ingests the raw tables of ``folder``, publishes its tables together to a
``TableStore`` (a failed run leaves the previous tables untouched) and returns
the headline report read back from what it wrote. Later steps always read the
written tables, so the lineage of the report starts at storage.

Without an explicit ``store_root`` the store lives under the session's shared
folder (``spark.checkpoint.dir``), in a folder named after the input folder,
so a rerun over the same input replaces the same tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regional_metrics.operators import rollups
from regional_metrics.plans import cases as cs
from regional_metrics.plans import census as ce
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.store import Run, TableStore
from regional_metrics.session import shared_folder
from regional_metrics.sources.tables import Inputs


def default_store(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_folder(spark)}/regional_metrics/{purpose}-{tag}")


def _without(rows: DataFrame, withdrawn: DataFrame | None) -> DataFrame:
    return rows if withdrawn is None else rows.join(withdrawn, "source_file", "left_anti")


def _withdrawn_files(store: TableStore) -> DataFrame | None:
    return store.read("withdrawn_files") if store.latest_run("withdrawn_files") else None


def _write_vaccination_views(run: Run, inputs: Inputs, facts: DataFrame, rejected: DataFrame) -> None:
    """Write the region, population, fact, quarantine, coverage grid and ranking tables; the last two
    are computed from the written fact table."""
    dim = run.write("regions", vac.region_dimension(inputs.regions))
    population = run.write("population", vac.population_table(inputs.population_sheet, dim))
    facts = run.write("dose_facts", facts)
    run.write("dose_quarantine", rejected)
    daily = rollups.daily_totals(facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        doses = vac.doses_found(daily)
        run.write("coverage_grid", vac.coverage_series(daily, population, doses))
        run.write("coverage_ranking", vac.coverage_ranking(daily, population, dim, doses))
    finally:
        daily.unpersist()


def refresh_vaccination_views(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest dose records and populations; write the region, population, fact,
    quarantine, coverage grid and ranking tables; return the ranking.

    The raw records are scanned twice (valid lines, rejected lines), each scan
    reading only the columns it needs. Files withdrawn from the store stay out.
    """
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "vaccination")
    inputs = Inputs(spark, folder)
    records = _without(inputs.dose_records, _withdrawn_files(store))
    run = store.begin()
    _write_vaccination_views(run, inputs, vac.dose_facts(records), vac.quarantine(records))
    run.commit()
    return store.read("coverage_ranking", run.run_id)


def _longest_file(records: DataFrame) -> list[str]:
    # 64 lines at a time, each a bit of a number.
    bits = records.groupBy("source_file", F.shiftright("line_no", 6)).agg(F.bit_or(F.expr("shiftleft(1L, int(line_no & 63))")).alias("bits"))
    lines = bits.groupBy("source_file").agg(F.sum(F.bit_count("bits")).alias("count"))
    return [row["source_file"] for row in lines.orderBy(F.desc("count"), "source_file").limit(1).collect()]


def retract_dose_files(spark: SparkSession, folder: str, files: Sequence[str] | None = None, store_root: str | None = None) -> DataFrame:
    """Withdraw dose files from the stored vaccination tables; return every daily total that had lines of theirs.

    ``files`` are ``source_file`` values, by default the file with most lines. Their lines
    leave the fact and quarantine tables, and the coverage grid and ranking are built anew from the
    rest. The store remembers the files, so a later refresh of it doesn't bring them
    back. All tables change together or, if the run fails, not at all.

    Give the ``store_root`` of the refresh whose tables are to change. Without it the job
    keeps tables of its own, filled from ``folder``.
    """
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "retractions")
    inputs = Inputs(spark, folder)
    records = inputs.dose_records
    files = _longest_file(records) if files is None else list(files)
    before = _withdrawn_files(store)
    named = spark.createDataFrame([(name,) for name in files], "source_file string")
    run = store.begin()
    withdrawn = run.write("withdrawn_files", (named if before is None else named.union(before)).distinct())
    stored = store.latest_run("dose_facts")
    facts = store.read("dose_facts", stored) if stored else vac.dose_facts(records)
    rejected = store.read("dose_quarantine", stored) if stored else vac.quarantine(records)
    _write_vaccination_views(run, inputs, _without(facts, withdrawn), _without(rejected, withdrawn))
    run.write("retracted_totals", vac.totals_without_files(vac.fact_counts(vac.lines_on_days_of(records, files), "source_file"), files))
    run.commit()
    return store.read("retracted_totals", run.run_id)


def refresh_case_views(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Merge all case releases; write the case table, the trend series and the
    rows whose date does not parse; return the latest-day summary."""
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "cases")
    inputs = Inputs(spark, folder)
    releases = inputs.case_releases
    run = store.begin()
    run.write("case_rejects", cs.rejected_rows(releases))
    merged = run.write("case_table", cs.merge_releases(cs.release_cells(releases, inputs.regions)))
    run.write("case_trend_series", cs.case_trend_series(merged))
    run.write("case_summary", cs.case_summary(merged))
    run.commit()
    return store.read("case_summary", run.run_id)


def refresh_census_views(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Ingest both workbooks' rows; write the long census table and the
    population table; return the pyramids of all areas."""
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "census")
    inputs = Inputs(spark, folder)
    run = store.begin()
    dim = vac.region_dimension(inputs.regions)
    long = run.write("census", ce.census_long(inputs.census_sheet))
    run.write("population", vac.population_table(inputs.population_sheet, dim))
    run.write("pyramids", ce.pyramid_all_areas(long))
    run.commit()
    return store.read("pyramids", run.run_id)
