"""Vaccination jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables (``dose_records``, ``regions``,
``population_sheet``) as Parquet. The daily totals are the only intermediate
result shared by several steps; they are bounded by days x regions x doses and
kept in memory once computed, so the fact table is scanned once per job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regional_metrics.jobs.refresh import default_store
from regional_metrics.operators import rollups
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.census import census_long
from regional_metrics.plans.incremental import (
    CoverageGrid,
    DoseLoads,
    as_timestamp,
    batch_id,
    lines_after,
    newest_load,
)
from regional_metrics.plans.store import TableStore
from regional_metrics.sources.tables import Inputs


class VaccinationData:
    """The inputs of one folder and the intermediate tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = Inputs(spark, folder)

    @cached_property
    def records(self) -> DataFrame:
        return self.inputs.dose_records

    @cached_property
    def dim(self) -> DataFrame:
        return vac.region_dimension(self.inputs.regions)

    @cached_property
    def population(self) -> DataFrame:
        return vac.population_table(self.inputs.population_sheet, self.dim)

    @cached_property
    def facts(self) -> DataFrame:
        return vac.dose_facts(self.records)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_totals(vac.fact_counts(self.records)).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def doses(self) -> list[int]:
        return vac.doses_found(self.daily)

    @cached_property
    def series(self) -> DataFrame:
        return vac.coverage_series(self.daily, self.population, self.doses)

    def ranking(self) -> DataFrame:
        return vac.coverage_ranking(self.daily, self.population, self.dim, self.doses)


def written(spark: SparkSession, folder: str, **tables: DataFrame) -> DataFrame:
    """Publish tables together to the folder's store and return the first as stored. A rerun replaces them."""
    store = default_store(spark, folder, "tables")
    return store.read(next(iter(tables)), store.publish(tables))


def load_region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The 48-row region dimension with integer codes and official names."""
    return written(spark, folder, region_dimension=VaccinationData(spark, folder).dim)


def ingest_population_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """One population row per region, keyed by region code through the official name."""
    return written(spark, folder, population=VaccinationData(spark, folder).population)


def ingest_dose_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid dose line once, with parsed day, region code, dose and count."""
    data = VaccinationData(spark, folder)
    return written(spark, folder, dose_facts=data.facts, dose_quarantine=vac.quarantine(data.records))


def quarantine_dose_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected dose line once, with its first failing rule and raw text."""
    return written(spark, folder, dose_quarantine=vac.quarantine(VaccinationData(spark, folder).records))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per arrival date and reason."""
    records = VaccinationData(spark, folder).records
    return vac.quarantine_summary(vac.quarantine(records, with_loaded_at=True))


def dose_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, replays, valid and rejected lines, doses and day range."""
    return vac.dose_file_audit(VaccinationData(spark, folder).records)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines and doses per arrival date and lag in days."""
    return vac.late_arrivals(vac.fact_counts(VaccinationData(spark, folder).records, "loaded_at"))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Record content delivered on more than one line."""
    data = VaccinationData(spark, folder)
    return vac.redelivered_records(data.facts, vac.partitions_for(data.records))


def resume_dose_ingest(spark: SparkSession, folder: str, watermark=None,
                       store_root: str | None = None) -> DataFrame:
    """Load the valid lines loaded after ``watermark`` (default: all lines) as one
    batch of the stored dose fact table, quarantine the batch's rejected lines,
    then record the new watermark; returns the batch's fact rows."""
    data = VaccinationData(spark, folder)
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "dose-loads")
    return DoseLoads(spark, store).load(data.records, as_timestamp(watermark))


def coverage_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the under-65 and 65-and-over groups per region and dose."""
    data = VaccinationData(spark, folder)
    return vac.coverage_by_age_group(data.records, census_long(data.inputs.census_sheet), data.dim)


def dose_mix_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Each sex's share of the doses per region, month and dose number."""
    return vac.dose_mix_by_sex(VaccinationData(spark, folder).records)


def region_dose_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each region's first dose-1 fact to its first fact of each dose, against the nation."""
    return vac.region_dose_lag(VaccinationData(spark, folder).daily)


def dose_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number and list of distinct dose numbers among valid facts."""
    return rollups.dose_count(VaccinationData(spark, folder).daily)


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last observed dose day, as dates and epoch days."""
    return rollups.date_bounds(VaccinationData(spark, folder).daily)


def date_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed dose day with its index, epoch day and labels."""
    return rollups.date_axis(VaccinationData(spark, folder).daily)


def coverage_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dense daily and cumulative doses with coverage per day, region and dose."""
    return VaccinationData(spark, folder).series


def coverage_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking of the nation and all regions by coverage on the last observed day."""
    return VaccinationData(spark, folder).ranking()


def coverage_table_text(spark: SparkSession, folder: str) -> DataFrame:
    """The coverage ranking rendered as display text."""
    data = VaccinationData(spark, folder)
    return vac.coverage_table_text(data.ranking(), data.doses)


def region_series(spark: SparkSession, folder: str, codes=None, measure: str = "cumulative") -> DataFrame:
    """Daily or cumulative series of chosen regions (default all 48)."""
    return vac.region_series(VaccinationData(spark, folder).series, codes, measure)


def daily_dose_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One row per day and region with a daily and a cumulative column per dose."""
    data = VaccinationData(spark, folder)
    return vac.daily_dose_matrix(data.series, data.doses)


def coverage_rank_history(spark: SparkSession, folder: str) -> DataFrame:
    """The coverage ranking recomputed for every observed day."""
    data = VaccinationData(spark, folder)
    return vac.coverage_rank_history(data.series, data.doses)


def coverage_milestones(spark: SparkSession, folder: str, thresholds=(50, 70, 80)) -> DataFrame:
    """First day each series reached each coverage threshold."""
    return vac.coverage_milestones(VaccinationData(spark, folder).series, thresholds)


def dose_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Latest 7-row mean of daily doses against the previous 7 rows, per series."""
    return vac.dose_week_change(VaccinationData(spark, folder).series)


def missing_region_days(spark: SparkSession, folder: str) -> DataFrame:
    """Observed days without any fact, per region and dose."""
    return vac.missing_region_days(VaccinationData(spark, folder).daily)


def default_probes(data: VaccinationData) -> DataFrame:
    """Probe every region code, plus one unknown code, on every calendar day from
    the day before the first observed day to the day after the last; days
    without facts and the unknown code exercise the no-match path."""
    bounds = data.daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.date_sub("lo", 1), F.date_add("hi", 1))).alias("day"))
    codes = F.array(*[F.lit(c) for c in vac.ALL_CODES + [99]])
    return days.select("day", F.explode(codes).alias("region_code"))


def dose_day_lookup(spark: SparkSession, folder: str, probes: DataFrame | None = None) -> DataFrame:
    """Daily and cumulative doses and coverage at (region_code, day) probes."""
    data = VaccinationData(spark, folder)
    if probes is None:
        probes = default_probes(data)
    return vac.dose_day_lookup(data.series, probes)


def previous_load(data: VaccinationData):
    """The latest ``loaded_at`` before the newest one: the default watermark of
    an incremental update, so the newest load is the new batch."""
    row = (data.records.agg(F.max("loaded_at").alias("hi")).collect()[0])
    if row["hi"] is None:
        return None
    prior = data.records.where(F.col("loaded_at") < F.lit(row["hi"])).agg(F.max("loaded_at")).collect()[0][0]
    return prior


def update_coverage_series(spark: SparkSession, folder: str, watermark=None,
                           store_root: str | None = None) -> DataFrame:
    """Apply the lines loaded after ``watermark`` to the stored coverage grid and
    return the grid rows they change.

    The default watermark is the load before the newest one. When the store
    holds no grid at that watermark, it is first built from the lines loaded
    up to it.
    """
    data = VaccinationData(spark, folder)
    watermark = as_timestamp(watermark) if watermark is not None else previous_load(data)
    store = TableStore(spark, store_root) if store_root else default_store(spark, folder, "coverage-grid")
    grid = CoverageGrid(spark, store)
    high = newest_load(lines_after(data.records, watermark))
    applied = high is not None and grid.folder_of(batch_id(watermark, high)) is not None
    if not applied and (grid.run_id() is None or grid.watermark() != watermark):
        grid.rebuild(data.records, data.population, watermark)
    return grid.apply(data.records, data.population, watermark)
