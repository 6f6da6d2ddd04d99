"""Single-step jobs: each applies one reusable operator to the input tables.

These expose the building blocks of the reports on their own, for callers
that need an intermediate table (the dense grid, the national rollup, the
long case cells, ...). Each takes ``(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regional_metrics.jobs.cases import CaseData
from regional_metrics.jobs.census import capital_name, ingest_census_sheet
from regional_metrics.jobs.vaccination import VaccinationData
from regional_metrics.operators import lookups, reshape, rollups, windows
from regional_metrics.plans import census as ce
from regional_metrics.plans import vaccination as vac


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Doses per day, region (1..47) and dose number over valid lines."""
    return VaccinationData(spark, folder).daily


def national_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with the nation (code 0) added as the sum of all regions."""
    return rollups.national_rollup(VaccinationData(spark, folder).daily)


def densify_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with the nation, zero-filled over observed days x codes x doses."""
    data = VaccinationData(spark, folder)
    return reshape.densify_grid(rollups.national_rollup(data.daily), vac.ALL_CODES, data.doses)


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    """The dense grid with the cumulative count of each (region, dose) series."""
    return windows.running_total(densify_grid(spark, folder), ["region_code", "dose"])


def pivot_doses(spark: SparkSession, folder: str) -> DataFrame:
    """Total doses per region over all days, one column per dose number."""
    data = VaccinationData(spark, folder)
    totals = rollups.daily_totals(data.daily, ["region_code", "dose"])
    return reshape.pivot_doses(totals, ["region_code"], data.doses)


def attach_population(spark: SparkSession, folder: str) -> DataFrame:
    """The region dimension with each region's population (NULL when unmatched)."""
    data = VaccinationData(spark, folder)
    return lookups.attach_population(data.dim, data.population)


def snapshot_population(spark: SparkSession, folder: str) -> DataFrame:
    """Latest cumulative totals per region and dose lined up with populations,
    keeping unmatched rows of both sides."""
    data = VaccinationData(spark, folder)
    totals = rollups.national_rollup(rollups.daily_totals(data.daily, ["region_code", "dose"]), keys=("dose",))
    pop = data.population.select("region_code", "official_name", "population")
    return totals.join(pop, "region_code", "full")


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each (region, dose) series' cumulative count on its last observed day."""
    series = VaccinationData(spark, folder).series
    return rollups.latest_snapshot(series, ["region_code", "dose"], "cum_n")


def population_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Both-sexes population per official name, as read from the workbook rows."""
    return VaccinationData(spark, folder).population.select("official_name", "population")


def unpivot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every published case cell as a row: release, day, region key and value."""
    return CaseData(spark, folder).cells


def day_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage rows of every region on the last observed day."""
    data = VaccinationData(spark, folder)
    last = data.daily.agg(F.max("day").alias("day"))
    return lookups.probe_lookup(data.series, last, ["day"])


def trend_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Day change, rounded 7-row means and week change on every case row."""
    return windows.trend_columns(CaseData(spark, folder).merged(), ["region_key"])


def rank_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Position of every code in the coverage order (dose 3, 2, 1; NULLs last)."""
    return VaccinationData(spark, folder).ranking().select("position", "region_code", "pct_3", "pct_2", "pct_1")


def age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The census sheet cut into 21 labelled age bands per row."""
    return ingest_census_sheet(spark, folder)


def sex_split(spark: SparkSession, folder: str) -> DataFrame:
    """The male and female rows of the long census table."""
    return lookups.sex_split(ingest_census_sheet(spark, folder))


def prefecture_census(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Subtotal rows of one region (default: the capital)."""
    return lookups.prefecture_census(ingest_census_sheet(spark, folder), name or capital_name(spark, folder))


def municipality_census(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Rows of every municipality with a given name (default: the most shared name)."""
    long = ingest_census_sheet(spark, folder)
    if name is None:
        clashes = ce.municipality_name_clashes(CaseData(spark, folder).inputs.census_sheet)
        row = clashes.orderBy(F.desc("regions"), "muni_name").select("muni_name").first()
        name = row[0] if row else ""
    return lookups.municipality_census(long, name)


def national_vs_local(spark: SparkSession, folder: str) -> DataFrame:
    """Nation and capital census bands side by side, tagged by scope."""
    return ce.population_pyramid(ingest_census_sheet(spark, folder), "prefecture", capital_name(spark, folder))

