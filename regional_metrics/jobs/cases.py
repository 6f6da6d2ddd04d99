"""Case jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``case_releases`` (wide, one column per region key) and
``regions`` as Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regional_metrics.jobs.vaccination import written
from regional_metrics.plans import cases as cs
from regional_metrics.plans import vaccination as vac
from regional_metrics.sources.tables import Inputs


class CaseData:
    """The case inputs of one folder and the merged case table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.inputs = Inputs(spark, folder)

    @cached_property
    def releases(self) -> DataFrame:
        return self.inputs.case_releases

    @cached_property
    def region_keys(self) -> DataFrame:
        return self.inputs.regions.select("region_key")

    @cached_property
    def cells(self) -> DataFrame:
        return cs.release_cells(self.releases, self.region_keys)

    def merged(self, up_to=None) -> DataFrame:
        return cs.merge_releases(self.cells, up_to)


def ingest_case_releases(spark: SparkSession, folder: str) -> DataFrame:
    """The merged case table: each (day, region_key) with its latest published value."""
    return written(spark, folder, cases=CaseData(spark, folder).merged())


def case_table_as_of_release(spark: SparkSession, folder: str, release=None) -> DataFrame:
    """The merged case table using only releases dated on or before ``release``
    (default: the latest release, i.e. all of them)."""
    return CaseData(spark, folder).merged(release)


def case_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every published value that a later release changed."""
    return cs.case_revisions(CaseData(spark, folder).cells)


def case_release_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per release file: rows, bad dates, day range, blank cells and revised cells."""
    data = CaseData(spark, folder)
    return cs.case_release_audit(data.releases, data.region_keys)


def case_rate_per_100k(spark: SparkSession, folder: str) -> DataFrame:
    """Daily cases per 100,000 residents per region key, with a 7-row mean rate."""
    data = CaseData(spark, folder)
    dim = vac.region_dimension(data.inputs.regions)
    population = vac.population_table(data.inputs.population_sheet, dim)
    return cs.case_rate_per_100k(data.merged(), dim, population)


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-day cases with day and week changes and labels, per region key."""
    return cs.case_summary(CaseData(spark, folder).merged())


def case_trend_series(spark: SparkSession, folder: str) -> DataFrame:
    """Trend columns for every day of every region key."""
    return cs.case_trend_series(CaseData(spark, folder).merged())


def period_slice(spark: SparkSession, folder: str, s: int | str = 365, v: int = 100) -> DataFrame:
    """A window of ``s`` rows at slider position ``v`` of every region's series."""
    return cs.case_period_slice(CaseData(spark, folder).merged(), s, v)


def case_peak_days(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` days with most cases per region key."""
    return cs.case_peak_days(CaseData(spark, folder).merged(), k)


def approx_case_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of daily cases per region key."""
    return cs.approx_case_quantiles(CaseData(spark, folder).merged())


def national_case_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Published national count against the sum of regions, per day."""
    return cs.national_case_gap(CaseData(spark, folder).merged())


def default_case_probes(merged: DataFrame) -> DataFrame:
    """Probe every region key, and the same key in lower case (which must not
    match), on every calendar day from the day before its first merged day to
    the day after its last. Built per key from its own bounds, without a join."""
    bounds = merged.groupBy("region_key").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    per_key = bounds.select(F.explode(F.array_distinct(F.array("region_key", F.lower("region_key"))))
                            .alias("region_key"), "lo", "hi")
    return per_key.select("region_key",
                          F.explode(F.sequence(F.date_sub("lo", 1), F.date_add("hi", 1))).alias("day"))


def case_day_lookup(spark: SparkSession, folder: str, probes: DataFrame | None = None) -> DataFrame:
    """Published cases at (region_key, day) probes."""
    data = CaseData(spark, folder)
    merged = data.merged()
    if probes is None:
        probes = default_case_probes(merged)
    return cs.case_day_lookup(merged, probes)
