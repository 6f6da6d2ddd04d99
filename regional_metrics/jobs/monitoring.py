"""Jobs that watch the figures: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regional_metrics.jobs.cases import CaseData
from regional_metrics.jobs.vaccination import VaccinationData
from regional_metrics.plans import comparisons as cmp
from regional_metrics.plans import monitoring
from regional_metrics.plans.census import census_long
from regional_metrics.sources.tables import Inputs


def unusual_dose_days(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Days with far more or fewer doses than usual, per region and dose, to find lost or doubled deliveries."""
    return monitoring.unusual_days(VaccinationData(spark, folder).series, ["region_code", "dose"], "n", threshold=threshold)


def unusual_case_days(spark: SparkSession, folder: str, threshold: float = 5.0) -> DataFrame:
    """Days with far more or fewer published cases than usual, per region key, to find reporting faults."""
    return monitoring.unusual_days(CaseData(spark, folder).merged(), ["region_key"], "cases", threshold=threshold)


def up_to_date_coverage(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Residents whose latest dose is recent enough to protect them, per region and day."""
    data = VaccinationData(spark, folder)
    return monitoring.up_to_date_coverage(data.series, data.population, days)


def dose_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly doses of the regional and the municipal records side by side."""
    inputs = Inputs(spark, folder)
    areas = cmp.municipalities(census_long(inputs.census_sheet))
    checked = cmp.checked_municipal_records(inputs.municipal_dose_records, areas)
    return monitoring.dose_source_comparison(VaccinationData(spark, folder).daily, checked)
