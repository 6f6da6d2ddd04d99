"""Jobs that compare regions: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regional_metrics.jobs.cases import CaseData
from regional_metrics.jobs.vaccination import VaccinationData, written
from regional_metrics.plans import cases as cs
from regional_metrics.plans import comparisons as cmp
from regional_metrics.plans.census import census_long
from regional_metrics.sources.tables import Inputs


def coverage_gap_to_nation(spark: SparkSession, folder: str) -> DataFrame:
    """Days between the nation and each region in reaching the nation's coverage of each day and dose."""
    return cmp.coverage_gap_to_nation(VaccinationData(spark, folder).series)


def case_wave_peaks(spark: SparkSession, folder: str, share: float = 0.5) -> DataFrame:
    """Peak day and height of every infection wave per region key."""
    return cmp.case_wave_peaks(cs.case_trend_series(CaseData(spark, folder).merged()), share)


def weekly_cases_and_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cases, case rate and coverage per region code."""
    data = VaccinationData(spark, folder)
    return cmp.weekly_cases_and_coverage(CaseData(spark, folder).merged(), data.series, data.dim, data.population)


def municipal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of every municipality per five-year band and dose; records that don't count go to quarantine."""
    inputs = Inputs(spark, folder)
    areas = cmp.municipalities(census_long(inputs.census_sheet))
    checked = cmp.checked_municipal_records(inputs.municipal_dose_records, areas)
    return written(spark, folder, municipal_coverage=cmp.municipal_coverage(checked, areas),
                   municipal_quarantine=checked.where("reason IS NOT NULL"))


def age_standardised_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage per region and dose, as it is and with the nation's age structure."""
    return cmp.age_standardised_coverage(municipal_coverage(spark, folder), census_long(Inputs(spark, folder).census_sheet))
