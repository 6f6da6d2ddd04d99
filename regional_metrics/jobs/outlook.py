"""Jobs that look ahead of the reported figures: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from regional_metrics.jobs.cases import CaseData
from regional_metrics.jobs.vaccination import VaccinationData, written
from regional_metrics.plans import cases as cs
from regional_metrics.plans import comparisons as cmp
from regional_metrics.plans import outlook
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.census import census_long
from regional_metrics.sources.tables import Inputs


def reproduction_number(spark: SparkSession, folder: str, weights: Sequence[float] = outlook.PASSED_ON) -> DataFrame:
    """How many people each infected person infects, per region key and day."""
    return outlook.reproduction_number(CaseData(spark, folder).merged(), weights)


def case_lead_lag(spark: SparkSession, folder: str, max_lag: int = 28) -> DataFrame:
    """By how many days one region's infections run ahead of another's, for every pair."""
    return outlook.case_lead_lag(cs.case_trend_series(CaseData(spark, folder).merged()), max_lag)


def case_forecast(spark: SparkSession, folder: str, horizon: int = 14) -> DataFrame:
    """Expected daily cases per region key, and an earlier forecast beside what came."""
    return outlook.case_forecast(CaseData(spark, folder).merged(), horizon)


def nowcast_daily_doses(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Doses of each day as they will be once late lines have arrived."""
    arrivals = outlook.dose_arrivals(vac.fact_counts(VaccinationData(spark, folder).records, "loaded_at")).persist(StorageLevel.MEMORY_AND_DISK)
    return outlook.nowcast_daily_doses(arrivals, as_of)


def dose_demand_plan(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                     intervals: tuple[int, int] = outlook.DOSE_INTERVALS, weeks: int = 13) -> DataFrame:
    """People who become due for their next dose, per municipality and week."""
    inputs = Inputs(spark, folder)
    areas = cmp.municipalities(census_long(inputs.census_sheet))
    checked = cmp.checked_municipal_records(inputs.municipal_dose_records, areas)
    return written(spark, folder, dose_demand_plan=outlook.dose_demand_plan(checked, areas, as_of, intervals, weeks))
