"""Aggregations over fact tables: daily totals, national rollup, bounds and axes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import (
    NATION_CODE,
    epoch_day,
    long_date_text,
    short_date_text,
)


def daily_totals(facts: DataFrame, keys: Sequence[str] = ("day", "region_code", "dose"),
                 measure: str = "n") -> DataFrame:
    """Sum of the measure per key; partial aggregation runs before the shuffle,
    so a hot region or day costs one row per map task, not one per fact."""
    return facts.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


def national_rollup(totals: DataFrame, region: str = "region_code",
                    keys: Sequence[str] = ("day", "dose"), measure: str = "n",
                    nation_code: int = NATION_CODE) -> DataFrame:
    """Add the nation as the sum of all regions per remaining key.

    Works on already aggregated totals, so the extra rows cost one small
    aggregation instead of a second pass over the facts.
    """
    nation = (totals.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))
              .withColumn(region, F.lit(nation_code)))
    return totals.unionByName(nation.select(*totals.columns))


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct values of a low-cardinality column (dose numbers, codes).

    Used where a value list shapes the output schema, as in a pivot; only the
    distinct values reach the driver.
    """
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def dose_count(facts: DataFrame, dose: str = "dose") -> DataFrame:
    """One row: the number of distinct dose numbers and their ascending list."""
    return facts.agg(F.count_distinct(dose).cast("int").alias("dose_count"),
                     F.sort_array(F.collect_set(F.col(dose).cast("int"))).alias("doses"))


def date_bounds(facts: DataFrame, day: str = "day") -> DataFrame:
    """One row: first and last observed day, also as days since 1970-01-01."""
    b = facts.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    return b.select("first_day", "last_day",
                    epoch_day("first_day").alias("first_epoch"),
                    epoch_day("last_day").alias("last_epoch"))


def date_axis(facts: DataFrame, day: str = "day") -> DataFrame:
    """Every observed day in order with its 0-based index, epoch day and labels.

    The index window runs over the distinct days only (one row per day).
    """
    days = facts.select(F.col(day).alias("day")).distinct()
    w = Window.orderBy("day")
    return days.select("day",
                       (F.row_number().over(w) - 1).cast("int").alias("day_index"),
                       epoch_day("day").alias("epoch_day"),
                       long_date_text("day").alias("day_text"),
                       short_date_text("day").alias("short_text"))


def latest_snapshot(df: DataFrame, keys: Sequence[str], value: str, day: str = "day") -> DataFrame:
    """Each series' value on its last day, with that day."""
    return df.groupBy(*keys).agg(F.max_by(value, day).alias(value), F.max(day).alias(day))
