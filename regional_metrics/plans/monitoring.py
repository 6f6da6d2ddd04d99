"""Watching the figures: days that stand out, people whose protection has lapsed, and sources that disagree.

Dose records of either source are summed per day or month, region and dose first, so
all later steps are bounded by days x regions x doses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import coverage_pct
from regional_metrics.operators.lookups import attach_population

#: The mean absolute deviation times this is the standard deviation, for normally distributed values.
DEVIATION = 1.2533


def unusual_days(series: DataFrame, keys: Sequence[str], value: str, weeks: int = 4, least: int = 5, threshold: float = 5.0) -> DataFrame:
    """Days whose value is far from what is usual on their weekday.

    ``expected`` is the median of the same weekday from ``weeks`` before to as many after. ``score``
    is the distance from it in standard deviations, estimated from how far all days of these
    weeks are from theirs, but at least that of a random count. Days with a ``score`` of
    ``threshold`` or more either way are returned, as ``missing`` (zero), ``low`` or ``high``. Unknown
    values, and days with fewer than ``least`` known values of their weekday, aren't judged.
    """
    nearby, weekday = (Window.partitionBy(*keys, *more).orderBy(F.unix_date("day")).rangeBetween(-7 * weeks, 7 * weeks)
                       for more in ([], [F.dayofweek("day")]))
    judged = series.select(*keys, "day", value, F.percentile(value, F.lit(0.5)).over(weekday).alias("expected"), F.count(value).over(weekday).alias("known"))
    spread = F.greatest(F.avg(F.abs(F.col(value) - F.col("expected"))).over(nearby) * DEVIATION, F.sqrt(F.greatest("expected", F.lit(1.0))))
    kind = F.when(F.col(value) == 0, "missing").when(F.col(value) < F.col("expected"), "low").otherwise("high")
    return (judged.withColumn("score", (F.col(value) - F.col("expected")) / spread)
            .where((F.abs("score") >= threshold) & (F.col("known") >= least)).select(*keys, "day", value, "expected", "score", kind.alias("kind")))


def up_to_date_coverage(series: DataFrame, population: DataFrame, days: int = 180) -> DataFrame:
    """Per observed day and region: people with any dose, those whose latest is ``days`` or more days old, and the rest.

    The totals don't say who came back for the next dose. It is taken that those who
    had waited longest did, so of the people who had dose k long ago, as many as
    have had dose k + 1 by now are counted there.
    """
    in_time = Window.partitionBy("region_code", "dose").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -days)
    next_dose = Window.partitionBy("region_code", "day").orderBy("dose").rangeBetween(1, 1)
    long_ago, moved_on = F.last("cum_n").over(in_time), F.coalesce(F.max("cum_n").over(next_dose), F.lit(0))
    people = (series.select("day", "region_code", "dose", "cum_n", F.greatest(long_ago - moved_on, F.lit(0)).alias("lapsed"))
              .groupBy("day", "region_code")
              .agg(F.coalesce(F.sum(F.when(F.col("dose") == 1, F.col("cum_n"))), F.lit(0)).alias("vaccinated"), F.sum("lapsed").alias("lapsed"))
              .withColumn("up_to_date", F.greatest(F.col("vaccinated") - F.col("lapsed"), F.lit(0))))
    return attach_population(people, population).select("day", "region_code", "vaccinated", "lapsed", "up_to_date",
                                                        coverage_pct("up_to_date", "population").alias("pct"))


def dose_source_comparison(daily: DataFrame, checked: DataFrame) -> DataFrame:
    """Doses per month, region and dose number by the regional and by the municipal records.

    ``daily`` has the regional totals, ``checked`` the municipal records with the ``reason``
    for which one doesn't count. A source without records has NULL; ``municipal_pct`` is the
    municipal share of the regional doses.
    """
    def monthly(rows: DataFrame, day: Column, region: Column, dose: str, n: str, out: str) -> DataFrame:
        return (rows.groupBy(F.trunc(day, "month").alias("month"), region.cast("int").alias("region_code"), F.col(dose).alias("dose"))
                .agg(F.sum(n).cast("long").alias(out)))

    regional = monthly(daily, F.col("day"), F.col("region_code"), "dose", "n", "regional")
    municipal = monthly(checked.where("reason IS NULL"), F.col("date").cast("date"), F.substring("area_code", 1, 2), "status", "count", "municipal")
    return (regional.unionByName(municipal, allowMissingColumns=True).groupBy("month", "region_code", "dose")
            .agg(F.sum("regional").alias("regional"), F.sum("municipal").alias("municipal"))
            .select("*", (F.col("municipal") - F.col("regional")).alias("difference"), coverage_pct("municipal", "regional").alias("municipal_pct")))
