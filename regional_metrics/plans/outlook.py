"""Estimates beyond the reported figures: late doses, coming demand, case forecasts and spread between regions.

Dose records are summed per day, region, dose and arrival (or per municipality, dose
and week) before anything else, so all later steps are bounded by days x regions x doses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import NATION_CODE
from regional_metrics.operators.rollups import distinct_values
from regional_metrics.sources.tables import NATIONAL_KEY

#: Share of infections passed on one, two, ... days after one's own.
PASSED_ON = (0.1, 0.2, 0.25, 0.2, 0.12, 0.08, 0.05)
#: Days before a forecast that it is drawn from, and those whose weekly growth it continues.
FORECAST_DAYS, GROWTH_DAYS = 56, 28
#: Days until the next dose is due: before dose 2, and before later ones.
DOSE_INTERVALS = (21, 90)


# ------------------------------------------------------------ epidemic

def reproduction_number(merged: DataFrame, weights: Sequence[float] = PASSED_ON) -> DataFrame:
    """How many people each infected person infects: cases over the pressure of earlier ones, in the last 7 rows.

    The pressure on a row sums the cases of the rows before it by ``weights``. Rows
    with an unknown count among these or of their own are left out; without pressure
    ``r`` is NULL.
    """
    in_order = Window.partitionBy("region_key").orderBy("day")
    # In decimals, so that corrections cancel out exactly.
    pressure = reduce(Column.__add__, [F.lit(Decimal(str(w))) * F.lag("cases", back).over(in_order) for back, w in enumerate(weights, 1)])
    rows = merged.select("region_key", "day", "cases", pressure.alias("pressure"))
    complete, last_7 = F.col("cases").isNotNull() & F.col("pressure").isNotNull(), in_order.rowsBetween(-6, 0)
    cases, pressed = (F.sum(F.when(complete, F.col(name))).over(last_7) for name in ("cases", "pressure"))
    return rows.select("region_key", "day", "cases", F.when(pressed >= 0.001, cases / pressed.cast("double")).alias("r"))


def _best_lag(days: np.ndarray, means: np.ndarray, other_days: np.ndarray, other_means: np.ndarray,
              max_lag: int) -> tuple[int | None, float | None, int | None]:
    """Lag of the second series behind the first with the highest correlation, that correlation and the days compared."""
    found = []
    for lag in sorted(range(-max_lag, max_lag + 1), key=lambda lag: (abs(lag), -lag)):
        _, a, b = np.intersect1d(days + lag, other_days, assume_unique=True, return_indices=True)
        x, y = means[a], other_means[b]
        if len(x) > 1 and np.ptp(x) and np.ptp(y):
            x, y = x - x.mean(), y - y.mean()
            found.append((lag, float(x @ y / np.sqrt((x @ x) * (y @ y))), len(x)))
    highest = max((r for _, r, _ in found), default=None)
    return next((best for best in found if best[1] >= highest - 1e-9), (None, None, None))


def case_lead_lag(trends: DataFrame, max_lag: int = 28) -> DataFrame:
    """For every pair of regions the lag in days at which their 7-row means correlate most.

    ``lag_days`` is positive if ``region_key`` runs ahead. Lags within 1e-9 of the
    highest correlation are equal: the shortest wins, then the positive one. A pair
    without a defined correlation has NULLs.
    """
    regions = trends.where(F.col("region_key") != NATIONAL_KEY)
    keys = F.array(*[F.lit(key) for key in distinct_values(regions, "region_key")]).cast("array<string>")
    known = F.when(F.col("mean_7").isNotNull(), F.struct(F.unix_date("day").alias("day"), F.col("mean_7").cast("double").alias("mean")))
    series = regions.groupBy("region_key").agg(F.sort_array(F.collect_list(known)).alias("series"))
    pairs = (series.withColumn("other_key", F.explode(F.filter(keys, lambda key: key > F.col("region_key"))))
             .join(series.select(F.col("region_key").alias("other_key"), F.col("series").alias("other")), "other_key")
             .select("region_key", "other_key", *[F.col(f"{s}.{part}").alias(f"{s}_{part}") for s in ("series", "other") for part in ("day", "mean")]))

    def compare(*columns: pa.Array) -> pa.Array:
        rows = [_best_lag(*(np.array(x, float) for x in row), max_lag) for row in zip(*(c.to_pylist() for c in columns))]
        lags, correlations, days = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lags, pa.int32()), pa.array(correlations, pa.float64()), pa.array(days, pa.int64())],
                                          names=["lag_days", "correlation", "days"])

    best = F.arrow_udf(compare, returnType="lag_days int, correlation double, days long")
    return (pairs.select("region_key", "other_key", best("series_day", "series_mean", "other_day", "other_mean").alias("best"))
            .select("region_key", "other_key", "best.*"))


def case_forecast(merged: DataFrame, horizon: int = 14) -> DataFrame:
    """Daily cases expected in the next ``horizon`` days, and as they were expected ``horizon`` days earlier.

    Each weekday's level, recent weeks counting most, is carried on by the region's
    growth from week to week. Unknown days are left out. Forecasts lie between 0 and ten times the highest
    count of the 56 days before, and are NULL only if all of those are unknown.
    """
    last = merged.agg(F.max("day")).first()[0]
    made = [last - dt.timedelta(back) for back in (0, horizon)] if last else []
    made_on = F.explode(F.array(*[F.lit(day) for day in made]).cast("array<date>")).alias("made_on")
    keys = ["region_key", "made_on"]
    recent = (merged.select("region_key", made_on, "day", F.greatest("cases", F.when(F.col("cases").isNotNull(), 0)).alias("cases"))
              .withColumn("age", F.datediff("made_on", "day")).where(F.col("age").between(0, FORECAST_DAYS - 1) & F.col("cases").isNotNull()))
    week_before = F.max("cases").over(Window.partitionBy(*keys).orderBy("age").rangeBetween(7, 7))
    paired = (F.col("age") < GROWTH_DAYS) & F.col("before").isNotNull()
    growth = F.try_divide(F.sum(F.when(paired, F.col("cases"))), F.sum(F.when(paired, F.col("before"))))
    rates = (recent.withColumn("before", week_before).groupBy(*keys)
             .agg(F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(0.5)), F.lit(2.0)).alias("growth"), F.max("cases").alias("highest")))
    # Weeks back count half as much each, after they are grown to this week's level.
    weeks = F.floor(F.col("age") / 7)
    weight = F.pow(F.lit(0.5), weeks)
    level = F.sum(weight * F.col("cases") * F.pow("growth", weeks)) / F.sum(weight)
    by_weekday = recent.join(rates, keys).groupBy(*keys, (F.col("age") % 7).alias("weekday")).agg(level.alias("level"))
    overall = by_weekday.groupBy(*keys).agg(F.avg("level").alias("overall"))
    ahead = (merged.select("region_key").distinct().select("region_key", made_on)
             .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
             .withColumn("weekday", F.pmod(-F.col("ahead"), F.lit(7))).withColumn("day", F.date_add("made_on", F.col("ahead"))))
    # Rounded, as sums of fractions depend on their order.
    expected = F.round(F.coalesce("level", "overall") * F.pow("growth", (F.col("ahead") + F.col("weekday")) / 7), 6)
    return (ahead.join(by_weekday, [*keys, "weekday"], "left").join(overall, keys, "left").join(rates, keys, "left")
            .join(merged.select("region_key", "day", "cases"), ["region_key", "day"], "left")
            .select("region_key", "made_on", "day", F.when(F.col("growth").isNotNull(), F.least(expected, F.col("highest") * 10.0)).alias("forecast"), "cases"))


# ------------------------------------------------------------ doses still to be reported

def dose_arrivals(facts: DataFrame) -> DataFrame:
    """Doses per day, region, dose number and day of arrival."""
    return facts.groupBy("day", "region_code", "dose", F.to_date("loaded_at").alias("arrived")).agg(F.sum("n").alias("n"))


def nowcast_daily_doses(arrivals: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """What each day will have once late lines are in, estimated from those known at ``as_of``.

    The doses reported so far are multiplied by the growth that older days saw at each
    later age. ``as_of`` is by default the day after the last day with doses. The result
    includes the nation, and in ``final`` what was reported in the end.
    """
    if as_of is None:
        as_of = arrivals.agg(F.date_add(F.max("day"), 1)).first()[0]
    today = F.lit(as_of).cast("date")
    lines = (arrivals.where(F.col("day") <= today).withColumn("known", F.coalesce(F.col("arrived") <= today, F.lit(False)))
             .withColumn("age", F.greatest(F.datediff("arrived", "day"), F.lit(0))).withColumn("open", F.datediff(today, "day") + 1))
    # Lines count in the total up to an age from their own age on, and in the one before it
    # from a day later on, both until their day is younger than that age.
    events = F.array(*[F.struct(F.col(at).alias("age"), (F.col("n") * total).alias("total"), (F.col("n") * before).alias("before"))
                       for at, total, before in (("age", 1, 0), ("next", 0, 1), ("open", -1, -1))])
    so_far = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    onwards = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    # One row per age, bounded by the number of days.
    ages = (lines.where("known").withColumn("next", F.col("age") + 1).select(F.inline(events))
            .groupBy("age").agg(F.sum("total").alias("total"), F.sum("before").alias("before"))
            .select("age", F.sum("total").over(so_far).alias("total"), F.sum("before").over(so_far).alias("before")))
    growth = F.when((F.col("age") > 0) & (F.col("total") > 0) & (F.col("before") > 0), F.col("total") / F.col("before")).otherwise(1.0)
    still_to_come = ages.select(F.col("age").alias("open"), F.product(growth).over(onwards).alias("factor"))
    figures = lines.withColumn("region_code", F.explode(F.array("region_code", F.lit(NATION_CODE)))).groupBy("day", "region_code", "dose", "open").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).cast("long").alias("reported"), F.sum("n").cast("long").alias("final"))
    return (figures.join(still_to_come, "open", "left")
            .select("day", "region_code", "dose", "reported", (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("estimate"), "final"))


# ------------------------------------------------------------ doses that become due

def _interval(dose: Column, intervals: tuple[int, int]) -> Column:
    return F.when(dose == 2, intervals[0]).otherwise(intervals[1])


def dose_demand_plan(checked: DataFrame, areas: DataFrame, as_of: dt.date | str | None = None, intervals: tuple[int, int] = DOSE_INTERVALS,
                     weeks: int = 13) -> DataFrame:
    """People per municipality who become due for each next dose in each of the coming ``weeks``.

    Week 0 holds those overdue: all due up to ``as_of`` (by default the last day with
    doses) less those who had the dose, not below 0. ``intervals`` are the days before
    dose 2 and before later ones.
    """
    given = checked.where("reason IS NULL").select("area_code", F.col("date").cast("date").alias("day"), F.col("status").alias("dose"), "count")
    if as_of is not None:
        given = given.where(F.col("day") <= F.lit(as_of).cast("date"))
    last, doses = given.agg(F.max("day"), F.sort_array(F.collect_set(F.when(F.col("dose") > 1, F.col("dose"))))).first()
    today, following = F.lit(as_of or last).cast("date"), F.col("dose") + 1
    days_left = F.datediff(F.date_add("day", _interval(following, intervals)), today)
    # Each dose makes its count due for the next one and takes it off the backlog of its own.
    effects = F.array(F.struct(following.alias("dose"), F.greatest(F.ceil(days_left / 7), F.lit(0)).cast("int").alias("week"), F.col("count").alias("due")),
                      F.struct(F.col("dose"), F.lit(0).alias("week"), (-F.col("count")).alias("due")))
    due = given.select("area_code", F.inline(effects)).groupBy("area_code", "dose", "week").agg(F.sum("due").alias("due"))
    planned = (areas.where("band_ord = 0").select("area_code", "pref_name", "muni_name")
               .withColumn("dose", F.explode(F.array(*[F.lit(dose) for dose in doses]).cast("array<int>")))
               .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks)))))
    people = F.coalesce("due", F.lit(0)).cast("long")
    return (planned.join(due, ["area_code", "dose", "week"], "left")
            .select("area_code", "pref_name", "muni_name", "dose", "week",
                    F.when(F.col("week") > 0, F.date_add(today, F.col("week") * 7 - 6)).alias("first_day"),
                    F.when(F.col("week") == 0, F.greatest(people, F.lit(0).cast("long"))).otherwise(people).alias("due")))
