"""Comparisons between regions: lag behind the nation, infection waves, weekly panels and coverage by age.

Only the municipal dose records grow with the data. They are summed per area,
dose and band before anything is joined to them; every other input is bounded by
days x regions x doses or by the census.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import (
    ISO_DATE_PATTERN,
    LAST_REGION,
    NATION_CODE,
    coverage_pct,
)
from regional_metrics.operators.lookups import (
    BOTH_SEXES,
    MUNICIPALITY_LEVEL,
    NATION_LEVEL,
    PREFECTURE_LEVEL,
    attach_population,
)
from regional_metrics.operators.reshape import BAND_LABELS
from regional_metrics.operators.rollups import distinct_values

REPORTED_DOSES = (1, 2, 3)


# ------------------------------------------------------------ lag behind the nation

def _first_reached(series: DataFrame, probes: DataFrame, out: str) -> DataFrame:
    """Add to each probe the first day on which the coverage of its region and
    dose was at or above the probe's ``nation_pct``; NULL when it never was.

    Only a new highest coverage can be such a day. Sorted by coverage downwards
    with the probes between them, the last such day before a probe is its answer.
    """
    keys = ["region_code", "dose"]
    earlier = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    highest = F.max("pct").over(earlier)
    highs = (series.select(*keys, "day", "pct", highest.alias("before"))
             .where("pct IS NOT NULL AND (before IS NULL OR pct > before)")
             .select(*keys, F.col("pct").alias("level"), F.col("day").alias("reached")))
    both = probes.withColumn("level", F.col("nation_pct")).unionByName(highs, allowMissingColumns=True)
    downwards = (Window.partitionBy(*keys).orderBy(F.desc_nulls_last("level"), F.desc_nulls_last("reached"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day = F.when(F.col("level").isNotNull(), F.last("reached", ignorenulls=True).over(downwards))
    return both.withColumn(out, day).where(F.col("day").isNotNull()).select(*probes.columns, out)


def coverage_gap_to_nation(series: DataFrame) -> DataFrame:
    """Per observed day, region and dose: when the nation and the region first had
    the coverage that the nation has on that day, and the days between.

    ``lag_days`` is positive when the region was later. Corrections that lower a
    coverage afterwards don't take back the day on which it was reached.
    """
    nation = (series.where(F.col("region_code") == NATION_CODE)
              .select("day", "region_code", "dose", F.col("pct").alias("nation_pct")))
    dated = _first_reached(series, nation, "nation_day")
    per_region = dated.withColumn("region_code", F.explode(F.sequence(F.lit(1), F.lit(LAST_REGION))))
    return (_first_reached(series, per_region, "region_day")
            .select("day", "region_code", "dose", "nation_pct", "nation_day", "region_day",
                    F.datediff("region_day", "nation_day").cast("int").alias("lag_days")))


# ------------------------------------------------------------ infection waves

def case_wave_peaks(trends: DataFrame, share: float = 0.5) -> DataFrame:
    """The peak of every wave of the rounded 7-row mean, per region key.

    A wave ends when the mean falls below ``share`` of its peak; the next begins
    when the lowest mean since then is below ``share`` of the day's. NULL means
    are skipped and negative ones count as 0. A region's days, one row each, are
    folded in order without leaving the JVM.
    """
    days = F.sort_array(F.collect_list(F.struct("day", F.greatest("mean_7", F.lit(0).cast("long")).alias("mean"))))
    start = F.struct(F.array().cast("array<struct<peak_day:date,height:bigint>>").alias("done"),
                     F.lit(None).cast("date").alias("peak_day"), F.lit(-1).cast("long").alias("height"),
                     F.lit(None).cast("long").alias("low"))  # the trough's lowest mean, NULL within a wave

    def peak(state):
        return F.array(F.struct(state["peak_day"].alias("peak_day"), state["height"].alias("height")))

    def follow(state, today):
        mean, in_wave = today["mean"], state["low"].isNull()
        ends = in_wave & (mean < state["height"] * F.lit(share))
        begins = ~in_wave & (state["low"] < mean * F.lit(share))
        leads = begins | (in_wave & (mean > state["height"]))
        return F.struct(
            F.when(ends, F.concat(state["done"], peak(state))).otherwise(state["done"]).alias("done"),
            F.when(leads, today["day"]).otherwise(state["peak_day"]).alias("peak_day"),
            F.when(leads, mean).otherwise(state["height"]).alias("height"),
            F.when(ends, mean).when(~in_wave & ~begins, F.least(state["low"], mean)).alias("low"))

    def finish(state):
        return F.when(state["low"].isNull() & (state["height"] > 0), F.concat(state["done"], peak(state))).otherwise(state["done"])

    waves = (trends.where(F.col("mean_7").isNotNull()).groupBy("region_key").agg(days.alias("days"))
             .select("region_key", F.posexplode(F.aggregate("days", start, follow, finish)).alias("nth", "peak")))
    return waves.select("region_key", (F.col("nth") + 1).cast("int").alias("wave"), "peak.peak_day", "peak.height")


# ------------------------------------------------------------ weekly panel

def weekly_cases_and_coverage(merged: DataFrame, series: DataFrame, dim: DataFrame, population: DataFrame) -> DataFrame:
    """Cases, case rate and coverage per week (from Monday) and region code, the nation included.

    Coverage is that of the last observed day up to the week's Sunday, so weeks
    without doses repeat the week before.
    """
    keys = ["week_start", "region_code"]
    per_week = (merged.join(dim.select("region_key", "region_code"), "region_key")
                .groupBy(F.trunc("day", "week").alias("week_start"), "region_code")
                .agg(F.sum("cases").cast("long").alias("cases")))
    codes = F.explode(F.sequence(F.lit(NATION_CODE), F.lit(LAST_REGION)))
    panel = (merged.select(F.trunc("day", "week").alias("week_start")).distinct()
             .select("week_start", codes.alias("region_code"), F.lit(True).alias("shown")))
    at_dose = [F.col("dose") == dose for dose in REPORTED_DOSES]
    covered = series.groupBy(F.trunc("day", "week").alias("week_start"), "region_code").agg(
        *[F.max_by(F.when(at, F.col("pct")), F.when(at, F.col("day"))).alias(f"pct_{dose}")
          for dose, at in zip(REPORTED_DOSES, at_dose)])
    so_far = Window.partitionBy("region_code").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    names = [f"pct_{dose}" for dose in REPORTED_DOSES]
    filled = (panel.join(covered, keys, "full")
              .select(*keys, "shown", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in names])
              .where("shown"))
    rate = F.try_divide(F.col("cases").cast("double"), F.col("population").cast("double")) * F.lit(100000.0)
    return (attach_population(filled.join(per_week, keys, "left"), population)
            .select(*keys, "cases", rate.alias("cases_per_100k"), *names))


# ------------------------------------------------------------ municipalities

def municipalities(long: DataFrame) -> DataFrame:
    """The both-sexes bands of each municipality; of several rows with one code, those of the first."""
    rows = long.where((F.col("level") == MUNICIPALITY_LEVEL) & (F.col("sex") == BOTH_SEXES) & F.col("area_code").isNotNull())
    first = rows.groupBy("area_code").agg(F.min("sheet_row").alias("sheet_row"))
    return rows.join(first, ["area_code", "sheet_row"], "left_semi").select(
        "area_code", "pref_name", "muni_name", "band_ord", "people")


def checked_municipal_records(records: DataFrame, areas: DataFrame) -> DataFrame:
    """The records with ``reason``: the first rule that a record breaks, NULL when it counts."""
    known = areas.select("area_code").distinct().withColumn("known", F.lit(True))
    day = F.when(F.col("date").rlike(ISO_DATE_PATTERN), F.col("date").try_cast("date"))
    reason = (F.when(day.isNull(), "bad_date").when(F.col("status").isNull() | (F.col("status") < 1), "bad_dose")
              .when(F.col("count").isNull(), "null_count").when(F.col("known").isNull(), "unknown_area"))
    return records.join(known, "area_code", "left").select(*records.columns, reason.alias("reason"))


def municipal_coverage(checked: DataFrame, areas: DataFrame) -> DataFrame:
    """Doses and coverage per municipality, dose number and five-year band.

    Doses without a known band stand in a further row, whose ``band_ord`` is NULL.
    """
    place = F.array_position(F.array(*[F.lit(label) for label in BAND_LABELS]), F.col("age_band"))
    totals = (checked.where("reason IS NULL")
              .groupBy("area_code", F.col("status").alias("dose"), F.when(place > 0, place - 1).cast("int").alias("band_ord"))
              .agg(F.sum("count").cast("long").alias("doses")))
    found = F.array(*[F.lit(dose) for dose in distinct_values(totals, "dose")]).cast("array<int>")
    banded = (areas.withColumn("dose", F.explode(found))
              .join(totals.where("band_ord IS NOT NULL"), ["area_code", "dose", "band_ord"], "left")
              .withColumn("doses", F.coalesce("doses", F.lit(0).cast("long"))))
    names = areas.where("band_ord = 0").select("area_code", "pref_name", "muni_name")
    unbanded = totals.where("band_ord IS NULL").join(names, "area_code").withColumn("people", F.lit(None).cast("long"))
    return banded.unionByName(unbanded).select("area_code", "pref_name", "muni_name", "dose", "band_ord", "doses", "people",
                                               coverage_pct("doses", "people").alias("pct"))


def age_standardised_coverage(coverage: DataFrame, long: DataFrame) -> DataFrame:
    """Coverage per region and dose, as it is and as it would be with the nation's age structure.

    Each band's rate is weighted by the nation's residents of that age. Bands
    without residents in the region are left out.
    """
    totals = long.where(F.col("sex") == BOTH_SEXES)
    nation = totals.where(F.col("level") == NATION_LEVEL).groupBy("band_ord").agg(F.min_by("people", "sheet_row").alias("nation"))
    regions = (totals.where(F.col("level") == PREFECTURE_LEVEL).groupBy("pref_name", "band_ord")
               .agg(F.min_by("people", "sheet_row").alias("people")))
    found = F.array(*[F.lit(dose) for dose in distinct_values(coverage, "dose")]).cast("array<int>")
    given = coverage.where("band_ord IS NOT NULL").groupBy("pref_name", "dose", "band_ord").agg(F.sum("doses").alias("doses"))
    bands = (regions.withColumn("dose", F.explode(found)).join(given, ["pref_name", "dose", "band_ord"], "left")
             .join(nation, "band_ord", "left"))
    lived_in, doses = F.col("people") != 0, F.coalesce("doses", F.lit(0)).cast("double")
    expected = F.sum(F.when(lived_in, doses / F.col("people") * F.col("nation")))
    return bands.groupBy("pref_name", "dose").agg(
        (F.try_divide(F.sum(F.when(lived_in, doses)), F.sum(F.when(lived_in, F.col("people")))) * 100.0).alias("pct"),
        (F.try_divide(expected, F.sum(F.when(lived_in, F.col("nation")))) * 100.0).alias("standardised_pct"))
