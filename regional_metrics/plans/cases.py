"""Case reports: merging daily releases, trends, slices, peaks, audits and revisions.

A release is one published file of daily case counts in wide form (one column
per region key). Releases overlap: each repeats recent days, sometimes revised,
and a later release supersedes an earlier one. All steps work on the long form
``(day, region_key, cases, release)``; the merge is one aggregation that keeps
the latest release's value per (day, region_key), NULL values included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import parse_day
from regional_metrics.operators.reshape import unpivot_series
from regional_metrics.operators.windows import latest_trend, period_slice, top_k, trend_columns
from regional_metrics.sources.tables import (
    CASE_DAY_COLUMN,
    CASE_FILE_COLUMN,
    NATIONAL_KEY,
    case_value_columns,
)

RELEASE_DATE_PATTERN = r"([0-9]{8})[^/0-9]*$"  # the YYYYMMDD stamp in the file name
SERIES_KEYS = ["region_key"]
TREND_COLUMNS = ["region_key", "day", "cases", "day_change", "mean_7", "prior_mean_7",
                 "week_change", "day_label", "week_label"]


def release_date(source_file: str = CASE_FILE_COLUMN):
    """The day in a release's file name; NULL when it has none."""
    return F.try_to_timestamp(F.regexp_extract(F.col(source_file), RELEASE_DATE_PATTERN, 1), F.lit("yyyyMMdd")).cast("date")


def release_cells(releases: DataFrame, region_keys: DataFrame, keep_bad_dates: bool = False) -> DataFrame:
    """Every published cell as a row: ``source_file, release, raw_date, day,
    region_key, cases``. Only ``ALL`` and the columns named by the region list
    are kept; NULL cells stay as rows. Rows whose date does not parse and files
    without a release day are dropped unless ``keep_bad_dates``."""
    values = case_value_columns(releases)
    base = releases.select(
        F.col(CASE_FILE_COLUMN).alias("source_file"), release_date().alias("release"),
        F.col(CASE_DAY_COLUMN).alias("raw_date"), parse_day(CASE_DAY_COLUMN).alias("day"),
        *[F.col(f"`{c}`").cast("long").alias(c) for c in values])
    if not keep_bad_dates:
        base = base.where(F.col("day").isNotNull() & F.col("release").isNotNull())
    long = unpivot_series(base, ["source_file", "release", "raw_date", "day"], values, "region_key", "cases")
    keys = region_keys.select("region_key").distinct()
    return long.join(keys, "region_key", "left_semi")


def merge_releases(cells: DataFrame, up_to=None) -> DataFrame:
    """Latest published value per (day, region_key), with the release it came from.

    ``up_to`` limits the merge to releases dated on or before it. ``max_by``
    keeps the latest release's value even when it is NULL, and its buffer is
    fixed-width, so the merge is a hash aggregation with a partial step.
    """
    if up_to is not None:
        cells = cells.where(F.col("release") <= F.lit(up_to).cast("date"))
    return (cells.groupBy("day", "region_key")
            .agg(F.max_by("cases", "release").alias("cases"), F.max("release").alias("release"))
            .select("day", "region_key", "cases", "release"))


def rejected_rows(releases: DataFrame) -> DataFrame:
    """Rows that the case table leaves out: the Date text parses in neither
    accepted form, or the file name has no release day."""
    return (releases.where(parse_day(CASE_DAY_COLUMN).isNull() | release_date().isNull())
            .select(CASE_FILE_COLUMN, F.col(CASE_DAY_COLUMN).alias("raw_date")))


def case_revisions(cells: DataFrame) -> DataFrame:
    """Every value a later release changed: consecutive releases of a (day,
    region_key) whose values differ, NULL-safe (two NULLs are equal)."""
    per_release = (cells.groupBy("day", "region_key", "release")
                   .agg(F.max("cases").alias("cases")))
    w = Window.partitionBy("day", "region_key").orderBy("release")
    paired = (per_release.withColumn("old_release", F.lag("release").over(w))
              .withColumn("old_cases", F.lag("cases").over(w)))
    changed = F.col("old_release").isNotNull() & ~F.col("old_cases").eqNullSafe(F.col("cases"))
    return paired.where(changed).select(
        "day", "region_key", "old_release", F.col("release").alias("new_release"),
        "old_cases", F.col("cases").alias("new_cases"))


def case_release_audit(releases: DataFrame, region_keys: DataFrame) -> DataFrame:
    """Per release file: rows, unparseable dates, day range, blank cells and revisions."""
    parsed = releases.select(CASE_FILE_COLUMN, release_date().alias("release"),
                             parse_day(CASE_DAY_COLUMN).alias("day"))
    per_file = (parsed.groupBy(CASE_FILE_COLUMN)
                .agg(F.max("release").alias("release"),
                     F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("day").isNull()).alias("bad_dates"),
                     F.min("day").alias("first_day"), F.max("day").alias("last_day")))
    all_cells = release_cells(releases, region_keys, keep_bad_dates=True)
    blanks = (all_cells.groupBy("source_file")
              .agg(F.count_if(F.col("cases").isNull()).alias("blank_cells")))
    revised = (case_revisions(all_cells.where(F.col("day").isNotNull()))
               .groupBy(F.col("new_release").alias("release"))
               .agg(F.count(F.lit(1)).alias("revised_cells")))
    return (per_file.join(blanks, "source_file", "left")
            .join(revised, "release", "left")
            .select("source_file", "release", "rows", "bad_dates", "first_day", "last_day",
                    F.coalesce("blank_cells", F.lit(0)).cast("long").alias("blank_cells"),
                    F.coalesce("revised_cells", F.lit(0)).cast("long").alias("revised_cells")))


def case_trend_series(merged: DataFrame) -> DataFrame:
    """Trend columns for every day of every region key."""
    return trend_columns(merged, SERIES_KEYS).select(*TREND_COLUMNS)


def case_summary(merged: DataFrame) -> DataFrame:
    """Trend columns of each region key's latest day."""
    return latest_trend(merged, SERIES_KEYS).select(*TREND_COLUMNS)


def case_period_slice(merged: DataFrame, s: int | str = 365, v: int = 100) -> DataFrame:
    return period_slice(merged, SERIES_KEYS, s, v).select("region_key", "day", "cases", "row_num")


def case_peak_days(merged: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` days with most cases per region key (ties by earlier day)."""
    known = merged.where(F.col("cases").isNotNull())
    ranked = top_k(known, SERIES_KEYS, [F.col("cases").desc(), F.col("day").asc()], k)
    return ranked.select("region_key", "rank", "day", "cases")


def approx_case_quantiles(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily cases per region key.

    ``percentile_approx`` keeps a mergeable sketch per group, so this is one
    partial-then-final aggregation with rank error at most ``n / accuracy``.
    """
    known = merged.where(F.col("cases").isNotNull())
    q = F.percentile_approx("cases", [0.5, 0.9], accuracy)
    return (known.groupBy("region_key")
            .agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
            .select("region_key", "n_days",
                    F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")))


def national_case_gap(merged: DataFrame) -> DataFrame:
    """Published national count against the sum of the regions, per day."""
    is_nation = F.col("region_key") == NATIONAL_KEY
    return (merged.groupBy("day")
            .agg(F.max(F.when(is_nation, F.col("cases"))).alias("all_cases"),
                 F.coalesce(F.sum(F.when(~is_nation, F.col("cases"))), F.lit(0)).cast("long").alias("region_sum"),
                 F.count_if(~is_nation & F.col("cases").isNull()).cast("int").alias("blank_regions"))
            .withColumn("gap", (F.col("all_cases") - F.col("region_sum")).cast("long")))


def case_day_lookup(merged: DataFrame, probes: DataFrame) -> DataFrame:
    """Published cases at (region_key, day) probes; exact keys and days only."""
    p = probes.select(F.col("region_key").cast("string"), F.col("day").cast("date")).distinct()
    return merged.join(p, ["region_key", "day"], "left_semi").select("region_key", "day", "cases")


def case_rate_per_100k(merged: DataFrame, dim: DataFrame, population: DataFrame) -> DataFrame:
    """Daily cases per 100,000 residents per region key, with the mean rate of
    the last 7 rows (this one included, non-null values only).

    ``ALL`` takes the national population row. Keys without a population, or
    with a population of 0, get NULL rates.
    """
    pops = (dim.select("region_key", "region_code")
            .join(population.where(F.col("region_code").isNotNull()).select("region_code", "population"),
                  "region_code"))
    rated = (merged.join(pops, "region_key", "left")
             .withColumn("rate", F.try_divide(F.col("cases").cast("double") * F.lit(100000.0),
                                              F.col("population").cast("double"))))
    w = Window.partitionBy("region_key").orderBy("day").rowsBetween(-6, 0)
    return rated.select("region_key", "day", "cases", "population", "rate",
                        F.avg("rate").over(w).alias("rate_mean_7"))
