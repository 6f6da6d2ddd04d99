"""Vaccination reports: dose line validation, daily coverage grid, rankings and audits.

Data flow::

    dose_records --validate, drop replayed lines--> dose facts (one row per line)
        --sum per day/region/dose--> daily totals  (bounded: days x 47 x doses)
        --nation, zero fill, running total, population--> coverage series
        --sum over days, pivot, rank--> coverage ranking

Only the first two steps touch fact-sized data. Validation happens before the
shuffle that drops replayed lines, so only valid lines with their narrow parsed
columns are shuffled. Everything after the daily totals works on a table
bounded by days x regions x doses, independent of how many facts there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import (
    FIRST_REGION,
    LAST_REGION,
    NATION_CODE,
    coverage_pct,
    long_date_text,
    official_name,
    parse_day,
    parse_region_code,
    percent_text,
    round_half_up,
    short_date_text,
    ten_thousands_text,
    with_separators,
)
from regional_metrics.operators.lookups import BOTH_SEXES, FEMALE, MALE, attach_population
from regional_metrics.operators.reshape import densify_grid, pivot_doses
from regional_metrics.operators.rollups import distinct_values, national_rollup
from regional_metrics.operators.windows import rank_order, running_total

ALL_CODES = list(range(NATION_CODE, LAST_REGION + 1))
REGION_CODES = list(range(FIRST_REGION, LAST_REGION + 1))
LINE_KEY = ["source_file", "line_no"]
DEFAULT_RANK_DOSES = (3, 2, 1)
STRETCH_BITS = 12  # lines of a file that travel together: 2 ** 12
PARTITION_LINES = 1 << 20  # lines that one task compares at once
SORTED_LINES = 1 << 23  # lines that one task can sort instead, in the same memory and a little more
UNSORTED_PARTITIONS = 200  # up to so many, Spark writes rows straight to their partitions; for more it sorts them first
CONTENT = ["day", "region_code", "gender", "age", "medical_worker", "dose", "n"]

FACT_COLUMNS = ["source_file", "line_no", "day", "region_code", "dose", "n",
                "gender", "age", "medical_worker", "loaded_at"]


# ---------------------------------------------------------------- dimensions

def region_dimension(regions: DataFrame) -> DataFrame:
    """The region list with integer codes and the official names the workbooks use."""
    code = F.col("region_code").try_cast("int")
    return regions.select(code.alias("region_code"), "region_name", "region_key",
                          official_name(code, F.col("region_name")).alias("official_name"))


def population_table(population_sheet: DataFrame, dim: DataFrame) -> DataFrame:
    """One population row per official name that has a both-sexes row.

    Footnote rows (no sex) are dropped. The region code is the one whose
    official name equals the sheet's name exactly; the nation's row is read,
    never summed from the regions.
    """
    rows = population_sheet.where(F.col("sex").isNotNull())

    def pick(sex, col):
        return F.max(F.when(F.col("sex") == sex, F.col(col)))
    per_name = (rows.groupBy(F.col("pref_name").alias("official_name"))
                .agg(pick(BOTH_SEXES, "persons").alias("population"),
                     pick(MALE, "persons").alias("male"),
                     pick(FEMALE, "persons").alias("female"),
                     pick(BOTH_SEXES, "households").alias("households"),
                     F.max(F.col("sex") == BOTH_SEXES).alias("_has_total"))
                .where(F.col("_has_total")))
    codes = dim.select("official_name", "region_code")
    return (per_name.join(codes, "official_name", "left")
            .select("official_name", "region_code", "population", "male", "female", "households"))


# ------------------------------------------------------------ dose ingestion

def _reason(day: Column, code: Column) -> Column:
    """The first validation rule a line breaks, or NULL for a valid line."""
    status, count = F.col("status"), F.col("count")
    return (F.when(day.isNull(), F.lit("bad_date"))
            .when(code.isNull(), F.lit("bad_region"))
            .when(status.isNull() | (status < 1), F.lit("bad_dose"))
            .when(count.isNull(), F.lit("null_count")))


def _parsed(records: DataFrame, extra: Sequence[str]) -> DataFrame:
    return records.select(
        "source_file", "line_no", parse_day("date").alias("day"),
        parse_region_code("prefecture").alias("region_code"),
        F.col("status").cast("int").alias("dose"), F.col("count").cast("long").alias("n"), *extra)


def _session_partitions(lines: DataFrame) -> int:
    return int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(lines: DataFrame) -> int:
    """Partitions to deal ``lines`` out to: the session's number, or more if a task would get too many lines.

    Parquet files know how many rows they have, so counting them reads no data.
    """
    return max(_session_partitions(lines), -(-lines.count() // PARTITION_LINES))


def _dealt_out(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """``lines`` with all copies of a line in one partition, and the high bits of ``line_no``.

    Nearly all lines stand once. Looking for copies before the shuffle would thus fill
    each task's memory, and then its disk, with rows that all go on. Neighbouring lines
    stay together, as they are alike and compress well. The number of partitions follows the number
    of lines: their compressed size says little about the memory that they take.
    """
    return (lines.withColumn("line_no_high", F.shiftright("line_no", STRETCH_BITS))
            .repartition(partitions or partitions_for(lines), "source_file", "line_no_high"))


def _sorted_partitions(wanted: int) -> int:
    """Partitions for lines that are sorted, given those ``wanted`` to compare them in hash tables."""
    return wanted if wanted <= UNSORTED_PARTITIONS else max(UNSORTED_PARTITIONS, -(-wanted * PARTITION_LINES // SORTED_LINES))


def _one_per_line(lines: DataFrame, wanted: int | None = None) -> DataFrame:
    """``lines`` without replayed copies: one row per (source_file, line_no).

    Copies are found by sorting, which takes a fraction of a hash table's memory. So fewer
    partitions do, and what is dealt out to them needn't be held in memory or spilled to disk.
    """
    # The line number comes first, as most lines of a partition differ in it and numbers compare fast.
    copies = Window.partitionBy("line_no", "source_file", "line_no_high").orderBy("line_no")
    return (_dealt_out(lines, _sorted_partitions(wanted or partitions_for(lines)))
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy"))


def _valid(df: DataFrame) -> DataFrame:
    return df.where(F.col("day").isNotNull() & F.col("region_code").isNotNull()
                    & F.col("dose").isNotNull() & (F.col("dose") >= 1) & F.col("n").isNotNull())


def dose_facts(records: DataFrame) -> DataFrame:
    """Valid dose lines, one row per (source_file, line_no).

    A line is valid when its date is a real day written ``yyyy-MM-dd`` or
    ``yyyy/M/d``, its code is one or two digits in 1..47, its dose number is at
    least 1 and its count is present (zero and negative counts are valid).

    Codes and dates are parsed once, before the shuffle that brings replayed
    copies together, so that shuffle carries parsed numbers instead of raw text. Copies
    are equal in every column, so a hash aggregation finds them without a sort, as long as the
    session's partitions hold all lines in hash tables. More lines are sorted, which takes less memory. The
    validity filter runs after it: filtering first would make the optimizer
    repeat the parsing inside the filter.
    """
    extra = ["gender", "age", "medical_worker", "loaded_at"]
    lines = _parsed(records, extra)
    partitions = partitions_for(lines)
    many = partitions > _session_partitions(lines)
    once = _one_per_line(lines, partitions) if many else _dealt_out(lines, partitions).distinct()
    return _valid(once).select(*FACT_COLUMNS)


def fact_counts(records: DataFrame, *more: str) -> DataFrame:
    """Valid lines reduced to ``(day, region_code, dose, n)`` and the columns ``more``, one row per line.

    The narrow form of ``dose_facts`` for totals: the shuffle that drops
    replayed copies carries the line key and these columns only.
    """
    lines = _one_per_line(_parsed(records, [name for name in more if name not in LINE_KEY]))
    return _valid(lines).select("day", "region_code", "dose", "n", *more)


def quarantine(records: DataFrame, with_loaded_at: bool = False) -> DataFrame:
    """Every rejected dose line once, with the first rule it breaks and its raw text."""
    reason = _reason(parse_day("date"), parse_region_code("prefecture"))
    cols = ["source_file", "line_no", reason.alias("reason"),
            F.col("date").alias("raw_date"), F.col("prefecture").alias("raw_prefecture")]
    if with_loaded_at:
        cols.append("loaded_at")
    rejected = records.select(*cols).where(F.col("reason").isNotNull())
    return rejected.dropDuplicates(LINE_KEY)


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per arrival date (date of ``loaded_at``) and reason."""
    return (rejected.groupBy(F.to_date("loaded_at").alias("arrival_date"), "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def dose_file_audit(records: DataFrame) -> DataFrame:
    """Per delivered file: lines, replayed rows, valid and rejected lines, doses, day range.

    The first aggregation collapses copies per line (keyed by file and line, so
    a very large file is spread over many tasks); the second one per file only
    sees one row per line after partial aggregation.
    """
    day = parse_day("date")
    code = parse_region_code("prefecture")
    valid = _reason(day, code).isNull()
    per_line = (_dealt_out(records).groupBy(*LINE_KEY, "line_no_high")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("loaded_at").alias("loaded_at"),
                     F.max(valid).alias("valid"),
                     F.max(F.when(valid, F.col("count"))).alias("n"),
                     F.max(F.when(valid, day)).alias("day")))
    return (per_line.groupBy("source_file")
            .agg(F.min("loaded_at").alias("first_loaded_at"),
                 F.count(F.lit(1)).alias("lines"),
                 (F.sum("copies") - F.count(F.lit(1))).alias("replayed_rows"),
                 F.count_if(F.col("valid")).alias("valid_lines"),
                 F.count_if(~F.col("valid")).alias("rejected_lines"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("doses"),
                 F.min("day").alias("min_day"),
                 F.max("day").alias("max_day")))


def lines_on_days_of(records: DataFrame, files: Sequence[str]) -> DataFrame:
    """All lines of the days that ``files`` have lines for."""
    days = records.where(F.col("source_file").isin(list(files))).select(parse_day("date").alias("_day")).distinct()
    return records.join(F.broadcast(days), parse_day("date") == F.col("_day"), "left_semi")


def totals_without_files(facts: DataFrame, files: Sequence[str]) -> DataFrame:
    """Doses per day, region (the nation included) and dose with and without the lines of ``files``, where they have any."""
    leaves = F.col("source_file").isin(list(files))
    codes = F.explode(F.array("region_code", F.lit(NATION_CODE))).alias("region_code")
    return (facts.select("day", codes, "dose", "n", leaves.alias("leaves")).groupBy("day", "region_code", "dose")
            .agg(F.sum("n").cast("long").alias("n_before"),
                 F.coalesce(F.sum(F.when(~F.col("leaves"), F.col("n"))), F.lit(0)).cast("long").alias("n_after"),
                 F.max("leaves").alias("changed"))
            .where("changed").drop("changed"))


def late_arrivals(facts: DataFrame) -> DataFrame:
    """Valid lines and doses per arrival date and lag in days behind the dose day."""
    arrival = F.to_date("loaded_at")
    return (facts.groupBy(arrival.alias("arrival_date"),
                          F.datediff(arrival, F.col("day")).cast("int").alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("n").cast("long").alias("doses")))


def redelivered_records(facts: DataFrame, partitions: int) -> DataFrame:
    """Record content found on two or more distinct lines, with the extra doses.

    Grouping keys treat NULLs as equal. The smallest and largest file names need sorted rows,
    so facts are dealt out to as many ``partitions`` as let each task sort its share in memory.
    Contents that differ only in ``n`` stay together, as their rows compress well.
    """
    return (facts.repartition(partitions, *CONTENT[:-1]).groupBy(*CONTENT)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("source_file").alias("first_file"),
                 F.max("source_file").alias("last_file"))
            .where(F.col("copies") >= 2)
            .withColumn("extra_doses", (F.col("n") * (F.col("copies") - 1)).cast("long")))


# ------------------------------------------------------------ coverage grid

def doses_found(daily: DataFrame) -> list[int]:
    """Sorted dose numbers present in the daily totals (a handful of values)."""
    return [int(d) for d in distinct_values(daily, "dose")]


def coverage_series(daily: DataFrame, population: DataFrame, doses: Sequence[int],
                    region_codes: Sequence[int] = ALL_CODES) -> DataFrame:
    """Daily and cumulative doses with coverage for every observed day, region and dose.

    ``daily`` holds the regional totals (codes 1..47). The nation is their sum,
    the grid is dense over observed days, the running total follows each
    (region, dose) series and the coverage divides by the region's population.
    """
    with_nation = national_rollup(daily)
    dense = densify_grid(with_nation, region_codes, doses)
    cum = running_total(dense, ["region_code", "dose"])
    out = attach_population(cum, population)
    return out.select("day", "region_code", "dose", "n", "cum_n",
                      coverage_pct("cum_n", "population").alias("pct"))


def region_series(series: DataFrame, codes: Sequence[int] | None = None,
                  measure: str = "cumulative") -> DataFrame:
    """The daily (``n``) or cumulative (``cum_n``) values of chosen regions.

    Selecting happens after the grid is built, so the nation and the running
    totals do not depend on the choice.
    """
    if measure not in ("daily", "cumulative"):
        raise ValueError("measure must be 'daily' or 'cumulative'")
    value = "n" if measure == "daily" else "cum_n"
    out = series
    if codes is not None:
        out = out.where(F.col("region_code").isin([int(c) for c in codes]))
    return out.select("day", "region_code", "dose", F.col(value).alias("value"))


def daily_dose_matrix(series: DataFrame, doses: Sequence[int]) -> DataFrame:
    """One row per (day, region) with ``n_k`` and ``cum_k`` columns per dose."""
    doses = sorted(int(d) for d in doses)
    dose = F.col("dose")
    aggs = ([F.max(F.when(dose == d, F.col("n"))).alias(f"n_{d}") for d in doses]
            + [F.max(F.when(dose == d, F.col("cum_n"))).alias(f"cum_{d}") for d in doses])
    return series.groupBy("day", "region_code").agg(*aggs)


def coverage_milestones(series: DataFrame, thresholds: Sequence[float] = (50, 70, 80)) -> DataFrame:
    """First observed day each series reached each coverage threshold, with its count."""
    th = F.array(*[F.lit(float(t)) for t in thresholds])
    hit = F.when(F.col("pct") >= F.col("threshold"), F.struct("day", "cum_n"))
    return (series.select("region_code", "dose", "day", "cum_n", "pct", F.explode(th).alias("threshold"))
            .groupBy("region_code", "dose", "threshold")
            .agg(F.min(hit).alias("_first"))
            .select("region_code", "dose", "threshold",
                    F.col("_first.day").alias("first_day"), F.col("_first.cum_n").alias("cum_n")))


def dose_week_change(series: DataFrame) -> DataFrame:
    """Latest 7-row mean of daily doses against the 7 rows before, per series."""
    w = Window.partitionBy("region_code", "dose").orderBy(F.col("day").desc())
    tail = series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 14)
    rn = F.col("_rn")
    agg = (tail.groupBy("region_code", "dose")
           .agg(F.max("day").alias("day"),
                F.avg(F.when(rn <= 7, F.col("n"))).alias("_m7"),
                F.avg(F.when(rn >= 8, F.col("n"))).alias("_p7")))
    return agg.select("region_code", "dose", "day",
                      round_half_up("_m7").alias("mean_7"),
                      round_half_up("_p7").alias("prior_mean_7"),
                      (round_half_up("_m7") - round_half_up("_p7")).alias("week_change"))


def missing_region_days(daily: DataFrame, region_codes: Sequence[int] = REGION_CODES) -> DataFrame:
    """Per region and dose: observed days since the dose's first day, the days
    among them with no fact, and the last day with a fact.

    Works on the daily totals: a (day, region, dose) row exists exactly when at
    least one fact exists, whatever its count.
    """
    days = daily.select("day").distinct()
    first_by_dose = daily.groupBy("dose").agg(F.min("day").alias("first_day"))
    # observed days on or after a dose's first day: rank days once, descending
    ranked = days.withColumn("_remaining", F.row_number().over(Window.orderBy(F.col("day").desc())))
    observed = (first_by_dose.join(ranked, first_by_dose["first_day"] == ranked["day"])
                .select("dose", F.col("_remaining").cast("long").alias("observed_days")))
    per_series = (daily.groupBy("region_code", "dose")
                  .agg(F.count(F.lit(1)).alias("fact_days"), F.max("day").alias("last_fact_day")))
    frame = (observed.select("dose", "observed_days",
                             F.explode(F.array(*[F.lit(c) for c in region_codes])).alias("region_code")))
    return (frame.join(per_series, ["region_code", "dose"], "left")
            .select("region_code", "dose", "observed_days",
                    (F.col("observed_days") - F.coalesce("fact_days", F.lit(0))).cast("long")
                    .alias("days_without_facts"),
                    "last_fact_day"))


# ------------------------------------------------------------ ranking

def coverage_ranking(daily: DataFrame, population: DataFrame, dim: DataFrame, doses: Sequence[int],
                     rank_doses: Sequence[int] = DEFAULT_RANK_DOSES) -> DataFrame:
    """Rank the nation and every region by cumulative coverage as of the last day.

    The last running total equals the plain sum over all days, so the ranking
    needs no grid or window over days: it sums the daily totals per region and
    dose (at most 47 x doses rows), adds the nation, pivots and ranks 48 rows.
    Regions without any fact keep NULL doses; a missing dose of a region with
    facts is 0.
    """
    doses = sorted(int(d) for d in doses)
    per_region = daily.groupBy("region_code", "dose").agg(F.sum("n").cast("long").alias("n"),
                                                         F.max("day").alias("last_day"))
    totals = national_rollup(per_region.drop("last_day"), keys=("dose",))
    wide = pivot_doses(totals, ["region_code"], doses)
    last = per_region.groupBy("region_code").agg(F.max("last_day").alias("last_day"))
    base = (dim.select("region_code", "official_name")
            .join(wide, "region_code", "left")
            .join(last, "region_code", "left"))
    base = attach_population(base, population)
    for d in doses:
        base = base.withColumn(f"pct_{d}", coverage_pct(f"dose_{d}", "population"))
    keys = [f"pct_{d}" for d in rank_doses if d in doses]
    everything = Window.partitionBy()  # 48 rows: one region list, by design
    ranked = (base.withColumn("as_of", F.max("last_day").over(everything))
              .withColumn("position", F.row_number().over(Window.orderBy(*rank_order(keys))).cast("int")))
    return ranked.select("position", "region_code", "official_name", "population",
                         *[f"dose_{d}" for d in doses], *[f"pct_{d}" for d in doses], "as_of")


def coverage_rank_history(series: DataFrame, doses: Sequence[int],
                          rank_doses: Sequence[int] = DEFAULT_RANK_DOSES) -> DataFrame:
    """The coverage ranking of all 48 codes recomputed for every observed day.

    One window per day orders its 48 rows, so the work spreads over days.
    ``pct_k`` columns are given for the ranking doses; a dose absent from the
    facts gives NULL.
    """
    dose = F.col("dose")
    shown = list(rank_doses)
    wide = series.groupBy("day", "region_code").agg(
        *[F.max(F.when(dose == d, F.col("pct"))).alias(f"pct_{d}") for d in shown])
    keys = [f"pct_{d}" for d in rank_doses]
    w = Window.partitionBy("day").orderBy(*rank_order(keys))
    out = wide.withColumn("position", F.row_number().over(w).cast("int"))
    return out.select("day", "region_code", "position", *[f"pct_{d}" for d in sorted(shown)])


def coverage_table_text(ranking: DataFrame, doses: Sequence[int]) -> DataFrame:
    """The ranking as display text: separators, one-decimal percentages,
    population in ten-thousands and two date labels."""
    doses = sorted(int(d) for d in doses)
    return ranking.select(
        "position", "region_code", F.col("official_name").alias("name"),
        *[with_separators(f"dose_{d}").alias(f"dose_{d}_text") for d in doses],
        *[percent_text(f"pct_{d}", 1).alias(f"pct_{d}_text") for d in doses],
        ten_thousands_text("population").alias("population_man"),
        long_date_text("as_of").alias("as_of_text"),
        short_date_text("as_of").alias("as_of_short"))


def dose_day_lookup(series: DataFrame, probes: DataFrame) -> DataFrame:
    """Rows of the coverage series at (region_code, day) probes; exact days only."""
    p = probes.select(F.col("region_code").cast("int").alias("region_code"),
                      F.col("day").cast("date").alias("day")).distinct()
    return (series.join(p, ["region_code", "day"], "left_semi")
            .select("region_code", "day", "dose", "n", "cum_n", "pct"))


# ------------------------------------------------------------ coverage by age group

UNDER_65, OVER_65 = "-64", "65-"  # the dose records' age groups with a census denominator
LAST_BAND_UNDER_65 = 12  # census band 12 is ages 60-64


def coverage_by_age_group(records: DataFrame, census_long: DataFrame, dim: DataFrame,
                          region_codes: Sequence[int] = ALL_CODES) -> DataFrame:
    """Cumulative doses per region code, age group and dose, with coverage of
    that age group's census population (both sexes, bands 0-64 or 65 and over).

    Code 0 sums all regions and takes the census's national row. Every code gets
    a row for every (age group, dose) found among valid lines, 0 when it has
    none; groups without a census denominator (unknown age) get NULL coverage.
    """
    lines = fact_counts(records, "age")
    per_region = lines.groupBy("region_code", "age", "dose").agg(F.sum("n").cast("long").alias("cum_n"))
    with_nation = national_rollup(per_region, keys=("age", "dose"), measure="cum_n")
    codes = F.array(*[F.lit(c) for c in region_codes])
    zeros = (with_nation.select("age", "dose").distinct()
             .select("age", "dose", F.explode(codes).alias("region_code"))
             .withColumn("cum_n", F.lit(0).cast("long")))
    filled = (zeros.unionByName(with_nation.select("age", "dose", "region_code", "cum_n"))
              .groupBy("region_code", "age", "dose").agg(F.sum("cum_n").cast("long").alias("cum_n")))
    group = F.when(F.col("band_ord") <= LAST_BAND_UNDER_65, F.lit(UNDER_65)).otherwise(F.lit(OVER_65))
    areas = census_long.where(F.col("level").isin("nation", "prefecture") & (F.col("sex") == BOTH_SEXES))
    pops = (areas.groupBy(F.col("pref_name").alias("official_name"), group.alias("age"))
            .agg(F.sum("people").alias("population"))
            .join(dim.select("official_name", "region_code"), "official_name")
            .select("region_code", "age", "population"))
    out = filled.join(pops, ["region_code", "age"], "left")
    return out.select("region_code", "age", "dose", "cum_n", "population",
                      coverage_pct("cum_n", "population").alias("pct"))


def dose_mix_by_sex(records: DataFrame) -> DataFrame:
    """Each sex's share of the doses of each dose number, per region code (0 is
    the nation) and month. Shares of one (region, month, dose) add up to 1; NULL
    when its total is 0. A NULL sex is a group of its own.
    """
    lines = fact_counts(records, "gender")
    per = (lines.groupBy("region_code", F.trunc("day", "month").alias("month"), "dose", "gender")
           .agg(F.sum("n").cast("long").alias("n")))
    with_nation = national_rollup(per, keys=("month", "dose", "gender"), measure="n")
    total = F.sum("n").over(Window.partitionBy("region_code", "month", "dose"))  # at most a few sexes
    return with_nation.select("region_code", "month", "dose", "gender", "n",
                              F.try_divide(F.col("n").cast("double"), total.cast("double")).alias("share"))


def region_dose_lag(daily: DataFrame) -> DataFrame:
    """Days from a region's first dose-1 fact to its first fact of each dose
    number, beside the nation's lag (code 0, first facts over all regions).

    Works on the daily totals, so every step is bounded by regions x doses.
    """
    firsts = daily.groupBy("region_code", "dose").agg(F.min("day").alias("first_day"))
    nation = daily.groupBy("dose").agg(F.min("day").alias("first_day")).withColumn("region_code", F.lit(NATION_CODE))
    both = firsts.unionByName(nation.select("region_code", "dose", "first_day"))
    dose_1 = F.min(F.when(F.col("dose") == 1, F.col("first_day"))).over(Window.partitionBy("region_code"))
    lags = both.withColumn("lag_days", F.datediff("first_day", dose_1).cast("int"))
    national = (lags.where(F.col("region_code") == NATION_CODE)
                .select("dose", F.col("lag_days").alias("nation_lag_days")))
    return (lags.join(national, "dose", "left")
            .select("region_code", "dose", "first_day", "lag_days", "nation_lag_days",
                    (F.col("lag_days") - F.col("nation_lag_days")).alias("lag_vs_nation")))
