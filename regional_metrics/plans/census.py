"""Census reports: the long age-band table, pyramids, shares and consistency checks.

The census sheet holds three rows (both sexes, male, female) per area, with
the nation, region subtotals and municipalities in one table. Subtotals are
embedded, so every report filters on ``level`` before it sums anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.operators.lookups import (
    BOTH_SEXES,
    FEMALE,
    MALE,
    MUNICIPALITY_LEVEL,
    NATION_LEVEL,
    NO_MUNICIPALITY,
    PREFECTURE_LEVEL,
    census_level,
    municipality_census,
    national_vs_local,
    prefecture_census,
    resolve_region,
    sex_split,
    sexes_side_by_side,
)
from regional_metrics.operators.reshape import age_bands
from regional_metrics.sources.tables import BAND_COLUMNS

LONG_COLUMNS = ["sheet_row", "area_code", "level", "pref_name", "muni_name", "sex",
                "band_ord", "band", "people"]


def census_rows(sheet: DataFrame) -> DataFrame:
    """Data rows of the census sheet with their level; footnote rows (no sex) dropped."""
    return sheet.where(F.col("sex").isNotNull()).withColumn("level", census_level())


def census_long(sheet: DataFrame) -> DataFrame:
    """One row per sheet row and age band; the all-ages total is dropped and a
    NULL band cell (nobody counted) becomes 0. Text is copied unchanged."""
    rows = census_rows(sheet)
    keep = ["sheet_row", "area_code", "level", "pref_name", "muni_name", "sex"]
    return age_bands(rows, BAND_COLUMNS, keep).select(*LONG_COLUMNS)


def population_pyramid(long: DataFrame, level: str, name: str) -> DataFrame:
    """Male and female head counts per band of the nation and of every area
    matching ``name`` at ``level`` ('prefecture' or 'municipality')."""
    if level == PREFECTURE_LEVEL:
        local = prefecture_census(long, name)
    elif level == MUNICIPALITY_LEVEL:
        local = municipality_census(long, name)
    else:
        raise ValueError("level must be 'prefecture' or 'municipality'")
    keys = ["area_code", "band_ord", "band"]
    national = sex_split(long.where(F.col("level") == NATION_LEVEL)).select(*keys, "sex", "people")
    both = national_vs_local(national, sex_split(local).select(*keys, "sex", "people"))
    out = sexes_side_by_side(both, ["scope", *keys])
    return out.select("scope", "area_code", "band_ord", "band", "male", "female")


def area_name():
    """What tells rows without an area code apart: their region and municipality. NULL where a code does."""
    return F.when(F.col("area_code").isNull(), F.struct("pref_name", "muni_name"))


def pyramid_all_areas(long: DataFrame) -> DataFrame:
    """Male, female and both-sexes counts per band of every area, each area
    showing only its own rows (0 where a sex row is missing).

    One aggregation per (area_code, band): the descriptive columns are the same
    on all rows of an area. Rows without an area code are told apart by name.
    """
    def pick(sex):
        return F.coalesce(F.max(F.when(F.col("sex") == sex, F.col("people"))), F.lit(0).cast("long"))
    return (long.groupBy("area_code", area_name().alias("named"), "band_ord", "band")
            .agg(F.min("level").alias("level"), F.min("pref_name").alias("pref_name"),
                 F.min("muni_name").alias("muni_name"),
                 pick(MALE).alias("male"), pick(FEMALE).alias("female"), pick(BOTH_SEXES).alias("both_sexes"))
            .select("area_code", "level", "pref_name", "muni_name", "band_ord", "band",
                    "male", "female", "both_sexes"))


def age_band_shares(long: DataFrame) -> DataFrame:
    """Each band's share of its sheet row's population (NULL when the row sums to 0)."""
    row_total = F.sum("people").over(Window.partitionBy("sheet_row"))
    return long.select("area_code", "sex", "band_ord", "people",
                       F.try_divide(F.col("people").cast("double"), row_total.cast("double")).alias("share"))


def census_consistency_check(sheet: DataFrame, long: DataFrame) -> DataFrame:
    """Cells that break the sheet's arithmetic, one row per failed check.

    ``row_total``: a row's total against its 21 bands. ``sex_split``: an area's
    both-sexes band against male plus female. ``subtotal``: a region subtotal
    band against the sum of its municipalities. ``nation``: a national band
    against the sum of region subtotals.
    """
    rows = census_rows(sheet)
    band_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in BAND_COLUMNS[1:]),
                   F.coalesce(F.col(BAND_COLUMNS[0]), F.lit(0)))
    row_total = (rows.select(F.lit("row_total").alias("check"), "area_code", "sex",
                             F.lit(None).cast("int").alias("band_ord"),
                             F.col("total").alias("actual"), band_sum.cast("long").alias("expected"))
                 .where(~F.col("actual").eqNullSafe(F.col("expected"))))

    by_sex = sexes_side_by_side(long.withColumn("named", area_name()), ["area_code", "named", "band_ord"])
    sex_split_fail = (by_sex.where(F.col("both_sexes").isNotNull() & F.col("male").isNotNull()
                                   & F.col("female").isNotNull())
                      .select(F.lit("sex_split").alias("check"), "area_code", F.lit(BOTH_SEXES).alias("sex"),
                              "band_ord", F.col("both_sexes").alias("actual"),
                              (F.col("male") + F.col("female")).alias("expected"))
                      .where(F.col("actual") != F.col("expected")))

    munis = (long.where(F.col("level") == MUNICIPALITY_LEVEL)
             .groupBy("pref_name", "sex", "band_ord").agg(F.sum("people").alias("expected")))
    subtotals = long.where(F.col("level") == PREFECTURE_LEVEL)
    subtotal_fail = (subtotals.join(munis, ["pref_name", "sex", "band_ord"], "left")
                     .select(F.lit("subtotal").alias("check"), "area_code", "sex", "band_ord",
                             F.col("people").alias("actual"),
                             F.coalesce("expected", F.lit(0)).cast("long").alias("expected"))
                     .where(F.col("actual") != F.col("expected")))

    regions_sum = subtotals.groupBy("sex", "band_ord").agg(F.sum("people").alias("expected"))
    nation_fail = (long.where(F.col("level") == NATION_LEVEL)
                   .join(regions_sum, ["sex", "band_ord"], "left")
                   .select(F.lit("nation").alias("check"), "area_code", "sex", "band_ord",
                           F.col("people").alias("actual"),
                           F.coalesce("expected", F.lit(0)).cast("long").alias("expected"))
                   .where(F.col("actual") != F.col("expected")))
    return row_total.unionByName(sex_split_fail).unionByName(subtotal_fail).unionByName(nation_fail)


def population_reconciliation(population_sheet: DataFrame, sheet: DataFrame) -> DataFrame:
    """Population workbook against census subtotal and national rows, by name and sex."""
    pop = (population_sheet.where(F.col("sex").isNotNull())
           .groupBy(F.col("pref_name").alias("name"), "sex").agg(F.max("persons").alias("persons")))
    cen = (census_rows(sheet).where(F.col("muni_name") == NO_MUNICIPALITY)
           .groupBy(F.col("pref_name").alias("name"), "sex").agg(F.max("total").alias("census_total")))
    return (pop.join(cen, ["name", "sex"], "full")
            .select("name", "sex", "persons", "census_total",
                    (F.col("persons") - F.col("census_total")).alias("difference")))


def municipality_name_clashes(sheet: DataFrame) -> DataFrame:
    """Municipality names used under two or more regions, with their area codes.

    The per-name lists are bounded by the number of regions a name can occur in.
    """
    munis = census_rows(sheet).where(F.col("level") == MUNICIPALITY_LEVEL)
    return (munis.groupBy("muni_name")
            .agg(F.count_distinct("pref_name").cast("int").alias("regions"),
                 F.sort_array(F.collect_set("area_code")).alias("area_codes"))
            .where(F.col("regions") >= 2))


def unmatched_names(dim: DataFrame, population_sheet: DataFrame, sheet: DataFrame) -> DataFrame:
    """Names that fail the exact join between the region list and the workbooks."""
    official = dim.select(F.col("official_name").alias("name")).distinct()

    def misses(rows: DataFrame, source: str) -> DataFrame:
        counted = (rows.where(F.col("sex").isNotNull())
                   .groupBy(F.col("pref_name").alias("name")).agg(F.count(F.lit(1)).alias("rows")))
        return (counted.join(official, "name", "left_anti")
                .select(F.lit(source).alias("source"), "name", "rows"))

    with_total = (population_sheet.where(F.col("sex") == BOTH_SEXES)
                  .select(F.col("pref_name").alias("name")).distinct())
    no_total = (official.join(with_total, "name", "left_anti")
                .select(F.lit("regions").alias("source"), "name", F.lit(0).cast("long").alias("rows")))
    return (misses(population_sheet, "population_sheet")
            .unionByName(misses(sheet, "census_sheet"))
            .unionByName(no_total))


def resolve_names(names: DataFrame, dim: DataFrame) -> DataFrame:
    """Region code and key of each distinct short name, flagged when unmatched."""
    return resolve_region(names, dim)
