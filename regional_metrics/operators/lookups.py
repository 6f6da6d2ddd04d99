"""Keyed lookups: names to codes, populations, probes, rejects and census selections.

All joins are equi-joins. Dimension sides (regions, populations) are bounded by
the number of regions; Spark's size statistics and adaptive execution pick a
broadcast join for them at runtime, and fall back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import NATION_OFFICIAL_NAME

NATION_LEVEL = "nation"
PREFECTURE_LEVEL = "prefecture"
MUNICIPALITY_LEVEL = "municipality"
NO_MUNICIPALITY = "-"  # marks nation and region subtotal rows in the census sheet
BOTH_SEXES, MALE, FEMALE = "計", "男", "女"


def resolve_region(names: DataFrame, dim: DataFrame, name: str = "name") -> DataFrame:
    """Each distinct name with the code and key of the region whose short name
    equals it exactly; NULLs and ``matched = false`` when none does."""
    d = dim.select(F.col("region_name").alias(name), "region_code", "region_key",
                   F.lit(True).alias("matched"))
    return (names.select(name).where(F.col(name).isNotNull()).distinct()
            .join(d, name, "left")
            .select(name, "region_code", "region_key",
                    F.coalesce("matched", F.lit(False)).alias("matched")))


def attach_population(df: DataFrame, population: DataFrame, key: str = "region_code") -> DataFrame:
    """Left-join each row with its region's population; NULL when unmatched."""
    pop = population.where(F.col(key).isNotNull()).select(key, "population")
    return df.join(pop, key, "left")


def unmatched(names: DataFrame, dim_names: DataFrame, name: str) -> DataFrame:
    """Rows of ``names`` whose ``name`` has no exact match in ``dim_names``."""
    return names.join(dim_names.select(name).distinct(), name, "left_anti")


def probe_lookup(table: DataFrame, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` at the distinct probe keys; probes without a match give nothing."""
    return table.join(probes.select(*keys).distinct(), list(keys), "left_semi")


def census_level(pref_name: str = "pref_name", muni_name: str = "muni_name"):
    """``nation`` for the grand total rows, ``prefecture`` for region subtotals,
    ``municipality`` otherwise."""
    return (F.when(F.col(pref_name) == NATION_OFFICIAL_NAME, F.lit(NATION_LEVEL))
            .when(F.col(muni_name) == NO_MUNICIPALITY, F.lit(PREFECTURE_LEVEL))
            .otherwise(F.lit(MUNICIPALITY_LEVEL)))


def prefecture_census(census: DataFrame, name: str) -> DataFrame:
    """Subtotal rows of the region whose official name equals ``name`` exactly."""
    return census.where((F.col("pref_name") == F.lit(name)) & (F.col("muni_name") == NO_MUNICIPALITY))


def municipality_census(census: DataFrame, name: str, pref_name: str | None = None) -> DataFrame:
    """Rows of every municipality named ``name``, optionally within one region."""
    cond = F.col("muni_name") == F.lit(name)
    if pref_name is not None:
        cond = cond & (F.col("pref_name") == F.lit(pref_name))
    return census.where(cond)


def sex_split(census: DataFrame) -> DataFrame:
    """The male and female rows; the both-sexes row is dropped."""
    return census.where(F.col("sex").isin(MALE, FEMALE))


def sexes_side_by_side(long: DataFrame, keys: Sequence[str], value: str = "people",
                       fill: int | None = None) -> DataFrame:
    """Male, female and both-sexes values of each key as columns.

    Conditional aggregation keeps this a single hash aggregation with partial
    aggregation; ``fill`` replaces a missing sex row.
    """
    def pick(sex):
        v = F.max(F.when(F.col("sex") == sex, F.col(value)))
        return F.coalesce(v, F.lit(fill).cast("long")) if fill is not None else v
    return long.groupBy(*keys).agg(pick(MALE).alias("male"), pick(FEMALE).alias("female"),
                                   pick(BOTH_SEXES).alias("both_sexes"))


def national_vs_local(national: DataFrame, local: DataFrame) -> DataFrame:
    """One result with a ``scope`` column: ``nation`` rows, then ``local`` rows."""
    return (national.withColumn("scope", F.lit("nation"))
            .unionByName(local.withColumn("scope", F.lit("local"))))
