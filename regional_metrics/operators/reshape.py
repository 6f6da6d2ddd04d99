"""Reshaping steps: dense grids, unpivot, dose pivot and census age bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify_grid(totals: DataFrame, region_codes: Sequence[int], doses: Sequence[int],
                 day: str = "day", region: str = "region_code", dose: str = "dose",
                 measure: str = "n") -> DataFrame:
    """Give every (region, dose) a row on every observed day, with 0 where no total exists.

    Observed days are the days present in ``totals``; no calendar is generated.
    The zero rows come from exploding the region and dose lists on each day, and
    they are merged with the totals by one aggregation: no join is needed. The
    result is hash-partitioned on (region, dose), so a window over each series
    that follows runs without another shuffle.
    """
    regions_arr = F.array(*[F.lit(int(c)) for c in region_codes])
    doses_arr = F.array(*[F.lit(int(d)) for d in doses])
    zeros = (totals.select(day).distinct()
             .select(day, F.explode(regions_arr).alias(region))
             .select(day, region, F.explode(doses_arr).alias(dose))
             .withColumn(measure, F.lit(0).cast("long")))
    known = totals.select(day, region, dose, F.col(measure).cast("long").alias(measure))
    return (zeros.unionByName(known)
            .repartition(region, dose)
            .groupBy(day, region, dose)
            .agg(F.sum(measure).alias(measure)))


def unpivot_series(wide: DataFrame, ids: Sequence[str], values: Sequence[str],
                   variable: str = "region_key", value: str = "cases") -> DataFrame:
    """Turn one column per series into rows; NULL cells are kept as rows."""
    return wide.unpivot(list(ids), list(values), variable, value)


def pivot_doses(totals: DataFrame, keys: Sequence[str], doses: Sequence[int], dose: str = "dose",
                measure: str = "n", prefix: str = "dose_", fill_zero: bool = True) -> DataFrame:
    """Spread dose numbers into ordered ``{prefix}{k}`` columns, one per dose in ``doses``.

    A key that has rows but lacks a dose gets 0 in that column when
    ``fill_zero`` is set. The dose list is passed in, so Spark needs no extra
    pass to discover the pivot values.
    """
    doses = sorted(int(d) for d in doses)
    pivoted = totals.groupBy(*keys).pivot(dose, doses).agg(F.sum(measure))
    cols = [F.col(k) for k in keys]
    for d in doses:
        c = F.col(f"`{d}`")
        cols.append((F.coalesce(c, F.lit(0).cast("long")) if fill_zero else c).alias(f"{prefix}{d}"))
    return pivoted.select(*cols)


# Census age bands: 21 five-year bands, the last open-ended.
BAND_COUNT = 21
BAND_LABELS = [f"{lo}歳～{lo + 4}歳" for lo in range(0, 100, 5)] + ["100歳以上"]


def age_bands(sheet: DataFrame, band_columns: Sequence[str], keep: Sequence[str],
              null_as_zero: bool = True) -> DataFrame:
    """One row per input row and age band: ``band_ord`` 0.., ``band`` label, ``people``.

    A NULL cell means nobody was counted and becomes 0 when ``null_as_zero``.
    """
    labels = F.array(*[F.lit(s) for s in BAND_LABELS[: len(band_columns)]])
    exploded = sheet.select(*keep, labels.alias("_labels"),
                            F.posexplode(F.array(*[F.col(c) for c in band_columns])).alias("band_ord", "people"))
    people = F.coalesce(F.col("people"), F.lit(0).cast("long")) if null_as_zero else F.col("people")
    return exploded.select(*keep, F.col("band_ord").cast("int").alias("band_ord"),
                           F.element_at("_labels", F.col("band_ord") + 1).alias("band"),
                           people.cast("long").alias("people"))
