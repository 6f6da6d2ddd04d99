"""Per-series window steps: running totals, changes, rounded means, slices, ranks.

All frames count rows, not calendar days: "previous day" is the previous row of
the series and a "week" is seven rows. Every window is partitioned by the
series key, so each task holds one series ordered by day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regional_metrics.functions.expressions import round_half_up, trend_label


def series_window(keys: Sequence[str], order: str = "day") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def running_total(df: DataFrame, keys: Sequence[str], measure: str = "n", out: str = "cum_n",
                  order: str = "day") -> DataFrame:
    """Cumulative sum of the measure along each series."""
    w = series_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w).cast("long"))


def trend_columns(df: DataFrame, keys: Sequence[str], value: str = "cases", order: str = "day") -> DataFrame:
    """Day-over-day change, rounded 7-row means, week-over-week change and labels
    for every row, using only that row and earlier rows of its series.

    The three frames share one window specification, so Spark evaluates them in
    a single Window operator.
    """
    w = series_window(keys, order)
    mean_7 = F.avg(value).over(w.rowsBetween(-6, 0))
    prior_7 = F.avg(value).over(w.rowsBetween(-13, -7))
    out = (df.withColumn("day_change", (F.col(value) - F.lag(value, 1).over(w)).cast("long"))
           .withColumn("mean_7", round_half_up(mean_7))
           .withColumn("prior_mean_7", round_half_up(prior_7)))
    return with_trend_labels(out)


def with_trend_labels(df: DataFrame) -> DataFrame:
    return (df.withColumn("week_change", (F.col("mean_7") - F.col("prior_mean_7")).cast("long"))
            .withColumn("day_label", trend_label("day_change"))
            .withColumn("week_label", trend_label("week_change")))


def latest_trend(df: DataFrame, keys: Sequence[str], value: str = "cases", order: str = "day") -> DataFrame:
    """The trend columns of each series' last row, reading only its last 14 rows.

    A descending row number limited to 14 lets Spark keep the top rows per
    series early (a group limit), then one aggregation forms the means.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    tail = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 14)
    v = F.col(value)
    rn = F.col("_rn")
    agg = tail.groupBy(*keys).agg(
        F.max(order).alias(order),
        F.max(F.when(rn == 1, v)).alias(value),
        F.max(F.when(rn == 2, v)).alias("_prev"),
        F.max(F.when(rn == 2, F.lit(True))).alias("_has_prev"),
        F.avg(F.when(rn <= 7, v)).alias("_m7"),
        F.avg(F.when(rn >= 8, v)).alias("_p7"),
    )
    out = agg.select(*keys, order, F.col(value).cast("long").alias(value),
                     F.when(F.col("_has_prev"), F.col(value) - F.col("_prev")).cast("long").alias("day_change"),
                     round_half_up("_m7").alias("mean_7"),
                     round_half_up("_p7").alias("prior_mean_7"))
    return with_trend_labels(out)


def period_slice(df: DataFrame, keys: Sequence[str], s: int | str = 365, v: int = 100,
                 order: str = "day") -> DataFrame:
    """Keep ``s`` consecutive rows of each series at slider position ``v`` (0..100).

    Rows are numbered from 0 by day; with ``L`` rows, ``end = floor((L - s) * v / 100) + s``
    and rows ``end - s`` .. ``end - 1`` are kept. All rows are kept when ``s`` is
    ``'all'`` or ``L <= s``. Adds ``row_num``.
    """
    if not (0 <= int(v) <= 100):
        raise ValueError("v must lie in 0..100")
    w = series_window(keys, order)
    numbered = (df.withColumn("row_num", (F.row_number().over(w) - 1).cast("int"))
                .withColumn("_L", F.count(F.lit(1)).over(Window.partitionBy(*keys))))
    if s == "all":
        return numbered.drop("_L")
    s = int(s)
    if s <= 0:
        raise ValueError("s must be positive or 'all'")
    L = F.col("_L")
    end = F.floor((L - s) * F.lit(int(v)) / F.lit(100)).cast("long") + s
    keep = (L <= s) | ((F.col("row_num") >= end - s) & (F.col("row_num") < end))
    return numbered.where(keep).drop("_L")


def rank_order(pct_columns: Sequence[str], tie: str = "region_code") -> list[Column]:
    """Descending coverage keys with NULLs last, then the tie column ascending."""
    return [F.col(c).desc_nulls_last() for c in pct_columns] + [F.col(tie).asc()]


def top_k(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= int(k))
