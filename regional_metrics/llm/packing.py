"""Length buckets with the least padding, and batches of a token budget inside them.

A dynamic program over the histogram of all lengths chooses the bucket bounds.
The histogram has exact lengths up to 128 and 64 steps per doubling beyond, so
it has a few thousand rows however large the table is.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A bucket is dealt out in parts of about so many rows or tokens, each packed on its own.
PART_ROWS = 4096
PART_TOKENS = 8 << 20
#: Column that holds the part meanwhile.
PART = "_part_of_bucket"


def length_step(length: Column) -> Column:
    """The length rounded up to the next step of the histogram."""
    bits = F.length(F.bin(length)) - 7
    step = F.when(bits > 0, F.pow(F.lit(2), bits)).otherwise(1).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def best_bounds(steps: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The upper bounds, at most ``buckets`` of the ascending ``steps``, that minimise padded length in total."""
    size, below = len(steps), np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    cost = steps * below[1:]  # one bucket up to each step
    cuts = []
    for _ in range(min(buckets, size) - 1):
        # The last bucket reaches from behind step i to step j.
        total = cost[:, None] + steps[None, :] * (below[None, 1:] - below[1:, None])
        total[np.tril_indices(size)] = np.inf
        at = total.argmin(0)
        better = np.minimum(cost, total[at, np.arange(size)])
        cuts.append(np.where(better < cost, at, -1))
        cost = better
    bounds, at = [], size - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            bounds.append(int(steps[at]))
            at = cut[at]
    return sorted([*bounds, int(steps[at])]) if size else []


def pack(rows: DataFrame, length_col: str, budget: int, order_col: str, buckets: int = 16) -> DataFrame:
    """Adds ``bucket_length, batch_id, place`` to ``rows``.

    Rows of a batch are padded to ``bucket_length``, and a batch holds as many as
    fit into ``budget``; a row longer than that is a batch of its own. Every row
    gets a place, repeated ones too. Null lengths count as 0. An empty table
    stays empty. Columns of these names are replaced.
    """
    length = F.coalesce(F.col(length_col), F.lit(0)).cast("long")
    seen = (rows.groupBy(length_step(length).alias("step")).agg(F.count("*").alias("n")).orderBy("step").collect())
    steps, counts = (np.array([r[i] for r in seen], np.int64) for i in (0, 1))
    bounds = best_bounds(steps.astype(float), counts, buckets)
    if not bounds:
        return rows.withColumns({"bucket_length": F.lit(0).cast("long"), "batch_id": F.lit(""), "place": F.lit(0)})
    inside = np.bincount(np.searchsorted(bounds, steps), counts, len(bounds))
    parts = [int(max(1, -(-n // PART_ROWS), -(-n * bound // PART_TOKENS))) for n, bound in zip(inside, bounds)]

    def by_bucket(values: list[int]) -> Column:
        choices = list(zip(bounds, values))[:-1]
        return reduce(lambda rest, x: F.when(length <= x[0], F.lit(x[1])).otherwise(rest), reversed(choices),
                      F.lit(values[-1])).cast("long")

    order = Window.partitionBy("bucket_length", PART).orderBy(order_col)
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1))))
    dealt = (rows.withColumn("bucket_length", by_bucket(bounds))
             .withColumn(PART, F.pmod(F.xxhash64(order_col, length), by_bucket(parts)))
             .withColumn("place", F.row_number().over(order) - 1))
    return (dealt.withColumn("batch_id", F.concat_ws("-", "bucket_length", PART, F.floor(F.col("place") / fits)))
            .withColumn("place", (F.col("place") % fits).cast("int")).drop(PART))
