"""Approximate quantiles against the exact ranks of each region's cases."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import pytest

from table_rows import data_folder
from regional_metrics.jobs import cases


def _rank_range(sorted_values, v):
    """1-based ranks occupied by value ``v`` in the sorted list."""
    return bisect_left(sorted_values, v) + 1, bisect_right(sorted_values, v)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_lie_within_the_rank_bound(spark, folder):
    path = data_folder(folder)
    got = {r["region_key"]: r for r in cases.approx_case_quantiles(spark, path).collect()}
    merged = cases.ingest_case_releases(spark, path).where("cases IS NOT NULL")
    values: dict[str, list[int]] = {}
    for r in merged.select("region_key", "cases").collect():
        values.setdefault(r[0], []).append(r[1])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[key]
        assert row["n_days"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = _rank_range(vals, row[col])
            assert lo <= target + slack and hi >= target - slack, (key, col, row[col], target, lo, hi)
