"""Comparisons between regions on small inputs made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from regional_metrics.plans import comparisons as cmp

START = dt.date(2021, 1, 1)


def plain_waves(means, share):
    """The peaks (place, height), found by following the definition day by day."""
    waves, wave, trough = [], [], None
    for place, mean in enumerate(means):
        if mean is None:
            continue
        mean = max(mean, 0)
        if trough is not None:
            if min(trough) < share * mean:
                wave, trough = [(mean, -place)], None
            else:
                trough.append(mean)
        elif wave and mean < share * max(wave)[0]:
            waves.append(max(wave))
            trough = [mean]
        else:
            wave.append((mean, -place))
    if trough is None and wave and max(wave)[0] > 0:
        waves.append(max(wave))
    return [(-place, height) for height, place in waves]


def test_waves_match_a_day_by_day_search(spark):
    rng = random.Random(3)
    series = {"A": [0, 4, 10, 10, 6, 4, 3, 5, 9, 2], "zero": [0, 0, None, -3], "none": [None], "one": [7]}
    for i in range(20):
        series[f"r{i}"] = [rng.choice([None, -2, 0, 1, 2, 3, 5, 8, 13, 21, 40]) for _ in range(60)]
    rows = [(key, START + dt.timedelta(i), mean) for key, means in series.items() for i, mean in enumerate(means)]
    trends = spark.createDataFrame(rows, "region_key string, day date, mean_7 long").repartition(3)
    for share in (0.5, 0.8):
        found = {(r[0], r[1]): ((r[2] - START).days, r[3]) for r in cmp.case_wave_peaks(trends, share).collect()}
        want = {(key, n): peak for key, means in series.items() for n, peak in enumerate(plain_waves(means, share), 1)}
        assert found == want
    assert plain_waves(series["A"], 0.5) == [(2, 10), (8, 9)]


def test_gap_counts_the_first_day_even_if_coverage_falls_later(spark):
    pcts = {0: [10.0, 20.0, 15.0, 30.0], 1: [20.0, 5.0, 5.0, 5.0], 2: [None] * 4}
    rows = [(START + dt.timedelta(i), code, 1, pct) for code, values in pcts.items() for i, pct in enumerate(values)]
    out = cmp.coverage_gap_to_nation(spark.createDataFrame(rows, "day date, region_code int, dose int, pct double"))
    lags = {(r["region_code"], (r["day"] - START).days): r["lag_days"] for r in out.collect()}
    assert len(lags) == 47 * 4
    assert [lags[1, i] for i in range(4)] == [0, -1, -1, None]
    assert {lags[2, i] for i in range(4)} == {None}
