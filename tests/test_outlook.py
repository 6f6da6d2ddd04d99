"""Forecasts, nowcasts, demand and lags on small inputs made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from regional_metrics.jobs import outlook as jobs
from regional_metrics.plans import outlook

START = dt.date(2022, 1, 1)


def cases_of(spark, series):
    rows = [(key, START + dt.timedelta(i), n) for key, values in series.items() for i, n in enumerate(values)]
    return spark.createDataFrame(rows, "region_key string, day date, cases long")


def test_forecast_continues_steady_growth_and_keeps_its_bounds(spark):
    week = [64, 128, 640, 0, 1280, 320, 64]
    grown = lambda r, days: [round(week[i % 7] * 1000 * r ** (i // 7)) for i in range(days)]
    series = {f"r{r}": grown(r, 98) for r in (0.8, 1.0, 1.25)}
    series |= {"none": [None] * 98, "zero": [0, -3] * 49, "gaps": [None, 5, None, 8, None, 2, None] * 14, "spike": [0] * 90 + [1, 2, 4, 8, 1000, 5000, 90000, 7]}
    found = outlook.case_forecast(cases_of(spark, series)).collect()
    assert len(found) == len(series) * 28
    for row in found:
        key, made, ahead = row["region_key"], (row["made_on"] - START).days, (row["day"] - START).days
        known = [n for n in series[key][max(0, made - 55):made + 1] if n is not None]
        assert made in (83, 97) and 1 <= ahead - made <= 14
        assert row["cases"] == (series[key][ahead] if ahead < 98 else None)
        assert (row["forecast"] is None) == (not known)
        if known:
            assert 0 <= row["forecast"] <= 10 * max(0, *known)
        if key.startswith("r"):
            assert math.isclose(row["forecast"], grown(float(key[1:]), 112)[ahead], rel_tol=0.01, abs_tol=1)


def test_forecast_never_reads_later_rows(spark):
    values = [(i * 37) % 50 + i for i in range(90)]
    changed = values[:76] + [9999] * 14
    earlier = [{tuple(r)[:4] for r in outlook.case_forecast(cases_of(spark, {"A": v})).collect() if (r["made_on"] - START).days == 75} for v in (values, changed)]
    assert earlier[0] == earlier[1] and len(earlier[0]) == 14


def test_forecast_beats_repeating_the_last_week(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    merged = jobs.CaseData(spark, folder).merged().persist()
    forecast = outlook.case_forecast(merged).where("cases IS NOT NULL")
    repeated = merged.select("region_key", F.date_add("day", 14).alias("day"), F.col("cases").alias("naive"))
    errors = forecast.join(repeated, ["region_key", "day"]).agg(F.avg(F.abs(F.col("forecast") - F.col("cases"))), F.avg(F.abs(F.col("naive") - F.col("cases")))).first()
    assert errors[0] < errors[1]


def test_reproduction_number_of_steady_and_growing_cases(spark):
    series = {"steady": [100] * 30, "doubled": [100 * 2 ** (i // 7) for i in range(30)], "zero": [0] * 20, "gap": [10] * 10 + [None] + [10] * 20}
    found = {(r["region_key"], (r["day"] - START).days): r["r"] for r in outlook.reproduction_number(cases_of(spark, series)).collect()}
    assert all(found["steady", i] is None for i in range(7)) and math.isclose(found["steady", 20], 1)
    assert found["doubled", 20] > 1.2 and found["zero", 19] is None
    # Rows whose pressure needs the unknown count are left out; the one complete row in reach still counts.
    assert math.isclose(found["gap", 15], 1) and found["gap", 17] is None and math.isclose(found["gap", 18], 1)


def test_lag_between_shifted_series(spark):
    wave = [round(100 * math.sin(i / 9) ** 2) for i in range(120)]
    rows = [(key, START + dt.timedelta(i), wave[i + shift]) for key, shift in (("A", 20), ("B", 15), ("C", 20)) for i in range(90)]
    rows += [(key, START + dt.timedelta(i), mean) for key, mean in (("flat", 5), ("none", None), ("ALL", 7)) for i in range(40)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in outlook.case_lead_lag(spark.createDataFrame(rows, "region_key string, day date, mean_7 long"), 10).collect()}
    assert len(found) == 10 and found["A", "B"][0] == 5 and found["B", "C"][0] == -5
    assert found["A", "C"][0] == 0 and found["A", "C"][2] == 90 and math.isclose(found["A", "B"][1], 1)
    assert found["A", "flat"] == found["flat", "none"] == (None, None, None)


def test_nowcast_grows_reports_as_older_days_did(spark):
    # Half of each day's doses arrive a day later, the other half after three days.
    rows = [(START + dt.timedelta(i), 1 + i % 2, 1, START + dt.timedelta(i + late), 50) for i in range(40) for late in (1, 3)]
    arrivals = spark.createDataFrame(rows, "day date, region_code int, dose int, arrived date, n long")
    found = {(r["region_code"], (r["day"] - START).days): tuple(r)[3:] for r in outlook.nowcast_daily_doses(arrivals, START + dt.timedelta(30)).collect()}
    assert len(found) == 62 and found[0, 29] == found[2, 29] == (50, 100.0, 100)
    assert found[1, 20] == (100, 100.0, 100) and found[1, 30] == (0, 0.0, 100)
    assert outlook.nowcast_daily_doses(arrivals.limit(0)).collect() == []


def test_demand_follows_the_dose_before(spark):
    day = lambda i: str(START + dt.timedelta(i))
    rows = [("a", day(0), 1, 10, None), ("a", day(0), 2, 4, None), ("a", day(30), 1, 7, None), ("a", day(30), 1, 9, "null_count"), ("b", day(1), 3, 5, None)]
    checked = spark.createDataFrame(rows, "area_code string, date string, status int, count long, reason string")
    areas = spark.createDataFrame([("a", "p", "m", 0), ("b", "p", "n", 0), ("b", "p", "n", 1)], "area_code string, pref_name string, muni_name string, band_ord int")
    found = {(r["area_code"], r["dose"], r["week"]): (r["first_day"], r["due"]) for r in outlook.dose_demand_plan(checked, areas).collect()}
    assert len(found) == 2 * 2 * 14
    assert found["a", 2, 0] == (None, 6) and found["a", 2, 3] == (START + dt.timedelta(30 + 15), 7) and found["a", 3, 9][1] == 4
    assert found["b", 3, 0][1] == 0 and sum(due for _, due in found.values()) == 17
