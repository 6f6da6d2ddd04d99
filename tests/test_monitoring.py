"""Jobs that watch the figures, on small inputs made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from regional_metrics.plans import monitoring

START = dt.date(2021, 3, 1)


def test_only_days_that_break_the_weekly_pattern_stand_out(spark):
    rng = random.Random(4)
    rows = [("A", START + dt.timedelta(i), (200 if i % 7 > 4 else 1000) + rng.randint(-20, 20)) for i in range(120)]
    for place, value in ((30, 0), (45, 2000), (61, 1000), (70, None)):
        rows[place] = (*rows[place][:2], value)
    rows += [("short", START + dt.timedelta(i), 1000 * (i == 3)) for i in range(20)] + [("unknown", START, None)]
    series = spark.createDataFrame(rows, "region_key string, day date, cases long").repartition(3)
    found = monitoring.unusual_days(series, ["region_key"], "cases").collect()
    assert {(r["region_key"], (r["day"] - START).days, r["kind"]) for r in found} == {("A", 30, "missing"), ("A", 45, "high"), ("A", 61, "high")}
    assert monitoring.unusual_days(series.limit(0), ["region_key"], "cases").collect() == []


def test_lapsed_people_match_a_count_of_persons(spark):
    """Each person is followed; whoever had a dose first also comes first for the next one."""
    rng = random.Random(5)
    people = [[day] for day in sorted(rng.choices(range(300), k=200))]
    for share, wait in ((0.7, 60), (0.5, 90)):
        again = [p for p in people if len(p) == len(people[0])]
        for person in again[:int(share * len(again))]:
            person.append(person[-1] + wait)
    last, days = 600, sorted(rng.sample(range(601), 200))
    counts = [(START + dt.timedelta(day), 7, dose, sum(len(p) >= dose and p[dose - 1] <= day for p in people)) for day in days for dose in (1, 2, 3)]
    series = spark.createDataFrame(counts, "day date, region_code int, dose int, cum_n long").repartition(3)
    population = spark.createDataFrame([(7, 400)], "region_code int, population long")
    found = {(r["day"] - START).days: r for r in monitoring.up_to_date_coverage(series, population, 180).collect()}
    assert sorted(found) == days and days[-1] <= last
    for day in days:
        # Doses count as of the last observed day at least 180 days back.
        back = max((d for d in days if d <= day - 180), default=-1)
        had = [[x for x in p if x <= day] for p in people]
        lapsed = sum(bool(p) and p[-1] <= back for p in had)
        vaccinated = sum(map(bool, had))
        assert tuple(found[day])[2:] == (vaccinated, lapsed, vaccinated - lapsed, (vaccinated - lapsed) / 400 * 100), day


def test_sources_are_lined_up_by_month(spark):
    day = dt.date(2021, 4, 30)
    daily = spark.createDataFrame([(day, 1, 1, 60), (dt.date(2021, 4, 1), 1, 1, 40), (day, 2, 1, 0)], "day date, region_code int, dose int, n long")
    checked = spark.createDataFrame([("2021-04-02", "011002", 1, 30, None), ("2021-04-02", "011002", 1, 9, "unknown_area"), ("x", "011002", 1, 9, "bad_date"),
                                     ("2021-05-01", "471002", 2, 5, None), ("2021-04-09", "021002", 1, 4, None)],
                                    "date string, area_code string, status int, count long, reason string")
    month, later = dt.date(2021, 4, 1), dt.date(2021, 5, 1)
    assert {tuple(r) for r in monitoring.dose_source_comparison(daily, checked).collect()} == {
        (month, 1, 1, 100, 30, -70, 30.0), (month, 2, 1, 0, 4, 4, None), (later, 47, 2, None, 5, None, None)}
