"""Reports on small inputs built by the tests, with hand-computed expectations.

All names and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regional_metrics.functions import expressions as X
from regional_metrics.operators.rollups import daily_totals
from regional_metrics.operators.windows import period_slice
from regional_metrics.plans import cases as cs
from regional_metrics.plans import census as ce
from regional_metrics.plans import vaccination as vac
from regional_metrics.sources.tables import (
    BAND_COLUMNS,
    CENSUS_SHEET_SCHEMA,
    DOSE_RECORDS_SCHEMA,
    POPULATION_SHEET_SCHEMA,
    REGIONS_SCHEMA,
)

D = dt.date
TS = dt.datetime(2021, 4, 16, 5, 0)

REGIONS = [("全国", "ALL", "0"), ("北海", "Hokkai", "01"), ("東京", "Tokyo", "13"),
           ("京都", "Kyoto", "26"), ("大阪", "Osaka", "27"), ("沖縄", "Okinawa", "47")]

# (date, prefecture, status, count); repeated keys, a gap day (04-14) and dose 3
DOSES = [("2021-04-12", "01", 1, 100), ("2021-04-12", "1", 1, 50), ("2021-04-12", "13", 1, 400),
         ("2021-04-13", "01", 2, 80), ("2021-04-13", "27", 1, 300), ("2021-04-15", "13", 2, 200),
         ("2021-04-15", "27", 2, 250), ("2021-04-15", "01", 3, 10), ("2021-04-15", "13", 3, 20),
         ("2021-04-15", "27", 3, 5)]

POPULATION = [("合計", "計", 2000), ("北海", "計", 500), ("北海", "男", 240), ("東京都", "計", 1000),
              ("大阪府", "計", 500), ("大阪府", "女", 260)]


def records_df(spark, doses=DOSES):
    rows = [(d, p, "M", "-64", False, s, c, "doses/20210416/a.ndjson", i + 1, TS)
            for i, (d, p, s, c) in enumerate(doses)]
    return spark.createDataFrame(rows, DOSE_RECORDS_SCHEMA)


def population_df(spark, rows=POPULATION):
    data = [(i + 4, "-", n, s, p, None) for i, (n, s, p) in enumerate(rows)]
    data.append((99, None, "注：made-up footnote", None, None, None))
    return spark.createDataFrame(data, POPULATION_SHEET_SCHEMA)


@pytest.fixture
def dim(spark):
    return vac.region_dimension(spark.createDataFrame(REGIONS, REGIONS_SCHEMA))


def test_official_names_follow_the_suffix_rule(dim):
    got = {r["region_code"]: r["official_name"] for r in dim.collect()}
    assert got == {0: "合計", 1: "北海", 13: "東京都", 26: "京都府", 27: "大阪府", 47: "沖縄県"}


def test_population_table_reads_nation_and_drops_footnotes(spark, dim):
    pop = {r["official_name"]: r for r in vac.population_table(population_df(spark), dim).collect()}
    assert set(pop) == {"合計", "北海", "東京都", "大阪府"}
    assert pop["合計"]["region_code"] == 0 and pop["合計"]["population"] == 2000
    assert pop["北海"]["male"] == 240 and pop["北海"]["female"] is None
    assert pop["大阪府"]["female"] == 260


def test_daily_totals_sum_repeated_keys(spark):
    daily = daily_totals(vac.dose_facts(records_df(spark)))
    got = {(r["day"], r["region_code"], r["dose"]): r["n"] for r in daily.collect()}
    assert len(got) == 9
    assert got[(D(2021, 4, 12), 1, 1)] == 150


def test_dense_grid_and_running_totals(spark, dim):
    daily = daily_totals(vac.dose_facts(records_df(spark)))
    pop = vac.population_table(population_df(spark), dim)
    series = vac.coverage_series(daily, pop, [1, 2, 3], region_codes=[0, 1, 13, 27])
    rows = {(r["day"], r["region_code"], r["dose"]): r for r in series.collect()}
    assert len(rows) == 3 * 4 * 3  # observed days x regions x doses; 04-14 stays absent
    nation_1 = [rows[(D(2021, 4, d), 0, 1)] for d in (12, 13, 15)]
    assert [r["n"] for r in nation_1] == [550, 300, 0]
    assert [r["cum_n"] for r in nation_1] == [550, 850, 850]
    assert rows[(D(2021, 4, 15), 0, 1)]["pct"] == pytest.approx(42.5)
    assert rows[(D(2021, 4, 12), 27, 3)]["n"] == 0


def test_ranking_orders_by_dose_three_then_two(spark, dim):
    daily = daily_totals(vac.dose_facts(records_df(spark)))
    pop = vac.population_table(population_df(spark), dim)
    ranking = vac.coverage_ranking(daily, pop, dim, [1, 2, 3]).collect()
    by_pos = [(r["position"], r["region_code"]) for r in ranking]
    # 13 and 1 tie on dose 3 (2.0%), dose 2 decides; regions without facts and
    # without population come last, by code
    assert by_pos[:4] == [(1, 13), (2, 1), (3, 0), (4, 27)]
    assert [c for _, c in by_pos[4:]] == [26, 47]
    r13 = ranking[0]
    assert (r13["dose_1"], r13["dose_2"], r13["dose_3"]) == (400, 200, 20)
    assert (r13["pct_1"], r13["pct_2"], r13["pct_3"]) == pytest.approx((40.0, 20.0, 2.0))
    kyoto = [r for r in ranking if r["region_code"] == 26][0]
    assert kyoto["dose_1"] is None and kyoto["pct_1"] is None
    assert all(r["as_of"] == D(2021, 4, 15) for r in ranking)


def test_missing_dose_is_zero_but_missing_region_is_null(spark, dim):
    doses = [d for d in DOSES if not (d[1] == "27" and d[2] == 3)]
    daily = daily_totals(vac.dose_facts(records_df(spark, doses)))
    pop = vac.population_table(population_df(spark), dim)
    got = {r["region_code"]: r for r in vac.coverage_ranking(daily, pop, dim, [1, 2, 3]).collect()}
    assert got[27]["dose_3"] == 0 and got[26]["dose_3"] is None


def test_zero_population_gives_null_coverage(spark, dim):
    pop = vac.population_table(population_df(spark, [("東京都", "計", 0)]), dim)
    daily = daily_totals(vac.dose_facts(records_df(spark)))
    got = {r["region_code"]: r for r in vac.coverage_ranking(daily, pop, dim, [1, 2, 3]).collect()}
    assert got[13]["pct_1"] is None and got[13]["dose_1"] == 400


def test_null_keys_and_reserved_codes_are_rejected(spark):
    doses = DOSES + [(None, "13", 1, 5), ("2021-04-12", None, 1, 5), ("2021-04-12", "0", 1, 5),
                     ("2021-04-12", "00", 1, 5), ("2021-04-12", "48", 1, 5), ("2021-04-12", "13", 0, 5),
                     ("2021-04-12", "13", None, 5), ("2021-04-12", "１３", 1, 5), ("2021-4-12", "13", 1, 5)]
    records = records_df(spark, doses)
    assert vac.dose_facts(records).count() == len(DOSES)
    reasons = sorted(r["reason"] for r in vac.quarantine(records).collect())
    assert reasons == ["bad_date", "bad_date", "bad_dose", "bad_dose",
                       "bad_region", "bad_region", "bad_region", "bad_region", "bad_region"]


def test_replayed_lines_count_once(spark):
    records = records_df(spark)
    replayed = records.unionByName(records.limit(3))
    assert vac.dose_facts(replayed).count() == len(DOSES)
    audit = vac.dose_file_audit(replayed).collect()[0]
    assert (audit["lines"], audit["replayed_rows"], audit["valid_lines"]) == (len(DOSES), 3, len(DOSES))


@pytest.mark.parametrize("x,want", [(2.5, 3), (2.4, 2), (-2.5, -2), (-3.0, -2), (0.0, 0), (None, None)])
def test_round_half_up(spark, x, want):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(X.round_half_up("x")).first()[0] == want


@pytest.mark.parametrize("d,want", [(1234, "↑ 1,234"), (-40, "↓ 40"), (0, "変化なし"), (None, None)])
def test_trend_label(spark, d, want):
    df = spark.createDataFrame([(d,)], "d long")
    assert df.select(X.trend_label("d")).first()[0] == want


def test_display_text(spark):
    df = spark.createDataFrame([(1234567, 42.25, 1.75, 124985745, D(2024, 4, 1))],
                               "n long, p double, q double, pop long, day date")
    row = df.select(X.with_separators("n"), X.percent_text("p"), X.percent_text("q"),
                    X.ten_thousands_text("pop"), X.long_date_text("day"), X.short_date_text("day")).first()
    assert tuple(row) == ("1,234,567", "42.2%", "1.8%", "12,498万", "2024-04-01", "24-04-01")


def _case_frame(spark, series: dict[str, list]):
    days = [D(2022, 1, 1) + dt.timedelta(days=i) for i in range(len(next(iter(series.values()))))]
    rows = [(day, key, v, D(2022, 2, 1)) for key, vals in series.items() for day, v in zip(days, vals)]
    return spark.createDataFrame(rows, "day date, region_key string, cases long, release date")


def test_case_summary_matches_hand_computation(spark):
    merged = _case_frame(spark, {
        "ALL": [115] * 7 + [115, 105, 95, 85, 75, 64, 61],
        "Hokkai": [10] * 7 + [20, 20, 20, 20, 20, 20, 24],
        "Tokyo": [100] * 7 + [90, 80, 70, 60, 50, 40, 30],
        "Osaka": [5] * 7 + [5, 5, 5, 5, 5, 4, 7],
    })
    got = {r["region_key"]: r for r in cs.case_summary(merged).collect()}
    want = {"ALL": (61, -3, 86, 115, -29, "↓ 3", "↓ 29"), "Hokkai": (24, 4, 21, 10, 11, "↑ 4", "↑ 11"),
            "Tokyo": (30, -10, 60, 100, -40, "↓ 10", "↓ 40"), "Osaka": (7, 3, 5, 5, 0, "↑ 3", "変化なし")}
    cols = ["cases", "day_change", "mean_7", "prior_mean_7", "week_change", "day_label", "week_label"]
    assert {k: tuple(r[c] for c in cols) for k, r in got.items()} == want
    trend = cs.case_trend_series(merged)
    last = trend.where(F.col("day") == D(2022, 1, 14)).collect()
    assert {r["region_key"]: tuple(r[c] for c in cols) for r in last} == want


@pytest.mark.parametrize("rows,want", [(1, (None, 1, None, None)), (7, (0, 1, None, None)),
                                       (10, (0, 1, 1, 0))])
def test_short_series_use_partial_frames(spark, rows, want):
    merged = _case_frame(spark, {"K": [1] * rows})
    r = cs.case_summary(merged).first()
    assert (r["day_change"], r["mean_7"], r["prior_mean_7"], r["week_change"]) == want


def test_blank_cell_is_skipped_by_means_and_nulls_the_change(spark):
    merged = _case_frame(spark, {"K": [10] * 12 + [None, 20]})
    r = cs.case_summary(merged).first()
    assert r["cases"] == 20 and r["day_change"] is None
    assert r["mean_7"] == 12  # (10 * 5 + 20) / 6 = 11.67
    assert r["day_label"] is None


@pytest.mark.parametrize("L,s,v,start,end", [(14, 7, 0, 0, 7), (14, 7, 50, 3, 10), (14, 7, 100, 7, 14),
                                             (1000, 365, 50, 317, 682), (300, 365, 100, 0, 300)])
def test_period_slice_bounds(spark, L, s, v, start, end):
    df = spark.range(L).select(F.date_add(F.lit(D(2020, 1, 1)), F.col("id").cast("int")).alias("day"),
                               F.lit("K").alias("region_key"), F.col("id").alias("cases"))
    rows = sorted(r["row_num"] for r in period_slice(df, ["region_key"], s, v).collect())
    assert rows == list(range(start, end))


def test_merge_keeps_latest_release_even_when_null(spark):
    releases = spark.createDataFrame(
        [("2023/3/30", 5, 1, "cases/daily_cases_20230331.csv"),
         ("2023-03-30", None, 2, "cases/daily_cases_20230401.csv"),
         ("2023-03-31", 7, 3, "cases/daily_cases_20230401.csv"),
         ("bad", 9, 9, "cases/daily_cases_20230401.csv")],
        "Date string, ALL long, Tokyo long, source_file string")
    keys = spark.createDataFrame([("ALL",), ("Tokyo",)], "region_key string")
    merged = {(r["day"], r["region_key"]): (r["cases"], r["release"])
              for r in cs.merge_releases(cs.release_cells(releases, keys)).collect()}
    assert merged[(D(2023, 3, 30), "ALL")] == (None, D(2023, 4, 1))
    assert merged[(D(2023, 3, 30), "Tokyo")] == (2, D(2023, 4, 1))
    assert len(merged) == 4
    revisions = cs.case_revisions(cs.release_cells(releases, keys)).collect()
    assert sorted((r["region_key"], r["old_cases"], r["new_cases"]) for r in revisions) == \
        [("ALL", 5, None), ("Tokyo", 1, 2)]


def _census_df(spark):
    # made-up areas: in band b male is m * (21 - b), female male + m, both their sum
    areas = [("-", "合計", "-", 10), ("13000", "東京都", "-", 6), ("13206", "東京都", "府中市", 2),
             ("34000", "広島県", "-", 4), ("34208", "広島県", "府中市", 1)]
    rows, n = [], 4
    for code, pref, muni, m in areas:
        male = [m * (21 - b) for b in range(21)]
        female = [x + m for x in male]
        both = [a + b for a, b in zip(male, female)]
        for sex, bands in (("計", both), ("男", male), ("女", female)):
            rows.append((n, code, pref, muni, sex, sum(bands), *bands))
            n += 1
    rows.append((n, None, "注：made-up footnote", None, None, None, *([None] * len(BAND_COLUMNS))))
    return spark.createDataFrame(rows, CENSUS_SHEET_SCHEMA)


def test_pyramid_of_a_prefecture_and_of_a_repeated_municipality(spark):
    long = ce.census_long(_census_df(spark))
    pref = ce.population_pyramid(long, "prefecture", "東京都").collect()
    assert len(pref) == 42
    band0 = [r for r in pref if r["scope"] == "local" and r["band_ord"] == 0][0]
    assert (band0["male"], band0["female"], band0["band"]) == (126, 132, "0歳～4歳")
    muni = ce.population_pyramid(long, "municipality", "府中市").collect()
    assert len(muni) == 63
    assert len(ce.population_pyramid(long, "prefecture", "東京").collect()) == 21
    labels = sorted({(r["band_ord"], r["band"]) for r in pref})
    assert labels[20] == (20, "100歳以上") and labels[19] == (19, "95歳～99歳")


def test_consistent_census_has_no_failed_checks_but_municipal_sums_do_not_add_up(spark):
    sheet = _census_df(spark)
    checks = ce.census_consistency_check(sheet, ce.census_long(sheet)).collect()
    kinds = {r["check"] for r in checks}
    assert "row_total" not in kinds and "sex_split" not in kinds
    assert "subtotal" in kinds  # the made-up municipalities do not sum to their region
    clashes = ce.municipality_name_clashes(sheet).collect()
    assert [(r["muni_name"], r["regions"], r["area_codes"]) for r in clashes] == \
        [("府中市", 2, ["13206", "34208"])]


def test_shares_add_up_to_one(spark):
    shares = ce.age_band_shares(ce.census_long(_census_df(spark)))
    sums = shares.groupBy("area_code", "sex").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
