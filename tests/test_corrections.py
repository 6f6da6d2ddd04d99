"""Small inputs, made up for these tests, on which parsing, matching and incremental loads must hold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from regional_metrics.functions.expressions import parse_day, parse_region_code
from regional_metrics.plans import cases as cs
from regional_metrics.plans import census as ce
from regional_metrics.plans.incremental import CoverageGrid, DoseLoads
from regional_metrics.plans.store import TableStore
from regional_metrics.session import new_folder, shared_folder
from regional_metrics.sources.tables import DOSE_RECORDS_SCHEMA
from regional_metrics.streaming.doses import DoseStream
from regional_metrics.streaming.sink import SnapshotSink

POPULATION = "region_code int, official_name string, population long"


def dose_lines(spark, file, month, lines=range(1, 6)):
    row = {"date": "2021-05-01", "prefecture": "07", "gender": "F", "age": "-64", "medical_worker": False, "status": 1,
           "count": 10, "source_file": file, "loaded_at": dt.datetime(2021, month, 1)}
    names = DOSE_RECORDS_SCHEMA.names
    return spark.createDataFrame([tuple((row | {"line_no": n})[x] for x in names) for n in lines], DOSE_RECORDS_SCHEMA)


def test_codes_and_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("7", "2021-05-01"), ("7\n", "2021-05-01\n"), ("07", "2021/5/1\n")], "c string, d string")
    rows = df.select(parse_region_code("c"), parse_day("d")).collect()
    assert [tuple(r) for r in rows] == [(7, dt.date(2021, 5, 1)), (None, None), (7, None)]


def test_release_without_a_day_in_its_name(spark):
    df = spark.createDataFrame([("cases/daily.csv",), ("cases/x_20230501.csv",), ("x_20231399.csv",)], "source_file string")
    assert [r[0] for r in df.select(cs.release_date()).collect()] == [None, dt.date(2023, 5, 1), None]


def test_areas_without_a_code_stay_apart(spark):
    rows = [(None, "municipality", "P", m, sex, 0, "0", n) for m, k in (("a", 1), ("b", 10)) for sex, n in (("男", k), ("女", 2 * k), ("計", 3 * k))]
    long = spark.createDataFrame(rows, "area_code string, level string, pref_name string, muni_name string, sex string, band_ord int, band string, people long")
    found = ce.pyramid_all_areas(long).select("muni_name", "male", "female", "both_sexes").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 2, 3), ("b", 10, 20, 30)]


def test_stream_counts_lines_once_in_any_order(spark):
    root = new_folder(spark, "stream-test")
    population = spark.createDataFrame([(7, "P", 1000)], POPULATION)
    stream = DoseStream(spark, f"{root}/in", TableStore(spark, f"{root}/store"), population, files_per_trigger=1)
    dose_lines(spark, "late", 9).write.parquet(f"{root}/in/0")
    dose_lines(spark, "early", 5).write.parquet(f"{root}/in/1")
    stream.run()
    dose_lines(spark, "early", 5, range(3, 8)).write.parquet(f"{root}/in/2")
    stream.run()
    assert stream.totals().agg(F.sum("n")).first()[0] == 10 * (5 + 7)


def test_loads_store_each_line_once_for_any_watermark(spark):
    loads = DoseLoads(spark, TableStore(spark, new_folder(spark, "loads-test")))
    first, second = dose_lines(spark, "a", 5), dose_lines(spark, "b", 6)
    assert loads.load(first).count() == 5
    assert loads.load(first.union(second), dt.datetime(2021, 7, 1)).count() == 0  # ahead of the store
    assert loads.facts().count() == 10
    assert loads.load(first.union(second)).count() == 10  # behind it
    assert loads.load(first.union(second), dt.datetime(2021, 5, 15)).count() == 5
    assert loads.facts().count() == 10


def test_a_grid_starts_from_a_single_load(spark):
    grid = CoverageGrid(spark, TableStore(spark, new_folder(spark, "grid-test")))
    lines, population = dose_lines(spark, "a", 5), spark.createDataFrame([(7, "P", 1000)], POPULATION)
    grid.rebuild(lines, population, None)
    changed = grid.apply(lines, population, None)
    assert changed.where("region_code = 7").select("cum_n").first()[0] == 50


def test_the_shared_folder_is_the_configured_one(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_rows_of_undated_releases_are_rejected(spark):
    rows = [("cases_20230501.csv", "2023/5/1"), ("cases_20230501.csv", "no day"), ("cases.csv", "2023/5/1")]
    releases = spark.createDataFrame(rows, [cs.CASE_FILE_COLUMN, cs.CASE_DAY_COLUMN])
    assert sorted(map(tuple, cs.rejected_rows(releases).collect())) == sorted(rows[1:])


def test_large_batches_are_not_cached(spark, tmp_path):
    cached = []
    SnapshotSink(spark, TableStore(spark, str(tmp_path)), [], lambda batch, *_: cached.append(batch.storageLevel.useMemory), keep=False)(spark.range(3), 0)
    assert cached == [False]
