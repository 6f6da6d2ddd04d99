"""Incremental loads, coverage grid updates and all-or-nothing table publication."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_rows import data_folder
from regional_metrics.jobs import refresh
from regional_metrics.jobs.vaccination import VaccinationData
from regional_metrics.operators.rollups import daily_totals
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.incremental import CoverageGrid, DoseLoads
from regional_metrics.plans.store import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _same(a, b):
    cols = b.columns
    ca = a.select(*cols).groupBy(*cols).count()
    cb = b.groupBy(*cols).count()
    return ca.subtract(cb).count() == 0 and cb.subtract(ca).count() == 0


def _cut_points(records, k=3):
    """Three load times that split the records into successive batches."""
    loads = sorted(r[0] for r in records.select("loaded_at").distinct().collect())
    return [loads[len(loads) * i // (k + 1)] for i in range(1, k + 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_successive_loads_add_up_to_the_full_fact_table(spark, folder):
    data = VaccinationData(spark, data_folder(folder))
    records = data.records
    loads = DoseLoads(spark, _store(spark))
    cuts = _cut_points(records)
    parts, watermark = [], None
    for cut in cuts + [None]:
        arrived = records if cut is None else records.where(F.col("loaded_at") <= F.lit(cut))
        batch = loads.load(arrived, watermark)
        parts.append(batch)
        watermark = loads.watermark()
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    assert _same(union, data.facts)
    assert union.count() == data.facts.count()
    again = loads.load(records, cuts[-1])  # the last batch, loaded again
    assert again.count() == parts[-1].count()
    assert _same(loads.facts(), data.facts)
    behind = loads.load(records, cuts[0])  # every line after the first load, none stored twice
    assert _same(behind, data.facts.where(F.col("loaded_at") > F.lit(cuts[0])))
    assert _same(loads.facts(), data.facts) and loads.facts().count() == data.facts.count()


def test_coverage_grid_update_equals_full_recompute(spark):
    data = VaccinationData(spark, data_folder("sf0.001"))
    grid = CoverageGrid(spark, _store(spark))
    cut = _cut_points(data.records, 1)[0]
    grid.rebuild(data.records, data.population, cut)
    changed = grid.apply(data.records, data.population, cut)
    earliest = (vac.dose_facts(data.records).where(F.col("loaded_at") > F.lit(cut))
                .agg(F.min("day")).first()[0])
    full = data.series
    assert _same(changed, full.where(F.col("day") >= F.lit(earliest)))
    assert _same(grid.store.read("coverage_grid"), full)
    again = grid.apply(data.records, data.population, cut)
    assert _same(again, changed)


def test_failed_run_leaves_previous_tables(spark):
    store = _store(spark)
    first = spark.createDataFrame([(1,)], "x int")
    store.publish({"t": first})
    run = store.begin()
    run.write("t", spark.createDataFrame([(2,)], "x int"))
    # the run stops here without committing
    assert [r[0] for r in store.read("t").collect()] == [1]
    run.commit()
    assert [r[0] for r in store.read("t").collect()] == [2]


def test_refresh_job_writes_consistent_tables(spark):
    folder = data_folder("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ranking = refresh.refresh_vaccination_views(spark, folder, store_root=root)
    data = VaccinationData(spark, folder)
    assert _same(ranking, data.ranking())
    store = TableStore(spark, root)
    assert _same(store.read("dose_facts"), data.facts)
    assert _same(store.read("coverage_grid"), data.series)
    assert _same(store.read("dose_quarantine"), vac.quarantine(data.records))
    again = refresh.refresh_vaccination_views(spark, folder, store_root=root)
    assert _same(again, ranking)
    totals = daily_totals(store.read("dose_facts"))
    assert _same(totals, data.daily)
