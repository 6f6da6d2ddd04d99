"""Extracts per region, withdrawn files and numbered lines, on the stored tables and on files made up for these tests."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regional_metrics.jobs import refresh
from regional_metrics.jobs.cases import case_trend_series
from regional_metrics.plans import vaccination as vac
from regional_metrics.plans.store import TableStore
from regional_metrics.sources.tables import Inputs
from table_rows import data_folder


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_withdrawn_files_stay_out(spark, tmp_path, monkeypatch):
    folder, root = data_folder("odd"), str(tmp_path)
    records = Inputs(spark, folder).dose_records
    refresh.refresh_vaccination_views(spark, folder, root)
    store = TableStore(spark, root)
    tables = ("dose_facts", "dose_quarantine", "coverage_grid", "coverage_ranking")
    before = {name: rows_of(store.read(name)) for name in tables}
    file = records.groupBy("source_file").agg(F.countDistinct("line_no").alias("n")).orderBy(F.desc("n"), "source_file").first()[0]

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(vac, "coverage_ranking", lambda *args: (_ for _ in ()).throw(RuntimeError("lost")))
        refresh.retract_dose_files(spark, folder, store_root=root)
    assert {name: rows_of(store.read(name)) for name in tables} == before

    changed = refresh.retract_dose_files(spark, folder, store_root=root).collect()
    facts = vac.dose_facts(records).collect()
    want_before, want_after, touched = Counter(), Counter(), set()
    for r in facts:
        for code in (r["region_code"], 0):
            key = r["day"], code, r["dose"]
            want_before[key] += r["n"]
            if r["source_file"] == file:
                touched.add(key)
            else:
                want_after[key] += r["n"]
    assert {tuple(r) for r in changed} == {(*key, want_before[key], want_after[key]) for key in touched} and len(changed) == len(touched)

    rest, other = records.where(F.col("source_file") != file), TableStore(spark, root + "/other")
    run = other.begin()
    refresh._write_vaccination_views(run, Inputs(spark, folder), vac.dose_facts(rest), vac.quarantine(rest))
    run.commit()
    want = {name: rows_of(other.read(name)) for name in tables}
    assert {name: rows_of(store.read(name)) for name in tables} == want != before
    refresh.refresh_vaccination_views(spark, folder, root)
    assert {name: rows_of(store.read(name)) for name in tables} == want
