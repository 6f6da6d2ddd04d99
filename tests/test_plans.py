"""Physical plan checks: reports stay inside the JVM, scans read only the
columns they need, and fact-sized data is shuffled once for de-duplication."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from table_rows import data_folder
from regional_metrics.jobs import cases, vaccination
from regional_metrics.plans import vaccination as vac
from regional_metrics.sources.tables import Inputs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_totals_scan_reads_only_needed_columns(spark):
    records = Inputs(spark, data_folder("sf0.001")).dose_records
    text = plan_text(vac.fact_counts(records))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas, text
    cols = {c.split(":")[0] for c in schemas[0].split(",")}
    assert cols == {"date", "prefecture", "status", "count", "source_file", "line_no"}


def test_line_dedupe_is_one_exchange_without_a_sort(spark):
    records = Inputs(spark, data_folder("sf0.001")).dose_records
    text = plan_text(vac.dose_facts(records))
    exchanges = re.findall(r"Exchange\n.*\nArguments: hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 1, text
    assert "source_file" in exchanges[0] and "line_no" in exchanges[0]
    assert "SortAggregate" not in text and "Sort\n" not in text


@pytest.mark.parametrize("lines", [vac.dose_facts, vac.fact_counts, vac.dose_file_audit])
def test_no_copies_are_sought_before_lines_are_dealt_out(spark, lines):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        lines(Inputs(spark, data_folder("sf0.001")).dose_records).explain()
    before = out.getvalue().split("hashpartitioning(source_file")[-1]
    assert "Scan parquet" in before.replace("FileScan", "Scan") and "Aggregate" not in before


@pytest.mark.parametrize("lines", [vac.dose_facts, vac.fact_counts])
def test_more_lines_are_dealt_out_to_more_tasks(spark, monkeypatch, lines):
    records = Inputs(spark, data_folder("sf0.001")).dose_records
    monkeypatch.setattr(vac, "PARTITION_LINES", records.count() // 40, raising=False)
    tasks = lines(records).groupBy(F.spark_partition_id()).count().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_lines_for_totals_are_not_held_in_memory_while_they_are_dealt_out(spark, monkeypatch):
    records = Inputs(spark, data_folder("sf0.001")).dose_records
    expected = vac.fact_counts(records).agg(F.count("*"), F.sum("n")).first()
    monkeypatch.setattr(vac, "PARTITION_LINES", records.count() // 400)
    lines = vac.fact_counts(records)
    assert lines.rdd.getNumPartitions() == 200  # with more, Spark sorts all rows of a task first
    assert lines.agg(F.count("*"), F.sum("n")).first() == expected
    monkeypatch.setattr(vac, "SORTED_LINES", records.count() // 300)
    assert vac.fact_counts(records).rdd.getNumPartitions() >= 300  # more lines than so many tasks can sort


def test_whole_lines_are_not_held_in_memory_while_they_are_dealt_out(spark, monkeypatch):
    records = Inputs(spark, data_folder("sf0.001")).dose_records
    expected = vac.dose_facts(records).agg(F.count("*"), F.sum("n")).first()
    monkeypatch.setattr(vac, "PARTITION_LINES", records.count() // 400)
    facts = vac.dose_facts(records)
    assert facts.rdd.getNumPartitions() == 200  # with more, Spark sorts all rows of a task first
    assert facts.agg(F.count("*"), F.sum("n")).first() == expected


def test_contents_are_dealt_out_to_as_many_tasks_as_asked_for(spark):
    facts = vac.dose_facts(Inputs(spark, data_folder("sf0.001")).dose_records)
    assert vac.redelivered_records(facts, 40).rdd.getNumPartitions() == 40


def test_case_merge_is_one_hash_aggregation(spark):
    text = plan_text(cases.CaseData(spark, data_folder("sf0.001")).merged())
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "partial_max" in text


def test_running_total_reuses_the_grid_partitioning(spark):
    df = vaccination.coverage_series(spark, data_folder("sf0.001"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    lines = out.getvalue().splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    first_exchange = next(line for line in lines[window + 1:] if "Exchange" in line)
    assert "hashpartitioning(region_code" in first_exchange and "REPARTITION_BY_COL" in first_exchange
