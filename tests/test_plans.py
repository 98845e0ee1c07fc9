"""Plan checks: fact-sized jobs stay on the JVM, never gather all rows in one partition, and
read only the columns they use; results do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime as dt

import pytest

from lumbung.plans import grades, jobs, kpi
from lumbung.sources.tables import SourceTables
from tests.compare import normalise


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_reads_only_needed_fact_columns(spark, sf_small):
    plan = _plan(kpi.kpi_on_time_ratio(jobs.first_warehouse(spark, sf_small)))
    fact_scans = [line for line in plan.split("\n") if "FileScan" in line and "lulus_flag" in line]
    assert fact_scans
    for line in fact_scans:
        columns = line[line.index("["):line.index("]")]
        assert "nilai_huruf" not in columns and "ipk_kumulatif" not in columns and "tgl_load" not in columns


def test_filters_reach_the_scan(spark, sf_small):
    plan = _plan(kpi.kpi_gpa_trend(jobs.first_warehouse(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(ipk_kumulatif)" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    from lumbung.plans import warehouse as W

    src = SourceTables(spark, sf_small)
    shuffled = {name: src[name].repartition(7) for name in src}
    dims = jobs.first_warehouse(spark, sf_small)
    run = dt.datetime(2026, 1, 1)
    a = W.fact_kelulusan(src["nilai_mahasiswa"], src["krs"], src["mahasiswa"], src["mata_kuliah"], dims, run)
    b = W.fact_kelulusan(shuffled["nilai_mahasiswa"], shuffled["krs"], shuffled["mahasiswa"], shuffled["mata_kuliah"],
                         dims, run)
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])
    first = W.load_dim_mahasiswa(None, shuffled["mahasiswa"], shuffled["akreditasi_sma"], dims["dim_prodi"], dt.date(2026, 1, 1))
    assert normalise([tuple(r) for r in first.table.collect()]) == normalise([tuple(r) for r in dims["dim_mahasiswa"].collect()])
    samples = [grades.sample_grades_per_programme(s) for s in (src, shuffled)]
    assert normalise([tuple(r) for r in samples[0].collect()]) == normalise([tuple(r) for r in samples[1].collect()])


def test_grades_are_moved_once_to_meet_their_enrolments(spark):
    grades_read = spark.createDataFrame([(1, 10, "A "), (1, 10, "A "), (2, 10, "B "), (3, 11, None)], "id_nilai long, id_krs long, nilai_huruf string")
    krs = spark.createDataFrame([(10, 5), (11, 6)], "id_krs long, id_mhs long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = grades.grade_rows(grades_read, krs, ("id_mhs",))
        assert sorted((r["id_nilai"], r["id_mhs"]) for r in rows.collect()) == [(1, 5), (2, 5), (3, 6)]
        # One shuffle for the grades and one for the enrolments.
        assert _plan(grades.grade_rows(grades_read, krs, ("id_mhs",))).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
