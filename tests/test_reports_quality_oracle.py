"""Reports and data-quality jobs against SQL over the same source tables."""

from __future__ import annotations

import pytest

from lumbung.plans import jobs, kpi, quality, reports
from tests.compare import assert_same

CASES = [
    (jobs.report_on_time_by_programme_job, reports.REPORT_ON_TIME_BY_PROGRAMME_SQL, 6),
    (jobs.report_on_time_by_year_job, reports.REPORT_ON_TIME_BY_YEAR_SQL, 6),
    (jobs.report_gpa_by_year_job, reports.REPORT_GPA_BY_YEAR_SQL, 6),
    (jobs.report_wage_gpa_fit_job, reports.REPORT_WAGE_GPA_FIT_SQL, 5),
    (jobs.report_gpa_by_wage_band_job, reports.REPORT_GPA_BY_WAGE_BAND_SQL, 6),
    (jobs.report_gpa_by_accreditation_job, reports.REPORT_GPA_BY_ACCREDITATION_SQL, 6),
    (jobs.report_gpa_matrix_job, reports.REPORT_GPA_MATRIX_SQL, 6),
    (quality.table_row_counts_job, quality.TABLE_ROW_COUNTS_SQL, 6),
    (quality.constraint_violation_report_job, quality.CONSTRAINT_VIOLATION_REPORT_SQL, 6),
    (quality.unmatched_key_report_job, quality.UNMATCHED_KEY_REPORT_SQL, 6),
]


@pytest.mark.parametrize("job,sql,places", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql, places):
    assert_same(job(spark, sf_small), sf_small, sql, places=places)


def test_kpi_exports_files_and_counts(spark, sf_small, scratch):
    import csv
    import glob
    import os

    from lumbung.plans import jobs as J
    from lumbung.sources.tables import STAGE_SOURCE_EXTRACTS_SQL, stage_source_extracts_job

    assert_same(J.run_kpi_exports_job(spark, sf_small), sf_small, kpi.RUN_KPI_EXPORTS_SQL)
    out = os.path.join(scratch, "exports")
    kpi.run_kpi_exports(spark, J.first_warehouse(spark, sf_small), out)
    kpi1 = [p for p in glob.glob(os.path.join(out, "kpi1_rasio_kelulusan", "*.csv"))]
    assert len(kpi1) == 1
    with open(kpi1[0], encoding="utf-8") as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["nama_prodi", "jenjang", "tahun_akademik", "total_mahasiswa_lulus", "lulus_tepat_waktu",
                       "rasio_tepat_waktu_pct"]
    keys = [(int(r[2]), -float(r[5]), r[0], r[1]) for r in rows[1:]]
    assert keys == sorted(keys)
    assert_same(stage_source_extracts_job(spark, sf_small), sf_small, STAGE_SOURCE_EXTRACTS_SQL)


def test_pivoted_matrix_has_one_column_per_programme(spark, sf_small):
    long = jobs.report_gpa_matrix_job(spark, sf_small).collect()
    wide = reports.report_gpa_matrix_pivot(jobs.kpi_accreditation_vs_gpa_job(spark, sf_small)).collect()
    assert [r["akreditasi_sma"] for r in wide] == ["A", "B", "C", "TT"]
    for cell in long:
        value = wide[cell["urutan"] - 1][cell["nama_prodi"]]
        assert (value is None and cell["rata_rata_ipk"] is None) or abs(value - cell["rata_rata_ipk"]) < 1e-9
