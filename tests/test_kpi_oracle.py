"""KPI and warehouse jobs against SQL over the same source tables."""

from __future__ import annotations

import pytest

from lumbung.plans import jobs, kpi
from lumbung.plans import warehouse as W
from tests.compare import assert_same

CASES = [
    (jobs.load_dim_waktu_job, W.LOAD_DIM_WAKTU_SQL),
    (jobs.load_dim_prodi_job, W.LOAD_DIM_PRODI_SQL),
    (jobs.load_dim_demografi_ekonomi_job, W.LOAD_DIM_DEMOGRAFI_EKONOMI_SQL),
    (jobs.load_dim_dosen_job, W.LOAD_DIM_DOSEN_SQL),
    (jobs.load_dim_mata_kuliah_job, W.LOAD_DIM_MATA_KULIAH_SQL),
    (jobs.load_dim_mahasiswa_job, W.LOAD_DIM_MAHASISWA_SQL),
    (jobs.load_fact_pendaftaran_job, W.LOAD_FACT_PENDAFTARAN_SQL),
    (jobs.load_fact_krs_job, W.LOAD_FACT_KRS_SQL),
    (jobs.load_fact_kelulusan_job, W.LOAD_FACT_KELULUSAN_SQL),
    (jobs.build_warehouse_job, W.BUILD_WAREHOUSE_SQL),
    (jobs.kpi_on_time_ratio_job, kpi.KPI_ON_TIME_RATIO_SQL),
    (jobs.kpi_gpa_trend_job, kpi.KPI_GPA_TREND_SQL),
    (jobs.kpi_wage_vs_gpa_job, kpi.KPI_WAGE_VS_GPA_SQL),
    (jobs.kpi_accreditation_vs_gpa_job, kpi.KPI_ACCREDITATION_VS_GPA_SQL),
    (jobs.programme_accreditation_vs_gpa_job, kpi.PROGRAMME_ACCREDITATION_VS_GPA_SQL),
    (jobs.top_programmes_on_time_job, kpi.TOP_PROGRAMMES_ON_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("scale", ["sf_small", "sf_mid"])
def test_approx_kpi_within_tolerance(spark, request, scale):
    sf = request.getfixturevalue(scale)
    wh = jobs.first_warehouse(spark, sf)
    exact = {(r[0], r[1], r[2]): r for r in kpi.kpi_on_time_ratio(wh).collect()}
    approx = {(r[0], r[1], r[2]): r for r in kpi.approx_kpi_on_time_ratio(wh).collect()}
    assert set(exact) == set(approx)

    def close(est, true):
        return abs(est - true) <= (2 if true < 40 else 0.05 * true)

    good = 0
    for key, e in exact.items():
        a = approx[key]
        assert 0 <= a["lulus_tepat_waktu"] <= a["total_mahasiswa_lulus"]
        ok = close(a["total_mahasiswa_lulus"], e["total_mahasiswa_lulus"]) and close(
            a["lulus_tepat_waktu"], e["lulus_tepat_waktu"])
        pct = abs(a["rasio_tepat_waktu_pct"] - e["rasio_tepat_waktu_pct"])
        ok = ok and (pct <= 5 or pct <= 0.1 * e["rasio_tepat_waktu_pct"])
        good += ok
    assert good >= 0.95 * len(exact)
