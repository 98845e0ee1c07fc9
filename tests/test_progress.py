"""Degree progress, identity codes and report labels: hand-written rows, and SQL over the test tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lumbung.plans import identity, jobs, progress, repair, reports
from tests.compare import assert_same

QUERIES = {
    "outstanding": (progress.outstanding_required_courses_job, progress.OUTSTANDING_REQUIRED_COURSES_SQL),
    "credits": (progress.credit_progress_vs_plan_job, progress.CREDIT_PROGRESS_VS_PLAN_SQL),
    "codes": (identity.reissue_identity_codes_job, identity.REISSUE_IDENTITY_CODES_SQL),
    "schools": (repair.school_name_suggestions_job, repair.SCHOOL_NAME_SUGGESTIONS_SQL),
    "labels": (jobs.kpi_report_labels_job, reports.KPI_REPORT_LABELS_SQL),
}


@pytest.mark.parametrize("name", QUERIES)
def test_jobs_match_sql(spark, sf_small, name):
    job, sql = QUERIES[name]
    assert_same(job(spark, sf_small), sf_small, sql)


@pytest.fixture
def small_university(spark):
    """Two made-up students, four courses and six enrolments."""
    tables = {
        "mahasiswa": ([(1, 5, "Aktif"), (2, 5, " Lulus"), (3, 6, "Cuti ")], "id_mhs long, id_prodi long, status_mhs string"),
        "mata_kuliah": (
            [(10, 5, "Wajib", 1, 3), (11, 5, "wajib ", 2, 4), (12, 5, "Pilihan", 1, 2), (13, 5, "Wajib", 2, 2)],
            "id_mk long, id_prodi long, jenis_mk string, semester_ke int, sks int",
        ),
        "tahun_akademik": ([(1, 2020, 1), (2, 2020, 2), (3, 2019, 3)], "id_ta long, tahun_mulai int, semester int"),
        "krs": (
            [(1, 1, 10, 1, "Disetujui"), (2, 1, 10, 2, "Disetujui"), (3, 1, 11, 2, "Disetujui"), (4, 1, 13, 2, "Dibatalkan "),
             (5, 1, 11, 3, "Pending"), (6, 1, 99, 3, "Disetujui")],
            "id_krs long, id_mhs long, id_mk long, id_ta long, status_krs string",
        ),
        "nilai_mahasiswa": (
            [(1, 1, Decimal("1.0")), (2, 2, Decimal("4.0")), (3, 3, Decimal("0.0")), (3, 3, Decimal("0.0")), (4, 6, Decimal("3.0"))],
            "id_nilai long, id_krs long, bobot_nilai decimal(3,1)",
        ),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in tables.items()}


def test_outstanding_courses_include_those_never_taken(small_university):
    found = {tuple(r) for r in progress.outstanding_required_courses(small_university).collect()}
    assert found == {(1, 11, 2, 1, Decimal("0.0"), 1), (1, 13, 2, 0, None, 0)}


def test_a_repeated_course_counts_from_its_first_pass(small_university):
    found = sorted(tuple(r) for r in progress.credit_progress_vs_plan(small_university).collect())
    # The short term of the earlier year comes first, and its unknown course has three credits.
    assert found == [(1, 1, 3, 3, 3, 0), (1, 2, 1, 6, 9, 1), (1, 3, 2, 6, 9, 1)]


def test_a_rows_own_old_code_is_no_clash(spark):
    students = [(7, "A20050007", 2020, 5), (12345, "A20050008", 2020, 5), (8, "x", 2020, 5), (9, "A200512345", 2120, 123)]
    tables = {
        "mahasiswa": spark.createDataFrame(students, "id_mhs long, nim string, tahun_masuk int, id_prodi long"),
        "dosen": spark.createDataFrame([(4, "1000000005"), (5, "1")], "id_dosen long, nidn string"),
        "mata_kuliah": spark.createDataFrame([(1, "IF001", 1), (2, "IF001", 9)], "id_mk long, kode_mk string, id_prodi long"),
        "program_studi": spark.createDataFrame([(1, "IF")], "id_prodi long, kode_prodi string"),
    }
    found = {(r["jenis"], r["id_sumber"]): (r["kode_baru"], r["bentrok"]) for r in identity.reissue_identity_codes(tables).collect()}
    assert found == {
        ("mahasiswa", 7): ("A20050007", 0), ("mahasiswa", 12345): ("A200512345", 1), ("mahasiswa", 8): ("A20050008", 1),
        ("mahasiswa", 9): ("A201230009", 0), ("dosen", 4): ("1000000004", 0), ("dosen", 5): ("1000000005", 1),
        ("mata_kuliah", 1): ("IF001", 1), ("mata_kuliah", 2): (None, 0),
    }


def test_labels_round_half_up_and_zero_has_no_sign(spark):
    kpi1 = spark.createDataFrame([("Fisika", 2020, 31.2), ("Fisika", 2021, 31.3)], "nama_prodi string, tahun_akademik int, rasio_tepat_waktu_pct double")
    kpi2 = spark.createDataFrame([(2020, 3.0, 1.0, 4.0, 5), (2020, 3.001, 1.0, 4.0, 5)],
                                 "tahun_akademik int, rata_rata_ipk double, ipk_min double, ipk_max double, jumlah_mahasiswa long")
    kpi3 = spark.createDataFrame([(x, y, "Tinggi", 1) for x, y in ((1.0, 3.0), (2.0, 3.1), (3.0, 3.0))],
                                 "ump_juta double, rata_rata_ipk double, kategori_ekonomi string, jumlah_mahasiswa long")
    kpi4 = spark.createDataFrame([("TT", "Fisika", 2.345)], "akreditasi_sma string, nama_prodi string, rata_rata_ipk double")
    found = {tuple(r)[:3]: r["label"] for r in reports.kpi_report_labels(kpi1, kpi2, kpi3, kpi4).collect()}
    assert found[("kpi1_prodi", "Fisika", "")] == "31.3%" and found[("kpi1_tahun", "2020", "")] == "31.2%"
    assert found[("kpi2_tahun", "2020", "")] == "3.001" and found[("kpi2_rata_rata", "", "")] == "Rata-rata: 3.001"
    assert found[("kpi3_korelasi", "", "")] == "Korelasi r = 0.000"
    assert found[("kpi4_matriks", "Tidak Terakreditasi", "Fisika")] == "2.35" and len(found) == 9
