"""Runnable jobs: each takes a session and the folder of source extracts.

Warehouse-based jobs share one first build of the warehouse per source folder
and ``as_of``, published under the session's shared folder; a second job over
the same sources reads the published tables instead of rebuilding them.
The load timestamp of these jobs is pinned to ``as_of`` at midnight so that
their output is reproducible.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from lumbung.plans import kpi, reports
from lumbung.plans import warehouse as W
from lumbung.sources.schemas import WAREHOUSE_SCHEMAS
from lumbung.sources.sql_dump import restore_tables
from lumbung.sources.store import TableStore, source_fingerprint, work_dir
from lumbung.sources.tables import SourceTables


DIMENSIONS = [name for name in W.WAREHOUSE_TABLES if name.startswith("dim_")]

# Jobs of one process that share a first build wait for each other instead of
# writing the same table versions twice.
_BUILD_LOCK = threading.Lock()


def pinned_run_ts(as_of: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_of, dt.time())


def first_warehouse(
    spark: SparkSession, source_dir: str, as_of: dt.date = W.DEFAULT_AS_OF, tables=None
) -> W.Warehouse:
    """The warehouse of a first build from ``source_dir`` at ``as_of``, built once and reused.

    With ``tables`` only those tables (and what they depend on) are loaded, so
    a job never fails on a source it does not read.
    """
    root = f"{work_dir(spark, 'warehouse', source_dir)}/{as_of.isoformat()}"
    store = TableStore(spark, root)
    tag = W.run_tag(as_of, source_fingerprint(spark, source_dir))
    needed = W.with_dependencies(tables if tables is not None else W.WAREHOUSE_TABLES)
    with _BUILD_LOCK:
        if not all(store.latest_tag(name) == tag for name in needed):
            W.build_warehouse(spark, SourceTables(spark, source_dir), store, as_of, pinned_run_ts(as_of), tag, needed)
    return W.Warehouse(store)


# ------------------------------------------------------------ warehouse loads


def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build (or resume) the warehouse from the sources; one row count per table."""
    return W.warehouse_row_counts(spark, first_warehouse(spark, source_dir))


def load_dim_waktu_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_waktu"])["dim_waktu"]


def load_dim_prodi_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_prodi"])["dim_prodi"]


def load_dim_demografi_ekonomi_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_demografi_ekonomi"])["dim_demografi_ekonomi"]


def load_dim_dosen_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_dosen"])["dim_dosen"]


def load_dim_mata_kuliah_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_mata_kuliah"])["dim_mata_kuliah"]


def load_dim_mahasiswa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["dim_mahasiswa"])["dim_mahasiswa"]


def load_fact_pendaftaran_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["fact_pendaftaran"])["fact_pendaftaran"]


def load_fact_krs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["fact_krs"])["fact_krs"]


def load_fact_kelulusan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return first_warehouse(spark, source_dir, tables=["fact_kelulusan"])["fact_kelulusan"]


# ------------------------------------------------------------ KPIs and reports


def grade_warehouse(spark: SparkSession, source_dir: str) -> W.Warehouse:
    """The grade fact and its dimensions, which is all that the KPIs read."""
    return first_warehouse(spark, source_dir, tables=["fact_kelulusan"])


def _exported(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The KPI called ``name``, also written as an ordered CSV file with a header into a fresh folder."""
    folder = f"{work_dir(spark, 'kpi-files', source_dir)}/{uuid.uuid4().hex}"
    return kpi.export_kpi(grade_warehouse(spark, source_dir), name, folder)


def kpi_on_time_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exported(spark, source_dir, "kpi1_rasio_kelulusan")


def kpi_gpa_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exported(spark, source_dir, "kpi2_tren_ipk")


def kpi_wage_vs_gpa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exported(spark, source_dir, "kpi3_korelasi_ump_ipk")


def kpi_accreditation_vs_gpa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _exported(spark, source_dir, "kpi4_korelasi_akreditasi_ipk")


def kpis_from_dump(spark: SparkSession, dump: str, folder: str) -> DataFrame:
    """Restore the warehouse in ``folder`` from the dump's INSERT lines and return the measures of the four KPIs.

    Unreadable INSERT lines go to the table ``baris_rusak`` with their line
    numbers, and every KPI is also written as a CSV file.
    """
    store = TableStore(spark, f"{folder.rstrip('/')}/warehouse")
    store.publish("baris_rusak", restore_tables(spark, dump, WAREHOUSE_SCHEMAS, store))
    wh = W.Warehouse(store)
    return kpi.kpi_measures({name: kpi.export_kpi(wh, name, f"{folder.rstrip('/')}/kpi") for name in kpi.KPI_FILES})


def approx_kpi_on_time_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.approx_kpi_on_time_ratio(grade_warehouse(spark, source_dir))


def top_programmes_on_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.top_programmes_on_time(kpi.kpi_on_time_ratio(grade_warehouse(spark, source_dir)))


def programme_accreditation_vs_gpa_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi.programme_accreditation_vs_gpa(grade_warehouse(spark, source_dir))


def run_kpi_exports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the four KPI CSV files into a fresh folder and report the row counts."""
    out_dir = f"{work_dir(spark, 'kpi-exports', source_dir)}/{uuid.uuid4().hex}"
    return kpi.run_kpi_exports(spark, first_warehouse(spark, source_dir), out_dir)


def report_on_time_by_programme_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_on_time_by_programme(kpi.kpi_on_time_ratio(grade_warehouse(spark, source_dir)))


def report_on_time_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_on_time_by_year(kpi.kpi_on_time_ratio(grade_warehouse(spark, source_dir)))


def report_gpa_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_gpa_by_year(kpi.kpi_gpa_trend(grade_warehouse(spark, source_dir)))


def report_wage_gpa_fit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_wage_gpa_fit(kpi.kpi_wage_vs_gpa(grade_warehouse(spark, source_dir)))


def report_gpa_by_wage_band_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_gpa_by_wage_band(kpi.kpi_wage_vs_gpa(grade_warehouse(spark, source_dir)))


def report_gpa_by_accreditation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_gpa_by_accreditation(kpi.kpi_accreditation_vs_gpa(grade_warehouse(spark, source_dir)))


def report_gpa_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.report_gpa_matrix(kpi.kpi_accreditation_vs_gpa(grade_warehouse(spark, source_dir)))


def kpi_report_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = f"{work_dir(spark, 'kpi-files', source_dir)}/{uuid.uuid4().hex}"
    wh = grade_warehouse(spark, source_dir)
    return reports.kpi_report_labels(*(kpi.export_kpi(wh, name, folder) for name in kpi.KPI_FILES))
