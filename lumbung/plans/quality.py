"""Data-quality reports on the source extracts and on key resolution in the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions.rounding import guarded_percent, guarded_percent_sql
from lumbung.operators.quality import Rule, check_constraints, table_row_counts
from lumbung.plans import jobs
from lumbung.plans import warehouse as W
from lumbung.sources.schemas import ALL_SOURCE_TABLES, OPERATIONAL_TABLES
from lumbung.sources.store import TableStore, work_dir
from lumbung.sources.tables import SourceTables


def _pk(t, c):
    return Rule(t, "primary_key", c)


def _uq(t, c):
    return Rule(t, "unique", c)


def _nn(t, *cs):
    return [Rule(t, "not_null", c) for c in cs]


def _fk(t, c, rt, rc):
    return Rule(t, "foreign_key", c, rt, rc)


# The operational schema's declared constraints: primary keys, unique columns,
# NOT NULL columns and foreign keys.  Nullable columns carry no rule.
SOURCE_RULES = [
    _pk("provinsi", "kode_provinsi"), *_nn("provinsi", "nama_provinsi"),
    _pk("fakultas", "id_fakultas"), _uq("fakultas", "kode_fakultas"), *_nn("fakultas", "nama_fakultas"),
    _pk("program_studi", "id_prodi"), _uq("program_studi", "kode_prodi"),
    *_nn("program_studi", "nama_prodi", "jenjang", "akreditasi_prodi"),
    _fk("program_studi", "id_fakultas", "fakultas", "id_fakultas"),
    _pk("tahun_akademik", "id_ta"), _uq("tahun_akademik", "kode_ta"), *_nn("tahun_akademik", "tahun_mulai", "semester"),
    _pk("dosen", "id_dosen"), _uq("dosen", "nidn"), *_nn("dosen", "nama_dosen", "status_aktif"),
    _fk("dosen", "id_prodi", "program_studi", "id_prodi"),
    _pk("mata_kuliah", "id_mk"), _uq("mata_kuliah", "kode_mk"), *_nn("mata_kuliah", "nama_mk", "sks", "semester_ke", "jenis_mk"),
    _fk("mata_kuliah", "id_prodi", "program_studi", "id_prodi"),
    _pk("mahasiswa", "id_mhs"), _uq("mahasiswa", "nim"),
    *_nn("mahasiswa", "nama_mhs", "jenis_kelamin", "tahun_masuk", "status_mhs"),
    _fk("mahasiswa", "kode_provinsi_asal", "provinsi", "kode_provinsi"),
    _fk("mahasiswa", "id_prodi", "program_studi", "id_prodi"),
    _pk("pendaftaran", "id_pendaftaran"), *_nn("pendaftaran", "jalur_masuk", "tanggal_daftar", "status_diterima"),
    _fk("pendaftaran", "id_mhs", "mahasiswa", "id_mhs"), _fk("pendaftaran", "id_ta", "tahun_akademik", "id_ta"),
    _pk("krs", "id_krs"), *_nn("krs", "tanggal_krs", "status_krs"),
    _fk("krs", "id_mhs", "mahasiswa", "id_mhs"), _fk("krs", "id_mk", "mata_kuliah", "id_mk"),
    _fk("krs", "id_ta", "tahun_akademik", "id_ta"), _fk("krs", "id_dosen", "dosen", "id_dosen"),
    _pk("nilai_mahasiswa", "id_nilai"), *_nn("nilai_mahasiswa", "tgl_input"),
    _fk("nilai_mahasiswa", "id_krs", "krs", "id_krs"),
]

# Keys each fact resolves, in column order.
FACT_KEYS = {
    "fact_pendaftaran": ["sk_waktu", "sk_mahasiswa", "sk_prodi", "sk_demografi"],
    "fact_krs": ["sk_waktu", "sk_mahasiswa", "sk_mk", "sk_dosen", "sk_prodi"],
    "fact_kelulusan": ["sk_waktu", "sk_mahasiswa", "sk_mk", "sk_dosen", "sk_prodi", "sk_demografi"],
}


def constraint_violation_report(src) -> DataFrame:
    return check_constraints(src, SOURCE_RULES)


def unmatched_key_report(spark: SparkSession, src, dims) -> DataFrame:
    """Per fact and key: rows whose natural key found no dimension member (and took key 1)."""
    run_ts = jobs.pinned_run_ts(W.DEFAULT_AS_OF)
    tracked = {
        "fact_pendaftaran": W.fact_pendaftaran(src["pendaftaran"], src["mahasiswa"], dims, run_ts, track_misses=True),
        "fact_krs": W.fact_krs(src["krs"], src["mata_kuliah"], dims, run_ts, track_misses=True),
        "fact_kelulusan": W.fact_kelulusan(
            src["nilai_mahasiswa"], src["krs"], src["mahasiswa"], src["mata_kuliah"], dims, run_ts, track_misses=True
        ),
    }
    parts = []
    for fact, keys in FACT_KEYS.items():
        df = tracked[fact]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(1 - F.col(f"_hit_{k}")).alias(k) for k in keys])
        pairs = ", ".join(f"'{k}', `{k}`" for k in keys)
        long = agg.selectExpr("_rows", f"stack({len(keys)}, {pairs}) as (kunci, tidak_cocok)")
        parts.append(long.select(
            F.lit(fact).alias("fakta"), "kunci",
            F.coalesce(F.col("tidak_cocok"), F.lit(0)).cast("bigint").alias("tidak_cocok"),
            F.col("_rows").cast("bigint").alias("jumlah_baris"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("persen", guarded_percent(F.col("tidak_cocok"), F.col("jumlah_baris")))


# ---------------------------------------------------------------- jobs


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(SourceTables(spark, source_dir), ALL_SOURCE_TABLES)


def constraint_violation_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the extracts and write the violation report; return it."""
    report = constraint_violation_report(SourceTables(spark, source_dir, OPERATIONAL_TABLES))
    store = TableStore(spark, work_dir(spark, "constraint-report", source_dir))
    store.publish("pelanggaran_constraint", report)
    return store.read("pelanggaran_constraint")


def unmatched_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = jobs.first_warehouse(spark, source_dir, tables=jobs.DIMENSIONS)
    return unmatched_key_report(spark, SourceTables(spark, source_dir), wh)


# ---------------------------------------------------------------- reference SQL

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in sorted(ALL_SOURCE_TABLES)
) + " ORDER BY table_name"


def _rule_sql(rule: Rule) -> str:
    head = f"'{rule.table}' AS table_name, '{rule.kind}' AS aturan, '{rule.column}' AS kolom"
    if rule.kind == "not_null":
        return f"SELECT {head}, CAST(NULL AS VARCHAR) AS referensi, CAST(count(*) FILTER (WHERE {rule.column} IS NULL) AS BIGINT) AS pelanggaran FROM {rule.table}"
    if rule.kind in ("primary_key", "unique"):
        return (f"SELECT {head}, CAST(NULL AS VARCHAR) AS referensi, CAST(coalesce(sum(n) FILTER (WHERE v IS NULL OR n > 1), 0) AS BIGINT) "
                f"AS pelanggaran FROM (SELECT {rule.column} AS v, count(*) AS n FROM {rule.table} GROUP BY 1)")
    return (f"SELECT {head}, '{rule.reference}' AS referensi, CAST(count(*) AS BIGINT) AS pelanggaran FROM {rule.table} t "
            f"WHERE t.{rule.column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {rule.ref_table} r "
            f"WHERE CAST(r.{rule.ref_column} AS VARCHAR) = CAST(t.{rule.column} AS VARCHAR))")


CONSTRAINT_VIOLATION_REPORT_SQL = "\nUNION ALL\n".join(_rule_sql(r) for r in SOURCE_RULES)

_MISS_SQL = f"""
WITH {W.FIRST_LOAD_WAREHOUSE_CTES},
kp AS (SELECT p.*, m.id_prodi AS mhs_prodi, m.kode_provinsi_asal FROM pendaftaran p JOIN mahasiswa m USING (id_mhs)),
miss_p AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_waktu w WHERE w.id_ta_sumber = kp.id_ta)) AS sk_waktu,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mahasiswa d WHERE d.id_mhs_sumber = kp.id_mhs)) AS sk_mahasiswa,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_prodi d WHERE d.id_prodi_sumber = kp.mhs_prodi)) AS sk_prodi,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_demografi_ekonomi d WHERE d.kode_provinsi = kp.kode_provinsi_asal)) AS sk_demografi
  FROM kp),
miss_k AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_waktu w WHERE w.id_ta_sumber = k.id_ta)) AS sk_waktu,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mahasiswa d WHERE d.id_mhs_sumber = k.id_mhs)) AS sk_mahasiswa,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mata_kuliah d WHERE d.id_mk_sumber = k.id_mk)) AS sk_mk,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_dosen d WHERE d.id_dosen_sumber = k.id_dosen)) AS sk_dosen
  FROM krs k),
gk AS (SELECT k.*, m.kode_provinsi_asal FROM (SELECT DISTINCT * FROM nilai_mahasiswa) g JOIN krs k USING (id_krs)
       LEFT JOIN mahasiswa m ON m.id_mhs = k.id_mhs),
miss_g AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_waktu w WHERE w.id_ta_sumber = gk.id_ta)) AS sk_waktu,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mahasiswa d WHERE d.id_mhs_sumber = gk.id_mhs)) AS sk_mahasiswa,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_mata_kuliah d WHERE d.id_mk_sumber = gk.id_mk)) AS sk_mk,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_dosen d WHERE d.id_dosen_sumber = gk.id_dosen)) AS sk_dosen,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_demografi_ekonomi d WHERE d.kode_provinsi = gk.kode_provinsi_asal)) AS sk_demografi
  FROM gk),
long AS (
  SELECT 'fact_pendaftaran' AS fakta, 'sk_waktu' AS kunci, sk_waktu AS m, n FROM miss_p
  UNION ALL SELECT 'fact_pendaftaran', 'sk_mahasiswa', sk_mahasiswa, n FROM miss_p
  UNION ALL SELECT 'fact_pendaftaran', 'sk_prodi', sk_prodi, n FROM miss_p
  UNION ALL SELECT 'fact_pendaftaran', 'sk_demografi', sk_demografi, n FROM miss_p
  UNION ALL SELECT 'fact_krs', 'sk_waktu', sk_waktu, n FROM miss_k
  UNION ALL SELECT 'fact_krs', 'sk_mahasiswa', sk_mahasiswa, n FROM miss_k
  UNION ALL SELECT 'fact_krs', 'sk_mk', sk_mk, n FROM miss_k
  UNION ALL SELECT 'fact_krs', 'sk_dosen', sk_dosen, n FROM miss_k
  UNION ALL SELECT 'fact_krs', 'sk_prodi', sk_mk, n FROM miss_k
  UNION ALL SELECT 'fact_kelulusan', 'sk_waktu', sk_waktu, n FROM miss_g
  UNION ALL SELECT 'fact_kelulusan', 'sk_mahasiswa', sk_mahasiswa, n FROM miss_g
  UNION ALL SELECT 'fact_kelulusan', 'sk_mk', sk_mk, n FROM miss_g
  UNION ALL SELECT 'fact_kelulusan', 'sk_dosen', sk_dosen, n FROM miss_g
  UNION ALL SELECT 'fact_kelulusan', 'sk_prodi', sk_mk, n FROM miss_g
  UNION ALL SELECT 'fact_kelulusan', 'sk_demografi', sk_demografi, n FROM miss_g)
"""

UNMATCHED_KEY_REPORT_SQL = _MISS_SQL + f"""
SELECT fakta, kunci, CAST(m AS BIGINT) AS tidak_cocok, CAST(n AS BIGINT) AS jumlah_baris,
       {guarded_percent_sql('m', 'n')} AS persen
FROM long
"""
