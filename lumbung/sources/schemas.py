"""Declared schemas of the operational extracts and of the warehouse tables.

Every read goes through one of these ``StructType``s; nothing is inferred.
Ids and surrogate keys are BIGINT so that they can grow past 2^31.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "STRING": T.StringType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _schema(columns: str) -> T.StructType:
    """A flat schema from 'name TYPE, name TYPE' (types as in Spark SQL; built without a session)."""
    fields = []
    for part in re.split(r",(?![^()]*\))", columns):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(type_name)))
    return T.StructType(fields)


# Operational source tables, as the OLTP system exports them.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "provinsi": _schema("kode_provinsi STRING, nama_provinsi STRING"),
    "fakultas": _schema("id_fakultas BIGINT, kode_fakultas STRING, nama_fakultas STRING"),
    "program_studi": _schema(
        "id_prodi BIGINT, kode_prodi STRING, nama_prodi STRING, jenjang STRING, "
        "id_fakultas BIGINT, akreditasi_prodi STRING"
    ),
    "tahun_akademik": _schema("id_ta BIGINT, kode_ta STRING, tahun_mulai INT, semester INT"),
    "dosen": _schema(
        "id_dosen BIGINT, nidn STRING, nama_dosen STRING, id_prodi BIGINT, "
        "jabatan_akademik STRING, pendidikan_terakhir STRING, tgl_masuk DATE, status_aktif BOOLEAN"
    ),
    "mata_kuliah": _schema(
        "id_mk BIGINT, kode_mk STRING, nama_mk STRING, sks INT, semester_ke INT, "
        "id_prodi BIGINT, jenis_mk STRING"
    ),
    "mahasiswa": _schema(
        "id_mhs BIGINT, nim STRING, nama_mhs STRING, jenis_kelamin STRING, tgl_lahir DATE, "
        "kode_provinsi_asal STRING, nama_sma_asal STRING, akreditasi_sma_asal STRING, "
        "id_prodi BIGINT, tahun_masuk INT, status_mhs STRING"
    ),
    "pendaftaran": _schema(
        "id_pendaftaran BIGINT, id_mhs BIGINT, id_ta BIGINT, jalur_masuk STRING, "
        "tanggal_daftar DATE, status_diterima BOOLEAN"
    ),
    "krs": _schema(
        "id_krs BIGINT, id_mhs BIGINT, id_mk BIGINT, id_ta BIGINT, id_dosen BIGINT, "
        "tanggal_krs DATE, status_krs STRING"
    ),
    "nilai_mahasiswa": _schema(
        "id_nilai BIGINT, id_krs BIGINT, nilai_angka DECIMAL(5,2), nilai_huruf STRING, "
        "bobot_nilai DECIMAL(3,1), ip_semester DECIMAL(4,3), ipk_kumulatif DECIMAL(4,3), tgl_input DATE"
    ),
    # External lookup files: the provincial minimum-wage file and the school accreditation workbook.
    "ump_provinsi": _schema(
        "kode_provinsi INT, nama_provinsi STRING, ump_2023 BIGINT, ump_2024 BIGINT, "
        "ump_2025 BIGINT, ump_2026 BIGINT"
    ),
    "akreditasi_sma": _schema("no_baris BIGINT, nama_sekolah STRING, akreditasi STRING"),
}

# The ten operational tables (the two lookup files are not part of the OLTP database).
OPERATIONAL_TABLES = [
    "provinsi",
    "fakultas",
    "program_studi",
    "tahun_akademik",
    "dosen",
    "mata_kuliah",
    "mahasiswa",
    "pendaftaran",
    "krs",
    "nilai_mahasiswa",
]

ALL_SOURCE_TABLES = OPERATIONAL_TABLES + ["ump_provinsi", "akreditasi_sma"]

# Columns the OLTP schema declares as fixed-width CHAR; their trailing blank padding is removed on staging.
FIXED_WIDTH_COLUMNS: dict[str, list[str]] = {
    "program_studi": ["akreditasi_prodi"],
    "mahasiswa": ["jenis_kelamin", "akreditasi_sma_asal"],
    "nilai_mahasiswa": ["nilai_huruf"],
}

# Warehouse tables: six dimensions and three facts.
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_waktu": _schema(
        "sk_waktu BIGINT, id_ta_sumber BIGINT, kode_ta STRING, tahun_akademik INT, semester INT, "
        "label_semester STRING, kuartal INT, tahun_ajaran STRING, periode_label STRING"
    ),
    "dim_prodi": _schema(
        "sk_prodi BIGINT, id_prodi_sumber BIGINT, kode_prodi STRING, nama_prodi STRING, jenjang STRING, "
        "kode_fakultas STRING, nama_fakultas STRING, akreditasi_prodi STRING"
    ),
    "dim_demografi_ekonomi": _schema(
        "sk_demografi BIGINT, kode_provinsi STRING, nama_provinsi STRING, ump_2023 BIGINT, ump_2024 BIGINT, "
        "ump_2025 BIGINT, ump_2026 BIGINT, ump_terbaru BIGINT, tahun_ump_terbaru INT, "
        "kategori_ekonomi STRING, sumber_data STRING, tgl_update_dw DATE"
    ),
    "dim_dosen": _schema(
        "sk_dosen BIGINT, id_dosen_sumber BIGINT, nidn STRING, nama_dosen STRING, jabatan_akademik STRING, "
        "pendidikan_terakhir STRING, sk_prodi BIGINT, status_aktif INT, tgl_update_dw DATE"
    ),
    "dim_mata_kuliah": _schema(
        "sk_mk BIGINT, id_mk_sumber BIGINT, kode_mk STRING, nama_mk STRING, sks INT, semester_ke INT, "
        "jenis_mk STRING, sk_prodi BIGINT"
    ),
    "dim_mahasiswa": _schema(
        "sk_mahasiswa BIGINT, id_mhs_sumber BIGINT, nim STRING, nama_mhs STRING, jenis_kelamin STRING, "
        "kode_provinsi_asal STRING, nama_sma_asal STRING, akreditasi_sma_asal STRING, sk_prodi BIGINT, "
        "tahun_masuk INT, status_mhs STRING, tgl_efektif DATE, tgl_kadaluarsa DATE, is_current INT"
    ),
    "fact_pendaftaran": _schema(
        "id_pendaftaran_sumber BIGINT, sk_waktu BIGINT, sk_mahasiswa BIGINT, sk_prodi BIGINT, "
        "sk_demografi BIGINT, jalur_masuk STRING, status_diterima INT, jumlah_pendaftar INT, "
        "tgl_load TIMESTAMP_NTZ"
    ),
    "fact_krs": _schema(
        "id_krs_sumber BIGINT, sk_waktu BIGINT, sk_mahasiswa BIGINT, sk_mk BIGINT, sk_dosen BIGINT, "
        "sk_prodi BIGINT, sks_diambil INT, status_krs STRING, jumlah_krs INT, tgl_load TIMESTAMP_NTZ"
    ),
    "fact_kelulusan": _schema(
        "id_nilai_sumber BIGINT, sk_waktu BIGINT, sk_mahasiswa BIGINT, sk_mk BIGINT, sk_dosen BIGINT, "
        "sk_prodi BIGINT, sk_demografi BIGINT, nilai_angka DECIMAL(5,2), nilai_huruf STRING, "
        "bobot_nilai DECIMAL(3,1), ip_semester DECIMAL(4,3), ipk_kumulatif DECIMAL(4,3), sks_mk INT, "
        "lulus_flag INT, tepat_waktu_flag INT, tgl_load TIMESTAMP_NTZ"
    ),
}

DIMENSIONS = [
    "dim_waktu",
    "dim_prodi",
    "dim_demografi_ekonomi",
    "dim_mahasiswa",
    "dim_dosen",
    "dim_mata_kuliah",
]
FACTS = ["fact_pendaftaran", "fact_krs", "fact_kelulusan"]
WAREHOUSE_TABLES = DIMENSIONS + FACTS

# Surrogate key column of each dimension and the natural key it is assigned for.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_waktu": ("sk_waktu", "id_ta_sumber"),
    "dim_prodi": ("sk_prodi", "id_prodi_sumber"),
    "dim_demografi_ekonomi": ("sk_demografi", "kode_provinsi"),
    "dim_dosen": ("sk_dosen", "id_dosen_sumber"),
    "dim_mata_kuliah": ("sk_mk", "id_mk_sumber"),
    "dim_mahasiswa": ("sk_mahasiswa", "id_mhs_sumber"),
}


def conform(df, schema: T.StructType):
    """Select and cast ``df``'s columns to exactly ``schema``'s names, order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
