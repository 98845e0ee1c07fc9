"""New identity codes for students, lecturers and courses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.keys import bounded_broadcast
from lumbung.sources.tables import SourceTables


def reissue_identity_codes(src: Mapping[str, DataFrame]) -> DataFrame:
    """Every student, lecturer and course with its old code, a new one in the institution's format, and clashes.

    A new code clashes when another row of the same register has it as its new
    or its old code.  Codes are counted once and joined back, so rows are never
    compared in pairs.  A course of an unknown programme gets no code.
    """
    programmes = bounded_broadcast(src["program_studi"].select("id_prodi", "kode_prodi"))
    courses = src["mata_kuliah"].join(programmes, "id_prodi", "left")
    registers = [
        ("mahasiswa", src["mahasiswa"], "id_mhs", "nim", C.student_number("tahun_masuk", "id_prodi", "id_mhs")),
        ("dosen", src["dosen"], "id_dosen", "nidn", C.lecturer_number("id_dosen")),
        ("mata_kuliah", courses, "id_mk", "kode_mk",
         F.when(F.col("kode_prodi").isNotNull(), F.concat(F.substring("kode_prodi", 1, 3), F.format_string("%03d", "id_mk")))),
    ]
    rows = None
    for kind, table, key, old, new in registers:
        part = table.select(F.lit(kind).alias("jenis"), F.col(key).cast("bigint").alias("id_sumber"), F.col(old).alias("kode_lama"), new.alias("kode_baru"))
        rows = part if rows is None else rows.unionByName(part)
    uses = F.array(
        F.struct(F.col("kode_baru").alias("kode"), F.lit(1).alias("new"), F.lit(0).alias("old")),
        F.struct(F.col("kode_lama").alias("kode"), F.lit(0).alias("new"), F.lit(1).alias("old")),
    )
    counts = rows.select("jenis", F.inline(uses)).groupBy("jenis", F.col("kode").alias("kode_baru")).agg(F.sum("new").alias("new"), F.sum("old").alias("old"))
    own = F.coalesce((F.col("kode_lama") == F.col("kode_baru")).cast("int"), F.lit(0))
    clash = F.coalesce((F.col("new") > 1) | (F.col("old") > own), F.lit(False))
    return rows.join(counts, ["jenis", "kode_baru"], "left").select("jenis", "id_sumber", "kode_lama", "kode_baru", clash.cast("int").alias("bentrok"))


def reissue_identity_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reissue_identity_codes(SourceTables(spark, source_dir))


REISSUE_IDENTITY_CODES_SQL = """
WITH c AS (
  SELECT 'mahasiswa' AS jenis, id_mhs AS id_sumber, nim AS kode_lama,
         format('A{:02d}{:02d}{:04d}', tahun_masuk % 100, id_prodi, id_mhs) AS kode_baru FROM mahasiswa
  UNION ALL SELECT 'dosen', id_dosen, nidn, CAST(1000000000 + id_dosen AS VARCHAR) FROM dosen
  UNION ALL SELECT 'mata_kuliah', m.id_mk, m.kode_mk, CASE WHEN p.id_prodi IS NOT NULL THEN left(p.kode_prodi, 3) || format('{:03d}', m.id_mk) END
  FROM mata_kuliah m LEFT JOIN program_studi p USING (id_prodi))
SELECT c.*, CASE WHEN EXISTS (SELECT 1 FROM c o WHERE o.jenis = c.jenis AND o.id_sumber <> c.id_sumber AND o.kode_baru = c.kode_baru)
  OR EXISTS (SELECT 1 FROM c o WHERE o.jenis = c.jenis AND o.id_sumber <> c.id_sumber AND o.kode_lama = c.kode_baru) THEN 1 ELSE 0 END AS bentrok
FROM c
"""
