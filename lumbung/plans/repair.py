"""Repairs of references that do not resolve: unknown members, past statuses and misspelled schools."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.dimensional import OPEN_END
from lumbung.operators.keys import assign_surrogate_keys, bounded_broadcast, max_key
from lumbung.plans import jobs
from lumbung.plans import warehouse as W
from lumbung.sources.schemas import DIMENSION_KEYS, WAREHOUSE_SCHEMAS, conform
from lumbung.sources.store import TableStore, work_dir
from lumbung.sources.tables import SourceTables

# The enrolment column that names a member of each dimension.
ENROLMENT_KEYS = {"dim_mahasiswa": "id_mhs", "dim_mata_kuliah": "id_mk", "dim_dosen": "id_dosen"}


def _placeholders(dim: DataFrame, name: str, krs: DataFrame, as_of: dt.date) -> DataFrame:
    """Members for the keys that enrolments name and ``dim`` lacks, numbered above all its keys."""
    sk, natural = DIMENSION_KEYS[name]
    named = krs.select(F.col(ENROLMENT_KEYS[name]).cast("bigint").alias(natural)).dropna().distinct()
    members = assign_surrogate_keys(named.join(dim.select(natural), natural, "left_anti"), natural, sk, max_key(dim, sk))
    known = {sk: F.col(sk), natural: F.col(natural)}
    if name == "dim_mahasiswa":
        known |= {"tgl_efektif": F.lit(as_of), "tgl_kadaluarsa": F.lit(OPEN_END), "is_current": F.lit(1)}
    return conform(members.select(*(known.get(c, F.lit(None)).alias(c) for c in dim.columns)), WAREHOUSE_SCHEMAS[name])


def load_inferred_members(
    wh: Mapping[str, DataFrame], krs: DataFrame, nilai_mahasiswa: DataFrame, store: TableStore, as_of: dt.date = W.DEFAULT_AS_OF
) -> DataFrame:
    """Add placeholder members for unknown students, courses and lecturers, and bind their facts to them.

    Publishes the three dimensions and the enrolment and grade facts of ``wh`` in
    ``store``.  Only keys that had fallen back to member 1 change.  Returns, for
    each new member, its dimension, source key, surrogate key and facts.  When
    the member itself arrives later, the dimension's normal load fills it in.
    Without unknown keys nothing is added and no key changes.
    """
    bound = krs.select("id_krs", *ENROLMENT_KEYS.values())
    members = []
    for name, column in ENROLMENT_KEYS.items():
        sk, natural = DIMENSION_KEYS[name]
        dim = wh[name]
        number = len(store.versions(name))
        store.publish(name, dim.unionByName(_placeholders(dim, name, krs, as_of)))
        # Read back, so that the facts and the dimension agree on the new keys.
        published = store.read_version(store.versions(name)[number][2], WAREHOUSE_SCHEMAS[name])
        added = published.join(dim.select(sk), sk, "left_anti").select(F.col(natural).alias(column), F.col(sk).alias(f"new_{sk}"))
        members.append(added.select(F.lit(name).alias("dimensi"), F.col(column).alias("kunci_sumber"), F.col(f"new_{sk}").alias("sk")))
        bound = bound.join(bounded_broadcast(added), column, "left")
    keys = [DIMENSION_KEYS[name][0] for name in ENROLMENT_KEYS]
    bound = bound.select("id_krs", *(f"new_{k}" for k in keys)).where(" OR ".join(f"new_{k} IS NOT NULL" for k in keys))
    graded = W.distinct_grades(nilai_mahasiswa).select("id_nilai", "id_krs").join(bound, "id_krs").drop("id_krs")
    counts = []
    for fact, rows, source in (("fact_krs", bound, "id_krs"), ("fact_kelulusan", graded, "id_nilai")):
        # Only rows that had fallen back to member 1 can change, so all others stay where they are.
        missed = F.coalesce(F.expr(" OR ".join(f"{k} = {W.MISSING_KEY}" for k in keys)), F.lit(False))
        before = wh[fact].where(missed).join(rows.withColumnRenamed(source, f"{source}_sumber"), f"{source}_sumber", "left")
        changed = before.withColumns({k: F.coalesce(f"new_{k}", k) for k in keys})
        kept = conform(wh[fact].where(~missed), WAREHOUSE_SCHEMAS[fact])
        store.publish(fact, kept.unionByName(conform(changed, WAREHOUSE_SCHEMAS[fact])))
        held = F.inline(F.array(*(F.struct(F.lit(n).alias("dimensi"), F.col(f"new_{k}").alias("sk")) for n, k in zip(ENROLMENT_KEYS, keys))))
        counts.append(rows.select(held).where("sk IS NOT NULL").groupBy("dimensi", "sk").agg(F.count("*").alias(fact)))
    found = members[0].unionByName(members[1]).unionByName(members[2])
    for table in counts:
        found = found.join(table, ["dimensi", "sk"], "left")
    return found.select(
        "dimensi", "kunci_sumber", "sk",
        F.coalesce("fact_krs", F.lit(0)).alias("jumlah_krs"), F.coalesce("fact_kelulusan", F.lit(0)).alias("jumlah_nilai"),
    )


def load_inferred_members_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    store = TableStore(spark, f"{work_dir(spark, 'inferred-members', source_dir)}/{uuid.uuid4().hex}")
    wh = jobs.first_warehouse(spark, source_dir, tables=["fact_krs", "fact_kelulusan"])
    return load_inferred_members(wh, src["krs"], src["nilai_mahasiswa"], store)


LOAD_INFERRED_MEMBERS_SQL = """
WITH e AS (
  SELECT k.id_krs, u.dimensi, u.kunci, (SELECT count(DISTINCT id_nilai) FROM nilai_mahasiswa n WHERE n.id_krs = k.id_krs) AS nilai
  FROM krs k, LATERAL (VALUES ('dim_mahasiswa', k.id_mhs), ('dim_mata_kuliah', k.id_mk), ('dim_dosen', k.id_dosen)) u(dimensi, kunci)),
known(dimensi, kunci) AS (
  SELECT 'dim_mahasiswa', id_mhs FROM mahasiswa UNION ALL SELECT 'dim_mata_kuliah', id_mk FROM mata_kuliah
  UNION ALL SELECT 'dim_dosen', id_dosen FROM dosen),
sizes AS (SELECT dimensi, count(*) AS n FROM known GROUP BY 1)
SELECT e.dimensi, e.kunci AS kunci_sumber, any_value(s.n) + row_number() OVER (PARTITION BY e.dimensi ORDER BY e.kunci) AS sk,
       count(*) AS jumlah_krs, CAST(sum(e.nilai) AS BIGINT) AS jumlah_nilai
FROM e JOIN sizes s USING (dimensi) LEFT JOIN known USING (dimensi, kunci)
WHERE e.kunci IS NOT NULL AND (e.dimensi, e.kunci) NOT IN (SELECT (dimensi, kunci) FROM known)
GROUP BY e.dimensi, e.kunci
"""


def enrolment_status_as_of_date(krs: DataFrame, dim_mahasiswa: DataFrame) -> DataFrame:
    """Every enrolment with the student status valid on its date and the current one.

    A version holds from its start date up to, not including, its end date.  The
    versions of a student do not overlap, so no enrolment is doubled.
    """
    versions = dim_mahasiswa.select(F.col("id_mhs_sumber").alias("_id"), "tgl_efektif", "tgl_kadaluarsa", F.col("status_mhs").alias("status_saat_krs"))
    current = dim_mahasiswa.where("is_current = 1").select(F.col("id_mhs_sumber").alias("id_mhs"), F.col("status_mhs").alias("status_kini"))
    valid = (F.col("id_mhs") == F.col("_id")) & (F.col("tgl_efektif") <= F.col("tanggal_krs")) & (F.col("tanggal_krs") < F.col("tgl_kadaluarsa"))
    found = krs.select("id_krs", "id_mhs", "tanggal_krs").join(versions, valid, "left").join(current, "id_mhs", "left")
    changed = F.coalesce(F.col("status_saat_krs") != F.col("status_kini"), F.lit(False)).cast("int")
    return found.select("id_krs", "id_mhs", "tanggal_krs", "tgl_efektif", "status_saat_krs", "status_kini", changed.alias("berubah"))


# Names may differ by this many single-character edits, so one of this many parts plus one stays as it is.
MAX_EDITS = 2


def _compared(name: Column) -> Column:
    return F.regexp_replace(F.lower(name), r"(?U)\s+", " ")


def _part_keys(name: str, size: Column, shift: int) -> Column:
    """Digests of the three parts of a name of ``size`` characters, looked for up to ``shift`` places off."""
    def keys(n: Column) -> Column:
        cuts = [F.lit(0), F.floor(n / 3), F.floor(2 * n / 3), n]
        found = []
        for part in range(MAX_EDITS + 1):
            start, length = cuts[part].cast("int"), (cuts[part + 1] - cuts[part]).cast("int")
            for off in range(-shift, shift + 1):
                text = F.when(start + off >= 0, F.substring(F.col(name), start + off + 1, length))
                found.append(F.xxhash64(n, F.lit(part), text, F.regexp_replace(name, "[^0-9]", "")))
        return F.array(*found)

    return F.array_distinct(F.flatten(F.transform(size, keys)))


def school_name_suggestions(mahasiswa: DataFrame, akreditasi_sma: DataFrame) -> DataFrame:
    """The closest listed school for every student school name that the workbook lacks.

    Names are compared in lower case with single spaces; a suggestion holds the
    same digits and is at most two edits away.  Two edits leave one third of a
    listed name as it is, so names meet on thirds and not all with all.
    """
    schools = W.school_accreditation(akreditasi_sma).withColumn("_listed", _compared(F.col("_sekolah")))
    named = mahasiswa.select(C.normalize_text("nama_sma_asal").alias("nama_sekolah")).dropna()
    missing = named.groupBy("nama_sekolah").agg(F.count("*").alias("jumlah_mahasiswa"))
    missing = missing.join(schools.select(F.col("_sekolah").alias("nama_sekolah")), "nama_sekolah", "left_anti")
    missing = missing.withColumn("_given", _compared(F.col("nama_sekolah")))
    size = F.length("_given")
    near_sizes = F.sequence(F.greatest(size - MAX_EDITS, F.lit(0)), size + MAX_EDITS)
    asked = missing.select("nama_sekolah", "_given", F.explode(_part_keys("_given", near_sizes, MAX_EDITS)).alias("_key"))
    offered = schools.select("_sekolah", "_akreditasi", "_listed", F.explode(_part_keys("_listed", F.array(F.length("_listed")), 0)).alias("_key"))
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("_given", "_listed")]
    distance = F.levenshtein("_given", "_listed", MAX_EDITS)
    pairs = asked.join(offered, "_key").where(digits[0] == digits[1]).withColumn("jarak", distance).where("jarak >= 0")
    best = pairs.groupBy("nama_sekolah").agg(F.min(F.struct("jarak", F.col("_sekolah").alias("saran"), F.col("_akreditasi").alias("akreditasi"))).alias("b"))
    found = missing.join(best, "nama_sekolah", "left")
    return found.select("nama_sekolah", "jumlah_mahasiswa", "b.saran", "b.jarak", "b.akreditasi")


def school_name_suggestions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return school_name_suggestions(src["mahasiswa"], src["akreditasi_sma"])


_COMPARED_SQL = r"regexp_replace(lower({0}), '[\s\x{{0b}}\p{{Z}}\x{{85}}]+', ' ', 'g')"
SCHOOL_NAME_SUGGESTIONS_SQL = f"""
WITH {W.FIRST_LOAD_WAREHOUSE_CTES},
given AS (SELECT nama_sma_asal AS nama_sekolah, count(*) AS n FROM dim_mahasiswa WHERE nama_sma_asal IS NOT NULL
          AND nama_sma_asal NOT IN (SELECT sekolah FROM schools) GROUP BY 1),
pairs AS (
  SELECT g.nama_sekolah, s.sekolah, s.akreditasi, levenshtein({_COMPARED_SQL.format('g.nama_sekolah')}, {_COMPARED_SQL.format('s.sekolah')}) AS jarak
  FROM given g, schools s WHERE regexp_replace(g.nama_sekolah, '[^0-9]', '', 'g') = regexp_replace(s.sekolah, '[^0-9]', '', 'g')),
best AS (SELECT * FROM pairs WHERE jarak <= 2 QUALIFY row_number() OVER (PARTITION BY nama_sekolah ORDER BY jarak, sekolah) = 1)
SELECT g.nama_sekolah, g.n AS jumlah_mahasiswa, b.sekolah AS saran, CAST(b.jarak AS INTEGER) AS jarak, b.akreditasi
FROM given g LEFT JOIN best b USING (nama_sekolah)
"""
