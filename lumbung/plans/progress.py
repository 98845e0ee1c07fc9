"""Progress towards a degree: courses still to pass, and credits against the programme's plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.keys import bounded_broadcast, lookup
from lumbung.plans.grades import grade_rows, with_term_key
from lumbung.plans.students import PLANNED_TERMS
from lumbung.plans.warehouse import DEFAULT_CREDITS, STRIP_PATTERN_SQL, distinct_grades
from lumbung.sources.tables import SourceTables

PASSING_POINTS = 1.0


def required_courses(mata_kuliah: DataFrame) -> DataFrame:
    """The mandatory courses of every programme."""
    return mata_kuliah.where(C.normalize_text("jenis_mk", lower=True) == "wajib").select("id_prodi", "id_mk", "semester_ke", "sks")


def outstanding_required_courses(src: Mapping[str, DataFrame]) -> DataFrame:
    """The mandatory courses that each student who has neither graduated nor left still has to pass.

    Students meet only the courses of their own programme.  Attempts and points
    come from grades; a course is being taken when it has an enrolment without a
    grade that is not cancelled.
    """
    students = src["mahasiswa"].where(~C.normalize_text("status_mhs", lower=True).isin("lulus", "do")).select("id_mhs", "id_prodi")
    wanted = students.join(bounded_broadcast(required_courses(src["mata_kuliah"])), "id_prodi")
    grades = distinct_grades(src["nilai_mahasiswa"]).groupBy("id_krs").agg(F.count("*").alias("n"), F.max("bobot_nilai").alias("best"))
    enrolled = src["krs"].select("id_krs", "id_mhs", "id_mk", "status_krs").join(grades, "id_krs", "left")
    taking = F.col("n").isNull() & (C.normalize_text("status_krs", lower=True) != "dibatalkan")
    taken = enrolled.groupBy("id_mhs", "id_mk").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("percobaan"),
        F.max("best").alias("bobot_terbaik"),
        F.max(taking.cast("int")).alias("sedang_diambil"),
    )
    found = wanted.join(taken, ["id_mhs", "id_mk"], "left").where(F.coalesce(F.col("bobot_terbaik") < PASSING_POINTS, F.lit(True)))
    return found.select(
        "id_mhs", "id_mk", "semester_ke", F.coalesce("percobaan", F.lit(0)).cast("bigint").alias("percobaan"), "bobot_terbaik",
        F.coalesce("sedang_diambil", F.lit(0)).alias("sedang_diambil"),
    )


def credit_progress_vs_plan(src: Mapping[str, DataFrame], terms: int = PLANNED_TERMS) -> DataFrame:
    """Credits passed after each of a student's first terms, against the mandatory credits planned by then.

    A course counts once, from the term in which it was first passed.
    """
    own = with_term_key(src["krs"].select("id_mhs", "id_ta").distinct(), src["tahun_akademik"])
    place = F.row_number().over(Window.partitionBy("id_mhs").orderBy("_term", "id_ta"))
    own = own.select("id_mhs", "id_ta", place.alias("urutan")).where(F.col("urutan") <= terms)
    passed = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_mhs", "id_mk", "id_ta")).where(F.col("bobot_nilai") >= PASSING_POINTS)
    first = passed.join(own, ["id_mhs", "id_ta"]).groupBy("id_mhs", "id_mk").agg(F.min("urutan").alias("urutan"))
    credits = bounded_broadcast(src["mata_kuliah"].select("id_mk", "sks"))
    first = lookup(first, credits, F.col("id_mk"), "id_mk", {"sks": "sks"}, {"sks": DEFAULT_CREDITS})
    gained = first.groupBy("id_mhs", "urutan").agg(F.sum("sks").alias("gained"))
    so_far = F.sum(F.coalesce("gained", F.lit(0))).over(Window.partitionBy("id_mhs").orderBy("urutan")).cast("bigint")
    students = src["mahasiswa"].select("id_mhs", "id_prodi").join(own, "id_mhs").join(gained, ["id_mhs", "urutan"], "left")
    due = required_courses(src["mata_kuliah"]).where(F.col("semester_ke") <= terms)
    due = due.select("id_prodi", "sks", F.explode(F.sequence(F.greatest("semester_ke", F.lit(1)), F.lit(terms))).alias("urutan"))
    plan = due.groupBy("id_prodi", "urutan").agg(F.sum("sks").alias("planned"))
    found = students.withColumn("sks_lulus", so_far).join(bounded_broadcast(plan), ["id_prodi", "urutan"], "left")
    found = found.withColumn("sks_rencana", F.coalesce("planned", F.lit(0)).cast("bigint"))
    return found.select(
        "id_mhs", "urutan", "id_ta", "sks_lulus", "sks_rencana", (F.col("sks_lulus") < F.col("sks_rencana")).cast("int").alias("tertinggal")
    )


def outstanding_required_courses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return outstanding_required_courses(SourceTables(spark, source_dir))


def credit_progress_vs_plan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return credit_progress_vs_plan(SourceTables(spark, source_dir))


def _plain_sql(column: str) -> str:
    return f"lower(regexp_replace({column}, {STRIP_PATTERN_SQL}, '', 'g'))"


_GRADED_SQL = "g AS (SELECT DISTINCT ON (id_nilai) * FROM nilai_mahasiswa)"

OUTSTANDING_REQUIRED_COURSES_SQL = f"""
WITH {_GRADED_SQL},
r AS (SELECT m.id_mhs, c.id_mk, c.semester_ke FROM mahasiswa m JOIN mata_kuliah c USING (id_prodi)
      WHERE {_plain_sql('m.status_mhs')} NOT IN ('lulus', 'do') AND {_plain_sql('c.jenis_mk')} = 'wajib'),
a AS (SELECT k.id_mhs, k.id_mk, count(*) AS n, max(g.bobot_nilai) AS best FROM g JOIN krs k USING (id_krs) GROUP BY 1, 2),
t AS (SELECT DISTINCT id_mhs, id_mk FROM krs WHERE id_krs NOT IN (SELECT id_krs FROM g) AND {_plain_sql('status_krs')} <> 'dibatalkan')
SELECT r.*, coalesce(a.n, 0) AS percobaan, a.best AS bobot_terbaik, CASE WHEN t.id_mhs IS NULL THEN 0 ELSE 1 END AS sedang_diambil
FROM r LEFT JOIN a USING (id_mhs, id_mk) LEFT JOIN t USING (id_mhs, id_mk) WHERE coalesce(a.best, 0) < 1.0
"""

CREDIT_PROGRESS_VS_PLAN_SQL = f"""
WITH {_GRADED_SQL},
own AS (SELECT k.id_mhs, k.id_ta, row_number() OVER (PARTITION BY k.id_mhs ORDER BY t.tahun_mulai NULLS LAST, t.semester, k.id_ta) AS urutan
        FROM (SELECT DISTINCT id_mhs, id_ta FROM krs) k LEFT JOIN tahun_akademik t USING (id_ta)),
passed AS (SELECT DISTINCT k.id_mhs, k.id_mk, o.urutan, coalesce(c.sks, 3) AS sks FROM g JOIN krs k USING (id_krs)
           JOIN own o ON o.id_mhs = k.id_mhs AND o.id_ta = k.id_ta LEFT JOIN mata_kuliah c ON c.id_mk = k.id_mk WHERE g.bobot_nilai >= 1.0),
first AS (SELECT id_mhs, id_mk, min(urutan) AS u, any_value(sks) AS sks FROM passed GROUP BY 1, 2),
r AS (SELECT m.id_mhs, CAST(o.urutan AS INTEGER) AS urutan, o.id_ta,
        CAST(coalesce((SELECT sum(f.sks) FROM first f WHERE f.id_mhs = m.id_mhs AND f.u <= o.urutan), 0) AS BIGINT) AS sks_lulus,
        CAST(coalesce((SELECT sum(c.sks) FROM mata_kuliah c WHERE c.id_prodi = m.id_prodi AND c.semester_ke <= o.urutan
                       AND {_plain_sql('c.jenis_mk')} = 'wajib'), 0) AS BIGINT) AS sks_rencana
      FROM mahasiswa m JOIN own o USING (id_mhs) WHERE o.urutan <= 8)
SELECT *, CASE WHEN sks_lulus < sks_rencana THEN 1 ELSE 0 END AS tertinggal FROM r
"""
