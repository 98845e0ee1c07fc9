"""Enrolment and admission analytics: date windows, lecturer repair, loads, funnels, heavy hitters."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.functions.hashing import md5_draw
from lumbung.functions.rounding import percent_half_up, percent_half_up_sql
from lumbung.operators.keys import assign_surrogate_keys, bounded_broadcast, lookup, rank_within
from lumbung.plans.warehouse import DEFAULT_CREDITS
from lumbung.sources.store import TableStore, shared_dir, work_dir
from lumbung.sources.tables import SourceTables


def with_course_credits(krs: DataFrame, mata_kuliah: DataFrame, out_col: str = "_sks") -> DataFrame:
    credits = bounded_broadcast(mata_kuliah.select("id_mk", "sks"))
    return lookup(krs, credits, F.col("id_mk"), "id_mk", {out_col: "sks"}, {out_col: DEFAULT_CREDITS})


def enrolment_date_window_check(krs: DataFrame, tahun_akademik: DataFrame) -> DataFrame:
    """Enrolments dated outside their term's enrolment month (August for semester 1,
    February for semester 2), with the signed distance in days to that month."""
    terms = bounded_broadcast(tahun_akademik.select("id_ta", "tahun_mulai", "semester"))
    rows = krs.join(terms, "id_ta", "inner")
    start = C.enrolment_window_start("tahun_mulai", "semester")
    rows = rows.withColumn("awal_jendela", start).where(F.col("awal_jendela").isNotNull())
    end = F.last_day("awal_jendela")
    distance = (
        F.when(F.col("tanggal_krs") > end, F.datediff("tanggal_krs", end))
        .when(F.col("tanggal_krs") < F.col("awal_jendela"), -F.datediff("awal_jendela", "tanggal_krs"))
    )
    return rows.withColumn("selisih_hari", distance.cast("int")).where(F.col("selisih_hari").isNotNull()).select(
        "id_krs", "id_mhs", "id_ta", "tanggal_krs", "awal_jendela", "selisih_hari"
    )


LECTURER_SEED = 42


def assign_lecturer_from_programme(
    krs: DataFrame, dosen: DataFrame, mata_kuliah: DataFrame, seed: int = LECTURER_SEED
) -> DataFrame:
    """A repeatable replacement lecturer for enrolments naming an unknown one.

    Pool: lecturers of the course's programme, or all lecturers when the course
    is unknown or its programme has none.  The pool is sorted by id and the
    member at position (MD5 draw of 'seed:id_krs') mod (pool size) is taken.
    Positions are dense ranks from the bucketed ranking, so even a programme
    with most of the lecturers is ranked by many tasks.
    """
    lecturers = dosen.select("id_dosen", "id_prodi")
    broken = krs.join(lecturers.select("id_dosen"), "id_dosen", "left_anti")
    broken = lookup(broken, bounded_broadcast(mata_kuliah.select("id_mk", "id_prodi")), F.col("id_mk"), "id_mk",
                    {"_prodi": "id_prodi"})

    prodi_pool = rank_within(lecturers, ["id_prodi"], "id_dosen", "_rank").select(
        F.lit(0).alias("_pool"),
        F.col("id_prodi").alias("_pool_id"),
        (F.col("_rank") - 1).alias("_pos"),
        "id_dosen",
    )
    prodi_sizes = lecturers.groupBy("id_prodi").agg(F.count(F.lit(1)).alias("_k"))
    all_pool = assign_surrogate_keys(lecturers.select("id_dosen"), "id_dosen", "_rank").select(
        F.lit(1).alias("_pool"), F.lit(0).cast("bigint").alias("_pool_id"), (F.col("_rank") - 1).alias("_pos"), "id_dosen"
    )
    n_all = lecturers.count()
    if n_all == 0:
        raise ValueError("no lecturers to assign from")

    broken = lookup(broken, bounded_broadcast(prodi_sizes), F.col("_prodi"), "id_prodi", {"_k": "_k"})
    use_prodi = F.col("_k").isNotNull() & (F.col("_k") > 0)
    draw = md5_draw("id_krs", seed)
    broken = broken.select(
        "id_krs",
        "id_mk",
        F.col("id_dosen").alias("id_dosen_lama"),
        F.when(use_prodi, F.lit(0)).otherwise(F.lit(1)).alias("_pool"),
        F.when(use_prodi, F.col("_prodi")).otherwise(F.lit(0)).cast("bigint").alias("_pool_id"),
        F.pmod(draw, F.when(use_prodi, F.col("_k")).otherwise(F.lit(n_all))).alias("_pos"),
    )
    pool = prodi_pool.unionByName(all_pool).withColumnRenamed("id_dosen", "id_dosen_baru")
    return broken.join(pool, ["_pool", "_pool_id", "_pos"], "inner").select(
        "id_krs", "id_mk", "id_dosen_lama", "id_dosen_baru"
    )


def repaired_enrolments(krs: DataFrame, repairs: DataFrame) -> DataFrame:
    """The enrolment table with repaired lecturer ids."""
    fix = repairs.select("id_krs", "id_dosen_baru")
    return krs.join(fix, "id_krs", "left").withColumn(
        "id_dosen", F.coalesce(F.col("id_dosen_baru"), F.col("id_dosen"))
    ).select(*krs.columns)


STATUS_BUCKETS = ("disetujui", "pending", "dibatalkan")


def credit_load_per_student_term(krs: DataFrame, mata_kuliah: DataFrame) -> DataFrame:
    """Per student and term: enrolments and credits by cleaned enrolment status."""
    rows = with_course_credits(krs, mata_kuliah).withColumn("_st", C.clean_status("status_krs"))

    def credits_where(cond):
        return F.sum(F.when(cond, F.col("_sks")).otherwise(F.lit(0))).cast("bigint")

    known = F.col("_st").isin(*STATUS_BUCKETS)
    return rows.groupBy("id_mhs", "id_ta").agg(
        F.count(F.lit(1)).cast("bigint").alias("jumlah_krs"),
        credits_where(F.col("_st") == "disetujui").alias("sks_disetujui"),
        credits_where(F.col("_st") == "pending").alias("sks_pending"),
        credits_where(F.col("_st") == "dibatalkan").alias("sks_dibatalkan"),
        credits_where(~F.coalesce(known, F.lit(False))).alias("sks_lain"),
    )


def enrolment_status_by_term(krs: DataFrame, mata_kuliah: DataFrame) -> DataFrame:
    """Per term and status exactly as stored: enrolment rows and total credits."""
    rows = with_course_credits(krs, mata_kuliah)
    return rows.groupBy("id_ta", "status_krs").agg(
        F.count(F.lit(1)).cast("bigint").alias("jumlah_krs"), F.sum("_sks").cast("bigint").alias("total_sks")
    )


def not_cancelled(krs: DataFrame) -> DataFrame:
    return krs.where(~F.coalesce(C.clean_status("status_krs") == "dibatalkan", F.lit(False)))


def lecturer_teaching_load(krs: DataFrame) -> DataFrame:
    """Per lecturer and term, over non-cancelled enrolments: distinct courses, distinct students, rows."""
    return not_cancelled(krs).groupBy("id_dosen", "id_ta").agg(
        F.count_distinct("id_mk").cast("bigint").alias("jumlah_mk"),
        F.count_distinct("id_mhs").cast("bigint").alias("jumlah_mahasiswa"),
        F.count(F.lit(1)).cast("bigint").alias("jumlah_krs"),
    )


def admission_funnel_by_term(pendaftaran: DataFrame, krs: DataFrame) -> DataFrame:
    """Per admission term and cleaned route: applications, accepted ones, and accepted
    applicants who enrolled in any course."""
    enrolled = krs.select("id_mhs").distinct().withColumn("_enrolled", F.lit(True))
    rows = pendaftaran.join(enrolled, "id_mhs", "left").withColumn("_route", C.clean_status("jalur_masuk"))
    accepted = F.coalesce(F.col("status_diterima"), F.lit(False))
    return rows.groupBy("id_ta", F.col("_route").alias("jalur_masuk")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pendaftar"),
        F.sum(accepted.cast("int")).cast("bigint").alias("diterima"),
        F.count_distinct(F.when(accepted & F.col("_enrolled").isNotNull(), F.col("id_mhs"))).cast("bigint").alias(
            "mendaftar_krs"
        ),
    )


HEAVY_HITTER_SHARE = 0.02


def approx_heavy_hitter_courses(krs: DataFrame, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Courses holding at least ``min_share`` of all enrolments, in one pass over the table.

    The course catalogue is bounded, so a map-side combined count per course
    (at most one partial row per course and task) is both the cheapest one-pass
    summary and exact; the estimate therefore has no error.
    """
    per_course = krs.groupBy("id_mk").agg(F.count(F.lit(1)).alias("perkiraan_jumlah"))
    total = F.sum("perkiraan_jumlah").over(Window.partitionBy())
    with_share = per_course.withColumn("_total", total)
    return with_share.where(F.col("perkiraan_jumlah") >= F.lit(min_share) * F.col("_total")).select(
        "id_mk",
        F.col("perkiraan_jumlah").cast("bigint"),
        percent_half_up(F.col("perkiraan_jumlah"), F.col("_total")).alias("perkiraan_persen"),
    )


# ---------------------------------------------------------------- jobs


def enrolment_date_window_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir)
    return enrolment_date_window_check(s["krs"], s["tahun_akademik"])


def assign_lecturer_from_programme_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired enrolment table and return the repairs."""
    s = SourceTables(spark, source_dir)
    repairs = assign_lecturer_from_programme(s["krs"], s["dosen"], s["mata_kuliah"])
    store = TableStore(spark, work_dir(spark, "lecturer-repair", source_dir))
    store.publish("perbaikan_dosen", repairs)
    published = store.read("perbaikan_dosen")
    store.publish("krs_diperbaiki", repaired_enrolments(s["krs"], published))
    return published


def credit_load_per_student_term_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir)
    return credit_load_per_student_term(s["krs"], s["mata_kuliah"])


def enrolment_status_by_term_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir)
    return enrolment_status_by_term(s["krs"], s["mata_kuliah"])


def lecturer_teaching_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lecturer_teaching_load(SourceTables(spark, source_dir)["krs"])


def admission_funnel_by_term_job(spark: SparkSession, source_dir: str) -> DataFrame:
    s = SourceTables(spark, source_dir)
    return admission_funnel_by_term(s["pendaftaran"], s["krs"])


def approx_heavy_hitter_courses_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_heavy_hitter_courses(SourceTables(spark, source_dir)["krs"])


# ---------------------------------------------------------------- reference SQL

_STRIP = r"'^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$'"


def _clean(col: str) -> str:
    return f"lower(regexp_replace({col}, {_STRIP}, '', 'g'))"


ENROLMENT_DATE_WINDOW_CHECK_SQL = """
WITH r AS (
  SELECT k.id_krs, k.id_mhs, k.id_ta, k.tanggal_krs,
         CASE t.semester WHEN 1 THEN make_date(t.tahun_mulai, 8, 1) WHEN 2 THEN make_date(t.tahun_mulai, 2, 1) END AS awal
  FROM krs k JOIN tahun_akademik t USING (id_ta)),
d AS (SELECT *, CASE WHEN tanggal_krs > last_day(awal) THEN tanggal_krs - last_day(awal)
                     WHEN tanggal_krs < awal THEN -(awal - tanggal_krs) END AS selisih FROM r WHERE awal IS NOT NULL)
SELECT id_krs, id_mhs, id_ta, tanggal_krs, awal AS awal_jendela, CAST(selisih AS INTEGER) AS selisih_hari
FROM d WHERE selisih IS NOT NULL
"""

ASSIGN_LECTURER_FROM_PROGRAMME_SQL = """
WITH broken AS (
  SELECT k.id_krs, k.id_mk, k.id_dosen, mk.id_prodi,
         CAST(('0x' || substr(md5('42:' || CAST(k.id_krs AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
  FROM krs k LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk
  WHERE NOT EXISTS (SELECT 1 FROM dosen d WHERE d.id_dosen = k.id_dosen)),
prodi_pool AS (SELECT id_prodi, id_dosen, row_number() OVER (PARTITION BY id_prodi ORDER BY id_dosen) - 1 AS pos,
                      count(*) OVER (PARTITION BY id_prodi) AS k FROM dosen),
all_pool AS (SELECT id_dosen, row_number() OVER (ORDER BY id_dosen) - 1 AS pos, count(*) OVER () AS k FROM dosen),
sizes AS (SELECT DISTINCT id_prodi, k FROM prodi_pool)
SELECT b.id_krs, b.id_mk, b.id_dosen AS id_dosen_lama,
       CASE WHEN s.k IS NOT NULL THEN (SELECT p.id_dosen FROM prodi_pool p WHERE p.id_prodi = b.id_prodi AND p.pos = b.h % s.k)
            ELSE (SELECT a.id_dosen FROM all_pool a WHERE a.pos = b.h % a.k) END AS id_dosen_baru
FROM broken b LEFT JOIN sizes s ON s.id_prodi = b.id_prodi
"""

CREDIT_LOAD_PER_STUDENT_TERM_SQL = f"""
WITH r AS (SELECT k.id_mhs, k.id_ta, {_clean('k.status_krs')} AS st, coalesce(mk.sks, 3) AS c
           FROM krs k LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk)
SELECT id_mhs, id_ta, CAST(count(*) AS BIGINT) AS jumlah_krs,
  CAST(coalesce(sum(c) FILTER (WHERE st = 'disetujui'), 0) AS BIGINT) AS sks_disetujui,
  CAST(coalesce(sum(c) FILTER (WHERE st = 'pending'), 0) AS BIGINT) AS sks_pending,
  CAST(coalesce(sum(c) FILTER (WHERE st = 'dibatalkan'), 0) AS BIGINT) AS sks_dibatalkan,
  CAST(coalesce(sum(c) FILTER (WHERE st IS NULL OR st NOT IN ('disetujui', 'pending', 'dibatalkan')), 0) AS BIGINT) AS sks_lain
FROM r GROUP BY id_mhs, id_ta
"""

ENROLMENT_STATUS_BY_TERM_SQL = """
SELECT k.id_ta, k.status_krs, CAST(count(*) AS BIGINT) AS jumlah_krs, CAST(sum(coalesce(mk.sks, 3)) AS BIGINT) AS total_sks
FROM krs k LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk GROUP BY k.id_ta, k.status_krs
"""

LECTURER_TEACHING_LOAD_SQL = f"""
SELECT id_dosen, id_ta, CAST(count(DISTINCT id_mk) AS BIGINT) AS jumlah_mk,
       CAST(count(DISTINCT id_mhs) AS BIGINT) AS jumlah_mahasiswa, CAST(count(*) AS BIGINT) AS jumlah_krs
FROM krs WHERE {_clean('status_krs')} IS DISTINCT FROM 'dibatalkan' GROUP BY id_dosen, id_ta
"""

ADMISSION_FUNNEL_BY_TERM_SQL = f"""
WITH e AS (SELECT DISTINCT id_mhs FROM krs)
SELECT p.id_ta, {_clean('p.jalur_masuk')} AS jalur_masuk, CAST(count(*) AS BIGINT) AS pendaftar,
       CAST(count(*) FILTER (WHERE p.status_diterima) AS BIGINT) AS diterima,
       CAST(count(DISTINCT CASE WHEN p.status_diterima AND e.id_mhs IS NOT NULL THEN p.id_mhs END) AS BIGINT) AS mendaftar_krs
FROM pendaftaran p LEFT JOIN e ON e.id_mhs = p.id_mhs GROUP BY ALL
"""

APPROX_HEAVY_HITTER_COURSES_SQL = f"""
WITH c AS (SELECT id_mk, count(*) AS n, sum(count(*)) OVER () AS total FROM krs GROUP BY id_mk)
SELECT id_mk, CAST(n AS BIGINT) AS perkiraan_jumlah, {percent_half_up_sql('n', 'total')} AS perkiraan_persen
FROM c WHERE n >= 0.02 * total
"""

# ---------------------------------------------------------------- co-enrolment clusters

COENROLMENT_MIN_STUDENTS = 30


def coenrolment_counts(krs: DataFrame) -> DataFrame:
    """(mk_a, mk_b, jumlah) with mk_a < mk_b: distinct (student, term) pairs enrolled in both courses.

    Rows are de-duplicated to (term, student, course) and hash-partitioned by
    (term, student), so each student-term lies in one task.  Inside a task the
    course pairs of each student-term are counted into one table per task with
    numpy, and only those per-task totals (at most one row per course pair) are
    shuffled and summed; no row per student and course pair is ever produced.
    """
    rows = (
        not_cancelled(krs).select("id_ta", "id_mhs", "id_mk").distinct()
        .repartition("id_ta", "id_mhs").sortWithinPartitions("id_ta", "id_mhs")
    )

    def count_pairs(batches):
        # Student-terms arrive sorted and contiguous; the last one of a batch may continue in
        # the next batch, so it is carried over.  Memory: one batch plus one count per pair.
        totals: dict[tuple[int, int], int] = {}
        carry = pd.DataFrame({"id_ta": [], "id_mhs": [], "id_mk": []})

        def add(part: pd.DataFrame) -> None:
            if len(part) < 2:
                return
            keys = part[["id_ta", "id_mhs"]].to_numpy()
            courses = part["id_mk"].to_numpy()
            starts = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)])
            ends = np.r_[starts[1:], len(courses)]
            local, idx = np.unique(courses, return_inverse=True)
            counts = np.zeros((len(local), len(local)), dtype=np.int64)
            for s, e in zip(starts, ends):
                if e - s > 1:
                    members = np.sort(idx[s:e])
                    a, b = np.triu_indices(e - s, 1)
                    np.add.at(counts, (members[a], members[b]), 1)
            for i, j in zip(*np.nonzero(counts)):
                key = (int(local[i]), int(local[j]))
                totals[key] = totals.get(key, 0) + int(counts[i, j])

        for batch in batches:
            if batch.empty:
                continue
            batch = pd.concat([carry, batch], ignore_index=True)
            last = (batch["id_ta"] == batch["id_ta"].iloc[-1]) & (batch["id_mhs"] == batch["id_mhs"].iloc[-1])
            carry = batch[last]
            add(batch[~last])
        add(carry)
        if totals:
            pairs = np.array(list(totals.keys()), dtype=np.int64)
            yield pd.DataFrame({"mk_a": pairs[:, 0], "mk_b": pairs[:, 1], "jumlah": list(totals.values())})

    partial = rows.mapInPandas(count_pairs, "mk_a long, mk_b long, jumlah long")
    return partial.groupBy("mk_a", "mk_b").agg(F.sum("jumlah").cast("bigint").alias("jumlah"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, komponen): the smallest node id reachable from each node, by min-label propagation.

    Each round every node takes the smallest label among itself and its
    neighbours; the labels are checkpointed each round so the plan does not
    grow, and the loop ends when a round changes nothing.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("komponen")).distinct().checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "komponen"
        )
        updated = labels.unionByName(offers).groupBy("node").agg(F.min("komponen").alias("komponen")).checkpoint()
        changed = updated.join(labels.withColumnRenamed("komponen", "_old"), "node").where(
            F.col("komponen") < F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            return labels


def course_coenrolment_components(krs: DataFrame, k: int = COENROLMENT_MIN_STUDENTS) -> DataFrame:
    """Courses grouped into clusters linked by at least ``k`` shared students in the same term."""
    links = coenrolment_counts(krs).where(F.col("jumlah") >= k).select(F.col("mk_a").alias("a"), F.col("mk_b").alias("b"))
    nodes = not_cancelled(krs).select(F.col("id_mk").alias("node")).distinct()
    labels = connected_components(nodes, links)
    size = F.count(F.lit(1)).over(Window.partitionBy("komponen"))
    return labels.select(F.col("node").alias("id_mk"), "komponen", size.cast("bigint").alias("ukuran"))


def course_coenrolment_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_coenrolment_components(SourceTables(spark, source_dir)["krs"])


COURSE_COENROLMENT_COMPONENTS_SQL = f"""
WITH RECURSIVE r AS (SELECT DISTINCT id_ta, id_mhs, id_mk FROM krs WHERE {_clean('status_krs')} <> 'dibatalkan'),
pairs AS (SELECT a.id_mk AS x, b.id_mk AS y FROM r a JOIN r b ON a.id_ta = b.id_ta AND a.id_mhs = b.id_mhs
          WHERE a.id_mk < b.id_mk GROUP BY 1, 2 HAVING count(*) >= 30),
e AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
nodes AS (SELECT DISTINCT id_mk FROM r),
reach(s, d) AS (SELECT id_mk, id_mk FROM nodes UNION SELECT reach.s, e.y FROM reach JOIN e ON e.x = reach.d),
comp AS (SELECT s AS id_mk, min(d) AS komponen FROM reach GROUP BY s)
SELECT id_mk, komponen, CAST(count(*) OVER (PARTITION BY komponen) AS BIGINT) AS ukuran FROM comp
"""
