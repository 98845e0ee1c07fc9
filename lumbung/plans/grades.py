"""Grade-level analytics: recomputed running GPAs, audits, distributions and samples.

All jobs start from distinct grade rows (identical copies of a grade id count
once) joined to their enrolment; grades without an enrolment are dropped.
Course credits and terms come from the fixed catalogue tables through
size-checked broadcast joins.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.functions.rounding import (
    mean_half_up,
    percent_half_up,
    percent_half_up_sql,
    ratio_half_up_decimal,
    ratio_half_up_sql,
)
from lumbung.operators.keys import bounded_broadcast, lookup
from lumbung.operators.windows import running_sums, sample_per_group, term_sort_key
from lumbung.plans.warehouse import DEFAULT_CREDITS, distinct_grades
from lumbung.sources.store import TableStore, work_dir
from lumbung.sources.tables import SourceTables

# Letters of the grading scale, best first, and their count column names.
LETTERS = [letter for _, letter, _ in C.GRADE_SCALE]


def letter_column_name(letter: str) -> str:
    """'A-' -> 'n_a_minus', 'B+' -> 'n_b_plus'."""
    return "n_" + letter.lower().replace("-", "_minus").replace("+", "_plus")


def grade_rows(nilai_mahasiswa: DataFrame, krs: DataFrame, krs_cols=("id_mhs", "id_mk", "id_ta", "id_dosen")) -> DataFrame:
    """Distinct grades joined to their enrolment (sort-merge on id_krs at scale)."""
    return distinct_grades(nilai_mahasiswa).join(krs.select("id_krs", *krs_cols), "id_krs", "inner")


def with_credits_and_points(rows: DataFrame, mata_kuliah: DataFrame) -> DataFrame:
    """Adds _points (grade points, NULL as 0), _credits (course credits, 3 when unknown) and _pc."""
    credits = bounded_broadcast(mata_kuliah.select("id_mk", "sks"))
    out = lookup(rows, credits, F.col("id_mk"), "id_mk", {"_credits": "sks"}, {"_credits": DEFAULT_CREDITS})
    points = F.coalesce(F.col("bobot_nilai"), F.lit(0).cast("decimal(3,1)"))
    return out.withColumns({"_points": points, "_pc": points * F.col("_credits")})


def with_term_key(rows: DataFrame, tahun_akademik: DataFrame) -> DataFrame:
    """Adds _term: the term's (start year, semester) position, unknown terms last."""
    terms = bounded_broadcast(tahun_akademik.select("id_ta", "tahun_mulai", "semester"))
    out = lookup(rows, terms, F.col("id_ta"), "id_ta", {"_tahun_mulai": "tahun_mulai", "_semester": "semester"})
    return out.withColumn("_term", term_sort_key("_tahun_mulai", "_semester")).drop("_tahun_mulai", "_semester")


def _gpa(pc_sum, credit_sum):
    """sum(points x credits) / max(sum(credits), 1), exactly half-up to 2 places."""
    return ratio_half_up_decimal(pc_sum, F.greatest(credit_sum, F.lit(1)), 2, num_scale=1, precision=4)


def running_gpa_rows(src: Mapping[str, DataFrame]) -> DataFrame:
    """Grade rows with their running term GPA (ip_hitung) and cumulative GPA (ipk_hitung),
    next to every stored grade column.

    Rows of a student are ordered by term (start year, semester; unknown terms
    last), then id_krs.  The term GPA resets each term; the cumulative one
    counts failed and repeated courses too.  The cumulative total is the sum of
    earlier terms' totals plus the running total within the term, so each
    window task holds one student-term, not a student's whole history.
    """
    rows = with_term_key(with_credits_and_points(grade_rows(src["nilai_mahasiswa"], src["krs"]), src["mata_kuliah"]),
                         src["tahun_akademik"])
    order = [F.col("id_krs"), F.col("id_nilai")]
    rows = running_sums(rows, ["id_mhs"], "_term", order, ["_pc", "_credits"])
    # Partitioned by a superset of the running-sum pieces (student, term position), so the
    # rows are already clustered for it and no further shuffle is needed.
    in_term = Window.partitionBy("id_mhs", "_term", "id_ta").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"_term_pc": F.sum("_pc").over(in_term), "_term_c": F.sum("_credits").over(in_term)})
    return rows.withColumns({
        "ip_hitung": _gpa(F.col("_term_pc"), F.col("_term_c")),
        "ipk_hitung": _gpa(F.col("_run__pc"), F.col("_run__credits")),
    })


def running_gpa_recompute(src: Mapping[str, DataFrame]) -> DataFrame:
    """Each grade row's running term GPA and running cumulative GPA."""
    return running_gpa_rows(src).select("id_nilai", "id_krs", "id_mhs", "id_ta", "ip_hitung", "ipk_hitung")


def stored_gpa_mismatch_report(src: Mapping[str, DataFrame]) -> DataFrame:
    """Grade rows whose stored term or cumulative GPA is missing or differs from the recomputed one.

    The stored values travel with the recomputed rows, so no second pass over the grades is needed.
    """
    rows = running_gpa_rows(src)
    bad = (
        F.col("ip_semester").isNull()
        | (F.col("ip_semester") != F.col("ip_hitung"))
        | F.col("ipk_kumulatif").isNull()
        | (F.col("ipk_kumulatif") != F.col("ipk_hitung"))
    )
    return rows.where(bad).select("id_nilai", "id_mhs", "ip_semester", "ip_hitung", "ipk_kumulatif", "ipk_hitung")


def student_term_gpa_summary(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per student and term: courses graded, credits graded and passed, and the term GPA."""
    rows = with_credits_and_points(grade_rows(src["nilai_mahasiswa"], src["krs"]), src["mata_kuliah"])
    agg = rows.groupBy("id_mhs", "id_ta").agg(
        F.count(F.lit(1)).alias("jumlah_mk"),
        F.sum("_credits").alias("sks_dinilai"),
        F.sum(F.when(F.col("_points") >= C.PASS_MIN_POINTS, F.col("_credits")).otherwise(F.lit(0))).alias("sks_lulus"),
        F.sum("_pc").alias("_pc"),
    )
    return agg.select(
        "id_mhs",
        "id_ta",
        F.col("jumlah_mk").cast("bigint"),
        F.col("sks_dinilai").cast("bigint"),
        F.col("sks_lulus").cast("bigint"),
        _gpa(F.col("_pc"), F.col("sks_dinilai")).alias("ip"),
    )


def term_gpa_change(src: Mapping[str, DataFrame]) -> DataFrame:
    """Each student's term GPA next to the previous graded term's GPA and the change."""
    summary = student_term_gpa_summary(src)
    terms = bounded_broadcast(src["tahun_akademik"].select("id_ta", "tahun_mulai", "semester"))
    known = summary.join(terms, "id_ta", "inner").withColumn("_term", term_sort_key())
    w = Window.partitionBy("id_mhs").orderBy("_term", "id_ta")
    prev_ta, prev_ip = F.lag("id_ta").over(w), F.lag("ip").over(w)
    return known.select(
        "id_mhs",
        "id_ta",
        "ip",
        prev_ta.alias("id_ta_sebelumnya"),
        prev_ip.alias("ip_sebelumnya"),
        (F.col("ip") - prev_ip).cast("decimal(5,2)").alias("selisih"),
    )


def course_retake_outcomes(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per student and course graded more than once: attempts, first and best points, last passed.

    First and last attempts come from min_by/max_by over the (term, id_krs)
    order inside one aggregation, which combines partially before the shuffle.
    """
    rows = with_term_key(grade_rows(src["nilai_mahasiswa"], src["krs"]), src["tahun_akademik"])
    points = F.coalesce(F.col("bobot_nilai"), F.lit(0).cast("decimal(3,1)"))
    order = F.struct(F.col("_term"), F.col("id_krs"), F.col("id_nilai"))
    agg = rows.withColumn("_points", points).groupBy("id_mhs", "id_mk").agg(
        F.count(F.lit(1)).alias("percobaan"),
        F.min_by("_points", order).alias("bobot_pertama"),
        F.max("_points").alias("bobot_terbaik"),
        F.max_by("_points", order).alias("_last"),
    )
    return agg.where(F.col("percobaan") >= 2).select(
        "id_mhs",
        "id_mk",
        F.col("percobaan").cast("bigint"),
        F.col("bobot_pertama").cast("decimal(3,1)"),
        F.col("bobot_terbaik").cast("decimal(3,1)"),
        C.pass_flag(F.col("_last")).alias("lulus_akhir"),
    )


def grade_scale_audit(src: Mapping[str, DataFrame]) -> DataFrame:
    """Letter and points recomputed from each score, next to the stored ones."""
    grades = distinct_grades(src["nilai_mahasiswa"]).where(F.col("nilai_angka").isNotNull())
    out = grades.select(
        "id_nilai",
        "nilai_angka",
        C.grade_letter("nilai_angka").alias("huruf_hitung"),
        C.grade_points("nilai_angka").alias("bobot_hitung"),
        C.clean_letter("nilai_huruf").alias("huruf_tersimpan"),
        F.col("bobot_nilai").alias("bobot_tersimpan"),
    )
    same = (F.col("huruf_tersimpan") == F.col("huruf_hitung")) & (F.col("bobot_tersimpan") == F.col("bobot_hitung"))
    return out.withColumn("cocok", F.when(same, F.lit(1)).otherwise(F.lit(0)))


def duplicate_grade_quarantine(nilai_mahasiswa: DataFrame, krs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): one clean row per grade id with an enrolment; quarantine rows
    (id_nilai, alasan, jumlah) for repeated ids ('duplikat') and ids without enrolment ('tanpa_krs')."""
    enrolments = krs.select("id_krs")
    clean = distinct_grades(nilai_mahasiswa).join(enrolments, "id_krs", "left_semi")
    repeated = (
        nilai_mahasiswa.groupBy("id_nilai").agg(F.count(F.lit(1)).alias("jumlah")).where(F.col("jumlah") > 1)
        .select("id_nilai", F.lit("duplikat").alias("alasan"), "jumlah")
    )
    orphans = (
        nilai_mahasiswa.join(enrolments, "id_krs", "left_anti").groupBy("id_nilai")
        .agg(F.count(F.lit(1)).alias("jumlah"))
        .select("id_nilai", F.lit("tanpa_krs").alias("alasan"), "jumlah")
    )
    quarantine = repeated.unionByName(orphans).select("id_nilai", "alasan", F.col("jumlah").cast("bigint"))
    return clean, quarantine


LATE_GRADE_DAYS = 180


def late_grade_entries(src: Mapping[str, DataFrame], batas_hari: int = LATE_GRADE_DAYS) -> DataFrame:
    """Grades entered more than ``batas_hari`` days after their enrolment."""
    return late_grades(grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_ta", "tanggal_krs")), batas_hari)


def late_grades(rows: DataFrame, batas_hari: int = LATE_GRADE_DAYS) -> DataFrame:
    delay = F.datediff("tgl_input", "tanggal_krs")
    return rows.where(delay > batas_hari).select(
        "id_nilai", "id_krs", "id_ta", "tanggal_krs", "tgl_input", delay.cast("int").alias("selisih_hari")
    )


def course_failure_rates(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per course and term: graded enrolments, failures below one grade point, failure percent."""
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_mk", "id_ta"))
    failed = F.coalesce(F.col("bobot_nilai"), F.lit(0)) < F.lit(C.PASS_MIN_POINTS)
    agg = rows.groupBy("id_mk", "id_ta").agg(
        F.count(F.lit(1)).alias("jumlah_nilai"), F.sum(failed.cast("int")).alias("jumlah_gagal")
    )
    return agg.select(
        "id_mk",
        "id_ta",
        F.col("jumlah_nilai").cast("bigint"),
        F.col("jumlah_gagal").cast("bigint"),
        percent_half_up(F.col("jumlah_gagal"), F.col("jumlah_nilai")).alias("persen_gagal"),
    )


def lecturer_grade_distribution(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per lecturer and cleaned letter: grades given and mean grade points (3 places)."""
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_dosen",))
    agg = rows.withColumn("huruf", C.clean_letter("nilai_huruf")).groupBy("id_dosen", "huruf").agg(
        F.count(F.lit(1)).alias("jumlah"), F.sum("bobot_nilai").alias("_sum"), F.count("bobot_nilai").alias("_n")
    )
    return agg.select(
        "id_dosen",
        "huruf",
        F.col("jumlah").cast("bigint"),
        F.when(F.col("_n") > 0, mean_half_up(F.col("_sum"), F.col("_n"), 3, scale=1)).alias("rata_rata_bobot"),
    )


def grade_distribution_pivot(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per term, one count column per letter grade plus n_lain for missing or other letters.

    The letter set is fixed, so the pivot is a single aggregation of
    conditional counts; no pass to discover pivot values is needed.
    """
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_ta",)).withColumn("_huruf", C.clean_letter("nilai_huruf"))
    counts = [F.sum((F.col("_huruf") == F.lit(letter)).cast("int")).alias(letter_column_name(letter)) for letter in LETTERS]
    agg = rows.groupBy("id_ta").agg(F.count(F.lit(1)).alias("_n"), *[F.coalesce(c, F.lit(0)) for c in counts])
    agg = agg.toDF("id_ta", "_n", *[letter_column_name(x) for x in LETTERS])
    known = sum((F.col(letter_column_name(x)) for x in LETTERS), F.lit(0))
    return agg.select(
        "id_ta",
        *[F.col(letter_column_name(x)).cast("bigint") for x in LETTERS],
        (F.col("_n") - known).cast("bigint").alias("n_lain"),
    )


SAMPLE_SEED = 42
SAMPLE_SIZE = 50


def sample_grades_per_programme(src: Mapping[str, DataFrame], n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Repeatable sample of up to ``n`` grade rows per study programme, for manual review."""
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_mhs",))
    rows = rows.join(src["mahasiswa"].select("id_mhs", "id_prodi"), "id_mhs", "inner")
    picked = sample_per_group(rows, ["id_prodi"], "id_nilai", n, seed)
    return picked.select("id_prodi", "urutan", "id_nilai", "id_mhs", "nilai_angka")


def approx_gpa_quantiles_by_programme(src: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of cumulative GPA per programme (mergeable quantile sketches,
    rank error at most n / accuracy), with the exact row count."""
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_mhs",))
    rows = rows.join(src["mahasiswa"].select("id_mhs", "id_prodi"), "id_mhs", "inner")
    values = rows.where(F.col("ipk_kumulatif").isNotNull() & (F.col("ipk_kumulatif") != 0))
    agg = values.groupBy("id_prodi").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("ipk_kumulatif").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "id_prodi", F.col("n").cast("bigint"), F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


# ---------------------------------------------------------------- jobs


def running_gpa_recompute_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_gpa_recompute(SourceTables(spark, source_dir))


def stored_gpa_mismatch_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stored_gpa_mismatch_report(SourceTables(spark, source_dir))


def student_term_gpa_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return student_term_gpa_summary(SourceTables(spark, source_dir))


def term_gpa_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return term_gpa_change(SourceTables(spark, source_dir))


def course_retake_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_retake_outcomes(SourceTables(spark, source_dir))


def grade_scale_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return grade_scale_audit(SourceTables(spark, source_dir))


def duplicate_grade_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean grade table and the quarantine; return the quarantine."""
    src = SourceTables(spark, source_dir)
    clean, quarantine = duplicate_grade_quarantine(src["nilai_mahasiswa"], src["krs"])
    store = TableStore(spark, work_dir(spark, "grade-quarantine", source_dir))
    store.publish("nilai_mahasiswa_bersih", clean)
    store.publish("nilai_mahasiswa_karantina", quarantine)
    return store.read("nilai_mahasiswa_karantina")


def late_grade_entries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_grade_entries(SourceTables(spark, source_dir))


def course_failure_rates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_failure_rates(SourceTables(spark, source_dir))


def lecturer_grade_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lecturer_grade_distribution(SourceTables(spark, source_dir))


def grade_distribution_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return grade_distribution_pivot(SourceTables(spark, source_dir))


def sample_grades_per_programme_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_grades_per_programme(SourceTables(spark, source_dir))


def approx_gpa_quantiles_by_programme_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_gpa_quantiles_by_programme(SourceTables(spark, source_dir))


# ---------------------------------------------------------------- reference SQL

_STRIP = r"'^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$'"
_GRADE_ROWS = """
grades AS (SELECT DISTINCT * FROM nilai_mahasiswa),
rows AS (
  SELECT g.*, k.id_mhs, k.id_mk, k.id_ta, k.id_dosen, k.tanggal_krs,
         coalesce(g.bobot_nilai, 0) AS points, coalesce(mk.sks, 3) AS credits,
         coalesce(g.bobot_nilai, 0) * coalesce(mk.sks, 3) AS pc,
         coalesce(t.tahun_mulai * 10 + t.semester, 1000000000) AS term_key
  FROM grades g JOIN krs k USING (id_krs)
  LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk
  LEFT JOIN tahun_akademik t ON t.id_ta = k.id_ta)
"""

def _gpa_sql(pc: str, c: str) -> str:
    return f"CAST({ratio_half_up_sql(pc, f'greatest({c}, 1)', 2, 1)} AS DECIMAL(4,2))"


_TERM_W = "OVER (PARTITION BY id_mhs, id_ta ORDER BY id_krs, id_nilai ROWS UNBOUNDED PRECEDING)"
_CUM_W = "OVER (PARTITION BY id_mhs ORDER BY term_key, id_krs, id_nilai ROWS UNBOUNDED PRECEDING)"

RUNNING_GPA_RECOMPUTE_SQL = f"""
WITH {_GRADE_ROWS}
SELECT id_nilai, id_krs, id_mhs, id_ta,
       {_gpa_sql(f'sum(pc) {_TERM_W}', f'sum(credits) {_TERM_W}')} AS ip_hitung,
       {_gpa_sql(f'sum(pc) {_CUM_W}', f'sum(credits) {_CUM_W}')} AS ipk_hitung
FROM rows
"""

STORED_GPA_MISMATCH_REPORT_SQL = f"""
WITH r AS ({RUNNING_GPA_RECOMPUTE_SQL}), g AS (SELECT DISTINCT * FROM nilai_mahasiswa)
SELECT r.id_nilai, r.id_mhs, g.ip_semester, r.ip_hitung, g.ipk_kumulatif, r.ipk_hitung
FROM r JOIN g USING (id_nilai)
WHERE g.ip_semester IS NULL OR g.ip_semester <> r.ip_hitung OR g.ipk_kumulatif IS NULL
   OR g.ipk_kumulatif <> r.ipk_hitung
"""

STUDENT_TERM_GPA_SUMMARY_SQL = f"""
WITH {_GRADE_ROWS}
SELECT id_mhs, id_ta, CAST(count(*) AS BIGINT) AS jumlah_mk, CAST(sum(credits) AS BIGINT) AS sks_dinilai,
       CAST(sum(CASE WHEN points >= 1.0 THEN credits ELSE 0 END) AS BIGINT) AS sks_lulus,
       {_gpa_sql('sum(pc)', 'sum(credits)')} AS ip
FROM rows GROUP BY id_mhs, id_ta
"""

TERM_GPA_CHANGE_SQL = f"""
WITH s AS ({STUDENT_TERM_GPA_SUMMARY_SQL}),
k AS (SELECT s.*, t.tahun_mulai * 10 + t.semester AS term_key FROM s JOIN tahun_akademik t USING (id_ta))
SELECT id_mhs, id_ta, ip,
       lag(id_ta) OVER (PARTITION BY id_mhs ORDER BY term_key, id_ta) AS id_ta_sebelumnya,
       lag(ip) OVER (PARTITION BY id_mhs ORDER BY term_key, id_ta) AS ip_sebelumnya,
       CAST(ip - lag(ip) OVER (PARTITION BY id_mhs ORDER BY term_key, id_ta) AS DECIMAL(5,2)) AS selisih
FROM k
"""

COURSE_RETAKE_OUTCOMES_SQL = f"""
WITH {_GRADE_ROWS},
o AS (SELECT *, row_number() OVER (PARTITION BY id_mhs, id_mk ORDER BY term_key, id_krs, id_nilai) AS rn_first,
             row_number() OVER (PARTITION BY id_mhs, id_mk ORDER BY term_key DESC, id_krs DESC, id_nilai DESC) AS rn_last
      FROM rows)
SELECT id_mhs, id_mk, CAST(count(*) AS BIGINT) AS percobaan,
       CAST(max(CASE WHEN rn_first = 1 THEN points END) AS DECIMAL(3,1)) AS bobot_pertama,
       CAST(max(points) AS DECIMAL(3,1)) AS bobot_terbaik,
       max(CASE WHEN rn_last = 1 THEN CASE WHEN points >= 1.0 THEN 1 ELSE 0 END END) AS lulus_akhir
FROM o GROUP BY id_mhs, id_mk HAVING count(*) >= 2
"""

GRADE_SCALE_AUDIT_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM nilai_mahasiswa WHERE nilai_angka IS NOT NULL),
s AS (
  SELECT id_nilai, nilai_angka,
    CASE WHEN nilai_angka >= 85 THEN 'A' WHEN nilai_angka >= 80 THEN 'A-' WHEN nilai_angka >= 75 THEN 'B+'
         WHEN nilai_angka >= 70 THEN 'B' WHEN nilai_angka >= 65 THEN 'B-' WHEN nilai_angka >= 60 THEN 'C+'
         WHEN nilai_angka >= 55 THEN 'C' WHEN nilai_angka >= 45 THEN 'D' ELSE 'E' END AS huruf_hitung,
    CAST(CASE WHEN nilai_angka >= 85 THEN 4.0 WHEN nilai_angka >= 80 THEN 3.7 WHEN nilai_angka >= 75 THEN 3.3
         WHEN nilai_angka >= 70 THEN 3.0 WHEN nilai_angka >= 65 THEN 2.7 WHEN nilai_angka >= 60 THEN 2.3
         WHEN nilai_angka >= 55 THEN 2.0 WHEN nilai_angka >= 45 THEN 1.0 ELSE 0.0 END AS DECIMAL(3,1)) AS bobot_hitung,
    upper(regexp_replace(nilai_huruf, {_STRIP}, '', 'g')) AS huruf_tersimpan, bobot_nilai AS bobot_tersimpan
  FROM g)
SELECT *, CASE WHEN huruf_tersimpan = huruf_hitung AND bobot_tersimpan = bobot_hitung THEN 1 ELSE 0 END AS cocok FROM s
"""

DUPLICATE_GRADE_QUARANTINE_SQL = """
SELECT id_nilai, 'duplikat' AS alasan, CAST(count(*) AS BIGINT) AS jumlah FROM nilai_mahasiswa
GROUP BY id_nilai HAVING count(*) > 1
UNION ALL
SELECT n.id_nilai, 'tanpa_krs' AS alasan, CAST(count(*) AS BIGINT) AS jumlah FROM nilai_mahasiswa n
WHERE NOT EXISTS (SELECT 1 FROM krs k WHERE k.id_krs = n.id_krs) GROUP BY n.id_nilai
"""

LATE_GRADE_ENTRIES_SQL = f"""
WITH {_GRADE_ROWS}
SELECT id_nilai, id_krs, id_ta, tanggal_krs, tgl_input, CAST(tgl_input - tanggal_krs AS INTEGER) AS selisih_hari
FROM rows WHERE tgl_input - tanggal_krs > 180
"""

COURSE_FAILURE_RATES_SQL = f"""
WITH {_GRADE_ROWS}
SELECT id_mk, id_ta, CAST(count(*) AS BIGINT) AS jumlah_nilai,
       CAST(sum(CASE WHEN points < 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS jumlah_gagal,
       {percent_half_up_sql('sum(CASE WHEN points < 1.0 THEN 1 ELSE 0 END)', 'count(*)')} AS persen_gagal
FROM rows GROUP BY id_mk, id_ta
"""

LECTURER_GRADE_DISTRIBUTION_SQL = f"""
WITH {_GRADE_ROWS}
SELECT id_dosen, upper(regexp_replace(nilai_huruf, {_STRIP}, '', 'g')) AS huruf, CAST(count(*) AS BIGINT) AS jumlah,
       CASE WHEN count(bobot_nilai) > 0
            THEN {ratio_half_up_sql('sum(bobot_nilai)', 'count(bobot_nilai)', 3, 1)} END AS rata_rata_bobot
FROM rows GROUP BY ALL
"""

GRADE_DISTRIBUTION_PIVOT_SQL = f"""
WITH {_GRADE_ROWS},
l AS (SELECT id_ta, upper(regexp_replace(nilai_huruf, {_STRIP}, '', 'g')) AS h FROM rows)
SELECT id_ta,
  {", ".join(f"CAST(count(*) FILTER (WHERE h = '{x}') AS BIGINT) AS {letter_column_name(x)}" for x in LETTERS)},
  CAST(count(*) FILTER (WHERE h IS NULL OR h NOT IN ({", ".join(f"'{x}'" for x in LETTERS)})) AS BIGINT) AS n_lain
FROM l GROUP BY id_ta
"""

SAMPLE_GRADES_PER_PROGRAMME_SQL = f"""
WITH {_GRADE_ROWS},
s AS (SELECT m.id_prodi, r.id_nilai, r.id_mhs, r.nilai_angka,
             CAST(('0x' || substr(md5('42:' || CAST(r.id_nilai AS VARCHAR)), 1, 8)) AS UBIGINT) AS h
      FROM rows r JOIN mahasiswa m USING (id_mhs)),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY id_prodi ORDER BY h, id_nilai) AS INTEGER) AS urutan FROM s)
SELECT id_prodi, urutan, id_nilai, id_mhs, nilai_angka FROM o WHERE urutan <= 50
"""

# ---------------------------------------------------------------- added analyses


def course_pass_rate_by_lecturer_rank(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per lecturer academic rank and term: graded rows, passed rows and the pass percent.

    Grades of lecturers missing from the lecturer table, or without a rank, form
    the NULL rank group.  Lecturers are few next to grades, so their ranks join
    through a size-checked broadcast.
    """
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_dosen", "id_ta"))
    ranks = bounded_broadcast(src["dosen"].select("id_dosen", "jabatan_akademik"))
    rows = lookup(rows, ranks, F.col("id_dosen"), "id_dosen", {"jabatan_akademik": "jabatan_akademik"})
    passed = C.pass_flag("bobot_nilai")
    agg = rows.groupBy("jabatan_akademik", "id_ta").agg(
        F.count(F.lit(1)).alias("jumlah_nilai"), F.sum(passed).alias("jumlah_lulus")
    )
    return agg.select(
        "jabatan_akademik", "id_ta", F.col("jumlah_nilai").cast("bigint"), F.col("jumlah_lulus").cast("bigint"),
        percent_half_up(F.col("jumlah_lulus"), F.col("jumlah_nilai")).alias("persen_lulus"),
    )


def late_enrolment_outcomes(src: Mapping[str, DataFrame]) -> DataFrame:
    """Grade outcomes by enrolment timing: 'awal' (before the term's enrolment month),
    'tepat' (inside it), 'terlambat' (after it) or 'lain' (no enrolment month, e.g. short terms).
    Per timing: graded rows, pass percent and mean grade points (NULL points as 0), 3 places."""
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_ta", "tanggal_krs"))
    terms = bounded_broadcast(src["tahun_akademik"].select("id_ta", "tahun_mulai", "semester"))
    rows = lookup(rows, terms, F.col("id_ta"), "id_ta", {"_y": "tahun_mulai", "_s": "semester"})
    start = C.enrolment_window_start("_y", "_s")
    timing = (
        F.when(start.isNull(), F.lit("lain"))
        .when(F.col("tanggal_krs") < start, F.lit("awal"))
        .when(F.col("tanggal_krs") > F.last_day(start), F.lit("terlambat"))
        .otherwise(F.lit("tepat"))
    )
    points = F.coalesce(F.col("bobot_nilai"), F.lit(0).cast("decimal(3,1)"))
    agg = rows.withColumn("waktu_krs", timing).groupBy("waktu_krs").agg(
        F.count(F.lit(1)).alias("jumlah_nilai"), F.sum(C.pass_flag("bobot_nilai")).alias("_lulus"),
        F.sum(points).alias("_points"),
    )
    return agg.select(
        "waktu_krs", F.col("jumlah_nilai").cast("bigint"),
        percent_half_up(F.col("_lulus"), F.col("jumlah_nilai")).alias("persen_lulus"),
        mean_half_up(F.col("_points"), F.col("jumlah_nilai"), 3, scale=1).alias("rata_rata_bobot"),
    )


def course_pass_rate_by_lecturer_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return course_pass_rate_by_lecturer_rank(SourceTables(spark, source_dir))


def late_enrolment_outcomes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_enrolment_outcomes(SourceTables(spark, source_dir))


COURSE_PASS_RATE_BY_LECTURER_RANK_SQL = f"""
WITH {_GRADE_ROWS}
SELECT d.jabatan_akademik, r.id_ta, CAST(count(*) AS BIGINT) AS jumlah_nilai,
       CAST(count(*) FILTER (WHERE r.points >= 1.0) AS BIGINT) AS jumlah_lulus,
       {percent_half_up_sql('count(*) FILTER (WHERE r.points >= 1.0)', 'count(*)')} AS persen_lulus
FROM rows r LEFT JOIN dosen d ON d.id_dosen = r.id_dosen
GROUP BY d.jabatan_akademik, r.id_ta
"""

LATE_ENROLMENT_OUTCOMES_SQL = f"""
WITH {_GRADE_ROWS},
w AS (SELECT r.*, CASE t.semester WHEN 1 THEN make_date(t.tahun_mulai, 8, 1)
                                  WHEN 2 THEN make_date(t.tahun_mulai, 2, 1) END AS awal
      FROM rows r LEFT JOIN tahun_akademik t ON t.id_ta = r.id_ta),
c AS (SELECT *, CASE WHEN awal IS NULL THEN 'lain' WHEN tanggal_krs < awal THEN 'awal'
                     WHEN tanggal_krs > last_day(awal) THEN 'terlambat' ELSE 'tepat' END AS waktu_krs FROM w)
SELECT waktu_krs, CAST(count(*) AS BIGINT) AS jumlah_nilai,
       {percent_half_up_sql('count(*) FILTER (WHERE points >= 1.0)', 'count(*)')} AS persen_lulus,
       {ratio_half_up_sql('sum(points)', 'count(*)', 3, 1)} AS rata_rata_bobot
FROM c GROUP BY waktu_krs
"""
