"""The four warehouse KPIs and their first-rows and approximate variants.

Each KPI reads the published warehouse.  Distinct student counts are reduced
per (group, student) before the final aggregate, so the only shuffles carry
pre-aggregated rows; the small dimensions are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.functions.rounding import decimal_half_up, guarded_percent, mean_half_up, ratio_half_up
from lumbung.functions.rounding import guarded_percent_sql as _pct_sql
from lumbung.functions.rounding import ratio_half_up_sql as _ratio_sql
from lumbung.operators.keys import bounded_broadcast
from lumbung.plans.warehouse import FIRST_LOAD_WAREHOUSE_CTES as _WH
from lumbung.sources.csv_files import write_csv
from lumbung.sources.schemas import WAREHOUSE_TABLES


def _kpi1_order():
    return [F.col("tahun_akademik").asc(), F.col("rasio_tepat_waktu_pct").desc(),
            F.col("nama_prodi").asc(), F.col("jenjang").asc()]


def _passed_by_programme_year(wh: Mapping[str, DataFrame]) -> DataFrame:
    """Passed-course rows with programme name, level and academic year."""
    facts = wh["fact_kelulusan"].where(F.col("lulus_flag") == 1).select(
        "sk_prodi", "sk_waktu", "sk_mahasiswa", "tepat_waktu_flag"
    )
    prodi = bounded_broadcast(wh["dim_prodi"].select("sk_prodi", "nama_prodi", "jenjang"))
    waktu = bounded_broadcast(wh["dim_waktu"].select("sk_waktu", "tahun_akademik"))
    return facts.join(prodi, "sk_prodi").join(waktu, "sk_waktu")


def kpi_on_time_ratio(wh: Mapping[str, DataFrame]) -> DataFrame:
    """KPI 1: per programme name, level and year, distinct students who passed a course,
    how many of them graduate on time, and the percentage (half-up, 2 places)."""
    keys = ["nama_prodi", "jenjang", "tahun_akademik"]
    per_student = _passed_by_programme_year(wh).groupBy(*keys, "sk_mahasiswa").agg(
        F.max("tepat_waktu_flag").alias("_on_time")
    )
    counts = per_student.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_mahasiswa_lulus"), F.sum("_on_time").alias("lulus_tepat_waktu")
    )
    return counts.select(
        *keys,
        F.col("total_mahasiswa_lulus").cast("bigint"),
        F.col("lulus_tepat_waktu").cast("bigint"),
        guarded_percent(F.col("lulus_tepat_waktu"), F.col("total_mahasiswa_lulus")).alias("rasio_tepat_waktu_pct"),
    ).orderBy(*_kpi1_order())


def approx_kpi_on_time_ratio(wh: Mapping[str, DataFrame], rsd: float = 0.02) -> DataFrame:
    """KPI 1 with HyperLogLog++ distinct counts: one aggregation, no per-student shuffle.

    A relative standard deviation of 2% keeps 5% error at 2.5 standard
    deviations; small counts fall in the sketch's exact linear-counting range.
    """
    keys = ["nama_prodi", "jenjang", "tahun_akademik"]
    rows = _passed_by_programme_year(wh)
    counts = rows.groupBy(*keys).agg(
        F.approx_count_distinct("sk_mahasiswa", rsd).alias("_total"),
        F.approx_count_distinct(F.when(F.col("tepat_waktu_flag") == 1, F.col("sk_mahasiswa")), rsd).alias("_on"),
    )
    on_time = F.least(F.col("_on"), F.col("_total"))
    return counts.select(
        *keys,
        F.col("_total").cast("bigint").alias("total_mahasiswa_lulus"),
        on_time.cast("bigint").alias("lulus_tepat_waktu"),
        guarded_percent(on_time, F.col("_total")).alias("rasio_tepat_waktu_pct"),
    ).orderBy(*_kpi1_order())


def top_programmes_on_time(kpi1: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` KPI 1 rows by percentage, then students; ``peringkat`` is the position."""
    order = [
        F.col("rasio_tepat_waktu_pct").desc(),
        F.col("total_mahasiswa_lulus").desc(),
        F.col("nama_prodi").asc(),
        F.col("jenjang").asc(),
        F.col("tahun_akademik").asc(),
    ]
    # The limit is the feature (a first-rows preview); Spark plans it as a top-k.
    top = kpi1.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("peringkat"),
        "nama_prodi", "jenjang", "tahun_akademik", "total_mahasiswa_lulus", "lulus_tepat_waktu",
        "rasio_tepat_waktu_pct",
    ).orderBy("peringkat")


def kpi_gpa_trend(wh: Mapping[str, DataFrame]) -> DataFrame:
    """KPI 2: per year and semester, mean/min/max cumulative GPA over grade rows (3 places)
    and distinct students; short terms with no label form their own group."""
    facts = wh["fact_kelulusan"].where(F.col("ipk_kumulatif").isNotNull()).select(
        "sk_waktu", "sk_mahasiswa", "ipk_kumulatif"
    )
    waktu = bounded_broadcast(
        wh["dim_waktu"].select("sk_waktu", "tahun_akademik", "label_semester", "periode_label", "semester")
    )
    keys = ["tahun_akademik", "label_semester", "periode_label"]
    agg = facts.join(waktu, "sk_waktu").groupBy(*keys).agg(
        F.sum("ipk_kumulatif").alias("_sum"),
        F.count("ipk_kumulatif").alias("_n"),
        F.min("ipk_kumulatif").alias("_min"),
        F.max("ipk_kumulatif").alias("_max"),
        F.count_distinct("sk_mahasiswa").alias("jumlah_mahasiswa"),
        F.min("semester").alias("_semester"),
    )
    return agg.orderBy(
        F.col("tahun_akademik").asc(), F.col("_semester").asc(), F.col("label_semester").asc_nulls_last()
    ).select(
        *keys,
        mean_half_up(F.col("_sum"), F.col("_n"), 3, scale=3).alias("rata_rata_ipk"),
        decimal_half_up(F.col("_min"), 3).alias("ipk_min"),
        decimal_half_up(F.col("_max"), 3).alias("ipk_max"),
        F.col("jumlah_mahasiswa").cast("bigint"),
    )


def kpi_wage_vs_gpa(wh: Mapping[str, DataFrame]) -> DataFrame:
    """KPI 3: per province of origin with its wage band and latest wage in millions,
    mean cumulative GPA over grade rows and distinct students."""
    facts = wh["fact_kelulusan"].where(F.col("ipk_kumulatif").isNotNull()).select(
        "sk_demografi", "sk_mahasiswa", "ipk_kumulatif"
    )
    demo = bounded_broadcast(
        wh["dim_demografi_ekonomi"].select("sk_demografi", "nama_provinsi", "kategori_ekonomi", "ump_terbaru")
    )
    keys = ["nama_provinsi", "kategori_ekonomi", "ump_terbaru"]
    agg = facts.join(demo, "sk_demografi").groupBy(*keys).agg(
        F.sum("ipk_kumulatif").alias("_sum"),
        F.count("ipk_kumulatif").alias("_n"),
        F.count_distinct("sk_mahasiswa").alias("jumlah_mahasiswa"),
    )
    return agg.orderBy(F.col("ump_terbaru").desc(), F.col("nama_provinsi").asc()).select(
        "nama_provinsi",
        "kategori_ekonomi",
        ratio_half_up(F.col("ump_terbaru"), F.lit(1_000_000), 2).alias("ump_juta"),
        mean_half_up(F.col("_sum"), F.col("_n"), 3, scale=3).alias("rata_rata_ipk"),
        F.col("jumlah_mahasiswa").cast("bigint"),
    )


def kpi_accreditation_vs_gpa(wh: Mapping[str, DataFrame]) -> DataFrame:
    """KPI 4: per school accreditation and programme name (levels merged), over current
    student versions: mean cumulative GPA, mean score and distinct students.

    Grade rows are first reduced to one row per (student, programme name), so the
    join to the large student dimension carries pre-aggregated rows only.
    """
    facts = wh["fact_kelulusan"].where(F.col("ipk_kumulatif").isNotNull()).select(
        "sk_mahasiswa", "sk_prodi", "ipk_kumulatif", "nilai_angka"
    )
    prodi = bounded_broadcast(wh["dim_prodi"].select("sk_prodi", "nama_prodi"))
    per_student = facts.join(prodi, "sk_prodi").groupBy("sk_mahasiswa", "nama_prodi").agg(
        F.sum("ipk_kumulatif").alias("_ipk_sum"),
        F.count("ipk_kumulatif").alias("_ipk_n"),
        F.sum("nilai_angka").alias("_nilai_sum"),
        F.count("nilai_angka").alias("_nilai_n"),
    )
    students = wh["dim_mahasiswa"].where(F.col("is_current") == 1).select(
        "sk_mahasiswa", F.col("akreditasi_sma_asal").alias("akreditasi_sma")
    )
    agg = per_student.join(students, "sk_mahasiswa").groupBy("akreditasi_sma", "nama_prodi").agg(
        F.sum("_ipk_sum").alias("_ipk_sum"),
        F.sum("_ipk_n").alias("_ipk_n"),
        F.sum("_nilai_sum").alias("_nilai_sum"),
        F.sum("_nilai_n").alias("_nilai_n"),
        F.count(F.lit(1)).alias("jumlah_mahasiswa"),
    )
    out = agg.select(
        "akreditasi_sma",
        "nama_prodi",
        mean_half_up(F.col("_ipk_sum"), F.col("_ipk_n"), 3, scale=3).alias("rata_rata_ipk"),
        F.when(F.col("_nilai_n") > 0, mean_half_up(F.col("_nilai_sum"), F.col("_nilai_n"), 2, scale=2)).alias(
            "rata_rata_nilai"
        ),
        F.col("jumlah_mahasiswa").cast("bigint"),
    )
    return out.orderBy(
        F.col("akreditasi_sma").asc_nulls_first(), F.col("rata_rata_ipk").desc(), F.col("nama_prodi").asc()
    )


def programme_accreditation_vs_gpa(wh: Mapping[str, DataFrame]) -> DataFrame:
    """Mean cumulative GPA over grade rows, distinct students and rows by the accreditation
    of the course's programme."""
    facts = wh["fact_kelulusan"].where(F.col("ipk_kumulatif").isNotNull()).select(
        "sk_prodi", "sk_mahasiswa", "ipk_kumulatif"
    )
    prodi = bounded_broadcast(wh["dim_prodi"].select("sk_prodi", "akreditasi_prodi"))
    agg = facts.join(prodi, "sk_prodi").groupBy("akreditasi_prodi").agg(
        F.sum("ipk_kumulatif").alias("_sum"),
        F.count("ipk_kumulatif").alias("_n"),
        F.count_distinct("sk_mahasiswa").alias("jumlah_mahasiswa"),
    )
    return agg.orderBy("akreditasi_prodi").select(
        "akreditasi_prodi",
        mean_half_up(F.col("_sum"), F.col("_n"), 3, scale=3).alias("rata_rata_ipk"),
        F.col("jumlah_mahasiswa").cast("bigint"),
        F.col("_n").cast("bigint").alias("jumlah_baris"),
    )


KPI_FILES = {
    "kpi1_rasio_kelulusan": kpi_on_time_ratio,
    "kpi2_tren_ipk": kpi_gpa_trend,
    "kpi3_korelasi_ump_ipk": kpi_wage_vs_gpa,
    "kpi4_korelasi_akreditasi_ipk": kpi_accreditation_vs_gpa,
}


# Text columns that name a row of each KPI; the other columns are its measures.
KPI_GROUPS = {
    "kpi1_rasio_kelulusan": ["nama_prodi", "jenjang", "tahun_akademik"],
    "kpi2_tren_ipk": ["tahun_akademik", "label_semester", "periode_label"],
    "kpi3_korelasi_ump_ipk": ["nama_provinsi", "kategori_ekonomi"],
    "kpi4_korelasi_akreditasi_ipk": ["akreditasi_sma", "nama_prodi"],
}


def export_kpi(wh: Mapping[str, DataFrame], name: str, out_dir: str) -> DataFrame:
    """The KPI called ``name``, computed once and written to ``out_dir`` as an ordered CSV file with a header.

    The result is kept as a small Parquet table beside the CSV file and read
    back from it, in order, so that later uses do not read the facts again.
    """
    result = KPI_FILES[name](wh)
    kept = f"{out_dir.rstrip('/')}/{name}-tabel"
    placed = result.withColumn("_place", F.monotonically_increasing_id())
    placed.repartition(1).sortWithinPartitions("_place").drop("_place").write.parquet(kept)
    table = result.sparkSession.read.schema(result.schema).parquet(kept)
    write_csv(table, f"{out_dir.rstrip('/')}/{name}")
    return table


def kpi_measures(results: Mapping[str, DataFrame]) -> DataFrame:
    """KPI results in long form: ``kpi``, up to three group names, ``ukuran`` (the measure) and ``nilai``, NULLs kept."""
    parts = []
    for name, table in results.items():
        groups = KPI_GROUPS[name]
        measures = [c for c in table.columns if c not in groups]
        named = [F.col(c).cast("string") for c in groups] + [F.lit(None).cast("string")] * (3 - len(groups))
        pairs = F.array(*(F.struct(F.lit(c).alias("ukuran"), F.col(c).cast("double").alias("nilai")) for c in measures))
        parts.append(table.select(
            F.lit(name.split("_")[0]).alias("kpi"), *(c.alias(f"kelompok_{i}") for i, c in enumerate(named, 1)), F.inline(pairs)
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_kpi_exports(spark: SparkSession, wh: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the four KPIs as ordered, headered UTF-8 CSV files and report row counts.

    Each file is published on its own (a failed write raises and leaves the
    files already written intact).  Returns (nama, jenis, jumlah_baris) for
    every warehouse table ('tabel') and every KPI file ('kpi').
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        parts.append(
            wh[name].agg(F.count(F.lit(1)).alias("jumlah_baris")).select(
                F.lit(name).alias("nama"), F.lit("tabel").alias("jenis"), "jumlah_baris"
            )
        )
    for name, kpi in KPI_FILES.items():
        path = write_csv(kpi(wh), f"{out_dir.rstrip('/')}/{name}")
        written = spark.read.option("header", True).csv(path)
        parts.append(
            written.agg(F.count(F.lit(1)).alias("jumlah_baris")).select(
                F.lit(name).alias("nama"), F.lit("kpi").alias("jenis"), "jumlah_baris"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("nama", "jenis", F.col("jumlah_baris").cast("bigint"))


# ---------------------------------------------------------------- reference SQL

KPI_ON_TIME_RATIO_SQL = f"""
WITH {_WH},
passed AS (
  SELECT p.nama_prodi, p.jenjang, w.tahun_akademik, f.sk_mahasiswa, max(f.tepat_waktu_flag) AS on_time
  FROM fact_kelulusan f JOIN dim_prodi p USING (sk_prodi) JOIN dim_waktu w USING (sk_waktu)
  WHERE f.lulus_flag = 1 GROUP BY ALL),
counts AS (
  SELECT nama_prodi, jenjang, tahun_akademik, count(*) AS total, sum(on_time) AS on_time
  FROM passed GROUP BY ALL)
SELECT nama_prodi, jenjang, tahun_akademik, CAST(total AS BIGINT) AS total_mahasiswa_lulus,
       CAST(on_time AS BIGINT) AS lulus_tepat_waktu, {_pct_sql('on_time', 'total')} AS rasio_tepat_waktu_pct
FROM counts
ORDER BY tahun_akademik, rasio_tepat_waktu_pct DESC, nama_prodi, jenjang
"""

KPI_GPA_TREND_SQL = f"""
WITH {_WH}
SELECT w.tahun_akademik, w.label_semester, w.periode_label,
       {_ratio_sql('sum(f.ipk_kumulatif)', 'count(f.ipk_kumulatif)', 3, 3)} AS rata_rata_ipk,
       CAST(min(f.ipk_kumulatif) AS DOUBLE) AS ipk_min, CAST(max(f.ipk_kumulatif) AS DOUBLE) AS ipk_max,
       CAST(count(DISTINCT f.sk_mahasiswa) AS BIGINT) AS jumlah_mahasiswa
FROM fact_kelulusan f JOIN dim_waktu w USING (sk_waktu)
WHERE f.ipk_kumulatif IS NOT NULL
GROUP BY w.tahun_akademik, w.label_semester, w.periode_label
ORDER BY w.tahun_akademik, min(w.semester), w.label_semester NULLS LAST
"""

KPI_WAGE_VS_GPA_SQL = f"""
WITH {_WH}
SELECT d.nama_provinsi, d.kategori_ekonomi, {_ratio_sql('d.ump_terbaru', '1000000', 2)} AS ump_juta,
       {_ratio_sql('sum(f.ipk_kumulatif)', 'count(f.ipk_kumulatif)', 3, 3)} AS rata_rata_ipk,
       CAST(count(DISTINCT f.sk_mahasiswa) AS BIGINT) AS jumlah_mahasiswa
FROM fact_kelulusan f JOIN dim_demografi_ekonomi d USING (sk_demografi)
WHERE f.ipk_kumulatif IS NOT NULL
GROUP BY d.nama_provinsi, d.kategori_ekonomi, d.ump_terbaru
ORDER BY d.ump_terbaru DESC, d.nama_provinsi
"""

KPI_ACCREDITATION_VS_GPA_SQL = f"""
WITH {_WH}
SELECT m.akreditasi_sma_asal AS akreditasi_sma, p.nama_prodi,
       {_ratio_sql('sum(f.ipk_kumulatif)', 'count(f.ipk_kumulatif)', 3, 3)} AS rata_rata_ipk,
       CASE WHEN count(f.nilai_angka) > 0
            THEN {_ratio_sql('sum(f.nilai_angka)', 'count(f.nilai_angka)', 2, 2)} END AS rata_rata_nilai,
       CAST(count(DISTINCT f.sk_mahasiswa) AS BIGINT) AS jumlah_mahasiswa
FROM fact_kelulusan f JOIN dim_mahasiswa m ON m.sk_mahasiswa = f.sk_mahasiswa AND m.is_current = 1
JOIN dim_prodi p ON p.sk_prodi = f.sk_prodi
WHERE f.ipk_kumulatif IS NOT NULL
GROUP BY m.akreditasi_sma_asal, p.nama_prodi
ORDER BY akreditasi_sma NULLS FIRST, rata_rata_ipk DESC, p.nama_prodi
"""

PROGRAMME_ACCREDITATION_VS_GPA_SQL = f"""
WITH {_WH}
SELECT p.akreditasi_prodi, {_ratio_sql('sum(f.ipk_kumulatif)', 'count(f.ipk_kumulatif)', 3, 3)} AS rata_rata_ipk,
       CAST(count(DISTINCT f.sk_mahasiswa) AS BIGINT) AS jumlah_mahasiswa, CAST(count(*) AS BIGINT) AS jumlah_baris
FROM fact_kelulusan f JOIN dim_prodi p USING (sk_prodi)
WHERE f.ipk_kumulatif IS NOT NULL
GROUP BY p.akreditasi_prodi ORDER BY p.akreditasi_prodi
"""

TOP_PROGRAMMES_ON_TIME_SQL = f"""
WITH k AS ({KPI_ON_TIME_RATIO_SQL})
SELECT CAST(row_number() OVER (ORDER BY rasio_tepat_waktu_pct DESC, total_mahasiswa_lulus DESC, nama_prodi,
                               jenjang, tahun_akademik) AS INTEGER) AS peringkat, *
FROM k ORDER BY peringkat LIMIT 10
"""

RUN_KPI_EXPORTS_SQL = f"""
WITH {_WH}
SELECT nama, jenis, CAST(n AS BIGINT) AS jumlah_baris FROM (VALUES
  ('dim_waktu', 'tabel', (SELECT count(*) FROM dim_waktu)),
  ('dim_prodi', 'tabel', (SELECT count(*) FROM dim_prodi)),
  ('dim_demografi_ekonomi', 'tabel', (SELECT count(*) FROM dim_demografi_ekonomi)),
  ('dim_mahasiswa', 'tabel', (SELECT count(*) FROM dim_mahasiswa)),
  ('dim_dosen', 'tabel', (SELECT count(*) FROM dim_dosen)),
  ('dim_mata_kuliah', 'tabel', (SELECT count(*) FROM dim_mata_kuliah)),
  ('fact_pendaftaran', 'tabel', (SELECT count(*) FROM fact_pendaftaran)),
  ('fact_krs', 'tabel', (SELECT count(*) FROM fact_krs)),
  ('fact_kelulusan', 'tabel', (SELECT count(*) FROM fact_kelulusan)),
  ('kpi1_rasio_kelulusan', 'kpi', (SELECT count(*) FROM (SELECT DISTINCT p.nama_prodi, p.jenjang, w.tahun_akademik
      FROM fact_kelulusan f JOIN dim_prodi p USING (sk_prodi) JOIN dim_waktu w USING (sk_waktu) WHERE f.lulus_flag = 1))),
  ('kpi2_tren_ipk', 'kpi', (SELECT count(*) FROM (SELECT DISTINCT w.tahun_akademik, w.label_semester, w.periode_label
      FROM fact_kelulusan f JOIN dim_waktu w USING (sk_waktu) WHERE f.ipk_kumulatif IS NOT NULL))),
  ('kpi3_korelasi_ump_ipk', 'kpi', (SELECT count(*) FROM (SELECT DISTINCT d.nama_provinsi, d.kategori_ekonomi, d.ump_terbaru
      FROM fact_kelulusan f JOIN dim_demografi_ekonomi d USING (sk_demografi) WHERE f.ipk_kumulatif IS NOT NULL))),
  ('kpi4_korelasi_akreditasi_ipk', 'kpi', (SELECT count(*) FROM (SELECT DISTINCT m.akreditasi_sma_asal, p.nama_prodi
      FROM fact_kelulusan f JOIN dim_mahasiswa m ON m.sk_mahasiswa = f.sk_mahasiswa AND m.is_current = 1
      JOIN dim_prodi p ON p.sk_prodi = f.sk_prodi WHERE f.ipk_kumulatif IS NOT NULL)))
) v(nama, jenis, n)
"""
