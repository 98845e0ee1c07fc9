"""Chart tables rolled up from KPI results.

Reports read KPI rows, not facts: they average the KPIs' rounded values
without weights and add up their distinct counts, as the published charts do.
Fixed category orders (wage bands, accreditations) come from a literal domain
exploded inside Spark and left-joined, so empty categories keep their row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.columns import WAGE_BAND_ORDER, format_metric
from lumbung.functions.rounding import double_half_up
from lumbung.plans.kpi import (
    KPI_ACCREDITATION_VS_GPA_SQL,
    KPI_GPA_TREND_SQL,
    KPI_ON_TIME_RATIO_SQL,
    KPI_WAGE_VS_GPA_SQL,
)

# School accreditation grades in chart order; 'TT' means not accredited.
ACCREDITATION_ORDER = ("A", "B", "C", "TT")


def complete_domain(df: DataFrame, key: str, ordered_values: Sequence[str], pos_col: str = "urutan") -> DataFrame:
    """Rows for exactly ``ordered_values`` of ``key`` in that order (1-based ``pos_col``);
    absent values get NULL measures and unlisted ones are dropped."""
    domain = df.sparkSession.range(1).select(
        F.posexplode(F.array(*[F.lit(v) for v in ordered_values])).alias("_pos", key)
    )
    return (
        domain.join(df, key, "left")
        .withColumn(pos_col, (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
        .orderBy(pos_col)
    )


def report_on_time_by_programme(kpi1: DataFrame) -> DataFrame:
    """Mean on-time percentage per programme name (levels merged), ascending."""
    return (
        kpi1.groupBy("nama_prodi")
        .agg(F.avg("rasio_tepat_waktu_pct").alias("rasio_tepat_waktu_pct"))
        .orderBy("rasio_tepat_waktu_pct", "nama_prodi")
    )


def report_on_time_by_year(kpi1: DataFrame) -> DataFrame:
    """Mean on-time percentage per academic year."""
    return (
        kpi1.groupBy("tahun_akademik")
        .agg(F.avg("rasio_tepat_waktu_pct").alias("rasio_tepat_waktu_pct"))
        .orderBy("tahun_akademik")
    )


def report_gpa_by_year(kpi2: DataFrame) -> DataFrame:
    """KPI 2 per year: mean of means, smallest minimum, largest maximum, summed students,
    and the overall mean of the yearly means on every row."""
    yearly = kpi2.groupBy("tahun_akademik").agg(
        F.avg("rata_rata_ipk").alias("rata_rata_ipk"),
        F.min("ipk_min").alias("ipk_min"),
        F.max("ipk_max").alias("ipk_max"),
        F.sum("jumlah_mahasiswa").cast("bigint").alias("jumlah_mahasiswa"),
    )
    # One row per year: a window over the whole (tiny) report gives the overall mean.
    overall = F.avg("rata_rata_ipk").over(Window.partitionBy())
    return yearly.withColumn("rata_rata_keseluruhan", overall).orderBy("tahun_akademik")


def report_wage_gpa_fit(kpi3: DataFrame, points: int = 100) -> DataFrame:
    """Pearson r and least-squares line of mean GPA on wage (millions) across provinces,
    evaluated at ``points`` evenly spaced wages; NULL statistics for degenerate input."""
    x, y = F.col("ump_juta"), F.col("rata_rata_ipk")
    pairs = kpi3.where(x.isNotNull() & y.isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("_n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_min"),
        F.max(x).alias("_max"),
    )
    ok = (F.col("_n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    slope = F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sx")))
    stats = stats.select(
        "_min",
        "_max",
        F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))).alias("_r"),
        slope.alias("_slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("_intercept"),
    )
    line = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("titik"))
    wage = F.col("_min") + F.col("titik") * (F.col("_max") - F.col("_min")) / F.lit(float(points - 1))
    return line.select(
        F.col("titik").cast("int"),
        double_half_up(wage, 6).alias("ump_juta"),
        double_half_up(F.col("_intercept") + F.col("_slope") * wage, 6).alias("ipk_garis"),
        double_half_up(F.col("_r"), 6).alias("korelasi_r"),
        double_half_up(F.col("_slope"), 6).alias("slope"),
        double_half_up(F.col("_intercept"), 6).alias("intercept"),
    ).orderBy("titik")


def report_gpa_by_wage_band(kpi3: DataFrame) -> DataFrame:
    """Mean GPA and summed students per wage band, always Tinggi, Menengah, Rendah."""
    per_band = kpi3.groupBy("kategori_ekonomi").agg(
        F.avg("rata_rata_ipk").alias("rata_rata_ipk"),
        F.sum("jumlah_mahasiswa").cast("bigint").alias("jumlah_mahasiswa"),
    )
    return complete_domain(per_band, "kategori_ekonomi", WAGE_BAND_ORDER).select(
        "urutan", "kategori_ekonomi", "rata_rata_ipk", "jumlah_mahasiswa"
    )


def report_gpa_by_accreditation(kpi4: DataFrame) -> DataFrame:
    """Mean GPA per school accreditation in the order A, B, C, TT."""
    per_grade = kpi4.groupBy("akreditasi_sma").agg(F.avg("rata_rata_ipk").alias("rata_rata_ipk"))
    return complete_domain(per_grade, "akreditasi_sma", ACCREDITATION_ORDER).select(
        "urutan", "akreditasi_sma", "rata_rata_ipk"
    )


def report_gpa_matrix(kpi4: DataFrame) -> DataFrame:
    """Accreditation x programme-name matrix of mean GPA, one row per cell, empty cells kept."""
    names = kpi4.select("nama_prodi").distinct()
    cells = names.select(
        "nama_prodi", F.posexplode(F.array(*[F.lit(v) for v in ACCREDITATION_ORDER])).alias("_pos", "akreditasi_sma")
    )
    values = kpi4.groupBy("akreditasi_sma", "nama_prodi").agg(F.avg("rata_rata_ipk").alias("rata_rata_ipk"))
    return (
        cells.join(values, ["akreditasi_sma", "nama_prodi"], "left")
        .select((F.col("_pos") + 1).cast("int").alias("urutan"), "akreditasi_sma", "nama_prodi", "rata_rata_ipk")
        .orderBy("urutan", "nama_prodi")
    )


def report_gpa_matrix_pivot(kpi4: DataFrame) -> DataFrame:
    """The same matrix pivoted: one column per programme name, rows A, B, C, TT."""
    names = sorted(r[0] for r in kpi4.select("nama_prodi").distinct().where(F.col("nama_prodi").isNotNull()).collect())
    pivoted = kpi4.groupBy("akreditasi_sma").pivot("nama_prodi", names).agg(F.avg("rata_rata_ipk"))
    return complete_domain(pivoted, "akreditasi_sma", ACCREDITATION_ORDER)


# ---------------------------------------------------------------- reference SQL

ACCREDITATION_CAPTIONS = {"A": "Akreditasi A", "B": "Akreditasi B", "C": "Akreditasi C", "TT": "Tidak Terakreditasi"}


def kpi_report_labels(kpi1: DataFrame, kpi2: DataFrame, kpi3: DataFrame, kpi4: DataFrame) -> DataFrame:
    """Every figure printed on the KPI charts as display text: ``grafik``, ``baris``, ``kolom`` and ``label``.

    Means are rounded once, half-up, from their unrounded values; missing values
    give no row.
    """
    def labels(report: DataFrame, chart: str, row: Column, value: str, digits: int, column=F.lit(""), before="", after="") -> DataFrame:
        text = F.concat(F.lit(before), format_metric(value, digits), F.lit(after))
        shown = report.where(F.col(value).isNotNull())
        return shown.select(F.lit(chart).alias("grafik"), row.cast("string").alias("baris"), column.alias("kolom"), text.alias("label"))

    gpa, share, yearly, matrix = "rata_rata_ipk", "rasio_tepat_waktu_pct", report_gpa_by_year(kpi2), report_gpa_matrix(kpi4)
    caption = F.coalesce(*(F.when(F.col("akreditasi_sma") == code, F.lit(text)) for code, text in ACCREDITATION_CAPTIONS.items()))
    parts = [
        labels(report_on_time_by_programme(kpi1), "kpi1_prodi", F.col("nama_prodi"), share, 1, after="%"),
        labels(report_on_time_by_year(kpi1), "kpi1_tahun", F.col("tahun_akademik"), share, 1, after="%"),
        labels(yearly, "kpi2_tahun", F.col("tahun_akademik"), gpa, 3),
        labels(yearly.limit(1), "kpi2_rata_rata", F.lit(""), "rata_rata_keseluruhan", 3, before="Rata-rata: "),
        labels(report_wage_gpa_fit(kpi3).where("titik = 0"), "kpi3_korelasi", F.lit(""), "korelasi_r", 3, before="Korelasi r = "),
        labels(report_gpa_by_wage_band(kpi3), "kpi3_kategori", F.col("kategori_ekonomi"), gpa, 3),
        labels(report_gpa_by_accreditation(kpi4), "kpi4_akreditasi", F.col("akreditasi_sma"), gpa, 3),
        labels(matrix, "kpi4_matriks", caption, gpa, 2, column=F.col("nama_prodi")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


REPORT_ON_TIME_BY_PROGRAMME_SQL = f"""
WITH k AS ({KPI_ON_TIME_RATIO_SQL})
SELECT nama_prodi, avg(rasio_tepat_waktu_pct) AS rasio_tepat_waktu_pct FROM k GROUP BY 1 ORDER BY 2, 1
"""

REPORT_ON_TIME_BY_YEAR_SQL = f"""
WITH k AS ({KPI_ON_TIME_RATIO_SQL})
SELECT tahun_akademik, avg(rasio_tepat_waktu_pct) AS rasio_tepat_waktu_pct FROM k GROUP BY 1 ORDER BY 1
"""

REPORT_GPA_BY_YEAR_SQL = f"""
WITH k AS ({KPI_GPA_TREND_SQL}),
y AS (SELECT tahun_akademik, avg(rata_rata_ipk) AS rata_rata_ipk, min(ipk_min) AS ipk_min, max(ipk_max) AS ipk_max,
             CAST(sum(jumlah_mahasiswa) AS BIGINT) AS jumlah_mahasiswa FROM k GROUP BY 1)
SELECT *, avg(rata_rata_ipk) OVER () AS rata_rata_keseluruhan FROM y ORDER BY tahun_akademik
"""

REPORT_WAGE_GPA_FIT_SQL = f"""
WITH k AS ({KPI_WAGE_VS_GPA_SQL}),
s AS (SELECT count(*) AS n, covar_samp(ump_juta, rata_rata_ipk) AS c, stddev_samp(ump_juta) AS sx,
             stddev_samp(rata_rata_ipk) AS sy, avg(ump_juta) AS mx, avg(rata_rata_ipk) AS my,
             min(ump_juta) AS lo, max(ump_juta) AS hi FROM k),
f AS (SELECT lo, hi, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r,
             CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sx) END AS b,
             CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN my - c / (sx * sx) * mx END AS a FROM s),
t AS (SELECT f.*, CAST(i AS INTEGER) AS titik, lo + i * (hi - lo) / 99.0 AS x FROM f, range(100) r(i))
SELECT titik, round(x, 6) AS ump_juta, round(a + b * x, 6) AS ipk_garis, round(r, 6) AS korelasi_r,
       round(b, 6) AS slope, round(a, 6) AS intercept
FROM t ORDER BY titik
"""

REPORT_GPA_BY_WAGE_BAND_SQL = f"""
WITH k AS ({KPI_WAGE_VS_GPA_SQL}),
b AS (SELECT kategori_ekonomi, avg(rata_rata_ipk) AS rata_rata_ipk, CAST(sum(jumlah_mahasiswa) AS BIGINT) AS jumlah_mahasiswa
      FROM k GROUP BY 1),
d AS (SELECT * FROM (VALUES (1, 'Tinggi'), (2, 'Menengah'), (3, 'Rendah')) v(urutan, kategori_ekonomi))
SELECT CAST(d.urutan AS INTEGER) AS urutan, d.kategori_ekonomi, b.rata_rata_ipk, b.jumlah_mahasiswa
FROM d LEFT JOIN b USING (kategori_ekonomi) ORDER BY urutan
"""

_ACCREDITATION_DOMAIN = "SELECT * FROM (VALUES (1, 'A'), (2, 'B'), (3, 'C'), (4, 'TT')) v(urutan, akreditasi_sma)"

REPORT_GPA_BY_ACCREDITATION_SQL = f"""
WITH k AS ({KPI_ACCREDITATION_VS_GPA_SQL}),
a AS (SELECT akreditasi_sma, avg(rata_rata_ipk) AS rata_rata_ipk FROM k GROUP BY 1)
SELECT CAST(d.urutan AS INTEGER) AS urutan, d.akreditasi_sma, a.rata_rata_ipk
FROM ({_ACCREDITATION_DOMAIN}) d LEFT JOIN a USING (akreditasi_sma) ORDER BY urutan
"""

REPORT_GPA_MATRIX_SQL = f"""
WITH k AS ({KPI_ACCREDITATION_VS_GPA_SQL}),
names AS (SELECT DISTINCT nama_prodi FROM k),
cells AS (SELECT akreditasi_sma, nama_prodi, avg(rata_rata_ipk) AS rata_rata_ipk FROM k GROUP BY 1, 2)
SELECT CAST(d.urutan AS INTEGER) AS urutan, d.akreditasi_sma, n.nama_prodi, c.rata_rata_ipk
FROM ({_ACCREDITATION_DOMAIN}) d CROSS JOIN names n
LEFT JOIN cells c ON c.akreditasi_sma = d.akreditasi_sma AND c.nama_prodi IS NOT DISTINCT FROM n.nama_prodi
ORDER BY urutan, n.nama_prodi
"""

_LABEL_PARTS = [
    (REPORT_ON_TIME_BY_PROGRAMME_SQL, "'kpi1_prodi', nama_prodi, ''", "", "rasio_tepat_waktu_pct", 1, "%", "true"),
    (REPORT_ON_TIME_BY_YEAR_SQL, "'kpi1_tahun', CAST(tahun_akademik AS VARCHAR), ''", "", "rasio_tepat_waktu_pct", 1, "%", "true"),
    (REPORT_GPA_BY_YEAR_SQL, "'kpi2_tahun', CAST(tahun_akademik AS VARCHAR), ''", "", "rata_rata_ipk", 3, "", "true"),
    (REPORT_GPA_BY_YEAR_SQL, "DISTINCT 'kpi2_rata_rata', '', ''", "Rata-rata: ", "rata_rata_keseluruhan", 3, "", "true"),
    (REPORT_WAGE_GPA_FIT_SQL, "'kpi3_korelasi', '', ''", "Korelasi r = ", "korelasi_r", 3, "", "titik = 0"),
    (REPORT_GPA_BY_WAGE_BAND_SQL, "'kpi3_kategori', kategori_ekonomi, ''", "", "rata_rata_ipk", 3, "", "true"),
    (REPORT_GPA_BY_ACCREDITATION_SQL, "'kpi4_akreditasi', akreditasi_sma, ''", "", "rata_rata_ipk", 3, "", "true"),
    (REPORT_GPA_MATRIX_SQL, "'kpi4_matriks', CASE akreditasi_sma WHEN 'TT' THEN 'Tidak Terakreditasi' ELSE 'Akreditasi ' || akreditasi_sma END, nama_prodi",
     "", "rata_rata_ipk", 2, "", "true"),
]
KPI_REPORT_LABELS_SQL = "SELECT * FROM (" + ") UNION ALL SELECT * FROM (".join(
    f"SELECT {names}, '{before}' || CAST(CAST(CAST({value} AS DECIMAL(30, 10)) AS DECIMAL(30, {digits})) AS VARCHAR) || '{after}' "
    f"FROM ({sql}) WHERE {value} IS NOT NULL AND {where}"
    for sql, names, before, value, digits, after, where in _LABEL_PARTS
) + ")"
KPI_REPORT_LABELS_SQL = f"WITH l(grafik, baris, kolom, label) AS ({KPI_REPORT_LABELS_SQL}) SELECT * FROM l"
