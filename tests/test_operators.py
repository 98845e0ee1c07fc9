"""Edge cases of the column functions and operators, on small rows built here.

All names, ids and values below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.functions.rounding import guarded_percent, ratio_half_up, ratio_half_up_decimal
from lumbung.operators import quality
from lumbung.operators.dimensional import OPEN_END
from lumbung.operators.keys import assign_surrogate_keys, lookup_surrogate
from lumbung.operators.stats import fit_line, percent_rank_by_histogram
from lumbung.operators.windows import running_sums, top_n_per_group
from lumbung.plans import warehouse as W
from lumbung.plans.reports import ACCREDITATION_ORDER, complete_domain
from lumbung.sources.schemas import SOURCE_SCHEMAS

AS_OF = dt.date(2026, 1, 1)


def values(df, col):
    return [r[col] for r in df.collect()]


def test_wage_bands_and_missing_wage(spark):
    provinces = spark.createDataFrame([(c, f"P{c}") for c in ["10", "11", "12", "13", "14"]], SOURCE_SCHEMAS["provinsi"])
    wages = spark.createDataFrame(
        [(10, "p10", 1, 1, 1, 3_500_000), (11, "p11", 1, 1, 1, 3_499_999), (12, "p12", 1, 1, 1, 2_500_000),
         (13, "p13", 1, 1, 1, 2_499_999)],
        SOURCE_SCHEMAS["ump_provinsi"],
    )
    rows = {r["kode_provinsi"]: r for r in W.province_rows(provinces, wages, AS_OF).collect()}
    assert [rows[c]["kategori_ekonomi"] for c in ["10", "11", "12", "13", "14"]] == [
        "Tinggi", "Menengah", "Menengah", "Rendah", "Rendah"]
    assert rows["14"]["ump_2026"] == 0 and rows["14"]["ump_2023"] is None
    assert rows["10"]["nama_provinsi"] == "P10"


def test_conflicting_wage_lines_fail(spark):
    provinces = spark.createDataFrame([("10", "P")], SOURCE_SCHEMAS["provinsi"])
    wages = spark.createDataFrame([(10, "a", 1, 1, 1, 5), (10, "a", 1, 1, 1, 6)], SOURCE_SCHEMAS["ump_provinsi"])
    with pytest.raises(ValueError):
        W.load_dim_demografi_ekonomi(None, provinces, wages, AS_OF)
    same = spark.createDataFrame([(10, "a", 1, 1, 1, 5), (10, "a", 1, 1, 1, 5)], SOURCE_SCHEMAS["ump_provinsi"])
    assert W.load_dim_demografi_ekonomi(None, provinces, same, AS_OF).table.count() == 1


def test_truthy_flags(spark):
    df = spark.createDataFrame([("true",), ("TRUE",), ("1",), ("Aktif",), (" true",), (None,)], "v string")
    out = df.select(
        C.truthy_flag("v", C.ACTIVE_LECTURER_TOKENS).alias("lecturer"), C.truthy_flag("v", C.ACCEPTED_TOKENS).alias("adm")
    )
    assert values(out, "lecturer") == [1, 1, 1, 1, 0, 0]
    assert values(out, "adm") == [1, 1, 1, 0, 0, 0]


def test_term_labels_and_unknown_semester(spark):
    terms = spark.createDataFrame([(1, "a", 2020, 1), (2, "b", 2020, 2), (3, "c", 2020, 3)], SOURCE_SCHEMAS["tahun_akademik"])
    rows = W.term_rows(terms).orderBy("id_ta_sumber").collect()
    assert [r["kuartal"] for r in rows] == [1, 3, 5]
    assert [r["label_semester"] for r in rows] == ["Ganjil", "Genap", None]
    assert [r["periode_label"] for r in rows] == ["Semester Ganjil 2020/2021", "Semester Genap 2020/2021", None]
    assert rows[0]["tahun_ajaran"] == "2020/2021"


def test_unknown_programme_defaults(spark):
    prodi = spark.createDataFrame([(1, 5)], "sk_prodi bigint, id_prodi_sumber bigint")
    rows = spark.createDataFrame([(7, 5), (8, 99)], "id bigint, id_prodi bigint")
    keyed = lookup_surrogate(rows, prodi, "id_prodi", "id_prodi_sumber", "sk_prodi")
    assert sorted(values(keyed, "sk_prodi")) == [1, 1]
    student_like = lookup_surrogate(rows, prodi, "id_prodi", "id_prodi_sumber", "sk_prodi", default=None)
    assert sorted(values(student_like, "sk_prodi"), key=lambda v: (v is None, v)) == [1, None]


def test_school_lookup_strips_keeps_case_and_never_multiplies(spark):
    schools = spark.createDataFrame([(2, "X", "A"), (3, " X ", "B"), (4, "Y", None)], SOURCE_SCHEMAS["akreditasi_sma"])
    students = spark.createDataFrame(
        [(1, "A1", "n", "L ", None, "10", "X\t", None, 1, 2020, "Aktif"),
         (2, "A2", "n", "P", None, "10", "Y", "B", 1, 2020, "Aktif"),
         (3, "A3", "n", "P", None, "10", "x", None, 1, 2020, "Aktif"),
         (4, "A4", "n", "P", None, "10", " Y ", None, 1, 2020, "Aktif")],
        SOURCE_SCHEMAS["mahasiswa"],
    )
    prodi = spark.createDataFrame([(1, 1)], "sk_prodi bigint, id_prodi_sumber bigint")
    rows = {r["id_mhs_sumber"]: r for r in W.student_rows(students, schools, prodi).collect()}
    assert len(rows) == 4
    assert rows[1]["akreditasi_sma_asal"] == "B" and rows[1]["nama_sma_asal"] == "X"
    assert rows[1]["jenis_kelamin"] == "L"
    assert rows[2]["akreditasi_sma_asal"] is None
    assert rows[3]["akreditasi_sma_asal"] == W.UNACCREDITED_SCHOOL
    assert rows[4]["nama_sma_asal"] == "Y" and rows[4]["akreditasi_sma_asal"] is None


def _province_dim(spark, wage):
    provinces = spark.createDataFrame([("10", "P")], SOURCE_SCHEMAS["provinsi"])
    wages = spark.createDataFrame([(10, "p", 1, 1, 1, wage)], SOURCE_SCHEMAS["ump_provinsi"])
    return provinces, wages


def test_upsert_keeps_first_values_and_key(spark):
    first = W.load_dim_demografi_ekonomi(None, *_province_dim(spark, 2_400_000), AS_OF).table
    second = W.load_dim_demografi_ekonomi(first, *_province_dim(spark, 3_600_000), dt.date(2026, 2, 1)).table
    row = second.collect()[0]
    assert row["ump_2026"] == 3_600_000 and row["kategori_ekonomi"] == "Tinggi"
    assert row["ump_terbaru"] == 2_400_000 and row["sk_demografi"] == 1
    assert row["tgl_update_dw"] == dt.date(2026, 2, 1)


def _lecturers(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMAS["dosen"])


def test_lecturer_upsert_null_overwrites_and_new_keys_follow(spark):
    prodi = spark.createDataFrame([(1, 1)], "sk_prodi bigint, id_prodi_sumber bigint")
    first = W.load_dim_dosen(None, _lecturers(spark, [(5, "01", "a", 1, "Lektor", "S3", None, True),
                                                      (3, "02", "b", 1, "Lektor", "S2", None, False)]), prodi, AS_OF).table
    assert {r["id_dosen_sumber"]: r["sk_dosen"] for r in first.collect()} == {3: 1, 5: 2}
    again = _lecturers(spark, [(5, "01", "a", 1, None, "S3", None, True), (9, "03", "c", 1, None, "S3", None, None),
                               (4, "04", "d", 1, None, "S3", None, True)])
    second = {r["id_dosen_sumber"]: r for r in W.load_dim_dosen(first, again, prodi, AS_OF).table.collect()}
    assert second[5]["jabatan_akademik"] is None and second[5]["sk_dosen"] == 2
    assert second[3]["sk_dosen"] == 1  # missing from the source, kept
    assert (second[4]["sk_dosen"], second[9]["sk_dosen"]) == (3, 4)
    assert second[9]["status_aktif"] == 0
    dup = _lecturers(spark, [(5, "01", "a", 1, None, "S3", None, True), (5, "01", "a", 1, None, "S3", None, True)])
    with pytest.raises(ValueError):
        W.load_dim_dosen(first, dup, prodi, AS_OF)


def test_upsert_rerun_and_empty_source_change_nothing(spark):
    terms = spark.createDataFrame([(2, "b", 2020, 2), (1, "a", 2020, 1)], SOURCE_SCHEMAS["tahun_akademik"])
    first = W.load_dim_waktu(None, terms).table
    again = W.load_dim_waktu(first, terms)
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, first.collect()))
    empty = W.load_dim_waktu(first, terms.limit(0))
    assert not empty.changed


def _students(spark, rows):
    full = [(i, f"A{i:05d}", name, "L", None, "10", None, None, 1, 2020, status) for i, name, status in rows]
    return spark.createDataFrame(full, SOURCE_SCHEMAS["mahasiswa"])


def _scd2(spark, target, rows, as_of):
    schools = spark.createDataFrame([], SOURCE_SCHEMAS["akreditasi_sma"])
    prodi = spark.createDataFrame([(1, 1)], "sk_prodi bigint, id_prodi_sumber bigint")
    return W.load_dim_mahasiswa(target, _students(spark, rows), schools, prodi, as_of)


def test_scd2_status_change_name_change_new_and_removed(spark):
    d1 = _scd2(spark, None, [(1, "a", "Aktif"), (2, "b", "Aktif"), (3, "c", "Aktif")], AS_OF).table
    later = dt.date(2026, 2, 1)
    r2 = _scd2(spark, d1, [(1, "a", "Lulus"), (2, "b renamed", "Aktif"), (4, "d", "Aktif")], later)
    rows = sorted(r2.table.collect(), key=lambda r: r["sk_mahasiswa"])
    assert [(r["sk_mahasiswa"], r["id_mhs_sumber"], r["is_current"]) for r in rows] == [
        (1, 1, 0), (2, 2, 1), (3, 3, 1), (4, 1, 1), (5, 4, 1)]
    assert rows[0]["tgl_kadaluarsa"] == later and rows[3]["tgl_efektif"] == later
    assert rows[1]["nama_mhs"] == "b" and rows[2]["tgl_kadaluarsa"] == OPEN_END
    again = _scd2(spark, r2.table, [(1, "a", "Lulus"), (2, "b renamed", "Aktif"), (4, "d", "Aktif")], later)
    assert not again.changed


def test_scd2_two_changes_on_one_day_and_case_counts(spark):
    d1 = _scd2(spark, None, [(1, "a", "Aktif")], AS_OF).table
    d2 = _scd2(spark, d1, [(1, "a", "Cuti")], AS_OF).table
    d3 = _scd2(spark, d2, [(1, "a", "cuti")], AS_OF).table
    rows = sorted(d3.collect(), key=lambda r: r["sk_mahasiswa"])
    assert len(rows) == 3
    assert rows[1]["tgl_efektif"] == rows[1]["tgl_kadaluarsa"] == AS_OF
    assert [r["is_current"] for r in rows] == [0, 0, 1]


def test_zero_means_missing_and_pass_flags(spark):
    df = spark.createDataFrame([(Decimal("0.0"), Decimal("0.000")), (Decimal("1.0"), Decimal("3.100")), (None, None)],
                               "p decimal(3,1), g decimal(4,3)")
    out = df.select(C.pass_flag("p").alias("f"), C.zero_to_null("g").alias("g")).collect()
    assert [r["f"] for r in out] == [0, 1, 0]
    assert out[0]["g"] is None


def test_on_time_flag(spark):
    df = spark.createDataFrame([(8, " LULUS "), (9, "Lulus"), (4, "Aktif"), (None, "Lulus")], "n int, s string")
    assert values(df.select(C.on_time_flag("n", "s").alias("f")), "f") == [1, 0, 0, 0]


def test_grade_scale_bounds(spark):
    df = spark.createDataFrame([(Decimal("85"),), (Decimal("84.99"),), (Decimal("45"),), (Decimal("44.99"),), (None,)],
                               "s decimal(5,2)")
    out = df.select(C.grade_letter("s").alias("l"), C.grade_points("s").alias("p")).collect()
    assert [r["l"] for r in out] == ["A", "A-", "D", "E", None]
    assert [r["p"] for r in out] == [Decimal("4.0"), Decimal("3.7"), Decimal("1.0"), Decimal("0.0"), None]


def test_exact_half_up(spark):
    df = spark.createDataFrame([(1005, 1000), (3125, 1000), (1, 3), (2, 3), (-1005, 1000), (5, 0)], "n long, d long")
    out = df.select(ratio_half_up(F.col("n"), F.col("d"), 2).alias("r")).collect()
    assert [r["r"] for r in out] == [1.01, 3.13, 0.33, 0.67, -1.01, None]
    pct = spark.createDataFrame([(15, 47), (0, 0)], "a long, b long").select(guarded_percent(F.col("a"), F.col("b")).alias("p"))
    assert values(pct, "p") == [31.91, 0.0]
    dec = spark.createDataFrame([(Decimal("31.3"), 10)], "s decimal(10,1), c long")
    assert values(dec.select(ratio_half_up_decimal(F.col("s"), F.col("c"), 2, 1, 4).alias("v")), "v") == [Decimal("3.13")]


def test_running_gpa_resets_per_term(spark):
    rows = spark.createDataFrame(
        [(1, 1, 1, 20201, Decimal("4.0"), 3), (1, 1, 2, 20201, Decimal("2.0"), 2), (1, 2, 3, 20202, Decimal("3.0"), 3)],
        "id_mhs long, id_ta long, id_krs long, term long, p decimal(3,1), c int",
    ).withColumn("pc", F.col("p") * F.col("c"))
    within = Window.partitionBy("id_mhs", "id_ta").orderBy("id_krs").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"tp": F.sum("pc").over(within), "tc": F.sum("c").over(within)})
    out = running_sums(rows, ["id_mhs"], "term", [F.col("id_krs")], ["pc", "c"]).orderBy("id_krs")
    out = out.select(
        ratio_half_up_decimal(F.col("tp"), F.col("tc"), 2, 1, 4).alias("ip"),
        ratio_half_up_decimal(F.col("_run_pc"), F.col("_run_c"), 2, 1, 4).alias("ipk"),
    ).collect()
    assert [r["ip"] for r in out] == [Decimal("4.00"), Decimal("3.20"), Decimal("3.00")]
    assert [r["ipk"] for r in out] == [Decimal("4.00"), Decimal("3.20"), Decimal("3.13")]


def test_bucketed_keys_equal_single_task_keys(spark):
    ids = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k")).repartition(7)
    single = {r["k"]: r["sk"] for r in assign_surrogate_keys(ids, "k", "sk", 10).collect()}
    bucketed = {r["k"]: r["sk"] for r in assign_surrogate_keys(ids, "k", "sk", 10, rows_per_bucket=300).collect()}
    assert single == bucketed
    assert sorted(single.values()) == list(range(11, 5011))
    assert single[min(single)] == 11


def test_top_n_per_group_matches_plain_window(spark):
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2000, F.lit(1)).otherwise(F.col("id") % 5).alias("g"),  # one hot group
        (F.col("id") * 37 % 1009).alias("v"), F.col("id"),
    )
    got = top_n_per_group(df, ["g"], [F.col("v").asc(), F.col("id").asc()], 7, "r")
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))).where("r <= 7")
    assert sorted(map(tuple, got.select("g", "id", "r").collect())) == sorted(map(tuple, plain.select("g", "id", "r").collect()))


def test_percent_rank_by_histogram_matches_window(spark):
    df = spark.createDataFrame([(1, v) for v in [3.5, 3.5, 2.0, 4.0, 1.0]] + [(2, 3.0)], "g int, v double")
    got = {(r["g"], r["v"]): r["pr"] for r in percent_rank_by_histogram(df, ["g"], "v", "pr").collect()}
    assert got[(1, 1.0)] == 0.0 and got[(1, 3.5)] == 0.5 and got[(1, 4.0)] == 1.0 and got[(2, 3.0)] == 0.0


def test_fit_line_degenerate_is_null(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = fit_line(const, "x", "y").collect()[0]
    assert row["n"] == 2 and row["korelasi_r"] is None and row["slope"] is None
    line = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    row = fit_line(line, "x", "y").collect()[0]
    assert (row["korelasi_r"], row["slope"], row["intercept"]) == (1.0, 2.0, 1.0)


def test_complete_domain_keeps_empty_categories(spark):
    df = spark.createDataFrame([("A", 3.0), ("Tidak Terakreditasi", 2.0)], "akreditasi_sma string, v double")
    rows = complete_domain(df, "akreditasi_sma", ACCREDITATION_ORDER).collect()
    assert [(r["urutan"], r["akreditasi_sma"], r["v"]) for r in rows] == [
        (1, "A", 3.0), (2, "B", None), (3, "C", None), (4, "TT", None)]


def test_code_formats_and_metric_labels(spark):
    df = spark.createDataFrame([(2020, 7, 42, "ilmu", 7, 29.605), (2019, 13, 12345, "TS", 12, 3.0)],
                               "y int, p int, s int, pre string, mk int, v double")
    rows = df.select(
        C.student_number("y", "p", "s").alias("nim"), C.course_code("pre", "mk").alias("kode"),
        C.lecturer_number("s").alias("nidn"), C.format_metric("v", 2, "%").alias("label"),
    ).collect()
    assert [r["nim"] for r in rows] == ["A20070042", "A191312345"]
    assert [r["kode"] for r in rows] == ["ILM007", "TS012"]
    assert rows[0]["nidn"] == "1000000042"
    assert [r["label"] for r in rows] == ["29.61%", "3.00%"]


def test_rank_within_groups_matches_window(spark):
    from lumbung.operators.keys import rank_within

    df = spark.range(0, 4000).select(
        F.when(F.col("id") < 3000, F.lit(1)).otherwise(F.col("id") % 4).alias("g"),  # one hot group
        (F.col("id") * 7919 % 100003).alias("k"),
    ).repartition(5)
    got = {(r.g, r.k): r.r for r in rank_within(df, ["g"], "k", "r", rows_per_bucket=250).collect()}
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert got == {(r.g, r.k): r.r for r in plain.collect()}


def test_generic_merges_on_the_bucketed_key_path(spark):
    from lumbung.operators.dimensional import scd2_merge, upsert

    cols = ["sk", "k", "v"]
    first = upsert(None, spark.range(0, 40).selectExpr("id * 3 AS k", "'a' AS v"), "k", "sk", ["v"], cols,
                   rows_per_bucket=7).table
    assert sorted((r.k, r.sk) for r in first.collect()) == [(3 * i, i + 1) for i in range(40)]
    source = spark.range(0, 50).selectExpr("id * 2 AS k", "CASE WHEN id % 4 = 0 THEN 'b' ELSE 'a' END AS v")
    second = {r.k: r for r in upsert(first, source, "k", "sk", ["v"], cols, rows_per_bucket=7).table.collect()}
    old_keys = {3 * i: i + 1 for i in range(40)}
    assert all(second[k].sk == sk for k, sk in old_keys.items())
    new = sorted(k for k in second if k not in old_keys)
    assert [second[k].sk for k in new] == list(range(41, 41 + len(new)))
    assert second[0].v == "b" and second[3].v == "a"

    history_cols = ["sk", "k", "v", "tgl_efektif", "tgl_kadaluarsa", "is_current"]
    h1 = scd2_merge(None, spark.range(0, 30).selectExpr("id AS k", "'a' AS v"), "k", "sk", ["v"], history_cols,
                    AS_OF, rows_per_bucket=4).table
    later = dt.date(2026, 3, 1)
    changes = spark.range(0, 35).selectExpr("id AS k", "CASE WHEN id % 5 = 0 THEN 'z' ELSE 'a' END AS v")
    h2 = scd2_merge(h1, changes, "k", "sk", ["v"], history_cols, later, rows_per_bucket=4).table.collect()
    current = [r for r in h2 if r.is_current == 1]
    assert len(current) == 35 and len({r.sk for r in h2}) == len(h2)
    assert sorted(r.sk for r in h2) == list(range(1, len(h2) + 1))
    closed = [r for r in h2 if r.is_current == 0]
    assert sorted(r.k for r in closed) == [0, 5, 10, 15, 20, 25] and all(r.tgl_kadaluarsa == later for r in closed)


def test_load_timestamp_ignores_session_time_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
        row = spark.range(1).select(C.audit_timestamp(dt.datetime(2026, 1, 1, 8, 30)).alias("t")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert row["t"] == dt.datetime(2026, 1, 1, 8, 30)


def test_key_values_are_dealt_out_before_they_are_counted(spark):
    rows = spark.range(100).selectExpr("nullif(id % 98, 5) AS k")
    counted = quality._repeated_or_null(rows, "k")
    assert counted.first()[0] == 5
    by_value = re.search(r"Exchange hashpartitioning\(k.*", counted._jdf.queryExecution().executedPlan().toString(), re.DOTALL)
    assert "HashAggregate" not in by_value[0].split("Initial Plan")[0]
