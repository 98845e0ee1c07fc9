"""Inferred members, statuses as of a date, school suggestions and grading severity on hand-written rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from lumbung.plans import repair, severity
from lumbung.plans.warehouse import Warehouse


def test_a_date_equal_to_a_change_takes_the_new_version(spark):
    day = dt.date
    versions = [(1, "Aktif", day(2016, 1, 1), day(2018, 1, 1), 0), (1, "Cuti", day(2018, 1, 1), day(9999, 12, 31), 1)]
    dim = spark.createDataFrame(versions, "id_mhs_sumber long, status_mhs string, tgl_efektif date, tgl_kadaluarsa date, is_current int")
    rows = [(1, 1, day(2015, 8, 1)), (2, 1, day(2017, 12, 31)), (3, 1, day(2018, 1, 1)), (4, 2, day(2018, 1, 1))]
    krs = spark.createDataFrame(rows, "id_krs long, id_mhs long, tanggal_krs date")
    found = {r["id_krs"]: tuple(r)[3:] for r in repair.enrolment_status_as_of_date(krs, dim).collect()}
    assert found == {
        1: (None, None, "Cuti", 0), 2: (day(2016, 1, 1), "Aktif", "Cuti", 1),
        3: (day(2018, 1, 1), "Cuti", "Cuti", 0), 4: (None, None, None, 0),
    }


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_school_suggestions_match_all_pairs(spark):
    draw = random.Random(4)
    listed = sorted({"".join(draw.choice("ab 1") for _ in range(draw.randint(1, 9))).strip() or "a" for _ in range(80)})
    given = sorted({"".join(draw.choice("ab 1") for _ in range(draw.randint(1, 9))).strip() or "b" for _ in range(80)} | {"SMA  x"})
    schools = spark.createDataFrame([(i, n, "A") for i, n in enumerate([*listed, "sma x"])], "no_baris long, nama_sekolah string, akreditasi string")
    students = spark.createDataFrame([(n,) for n in given] + [(None,)], "nama_sma_asal string")
    found = {r["nama_sekolah"]: (r["saran"], r["jarak"]) for r in repair.school_name_suggestions(students, schools).collect()}

    def plain(name: str) -> str:
        return " ".join(name.lower().split())

    expected = {}
    for name in set(given) - set(listed):
        near = [(_distance(plain(name), plain(s)), s) for s in [*listed, "sma x"] if name.count("1") == s.count("1")]
        near = [pair for pair in near if pair[0] <= 2]
        expected[name] = min(near)[::-1] if near else (None, None)
    assert found == expected and found["SMA  x"] == ("sma x", 0)


def test_grading_severity_matches_a_direct_solution(spark, scratch):
    draw = random.Random(9)
    rows = [(i, draw.randint(1, 12), draw.randint(1, 5), draw.choice([0, 10, 23, 37, 40, None])) for i in range(120)]
    krs = spark.createDataFrame([r[:3] for r in rows], "id_krs long, id_mhs long, id_mk long")
    grades = spark.createDataFrame([(i, i, p) for i, _, _, p in rows] * 2, "id_nilai long, id_krs long, p int")
    grades = grades.selectExpr("id_nilai", "id_krs", "CAST(p / 10 AS DECIMAL(3, 1)) AS bobot_nilai")
    found = severity.course_grading_severity({"krs": krs, "nilai_mahasiswa": grades}, f"{scratch}/steps").collect()
    graded = [(s, c, p / 10) for _, s, c, p in rows if p is not None]
    mean = np.mean([p for *_, p in graded])
    design = np.zeros((len(graded), 18))
    for i, (s, c, _) in enumerate(graded):
        design[i, s], design[i, 12 + c] = 1, 1
    effects = np.linalg.solve(design.T @ design + np.eye(18), design.T @ np.array([p - mean for *_, p in graded]))
    assert {r["id_mk"]: r["bobot_setara"] for r in found} == pytest.approx({c: mean + effects[12 + c] for c in range(1, 6)})
    for r in found:
        points = [p for _, c, p in graded if c == r["id_mk"]]
        assert r["jumlah_nilai"] == len(points) and r["rata_bobot"] == pytest.approx(np.mean(points))
