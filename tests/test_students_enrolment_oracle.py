"""Student, enrolment and admission analytics against SQL over the same source tables."""

from __future__ import annotations

import pytest

from lumbung.plans import enrolment as E
from tests.compare import assert_same


def test_coenrolment_components_match_sql(spark, sf_small):
    assert_same(E.course_coenrolment_components_job(spark, sf_small), sf_small, E.COURSE_COENROLMENT_COMPONENTS_SQL)


def test_coenrolment_counts_with_a_hot_student_term(spark):
    # Made-up enrolments: one student-term takes 40 courses (a hot group), others take two.
    rows = [(1, 1, c, 1, 1, None, "Disetujui") for c in range(40)]
    rows += [(2, 1 + i, 0, 1, 1, None, "Disetujui") for i in range(3)] + [(3, 1 + i, 1, 1, 1, None, "disetujui ") for i in range(3)]
    rows += [(4, 2, 5, 1, 1, None, "Dibatalkan")]
    krs = spark.createDataFrame(
        [(i, mhs, mk, ta, d, t, s) for i, (_, mhs, mk, ta, d, t, s) in enumerate(rows)],
        "id_krs long, id_mhs long, id_mk long, id_ta long, id_dosen long, tanggal_krs date, status_krs string",
    )
    counts = {(r.mk_a, r.mk_b): r.jumlah for r in E.coenrolment_counts(krs).collect()}
    assert counts[(0, 1)] == 3  # the hot student plus students 2 and 3
    assert counts[(5, 6)] == 1 and len(counts) == 40 * 39 // 2
    comps = {r.id_mk: (r.komponen, r.ukuran) for r in E.course_coenrolment_components(krs, k=3).collect()}
    assert comps[1] == (0, 2) and comps[7] == (7, 1)
