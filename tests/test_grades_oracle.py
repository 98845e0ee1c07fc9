"""Grade analytics against SQL over the same source tables."""

from __future__ import annotations

import pytest

from lumbung.plans import grades as G
from tests.compare import assert_same

CASES = [
    (G.running_gpa_recompute_job, G.RUNNING_GPA_RECOMPUTE_SQL),
    (G.stored_gpa_mismatch_report_job, G.STORED_GPA_MISMATCH_REPORT_SQL),
    (G.student_term_gpa_summary_job, G.STUDENT_TERM_GPA_SUMMARY_SQL),
    (G.term_gpa_change_job, G.TERM_GPA_CHANGE_SQL),
    (G.course_retake_outcomes_job, G.COURSE_RETAKE_OUTCOMES_SQL),
    (G.grade_scale_audit_job, G.GRADE_SCALE_AUDIT_SQL),
    (G.duplicate_grade_quarantine_job, G.DUPLICATE_GRADE_QUARANTINE_SQL),
    (G.late_grade_entries_job, G.LATE_GRADE_ENTRIES_SQL),
    (G.course_failure_rates_job, G.COURSE_FAILURE_RATES_SQL),
    (G.lecturer_grade_distribution_job, G.LECTURER_GRADE_DISTRIBUTION_SQL),
    (G.grade_distribution_pivot_job, G.GRADE_DISTRIBUTION_PIVOT_SQL),
    (G.sample_grades_per_programme_job, G.SAMPLE_GRADES_PER_PROGRAMME_SQL),
    (G.course_pass_rate_by_lecturer_rank_job, G.COURSE_PASS_RATE_BY_LECTURER_RANK_SQL),
    (G.late_enrolment_outcomes_job, G.LATE_ENROLMENT_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sf_small, sql)


def test_running_gpa_matches_at_larger_scale(spark, sf_mid):
    assert_same(G.running_gpa_recompute_job(spark, sf_mid), sf_mid, G.RUNNING_GPA_RECOMPUTE_SQL)


def test_quartiles_within_rank_error(spark, sf_small):
    from tests.compare import duckdb_rows

    got = {r["id_prodi"]: r for r in G.approx_gpa_quantiles_by_programme_job(spark, sf_small).collect()}
    _, values = duckdb_rows(sf_small, """
        WITH g AS (SELECT DISTINCT * FROM nilai_mahasiswa)
        SELECT m.id_prodi, CAST(g.ipk_kumulatif AS DOUBLE) FROM g JOIN krs k USING (id_krs) JOIN mahasiswa m USING (id_mhs)
        WHERE g.ipk_kumulatif IS NOT NULL AND g.ipk_kumulatif <> 0""")
    by_prodi: dict = {}
    for p, v in values:
        by_prodi.setdefault(p, []).append(v)
    assert set(got) == set(by_prodi)
    import math
    for p, vals in by_prodi.items():
        vals.sort()
        n = len(vals)
        row = got[p]
        assert row["n"] == n
        assert row["q25"] <= row["q50"] <= row["q75"]
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
