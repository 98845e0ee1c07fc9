"""Streaming jobs equal their batch counterparts whatever the batch split, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lumbung.plans import grades, jobs
from lumbung.sources.tables import SourceTables
from lumbung.streaming import jobs as S
from tests.compare import normalise


def _split(df, folder, parts, repeat=True):
    """Write ``df`` as ``parts`` files; with ``repeat`` some rows of each part come again in the next one."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64("id_krs"), F.lit(parts)))
    for i in range(parts):
        chunk = tagged.where(F.col("_part") == i).drop("_part")
        if i > 0 and repeat:
            chunk = chunk.unionByName(tagged.where(F.col("_part") == i - 1).drop("_part").limit(25))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"batch={i:02d}"))


def _rows(df, drop=()):
    return normalise([tuple(r) for r in df.drop(*drop).collect()])


@pytest.fixture(scope="module")
def setting(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream"))
    src = SourceTables(spark, sf_small)
    wh = jobs.first_warehouse(spark, sf_small)
    staged = os.path.join(root, "staged")
    _split(src["nilai_mahasiswa"], os.path.join(staged, "grades"), 4)
    _split(src["krs"], os.path.join(staged, "krs"), 3, repeat=False)
    return root, src, wh


def _arrive(root, kind, upto):
    """Expose the first ``upto`` staged files of ``kind`` in the stream's input folder."""
    staged = os.path.join(root, "staged", kind)
    live = os.path.join(root, "live", kind)
    os.makedirs(live, exist_ok=True)
    for name in sorted(os.listdir(staged))[:upto]:
        src_dir = os.path.join(staged, name)
        for f in os.listdir(src_dir):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(live, f"{name}-{f}")):
                os.link(os.path.join(src_dir, f), os.path.join(live, f"{name}-{f}"))
    return live


def test_grade_fact_append_survives_restart(spark, setting):
    root, src, wh = setting
    out, ckpt = os.path.join(root, "fact"), os.path.join(root, "fact-ckpt")
    for upto in (2, 4, 4):  # the last run restarts with nothing new
        live = _arrive(root, "grades", upto)
        stream = S.table_stream(spark, live, "nilai_mahasiswa", max_files_per_trigger=1)
        S.start_fact_kelulusan_append(stream, src, wh, out, ckpt)
    got = S.read_appended(spark, out, S.FACT_SCHEMA)
    assert got.count() == got.select("id_nilai_sumber").distinct().count()
    assert _rows(got, ["tgl_load"]) == _rows(wh["fact_kelulusan"], ["tgl_load"])


def test_late_alerts_once_per_grade(spark, setting):
    root, src, _ = setting
    out, ckpt = os.path.join(root, "alerts"), os.path.join(root, "alerts-ckpt")
    for upto in (3, 4):
        live = _arrive(root, "grades", upto)
        S.start_late_grade_alerts(S.table_stream(spark, live, "nilai_mahasiswa"), src["krs"], out, ckpt)
    got = S.read_appended(spark, out, S.ALERT_SCHEMA)
    assert _rows(got) == _rows(grades.late_grade_entries(src))
