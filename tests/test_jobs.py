"""Jobs over a source folder: the files they write and how they react to new source files."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import shutil

import pytest

from lumbung.operators.dimensional import scd2_merge, upsert
from lumbung.streaming import jobs as streaming


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_stream_continues_with_new_files_only(spark, sf_small, scratch):
    shutil.copy(f"{sf_small}/mata_kuliah.parquet", scratch)
    os.mkdir(f"{scratch}/krs.parquet")
    enrolments = spark.read.parquet(f"{sf_small}/krs.parquet")
    parts = f"{scratch}-parts"
    enrolments.where("id_krs % 2 = 0").coalesce(1).write.parquet(f"{parts}/a")
    enrolments.where("id_krs % 2 = 1").coalesce(1).write.parquet(f"{parts}/b")

    (first,) = glob.glob(f"{parts}/a/part-*")
    shutil.copy(first, f"{scratch}/krs.parquet/a.parquet")
    streaming.stream_enrolment_counts_by_term_job(spark, scratch)
    (second,) = glob.glob(f"{parts}/b/part-*")
    shutil.copy(second, f"{scratch}/krs.parquet/b.parquet")
    resumed = streaming.stream_enrolment_counts_by_term_job(spark, scratch)

    _, checkpoint = streaming._stream_dirs(spark, "stream-enrolment-counts", scratch)
    assert len([f for f in os.listdir(f"{_local(checkpoint)}/commits") if f.isdigit()]) == 2
    whole = streaming.stream_enrolment_counts_by_term_job(spark, sf_small)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, whole.collect()))


def test_first_load_from_an_empty_source_gives_an_empty_dimension(spark):
    source = spark.createDataFrame([], "id int, name string")
    assert upsert(None, source, "id", "sk", ["name"], ["sk", "id", "name"]).table.count() == 0
    columns = ["sk", "id", "name", "tgl_efektif", "tgl_kadaluarsa", "is_current"]
    assert scd2_merge(None, source, "id", "sk", ["name"], columns, dt.date(2026, 1, 1)).table.count() == 0
