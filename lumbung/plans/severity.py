"""How strictly courses are graded, allowing for the students who took them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.plans.grades import grade_rows
from lumbung.sources.store import work_dir
from lumbung.sources.tables import SourceTables

# The solver stops when its error has shrunk by this factor.
TOLERANCE = 1e-9


def _through_students(students: DataFrame, courses: np.ndarray, value: np.ndarray, points: float) -> np.ndarray:
    """For each course, its students' mean values (shrunk), added up over its grades.

    A grade's value is that of its course plus ``points`` times its grade points.
    A row holds all courses of a student, so only sums by course are shuffled.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(courses))
        for batch in batches:
            taken = batch.column("courses")
            lengths = np.diff(taken.offsets.to_numpy())
            course, n, got = (c.to_numpy() for c in taken.flatten().flatten())
            own = np.repeat(np.arange(len(lengths)), lengths)
            at = np.searchsorted(courses, course)
            sums = np.bincount(own, n * value[at] + points * got, len(lengths))
            means = sums / (np.bincount(own, n, len(lengths)) + 1)
            total += np.bincount(at, n * means[own], len(courses))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(courses))), pa.array(total)], ["at", "through"])

    sums = students.select("courses").mapInArrow(add_up, "at bigint, through double").groupBy("at").agg(F.sum("through").alias("through"))
    found, out = sums.toArrow(), np.zeros(len(courses))
    out[found["at"].to_numpy()] = found["through"].to_numpy()
    return out


def course_grading_severity(src: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Mean grade points of each course, plain and as an average student would get them.

    Every grade is modelled as the overall mean plus an effect of its student and
    one of its course, both shrunk towards 0 by their squares.  The student
    effects follow from the course effects, and conjugate gradients solve for
    these: each step adds up course values over every student's grades and
    back.  ``folder`` takes the grades by student, which every step reads.  The
    driver holds a few numbers for each course of the catalogue.
    """
    spark = src["krs"].sparkSession
    rows = grade_rows(src["nilai_mahasiswa"], src["krs"], ("id_mhs", "id_mk")).where("bobot_nilai IS NOT NULL AND id_mk IS NOT NULL")
    cells = rows.select("id_mhs", "id_mk", "bobot_nilai").repartition("id_mhs").groupBy("id_mhs", "id_mk").agg(
        F.count("*").alias("n"), F.sum("bobot_nilai").cast("double").alias("points")
    )
    students = cells.groupBy("id_mhs").agg(F.collect_list(F.struct("id_mk", "n", "points")).alias("courses"))
    path = f"{folder.rstrip('/')}/students"
    students.write.parquet(path)
    students = spark.read.schema(students.schema).parquet(path)
    totals = students.select(F.inline("courses")).groupBy("id_mk").agg(F.sum("n").alias("n"), F.sum("points").alias("points"))
    courses, n, points = (c.to_numpy() for c in totals.orderBy("id_mk").toArrow().columns)
    mean = points.sum() / max(n.sum(), 1)
    known = students.where("id_mhs IS NOT NULL")

    scale = n + 1.0
    effect = np.zeros(len(courses))
    rest = points - n * mean - _through_students(known, courses, np.full(len(courses), -mean), 1.0)
    turn = rest / scale
    size = first = float(np.sum(rest * rest / scale))
    while size > TOLERANCE**2 * first:
        moved = scale * turn - _through_students(known, courses, turn, 0.0)
        length = size / float(np.sum(turn * moved))
        effect, rest = effect + length * turn, rest - length * moved
        before, size = size, float(np.sum(rest * rest / scale))
        turn = rest / scale + size / before * turn
    found = zip(courses.tolist(), n.tolist(), (points / n).tolist(), (effect + mean).tolist())
    return spark.createDataFrame(list(found), "id_mk bigint, jumlah_nilai bigint, rata_bobot double, bobot_setara double")


def course_grading_severity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    folder = f"{work_dir(spark, 'grading-severity', source_dir)}/{uuid.uuid4().hex}"
    return course_grading_severity(SourceTables(spark, source_dir), folder)
