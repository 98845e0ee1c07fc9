"""Structured Streaming jobs over arriving grades and enrolments.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query restarted on the same checkpoint continues without losing or repeating
input.  Grade ids are de-duplicated in the state store (``dropDuplicates`` on
the id, no watermark: a grade may arrive arbitrarily late and must still count
once), which grows with the number of distinct grades; the RocksDB state store
provider keeps that state on disk.  Appends go to Spark's file sink, whose
metadata log commits each micro-batch atomically and exactly once.  Aggregates
run in complete mode and each trigger publishes the whole (small) result as a
new version of a table, so readers always see a finished result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lumbung.functions.rounding import decimal_half_up, mean_half_up
from lumbung.operators.keys import bounded_broadcast
from lumbung.plans import warehouse as W
from lumbung.plans.enrolment import with_course_credits
from lumbung.plans.jobs import DIMENSIONS, first_warehouse, pinned_run_ts
from lumbung.plans.grades import late_grades
from lumbung.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE_SCHEMAS
from lumbung.sources.store import TableStore, is_directory, shared_dir, stream_dir
from lumbung.sources.tables import SourceTables, table_path


def table_stream(
    spark: SparkSession, folder: str, name: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of one source table's Parquet files in ``folder`` (declared schema)."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- grade fact


def grade_fact_stream(
    grades: DataFrame,
    src: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    run_ts: dt.datetime,
) -> DataFrame:
    """Grade fact rows for a grade stream: each id once, joined to static enrolments and dimensions.

    The static side (every enrolment with its keys and the per-student on-time
    flag, which aggregates all enrolments) is resolved once when the stream
    starts and checkpointed to the shared folder, so each micro-batch only
    joins its new grades to that table on id_krs instead of recomputing it.
    """
    shared_dir(grades.sparkSession)
    keys = W.grade_enrolment_keys(src["krs"], src["mahasiswa"], src["mata_kuliah"], dims).checkpoint()
    unique = grades.dropDuplicates(["id_nilai"])
    return W.grade_fact_columns(unique.join(keys, "id_krs", "inner"), run_ts)


def start_fact_kelulusan_append(
    grades: DataFrame,
    src: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    sink_path: str,
    checkpoint: str,
    run_ts: dt.datetime | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append new grade fact rows to ``sink_path`` (Parquet file sink, exactly once)."""
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    rows = grade_fact_stream(grades, src, dims, run_ts)
    writer = rows.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


def read_appended(spark: SparkSession, sink_path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by a file-sink stream (its metadata log hides unfinished batches)."""
    return spark.read.schema(schema).parquet(sink_path)


# ---------------------------------------------------------------- KPI 2 on a stream


def _gpa_rows(grades: DataFrame, src: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Grade rows with a cumulative GPA, tagged with term labels and the student key.

    Keys resolve exactly as in the grade fact: an unknown term or student takes
    key 1.  The per-enrolment labels are resolved once and checkpointed, so a
    micro-batch only joins its grades on id_krs.
    """
    labels = bounded_broadcast(
        dims["dim_waktu"].select("sk_waktu", "tahun_akademik", "label_semester", "periode_label", "semester")
    )
    enrol = src["krs"].select("id_krs", "id_mhs", "id_ta")
    enrol = W.resolve_student_key(W.resolve_term_key(enrol, dims["dim_waktu"]), dims["dim_mahasiswa"])
    shared_dir(grades.sparkSession)
    static = enrol.join(labels, "sk_waktu", "inner").drop("id_mhs", "id_ta").checkpoint()
    rows = grades.withColumn("ipk_kumulatif", F.nullif(F.col("ipk_kumulatif"), F.lit(0)))
    return rows.where(F.col("ipk_kumulatif").isNotNull()).join(static, "id_krs", "inner")


TREND_KEYS = ["tahun_akademik", "label_semester", "periode_label"]


def start_gpa_trend(
    grades: DataFrame,
    src: Mapping[str, DataFrame],
    dims: Mapping[str, DataFrame],
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Two stateful queries keep KPI 2 current: GPA sums per term group over unique grade ids,
    and distinct students per term group.  Each trigger publishes its complete result."""
    rows = _gpa_rows(grades, src, dims)
    sums = rows.dropDuplicates(["id_nilai"]).groupBy(*TREND_KEYS).agg(
        F.sum("ipk_kumulatif").alias("_sum"),
        F.count("ipk_kumulatif").alias("_n"),
        F.min("ipk_kumulatif").alias("_min"),
        F.max("ipk_kumulatif").alias("_max"),
        F.min("semester").alias("_semester"),
    )
    students = rows.dropDuplicates([*TREND_KEYS, "sk_mahasiswa"]).groupBy(*TREND_KEYS).agg(
        F.count(F.lit(1)).alias("jumlah_mahasiswa")
    )

    def publisher(name):
        def publish(batch: DataFrame, epoch: int) -> None:
            store.publish(name, batch, tag=f"e{epoch}")
        return publish

    queries = []
    for name, frame in (("trend_sums", sums), ("trend_students", students)):
        writer = (
            frame.writeStream.outputMode("complete")
            .foreachBatch(publisher(name))
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
        )
        queries.append(_run(writer, available_now))
    return queries


def read_gpa_trend(store: TableStore) -> DataFrame:
    """KPI 2 from the streamed aggregates: same groups, rounding and order as the batch KPI."""
    sums = store.read("trend_sums")
    students = store.read("trend_students")
    joined = sums.join(
        students,
        [sums[k].eqNullSafe(students[k]) for k in TREND_KEYS],
        "left",
    ).select(*[sums[k] for k in TREND_KEYS], "_sum", "_n", "_min", "_max", "_semester", "jumlah_mahasiswa")
    return joined.orderBy(
        F.col("tahun_akademik").asc(), F.col("_semester").asc(), F.col("label_semester").asc_nulls_last()
    ).select(
        *TREND_KEYS,
        mean_half_up(F.col("_sum"), F.col("_n"), 3, scale=3).alias("rata_rata_ipk"),
        decimal_half_up(F.col("_min"), 3).alias("ipk_min"),
        decimal_half_up(F.col("_max"), 3).alias("ipk_max"),
        F.coalesce(F.col("jumlah_mahasiswa"), F.lit(0)).cast("bigint").alias("jumlah_mahasiswa"),
    )


# ---------------------------------------------------------------- enrolment counts


def start_enrolment_counts(
    enrolments: DataFrame, mata_kuliah: DataFrame, store: TableStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Enrolment rows and credits per term and stored status, kept current in complete mode.

    No watermark: rows for long-past terms still count whenever they arrive.
    """
    counts = with_course_credits(enrolments, mata_kuliah).groupBy("id_ta", "status_krs").agg(
        F.count(F.lit(1)).cast("bigint").alias("jumlah_krs"), F.sum("_sks").cast("bigint").alias("total_sks")
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        store.publish("enrolment_counts", batch, tag=f"e{epoch}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ---------------------------------------------------------------- late grade alerts


def start_late_grade_alerts(
    grades: DataFrame, krs: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
    batas_hari: int = 180,
) -> StreamingQuery:
    """One alert per grade id entered more than ``batas_hari`` days after its enrolment."""
    unique = grades.dropDuplicates(["id_nilai"])
    rows = unique.join(krs.select("id_krs", "id_ta", "tanggal_krs"), "id_krs", "inner")
    alerts = late_grades(rows, batas_hari)
    writer = alerts.writeStream.format("parquet").option("path", sink_path).option("checkpointLocation", checkpoint)
    return _run(writer.outputMode("append"), available_now)


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("id_nilai", T.LongType()),
        T.StructField("id_krs", T.LongType()),
        T.StructField("id_ta", T.LongType()),
        T.StructField("tanggal_krs", T.DateType()),
        T.StructField("tgl_input", T.DateType()),
        T.StructField("selisih_hari", T.IntegerType()),
    ]
)

FACT_SCHEMA = WAREHOUSE_SCHEMAS["fact_kelulusan"]


# ---------------------------------------------------------------- jobs


def source_stream(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table of a source folder, whether it is stored as a folder of files or one file."""
    path = table_path(source_dir, name)
    if is_directory(spark, path):
        return table_stream(spark, path, name, max_files_per_trigger=max_files_per_trigger)
    return table_stream(spark, source_dir, name, file_glob=f"{name}.parquet", max_files_per_trigger=max_files_per_trigger)


def _stream_dirs(spark: SparkSession, purpose: str, source_dir: str) -> tuple[str, str]:
    base = stream_dir(spark, purpose, source_dir)
    return f"{base}/output", f"{base}/checkpoint"


def stream_fact_kelulusan_append_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the grade extract into an appended grade fact; a rerun resumes from its checkpoint."""
    out, ckpt = _stream_dirs(spark, "stream-fact-kelulusan", source_dir)
    src = SourceTables(spark, source_dir)
    dims = first_warehouse(spark, source_dir, tables=DIMENSIONS)
    grades = source_stream(spark, source_dir, "nilai_mahasiswa")
    start_fact_kelulusan_append(grades, src, dims, out, ckpt, pinned_run_ts(W.DEFAULT_AS_OF))
    return read_appended(spark, out, FACT_SCHEMA)


def stream_gpa_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-gpa-trend", source_dir)
    store = TableStore(spark, out)
    grades = source_stream(spark, source_dir, "nilai_mahasiswa")
    start_gpa_trend(grades, SourceTables(spark, source_dir), first_warehouse(spark, source_dir, tables=DIMENSIONS), store, ckpt)
    return read_gpa_trend(store)


def stream_enrolment_counts_by_term_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-enrolment-counts", source_dir)
    store = TableStore(spark, out)
    enrolments = source_stream(spark, source_dir, "krs")
    start_enrolment_counts(enrolments, SourceTables(spark, source_dir)["mata_kuliah"], store, ckpt)
    return store.read("enrolment_counts")


def stream_late_grade_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "stream-late-grades", source_dir)
    grades = source_stream(spark, source_dir, "nilai_mahasiswa")
    start_late_grade_alerts(grades, SourceTables(spark, source_dir)["krs"], out, ckpt)
    return read_appended(spark, out, ALERT_SCHEMA)
