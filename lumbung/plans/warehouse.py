"""The academic star schema: six dimensions, three facts and the ordered build.

Each ``load_dim_*`` takes the previous version of its dimension (None on a
first load) and the source extracts, and returns a ``MergeResult``.  Each
``fact_*`` builds a full refresh from the sources and the published
dimensions.  ``build_warehouse`` runs them in dependency order and publishes
every table atomically to a ``TableStore``.

Joins to the small, fixed reference dimensions (terms, programmes, provinces,
courses) are broadcast after a row-count check; the student and grade sides
are shuffled on their keys.  Per-student and per-course attributes are reduced
to one row per key before they meet the fact rows, so no join multiplies rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.functions import columns as C
from lumbung.operators.dimensional import MergeResult, scd2_merge, upsert
from lumbung.operators.keys import bounded_broadcast, lookup, lookup_surrogate, require_unique
from lumbung.sources.schemas import DIMENSIONS, FACTS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, conform
from lumbung.sources.store import TableStore

DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Unmatched natural keys point at surrogate key 1, as the warehouse has always done.
MISSING_KEY = 1
DEFAULT_CREDITS = 3
UNACCREDITED_SCHOOL = "Tidak Terakreditasi"
DEFAULT_PROGRAMME_ACCREDITATION = "B"
WAGE_SOURCE_LABEL = "BPS Indonesia"
LATEST_WAGE_YEAR = 2026


def _cols(name: str) -> list[str]:
    return WAREHOUSE_SCHEMAS[name].fieldNames()


# ---------------------------------------------------------------- dimensions


def term_rows(tahun_akademik: DataFrame) -> DataFrame:
    """Term dimension attributes derived from academic terms (no surrogate key)."""
    label = C.semester_label("semester")
    span = C.academic_year_span("tahun_mulai")
    return tahun_akademik.select(
        F.col("id_ta").alias("id_ta_sumber"),
        "kode_ta",
        F.col("tahun_mulai").alias("tahun_akademik"),
        "semester",
        label.alias("label_semester"),
        C.term_quarter("semester").alias("kuartal"),
        span.alias("tahun_ajaran"),
        C.period_label(label, span).alias("periode_label"),
    )


def load_dim_waktu(target: DataFrame | None, tahun_akademik: DataFrame) -> MergeResult:
    """Upsert the term dimension; a match keeps its key, quarter and year span."""
    return upsert(
        target,
        term_rows(tahun_akademik),
        key="id_ta_sumber",
        sk_col="sk_waktu",
        update_cols=["kode_ta", "tahun_akademik", "semester", "label_semester", "periode_label"],
        columns=_cols("dim_waktu"),
    )


def programme_rows(program_studi: DataFrame, fakultas: DataFrame) -> DataFrame:
    """Programmes with their faculty folded in; accreditation unpadded, B when missing."""
    faculty = fakultas.select("id_fakultas", "kode_fakultas", "nama_fakultas")
    joined = lookup(
        program_studi,
        bounded_broadcast(faculty),
        F.col("id_fakultas"),
        "id_fakultas",
        {"kode_fakultas": "kode_fakultas", "nama_fakultas": "nama_fakultas"},
    )
    return joined.select(
        F.col("id_prodi").alias("id_prodi_sumber"),
        "kode_prodi",
        "nama_prodi",
        "jenjang",
        "kode_fakultas",
        "nama_fakultas",
        C.fill_default(F.rtrim("akreditasi_prodi"), DEFAULT_PROGRAMME_ACCREDITATION).alias("akreditasi_prodi"),
    )


def load_dim_prodi(target: DataFrame | None, program_studi: DataFrame, fakultas: DataFrame) -> MergeResult:
    """Upsert the programme dimension; a match updates only the name and accreditation."""
    return upsert(
        target,
        programme_rows(program_studi, fakultas),
        key="id_prodi_sumber",
        sk_col="sk_prodi",
        update_cols=["nama_prodi", "akreditasi_prodi"],
        columns=_cols("dim_prodi"),
    )


def wage_rows(ump_provinsi: DataFrame) -> DataFrame:
    """One wage line per province code; identical repeats count once, conflicting ones fail."""
    distinct = ump_provinsi.distinct()
    require_unique(distinct, "kode_provinsi", "minimum-wage file (conflicting lines)")
    return distinct.withColumn("_kode", F.col("kode_provinsi").cast("string"))


def province_rows(provinsi: DataFrame, ump_provinsi: DataFrame, as_of: dt.date) -> DataFrame:
    """Provinces joined to their wage line by code; the latest wage (0 when missing) sets the band."""
    wages = wage_rows(ump_provinsi)
    joined = lookup(
        provinsi,
        bounded_broadcast(wages),
        F.col("kode_provinsi"),
        "_kode",
        {"ump_2023": "ump_2023", "ump_2024": "ump_2024", "ump_2025": "ump_2025", "_ump_2026": "ump_2026"},
    )
    latest = F.coalesce(F.col("_ump_2026"), F.lit(0)).cast("bigint")
    return joined.select(
        "kode_provinsi",
        "nama_provinsi",
        "ump_2023",
        "ump_2024",
        "ump_2025",
        latest.alias("ump_2026"),
        latest.alias("ump_terbaru"),
        F.lit(LATEST_WAGE_YEAR).alias("tahun_ump_terbaru"),
        C.band(latest).alias("kategori_ekonomi"),
        F.lit(WAGE_SOURCE_LABEL).alias("sumber_data"),
        C.audit_date(as_of).alias("tgl_update_dw"),
    )


def load_dim_demografi_ekonomi(
    target: DataFrame | None, provinsi: DataFrame, ump_provinsi: DataFrame, as_of: dt.date
) -> MergeResult:
    """Upsert the province economy dimension; ump_terbaru and earlier years keep their first values."""
    return upsert(
        target,
        province_rows(provinsi, ump_provinsi, as_of),
        key="kode_provinsi",
        sk_col="sk_demografi",
        update_cols=["nama_provinsi", "ump_2026", "kategori_ekonomi", "tgl_update_dw"],
        columns=_cols("dim_demografi_ekonomi"),
    )


def lecturer_rows(dosen: DataFrame, dim_prodi: DataFrame, as_of: dt.date) -> DataFrame:
    """Lecturers with their programme key (1 when unknown) and active flag."""
    keyed = lookup_surrogate(dosen, bounded_broadcast(dim_prodi), "id_prodi", "id_prodi_sumber", "sk_prodi")
    return keyed.select(
        F.col("id_dosen").alias("id_dosen_sumber"),
        "nidn",
        "nama_dosen",
        "jabatan_akademik",
        "pendidikan_terakhir",
        F.col("sk_prodi").cast("bigint").alias("sk_prodi"),
        C.truthy_flag("status_aktif", C.ACTIVE_LECTURER_TOKENS).alias("status_aktif"),
        C.audit_date(as_of).alias("tgl_update_dw"),
    )


def load_dim_dosen(target: DataFrame | None, dosen: DataFrame, dim_prodi: DataFrame, as_of: dt.date) -> MergeResult:
    """Upsert the lecturer dimension: a match overwrites every non-key column."""
    cols = _cols("dim_dosen")
    return upsert(
        target,
        lecturer_rows(dosen, dim_prodi, as_of),
        key="id_dosen_sumber",
        sk_col="sk_dosen",
        update_cols=[c for c in cols if c not in ("sk_dosen", "id_dosen_sumber")],
        columns=cols,
    )


def course_rows(mata_kuliah: DataFrame, dim_prodi: DataFrame) -> DataFrame:
    keyed = lookup_surrogate(mata_kuliah, bounded_broadcast(dim_prodi), "id_prodi", "id_prodi_sumber", "sk_prodi")
    return keyed.select(
        F.col("id_mk").alias("id_mk_sumber"),
        "kode_mk",
        "nama_mk",
        F.col("sks").cast("int").alias("sks"),
        F.col("semester_ke").cast("int").alias("semester_ke"),
        "jenis_mk",
        F.col("sk_prodi").cast("bigint").alias("sk_prodi"),
    )


def load_dim_mata_kuliah(target: DataFrame | None, mata_kuliah: DataFrame, dim_prodi: DataFrame) -> MergeResult:
    """Upsert the course dimension; a match updates only the name, credits and semester."""
    return upsert(
        target,
        course_rows(mata_kuliah, dim_prodi),
        key="id_mk_sumber",
        sk_col="sk_mk",
        update_cols=["nama_mk", "sks", "semester_ke"],
        columns=_cols("dim_mata_kuliah"),
    )


def school_accreditation(akreditasi_sma: DataFrame) -> DataFrame:
    """One row per cleaned school name: the value of its highest workbook line (NULL when blank)."""
    return (
        akreditasi_sma.select(
            C.normalize_text("nama_sekolah").alias("_sekolah"),
            F.struct(F.col("no_baris"), F.col("akreditasi")).alias("_line"),
        )
        .where(F.col("_sekolah").isNotNull())
        .groupBy("_sekolah")
        .agg(F.max("_line").alias("_line"))
        .select("_sekolah", F.col("_line.akreditasi").alias("_akreditasi"))
    )


def student_rows(mahasiswa: DataFrame, akreditasi_sma: DataFrame, dim_prodi: DataFrame) -> DataFrame:
    """Student attributes for the type 2 dimension.

    The school name is stored stripped; its accreditation is looked up in the
    workbook (the source's own column is ignored), 'Tidak Terakreditasi' when
    the name is missing or unlisted, NULL when the matched line is blank.
    """
    schools = school_accreditation(akreditasi_sma)
    named = mahasiswa.withColumn("_sekolah", C.normalize_text("nama_sma_asal"))
    matched = lookup(
        named, bounded_broadcast(schools), F.col("_sekolah"), "_sekolah", {"_akreditasi": "_akreditasi"},
        found_col="_school_found",
    )
    keyed = lookup_surrogate(
        matched, bounded_broadcast(dim_prodi), "id_prodi", "id_prodi_sumber", "sk_prodi", default=None
    )
    accreditation = F.when(F.col("_school_found") == 1, F.col("_akreditasi")).otherwise(F.lit(UNACCREDITED_SCHOOL))
    return keyed.select(
        F.col("id_mhs").alias("id_mhs_sumber"),
        "nim",
        "nama_mhs",
        F.rtrim("jenis_kelamin").alias("jenis_kelamin"),
        "kode_provinsi_asal",
        F.col("_sekolah").alias("nama_sma_asal"),
        accreditation.alias("akreditasi_sma_asal"),
        F.col("sk_prodi").cast("bigint").alias("sk_prodi"),
        "tahun_masuk",
        "status_mhs",
    )


def load_dim_mahasiswa(
    target: DataFrame | None,
    mahasiswa: DataFrame,
    akreditasi_sma: DataFrame,
    dim_prodi: DataFrame,
    as_of: dt.date,
) -> MergeResult:
    """Type 2 merge of the student dimension, versioned on the exact status text."""
    return scd2_merge(
        target,
        student_rows(mahasiswa, akreditasi_sma, dim_prodi),
        key="id_mhs_sumber",
        sk_col="sk_mahasiswa",
        tracked=["status_mhs"],
        columns=_cols("dim_mahasiswa"),
        as_of=as_of,
    )


# ---------------------------------------------------------------- facts


def current_students(dim_mahasiswa: DataFrame) -> DataFrame:
    return dim_mahasiswa.where(F.col("is_current") == 1).select("id_mhs_sumber", "sk_mahasiswa")


def resolve_term_key(df: DataFrame, dim_waktu: DataFrame, found_col: str | None = None) -> DataFrame:
    return lookup_surrogate(
        df, bounded_broadcast(dim_waktu), "id_ta", "id_ta_sumber", "sk_waktu", default=MISSING_KEY, found_col=found_col
    )


def resolve_student_key(df: DataFrame, dim_mahasiswa: DataFrame, found_col: str | None = None) -> DataFrame:
    return lookup_surrogate(
        df, current_students(dim_mahasiswa), "id_mhs", "id_mhs_sumber", "sk_mahasiswa",
        default=MISSING_KEY, found_col=found_col,
    )


def student_term_counts(krs: DataFrame) -> DataFrame:
    """Distinct terms per student over all enrolments, any status (two-phase aggregate)."""
    return krs.groupBy("id_mhs").agg(F.count_distinct("id_ta").alias("_n_terms"))


def student_attributes(
    mahasiswa: DataFrame, krs: DataFrame, dim_demografi: DataFrame, found_col: str | None = None
) -> DataFrame:
    """One row per source student: province key (1 on a miss) and the on-time graduation flag."""
    terms = student_term_counts(krs)
    students = mahasiswa.select("id_mhs", "kode_provinsi_asal", "status_mhs")
    with_terms = students.join(terms, "id_mhs", "left")
    keyed = lookup_surrogate(
        with_terms, bounded_broadcast(dim_demografi), "kode_provinsi_asal", "kode_provinsi", "sk_demografi",
        default=MISSING_KEY, found_col=found_col,
    )
    cols = [
        "id_mhs",
        "sk_demografi",
        C.on_time_flag(F.coalesce(F.col("_n_terms"), F.lit(0)), F.col("status_mhs")).alias("tepat_waktu_flag"),
    ]
    if found_col:
        cols.append(found_col)
    return keyed.select(*cols)


def course_attributes(mata_kuliah: DataFrame, dim_mata_kuliah: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(course credits from the source, course keys from the dimension), each unique on the course id."""
    credits = mata_kuliah.select("id_mk", "sks")
    keys = dim_mata_kuliah.select("id_mk_sumber", "sk_mk", "sk_prodi")
    return bounded_broadcast(credits), bounded_broadcast(keys)


def fact_pendaftaran(
    pendaftaran: DataFrame,
    mahasiswa: DataFrame,
    dims: Mapping[str, DataFrame],
    run_ts: dt.datetime,
    track_misses: bool = False,
) -> DataFrame:
    """Admissions of known students with term, student, programme and province keys."""
    students = mahasiswa.select("id_mhs", F.col("id_prodi").alias("_mhs_prodi"), "kode_provinsi_asal")
    rows = pendaftaran.join(students, "id_mhs", "inner")
    m = (lambda name: name) if track_misses else (lambda name: None)
    rows = resolve_term_key(rows, dims["dim_waktu"], m("_hit_sk_waktu"))
    rows = resolve_student_key(rows, dims["dim_mahasiswa"], m("_hit_sk_mahasiswa"))
    rows = lookup_surrogate(
        rows, bounded_broadcast(dims["dim_prodi"]), "_mhs_prodi", "id_prodi_sumber", "sk_prodi",
        default=MISSING_KEY, found_col=m("_hit_sk_prodi"),
    )
    rows = lookup_surrogate(
        rows, bounded_broadcast(dims["dim_demografi_ekonomi"]), "kode_provinsi_asal", "kode_provinsi",
        "sk_demografi", default=MISSING_KEY, found_col=m("_hit_sk_demografi"),
    )
    out = rows.select(
        F.col("id_pendaftaran").alias("id_pendaftaran_sumber"),
        "sk_waktu",
        "sk_mahasiswa",
        "sk_prodi",
        "sk_demografi",
        "jalur_masuk",
        C.truthy_flag("status_diterima", C.ACCEPTED_TOKENS).alias("status_diterima"),
        F.lit(1).alias("jumlah_pendaftar"),
        C.audit_timestamp(run_ts).alias("tgl_load"),
        *([c for c in rows.columns if c.startswith("_hit_")] if track_misses else []),
    )
    return out if track_misses else conform(out, WAREHOUSE_SCHEMAS["fact_pendaftaran"])


def _enrolment_keys(rows: DataFrame, mata_kuliah: DataFrame, dims: Mapping[str, DataFrame], track: bool) -> DataFrame:
    """Term, student, course, lecturer and course-programme keys plus course credits for enrolment rows."""
    rows = resolve_student_key(rows, dims["dim_mahasiswa"], "_hit_sk_mahasiswa" if track else None)
    return _catalogue_keys(rows, mata_kuliah, dims, track)


def _catalogue_keys(rows: DataFrame, mata_kuliah: DataFrame, dims: Mapping[str, DataFrame], track: bool) -> DataFrame:
    """Every key of an enrolment but the student's, plus its course credits: all from tables small enough to broadcast."""
    m = (lambda name: name) if track else (lambda name: None)
    credits, course_keys = course_attributes(mata_kuliah, dims["dim_mata_kuliah"])
    rows = resolve_term_key(rows, dims["dim_waktu"], m("_hit_sk_waktu"))
    rows = lookup(
        rows, course_keys, F.col("id_mk"), "id_mk_sumber", {"sk_mk": "sk_mk", "sk_prodi": "sk_prodi"},
        {"sk_mk": MISSING_KEY, "sk_prodi": MISSING_KEY}, found_col=m("_hit_sk_mk"),
    )
    if track:
        # The programme key is found only when the course is found and carries a programme key.
        rows = rows.withColumn("_hit_sk_prodi", F.col("_hit_sk_mk"))
    rows = lookup(rows, credits, F.col("id_mk"), "id_mk", {"_sks": "sks"}, {"_sks": DEFAULT_CREDITS})
    rows = lookup_surrogate(
        rows, bounded_broadcast(dims["dim_dosen"].select("id_dosen_sumber", "sk_dosen")), "id_dosen",
        "id_dosen_sumber", "sk_dosen", default=MISSING_KEY, found_col=m("_hit_sk_dosen"),
    )
    return rows


def fact_krs(
    krs: DataFrame,
    mata_kuliah: DataFrame,
    dims: Mapping[str, DataFrame],
    run_ts: dt.datetime,
    track_misses: bool = False,
) -> DataFrame:
    """Every enrolment, any status, with its five keys and the course's credits (3 when unknown)."""
    rows = _enrolment_keys(krs, mata_kuliah, dims, track_misses)
    out = rows.select(
        F.col("id_krs").alias("id_krs_sumber"),
        "sk_waktu",
        "sk_mahasiswa",
        "sk_mk",
        "sk_dosen",
        "sk_prodi",
        F.col("_sks").cast("int").alias("sks_diambil"),
        "status_krs",
        F.lit(1).alias("jumlah_krs"),
        C.audit_timestamp(run_ts).alias("tgl_load"),
        *([c for c in rows.columns if c.startswith("_hit_")] if track_misses else []),
    )
    return out if track_misses else conform(out, WAREHOUSE_SCHEMAS["fact_krs"])


def distinct_grades(nilai_mahasiswa: DataFrame) -> DataFrame:
    """One row per grade id; rows sharing an id are identical copies, so any copy serves.

    Copies name the same enrolment, so the rows are dealt by ``id_krs`` and a join
    to the enrolments moves them no further.  Dealing them first also keeps each
    task from sorting its whole share of the table only to find hardly any copies.
    """
    return nilai_mahasiswa.repartition("id_krs").dropDuplicates(["id_krs", "id_nilai"])


def graded_enrolments(nilai_mahasiswa: DataFrame, krs: DataFrame, krs_cols=("id_mhs", "id_mk", "id_ta", "id_dosen")) -> DataFrame:
    """Distinct grades joined to their enrolment; grades without one are dropped."""
    enrol = krs.select("id_krs", *krs_cols)
    return distinct_grades(nilai_mahasiswa).join(enrol, "id_krs", "inner")


def _with_student_attributes(
    rows: DataFrame, mahasiswa: DataFrame, krs: DataFrame, dims: Mapping[str, DataFrame], track_misses: bool
) -> DataFrame:
    """Adds the student's province key and on-time flag; students missing from the source get key 1 and 0."""
    attrs = student_attributes(
        mahasiswa, krs, dims["dim_demografi_ekonomi"], found_col="_hit_sk_demografi" if track_misses else None
    )
    rows = rows.join(attrs, "id_mhs", "left")
    defaults = {"sk_demografi": F.lit(MISSING_KEY), "tepat_waktu_flag": F.lit(0)}
    if track_misses:
        defaults["_hit_sk_demografi"] = F.lit(0)
    return rows.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items()})


def grade_enrolment_keys(
    krs: DataFrame,
    mahasiswa: DataFrame,
    mata_kuliah: DataFrame,
    dims: Mapping[str, DataFrame],
    track_misses: bool = False,
) -> DataFrame:
    """Per enrolment (id_krs): every key and flag a grade on it takes in the grade fact."""
    rows = _enrolment_keys(krs.select("id_krs", "id_mhs", "id_mk", "id_ta", "id_dosen"), mata_kuliah, dims, track_misses)
    return _with_student_attributes(rows, mahasiswa, krs, dims, track_misses)


def grade_fact_columns(rows: DataFrame, run_ts: dt.datetime, track_misses: bool = False) -> DataFrame:
    """Grade fact columns from grades joined to their enrolment keys."""
    points = F.coalesce(F.col("bobot_nilai"), F.lit(0).cast("decimal(3,1)"))
    out = rows.select(
        F.col("id_nilai").alias("id_nilai_sumber"),
        "sk_waktu",
        "sk_mahasiswa",
        "sk_mk",
        "sk_dosen",
        "sk_prodi",
        "sk_demografi",
        C.zero_to_null("nilai_angka").alias("nilai_angka"),
        F.rtrim("nilai_huruf").alias("nilai_huruf"),
        points.alias("bobot_nilai"),
        C.zero_to_null("ip_semester").alias("ip_semester"),
        C.zero_to_null("ipk_kumulatif").alias("ipk_kumulatif"),
        F.col("_sks").cast("int").alias("sks_mk"),
        C.pass_flag(points).alias("lulus_flag"),
        F.col("tepat_waktu_flag").cast("int").alias("tepat_waktu_flag"),
        C.audit_timestamp(run_ts).alias("tgl_load"),
        *([c for c in rows.columns if c.startswith("_hit_")] if track_misses else []),
    )
    return out if track_misses else conform(out, WAREHOUSE_SCHEMAS["fact_kelulusan"])


def grade_fact_rows(
    grades: DataFrame,
    krs: DataFrame,
    mahasiswa: DataFrame,
    mata_kuliah: DataFrame,
    dims: Mapping[str, DataFrame],
    run_ts: dt.datetime,
    track_misses: bool = False,
) -> DataFrame:
    """Grade fact rows for already de-duplicated grades.

    Enrolments take what depends on the student before they meet their grades,
    so the wide grade rows are moved once, by enrolment, and never by student.
    """
    enrolments = krs.select("id_krs", "id_mhs", "id_mk", "id_ta", "id_dosen")
    enrolments = resolve_student_key(enrolments, dims["dim_mahasiswa"], "_hit_sk_mahasiswa" if track_misses else None)
    enrolments = _with_student_attributes(enrolments, mahasiswa, krs, dims, track_misses)
    rows = _catalogue_keys(grades.join(enrolments, "id_krs", "inner"), mata_kuliah, dims, track_misses)
    return grade_fact_columns(rows, run_ts, track_misses)


def fact_kelulusan(
    nilai_mahasiswa: DataFrame,
    krs: DataFrame,
    mahasiswa: DataFrame,
    mata_kuliah: DataFrame,
    dims: Mapping[str, DataFrame],
    run_ts: dt.datetime,
    track_misses: bool = False,
) -> DataFrame:
    """One row per grade id with an enrolment: six keys, cleaned scores, pass and on-time flags."""
    return grade_fact_rows(
        distinct_grades(nilai_mahasiswa), krs, mahasiswa, mata_kuliah, dims, run_ts, track_misses
    )


# ---------------------------------------------------------------- orchestration


def run_tag(as_of: dt.date, *parts: str) -> str:
    """Identifies one warehouse run: its as_of date and its inputs."""
    return hashlib.sha1("|".join([as_of.isoformat(), *parts]).encode("utf-8")).hexdigest()[:10]


class Warehouse(Mapping):
    """The published warehouse tables of a store, read with their declared schemas."""
    def __init__(self, store: TableStore):
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        df = self.store.read(name, WAREHOUSE_SCHEMAS[name])
        if df is None:
            raise KeyError(f"{name} has not been published")
        return df.select(*WAREHOUSE_SCHEMAS[name].fieldNames())

    def __iter__(self):
        return iter(WAREHOUSE_TABLES)

    def __len__(self) -> int:
        return len(WAREHOUSE_TABLES)


# Tables each warehouse table needs published before it can be loaded.
DEPENDS_ON = {
    "dim_waktu": [],
    "dim_prodi": [],
    "dim_demografi_ekonomi": [],
    "dim_mahasiswa": ["dim_prodi"],
    "dim_dosen": ["dim_prodi"],
    "dim_mata_kuliah": ["dim_prodi"],
    "fact_pendaftaran": ["dim_waktu", "dim_mahasiswa", "dim_prodi", "dim_demografi_ekonomi"],
    "fact_krs": ["dim_waktu", "dim_mahasiswa", "dim_mata_kuliah", "dim_dosen"],
    "fact_kelulusan": list(DIMENSIONS),
}


def with_dependencies(tables) -> set[str]:
    """The given tables and everything they need, transitively."""
    wanted, todo = set(), list(tables)
    while todo:
        name = todo.pop()
        if name not in wanted:
            wanted.add(name)
            todo.extend(DEPENDS_ON[name])
    return wanted


def build_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    store: TableStore,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
    tag: str | None = None,
    tables=None,
) -> DataFrame:
    """Load the six dimensions, then the three facts, publishing each table atomically.

    Every dimension is published before any fact reads its keys.  With a
    ``tag``, a table whose newest version already carries that tag was
    published by this same run before a stop, and is not loaded again; every
    step is also idempotent on its own, so a plain rerun changes nothing.
    Errors are raised, never swallowed.  With ``tables``, only those tables and
    the tables they depend on are loaded.  Returns (table_name, row_count).
    """
    run_ts = run_ts or dt.datetime.now().replace(microsecond=0)
    tag = tag or run_tag(as_of, run_ts.isoformat())
    wh = Warehouse(store)

    def done(name: str) -> bool:
        return store.latest_tag(name) == tag

    def previous(name: str) -> DataFrame | None:
        return store.read(name, WAREHOUSE_SCHEMAS[name])

    def publish_dim(name: str, result: MergeResult) -> None:
        if result.changed:
            store.publish(name, result.table, tag=tag)

    first_wave = [
        ("dim_waktu", lambda: load_dim_waktu(previous("dim_waktu"), sources["tahun_akademik"])),
        ("dim_prodi", lambda: load_dim_prodi(previous("dim_prodi"), sources["program_studi"], sources["fakultas"])),
        (
            "dim_demografi_ekonomi",
            lambda: load_dim_demografi_ekonomi(
                previous("dim_demografi_ekonomi"), sources["provinsi"], sources["ump_provinsi"], as_of
            ),
        ),
    ]
    second_wave = [
        (
            "dim_mahasiswa",
            lambda: load_dim_mahasiswa(
                previous("dim_mahasiswa"), sources["mahasiswa"], sources["akreditasi_sma"], wh["dim_prodi"], as_of
            ),
        ),
        ("dim_dosen", lambda: load_dim_dosen(previous("dim_dosen"), sources["dosen"], wh["dim_prodi"], as_of)),
        (
            "dim_mata_kuliah",
            lambda: load_dim_mata_kuliah(previous("dim_mata_kuliah"), sources["mata_kuliah"], wh["dim_prodi"]),
        ),
    ]

    def load_dimension(name, step):
        if not done(name):
            publish_dim(name, step())

    def load_fact(name, source, build):
        if done(name):
            return
        # Empty input keeps the previous table rather than truncating it.
        if source.isEmpty():
            if not store.exists(name):
                store.publish(name, spark.createDataFrame([], WAREHOUSE_SCHEMAS[name]), tag=tag)
            return
        store.publish(name, build(), tag=tag)

    facts = [
        ("fact_pendaftaran", sources["pendaftaran"], lambda: fact_pendaftaran(sources["pendaftaran"], sources["mahasiswa"], wh, run_ts)),
        ("fact_krs", sources["krs"], lambda: fact_krs(sources["krs"], sources["mata_kuliah"], wh, run_ts)),
        (
            "fact_kelulusan",
            sources["nilai_mahasiswa"],
            lambda: fact_kelulusan(
                sources["nilai_mahasiswa"], sources["krs"], sources["mahasiswa"], sources["mata_kuliah"], wh, run_ts
            ),
        ),
    ]
    # Loads within a wave are independent, so they are submitted together and
    # Spark runs their jobs side by side; each wave waits for the previous one.
    wanted = with_dependencies(tables if tables is not None else WAREHOUSE_TABLES)
    _run_together([lambda n=n, f=f: load_dimension(n, f) for n, f in first_wave if n in wanted])
    _run_together([lambda n=n, f=f: load_dimension(n, f) for n, f in second_wave if n in wanted])
    _run_together([lambda n=n, s=s, b=b: load_fact(n, s, b) for n, s, b in facts if n in wanted])
    if tables is not None:
        return warehouse_row_counts(spark, wh, sorted(wanted, key=WAREHOUSE_TABLES.index))

    return warehouse_row_counts(spark, wh)


def _run_together(tasks) -> None:
    """Run independent loads from driver threads; re-raise the first failure after all finish."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(t) for t in tasks]
    for future in futures:
        future.result()


def warehouse_row_counts(spark: SparkSession, wh: Mapping[str, DataFrame], names=None) -> DataFrame:
    """(table_name, row_count) of the warehouse tables, as one Spark aggregation per table."""
    parts = [
        wh[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in (names or DIMENSIONS + FACTS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))


# ---------------------------------------------------------------- reference SQL

# Text-cleaning pattern of ``normalize_text`` for SQL engines with RE2 syntax.
STRIP_PATTERN_SQL = r"'^[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]+$'"

# The warehouse of a first build at as_of 2026-01-01 (load time pinned to its
# midnight), as SQL common table expressions over the source tables; query
# tests compare the Spark jobs with SQL that selects from these.
FIRST_LOAD_WAREHOUSE_CTES = f"""
dim_waktu AS (
  SELECT row_number() OVER (ORDER BY id_ta) AS sk_waktu, id_ta AS id_ta_sumber, kode_ta,
         tahun_mulai AS tahun_akademik, semester,
         CASE semester WHEN 1 THEN 'Ganjil' WHEN 2 THEN 'Genap' END AS label_semester,
         CAST(2 * semester - 1 AS INTEGER) AS kuartal,
         CAST(tahun_mulai AS VARCHAR) || '/' || CAST(tahun_mulai + 1 AS VARCHAR) AS tahun_ajaran,
         'Semester ' || CASE semester WHEN 1 THEN 'Ganjil' WHEN 2 THEN 'Genap' END || ' '
           || CAST(tahun_mulai AS VARCHAR) || '/' || CAST(tahun_mulai + 1 AS VARCHAR) AS periode_label
  FROM tahun_akademik),
dim_prodi AS (
  SELECT row_number() OVER (ORDER BY p.id_prodi) AS sk_prodi, p.id_prodi AS id_prodi_sumber, p.kode_prodi,
         p.nama_prodi, p.jenjang, f.kode_fakultas, f.nama_fakultas,
         coalesce(rtrim(p.akreditasi_prodi, ' '), 'B') AS akreditasi_prodi
  FROM program_studi p LEFT JOIN fakultas f ON f.id_fakultas = p.id_fakultas),
wage_lines AS (SELECT DISTINCT * FROM ump_provinsi),
dim_demografi_ekonomi AS (
  SELECT row_number() OVER (ORDER BY p.kode_provinsi) AS sk_demografi, p.kode_provinsi, p.nama_provinsi,
         w.ump_2023, w.ump_2024, w.ump_2025, coalesce(w.ump_2026, 0) AS ump_2026,
         coalesce(w.ump_2026, 0) AS ump_terbaru, 2026 AS tahun_ump_terbaru,
         CASE WHEN coalesce(w.ump_2026, 0) >= 3500000 THEN 'Tinggi'
              WHEN coalesce(w.ump_2026, 0) >= 2500000 THEN 'Menengah' ELSE 'Rendah' END AS kategori_ekonomi,
         'BPS Indonesia' AS sumber_data, DATE '2026-01-01' AS tgl_update_dw
  FROM provinsi p LEFT JOIN wage_lines w ON CAST(w.kode_provinsi AS VARCHAR) = p.kode_provinsi),
school_lines AS (
  SELECT regexp_replace(nama_sekolah, {STRIP_PATTERN_SQL}, '', 'g') AS sekolah, akreditasi, no_baris
  FROM akreditasi_sma),
schools AS (
  SELECT sekolah, akreditasi FROM school_lines
  QUALIFY row_number() OVER (PARTITION BY sekolah ORDER BY no_baris DESC) = 1),
dim_mahasiswa AS (
  SELECT row_number() OVER (ORDER BY m.id_mhs) AS sk_mahasiswa, m.id_mhs AS id_mhs_sumber, m.nim, m.nama_mhs,
         rtrim(m.jenis_kelamin, ' ') AS jenis_kelamin, m.kode_provinsi_asal,
         regexp_replace(m.nama_sma_asal, {STRIP_PATTERN_SQL}, '', 'g') AS nama_sma_asal,
         CASE WHEN s.sekolah IS NULL THEN 'Tidak Terakreditasi' ELSE s.akreditasi END AS akreditasi_sma_asal,
         dp.sk_prodi, m.tahun_masuk, m.status_mhs, DATE '2026-01-01' AS tgl_efektif,
         DATE '9999-12-31' AS tgl_kadaluarsa, 1 AS is_current
  FROM mahasiswa m
  LEFT JOIN schools s ON s.sekolah = regexp_replace(m.nama_sma_asal, {STRIP_PATTERN_SQL}, '', 'g')
  LEFT JOIN dim_prodi dp ON dp.id_prodi_sumber = m.id_prodi),
dim_dosen AS (
  SELECT row_number() OVER (ORDER BY d.id_dosen) AS sk_dosen, d.id_dosen AS id_dosen_sumber, d.nidn, d.nama_dosen,
         d.jabatan_akademik, d.pendidikan_terakhir, coalesce(dp.sk_prodi, 1) AS sk_prodi,
         CASE WHEN lower(CAST(d.status_aktif AS VARCHAR)) IN ('true', '1', 'aktif') THEN 1 ELSE 0 END AS status_aktif,
         DATE '2026-01-01' AS tgl_update_dw
  FROM dosen d LEFT JOIN dim_prodi dp ON dp.id_prodi_sumber = d.id_prodi),
dim_mata_kuliah AS (
  SELECT row_number() OVER (ORDER BY k.id_mk) AS sk_mk, k.id_mk AS id_mk_sumber, k.kode_mk, k.nama_mk,
         k.sks, k.semester_ke, k.jenis_mk, coalesce(dp.sk_prodi, 1) AS sk_prodi
  FROM mata_kuliah k LEFT JOIN dim_prodi dp ON dp.id_prodi_sumber = k.id_prodi),
student_terms AS (SELECT id_mhs, count(DISTINCT id_ta) AS n_terms FROM krs GROUP BY id_mhs),
student_attrs AS (
  SELECT m.id_mhs, coalesce(dd.sk_demografi, 1) AS sk_demografi,
         CASE WHEN coalesce(t.n_terms, 0) <= 8
               AND lower(regexp_replace(m.status_mhs, {STRIP_PATTERN_SQL}, '', 'g')) = 'lulus'
              THEN 1 ELSE 0 END AS tepat_waktu_flag
  FROM mahasiswa m LEFT JOIN student_terms t ON t.id_mhs = m.id_mhs
  LEFT JOIN dim_demografi_ekonomi dd ON dd.kode_provinsi = m.kode_provinsi_asal),
fact_pendaftaran AS (
  SELECT p.id_pendaftaran AS id_pendaftaran_sumber, coalesce(w.sk_waktu, 1) AS sk_waktu,
         coalesce(dm.sk_mahasiswa, 1) AS sk_mahasiswa, coalesce(dp.sk_prodi, 1) AS sk_prodi,
         coalesce(dd.sk_demografi, 1) AS sk_demografi, p.jalur_masuk,
         CASE WHEN lower(CAST(p.status_diterima AS VARCHAR)) IN ('true', '1') THEN 1 ELSE 0 END AS status_diterima,
         1 AS jumlah_pendaftar, TIMESTAMP '2026-01-01 00:00:00' AS tgl_load
  FROM pendaftaran p JOIN mahasiswa m ON m.id_mhs = p.id_mhs
  LEFT JOIN dim_waktu w ON w.id_ta_sumber = p.id_ta
  LEFT JOIN dim_mahasiswa dm ON dm.id_mhs_sumber = p.id_mhs AND dm.is_current = 1
  LEFT JOIN dim_prodi dp ON dp.id_prodi_sumber = m.id_prodi
  LEFT JOIN dim_demografi_ekonomi dd ON dd.kode_provinsi = m.kode_provinsi_asal),
fact_krs AS (
  SELECT k.id_krs AS id_krs_sumber, coalesce(w.sk_waktu, 1) AS sk_waktu, coalesce(dm.sk_mahasiswa, 1) AS sk_mahasiswa,
         coalesce(dk.sk_mk, 1) AS sk_mk, coalesce(dd.sk_dosen, 1) AS sk_dosen, coalesce(dk.sk_prodi, 1) AS sk_prodi,
         coalesce(mk.sks, 3) AS sks_diambil, k.status_krs, 1 AS jumlah_krs, TIMESTAMP '2026-01-01 00:00:00' AS tgl_load
  FROM krs k
  LEFT JOIN dim_waktu w ON w.id_ta_sumber = k.id_ta
  LEFT JOIN dim_mahasiswa dm ON dm.id_mhs_sumber = k.id_mhs AND dm.is_current = 1
  LEFT JOIN dim_mata_kuliah dk ON dk.id_mk_sumber = k.id_mk
  LEFT JOIN dim_dosen dd ON dd.id_dosen_sumber = k.id_dosen
  LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk),
grades AS (SELECT DISTINCT * FROM nilai_mahasiswa),
fact_kelulusan AS (
  SELECT g.id_nilai AS id_nilai_sumber, coalesce(w.sk_waktu, 1) AS sk_waktu, coalesce(dm.sk_mahasiswa, 1) AS sk_mahasiswa,
         coalesce(dk.sk_mk, 1) AS sk_mk, coalesce(dd.sk_dosen, 1) AS sk_dosen, coalesce(dk.sk_prodi, 1) AS sk_prodi,
         coalesce(sa.sk_demografi, 1) AS sk_demografi, nullif(g.nilai_angka, 0) AS nilai_angka,
         rtrim(g.nilai_huruf, ' ') AS nilai_huruf, coalesce(g.bobot_nilai, 0.0)::DECIMAL(3,1) AS bobot_nilai,
         nullif(g.ip_semester, 0) AS ip_semester, nullif(g.ipk_kumulatif, 0) AS ipk_kumulatif,
         coalesce(mk.sks, 3) AS sks_mk,
         CASE WHEN coalesce(g.bobot_nilai, 0) >= 1.0 THEN 1 ELSE 0 END AS lulus_flag,
         coalesce(sa.tepat_waktu_flag, 0) AS tepat_waktu_flag, TIMESTAMP '2026-01-01 00:00:00' AS tgl_load
  FROM grades g JOIN krs k ON k.id_krs = g.id_krs
  LEFT JOIN dim_waktu w ON w.id_ta_sumber = k.id_ta
  LEFT JOIN dim_mahasiswa dm ON dm.id_mhs_sumber = k.id_mhs AND dm.is_current = 1
  LEFT JOIN dim_mata_kuliah dk ON dk.id_mk_sumber = k.id_mk
  LEFT JOIN dim_dosen dd ON dd.id_dosen_sumber = k.id_dosen
  LEFT JOIN mata_kuliah mk ON mk.id_mk = k.id_mk
  LEFT JOIN student_attrs sa ON sa.id_mhs = k.id_mhs)
"""

def _with_warehouse(select_sql: str) -> str:
    return f"WITH {FIRST_LOAD_WAREHOUSE_CTES}\n{select_sql}"


LOAD_DIM_WAKTU_SQL = _with_warehouse("SELECT * FROM dim_waktu")
LOAD_DIM_PRODI_SQL = _with_warehouse("SELECT * FROM dim_prodi")
LOAD_DIM_DEMOGRAFI_EKONOMI_SQL = _with_warehouse("SELECT * FROM dim_demografi_ekonomi")
LOAD_DIM_DOSEN_SQL = _with_warehouse("SELECT * FROM dim_dosen")
LOAD_DIM_MATA_KULIAH_SQL = _with_warehouse("SELECT * FROM dim_mata_kuliah")
LOAD_DIM_MAHASISWA_SQL = _with_warehouse("SELECT * FROM dim_mahasiswa")
LOAD_FACT_PENDAFTARAN_SQL = _with_warehouse("SELECT * FROM fact_pendaftaran")
LOAD_FACT_KRS_SQL = _with_warehouse("SELECT * FROM fact_krs")
LOAD_FACT_KELULUSAN_SQL = _with_warehouse("SELECT * FROM fact_kelulusan")
BUILD_WAREHOUSE_SQL = _with_warehouse(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
        for t in ["dim_waktu", "dim_prodi", "dim_demografi_ekonomi", "dim_mahasiswa", "dim_dosen",
                  "dim_mata_kuliah", "fact_pendaftaran", "fact_krs", "fact_kelulusan"]
    )
)
