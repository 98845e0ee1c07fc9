"""Reading the source extracts and staging them with declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.sources.schemas import (
    ALL_SOURCE_TABLES,
    FIXED_WIDTH_COLUMNS,
    OPERATIONAL_TABLES,
    SOURCE_SCHEMAS,
    conform,
)
from lumbung.sources.store import TableStore, work_dir


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet extract with its declared schema (never inferred)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


class SourceTables(Mapping):
    """Lazily read source extracts of one directory, keyed by table name.

    Each table is read once per instance; plans built from it stay lazy, so
    Catalyst prunes columns and pushes filters into every scan.
    """
    def __init__(self, spark: SparkSession, source_dir: str, names: Iterable[str] = ALL_SOURCE_TABLES):
        self.spark = spark
        self.source_dir = source_dir
        self._names = list(names)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self.spark, self.source_dir, name)
        return self._frames[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def strip_fixed_width(name: str, df: DataFrame) -> DataFrame:
    """Remove the trailing blank padding of CHAR(n) columns; nothing else changes.

    Only spaces are removed, from the right: leading blanks, tabs and case stay as read.
    """
    cols = FIXED_WIDTH_COLUMNS.get(name, [])
    if not cols:
        return df
    return df.withColumns({c: F.rtrim(F.col(c)) for c in cols})


def stage_table(name: str, df: DataFrame) -> DataFrame:
    """Typed staging of one operational extract: declared schema plus CHAR padding removal."""
    return strip_fixed_width(name, conform(df, SOURCE_SCHEMAS[name]))


def stage_source_extracts(sources: Mapping[str, DataFrame], store, tag: str | None = None) -> dict[str, str]:
    """Write the ten staged operational tables to ``store``; returns table name -> published path."""
    paths = {}
    for name in OPERATIONAL_TABLES:
        paths[name] = store.publish(f"staging_{name}", stage_table(name, sources[name]), tag=tag)
    return paths


def stage_source_extracts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all ten extracts into the shared work folder and return the staged grade table."""
    sources = SourceTables(spark, source_dir)
    store = TableStore(spark, work_dir(spark, "staging", source_dir))
    stage_source_extracts(sources, store)
    return store.read("staging_nilai_mahasiswa")


# The staged grade table: the source rows with the letter's blank padding removed.
STAGE_SOURCE_EXTRACTS_SQL = """
SELECT id_nilai, id_krs, nilai_angka, rtrim(nilai_huruf, ' ') AS nilai_huruf, bobot_nilai, ip_semester,
       ipk_kumulatif, tgl_input
FROM nilai_mahasiswa
"""
