"""Type 2 history over successive loads: snapshot replay, history validation, reload summary."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.operators.dimensional import OPEN_END
from lumbung.plans import warehouse as W
from lumbung.sources.schemas import DIMENSION_KEYS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from lumbung.sources.store import TableStore


def snapshot_tag(position: int, as_of: dt.date) -> str:
    return f"s{position:04d}-{as_of.isoformat()}"


def replay_student_snapshots(
    snapshots: Sequence[tuple[dt.date, DataFrame]],
    akreditasi_sma: DataFrame,
    dim_prodi: DataFrame,
    store: TableStore,
    name: str = "dim_mahasiswa",
) -> DataFrame:
    """Apply student snapshots in order through the type 2 load, one atomic write per snapshot.

    Each written version is tagged with its snapshot, so a restart resumes after
    the last snapshot that was written; re-applying a snapshot that changed
    nothing is itself a no-op.  Returns the final dimension (all versions).
    """
    tags = [snapshot_tag(i + 1, as_of) for i, (as_of, _) in enumerate(snapshots)]
    latest = store.latest_tag(name)
    start = tags.index(latest) + 1 if latest in tags else 0
    for position in range(start, len(snapshots)):
        as_of, students = snapshots[position]
        previous = store.read(name, WAREHOUSE_SCHEMAS[name])
        result = W.load_dim_mahasiswa(previous, students, akreditasi_sma, dim_prodi, as_of)
        if result.changed:
            store.publish(name, result.table, tag=tags[position])
    return store.read(name, WAREHOUSE_SCHEMAS[name])


def scd2_history_check(dim: DataFrame, key: str = "id_mhs_sumber", sk_col: str = "sk_mahasiswa") -> DataFrame:
    """Per natural key: versions, current versions, gaps between adjacent versions, and
    versions whose end date disagrees with their current flag."""
    order = Window.partitionBy(key).orderBy("tgl_efektif", sk_col)
    prev_end = F.lag("tgl_kadaluarsa").over(order)
    open_end = F.lit(OPEN_END).cast("date")
    flagged = dim.select(
        key,
        F.col("is_current"),
        (prev_end.isNotNull() & (prev_end != F.col("tgl_efektif"))).cast("int").alias("_gap"),
        (((F.col("is_current") == 0) & (F.col("tgl_kadaluarsa") == open_end))
         | ((F.col("is_current") == 1) & ~F.col("tgl_kadaluarsa").eqNullSafe(open_end))).cast("int").alias("_open"),
    )
    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("jumlah_versi"),
        F.sum((F.col("is_current") == 1).cast("int")).cast("bigint").alias("jumlah_current"),
        F.sum("_gap").cast("bigint").alias("jumlah_celah"),
        F.sum("_open").cast("bigint").alias("jumlah_terbuka"),
    )


def warehouse_reload_summary(spark: SparkSession, wh: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, max_key) of every warehouse table; max_key is NULL for facts."""
    parts = []
    for name in WAREHOUSE_TABLES:
        sk = DIMENSION_KEYS.get(name, (None,))[0]
        biggest = F.max(sk).cast("bigint") if sk else F.lit(None).cast("bigint")
        parts.append(
            wh[name].agg(F.count(F.lit(1)).alias("row_count"), biggest.alias("max_key"))
            .select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"), "max_key")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_in_turn(
    spark: SparkSession,
    loads: Sequence[tuple[dt.date, Mapping[str, DataFrame]]],
    store: TableStore,
    tables: Sequence[str] | None = None,
) -> None:
    """Run successive warehouse builds over one store, each load at its own as_of; with ``tables`` only of those."""
    for position, (as_of, sources) in enumerate(loads):
        run_ts = dt.datetime.combine(as_of, dt.time())
        W.build_warehouse(spark, sources, store, as_of, run_ts, tag=f"load{position + 1}-{as_of}", tables=tables)


def reload_warehouse(
    spark: SparkSession,
    loads: Sequence[tuple[dt.date, Mapping[str, DataFrame]]],
    store: TableStore,
) -> DataFrame:
    """Run successive warehouse builds over one store and summarise the tables after the last one."""
    load_in_turn(spark, loads, store)
    return warehouse_reload_summary(spark, W.Warehouse(store))


def dimension_changes(
    before: DataFrame | None, after: DataFrame, sk_col: str, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """One row describing how a dimension changed between two versions.

    baris_baru: rows (surrogate keys) that did not exist before; kunci_baru:
    natural keys seen for the first time; baris_berubah: existing rows whose
    compared columns changed (for type 2 tables this is the versions closed);
    baris_tetap: existing rows left as they were.
    """
    now = after.select(sk_col, key, *compare_cols)
    if before is None:
        return now.agg(
            F.count(F.lit(1)).cast("bigint").alias("baris_baru"),
            F.count_distinct(key).cast("bigint").alias("kunci_baru"),
            F.lit(0).cast("bigint").alias("baris_berubah"),
            F.lit(0).cast("bigint").alias("baris_tetap"),
        )
    old = before.select(
        F.col(sk_col).alias("_old_sk"), *[F.col(c).alias(f"_old_{c}") for c in compare_cols]
    ).withColumn("_old_hit", F.lit(True))
    old_keys = before.select(F.col(key).alias("_old_key")).distinct().withColumn("_key_seen", F.lit(True))
    joined = now.join(old, now[sk_col] == old["_old_sk"], "left").join(old_keys, F.col(key) == F.col("_old_key"), "left")
    changed = None
    for c in compare_cols:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        changed = d if changed is None else (changed | d)
    is_new = F.col("_old_hit").isNull()
    return joined.agg(
        F.sum(is_new.cast("int")).cast("bigint").alias("baris_baru"),
        F.count_distinct(F.when(is_new & F.col("_key_seen").isNull(), F.col(key))).cast("bigint").alias("kunci_baru"),
        F.sum((~is_new & changed).cast("int")).cast("bigint").alias("baris_berubah"),
        F.sum((~is_new & ~changed).cast("int")).cast("bigint").alias("baris_tetap"),
    )


def dimension_change_log(spark: SparkSession, store: TableStore) -> DataFrame:
    """Per dimension: what its latest load changed compared with the version before it."""
    parts = []
    for name, (sk_col, key) in DIMENSION_KEYS.items():
        versions = store.versions(name)
        if not versions:
            continue
        schema = WAREHOUSE_SCHEMAS[name]
        after = store.read_version(versions[-1][2], schema)
        before = store.read_version(versions[-2][2], schema) if len(versions) > 1 else None
        compare = [c for c in schema.fieldNames() if c not in (sk_col, key)]
        parts.append(dimension_changes(before, after, sk_col, key, compare).select(
            F.lit(name).alias("table_name"), "baris_baru", "kunci_baru", "baris_berubah", "baris_tetap"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
