"""Dimension maintenance: type 1 upsert and type 2 history.

Both return the whole new table as a DataFrame; publishing it atomically is
the caller's job (see ``lumbung.sources.store``).  The previous version is only
read, so a failure at any point leaves it intact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.operators.keys import assign_surrogate_keys, max_key, require_unique

OPEN_END = dt.date(9999, 12, 31)


@dataclass
class MergeResult:
    """A dimension after a load, and whether the load changed anything that must be written."""

    table: DataFrame
    changed: bool


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    sk_col: str,
    update_cols: Sequence[str],
    columns: Sequence[str],
    rows_per_bucket: int | None = None,
) -> MergeResult:
    """Type 1 merge on ``key``.

    New keys are inserted with surrogate keys above the current maximum, in
    ascending ``key`` order.  A matched row takes the source value of each
    column in ``update_cols`` (a source NULL overwrites) and keeps all others,
    its surrogate key included.  Target rows missing from the source stay.
    Repeated source keys fail the merge.  An empty source changes nothing; on a
    first load it gives an empty table.
    """
    n_source = require_unique(source, key, f"upsert source for {sk_col}")
    if n_source == 0 and target is not None:
        return MergeResult(target, False)
    extra = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}

    if target is None:
        keyed = assign_surrogate_keys(source, key, sk_col, 0, n_rows=n_source, **extra)
        return MergeResult(keyed.select(*columns), True)

    src = source.select([F.col(c).alias(f"_src_{c}") for c in source.columns]).withColumn("_src_hit", F.lit(True))
    joined = target.join(src, target[key] == src[f"_src_{key}"], "left")
    merged = joined.select(
        [
            (F.when(F.col("_src_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)) if c in update_cols else F.col(c)).alias(c)
            for c in columns
        ]
    )
    fresh = source.join(target.select(key), key, "left_anti")
    keyed = assign_surrogate_keys(fresh, key, sk_col, max_key(target, sk_col), **extra)
    return MergeResult(merged.unionByName(keyed.select(*columns)), True)


def detect_changes(source: DataFrame, current: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Source rows classified against current versions: adds ``_change`` = new, changed or same.

    ``current`` holds one row per key.  Tracked values are compared exactly,
    NULL-safe, so a change of case or spacing is a change.
    """
    cur = current.select(F.col(key).alias("_cur_key"), *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    cur = cur.withColumn("_cur_hit", F.lit(True))
    joined = source.join(cur, source[key] == cur["_cur_key"], "left")
    differs = None
    for c in tracked:
        d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
        differs = d if differs is None else (differs | d)
    change = F.when(F.col("_cur_hit").isNull(), F.lit("new")).when(differs, F.lit("changed")).otherwise(F.lit("same"))
    return joined.withColumn("_change", change).drop("_cur_key", "_cur_hit", *[f"_cur_{c}" for c in tracked])


def expire_versions(dim: DataFrame, keys: DataFrame, key: str, as_of: dt.date) -> DataFrame:
    """Close the current versions of ``keys``: end date ``as_of`` and current flag 0."""
    marks = keys.select(F.col(key).alias("_exp_key")).distinct().withColumn("_exp_hit", F.lit(True))
    joined = dim.join(marks, dim[key] == marks["_exp_key"], "left")
    closing = F.col("_exp_hit").isNotNull() & (F.col("is_current") == 1)
    return joined.withColumns(
        {
            "tgl_kadaluarsa": F.when(closing, F.lit(as_of)).otherwise(F.col("tgl_kadaluarsa")),
            "is_current": F.when(closing, F.lit(0)).otherwise(F.col("is_current")),
        }
    ).drop("_exp_key", "_exp_hit")


def scd2_merge(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    sk_col: str,
    tracked: Sequence[str],
    columns: Sequence[str],
    as_of: dt.date,
    rows_per_bucket: int | None = None,
) -> MergeResult:
    """Type 2 merge: history on ``tracked`` columns.

    A key without a current version gets one; a key whose tracked value differs
    from its current version has that version closed at ``as_of`` and a new one
    opened at ``as_of``.  Other changes are ignored; keys missing from the
    source stay current.  New versions get surrogate keys above the maximum in
    ascending ``key`` order.  ``source`` carries every column of ``columns``
    except the key and validity columns.
    """
    n_source = require_unique(source, key, f"type 2 source for {sk_col}")
    extra = {} if rows_per_bucket is None else {"rows_per_bucket": rows_per_bucket}
    validity = {
        "tgl_efektif": F.lit(as_of).cast("date"),
        "tgl_kadaluarsa": F.lit(OPEN_END).cast("date"),
        "is_current": F.lit(1),
    }
    if target is None:
        keyed = assign_surrogate_keys(source.withColumns(validity), key, sk_col, 0, n_rows=n_source, **extra)
        return MergeResult(keyed.select(*columns), True)

    current = target.where(F.col("is_current") == 1)
    classified = detect_changes(source, current, key, tracked)
    opening = classified.where(F.col("_change") != "same").drop("_change")
    n_open = opening.count()
    if n_open == 0:
        return MergeResult(target, False)
    changed_keys = classified.where(F.col("_change") == "changed").select(key)
    history = expire_versions(target, changed_keys, key, as_of)
    keyed = assign_surrogate_keys(
        opening.withColumns(validity), key, sk_col, max_key(target, sk_col), n_rows=n_open, **extra
    )
    return MergeResult(history.select(*columns).unionByName(keyed.select(*columns)), True)
