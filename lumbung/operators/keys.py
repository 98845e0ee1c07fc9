"""Surrogate keys and key lookups.

``assign_surrogate_keys`` numbers rows densely in natural-key order without
funnelling a large table through one task: rows are cut into order-preserving
buckets at sampled boundaries, each bucket is numbered by its own window
task, and per-bucket offsets come from a prefix sum over the (tiny) table of
bucket sizes.  The result is the exact rank, whatever the boundaries or the
input partitioning.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window task may number on its own.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# A side is broadcast only when Spark's size estimate, inflated for columnar
# compression, stays under this many bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Parquet pages can expand several-fold when decoded into rows.
DECODED_SIZE_FACTOR = 8

_lookup_ids = itertools.count(1)


def _bucket_boundaries(rows: DataFrame, order_col: str, n_rows: int, n_buckets: int, seed: int) -> list:
    """About 64 sampled keys per bucket, cut at evenly spaced ranks."""
    if n_buckets == 1:
        return []
    fraction = min(1.0, 64.0 * n_buckets / max(n_rows, 1))
    sample = [
        r[0]
        for r in rows.select(order_col).where(F.col(order_col).isNotNull())
        .sample(False, fraction, seed).orderBy(order_col).collect()
    ]
    if not sample:
        return []
    cuts = sorted({sample[(i * len(sample)) // n_buckets] for i in range(1, n_buckets)})
    return cuts


def _count_cuts_at_or_below(key: Column, cuts: list, lo: int, hi: int) -> Column:
    """Number of sorted ``cuts`` that are <= ``key``, as a balanced CASE tree (log2 comparisons per row).

    Called for the range cuts[lo:hi] once all cuts before ``lo`` are known to be <= key.
    """
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(key < F.lit(cuts[mid]), _count_cuts_at_or_below(key, cuts, lo, mid)).otherwise(
        _count_cuts_at_or_below(key, cuts, mid + 1, hi)
    )


def assign_surrogate_keys(
    rows: DataFrame,
    order_col: str,
    sk_col: str,
    start_after: int = 0,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seed: int = 17,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``sk_col`` = start_after + rank of ``order_col`` (1..n); ``order_col`` must be unique.

    ``n_rows`` may be passed when the caller already counted the rows.
    """
    ranked = rank_within(rows, [], order_col, "_sk_rank", rows_per_bucket, seed, n_rows)
    return ranked.withColumn(sk_col, (F.lit(start_after) + F.col("_sk_rank")).cast("bigint")).drop("_sk_rank")


def rank_within(
    rows: DataFrame,
    group_cols: list[str],
    order_col: str,
    rank_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    seed: int = 17,
    n_rows: int | None = None,
) -> DataFrame:
    """Dense 1-based rank of ``order_col`` (unique within a group) inside each group.

    Rows are cut into order-preserving buckets of about ``rows_per_bucket``
    rows at sampled boundaries of ``order_col`` (a small input is one bucket); each
    (group, bucket) piece is numbered by its own task and offset by the sizes
    of the group's earlier buckets, so even a group holding most of the rows
    is spread over many tasks.
    """
    if n_rows is None:
        n_rows = rows.count()
    key = F.col(order_col)
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    cuts = _bucket_boundaries(rows, order_col, n_rows, n_buckets, seed)
    bucket = F.when(key.isNull(), F.lit(len(cuts) + 1)).otherwise(_count_cuts_at_or_below(key, cuts, 0, len(cuts)))
    with_bucket = rows.withColumn("_rk_bucket", bucket)
    piece = [*group_cols, "_rk_bucket"]
    sizes = with_bucket.groupBy(*piece).agg(F.count(F.lit(1)).alias("_rk_n"))
    before = Window.partitionBy(*group_cols).orderBy("_rk_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*piece, F.coalesce(F.sum("_rk_n").over(before), F.lit(0)).alias("_rk_offset"))
    if not group_cols:
        # At most len(cuts) + 2 rows: a proven bound for the broadcast.
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*piece).orderBy(key.asc_nulls_last())
    return (
        with_bucket.join(offsets, piece)
        .withColumn(rank_col, (F.col("_rk_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_rk_bucket", "_rk_offset")
    )


def max_key(dim: DataFrame | None, sk_col: str) -> int:
    """Largest surrogate key of a dimension; 0 for a missing or empty one."""
    if dim is None:
        return 0
    value = dim.agg(F.max(sk_col)).first()[0]
    return int(value) if value is not None else 0


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's own size estimate of ``df``'s optimized plan (file sizes for scans), no job run."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its estimated decoded size is within ``max_bytes``.

    The estimate comes from the optimized plan's statistics, the same numbers
    Spark's own broadcast threshold uses, inflated by ``DECODED_SIZE_FACTOR``
    for compression.  A side without a usable estimate is left to adaptive
    execution, which converts a join to a broadcast only after measuring it.
    """
    size = estimated_bytes(df)
    if size is not None and size * DECODED_SIZE_FACTOR <= max_bytes:
        return F.broadcast(df)
    return df


def lookup(
    df: DataFrame,
    ref: DataFrame,
    left_key: Column,
    ref_key: str,
    values: dict[str, str],
    defaults: dict[str, object] | None = None,
    found_col: str | None = None,
) -> DataFrame:
    """Left join of a key-unique lookup table: adds ``values`` (output name -> ref column).

    Misses, NULL keys included, take ``defaults`` (absent means NULL).  Because
    the lookup side is unique on its key, no row is ever multiplied.  With
    ``found_col`` a 0/1 column records whether the key matched.
    """
    defaults = defaults or {}
    tag = f"_lk{next(_lookup_ids)}"
    right_cols = [F.col(ref_key).alias(f"{tag}_key")]
    right_cols += [F.col(src).alias(f"{tag}_{out}") for out, src in values.items()]
    right_cols.append(F.lit(1).alias(f"{tag}_hit"))
    right = ref.select(*right_cols)
    joined = df.join(right, left_key == right[f"{tag}_key"], "left")
    new_cols = {}
    for out in values:
        col = F.col(f"{tag}_{out}")
        if out in defaults and defaults[out] is not None:
            col = F.when(F.col(f"{tag}_hit").isNull(), F.lit(defaults[out])).otherwise(col)
        new_cols[out] = col
    if found_col:
        new_cols[found_col] = F.coalesce(F.col(f"{tag}_hit"), F.lit(0))
    drop = [f"{tag}_key", f"{tag}_hit"] + [f"{tag}_{out}" for out in values]
    return joined.withColumns(new_cols).drop(*drop)


def lookup_surrogate(
    df: DataFrame,
    dim: DataFrame,
    left_key: str | Column,
    dim_key: str,
    sk_col: str,
    out_col: str | None = None,
    default: int | None = 1,
    found_col: str | None = None,
) -> DataFrame:
    """Natural key to surrogate key; a miss (or NULL key) gives ``default``."""
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    out = out_col or sk_col
    return lookup(df, dim, lk, dim_key, {out: sk_col}, {out: default}, found_col=found_col)


def first_duplicate_key(df: DataFrame, key: str | list[str]):
    """One key value that occurs in more than one row, or None."""
    keys = [key] if isinstance(key, str) else key
    row = df.groupBy(*keys).count().where(F.col("count") > 1).select(*keys).limit(1).collect()
    return tuple(row[0]) if row else None


def require_unique(df: DataFrame, key: str | list[str], what: str) -> int:
    """Fail the job when ``key`` repeats in ``df``, as a primary key would; returns the row count.

    One aggregation job: rows per key value, then the total and the largest repeat.
    """
    keys = [key] if isinstance(key, str) else key
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    row = per_key.agg(F.sum("_n").alias("rows"), F.max("_n").alias("repeat")).first()
    if row["repeat"] is not None and row["repeat"] > 1:
        raise ValueError(f"{what}: key {key} repeats, e.g. {first_duplicate_key(df, key)}")
    return int(row["rows"] or 0)
