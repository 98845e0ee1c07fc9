"""Running totals, per-group selection and repeatable assignment, built to survive skew.

Window groups are kept small on purpose: a running total over a student's
whole history is split into per-term pieces plus a prefix over term totals,
and a top-n per group first keeps the top n of each salted slice of the group.
Either way no single task ever holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.hashing import md5_draw, md5_unit

# Sorts after every real term position: unknown terms come last.
UNKNOWN_TERM_LAST = 10**9


def running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    prefix: str = "_run_",
) -> DataFrame:
    """Running sums of ``value_cols`` per ``partition_cols`` in (bucket_col, order_cols) order.

    Computed as sums within each (partition, bucket) piece plus the totals of
    all earlier buckets of the partition, so window tasks see one bucket of one
    partition at a time.  Piece totals are a partial (map-side combined)
    aggregate, and only that small table is shuffled by partition for the
    prefix sum.  ``bucket_col`` must be non-null.
    """
    piece = list(partition_cols) + [bucket_col]
    within = Window.partitionBy(*piece).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumns({f"_in_{v}": F.sum(v).over(within) for v in value_cols})
    totals = df.groupBy(*piece).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    earlier = Window.partitionBy(*partition_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *piece, *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}") for v in value_cols]
    )
    joined = rows.join(offsets, piece, "left")
    return joined.withColumns(
        {f"{prefix}{v}": F.col(f"_in_{v}") + F.col(f"_off_{v}") for v in value_cols}
    ).drop(*[f"_in_{v}" for v in value_cols], *[f"_off_{v}" for v in value_cols])


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "urutan",
    salt: Column | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..n per group by ``order_cols`` (which must make the order total).

    First the top n of each salted slice of a group are kept, then the slices'
    survivors (at most n x salt_buckets per group) are ranked together, so a
    group holding a large share of the rows never lands in one task whole.
    """
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    sliced = df.withColumn("_slice", salt)
    first = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
    survivors = sliced.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= n).drop("_r", "_slice")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= n)


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, n: int, seed: int, rank_col: str = "urutan"
) -> DataFrame:
    """Repeatable sample of up to n rows per group without replacement: the n smallest
    MD5 draws of 'seed:id', ties by id; independent of partitioning and row order."""
    drawn = df.withColumn("_draw", md5_draw(id_col, seed))
    picked = top_n_per_group(
        drawn, group_cols, [F.col("_draw").asc(), F.col(id_col).asc()], n, rank_col,
        salt=F.pmod(F.col(id_col), F.lit(64)),
    )
    return picked.drop("_draw")


def assign_weighted(df: DataFrame, key_col: str, weights: Sequence[tuple[str, float]], seed: int, out_col: str) -> DataFrame:
    """Category by weight: u = MD5 draw of 'seed:key' / 2^32; the first category whose
    cumulative weight exceeds u.  Cumulative weights are summed exactly."""
    u = md5_unit(key_col, seed)
    total = Decimal(0)
    expr = None
    for label, weight in weights[:-1]:
        total += Decimal(str(weight))
        cond = u < F.lit(float(total))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(weights[-1][0])
    return df.withColumn(out_col, expr.otherwise(last) if expr is not None else last)


def term_sort_key(tahun_mulai: str | Column = "tahun_mulai", semester: str | Column = "semester") -> Column:
    """(start year, semester) as one sortable number; unknown terms sort last."""
    y = F.col(tahun_mulai) if isinstance(tahun_mulai, str) else tahun_mulai
    s = F.col(semester) if isinstance(semester, str) else semester
    return F.coalesce(y * F.lit(10) + s, F.lit(UNKNOWN_TERM_LAST))
