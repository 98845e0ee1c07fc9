"""Aggregate statistics: correlation and least-squares fit, exact ranks by value histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumbung.functions.rounding import double_half_up


def fit_line(df: DataFrame, x: str, y: str, digits: int = 6) -> DataFrame:
    """One row: n complete pairs, Pearson r, slope and intercept of y = intercept + slope x.

    The three statistics are NULL (never an error) with fewer than two pairs or a
    constant x or y; ANSI division by zero is avoided with ``try_divide``.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp(x, y).alias("_cov"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    slope = F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sx")))
    return stats.select(
        F.col("n").cast("bigint"),
        double_half_up(F.when(ok, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))), digits).alias("korelasi_r"),
        double_half_up(slope, digits).alias("slope"),
        double_half_up(F.when(ok, F.col("_my") - slope * F.col("_mx")), digits).alias("intercept"),
    )


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str, descending: bool = False) -> DataFrame:
    """Per group and distinct value: how many rows sort strictly before it, and the group size.

    Built from a histogram of (group, value) counts, so the window runs over
    distinct values only; exact ranks without sorting a whole group in one task.
    Returns group_cols, value_col, ``_before`` and ``_group_n``.
    """
    hist = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    earlier = Window.partitionBy(*group_cols).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*group_cols)
    return hist.select(
        *group_cols,
        value_col,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(everything).alias("_group_n"),
    )


def percent_rank_by_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """(r - 1) / (n - 1) with r the rank by value ascending (ties share the lowest rank); 0 when n = 1."""
    ranks = value_ranks(df, group_cols, value_col)
    joined = df.join(ranks, [*group_cols, value_col], "left")
    pr = F.when(F.col("_group_n") <= 1, F.lit(0.0)).otherwise(
        F.col("_before").cast("double") / (F.col("_group_n") - F.lit(1)).cast("double")
    )
    return joined.withColumn(out_col, pr).drop("_before", "_group_n")


def ratio_col(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))
