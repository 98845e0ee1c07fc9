"""Operational tables from a relational database over JDBC, and appends back to one."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_relational(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[str] | None = None,
    where: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table: named columns or all, optionally filtered.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel.  Column selection
    and simple filters are pushed into the database query by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    if where:
        df = df.where(F.expr(where))
    if columns:
        df = df.select(*columns)
    return df


def append_rows(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Bulk insert ``df`` into a database table; an empty frame writes nothing."""
    if df.isEmpty():
        return
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
