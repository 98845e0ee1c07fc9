"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lumbung.sources.store import shared_dir


def new_folder(spark, purpose: str) -> str:
    """The path of a fresh folder for ``purpose`` below the shared folder (``spark.checkpoint.dir``)."""
    return f"{shared_dir(spark).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    This cuts the lineage: later jobs do not repeat the work, and nothing is
    lost with an executor.  The table stays in the shared folder, which the
    cluster empties as scratch space, because lazy results still read it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened by underscores until no column of ``df`` has it (in any letter case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
