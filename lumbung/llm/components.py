"""Connected components of an edge list too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumbung.llm.staging import written


def _attach(pairs: DataFrame) -> DataFrame:
    """Each node's neighbours together with the smallest of the node and its neighbours.

    The minimum is combined before the shuffle and joined back, so a node with
    very many neighbours never has to fit into one task.
    """
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _attach(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    found = _attach(edges)
    ends = F.explode(F.array("u", "v"))
    return found.select(ends.alias("u"), F.col("m").alias("v")).where("u > v").distinct()


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every node that is not its own root.

    Alternates the large-star and small-star steps until the edges stop
    changing.  Every step is a written table, so a lost executor costs one step.
    NULL ends and self-links are ignored; an empty edge list gives no rows.
    """
    ends = edges.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"), F.col(first), F.col(second))
    now = written(ends.dropna().where("u > v").select("u", "v").distinct(), "components")
    state = None
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
        now = written(_small_star(_large_star(now)), "components")
