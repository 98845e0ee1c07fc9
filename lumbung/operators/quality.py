"""Data-quality checks as Spark aggregations: row counts and declared-constraint violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One declared constraint: kind is primary_key, unique, not_null or foreign_key."""

    table: str
    kind: str
    column: str
    ref_table: str | None = None
    ref_column: str | None = None

    @property
    def reference(self) -> str | None:
        return f"{self.ref_table}.{self.ref_column}" if self.ref_table else None


def table_row_counts(tables: Mapping[str, DataFrame], names: Sequence[str]) -> DataFrame:
    """(table_name, row_count) per table, repeated rows included, ordered by name."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in sorted(names)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint")).orderBy("table_name")


def _repeated_or_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL or shared with another row (every row of a repeat counts).

    Values of a key hardly repeat, so they are dealt out before they are counted:
    counting first would hold nearly every value of a task's input in memory.
    """
    counts = df.select(column).repartition(column).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.col(column).isNull() | (F.col("_n") > 1)
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("_n"))), F.lit(0)).alias("pelanggaran"))


def _row_checks(df: DataFrame, not_null: Sequence[str], foreign: Sequence[Rule], tables: Mapping[str, DataFrame]) -> DataFrame:
    """Not-null and foreign-key violations of one table in a single pass: (aturan, kolom, pelanggaran).

    Each referenced key set is de-duplicated, so the left joins never multiply
    rows; Spark broadcasts the small ones and shuffles the rest.
    """
    rows = df
    counts = [F.sum(F.col(c).isNull().cast("int")).alias(f"nn_{i}") for i, c in enumerate(not_null)]
    for i, rule in enumerate(foreign):
        referred = tables[rule.ref_table]
        # Values of one type are compared as they are, which takes less memory than text.
        kind = df.schema[rule.column].dataType
        kind = kind if kind == referred.schema[rule.ref_column].dataType else "string"
        keys = referred.select(F.col(rule.ref_column).cast(kind).alias(f"_fk{i}"))
        keys = keys.repartition(f"_fk{i}").distinct()
        keys = keys.withColumn(f"_fk{i}_hit", F.lit(True))
        rows = rows.join(keys, F.col(rule.column).cast(kind) == keys[f"_fk{i}"], "left")
        dangling = F.col(rule.column).isNotNull() & F.col(f"_fk{i}_hit").isNull()
        counts.append(F.sum(dangling.cast("int")).alias(f"fk_{i}"))
    agg = rows.agg(*counts)
    labels = [("not_null", c, None, f"nn_{i}") for i, c in enumerate(not_null)]
    labels += [("foreign_key", r.column, r.reference, f"fk_{i}") for i, r in enumerate(foreign)]
    pairs = ", ".join(
        f"'{kind}', '{col}', {('NULL' if ref is None else repr(ref))}, `{name}`" for kind, col, ref, name in labels
    )
    return agg.selectExpr(f"stack({len(labels)}, {pairs}) as (aturan, kolom, referensi, pelanggaran)")


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Violating rows per rule, zero included: (table_name, aturan, kolom, referensi, pelanggaran).

    Per table, one pass counts every not-null and foreign-key violation, and one
    aggregation per key or unique column counts repeated or missing values.
    """
    parts = []
    order = []
    for rule in rules:
        if rule.table not in order:
            order.append(rule.table)
    for table in order:
        df = tables[table]
        mine = [r for r in rules if r.table == table]
        for rule in mine:
            if rule.kind in ("primary_key", "unique"):
                parts.append(
                    _repeated_or_null(df, rule.column).select(
                        F.lit(table).alias("table_name"), F.lit(rule.kind).alias("aturan"), F.lit(rule.column).alias("kolom"),
                        F.lit(None).cast("string").alias("referensi"), "pelanggaran",
                    )
                )
            elif rule.kind not in ("not_null", "foreign_key"):
                raise ValueError(f"unknown rule kind {rule.kind}")
        not_null = [r.column for r in mine if r.kind == "not_null"]
        foreign = [r for r in mine if r.kind == "foreign_key"]
        if not_null or foreign:
            parts.append(
                _row_checks(df, not_null, foreign, tables).select(
                    F.lit(table).alias("table_name"), "aturan", "kolom", F.col("referensi").cast("string"),
                    F.coalesce(F.col("pelanggaran"), F.lit(0)).alias("pelanggaran"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pelanggaran", F.col("pelanggaran").cast("bigint"))
