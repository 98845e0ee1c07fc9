"""Mixing sources to target weights: hash-random order, distributed prefix sums and an exact cut per source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumbung.llm.staging import written

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
# Rows per slice of a source's random order; a slice is sorted within one task.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take the weights in turn and share
    the whole size by them.  A target stops at ``max_repeats`` times its
    source's size; the excess goes to the others by weight, until none is above.
    Sources are filled in the order in which they reach their limit, so running
    sums give the final level without repetition.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    ranked = sources.withColumn("_weight", weight).withColumn("_limit", limit)
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(after)
    # The first source whose limit lies above the level sets the level for itself and all later ones.
    shared = ranked.withColumn("_level", level).withColumn("_turn", F.row_number().over(by_level))
    open_ended = F.when(F.col("_limit") >= F.col("_level") * F.col("_weight"), F.struct("_turn", "_level"))
    final = F.min(open_ended).over(whole)["_level"]
    return shared.withColumn("target", F.least("_limit", F.coalesce(final * F.col("_weight"), F.col("_limit")))).drop(
        "_weight", "_limit", "_level", "_turn"
    )


def _draw(id_col: str, text_col: str) -> Column:
    """A random but repeatable place in the order of a source, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(text_col)), 1)


def _source_cuts(thin: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: whole epochs, and the place and words at which the last epoch is cut."""
    rows = thin.count()
    slices = rows // SLICE_ROWS + 1
    cut = thin.withColumn("_slice", F.floor(F.col("_draw") / F.lit(float(1 << 63)) * slices))
    sliced = written(cut.groupBy("source", "_slice").agg(F.sum("size").alias("_words")), "slices")
    targets = source_targets(sliced.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, max_repeats)
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    budgets = written(
        targets.withColumn("_epochs", epochs).withColumn("_rest", words - F.col("_epochs") * F.col("source_size")), "budgets"
    )

    def reached(parts: DataFrame, order: str) -> DataFrame:
        """The part of each source in which its rest runs out, with the words still wanted from it."""
        before = F.sum("_words").over(Window.partitionBy("source").orderBy(order)) - F.col("_words")
        left = parts.withColumn("_left", F.col("_rest") - before)
        return left.where((F.col("_left") > 0) & (F.col("_left") <= F.col("_words")))

    b = budgets.select(F.col("source").alias("_s"), "_rest")
    last = reached(sliced.join(b, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "_slice")
    last = written(last.select(F.col("source").alias("_s"), F.col("_slice").alias("_at"), F.col("_left").alias("_rest")), "cut-slices")
    inside = cut.join(last, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_at")))
    places = inside.groupBy("source", "_draw", "_rest").agg(F.sum("size").alias("_words"), F.count("*").alias("_same"))
    ends = reached(places, "_draw").select(
        F.col("source").alias("_s"), F.col("_draw").alias("_cut"), F.floor(F.col("_left") / F.col("_same")).alias("_cut_words")
    )
    found = budgets.join(ends, F.col("source").eqNullSafe(F.col("_s")), "left")
    return written(
        found.select(F.col("source").alias("_source"), "source_size", "target", "_epochs", "_cut", "_cut_words"), "source-cuts"
    )


def _taken() -> Column:
    last = F.when(F.col("_draw") < F.col("_cut"), F.col("size")).when(F.col("_draw") == F.col("_cut"), F.col("_cut_words"))
    return (F.col("_epochs") * F.col("size") + F.coalesce(last, F.lit(0))).cast("long")


def mix_sources(
    docs: DataFrame,
    text_col: str,
    source_col: str,
    id_col: str,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``id_col``, ``size``, ``source_size``, ``target`` and ``taken`` (words used) of each row.

    Each source is read in a random order fixed by hashes, over and over, until
    its target is reached; the document at the cut gives only its first words,
    so the words taken equal the rounded target.  Rows that repeat both id and
    text share one place and are taken alike.  NULL and empty texts have size 0
    and give nothing.  NULL is a source of its own.  Other columns are ignored.
    """
    thin = written(
        docs.select(
            F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
            _draw(id_col, text_col).alias("_draw"),
        ),
        "document-sizes",
    )
    cuts = _source_cuts(thin, weights, max_repeats)
    placed = thin.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    return placed.select(F.col("_id").alias(id_col), "size", "source_size", "target", _taken().alias("taken"))


def mixed_corpus(
    docs: DataFrame,
    text_col: str,
    source_col: str,
    id_col: str,
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """The mixed corpus itself: each row of ``docs`` once per epoch that uses it, all columns kept.

    Where the budget runs out within a document, its text in that epoch ends
    after the last word taken.  Documents without words are not part of a mix.
    The texts stay where they are read: only sizes are shuffled.
    """
    thin = docs.select(
        F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _draw(id_col, text_col).alias("_draw")
    )
    cuts = _source_cuts(written(thin, "document-sizes"), weights, max_repeats)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = docs.select(
        whole, F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), _draw(id_col, text_col).alias("_draw")
    )
    placed = rows.join(cuts, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_taken", _taken()).where("_taken > 0")
    epoch = F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("size")).cast("int")))
    each = placed.select("_row", "size", "_taken", epoch.alias("_epoch"))
    words = F.least(F.col("size"), F.col("_taken") - (F.col("_epoch") - 1) * F.col("size")).cast("int")
    text = F.col("_row")[text_col]
    pieces = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    shown = F.when(words < F.col("size"), F.array_join(F.slice(pieces, 1, words), "")).otherwise(text)
    return each.select(*[(shown if c == text_col else F.col("_row")[c]).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"), "text", "source", "doc_id")
