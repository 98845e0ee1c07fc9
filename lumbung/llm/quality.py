"""Quality rules: counts per document, and lines that too many documents of one host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import tokens
from lumbung.llm.staging import written

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is boilerplate when more documents of its host hold it, however large the host is.
MAX_LINE_DOCS = 10
# A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT = 0.3
_SYMBOLS = tokens.byte_table("#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within rows: whether each occurs again in its row, and whether it occurred before."""
    order = np.lexsort((values, rows))
    same = (values[order][1:] == values[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    often, again = np.zeros(len(values), bool), np.zeros(len(values), bool)
    again[order[1:]] = same
    often[order[1:]] |= same
    often[order[:-1]] |= same
    return often, again


def measure_texts(part: np.ndarray, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The counts of each text, and the text, digest and words of each distinct normalised line."""
    cuts = np.unique(np.concatenate([rows, np.flatnonzero(part == tokens.NEWLINE) + 1]))
    starts, ends, bounds = tokens.word_spans(part, cuts, tokens.WHITESPACE)
    words = np.searchsorted(starts, rows)
    line_row = np.searchsorted(rows, cuts[:-1], side="right") - 1
    filled = np.diff(bounds) > 0
    stops = cuts[1:] - (part[cuts[1:] - 1] == tokens.NEWLINE)
    raw = tokens.word_digests(part, cuts[:-1][filled], stops[filled])
    _, dup = _repeated(raw, line_row[filled])
    digests = tokens.word_digests(part, starts, ends)
    windows, of = tokens.window_digests(digests, words, 3)
    full = np.diff(words)[of] >= 3
    windows, of = windows[full], of[full]
    often, _ = _repeated(windows, of)
    at = np.arange(len(of)) - np.searchsorted(of, of) + words[:-1][of]
    covered = np.zeros(len(starts), bool)
    for j in range(3):
        covered[at[often] + j] = True
    counts = [
        np.diff(words),
        _per_row(~tokens.WHITESPACE[part] & ((part & 0xC0) != 0x80), rows),
        _per_row(_SYMBOLS[part], rows),
        np.bincount(line_row[filled][dup], minlength=len(rows) - 1),
        _per_row(covered, words),
    ]
    plain = tokens.word_digests(tokens.LOWER[part], starts, ends)
    line = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = (np.arange(len(line)) - bounds[:-1][line]).astype(np.uint64)
    normal = np.zeros(len(bounds) - 1, np.uint64)
    np.add.at(normal, line, tokens.mix(plain + tokens.mix(place + np.uint64(1))))
    return counts, line_row[filled], normal[filled], np.diff(bounds)[filled]


def judge_quality(docs: DataFrame, text_col: str, host_col: str, id_col: str) -> DataFrame:
    """``id_col``, the counts, ``base_failed``, ``words_left`` and ``kept`` of each row.

    Lines are normalised (case, white space) and counted by the documents of a
    host that hold them.  Lines above the limit do not count as content; a
    document fails with too few or too repetitive words, or if too few are left.
    NULL and empty texts have no words and fail.  NULL is a host of its own.
    Repeated rows count as documents of their own.
    """
    thin = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.utf8(batch.column("text"))
            for first, last in tokens.pieces(offsets):
                rows = offsets[first : last + 1] - offsets[first]
                counts, row, line, size = measure_texts(data[offsets[first] : offsets[last]], rows)
                order = np.lexsort((line, row))
                row, line, size = row[order], line[order], size[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
                begin = np.flatnonzero(new)
                total = np.add.reduceat(size, begin) if len(begin) else size
                ends = pa.array(np.searchsorted(row[new], np.arange(last - first + 1)).astype(np.int32))
                pairs = pa.StructArray.from_arrays([pa.array(line[new].view(np.int64)), pa.array(total.astype(np.int64))], ["line", "words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[first:last], batch.column("host")[first:last], *[pa.array(c.astype(np.int64)) for c in counts],
                     pa.ListArray.from_arrays(ends, pairs)],
                    ["id", "host", *_COUNTS, "lines"],
                )

    kind = thin.schema["id"].dataType.simpleString()
    form = f"id {kind}, host string, {', '.join(f'{c} bigint' for c in _COUNTS)}, lines array<struct<line:bigint,words:bigint>>"
    measured = written(thin.mapInArrow(measure, form).withColumn("row", F.monotonically_increasing_id()), "text-measures")
    lines = measured.select("row", "host", F.explode("lines").alias("l")).select("row", "host", "l.line", "l.words")
    held = lines.groupBy("host", "line").agg(F.count("*").alias("holders")).where(F.col("holders") > MAX_LINE_DOCS)
    common = written(held.select(F.col("host").alias("h"), F.col("line").alias("common")), "common-lines")
    found = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("h")))
    removed = found.groupBy("row").agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    judged = measured.drop("lines").join(removed, "row", "left").withColumn("base_failed", failed).withColumn("words_left", left)
    kept = ~F.col("base_failed") & (F.col("words_left") >= MIN_WORDS_LEFT * F.col("n_words"))
    return judged.select(F.col("id").alias(id_col), *_COUNTS, "base_failed", kept.alias("kept"), "words_left")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its source as the host."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), "text", "source", "doc_id")
