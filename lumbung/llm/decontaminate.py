"""Benchmark decontamination: a broadcast hash set of benchmark word windows, looked up in every text.

A table of 64-bit window digests finds candidates; each candidate's words are
then compared with the benchmark's own before it counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import tokens

WINDOW_WORDS = 10
# Benchmark text that fits into each executor's Python workers; larger benchmarks must be split by the caller.
MAX_BENCHMARK_BYTES = 256 << 20
FILTER_BITS = 20


def _windows(digests: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Digest and first word of each window of exactly ``size`` words that stays within one row."""
    values, rows = tokens.window_digests(digests, bounds, size)
    lengths = np.diff(bounds)
    full = lengths[rows] >= size
    values, rows = values[full], rows[full]
    counts = np.where(lengths >= size, lengths - size + 1, 0)
    return values, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[:-1][rows]


class BenchmarkWindows:
    """The windows of all benchmark items: digests by window length, and the words and items behind each."""

    def __init__(self, items: list[str | None], texts: list[str | None], window_words: int = WINDOW_WORDS):
        self.names = items
        self.known: dict[int, dict[int, dict[bytes, set[int]]]] = {}
        for first, part, starts, ends, bounds, digests in tokens.lower_words(pa.array(texts, pa.string())):
            for row in range(len(bounds) - 1):
                a, b = int(bounds[row]), int(bounds[row + 1])
                if a == b:
                    continue
                size = min(window_words, b - a)
                values, at = _windows(digests[a:b], np.array([0, b - a]), size)
                for value, word in zip(values.tolist(), (at + a).tolist()):
                    phrase = b" ".join(part[s:e].tobytes() for s, e in zip(starts[word : word + size], ends[word : word + size]))
                    self.known.setdefault(size, {}).setdefault(value, {}).setdefault(phrase, set()).add(first + row)
        self.sorted = {size: np.array(sorted(found), np.uint64) for size, found in self.known.items()}
        self.filters = {}
        for size, values in self.sorted.items():
            self.filters[size] = np.zeros(1 << FILTER_BITS, bool)
            self.filters[size][values >> np.uint64(64 - FILTER_BITS)] = True

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, set[int]]]:
        """For each row with words: row, number of words, hit flag per word, items found."""
        for first, part, starts, ends, bounds, digests in tokens.lower_words(column):
            hit = np.zeros(len(starts) + 1, np.int32)
            items: dict[int, set[int]] = {}
            for size, values in self.sorted.items():
                found, at = _windows(digests, bounds, size)
                maybe = np.flatnonzero(self.filters[size][found >> np.uint64(64 - FILTER_BITS)])
                near = np.minimum(np.searchsorted(values, found[maybe]), len(values) - 1)
                maybe = maybe[values[near] == found[maybe]]
                rows = np.searchsorted(bounds, at[maybe], side="right") - 1
                for value, word, row in zip(found[maybe].tolist(), at[maybe].tolist(), rows.tolist()):
                    phrase = b" ".join(part[s:e].tobytes() for s, e in zip(starts[word : word + size], ends[word : word + size]))
                    owners = self.known[size][value].get(phrase)
                    if owners:
                        hit[word] += 1
                        hit[word + size] -= 1
                        items.setdefault(row, set()).update(owners)
            covered = np.cumsum(hit)[:-1] > 0
            for row in range(len(bounds) - 1):
                a, b = bounds[row], bounds[row + 1]
                yield first + row, int(b - a), covered[a:b], items.get(row, set())


def load_benchmark(benchmark: DataFrame, text_col: str, item_col: str, window_words: int = WINDOW_WORDS) -> BenchmarkWindows:
    """The hash set of a benchmark table, after a check of its size."""
    size = benchmark.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark holds {size} bytes of text; split it into tables of {MAX_BENCHMARK_BYTES}")
    rows = benchmark.select(F.col(item_col).cast("string"), F.col(text_col)).collect()
    return BenchmarkWindows([r[0] for r in rows], [r[1] for r in rows], window_words)


def find_contamination(docs: DataFrame, text_col: str, id_col: str, windows: BenchmarkWindows) -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` and ``contaminated`` of each row, in one pass.

    A word is hit if it lies in any occurrence of a benchmark window.  NULL and
    empty texts have no words.  Repeated rows are each returned; benchmark items
    without an id mark words but are not listed; equal item ids count once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            words, hits, items, digests = [0] * n, [0] * n, [0] * n, [hashlib.sha256(b"").hexdigest()] * n
            for row, count, covered, found in shared.value.search(batch.column("text")):
                words[row], hits[row] = count, int(covered.sum())
                if found:
                    names = sorted({shared.value.names[i] for i in found} - {None})
                    items[row], digests[row] = len(names), hashlib.sha256(",".join(names).encode()).hexdigest()
            yield pa.RecordBatch.from_pydict(
                {"id": batch.column("id"), "n_words": pa.array(words, pa.int64()), "n_hit": pa.array(hits, pa.int64()),
                 "n_items": pa.array(items, pa.int64()), "items_sha256": digests, "contaminated": [h > 0 for h in hits]}
            )

    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = thin.schema["id"].dataType.simpleString()
    form = f"id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"
    return thin.mapInArrow(scan, form).withColumnRenamed("id", id_col)


def remove_contamination(docs: DataFrame, text_col: str, windows: BenchmarkWindows, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, all columns kept.

    The hit words are cut out of a text.  A document of which more than
    ``max_share`` of the words are hit goes altogether.  Other texts, NULL and
    empty ones included, stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(windows)
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = {}, np.ones(batch.num_rows, bool)
            for row, count, covered, found in shared.value.search(batch.column(at)):
                if found:
                    keep[row] = covered.sum() <= max_share * count
                    texts[row] = _without(batch.column(at)[row].as_py(), covered)
            if texts:
                column = batch.column(at).to_pylist()
                for row, text in texts.items():
                    column[row] = text
                batch = batch.set_column(at, batch.schema.field(at), pa.array(column, batch.schema.field(at).type))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(clean, docs.schema)


def _without(text: str, covered: np.ndarray) -> str:
    """The text without its covered words and what stands between two of them."""
    data = text.encode()
    codes = np.frombuffer(data, np.uint8)
    starts, ends, _ = tokens.word_spans(codes, np.array([0, len(codes)]), tokens.NOT_ALPHANUMERIC)
    edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    out, done = [], 0
    for first, last in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)):
        out.append(data[done : starts[first]])
        done = ends[last - 1]
    return b"".join([*out, data[done:]]).decode()


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in every document, and how many words they cover."""
    windows = load_benchmark(spark.read.parquet(f"{source_dir}/benchmark.parquet"), "text", "item_id")
    return find_contamination(spark.read.parquet(f"{source_dir}/documents.parquet"), "text", "doc_id", windows)
