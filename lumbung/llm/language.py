"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of non-letters becomes one space.  The
1- to 3-grams of the result are hashed into a fixed number of buckets.
Training sums bucket counts per language on the executors; the log-probability
matrix (buckets x languages) is broadcast, and whole Arrow batches are scored
as one sparse product: gather the rows of all n-grams, add them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
NGRAMS = (1, 2, 3)
# Characters held as numpy arrays at once; longer texts are scored in parts of this length.
PART_CHARS = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages (sorted) and their log probabilities; ``scores`` has one extra all-zero row."""

    languages: list[str] = field(default_factory=list)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 0), np.float32))
    priors: np.ndarray = field(default_factory=lambda: np.zeros(0))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Code points of consecutive texts, with the row and start of each text or part of a long text."""
    rows, found, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PART_CHARS):
            part = text[at : at + PART_CHARS].lower()
            rows.append(row)
            found.append(part)
            size += len(part)
            if size >= PART_CHARS:
                yield _joined(rows, found)
                rows, found, size = [], [], 0
    if found:
        yield _joined(rows, found)


def _joined(rows: list[int], found: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(found).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *map(len, found)])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts[:-1]] = True
    place = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, codes, np.uint32(32))[keep], np.asarray(rows), place[starts]


def _buckets(codes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Bucket of the n-gram at each position; BUCKETS where it would pass the end of its text."""
    total = np.full(len(codes), n, np.uint64)
    for j in range(n):
        total[: len(codes) - j] = total[: len(codes) - j] * np.uint64(0x100000001B3) + codes[j:]
    out = ((total * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    for j in range(1, n):
        last = starts[1:] - j
        out[last[last >= starts[:-1]]] = BUCKETS
    return out


def train_language_model(
    labelled: DataFrame, text_col: str, lang_col: str, id_col: str, docs_per_language: int = 5000, smoothing: float = 0.5
) -> LanguageModel:
    """Fit the model on a bounded sample of labelled rows.

    About ``docs_per_language`` documents of each language are used (all of a
    smaller language), chosen by a hash of ``id_col``.  Rows with a NULL text,
    language or id are not used.  Without labelled rows the model knows no
    language.  The driver receives one count per language and bucket.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, docs_per_language / sizes[lang]))])
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    index = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    sample = rows.where(draw < share[F.col("lang")]).select("text", index[F.col("lang")].alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            of = batch.column("lang").to_numpy(zero_copy_only=False)
            for codes, rows, starts in _parts(batch.column("text").to_pylist()):
                for n in NGRAMS:
                    found = _buckets(codes, starts, n)
                    for lang in np.unique(of[rows]):
                        mine = np.repeat(of[rows] == lang, np.diff(starts))
                        got = np.bincount(found[mine], minlength=BUCKETS + 1)[:BUCKETS]
                        totals[lang] = totals.get(lang, 0) + got
        for lang, counts in totals.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(at), lang, np.int32)), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                ["lang", "bucket", "n"],
            )

    counted = sample.mapInArrow(count, "lang int, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = np.full((BUCKETS + 1, len(languages)), smoothing)
    got = counted.toArrow()
    table[got["bucket"].to_numpy(), got["lang"].to_numpy()] += got["n"].to_numpy()
    scores = np.log(table / table[:BUCKETS].sum(axis=0))
    scores[BUCKETS] = 0
    priors = np.log(np.array([sizes[lang] for lang in languages]) / sum(sizes.values()))
    return LanguageModel(languages, scores.astype(np.float32), priors)


def classify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray]:
    """The most probable language of each text and its posterior probability."""
    total = np.tile(model.priors, (len(texts), 1)).astype(np.float64)
    has_letter = np.zeros(len(texts), bool)
    for codes, rows, starts in _parts(texts):
        lettered = np.add.reduceat(codes != 32, starts[:-1]) > 0
        has_letter[rows[lettered]] = True
        for n in NGRAMS:
            evidence = model.scores.take(_buckets(codes, starts, n), axis=0)
            np.add.at(total, rows, np.add.reduceat(evidence, starts[:-1], axis=0, dtype=np.float64))
    known = has_letter & bool(model.languages)
    if not known.any():
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    best = total.argmax(axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
    return [model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], np.where(known, 1 / odds, 0.0)


def identify_languages(docs: DataFrame, text_col: str, model: LanguageModel, id_col: str) -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (0 to 1) for each row, in one pass without a shuffle.

    A NULL, empty or letterless text, or any text under a model without
    languages, is ``und`` with score 0.  Ties go to the first language in code
    point order.  Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = classify(batch.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"]
            )

    kind = kept.schema["id"].dataType.simpleString()
    return kept.mapInArrow(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_identified(docs: DataFrame, text_col: str, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose language is recognised with at least ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = classify(batch.column(at).to_pylist(), shared.value)
            yield batch.filter(pa.array([lang != UNDETERMINED and s >= min_score for lang, s in zip(languages, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the holdout quarter.

    The holdout is crc32 of the id's text, modulo 4, equal to 2.  Documents
    without an id are never learned from and count as not held out.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(~held_out), "text", "lang", "doc_id")
    found = identify_languages(docs, "text", model, "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
