"""Toxic passages: maximum-scoring segments over word log-odds, calibrated by extreme-value statistics.

Words that toxic documents use far more than others score above zero; every
other word costs a little.  A linear scan finds all maximal segments.  The best
score that chance gives a text grows with the logarithm of its length, so
scores are normalised by that before a logistic curve turns them into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import tokens
from lumbung.llm.staging import written
from lumbung.llm.training import labelled_texts

# The Dirichlet prior: this many words drawn from the whole sample's distribution, and a part of each word.
PRIOR_WORDS = 1000.0
PRIOR_EACH = 0.5
MIN_Z = 3.0
OTHER_WORD = -0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Digests and scores of toxic words, the extreme-value rate, and the calibration's intercept and slope."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    intercept: float = -3.0
    slope: float = 0.0


def maximal_segments(positions: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score) of a text, in one pass.

    Only words that score above zero are listed; each word between them scores
    ``OTHER_WORD``.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for at, score in zip(positions, scores):
        before = total + (at - last - 1) * OTHER_WORD
        total, last = before + score, at
        first, low = at, before
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, low, total))
    return [(a, b, high - low) for a, b, low, high in found]


def _passages(column: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, pa.Array]:
    """For each text, the normalised score of its significant segments together, and these segments."""
    out = np.zeros(len(column))
    found: list[tuple[int, int, int, float]] = []  # row, first word, last word, score
    for first, _, _, _, bounds, digests in tokens.lower_words(column) if len(model.words) else ():
        near = np.minimum(np.searchsorted(model.words, digests), len(model.words) - 1)
        at = np.flatnonzero(model.words[near] == digests)
        row = np.searchsorted(bounds, at, side="right") - 1
        cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            r = row[a]
            segments = maximal_segments((at[a:b] - bounds[r]).tolist(), model.scores[near[at[a:b]]].tolist())
            chance = np.log(bounds[r + 1] - bounds[r])
            bits = [model.rate * s - chance for _, _, s in segments]
            out[first + r] = max(0.0, max(bits)) + sum(b for b in sorted(bits)[:-1] if b > 0)
            found += [(first + r, *segment) for segment, b in zip(segments, bits) if b > 0]
    rows, starts, ends, scores = zip(*found) if found else ((), (), (), ())
    cuts = np.searchsorted(np.array(rows, np.int64), np.arange(len(column) + 1)).astype(np.int32)
    parts = [pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(scores, pa.float64())]
    return out, pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(parts, ["first", "last", "score"]))


def _rate(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive solution of sum(share * exp(rate * score)) = 1 over background words."""
    rest = 1 - shares.sum()
    low, high = 1e-6, 50.0
    for _ in range(80):
        mid = (low + high) / 2
        over = (shares * np.exp(np.minimum(mid * scores, 700))).sum() + rest * np.exp(mid * OTHER_WORD) > 1
        low, high = (low, mid) if over else (mid, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly ridged logistic regression, by Newton's method."""
    design, weight = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        weight = weight + np.linalg.solve(hessian, design.T @ (y - p) - 0.1 * weight)
    return float(weight[0]), float(weight[1])


def train_toxicity_model(labelled: DataFrame, text_col: str, label_col: str) -> ToxicityModel:
    """Learn word scores and calibration from rows with a 0/1 label; rows with a NULL are not used.

    ``labelled`` is a bounded sample, because it is kept for two passes.
    Without both labels the model scores every text alike.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    sample = written(rows, "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() > 0
            for first, _, _, _, bounds, digests in tokens.lower_words(batch.column("text")):
                mine = np.repeat(toxic[first : first + len(bounds) - 1], np.diff(bounds))
                words, at = np.unique(digests, return_inverse=True)
                bad = np.bincount(at, weights=mine, minlength=len(words)).astype(np.int64)
                good = np.bincount(at, minlength=len(words)) - bad
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(bad), pa.array(good)], ["word", "bad", "good"])

    counts = written(
        sample.mapInArrow(count, "word bigint, bad bigint, good bigint").groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")),
        "word-counts",
    )
    bad_all, good_all = counts.agg(F.sum("bad"), F.sum("good")).first()
    if not bad_all or not good_all:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    prior = (F.col("bad") + F.col("good")) * (PRIOR_WORDS / (bad_all + good_all)) + PRIOR_EACH
    bad, good = F.col("bad") + prior, F.col("good") + prior
    odds: Column = F.log(bad / (bad_all + PRIOR_WORDS - bad)) - F.log(good / (good_all + PRIOR_WORDS - good))
    scored = counts.select("word", "good", prior.alias("prior"), odds.alias("score"), (odds / F.sqrt(1 / bad + 1 / good)).alias("z"))
    chosen = scored.where((F.col("z") > MIN_Z) & (F.col("score") > 0)).toArrow()
    words = chosen["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    shares = (chosen["good"].to_numpy() + chosen["prior"].to_numpy()) / (good_all + PRIOR_WORDS)
    scores = chosen["score"].to_numpy()
    model = ToxicityModel(words[order], scores[order], _rate(scores, shares))

    def strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_passages(batch.column("text"), model)[0]), batch.column("toxic")], ["x", "toxic"])

    points = sample.mapInArrow(strength, "x double, toxic int").toArrow()
    intercept, slope = _logistic(points["x"].to_numpy(), (points["toxic"].to_numpy() > 0).astype(float))
    return ToxicityModel(model.words, model.scores, model.rate, intercept, max(0.0, slope))


def score_toxicity(docs: DataFrame, text_col: str, id_col: str, model: ToxicityModel) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``passages`` of each row, in one pass.

    ``passages`` are the significant toxic segments in order: ``first`` and
    ``last`` word, counted from 0 over runs of letters and digits, and ``score``.
    NULL, empty and wordless texts get the score of a text without a toxic
    passage.  Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            strengths, passages = _passages(batch.column("text"), m)
            x = np.clip(m.intercept + m.slope * strengths, -30, 30)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-x))), passages], ["id", "score", "passages"])

    kind = thin.schema["id"].dataType.simpleString()
    form = f"id {kind}, score double, passages array<struct<first:bigint,last:bigint,score:double>>"
    return thin.mapInArrow(score, form).withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the holdout third.

    The holdout is crc32 of the id's text, modulo 3, equal to 1.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = train_toxicity_model(labelled_texts(docs, labels, "text", "doc_id", "toxic"), "text", "toxic")
    found = score_toxicity(docs, "text", "doc_id", model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
