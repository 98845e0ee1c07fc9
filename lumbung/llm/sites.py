"""Document quality by hierarchical empirical Bayes over hosts and their paths.

A logistic classifier judges each text by itself.  Its expected verdicts are
summed per host and per path; a site with few documents is drawn toward its
parent's rate, a large one keeps its own.  The path's posterior then shifts the
document's odds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm import tokens
from lumbung.llm.quality import measure_texts
from lumbung.llm.staging import written
from lumbung.llm.training import labelled_texts

# Documents that a parent's rate counts as, at least, against a site's own.
MIN_PRIOR_DOCS = 10.0
RIDGE = 1.0
_CAPITAL, _DIGIT = tokens.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), tokens.byte_table("0123456789")
_STOP = tokens.byte_table(".!?")


def text_features(column: pa.Array) -> np.ndarray:
    """Length, word length, symbols, repetition, capitals, digits and sentence ends of each text; zeros without words."""
    out = []
    data, offsets = tokens.utf8(column)
    for first, last in tokens.pieces(offsets):
        part, rows = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        counts, *_ = measure_texts(part, rows)
        words, chars, symbols, lines, repeats = [c.astype(float) for c in counts]
        kinds = [np.diff(np.concatenate([[0], np.cumsum(kind[part])])[rows]) for kind in (_CAPITAL, _DIGIT, _STOP)]
        n, size = np.maximum(words, 1), np.maximum(chars, 1)
        columns = [np.log1p(words), np.minimum(words, 50) / 50, chars / n / 10, np.sqrt(symbols / size), np.sqrt(lines / n), repeats / n]
        columns += [np.sqrt(kinds[0] / size), np.sqrt(kinds[1] / size), np.sqrt(kinds[2] / n)]
        out.append(np.column_stack(columns) * (words > 0)[:, None])
    return np.concatenate(out) if out else np.zeros((0, 9))


def train_text_classifier(labelled: DataFrame, text_col: str, label_col: str) -> np.ndarray:
    """Weights (intercept first) of a ridge logistic regression on a bounded sample with 0/1 labels; NULLs are not used."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("good")).dropna()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.FixedSizeListArray.from_arrays(pa.array(text_features(batch.column("text")).ravel()), 9).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([table, batch.column("good")], ["x", "good"])

    points = rows.mapInArrow(features, "x array<double>, good int").toArrow()
    x = np.array(points["x"].to_pylist(), float).reshape(-1, 9)
    design, y = np.column_stack([np.ones(len(x)), x]), points["good"].to_numpy() > 0
    weights, ridge = np.zeros(10), RIDGE * np.eye(10)
    ridge[0, 0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge
        weights = weights + np.linalg.solve(hessian, design.T @ (y - p) - ridge @ weights)
    return weights


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(good: Column, docs: Column, parent: Column, strength: float) -> Column:
    return (good + F.lit(strength) * parent) / (docs + F.lit(strength))


def _prior_docs(sites: DataFrame, overall: float) -> float:
    """How many documents the parent's rate is worth, from the spread between sites beyond chance."""
    n, rate = F.col("docs"), F.col("good") / F.col("docs")
    spread, chance, whole = sites.agg(
        F.sum(n * (rate - overall) ** 2), F.count("*") * F.lit(overall * (1 - overall)), F.sum("docs")
    ).first()
    between = max(0.0, (spread or 0.0) - (chance or 0.0)) / max(1, whole or 0)
    return max(MIN_PRIOR_DOCS, overall * (1 - overall) / between - 1) if between else 1e9


def score_quality(docs: DataFrame, text_col: str, host_col: str, path_col: str, id_col: str, weights: np.ndarray) -> DataFrame:
    """``id_col``, ``text_score``, ``site_rate``, ``score`` (0 to 1) and ``kept`` (score of at least one half) of each row.

    NULL is a host and a path of its own.  NULL, empty and wordless texts are
    judged by the classifier's intercept.  Repeated rows count each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    thin = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(path_col).cast("string").alias("path"),
        F.col(text_col).alias("text"),
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = np.clip(shared.value[0] + text_features(batch.column("text")) @ shared.value[1:], -15, 15)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(1 / (1 + np.exp(-z)))], ["id", "host", "path", "text_score"])

    kind = thin.schema["id"].dataType.simpleString()
    judged = written(thin.mapInArrow(judge, f"id {kind}, host string, path string, text_score double"), "text-scores")
    paths = written(judged.groupBy("host", "path").agg(F.sum("text_score").alias("good"), F.count("*").alias("docs")), "path-counts")
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("docs").alias("docs"))
    good, n = hosts.agg(F.sum("good"), F.sum("docs")).first()
    overall = min(max((good or 0.0) / max(1, n or 0), 1e-6), 1 - 1e-6)
    host_rate = _shrunk(F.col("good"), F.col("docs"), F.lit(overall), _prior_docs(hosts, overall))
    parents = hosts.select(F.col("host").alias("h"), host_rate.alias("parent"))
    path_rate = _shrunk(F.col("good"), F.col("docs"), F.col("parent"), _prior_docs(paths, overall))
    sites = paths.join(parents, F.col("host").eqNullSafe(F.col("h"))).select("h", F.col("path").alias("p"), path_rate.alias("site_rate"))
    joined = judged.join(written(sites, "site-rates"), F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    odds = _logit(F.col("text_score")) + _logit(F.col("site_rate")) - F.lit(float(np.log(overall / (1 - overall))))
    scored = joined.withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select(F.col("id").alias(id_col), "text_score", "site_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def document_sites(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, with its source as host and its language section as path.

    Learned from labels outside a holdout third (crc32 of the id's text, modulo 3, equal to 1).
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out).select("doc_id", "quality")
    weights = train_text_classifier(labelled_texts(docs, labels, "text", "doc_id", "quality"), "text", "quality")
    found = score_quality(docs, "text", "source", "lang", "doc_id", weights)
    return found.withColumn("held_out", held_out)
