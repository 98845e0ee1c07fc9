"""Token counts with a digest cache: each distinct text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.staging import new_folder, written
from lumbung.sources.store import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _counter(name: str, model: bytes):
    """A function from texts to token counts: no added tokens, no truncation, library defaults otherwise."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(pieces.encode(t)) for t in texts]
    import tokenizers

    coder = tokenizers.Tokenizer.from_str(model.decode())
    coder.no_truncation()
    coder.no_padding()
    return lambda texts: [len(coder.encode(t, add_special_tokens=False)) for t in texts]


def count_tokens(docs: DataFrame, text_col: str, id_col: str, tokenizer_file: str, cache_dir: str) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row.

    ``cache_dir`` is a Parquet table of counts by tokenizer digest and text
    digest, made if missing.  Only distinct texts without a stored count are
    encoded, and their counts are appended.  ``tokenizer_file`` (.model or
    .json) is read on the driver and sent to the executors.  NULL counts as
    empty, with no tokens.  Repeated rows are each returned.
    """
    spark = docs.sparkSession
    files, path = pyarrow.fs.FileSystem.from_uri(tokenizer_file if "://" in tokenizer_file else os.path.abspath(tokenizer_file))
    with files.open_input_stream(path) as stream:
        model = stream.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")
    marked = written(docs.select(F.col(id_col).alias("_id"), digest, F.octet_length(text).cast("long").alias("n_bytes")), "text-digests")
    if path_exists(spark, cache_dir):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    else:
        known = spark.createDataFrame([], CACHE_SCHEMA)
    mine = known.where(F.col("tokenizer") == version).select("digest", "n_tokens")
    distinct = docs.select(digest, text.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(mine, "digest", "left_anti")
    shared = spark.sparkContext.broadcast(model)
    name = os.path.basename(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name, shared.value)
        for batch in batches:
            found = count(t.as_py() for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(found, pa.int64())], ["digest", "n_tokens"])

    counted = misses.mapInArrow(encode, "digest binary, n_tokens bigint")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_dir)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer") == version)
    # Two jobs that fill the cache at once may both store a text.
    counts = stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return marked.join(counts, "digest").select(F.col("_id").alias(id_col), "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = count_tokens(docs, "text", "doc_id", tokenizer, new_folder(spark, "token-counts"))
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)
