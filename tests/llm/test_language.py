"""Word splitting, and language identification on labelled and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lumbung.llm import language, tokens

ODD_TEXTS = [None, "", "  \n", "one", "a b\x00c\t d ", "ü é x y", "word " * 50, "x" * 70_000, "tail\n"]


def test_word_spans_match_a_regular_expression():
    data, offsets = tokens.utf8(pa.array(ODD_TEXTS, pa.string()))
    starts, ends, first = tokens.word_spans(data, offsets, tokens.WHITESPACE)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in ODD_TEXTS]
    assert words == [w for row in expected for w in row]
    assert np.diff(first).tolist() == [len(row) for row in expected]


def test_equal_windows_and_only_those_have_equal_digests():
    texts = ["a b c d e f", "x a b c d", "a b", "b a", "", "a b"]
    data, offsets = tokens.utf8(pa.array(texts))
    starts, ends, first = tokens.word_spans(data, offsets, tokens.WHITESPACE)
    digests, group = tokens.window_digests(tokens.word_digests(data, starts, ends), first, 3)
    windows = []
    for i, text in enumerate(texts):
        w = text.split()
        windows += [(i, tuple(w[j : j + 3])) for j in range(max(1, len(w) - 2))] if w else []
    assert group.tolist() == [i for i, _ in windows]
    assert len(set(digests.tolist())) == len({w for _, w in windows})
    assert len(set(zip(digests.tolist(), (w for _, w in windows)))) == len({w for _, w in windows})


def test_held_out_documents_are_identified(spark, source_dir):
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = language.document_languages(spark, source_dir)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_odd_rows_get_a_defined_language(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (2, "der hund und die katze", "de"),
            (3, None, "en"), (4, "", None), (5, "123 !?", "en"), (None, "the dog", "en"), (6, "the dog " * 100_000, None)]
    docs = spark.createDataFrame(rows, "id int, text string, lang string").withColumn("score", F.lit("clash"))
    model = language.train_language_model(docs, "text", "lang", "id")
    found = [tuple(r) for r in language.identify_languages(docs, "text", model, "id").select("id", "lang_pred").collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "en"), (2, "de"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (6, "en")], key=str
    )
    kept = language.keep_identified(docs, "text", model)
    assert kept.columns == docs.columns and kept.count() == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "id int, text string, lang string")
    model = language.train_language_model(docs, "text", "lang", "id")
    assert language.identify_languages(docs, "text", model, "id").count() == 0
    some = spark.createDataFrame([(1, "abc")], "id int, text string")
    assert language.identify_languages(some, "text", model, "id").first()["lang_pred"] == "und"
