"""Collocations: phrases whose words stand together far more often than apart.

Counting follows the stripes pattern.  Every prefix of one to three words has a
stripe, which maps each next word to its count.  Tasks build stripes of their
texts, and stripes of one prefix are merged by adding them up.  One set of merged
stripes gives the extensions of a prefix, the totals of all parts of a phrase and
the longer phrases that make a shorter one redundant.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.staging import written
from lumbung.llm.tokens import LOWER, byte_table, mix, pieces, utf8, word_digests, word_spans
from lumbung.operators.windows import top_n_per_group

BREAKS = ".,;:!?\n\v\f\r"
# Distinct words, or stripe entries, that a task holds before it hands them on.
HELD_WORDS = 500_000
HELD_ENTRIES = 1 << 21
# Stripe entries merged at once, and the parts into which the stripe of any one prefix is dealt.
MERGED_ENTRIES = 1 << 22
SLICES = 64
# Upper bound of the filter of frequent phrases; beyond it the filter lets more rare phrases pass.
MAX_FILTER_BITS = 1 << 29

STRIPE = "bucket int, prefixes binary, sizes binary, nexts binary, counts binary"
_NOT_IN_WORDS = byte_table(" \t" + BREAKS)
_BREAKS = byte_table(BREAKS)


def _language_key(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode())


def _phrase_keys(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The digest of a prefix continued by a word."""
    return mix(prefix * np.uint64(0x9E3779B97F4A7C15) + following)


def _counted_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its digest ``key`` and count ``f``; the row with a NULL word counts all words."""
    word = re.compile(f"[^ \t{BREAKS}]+")
    lower = bytes(LOWER)

    def as_batch(counts: dict[str, Counter]) -> pa.RecordBatch:
        langs, words, keys, numbers = [], [], [np.zeros(0, np.uint64)], []
        for lang, found in counts.items():
            langs += [lang] * (len(found) + 1)
            words += [*found, None]
            data, offsets = utf8(pa.array(found, pa.large_string()))
            keys += [mix(word_digests(data, offsets[:-1], offsets[1:]) ^ np.uint64(_language_key(lang))), np.zeros(1, np.uint64)]
            numbers += [*found.values(), found.total()]
        columns = [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(np.concatenate(keys).view(np.int64)), pa.array(numbers, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "word", "key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                counts.setdefault(lang, Counter()).update(word.findall((text.as_py() or "").encode().translate(lower).decode()))
                if sum(map(len, counts.values())) > HELD_WORDS:
                    yield as_batch(counts)
                    counts = {}
        yield as_batch(counts)

    found = texts.mapInArrow(count, "lang string, word string, key bigint, n bigint")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("f"))


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """Bits set at the digests of ``phrases``: 16 bits a phrase up to a fixed size."""
    bits = 1 << 12
    while bits < min(16 * phrases.count(), MAX_FILTER_BITS):
        bits *= 2
    at = F.col("key").bitwiseAND(bits - 1)
    word = F.shiftright(at, 6).alias("word")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(63).cast("int"))
    found = phrases.groupBy(word).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _in_filter(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(64 * len(table) - 1)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) != 0


def _add_up(prefixes: np.ndarray, nexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stripe entries with equal prefix and next word, added up."""
    _, first, inverse = np.unique(_phrase_keys(prefixes, nexts), return_index=True, return_inverse=True)
    return prefixes[first], nexts[first], np.bincount(inverse, counts, len(first)).astype(np.int64)


def _stripes(texts: DataFrame, size: int, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Stripes of all phrases of ``size`` words whose first and last ``size - 1`` words may be frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        data, offsets = utf8(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        by_lang = {lang: _language_key(lang) for lang in set(langs)}
        lang_keys = np.array([by_lang[lang] for lang in langs], np.uint64)
        for first, last in pieces(offsets):
            part = LOWER[data[offsets[first] : offsets[last]]]
            starts, ends, bounds = word_spans(part, offsets[first : last + 1] - offsets[first], _NOT_IN_WORDS)
            if len(starts) < size:
                continue
            row = np.repeat(np.arange(first, last), np.diff(bounds))
            words = mix(word_digests(part, starts, ends) ^ lang_keys[row])
            breaks = np.cumsum(_BREAKS[part], dtype=np.int32)
            joined = (breaks[starts[1:]] == breaks[starts[:-1]]) & (row[1:] == row[:-1])
            prefix, n = words, len(words) - size + 1
            for j in range(1, size - 1):
                prefix = _phrase_keys(prefix[: len(words) - j], words[j:])
            known = _in_filter(shared.value, prefix)
            whole = known[:n] & known[1 : n + 1]
            for j in range(size - 1):
                whole &= joined[j : n + j]
            at = np.flatnonzero(whole)
            yield prefix[at], words[at + size - 1]

    def as_batch(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        prefixes, nexts = (np.concatenate(a) for a in zip(*held))
        prefixes, nexts, counts = _add_up(prefixes, nexts, np.ones(len(nexts)))
        bucket = mix(prefixes + nexts % np.uint64(SLICES)) % np.uint64(buckets)
        order = np.lexsort((prefixes, bucket))
        prefixes, nexts, counts, bucket = prefixes[order], nexts[order], counts[order], bucket[order]
        rows = []
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(bucket)]):
            begin = np.concatenate([[0], np.flatnonzero(np.diff(prefixes[a:b])) + 1])
            sizes = np.diff(begin, append=b - a).astype(np.uint32)
            stripes = prefixes[a:b][begin], sizes, nexts[a:b], counts[a:b].astype(np.uint32)
            rows.append((int(bucket[a]), *(values.tobytes() for values in stripes)))
        types = [pa.int32(), *[pa.binary()] * 4]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "prefixes", "sizes", "nexts", "counts"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            for found in windows(batch):
                held.append(found)
                entries += len(found[0])
                if entries > HELD_ENTRIES:
                    yield as_batch(held)
                    held, entries = [], 0
        if entries:
            yield as_batch(held)

    return texts.mapInArrow(build, STRIPE)


def _merged(stripes: DataFrame, min_count: int) -> DataFrame:
    """The stripes of each prefix added up: ``prefix``, ``next`` and ``f`` of the entries of at least ``min_count``."""

    def merge(stripes: pa.Table) -> pa.Table:
        def column(name: str, kind: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in stripes.column(name)])

        prefixes = np.repeat(column("prefixes", np.uint64), column("sizes", np.uint32))
        prefixes, nexts, counts = _add_up(prefixes, column("nexts", np.uint64), column("counts", np.uint32))
        often = counts >= min_count
        prefixes, nexts, counts = prefixes[often], nexts[often], counts[often]
        keys = _phrase_keys(prefixes, nexts)
        return pa.table({"key": keys.view(np.int64), "prefix": prefixes.view(np.int64), "next": nexts.view(np.int64), "f": counts})

    return stripes.groupBy("bucket").applyInArrow(merge, "key bigint, prefix bigint, next bigint, f bigint")


def count_phrases(docs: DataFrame, text_col: str, lang_col: str, min_count: int = 30, max_words: int = 4) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words with at least ``min_count`` occurrences, and the words of each language.

    The first table has ``lang``, ``words`` (a list) and ``f``, the second
    ``lang`` and ``n``.  Phrases do not cross punctuation or line ends.  A phrase
    is counted only if its first and last words without the other end are
    frequent, because no part of a phrase is rarer than the whole.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    words = written(_counted_words(texts).where((F.col("f") >= min_count) | F.col("word").isNull()), "phrase-words")
    totals = words.where("word IS NULL").select("lang", F.col("f").alias("n"))
    buckets = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // MERGED_ENTRIES
    words = words.where("word IS NOT NULL")
    found = latest = words.select("key", "lang", F.array("word").alias("words"), "f")
    for size in range(2, max_words + 1):
        entries = written(_merged(_stripes(texts, size, _filter_of(latest), buckets), min_count), "phrase-stripes")
        before = latest.select(F.col("key").alias("prefix"), "lang", "words")
        last = words.select(F.col("key").alias("next"), "word")
        named = entries.join(before, "prefix").join(last, "next")
        latest = written(named.select("key", "lang", F.array_append("words", F.col("word")).alias("words"), "f"), "phrases")
        found = found.union(latest)
    return found.select("lang", "words", "f"), totals


def collocations(phrases: DataFrame, totals: DataFrame, top: int = 2000, redundant_percent: int = 80) -> DataFrame:
    """The ``top`` best phrases of each language.

    A phrase of count ``a`` is cut where its two parts, of counts ``l`` and
    ``r``, hold together least: its ``score`` is the lowest floor(2,000,000 a /
    (l + r)) of all cuts, the first cut among equals.  A phrase goes if a longer
    one that contains it has at least ``redundant_percent`` of its count.  Ranks
    follow score, count and then the phrase in byte order.
    """
    phrase = F.array_join("words", " ")
    counts = phrases.select("lang", phrase.alias("part"), "f")
    size = F.size("words")
    longer = phrases.where(size > 1).select("lang", "words", F.col("f").alias("a"))
    cuts = longer.select("lang", phrase.alias("phrase"), "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", 1, F.col("cut")), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("cut") + 1, size), " "))
    left = counts.select("lang", F.col("part").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(20, 0))) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))

    inner = longer.where(size > 2).select("lang", "words", "a", size.alias("size"), F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
    inner = inner.select("lang", "words", "a", "k", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("k") + 1)).alias("start"))
    part = F.array_join(F.slice("words", F.col("start"), F.col("k")), " ").alias("phrase")
    within = inner.select("lang", part, "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    redundant = F.expr(f"100BD * most >= {redundant_percent}BD * a")
    kept = weakest.join(within, ["lang", "phrase"], "left").where(~F.coalesce(redundant, F.lit(False)))

    kept = kept.select("lang", "phrase", "a", "at.l", "at.r", "at.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_n_per_group(kept, ["lang"], best, top, "rank").withColumn("rank", F.col("rank").cast("long"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return collocations(*count_phrases(docs, "text", "lang"))
