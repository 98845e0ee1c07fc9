"""A Katz backoff language model, trained and evaluated over partitioned count tables.

Texts are cut into chunks of many documents.  A chunk asks the count tables once
for each of its distinct n-grams, so the traffic follows the distinct n-grams and
not the words.  The tables are dealt over the cluster by n-gram digest: no task
holds more than a fixed share, however common a word or a history is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.staging import written
from lumbung.llm.tokens import LOWER, WHITESPACE, mix, pack, pieces, unpack, utf8, word_digests, word_spans

# Text bytes of a chunk (a longer document is a chunk of its own) and tokens behind one part of a count table.
CHUNK_BYTES = 8 << 20
PART_TOKENS = 1 << 21
# Counts up to this one are discounted.
DISCOUNTED = 5

_END, _BEGIN = np.uint64(1), np.uint64(2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
CHUNKS = "chunk bigint, n_tokens bigint, sizes binary, trained binary, words binary, tokens binary"
ASKED = "chunk bigint, part int, keys binary, given binary"
COUNTED = "chunk bigint, level int, part int, first binary, second binary, types bigint, total bigint, seen array<bigint>"
HISTORIES = "chunk bigint, level int, part int, first binary, second binary"


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted digests as their differences, which are smaller."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def _chunks(docs: DataFrame, id_type: str) -> DataFrame:
    """Chunks of tokenised documents: their ids, sizes, distinct words and the number of each token's word."""

    def chunk(number: int, held: list) -> pa.RecordBatch:
        ids, trained, sizes, digests = zip(*held)
        words, tokens, counts = np.unique(np.concatenate(digests), return_inverse=True, return_counts=True)
        # Common words get small numbers, which compress better.
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        values = [pack(v) for v in (np.concatenate(sizes).astype(np.uint32), np.concatenate(trained), words[order], rank[tokens])]
        columns = [pa.array([v], pa.binary()) for v in values]
        listed = pa.concat_arrays(ids)
        listed = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)
        numbers = [pa.array([number], pa.int64()), pa.array([len(tokens)], pa.int64())]
        return pa.RecordBatch.from_arrays([*numbers, *columns, listed], ["chunk", "n_tokens", "sizes", "trained", "words", "tokens", "ids"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            data, offsets = utf8(batch.column("text"))
            trained = batch.column("trained").to_numpy(zero_copy_only=False)
            for first, last in pieces(offsets):
                if held and size + offsets[last] - offsets[first] > CHUNK_BYTES:
                    yield chunk(number, held)
                    number, held, size = number + 1, [], 0
                size += int(offsets[last] - offsets[first])
                part = LOWER[data[offsets[first] : offsets[last]]]
                starts, ends, bounds = word_spans(part, offsets[first : last + 1] - offsets[first], WHITESPACE)
                digests = np.insert(word_digests(part, starts, ends), bounds[1:], _END)
                held.append((batch.column("id").slice(first, last - first), trained[first:last], np.diff(bounds) + 1, digests))
        if held:
            yield chunk(number, held)

    return docs.mapInArrow(build, f"{CHUNKS}, ids array<{id_type}>")


class _Chunk:
    """The tokens of a chunk and their n-grams, as digests."""

    def __init__(self, row: dict):
        self.sizes = unpack(row["sizes"], np.uint32).astype(np.int64)
        self.trained = np.repeat(unpack(row["trained"], bool), self.sizes)
        self.words = unpack(row["words"], np.uint64)[unpack(row["tokens"], np.uint32)]
        self.place = np.arange(len(self.words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)

    def histories(self, level: int) -> np.ndarray:
        """A digest of the ``level - 1`` tokens before each token; texts begin with as many begin marks."""
        history = np.full(len(self.words), level, np.uint64)
        for back in range(level - 1, 0, -1):
            before = np.roll(self.words, back)
            before[self.place < back] = _BEGIN
            history = mix(history * _FACTOR + before)
        return history

    def grams(self, level: int) -> np.ndarray:
        return mix(self.histories(level) * _FACTOR + self.words)


def _by_part(chunk: int, parts: int, keys: np.ndarray, values: np.ndarray) -> list[tuple]:
    """One row for each part of a table asked; a part owns a range of the sorted digests."""
    width = (1 << 64) // parts + 1
    cuts = np.searchsorted(keys, np.array([width * i for i in range(1, parts)], np.uint64))
    rows = []
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
        if a < b:
            rows.append((chunk, part, _pack_keys(keys[a:b]), pack(values[a:b])))
    return rows


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(schema.types)], schema=schema)


_ASKED = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("given", pa.binary())])

# What a chunk adds to a history: discounted counts, lower-level probabilities and counts of the words seen after it.
_GIVEN = np.dtype([("kept", np.float64), ("lower", np.float64), ("counts", np.float64)])


def _counts(chunks: DataFrame, level: int, parts: int) -> DataFrame:
    """Answers for each chunk: training counts of its distinct n-grams, and which of them it speaks for.

    Every n-gram seen in training has one chunk that speaks for it when
    histories are summed up.  One row of each part also holds its number of
    distinct n-grams, their total and how many were seen 1, 2, ... times.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            chunk = _Chunk(row)
            keys, inverse = np.unique(chunk.grams(level), return_inverse=True)
            seen = np.bincount(inverse[chunk.trained], minlength=len(keys)).astype(np.uint32)
            yield _as_batch(_by_part(row["chunk"], parts, keys, seen), _ASKED)

    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("chunk")
        keys = [_unpack_keys(k.as_py()) for k in asked.column("keys")]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        seen = np.concatenate([unpack(s.as_py(), np.uint32) for s in asked.column("given")])
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(inverse, seen).astype(np.int64)
        trained = np.flatnonzero(seen)
        speaks = np.zeros(len(seen), bool)
        speaks[trained[np.unique(inverse[trained], return_index=True)[1]]] = True
        times = np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)[1:]
        answers = [pack(c) for c in np.split(counts[inverse], cuts)]
        spoken = [pack(s) for s in np.split(speaks, cuts)]
        n, rest = len(keys), [None] * (len(keys) - 1)
        levels, types = pa.array([level] * n, pa.int32()), pa.array([int(np.count_nonzero(counts)), *rest], pa.int64())
        columns = [asked.column("chunk"), levels, asked.column("part"), pa.array(answers, pa.binary()), pa.array(spoken, pa.binary())]
        columns += [types, pa.array([int(counts.sum()), *rest], pa.int64()), pa.array([times.tolist(), *rest], pa.list_(pa.int64()))]
        return pa.table(columns, ["chunk", "level", "part", "first", "second", "types", "total", "seen"])

    return chunks.mapInArrow(ask, ASKED).groupBy("part").applyInArrow(answer, COUNTED)


def discounts(seen: list[int]) -> np.ndarray:
    """Katz's factors for counts 0 to ``DISCOUNTED + 1`` (1 for the last, as for all higher counts).

    ``seen`` tells how many n-grams occurred 1, 2, ... times.  Their logarithms
    are smoothed by a line over the logarithm of the count, because copied texts
    can leave more n-grams seen twice than once.
    """
    counts = np.arange(1, len(seen) + 1)
    found = np.array(seen) > 0
    slope = -2.0
    if found.sum() > 1:
        slope = np.polyfit(np.log(counts[found]), np.log(np.array(seen, float)[found]), 1)[0]
    # Good-Turing's r* / r is (1 + 1/r) to this power; a flatter line would not discount.
    power = min(slope, -1.1) + 1
    beyond = (DISCOUNTED + 1.0) ** power
    factors = np.ones(DISCOUNTED + 2)
    kept = np.arange(1, DISCOUNTED + 1)
    factors[1:-1] = ((1 + 1 / kept) ** power - beyond) / (1 - beyond)
    return factors


class _Model:
    """What a chunk knows of the model: the answers to its questions, and global figures by level."""

    def __init__(self, figures: list[dict], answers: pa.Table):
        self.figures = figures
        self.answers = answers.sort_by([("level", "ascending"), ("part", "ascending")]).to_pylist()

    def _column(self, level: int, name: str, kind: type) -> np.ndarray:
        return np.concatenate([unpack(a[name], kind) for a in self.answers if a["level"] == level])

    def counts(self, level: int) -> np.ndarray:
        return self._column(level, "first", np.int64)

    def speaks(self, level: int) -> np.ndarray:
        return self._column(level, "second", bool)

    def histories(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The total and the backoff weight of each distinct history."""
        return self._column(-level, "first", np.float64), self._column(-level, "second", np.float64)

    def discounted(self, level: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.figures[level - 1]["factors"][np.minimum(counts, DISCOUNTED + 1)]

    def probabilities(self, chunk: _Chunk, level: int) -> np.ndarray:
        """The probability of each token after the ``level - 1`` tokens before it, from the lowest level up."""
        _, inverse = np.unique(chunk.grams(level), return_inverse=True)
        counts = self.counts(level)
        if level == 1:
            known = self.figures[0]
            found = np.where(counts > 0, self.discounted(1, counts) / known["whole"], known["unknown"])
            return found[inverse]
        lower = self.probabilities(chunk, level - 1)
        _, history = np.unique(chunk.histories(level), return_inverse=True)
        wholes, weights = self.histories(level)
        seen = self.discounted(level, counts)[inverse]
        return np.where(seen > 0, seen / np.maximum(wholes[history], 1), weights[history] * lower)


def _backoff_weights(chunks: DataFrame, answers: DataFrame, figures: list[dict], level: int, parts: int) -> DataFrame:
    """Answers for each chunk: the total and the backoff weight of each of its distinct histories.

    The weight spreads what discounting left over the words not seen after the
    history, in proportion to their lower-level probabilities, so that all
    probabilities after a history add up to 1.
    """

    def ask(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.to_pylist()[0]
        chunk, model = _Chunk(row), _Model(figures, answers)
        _, example = np.unique(chunk.grams(level), return_index=True)
        keys, history = np.unique(chunk.histories(level), return_inverse=True)
        speaks = np.flatnonzero(model.speaks(level))
        at = history[example[speaks]]
        lower = model.probabilities(chunk, level - 1)[example[speaks]]
        counts = model.counts(level)[speaks]
        given = np.zeros(len(keys), _GIVEN)
        for name, values in zip(_GIVEN.names, (model.discounted(level, counts), lower, counts)):
            given[name] = np.bincount(at, values, len(keys))
        return pa.Table.from_batches([_as_batch(_by_part(row["chunk"], parts, keys, given), _ASKED)])

    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("chunk")
        keys = [_unpack_keys(k.as_py()) for k in asked.column("keys")]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        given = np.concatenate([unpack(s.as_py(), _GIVEN) for s in asked.column("given")])
        _, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        kept, lower, counts = (np.bincount(inverse, given[name]) for name in _GIVEN.names)
        # Where no count was discounted, one more unseen word is assumed.
        whole = np.where(counts - kept < 1e-9 * counts, counts + 1, counts)
        weights = np.where(counts > 0, (1 - kept / np.maximum(whole, 1)) / np.maximum(1 - lower, 1e-300), 1.0)
        columns = [asked.column("chunk"), pa.array([-level] * len(keys), pa.int32()), asked.column("part")]
        columns += [pa.array([pack(v) for v in np.split(values[inverse], cuts)], pa.binary()) for values in (whole, weights)]
        return pa.table(columns, ["chunk", "level", "part", "first", "second"])

    asked = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(ask, ASKED)
    return asked.groupBy("part").applyInArrow(answer, HISTORIES)


def katz_scores(docs: DataFrame, text_col: str, id_col: str, train: Column, order: int = 2) -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``train`` is true.

    Tokens are words between ASCII white space, A to Z in lower case, and one end
    token for each text.  Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (an add-one model
    of single tokens) and ``score`` (Katz backoff over up to ``order`` tokens).
    A word never seen in training has the share that discounting left to
    unknown words.  NULL texts count as empty; repeated rows are all returned.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("trained"))
    chunks = written(_chunks(texts, id_type), "katz-chunks")
    parts = 1 + (chunks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_TOKENS
    counted = _counts(chunks, 1, parts)
    for level in range(2, order + 1):
        counted = counted.union(_counts(chunks, level, parts))
    counted = written(counted, "katz-counts")
    totals = counted.where("types IS NOT NULL").groupBy("level").agg(
        F.sum("types").alias("types"), F.sum("total").alias("total"), *(F.sum(F.col("seen")[i]).alias(f"n{i}") for i in range(DISCOUNTED + 1))
    )
    figures = []
    for row in totals.orderBy("level").collect():
        times = [row[f"n{i}"] for i in range(DISCOUNTED + 1)]
        factors = discounts(times)
        removed = sum((1 - factors[r]) * r * times[r - 1] for r in range(1, DISCOUNTED + 1))
        whole = row["total"] if removed else row["total"] + 1
        figures.append({"types": row["types"], "total": row["total"], "factors": factors, "whole": whole, "unknown": (removed or 1) / whole})
    answers = counted.select("chunk", "level", "part", "first", "second")
    for level in range(2, order + 1):
        answers = answers.union(written(_backoff_weights(chunks, answers, figures, level, parts), "katz-histories"))

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        row = rows.select(["sizes", "trained", "words", "tokens"]).to_pylist()[0]
        chunk, model = _Chunk(row), _Model(figures, answers)
        ends = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
        _, inverse = np.unique(chunk.grams(1), return_inverse=True)
        counts = model.counts(1)[inverse]
        total, types = figures[0]["total"], figures[0]["types"]

        def by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(ends, values, len(chunk.sizes))

        base = by_text(np.log10((counts + 1) / (total + types + 1)))
        full = by_text(np.log10(model.probabilities(chunk, order)))
        known = by_text(counts > 0).astype(np.int64)
        ids = rows.column("ids").combine_chunks().flatten()
        columns = [ids, chunk.sizes, known, np.full(len(ids), total), base, full]
        return pa.table(columns, ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    result = f"id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    found = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, result)
    return found.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents; every seventh by the crc32 of its id is held out of training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = katz_scores(docs, "text", "doc_id", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
