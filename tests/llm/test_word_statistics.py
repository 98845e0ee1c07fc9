"""Spelling variants, phrase collocations and language-model scores against brute force on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lumbung.llm import katz, phrases, spelling


def _texts(seed: int, rows: int, words: int) -> list[str]:
    """Made-up texts over a small vocabulary of similar words."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(words)]
    return [" ".join(draw.choice(vocabulary[: draw.randint(2, words)]) for _ in range(draw.randint(0, 60))) for _ in range(rows)]


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("max_walk", [32, 6])
def test_near_words_match_all_pairs(spark, max_walk):
    draw = random.Random(max_walk)
    words = sorted({"".join(draw.choice("aab") for _ in range(draw.randint(2, 9))) for _ in range(250)} | {"aaaaéaaa", "aaaaaaa"})
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), max_walk).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == {(a, b) for a in words for b in words if _one_edit(a, b)}


def test_spelling_groups_follow_chains(spark):
    rows = [("thousand", 2000), ("thousnd", 150), ("thosnd", 3), ("thousandx", 2000), ("million", 5)]
    found = spelling.spelling_groups(spark.createDataFrame(rows, "word string, n bigint"))
    assert {tuple(r) for r in found.collect()} == {
        ("thousand", None, "thousand", 2000, 2, None),
        ("thousandx", None, "thousandx", 2000, 1, None),
        ("thousnd", "thousand", "thousand", 150, 2, 2000),
        ("thosnd", "thousnd", "thousand", 3, 1, 150),
        ("million", None, "million", 5, 0, None),
    }
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    rows = [("Straßen2Straßen straSSEN",), (None,), ("",), ("ÉTUDIER étudier Étudier",), ("x" * 70_000 + " " + "x" * 70_000,)]
    found = spelling.count_words(spark.createDataFrame(rows, "text string"), "text")
    assert {tuple(r) for r in found.collect()} == {("straßen", 2), ("Étudier", 2), ("x" * 70_000, 2)}


def _collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals: Counter = Counter()
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            longer = (b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if 100 * max(longer, default=0) < 80 * a:
                score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def test_collocations_match_brute_force(spark):
    texts = _texts(3, 60, 12)
    rows = [(t.replace(" aa", ", aa"), ["de", None, "fr"][i % 3]) for i, t in enumerate(texts)] + [(None, "de"), ("", None), ("only", "es")]
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    found = phrases.collocations(*phrases.count_phrases(docs, "text", "lang", min_count=3), top=40)
    expected = _collocations(rows, 3, 40)
    assert len(expected) > 50
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_collocations_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(*phrases.count_phrases(docs, "text", "lang")).count() == 0


class _Katz:
    """The same model over plain dictionaries."""

    def __init__(self, texts: list[list[str]], order: int):
        self.grams = [Counter() for _ in range(order + 1)]
        for tokens in texts:
            for i in range(len(tokens)):
                for k in range(1, order + 1):
                    self.grams[k][self.history(tokens, i, k) + (tokens[i],)] += 1
        times = [Counter(g.values()) for g in self.grams]
        self.factors = [katz.discounts([t[i] for i in range(1, 7)]) for t in times]
        self.words = [w for (w,) in self.grams[1]]

    @staticmethod
    def history(tokens: list[str], i: int, k: int) -> tuple:
        return tuple(tokens[i - j] if i >= j else "<begin>" for j in range(k - 1, 0, -1))

    def kept(self, gram: tuple) -> float:
        count = self.grams[len(gram)][gram]
        return count * self.factors[len(gram)][min(count, 6)]

    def probability(self, gram: tuple) -> float:
        if len(gram) == 1:
            total = self.grams[1].total()
            left = total - sum(self.kept((w,)) for w in self.words)
            whole, left = (total, left) if left > 1e-9 else (total + 1, 1)
            return (self.kept(gram) if self.grams[1][gram] else left) / whole
        after = [gram[:-1] + (w,) for w in self.words if self.grams[len(gram)][gram[:-1] + (w,)]]
        total = sum(self.grams[len(gram)][g] for g in after)
        if not total:
            return self.probability(gram[1:])
        kept = sum(map(self.kept, after))
        total += total - kept < 1e-9 * total
        if gram in after:
            return self.kept(gram) / total
        return (1 - kept / total) / (1 - sum(self.probability(g[1:]) for g in after)) * self.probability(gram[1:])


@pytest.mark.parametrize("order", [2, 3])
def test_katz_scores_match_plain_dictionaries(spark, order):
    texts = [*_texts(5, 25, 10), None, "", "unseen " * 3]
    rows = [(i, t, i % 4 != 1 and i != 27) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, known boolean").repartition(3)
    found = {r["id"]: r for r in katz.katz_scores(docs, "text", "id", F.col("known"), order).collect()}
    tokens = [[*(t or "").split(), "<end>"] for t in texts]
    model = _Katz([t for t, row in zip(tokens, rows) if row[2]], order)
    total, types = model.grams[1].total(), len(model.words)
    for i, words in enumerate(tokens):
        score = sum(math.log10(model.probability(model.history(words, j, order) + (w,))) for j, w in enumerate(words))
        base = sum(math.log10((model.grams[1][(w,)] + 1) / (total + types + 1)) for w in words)
        assert found[i]["n_tokens"] == len(words) and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum((w,) in model.grams[1] for w in words)
        assert found[i]["score"] == pytest.approx(score) and found[i]["base_score"] == pytest.approx(base)
    for gram in list(model.grams[order])[:5]:
        assert sum(model.probability(gram[:-1] + (w,)) for w in [*model.words, "unseen"]) == pytest.approx(1)


def test_katz_scores_of_odd_tables(spark):
    empty = spark.createDataFrame([], "id string, text string")
    assert katz.katz_scores(empty, "text", "id", F.lit(True)).count() == 0
    untrained = spark.createDataFrame([("a", "one two"), ("a", "one two")], "id string, text string")
    found = katz.katz_scores(untrained, "text", "id", F.lit(None).cast("boolean")).collect()
    assert [(r["id"], r["n_tokens"], r["n_known"], r["score"]) for r in found] == [("a", 3, 0, 0.0)] * 2
