"""Corpus operators on small built rows: brute-force results, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import xxhash
from lumbung.llm import decontaminate, mixing, quality, simhash, sites, staging, tokencount, toxicity, warc

FORM = "doc_id bigint, text string, source string, score string, line int, size string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """NULLs, empty and very long texts, exact and near copies, repeated rows; extra columns with clashing names."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "one two", " ".join(words(2, 40_000))]
    texts += ["\n".join(" ".join(words(s, 12)) for s in (3, 4, 3, 5 + i)) for i in range(4)]
    found = [(i, t, ("a", "b", None)[i % 3], "x", 7, "y") for i, t in enumerate(texts)]
    return [*found, found[4], (None, "no id here at all", "a", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FORM)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], FORM)


def test_fingerprints_and_groups_match_brute_force(docs, empty, rows):
    def expected(text):
        w = (text or "").split()
        shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))

    prints = {i: expected(t) for i, t, *_ in rows}
    found = simhash.simhash_groups(docs, "text", "doc_id").collect()
    assert len(found) == len(rows)
    assert all(r["print"] % 2**64 == prints[r["doc_id"]] for r in found)
    group = {r["doc_id"]: r["component_id"] for r in found}
    assert group[2] == 0 and group[4] == group[5] == 3
    assert simhash.simhash_groups(empty, "text", "doc_id").count() == 0


def test_one_row_of_each_group_stays(spark):
    a, b, c = (" ".join(words(s, 40)) for s in (1, 2, 3))
    made = [(2, a), (2, a), (1, a), (None, a), (None, b), (None, b), (5, c), (5, c), (5, " ".join(words(4, 40)))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(made, "doc_id int, text string"), "text", "doc_id")
    assert kept.columns == ["doc_id", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (None, b), (5, c), made[-1]], key=str)


def test_every_near_fingerprint_is_reached(spark):
    rng = random.Random(5)
    pairs = []
    for _ in range(300):
        a = rng.getrandbits(64)
        pairs.append((a, a ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))))
    signed = [((x + 2**63) % 2**64 - 2**63,) for pair in pairs for x in pair]
    links = simhash.near_fingerprints(spark.createDataFrame(signed, "p bigint")).collect()
    assert {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in links} == {frozenset(p) for p in pairs}


def test_benchmark_passages_are_found_and_cut(spark, docs, empty):
    passage = " ".join(words(1, 120)[20:40])
    items = spark.createDataFrame([(7, passage.upper()), (8, "One, two!"), (9, None), (None, "")], "item bigint, q string")
    windows = decontaminate.load_benchmark(items, "q", "item")
    found = {r["doc_id"]: r for r in decontaminate.find_contamination(docs, "text", "doc_id", windows).collect()}
    assert (found[0]["n_words"], found[0]["n_hit"], found[0]["n_items"]) == (120, 20, 1)
    assert found[0]["items_sha256"] == hashlib.sha256(b"7").hexdigest()
    assert found[6]["n_hit"] == 2 and not found[3]["contaminated"] and not found[7]["contaminated"]
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate.remove_contamination(docs, "text", windows).collect()}
    assert 6 not in cleaned and passage not in cleaned[0] and len(cleaned[0].split()) == 100
    assert decontaminate.find_contamination(empty, "text", "doc_id", windows).count() == 0


def test_sources_meet_their_targets(docs, empty, rows):
    found = mixing.mix_sources(docs, "text", "source", "doc_id").collect()
    assert len(found) == len(rows) and all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    targets = {r["source_size"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in found))
    for size, target in targets.items():
        assert abs(sum(r["taken"] for r in found if r["source_size"] == size) - target) <= 1
    mixed = mixing.mixed_corpus(docs, "text", "source", "doc_id")
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in found)
    assert mixing.mix_sources(empty, "text", "source", "doc_id").count() == 0


def test_quality_counts(spark, docs, empty):
    text = "a b c\na b c\n\n# é | x"
    small = spark.createDataFrame([(1, text, "h"), (2, None, None)], "doc_id int, text string, source string")
    found = {r["doc_id"]: tuple(r)[1:7] for r in quality.judge_quality(small, "text", "source", "doc_id").collect()}
    assert found == {1: (10, 10, 2, 1, 6, True), 2: (0, 0, 0, 0, 0, True)}
    shared = " ".join(words(50, 60))
    many = [(i, shared + "\n" + " ".join(words(100 + i, 5 if i < 20 else 90)), "h") for i in range(30)]
    judged = quality.judge_quality(spark.createDataFrame(many, small.schema), "text", "source", "doc_id").collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(20, 30))
    large = many + [(i, " ".join(words(i, 60)), "h") for i in range(1000, 4000)]
    judged = quality.judge_quality(spark.createDataFrame(large, small.schema), "text", "source", "doc_id").collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == {i for i, *_ in large} - set(range(20))
    assert quality.judge_quality(docs, "text", "source", "doc_id").count() == docs.count()
    assert quality.judge_quality(empty, "text", "source", "doc_id").count() == 0


def test_token_counts_come_from_the_cache(spark, docs, empty, rows):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece

    model = os.path.join(folder, "piece_bpe_32k.model")
    cache = staging.new_folder(spark, "test-cache")
    coder = sentencepiece.SentencePieceProcessor(model_file=model)
    assert tokencount.count_tokens(empty, "text", "doc_id", model, cache).count() == 0
    for _ in range(2):
        found = tokencount.count_tokens(docs, "text", "doc_id", model, cache).collect()
        assert {(r["doc_id"], r["n_tokens"]) for r in found} == {(i, len(coder.encode(t or ""))) for i, t, *_ in rows}
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, *_ in rows})


def test_archives_return_what_was_written(spark):
    long = "<p>é\r\n\r\n</p>" * 200
    pages = [(1, "http://a/ b", long), (5, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (6, "http://e", None)]
    folder = staging.new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame(pages, "id int, url string, html string"), "id", "url", "html", folder)
    index = warc.index_archives(spark, folder)
    found = {r["id"]: r for r in warc.read_records(index).collect()}
    assert {i: r["payload"] and r["payload"].decode() for i, r in found.items()} == {
        "1": None, "5": long, "3": "short", "4": "short", "6": b""
    }
    assert found["1"]["refers_to"] == "5" and found["1"]["payload_bytes"] == len(long.encode())
    assert [r["id"] for r in warc.read_records(index.where("url = 'http://c'")).collect()] == ["3"]


def test_toxic_passages_and_quality_are_learned(spark, docs, empty):
    # Insults and labels are made up for the test.
    made = []
    for i in range(120):
        w = words(i, 80)
        made.append((i, " ".join(w[:40] + (["idiot", "scum"] if i % 4 == 0 else []) + w[40:]), int(i % 4 == 0)))
    labelled = spark.createDataFrame(made, "id int, text string, toxic int")
    model = toxicity.train_toxicity_model(labelled, "text", "toxic")
    found = toxicity.score_toxicity(labelled, "text", "id", model).collect()
    scores = {r["id"]: r["score"] for r in found}
    assert {r["id"]: [(p["first"], p["last"]) for p in r["passages"]] for r in found} == {i: [(40, 41)] * label for i, _, label in made}
    assert all((scores[i] >= 0.7) == (label == 1) for i, _, label in made)
    assert toxicity.score_toxicity(docs, "text", "doc_id", model).count() == docs.count()
    blank = toxicity.train_toxicity_model(labelled.limit(0), "text", "toxic")
    assert toxicity.score_toxicity(empty, "text", "doc_id", blank).count() == 0
    junk = spark.createDataFrame([(i, "# | " * 30 if i % 3 else " ".join(words(i, 80)), int(i % 3 == 0)) for i in range(90)], "id int, text string, good int")
    weights = sites.train_text_classifier(junk, "text", "good")
    judged = sites.score_quality(docs, "text", "source", "size", "doc_id", weights).collect()
    assert len(judged) == docs.count() and all(0 <= r["score"] <= 1 for r in judged)
    assert sites.score_quality(empty, "text", "source", "size", "doc_id", weights).count() == 0


def test_maximal_segments():
    assert toxicity.maximal_segments([0, 1, 100], [2.0, 1.0, 3.0]) == [(0, 1, 3.0), (100, 100, pytest.approx(3.0))]
    assert toxicity.maximal_segments([], []) == []
