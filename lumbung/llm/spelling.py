"""Spelling variants: frequent words and the rarer words one typing error away from them.

All words form a trie whose nodes are rows of a distributed table.  Every word
walks the trie level by level as (word, position, node, edits) states, each
level being one join of the states with the table; a state that ends on another
word with one edit is a pair of near words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.llm.staging import written
from lumbung.llm.tokens import LOWER

LETTERS = "A-Za-z\u00c0-\u00ff"
# Distinct words that a task counts before it hands them on.
HELD_WORDS = 500_000
# Longer words are compared by halves, because each of their letters would cost a level of the trie.
MAX_WALK = 32
# Ends every word in the trie; no letter.
END = "$"


def count_words(docs: DataFrame, text_col: str, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` (its occurrences) of the longer words of all texts.

    Words are maximal runs of Latin letters, A to Z in lower case, of at least
    ``min_length`` letters and ``min_count`` occurrences.  NULL texts have none.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")
    lower = bytes(LOWER)

    def as_batch(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall((text.as_py() or "").encode().translate(lower).decode()))
                if len(counts) > HELD_WORDS:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _directed(word: Column, backward: Column) -> Column:
    return F.concat(F.when(backward, F.reverse(word)).otherwise(word), F.lit(END))


def _node(backward: Column, prefix: Column) -> Column:
    return F.xxhash64(backward, prefix)


def _bit(value: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(64)))


def _trie(words: DataFrame, first_depth: int) -> DataFrame:
    """Edges from ``node``, one for each letter that follows it in some word.

    An edge holds its letter, the child node, the only word below the child (if
    it is one), and bit sets of what lies below it: the next letter, the one
    after that and the word lengths.  The table holds the words read forwards
    and backwards, and only nodes of at least ``first_depth`` letters that
    several words share.  Nodes are digests of their letters: a collision adds
    useless edges, and all pairs are verified.  ``words`` has a number ``id`` for
    each word, because Spark aggregates numbers without sorting.
    """
    both = words.select("id", "word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward"))
    text = both.select("id", "word", "backward", _directed(F.col("word"), F.col("backward")).alias("s"))
    steps = text.select("id", "word", "backward", "s", F.explode(F.sequence(F.lit(first_depth), F.length("s") - 1)).alias("d"))
    parts = steps.select(
        _node(F.col("backward"), F.substring("s", F.lit(1), F.col("d"))).alias("node"),
        F.ascii(F.substring("s", F.col("d") + 1, F.lit(1))).alias("letter"),
        _node(F.col("backward"), F.substring("s", F.lit(1), F.col("d") + 1)).alias("child"),
        _bit(F.ascii(F.substring("s", F.col("d") + 2, F.lit(1)))).alias("second"),
        _bit(F.ascii(F.substring("s", F.col("d") + 3, F.lit(1)))).alias("third"),
        _bit(F.length("word")).alias("size"),
        "id",
    )
    children = parts.groupBy("node", "letter", "child").agg(
        F.min("id").alias("least"), F.max("id").alias("most"), *(F.bit_or(c).alias(c) for c in ("second", "third", "size"))
    )
    edges = F.collect_list(F.struct("letter", "child", "least", "most", "second", "third", "size")).alias("edges")
    nodes = children.groupBy("node").agg(edges, F.min("least").alias("first"), F.max("most").alias("last"))
    shared = nodes.where("first <> last").select("node", F.inline("edges"))
    only = shared.withColumn("id", F.when(F.col("least") == F.col("most"), F.col("least"))).drop("least", "most")
    return only.join(words.select("id", F.col("word").alias("only")), "id", "left").drop("id")


def _walk(states: DataFrame, trie: DataFrame) -> DataFrame:
    """All states one level further down, and in ``near`` the words one edit away that they end on."""
    s = _directed(F.col("word"), F.col("backward"))

    def letter(ahead: int) -> Column:
        return F.ascii(F.substring("s", F.col("position") + 1 + ahead, F.lit(1)))

    met = states.withColumn("s", s).join(trie, "node")
    same, fresh, alone = F.col("letter") == letter(0), F.col("edits") == 0, F.col("only").isNotNull()
    met = met.where(same | fresh)

    def has(bits: str, value: Column) -> Column:
        return F.col(bits).bitwiseAND(_bit(value)) != 0

    def move(step: int, longer: int | None) -> Column:
        """The state after ``step`` letters of the word, or NULL if no word below the child can match the rest."""
        fits = has("second", letter(step)) & has("third", letter(step + 1))
        if longer is not None:
            fits &= has("size", F.length("word") + longer)
        edits = F.col("edits") if longer is None else F.lit(1)
        return F.when(fits, F.struct((F.col("position") + step).alias("position"), edits.alias("edits")))

    # Of equal letters in a row the last counts as the inserted or deleted one, so no edit starts on a match.
    unedited = F.array(F.struct((F.col("position") + 1).alias("position"), F.col("edits")))
    replaced, inserted, deleted = move(1, 0), move(0, 1), F.when(letter(1) == F.col("letter"), move(2, -1))
    moves = (
        F.when(alone, F.when(F.levenshtein("word", "only", 1) == 1, unedited))
        .when(same, F.when(fresh, unedited).otherwise(F.array(move(1, None))))
        .otherwise(F.array(replaced, inserted, deleted))
    )
    moved = met.select("word", "backward", F.col("child").alias("node"), F.col("only").alias("near"), F.explode(moves).alias("to"))
    return moved.where("to IS NOT NULL").select("word", "backward", "node", "to.position", "to.edits", "near")


def _near_by_halves(words: DataFrame) -> DataFrame:
    """Near words found through their halves: one edit leaves the first or the last part of a word as it is."""

    def half(length: Column) -> Column:
        return F.floor(length / 2).cast("int")

    def key(word: str, tail: Column, k: Column) -> Column:
        text = F.when(tail, F.reverse(word)).otherwise(F.col(word))
        return F.xxhash64(tail, k, F.substring(text, F.lit(1), k)).alias("key")

    tails = F.explode(F.array(F.lit(False), F.lit(True))).alias("tail")
    size = F.length("word")
    asked = words.select("word", tails).withColumn("k", F.when(F.col("tail"), size - half(size)).otherwise(half(size)))
    # The word that asks may be a letter longer or shorter than the near one, and so may its half.
    sizes = F.array(half(size - 1), half(size), half(size + 1), half(size + 1) + 1)
    offered = words.select("word", tails, F.explode(F.array_distinct(sizes)).alias("k")).withColumnRenamed("word", "near")
    pairs = asked.select("word", key("word", F.col("tail"), F.col("k"))).join(offered.select("near", key("near", F.col("tail"), F.col("k"))), "key")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def near_words(words: DataFrame, max_walk: int = MAX_WALK) -> DataFrame:
    """All pairs (``word``, ``near``) that differ by one inserted, deleted or replaced letter, in both orders.

    ``words`` holds distinct words.  An edit in the second half of a word leaves
    its first half as it is, so the walk starts at the node of that half; edits
    in the first half are found by walking the reversed words.  Words of one
    letter have no near words here.
    """
    walked = words.where(F.length("word").between(2, max_walk)).select(F.monotonically_increasing_id().alias("id"), "word")
    walked = written(walked, "spelling-walked")
    trie = written(_trie(walked, _first_depth(walked)), "spelling-trie")
    size = F.length("word")
    start = F.when(F.col("backward"), F.ceil(size / 2)).otherwise(F.floor(size / 2)).cast("int")
    begun = walked.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).withColumn("position", start)
    letters = F.substring(_directed(F.col("word"), F.col("backward")), F.lit(1), F.col("position"))
    states = begun.select("word", "backward", _node(F.col("backward"), letters).alias("node"), "position", F.lit(0).alias("edits"))
    found = _near_by_halves(words.where(size >= max_walk).select("word"))
    while True:
        level = written(_walk(states, trie), "spelling-states")
        found = found.union(level.where("near IS NOT NULL").select("word", "near"))
        states = level.where("near IS NULL").select("word", "backward", "node", "position", "edits")
        if states.isEmpty():
            return found.distinct()


def _first_depth(words: DataFrame) -> int:
    """Letters of the shallowest node at which a walk starts."""
    shortest = words.agg(F.min(F.length("word"))).first()[0]
    return max((shortest or 2) // 2, 1)


def spelling_groups(words: DataFrame, dominance: int = 10) -> DataFrame:
    """Each word with the commoner word that it is probably a misspelling of.

    ``words`` holds distinct ``word`` and their counts ``n``.  Returns ``word``,
    ``form`` (its commonest near word, the first in code-point order among
    equals, if that is at least ``dominance`` times as common; else NULL),
    ``root`` (the end of the chain of forms; the word itself if it has none),
    ``n``, ``n_near`` (near words) and ``form_n``.  An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "spelling-words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best")
    nearest = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.order") >= F.col("n") * dominance
    found = words.join(nearest, "word", "left").select(
        "word",
        F.when(common, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    )
    found = written(found, "spelling-forms")
    # Every form is more common than its word, so chains end; each step doubles the distance followed.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = written(joined, "spelling-roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
