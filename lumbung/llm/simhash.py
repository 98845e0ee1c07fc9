"""Near-duplicate documents by SimHash, searched through the anchors of a covering code.

A fingerprint's 64 bits are three blocks of 23, 23 and 18 bits.  The binary
Golay code covers all 23-bit words within distance 3: each word has exactly one
home anchor, the codeword within that radius.  If two fingerprints differ in at
most 4 bits, then in some two of the three blocks they differ in at most 2 bits
together.  So one fingerprint's pair of home anchors lies within radius 3 plus
those 2 bits of the other's blocks.  Every fingerprint is therefore sent to all
anchor pairs in that reach, and fingerprints are compared only at an anchor
pair that is home to one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumbung.llm.components import connected_components
from lumbung.llm.staging import unused_name, written

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# The Golay code's generator polynomial, its word length and its covering radius.
GENERATOR, LENGTH, RADIUS = 0xC75, 23, 3
BLOCKS = ((0, 23), (23, 23), (46, 18))
PART_BYTES = 1 << 20
PAIRS_AT_ONCE = 1 << 21
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACES = b" \t\n\x0b\x0c\r"


def _word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size; a part ends at white space."""
    at = 0
    while at < len(text):
        end = at + PART_BYTES
        while end < len(text) and text[end] not in _SPACES:
            end += 1
        yield text[at:end].split()
        at = end


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text; zero if it has no word."""
    ones, total, tail = np.zeros(64, np.int64), 0, []
    for words in _word_parts((text or "").encode("utf-8", "replace").translate(_LOWER)):
        words = tail + words
        tail = words[max(0, len(words) - shingle_words + 1) :]
        if len(words) < shingle_words:
            continue
        joined = b" ".join(words)
        starts = np.cumsum([0, *[len(w) + 1 for w in words]])
        spans = zip(starts[: -shingle_words].tolist(), (starts[shingle_words:] - 1).tolist())
        values = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += _bit_sums(values)
        total += len(values)
    if not total and tail:
        ones, total = _bit_sums(np.array([xxhash.xxh64_intdigest(b" ".join(tail), SEED)], np.uint64)), 1
    return sum(1 << i for i in np.flatnonzero(2 * ones > total).tolist())


def _bit_sums(values: np.ndarray) -> np.ndarray:
    """How many of the values have each bit set, lowest bit first."""
    out = np.zeros(64, np.int64)
    for at in range(0, len(values), 1 << 14):
        bits = np.unpackbits(values[at : at + (1 << 14)].astype("<u8").view(np.uint8), bitorder="little")
        out += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return out


@lru_cache(maxsize=1)
def _syndromes() -> np.ndarray:
    """For every 23-bit word, its remainder under the generator polynomial."""
    table = np.zeros(1, np.uint16)
    for bit in range(LENGTH):
        rest = 1 << bit
        for high in range(LENGTH - 1, 10, -1):
            if rest >> high & 1:
                rest ^= GENERATOR << (high - 11)
        table = np.concatenate([table, table ^ np.uint16(rest)])
    return table


@lru_cache(maxsize=None)
def _patterns(extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Differences between a word and its anchors at distance 3 + ``extra`` (up to 3 for 0), by syndrome."""
    weights = range(RADIUS + 1) if extra == 0 else [RADIUS + extra]
    found = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(LENGTH), w)], np.int64)
    syndrome = _syndromes()[found]
    order = np.argsort(syndrome, kind="stable")
    return found[order], np.searchsorted(syndrome[order], np.arange(2049))


def _anchors(words: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the word and codeword, for all anchors at the given distance beyond the covering radius."""
    patterns, first = _patterns(extra)
    syndrome = _syndromes()[words].astype(np.int64)
    counts = first[syndrome + 1] - first[syndrome]
    owner = np.repeat(np.arange(len(words)), counts)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, words[owner] ^ patterns[first[syndrome][owner] + within]


def _replicas(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    reach = 2 * max_bits // 3  # the two closest of three blocks differ in at most this many bits together
    levels = [(a, b) for a, b in permutations([*range(reach + 1)] * 2, 2) if a + b <= reach]
    for batch in batches:
        every = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(every), 4096):
            prints = every[at : at + 4096]
            blocks = [((prints >> np.uint64(s)) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in BLOCKS]
            for pair, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2)):
                for a, b in sorted(set(levels)):
                    owner, left = _anchors(blocks[i], a)
                    again, right = _anchors(blocks[j][owner], b)
                    key = (pair << 46) | (left[again] << 23) | right
                    home = np.full(len(key), a + b == 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key), pa.array(prints[owner[again]].view(np.int64)), pa.array(home)], ["anchor", "print", "home"]
                    )


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as (a, b), at most one per node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, label = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b, label[a], label[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[moved], nodes[label[moved]]
        label = new


def _links(keys: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Compare each fingerprint at its home anchor with all that were sent there."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    group = np.repeat(np.arange(len(starts)), sizes)
    at_home = np.flatnonzero(home & (sizes[group] > 1))
    work = np.cumsum(sizes[group[at_home]])
    first = 0
    while first < len(at_home):
        done = work[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(work, done + PAIRS_AT_ONCE, side="right")))
        mine = at_home[first:last]
        n = sizes[group[mine]]
        left = np.repeat(mine, n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[group[mine]], n)
        near = (np.bitwise_count((prints[left] ^ prints[right]).view(np.uint64)) <= max_bits) & (left != right)
        if near.any():
            a, b = _forest(prints[left[near]], prints[right[near]])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        first = last


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if cut:  # the last anchor may go on in the next batch
            yield from _links(*[h[:cut] for h in held], max_bits)
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield from _links(*held, max_bits)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints differing in at most ``max_bits`` (0 to 4) bits.

    ``prints`` has one bigint column.  Inside an anchor only a spanning forest
    of the links is returned, so a dense group gives a row per member and not
    one per pair; reachability is that of all links.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    sent = prints.mapInArrow(lambda b: _replicas(b, max_bits), "anchor bigint, print bigint, home boolean")
    met = sent.repartition("anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(lambda b: _compare(b, max_bits), "a bigint, b bigint")


def simhash_groups(
    docs: DataFrame, text_col: str, id_col: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``print`` (bigint) and ``component_id`` of each row.

    ``component_id`` is the smallest id that the row reaches over links of at
    most ``max_bits`` differing bits.  NULL, empty and wordless texts have
    fingerprint zero and are linked like any other.  Repeated rows are each
    returned.  A NULL id never names a component with another id in it.
    """
    thin = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    kind = thin.schema["id"].dataType.simpleString()
    marked = written(thin.mapInArrow(marks, f"id {kind}, print bigint"), "fingerprints")
    distinct = written(marked.groupBy("print").agg(F.min("id").alias("least")), "distinct-fingerprints")
    # Few bytes per fingerprint become many per replica, so they are spread over all tasks first.
    spread = distinct.select("print").repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    roots = connected_components(near_fingerprints(spread, max_bits), "a", "b")
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("print", "component_id")
    return marked.join(named, "print").select(F.col("id").alias(id_col), "print", "component_id")


def keep_one_per_group(
    docs: DataFrame, text_col: str, id_col: str, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, all columns unchanged.

    The row with the smallest id stays; one without an id only if no row of its
    group has any.  Of rows that repeat an id in a group, one stays.
    """
    place = F.struct(F.col(id_col).isNull().alias("blank"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("at"))
    # Written, because the numbers of the rows may differ when they are computed again.
    row, copy = unused_name(docs, "_row"), unused_name(docs, "_copy")
    rows = written(docs.withColumn(row, place), "numbered-rows")
    groups = simhash_groups(rows, text_col, row, shingle_words, max_bits)
    gone = groups.where(F.col(row) != F.col("component_id")).select(F.col(f"{row}.at").alias(copy))
    return rows.join(gone, F.col(f"{row}.at") == F.col(copy), "left_anti").drop(row)


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash of every document in hexadecimal digits and its group of near-duplicates."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = simhash_groups(docs, "text", "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
