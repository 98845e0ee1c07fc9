"""Words and word windows of whole Arrow text columns, computed with numpy.

A column's UTF-8 bytes are split into words at once, without a Python object
per word, and every word or window of words gets a 64-bit digest.  Equal words
always get equal digests; different ones collide with probability about 2^-64
per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Rows are handled in pieces of about this many bytes, so that memory follows the piece and not the batch.
PIECE_BYTES = 1 << 21
# Words longer than this are digested one by one.
LONG_WORD = 1 << 10

_SPAN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def byte_table(text: str) -> np.ndarray:
    """A lookup table over byte values that is true for the bytes of ``text``."""
    table = np.zeros(256, dtype=bool)
    table[list(text.encode("latin-1"))] = True
    return table


WHITESPACE = byte_table(" \t\n\v\f\r")
NEWLINE = 10
# Words between these bytes are runs of ASCII letters, digits and all characters beyond ASCII.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Lower case for A to Z, every other byte unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows holding up to ``limit`` bytes each (a longer row stands alone)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the index of its first word (one more entry than rows)."""
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: int, name: str) -> np.ndarray:
    if name not in _tables:
        table = np.full(_SPAN + 1, base, dtype=np.uint64)
        table[0] = 1
        _tables[name] = np.multiply.accumulate(table)
    return _tables[name]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each word's bytes: differences of prefix sums of byte times power."""
    out = np.empty(len(starts), np.uint64)
    powers, inverse = _powers(_BASE, "powers"), _powers(pow(_BASE, -1, 1 << 64), "inverse")
    first = 0
    while first < len(starts):
        last = int(np.searchsorted(starts, starts[first] + _SPAN - LONG_WORD, side="right"))
        begin, stop = starts[first], min(ends[last - 1], starts[first] + _SPAN)
        prefix = np.zeros(stop - begin + 1, np.uint64)
        np.cumsum((data[begin:stop].astype(np.uint64) + np.uint64(1)) * powers[: stop - begin], out=prefix[1:])
        a, b = starts[first:last] - begin, np.minimum(ends[first:last], stop) - begin
        out[first:last] = mix((prefix[b] - prefix[a]) * inverse[a])
        first = last
    for i in np.flatnonzero(ends - starts > LONG_WORD):
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out


def window_digests(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all windows of ``size`` consecutive words of each group, and each window's group.

    ``bounds`` holds each group's first word (one more entry than groups).  A
    group with fewer words, but not none, is one window.  Windows come in order.
    """
    lengths = np.diff(bounds)
    group = np.repeat(np.arange(len(lengths)), lengths)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words) - size + 1
    if n > 0:
        total = np.zeros(n, np.uint64)
        for j in range(size):
            total += words[j : j + n] * factors[j]
        at = np.flatnonzero(group[:n] == group[size - 1 :])
        values = total[at]
    else:
        at, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        begin, extra = bounds[short], np.zeros(len(short), np.uint64)
        for j in range(size - 1):
            has = lengths[short] > j
            extra[has] += words[begin[has] + j] * factors[j]
        extra += lengths[short].astype(np.uint64)  # keeps "a b" apart from a longer window's start
        at, values = np.concatenate([at, begin]), np.concatenate([values, extra])
        order = np.argsort(at, kind="stable")
        at, values = at[order], values[order]
    return mix(values), group[at]


def lower_words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Alphanumeric words of a column in lower case, by piece.

    Gives the piece's first row and its bytes, the start and end of each word,
    the first word of each row (one more entry than rows) and the word digests.
    """
    data, offsets = utf8(column)
    for first, last in pieces(offsets):
        part = LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, bounds = word_spans(part, offsets[first : last + 1] - offsets[first], NOT_ALPHANUMERIC)
        yield first, part, starts, ends, bounds, word_digests(part, starts, ends)


def pack(values: np.ndarray) -> bytes:
    """An array compressed byte by byte: all first bytes, then all second bytes and so on."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
