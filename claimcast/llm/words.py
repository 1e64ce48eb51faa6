"""Words, shingles and hashes of whole Arrow text columns, without a Python object per word.

The text column of an Arrow batch is one run of UTF-8 bytes plus row offsets. The functions here find words in those
bytes and hash them with numpy, block by block, so a task holds a few megabytes of working arrays however long its
texts are. Words are runs of bytes other than the ASCII separators (space, tab, line breaks, vertical tab, form feed),
which is the same as runs of characters, since UTF-8 never uses those bytes inside other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 20
#: Spans up to this length are hashed as polynomials. Those collide on some regular patterns of several hundred bytes.
POLYNOMIAL_BYTES = 64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range (the splitmix64 finaliser)."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
FOLDED_BYTES = _FOLDED

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) <= n:
        size = 1 << int(n + 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


@dataclass
class Block:
    """Some rows of a text column: rows ``low`` up to ``high``, whose bytes are ``data[rows[i]:rows[i + 1]]``."""

    low: int
    high: int
    data: np.ndarray
    rows: np.ndarray


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them (one more entry than rows). A null text counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind, column.offset + len(column) + 1)[column.offset :].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column in blocks of about ``max_bytes`` (one row at least). A null text counts as empty."""
    data, offsets = string_bytes(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield Block(low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def word_spans(
    data: np.ndarray, rows: np.ndarray, separators: np.ndarray = _SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each row's first word (one more entry than rows)."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    at = rows[:-1][rows[:-1] < len(data)]
    begins[at] = inside[at]
    at = rows[1:][rows[1:] > 0] - 1
    ends[at] = inside[at]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, rows)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand. ``fold_case`` reads
    A-Z as a-z."""
    _grow_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _inverses[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > POLYNOMIAL_BYTES).tolist():
        span = data[starts[i] : ends[i]].tobytes()
        hashes[i] = xxhash.xxh3_64_intdigest(span.lower() if fold_case else span)
    return hashes


def word_hashes(block: Block, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a block, and the index of each row's first word."""
    starts, ends, first = word_spans(block.data, block.rows)
    return span_hashes(block.data, starts, ends, fold_case), first


def _joined(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words."""
    n = len(words) - width + 1
    total = np.full(max(n, 0), width, np.uint64)
    if n > 0:
        for i in range(width):
            total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + n]
    return mix(total)


def grams(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word index of each run of ``width`` words that lies within one row."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :]) if len(row) >= width else np.zeros(0, np.int64)
    return _joined(words, width)[at], at


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All shingles of ``width`` words of each row, in text order, and the offset of each row's first one. A row with
    fewer words has its whole word sequence as its one shingle; a row without words has none."""
    counts = np.diff(first)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(offsets[-1], np.uint64)
    out[np.repeat(counts >= width, sizes)] = grams(words, first, width)[0]
    for r in np.flatnonzero((counts > 0) & (counts < width)):
        out[offsets[r]] = _joined(words[first[r] : first[r + 1]], int(counts[r]))[0]
    return out, offsets


def distinct_sorted(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and the new row offsets."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][offsets[:-1] < len(values)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[offsets]
