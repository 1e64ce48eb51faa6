"""Fast exact tokenisation of whole text columns with a byte-level BPE vocabulary.

The split pattern of byte-level BPE vocabularies always starts a new piece at a single space between two characters
that are not white space, and at a punctuation mark after a letter. Cutting texts there changes no token, and the parts
repeat: a worker encodes each distinct part once with the tokenizers library, remembers its ids, and copies them to
every place where the part stands. Parts are found by hash and confirmed by their bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimcast.llm.words import Block, span_hashes, string_bytes, text_blocks

CACHE_PARTS = 2_000_000
CACHE_BYTES = 32 << 20
ENCODE_BYTES = 1 << 20
ENCODE_PARTS = 10_000

#: Last bytes that a white-space character outside ASCII can have.
_ENDS_SPACE = np.zeros(256, bool)
_ENDS_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
#: First bytes that a white-space character can have: ASCII ones, then those of longer characters.
_STARTS_SPACE = np.zeros(256, bool)
_STARTS_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def _cuts(data: np.ndarray) -> np.ndarray:
    """Offsets where a new piece surely starts: single spaces, and punctuation marks after ASCII letters."""
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 1) & (at < len(data) - 1)]
    last, before = data[at - 1], data[at - 2]
    spaced = np.where(last < 0x80, _STARTS_SPACE[last], _ENDS_SPACE[last] & (before != 0xC3))
    marks = np.flatnonzero(_MARK[data[1:]] & _LETTER[data[:-1]]) + 1
    return np.concatenate([at[~spaced & ~_STARTS_SPACE[data[at + 1]]], marks])


class Encoder:
    """Ids of texts by one vocabulary file, the same as the library's own for each whole text. The library turns the string
    of a special token into that token; with ``plain_specials`` it counts as ordinary text, so that no text can forge a
    control token."""

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_specials
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values() if t.content.strip()]
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.parts, self.begin, self.size = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """The cuts that touch no added token, since the library finds those before it splits the text."""
        cuts, raw, touched = _cuts(data), data.tobytes(), []
        for token in self.added:
            at = -1
            while (at := raw.find(token, at + 1)) >= 0:
                touched.append(np.arange(at, at + len(token) + 1))
        return np.setdiff1d(cuts, np.concatenate(touched)) if touched else cuts

    def _learn(self, parts: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Encode new parts, and return the slots that they get."""
        sizes, flat = [], []
        for at in range(0, len(parts), ENCODE_PARTS):  # the library's results take far more room than the ids in them
            found = [
                e.ids for e in self.tokenizer.encode_batch_fast(
                    parts[at : at + ENCODE_PARTS].to_pylist(), add_special_tokens=False
                )
            ]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            flat.append(np.fromiter((i for x in found for i in x), np.uint32, int(sizes[-1].sum())))
        size, slots, order = np.concatenate(sizes), len(self.parts) + np.arange(len(parts)), np.argsort(hashes)
        places = np.searchsorted(self.hashes, hashes[order])
        self.hashes, self.slots = np.insert(self.hashes, places, hashes[order]), np.insert(self.slots, places, slots[order])
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])
        self.parts, self.size = pa.concat_arrays([self.parts, parts]), np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, *flat])
        return slots

    def _slots(self, parts: pa.Array) -> np.ndarray:
        """Where the ids of each of some distinct parts are kept."""
        if len(self.parts) > CACHE_PARTS or self.parts.nbytes > CACHE_BYTES:
            self._forget()
        data, offsets = string_bytes(parts)
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        slots, new = np.zeros(len(parts), np.int64), np.ones(len(parts), bool)
        if len(self.parts):
            slots = self.slots[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
            new = pc.not_equal(self.parts.take(slots), parts).to_numpy(zero_copy_only=False)
        if new.any():
            slots[new] = self._learn(parts.filter(new), hashes[new])
        return slots

    def block(self, block: Block, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a block one after the other, each row followed by ``end_id``, and the row offsets."""
        n = len(block.rows) - 1
        begins = np.zeros(len(block.data) + 1, bool)
        begins[self._safe_cuts(block.data)] = begins[block.rows] = True
        bounds = np.flatnonzero(begins).astype(np.int32)
        starts = bounds[:-1]
        parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(block.data)).dictionary_encode()
        at = self._slots(parts.dictionary)[parts.indices.to_numpy()]
        size = self.size[at]
        # where each part's ids go: after all ids before it, and one more place for each text that ended before it
        row = np.searchsorted(block.rows, starts, "right") - 1
        total = np.concatenate([[0], np.cumsum(size)])
        extra = 0 if end_id is None else 1
        offsets = total[np.searchsorted(starts, block.rows)] + extra * np.arange(n + 1)
        out = np.empty(offsets[-1], np.uint32)
        if extra:
            out[offsets[1:] - 1] = end_id
        shift = np.repeat(total[:-1] + extra * row, size)
        within = np.arange(total[-1]) - np.repeat(total[:-1], size)
        out[shift + within] = self.ids[np.repeat(self.begin[at], size) + within]
        return out, offsets

    def rows(self, column: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and ids of each text of a column, null texts as empty ones."""
        for block in text_blocks(column, ENCODE_BYTES):
            ids, offsets = self.block(block, end_id)
            for r in range(block.high - block.low):
                yield block.low + r, ids[offsets[r] : offsets[r + 1]]


@lru_cache(maxsize=1)
def encoder(path: str, plain_specials: bool = False) -> Encoder:
    """This Python worker's encoder for a vocabulary file, kept from task to task."""
    return Encoder(path, plain_specials)
