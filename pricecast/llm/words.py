"""Hashes of the words of Arrow text columns, computed on whole byte buffers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 19


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP = _powers(_BASE, _SLICE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SLICE)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offset in them; a null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most_bytes`` of text; one longer row stands alone."""
    for batch in batches:
        offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))[1]
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # workers live on for other tasks


def large_batches(batches: Iterable[pa.RecordBatch], text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join and cut batches into as few as ``most_bytes`` of text in each allow; one longer row stands alone."""
    held, size = [], 0
    for batch in small_batches(batches, text, most_bytes):
        own = int(text_bytes(batch.column(batch.schema.get_field_index(text)))[1][-1])
        if held and size + own > most_bytes:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += own
    if held:
        yield pa.concat_batches(held)


class Words(NamedTuple):
    """Words of a text column: their hashes and byte ranges, and the index of each row's first word.

    ``firsts`` has one entry more than the column has rows.  ``starts`` and
    ``ends`` count from the first byte of the first row.
    """

    hashes: np.ndarray
    firsts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def words_of(column: pa.Array, separators: bytes) -> Words:
    """Find and hash the words of a text column, A-Z as a-z; they are runs of bytes that are not ``separators``."""
    data, offsets = text_bytes(column)
    lowered = np.arange(256, dtype=np.uint8)
    lowered[65:91] += 32
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    data = lowered[data]
    inside = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    opens[rows] = inside[rows]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    rows = rows[rows > 0]
    closes[rows - 1] = inside[rows - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        origin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, origin + _SLICE, "right")))
        if ends[done] - origin > _SLICE:  # one very long word: fold its parts
            hashes[done] = _long_word(data[origin:ends[done]])
        else:
            sums = np.zeros(ends[upto - 1] - origin + 1, np.uint64)
            np.cumsum((data[origin:ends[upto - 1]] + np.uint64(1)) * _UP[:len(sums) - 1], out=sums[1:])
            hashes[done:upto] = (sums[ends[done:upto] - origin] - sums[starts[done:upto] - origin]) * _DOWN[starts[done:upto] - origin]
        done = upto
    return Words(scrambled(hashes), np.searchsorted(starts, offsets), starts, ends)


def _long_word(data: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(data), _SLICE):
        part = data[at:at + _SLICE]
        total = (total * 31 + int(((part + np.uint64(1)) * _UP[:len(part)]).sum())) % (1 << 64)
    return np.uint64(total)
