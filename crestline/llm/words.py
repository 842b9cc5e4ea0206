"""Splits whole Arrow batches of text into words and hashes the words, without a loop per word.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Hashes depend only on the word's bytes, so they agree between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_SEGMENT = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_M64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    steps = np.full(size, _BASE & _M64, dtype=np.uint64)
    back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(19, (size - 1).bit_length()))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive 64-bit values."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    power, inverse = _power_tables(len(values))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[: len(values)])])
    return mix((sums[length:] - sums[:-length]) * inverse[: len(values) - length + 1] + np.uint64(length))


@dataclass
class Words:
    """Words of some texts: word w of text r is at first[r] <= w < first[r + 1]."""

    first: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and each text's offset into them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    body = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Words of every text, in order; fold_case hashes A-Z as a-z."""
    body, offsets = text_bytes(texts)
    codes = _byte_codes(fold_case)
    gap = np.concatenate([SPACE[body], [True]])
    edge = np.zeros(len(body) + 1, dtype=bool)
    edge[offsets] = True
    starts, hashes, at = [], [], 0
    while at < len(body):
        # A segment ends where no word goes on: at white space or at the end of a text.
        end = min(at + _SEGMENT, len(body))
        while end < len(body) and not (gap[end] or edge[end]):
            ahead = np.flatnonzero(gap[end : end + _SEGMENT] | edge[end : end + _SEGMENT])
            end += int(ahead[0]) if len(ahead) else min(_SEGMENT, len(body) - end)
        own, cut = gap[at:end], edge[at:end]
        begins = ~own
        begins[1:] &= own[:-1] | cut[1:]
        begin = np.flatnonzero(begins)
        if len(begin):
            ends = ~own
            ends[:-1] &= own[1:] | cut[1:]
            stop = np.flatnonzero(ends) + 1
            power, inverse = _power_tables(end - at)
            sums = np.cumsum(codes[body[at:end]] * power[: end - at])
            before = np.where(begin > 0, sums[begin - 1], np.uint64(0))
            hashes.append(mix((sums[stop - 1] - before) * inverse[begin] + (stop - begin).astype(np.uint64)))
            starts.append(begin + at)
        at = end
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(np.searchsorted(start, offsets), np.concatenate(hashes) if hashes else np.zeros(0, np.uint64))


def row_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of at most max_bytes of text each (a longer text comes alone)."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
