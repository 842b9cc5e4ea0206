"""Finds stretches of text that repeat the same words over and over, as stuck generators and menus do.

Uses a dictionary of basic factors: every stretch of 1, 2, 4, ... words gets a name, so that equal stretches
of one text share it. Where a stretch of L words occurs again d words later, with L/2 < d <= L, and not
before, d is a period there; neighbouring places with the same d make up one run. Each run of three
periods and more is found whole at exactly one L.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crestline.llm.frames import add_columns
from crestline.llm.words import column, mix, row_slices, split_words

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(docs: DataFrame, text: str = "text", least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """docs with their runs: stretches of words with smallest period p, as long as they go.

    Runs have least_length words and least_repeats periods (3 or more) at least. Added are n_words, runs (an array
    of start, length and period in words, by start, then period) and collapsed: the words, joined by one
    space, without those that lie in a run behind its first period. Null and empty texts have no words and no
    runs, and collapsed is empty, never null. Whole texts are searched, each by itself. Columns of docs named
    like an added one are replaced. Words are told apart by 64-bit hashes.
    """
    if least_repeats < 3:
        raise ValueError("runs of fewer than 3 periods can't be found this way")
    work = partial(_searched, least_length=least_length, least_repeats=least_repeats)
    return add_columns(docs, text, work, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _searched(batches: Iterator[pa.RecordBatch], least_length: int, least_repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        texts = column(batch, "text")
        words = split_words(texts)
        sizes = np.diff(words.first)
        # Stretches match only within one text.
        names = mix(words.hashes ^ mix(np.repeat(np.arange(1, len(sizes) + 1, dtype=np.uint64), sizes)))
        start, length, period = word_runs(names, least_length, least_repeats)
        depth = np.zeros(len(names) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        kept = np.cumsum(depth)[:-1] == 0
        firsts = np.searchsorted(start, words.first)
        runs = pa.StructArray.from_arrays([pa.array(start - np.repeat(words.first[:-1], np.diff(firsts))), pa.array(length), pa.array(period)], fields=list(RUN))
        collapsed = []
        for row, raw in enumerate(texts):
            own = (raw.as_py() or "").encode().split()
            if firsts[row] < firsts[row + 1]:
                own = [own[i] for i in np.flatnonzero(kept[words.first[row] : words.first[row + 1]])]
            collapsed.append(b" ".join(own))
        yield pa.record_batch({
            "row": column(batch, "row"), "n_words": pa.array(sizes), "runs": pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), runs),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})


def word_runs(names: np.ndarray, least_length: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of equal names, by start, then period."""
    at, size, found = np.arange(len(names)), 1, []
    while len(at) > 1:
        order = np.argsort(names, kind="stable")
        equal = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        here, after = order[equal], order[equal + 1]
        distance = np.zeros(len(at), np.int64)
        distance[here] = at[after] - at[here]
        near = np.flatnonzero((2 * distance > size) & (distance <= size))
        if len(near):
            place, step = at[near], distance[near]
            breaks = np.flatnonzero((np.diff(place) != 1) | (np.diff(step) != 0)) + 1
            first, last = np.append(0, breaks), np.append(breaks, len(near)) - 1
            found.append(np.stack([place[first], place[last] - place[first] + size + step[first], step[first]]))
        # A stretch twice as long can only occur again where both of its halves do.
        again = np.zeros(len(at), bool)
        again[here] = again[after] = True
        at, names = at[again], names[again]
        other = np.searchsorted(at, at + size)
        both = other < len(at)
        both[both] = at[other[both]] == at[both] + size
        names = mix(names[both] * np.uint64(3) + mix(names[other[both]] + np.uint64(size)))
        at, size = at[both], 2 * size
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    long = length >= np.maximum(least_length, least_repeats * period)
    order = np.lexsort((period[long], start[long]))
    return start[long][order], length[long][order], period[long][order]
