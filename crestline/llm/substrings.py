"""Removes passages that already occur earlier in the corpus.

A window is `width` consecutive words of one document. Every word covered by a window whose
word sequence also starts earlier (in a document with a smaller id, or further up in the same
one) is removed; windows are judged on the input, not on what is left.

Method: each window is counted under its anchor, the smallest hash of the `gram`-word runs in
it. Equal windows have equal anchors, so an anchor occurs at least as often as any of its
windows. Pass 1 counts anchors in a count-min sketch per partition and merges the sketches; a
merged count is never too low. Pass 2 sends only windows whose anchor is estimated to repeat
through an exact grouping, so no repeated window is lost. Windows are grouped by their anchor, and those of a
frequent anchor (a phrase that many documents hold in differing surroundings) each by their own hash:
equal windows still meet, and no task gets all of them.

The merged sketch is broadcast and has a fixed size: two rows of 2**sketch_bits bits. Beyond
about 2**(sketch_bits - 1) anchors (one per seven words) it lets most windows through; the
exact grouping then does the whole work, still in one linear shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crestline.llm.frames import add_columns, whole_keys
from crestline.llm.words import column, mix, row_slices, run_hashes, split_words

_CELLS = 1 << 20
_FLUSH_WINDOWS = 1 << 19
#: An anchor is frequent if so many sketches hold it, or one sketch holds it so often. Others thus occur less than _FREQUENT**2 times.
_FREQUENT = 24


def _anchored(texts: pa.Array, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Every window of the texts: its text, its first word there, its anchor's hash and place, its own hash."""
    words = split_words(texts)
    windows = run_hashes(words.hashes, width)
    if not len(windows):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64, np.uint64))
    low, at = run_hashes(words.hashes, gram), np.arange(len(words.hashes) - gram + 1)
    reach = 1

    def widen(step: int) -> None:
        nonlocal low, at
        right = low[step:] < low[:-step]
        at = np.where(right, at[step:], at[:-step])
        low = np.where(right, low[step:], low[:-step])

    while reach < width - gram + 1:
        step = min(reach, width - gram + 1 - reach)
        widen(step)
        reach += step
    counts = np.maximum(np.diff(words.first) - width + 1, 0)
    row = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    own = place + words.first[row]
    return row, place, low[own], at[own], windows[own]


def _blocks(at: np.ndarray) -> np.ndarray:
    """Where the anchor moves on: consecutive windows with one anchor make one block."""
    return np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return (anchors & mask).astype(np.int64), ((anchors >> np.uint64(64 - bits)) & mask).astype(np.int64)


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def repeated_cells(docs: DataFrame, text: str, width: int, gram: int, sketch_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The merged sketch as two bit rows: which cells were counted twice or more; and a bit for every eight cells of the first, set if one is frequent."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            anchors = np.concatenate(held) if held else np.zeros(0, np.uint64)
            for level, cells in enumerate(_cells(anchors, sketch_bits)):
                cells = np.sort(cells)
                # Once, more than once and frequent are all that is asked, so a cell is sent three times at most.
                start = np.flatnonzero(np.diff(cells, prepend=-1))
                n = np.diff(np.append(start, len(cells)))
                cells = np.repeat(cells[start], np.where(n >= _FREQUENT, 3, np.minimum(n, 2)))
                part = cells // _CELLS
                cuts = np.flatnonzero(np.diff(part, prepend=-1))
                yield pa.record_batch({
                    "part": pa.array((part[cuts] * 2 + level).astype(np.int32)),
                    "cells": pa.array([x.astype(np.int32).tobytes() for x in np.split(cells % _CELLS, cuts[1:])] if len(cuts) else [], pa.binary()),
                })
            held.clear()

        size = 0
        for batch in row_slices(batches, "text"):
            _, _, low, at, _ = _anchored(column(batch, "text"), width, gram)
            held.append(low[_blocks(at)])
            size += len(held[-1])
            if size > _FLUSH_WINDOWS:
                yield from flush()
                size = 0
        yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, counts = None, np.zeros(_CELLS, np.uint8)

        def done() -> pa.RecordBatch:
            return pa.record_batch({"part": pa.array([part], pa.int32()), "twice": pa.array([np.packbits(counts > 1).tobytes()], pa.binary()),
                                    "frequent": pa.array([np.packbits((counts >= _FREQUENT).reshape(-1, 8).any(axis=1)).tobytes()], pa.binary())})

        for batch in batches:
            for p, cells in zip(column(batch, "part").to_pylist(), column(batch, "cells"), strict=True):
                if p != part:
                    if part is not None:
                        yield done()
                    part, counts = p, np.zeros(_CELLS, np.uint8)
                cells = np.frombuffer(cells.as_buffer(), np.int32)
                again = cells[1:][cells[1:] == cells[:-1]]
                counts[cells] = np.minimum(counts[cells] + 1, _FREQUENT)
                counts[again] = np.maximum(counts[again], 2)
                counts[cells[2:][cells[2:] == cells[:-2]]] = _FREQUENT
        if part is not None:
            yield done()

    merged = (
        docs.select(F.col(text).alias("text")).mapInArrow(sketch, "part int, cells binary")
        .repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, twice binary, frequent binary")
    )
    rows = [np.zeros((1 << sketch_bits) // 8, np.uint8) for _ in range(2)]
    frequent = np.zeros((1 << sketch_bits) // 64, np.uint8)
    for part, twice, often in merged.toLocalIterator():
        start = part // 2 * (_CELLS // 8)
        rows[part % 2][start : start + _CELLS // 8] = np.frombuffer(twice, np.uint8)
        if part % 2 == 0:
            frequent[start // 8 : start // 8 + _CELLS // 64] = np.frombuffer(often, np.uint8)
    return rows[0], rows[1], frequent


def _not_first(anchor: np.ndarray, window: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows have an equal one that starts earlier among these."""
    key = mix(window ^ (anchor * np.uint64(0x9E3779B97F4A7C15)))
    order = np.lexsort((place, doc, key))
    key, doc, place = key[order], doc[order], place[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    head = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    later = np.zeros(len(key), bool)
    later[order] = (doc != doc[head]) | (place != place[head])
    return later


def repeated_blocks(docs: DataFrame, doc_id: str, text: str, width: int, gram: int, sketch_bits: int) -> DataFrame:
    """Runs of windows whose anchor may repeat, with the `part` in which each is compared with its equals."""
    spark = docs.sparkSession
    twice = spark.sparkContext.broadcast(repeated_cells(docs, text, width, gram, sketch_bits))
    kinds = "part long, doc long, text_hash long, place int, mask int, anchor long, open int, windows binary"

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> pa.RecordBatch:
            doc, text_hash, place, anchor, window, block, often = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            later = _not_first(anchor, window, doc, place)
            # Each open window of a frequent anchor makes a row of its own.
            single = often & ~later
            cuts = np.flatnonzero((np.diff(block, prepend=-1) != 0) | single | np.append(False, single[:-1]))
            bit = np.left_shift(1, place - np.repeat(place[cuts], np.diff(np.append(cuts, len(place)))))
            mask, open_ = np.add.reduceat(bit * later, cuts), np.add.reduceat(bit * ~later, cuts)
            ends = np.append(np.cumsum(~later), 0)
            first = np.append(ends[cuts - 1] * (cuts > 0), (~later).sum())
            # Blocks with nothing left to compare are spread evenly, so a passage that many
            # documents share reaches its group once from each task.
            spread = mix(doc[cuts].view(np.uint64) + place[cuts].astype(np.uint64))
            group = np.where(single[cuts], mix(window[cuts]), anchor[cuts])
            part = np.where(open_ > 0, group.view(np.int64), spread.view(np.int64))
            payload = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer((first * 8).astype(np.int32)), pa.py_buffer(window[~later])])
            return pa.record_batch([
                pa.array(part), pa.array(doc[cuts]), pa.array(text_hash[cuts]), pa.array(place[cuts].astype(np.int32)), pa.array(mask.astype(np.int32)),
                pa.array(anchor[cuts].view(np.int64)), pa.array(open_.astype(np.int32)), payload,
            ], names=["part", "doc", "text_hash", "place", "mask", "anchor", "open", "windows"])

        *rows, frequent = twice.value
        size = blocks = 0
        for batch in row_slices(batches, "text"):
            row, place, low, at, window = _anchored(column(batch, "text"), width, gram)
            cuts = _blocks(at)
            repeated = np.ones(len(cuts), bool)
            for bits, cells in zip(rows, _cells(low[cuts], sketch_bits), strict=True):
                repeated &= _marked(bits, cells)
            lengths = np.diff(np.append(cuts, len(at)))
            keep = np.repeat(repeated, lengths)
            if keep.any():
                block = np.repeat(np.arange(len(cuts)), lengths)[keep] + blocks
                doc, text_hash = (column(batch, x).to_numpy() for x in ("doc", "text_hash"))
                often = np.repeat(_marked(frequent, _cells(low[cuts], sketch_bits)[0] >> 3), lengths)[keep]
                held.append((doc[row[keep]], text_hash[row[keep]], place[keep], low[keep], window[keep], block, often))
                blocks += len(cuts)
                size += len(block)
            if size > _FLUSH_WINDOWS:
                yield flush()
                size = 0
        if held:
            yield flush()

    return docs.select(*_keys(doc_id, text), F.col(text).alias("text")).mapInArrow(candidates, kinds)


def earlier_windows(docs: DataFrame, doc_id: str, text: str, width: int = 20, gram: int | None = None, sketch_bits: int = 27) -> DataFrame:
    """Windows that start earlier elsewhere: (doc, text_hash, place, mask).

    Bit i of mask stands for the window at word `place` + i; it has room for width - gram + 1 of up to 31. Rows with a null id count as the
    smallest id; rows with the same id are one document and never repeat each other's places.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "part"):
            doc, text_hash, place, mask, anchor, open_ = (table.column(x).to_numpy() for x in ("doc", "text_hash", "place", "mask", "anchor", "open"))
            window = np.frombuffer(b"".join(table.column("windows").to_pylist()), np.uint64)
            left = np.unpackbits(open_.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
            row, bit = np.nonzero(left)
            if len(row):
                later = _not_first(anchor[row].view(np.uint64), window, doc[row], place[row] + bit)
                mask = mask + np.bincount(row, weights=np.left_shift(1, bit) * later, minlength=len(mask)).astype(np.int64)
            some = mask > 0
            yield pa.record_batch({
                "doc": pa.array(doc[some]), "text_hash": pa.array(text_hash[some]), "place": pa.array(place[some].astype(np.int32)), "mask": pa.array(mask[some].astype(np.int32)),
            })

    blocks = repeated_blocks(docs, doc_id, text, width, gram or max(min(8, width), width - 30), sketch_bits)
    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "doc long, text_hash long, place int, mask int")


def _keys(doc_id: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("text_hash")]


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 20, gram: int | None = None, sketch_bits: int = 27,
    keep_layout: bool = False,
) -> DataFrame:
    """Every document with the words that earlier windows do not cover.

    Returns docs with kept_text, n_words and n_removed (long). kept_text joins the kept words by
    one space; with keep_layout it is the original text less the removed words and the white
    space after them, so a text without repeats stays as it is. A null or empty text has no
    words and an empty kept_text. Columns of docs with these names are replaced.
    """
    found = earlier_windows(docs, doc_id, text, width, gram, sketch_bits)
    found = found.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("place", "mask")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            texts, kept, words, removed = column(batch, "text").to_pylist(), [], [], []
            marks = column(batch, "found")
            for i, value in enumerate(texts):
                raw = (value or "").encode()
                own = raw.split()
                words.append(len(own))
                if not marks[i].is_valid:
                    removed.append(0)
                    kept.append(raw.decode() if keep_layout else b" ".join(own).decode())
                    continue
                place, mask = (marks[i].values.field(k).to_numpy() for k in (0, 1))
                bits = np.unpackbits(mask.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
                row, bit = np.nonzero(bits)
                start = place[row] + bit
                cover = np.cumsum(np.bincount(start, minlength=len(own) + 1) - np.bincount(start + width, minlength=len(own) + 1))[: len(own)]
                keep = cover == 0
                removed.append(int(len(own) - keep.sum()))
                if keep_layout:
                    kept.append(_without(raw, own, keep).decode())
                else:
                    kept.append(b" ".join(compress(own, keep)).decode())
            yield pa.record_batch({
                "row": column(batch, "row"), "kept_text": pa.array(kept, pa.string()),
                "n_words": pa.array(words, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            })

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), *_keys(doc_id, text)).join(found, ["doc", "text_hash"], "left")
    joined = rows.select("row.*", F.col("found").alias("_found"))
    return add_columns(joined, text, cut, "kept_text string, n_words long, n_removed long", found=F.col("_found")).drop("_found")


def _without(raw: bytes, words: list[bytes], keep: np.ndarray) -> bytes:
    """raw less the words not kept, each with the white space behind it."""
    out, at, drop_from = [], 0, None
    for word, stays in zip(words, keep.tolist(), strict=True):
        start = raw.index(word, at)
        if stays and drop_from is not None:
            drop_from = None
            out.append(raw[start : start + len(word)])
        elif stays:
            out.append(raw[at : start + len(word)])
        elif drop_from is None:
            drop_from = start
            out.append(raw[at:start])
        at = start + len(word)
    if drop_from is None:
        out.append(raw[at:])
    return b"".join(out)
