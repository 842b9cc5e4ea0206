"""Packs tokenized examples into training sequences under several limits at once.

An example has three sizes: tokens, segments (one) and loss-bearing tokens. A sequence has a limit
for each. The dot-product heuristic fills one sequence at a time: among the examples that still
fit, it takes the one whose sizes, as shares of the limits, point most in the direction of the
room that is left. Where cutting is allowed, an example is cut to fill what remains.

Examples are dealt at random into groups of a few thousand, each packed in one task, so the work
is linear; a group leaves one sequence partly empty at most when cutting is allowed.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.words import column, row_slices

GROUP_ROWS = 2048
_CACHED_WORDS = 1_000_000
_PUNCTUATION = string.punctuation.encode()


def _folded(text: bytes) -> bytes:
    """A-Z in lower case, as the normalizer has it; not where a special token could come of it."""
    return text if b"<|" in text else text.lower()


class KnownWords:
    """Token ids of words, each encoded by the tokenizers library when first seen.

    The file's pre-tokenizer parts letters and digits from the punctuation behind them, so a word's stem
    is encoded once for all endings.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.ids: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        ids = self.ids
        if len(ids) > _CACHED_WORDS:
            ids.clear()
        parts = {}
        for word in words.difference(ids):
            stem = word.rstrip(_PUNCTUATION)
            parts[word] = (stem, word[len(stem) :]) if stem[-1:].isalnum() and b"<|" not in word else (word, b"")
        new = list({x for pair in parts.values() for x in pair if x}.difference(ids))
        for word, found in zip(new, self.tokenizer.encode_batch_fast([x.decode() for x in new], add_special_tokens=False), strict=True):
            ids[word] = array("I", found.ids).tobytes()
        ids[b""] = b""
        for word, (stem, ending) in parts.items():
            ids[word] = ids[stem] + ids[ending]


@lru_cache(maxsize=1)
def _known_words(tokenizer_json: str) -> KnownWords:
    return KnownWords(tokenizer_json)


def tokenized(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = 1, max_tokens: int = 2048) -> DataFrame:
    """Token ids of every text and end_id behind them, in pieces of at most max_tokens.

    tokenizer_file is a `tokenizers` JSON file whose pre-tokenizer splits at white space; words are
    encoded once and remembered. Returns doc_id, start, doc_tokens (long) and ids (binary, little-endian
    unsigned 32-bit). A null text is empty and gives end_id alone. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, size = _known_words(shared.value), 4 * max_tokens
        last = np.array([end_id], "<u4").tobytes()
        for batch in row_slices(batches, "text", 4 << 20):
            texts = [_folded(x or b"").split() for x in column(batch, "text").cast(pa.binary()).to_pylist()]
            known.learn(set().union(*texts))
            rows, starts, totals, pieces = [], [], [], []
            for i, words in enumerate(texts):
                ids = b"".join([*map(known.ids.__getitem__, words), last])
                for at in range(0, len(ids), size):
                    rows.append(i)
                    starts.append(at // 4)
                    totals.append(len(ids) // 4)
                    pieces.append(ids[at : at + size])
            yield pa.record_batch({
                "doc_id": column(batch, "doc_id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()), "ids": pa.array(pieces, pa.binary()),
            })

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        encode, f"doc_id {kind}, start long, doc_tokens long, ids binary")


def place(sizes: np.ndarray, limits: np.ndarray, cut: bool, losses: list[np.ndarray] | None = None) -> list[tuple[int, int, int, int, int]]:
    """Sequences for examples with these sizes (tokens, segments, loss tokens).

    Returns (example, first token, tokens, sequence, offset) rows. An example over a limit is cut if
    that is allowed, and otherwise gets a sequence of its own. losses holds, for each example, the loss tokens before each of its
    tokens and after the last; without it all tokens bear loss.
    """
    tokens, begun = sizes[:, 0].copy(), np.zeros(len(sizes), np.int64)
    order = np.argsort(-tokens, kind="stable")
    left, out, sequence = (sizes[order] / limits).T.copy(), [], 0
    waiting = np.ones(len(sizes), bool)
    while waiting.any():
        room, offset = np.ones(3), 0
        while True:
            most = room + 1e-9
            fits = np.flatnonzero(waiting & (left[0] <= most[0]) & (left[1] <= most[1]) & (left[2] <= most[2]))
            if len(fits):
                pick = fits[np.argmax(room @ left[:, fits])]
                share = 1.0
            else:
                # Nothing fits whole: cut the first that waits, or give it a sequence of its own.
                pick = int(np.argmax(waiting))
                if not waiting[pick] or (not cut and offset) or (room[1] < left[1, pick] and offset):
                    break
                share = min(1.0, *(room[[0, 2]] / np.maximum(left[[0, 2], pick], 1e-12))) if cut else 1.0
            example = order[pick]
            size = int(tokens[example] * share + 1e-6)
            if losses is not None and cut and not len(fits):
                before = losses[example][begun[example] :]
                size = min(int(tokens[example]), int(room[0] * limits[0] + 1e-6), int(np.searchsorted(before, before[0] + int(room[2] * limits[2] + 1e-6), "right")) - 1)
            if size == 0:
                break
            out.append((int(example), int(begun[example]), size, sequence, offset))
            offset += size
            used = left[:, pick] * (size / tokens[example])
            used[1] = left[1, pick]
            if losses is not None:
                used[2] = (losses[example][begun[example] + size] - losses[example][begun[example]]) / limits[2]
            room -= used
            if size == tokens[example]:
                waiting[pick] = False
            else:
                left[[0, 2], pick] -= used[[0, 2]]
                begun[example] += size
                tokens[example] -= size
            if room[0] < 1 / limits[0] - 1e-9:
                break
        sequence += 1
    return out


def pack(
    examples: DataFrame, max_tokens: int = 2048, max_segments: int = 256, max_loss_tokens: int = 2048,
    loss_mask: str | None = None, cut: bool = True, rows: int | None = None,
) -> DataFrame:
    """Places examples (doc_id, start, doc_tokens, ids) into sequences within all three limits.

    loss_mask names a binary column with one byte for each token, 0 where it bears no loss; without it, and
    where it is null, all tokens do. Returns one row per piece: the columns above with `start` moved to the piece, length, sequence_id and offset
    (long; offsets in a sequence have no gaps). Each token lands in exactly one piece. An example
    without tokens is left out. An empty table gives an empty result. `rows` tells about how many
    examples there are, where counting them would mean making them first.
    """
    groups = max(1, -(-(examples.count() if rows is None else rows) // GROUP_ROWS))
    limits = np.array([max_tokens, max_segments, max_loss_tokens], np.float64)
    kind = examples.schema["doc_id"].dataType.simpleString()

    def fill(table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        some = [i for i, x in enumerate(ids) if x]
        tokens = np.array([len(ids[i]) // 4 for i in some], np.int64)
        losses = None
        if loss_mask:
            masks = [np.frombuffer(table.column("mask")[i].as_py() or b"\1" * n, np.uint8) for i, n in zip(some, tokens.tolist(), strict=True)]
            losses = [np.concatenate([[0], np.cumsum(mask != 0)]) for mask in masks]
        bearing = tokens if losses is None else np.array([x[-1] for x in losses], np.int64)
        rows = place(np.stack([tokens, np.ones_like(tokens), bearing], axis=1), limits, cut, losses)
        group = table.column("group")[0].as_py() << 32
        take = pa.array([some[r[0]] for r in rows], pa.int64())
        starts = table.column("start").to_numpy()
        return pa.table({
            "doc_id": table.column("doc_id").take(take), "start": pa.array([int(starts[some[r[0]]]) + r[1] for r in rows], pa.int64()),
            "length": pa.array([r[2] for r in rows], pa.int64()), "doc_tokens": table.column("doc_tokens").take(take),
            "ids": pa.array([ids[some[r[0]]][4 * r[1] : 4 * (r[1] + r[2])] for r in rows], pa.binary()),
            "sequence_id": pa.array([group + r[3] for r in rows], pa.int64()), "offset": pa.array([r[4] for r in rows], pa.int64()),
        })

    mask = [F.col(loss_mask).alias("mask")] if loss_mask else []
    return (
        examples.select("doc_id", "start", "doc_tokens", "ids", *mask, F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).alias("group"))
        .groupBy("group").applyInArrow(fill, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
    )
