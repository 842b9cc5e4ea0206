"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one BPE encoding, so one last token. An automaton with suffix links finds
all tokens that end at a position; the last token of a prefix is the only one of them that is
compatible with the last token of the prefix before it, meaning that merging the bytes of both
never joins across their border. Following the last tokens back gives the exact ids, in time
linear in the word's length.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.words import column, row_slices

#: The split pattern of the byte-level pre-tokenizer.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
_CACHED_WORDS = 300_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(content: dict) -> dict[int, bytes]:
    """The bytes of each token id of a `tokenizers` byte-level BPE file, special tokens included."""
    letters = byte_letters()
    plain = {i: bytes(letters[c] for c in token) for token, i in content["model"]["vocab"].items()}
    return plain | {x["id"]: x["content"].encode() for x in content["added_tokens"]}


class Encoder:
    """Encodes words with the vocabulary and merges of a `tokenizers` byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        import ahocorasick
        import regex

        content = json.loads(tokenizer_json)
        vocabulary, spelled = content["model"]["vocab"], token_bytes(content)
        merges = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in content["model"]["merges"]]
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.rank = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(merges)}
        #: For each merged token: the rank of its merge, its left half and its right half.
        self.made = {vocabulary[a + b]: (rank, vocabulary[a], vocabulary[b]) for rank, (a, b) in reversed([*enumerate(merges)])}
        self.tokens = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.tokens.add_word(spelled[i].decode("latin-1"), (i, len(token)))
        self.tokens.make_automaton()
        self.split = regex.compile(PATTERN).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, bytes] = {x: np.array([i], "<i4").tobytes() for x, i in self.special.items()}
        self.fits: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between these two tokens alone.

        Undoes their merges from the last to the first, and looks for a merge across the border
        that would have come before the undone one. Of equal merges, the leftmost comes first.
        """
        pair, until_left, until_right = (left, right), len(self.rank), len(self.rank)
        if (known := self.fits.get(pair)) is not None:
            return known
        answer = None
        while answer is None:
            across = self.rank.get((left, right))
            if across is not None and across < until_left and across <= until_right:
                answer = False
                break
            from_left, from_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if from_left[0] > from_right[0]:
                until_left, left = from_left[0], from_left[2]
            elif from_right[0] >= 0:
                until_right, right = from_right[0], from_right[1]
            else:
                answer = True
        if len(self.fits) < 1_000_000:
            self.fits[pair] = answer
        return answer

    def encode_word(self, word: bytes) -> list[int]:
        # The last token of each prefix and where it starts; -1 as long as it is not known.
        last, begin, fits = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.fits
        for at, (token, size) in self.tokens.iter(word.decode("latin-1")):
            end = at + 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                left = last[start]
                if left < 0:
                    continue
                fit = fits.get((left, token))
                if not (self.compatible(left, token) if fit is None else fit):
                    continue
            last[end], begin[end] = token, start
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at = begin[at]
        return out[::-1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        known = self.known
        if self.split_special and any(x in text for x in self.special):
            words = [w for part in self.split_special(text) for w in ([part] if part in self.special else self.split(part))]
        else:
            words = self.split(text)
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > _CACHED_WORDS:
                # Words of one token are the common ones, and no more than the vocabulary has.
                known = self.known = {word: ids for word, ids in known.items() if len(ids) == 4}
            for word in set(words).difference(known):
                ids = self.encode_word(word.encode())
                known[word] = struct.pack(f"<{len(ids)}i", *ids)
            return b"".join(map(known.__getitem__, words))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


@lru_cache(maxsize=2)
def _token_bytes(tokenizer_json: str) -> pa.Array:
    """The bytes of each token, by id; ids that the vocabulary leaves out have none."""
    found = token_bytes(json.loads(tokenizer_json))
    return pa.array([found.get(i, b"") for i in range(max(found) + 1)], pa.large_binary())


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """docs with `ids` (array of int) in place of the text; a null text has none."""
    return _with(docs, text, "ids", "array<int>", tokenizer_file, _encoder, _encoded)


def decode(docs: DataFrame, tokenizer_file: str, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """docs with the text of their ids; special tokens are written out, null gives an empty text."""
    return _with(docs, ids, to, "string", tokenizer_file, _token_bytes, _decoded, keep=True)


def _encoded(values: pa.Array, encoder: Encoder) -> pa.Array:
    ids = [encoder.encode(x or "") for x in values.to_pylist()]
    offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(values: pa.Array, token_bytes: pa.Array) -> pa.Array:
    pieces = token_bytes.take(values.flatten())
    body, ends = pieces.buffers()[2], np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    at = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(values).fill_null(0).to_numpy())])].tolist()
    body = memoryview(body or b"")
    return pa.array([str(body[a:b], "utf-8", "replace") for a, b in zip(at, at[1:], strict=False)], pa.string())


def _with(docs: DataFrame, source: str, to: str, kind: str, tokenizer_file: str, load: Callable, change: Callable, keep: bool = False) -> DataFrame:
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = [f for f in docs.schema if f.name != to and (keep or f.name != source)]
    small = docs.schema[source].dataType.simpleString() == "string"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load(shared.value)
        for batch in row_slices(batches, source) if small else (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            yield pa.RecordBatch.from_arrays([*(column(batch, f.name) for f in kept), change(column(batch, source), loaded)], names=[*(f.name for f in kept), to])

    return docs.mapInArrow(apply, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{to}` {kind}"]))
