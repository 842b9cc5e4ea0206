"""Language identification by cross-parsing entropy.

For each language, a bounded sample of labelled text becomes a suffix automaton, which knows every
substring of the sample. A document is parsed greedily into the longest phrases found there; the
language that needs the fewest phrases, times the logarithm of its sample's length, wins.

The automata are flattened into tables, so that numpy steps through thousands of text pieces at
once. Pieces are 256 symbols long and cover the whole text; phrases end with their piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.llm.frames import add_columns
from crestline.llm.words import column, row_slices, text_bytes

PIECE = 256
UNKNOWN = "und"
#: Shorter texts, in symbols, are not told from noise; nor are texts whose phrases are longer than those of noise by this factor.
LEAST_JUDGED, NOISE_MARGIN = 64, 1.1


def _folded() -> np.ndarray:
    """Letters in lower case, bytes of other scripts as they are, the rest as space."""
    table = np.full(256, 0x20, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


def symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes with case and runs of other characters folded, and each text's offset."""
    body, offsets = text_bytes(texts)
    out = _folded()[body]
    # Capitals of the Latin-1 range: C3 80 to C3 9E.
    out[1:][(body[:-1] == 0xC3) & (body[1:] >= 0x80) & (body[1:] <= 0x9E)] += 0x20
    keep = out != 0x20
    keep[1:] |= out[:-1] != 0x20
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of text, from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, last = last, new
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][symbol]
        if length[target] == length[state] + 1:
            link[new] = target
            continue
        copy = len(moves)
        moves.append(dict(moves[target]))
        length.append(length[state] + 1)
        link.append(link[target])
        link[target] = link[new] = copy
        while state >= 0 and moves[state].get(symbol) == target:
            moves[state][symbol] = copy
            state = link[state]
    return moves


@dataclass
class Model:
    """languages; columns: the column of each byte in the tables; steps: per language, the next row's
    offset for each state and column, inverted where a phrase ends; weight: bits per phrase; noise: the mean phrase
    length of the sample's own letters in random order."""

    languages: list[str]
    columns: np.ndarray
    width: int
    steps: list[np.ndarray]
    weights: np.ndarray
    noise: np.ndarray


def fit(docs: DataFrame, text: str = "text", label: str = "lang", excerpts: int = 240, excerpt_chars: int = 160, total_chars: int = 1_000_000) -> Model:
    """Learn from rows with a label and a text, by a hash-ordered sample of bounded size.

    It holds at most `excerpts` different excerpts of `excerpt_chars` characters for each language, each from a
    place in its text that a hash picks, and `total_chars` characters for all languages together."""
    order = F.xxhash64(text)
    begin = 1 + F.pmod(F.xxhash64(order), F.greatest(F.lit(1), F.length(text) - excerpt_chars + 1))
    labelled = docs.where(F.col(label).isNotNull() & (F.length(text) > 0)).select(
        F.col(label).cast("string").alias("label"), order.alias("order"), F.substring(text, begin.cast("int"), F.lit(excerpt_chars)).alias("excerpt")
    )
    # Copies of one text must not take the places of others.
    labelled = labelled.groupBy("label", "excerpt").agg(F.min("order").alias("order"))
    # The first of each part hold the first of all, so that no task ranks all excerpts of a common language.
    labelled = labelled.withColumn("part", F.pmod("order", F.lit(64)))
    for keys in (("label", "part"), ("label",)):
        order = Window.partitionBy(*keys).orderBy("order", "excerpt")
        labelled = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= excerpts)
    rows = labelled.collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["label"], r["n"])):
        samples.setdefault(row["label"], []).append(row["excerpt"])
    share = total_chars // max(1, len(samples))
    texts = {k: bytes(symbols(pa.array([" ".join(v)]))[0][:share]) for k, v in samples.items()}
    texts = {k: v for k, v in texts.items() if v.strip()}
    seen = sorted(set(b"".join(texts.values())))
    columns = np.ones(256, np.uint8)
    columns[seen] = np.arange(2, len(seen) + 2)
    width, steps = len(seen) + 2, []
    for sample in texts.values():
        moves = suffix_automaton(sample)
        start = np.full(width, -1, np.int64)
        start[0] = 0
        for symbol, state in moves[0].items():
            start[columns[symbol]] = state * width
        # A missing step ends the phrase; the next one begins with this symbol, if the sample has it.
        table = np.tile(~np.maximum(start, 0), (len(moves), 1))
        table[:, 0] = np.arange(len(moves)) * width
        for state, own in enumerate(moves):
            for symbol, target in own.items():
                table[state, columns[symbol]] = target * width
        steps.append(table.astype(np.int32).ravel())
    model = Model(list(texts), columns, width, steps, np.log2([len(x) + 1 for x in texts.values()]), np.zeros(len(texts)))
    mixed = [np.random.default_rng(0).permutation(np.frombuffer(x, np.uint8)) for x in texts.values()]
    for k, sample in enumerate(mixed):
        grid, _ = _grid(model, sample, np.array([0, len(sample)]))
        model.noise[k] = len(sample) / _phrases(model.steps[k], grid).sum()
    return model


def _grid(model: Model, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table columns of all pieces, one piece in each column, and the text that each piece belongs to."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin, end = offsets[owner] + nth * PIECE, offsets[owner + 1]
    padded = np.concatenate([model.columns[body], np.zeros(PIECE, np.uint8)])
    grid = np.lib.stride_tricks.sliding_window_view(padded, PIECE)[begin].copy() if len(owner) else np.zeros((0, PIECE), np.uint8)
    grid[np.arange(PIECE) >= (end - begin)[:, None]] = 0
    return np.ascontiguousarray(grid.T), owner


def _phrases(steps: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """Phrases that each piece needs in one language."""
    at, phrases = np.zeros(grid.shape[1], np.int64), np.ones(grid.shape[1], np.int32)
    for symbol in grid:
        found = steps[at + symbol]
        ended = found >> 31
        phrases -= ended
        at = (found ^ ended).astype(np.int64)
    return phrases


def phrase_counts(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text (row) needs in each language (column), and its length in symbols."""
    body, offsets = symbols(texts)
    grid, owner = _grid(model, body, offsets)
    out = np.zeros((len(texts), len(model.languages)))
    for k, steps in enumerate(model.steps):
        out[:, k] = np.bincount(owner, _phrases(steps, grid), len(texts))
    return out, np.diff(offsets)


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """docs with lang_pred, score, phrase_length and is_noise, computed from the text alone.

    score is the margin by which the best language beats the second, 0 to 1; phrase_length is the
    mean length of its phrases in bytes. is_noise tells that a text without letters, or of 64 symbols and more, reads hardly
    better in its language than that language's letters in random order; it is false where nothing was learned. A text that is null or has no letter gets `und` and 0, and
    so does every text if nothing was learned. Ties go to the first language by name. Columns of
    docs with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in row_slices(batches, "text"):
            letters = column(batch, "letters").to_numpy(zero_copy_only=False)
            counts, sizes = phrase_counts(model, column(batch, "text"))
            best, score, length = np.full(len(sizes), UNKNOWN, object), np.zeros(len(sizes)), np.zeros(len(sizes))
            noise = np.zeros(len(sizes), bool)
            if model.languages:
                bits = counts * model.weights
                first = bits.argmin(axis=1)
                low = np.sort(bits, axis=1)
                second = low[:, 1] if low.shape[1] > 1 else 2 * low[:, 0]
                known = letters & (sizes > 0)
                best[known] = np.array(model.languages, object)[first[known]]
                score[known] = 1 - low[known, 0] / second[known]
                length[known] = sizes[known] / counts[known, first[known]]
                noise = ~known | ((sizes >= LEAST_JUDGED) & (length <= NOISE_MARGIN * model.noise[first]))
            yield pa.record_batch({"row": column(batch, "row"), "lang_pred": pa.array(best, pa.string()), "score": pa.array(score), "phrase_length": pa.array(length), "is_noise": pa.array(noise)})

    return add_columns(docs, text, predict, "lang_pred string, score double, phrase_length double, is_noise boolean", letters=F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
