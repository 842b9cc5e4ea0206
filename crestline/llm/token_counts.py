"""Counts unigram tokens without tokenizing: forward scores shared along a trie of words.

The most likely segmentation of a word depends on its prefixes only. The distinct words of a batch
are inserted in a trie (walked here in sorted order, where each word shares its path with the one
before), the best score and its token count are computed once for every trie node, and
the count at a word's last node is stored for it. A document's count is a sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crestline.llm.words import column, row_slices

WORD_START = "▁"
_CACHED_WORDS = 400_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a SentencePiece file's pieces, by Zipf's law over their ranks.

    The file's own scores are only ranks where it was made by merging; byte and control pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file)
    ranked = [i for i in range(pieces.get_piece_size()) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))]
    total = log(sum(1 / (rank + 2) for rank in range(len(ranked))))
    return {pieces.id_to_piece(i): -log(rank + 2) - total for rank, i in enumerate(ranked)}


def segment_counts(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the most likely segmentation of each word; of equal ones, that with the longest last token.

    A character that no piece covers costs one token for each of its UTF-8 bytes.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    best, tokens, path, out = [0.0], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, path):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, count = best[end - 1] + unknown * size, tokens[end - 1] + size
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score >= top:
                    top, count = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        path, out[word] = word, tokens[-1]
    return out


def count_tokens(docs: DataFrame, scores: dict[str, float], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_tokens) for every document; a null, empty or blank text has none of either.

    Words are split at ASCII white space and begin with the word-start mark. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for batch in row_slices(batches, "text"):
            texts = [(x or "").encode().split() for x in column(batch, "text").to_pylist()]
            if len(known) > _CACHED_WORDS:
                known.clear()
            new = {WORD_START + x.decode(): x for x in set().union(*texts).difference(known)}
            known.update((new[word], n) for word, n in segment_counts(new, shared.value).items())
            yield pa.record_batch({
                "doc_id": column(batch, "doc_id"), "n_words": pa.array([len(x) for x in texts], pa.int64()),
                "n_tokens": pa.array([sum(map(known.__getitem__, x)) for x in texts], pa.int64()),
            })

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")
