"""Ranks all documents for a set of text items by the terms they share, exactly.

A dual-tree search: items and documents are each gathered into a hierarchy whose nodes hold, for every term,
the largest weight below them. The product of two nodes bounds the score of every pair below them. Where
that bound is under the weakest k-th score that the node's items have already, all these pairs are left out at once.
Every task searches its own documents and keeps k for each item; the best k of all tasks remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crestline.llm.frames import saved
from crestline.llm.words import column, row_slices, split_words, text_bytes

#: Terms of all items searched together, repeats across items included; bounds what each task holds.
BLOCK_TERMS = 1 << 15
#: Documents times terms in one hierarchy of documents.
SLICE_CELLS = 1 << 21
FANOUT = 8
#: Percentages: how fast repeats of a term stop counting, and how far the document's length sets that.
SATURATION, LENGTH_SHARE = 80, 90
_NO_ID = np.iinfo(np.int64).max
#: ASCII letters and digits and all bytes of other characters make up terms; only A-Z change case.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
for _low, _high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTES[_low:_high] = np.arange(_low, _high)
_TERM_BYTES[0x41:0x5B] += 0x20


def best_documents(items: DataFrame, docs: DataFrame, k: int = 10, item: str = "item_id", key: str = "doc_id", text: str = "text") -> DataFrame:
    """The k highest-scoring documents of each item: (item, rank, key, score), ranks from 1.

    `item` and `key` name the ids (long) of the two tables; both hold `text`. Terms are runs of letters and digits. The score sums,
    over the item's different terms, a weight that falls with the number of documents holding the term, times a
    share that grows with its repeats and falls with the document's length. It is a whole number, exact while
    an item's weights sum to less than 9 billion. Only scores above 0 count; equal ones go by
    ascending document id, those without an id last. Null and empty texts hold no terms and are never found.
    Rows that share an item id are one item with the terms of all; repeated documents are ranked each by itself. Items
    without terms, and empty tables, give no rows. Other columns are ignored. Terms are told apart by
    64-bit hashes. Items are searched in blocks of bounded size, each of which reads the documents twice.
    """
    terms = items.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).mapInArrow(_item_terms, "item long, term long")
    terms = saved(terms.distinct(), "item_terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    found = docs.sparkSession.createDataFrame([], "item long, id long, score long")
    for block in range(blocks):
        own = terms.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            found = found.unionByName(rows.mapInArrow(partial(_searched, query=_query(rows, own), k=k), found.schema))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select(F.col("item").alias(item), "rank", F.col("id").alias(key), "score")


@dataclass
class Query:
    """A block of items: item_ids, the sorted hashes of their terms, and pairs of (item, term) positions with weights."""

    item_ids: pa.Array
    terms: np.ndarray
    pair_item: np.ndarray
    pair_term: np.ndarray
    weights: np.ndarray
    documents: int
    all_terms: int


def _terms(texts: pa.Array):
    body, offsets = text_bytes(texts)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[body]))
    return split_words(plain)


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_slices(batches, "text"):
        words = _terms(column(batch, "text"))
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        yield pa.record_batch({"item": column(batch, "item").take(pa.array(row)), "term": pa.array(words.hashes.view(np.int64))})


def _query(rows: DataFrame, own: pa.Table) -> Query:
    """The block's items with term weights, from counts over all documents."""
    ids = own["item"].combine_chunks().dictionary_encode(null_encoding="encode")
    terms, pair_term = np.unique(own["term"].to_numpy().view(np.uint64), return_inverse=True)
    counted = rows.select("text").mapInArrow(partial(_counted, terms=terms), "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(terms) + 2, np.int64)
    counts[counted["place"].to_numpy()] = counted["n"].to_numpy()
    documents, all_terms = int(counts[-2]), int(counts[-1])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts[:-2].tolist()], np.int64)
    return Query(ids.dictionary, terms, ids.indices.to_numpy(), pair_term, weights, documents, all_terms)


def _slices(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the number of terms of each document, and how often it holds each term of the query."""
    for whole in row_slices(batches, "text"):
        words = _terms(column(whole, "text"))
        place = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[place] == words.hashes
        step = max(1, SLICE_CELLS // len(terms))
        for low in range(0, whole.num_rows, step):
            first = words.first[low : low + step + 1]
            sizes = np.diff(first)
            own = slice(first[0], first[-1])
            cells = (np.repeat(np.arange(len(sizes)), sizes) * len(terms) + place[own])[known[own]]
            yield whole.slice(low, step), sizes, np.bincount(cells, minlength=len(sizes) * len(terms)).reshape(len(sizes), -1)


def _counted(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents holding each term; behind these, documents with any term, and all their terms."""
    counts = np.zeros(len(terms) + 2, np.int64)
    for _, sizes, held in _slices(batches, terms):
        counts += np.concatenate([np.count_nonzero(held, axis=0), [np.count_nonzero(sizes), sizes.sum()]])
    yield pa.record_batch({"place": pa.array(np.flatnonzero(counts)), "n": pa.array(counts[counts > 0])})


def _tree(leaves: np.ndarray) -> list[np.ndarray]:
    """Levels of a hierarchy, from the leaves to one root; a node holds the maxima of FANOUT neighbours below."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return levels


def _children(nodes: np.ndarray, size: int) -> np.ndarray:
    below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return below[below < size]


def _searched(batches: Iterator[pa.RecordBatch], query: Query, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of this task for each item."""
    n_items = len(query.item_ids)
    wanted = np.zeros((n_items, len(query.terms)))
    wanted[query.pair_item, query.pair_term] = query.weights[query.pair_term]
    # Items with the same heaviest term lie side by side, and so do documents.
    order = np.argsort(wanted.argmax(axis=1), kind="stable")
    items = _tree(wanted[order])
    best = np.zeros((n_items, k), np.int64)
    ids = np.full((n_items, k), _NO_ID)
    for batch, sizes, held in _slices(batches, query.terms):
        length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * query.documents // max(1, query.all_terms) for n in sizes.tolist()], np.int64)
        share = 10**9 * held // (1000 * held + SATURATION // 10 * length[:, None])
        near = np.argsort((share * query.weights).argmax(axis=1), kind="stable")
        own_ids = column(batch, "id").fill_null(_NO_ID).to_numpy()[near]
        _descend(items, _tree(share[near].astype(float)), own_ids, best, ids)
    row, place = np.nonzero(best)
    yield pa.record_batch({
        "item": query.item_ids.take(pa.array(order[row])), "id": pa.array(ids[row, place], mask=ids[row, place] == _NO_ID), "score": pa.array(best[row, place])})


def _descend(items: list[np.ndarray], docs: list[np.ndarray], doc_ids: np.ndarray, best: np.ndarray, ids: np.ndarray) -> None:
    """Score all pairs of leaves that can still change `best` (k scores an item, highest first) and `ids`."""
    stack = [(len(docs) - 1, np.zeros(1, np.int64), len(items) - 1, np.zeros(1, np.int64))]
    while stack:
        doc_level, doc_nodes, item_level, item_nodes = stack.pop()
        bounds = items[item_level][item_nodes] @ docs[doc_level][doc_nodes].T
        width = FANOUT**item_level
        weakest = np.minimum.reduceat(best[:, -1], np.arange(0, len(best), width))[item_nodes]
        open_pairs = bounds >= np.maximum(weakest, 1)[:, None]
        if doc_level == item_level == 0:
            rows = np.flatnonzero(open_pairs.any(axis=1))
            _merge(item_nodes[rows], np.where(open_pairs, bounds, 0)[rows].astype(np.int64), doc_ids[doc_nodes], best, ids)
            continue
        below = max(0, item_level - 1)
        for place, node in enumerate(doc_nodes):
            left = item_nodes[open_pairs[:, place]]
            if len(left):
                left = _children(left, len(items[below])) if item_level else left
                next_docs = _children(np.array([node]), len(docs[doc_level - 1])) if doc_level else np.array([node])
                stack.append((max(0, doc_level - 1), next_docs, below, left))


def _merge(rows: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray, best: np.ndarray, ids: np.ndarray) -> None:
    if not len(rows):
        return
    all_scores = np.concatenate([best[rows], scores], axis=1)
    all_ids = np.concatenate([ids[rows], np.broadcast_to(doc_ids, scores.shape)], axis=1)
    order = np.lexsort((all_ids, -all_scores), axis=1)[:, : best.shape[1]]
    best[rows] = np.take_along_axis(all_scores, order, axis=1)
    ids[rows] = np.take_along_axis(all_ids, order, axis=1)
