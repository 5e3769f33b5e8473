"""Rank documents for queries by the terms they share.

A first pass over the documents keeps, for each, its length and how often it
holds each query term. A second one adds up the corpus counts that the weights
need. The last one scores block by block: a bitmap per term tells which documents
of the block hold it, and a query's bitmaps together give each document's mask
of matched terms. The best score that any document with a mask could reach is
the sum of its terms' highest scores in the block. Masks are evaluated from the
highest such sum down, until none left can reach the query's best results.

A block's best results meet those of all others in one ranking per query.
Queries are taken a bounded amount of text at a time; more of them take further
passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.words import slices

QUERY_BYTES = 1 << 20
BLOCK_CELLS = 1 << 24
BLOCK_ROWS = 4096
FIRST_MASKS = 32

NOT_TERMS = np.ones(256, bool)
NOT_TERMS[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
           *range(0x80, 0x100)]] = False


def term_counts(vocabulary: np.ndarray):
    """Per text with any term: n_terms, and the number (its place in the sorted
    ``vocabulary`` of hashes) and count of each query term in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"], gaps=NOT_TERMS):
                hashes, counts = part.word_hashes(folded=True), part.counts
                place = np.searchsorted(vocabulary, hashes)
                known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes
                row = np.repeat(np.arange(part.rows), counts)
                pair, times = np.unique(row[known] * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pair, np.arange(part.rows + 1) * len(vocabulary)).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, part.rows), pa.array(counts.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array((pair % len(vocabulary)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int64)))],
                    ["doc_id", "n_terms", "terms", "times"])
                yield rows.filter(pa.array(counts > 0))
    return run


def count_documents(size: int):
    """How many documents of a partition hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["term", "docs"])
    return run


class Best:
    """The highest-scoring documents of a query so far, equal scores by doc_id."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """What a document must reach to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = scores >= self.floor
        ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[order], scores[order]


def search_block(block: pa.RecordBatch, queries: list[np.ndarray], weights: np.ndarray, average: tuple[int, int],
                 best: list[Best]) -> None:
    """Bring each query's ``best`` up to date with the documents of a block."""
    docs, words = average
    rows, ids = block.num_rows, block["doc_id"].to_numpy()
    norm = 100 - 90 + (90 * block["n_terms"].to_numpy() * docs) // words
    terms, times = block["terms"].flatten().to_numpy(), block["times"].flatten().to_numpy()
    sizes = block["terms"].value_lengths().to_numpy()
    row = np.repeat(np.arange(rows), sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    scores = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 8 * norm[row]))
    highest = np.zeros(len(weights), np.int64)
    np.maximum.at(highest, terms, scores)
    held = np.zeros((len(weights), rows), bool)
    held[terms, row] = True
    bitmaps = np.packbits(held, axis=1)
    asked = np.zeros(len(weights), bool)
    for query, found in zip(queries, best):
        own = query[highest[query] > 0]
        if len(own) == 0 or highest[own].sum() < found.floor:
            continue
        matched = np.unpackbits(bitmaps[own], axis=1, count=rows)
        packed = np.ascontiguousarray(np.packbits(matched, axis=0).T)
        _, first, member = np.unique(packed.view(f"V{packed.shape[1]}")[:, 0], return_index=True, return_inverse=True)
        bound = highest[own] @ matched[:, first].astype(np.int64)
        order = np.argsort(-bound, kind="stable")
        by_mask = np.argsort(member, kind="stable")
        mask_ends = np.concatenate([[0], np.cumsum(np.bincount(member, minlength=len(first)))])
        asked[own] = True
        done, step = 0, FIRST_MASKS
        while done < len(order) and bound[order[done]] >= found.floor:
            taken = order[done:done + step]
            taken = taken[bound[taken] >= found.floor]
            some = by_mask[ranges(mask_ends[taken], mask_ends[taken + 1])]
            places = ranges(ends[some], ends[some + 1])
            total = np.concatenate([[0], np.cumsum(np.where(asked[terms[places]], scores[places], 0))])
            upto = np.concatenate([[0], np.cumsum(sizes[some])])
            found.add(ids[some], total[upto[1:]] - total[upto[:-1]])
            done, step = done + step, 2 * step
        asked[own] = False


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def best_documents(names: pa.Array, queries: list[np.ndarray], weights: np.ndarray, average: tuple[int, int], top: int):
    """The best documents of a partition for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in queries]
        step = max(64, min(BLOCK_ROWS, BLOCK_CELLS // max(1, len(weights))))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                search_block(batch.slice(start, step), queries, weights, average, best)
        if not best:
            return
        query = np.repeat(np.arange(len(best)), [len(found.ids) for found in best])
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(query)), pa.array(np.concatenate([found.ids for found in best])),
             pa.array(np.concatenate([found.scores for found in best]))], ["item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each of ``items`` (item_id, text):
    item_id, rank, doc_id and score, highest first, equal scores by doc_id.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A rare term weighs more, and so does a term that a document
    repeats, or holds in few words. Only documents with a score above 0 are
    returned. NULL and empty texts have no terms: such documents are not found,
    such items find none. Rows that repeat an item_id are one query with the
    terms of all; repeated documents are ranked each, and those without doc_id
    are counted but not returned.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    asked = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = max(1, -(-size // QUERY_BYTES))
    kind = items.schema["item_id"].dataType.simpleString()
    parts = [search_part(texts, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k).toArrow(), kind, top)
             for k in range(rounds)]
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search_part(texts: DataFrame, asked: pa.Table, kind: str, top: int) -> DataFrame:
    """The best documents of every partition for the queries ``asked``."""
    queries = [np.unique(hashes[a:b]) for part in slices(asked["text"], gaps=NOT_TERMS)
               for hashes in [part.word_hashes(folded=True)] for a, b in zip(part.bounds[:-1], part.bounds[1:])]
    vocabulary = np.unique(np.concatenate([*queries, np.zeros(1, np.uint64)]))
    counted = stored(texts.mapInArrow(term_counts(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<long>"),
                     "term-counts")
    docs, words = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = (counted.select("terms").mapInArrow(count_documents(len(vocabulary)), "term int, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")).toArrow())
    weights = np.zeros(len(vocabulary), np.int64)
    weights[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in held["docs"].to_pylist()]
    names = asked["item_id"].combine_chunks()
    numbered = [np.searchsorted(vocabulary, query) for query in queries]
    return counted.filter("doc_id is not null").mapInArrow(
        best_documents(names, numbered, weights, (docs, words), top), f"item_id {kind}, doc_id long, score long")
