"""Document fingerprints by consistent weighted sampling.

A text's terms are its pairs of neighbouring words, in lower case, weighted by
how often they occur; a text of one word has that word as its term. Each of the
fingerprint's samples draws, for every term, gamma variables that depend on the
term alone and picks the term that comes first under its weight (Ioffe's
method). Two texts pick the same with the probability of their generalised
Jaccard similarity, the sum of the lesser over that of the greater weights, so
the share of equal samples estimates it, with a standard error of at most 0.0625
for 64 samples. The draws are made from the term's 64-bit hash when they are
needed, so different terms stay apart in texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Slice, mix, slices, windows

SAMPLES = 64
KEYS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
BLOCK = 128

#: Quantiles of the Gamma(2, 1) distribution in the middle of 65,536 equal shares.
GRID = np.linspace(0, 20, 1 << 18)
GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + GRID) * np.exp(-GRID), GRID).astype(np.float32)


def draws(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every sample and term: r and log c, with r and c from Gamma(2, 1),
    and the uniform b, each from bits of its own of the term's hash."""
    bits = terms * KEYS[:, None]
    bits ^= bits >> np.uint64(32)
    bits *= KEYS[0]
    bits ^= bits >> np.uint64(32)
    parts = bits.view(np.uint16).reshape(SAMPLES, len(terms), 4)
    u, v, b = ((parts[..., k] + np.float32(0.5)) * np.float32(1 / (1 << 16)) for k in range(3))
    return GAMMA.take(parts[..., 3]), np.log(-np.log(u * v)), b


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """One text's samples as 16-bit codes; zeros for a text without words."""
    if len(hashes) == 0:
        return np.zeros(SAMPLES, np.uint16)
    terms, weights = np.unique(windows(hashes, min(2, len(hashes))), return_counts=True)
    least = np.full(SAMPLES, np.inf, np.float32)
    single = terms[weights == 1]
    for k in range(0, len(single), BLOCK):
        r, c, b = draws(single[k:k + BLOCK])
        least = np.minimum(least, (c - r * (1 - b)).min(axis=1))
    more, logs = terms[weights > 1], np.log(weights[weights > 1]).astype(np.float32)
    for k in range(0, len(more), BLOCK):
        r, c, b = draws(more[k:k + BLOCK])
        step = np.floor(logs[k:k + BLOCK] / r + b)
        least = np.minimum(least, (c - r * (step + (1 - b))).min(axis=1))
    # The least key tells which term was picked, and at which step of its weight.
    return (mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)


def slice_fingerprints(part: Slice) -> np.ndarray:
    hashes = part.word_hashes(folded=True)
    return np.stack([fingerprint(hashes[a:b]) for a, b in zip(part.bounds[:-1], part.bounds[1:])])


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprints of a text column, one row of codes each."""
    return np.concatenate([np.zeros((0, SAMPLES), np.uint16), *map(slice_fingerprints, slices(texts))])


def as_hex(codes: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in codes]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples: the estimated similarity, 0 to 1."""
    return (a == b).mean(axis=1)


def splice(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of ``other``'s start."""
    count = len(text) // 3
    return text[:len(text) - count] + other[:count]


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it, whose last third is
    replaced by the start of the next document in descending order of doc_id
    (after the last comes the first): doc_id, n_chars, edited_sha256, the two
    fingerprints, and how alike the document is to its edited copy
    (near_edited) and to the next document (near_next).

    NULL texts read as empty. Equal ids are ordered by text; rows without id
    come last. Documents are sorted in ranges of ids; each range also gets the
    first document of the next one, so no task sees more than its range.
    """
    parts = max(1, docs.rdd.getNumPartitions())
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] + [1.0], 10_000)).first()[0]
    ends = np.unique(np.array(cuts or [0], np.int64))
    edge = F.array_position(F.lit([int(x) for x in ends]), F.col("doc_id")).cast("int")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            part = np.minimum(np.searchsorted(ends, ids.fill_null(0).to_numpy(zero_copy_only=False)), len(ends) - 1)
            part = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, part)
            yield pa.RecordBatch.from_arrays(
                [ids, batch["text"], batch["edge"], pa.array(part, pa.int32())], ["doc_id", "text", "edge", "part"])

    placed = (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), edge.alias("edge"))
              .mapInArrow(place, "doc_id long, text string, edge int, part int"))
    own = F.struct("part", F.lit(False).alias("extra"))
    after = F.struct((F.col("edge") % len(ends)).alias("part"), F.lit(True).alias("extra"))
    ordered = (placed.select("doc_id", "text", F.explode(F.when(F.col("edge") > 0, F.array(own, after))
                                                         .otherwise(F.array(own))).alias("at"))
               .select("doc_id", "text", "at.*")
               .repartitionById(len(ends), F.col("part"))
               .sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "text"))
    return ordered.mapInArrow(compare_neighbours, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the one in the following row."""
    import hashlib

    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pa.concat_batches([waiting, batch])
        waiting = batch.slice(batch.num_rows - 1)
        texts = batch["text"].to_pylist()
        kept = ~batch["extra"].to_numpy(zero_copy_only=False)[:-1]
        if not kept.any():
            continue
        edited = [splice(a, b) for a, b in zip(texts, texts[1:])]
        plain, changed = fingerprints(batch["text"]), fingerprints(pa.array(edited, pa.large_string()))
        out = [batch["doc_id"].slice(0, len(edited)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
               pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
               pa.array(as_hex(plain[:-1])), pa.array(as_hex(changed)),
               pa.array(likeness(plain[:-1], changed)), pa.array(likeness(plain[:-1], plain[1:]))]
        yield pa.RecordBatch.from_arrays(out, [
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
        ]).filter(pa.array(kept))
