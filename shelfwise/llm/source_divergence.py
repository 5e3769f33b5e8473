"""Compare the vocabularies of a language's sources.

Each language keeps the terms that enough of its documents hold. A source's
profile gives each of them its smoothed share of the source's words, in parts
of a thousand million. Two sources differ by the sum of the differences over all
terms, and a source stands out by the terms that are more frequent in it than
in its language.

The standing-out terms are found without comparing all. A term with a higher
count in the source, a lower one in the language and an earlier place in the
alphabet than another ranks before it, whatever the totals are. Each partition
therefore keeps only the terms that fewer than k others dominate in this way,
its skyband; only these are valued exactly and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored
from shelfwise.llm.words import FOLD, NOT_LETTERS, Slice, slices

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
PARTS = 1_000_000_000
HELD_COUNTS = 1 << 20
CHUNK = 256


def spelled(part: Slice, words: np.ndarray) -> pa.Array:
    """The given words of a slice as text, with A-Z in lower case."""
    starts, sizes = part.starts[words], part.ends[words] - part.starts[words]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = FOLD[part.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]]
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a source of a language, and in how many
    documents; a term may be in several rows."""
    numbers: dict[tuple[str, str], int] = {}
    counts, names, held = [], [], 0

    def summed() -> pa.RecordBatch:
        group, term, times, docs = (np.concatenate(column) for column in zip(*counts))
        order = np.lexsort((term, group))
        group, term = group[order], term[order]
        begins = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (term[1:] != term[:-1])))
        known, first = np.unique(np.concatenate([hashes for hashes, _ in names]), return_index=True)
        texts = pa.chunked_array([text for _, text in names]).take(pa.array(first[np.searchsorted(known, term[begins])]))
        lang, source = (pa.array([pair[k] for pair in numbers], pa.string()).take(pa.array(group[begins])) for k in (0, 1))
        return pa.RecordBatch.from_arrays(
            [lang, source, texts.combine_chunks().cast(pa.string()), pa.array(np.add.reduceat(times[order], begins)),
             pa.array(np.add.reduceat(docs[order], begins))], ["lang", "source", "term", "times", "docs"])

    for batch in batches:
        pairs = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
        groups = np.array([numbers.setdefault(pair, len(numbers)) for pair in pairs], np.int64)
        for part in slices(batch["text"], gaps=NOT_LETTERS):
            hashes = part.word_hashes(folded=True)
            if len(hashes) == 0:
                continue
            terms, first, place = np.unique(hashes, return_index=True, return_inverse=True)
            row = np.repeat(np.arange(part.rows), part.counts)
            in_doc, times = np.unique(row * len(terms) + place, return_counts=True)
            cell = groups[part.first + in_doc // len(terms)] * len(terms) + in_doc % len(terms)
            cells, member = np.unique(cell, return_inverse=True)
            counts.append((cells // len(terms), terms[cells % len(terms)],
                           np.bincount(member, weights=times).astype(np.int64), np.bincount(member)))
            names.append((terms, spelled(part, first)))
            held += len(cells)
            if held > HELD_COUNTS:
                yield summed()
                counts, names, held = [], [], 0
    if counts:
        yield summed()


def share(times: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * times / total), three digits at a time so that nothing
    overflows."""
    whole, rest = np.divmod(times, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return 1 + whole


def source_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed differences between a language's sources over the terms of a
    partition. Holds one number per pair of sources."""
    sums: dict[str, tuple[pa.Array, np.ndarray]] = {}
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            sources, totals = rows["sources"][0].values, rows["totals"][0].values.to_numpy()
            counts = rows["counts"].flatten()
            times = np.zeros((rows.num_rows, len(sources)), np.int64)
            times[np.repeat(np.arange(rows.num_rows), rows["counts"].value_lengths().to_numpy()),
                  pc.index_in(counts.field("source"), sources).to_numpy()] = counts.field("times").to_numpy()
            shares = share(times + SMOOTHING, totals)
            _, apart = sums.setdefault(lang, (sources, np.zeros((len(sources), len(sources)), np.int64)))
            for k in range(len(sources)):
                apart[k] += np.abs(shares - shares[:, k:k + 1]).sum(axis=0)
    for lang, (sources, apart) in sums.items():
        for k, name in enumerate(sources):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(sources)), pa.array([name.as_py()] * len(sources)), sources, pa.array(apart[k])],
                ["lang", "source", "item", "value"])


def skyband(here: np.ndarray, everywhere: np.ndarray, most: int) -> np.ndarray:
    """Which terms, in alphabetical order, fewer than ``most`` earlier ones
    dominate by as many occurrences here and as few everywhere.

    Dominance is transitive, so a dropped term need not be compared again."""
    kept = np.zeros(0, np.int64)
    for start in range(0, len(here), CHUNK):
        own = np.arange(start, min(start + CHUNK, len(here)))
        rivals = np.append(kept, own)
        above = ((here[rivals] >= here[own, None]) & (everywhere[rivals] <= everywhere[own, None])
                 & (rivals < own[:, None])).sum(axis=1)
        kept = np.append(kept, own[above < most])
    return kept


def standing_out(most: int):
    """Each source's skyband of the terms in a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple[str, str], pa.RecordBatch] = {}
        for batch in batches:
            counts = batch["counts"].flatten()
            row = pa.array(np.repeat(np.arange(batch.num_rows), batch["counts"].value_lengths().to_numpy()))
            rows = pa.table({"lang": batch["lang"].take(row), "source": counts.field("source"), "term": batch["term"].take(row),
                             "times": counts.field("times"), "total": batch["total"].take(row)})
            rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            pairs = list(zip(rows["lang"].to_pylist(), rows["source"].to_pylist()))
            begins = [k for k in range(len(pairs)) if k == 0 or pairs[k] != pairs[k - 1]]
            for a, b in zip(begins, begins[1:] + [len(pairs)]):
                known = [bands[pairs[a]]] if pairs[a] in bands else []
                # Arrow sorts text by its UTF-8 bytes.
                group = pa.concat_tables([*known, rows.slice(a, b - a)]).sort_by("term")
                kept = skyband(group["times"].to_numpy(), group["total"].to_numpy(), most)
                bands[pairs[a]] = group.take(pa.array(kept))
        for band in bands.values():
            yield from band.to_batches()
    return run


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source (lang, source) of ``docs`` departs from the others of its
    language: part ``pair`` ranks them by how much they differ, part ``term`` the
    ``top`` terms that stand out in the source. Returns lang, source, part, item
    (the other source or the term), value and rank.

    Terms are runs of letters and characters beyond ASCII, with A-Z in lower
    case. NULL texts, languages and sources read as empty. Sources without terms
    are compared as well; if a language keeps no term, its sources differ by 0.
    Equal values rank by item in the order of UTF-8 bytes.
    """
    texts = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    terms = stored(texts.mapInArrow(count_terms, "lang string, source string, term string, times long, docs long")
                   .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("total"),
                                                F.collect_list(F.struct("source", "times")).alias("counts"))
                   .filter(F.col("docs") >= least_docs).drop("docs"), "source-terms")
    kept = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_times"))
    used = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("times").alias("times"))
    nothing = F.lit(0).cast("long")
    groups = stored(texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
                    .select("lang", "source", *[(F.coalesce(count, nothing) + SMOOTHING * F.coalesce("n_terms", nothing)).alias(name)
                                                for count, name in [("times", "times_all"), ("lang_times", "lang_all")]]), "sources")

    profiles = (groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "times_all"))).alias("all"))
                .select("lang", F.col("all.source").alias("sources"), F.col("all.times_all").alias("totals")))
    apart = terms.join(profiles, "lang").select("lang", "counts", "sources", "totals").mapInArrow(
        source_distances, "lang string, source string, item string, value long")
    others = (profiles.select("lang", "sources", F.explode("sources").alias("source"))
              .select("lang", "source", F.explode("sources").alias("item"), nothing.alias("value")))
    pairs = (apart.union(others).filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
             .transform(ranked, "pair"))

    band = terms.select("lang", "term", "total", "counts").mapInArrow(
        standing_out(top), "lang string, source string, term string, times long, total long")
    value = exact_share(F.col("times"), F.col("times_all")) - exact_share(F.col("total"), F.col("lang_all"))
    words = (band.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), value.alias("value"))
             .filter("value > 0").transform(ranked, "term").filter(F.col("rank") <= top))
    return pairs.union(words)


def exact_share(times: Column, total: Column) -> Column:
    """The share of ``times`` with smoothing, as ``share`` computes it."""
    wide = (times + SMOOTHING).cast("decimal(20,0)") * PARTS
    return F.call_function("div", wide, total.cast("decimal(20,0)")) + 1


def ranked(rows: DataFrame, part: str) -> DataFrame:
    """``rows`` of a part with their rank within their source."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
