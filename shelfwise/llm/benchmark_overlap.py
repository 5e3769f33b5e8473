"""Find the passages that documents share with benchmark items.

A window is a run of consecutive words of an item. A document can only hold a
window if it holds each of its shingles, shorter runs of words. One pass over
the documents keeps the places of all shingles that occur in items, with the
words around them. Counting these tells how rare each shingle is; each window
then joins the documents by its rarest one only. Places too close to either end
of a document are left out, and the rest are compared word for word.

Everything runs as Spark SQL expressions. Only the hashed shingles of the items
are broadcast, a bounded number at a time: a larger set of items takes further
passes over the documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

WINDOW = 10
SHINGLE = 5
BROADCAST_SHINGLES = 1_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; A-Z in lower case."""
    parts = F.split(F.translate(text, CAPITALS, CAPITALS.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def shingle_at(words: str, place: Column, size: int) -> Column:
    """A hash of the ``size`` words from ``place``, counted from 0."""
    return F.xxhash64(*[F.get(words, place + k) for k in range(size)])


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """The distinct windows of all items: passage (the words), size, item_ids,
    and span, the length of their shingles."""
    words = items.select(F.col("item_id").cast("string"), plain_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return (words.select("item_id", F.explode(F.transform(starts, lambda k: F.slice("words", k, size))).alias("passage"))
            .groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("size", F.size("passage")))


def window_shingles(windows: DataFrame, shingle: int) -> DataFrame:
    """Each window with each of its shingles: offset and key."""
    span = F.least(F.col("size"), F.lit(shingle))
    spans = [F.when(span == k, shingle_at("passage", F.col("offset"), k)) for k in range(1, shingle + 1)]
    return (windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - span)))
            .withColumns({"span": span, "key": F.coalesce(*spans)}))


def shared_places(docs: DataFrame, keys: DataFrame, spans: list[int], window: int) -> DataFrame:
    """One row per document (with place NULL) and per place where a shingle of
    ``keys`` begins: key and nearby, the words from ``first`` on that any window
    with that shingle can cover."""
    read = docs.select("doc_id", F.xxhash64("text").alias("text_key"), plain_words(F.col("text")).alias("words"))
    places = read.select("*", F.posexplode_outer("words").alias("place", "word"))
    if len(spans) == 1:
        places = places.withColumns({"span": F.lit(spans[0]), "key": shingle_at("words", F.col("place"), spans[0])})
    else:
        each = [F.struct(F.lit(k).alias("span"), shingle_at("words", F.col("place"), k).alias("key")) for k in spans]
        places = places.select("*", F.inline(F.array(*each)))
    begins = (F.coalesce("place", F.lit(0)) == 0) & (F.col("span") == spans[0])
    first = F.greatest(F.col("place") - window, F.lit(0))
    found = (places.join(F.broadcast(keys.withColumn("known", F.lit(True))), ["key", "span"], "left")
             .filter(F.col("known") | begins))
    return found.select(
        "doc_id", "text_key", F.size("words").alias("n_words"), begins.alias("begins"), "place",
        F.when(F.col("known"), F.col("key")).alias("key"), first.alias("first"),
        F.when(F.col("known"), F.slice("words", first + 1, F.lit(2 * window))).alias("nearby"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """What each document (doc_id, text) shares with ``items`` (item_id, text):
    doc_id, n_words, n_hit (words inside an occurrence of a window), item_ids
    (the items with such windows, sorted as text).

    An item of fewer words than a window is one window. NULL and empty texts
    have no words and share nothing. Rows that repeat an item_id count as one
    item; those without one mark words but are not listed. Repeated document
    rows each get their own result.
    """
    windows = stored(item_windows(items, window), "item-windows")
    shingles = window_shingles(windows, shingle)
    keys = stored(shingles.select("key", "span").distinct(), "item-shingles")
    spans = sorted((row.span for row in keys.select("span").distinct().collect()), reverse=True) or [shingle]
    rounds = max(1, -(-keys.count() // BROADCAST_SHINGLES))
    blocks = [shared_places(docs, keys.filter(F.pmod("key", F.lit(rounds)) == k), spans, window) for k in range(rounds)]
    blocks = blocks[:1] + [block.filter("key is not null").withColumn("begins", F.lit(False)) for block in blocks[1:]]
    places = stored(reduce(DataFrame.union, blocks), "shared-places")

    matches = places.filter("key is not null")
    rarity = matches.groupBy("key").agg(F.count("*").alias("times"))
    # A window with a shingle that no document holds finds no partner.
    rarest = (shingles.join(rarity, "key", "left").groupBy("passage", "size", "item_ids")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "key", "offset")).alias("rare"))
              .filter("rare.times > 0").select("passage", "size", "item_ids", "rare.key", "rare.offset"))
    start = F.col("place") - F.col("offset")
    hits = (matches.join(rarest, "key")
            .filter((F.col("n_words") >= F.col("size")) & (start >= 0) & (start + F.col("size") <= F.col("n_words")))
            .filter(F.slice("nearby", start - F.col("first") + 1, F.col("size")) == F.col("passage"))
            .select("doc_id", "text_key", start.alias("start"), (start + F.col("size")).alias("end"), "item_ids"))
    before = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(before), F.lit(0))
    shared = (hits.withColumn("fresh", F.greatest(F.col("end") - F.greatest("start", covered), F.lit(0)))
              .groupBy("doc_id", "text_key")
              .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
              .withColumnRenamed("doc_id", "shared_id"))
    each = places.filter("begins").select("doc_id", "text_key", F.col("n_words").cast("long").alias("n_words"))
    return each.join(shared, (each.text_key == shared.text_key) & each.doc_id.eqNullSafe(F.col("shared_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
