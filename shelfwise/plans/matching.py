"""Match the products of two chains by the words of their names.

Names are compared as sets of words, each distinct set once however many products
carry it. Two sets of which at least half is shared have a word in common among
the rarer half of either, so only these words are joined: frequent ones such as a
pack size or a brand never bring whole catalogs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def name_words(name: str) -> Column:
    """The distinct words of a name in lower case, sorted; none for NULL."""
    found = F.transform(F.regexp_extract_all(name, F.lit(WORD), F.lit(0)), F.lower)
    return F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>"))


def rare_words(names: DataFrame, counts: DataFrame) -> DataFrame:
    """Each set of words beside its rarer half: one row for each such word."""
    by_rarity = F.array_sort(F.collect_list(F.struct("names", "word")))
    ranked = names.select("words", F.explode("words").alias("word")).join(counts, "word").groupBy("words").agg(by_rarity.alias("ranked"))
    half = F.slice("ranked.word", F.lit(1), F.floor(F.size("words") / 2).cast("int") + 1)
    return ranked.select("words", F.explode(half).alias("word"))


def similar_names(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """For each of their sets of words, ours that are most similar, ties included,
    if at least half of all words are shared: their_words, words, similarity."""
    counts = (ours.union(theirs).select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("names")))
    left = rare_words(theirs, counts).withColumnRenamed("words", "their_words")
    sizes = F.size("words"), F.size("their_words")
    pairs = (left.join(rare_words(ours, counts), "word").filter(2 * F.least(*sizes) >= F.greatest(*sizes))
             .select("their_words", "words").distinct())
    shared = F.size(F.array_intersect("words", "their_words"))
    similarity = shared / (sizes[0] + sizes[1] - shared)
    best = Window.partitionBy("their_words").orderBy(F.desc("similarity"))
    return (pairs.withColumn("similarity", similarity).filter("similarity >= 0.5")
            .withColumn("place", F.rank().over(best)).filter("place = 1").drop("place"))


def match_products(theirs: DataFrame, ours: DataFrame) -> DataFrame:
    """For each cleaned product of the other chain (product_id, product_name, price)
    our product with the most similar name; ties go to the nearest price, then the
    smallest id. Without a name at least half alike, our columns are NULL.

    Prices are compared by distinct value: the nearest one is the last below or the
    first above in one order, so a name that many products share on both sides
    does not pair them all.
    """
    theirs, ours = (side.filter(F.col("product_id").isNotNull()).select("product_id", "product_name", "price")
                    .withColumn("words", name_words("product_name")) for side in (theirs, ours))
    alike = similar_names(*(side.select("words").distinct() for side in (ours, theirs)))
    offers = (alike.join(ours.groupBy("words", "price").agg(F.min("product_id").alias("product_id")), "words")
              .groupBy("their_words", "price").agg(F.min("product_id").alias("product_id"), F.max("similarity").alias("similarity"))
              .withColumn("offer", F.struct("price", "product_id", "similarity")))
    asked = theirs.select(F.col("words").alias("their_words"), "price").distinct().withColumn("asked", F.lit(True))
    by_price = Window.partitionBy("their_words").orderBy("price")
    below = F.last("offer", ignorenulls=True).over(by_price.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("offer", ignorenulls=True).over(by_price.rangeBetween(Window.currentRow, Window.unboundedFollowing))

    def distance(offer: str) -> Column:
        return F.when(F.col(offer).isNotNull(), F.struct(
            F.abs(F.col("price") - F.col(offer).price).alias("gap"), F.col(offer).product_id.alias("product_id"),
            F.col(offer).similarity.alias("similarity")))

    nearest = (offers.select("their_words", "price", "offer").unionByName(asked, allowMissingColumns=True)
               .withColumns({"below": below, "above": above}).filter("asked")
               .select(F.col("their_words").alias("words"), "price", F.least(distance("below"), distance("above")).alias("match")))
    named = ours.select("product_id", "product_name", "price")
    return (theirs.select(F.col("product_id").alias("sister_product_id"), F.col("product_name").alias("sister_name"), "price", "words")
            .join(nearest, ["words", "price"], "left")
            .select("sister_product_id", "sister_name", F.col("price").alias("sister_price"), "match.product_id", "match.similarity")
            .join(named, "product_id", "left")
            .select("sister_product_id", "sister_name", "sister_price", "product_id", "product_name", "price", "similarity"))
