"""Find licence texts and notices in documents by their word pairs.

Texts are normalised to lower-case letters and digits, so line breaks and marks
of a comment do not matter. A passage of a document is compared with a licence
template by the Dice coefficient of their sets of word pairs, 2 * shared / (own +
template's). Passages can lie anywhere. One that reaches the least coefficient
must hold some of the template's rarest pairs, so only these anchors are looked
up; each tells where in the document the template would begin. A passage that
the document's end leaves too short is left out before it is compared.
A passage thus begins where one of its anchors stands in its place.
Where several licences fit the same place, the closest counts.
Everything runs as Spark SQL expressions; only the templates' anchors are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.license_texts import TEMPLATES

LEAST_DICE = 0.8
SAME_PLACE = 8


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
        F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))


def anchors(templates: DataFrame, least: float) -> DataFrame:
    """Each template's rarest word pairs, with where they stand in it: as many as
    no passage with the ``least`` coefficient can lack. Rare are those that few
    templates have, then the longest."""
    known = (templates.select("license", normal_words(F.col("template")).alias("template_words")).filter(F.size("template_words") > 1)
             .distinct().withColumn("wanted", word_pairs(F.col("template_words"))))
    pair = F.concat_ws(" ", "word", F.get("template_words", F.col("place") + 1))
    places = (known.select("*", F.posexplode("template_words").alias("place", "word")).filter(F.col("place") < F.size("template_words") - 1)
              .withColumn("pair", pair))
    shared = places.groupBy("pair").agg(F.count_distinct("template_words").alias("templates"))
    spread = places.join(shared, "pair")
    own = Window.partitionBy("license", "template_words").orderBy("templates", F.desc(F.length("pair")), "pair")
    needed = F.size("wanted") - F.ceil(F.size("wanted") * (least / (2 - least)) - 1e-9) + 1
    return (spread.withColumn("rank", F.dense_rank().over(own)).filter(F.col("rank") <= needed)
            .select("license", "wanted", F.size("template_words").alias("length"), "place",
                    F.xxhash64("word", F.get("template_words", F.col("place") + 1)).alias("key")))


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """One row per document and licence found in it: doc_id, license, dice (of
    the closest passage), passage (its normalised words) and places (how many
    passages match).

    ``templates`` are (licence, text) pairs, TEMPLATES by default. NULL and empty
    texts match nothing, nor does a text of a single word. Repeated document
    rows count their passages once.
    """
    spark = docs.sparkSession
    known = anchors(spark.createDataFrame(templates or TEMPLATES, "license string, template string"), least)
    known = known.withColumnRenamed("place", "ahead")
    words = docs.select("doc_id", normal_words(F.col("text")).alias("words"))
    following = F.get("words", F.col("place") + 1)
    places = (words.select("*", F.posexplode("words").alias("place", "word"))
              .withColumn("key", F.xxhash64("word", following)))
    begin = F.greatest(F.col("place") - F.col("ahead"), F.lit(0))
    found = (places.join(F.broadcast(known), "key").withColumn("begin", begin)
             .filter(F.least(F.size("words") - F.col("begin"), F.col("length")) - 1 >= F.size("wanted") * (least / (2 - least)) - 1e-9)
             .select("doc_id", "license", "wanted", "begin", F.slice("words", F.col("begin") + 1, F.col("length")).alias("passage"))
             .transform(once, "pairs", word_pairs(F.col("passage")))
             .withColumn("dice", 2 * F.size(F.array_intersect("pairs", "wanted")) / (F.size("pairs") + F.size("wanted")))
             .filter(F.col("dice") >= least)
             .groupBy("doc_id", "license", "begin").agg(F.max(F.struct("dice", "passage")).alias("best")))
    # Passages of one licence that overlap by half are one place, at its closest.
    before = Window.partitionBy("doc_id", "license").orderBy("begin")
    apart = F.coalesce(2 * (F.col("begin") - F.lag("begin").over(before)) >= F.size("best.passage"), F.lit(True))
    spots = (found.withColumn("spot", F.sum(apart.cast("int")).over(before))
             .groupBy("doc_id", "license", "spot").agg(F.max(F.struct("best.dice", "best.passage", "begin")).alias("best")))
    nearby = Window.partitionBy("doc_id").orderBy("best.begin").rangeBetween(-SAME_PLACE, SAME_PLACE)
    return (spots.withColumn("closest", F.max("best.dice").over(nearby)).filter(F.col("best.dice") >= F.col("closest"))
            .groupBy("doc_id", "license").agg(F.max("best").alias("best"), F.count("*").alias("places"))
            .select("doc_id", "license", "best.dice", F.array_join("best.passage", " ").alias("passage"), "places"))


def once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row: filters on it are
    not moved before the step, which would compute it again for each."""
    return rows.select("*", F.explode(F.array(value)).alias(name))
