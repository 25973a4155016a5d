"""Finds licence notices in texts by the Dice coefficient over word bigrams."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.native_words import normal_words, shingles
from sessionbars.sources.store import cut_lineage

#: Usual notices, by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)
PERCENT = 80


def usual_templates() -> list[tuple[str, str]]:
    """SPDX identifier and text of usual notices, full licences and the headers of source files."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name)
    return [*NOTICES, *((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in files if f.name.endswith(".txt"))]


def _rare_bigrams(known: DataFrame, percent: int) -> DataFrame:
    """Bigrams of which every match of a template has at least one, with their places in the template.

    A match lacks at most n - low of a template's n bigrams, so one more than that is enough. Those with
    the longest words are taken, as they are the rarest in other texts.
    """
    def place(bigram: Column, k: Column) -> Column:
        first, second = F.get("words", k), F.coalesce(F.get("words", k + 1), F.lit(""))
        longer = F.when(F.length(second) > F.length(first), second).otherwise(first)
        return F.struct(k.alias("place"), bigram.alias("bigram"), (F.length(first) + F.length(second)).alias("letters"), longer.alias("word"))

    places = known.select("template_id", "span", "n", F.inline(F.transform("run", place)))
    rank = F.dense_rank().over(Window.partitionBy("template_id").orderBy(F.desc("letters"), "bigram"))
    return places.withColumn("rank", rank).where(F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / (200 - percent)) + 1).drop("rank", "letters")


def _texts_with_marks(docs: DataFrame, rare: DataFrame) -> DataFrame:
    """The texts that hold a rare bigram, with its places; no other text can match a template.

    The bigrams of the few templates, and the longer word of each, are written into the plan as sets. So most
    other texts end at their words, before any bigram is built.
    """
    bigrams, telling = ([r[0] for r in rare.select(c).distinct().collect()] for c in ("bigram", "word"))
    if not bigrams:
        return docs.limit(0).select(F.monotonically_increasing_id().alias("row"), "id", "text", *[F.array().cast(t).alias(c) for c, t in (
            ("words", "array<string>"), ("own", "array<bigint>"), ("marks", "array<struct<at:int,bigram:bigint>>"))])
    hashed = (docs.select("id", "text", normal_words(F.col("text")).alias("words")).where(F.expr(f"exists(words, w -> w in ({', '.join(map(repr, telling))}))"))
              .select("id", "text", "words", shingles(F.col("words"), 2).alias("own")))
    places = F.expr(f"transform(own, (b, k) -> if(b in ({', '.join(f'{b}L' for b in bigrams)}), struct(k as at, b as bigram), null))")
    marked = hashed.select(F.monotonically_increasing_id().alias("row"), "*", F.array_compact(places).alias("marks"))
    return cut_lineage(marked.where(F.size("marks") > 0))


def _passages(texts: DataFrame, rare: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Runs of words, as long as a template, that match it: id, part, license_id and dice; of overlapping ones the best."""
    start = F.col("m.at") - F.col("place")
    tries = (texts.select("row", F.explode("marks").alias("m")).join(F.broadcast(rare), F.col("m.bigram") == F.col("bigram"))
             .select("row", "template_id", "span", "n", start.alias("start")).distinct())
    first, last = F.greatest(F.col("start"), F.lit(0)), F.least(F.col("start") + F.col("span"), F.size("own"))
    windows = (tries.join(texts.select("row", "id", "words", "own"), "row")
               .where((last - first) * (200 - percent) >= F.col("n") * percent)
               .select("row", "id", "template_id", first.alias("first"), last.alias("last"),
                       F.array_distinct(F.slice("own", first + 1, last - first)).alias("own"), F.slice("words", first + 1, last - first + 1).alias("words")))
    matches = (windows.join(F.broadcast(known.select("template_id", "license_id", "template")), "template_id")
               .withColumn("dice", _dice()).where(F.col("dice") * 100 >= percent)
               .select("row", "id", "license_id", "first", "last", "dice", F.array_join("words", " ").alias("part")))
    # Passages compete only within a run of overlapping ones.
    by_place = Window.partitionBy("row").orderBy("first", "last", "license_id")
    reach = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    runs = matches.withColumn("_new", F.when(F.col("first") > reach, 1).otherwise(0)).withColumn("_run", F.sum("_new").over(by_place))
    place = F.struct((-F.col("dice")).alias("order"), "license_id", "first", "last", "part")
    found = runs.groupBy("row", "id", "_run").agg(F.sort_array(F.collect_set(place)).alias("places"))
    free = F.aggregate("places", F.slice("places", 1, 0), lambda kept, new: F.when(
        F.exists(kept, lambda old: (old["first"] <= new["last"]) & (new["first"] <= old["last"])), kept).otherwise(F.concat(kept, F.array(new))))
    return found.select("id", F.explode(free).alias("p")).select("id", "p.part", "p.license_id", (-F.col("p.order")).alias("dice"))


def _dice() -> Column:
    return 2 * F.size(F.array_intersect("own", "template")) / (F.size("own") + F.size("template"))


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """Find licence templates in all texts: as lines, as paragraphs and as passages anywhere in a text.

    templates: license_id and text, a table small enough to be sent to every task; several texts may
    share an id. A part of a text matches a template if twice their common word bigrams make up at least
    `percent` of both sizes together; of several templates the best counts, on a tie the first id.
    Lines and paragraphs may be longer or shorter than the template. Passages have its number of words,
    wherever lines break, and are compared around every bigram of a few that a match can't lack.

    Returns rows (id, license_id, dice, n_places, matched_text) per document and licence: the best
    score, the number of different lines and paragraphs that match or of different passages, whichever
    is larger, and the text of the best; a passage is given as its words. Words are runs of letters and
    digits in lower case; a part of one word is one bigram. Null and empty texts have no rows, nor do
    texts without a notice. Rows that repeat an id are taken together.
    """
    bigrams = F.array_distinct(shingles(F.col("words"), 2))
    low, high = (F.ceil(F.col("n") * percent / (200 - percent)), F.floor(F.col("n") * (200 - percent) / percent))
    known = cut_lineage(templates.select("license_id", normal_words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct())
    known = cut_lineage(known.select("license_id", "words", shingles(F.col("words"), 2).alias("run"), bigrams.alias("template"))
                        .select("*", F.xxhash64("license_id", "words").alias("template_id"), F.size("run").alias("span"), F.size("template").alias("n")))
    rare = cut_lineage(_rare_bigrams(known, percent))
    texts = _texts_with_marks(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), rare)
    sizes = F.broadcast(known.select("template_id", F.explode(F.sequence(low, high)).alias("size")))
    parts = F.array_distinct(F.concat(F.split("text", r"\n"), F.split("text", r"\n[ \t\r]*\n")))
    units = (texts.select("id", F.explode(parts).alias("part")).where("part <> ''")
             .select("id", "part", normal_words(F.col("part")).alias("words"))
             .select("id", "part", bigrams.alias("own")).withColumn("size", F.size("own").cast("long")))
    matches = (units.join(sizes, "size").join(F.broadcast(known.select("template_id", "license_id", "template")), "template_id")
               .withColumn("dice", _dice()).where(F.col("dice") * 100 >= percent))
    best = (matches.groupBy("id", "part").agg(F.min(F.struct((-F.col("dice")).alias("order"), "license_id")).alias("best"))
            .select("id", "part", F.col("best.license_id").alias("license_id"), (-F.col("best.order")).alias("dice")))
    both = best.withColumn("passage", F.lit(0)).unionByName(_passages(texts, rare, known, percent).distinct().withColumn("passage", F.lit(1)))
    return (both.groupBy("id", "license_id")
            .agg(F.max("dice").alias("dice"), F.greatest(F.count_if(F.col("passage") == 0), F.count_if(F.col("passage") == 1)).alias("n_places"),
                 F.min(F.struct((-F.col("dice")).alias("order"), "passage", "part")).alias("first"))
            .select(F.col("id").alias(id_col), "license_id", "dice", "n_places", F.col("first.part").alias("matched_text")))


def documents_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.createDataFrame(usual_templates(), "license_id string, text string"))
