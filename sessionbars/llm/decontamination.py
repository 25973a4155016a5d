"""Finds short test items inside documents: size-partitioned MinHash search, then exact containment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.columns import free_name
from sessionbars.llm.native_words import normal_words, shingles
from sessionbars.sources.store import cut_lineage

#: Tables up to this many rows of two integers (some 64 MB) are sent to every task; larger ones are shuffled.
SENT_ROWS = 2_000_000


def _sent_if_small(table: DataFrame) -> DataFrame:
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= SENT_ROWS else table


def _text_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Rows (text_key, shingle) of texts (text_key, text)."""
    return (texts.select("text_key", normal_words(F.col("text")).alias("words"))
            .select("text_key", F.explode(shingles(F.col("words"), size)).alias("shingle")))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find the items of which a document holds at least `percent` of the distinct word shingles.

    Returns rows (id, item id, item_shingles, found_shingles), one for each document row and item. Words
    are runs of letters and digits in lower case. An item with fewer than `shingle_words` words is one
    shingle and only matches documents of just these words; null and empty texts match nothing.
    Repeated items and rows are each reported; null ids are reported as null.

    The MinHash sketch of an item is its lowest shingle hashes. Items are partitioned by size, a power
    of two, and a partition's sketches hold one hash more than its largest item may miss, so every document
    that holds enough of an item meets its sketch. All shingles of all documents are looked up in the
    sketches; only texts that hit are read again and counted in full. Equal texts count once.
    """
    sized = (items.select(F.col(item_id_col).alias("item_id"), normal_words(F.col(item_text_col)).alias("words"))
             .select("item_id", F.array_sort(F.array_distinct(shingles(F.col("words"), shingle_words))).alias("all"))
             .withColumn("n", F.size("all")).where("n > 0").withColumn("item", F.xxhash64("all")))
    distinct = sized.dropDuplicates(["item"])
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    sketch = F.slice("all", F.lit(1), F.least(F.col("n"), F.floor(largest * (100 - percent) / 100) + 1).cast("int"))
    sketches = _sent_if_small(distinct.select(F.explode(sketch).alias("shingle"), "item"))
    full = _sent_if_small(distinct.select(F.explode("all").alias("shingle"), "item", "n"))

    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    candidates = _text_shingles(texts, shingle_words).join(sketches, "shingle").select("text_key", "item").distinct().transform(cut_lineage)
    again = texts.join(candidates.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    found = (_text_shingles(again, shingle_words).join(full, "shingle").groupBy("text_key", "item", "n")
             .agg(F.count_distinct("shingle").alias("found")).join(candidates, ["text_key", "item"], "left_semi")
             .where(100 * F.col("found") >= percent * F.col("n")))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key")).join(found, "text_key")
            .join(sized.select("item_id", "item"), "item")
            .select(F.col("id").alias(id_col), F.col("item_id").alias(item_id_col), F.col("n").alias("item_shingles"), F.col("found").alias("found_shingles")))


def without_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no test item; equal texts share their fate. All columns are returned."""
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    hit = contained_items(keyed, items, key, text_col).select(key).distinct()
    return keyed.join(hit, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def documents_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contained_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
