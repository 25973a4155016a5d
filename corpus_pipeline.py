"""Turns raw documents into a training corpus.

Every stage takes the documents that the stage before it kept and returns what it keeps itself:
documents with an identified language, one of each group of near duplicates, those without
benchmark items, all with pseudonyms for personal data, and a sample with evened-out weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionbars.llm import decontamination, language_id, mixing, near_duplicates, pseudonyms
from sessionbars.sources.store import cut_lineage

#: Replace this with a secret of your own; pseudonyms can be undone by whoever knows it.
PSEUDONYM_KEY = b"replace this key"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a known language, which becomes their `lang`; texts without a letter go."""
    return language_id.keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.keep_one_of_each_group(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, PSEUDONYM_KEY, count_col=None)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample of half the tokens with evened-out sources, languages and text forms, and its weights."""
    return mixing.mix_corpus(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
