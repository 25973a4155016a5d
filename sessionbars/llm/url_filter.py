"""URL verdicts by path rules and, for all other hosts, exact list membership in a Bloom filter cascade."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import mix
from sessionbars.llm.columns import free_name
from sessionbars.sources.store import cut_lineage

#: Keys of a shard, about. Each shard's cascade is built in one task.
SHARD_KEYS = 1_000_000
#: Cascades travel to the tasks up to this many listed keys (some 200 MB); a longer list is joined.
MOST_LISTED = 100_000_000

#: Words that mark a site as unwanted when its name holds them between dots or hyphens.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")
#: Verdict, then host and path.
PATH_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null and where `://` is missing."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _PARTS, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct (verdict, rule) of the longest rule whose host is the URL's or above it and whose path starts the URL's."""
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


class Cascade:
    """Exact membership of 64-bit keys out of a known universe.

    Level 1 holds the listed keys, level 2 the other keys that level 1 lets through by mistake, level
    3 the listed keys that level 2 lets through, and so on until a level makes no mistake. The
    number of levels that a key passes in a row is odd if it is listed.
    """

    def __init__(self, listed: np.ndarray, others: np.ndarray):
        self.levels: list[tuple[np.ndarray, int, int]] = []
        inside, outside = np.unique(listed), np.setdiff1d(others, listed)
        while len(inside):
            probes = min(16, max(1, round(math.log2(max(1, len(outside)) / len(inside))) + 1))
            size = max(64, math.ceil(len(inside) * probes * 1.45))
            bits = np.zeros(size, dtype=bool)
            for places in self._places(inside, len(self.levels), probes, size):
                bits[places] = True
            self.levels.append((np.packbits(bits), probes, size))
            inside, outside = outside[self._passes(outside, len(self.levels) - 1)], inside

    @staticmethod
    def _places(keys: np.ndarray, level: int, probes: int, size: int) -> Iterator[np.ndarray]:
        for salt in mix(np.arange(probes, dtype=np.uint64) + np.uint64(64 * level + 1)):
            yield (mix(keys ^ salt) % np.uint64(size)).astype(np.int64)

    def _passes(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits, probes, size = self.levels[level]
        held = [(bits[p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1 for p in self._places(keys, level, probes, size)]
        return reduce(np.bitwise_and, held).astype(bool)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        going, depth = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64)
        for level in range(len(self.levels)):
            going = going[self._passes(keys[going], level)]
            depth[going] += 1
        return depth % 2 == 1


def mark_listed(rows: DataFrame, key: str, keys: DataFrame, to: str) -> DataFrame:
    """Add the boolean column `to`: whether a row's key is listed.

    keys: column `key` with every key of the rows, and the boolean `listed`. Keys are told apart by their 64-bit hash.
    """
    hashed = (keys.groupBy(F.xxhash64("key").alias("hash"))
              .agg(F.max("listed").alias("listed")).transform(cut_lineage))
    total, on_list = hashed.agg(F.count("*"), F.count_if(F.col("listed"))).first()
    if on_list > MOST_LISTED:
        found = hashed.where("listed").select(F.col("hash").alias(f"{to}_hash"), F.lit(True).alias(to))
        return rows.join(found, F.xxhash64(key) == F.col(f"{to}_hash"), "left").drop(f"{to}_hash")
    shards = total // SHARD_KEYS + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        hashes, flag = rows["hash"].to_numpy().view(np.uint64), rows["listed"].to_numpy(dtype=bool)
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "filter": [pickle.dumps(Cascade(hashes[flag], hashes[~flag]))]})

    built = (hashed.withColumn("shard", F.pmod(F.col("hash"), F.lit(shards)).cast("int")).groupBy("shard")
             .applyInPandas(build, "shard int, filter binary").collect())
    sent = keys.sparkSession.sparkContext.broadcast({row.shard: bytes(row["filter"]) for row in built})

    @F.pandas_udf("boolean")
    def ask(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        filters = {shard: pickle.loads(packed) for shard, packed in sent.value.items()}
        for asked in parts:
            signed = asked.to_numpy(dtype=np.int64)
            found, shard = np.zeros(len(signed), dtype=bool), signed % shards
            for k in np.unique(shard):
                if k in filters:
                    found[shard == k] = filters[k].contains(signed[shard == k].view(np.uint64))
            yield pd.Series(found)

    return rows.withColumn(to, ask(F.xxhash64(key)))


def judge_urls(pages: DataFrame, listed: Column, rules: tuple[tuple[str, str], ...] = PATH_RULES, url_col: str = "url") -> DataFrame:
    """Allow or block every URL.

    listed: whether a host is on the block list, as an expression over the column `host`. It is asked once
    for each distinct host; all pages then get their answer from a Bloom filter cascade over these
    hosts, which makes no mistake on them and needs no join.

    Returns all columns of pages with host, path, rule (the longest path rule that fits, else null) and
    verdict: the rule's, else `block` for listed hosts and `allow` for others. Columns of pages with
    these names are replaced. Null URLs and those without `://` have an empty host and path and are
    judged like any other. Repeated rows get the same result.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path})
    hosts = pages.select("host").distinct().select(F.col("host").alias("key"), F.coalesce(listed, F.lit(False)).alias("listed"))
    on_list = free_name(pages, "on_list")
    pages = mark_listed(pages, "host", hosts, on_list)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    otherwise = F.when(F.col(on_list), "block").otherwise("allow")
    return pages.withColumns({"rule": rule["rule"], "verdict": F.coalesce(rule["verdict"], otherwise)}).drop(on_list)


def pages_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for the URL of every page; sites with an unwanted word in their name are listed."""
    listed = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, LISTED_WORDS)))
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), listed).select("page_id", "host", "path", "rule", "verdict")
