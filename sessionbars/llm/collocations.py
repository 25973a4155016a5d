"""Phrases whose words belong together, mined with stripes.

A stripe is the counter of the words that follow a prefix. Tasks count stripes of their own texts, and
equal prefixes are merged entry by entry. The stripes of prefixes of no, one and two words hold all that the scores
need: the phrases (prefix and next word) with their counts, how often each prefix occurs (its own entry in the stripe
of the shorter prefix; the total of the shortest is the number of words), and the largest count among the longer phrases
that contain a phrase.

A phrase can only be frequent if its parts are. So each length only counts what extends frequent phrases of the
length before; those are looked up in a bit table of fixed size. A false hit there costs a count that is dropped later.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.lanes import pieces
from sessionbars.llm.text import mix, word_hashes
from sessionbars.sources.store import cut_lineage
from sessionbars.sources.tables import spread

#: Between words of different pieces; no word can hold it.
BREAK = b"."
_TO_PIECES = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)
#: Bits of the table of frequent phrases (8 MB).
BITS = 1 << 26
#: Stripes of prefixes that make up at least 1 / HOT of all words are split by their next words into this many
#: parts, so that no task merges all followers of a hot prefix. There are at most HOT such prefixes of each length.
HOT = 1024
PARTS = 256
TEXT_BYTES = 1 << 23
UNKNOWN_LANG = "und"
STRIPES = "lang string, prefix string, part int, next array<string>, count array<long>"
MERGED = STRIPES + ", mark array<long>, total long"
_PLACE = np.array([0x9E3779B97F4A7C15 * (2 * k + 3) % 2**64 | 1 for k in range(32)], dtype=np.uint64)


@dataclass
class Frequent:
    """The frequent phrases of one length, as set bits of a table whose size doesn't depend on the data, and the hot ones."""

    bits: np.ndarray
    hot: np.ndarray


def _marks(lang: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """A place in the bit table for each phrase, from the hashes of its language and words."""
    total = lang.copy()
    for place, word in zip(_PLACE, words):
        total += word * place
    return (mix(total) % np.uint64(BITS)).astype(np.int64)


class Tokens:
    """The words of several texts in a row, with breaks between pieces, and the phrases among them that may be frequent."""

    def __init__(self, texts: list[bytes], langs: list[str], known: list[Frequent]):
        found = [t.translate(_TO_PIECES).replace(BREAK, b" . ").split() + [BREAK] for t in texts]
        size = [len(f) for f in found]
        words = pa.array([w for f in found for w in f], pa.binary()).dictionary_encode()
        self.code = words.indices.to_numpy()
        self.words = words.dictionary
        self.word_hash = word_hashes(self.words.to_pylist())
        self.is_word = self.code != self.words.index(BREAK).as_py()
        names = pa.array(langs).dictionary_encode()
        self.langs = names.dictionary
        self.lang = np.repeat(names.indices.to_numpy(), size)
        self.lang_hash = word_hashes([n.encode() for n in self.langs.to_pylist()])
        self.known = known

    def phrases(self, length: int) -> np.ndarray:
        """For each position the number of the phrase of `length` words that starts there, or -1 if it can't be frequent.

        Sets `parts`, the number of parts of each phrase's stripe.
        """
        if not length:
            self.parts = np.full(len(self.langs), PARTS)
            return np.where(self.is_word, self.lang, -1).astype(np.int64)
        shorter = self.phrases(length - 1)
        end = len(self.code) - length + 1
        if length == 1:
            at, key = np.flatnonzero(self.is_word), self.lang[self.is_word].astype(np.int64) * len(self.words) + self.code[self.is_word]
        else:
            at = np.flatnonzero((shorter[:end] >= 0) & (shorter[1:end + 1] >= 0))
            key = shorter[at] * (shorter.max(initial=0) + 1) + shorter[at + 1]
        _, first, number = np.unique(key, return_index=True, return_inverse=True)
        first = at[first]
        mark = _marks(self.lang_hash[self.lang[first]], [self.word_hash[self.code[first + k]] for k in range(length)])
        is_known = (self.known[length - 1].bits[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1
        self.parts = np.where(np.isin(mark, self.known[length - 1].hot), PARTS, 1)
        out = np.full(len(self.code), -1, dtype=np.int64)
        out[at[is_known[number]]] = number[is_known[number]]
        return out

    def stripes(self, length: int) -> pa.RecordBatch:
        """The followers of each prefix of `length` words, as far as they may make a frequent phrase with it."""
        prefix = self.phrases(length)
        follower = np.where(self.is_word, self.code, -1)
        if length:
            goes_on = prefix[1:len(prefix) - length + 1] >= 0  # all but the first word of the longer phrase
            follower = np.append(np.where(goes_on, self.code[length:], -1), np.full(length, -1))
        at = np.flatnonzero((prefix >= 0) & (follower >= 0))
        code = follower[at].astype(np.int64)
        part = (self.word_hash >> np.uint64(40)).astype(np.int64)[code] % self.parts[prefix[at]]
        many = len(self.words)
        key, first, count = np.unique((prefix[at] * PARTS + part) * many + code, return_index=True, return_counts=True)
        group, code = key // many, key % many
        start = np.flatnonzero(np.diff(group, prepend=-1))
        offsets = pa.array(np.append(start, len(group)), pa.int32())
        head = at[first[start]]
        names = [self.words.take(pa.array(self.code[head + k])) for k in range(length)]
        text = pc.binary_join_element_wise(*names, b" ") if names else pa.array([b""] * len(start), pa.binary())
        followers = self.words.take(pa.array(code)).cast(pa.string())
        return pa.record_batch({
            "lang": self.langs.take(pa.array(self.lang[head])), "prefix": text.cast(pa.string()), "part": pa.array(group[start] % PARTS, pa.int32()),
            "next": pa.ListArray.from_arrays(offsets, followers), "count": pa.ListArray.from_arrays(offsets, pa.array(count, pa.int64()))})


def _count(length: int, known: list[Frequent]) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = iter(batch.column(0).to_pylist()), (t or b"" for t in batch.column(1).to_pylist())
            for some in pieces(texts, TEXT_BYTES):
                yield Tokens(some, [next(langs) for _ in some], known).stripes(length)
    return run


def _merge_neighbours(rows: pa.Table) -> pa.Table:
    """One stripe for each run of rows with the same language, prefix and part; equal followers are added up."""
    rows = rows.combine_chunks()
    names = [rows[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "prefix", "part")]
    start = np.flatnonzero(np.any([np.diff(n, prepend=-1) != 0 for n in names], axis=0))
    size = pc.list_value_length(rows["next"]).to_numpy()
    group = np.repeat(np.repeat(np.arange(len(start)), np.diff(np.append(start, len(rows)))), size)
    word = pc.list_flatten(rows["next"]).combine_chunks().dictionary_encode()
    count = pc.list_flatten(rows["count"]).to_numpy()
    key = group * max(1, len(word.dictionary)) + word.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=-1))
    offsets = pa.array(np.searchsorted(group[order][first], np.arange(len(start) + 1)), pa.int32())
    return pa.table({**{c: rows[c].take(pa.array(start)) for c in ("lang", "prefix", "part")},
                     "next": pa.ListArray.from_arrays(offsets, word.dictionary.take(word.indices.take(pa.array(order[first])))),
                     "count": pa.ListArray.from_arrays(offsets, pa.array(np.add.reduceat(count[order], first), pa.int64()))})


def _finished(stripes: pa.Table, length: int, least: int) -> pa.RecordBatch:
    """Stripes with their frequent followers only, and each of these phrases' place in the bit table."""
    size = pc.list_value_length(stripes["next"]).to_numpy()
    count, word = pc.list_flatten(stripes["count"]).to_numpy(), pc.list_flatten(stripes["next"]).combine_chunks()
    kept = np.flatnonzero(count >= least)
    row, word = np.repeat(np.arange(len(stripes)), size)[kept], word.take(pa.array(kept))
    used, place = np.unique(row, return_inverse=True)
    before = [w for p in stripes["prefix"].take(pa.array(used)).to_pylist() for w in p.encode().split()]
    hashes = word_hashes(before).reshape(len(used), length)[place]
    lang = word_hashes([n.encode() for n in stripes["lang"].take(pa.array(used)).to_pylist()])[place]
    mark = _marks(lang, [*hashes.T, word_hashes([w.encode() for w in word.to_pylist()])])
    offsets = pa.array(np.searchsorted(row, np.arange(len(stripes) + 1)), pa.int32())
    lists = {"next": word, "count": pa.array(count[kept]), "mark": pa.array(mark)}
    out = pa.table({**{c: stripes[c] for c in ("lang", "prefix", "part")}, **{c: pa.ListArray.from_arrays(offsets, v) for c, v in lists.items()},
                    "total": np.add.reduceat(count, np.cumsum(size) - size)})
    return out.combine_chunks().to_batches()[0]


def _merge(length: int, least: int) -> object:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last stripe may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                merged = _merge_neighbours(pa.concat_tables([held, new.cast(held.schema)]) if held is not None else new)
                if len(merged) > 1:
                    yield _finished(merged.slice(0, len(merged) - 1), length, least)
                held = merged.slice(len(merged) - 1)
        if held is not None:
            yield _finished(held, length, least)
    return run


def count_stripes(docs: DataFrame, length: int, known: list[Frequent], least: int) -> DataFrame:
    """The merged stripes of all prefixes of `length` words, with the followers that occur at least `least` times."""
    local = docs.mapInArrow(_count(length, known), STRIPES)
    return cut_lineage(local.repartition("lang", "prefix", "part").sortWithinPartitions("lang", "prefix", "part").mapInArrow(_merge(length, least), MERGED))


def _frequent(stripes: DataFrame, n_words: int) -> Frequent:
    """The frequent phrases of stripes, for the tasks that count longer ones."""
    marks = stripes.select(F.explode(F.arrays_zip("count", "mark")).alias("p")).select("p.count", (F.col("p.mark") + 1).alias("place"))
    chunks = marks.groupBy(F.bitmap_bucket_number("place").alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    table = np.zeros(BITS // 8, dtype=np.uint8)
    for chunk, bits in chunks.collect():
        table[(chunk - 1) * 4096:chunk * 4096] = np.frombuffer(bits, dtype=np.uint8)
    hot = marks.where(F.col("count") * HOT >= n_words).select("place").collect()
    return Frequent(table, np.array([r[0] - 1 for r in hot], dtype=np.int64))


def _phrases(stripes: DataFrame) -> DataFrame:
    entry = stripes.select("lang", F.filter(F.split("prefix", " "), lambda w: w != "").alias("_before"), F.explode(F.arrays_zip("next", "count")).alias("_e"))
    return entry.select("lang", F.concat("_before", F.array("_e.next")).alias("words"), F.col("_e.count").alias("a"))


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, absorbed: float = 0.5) -> DataFrame:
    """Phrases of 2 to `longest` words that occur at least `least` times, with the score of their weakest cut.

    `documents` has text and lang; other columns don't matter. Texts are lower-cased (A-Z), split into pieces at punctuation and line
    ends, and those at blanks and tabs. Counts are per language; a null language counts as `und`, a null text as empty. A cut into two parts
    scores floor(10^6 * a * a / (l * r)), with the counts of the phrase and both parts; of equal cuts the first
    counts. A phrase goes if a longer one around it occurs at least `absorbed` times as often. Columns: lang, phrase, a, l, r, n
    (all words of the language), score. Repeated rows count as often as they occur; no words give no rows.
    """
    docs = spread(documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary").alias("text")))
    levels, known = [], []
    for length in range(longest):
        levels.append(count_stripes(docs, length, known, least))
        if length == 0:
            n_words = levels[0].agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        if length < longest - 1:
            known.append(_frequent(levels[-1], n_words))
    words = levels[0].groupBy("lang").agg(F.sum("total").alias("n"))
    parts = _phrases(levels[0])
    for level in levels[1:-1]:
        parts = parts.unionByName(_phrases(level))
    parts = parts.select("lang", _joined("words").alias("phrase"), F.col("a").alias("f"))
    found = _phrases(levels[1])
    for level in levels[2:]:
        found = found.unionByName(_phrases(level))
    size = F.size("words")
    inside = found.where(size > 2).select("lang", F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "a")
    longer = inside.groupBy("lang", "words").agg(F.max("a").alias("_longer"))
    free = found.join(longer, ["lang", "words"], "left").where(F.coalesce(F.col("_longer") < absorbed * F.col("a"), F.lit(True))).drop("_longer")

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", _joined("words").alias("phrase"), "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("_left"),
                       _joined(F.slice("words", F.col("k") + 1, size)).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    whole = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}  # products pass 64 bits
    score = F.expr("(1000000 * a * a) div (l * r)")
    scored = cuts.select("lang", "phrase", F.col("a").alias("_a"), "k", F.col("l").alias("_l"), F.col("r").alias("_r"), *[v.alias(c) for c, v in whole.items()])
    scored = scored.select("lang", "phrase", "_a", "k", "_l", "_r", score.cast("long").alias("score"))
    weakest = scored.groupBy("lang", "phrase", F.col("_a").alias("a")).agg(F.min(F.struct("score", "k", F.col("_l").alias("l"), F.col("_r").alias("r"))).alias("_cut"))
    return weakest.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score").join(words, "lang")


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The best phrases of each language with their rank: by score, then count, then bytes."""
    def rank(*group: str | Column) -> Column:
        return F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    # The best of 64 parts first, so that no task sorts all phrases of a language.
    some = found.withColumn("rank", rank(F.pmod(F.xxhash64("phrase"), F.lit(64)))).where(F.col("rank") <= most)
    best = some.withColumn("rank", rank()).where(F.col("rank") <= most)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def documents_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return strongest(collocations(spark.read.parquet(f"{sf_dir}/documents.parquet")), 2000)
