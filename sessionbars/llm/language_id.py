"""Language identification by cross-parsing against suffix automata of labelled text."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.lanes import Lanes, pieces

UNKNOWN = "und"
#: Bounds of the labelled sample that each language's automaton is built from: rows, and characters of each.
SAMPLE_ROWS, SAMPLE_CHARS = 40, 1000
#: Texts are parsed in blocks of so many bytes; each block opens a phrase.
BLOCK = 1024

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """Lower-cased runs of letters, each closed by one space; empty for texts without a letter."""
    if not text or not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" "


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Arcs by state of the smallest automaton that reads exactly the substrings of a text."""
    arcs, link, longest, last = [{}], [-1], [0], 0
    for symbol in text:
        new, at = len(arcs), last
        arcs.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        while at >= 0 and symbol not in arcs[at]:
            arcs[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = arcs[at][symbol]
            if longest[to] != longest[at] + 1:
                split = len(arcs)
                arcs.append(dict(arcs[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = split
                while at >= 0 and arcs[at].get(symbol) == to:
                    arcs[at][symbol] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
    return arcs


class Parser:
    """The learned languages as arrays: for each, a table of moves, -1 where a match ends."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        seen = sorted({b for text in samples.values() for b in text})
        self.column = np.full(256, len(seen), dtype=np.int32)
        self.column[seen] = np.arange(len(seen), dtype=np.int32)
        self.width, self.moves, self.bits = len(seen) + 1, [], []
        for name in self.languages:
            arcs = suffix_automaton(samples[name])
            table = np.full((len(arcs), self.width), -1, dtype=np.int32)
            for state, out in enumerate(arcs):
                for symbol, to in out.items():
                    table[state, self.column[symbol]] = to
            self.moves.append(table.ravel())
            self.bits.append(math.log2(len(samples[name]) + 1))

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits per text and language: phrases times the bits that point to a place in the sample."""
        lanes = Lanes(np.frombuffer(b"".join(texts), dtype=np.uint8), np.array([len(t) for t in texts]), BLOCK)
        out = np.zeros((len(self.languages), len(texts)))
        states = np.zeros((len(self.languages), len(lanes.owner)), dtype=np.int32)
        phrases = np.ones(states.shape, dtype=np.int32)
        for _, symbols in lanes:
            column = self.column[symbols]
            for moves, state, count in zip(self.moves, states, phrases, strict=True):
                to = moves[state[:len(column)] * self.width + column]
                ended = np.flatnonzero(to < 0)
                count[ended] += 1
                to[ended] = np.maximum(moves[column[ended]], 0)
                state[:len(column)] = to
        for k, bits in enumerate(self.bits):
            out[k] = lanes.per_text(phrases[k]) * bits
        return out


def labelled_samples(docs: DataFrame, text_col: str, lang_col: str, order: Column) -> dict[str, bytes]:
    """Letters of up to SAMPLE_ROWS labelled texts per language, SAMPLE_CHARS characters from a place set by the text."""
    room = F.greatest(F.length(text_col) - SAMPLE_CHARS, F.lit(0)) + 1
    drawn = (docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
             .select(F.col(lang_col).alias("lang"), order.alias("order"),
                     F.col(text_col).substr((F.pmod(F.xxhash64(text_col), room) + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text"))
             .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
             .where(F.col("n") <= SAMPLE_ROWS).orderBy("lang", "n").collect())
    return {lang: text for lang in {r.lang for r in drawn}
            if (text := b"".join(letters(r.text) for r in drawn if r.lang == lang))}


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser: Parser = model.value
        for batch in batches:
            row, text_at = 0, batch.num_columns - 1
            for texts in pieces(letters(cell.as_py()) for cell in batch.column(text_at)):
                part = batch.slice(row, len(texts))
                row += len(texts)
                found, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = np.array([len(t) > 0 for t in texts])
                if parser.languages and known.any():
                    cost = parser.costs(texts)
                    best = cost.argmin(axis=0)
                    ordered = np.sort(np.vstack([cost, np.full(len(texts), cost.max() * 2)]), axis=0)
                    found = [parser.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                    score = np.where(known, 1 - ordered[0] / ordered[1], 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns[:text_at], pa.array(found, pa.string()), pa.array(score)],
                                                 names=[*part.schema.names[:text_at], "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, train: DataFrame, columns: list[str], text_col: str = "text",
                       lang_col: str = "lang", id_col: str = "doc_id") -> DataFrame:
    """Predict the language of every text from matches with labelled text.

    train: rows whose `lang_col` labels their text; null labels and texts without letters are
    left out. For each language a suffix automaton holds a sample of at most SAMPLE_ROWS
    excerpts of SAMPLE_CHARS characters, drawn by a hash of the id. Each text is parsed from left
    to right into the longest phrases found in the sample; the language that needs the fewest
    bits (phrases, normalised by the sample's size) wins, the first by name on a tie.

    Returns `columns` of docs with lang_pred and score: the share of bits saved against the
    second language, 0 to 1. Null texts, texts without a letter and all texts when nothing is
    learned get `und` and 0. Equal texts get equal results; an empty table gives no rows.
    """
    parser = Parser(labelled_samples(train, text_col, lang_col, F.xxhash64(id_col)))
    kept = docs.select(*[F.col(c).alias(f"c{k}") for k, c in enumerate(columns)], F.col(text_col).alias("parsed"))
    schema = ", ".join([*(f"c{k} {kept.schema[k].dataType.simpleString()}" for k in range(len(columns))),
                        "lang_pred string, score double"])
    model = docs.sparkSession.sparkContext.broadcast(parser)
    return kept.mapInArrow(_predict(model), schema).toDF(*columns, "lang_pred", "score")


def fold(id_col: str, folds: int) -> Column:
    """Remainder of an id's CRC-32, which assigns rows to folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def keep_identified(docs: DataFrame) -> DataFrame:
    """Documents with an identified language, which becomes their `lang`; those without a letter go."""
    found = identify_languages(docs, docs, [c for c in docs.columns if c != "lang"])
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def documents_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out), ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
