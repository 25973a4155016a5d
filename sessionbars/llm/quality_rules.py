"""Quality verdicts by decision lists learned from labelled text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import windows, word_hashes, words
from sessionbars.sources.store import cut_lineage

#: Labelled documents that a list is learned from, at most; those with the lowest hash of their id.
SAMPLE_ROWS = 20_000
#: A rule is kept if at least this share of the labelled documents it covers, out of its pruning set, is poor.
PRECISION = 0.9
MAX_CONDITIONS, MAX_RULES, MIN_COVERED = 4, 12, 3
WINDOW = 5

#: What conditions may test, as SQL over the statistics.
FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "dup_lines_per_line": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
}
_STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]

_SPACE = [32, *range(9, 14)]
_SYMBOLS, _DIGITS, _CAPITALS, _MARKS = (list(x) for x in (b"#*$%&|<>", b"0123456789", bytes(range(65, 91)), b"!?.,;:"))


def text_statistics(raw: bytes | None) -> list[int]:
    """The values of _STATS for one text; all zero for null and empty texts."""
    found = words(raw, lower=False)
    if not found:
        return [0] * len(_STATS)
    count = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = 0
    if len(found) >= WINDOW:
        _, which, seen = np.unique(windows(word_hashes(found), WINDOW), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(seen[which] > 1)
        edges = np.zeros(len(found) + 1, dtype=np.int64)
        edges[starts] += 1
        edges[starts + WINDOW] -= 1
        repeated = int((np.cumsum(edges) > 0).sum())
    return [len(found), int(count.sum() - count[128:192].sum() - count[_SPACE].sum()), int(count[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated, len(lines), int(count[_CAPITALS].sum()), int(count[_DIGITS].sum()),
            int(count[_MARKS].sum())]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([text_statistics(cell.as_py()) for cell in batch.column(1)], dtype=np.int64).reshape(-1, len(_STATS))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], names=["id", *_STATS])


def _grow(x: np.ndarray, poor: np.ndarray) -> list[tuple[int, bool, float]]:
    """Conditions (feature, above, threshold) added one by one, each with the largest information gain."""
    rule, inside = [], np.ones(len(x), dtype=bool)
    while len(rule) < MAX_CONDITIONS and not poor[inside].all():
        p, n = poor[inside].sum(), inside.sum()
        best, chosen = 0.0, None
        for feature in range(x.shape[1]):
            values = x[inside, feature]
            order = np.argsort(values, kind="stable")
            v, hits = values[order], np.cumsum(poor[inside][order])
            cut = np.flatnonzero(v[1:] > v[:-1])
            for above in (False, True):
                covered_poor, covered = (p - hits[cut], n - cut - 1) if above else (hits[cut], cut + 1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(covered_poor > 0, covered_poor * (np.log2(covered_poor / covered) - np.log2(p / n)), 0)
                if len(cut) and gain.max() > best + 1e-9:
                    k = int(gain.argmax())
                    best, chosen = float(gain[k]), (feature, above, float((v[cut[k]] + v[cut[k] + 1]) / 2))
        if chosen is None:
            break
        rule.append(chosen)
        inside &= _covers([chosen], x)
    return rule


def _covers(rule: list[tuple[int, bool, float]], x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, f] > t) if above else (x[:, f] <= t) for f, above, t in rule], np.ones(len(x), dtype=bool))


def learn_rules(x: np.ndarray, poor: np.ndarray) -> list[list[tuple[int, bool, float]]]:
    """Rules for poor rows, in order, by sequential covering.

    Two thirds of the rows grow a rule, the last third prunes it: its last conditions go as long as
    that doesn't lower its worth, (poor - good) / covered. Covered rows leave before the next rule.
    """
    rules, fold = [], np.arange(len(x)) % 3
    while len(rules) < MAX_RULES and poor[fold < 2].any():
        rule = _grow(x[fold < 2], poor[fold < 2])
        tests = [rule[:k] for k in range(1, len(rule) + 1)]
        if not tests:
            break

        def worth(part):
            inside = _covers(part, x[fold == 2])
            return (2 * poor[fold == 2][inside].sum() - inside.sum()) / max(1, inside.sum())

        rule = max(tests, key=lambda part: (worth(part), -len(part)))
        inside = _covers(rule, x)
        if inside.sum() < MIN_COVERED or poor[inside].mean() < PRECISION or worth(rule) < 2 * PRECISION - 1:
            break
        rules.append(rule)
        x, poor, fold = x[~inside], poor[~inside], fold[~inside]
    return rules


def decision_list(rules: list[list[tuple[int, bool, float]]]) -> Column:
    """The rules as one ordered conditional expression: false for the first that fits, else true."""
    names = list(FEATURES.values())
    verdict = F
    for rule in rules:
        fits = reduce(lambda a, b: a & b, [F.expr(names[f]) > t if above else F.expr(names[f]) <= t for f, above, t in rule])
        verdict = verdict.when(fits, F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep or drop every document by its text's statistics.

    labels: (id_col, quality), 1 for good and 0 for poor; null labels are ignored. The decision list is
    learned on the driver from at most SAMPLE_ROWS labelled documents; without labels it keeps all.

    Returns per row: the id; n_words; word_chars, their characters; n_symbols, of `#*$%&|<>`;
    n_dup_lines, lines with a word that equal an earlier one; n_repeat_words, words inside 5-word runs
    found twice or more; n_lines, n_capitals, n_digits, n_marks; base_failed (under 10 words, or over a
    fifth of them repeated) and kept (false if base_failed, else the list's verdict). Null and empty
    texts count zero everywhere and fail. Repeated rows get the same result.
    """
    schema = "id " + docs.schema[id_col].dataType.simpleString() + "".join(f", {c} long" for c in _STATS)
    measured = docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(_measure, schema).transform(cut_lineage)
    known = labels.where("quality is not null").select(F.col(id_col).alias("labelled"), "quality")
    rows = (measured.join(known, F.col("id") == F.col("labelled"))
            .select(F.xxhash64("id").alias("place"), "quality", *(F.expr(e).alias(c) for c, e in FEATURES.items()))
            .orderBy("place", *FEATURES, "quality").limit(SAMPLE_ROWS).toArrow())
    x = np.column_stack([rows[c].to_numpy() for c in FEATURES])
    verdict = decision_list(learn_rules(x, rows["quality"].to_numpy() == 0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(F.col("id").alias(id_col), *_STATS, failed.alias("base_failed"), (~failed & verdict).alias("kept"))


def documents_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document, by a decision list learned from the labels."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
