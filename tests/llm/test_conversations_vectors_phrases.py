"""Chat repair, exact nearest vectors and phrase mining against plain versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np

from sessionbars.llm import collocations, conversation_repair, top_k

CHATS = "conv_id long, turn long, role string, text string, step string, last string, audit long"


def plain_edits(rows):
    """Cost and letters of the cheapest edits, by trying everything."""
    @lru_cache(None)
    def go(at, last, inserted):
        speaker = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        found = [(0, "")] if at == len(rows) and last in ("", "a") else []

        def add(cost, letter, then):
            found.append((cost + then[0], letter + then[1]))

        if inserted < 3:
            add(5, "I", go(at, speaker, inserted + 1))
        if at < len(rows):
            initial, fault = rows[at][:-1], rows[at][-1]
            add(2, "D", go(at + 1, last, 0))
            if fault != "-":
                extra = 5 if fault == "~" else 0
                add(1 + extra, "R", go(at + 1, speaker, 0))
                if initial == speaker or (initial, last) == ("s", ""):
                    add(extra, "K", go(at + 1, initial, 0))
        return min(found, default=(10**9, ""))
    return go(0, "", 0)


def test_cheapest_edits_match_trying_everything():
    rnd = random.Random(1)
    for _ in range(3000):
        rows = [rnd.choice(["s", "u", "a", "a", "u", "x", ""]) + rnd.choice("-~...") for _ in range(rnd.randrange(9))]
        assert conversation_repair.cheapest_edits(rows) == plain_edits(tuple(rows))
    cost, audit = conversation_repair.cheapest_edits(["u.", "a."] * 5000 + ["u."])
    assert (cost, len(audit)) == (2, 10001)


def test_chats_with_odd_rows(spark):
    # Chat turns made up for the test: blank, repeated and cut-off turns, nulls, equal turns, and column names that the operator uses inside.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", " \n"), (1, 5, "user", "And"),
            (2, None, "user", "First?"), (2, 3, "user", "Second? \t"), (3, 1, None, None), (4, 2, "system", "Be kind."), (None, 1, "user", "x."),
            (5, 1, "user", "long. " * 50_000), (5, 2, "assistant", "Yes.")]
    chats = spark.createDataFrame([(*r, "x", "y", 7) for r in rows], CHATS)
    repair = conversation_repair.repair_conversations(chats)
    got = {r[0]: tuple(r)[1:] for r in repair.figures.collect()}
    assert got == {1: (2, 1, 1, 1, 2, 6, "KKDDD"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D"),
                   None: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 0, 0, 0, 0, 0, "KK")}
    mended = [tuple(r) for r in repair.rows.where("conv_id = 2").orderBy("step").collect()]
    assert mended == [(2, 1, "K", "user", "First?"), (2, 2, "R", "assistant", "Second? \t")]
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_repair.chat_digests(repair.rows).collect()}
    assert digests == {1: hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest(), 2: hashlib.sha256(b"user:First?\nassistant:Second? \t").hexdigest(),
                       5: hashlib.sha256(("user:" + "long. " * 50_000 + "\nassistant:Yes.").encode()).hexdigest()}
    nothing = conversation_repair.repair_conversations(chats.limit(0))
    assert nothing.figures.isEmpty() and nothing.rows.isEmpty()


def test_nearest_vectors_match_a_full_sort(spark):
    rng = np.random.default_rng(2)
    vectors = {k: [float(x) for x in rng.normal(size=6).astype(np.float32)] for k in range(900)}
    vectors |= {k: vectors[100] for k in range(900, 1000)}  # ties far beyond k
    odd = {2000: None, 2100: [1.0, None, 0.0], 2200: [math.nan] * 6, 2300: [math.inf] + [0.0] * 5}
    rows = [(k, v, "x", 1) for k, v in {**vectors, **odd}.items()] + [(None, vectors[1], "x", 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, v string, rank int")
    got = {}
    for r in top_k.exact_top_k(df, df.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    whole = {k: np.floor(np.array(v) * 1024).astype(int) for k, v in vectors.items()}
    want = {q: sorted(((k, int(v @ whole[q])) for k, v in whole.items() if k != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 1000, 100)}
    assert got == want
    few = df.where("vec_id < 4")
    assert top_k.exact_top_k(few, few.where("vec_id = 0"), 5).count() == 3
    assert top_k.exact_top_k(few, few.limit(0)).isEmpty() and top_k.exact_top_k(few.limit(0), few).isEmpty()


def test_scores_beyond_floating_point_are_exact(spark):
    rows = [(0, [2.0**21, 1.0]), (1, [2.0**20, 1.0]), (2, [2.0**20, 1.0 + 2**-10]), (3, [2.0**20])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_k.exact_top_k(df, df.where("vec_id = 0"), 2).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 2**61 + 1025 * 1024), (0, 2, 1, 2**61 + 2**20)]


def plain_collocations(rows, least):
    count, words = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for n in (1, 2, 3):
                count.setdefault(lang, Counter()).update(tuple(found[k:k + n]) for k in range(len(found) - n + 1))
    out = []
    for lang, c in count.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        for p, a in frequent.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in frequent.items()):
                score, k = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                out.append((lang, " ".join(p), a, c[p[:k]], c[p[k:]], words[lang], score))
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    rng = random.Random(4)
    vocabulary = ["New", "york", "city", "de", "la", "é", "the", "a\x00b", "x."]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 10), k=rng.randrange(60))) + rng.choice([",", "\n", "\t", " of New York City! "]) for _ in range(120)]
    rows = [(t, rng.choice(["en", "fr", None])) for t in texts] + [(None, "en"), ("", "xx"), ("the " * 20_000, "en"), (texts[0], "en"), (texts[0], "en")]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, prefix string, a int")
    got = collocations.collocations(df).select("lang", "phrase", "a", "l", "r", "n", "score")
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 10)
    top = collocations.strongest(got, 3).where("lang = 'en'").orderBy("rank").collect()
    want = sorted((r for r in plain_collocations(rows, 10) if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1].encode()))[:3]
    assert [(r.rank, r.phrase) for r in top] == [(k + 1, r[1]) for k, r in enumerate(want)]
    assert collocations.collocations(df.limit(0)).isEmpty() and collocations.collocations(df.where("text = ''")).isEmpty()
