"""Corpus operators against brute force, on rows made up for the tests and with odd rows among them."""

import datetime
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionbars.llm import (decontamination, language_id, licenses, mixing, near_duplicates,
                             pseudonyms, quality_rules, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, word string, row long, size long, listed string"


def documents(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(k, t, (langs or {}).get(k, "en"), f"s{k % 3}", len(t or ""), "x", "y", 1, 2, None) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies of some, exact copies, and odd rows."""
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(400)]
    made = [" ".join(rng.choice(words, int(rng.integers(30, 120)))) for _ in range(40)]
    for base in made[:12]:
        for _ in range(3):
            own = base.split()
            own[int(rng.integers(len(own)))] = "changed"
            made.append(" ".join(own))
    return [*made, made[0], made[0], None, "", " \n\t", "one", "one", "a b", "A B", "long " * 30_000]


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicate_groups_are_the_components_of_all_pairs(spark, texts):
    sets = [shingle_set(t, 5) for t in texts]
    want = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    want[a] = want[b] = min(want[a], want[b])
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [got[k].component_id for k in range(len(texts))] == want
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [k for k, c in enumerate(want) if k == c]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    docs = documents(spark, texts)
    small = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    monkeypatch.undo()
    assert small == {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    a, b = near_duplicates.signature(pool[:900]), near_duplicates.signature(pool[100:])
    assert abs((a == b).mean() - 0.8) < 0.12


def test_suffix_automaton_reads_exactly_the_substrings():
    text = b"abcabxabcd"
    arcs = language_id.suffix_automaton(text)

    def reads(word):
        state = 0
        for symbol in word:
            if symbol not in arcs[state]:
                return False
            state = arcs[state][symbol]
        return True

    parts = {text[a:b] for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
    assert all(map(reads, parts))
    assert not any(reads(p + bytes([c])) for p in parts for c in b"abcdxz" if p + bytes([c]) not in parts)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_id.documents_language(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [None, "", "12 !?", "the cat and the dog", "der Hund und die Katze"], {4: "de"})
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, docs, ["doc_id"]).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "de"}
    assert {r.lang_pred for r in language_id.identify_languages(docs, docs.limit(0), ["doc_id"]).collect()} == {"und"}
    assert sorted(r.doc_id for r in language_id.keep_identified(docs).collect()) == [3, 4]


def test_text_statistics():
    text = "a b c d e a b c d e x\nSame line!\nSame line!\n \n \né| 5"
    n_words, chars, symbols, dup_lines, repeated, *_ = quality_rules.text_statistics(text.encode())
    assert (n_words, chars, symbols, dup_lines, repeated) == (17, 11 + 18 + 3, 1, 1, 10)
    assert quality_rules.text_statistics(None) == quality_rules.text_statistics(b"") == [0] * 9


def test_rules_find_the_poor_rows():
    rng = np.random.default_rng(3)
    x = rng.random((900, 8))
    poor = (x[:, 2] > 0.8) | ((x[:, 4] > 0.5) & (x[:, 0] < 0.2))
    rules = quality_rules.learn_rules(x, poor)
    said = np.any([quality_rules._covers(r, x) for r in rules], axis=0)
    assert (said == poor).mean() > 0.97
    assert quality_rules.learn_rules(x, np.zeros(900, dtype=bool)) == []


def test_permutations_have_no_fixed_points():
    for size in (2, 10, 999, 1000):
        turned = [pseudonyms.Permutation(b"k", "test", size)(x) for x in range(size)]
        assert sorted(turned) == list(range(size))
        assert all(x != y for x, y in enumerate(turned))


def test_personal_data_keeps_its_format(spark):
    # Made-up personal data.
    text = 'Card 4111 1111 1111 1111, call +1 (212) 555-0123 or a.b42@example.com from 10.2.3.4 on 2024-02-29, token = "0a1b2c3d4e5f6a7b8c". Not 1234567890123.'
    docs = documents(spark, [text, "Again 4111111111111111!", None, "", "clean text, v1.2 of 5"])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, b"k").collect()}
    new = rows[0].text
    assert re.sub("[a-z0-9]+", "x", new) == re.sub("[a-z0-9]+", "x", text)
    assert not any(old in new for old in ("4111", "555-0123", "a.b42", "10.2.3.4", "2024-02-29", "0a1b2c"))
    datetime.date.fromisoformat(re.search(r"\d{4}-\d{2}-\d{2}", new)[0])
    card = re.search(r"Card ([\d ]{19})", new)[1].replace(" ", "")
    assert int(card[-1]) == pseudonyms._luhn_rest(card[:-1]) and card in rows[1].text
    assert [rows[k].n_replaced for k in range(5)] == [6, 1, 0, 0, 0]
    assert (rows[2].text, rows[3].text, rows[4].text) == (None, "", "clean text, v1.2 of 5")


def test_long_secrets_and_cards_before_other_numbers_are_hidden():
    # Made-up secrets, card and phone numbers.
    def replaced(text):
        return pseudonyms.replace_personal_data(text, b"k", pseudonyms._pattern())

    for length in (100, 300, 5000):
        secret = "".join(np.random.default_rng(7).choice(list("abcdefghijklmnopqrstuvwxyzABCDEF0123456789"), length))
        new = replaced(f'token = "{secret}"')[0][9:-1]
        assert len(new) == length and new != secret
        assert all(new[k:k + 20] != secret[k:k + 20] for k in range(length - 19))
        assert sum(a == b for a, b in zip(new, secret, strict=True)) < 0.15 * length
    for text in ("4111111111111111 12/27", "4111 1111 1111 1111 12/27", "12 4111111111111111 123"):
        new, count = replaced(text)
        assert count == 1 and "1111" not in new and len(new) == len(text)
    assert replaced("4111111111111111 12/27")[0].endswith(" 12/27")
    assert "555-0123" not in replaced("212-555-0123 2024")[0]


def test_account_numbers_and_dates_of_any_order_are_hidden():
    # Made-up account numbers and dates.
    def replaced(text):
        return pseudonyms.replace_personal_data(text, b"k", pseudonyms._pattern())

    new, count = replaced("Pay DE89 3704 0044 0532 0130 00 AND GB82WEST12345698765432 now")
    assert count == 2 and "3704" not in new and "WEST" not in new
    found = re.fullmatch(r"Pay (DE\d\d(?: \d{4}){4} \d\d) AND (GB\d\d[A-Z]{4}\d{14}) now", new)
    for number in found.groups():
        plain = number.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert replaced("DE89370400440532013000")[0] == found[1].replace(" ", "")
    for wrong in ("XX00 ABCD EFGH IJKL", "12/32/2024", "2024/13/01"):
        assert replaced(wrong) == (wrong, 0)
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(k) for k in range(366)]
    written = {f"{d:{f}}" for d in days for f in ("%m/%d/%Y", "%d/%m/%Y", "%Y/%m/%d", "%Y.%m.%d")}
    new = {d: replaced(d) for d in written}
    assert all(n == 1 and text != d for d, (text, n) in new.items()) and len({text for text, _ in new.values()}) == len(written)
    assert int(replaced("12/25/2024")[0][3:5]) > 12


def test_columns_with_the_names_of_helpers_stay(spark):
    names = ["n_replaced", "dropped_id", "text_key", "on_list", "cell0", "pseudonymised", "member"]
    docs = spark.createDataFrame([(k, f"some words of text {k} and more", "en", "s") for k in range(4)], "doc_id long, text string, lang string, source string")
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    items = spark.createDataFrame([(1, "words of text 2 and more")], "item_id long, text string")
    for kept in (pseudonyms.pseudonymise(docs, b"k", count_col=None), near_duplicates.keep_one_of_each_group(docs),
                 decontamination.without_test_items(docs, items), mixing.mix_corpus(docs).drop("probability", "weight")):
        assert kept.columns == docs.columns and all(r[n] == n for r in kept.collect() for n in names)
    judged = url_filter.judge_urls(docs.withColumn("url", F.lit("http://a.org/")), F.lit(False))
    assert judged.columns == [*docs.columns, "url", "host", "path", "rule", "verdict"] and judged.first().on_list == "on_list"
    assert pseudonyms.pseudonymise(docs, b"k").columns.count("n_replaced") == 1


def test_cascade_is_exact_on_its_universe():
    keys = np.random.default_rng(6).integers(0, 2**63, 20_000, dtype=np.uint64)
    cascade = url_filter.Cascade(keys[:700], keys[700:])
    assert cascade.contains(keys).tolist() == [True] * 700 + [False] * 19_300
    assert not url_filter.Cascade(keys[:0], keys).contains(keys).any()


def test_url_verdicts(spark):
    urls = {"HTTP://WWW.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://a.org": ("a.org", "", None, "allow"), "http://a.org/": ("a.org", "/", "org/", "allow"),
            "https://m.casino-win.net/a://b": ("m.casino-win.net", "/a://b", None, "block"),
            "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    listed = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, url_filter.LISTED_WORDS)))
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == urls


def test_raking_equals_a_plain_version(spark):
    """Weights and chances of cells against the same fitting on one dense array."""
    rng = np.random.default_rng(3)
    mass = rng.integers(1, 1000, (5, 4, 3)).astype(float)
    mass[0, 1] = 0
    cells = spark.createDataFrame([(*map(str, at), float(m)) for at, m in np.ndenumerate(mass) if m], "a string, b string, c string, mass double")
    want = [rng.dirichlet(np.ones(n) * 5) for n in mass.shape]
    targets = {k: spark.createDataFrame([(str(i), float(t)) for i, t in enumerate(own)], f"{k} string, target double") for k, own in zip("abc", want, strict=True)}
    fitted = mass / mass.sum()
    for _ in range(500):
        for axis, own in enumerate(want):
            others = tuple(k for k in range(3) if k != axis)
            fitted = fitted * np.expand_dims(own / fitted.sum(axis=others), others)
    weighted = mixing.rake(cells, targets)
    rows = mixing.inclusion(weighted, 0.6 * mass.sum()).collect()
    got = np.zeros(mass.shape)
    for r in weighted.collect():
        got[int(r.a), int(r.b), int(r.c)] = r.mass * r.weight / mass.sum()
    assert np.allclose(got, fitted, atol=1e-5)
    assert np.isclose(sum(r.mass * r.probability for r in rows), 0.6 * mass.sum())
    assert any(r.probability == 1 and r.weight > 1 for r in rows)
    own = {r.a + r.b + r.c: r.probability * r.weight for r in rows}
    scale = [own[r.a + r.b + r.c] / r.weight for r in weighted.collect()]
    assert np.allclose(scale, scale[0])


def test_each_of_many_equal_sources_gets_an_equal_share(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "concat('s', id % 1000) source", "'some words of a text' text", "1 cell0", "2 __0")
    mixed = mixing.mix_documents(docs, {"source": F.col("source")})
    assert mixed.columns == [*docs.columns, "probability", "weight"]
    assert mixed.where("abs(probability - 0.5) > 1e-6 or weight <> 1").count() == 0
    assert 2800 < mixed.count() < 3200


def test_named_targets_leave_the_rest_to_all_others(spark):
    docs = spark.range(8000).selectExpr("id doc_id", "concat('s', id % 8) source", "'some words of a text' text")
    mixed = mixing.mix_documents(docs, {"source": F.col("source")}, {"source": {"s1": 0.2, "absent": 0.1}})
    chances = {r.source: r.probability for r in mixed.select("source", "probability").distinct().collect()}
    assert np.isclose(chances["s1"], 0.5 * 8 * 0.2 / 0.9)
    assert np.allclose([p for s, p in chances.items() if s != "s1"], 0.5 * 8 / 7 * 0.7 / 0.9)


def test_mix_of_odd_rows(spark, texts):
    docs = documents(spark, texts, {3: None})
    mixed = mixing.mix_corpus(docs)
    assert 0 < mixed.count() < len(texts)
    assert mixed.where("not probability between 0 and 1 or weight < 0.999999").count() == 0
    assert mixing.mix_corpus(docs.limit(0)).count() == 0


def test_contained_items_equal_brute_force(spark, texts):
    items = [" ".join((texts[k] or "").split()[5:25]) for k in range(10)] + [None, "", "one", "never seen words of an item"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if (own := shingle_set(item, 5)) and len(own & shingle_set(t, 5)) >= 0.8 * len(own)}
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, table).collect()} == want
    clean = decontamination.without_test_items(docs, table)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}


def test_license_notices(spark):
    texts = ["some words\nReleased under the MIT License.\nmore", "licensed under the apache license version 2.0", None, "", "word",
             "This work is licensed under the GNU General\nPublic License, version 3.", "Licensed under CC BY-NC 4.0."]
    templates = spark.createDataFrame(list(licenses.NOTICES), "license_id string, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.scan_licenses(documents(spark, texts), templates).collect()}
    assert found == {(0, "MIT"), (1, "Apache-2.0"), (5, "GPL-3.0"), (6, "CC-BY-NC-4.0")}


def test_license_notices_inside_longer_lines(spark):
    texts = ["2020 Foo. Released under the MIT License. All rights reserved.",
             "Released under another name. " + "More words of a long text. " * 50 + "It is released under the MIT License and so on",
             "A larger paragraph whose end is this: This work is licensed\nunder the GNU Affero General Public\nLicense, version 3. More follows here.",
             "Released under the name of a friend. The license of MIT."]
    templates = spark.createDataFrame(list(licenses.NOTICES), "license_id string, text string")
    found = {(r.doc_id, r.license_id): r for r in licenses.scan_licenses(documents(spark, texts), templates).collect()}
    assert set(found) == {(0, "MIT"), (1, "MIT"), (2, "AGPL-3.0")}
    assert all(r.dice == 1 and r.n_places == 1 for r in found.values())
    assert found[0, "MIT"].matched_text == "released under the mit license"


def test_full_licenses_and_file_headers(spark):
    templates = licenses.usual_templates()
    full = {name: text for name, text in templates if len(text) > 600 and "either version" not in text[:400]}
    texts = [f"Copyright 2020 Foo\n\n{text}\nMore words." for text in full.values()]
    header = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n" \
             "# the Free Software Foundation; either version 2 of the License, or\n# (at your option) any later version.\nimport os"
    found = licenses.scan_licenses(documents(spark, [*texts, header, " ".join(full["MIT"].split())]), spark.createDataFrame(templates, "license_id string, text string"))
    best = {}
    for r in found.collect():
        best.setdefault(r.doc_id, []).append((r.dice, r.license_id))
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"} <= set(full)
    assert all((1, name) in best[k] for k, name in enumerate(full))
    assert [x for _, x in best[len(full)]] == ["GPL-2.0"] and [x for _, x in best[len(full) + 1]] == ["MIT"]


def test_pipeline_returns_documents(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    mixed = corpus_pipeline.run(spark, f"{data_root}/odd")
    assert mixed.columns == [*docs.columns, "probability", "weight"]
    assert mixed.count() > 0
