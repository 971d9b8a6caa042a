"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.bag_minhash import bag_similarity, shingle_bag, signatures
from skyledger.llm.decontamination import find_contaminated
from skyledger.llm.html_text import extract_main_text, text_blocks
from skyledger.llm.language_id import fit_profiles, identify_languages
from skyledger.llm.license_scan import find_licenses
from skyledger.llm.near_duplicates import near_duplicate_classes
from skyledger.llm.packing import best_fit_decreasing, lower_bound, pack
from skyledger.llm.repeated_passages import SuffixOrder, remove_repeated_passages, repeated_starts
from skyledger.llm.topk_search import top_k
from skyledger.llm.toxicity import sigmoid, span_means, subwords, alphanumeric_table, train
from skyledger.llm.url_filter import judge_urls

RNG = random.Random(5)


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(3, 9))) for _ in range(n))


def documents(spark, texts):
    """Documents with an extra column whose name an operator uses itself."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, score string")


def brute_repeats(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for j in range(len(d) - length + 1):
            seen.setdefault(d[j:j + length], []).append((i, j))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        if len(places) > 1:
            for i, j in places:
                gone[i][j:j + length] = True
    return [(int(g.sum()), hashlib.sha256(np.frombuffer(d, np.uint8)[~g].tobytes()).hexdigest())
            for d, g in zip(data, gone)]


@pytest.mark.parametrize("most_contexts", [5000, 1])
def test_repeated_bytes_equal_brute_force(spark, most_contexts):
    shared, other = words(60), words(45)
    texts = [None, "", "é" * 350, "ab" * 400, shared, words(5) + shared + words(9), shared, words(80),
             other[3:] + words(30), words(20) + other, other[:250] + shared[40:260], words(3000)]
    got = remove_repeated_passages(documents(spark, texts), most_contexts=most_contexts).orderBy(
        "doc_id").collect()
    assert [(r["n_removed"], r["kept_sha256"]) for r in got] == brute_repeats(texts)


@pytest.mark.parametrize("length", [1, 7, 20])
def test_suffixes_are_sorted_by_their_first_bytes(length):
    rng = random.Random(length)
    texts = [bytes(rng.choices(b"ab\xff", k=rng.randint(length, 90))) for _ in range(30)] + [b"a" * 70, b"a" * length]
    groups = np.sort(np.random.default_rng(length).integers(0, 4, len(texts)))
    suffixes, at, want = SuffixOrder(texts, length), 0, []
    for text, group in zip(texts, groups):
        want += [(group, text[i:i + length], at + i) for i in range(len(text) - length + 1)]
        at += len(text)
    got = suffixes.sort(np.array([group for group, _, _ in want]))
    assert got.tolist() == [place for _, _, place in sorted(want)]
    strings = [w[1] for w in want]
    assert np.concatenate(repeated_starts(texts, length)).tolist() == [strings.count(w) > 1 for w in strings]


def test_near_duplicates_share_a_class(spark):
    base = words(200)
    edited = base.split()
    edited[50] = "changed"
    texts = [base, " ".join(edited), base.upper(), words(200), "", "", None, None, "one two", words(5000)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9}
    assert near_duplicate_classes(documents(spark, ["x"]).limit(0)).count() == 0


def test_classes_of_many_edited_copies_equal_brute_force(spark):
    rng, base, texts = random.Random(3), words(120).split(), []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 7)):
            copy[at] = f"edit{rng.randint(0, 3)}"
        texts.append(" ".join(copy))
    bags, want = [shingle_bag(t) for t in texts], list(range(150))
    for i in range(150):
        for j in range(i):
            if bag_similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert 1 < len(set(want)) < 150
    got = near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in got] == want


def test_no_link_between_texts_of_a_crowded_bucket_is_lost(spark):
    rng, texts = random.Random(2), []
    base = [f"w{rng.randint(0, 5000)}" for _ in range(120)]
    for _ in range(400):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 9)):
            copy[at] = f"edit{rng.randint(0, 2)}"
        texts.append(" ".join(copy))
    bags, want = [shingle_bag(t) for t in texts], list(range(400))
    for i in range(400):
        for j in range(i):
            if want[i] != want[j] and bag_similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    got = near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["class_id"] for r in got] == want


def test_typographic_punctuation_is_no_part_of_a_word():
    plain = shingle_bag('He said "good day, Zoë" - then - left... for 10 km')
    typeset = shingle_bag("He said \u201cgood day, Zoë\u201d \u2014 then\u2014left\u2026 for 10\u00a0km")
    assert bag_similarity(plain, typeset) == 1 > bag_similarity(plain, shingle_bag("He said good day, Zo"))


def test_signatures_estimate_multiset_similarity():
    a, b = "one two three four five six " * 40 + words(150), "one two three four five six " * 20
    b += a[-600:]
    left, right = shingle_bag(a), shingle_bag(b)
    first, second = signatures([left, right], 4096)
    agree = (first == second).mean()
    assert abs(agree - bag_similarity(left, right)) < 0.04


def test_packing_keeps_every_piece_once(spark):
    lengths = [RNG.randint(1, 100) for _ in range(500)]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    got = pack(pieces, capacity=100, least_groups=3).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(got.length) == sorted(lengths)
    assert (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    assert got.groupby("sequence_id").length.sum().max() <= 100
    best = lower_bound(np.array(lengths), 100)
    assert best <= got.sequence_id.nunique() <= best * 1.02
    assert best_fit_decreasing(np.array([60, 50, 50, 40]), 100).max() == 1


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.topk_search.PAIRS_AT_ONCE", 8)  # several slices of queries a block
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 24).tolist()) for i in range(300)]
    rows += [(300 + i, rows[50][1]) for i in range(8)] + [(400, None), (401, [float("nan")] * 24)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    kept = [(i, np.floor(np.array(v, np.float32).astype(float) * 256)) for i, v in rows if i < 400]
    want = []
    for q, v in kept:
        if q % 50 == 0:
            scored = sorted((-int(v @ w), i) for i, w in kept if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scored)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_reworded_benchmark_items_are_found(spark):
    item = "a farmer called Anna sells 12 kg of apples and then Anna buys 7 boxes for the market"
    same = item.replace("Anna", "Maria").replace("12", "35").replace("7", "9")
    mixed = item.replace("Anna", "Maria", 1)
    bench = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = documents(spark, [words(30) + ". " + item, words(9) + ", " + same + " " + words(9), mixed,
                             words(50), None, ""])
    got = {(r["doc_id"], r["item_id"]): r["reworded"] for r in find_contaminated(docs, bench).collect()}
    assert got == {(0, 1): False, (1, 1): True}


def test_opening_names_and_merging_values_are_slots(spark):
    item = ("the shop on the corner sells 3 apples and 4 pears. Anna pays for all of them with one coin "
            "and walks home before the rain")
    docs = documents(spark, [item.replace("Anna", "Maria"), item.replace("3", "5").replace("4", "5"),
                             item.replace("Anna", "Maria").replace("coin", "purse"), item])
    bench = spark.createDataFrame([(1, item), (2, item + ". Anna and Tom thank Anna")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["share"], r["reworded"]) for r in find_contaminated(docs, bench).collect()}
    assert {k[0]: v for k, v in got.items() if k[1] == 1} == {0: (1, True), 1: (1, True), 3: (1, False)}
    other = documents(spark, [item.replace("Anna", "Maria") + ". Lisa and Tom thank Lisa"])
    assert [(r["item_id"], r["share"]) for r in find_contaminated(other, bench).collect()] == [(1, 1)]


def test_licences(spark):
    docs = documents(spark, [words(40) + "\nReleased under the MIT License.", "Released under the mit license",
                             words(30), None, "", "Licensed under CC BY-NC 4.0. " + words(8)])
    got = {(r["doc_id"], r["license"]) for r in find_licenses(docs).collect()}
    assert got == {(0, "MIT"), (1, "MIT"), (5, "CC-BY-NC-4.0")}


def test_licence_texts_headers_and_tags(spark):
    bsd = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution. {}"
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS 'AS IS' AND ANY EXPRESS WARRANTIES")
    third = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}"
              "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
              "or\n# (at your option) any later version.")
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
        "associated documentation files": {"MIT"},
        bsd.format(""): {"BSD-2-Clause"}, bsd.format(third): {"BSD-3-Clause"},
        header.format(""): {"GPL-3.0"}, header.format("Affero "): {"AGPL-3.0"},
        "Grant of Copyright License. Subject to the terms and conditions of this License, "
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, "
        "irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.": {"Apache-2.0"},
        "one two\n// SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR EUPL-1.2 */ x": {
            "GPL-2.0", "EUPL-1.2"}}
    rows = find_licenses(documents(spark, list(texts))).collect()
    assert [{r["license"] for r in rows if r["doc_id"] == i} for i in range(len(texts))] == list(texts.values())
    assert {r["first_word"] for r in rows if r["doc_id"] == len(texts) - 1} == {2}


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x", "http://example.net/fr/", "http://x.org/fr/1#a",
            "http://x.org/de", "ftp://notnet/", "http://example.net"]
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/f", "block")],
                                  "host string, path string, verdict string")
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls + urls)], "page_id long, url string")
    got = [(r["rule"], r["verdict"]) for r in judge_urls(rows, rules).orderBy("page_id").collect()]
    free = (None, "allow")
    assert got == 2 * [free, free, ("example.net/en/", "allow"), ("net/", "block"), ("org/f", "block"),
                       free, free, free]


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>A &amp; b</h1><p>One <b>two</b>\n three<p>{}<script>if (a<b) x()</script></article>"
            "<section id=comments><p>Nice!</p></section><div>Same everywhere</div><footer>f</footer></body>")
    pages = [(i, "http://h.example/x", page.format(words(5))) for i in range(30)]
    pages += [(98, None, None), (99, "http://h.example/", "")]
    got = {r["page_id"]: r for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3]["text"].startswith("A & b\nOne two three\n") and got[3]["text"].count("\n") == 2
    assert got[3]["n_chars"] == len(got[3]["text"])
    assert got[98]["text"] == got[99]["text"] == ""


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class='nav'>Menu</div><div><p>{}</p></div><div>Same everywhere</div></body>"
    pages = [(i, "http://two.example/", page.format("one text")) for i in range(2)]
    pages += [(i, "http://many.example/", page.format("copied text" if i < 75 else words(5))) for i in range(10, 76)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == got[1] == "one text\nSame everywhere"
    assert got[10] == "copied text" and got[75].count(" ") == 4


def test_repeated_headings_of_articles_stay_on_large_sites(spark):
    page = "<article><h2>Method</h2><p>{}</p></article><div>Same everywhere</div>"
    rows = spark.range(3000).select(F.lit("http://h.example/").alias("url"), F.format_string(
        page.replace("{}", "step %d"), "id").alias("html"))
    texts = extract_main_text(rows).select("text").distinct()
    assert texts.where("text LIKE 'Method\nstep %' AND text NOT LIKE '%Same%'").count() == 3000


def test_languages_by_profile(spark):
    texts = {"en": "the house and the other thing with that", "de": "der Hund und die andere Sache mit dem"}
    rows = spark.createDataFrame([(t, k) for k, t in texts.items()] * 5, "text string, lang string")
    asked = documents(spark, ["the thing", "die Sache und der Hund", None, "123 !", ""])
    got = [r["lang_pred"] for r in identify_languages(asked, fit_profiles(rows)).orderBy("doc_id").collect()]
    assert got == ["en", "de", "und", "und", "und"]


def test_misspelt_insults_score_high():
    # "zorgwitt" stands for an insult; the scored spelling was never trained on.
    texts = [words(60) + (" zorgwitt" if i % 2 else "") + " " + words(60) for i in range(600)]
    weights, bias = train(texts, np.arange(600) % 2)
    known = alphanumeric_table()

    def score(text):
        return sigmoid(span_means(*subwords(text, known), weights).max(initial=-np.inf) + bias)

    assert score(words(50) + " zorgwittt " + words(50)) > 0.5 > np.median([score(words(100)) for _ in range(9)])


def test_only_names_of_an_element_itself_leave_it_out():
    """Made-up pages whose outer elements mention a sidebar or a menu."""
    for outer in ('class="layout has-sidebar"', 'class="site nav-open"', 'data-id="ad"', 'class="no-menu page"'):
        page = f'<div {outer}><div class="sidebar">aside</div><article><p>Text</p></article></div>'
        assert [text for _, _, text in text_blocks(page)] == ["Text"]
    for outer in ('class="nav nav-open"', 'id="sidebar"', "role=navigation"):
        assert text_blocks(f"<div {outer}><p>Text</p></div>") == []
