"""Languages, toxicity, licences, tokens, mixtures and page texts on small made-up rows."""

import base64
import hashlib
import os
import random
import time
import tracemalloc
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from collections import Counter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.llm import batches, bpe, html_text, language, licences, mixing, repeats, toxicity

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def documents(spark, texts, **columns):
    rows = [(i, text, "clash") + tuple(values[i] for values in columns.values())
            for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, score string" + "".join(f", {c} string" for c in columns))


# tokens

@pytest.fixture(scope="module")
def encoders():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return bpe.Encoder(bpe.read_ranks(RANKS)), tiktoken.Encoding(
        "own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(deadline=None, max_examples=400)
@given(st.text(max_size=60) | st.text(alphabet="aeinrst  '\n\t\x0b\x1c\x85　é1", max_size=200))
def test_tokens_equal_the_merges_by_rank(encoders, text):
    own, other = encoders
    ids = np.frombuffer(own.encode(text), "<u4").tolist()
    assert ids == other.encode_ordinary(text)
    assert own.decode(own.encode(text)) == text.encode()


def test_a_very_long_word(encoders):
    word = "".join(random.Random(1).choices("abcdefghinrst", k=20_000))
    assert np.frombuffer(encoders[0].encode(word), "<u4").tolist() == encoders[1].encode_ordinary(word)


def test_tokens_with_little_memory(encoders, monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_PIECES", 20)
    monkeypatch.setattr(bpe, "KNOWN_PAIRS", 30)
    own = bpe.Encoder(encoders[0].tokens)
    text = " ".join(f"word{n % 7} {n * n}th unlikelihoodness{'aeiou'[n % 5]}" for n in range(500))
    assert np.frombuffer(own.encode(text), "<u4").tolist() == encoders[1].encode_ordinary(text)
    assert len(own) <= 20 and len(own.aside) <= 20 and len(own.fits) <= 30


def test_encoded_documents(spark):
    rows = bpe.encoded(documents(spark, ["Hello there", None, ""]),
                       os.environ["TOKENIZER_DIR"]).orderBy("doc_id").collect()
    assert rows[0]["decoded_sha256"] == hashlib.sha256(b"Hello there").hexdigest()
    assert [row["n_tokens"] for row in rows] == [len(row["ids"]) for row in rows]
    assert rows[1]["n_tokens"] == rows[2]["n_tokens"] == 0


# memory

def test_a_large_batch_takes_little_memory():
    batch = pa.RecordBatch.from_pydict(
        {"doc_id": list(range(4000)), "text": ["some words in a row, thirty or so " * 60] * 4000})
    language.symbol_table()
    tracemalloc.start()
    try:
        for part in batches.slices([batch]):
            language.trigrams(batches.texts(part.column("text")))
        for _, _, data, _ in repeats.stretches([batch], repeats.LENGTH):
            repeats.PrefixHashes(data).all_of(repeats.LENGTH)
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()


# languages

SAMPLES = {"en": "the ship was there with the other things that were thought to be this",
           "de": "das schiff und die sache war nicht so einfach wie ich es gedacht habe",
           "es": "el barco estaba en la ciudad con las otras cosas que no queremos para nada"}


def shuffled(words, seed, count=60):
    return " ".join(random.Random(seed).choices(words.split(), k=count))


def test_languages_and_rejection(spark):
    names = [name for name in SAMPLES for _ in range(5)]
    texts = [shuffled(SAMPLES[name], i) for i, name in enumerate(names)]
    models = language.learn(documents(spark, [*texts, None, "zz"], lang=[*names, "en", None]))
    assert sorted(models) == sorted(SAMPLES)
    for model in models.values():  # after any two symbols the chances add up to one
        chance = np.exp2(-model.table().astype(float)).reshape(-1, language.SYMBOLS).sum(axis=1)
        assert np.allclose(chance, 1, atol=1e-3)
    noise = "".join(random.Random(9).choices("qxzjkvwpyg", k=900))
    asked = [shuffled(SAMPLES["de"], 99), shuffled(SAMPLES["es"], 98).upper(), None, "", "12 + 3", noise]
    found = language.identify(documents(spark, asked), models).orderBy("doc_id").collect()
    assert [row["lang_pred"] for row in found[:5]] == ["de", "es", "und", "und", "und"]
    assert [row["rejected"] for row in found] == [False, False, True, True, True, True]
    kept = language.recognised(documents(spark, asked, lang=[None, "xx", None, None, None, None]), models)
    assert [(row["doc_id"], row["lang"], row["score"]) for row in kept.orderBy("doc_id").collect()] \
        == [(0, "de", "clash"), (1, "xx", "clash")]


def plain_kneser_ney(texts):
    """The chance of a letter after two others, by the textbook formula over dictionaries."""
    seen = Counter(padded[i:i + 3] for text in texts for padded in ["  " + text] for i in range(len(text)))

    def cut(counts):
        once, twice = list(counts.values()).count(1), list(counts.values()).count(2)
        return once / (once + 2 * twice) if once and twice else 0.5

    pairs = Counter(gram[1:] for gram in seen)
    ends = Counter(pair[1] for pair in pairs)

    def discounted(counts, history, letter, shorter):
        after = {gram: n for gram, n in counts.items() if gram[:-1] == history}
        if not after:
            return shorter
        kept = max(after.get(history + letter, 0) - cut(counts), 0)
        return (kept + cut(counts) * len(after) * shorter) / sum(after.values())

    def chance(history, letter):
        alone = (ends[letter] + 1) / (sum(ends.values()) + language.SYMBOLS)
        return discounted(seen, history, letter, discounted(pairs, history[1], letter, alone))
    return chance


def test_model_equals_the_plain_formula(spark):
    texts = [shuffled(SAMPLES["en"], seed, 12) for seed in range(3)] + ["a", "zz top"]
    bits = language.learn(documents(spark, texts, lang=["en"] * len(texts)))["en"].table()
    chance = plain_kneser_ney(texts)
    for gram in ["the", "  t", "he ", "zz ", "qqq", "tzx", "e t", " zz", "ths", "  q"]:
        number = sum((ord(c) - 96 if c != " " else 0) << 6 * (2 - i) for i, c in enumerate(gram))
        assert 2.0 ** -bits[number] == pytest.approx(chance(gram[:2], gram[2]), rel=1e-4), gram


def test_rejection_on_texts_not_learned_from(spark):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    apart = F.col("doc_id") % 4 == 2
    identifier = language.Identifier(language.learn(table.where(~apart)))
    texts = [row["text"] for row in table.where(apart & (F.length("text") >= 100)).select("text").collect()]

    def rejected(some):
        return np.mean(identifier.of(pa.array(some))["rejected"].to_pylist())

    letters = random.Random(3)
    assert rejected(texts) == 0 and rejected([text[:12] for text in texts]) < 0.01
    assert rejected(["".join(letters.sample(text[:100], 100)) for text in texts]) > 0.98
    assert rejected(["".join(letters.choices("qwertzuiop asdfghjkl", k=30)) for _ in range(200)]) > 0.9


def test_neighbouring_texts_do_not_matter():
    texts = ["one two", "", "three", "a\0b", "Ünd"]
    grams, owner, letters = language.trigrams(texts)
    for i, text in enumerate(texts):
        alone = language.trigrams([text])
        assert grams[owner == i].tolist() == alone[0].tolist() and letters[i] == alone[2][0]


def test_no_model_and_no_rows(spark):
    table = documents(spark, ["text"], lang=[None])
    assert language.learn(table) == {}
    assert language.identify(table, {}).first()["lang_pred"] == "und"
    assert language.identify(table.limit(0), {}).count() == 0


# toxicity; the insults are made-up words

def test_toxicity_learns_words_and_sees_through_gaps(spark):
    random_ = random.Random(3)
    plain = ["".join(random_.choices("aeiourstln", k=random_.randint(2, 8))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(400):
        words = random_.choices(plain, k=40)
        if i % 5 == 0:
            words[7:9] = random_.choices(["grumpfkopf", "blixdorf"], k=2)
        texts.append(" ".join(words))
        toxic.append(i % 5 == 0)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(999, None)],
                                   "doc_id long, toxic int")
    model = toxicity.learn(documents(spark, texts), labels)
    calm, gap = random_.choices(plain, k=38), ["gru-mpf.kopf", "blix*dorf"]
    asked = [" ".join(calm), " ".join(calm + ["Grumpfkopf!", "blixdorf"]), " ".join(calm + gap), None, ""]
    scores = [row["score"] for row in toxicity.scored(documents(spark, asked), model)
              .orderBy("doc_id").collect()]
    assert scores[0] < 0.3 < min(scores[1:3]) and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    spaced = [" ".join([*calm[:20], *"grumpfkopf", *calm[20:], *"blixdorf"]),
              " ".join([*calm[:20], "gru", "mpf", "kopf", *calm[20:], "blix", "dorf"])]
    scores = [row["score"] for row in toxicity.scored(documents(spark, spaced), model).collect()]
    assert min(scores) > 0.3


def test_toxicity_lies_in_harmless_words_together():
    random_, texts, toxic = random.Random(4), [], []
    plain = ["".join(random_.choices("aeiourstln", k=random_.randint(3, 8))) for _ in range(200)]
    for i in range(400):  # calm texts have the same words, but never side by side
        words = random_.choices(plain, k=40)
        words[10], words[11 if i % 4 == 0 else 30] = "gomp", "fackh"
        texts.append(" ".join(words))
        toxic.append(i % 4 == 0)
    model = toxicity.train(texts[:300], np.array(toxic[:300]), 0.25)
    scores = model.score(toxicity.Passages(toxicity.Subsequences(), texts[300:]))
    assert np.mean((scores > 0.5) == np.array(toxic[300:])) > 0.9


def test_toxicity_learns_from_every_word_of_a_long_text():
    random_ = random.Random(6)
    words = ["".join(random_.choices("aeiourstln", k=7)) for _ in range(9000)]
    texts = [" ".join(random_.sample(words, 3000) + ["grumpfkopf"] * (i % 2)) for i in range(24)]
    model = toxicity.train(texts, np.arange(24) % 2 == 1, 0.5)
    scores = model.score(toxicity.Passages(toxicity.Subsequences(), texts))
    assert scores[1::2].min() > scores[::2].max()


def test_neighbouring_texts_do_not_change_scores():
    random_ = random.Random(8)
    weights = np.random.default_rng(2).normal(size=toxicity.SYMBOLS**3)
    texts = ["", "a", "i d i o t", " - ", *(" ".join("".join(random_.choices("abcdé-", k=random_.randint(1, 9)))
                                                    for _ in range(random_.randint(1, 30))) for _ in range(40)), "b c"]
    subsequences = toxicity.Subsequences()
    together = toxicity.Passages(subsequences, texts).features(weights)
    alone = [toxicity.Passages(subsequences, [text]).features(weights)[0] for text in texts]
    assert np.allclose(together, alone)


def test_toxicity_without_one_class(spark):
    labels = spark.createDataFrame([(0, 0)], "doc_id long, toxic int")
    table = documents(spark, ["some text"])
    assert toxicity.learn(table, labels) is None
    assert toxicity.scored(table, None).first()["score"] == 0


# licences

def test_every_known_sentence_is_found_by_its_rule():
    for name, sentence in licences.SENTENCES.items():
        assert licences.normalised(sentence) == sentence
        assert licences.known_sentences(f"Before. {sentence.upper()}.\nAfter") == [name]
    for licence, wanted in licences.RULES:
        assert licences.matched(["other", *wanted]) == [licence]


def test_licence_scan(spark):
    texts = ["Words.\nReleased under the MIT Licence.\nMore", "Licensed under CC BY-NC 4.0.", None, "",
             "Licensed under the Apache License, Version 2.0. Released under the MIT License."]
    found = licences.scanned(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["licences"] for row in found] == [["MIT"], ["CC-BY-NC-4.0"], [], [], ["Apache-2.0", "MIT"]]


NOTICES = {  # as published, with their punctuation and line ends
    "This project is licensed under the MIT License.": ["MIT"],
    "The code is dual-licensed under either MIT or Apache-2.0, at your option.": ["MIT", "Apache-2.0"],
    "It was never released under the MIT License.": [],
    "SPDX-License-Identifier: LGPL-2.1+": ["LGPL-2.1-or-later"],
    "You may use it under the terms of the BSD license.": ["LicenseRef-BSD"],
    "# MIT License\n\nCopyright (c) 2020 Someone": ["MIT"],
    "Dieser Text steht unter mit Moos bedeckten Steinen, nicht unter einer License.": [],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the "
    "MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
    " * This program is free software; you can redistribute it and/or\n * modify it under the terms of the GNU "
    "General Public License\n * as published by the Free Software Foundation; either version 2\n * of the "
    "License, or (at your option) any later version.\n *\n * This program is distributed": ["GPL-2.0-or-later"],
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
    "General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
    "or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "it under the terms of the GNU Affero General Public License as published\nby the Free Software Foundation, "
    "either version 3 of the License, or\n(at your option) any later version.": ["AGPL-3.0-or-later"],
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
    "to this work.": ["CC0-1.0"],
    "This program and the accompanying materials are made available under the terms of the Eclipse Public "
    "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/": ["EPL-2.0"],
    "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, "
    "and to alter it and redistribute it\nfreely, subject to the following restrictions:": ["Zlib"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.":
        ["CC-BY-SA-4.0"],
    "Neither the name of the Example Company nor the names of its contributors may be used": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_published_notices(notice):
    assert licences.matched(licences.known_sentences(f"Some words.\n\n{notice}\n\nMore.")) == NOTICES[notice]


def test_a_whole_gnu_licence_is_one_licence():
    text = ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nlink it with a program under version 3 of the "
            "GNU Affero General Public License.\n\nHow to Apply These Terms to Your New Programs\n\nmodify it "
            "under the terms of the GNU General Public License, either version 3 of the License, or (at your "
            "option) any later version.\n\n")
    assert licences.matched(licences.known_sentences(text)) == ["GPL-3.0-only"]
    assert licences.matched(licences.known_sentences(text + "Licensed under the MIT License.")) \
        == ["GPL-3.0-only", "MIT"]


def test_a_rule_needs_its_sentences_in_order():
    whole = ["bsd-grant", "bsd-source", "bsd-binary"]
    assert licences.matched(whole) == ["BSD-2-Clause"]
    assert licences.matched(whole[::-1]) == []


# mixtures

def count(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mixture_meets_its_targets(spark):
    random_ = random.Random(5)
    texts = [" ".join(["w"] * random_.randrange(30)) for _ in range(200)] + [None, "  ", "  a\tb"]
    sources = [random_.choice(["a", "b", "b", "b", "b", "c", None]) for _ in texts]
    table = documents(spark, texts, source=sources)
    rows = mixing.mix(table).collect()
    assert sorted((r["doc_id"], r["size"]) for r in rows) == [(i, count(t)) for i, t in enumerate(texts)]
    total = {s: sum(count(t) for t, x in zip(texts, sources) if x == s) for s in ("a", "b", "c", None)}
    level, full = sum(total.values()), set()
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    while True:  # share out, fill the sources that get too much, share the rest again
        share = (level - sum(3 * total[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        over = {s for s in total if s not in full and share * weight[s] > 3 * total[s]}
        if not over:
            break
        full |= over
    for source in total:
        own = [row for row in rows if row["source"] == source]
        target = 3 * total[source] if source in full else share * weight[source]
        assert abs(own[0]["target"] - target) < 1e-6
        assert abs(sum(row["taken"] for row in own) - target) < 1.001
        assert all(row["taken"] <= 3 * row["size"] for row in own)
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns
    mixed = mixed.collect()
    assert all(row["text"] == texts[row["doc_id"]] for row in mixed)  # whole texts
    for source in total:
        wanted = next(row["target"] for row in rows if row["source"] == source)
        words = sum(count(row["text"]) for row in mixed if row["source"] == source)
        assert abs(words - wanted) <= 29 / 2 + 1  # half of the longest text
    assert max(Counter(row["doc_id"] for row in mixed).values()) <= 3
    assert sorted(mixing.mix(table).collect()) == sorted(rows)


def test_empty_mixture(spark):
    table = documents(spark, ["", None], source=["a", None])
    assert [row["taken"] for row in mixing.mix(table).collect()] == [0, 0]
    assert mixing.mix(table.limit(0)).count() == mixing.mixed_documents(table.limit(0)).count() == 0


# page texts

PAGES = {
    "<p>One<p>Two<br>lines": "One\n\nTwo\nlines",
    "<title>T</title><body>a<script>x='</p>'</script><span hidden>b</span>c<!-- d -->": "ac",
    "<ul><li>a<li>b<ol start=3><li>c</ol></ul>after": " - a\n - b\n   3. c\n\nafter",
    "<table><tr><th>Name<th>No<tr><td>Long name<td>1</table>": "Name      | No\nLong name | 1",
    "<pre>a  b\n c</pre>x &amp; y": "a  b\n c\n\nx & y",
    "<div>a</div><div style='display: none'>b<div>c</div></div><div>d</div>": "a\nd",
    "<a title='The hidden cost'>text</a> <i data-x=\"display:none\">more</i>": "text more",
    "<article data-title='A hidden valley'>a</article><p HIDDEN=''>b<p style='color: red; Display:none'>c": "a",
    "<p>so <math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a=b</annotation></math> holds</p>": "so a=b holds",
    "<svg><title/><defs><text>a</text></defs><path d='M0'/><text>Up</text><text>Down</text></svg>": "Up Down",
    "<p>Pick <select><optgroup><option>One<option>Two</select></p>": "Pick\nOne\nTwo",
    "no  tags\n at all": "no tags at all",
    "<b>open <i>and</b> crossed</i> <": "open and crossed <",
    "": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_page_text(html):
    assert html_text.visible_text(html) == PAGES[html]


SPANS = """<table><tr><th rowspan=2>Zone<th colspan=2>Trips<tr><td>day<td>night
<tr><td>Harbour<td>10<td>7<tr><td colspan=1000>all zones of the town together</table>"""


def test_cells_across_columns_and_rows():
    assert html_text.visible_text(SPANS).split("\n") == [
        "Zone    | Trips",
        "        | day | night",
        "Harbour | 10  | 7",
        "all zones of the town together"]


@pytest.mark.parametrize("rules,seen", [
    (".x {display: none}", "b c"), ("#i, em { visibility:hidden }", "a c"), ("b.x{display:none}", "a b c"),
    ("i{display:none} .x.y{display:inline} .x{display:none}", "a b c"), ("div .x{display:none}", "a b c"),
    ("@media print { .x{display:none} .y{color:red} } .z{display:none}", "a b"),
    ("/* .x{display:none} */ @import 'a'; .z{display:none}", "a b"), ("}{", "a b c")])
def test_style_rules_hide_text(rules, seen):
    page = f"<style>{rules}</style><i class='y x'>a</i> <i id=i>b</i> <b class=z>c</b>"
    if rules.startswith("i{"):
        page = page.replace("<i id=i>", "<u>").replace("b</i>", "b</u>")
    assert html_text.visible_text(page) == seen


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<p><table><td><div>", "<li>", "<ul>", "</p>", "<td rowspan=9>"])
def test_many_unclosed_tags_take_linear_time(tag):
    started = time.process_time()
    assert isinstance(html_text.visible_text(tag * (100_000 // tag.count("<"))), str)
    assert time.process_time() - started < 20


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<table>", "<td>", "</tr>", "</table>", "<li>", "<ol>", "</ol>",
                                 "<pre>", "</pre>", "<div hidden>", "</div>", "x", " y ", "<", "<a b='>", "&lt;"])))
def test_any_tags_give_a_text(parts):
    assert isinstance(html_text.visible_text("".join(parts)), str)


def test_extracted_pages(spark):
    pages = spark.createDataFrame([(1, "<p>a", 2), (2, None, 3)], "page_id long, html string, text int")
    found = html_text.extracted(pages).orderBy("page_id").collect()
    assert [row["text"] for row in found] == ["a", ""]
