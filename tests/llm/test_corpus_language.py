"""Language identification: n-gram binding, odd texts and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from martwright.llm import language

# Made-up words of three invented languages that share most letters.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["ak", "ol", "im", "ut"], "ру": ["ба", "во", "ги", "ду"]}


def _text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_profile_is_the_sum_of_bound_ngrams():
    vectors, numbers = language._letter_vectors().astype(int), language._letter_numbers()
    symbols = [0, *(numbers[ord(c)] for c in "abca"), 0, numbers[ord("é")], 0]
    total = sum(np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c] for a, b, c in zip(symbols, symbols[1:], symbols[2:]))
    (found,) = language.profiles(["Abca, 12 É!"])
    assert np.allclose(found, total / np.linalg.norm(total), atol=1e-5)


def test_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, lang, _text(rng, lang, rng.choice([2, 20, 400]))) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    back = language.held_out(docs["doc_id"], 2, 4)
    prototypes = language.learn_languages(docs.filter(~back), texts_per_language=60)
    assert sorted(prototypes) == sorted(SYLLABLES)
    found = language.identify_language(docs.filter(back), prototypes).collect()
    assert len(found) > 40
    assert all(r.language.lang == r.lang and 0 < r.language.score <= 1 for r in found)


def test_odd_texts(spark):
    rng = random.Random(1)
    learnt = spark.createDataFrame([("aa", _text(rng, "aa", 50)), (None, "ol"), ("bb", None)], "lang string, text string")
    prototypes = language.learn_languages(learnt)
    assert list(prototypes) == ["aa"]
    rows = [(1, None, 5), (2, "", 5), (3, "12 -- 3", 5), (4, "kalo", 5), (4, "kalo", 5), (None, "x", 5), (6, _text(rng, "aa", 200_000), 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, language int")
    found = language.identify_language(docs, prototypes, keep_text=False)
    assert found.columns == ["doc_id", "language"]
    assert [(r.doc_id, r.language.lang) for r in found.collect()] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "aa"), (4, "aa"), (None, "aa"), (6, "aa")]
    assert language.identify_language(docs.limit(0), prototypes).count() == 0
    assert language.learn_languages(learnt.limit(0)) == {}
    assert {r.language.lang for r in language.identify_language(docs, {}).collect()} == {"und"}
