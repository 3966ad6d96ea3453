"""Quality rules: single lines, repeated windows against brute force, whole documents."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from martwright.llm import cleaning

PROSE = "The committee met on Tuesday and agreed to look at the plans again before the summer break."
OTHER = "Nobody had expected so many people to come, and the room was far too small for them."
DOCS = "doc_id long, text string, quality string"


def test_lines():
    passes = cleaning.line_passes
    assert passes(PROSE) and passes("") and passes("Short one.") and passes("Une phrase courte et sans faute.")
    assert not passes("Home | News | Sport | Contact")
    assert not passes("Read more")
    assert not passes("BUY!! NOW!! AND!! SAVE!!")
    assert not passes("the the the the the end.")
    assert not passes("a### b$$$ c%%% d&&&")
    assert not passes("We use cookies to improve this site.")
    assert not passes("© 2024 Le Journal. Tous droits réservés.")
    assert not passes("Wir verwenden Cookies, um diese Seite zu verbessern.")
    assert not passes("Utilizamos cookies para mejorar este sitio.")
    assert passes("Die Rechte der Leser sind hier nicht das Thema.")


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40), st.integers(1, 9))
def test_repeated_words_against_brute_force(words, window):
    places = defaultdict(list)
    for i in range(len(words) - window + 1):
        places[tuple(words[i:i + window])].append(i)
    covered = {i + k for starts in places.values() if len(starts) > 1 for i in starts for k in range(window)}
    assert cleaning.repeated_words(words, window) == len(covered)


def test_documents(spark):
    good, menu = "\n".join([PROSE, "Read more", OTHER]), "Home | News | Sport\n" * 20
    rows = [(1, good, "old"), (1, good, "old"), (2, menu, None), (3, None, ""), (4, "", ""), (None, "Hi there.", "")]
    docs = spark.createDataFrame(rows, DOCS)
    judged = {r.doc_id: r.quality for r in cleaning.judge_documents(docs).collect()}
    assert {i: q.kept for i, q in judged.items()} == {1: True, 2: False, 3: False, 4: False, None: False}
    assert judged[1].n_words == 36 and judged[2].n_dup_lines == 19 and judged[3].n_words == 0
    kept = cleaning.keep_good_documents(docs.drop("quality")).collect()
    assert [r.text for r in kept] == [f"{PROSE}\n{OTHER}"] * 2
    assert cleaning.judge_documents(docs.limit(0)).count() == 0


def test_word_characters_are_code_points():
    judged = cleaning.judge("né à\xa0Paris\x1c\n*x*")
    assert (judged["n_words"], judged["word_chars"], judged["n_symbols"]) == (3, 13, 2)
