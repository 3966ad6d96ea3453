"""Toxicity of texts, learnt from labelled ones. All texts, insults included, are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martwright.llm import toxicity

SYLLABLES = "ba de fi go lu mar ne pil ros tan ve zor".split()
ENDINGS = "a el in or us am et ik".split()


def _texts(seed, count):
    """Toxic texts hold four forms of one made-up insult, harmless ones often hold a single form of it."""
    draw = random.Random(seed)
    rows = []
    for i in range(count):
        words = ["".join(draw.choices(SYLLABLES, k=3)) for _ in range(draw.randint(40, 90))]
        forms = draw.sample(ENDINGS, 4 if i % 4 == 0 else draw.randint(0, 1))
        words += ["quixxot" + form for form in forms]
        draw.shuffle(words)
        rows.append((" ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model():
    return toxicity.train(_texts(1, 400))


def test_several_doubtful_words_tell_more_than_one(spark, model):
    rows = [(i, text, label) for i, (text, label) in enumerate(_texts(2, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    wrong = [r for r in toxicity.score_toxicity(docs, model).collect() if (r.toxicity >= 0.5) != r.label]
    assert len(wrong) <= 4


def test_texts_without_words_and_short_ones_are_harmless(spark, model):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "bade"), (4, "marne pilros")], "doc_id long, text string")
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert found[1] == found[2] == 0
    assert max(found.values()) < 0.5
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_one_class_alone_gives_its_share():
    only_toxic = toxicity.train([("some text", 1)])
    assert only_toxic.probability(np.zeros(2), np.array([2, 0])).round(2).tolist() == [0.99, 0]


@pytest.mark.parametrize(("letters", "space", "insult"), [
    ("абвгдежзиклмнопрст", " ", "щукоед"), ([chr(c) for c in range(0x4E00, 0x4F00)], "", "龘龖")])
def test_other_scripts(letters, space, insult):
    draw = random.Random(5)

    def text(toxic):
        words = ["".join(draw.choices(letters, k=len(insult))) for _ in range(40)]
        return space.join([*words[:draw.randrange(40)], insult, *words] if toxic else words)

    model = toxicity.train([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)])
    for label in (0, 1):
        bags = [list(toxicity.words(text(label))) for _ in range(50)]
        chance = [model.probability(model.word_scores(bag).astype(float), np.array([len(bag)]))[0] for bag in bags]
        assert sum((p >= 0.5) == label for p in chance) >= 48
