"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram is bound into one vector by
multiplying its letters' vectors, each rotated by its place in the n-gram. The sum of a
text's n-gram vectors is its profile, and the sum of a language's profiles its prototype.
A text gets the language whose prototype is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import add_results, materialize

DIMENSIONS = 1024
NGRAM = 3
#: Letters with vectors of their own, counted by code point; those beyond share vectors with them.
LETTERS = 4096
#: Texts from which a language is learnt, about; a language with fewer is learnt from all it has.
TEXTS_PER_LANGUAGE = 5000
#: Letters and documents whose n-grams are counted at once, and so held in memory.
SLICE_LETTERS, SLICE_TEXTS = 500_000, 256
UNKNOWN = "und"


@cache
def _letter_vectors() -> np.ndarray:
    """One vector of +1 and -1 per letter; the same in every task. Row 0 stands for the gap between words."""
    return np.random.default_rng(20_090_101).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1


@cache
def _letter_numbers() -> np.ndarray:
    """For each code point its letter's row, or 0 if it is no letter."""
    points = np.arange(0x110000)
    is_letter = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points % (LETTERS - 1) + 1, 0)


def _ngrams(text: str) -> np.ndarray:
    """The n-grams of the text's words, as numbers; empty if it has no letter."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letters = _letter_numbers()[codes]
    letters = letters[(letters > 0) | np.append(True, letters[:-1] > 0)]  # one gap between words
    if len(letters) < NGRAM or not letters.any():
        return np.empty(0, np.int64)
    grams = np.zeros(len(letters) - NGRAM + 1, np.int64)
    for i in range(NGRAM):
        grams = grams * LETTERS + letters[i:len(grams) + i]
    return grams


def bind(grams: np.ndarray) -> np.ndarray:
    """One vector per n-gram: the product of its letters' vectors, rotated by their place."""
    bound = np.ones((len(grams), DIMENSIONS), np.int8)
    for shift in range(NGRAM):
        bound *= np.roll(_letter_vectors(), shift, axis=1)[grams // LETTERS**shift % LETTERS]
    return bound


def profiles(texts: list[str]) -> np.ndarray:
    """The unit profile of each text; all zeros if it has no letter."""
    grams = [_ngrams(text) for text in texts]
    distinct, places = np.unique(np.concatenate([*grams, np.empty(0, np.int64)]), return_inverse=True)
    owners = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = 8192  # n-gram vectors made at once
    for start in range(0, len(distinct), step):
        here = (places >= start) & (places < start + step)
        width = min(step, len(distinct) - start)
        counts = np.bincount(owners[here] * width + places[here] - start, minlength=len(texts) * width)
        total += counts.reshape(len(texts), width).astype(np.float32) @ bind(distinct[start:start + width]).astype(np.float32)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and (size + len(text) > SLICE_LETTERS or len(held) == SLICE_TEXTS):
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and task: the sum of its texts' profiles."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
        at = 0
        for part in _slices(texts):
            found, of_part = profiles(part), langs[at:at + len(part)]
            at += len(part)
            for lang in set(of_part):
                sums[lang] = sums.get(lang, 0) + found[of_part == lang].sum(0, dtype=np.float64)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()])],
                                         ["lang", "total"])


def learn_languages(texts: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """A unit prototype per value of ``lang``, from rows with text and lang; the others are ignored.

    About ``texts_per_language`` texts of each language are read, chosen by a hash of the
    text, so the choice is the same in every run. The driver holds one vector per language.
    """
    known = texts.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    chosen = known.join(materialize(share, "language-shares"), "lang").filter(draw < F.col("share")).select("text", "lang")
    sums = chosen.mapInArrow(_sum_profiles, "lang string, total array<double>")
    place = sums.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(
        F.sum("value").alias("value"))
    rows = place.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("total")).collect()
    found = {r.lang: np.array([value for _, value in r.total], np.float32) for r in sorted(rows, key=lambda r: r.lang)}
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in found.items()}


def _nearest(prototypes: dict[str, np.ndarray]):
    names = sorted(prototypes)
    table = np.stack([prototypes[n] for n in names], 1) if names else np.zeros((DIMENSIONS, 0), np.float32)

    def start():
        def run(batch: pa.RecordBatch) -> list[dict]:
            out = []
            for part in _slices([t or "" for t in batch.column(batch.schema.names.index("text")).to_pylist()]):
                found = profiles(part)
                cosines = found @ table
                for profile, row in zip(found, cosines, strict=True):
                    best = int(row.argmax()) if names and profile.any() else -1
                    out.append({"lang": UNKNOWN, "score": 0.0} if best < 0 else
                               {"lang": names[best], "score": float(min(max(row[best], 0), 1))})
            return out

        return run

    return start


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], keep_text: bool = True) -> DataFrame:
    """``docs`` with a column ``language``: the nearest prototype's ``lang`` and the cosine as ``score``.

    Whole texts are read. A null text and one without a letter is ``und`` with score 0, and
    so is every text if there are no prototypes. Equal texts get equal results. An existing
    column ``language`` is replaced, others pass through (``keep_text`` False leaves out
    ``text``), and an empty table gives no rows.
    """
    return add_results(docs, "language", "struct<lang: string, score: double>",
                       pa.struct([("lang", pa.string()), ("score", pa.float64())]), _nearest(prototypes),
                       drop=() if keep_text else ("text",))


def held_out(doc_id: Column, remainder: int, folds: int) -> Column:
    """Whether a document belongs to the fold that is kept back from learning; a null id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == remainder, F.lit(False))
