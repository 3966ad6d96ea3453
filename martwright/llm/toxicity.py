"""Toxicity scores from a subsequence string kernel.

Two words are alike if they share subsequences of three letters; gaps inside a
subsequence count less and less, so "i.d.i.o.t" and "idi0t" stay close to the plain
insult. A support vector machine over this kernel, approximated with a few landmark
words (Nystroem), scores words. Labels belong to whole texts, so training alternates
between picking the worst words of each toxic text and fitting against the words of the
harmless ones.

The scores of all words together decide about a text: how many different words pass
each of three limits, and how many words it has. So one doubtful word in a long text
weighs little, and several of them weigh much.

The kernel is a dot product of subsequence counts, so the fitted machine folds into
one table with a weight per three letters: tasks need only that table. Three letters of
a to z have a place of their own in it, those of other scripts a place by their hash.
Chinese and Japanese write no spaces, so there each two neighbouring signs are a word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import add_results, with_outputs

LETTERS = 32
PLAIN = LETTERS ** 3  # places of subsequences of ASCII letters
PLACES = PLAIN + 2 ** 17
DECAY = 0.7  # weight of each letter that a subsequence spans
PIECE = 14  # longer words are scored in overlapping pieces
START = "^"  # stands before every word, so that how a word begins counts
LANDMARKS = 96
ROUNDS = 3
#: Labelled texts of each class that training reads at most, and the length of the longest one.
TRAINING_TEXTS = 3000
TRAINING_CHARS = 50_000
NEGATIVE_WORDS = 10_000
#: How far below the score that alone speaks for a toxic text words are counted, and how soft these limits are.
BELOW = (0.2, 0.5, 0.8)
SOFTNESS = 0.1
OUTPUT = "toxicity"

#: Digits and signs written for letters; all other punctuation is dropped.
_PLAIN = str.maketrans("013457@$", "oieastas", "".join(c for c in punctuation if c not in "@$"))
_SPACED = re.compile(r"(?<!\S)(?:\S\s+){3,}\S(?!\S)")
#: Runs of Chinese characters and Japanese kana.
_UNSPACED = re.compile("[\u3005-\u3007\u3041-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]+")


def words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, cut into pieces.

    Punctuation inside words goes, digits that stand for letters become them, and
    letters set apart by spaces are joined.
    """
    text = (text or "").lower()
    pairs: set[str] = set()
    if not text.isascii() and (runs := _UNSPACED.findall(text)):
        pairs.update(START + run[i:i + 2] for run in runs for i in range(max(1, len(run) - 1)))
        text = _UNSPACED.sub(" ", text)
    found = set(text.split())
    if sum(len(w) == 1 for w in found) >= 3:
        found.update("".join(run.split()) for run in _SPACED.findall(text))
    found = {START + (w if w.isalpha() else w.translate(_PLAIN)) for w in found}
    long = [w for w in found if len(w) > PIECE]
    found.difference_update(long)
    for word in long:
        found.update(word[i:i + PIECE] for i in range(0, len(word) - PIECE // 2, PIECE // 2))
    return found | pairs


def _telling(word: str) -> bool:
    """Whether a word is long enough to mean something by itself."""
    return len(word) > 3 or len(word) == 3 and _UNSPACED.fullmatch(word, 1) is not None


def _letter(code: int) -> int:
    """A number below ``LETTERS`` for ASCII, the code itself for all other letters."""
    if code == ord(START):
        return 30
    if 97 <= code <= 122:
        return code - 97
    return 31 if code < 128 else code


@lru_cache(maxsize=PIECE + 1)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all subsequences of three letters and their weights."""
    places = np.array(list(combinations(range(length), 3)), np.int64).reshape(-1, 3)
    return places, (DECAY ** (places[:, 2] - places[:, 0] + 1)).astype(np.float32)


def _by_length(strings: list[str]) -> Iterable[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in the list and the numbers of their subsequences."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    plain = np.fromiter(map(str.isascii, strings), bool, len(strings))
    table = np.array([_letter(c) for c in range(128)], np.int64)
    for length in np.unique(lengths[lengths >= 3]):
        for ascii_only in (True, False):
            chosen = np.flatnonzero((lengths == length) & (plain == ascii_only))
            for part in np.array_split(chosen, 1 + len(chosen) // 4_000) if len(chosen) else ():
                codes = np.frombuffer("".join(strings[i] for i in part).encode("utf-32-le"), np.uint32)
                codes = np.where(codes < 128, table[np.minimum(codes, 127)], codes).reshape(-1, length)
                places, _ = _triples(int(length))
                yield part, _numbers(*(codes[:, places[:, i]] for i in range(3)), ascii_only)


def _numbers(first: np.ndarray, second: np.ndarray, third: np.ndarray, ascii_only: bool) -> np.ndarray:
    """The place of each three letters in a table of ``PLACES`` rows."""
    exact = (first * LETTERS + second) * LETTERS + third
    if ascii_only:
        return exact
    mixed = ((first * 0x9E3779B1 + second) * 0x85EBCA77 + third) * 0x27D4EB2F165667C5
    hashed = PLAIN + (mixed >> 40) % (PLACES - PLAIN)
    return np.where((first | second | third) < LETTERS, exact, hashed)


def _norms(numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Length of each word's vector of subsequence counts; equal subsequences add up first."""
    order = np.argsort(numbers, axis=1)
    ranked = np.take_along_axis(numbers, order, axis=1)
    values = weights[order].astype(np.float64)
    total = np.cumsum(values, axis=1)
    last = np.ones(ranked.shape, bool)
    last[:, :-1] = ranked[:, 1:] != ranked[:, :-1]
    row, column = np.nonzero(last)
    sums = total[row, column]
    sums[1:] -= np.where(row[1:] == row[:-1], total[row[:-1], column[:-1]], 0)
    return np.sqrt(np.bincount(row, sums * sums, len(numbers)))


def project(strings: list[str], table: np.ndarray) -> np.ndarray:
    """Normalised kernel values between words and the columns of ``table`` (subsequences by columns)."""
    out = np.zeros((len(strings), table.shape[1]), np.float32)
    for part, numbers in _by_length(strings):
        _, weights = _triples(len(strings[part[0]]))
        found = np.zeros((len(part), table.shape[1]), np.float32)
        for column, weight in enumerate(weights):
            found += weight * table[numbers[:, column]]
        out[part] = found / _norms(numbers, weights)[:, None]
    return out


def subsequences(strings: list[str]) -> np.ndarray:
    """A column of normalised subsequence counts per word."""
    table = np.zeros((PLACES, len(strings)), np.float32)
    for part, numbers in _by_length(strings):
        _, weights = _triples(len(strings[part[0]]))
        norms = _norms(numbers, weights)
        for row, word in enumerate(part):
            np.add.at(table[:, word], numbers[row], weights / norms[row])
    return table


def _fit_machine(points: np.ndarray, signs: np.ndarray, balance: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the offset."""
    points = np.hstack([points, np.ones((len(points), 1))])
    weights = np.zeros(points.shape[1])
    active = np.ones(len(points), bool)
    for _ in range(30):
        own = points[active] * balance[active, None]
        weights = np.linalg.solve(own.T @ points[active] + penalty * np.eye(points.shape[1]), own.T @ signs[active])
        now = signs * (points @ weights) < 1
        if (now == active).all():
            break
        active = now
    return weights


def _fit_probability(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last feature is constant."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    mean[-1], spread[-1] = 0, 1
    points = (features - mean) / spread
    ridge = np.diag([penalty] * (points.shape[1] - 1) + [1e-6])
    weights = np.zeros(points.shape[1])
    for _ in range(30):
        chance = _logistic(points @ weights)
        slope = (points * (chance * (1 - chance))[:, None]).T @ points + ridge
        weights -= np.linalg.solve(slope, points.T @ (chance - toxic) + ridge @ weights)
    weights /= spread
    weights[-1] -= mean @ weights
    return weights


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))


@dataclass
class Model:
    """A weight for each three letters and an offset score words; ``cut`` and ``weights`` rate texts by them."""

    table: np.ndarray
    offset: float
    cut: float
    weights: np.ndarray

    def word_scores(self, strings: list[str]) -> np.ndarray:
        return project(strings, self.table)[:, 0] + self.offset

    def features(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row per text from the scores of its words; ``sizes`` says how many belong to each, at least one."""
        starts = np.cumsum(sizes) - sizes
        near = [np.log1p(np.add.reduceat(_logistic((scores - self.cut + below) / SOFTNESS), starts)) for below in BELOW]
        return np.column_stack([*near, np.log(sizes + 50), np.ones(len(sizes))])

    def probability(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """How likely each text is toxic; one without words is not."""
        found = np.zeros(len(sizes))
        if len(scores):
            found[sizes > 0] = _logistic(self.features(scores, sizes[sizes > 0]) @ self.weights)
        return found


def train(texts: list[tuple[str, int]], landmarks: int = LANDMARKS) -> Model:
    """Fit on texts with labels 0 and 1. Without both classes every text gets the share of ones."""
    bags = [(sorted(words(text)), label) for text, label in texts]
    bags = [(bag, label) for bag, label in bags if bag]
    toxic, harmless = [b for b, y in bags if y], [b for b, y in bags if not y]
    if not toxic or not harmless:
        level = 0.99 if toxic else 0.01
        weights = np.zeros(len(BELOW) + 2)
        weights[-1] = np.log(level / (1 - level))
        return Model(np.zeros((PLACES, 1), np.float32), 0.0, 0.0, weights)
    in_toxic, in_harmless = Counter(w for b in toxic for w in b), Counter(w for b in harmless for w in b)

    def suspicion(word: str) -> float:
        """How much commoner a word is in toxic texts; rare words tell little."""
        if not _telling(word):
            return -9.0
        a, b = in_toxic[word] / len(toxic), in_harmless[word] / len(harmless)
        return (a - b) / np.sqrt(a + b + 1 / len(bags))

    suspects = sorted(in_toxic, key=lambda w: (-suspicion(w), w))[:landmarks * 2 // 3]
    common = [w for w, _ in sorted(in_harmless.items(), key=lambda x: (-x[1], x[0])) if _telling(w)]
    chosen = list(dict.fromkeys(suspects + common[:landmarks // 3]))
    table = subsequences(chosen)
    values, vectors = np.linalg.eigh(project(chosen, table).astype(np.float64))
    kept = values > 1e-4
    whiten = vectors[:, kept] / np.sqrt(values[kept])

    negatives = common[:NEGATIVE_WORDS // 2]
    negatives += sorted(set(in_harmless) - set(negatives), key=lambda w: hash_of(w))[:NEGATIVE_WORDS // 2]
    negative_points = project(negatives, table) @ whiten
    everything = sorted(set(in_toxic) | set(in_harmless))
    number = {w: i for i, w in enumerate(everything)}
    toxic_bags = [np.array([number[w] for w in bag]) for bag in toxic]
    harmless_bags = [np.array([number[w] for w in bag]) for bag in harmless]
    score = np.array([suspicion(w) for w in everything])
    model = None
    for _ in range(ROUNDS):
        worst = _witnesses(toxic_bags, harmless_bags, score)
        hard = {int(bag[np.argmax(score[bag])]) for bag in harmless_bags} if model else set()
        words_now = [everything[i] for i in [*worst, *hard]]
        points = np.vstack([project(words_now, table) @ whiten, negative_points])
        signs = np.concatenate([np.ones(len(worst)), -np.ones(len(points) - len(worst))])
        counts = np.array([*worst.values()], float)
        balance = np.concatenate([counts / counts.sum(), np.full(len(hard), 0.5 / max(1, len(hard))),
                                  np.full(len(negatives), 0.5 / len(negatives))])
        weights = _fit_machine(points, signs, balance)
        folded = (table @ (whiten @ weights[:-1]).astype(np.float32))[:, None]
        model = Model(folded, float(weights[-1]), 0.0, np.zeros(0))
        score = model.word_scores(everything)
    bags = toxic_bags + harmless_bags
    is_toxic = np.arange(len(bags)) < len(toxic_bags)
    model.cut = _cut(np.array([score[bag].max() for bag in bags]), is_toxic)
    features = [model.features(score[bag].astype(np.float64), np.array([len(bag)])) for bag in bags]
    model.weights = _fit_probability(np.vstack(features), is_toxic)
    return model


def _witnesses(toxic: list[np.ndarray], harmless: list[np.ndarray], score: np.ndarray) -> Counter:
    """The words that make texts toxic: the worst of each, and all that are worse than nearly every harmless text's worst.

    Each text has one vote, which its words share.
    """
    limit = np.quantile([score[bag].max() for bag in harmless], 0.95)
    votes: Counter = Counter()
    for bag in toxic:
        own = score[bag]
        chosen = bag[own >= min(limit, own.max())]
        for word in chosen.tolist():
            votes[word] += 1 / len(chosen)
    return votes


def hash_of(word: str) -> int:
    """A fixed order that has nothing to do with the alphabet."""
    return int.from_bytes(word.encode(), "big") * 0x9E3779B97F4A7C15 % (1 << 61)


def _cut(tops: np.ndarray, toxic: np.ndarray) -> float:
    """The score of the worst word that tells toxic texts from others with the fewest errors."""
    order = np.argsort(tops)
    errors = np.cumsum(toxic[order]) + (~toxic).sum() - np.cumsum(~toxic[order])
    best = int(np.argmin(errors))
    return float((tops[order[best]] + tops[order[min(best + 1, len(tops) - 1)]]) / 2)


def train_on(docs: DataFrame, labels: DataFrame, label: str = "toxic", limit: int = TRAINING_TEXTS) -> Model:
    """Fit on at most ``limit`` labelled documents of each class, chosen by a hash of doc_id."""
    marked = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    readable = docs.filter(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
    chosen = None
    for value in (0, 1):
        part = marked.filter(F.col("label") == value).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        chosen = part if chosen is None else chosen.unionAll(part)
    rows = readable.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").collect()
    return train([(r.text, r.label) for r in rows])


def score_toxicity(docs: DataFrame, model: Model, keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``toxicity``, the probability between 0 and 1 that a text is toxic.

    Every word of every text is scored and counts. A null or empty text has no bad word
    and gets the lowest score. An existing column ``toxicity`` is replaced, others pass
    through, repeated rows get equal scores, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable[[pa.RecordBatch], np.ndarray]:
        fitted = shared.value
        known: dict[str, float] = {}

        def results(batch: pa.RecordBatch) -> np.ndarray:
            column = batch.column(batch.schema.names.index("text"))
            found = [np.zeros(0)]
            for at in range(0, len(column), 500):
                bags = [words(text.as_py()) for text in column[at:at + 500]]
                new = list(set().union(*bags) - known.keys())
                if len(known) + len(new) > 1_000_000:
                    known.clear()
                    new = list(set().union(*bags))
                known.update(zip(new, fitted.word_scores(new).tolist(), strict=True))
                sizes = np.array([len(bag) for bag in bags])
                scores = np.fromiter((known[word] for bag in bags for word in bag), np.float64, int(sizes.sum()))
                found.append(fitted.probability(scores, sizes))
            return np.concatenate(found)

        return results

    return add_results(with_outputs(docs, [OUTPUT]), OUTPUT, "double", pa.float64(), start,
                       drop=() if keep_text else ("text",))
