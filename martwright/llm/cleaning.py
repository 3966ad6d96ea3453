"""Line-first cleaning: drop failing lines, then documents that lost too much text.

Every line is held against rules for punctuation, navigation and boilerplate. Lines
that fail are removed. A document is rejected if the lines it keeps hold less than
half of its characters, or if basic counts over the whole text show that it is very
short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import add_results, with_outputs

OUTPUT = "quality"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
OUTPUT_TYPE = ("struct<" + ", ".join(f"{c}: bigint" for c in _COUNTS)
               + ", base_failed: boolean, kept: boolean, text: string>")
_ARROW_TYPE = pa.struct([(c, pa.int64()) for c in _COUNTS]
                        + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("text", pa.string())])

_SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\x0b\x0c\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = frozenset(["|", "»", "«", "›", "‹", "•", "·", ">", "/"])
#: Phrases of site notices, by language.
_BOILERPLATE_PHRASES = {
    "en": ["all rights reserved", "privacy policy", "terms of use", "terms of service", "accept cookies", "use cookies",
           "uses cookies", "enable javascript", "sign up for our newsletter", "subscribe to our", "log in or register"],
    "fr": ["tous droits réservés", "politique de confidentialité", "conditions d'utilisation", "accepter les cookies",
           "utilise des cookies", "utilisons des cookies", "activer javascript", "abonnez-vous à notre"],
    "de": ["alle rechte vorbehalten", "datenschutzerklärung", "nutzungsbedingungen", "cookies akzeptieren",
           "verwendet cookies", "verwenden cookies", "javascript aktivieren", "abonnieren sie unseren"],
    "es": ["todos los derechos reservados", "política de privacidad", "condiciones de uso", "aceptar cookies",
           "utiliza cookies", "utilizamos cookies", "activar javascript", "suscríbete a nuestro"],
}
_BOILERPLATE = re.compile(
    r"\b(?:" + "|".join(re.escape(p) for phrases in _BOILERPLATE_PHRASES.values() for p in phrases) + r")\b", re.IGNORECASE)


@dataclass(frozen=True)
class Rules:
    """Limits of the line rules and of the documents; shares are between 0 and 1."""

    separators: float = 0.2  # words of a line that are menu separators
    symbols: float = 0.25  # markup symbols per word
    shouts: float = 0.2  # words that end in two exclamation marks
    repeats: float = 0.2  # words equal to the word before
    fragment_words: int = 4  # a shorter line must end in punctuation
    boilerplate_words: int = 40  # a longer line may quote a boilerplate phrase
    kept_share: float = 0.5  # characters that must remain
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8


def line_passes(line: str, rules: Rules = Rules()) -> bool:
    """Whether one line reads as running text."""
    words = line.split()
    n = len(words)
    if not n:
        return True
    if sum(map(_SEPARATORS.__contains__, words)) > rules.separators * n:
        return False
    if n < rules.fragment_words and words[-1][-1].isalnum():
        return False
    if line.count("!!") > rules.shouts * n or (n >= rules.fragment_words and line.isupper()):
        return False
    raw = line.encode()
    if len(raw) - len(raw.translate(None, _SYMBOLS)) > rules.symbols * n:
        return False
    if sum(map(eq, words, words[1:])) > rules.repeats * n:
        return False
    return n > rules.boilerplate_words or not _BOILERPLATE.search(line)


def repeated_words(words: list[bytes], window: int) -> int:
    """Words inside windows of ``window`` words that occur at least twice in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    number = {word: i for i, word in enumerate(words)}
    if len(number) > len(words) - window:  # too few repeated words for a repeated window
        return 0
    names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * _MIX + names[i:i + n].astype(np.uint64)
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():  # no two hashes agree, so no two windows do
        return 0
    span = 1
    while span < window:  # name runs of 2, 4, 8 words by the names of their halves
        step = min(span, window - span)
        pairs = names[:-step] * (len(words) + 1) + names[step:]
        _, names = np.unique(pairs, return_inverse=True)
        span += step
    found = np.bincount(names)[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += found
    edges[window:] -= found
    return int((np.cumsum(edges) > 0).sum())


def judge(text: str | None, rules: Rules = Rules()) -> dict:
    """The counts of one text, the verdict and the text without failing lines."""
    raw = (text or "").encode()
    words = raw.split()
    lines = (text or "").split("\n")
    seen: set[str] = set()
    duplicates = 0
    for line, filled in ((line, bool(line.encode().translate(None, _SPACE))) for line in lines):
        duplicates += filled and line in seen
        seen.add(line)
    repeats = repeated_words(words, rules.repeat_window)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeat_percent * len(words)
    rest = [line for line in lines if line_passes(line, rules)]
    enough = sum(map(len, rest)) >= rules.kept_share * sum(map(len, lines))
    return {"n_words": len(words), "word_chars": len(raw.translate(None, _SPACE).decode()),
            "n_symbols": len(raw) - len(raw.translate(None, _SYMBOLS)), "n_dup_lines": duplicates,
            "n_repeat_words": repeats, "base_failed": failed, "kept": not failed and enough,
            "text": None if text is None else "\n".join(rest)}


def judge_documents(docs: DataFrame, rules: Rules = Rules(), keep_text: bool = True) -> DataFrame:
    """``docs`` plus a struct ``quality``: counts, base_failed, kept and the cleaned text.

    Every row gets a result of its own. A null or empty text has no words and is not
    kept. An existing column ``quality`` is replaced, others pass through, and an
    empty table gives no rows. Without ``keep_text`` neither text is returned.
    """
    def start() -> Callable[[pa.RecordBatch], list[dict]]:
        def results(batch: pa.RecordBatch) -> list[dict]:
            texts = batch.column(batch.schema.names.index("text"))
            found = (judge(text.as_py(), rules) for text in texts)
            return list(found) if keep_text else [row | {"text": None} for row in found]

        return results

    return add_results(with_outputs(docs, [OUTPUT]), OUTPUT, OUTPUT_TYPE, _ARROW_TYPE, start,
                       drop=() if keep_text else ("text",))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their failing lines removed."""
    columns = with_outputs(docs, [OUTPUT]).columns
    judged = judge_documents(docs).filter(F.col(f"{OUTPUT}.kept"))
    return judged.select(*[F.col(f"{OUTPUT}.text").alias(c) if c == "text" else F.col(f"`{c}`") for c in columns])
