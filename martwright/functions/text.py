"""Text expressions used across the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of letters and digits in any script, or a run of anything else.
WORD_RUNS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
PLAIN_WORDS = r"\A[A-Za-z0-9 ]*\z"
# Names in Latin letters whose upper and lower case are one letter each, with any punctuation.
LATIN_WORDS = (r"\A[ -~\u00C0-\u00D6\u00D8-\u00DE\u00E0-\u00F6\u00F8-\u00FE\u0100-\u012F\u0134-\u0137\u0139-\u0148"
               r"\u014A-\u017E\u2010-\u2019]*\z")
# Follows punctuation, so that initcap sees a new word; LATIN_WORDS hold no such character.
_BREAK = "\x01 "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of every letter-or-digit run, lower-case the rest.

    Any character that is neither a letter nor a digit starts a new word and is
    kept as it is, so ``o'brien-SMITH`` becomes ``O'Brien-Smith``. Spark's
    ``initcap`` splits on spaces only and would give ``O'brien-smith``. A letter whose
    upper case is two letters keeps the second one small: ``ßa`` becomes ``Ssa``.
    NULL stays NULL.
    """
    def cased(word: Column) -> Column:
        first = F.upper(F.substring(word, 1, 1))
        return F.concat(F.substring(first, 1, 1),
                        F.lower(F.concat(F.substring(first, 2, 3), F.substring(word, 2, 1 << 30))))

    any_text = F.array_join(F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_RUNS), 0), cased), "")
    # Most names are plain or Latin words, for which initcap does the same at a fraction of the time.
    apart = F.regexp_replace(_col(c), r"([^\p{L}\p{N} ])", "$1" + _BREAK)
    return (F.when(_col(c).rlike(PLAIN_WORDS), F.initcap(_col(c)))
            .when(_col(c).rlike(LATIN_WORDS), F.replace(F.initcap(apart), F.lit(_BREAK), F.lit("")))
            .otherwise(any_text))


def normalise_postcode(c: Column | str) -> Column:
    """Upper-case and drop all white space; empty results become NULL."""
    squeezed = F.regexp_replace(F.upper(_col(c)), r"\s+", "")
    return F.when(squeezed != F.lit(""), squeezed)


def join_name_parts(*parts: Column | str, sep: str = " ") -> Column:
    """Join parts with ``sep``, treating a NULL part as empty text.

    Two spaces remain where a middle name is missing, and a missing person
    gives just the separators, never NULL.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.concat_ws("", *pieces)


def closed_like(status: Column | str) -> Column:
    """Status that reads 'closed' once lower-cased and trimmed of spaces."""
    return F.lower(F.trim(_col(status))) == F.lit("closed")


def normalised_word(c: Column | str) -> Column:
    """Trimmed and upper-cased text, for comparing status and severity words."""
    return F.upper(F.trim(_col(c)))


def strip_char(c: Column | str, ch: str) -> Column:
    """Delete every occurrence of ``ch``."""
    return F.replace(_col(c), F.lit(ch), F.lit(""))
