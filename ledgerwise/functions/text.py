"""Tokenizers and word expressions, all built-in Column expressions (JVM side).

Several tokenizers coexist because the jobs that use them define words differently.
Each returns an ``array<string>`` Column; callers ``explode`` or aggregate it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the default word-count tokenizer:
# space . , ; : - ? ! @ # $ % & ( ) double quote / backslash
DEFAULT_DELIMITERS = r'[ .,;:\-?!@#$%&()"/\\]+'

# Single-character delimiters of the sentence tokenizer: space , . ? ! ;
SENTENCE_DELIMITER = r"[ ,.?!;]"

# Runs of these separate words in the keyword / top-word jobs:
# space , . : ; ? ! - @ # ( ) * double quote _ /
PAIR_DELIMITERS = r'[ ,.:;?!\-@#()*"_/]+'

# Maximal runs of unaccented lower-case letters.
LETTER_RUN = r"[a-z]+"

# Consonants for the consonant-run job; w and y are not counted as consonants.
CONSONANTS = "bcdfghjklmnpqrstvxz"

WHITESPACE_RUN = r"\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(arr: Column) -> Column:
    """Drop empty pieces (a built-in array function, so it stays in generated code)."""
    return F.array_remove(arr, "")


def default_words(line) -> Column:
    """Lower-cased words split on the default delimiter set; empty pieces dropped."""
    return non_empty(F.split(F.lower(_col(line)), DEFAULT_DELIMITERS))


def sentence_tokens(line, keep_empty: bool = True) -> Column:
    """Lower-cased pieces between single sentence delimiters.

    With ``keep_empty`` the interior empty pieces stay in order and only the trailing
    empty pieces are removed (an empty line yields an empty array); otherwise every
    empty piece is dropped.
    """
    lowered = F.lower(_col(line))
    if not keep_empty:
        return non_empty(F.split(lowered, SENTENCE_DELIMITER, -1))
    stripped = F.regexp_replace(lowered, SENTENCE_DELIMITER + r"+\z", "")
    pieces = F.split(stripped, SENTENCE_DELIMITER, -1)
    return F.when(stripped == F.lit(""), F.array().cast("array<string>")).otherwise(pieces)


def whitespace_words(line) -> Column:
    """Lower-cased pieces between runs of white space; punctuation stays attached."""
    return non_empty(F.split(F.lower(_col(line)), WHITESPACE_RUN))


def letter_words(line) -> Column:
    """Maximal runs of a-z in the lower-cased line; anything else separates words."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(LETTER_RUN), 0)


def pair_words(line) -> Column:
    """Lower-cased pieces between runs of the keyword-job delimiter set."""
    return non_empty(F.split(F.lower(_col(line)), PAIR_DELIMITERS))


PROFILES = {
    "default": default_words,
    "sentence": lambda line: sentence_tokens(line, keep_empty=False),
    "whitespace": whitespace_words,
    "letters": letter_words,
    "pair": pair_words,
}


def words(line, profile: str = "default") -> Column:
    """Word array of a line under a named tokenizer profile."""
    try:
        return PROFILES[profile](line)
    except KeyError:
        raise ValueError(f"unknown tokenizer profile {profile!r}; one of {sorted(PROFILES)}")


def sorted_letters(word) -> Column:
    """Anagram signature: the word's characters in sorted order."""
    return F.array_join(F.array_sort(F.split(_col(word), "")), "")


def longest_consonant_run(word) -> Column:
    """Longest stretch of consonants; the first one wins ties; empty if none."""
    runs = F.regexp_extract_all(_col(word), F.lit(f"[{CONSONANTS}]+"), 0)
    return F.aggregate(runs, F.lit(""),
                       lambda acc, x: F.when(F.length(x) > F.length(acc), x).otherwise(acc))


def strip_ws(s) -> Column:
    """Remove leading and trailing white space (tabs and carriage returns included)."""
    return F.regexp_replace(_col(s), r"^\s+|\s+\z", "")


@dataclass(frozen=True)
class Tokenizer:
    """Splits a line at every single one of ``delimiters`` (none: the line is one piece).

    k delimiters give k + 1 pieces, which are not trimmed.  ``lower`` lower-cases them;
    without ``keep_blank``, pieces of nothing but white space and control characters go.
    """

    name: str
    delimiters: str
    lower: bool = True
    keep_blank: bool = False

    def pieces(self, line) -> Column:
        """All pieces of a line, blank ones included."""
        text = F.lower(_col(line)) if self.lower else _col(line)
        if not self.delimiters:
            return F.array(text)
        return F.split(text, "[" + "".join(f"\\x{{{ord(c):x}}}" for c in self.delimiters) + "]", -1)


def is_blank(piece) -> Column:
    """Whether a text has no character above U+0020."""
    return ~_col(piece).rlike(r"[^\x00-\x20]")


SPACE_PIECES = Tokenizer("space", " ", lower=False, keep_blank=True)
PLAIN_WORDS = Tokenizer("plain", " ,.:;?!-@#()", lower=False)
TESTED_WORDS = Tokenizer("tested", ' .,;:-?!@#$%&()"/\\')
# As above, and split at every control character too.
SPACED_WORDS = Tokenizer("spaced", "".join(map(chr, range(33))) + TESTED_WORDS.delimiters)
