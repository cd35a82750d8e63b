"""Column expressions for lines, pieces and words.

Tokenizing follows a simple, predictable rule set:

* a line is split at single-character separators (the space by default); trailing
  empty pieces are dropped, and a line without any separator is one piece;
* a piece is normalized by trimming every character from U+0000 to U+0020 at both
  ends and lower-casing it with Spark's locale-independent full Unicode mapping;
* empty pieces and stop words (normalized the same way) are dropped.

Punctuation, inner tabs, no-break spaces and accents stay part of a word.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what a trim of control and space characters
# removes from both ends of a piece.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# The default separator set: the space alone.
DEFAULT_SEPARATORS = " "

# The default stop-word list.
DEFAULT_STOP_WORDS = ("the",)

# Line terminators, longest first so CR LF is one terminator.
LINE_TERMINATOR = "\r\n|\r|\n"



def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separator_class(separators: str) -> str:
    """A regex character class matching any one of ``separators`` literally."""
    if not separators:
        raise ValueError("the separator set must not be empty")
    unique = dict.fromkeys(separators)
    return "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in unique) + "]"


def split_pieces(line: Column | str, separators: str = DEFAULT_SEPARATORS) -> Column:
    """Split a line at each separator character into an array of pieces.

    Empty pieces between separators and at the start stay; trailing empty pieces are
    removed.  A line holding no separator is one piece, itself, even if empty, so a
    line made only of separators gives an empty array.  Null gives null.
    """
    c = _col(line)
    cls = separator_class(separators)
    unique = "".join(dict.fromkeys(separators))
    if len(unique) == 1 and unique.isalnum() is False and unique not in ".$|()[{^?*+\\":
        # A lone character that is not a regex metacharacter lets Java split
        # without compiling a pattern.
        cls = unique
    stripped = F.rtrim(c, F.lit(unique))
    has_separator = F.instr(c, unique) > 0 if len(unique) == 1 else c.rlike(cls)
    return (
        F.when(has_separator & (stripped == F.lit("")), _empty_strings())
        .otherwise(F.split(stripped, cls, -1))
    )


def trim_control(piece: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends; no-break spaces stay."""
    return F.btrim(_col(piece), F.lit(CONTROL_AND_SPACE))


def normalize(piece: Column | str) -> Column:
    """Trim control and space characters, then lower-case (locale-independent)."""
    return F.lower(trim_control(piece))


@lru_cache(maxsize=256)
def _normalized_list(words: tuple[str, ...]) -> tuple[str, ...]:
    spark = SparkSession.getActiveSession()
    normalized = F.transform(F.array(*[F.lit(w) for w in words]), normalize)
    kept = F.array_distinct(F.filter(normalized, lambda w: w != F.lit("")))
    return tuple(spark.range(1).select(kept).first()[0])


def normalized_stop_words(stop_words) -> tuple[str, ...]:
    """A literal stop-word list normalized like tokens, by Spark's own functions.

    The list is normalized once, in a one-row query, so the plan holds plain literals
    and membership is a hash-set lookup per token.  Empty entries are dropped; a None
    entry is rejected because it would make every membership test null.
    """
    words = tuple(stop_words or ())
    if any(w is None for w in words):
        raise ValueError("a stop-word list must not contain None")
    return _normalized_list(words) if words else ()


def is_kept_word(word: Column | str, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """True for a normalized piece that is not empty and not a stop word."""
    c = _col(word)
    stops = normalized_stop_words(stop_words)
    kept = c != F.lit("")
    return kept & ~c.isin(*stops) if stops else kept


def normalized_words(
    line: Column | str,
    separators: str = DEFAULT_SEPARATORS,
    stop_words=DEFAULT_STOP_WORDS,
) -> Column:
    """The surviving words of a line as an array, computed without exploding rows."""
    words = F.transform(split_pieces(line, separators), normalize)
    return F.filter(words, lambda w: is_kept_word(w, stop_words))


def is_blank(line: Column | str) -> Column:
    """True if a line is null, empty or only characters U+0000 to U+0020."""
    c = _col(line)
    return c.isNull() | (trim_control(c) == F.lit(""))


def split_lines(content: Column | str) -> Column:
    """Split file content into lines at LF, CR LF or a lone CR.

    A final terminator adds no line, an empty text has no lines, blank lines count
    and a leading byte-order mark stays in the first line.  Null gives null.
    """
    c = _col(content)
    parts = F.split(c, LINE_TERMINATOR, -1)
    ends_with_terminator = F.substring(c, -1, 1).isin("\n", "\r")
    return (
        F.when(c == F.lit(""), _empty_strings())
        .when(ends_with_terminator, F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
