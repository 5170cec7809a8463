"""Column expressions for text: lowercasing, punctuation removal, splitting.

All of them are built-in Spark expressions, so they run inside the JVM and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven characters the cleanser deletes (deleted, not replaced by a space).
PUNCTUATION = '!,.?-:"'

# Characters that separate file tokens: Java's whitespace set.  No-break
# spaces (U+00A0, U+2007, U+202F) are deliberately absent.
WHITESPACE_CLASS = (
    r"[\t-\r\x{1c}-\x{20}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}"
    r"\x{2028}\x{2029}\x{205f}\x{3000}]"
)

# Java's String.trim removes every character up to U+0020 at both ends.
_JAVA_TRIM = r"^[\x{0}-\x{20}]+|[\x{0}-\x{20}]+\z"


def _empty() -> Column:
    return F.array().cast("array<string>")


def lowercase(col: Column) -> Column:
    """Full Unicode lowercase mapping, independent of any locale."""
    return F.lower(col)


def strip_punctuation(col: Column) -> Column:
    """Delete every occurrence of the seven punctuation marks.

    Seven literal replacements scan bytes directly and run several times
    faster than a character-by-character ``translate``.
    """
    for mark in PUNCTUATION:
        col = F.replace(col, F.lit(mark), F.lit(""))
    return col


def cleanse(col: Column) -> Column:
    """Lowercase, then delete punctuation: the record-level cleansing steps."""
    return strip_punctuation(lowercase(col))


def split_trimmed(trimmed: Column, non_empty: Column, delimiter: str) -> Column:
    """``split_on`` from precomputed parts: the value with trailing delimiters
    trimmed, and whether the untrimmed value was non-empty."""
    only_delimiters = non_empty & (trimmed == F.lit(""))
    return F.when(only_delimiters, _empty()).otherwise(F.split(trimmed, _regex_literal(delimiter)))


def split_on(col: Column, delimiter: str) -> Column:
    """Split on a one-character delimiter the way Java's ``String.split`` does.

    Leading and interior empty pieces are kept and trailing ones dropped; an
    empty string gives one empty piece and a string made only of the
    delimiter gives none.  Spark's ``split`` keeps trailing empty pieces, so
    they are trimmed away first.  A null input gives null.
    """
    return split_trimmed(F.rtrim(col, F.lit(delimiter)), col != F.lit(""), delimiter)


def _regex_literal(ch: str) -> str:
    return "\\" + ch if ch in ".$|()[]{}^?*+\\" else ch


def split_lines(col: Column) -> Column:
    return split_on(col, "\n")


def split_tabs(col: Column) -> Column:
    return split_on(col, "\t")


def split_spaces(col: Column) -> Column:
    return split_on(col, " ")


def tokens(col: Column) -> Column:
    """The token array of one record: cleanse, then split on LF, TAB, space.

    The three splits are applied in turn, each with ``split_on`` semantics,
    and the pieces flattened in order, so the array index is the token's
    position within the record.  Null input gives null (no tokens).
    """
    return tokens_of_lines(split_lines(cleanse(col)))


def tokens_of_lines(lines: Column) -> Column:
    """Tokens of already split lines: each line split on TAB, then space."""
    return F.flatten(F.transform(
        lines, lambda line: F.flatten(F.transform(split_tabs(line), split_spaces))))


def whitespace_tokens(col: Column) -> Column:
    """Maximal runs of non-whitespace characters, never empty.

    Leading and trailing whitespace is stripped before splitting so that no
    empty piece appears; an empty or whitespace-only text gives no tokens.
    """
    stripped = F.regexp_replace(col, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")
    return F.when(stripped == F.lit(""), _empty()).otherwise(
        F.split(stripped, f"{WHITESPACE_CLASS}+"))


def java_trim(col: Column) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.regexp_replace(col, _JAVA_TRIM, "")


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of spaces and tabs."""
    return col.rlike(r"^[ \t]*\z")
