"""Building blocks for the DuckDB statements kept beside each job.

Each statement restates what a job returns in plain SQL over the same
tables; tests run it in DuckDB and compare.  These helpers spell out the
tokenizer once in DuckDB's dialect.
"""

from __future__ import annotations

PUNCTUATION_SQL = "'!,.?-:\"'"


def java_split_sql(expr: str, delimiter: str) -> str:
    """DuckDB form of a one-character split that drops trailing empty pieces."""
    return (f"CASE WHEN {expr} <> '' AND rtrim({expr}, {delimiter}) = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({expr}, {delimiter}), {delimiter}) END")


def cleanse_sql(expr: str) -> str:
    return f"translate(lower({expr}), {PUNCTUATION_SQL}, '')"


def tokens_sql(expr: str) -> str:
    """DuckDB list of the cleansed tokens of ``expr`` in order."""
    spaces = java_split_sql("t", "' '")
    tabs = f"flatten(list_transform({java_split_sql('l', 'chr(9)')}, lambda t: {spaces}))"
    return f"flatten(list_transform({java_split_sql(cleanse_sql(expr), 'chr(10)')}, lambda l: {tabs}))"


JAVA_WHITESPACE_SQL = (
    "'[\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+'"
)


def decode_long_sql(expr: str) -> str:
    """DuckDB: 8 big-endian bytes as a signed BIGINT."""
    return f"('0x' || hex({expr}))::UBIGINT::BIGINT"
