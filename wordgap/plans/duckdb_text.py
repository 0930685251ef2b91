"""Text rules of the library written as DuckDB SQL fragments.

The DuckDB SQL constants beside each query use these, so that DuckDB
applies exactly the tokenising and cleaning rules the Spark jobs apply.
DuckDB's regular expressions are RE2, which spells code points ``\\x{...}``.
"""

from __future__ import annotations

from wordgap.functions.text import NARROW_PUNCTUATION, WHITESPACE, WIDE_PUNCTUATION

# The whitespace characters of wordgap.functions.text.WHITESPACE as RE2.
WS_CLASS = (r"\t\n\x0B\f\r\x1C-\x1F\x{85} \x{A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
TOKEN = f"[^{WS_CLASS}]+"
NON_WS = f"[^{WS_CLASS}]"
ASCII_TOKEN = r"[^ \t\n\r\f]+"


def literal(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


WS_LITERAL = literal(WHITESPACE)


def tokens(expr: str) -> str:
    """Maximal runs of non-whitespace characters of a text expression."""
    return f"regexp_extract_all({expr}, {literal(TOKEN)})"


def clean(expr: str, punctuation: str = NARROW_PUNCTUATION) -> str:
    """Cleaned tokens: punctuation blanked, lower-cased, markup lines empty."""
    spaces = " " * len(punctuation)
    cleaned = tokens(f"lower(translate({expr}, {literal(punctuation)}, {literal(spaces)}))")
    return f"(CASE WHEN contains({expr}, '<') THEN []::VARCHAR[] ELSE {cleaned} END)"


def clean_wide(expr: str) -> str:
    """Cleaned tokens with the wide punctuation set."""
    return clean(expr, WIDE_PUNCTUATION)


def blank(expr: str) -> str:
    """True for empty or whitespace-only text."""
    return f"(NOT regexp_matches({expr}, {literal(NON_WS)}))"


def strip(expr: str) -> str:
    """Text without outer whitespace."""
    return f"trim({expr}, {WS_LITERAL})"


def file_name(expr: str) -> str:
    """Text after the last slash of a path."""
    return f"regexp_extract({expr}, '[^/]*$')"
