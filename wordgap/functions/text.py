"""Column expressions for tokenising and cleaning text.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.

Three tokenisers exist on purpose, because the analyses disagree on what
separates words:

* ``ascii_tokens``: runs of characters other than space, tab, LF, CR and FF.
  A no-break space stays inside a token (corpus first-letter statistics).
* ``unicode_tokens``: runs of characters that are not whitespace in the
  Unicode sense used by Python's ``str.split()`` (cleaned corpus words and
  post keywords).
* ``space_pieces``: a split at every single U+0020, empty pieces kept (the SQL
  keyword count).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters treated as whitespace: U+0009..U+000D, U+001C..U+001F,
# U+0085 and every Unicode space, line and paragraph separator (category Z).
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    "\x85"
    " \xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set in Java regular expressions: with UNICODE_CHARACTER_CLASS
# ``\s`` is the Unicode White_Space property (U+0009..U+000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000);
# U+001C..U+001F are added.  This form runs about twice as fast as listing
# the characters.
_WS_CLASS = r"\s\x1C-\x1F"

# A maximal run of non-whitespace characters.
UNICODE_TOKEN = "(?U)[^" + _WS_CLASS + "]+"
# Any character that is not whitespace (used to detect blank text).
NON_WHITESPACE = "(?U)[^" + _WS_CLASS + "]"
# A maximal run of characters other than space, tab, LF, CR and FF.
ASCII_TOKEN = "[^ \\t\\n\\r\\f]+"

# Punctuation blanked before tokenising: the narrow set used for word counts
# and translation pairs, and the wide set used by corpus cleaning.
NARROW_PUNCTUATION = ".,!?#$"
WIDE_PUNCTUATION = ".,!?#$^&*()"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_tokens(text: Column | str) -> Column:
    """Tokens split at space, tab, LF, CR and FF; never empty."""
    return F.regexp_extract_all(_col(text), F.lit(ASCII_TOKEN), 0)


def unicode_tokens(text: Column | str) -> Column:
    """Tokens split at runs of Unicode whitespace; never empty."""
    return F.regexp_extract_all(_col(text), F.lit(UNICODE_TOKEN), 0)


def space_pieces(text: Column | str) -> Column:
    """Pieces between single spaces, empty pieces and tabs kept."""
    return F.split(_col(text), " ", -1)


def strip_whitespace(text: Column | str) -> Column:
    """Remove outer Unicode whitespace (``trim`` alone keeps tabs)."""
    return F.btrim(_col(text), F.lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or holds only whitespace."""
    return ~_col(text).rlike(NON_WHITESPACE)


def blank_punctuation(text: Column | str, chars: str) -> Column:
    """Replace each character of ``chars`` with a space."""
    return F.translate(_col(text), chars, " " * len(chars))


def clean_tokens(text: Column | str, punctuation: str = NARROW_PUNCTUATION) -> Column:
    """Blank punctuation, lower-case and tokenise a line.

    A line holding ``<`` anywhere is markup and yields an empty array, so the
    row itself survives.  Stripping outer whitespace cannot change the tokens,
    so it is implied rather than computed.
    """
    c = _col(text)
    tokens = unicode_tokens(F.lower(blank_punctuation(c, punctuation)))
    return F.when(c.contains("<"), F.array().cast("array<string>")).otherwise(tokens)


def first_letter(token: Column | str) -> Column:
    """First code point of a token, lower-cased (may widen to two code points)."""
    return F.lower(F.substring(_col(token), 1, 1))


def file_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)
