"""Industry-code expressions for pay-gap returns.

``sic_codes`` is a comma-separated list; only the first code is used.  Its
division is read from a prefix of the *whole* field whose length is one more
than the first code's length modulo 4: five characters give two digits, four
give one.  Other lengths are accidents of that rule (``123,456`` gives
``123,`` and drops), and text that is not an integer drops too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordgap.functions.text import WHITESPACE

_INTEGER = r"^[+-]?[0-9]+$"
# The dormant-company code: the integer 1 however written (1, +1, 01).
_DORMANT = r"^\+?0*1$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_code(codes: Column | str) -> Column:
    """Text before the first comma, or the whole field without one."""
    return F.substring_index(_c(codes), ",", 1)


def _stripped(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITESPACE))


def code_is_integer(code: Column | str) -> Column:
    """True when the code, outer whitespace removed, is an optional sign and ASCII digits."""
    return _stripped(_c(code)).rlike(_INTEGER)


def code_is_dormant(code: Column | str) -> Column:
    """True for the dormant-company code 1, however it is written."""
    return _stripped(_c(code)).rlike(_DORMANT)


def division_text(codes: Column | str) -> Column:
    """The prefix of the whole field that holds the division."""
    c = _c(codes)
    return F.left(c, F.length(first_code(c)) % 4 + 1)


def division(codes: Column | str) -> Column:
    """The division as an INT, or null when the prefix is not an integer."""
    text = _stripped(division_text(codes))
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))
