"""Tokenisers and cleaning against plain-Python statements of their rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wordgap.functions.text import (NARROW_PUNCTUATION, WIDE_PUNCTUATION, ascii_tokens,
                                    clean_tokens, first_letter, strip_whitespace, unicode_tokens)

ALPHABET = st.sampled_from(
    list("aZ\u00e99 \t\n\r\x0b\x0c\x1c\x85\xa0\u2009\u2028\u3000\u200b.,!?#$^&*()<>'\"-:")
    + ["\U0001F389", "\u0130", "\u00df"])
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=60)


def _clean(line: str, chars: str) -> list[str]:
    out = re.sub("[" + re.escape(chars) + "]", " ", line).lower().strip()
    return [] if "<" in out else out.split()


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_tokens_and_cleaning_follow_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(
        "s", unicode_tokens("s").alias("u"), ascii_tokens("s").alias("a"),
        clean_tokens("s").alias("narrow"), clean_tokens("s", WIDE_PUNCTUATION).alias("wide"),
        strip_whitespace("s").alias("stripped")).collect()
    for r in rows:
        assert r.u == r.s.split()
        assert r.a == [t for t in re.split("[ \t\n\r\f]+", r.s) if t]
        assert r.narrow == _clean(r.s, NARROW_PUNCTUATION)
        assert r.wide == _clean(r.s, WIDE_PUNCTUATION)
        assert r.stripped == r.s.strip()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(ALPHABET.filter(lambda c: c not in " \t\n\r\f"), min_size=1, max_size=5),
                min_size=1, max_size=40))
def test_first_letter_is_first_code_point_lower_cased(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    for r in df.select("t", first_letter("t").alias("f")).collect():
        assert r.f == r.t[0].lower()
