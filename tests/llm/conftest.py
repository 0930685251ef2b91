"""Small tables of documents, with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that operators use themselves.
CLASHING = ("score", "kept", "n_words", "cells", "band", "first", "component_id", "slice_of_ids")


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up text of numbered words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up ids and texts: nulls, blanks, repeats, ties, a long text, odd characters."""
    shared = prose(1, 60)
    rows = [(i, prose(100 + i, 5 + 7 * i)) for i in range(12)]
    return rows + [
        (20, shared), (21, shared), (22, f"{prose(2, 30)} {shared}"),
        (23, f"{shared}\n {prose(3, 9)} "),
        (24, shared.upper()), (25, None), (26, ""), (27, " \t\n"), (28, "one two"), (28, "one two"),
        (None, shared), (None, None), (29, prose(4, 30_000)), (30, "é ü 日本 😀 \x00 x"),
        (31, "same " * 400), (32, "x" * 5000),
    ]


@pytest.fixture
def odd_docs(spark):
    """The odd texts, with extra columns whose names clash."""
    rows = [(i, text, "en", f"src{len(text or '') % 3}", len(text or ""), *range(len(CLASHING)))
            for i, text in odd_texts()]
    return spark.createDataFrame(rows, DOC_SCHEMA + "".join(f", {name} int" for name in CLASHING)
                                 ).repartition(3)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
