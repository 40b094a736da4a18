"""Small document tables with odd rows. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, fingerprint int, slot string, score double"


def prose(seed: int, n: int, words: int = 60) -> str:
    """``n`` invented words from a vocabulary of ``words``."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["ba", "do", "ki", "lu"]) + str(rng.randrange(words)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, copies, and columns named like results."""
    base = prose(1, 120)
    texts = [
        base, base, base + " Extra", base.replace(" ", "\t"), None, "", " \n\t ", "one", "Two words", prose(2, 30_000),
        "x" * 50_000, "1" * 30_000, "Grüße, señor 日本語 😀😀 a.b@c.example +1 (555) 010-0199 10.0.0.1 4111 1111 1111 1111",
        "a@b.c%d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 +12 0 4111-1111-1111-1112 @ @x. +", base.upper(), prose(3, 5),
    ]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "r", i, "s", 0.5) for i, t in enumerate(texts)]
    return [*rows, (100, prose(4, 40), None, None, None, None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def unnamed_docs(spark, odd_rows):
    """The odd rows with repeated rows and rows without an identifier."""
    return spark.createDataFrame([*odd_rows, odd_rows[0], odd_rows[7], (None, *odd_rows[2][1:]), (None, *([None] * 8))], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
