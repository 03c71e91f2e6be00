"""Rows for the corpus operators, all made up for these tests."""

import random

import pytest

WORDS = [a + b for a in "ka lo mi nu pe ra so ti vu za".split() for b in "bar den fel gim hos jun kel lim".split()]
SCHEMA = "doc_id long, text string, lang string, source string, shard string, row long"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Copies, nulls, empty and long texts, repeated rows and ids, clashing names."""
    base = prose(1, 60)
    rows = [(1, base, "en", "a", "x", 7), (2, base, "en", "a", None, 7), (2, base, "en", "a", None, 7),
            (3, None, None, None, None, None), (4, "", "en", "b", "y", 1), (None, prose(2, 40), "de", "b", "z", 2),
            (5, prose(3, 20_000), "en", "a", "x", 3), (5, "short text", "en", None, "x", 3), (6, "  \n ", "en", "c", "x", 3),
            (7, base.replace("kabar", "changed", 1) + " end", "en", "a", "x", 4)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
