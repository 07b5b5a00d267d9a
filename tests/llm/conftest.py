"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(count)]


def changed(base: list[str], seed: int, changes: int) -> list[str]:
    rng, out = random.Random(seed), list(base)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"x{seed}y{i}"
    return out


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    base = words(0, 120)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one  two\nthree", 5: "one two three"}
    found |= {10 + i: " ".join(changed(base, i, i % 9)) for i in range(60)}
    found |= {100 + i: " ".join(words(i, 30) + base[:40] + words(i + 500, 60)) for i in range(60)}
    found |= {200 + i: " ".join(base).upper() for i in range(40)}
    found |= {300: " ".join(words(7, 30_000)), 301: "é ß 東京 \x85   " * 5}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with a column, ``n_words``, that has a name the operations use themselves."""
    rows = [(i, text, "aa", None if i % 7 == 0 else f"s{i % 3}", "kept") for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
