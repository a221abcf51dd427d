"""Small document tables with the odd rows that every corpus job must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, copies, repeated rows and extra columns."""
    texts = [prose(i, 40) for i in range(20)] + [prose(3, 40), prose(3, 40) + " end", "", "one", None, "  \n\t ", prose(99, 30_000), "É ß 中文 😀 " * 9]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, prose(50, 20), None, None, None, None, None), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
