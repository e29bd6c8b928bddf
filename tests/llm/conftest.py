"""Small document tables, invented for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
#: Besides the usual columns, some whose names the operators use for their own results.
CLASHING = ", size int, position string, score string, words string, band int, id string"
WORDS = "the river stone light under many small green houses near old road where people walk and talk".split()


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) * (draw.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column but doc_id, empty and blank texts, repeated texts, a long one, clashing columns."""
    texts = [None, "", " \n\t", "word", "one two three four", prose(1, 80), prose(1, 80), prose(2, 60),
             prose(3, 30_000), "Grüße aus Köln\nGrüße aus Köln", "\n".join([prose(4, 9)] * 3), prose(4, 9)]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", len(t or ""),
             i, "x", None, "y", 1, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS + CLASHING)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
