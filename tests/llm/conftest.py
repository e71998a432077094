"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, score double"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgilmnorstu") for _ in range(rnd.randint(2, 9))) for _ in range(words))


def made_rows() -> list[tuple]:
    base, passage = prose(1, 300), prose(2, 90)
    edited = base.split(" ")
    edited[40] = edited[200] = "changed"
    texts = [base, base, " ".join(edited), base.upper(), prose(3, 60) + "\n" + passage, passage + " " + prose(4, 200), None, "", " \n\t ",
             "one", "one two", "é" * 30, "word " * 250, prose(5, 9000), "line\nline\nother line\nline", "### $$$ %%% " * 30, "A <|endoftext|> b.",
             *(prose(100 + i, 20 + 7 * i) for i in range(40))]
    # size and score are columns of the caller whose names the operators use, too.
    return [(3 * i + 5, t, "en", None if i % 11 == 0 else f"s{i % 3}", None if i % 5 == 0 else len(t or ""), -1, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
