"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    r = random.Random(7)

    def prose(n: int) -> str:
        return " ".join("".join(r.choice(["ba", "ko", "mé", "tri", "su"]) for _ in range(r.randint(1, 4))) for _ in range(n))

    passage, line = prose(70), "  A line that quite a few of the documents have in common \t"
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "word", 4: "\n\n", 5: "x" * 5000, 6: "Licensed under CC BY-NC 4.0. CC BY, all\nrights reserved."}
    base = prose(120)
    for i in range(10, 60):
        out[i] = prose(r.randint(5, 90)) + (f"\n{line.upper() if i % 2 else line}\n" if i % 3 == 0 else " ") + prose(20)
        if i % 7 == 0:
            out[i] += " " + passage + " " + prose(9)
    for i in range(60, 75):
        words = base.split(" ")
        words[r.randrange(len(words))] = "other"
        out[i] = " ".join(words) if i % 3 else base
    out[80], out[81] = out[10].replace(" ", "\n "), prose(30_000)
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with columns whose names operators use themselves, over several partitions."""
    rows = [(i, t, 1, "x", 2) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, _facts string, slot int").repartition(5)


@pytest.fixture(scope="session")
def nothing(docs):
    return docs.filter("false")
