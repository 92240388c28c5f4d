"""Periodic runs and spelling variants against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from payscope.llm import periodic_runs, spelling


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_the_plain_search():
    r = random.Random(1)
    for _ in range(300):
        texts = []
        for _ in range(r.randint(1, 6)):
            words = [r.randrange(r.choice([1, 2, 3, 50])) for _ in range(r.randint(0, 130))]
            if words and r.random() < 0.6:
                start, period = r.randrange(len(words)), r.randint(1, 30)
                words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)] + words[:5]
            texts.append(words)
        assert periodic_runs.find_runs([np.array(t, np.int64) for t in texts]) == [plain_runs(t) for t in texts]


def test_long_periods_are_found():
    words = np.random.default_rng(0).integers(0, 5000, 300_000)
    words[100:] = words[100 + np.arange(299_900) % 70_000]
    assert periodic_runs.find_runs([words]) == [[(100, 299_900, 70_000)]]


@pytest.mark.parametrize("block", [1, 8, 64, 128, 2048])
def test_transform_convolves_exactly(block):
    tool, r = periodic_runs.Transform(block), np.random.default_rng(block)
    a, b = r.integers(0, 3, (2, 1, block))
    product = tool.backward(periodic_runs._reduce(tool.forward(a.astype(float)) * tool.forward(b.astype(float))))
    expected = np.convolve(a[0], b[0])[:block]
    assert ((product[0] - expected) % periodic_runs.PRIME == 0).all()


def test_repeats_are_dropped(spark, docs, texts, nothing):
    # A made-up text that stutters.
    rows = spark.createDataFrame([(1, "so it is " + "very very\n" * 3 + "good"), (None, "a b " * 4), (2, None)], "doc_id long, text string")
    found = {r["id"]: r for r in periodic_runs.periodic_runs(rows).collect()}
    assert found[1].text == "so it is very good" and [tuple(x) for x in found[1].runs] == [(3, 6, 1)]
    assert found[None].text == "a b" and found[2].text == "" and found[2].runs == []
    # The longest text is left to the test of long periods; the plain search takes too long for it.
    for r in periodic_runs.periodic_runs(docs.filter("length(text) < 20000 or text is null")).collect():
        assert [tuple(x) for x in r.runs] == plain_runs((texts[r["id"]] or "").encode().split())
    assert periodic_runs.periodic_runs(nothing).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + 1 :] in (b, b[:i] + b[i + 1 :] if len(a) == len(b) else b) for i in range(len(a)))


def test_variants_equal_the_plain_search(spark):
    r = random.Random(3)
    counts = Counter()
    for _ in range(700):
        counts["".join(r.choice(["a", "b", "é", "ab", "ß"]) for _ in range(r.randint(0, 7)))] += r.choice([1, 1, 12, 150])
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").repartition(6)
    found = {x.word: x for x in spelling.spelling_variants(table).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        forms[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(others), forms[word]), word
        assert found[word].form_n == (counts[forms[word]] if forms[word] else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert sum(1 for w in forms if forms[w] and forms[forms[w]]) > 3


def test_words_are_counted(spark, docs, nothing):
    rows = spark.createDataFrame([(1, "Strassen, straßen STRAßEN\nÉcole"), (2, "strassen x strassen2"), (3, None)], "doc_id long, text string")
    found = {r.word: r.n for r in spelling.word_counts(rows, min_chars=5, min_count=1).collect()}
    assert found == {"strassen": 3, "straßen": 2, "École": 1}
    assert spelling.spelling_variants(spelling.word_counts(nothing)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(spelling.word_counts(docs), dominance=1)
