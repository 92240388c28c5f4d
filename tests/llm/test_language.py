"""Languages told apart by their codewords, on made-up texts."""

from __future__ import annotations

import numpy as np
import pytest

from payscope.llm import jobs, language


@pytest.fixture(scope="module")
def labelled(spark):
    # Made-up languages: each has syllables of its own.
    syllables = {"aa": ["ba", "ko"], "bb": ["mé", "ñu"], "cc": ["tri", "sk"], "dd": ["漢", "字"]}
    rows = [(i, " ".join(syllables[name][(i * k) % 2] * (1 + k % 3) for k in range(1, 12)), name) for i in range(60) for name in syllables]
    rows = [(n, text, name) for n, (_, text, name) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 6, 7, 40):
        codes = language.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert len(codes) == n and min(apart) >= max(1, codes.shape[1] // 5)


def test_held_out_texts_are_recognised(labelled):
    model = language.train(labelled.filter("doc_id % 5 != 0"))
    assert model.languages == ["aa", "bb", "cc", "dd"] and model.codes.shape == (4, 7)
    found = {r["id"]: r for r in language.identify(labelled, model).collect()}
    truth = {r.doc_id: r.lang for r in labelled.collect()}
    assert all(found[i].lang == name for i, name in truth.items() if i % 5 == 0)
    # A wrong bit doesn't change the answer.
    evidence = 5.0 * model.codes[2]
    evidence[np.argmax(np.abs(evidence))] *= -1
    assert language.decode(evidence, model)[0] == "cc"


def test_odd_texts_have_an_answer(spark, labelled, docs, texts, nothing):
    model = language.train(labelled)
    found = {r["id"]: r for r in language.identify(docs, model).collect()}
    assert len(found) == len(texts)
    assert [found[i].lang for i in (0, 1, 2, 4)] == ["und"] * 4 and found[0].score == 0 and found[0].ambiguous
    assert all(0 <= r.score <= 1 for r in found.values())
    half = "ba ko baba koko ba " * 9 + "tri sk tritri sksk tri " * 9
    mixed = spark.createDataFrame([(1, half), (None, "漢字")], "doc_id long, text string")
    assert {r["id"]: r.ambiguous for r in language.identify(mixed, model).collect()}[None] is False
    assert language.identify(nothing, model).count() == 0
    # Without labels nothing is learnt; with one language there is only one answer.
    none = language.train(labelled.filter("false"))
    assert {r.lang for r in language.identify(docs, none).collect()} == {"und"}
    one = language.train(labelled.filter("lang = 'aa'"))
    assert {r.lang for r in language.identify(docs, one).collect()} == {"aa", "und"}


def test_documents_are_held_out(spark, sf0001):
    out = jobs.document_languages(spark, sf0001)
    truth = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang")
    rows = out.join(truth, "doc_id").filter("held_out and lang is not null").collect()
    assert len(rows) > 20 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
