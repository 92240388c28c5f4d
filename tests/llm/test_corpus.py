"""Sharding, toxicity, licences, fingerprints, packing and encoding on small documents."""

from __future__ import annotations

import base64
import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from payscope.llm import byte_bpe, fingerprints, jobs, licenses, packing, sharding, toxicity


def test_shards_are_even_and_keep_copies_together(spark):
    rows = spark.range(800).select("id", F.when(F.col("id") < 300, F.floor(F.col("id") / 3)).when(F.col("id") < 500, -1).alias("same"))
    out = sharding.balanced_shards(rows, F.col("same"), ["id"], shards=8).toPandas()
    assert len(out) == 800 and out.groupby("shard").size().tolist() == [100] * 8
    assert all(sorted(g) == list(range(100)) for _, g in out.groupby("shard")["slot"])
    assert (out[out.same >= 0].groupby("same")["shard"].nunique() > 1).sum() <= 15
    assert sharding.balanced_shards(rows.filter("false"), F.col("same"), ["id"]).count() == 0


def test_toxicity_is_learnt(spark, docs, nothing):
    # Made-up texts: one invented word marks the toxic ones.
    rows = [(i, f"ba ko su {i} {'grubble' if i % 4 == 0 else 'mild'} tri {i * 7}", int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table, table.filter("doc_id < 300"))
    scores = {r["id"]: r.score for r in toxicity.score(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300)
    assert toxicity.score(docs, model).filter("score between 0 and 1").count() == docs.count()
    assert len(toxicity.train(docs, table.filter("false"))[0]) == 0
    assert toxicity.score(nothing, model).count() == 0


def test_licence_expressions():
    parse = licenses.parse_expression
    assert parse("MIT") == (["mit"], 1.0)
    assert parse("GPL-2.0-only OR MIT AND CC-BY-NC-4.0") == (["gpl-2.0-only", "mit", "cc-by-nc-4.0"], 0.4)
    assert parse("(GPL-2.0-only OR MIT) AND Apache-2.0 */") == (["gpl-2.0-only", "mit", "apache-2.0"], 1.0)
    assert parse("GPL-2.0-only WITH Classpath-exception-2.0")[1] == pytest.approx(0.6)
    assert parse("MIT AND") == (["mit"], 1.0) and parse("(MIT") == (["mit"], 1.0)
    assert parse("") is None and parse("AND") is None


def test_licence_notices(docs, nothing):
    found = {r["id"]: r for r in licenses.license_notices(docs).collect()}
    assert found[6].places == [2, 7, 9] and found[6].base_labels == ["cc-by", "reserved"]
    assert found[6].labels == ["cc-by", "cc-by-nc", "reserved"] and found[6].score == 0
    assert (found[0].words, found[0].places, found[0].score) == (0, [], 0.5)
    assert licenses.license_notices(nothing).count() == 0


def test_licence_tags_are_found_whatever_lies_between_their_words(spark):
    tags = ["// é SPDX-License-Identifier: MIT", "all rights reserved\n# SPDX-License-Identifier : GPL-2.0-only OR ISC\nnext", "SPDX License\nIdentifier:MIT", "the SPDX license identifier is short"]
    rows = spark.createDataFrame(list(enumerate(tags)), "doc_id long, text string")
    found = {r["id"]: (r.labels, r.score) for r in licenses.license_notices(rows).collect()}
    assert found == {0: (["mit"], 1.0), 1: (["gpl-2.0-only", "isc", "reserved"], 0.0), 2: (["mit"], 1.0), 3: ([], 0.5)}


def test_fingerprints_follow_generalised_jaccard(docs, texts, nothing):
    rows = fingerprints.compare_with_edits(docs).collect()
    assert len(rows) == len(texts)
    ids = sorted(texts, reverse=True)
    following = dict(zip(ids, ids[1:] + ids[:1]))
    errors = []
    for r in rows:
        text, other = texts[r["id"]] or "", texts[r.next_id] or ""
        assert r.next_id == following[r["id"]] and r.chars == len(text)
        half = len(text) // 2
        a, b = Counter(text.split()), Counter((text[: len(text) - half] + other[:half]).split())
        if a and b:
            errors.append(np.mean(np.array(r["print"]) == np.array(r.edited_print)) - (a & b).total() / (a | b).total())
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.15
    assert fingerprints.compare_with_edits(nothing).count() == 0


def test_boundaries_cost_least():
    rng = np.random.default_rng(1)
    for _ in range(20):
        histogram = {int(k): int(rng.integers(1, 9)) for k in rng.choice(60, 9, replace=False) + 1}

        def cost(ends):
            return sum(n * min(e for e in ends if e >= length) for length, n in histogram.items())

        best = min(cost([*some, max(histogram)]) for some in combinations(sorted(histogram)[:-1], 2))
        assert cost(packing.best_boundaries(histogram, 3)) == best
    assert packing.best_boundaries({}) == []


def test_batches_hold_every_document_once(docs, nothing):
    out = packing.pack(docs, packing.word_count(), ["doc_id"], buckets=4, token_budget=400).toPandas()
    assert sorted(out.doc_id) == sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert (out.tokens <= out.padded).all()
    for (_, _), batch in out.groupby(["bucket", "batch"]):
        assert sorted(batch.place) == list(range(len(batch)))
        assert len(batch) == 1 or batch.padded.sum() <= 400
    assert packing.pack(nothing, packing.word_count(), ["doc_id"]).count() == 0


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def test_encoding_equals_tiktoken(docs, texts, ranks, nothing):
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks)
    for r in byte_bpe.decode_documents(encoded, ranks).collect():
        assert r.tokens == theirs.encode_ordinary(texts[r["id"]] or "") and r.text == (texts[r["id"]] or "")
    own = byte_bpe.Encoder(ranks)
    for text in ("  two  spaces ", " \n x", "<|endoftext|>", "漢字😀 é\x1c\x85", "aaaaaaaaaaaaaaaaaaaaaaaaa", "it's 12345 !!!\r\n\r\n"):
        assert own.encode(text).tolist() == theirs.encode_ordinary(text)
    assert byte_bpe.encode_documents(nothing, ranks).count() == 0


def test_batches_are_filled_by_tokens(spark, docs, texts, ranks, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    own = byte_bpe.Encoder(ranks)
    for packed in (jobs.packed_batches(spark, str(tmp_path)), corpus_pipeline.pack_batches(spark, docs, "")):
        rows = packed.collect()
        assert {r.doc_id: r.tokens for r in rows} == {i: len(own.encode(t or "")) for i, t in texts.items()}
        assert all(r.tokens <= r.padded for r in rows)


def test_decoding_holds_back_cut_characters(ranks):
    tokens = {i: t for t, i in ranks.items()}
    ids = [ranks[bytes([b])] for b in "é漢😀".encode()]
    assert "".join(byte_bpe.decode(ids, tokens, block=1)) == "é漢😀"
    assert "".join(byte_bpe.decode(ids[:1], tokens)) == "�"
