"""Line, exact, near and passage deduplication against plain versions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payscope.llm import exact_dedup, fingerprints, jobs, line_dedup, near_dedup, repeats, suffixes
from payscope.llm.components import connected_components
from tests.llm import brute


def test_lines(docs, texts, nothing):
    out = line_dedup.without_repeated_lines(docs)
    found = {r.doc_id: (r.kept.lines, r.kept.dropped, brute.digest(r.kept.text)) for r in out.collect()}
    assert found == brute.lines_kept(texts)
    assert sum(dropped for _, dropped, _ in found.values()) > 5
    assert out.columns == [*docs.columns, "kept"]
    assert line_dedup.without_repeated_lines(nothing).count() == 0


def test_exact_copies(docs, texts, nothing):
    found = {r["id"]: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs).collect()}
    assert found == {i: x[:3] for i, x in brute.copies(texts).items()}
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_texts_with_one_fingerprint_are_told_apart(docs, texts):
    weak = ((3, 2), (2, 1))
    found = {r["id"]: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(docs, moduli=weak).collect()}
    assert found == {i: x[:3] for i, x in brute.copies(texts).items()}


def test_fingerprints_compose():
    (p, r), data = exact_dedup.MODULI[0], b"some text that is cut in two"
    value = lambda part: sum((c + 1) * pow(r, len(part) - 1 - i, p) for i, c in enumerate(part)) % p
    parts = [(len(x), value(x)) for x in (data[:9], data[9:])]
    assert exact_dedup.combine(parts, exact_dedup.MODULI[:1]) == (value(data),)


def test_null_and_repeated_ids(spark):
    rows = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (1, "b"), (None, None)], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(rows).count() == 4
    assert near_dedup.near_duplicates(rows).count() == 5
    assert line_dedup.without_repeated_lines(rows).count() == 5
    assert repeats.without_repeats(rows).count() == 5
    assert fingerprints.compare_with_edits(rows).count() == 5


def test_texts_under_one_id_stay_apart(spark, texts, tmp_path):
    words = texts[81].split(" ")
    own = [" ".join(words[i : i + 60]) for i in range(0, 1200, 60)]
    line, passage = "a line that every document of this test has in common", " ".join(words[2000:2070])
    for ids in ([None] * 8, [1] * 8):
        # The first text is long, and others under its id lose a line or a passage.
        lined = ["\n".join(own)] + [f"{line}\n{x}" for x in own[:7]]
        rows = spark.createDataFrame(list(zip(ids, lined)), "doc_id long, text string")
        kept = [r.kept.text for r in line_dedup.without_repeated_lines(rows).collect()]
        assert lined[0] in kept and sorted(x.removeprefix(f"{line}\n") for x in kept) == sorted([lined[0], *own[:7]])
        assert sum(x.startswith(line) for x in kept) == 1

        cut = [own[0] + own[1], f"{passage}|{own[2]}", f"{own[3]}|{passage}", *own[4:9]]
        rows = spark.createDataFrame(list(zip(ids, cut)), "doc_id long, text string")
        kept = {bytes(r.kept.text).decode() for r in repeats.without_repeats(rows).collect()}
        assert kept == {cut[0], f"|{own[2]}", f"{own[3]}|", *own[4:9]}

        near = [*own[:5], own[0] + " more", own[1], own[1]]
        rows = spark.createDataFrame(list(zip(ids, near)), "doc_id long, text string")
        left = [r.text for r in near_dedup.first_of_each(rows).collect()]
        assert len(left) == 5 and {x.removesuffix(" more") for x in left} == set(own[:5])

        rows.write.parquet(str(tmp_path / f"{ids[0]}" / "documents.parquet"))
        groups = jobs.exact_duplicates(spark, str(tmp_path / f"{ids[0]}")).collect()
        assert sorted(r.group_size for r in groups) == [1] * 8
        assert len(fingerprints.compare_with_edits(rows).collect()) == 8


def test_near_duplicates(docs, texts, nothing):
    found = {r["id"]: (r["size"], r.component) for r in near_dedup.near_duplicates(docs).collect()}
    expected = brute.near_components(texts)
    assert found == expected
    assert near_dedup.first_of_each(docs).count() == len({c for _, c in expected.values()})
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_a_family_is_not_compared_pair_by_pair(spark, monkeypatch):
    r = random.Random(3)
    word = lambda: "".join(r.choices("abcdefgh", k=9))
    base = [word() for _ in range(300)]
    texts = {0: " ".join(base)}
    for i in range(1, 121):  # every other one differs too much from the rest to be linked, though not by much
        edited = set(range(10, 300, 45 if i % 2 else 22))
        texts[i] = " ".join(word() if k in edited else x for k, x in enumerate(base))
    compared, confirmed = [], near_dedup._confirmed

    def counted(pairs, full_texts):
        compared.append(pairs.count())
        return confirmed(pairs, full_texts)

    monkeypatch.setattr(near_dedup, "_confirmed", counted)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {x["id"]: (x["size"], x.component) for x in near_dedup.near_duplicates(rows).collect()}
    assert found == brute.near_components(texts) and len({c for _, c in found.values()}) == 61
    assert sum(compared) < 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_passages(docs, texts, nothing, monkeypatch):
    expected = brute.repeats_removed(texts)
    for lot in (repeats.LOT, 2):  # the small one makes every common anchor need several lots
        monkeypatch.setattr(repeats, "LOT", lot)
        rows = repeats.without_repeats(docs).collect()
        assert {r.doc_id: (r.kept.bytes, r.kept.removed, r.kept.spans, brute.digest(bytes(r.kept.text))) for r in rows} == expected
    assert repeats.without_repeats(nothing).count() == 0


def test_a_passage_in_many_documents_is_not_gathered(texts):
    passage = texts[81][:600]
    held = [f"{i} {passage} {i}" for i in range(300)]
    hashes = {int(h) for h in repeats.anchors([passage.encode()])[1]}
    listed = [[{"anchor": h, "lots": 1} for h in hashes]] * len(held)
    rows = pa.RecordBatch.from_pydict({"id": range(300), "row": range(300), "text": held, "anchors": listed})
    found = pa.Table.from_batches(repeats._surroundings(iter([rows, rows])))
    groups = Counter(zip(found["anchor"].to_pylist(), found["lot"].to_pylist()))
    inner = [h for h in hashes if sum(a == h for a, _ in groups)]
    assert inner and found.num_rows >= 2 * 300 * (len(inner) - 2)
    # Text differs only where it reaches into what is around the passage.
    assert sorted(groups[h, 0] for h in inner)[: len(inner) - 2] == [1] * (len(inner) - 2)


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(5)
    for letters, size in ((1, 40), (2, 300), (5, 500), (200, 500)):
        text = np.r_[rng.integers(1, letters + 1, size), 0].astype(np.uint16)
        assert suffixes.suffix_array(text, size + 1).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())
