"""Documents whose own columns have the names that operators use."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payscope.llm import line_dedup, packing, repeats, sharding

NAMES = ["kept", "tokens", "bucket", "padded", "batch", "place", "shard", "_link", "_shard", "_lot", "_padded", "_slot", "_mixed", "_row", "_length", "_target"]


@pytest.fixture(scope="module")
def clashing(docs):
    small = docs.filter("text is null or length(text) < 9000")
    return small.withColumns({name: F.concat(F.lit("own "), F.col("doc_id")) for name in NAMES})


def test_own_columns_survive_or_are_replaced(clashing):
    n = clashing.count()
    sharded = sharding.balanced_shards(clashing, F.col("text"), ["doc_id"], 4)
    packed = packing.pack(clashing, packing.word_count(), ["doc_id"])
    for out, replaced in ((sharded, {"shard", "slot"}), (packed, {"tokens", "bucket", "padded", "batch", "place"})):
        assert len(set(out.columns)) == len(out.columns)
        left = [name for name in NAMES if name not in replaced]
        same = F.lit(True)
        for name in left:
            same = same & (F.col(name) == F.concat(F.lit("own "), F.col("doc_id")))
        assert out.filter(same).count() == n
    for out in (line_dedup.without_repeated_lines(clashing), repeats.without_repeats(clashing)):
        assert out.columns.count("kept") == 1 and out.filter("kept.text is not null").count() == n


def test_pipeline_stages_keep_own_columns(spark, clashing):
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_repeated_passages):
        out = stage(spark, clashing, "")
        assert out.columns == clashing.columns and out.filter("kept like 'own %'").count() == clashing.count()
