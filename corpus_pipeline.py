"""From raw documents to training batches: filter, deduplicate three ways, pack.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept; :func:`run` writes every stage's rows under the shared checkpoint folder
before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import byte_bpe, line_dedup, near_dedup, packing, repeats, toxicity
from payscope.llm.text import documents, free_name, whole_text
from payscope.sources.storage import materialize


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text, and its length where the table has one."""
    changed = {"text": text} | ({"n_chars": F.char_length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.withColumns(changed)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model learnt from ``labels`` doesn't find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.scorer(spark, model)(whole_text()) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them repeat; one of them keeps each."""
    name = free_name(docs, "kept")
    kept = line_dedup.without_repeated_lines(docs, out=name)
    return _with_text(kept, F.when(F.col("text").isNotNull(), F.col(name)["text"])).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.first_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur elsewhere too; a character cut in two goes whole."""
    name = free_name(docs, "kept")
    kept = repeats.without_repeats(docs, out=name)
    whole = F.when(F.col(name)["removed"] == 0, F.col("text")).otherwise(repeats.readable(F.col(name)["text"]))
    return _with_text(kept, whole).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their tokens, length bucket, batch and place."""
    tokens = byte_bpe.counter(spark, byte_bpe.read_ranks(spark))
    name = free_name(docs, "_length")
    counted = materialize(docs.withColumn(name, tokens(whole_text())), "token_counts")
    return packing.pack(counted, F.col(name), ["doc_id"]).drop(name)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
