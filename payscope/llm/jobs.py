"""The corpus jobs over stored tables: each reads ``documents`` and applies one operator to all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm import byte_bpe, exact_dedup, fingerprints, language, licenses, line_dedup, near_dedup, packing, repeats, sharding, toxicity
from payscope.llm.text import attach, documents, text_key, whole_text
from payscope.sources.storage import materialize


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many repeated ones it loses, and a digest of what stays."""
    out = line_dedup.without_repeated_lines(documents(spark, data_dir))
    return out.select(
        "doc_id", F.col("kept.lines").alias("n_lines"), F.col("kept.dropped").alias("n_dropped"), F.sha2("kept.text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among texts equal but for white space, and which copy stays."""
    docs = documents(spark, data_dir)
    digests = docs.select("doc_id", text_key().alias("row"), F.sha2(exact_dedup.normalised(), 256).alias("text_sha256"))
    joined, group = attach(digests, exact_dedup.duplicate_groups(docs), F.col("row"))
    return joined.select("doc_id", f"{group}.keep_id", f"{group}.group_size", f"{group}.kept", "text_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts in which equal texts lie together."""
    text = whole_text()
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    out = sharding.balanced_shards(rows, F.col("same_text"), ["doc_id", "same_text"])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to; the one with the smallest id stays."""
    found = near_dedup.near_duplicates(documents(spark, data_dir))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        "kept",
    )


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it are those of its edited text and of the next document."""
    found = fingerprints.compare_with_edits(documents(spark, data_dir))

    def text(column: str) -> Column:
        return F.coalesce(F.array_join(F.transform(column, lambda x: F.lpad(F.hex(x), 8, "0")), ""), F.lit(""))

    return found.select(
        F.col("id").alias("doc_id"),
        F.col("chars").alias("n_chars"),
        "edited_sha256",
        text("print").alias("fingerprint"),
        text("edited_print").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in a 200-byte passage found elsewhere too, and a digest of the others."""
    out = repeats.without_repeats(documents(spark, data_dir))
    return out.select(
        "doc_id",
        F.col("kept.bytes").alias("n_bytes"),
        F.col("kept.removed").alias("n_removed"),
        F.col("kept.spans").alias("n_spans"),
        F.sha2("kept.text", 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases of every document: how many, where, their labels, and how freely the text may be used."""
    found = licenses.license_notices(documents(spark, data_dir))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("words").alias("n_words"),
        F.size("places").cast("long").alias("n_base"),
        F.try_element_at("places", F.lit(1)).alias("first_word"),
        F.try_element_at("places", F.lit(-1)).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those that state theirs."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    found = language.identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "ambiguous")


def packed_batches(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Tokens, length bucket, batch and place of every document, with little padding; see ``byte_bpe.read_ranks`` for ``rank_file``."""
    tokens = byte_bpe.counter(spark, byte_bpe.read_ranks(spark, rank_file))
    rows = materialize(documents(spark, data_dir).select("doc_id", tokens(whole_text()).alias("length")), "token_counts")
    return packing.pack(rows, F.col("length"), ["doc_id"]).drop("length")


def encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests; see ``byte_bpe.read_ranks`` for ``rank_file``."""
    ranks = byte_bpe.read_ranks(spark, rank_file)
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, data_dir), ranks), ranks)
    return out.select(
        F.col("id").alias("doc_id"),
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
