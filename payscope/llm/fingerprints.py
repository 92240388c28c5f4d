"""Document fingerprints by consistent weighted sampling, in SQL functions alone.

A document is a set of words weighted by how often they occur.  For each of a
fingerprint's samples, every word draws two gamma-distributed values and a
shift from its own hash, and the word with the least resulting value is taken
together with its weight's step.  Two documents take the same sample with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.  The share of equal samples
estimates it with a standard error of up to 0.09, and in steps of 0.03.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import known_id, original_id, text_key, whole_text
from payscope.operators.keys import dense_key
from payscope.sources.storage import materialize

#: Samples in a fingerprint; they are drawn in lots, which keeps the generated code small.
SAMPLES, LOT = 32, 8
WORD_BREAK = r"[\x20\x09-\x0D]+"


def _draws(*seed: Column | str) -> tuple[Column, Column]:
    """Two independent values in (0, 1) from one hash."""
    bits = F.xxhash64(*seed)
    return (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) / 2.0**32, (F.shiftrightunsigned(bits, 32) + 0.5) / 2.0**32


def fingerprints(texts: DataFrame, key: list[str], text_col: str = "text") -> DataFrame:
    """(``key``..., ``print``) for each text with a word: ``SAMPLES`` integers.

    ``key`` tells the rows apart.  Rows already partitioned by part of it are
    not shuffled again.
    """
    words = texts.select(*key, F.explode(F.split(F.col(text_col), WORD_BREAK)).alias("_word")).filter("_word != ''")
    terms = words.groupBy(*key, F.xxhash64("_word").alias("_term")).agg(F.ln(F.count("*")).alias("_weight"))
    lots = terms.withColumn("_lot", F.explode(F.array(*map(F.lit, range(SAMPLES // LOT)))))
    columns = []
    for i in range(LOT):
        (u1, u2), (u3, u4), (shift, _) = (_draws("_term", "_lot", F.lit(3 * i + j)) for j in range(3))
        lots = lots.withColumn(f"_rate{i}", -F.ln(u1 * u2)).withColumn(f"_shift{i}", shift)
        step = F.floor(F.col("_weight") / F.col(f"_rate{i}") + F.col(f"_shift{i}"))
        lots = lots.withColumn(f"_step{i}", step)
        value = F.ln(-F.ln(u3 * u4)) - F.col(f"_rate{i}") * (F.col(f"_step{i}") - F.col(f"_shift{i}") + 1)
        columns.append(F.min_by(F.xxhash64("_term", f"_step{i}"), value).alias(f"_sample{i}"))
    drawn = lots.groupBy(*key, "_lot").agg(*columns)
    samples = F.transform(F.array(*[f"_sample{i}" for i in range(LOT)]), lambda x: x.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int"))
    in_order = F.sort_array(F.collect_list(F.struct("_lot", samples.alias("samples"))))
    return drawn.groupBy(*key).agg(F.flatten(F.transform(in_order, lambda lot: lot["samples"])).alias("print"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples; a text without words (null) is like another such text alone."""
    same = F.aggregate(F.zip_with(one, other, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return F.when(one.isNull() & other.isNull(), 1.0).when(one.isNull() | other.isNull(), 0.0).otherwise(same / float(SAMPLES))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints follow an edit: each document against itself with its second half exchanged.

    The last half of the characters gives way to as many from the start of the
    next document, in descending order of ids; the first follows the last.
    Returns ``id``, ``next_id``, ``chars``, ``edited_sha256``, and the
    fingerprints ``print``, ``edited_print`` and ``next_print``.  A null text is
    empty.  Different texts under one id, or without any, are documents apart;
    rows that repeat both id and text have the same neighbour.
    """
    doc = [known_id(id_col).alias("id"), text_key(text_col).alias("row")]
    ids = docs.groupBy(*doc).agg(F.max(F.char_length(whole_text(text_col))).alias("chars"), F.count("*").cast("int").alias("copies"))
    numbered = dense_key(ids, [F.desc("id"), F.desc("row")], "at")
    count = max(1, ids.count())
    wanted = numbered.select(
        (F.col("at") % count + 1).alias("at"), F.struct("id", "row", "copies").alias("for"), F.floor(F.col("chars") / 2).cast("int").alias("most")
    )
    neighbours = materialize(numbered.select("id", "row", "at").join(wanted, "at").drop("at"), "neighbours")

    rows = docs.groupBy(*doc).agg(F.max(whole_text(text_col)).alias("text"))
    heads = rows.join(neighbours, ["id", "row"]).select("for.*", F.col("id").alias("next_id"), F.col("row").alias("next_row"), F.col("text").substr(F.lit(1), F.col("most")).alias("head"))
    chars = F.char_length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), chars - half), F.col("head").substr(F.lit(1), half))
    pairs = rows.join(heads, ["id", "row"]).select("id", "row", "copies", "next_id", "next_row", "text", edited.alias("edited"))
    versions = pairs.select("id", "row", F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(versions, ["id", "row", "version"]).groupBy("id", "row").agg(
        *[F.first(F.when(F.col("version") == i, F.col("print")), ignorenulls=True).alias(name) for i, name in enumerate(("print", "edited_print"))]
    )
    facts = pairs.select("id", "row", "copies", "next_id", "next_row", F.char_length("text").cast("long").alias("chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = materialize(facts.join(prints, ["id", "row"], "left"), "fingerprints")
    following = found.select(F.col("id").alias("next_id"), F.col("row").alias("next_row"), F.col("print").alias("next_print"))
    compared = found.join(following, ["next_id", "next_row"]).withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return compared.drop("row", "next_row", "copies").withColumns({"id": original_id("id"), "next_id": original_id("next_id")})
