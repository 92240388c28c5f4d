"""Exact duplicates, found by polynomial fingerprints that compose and confirmed by comparing the texts.

A text is cut into chunks that are hashed apart: the fingerprint of ``a + b``
is ``h(a) * r**len(b) + h(b)``, so chunk hashes of one huge document combine in
any grouping that keeps their order.  Texts with equal fingerprints are then
compared chunk by chunk as they stream past in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.text import batch, known_id, original_id, text_key, whole_text
from payscope.sources.storage import materialize

CHUNK = 1 << 16
#: Two primes below 2**31 and a base for each.
MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_220_703_125))
_ROW = [("id", pa.int64()), ("row", pa.int64()), ("chars", pa.int64())]
_HASHED = pa.schema([*_ROW, ("part", pa.int32()), ("bytes", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64())])


def normalised(text_col: str = "text") -> Column:
    """The text without any ASCII white space; two texts are equal when these are."""
    return F.regexp_replace(whole_text(text_col), r"[\x20\x09-\x0D]+", "")


def chunks(texts: DataFrame, size: int = CHUNK) -> DataFrame:
    """Each row of (..., ``text``) as rows of ``part`` and ``piece``, ``size`` characters long at most."""
    count = F.greatest(F.lit(1), F.ceil(F.char_length("text") / size)).cast("int")
    return texts.withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).select(
        *[c for c in texts.columns if c != "text"], "part", F.col("text").substr(F.col("part") * size + 1, F.lit(size)).alias("piece")
    )


def _hash_chunks(moduli):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = []
        for p, r in moduli:
            row = [1]
            for _ in range(4 * CHUNK - 1):
                row.append(row[-1] * r % p)
            powers.append(np.array(row[::-1], np.int64))
        for rows in batches:
            sizes, found = [], ([], [])
            for piece in rows.column(4).to_pylist():
                values = np.frombuffer(piece.encode(), np.uint8).astype(np.int64) + 1
                sizes.append(len(values))
                for out, power, (p, _) in zip(found, powers, moduli):
                    out.append(int(values @ power[len(power) - len(values) :]) % p)
            yield batch(_HASHED, [*rows.columns[:4], sizes, *found])

    return run


def combine(parts: list[tuple[int, int, int]], moduli=MODULI) -> tuple[int, ...]:
    """Fingerprint of the joined text from (bytes, hash, hash) of its chunks in order."""
    total = [0] * len(moduli)
    for size, *hashes in parts:
        total = [(t * pow(r, size, p) + h) % p for t, h, (p, r) in zip(total, hashes, moduli)]
    return tuple(total)


def fingerprints(texts: DataFrame, moduli=MODULI) -> DataFrame:
    """(``id``, ``row``, ``chars``, ``print``, ``bytes``) of each text of (``id``, ``row``, ``chars``, ``text``)."""

    @F.udf("long")
    def joined(parts):
        high, low = combine([(p["bytes"], p["h1"], p["h2"]) for p in parts], moduli)
        return high << 31 | low

    hashed = chunks(texts).mapInArrow(_hash_chunks(moduli), "id long, row long, chars long, part int, bytes long, h1 long, h2 long")
    parts = F.sort_array(F.collect_set(F.struct("part", "bytes", "h1", "h2"))).alias("parts")
    return (
        hashed.groupBy("id", "row", "chars")
        .agg(parts)
        .select("id", "row", "chars", joined("parts").alias("print"), F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["bytes"]).alias("bytes"))
    )


def _clashes(prints: DataFrame, texts: DataFrame) -> DataFrame:
    """Fingerprints that different texts share, from comparing all texts whose fingerprint repeats.

    Each member is compared with the first of its lot, and each lot's first
    with the group's first: about the root of the group's size meets in one
    task, whatever that size.
    """
    groups = prints.groupBy("print", "bytes").agg(F.count("*").alias("size")).filter("size > 1")
    suspects = prints.join(groups, ["print", "bytes"]).select(
        "id", "row", "print", "bytes", F.pmod(F.xxhash64("id", "row"), F.floor(F.sqrt("size"))).alias("lot")
    )
    pieces = chunks(suspects.join(texts.select("id", "row", "text"), ["id", "row"]))
    in_lot = Window.partitionBy("print", "bytes", "lot", "part").orderBy("id", "row")
    compared = materialize(
        pieces.select(
            "id", "row", "print", "bytes", "lot", "part",
            (F.first("piece").over(in_lot) == F.col("piece")).alias("same"),
            F.when(F.row_number().over(in_lot) == 1, F.col("piece")).alias("piece"),
        ),
        "compared_texts",
    )
    in_group = Window.partitionBy("print", "bytes", "part").orderBy("lot")
    firsts = compared.filter("piece is not null").withColumn("same", F.first("piece").over(in_group) == F.col("piece"))
    verdicts = compared.select("print", "bytes", "same").unionByName(firsts.select("print", "bytes", "same"))
    return materialize(verdicts.filter("not same").select("print", "bytes").distinct(), "clashing_fingerprints")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", moduli=MODULI) -> DataFrame:
    """Per document: ``id``, ``row`` (its text's key), ``keep_id`` (of the copy that stays), ``group_size``, ``kept``.

    Texts equal without their ASCII white space form a group; of these the row
    with the longest original text stays, then the smallest id.  A null text
    is an empty text, and a null id is an id of its own.  Rows that repeat both
    id and text count once; different texts under one id are documents apart.
    """
    text = whole_text(text_col)
    texts = docs.select(
        known_id(id_col).alias("id"), text_key(text_col).alias("row"), F.char_length(text).cast("long").alias("chars"), normalised(text_col).alias("text")
    )
    prints = materialize(fingerprints(texts, moduli).withColumn("told", F.lit("")), "fingerprints")
    clashes = _clashes(prints, texts)
    if not clashes.isEmpty():
        # Different texts under one fingerprint are told apart by their SHA-256.
        told = prints.drop("told").join(clashes, ["print", "bytes"]).select("id", "row").join(texts, ["id", "row"])
        told = told.select("id", "row", F.sha2("text", 256).alias("sha")).distinct()
        prints = prints.join(told, ["id", "row"], "left").withColumn("told", F.coalesce("sha", "told")).drop("sha")
    key = ["print", "bytes", "told"]
    best = F.max(F.struct("chars", F.negative("id").alias("id"), "row")).alias("best")
    groups = prints.groupBy(*key).agg(F.count("*").alias("group_size"), best)
    return prints.join(groups, key).select(
        original_id("id").alias("id"),
        "row",
        original_id(F.negative("best.id")).alias("keep_id"),
        "group_size",
        ((F.col("id") == F.negative("best.id")) & (F.col("row") == F.col("best.row"))).alias("kept"),
    )
