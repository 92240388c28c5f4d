"""Helpers shared by the corpus operators: keys, words and columns that survive a join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space: the bytes 0x20 and 0x09 to 0x0D.
WHITE_SPACE = " \t\n\v\f\r"
#: Stands for a null document id inside an operator, so that such rows form one document.
NULL_ID = -(1 << 62)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def known_id(id_col: str = "doc_id") -> Column:
    """The document id as a bigint that is never null."""
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID))


def original_id(column: str | Column) -> Column:
    """Undo :func:`known_id`."""
    return F.nullif(F.col(column) if isinstance(column, str) else column, F.lit(NULL_ID))


def whole_text(text_col: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text_col), F.lit(""))


def text_key(text_col: str = "text") -> Column:
    """Tells apart different texts under one id, or without any."""
    return F.xxhash64(whole_text(text_col))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def others(docs: DataFrame, *own: str) -> list[str]:
    """The columns of ``docs`` but those that an operator's ``own`` ones replace."""
    return [c for c in docs.columns if c.lower() not in own]


def attach(docs: DataFrame, facts: DataFrame, row: Column, id_col: str = "doc_id", how: str = "left") -> tuple[DataFrame, str]:
    """Join per-document ``facts`` (``id``, ``row`` and more, one row for each pair) to ``docs``, whose :func:`text_key` is ``row``.

    They arrive in one struct column, whose name is returned and clashes with
    no column of ``docs``.
    """
    name = free_name(docs, "_facts")
    packed = F.struct(*[c for c in facts.columns if c not in ("id", "row")]).alias(name)
    packed = facts.select(known_id("id").alias(f"{name}id"), F.col("row").alias(f"{name}row"), packed)
    joined = docs.join(packed, (known_id(id_col) == F.col(f"{name}id")) & (row == F.col(f"{name}row")), how)
    return joined.drop(f"{name}id", f"{name}row"), name


def each_text(column: pa.Array, together: int = 200) -> Iterator[str | None]:
    """The texts of an Arrow column, of which only a few exist as Python strings at a time."""
    for start in range(0, len(column), together):
        yield from column.slice(start, together).to_pylist()


class WordIds(dict):
    """64-bit ids of words (bytes), remembered while they fit a fixed number of entries."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that sums of products behave like random values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, ids: WordIds, width: int = 5) -> np.ndarray:
    """Distinct hashed runs of ``width`` words, sorted; a shorter text is one run, one without words has none.

    Words are what ASCII white space separates, with A-Z lower-cased.
    """
    words = ids.of((text or "").encode().lower().split())
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out + words[i : i + n])
    return np.unique(out)


def batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """An Arrow batch from arrays or lists, in the order of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, schema)], schema=schema)
