"""Drop lines that many documents repeat, keeping each in one document.

Only line hashes are shuffled: they are range-partitioned and sorted by hash,
document and position, so a line that a third of all documents hold spreads
over many tasks.  Each task streams its rows, lets the first occurrence in a
run of equal hashes stay and marks the others.  The answer per document is a
compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from payscope.llm.text import WHITE_SPACE, attach, batch, each_text, known_id, others, text_key, whole_text
from payscope.sources.storage import materialize

_LINES = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("line", pa.int32()), ("lines", pa.int32()), ("h1", pa.int64()), ("h2", pa.int64())])
_MARKED = pa.schema([*_LINES, ("open", pa.bool_()), ("first", pa.bool_())])
_MARKED_SQL = "id long, row long, line int, lines int, h1 long, h2 long, open boolean, first boolean"


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, keys, at, total, hashes = [], [], [], [], bytearray()
            for doc, row, text in zip(*map(each_text, rows.columns)):
                lines = text.split("\n")
                for i, line in enumerate(lines):
                    key = line.strip(WHITE_SPACE)
                    if len(key) >= min_chars:
                        ids.append(doc)
                        keys.append(row)
                        at.append(i)
                        total.append(len(lines))
                        hashes += xxhash.xxh3_128_digest(key.encode().lower())
            pairs = np.frombuffer(bytes(hashes), np.int64).reshape(-1, 2)
            yield batch(_LINES, [ids, keys, at, total, pairs[:, 0], pairs[:, 1]])

    return run


def _mark_repeats(min_docs: int):
    """Of rows sorted by hash and descending id: lines to drop, and the runs that a batch's edge cuts ("open")."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for rows in batches:
            if not rows.num_rows:
                continue
            doc, row, _, _, h1, h2 = (c.to_numpy(zero_copy_only=False) for c in rows.columns)
            new_run = np.r_[True, (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])]
            new_doc = new_run | np.r_[True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1])]
            new_doc[0] = before != (h1[0], h2[0], doc[0], row[0])
            before = (h1[-1], h2[-1], doc[-1], row[-1])
            starts = np.flatnonzero(new_run)
            nth_run = np.cumsum(new_run) - 1
            nth_doc = np.cumsum(new_doc)
            docs = np.add.reduceat(new_doc.astype(np.int64), starts)
            is_open = (nth_run == 0) | (nth_run == len(starts) - 1)
            repeats = (docs[nth_run] >= min_docs) & (nth_doc > nth_doc[starts][nth_run])
            out = np.flatnonzero(is_open | repeats)
            yield batch(_MARKED, [*rows.take(pa.array(out)).columns, is_open[out], new_doc[out]])

    return run


@F.udf(BinaryType())
def _bitmap(lines, dropped):
    keep = np.ones(lines, bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document that loses lines: ``id``, ``row`` (its text's key), ``lines`` (their number) and the ``keep`` bitmap.

    Lines are compared without ASCII white space at their ends and with A-Z
    lower-cased.  One of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold stays only in the one with the largest id
    (all its occurrences there).  A null text is one empty line.  Rows that
    repeat both id and text count once; different texts under one id, or without
    any, are documents apart.
    """
    lines = docs.select(known_id(id_col).alias("id"), text_key(text_col).alias("row"), whole_text(text_col).alias("text")).mapInArrow(
        _hash_lines(min_chars), "id long, row long, line int, lines int, h1 long, h2 long"
    )
    marked = materialize(
        lines.repartitionByRange("h1", "h2", "id", "row")
        .sortWithinPartitions("h1", "h2", F.desc("id"), F.desc("row"), "line")
        .mapInArrow(_mark_repeats(min_docs), _MARKED_SQL),
        "repeated_lines",
    )
    # Runs cut by a batch's edge are settled by their totals, of which few reach min_docs.
    cut = marked.filter("open")
    doc = F.struct("id", "row")
    common = cut.groupBy("h1", "h2").agg(F.count_if("first").alias("docs"), F.max(doc).alias("last")).filter(F.col("docs") >= min_docs)
    settled = cut.join(common, ["h1", "h2"]).filter(doc != F.col("last"))
    dropped = marked.filter("not open").select("id", "row", "line", "lines").unionByName(settled.select("id", "row", "line", "lines"))
    per_doc = dropped.groupBy("id", "row").agg(F.max("lines").alias("lines"), F.collect_set("line").alias("dropped"))
    return per_doc.select("id", "row", "lines", _bitmap("lines", "dropped").alias("keep"))


@F.udf(StructType().add("text", StringType()).add("lines", LongType()).add("dropped", LongType()))
def _kept(text, keep):
    lines = (text or "").split("\n")
    if keep is None:
        return text or "", len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    kept = [line for line, bit in zip(lines, bits) if bit]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text", out: str = "kept") -> DataFrame:
    """Every document with a struct ``out`` of its remaining ``text``, its ``lines`` and how many were ``dropped``; it replaces a column of that name."""
    joined, facts = attach(docs, keep_bitmaps(docs, min_chars, min_docs, id_col, text_col), text_key(text_col), id_col)
    return joined.select(*others(docs, out), _kept(F.col(text_col), F.col(facts)["keep"]).alias(out))
