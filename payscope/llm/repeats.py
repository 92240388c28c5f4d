"""Long passages that occur more than once, found with suffix arrays over the text around repeated anchors.

Every window of ``size`` bytes belongs to one anchor: the run of bytes in it
with the least hash.  Equal windows have equal anchors, so only text around
anchors that occur twice can repeat.  That text is brought together by anchor
in shards of a few megabytes, and a suffix array of each shard shows which of
its windows are equal.  Text that a task meets again is a repeat from end to
end, so it is reported where it stands and only its first copy travels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from payscope.llm.suffixes import shares_prefix, suffix_array
from payscope.llm.text import attach, batch, known_id, mix, others, text_key, whole_text
from payscope.sources.storage import materialize

SIZE = 200
ANCHOR = 50
#: Bytes of text in one suffix array, and windows' surroundings that share one anchor in one task.
SHARD, LOT = 2_000_000, 10_000
#: Texts that a task remembers before it starts afresh, to tell which it has met.
REMEMBERED = 200_000
#: Anchors are sought in stretches of this many window starts, which fit a processor's cache.
STRETCH = 1 << 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest stretch so far needs."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)])
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE)])
        return cls.up[:n], cls.down[:n]


def anchors(texts: list[bytes], size: int = SIZE, width: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of ``texts`` in order: number of the text, hash, first and last window start in it.

    Their runs of window starts cover every window of every text once.
    """
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    starts = np.r_[0, ends[:-1]].astype(np.int64)
    joined, found = np.frombuffer(b"".join(texts), np.uint8), []
    for begin in range(0, len(joined) - size + 1, STRETCH):
        part = joined[begin : begin + STRETCH + size - 1].astype(np.uint64) + np.uint64(1)
        up, down = _Powers.upto(len(part))
        sums = np.r_[np.uint64(0), np.cumsum(part * up)]
        grams = mix((sums[width:] - sums[:-width]) * down[: len(part) - width + 1])
        # The position in the low bits makes the leftmost of equal hashes the least.
        least = grams >> np.uint64(24) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
        span, windows = 1, len(part) - size + 1
        while 2 * span <= size - width + 1:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = size - width + 1 - span
        at = (np.minimum(least[:windows], least[rest : rest + windows]) & np.uint64(0xFFFFFF)).astype(np.int64)
        # Windows that reach into the next text belong to none.
        first_text, last_text = np.searchsorted(ends, [begin, begin + windows - 1], side="right")
        new = at[1:] != at[:-1]
        borders = starts[first_text + 1 : last_text + 1] - begin
        new = np.r_[0, np.flatnonzero(new) + 1, borders]
        new = np.unique(new)
        text = np.searchsorted(ends, new + begin, side="right")
        last = np.minimum(np.r_[new[1:] - 1, windows - 1] + begin, ends[text] - size)
        fits = last >= new + begin
        found.append([x[fits] for x in (text, grams[at[new]].astype(np.int64), new + begin - starts[text], last - starts[text])])
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4


_DOC = [("id", pa.int64()), ("row", pa.int64())]
_OUTLINE = pa.schema([*_DOC, ("bytes", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("anchors", pa.list_(pa.int64()))])
_AROUND = pa.schema(
    [("anchor", pa.int64()), ("lot", pa.int32()), ("lots", pa.int32()), *_DOC, ("start", pa.int64()), ("end", pa.int64()), ("text", pa.binary())]
)
_SPANS = pa.schema([*_DOC, ("start", pa.int64()), ("end", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64())])


def _outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for i in range(0, rows.num_rows, 500):
            some = rows.slice(i, 500)
            texts = [t.encode() for t in some.column(2).to_pylist()]
            pairs = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), np.int64).reshape(-1, 2)
            text, hashes, _, _ = anchors(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)), pa.array(hashes))
            yield batch(_OUTLINE, [*some.columns[:2], [len(t) for t in texts], pairs[:, 0], pairs[:, 1], lists])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (id, row, text, [(anchor, lots)]): the text of all windows of each listed anchor.

    Rows without a text are known repeats.  They need no search, so a hash of
    their place stands for the anchor and spreads them over all tasks.
    """
    met: dict[bytes, tuple | None] = {}  # the first place of each text, until that is reported too
    for rows in batches:
        for i in range(0, rows.num_rows, 200):
            docs, keys, texts, listed = (c.to_pylist() for c in rows.slice(i, 200).columns)
            texts = [t.encode() for t in texts]
            lots = [{x["anchor"]: x["lots"] for x in some} for some in listed]
            out = []
            for text, anchor, first, last in zip(*(x.tolist() for x in anchors(texts))):
                if n := lots[text].get(anchor):
                    around = texts[text][first : last + SIZE]
                    digest, place = xxhash.xxh3_128_digest(around), (docs[text], keys[text], first, last + SIZE)
                    if digest in met:
                        for known in filter(None, (met[digest], place)):
                            out.append((hash(known), 0, 0, *known, None))
                        met[digest] = None
                    else:
                        if len(met) >= REMEMBERED:
                            met.clear()
                        met[digest] = place
                        out.append((anchor, int.from_bytes(digest[:8]) % n, n, *place, around))
            yield batch(_AROUND, zip(*out) if out else [[]] * 8)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.diff(np.r_[False, flags, False].astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def repeated_windows(texts: list[bytes], size: int = SIZE) -> list[np.ndarray]:
    """For each text, whether each of its windows of ``size`` bytes occurs at another place in ``texts``."""
    parts = [np.frombuffer(t, np.uint8).astype(np.uint16) + 2 for t in texts]
    joined = np.concatenate([x for part in parts for x in (part, np.ones(1, np.uint16))] + [np.zeros(1, np.uint16)])
    order = suffix_array(joined, size)
    same = shares_prefix(joined, order, size)[order]
    starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
    whole = np.zeros(len(joined), bool)  # places where a window fits in one text
    for start, part in zip(starts, parts):
        whole[start : start + max(0, len(part) - size + 1)] = True
    group = np.cumsum(~same)
    repeated = np.zeros(len(joined), bool)
    repeated[order] = np.bincount(group[whole[order]], minlength=group[-1] + 1)[group] > 1
    return [repeated[start : start + max(0, len(part) - size + 1)] for start, part in zip(starts, parts)]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From surroundings sorted by anchor: spans of repeated windows, and hashes of windows that other lots may hold."""

    def solve(shard: dict[bytes, tuple]) -> pa.RecordBatch:
        out = []
        for (text, (doc, key, start, lots)), flags in zip(shard.items(), repeated_windows(list(shard))):
            for first, last in zip(*(x.tolist() for x in _runs(flags))):
                out.append((doc, key, start + first, start + last + SIZE, None, None))
            if lots > 1:
                for at in range(len(flags)):
                    h1, h2 = np.frombuffer(xxhash.xxh3_128_digest(text[at : at + SIZE]), np.int64).tolist()
                    out.append((doc, key, start + at, start + at + SIZE, h1, h2))
        return batch(_SPANS, zip(*out) if out else [[]] * 6)

    shard: dict[bytes, tuple] = {}
    size, last = 0, None
    for rows in batches:
        known = rows.filter(rows.column(7).is_null())
        nothing = pa.nulls(known.num_rows, pa.int64())
        yield batch(_SPANS, [*known.columns[3:7], nothing, nothing])
        copies = []
        for anchor, lot, lots, doc, key, start, end, text in zip(*(c.to_pylist() for c in rows.filter(rows.column(7).is_valid()).columns)):
            if size > SHARD and (anchor, lot) != last:
                yield solve(shard)
                shard, size = {}, 0
            last = anchor, lot
            if text in shard:
                # Copies from other tasks are repeats from end to end, as is the one that stays for the search.
                *first, at, _ = shard[text]
                copies += [(doc, key, start, end, None, None), (*first, at, at + len(text), None, None)]
            else:
                shard[text] = doc, key, start, lots
                size += len(text)
        if copies:
            yield batch(_SPANS, zip(*copies))
    if shard:
        yield solve(shard)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with a repeat: ``id``, ``row`` (its text's key) and ``spans``, the (``start``, ``end``) byte ranges that equal windows cover.

    Ranges may overlap.  A range counts when each of its bytes lies in a window
    of ``SIZE`` bytes that also starts elsewhere, in the same document or
    another; matches never cross documents.  Null texts are empty.
    """
    rows = docs.select(known_id(id_col).alias("id"), text_key(text_col).alias("row"), whole_text(text_col).alias("text"))
    outline = materialize(rows.mapInArrow(_outline, "id long, row long, bytes long, h1 long, h2 long, anchors array<long>"), "outlines")
    outline = outline.filter(F.col("bytes") >= SIZE)
    # Whole copies are covered from end to end; one of them stands for all in the search.
    copies = outline.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(F.struct("id", "row")).alias("first"))
    known = outline.join(copies, ["h1", "h2"])
    whole = known.filter("n > 1").select("id", "row", F.lit(0).cast("long").alias("start"), F.col("bytes").alias("end"))

    listed = known.filter("id = first.id and row = first.row").select("id", "row", F.explode("anchors").alias("anchor"))
    shared = listed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    shared = shared.select("anchor", F.ceil(F.col("n") / LOT).cast("int").alias("lots"))
    suspects = listed.join(shared, "anchor").groupBy("id", "row").agg(F.collect_set(F.struct("anchor", "lots")).alias("anchors"))
    around = rows.join(suspects, ["id", "row"]).select("id", "row", "text", "anchors").mapInArrow(
        _surroundings, "anchor long, lot int, lots int, id long, row long, start long, end long, text binary"
    )
    found = around.repartition("anchor", "lot").sortWithinPartitions("anchor", "lot")
    found = materialize(found.mapInArrow(_search, "id long, row long, start long, end long, h1 long, h2 long"), "repeated_spans")
    # An anchor too common for one task was searched in lots; equal windows in different lots meet by their hash.
    open_windows = found.filter("h1 is not null")
    across = open_windows.join(open_windows.groupBy("h1", "h2").count().filter("count > 1"), ["h1", "h2"])
    spans = [x.select("id", "row", "start", "end") for x in (whole, found.filter("h1 is null"), across)]
    return spans[0].unionByName(spans[1]).unionByName(spans[2]).groupBy("id", "row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


@F.udf(StructType().add("text", BinaryType()).add("bytes", LongType()).add("removed", LongType()).add("spans", LongType()))
def _cut(text, spans):
    data = (text or "").encode()
    kept, at, removed, runs = [], 0, 0, 0
    last = -1
    for start, end in sorted(spans or ()):
        if start > last:
            runs += 1
            kept.append(data[max(at, 0) : start])
        removed += max(0, end - max(start, last, 0)) if start <= last else end - start
        last = at = max(last, end)
    kept.append(data[at:])
    return b"".join(kept), len(data), removed, runs


@F.udf(StringType())
def readable(data):
    """Bytes as text, without what isn't a whole character."""
    return None if data is None else bytes(data).decode("utf-8", "ignore")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "kept") -> DataFrame:
    """Every document with ``out``, which replaces a column of that name: a struct of the ``text`` (bytes) left without repeats, all its ``bytes``, how many were ``removed``, in how many ``spans``."""
    joined, facts = attach(docs, repeated_spans(docs, id_col, text_col), text_key(text_col), id_col)
    return joined.select(*others(docs, out), _cut(F.col(text_col), F.col(facts)["spans"]).alias(out))
