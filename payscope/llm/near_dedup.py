"""Near duplicates: documents whose sets of five-word shingles overlap by three quarters or more.

Each distinct set gets a MinHash signature.  Only sets that have enough
coordinates in common with others can have a near duplicate, and only their
shingles are listed.  Each is posted under its rarest shingles: two similar sets
share one of those, and its place among them limits how large the other set may
be, which tells most pairs apart that merely have a passage in common.

In a large family of near copies, members are first compared with the one that
has least of its own.  Only pairs that are still in different components then
need a comparison, so pairs inside a family are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.llm.components import connected_components
from payscope.llm.text import WordIds, attach, batch, each_text, known_id, mix, original_id, shingles, text_key, whole_text
from payscope.sources.storage import materialize

COORDINATES = 32
#: Coordinates that a set must share with others; a pair with 75 of 100 shingles in common misses it in 2 of a million cases.
MATCHES = 12
#: Percent of all shingles of two texts that both must have.
SIMILAR = 75

_SIGNED = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("size", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("signature", pa.list_(pa.int32()))])
_LISTED = pa.schema([("id", pa.int64()), ("size", pa.int64()), ("key", pa.int64())])
_FACTORS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64)).reshape(2, -1, 1) | np.uint64(1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for rows in batches:
        out = []
        for text in each_text(rows.column(2)):
            found = shingles(text, ids)
            if len(found):
                least = np.full((COORDINATES, 1), ~np.uint64(0))
                for part in np.array_split(found, len(found) // 4096 + 1):
                    least = np.minimum(least, (part * _FACTORS[0] + _FACTORS[1]).min(axis=1, keepdims=True))
                signature = (least[:, 0] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            else:
                signature = []
            out.append((len(found), found.sum(dtype=np.uint64).astype(np.int64), mix(found).sum(dtype=np.uint64).astype(np.int64), signature))
        yield batch(_SIGNED, [*rows.columns[:2], *(zip(*out) if out else [[]] * 4)])


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (id, text), every distinct shingle with the size of its set."""
    ids = WordIds()
    for rows in batches:
        for start in range(0, len(rows), 200):
            part = rows.slice(start, 200)
            sets = [shingles(text, ids) for text in part.column(1).to_pylist()]
            sizes = np.array([len(x) for x in sets])
            yield batch(_LISTED, [np.repeat(x, sizes) for x in (part.column(0).to_numpy(), sizes)] + [np.concatenate(sets).view(np.int64)])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text of a, text of b), those whose full shingle sets are similar."""
    ids = WordIds()
    for rows in batches:
        keep = []
        for one, other in zip(each_text(rows.column(2)), each_text(rows.column(3))):
            one, other = shingles(one, ids), shingles(other, ids)
            both = len(np.intersect1d(one, other, assume_unique=True))
            keep.append(100 * both >= SIMILAR * (len(one) + len(other) - both))
        yield rows.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` that are similar by their full texts."""
    out = pairs.select("a", "b")
    for end in "ab":
        out = out.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"_{end}")), end)
    return materialize(out.select("a", "b", "_a", "_b").mapInArrow(_similar, "a long, b long"), "near_duplicates")


def _suspects(signed: DataFrame) -> DataFrame:
    """``id`` of the signatures that have ``MATCHES`` coordinates or more in common with others."""
    pairs = signed.select("id", F.posexplode("signature").alias("at", "value")).select(
        "id", (F.col("value").cast("long") * 64 + F.col("at")).alias("key")
    )
    shared = pairs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    return pairs.join(shared, "key").groupBy("id").agg(F.count("*").alias("n")).filter(F.col("n") >= MATCHES).select("id")


def _rare_postings(texts: DataFrame) -> DataFrame:
    """(``key``, ``id``, ``size``, ``reach``): each set under its rarest shingles that others have too.

    With ``i`` rarer shingles in a set, those from ``key`` on are all that it can
    share with a set in which ``key`` is the rarest common one.  For the two to be
    similar, the other must then have ``reach`` shingles at most.  A shingle that
    leaves no room for a similar set needs no posting.
    """
    listed = texts.select("id", "text").mapInArrow(_list_shingles, "id long, size long, key long")
    shared = listed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1")
    sets = shared.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    # Shingles that nobody else has are the rarest.
    own = F.col("size") - F.size("keys")
    at = sets.select("id", "size", own.alias("own"), F.posexplode("keys").alias("at", "_k"))
    left = F.col("size") - F.col("own") - F.col("at")
    reach = F.floor(((100 + SIMILAR) * left - SIMILAR * F.col("size")) / SIMILAR)
    return at.select(F.col("_k.key").alias("key"), "id", "size", reach.alias("reach")).filter(100 * F.col("reach") >= SIMILAR * F.col("size"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id``, ``row`` (its text's key), ``size`` (distinct shingles), ``component`` and ``kept``.

    A component is named after the smallest id reachable over similar pairs, and the document of that id is kept.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text
    of fewer than five words is one shingle; an empty or null one has none and
    is a component of its own.  Rows that repeat both id and text count once;
    different texts under one id, or without any, are documents apart.
    """
    rows = docs.select(known_id(id_col).alias("id"), text_key(text_col).alias("row"), whole_text(text_col).alias("text"))
    all_signed = materialize(rows.mapInArrow(_sign, "id long, row long, size long, h1 long, h2 long, signature array<int>"), "signatures")
    same_set = ["size", "h1", "h2"]
    # Texts with equal sets are one node of the graph.  Nodes are numbered in the order of their first documents,
    # so the least node of a component holds its smallest id.
    firsts = all_signed.filter("size > 0").groupBy(*same_set).agg(F.min(F.struct("id", "row")).alias("first")).select(*same_set, "first.*")
    in_order = firsts.repartitionByRange("id", "row").sortWithinPartitions("id", "row")
    sets = materialize(in_order.withColumn("node", F.monotonically_increasing_id()), "distinct_sets")
    first_of_set = [*same_set, "id", "row"]
    signed = all_signed.join(sets, first_of_set).dropDuplicates(first_of_set).select(F.col("node").alias("id"), "signature")
    signed = materialize(signed, "signed_sets")
    suspects = sets.join(_suspects(signed).withColumnRenamed("id", "node"), "node").select("id", "row", "node")
    texts = rows.join(suspects, ["id", "row"]).dropDuplicates(["id", "row"]).select(F.col("node").alias("id"), "text")
    texts = materialize(texts, "suspects")
    postings = materialize(_rare_postings(texts), "postings")

    # First, each member against the one that most of its postings name as having least of its own.
    hubs = postings.groupBy("key").agg(F.max_by("id", F.struct(F.col("reach") / F.col("size"), "id")).alias("b"), F.count("*").alias("n")).filter("n > 1")
    named = postings.join(hubs, "key").filter("id != b").groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("n"))
    links = _confirmed(named.groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")), texts)
    components = connected_components(links)

    # Then whatever shares a posting but no component yet: those outside a posting's largest component against all in it.
    labelled = postings.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    labelled = materialize(labelled, "labelled_postings")
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts")).filter("parts > 1")
    mixed = labelled.join(main.select("key", "main"), "key").withColumn("in_main", F.col("component") == F.col("main"))
    one, other = (mixed.select("key", *[F.col(c).alias(f"{c}_{end}") for c in ("id", "component", "size", "reach", "in_main")]) for end in "ab")
    apart = "component_a != component_b and (in_main_b or id_a < id_b) and size_a <= reach_b and size_b <= reach_a"
    rest = one.filter("not in_main_a").join(other, "key").filter(apart).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    links = links.unionByName(_confirmed(rest, texts))
    components = connected_components(links)

    names = sets.select(F.col("node").alias("component"), F.col("id").alias("_name"))
    components = components.withColumnRenamed("id", "node").join(names, "component")
    named = all_signed.join(sets.select(*same_set, "node", F.col("id").alias("_id"), F.col("row").alias("_row")), same_set, "left")
    named = named.join(components, "node", "left")
    is_first = (F.coalesce("component", "node") == F.col("node")) & (F.col("id") == F.col("_id")) & (F.col("row") == F.col("_row"))
    return named.select(
        original_id("id").alias("id"),
        "row",
        "size",
        original_id(F.coalesce("_name", "_id", "id")).alias("component"),
        F.coalesce(is_first, F.lit(True)).alias("kept"),
    )


def first_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each component of near duplicates: that with the smallest id."""
    found = near_duplicates(docs, id_col, text_col).filter("kept").groupBy("id", "row").agg(F.count_if(F.col("size") > 0).alias("copies"))
    found = materialize(found, "first_documents")
    joined, facts = attach(docs, found, text_key(text_col), id_col, "inner")
    if found.filter("copies > 1").isEmpty():
        return joined.select(*docs.columns)
    # Rows that repeat both id and text were kept together.
    repeated = F.col(facts)["copies"] > 1
    return joined.filter(~repeated).unionByName(joined.filter(repeated).dropDuplicates([id_col, text_col])).select(*docs.columns)
