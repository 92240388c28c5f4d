"""Batches for training with little padding: length buckets chosen by dynamic programming.

Every sequence in a bucket is padded to the bucket's longest.  The global
histogram of lengths is all that the choice of boundaries needs, so it is exact
and its cost does not depend on the number of documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import others, whole_text
from payscope.operators.keys import dense_key

BUCKETS = 16
#: Padded tokens in one batch.
TOKEN_BUDGET = 65_536
#: Lengths are padded to a multiple of this.
MULTIPLE = 8


def word_count(text_col: str = "text") -> Column:
    """Words of a text, as ASCII white space separates them; a null text has none."""
    return F.regexp_count(whole_text(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast("int")


def best_boundaries(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """The longest length of each bucket, so that padding every sequence to its bucket's longest costs least.

    ``cost[j]``, the fewest padded tokens for the lengths up to the j-th, is the
    least of ``cost[i] + length[j] * (count up to j - count up to i)`` over
    i < j.  For a growing length these are lines of falling slope, so the best
    i only moves forward and each bucket takes one sweep.
    """
    lengths = sorted(histogram)
    if not lengths:
        return []
    total = [0]
    for length in lengths:
        total.append(total[-1] + histogram[length])
    n = len(lengths)
    cost = [0] + [float("inf")] * n
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut, lines = [float("inf")] * (n + 1), [0] * (n + 1), deque()
        for j in range(1, n + 1):
            i = j - 1
            if cost[i] < float("inf"):
                # A line is dropped when its neighbours undercut it everywhere.
                while len(lines) > 1:
                    a, b = lines[-2], lines[-1]
                    if (cost[i] - cost[a]) * (total[b] - total[a]) <= (cost[b] - cost[a]) * (total[i] - total[a]):
                        lines.pop()
                    else:
                        break
                lines.append(i)
            length = lengths[j - 1]
            while len(lines) > 1 and cost[lines[1]] - length * total[lines[1]] <= cost[lines[0]] - length * total[lines[0]]:
                lines.popleft()
            if lines:
                new[j], cut[j] = cost[lines[0]] + length * (total[j] - total[lines[0]]), lines[0]
        cost = new
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed(cuts):
        if j:
            ends.append(lengths[j - 1])
            j = cut[j]
    return ends[::-1]


def pack(docs: DataFrame, length: Column, order: list[str], buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET, multiple: int = MULTIPLE) -> DataFrame:
    """``docs`` with ``tokens``, ``bucket``, ``padded`` (the bucket's length), ``batch`` and ``place`` (within the batch).

    A batch holds rows of one bucket, as many as fit ``token_budget`` when
    padded, one at least; only a bucket's last batch can hold fewer.  Rows
    inside a bucket are dealt by a hash of ``order``, so a batch mixes sources.
    Empty and null texts are packed like the shortest ones.  Columns of ``docs``
    that have one of these names are replaced.
    """
    padded = F.greatest(F.lit(1), F.ceil(length / multiple)).cast("int") * multiple
    # The documents' own columns travel in a struct, so that none clashes with those used here.
    sized = docs.select(F.struct(*docs.columns).alias("_row"), length.alias("tokens"), padded.alias("_padded"))
    order = [f"_row.{c}" for c in order]
    # One row per padded length, at most the longest text's length over ``multiple``.
    ends = best_boundaries(dict(sized.groupBy("_padded").count().collect()), buckets) or [multiple]
    bucket = F.array_position(F.transform(F.array(*map(F.lit, ends)), lambda end: end >= F.col("_padded")), True).cast("int") - 1
    placed = sized.withColumn("bucket", bucket).withColumn("_mixed", F.xxhash64(*order))
    placed = dense_key(placed, ["_mixed", *order], "_slot", start=0, within=["bucket"])
    width = F.array(*map(F.lit, ends))[F.col("bucket")]
    fit = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / width))
    return placed.select(
        *[f"_row.{c}" for c in others(docs, "tokens", "bucket", "padded", "batch", "place")], "tokens", "bucket", width.alias("padded"), F.floor(F.col("_slot") / fit).alias("batch"), (F.col("_slot") % fit).cast("int").alias("place")
    )
