"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents start in a shard drawn from their id.  In each round, every group of
linked documents looks at the shards its members are in, and members elsewhere
want to move to the commonest.  Between two shards, as many may go as come
back or as the target can take without linked documents outgrowing its quota.
A last exact step moves documents without links, as few as needed, until
counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import others
from payscope.operators.keys import dense_key
from payscope.sources.storage import materialize

ROUNDS = 3


def _unit(*values) -> Column:
    """A value in [0, 1) drawn from the hash of ``values``."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def _propagate(nodes: DataFrame, shards: int, turn: int) -> DataFrame:
    """One round: (``_shard``) of linked documents moves towards the group's commonest shard."""
    linked = nodes.filter("_lot is not null")
    votes = linked.groupBy("_link", "_lot", "_shard").agg(F.count("*").alias("n"))
    # Equal votes are settled alike for the whole group, else two documents would swap for ever.
    wanted = votes.groupBy("_link", "_lot").agg(F.max_by("_shard", F.struct("n", F.xxhash64("_link", "_shard"))).alias("to"))
    moves = votes.join(wanted, ["_link", "_lot"]).filter("_shard != to").groupBy("_shard", "to").agg(F.sum("n").alias("n"))
    held = {r["_shard"]: r[1:] for r in nodes.groupBy("_shard").agg(F.count("*"), F.count("_lot")).collect()}  # one row per shard
    quota = sum(rows for rows, _ in held.values()) / shards
    want = {(r["_shard"], r["to"]): r["n"] for r in moves.collect()}  # one row per pair of shards
    coming = {s: max(1, sum(n for (_, to), n in want.items() if to == s)) for s in range(shards)}
    room = {s: max(0.0, quota - held.get(s, (0, 0))[1]) / coming[s] for s in range(shards)}
    share = [min(1.0, want.get((b, a), 0) / want[a, b] + room[b]) if (a, b) in want else 0.0 for a in range(shards) for b in range(shards)]
    allowed = F.array(*[F.lit(x) for x in share])[F.col("_shard") * shards + F.col("to")]
    go = F.col("to").isNotNull() & (_unit("_link", "_lot", F.lit(turn)) < allowed)
    moved = nodes.join(wanted, ["_link", "_lot"], "left").withColumn("_shard", F.when(go, F.col("to")).otherwise(F.col("_shard")))
    return materialize(moved.select(nodes.columns), "shard_labels")


def _even_out(nodes: DataFrame, shards: int, order: list[str]) -> DataFrame:
    """Exact counts: what a shard has beyond its share fills the others, unlinked documents first."""
    placed = dense_key(nodes.withColumn("_single", F.col("_lot").isNull()), ["_single", "_link", *order], "slot", start=0, within=["_shard"])
    sizes = dict(nodes.groupBy("_shard").count().collect())  # one row per shard
    total = sum(sizes.values())
    share = [total // shards + (s < total % shards) for s in range(shards)]
    before, gaps, spare, filled = [], [], 0, 0
    for s in range(shards):
        before.append(spare)
        spare += max(0, sizes.get(s, 0) - share[s])
        if (lack := share[s] - sizes.get(s, 0)) > 0:
            gaps.append((filled, filled + lack, s, sizes.get(s, 0)))
            filled += lack
    over = F.col("slot") - F.array(*map(F.lit, share))[F.col("_shard")]
    nth = F.array(*map(F.lit, before))[F.col("_shard")] + over
    target = F.struct(F.col("_shard").alias("shard"), F.col("slot").alias("slot"))
    for start, end, shard, size in gaps:
        into = F.struct(F.lit(shard).alias("shard"), (nth - start + size).alias("slot"))
        target = F.when((over >= 0) & (nth >= start) & (nth < end), into).otherwise(target)
    return placed.withColumn("_target", target)


def balanced_shards(docs: DataFrame, link: Column, order: list[str], shards: int = 16, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows of equal ``link`` are neighbours; null links to nothing.  Row counts
    of the shards differ by one at most.  A group larger than a quarter of a
    shard is kept together in lots of that size.  ``order`` names columns that
    settle slots; rows equal in all of them are interchangeable.  Columns named
    ``shard`` or ``slot`` are replaced.
    """
    # The documents' own columns travel in a struct, so that none clashes with those used here.
    nodes, order = docs.select(F.struct(*docs.columns).alias("_row"), link.alias("_link")), [f"_row.{c}" for c in order]
    nodes = nodes.withColumn("_shard", F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int"))
    groups = nodes.groupBy("_link").agg(F.count("*").alias("_size")).filter("_size > 1 and _link is not null")
    rows = nodes.count()
    lots = F.ceil(F.col("_size") * (4.0 * shards / max(rows, 1)))
    nodes = nodes.join(groups, "_link", "left").withColumn("_lot", F.pmod(F.xxhash64(*order, F.lit("lot")), lots))
    nodes = materialize(nodes.drop("_size"), "shard_labels")
    for turn in range(rounds):
        nodes = _propagate(nodes, shards, turn)
    return _even_out(nodes, shards, order).select(*[f"_row.{c}" for c in others(docs, "shard", "slot")], F.col("_target.shard").alias("shard"), F.col("_target.slot").cast("long").alias("slot"))
