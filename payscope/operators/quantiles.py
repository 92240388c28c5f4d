"""Exact quantiles of values that hardly repeat, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payscope.operators.keys import dense_key


def exact_quantiles(df: DataFrame, value: str | Column, quantiles: Mapping[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Quantiles of ``value`` (linear interpolation) per group of ``by``, one column for each name in ``quantiles``.

    Spark's ``percentile`` keeps each distinct value of a group in the memory of
    one task.  Here the rows are range-partitioned and numbered, and only those
    next to a quantile's place are read, so a group may hold any share of all
    rows.  Nulls don't count; ``by`` must have few distinct values.
    """
    by = list(by)
    rows = df.select(*by, (F.col(value) if isinstance(value, str) else value).cast("double").alias("_value")).filter("_value is not null")
    placed = dense_key(rows, ["_value"], "_at", start=0, within=by)
    last = placed.groupBy(*by).agg(F.max("_at").alias("_last"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), (F.col("_last") * F.lit(float(q))).alias("place")) for name, q in quantiles.items()]))
    places = last.select(*by, wanted.alias("_wanted")).select(*by, "_wanted.*").filter("place is not null")
    above = F.col("place") - F.floor("place")
    sides = F.array(F.struct(F.floor("place").alias("_at"), (1 - above).alias("_weight")), F.struct((F.floor("place") + 1).alias("_at"), above.alias("_weight")))
    groups = [F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]
    sides = places.select(*groups, "name", F.inline(sides)).filter("_weight > 0").withColumnRenamed("_at", "_place")
    same = F.col("_at") == F.col("_place")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by{i}"))
    found = placed.join(sides, same).select(*by, "name", (F.col("_value") * F.col("_weight")).alias("_share"))
    return found.groupBy(*by).agg(*[F.sum(F.when(F.col("name") == name, F.col("_share"))).alias(name) for name in quantiles])
