"""The closest known spelling of each unknown value, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_spellings(values: DataFrame, known: DataFrame, tolerance: int = 5) -> DataFrame:
    """The best match of each row of ``values`` (``scope``, ``value``) among ``known`` (``scope``, ``spelling``) of its scope.

    The distance is the fewest characters to insert, delete or replace, in
    lower case; ties go to the smaller spelling.  At most one character in
    ``tolerance`` may differ; a value without such a match has no row.

    A value within distance d of a spelling, cut into d + 1 pieces, leaves one
    of them whole.  So it meets only the spellings that hold one of its pieces,
    and the distance is worked out for those alone.
    """
    length = F.char_length("_lower")
    pieces = F.floor(F.char_length("value") / tolerance).cast("int") + 1
    cut = F.transform(
        F.sequence(F.lit(0), pieces - 1),
        lambda i: F.col("_lower").substr(F.floor(i * length / pieces).cast("int") + 1, F.floor((i + 1) * length / pieces).cast("int") - F.floor(i * length / pieces).cast("int")),
    )
    asked = values.select("scope", "value").distinct().withColumn("_lower", F.lower("value"))
    asked = asked.select("scope", "value", "_lower", F.explode(F.array_distinct(cut)).alias("_piece"))
    # A piece has fewer characters than ``tolerance`` has room for, give or take one; shorter values are whole pieces.
    offered = known.select("scope", "spelling").distinct().withColumn("_known", F.lower("spelling"))
    sizes = F.sequence(F.lit(0), F.lit(tolerance))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.char_length("_known") + 1), lambda at: F.transform(sizes, lambda size: F.col("_known").substr(at, size))))
    offered = offered.select("scope", "spelling", "_known", F.explode(F.array_distinct(grams)).alias("_piece"))
    distance = F.levenshtein("_lower", "_known")
    met = asked.join(offered, ["scope", "_piece"]).withColumn("distance", distance)
    near = met.filter(F.col("distance") * tolerance <= F.char_length("value"))
    return near.groupBy("scope", "value").agg(F.min(F.struct("distance", "spelling")).alias("_best")).select("scope", "value", "_best.*")
