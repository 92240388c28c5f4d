"""Skills in combination: the stacks developers share, and what each skill adds to pay with all others held equal."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.functions.columns import parse_years
from payscope.operators.keys import materialize
from payscope.plans.inputs import survey_pay_subset
from payscope.plans.skills import SKILL_DIMENSION_CTE, skill_tables


def _bit_columns(known: list):
    """A step from baskets to blocks of them, each with one bit per basket for each ``known`` item."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            baskets = rows.column(0)
            items = pc.index_in(baskets.flatten(), value_set=pa.array(known, baskets.type.value_type))
            held = np.zeros((len(known), -(-len(baskets) // 64) * 64), dtype=bool)
            held[items.drop_null().to_numpy(), pc.list_parent_indices(baskets).filter(items.is_valid()).to_numpy()] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["held"])

    return pack


def _count_sets(sets: np.ndarray, known: int):
    """A step from blocks of baskets to how many of them hold each of ``sets``, rows of equally many item numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), dtype=np.int64)
        for rows in batches:
            for block in rows.column(0):
                held = np.frombuffer(block.as_buffer(), dtype=np.uint64).reshape(known, -1)
                for start in range(0, len(sets), 1024):
                    first, *others = sets[start : start + 1024].T
                    all_held = held[first]
                    for item in others:
                        all_held &= held[item]
                    total[start : start + 1024] += np.bitwise_count(all_held).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(total)], ["at", "n"])

    return count


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one item more than ``sets`` (sorted) whose every part of that size is among these."""
    known = set(sets)
    out = []
    for start, group in groupby(sets, key=lambda s: s[:-1]):
        for pair in combinations([s[-1] for s in group], 2):
            larger = (*start, *pair)
            if all(larger[:i] + larger[i + 1 :] in known for i in range(len(start))):
                out.append(larger)
    return out


def frequent_sets(baskets: DataFrame, percent: int, smallest: int) -> DataFrame:
    """Sets of at least ``smallest`` items that ``percent`` of all ``baskets`` (``items``) hold: ``items`` sorted, ``n``, ``support``, ``lift``, ``maximal``.

    ``lift`` compares a set's share of baskets with the product of its items'
    own; ``maximal`` marks sets that no larger one in the result contains.

    Sets are counted size by size, each only if all its parts are frequent.
    Baskets are kept as one bit for each frequent item, so counting a set takes
    one pass over a few bits per basket.  How many sets there are depends on the
    share asked for, not on the number of baskets.
    """
    spark = baskets.sparkSession
    baskets = materialize(baskets.select("items"), "baskets")
    total = baskets.count()
    counts = baskets.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    common = counts.filter(F.col("n") * 100 >= F.lit(percent) * F.lit(total)).orderBy("item").collect()
    known = [row["item"] for row in common]
    held = materialize(baskets.mapInArrow(_bit_columns(known), "held binary"), "basket_bits")
    frequent = [([row["item"]], row["n"]) for row in common]
    sets = _one_larger([(i,) for i in range(len(known))])
    while sets:
        partial = held.mapInArrow(_count_sets(np.array(sets), len(known)), "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
        enough = partial.filter(F.col("n") * 100 >= F.lit(percent) * F.lit(total)).orderBy("at").collect()
        frequent += [([known[i] for i in sets[row["at"]]], row["n"]) for row in enough]
        sets = _one_larger([sets[row["at"]] for row in enough])
    item = baskets.schema["items"].dataType.simpleString()
    found = materialize(spark.createDataFrame(frequent, f"items {item}, n long"), "frequent_sets")
    shares = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("n") / total).alias("share"))
    sets = found.filter(F.size("items") >= smallest)
    expected = sets.select("items", F.explode("items").alias("item")).join(shares, "item").groupBy("items").agg(F.product("share").alias("_expected"))
    # A set lies within a larger one exactly if it lies within one with a single item more.
    within = sets.select(F.explode(F.transform("items", lambda x: F.array_remove("items", x))).alias("items")).distinct()
    within = within.withColumn("_within", F.lit(True))
    out = sets.join(expected, "items").join(within, "items", "left").withColumn("support", F.col("n") / total)
    return out.select("items", "n", "support", (F.col("support") / F.col("_expected")).alias("lift"), F.col("_within").isNull().alias("maximal"))


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every set of three or more skills that at least five percent of developers have together."""
    dim, bridge = skill_tables(spark, data_dir)
    baskets = bridge.groupBy("response_id").agg(F.collect_set("skill_key").alias("items"))
    found = frequent_sets(baskets, 5, 3)
    names = found.select("items", F.posexplode("items").alias("at", "skill_key")).join(dim, "skill_key")
    names = names.groupBy("items").agg(F.array_sort(F.collect_list(F.struct("at", "skill_name"))).alias("names"))
    return found.join(names, "items").select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("skill_keys"),
        F.array_join("names.skill_name", ";").alias("skills"),
        F.size("items").alias("size"),
        "n",
        "support",
        "lift",
        "maximal",
    )


# The same search for sets of exactly three, which every larger set contains.
TRIPLES_SQL = SKILL_DIMENSION_CTE + """
, people AS (SELECT count(DISTINCT response_id) AS total FROM bridge),
common AS (SELECT skill_key, count(*) AS c FROM bridge GROUP BY 1 HAVING 20 * count(*) >= (SELECT total FROM people)),
b AS (SELECT * FROM bridge JOIN common USING (skill_key))
SELECT x.skill_key || ',' || y.skill_key || ',' || z.skill_key AS skill_keys, count(*) AS n,
  count(*) / any_value(total) / (any_value(x.c) / any_value(total) * any_value(y.c) / any_value(total) * any_value(z.c) / any_value(total)) AS lift
FROM b x JOIN b y ON y.response_id = x.response_id AND y.skill_key > x.skill_key
JOIN b z ON z.response_id = x.response_id AND z.skill_key > y.skill_key, people
GROUP BY x.skill_key, y.skill_key, z.skill_key HAVING 20 * count(*) >= any_value(total)
"""


def skill_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each skill adds to pay, in percent, among developers of equal experience, country and other skills.

    A ridge regression of ln(1 + pay) with a penalty of one, intercept left out,
    on years of coding, countries and skills.  It's solved from sums of products
    of the features, which Spark adds up over all respondents.
    """
    dim, bridge = skill_tables(spark, data_dir)
    people = survey_pay_subset(spark, data_dir).filter("ConvertedCompYearly >= 0").select(
        F.col("ResponseId").alias("response_id"), "Country", parse_years("YearsCodePro").alias("years"), F.log1p("ConvertedCompYearly").alias("label")
    )
    years = people.select(F.coalesce(F.avg("years"), F.lit(0.0))).scalar()
    skills = bridge.groupBy("response_id").agg(F.collect_set("skill_key").alias("skills"))
    rows = materialize(people.withColumn("years", F.coalesce("years", years)).join(skills, "response_id", "left"), "skill_pay_rows")
    held = rows.select(F.explode("skills").alias("skill_key")).groupBy("skill_key").agg(F.count(F.lit(1)).alias("n"))
    known = [r[0] for r in held.select("skill_key").orderBy("skill_key").collect()]  # the skill vocabulary
    countries = [r[0] for r in rows.select("Country").distinct().orderBy("Country").collect()]
    if not known:
        return spark.createDataFrame([], "skill_key bigint, skill_name string, skill_category string, n bigint, effect_pct double")

    def flags(values: list, has):
        return F.transform(F.lit(values), has)

    features = F.concat(
        F.array(F.col("years").cast("double")),
        flags(countries, lambda c: (c == F.col("Country")).cast("double")),
        flags(known, lambda s: F.coalesce(F.array_contains("skills", s), F.lit(False)).cast("double")),
    )
    table = materialize(rows.select("label", features.alias("features")), "skill_pay_features").select("label", array_to_vector("features").alias("features"))
    # Spark minimises half the mean squared error plus half the penalty, on labels divided by their deviation.
    n, deviation = rows.agg(F.count(F.lit(1)), F.stddev_pop("label")).first()
    model = LinearRegression(regParam=(deviation or 1.0) / n, standardization=False, tol=1e-10, maxIter=500).fit(table)
    added = [(key, float(x)) for key, x in zip(known, model.coefficients.toArray()[1 + len(countries) :])]
    effects = spark.createDataFrame(added, "skill_key bigint, added double")
    return dim.join(held, "skill_key").join(effects, "skill_key").select(
        "skill_key", "skill_name", "skill_category", "n", (F.lit(100) * F.expm1("added")).alias("effect_pct")
    )
