"""Skill mining over semicolon multi-select answers.

The skill dimension and the respondent-skill bridge come from exploding the
five list columns; demand, baskets and association rules are aggregates over
the bridge.

Pair counts never expand a basket into its pairs as rows.  Each task counts the
pairs of a batch of baskets with NumPy and emits one row per pair it met; Spark
then sums those partial counts.  Recommendations join people to the best
partners of each skill they have, only as many as can matter to them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import median, round_half_up, split_items
from payscope.operators.keys import dense_key, materialize

# The five survey list columns and the skill category each one holds.
SKILL_COLUMNS = [
    ("LanguageHaveWorkedWith", "Language"),
    ("DatabaseHaveWorkedWith", "Database"),
    ("PlatformHaveWorkedWith", "Platform"),
    ("WebframeHaveWorkedWith", "Webframe"),
    ("ToolsTechHaveWorkedWith", "ToolsTech"),
]


def skill_items(survey: DataFrame, id_col: str = "ResponseId", columns=SKILL_COLUMNS) -> DataFrame:
    """One row per listed item: (id, category order, category, position, skill_name).

    Items are stripped, empty items and null lists dropped, repeats kept.
    """
    lists = F.array(
        *[
            F.struct(F.lit(i).alias("cat_idx"), F.lit(cat).alias("skill_category"), F.col(c).alias("answer"))
            for i, (c, cat) in enumerate(columns)
        ]
    )
    long = survey.select(
        F.col(id_col).alias("response_id"), F.inline(lists)
    )
    return long.select(
        "response_id",
        "cat_idx",
        "skill_category",
        F.posexplode(split_items("answer")).alias("pos", "skill_name"),
    )


# Positions in an array are below this bound, so (respondent id, position)
# packs exactly into one decimal: id * bound + position.
_POSITION_BOUND = 1 << 31


def build_skill_dimension(survey: DataFrame, columns=SKILL_COLUMNS) -> DataFrame:
    """One member per (skill_name, skill_category), keyed 1..n by category order,
    then by the first respondent (lowest id) and list position listing it.

    The first appearance is one ``min`` over (id, position) packed into an
    exact decimal, which hash aggregation handles with a partial aggregate
    before the shuffle (a ``min`` over a struct would force a sort).
    """
    items = skill_items(survey, columns=columns)
    first_seen = F.col("response_id").cast("decimal(38,0)") * F.lit(_POSITION_BOUND) + F.col("pos")
    first = items.groupBy("skill_name", "skill_category").agg(
        F.min("cat_idx").alias("_cat"), F.min(first_seen).alias("_first")
    )
    keyed = dense_key(first, [F.col("_cat"), F.col("_first")], "skill_key")
    return keyed.select("skill_key", "skill_name", "skill_category")


def build_bridge(survey: DataFrame, dim_skill: DataFrame, columns=SKILL_COLUMNS) -> DataFrame:
    """Distinct (response_id, skill_key) pairs, matched on name and category together.

    Respondent ids are unique in the survey, so de-duplicating the items of
    each answer inside its row gives distinct pairs without a shuffle.
    """
    lists = F.array(
        *[
            F.struct(F.lit(cat).alias("skill_category"), F.array_distinct(split_items(c)).alias("items"))
            for c, cat in columns
        ]
    )
    long = survey.select(
        F.col("ResponseId").alias("response_id"), F.inline(lists)
    )
    items = long.select("response_id", "skill_category", F.explode("items").alias("skill_name"))
    bridge = items.join(dim_skill, ["skill_name", "skill_category"])
    return bridge.select(
        F.monotonically_increasing_id().alias("bridge_id"), "response_id", "skill_key"
    )


def skill_demand(bridge: DataFrame, dim_skill: DataFrame) -> DataFrame:
    """Respondents per skill and their percent (2 dp) of respondents in the bridge.

    Bridge pairs are distinct, so a skill's respondents are its row count.
    """
    total = bridge.select(F.count_distinct("response_id").alias("n")).scalar()
    per = bridge.groupBy("skill_key").agg(F.count(F.lit(1)).alias("respondents"))
    out = per.join(dim_skill, "skill_key")
    return out.select(
        "skill_key",
        "skill_name",
        "skill_category",
        "respondents",
        round_half_up(F.lit(100.0) * F.col("respondents") / total, 2).alias("pct"),
    )


def top_skills_per_category(demand: DataFrame, k: int = 8) -> DataFrame:
    """The k skills with most respondents in each category, ties to the smaller name."""
    w = Window.partitionBy("skill_category").orderBy(F.col("respondents").desc(), F.col("skill_name").asc())
    ranked = demand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("skill_category", F.col("rank").cast("int"), "skill_name", "respondents")


def basket_sizes(bridge: DataFrame) -> DataFrame:
    """Respondents per basket size, and the median size over respondents on every row."""
    sizes = bridge.groupBy("response_id").agg(F.count(F.lit(1)).alias("basket_size"))
    med = sizes.select(median("basket_size").alias("m")).scalar()
    dist = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("respondents"))
    return dist.select(F.col("basket_size").cast("int"), "respondents", med.alias("median_size"))


def skill_vocabulary(dim_skill: DataFrame) -> DataFrame:
    """Members per category, and names found in more than one category."""
    cats = dim_skill.groupBy("skill_category").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("category").alias("kind"), F.col("skill_category").alias("name"), "n"
    )
    shared = (
        dim_skill.groupBy("skill_name")
        .agg(F.count_distinct("skill_category").alias("n"))
        .filter(F.col("n") >= 2)
        .select(F.lit("shared").alias("kind"), F.col("skill_name").alias("name"), "n")
    )
    return cats.unionByName(shared)


def list_item_pay(df: DataFrame, list_col: str, value: str, min_n: int, k: int) -> DataFrame:
    """Best-paid list items by median among items with at least ``min_n`` rows; rank 1..k."""
    items = df.select(F.explode(F.array_distinct(split_items(list_col))).alias("skill_name"), F.col(value))
    agg = items.groupBy("skill_name").agg(F.count(F.lit(1)).alias("n"), median(value).alias("median_pay"))
    agg = agg.filter(F.col("n") >= min_n)
    order = [F.col("median_pay").desc(), F.col("skill_name").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def breadth_bands(df: DataFrame, list_col: str, value: str) -> DataFrame:
    """Median pay by number of distinct non-empty items (a null list has 0)."""
    length = F.coalesce(F.size(F.array_distinct(split_items(list_col))), F.lit(0))
    band = (
        F.when(length <= 2, "0-2").when(length <= 4, "3-4").when(length <= 6, "5-6").when(length <= 8, "7-8").otherwise("9+")
    )
    return df.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n"), median(value).alias("median_pay"))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many baskets (sorted, without repeats) of each batch hold each pair of items."""
    for rows in batches:
        baskets = rows.column(0)
        items, places = np.unique(baskets.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
        sizes = baskets.value_lengths().to_numpy(zero_copy_only=False)
        starts = np.cumsum(sizes) - sizes
        found = []
        for size in np.unique(sizes[sizes > 1]):
            same = places[starts[sizes == size][:, None] + np.arange(size)]
            for i in range(size - 1):
                found.append(np.unique(same[:, i, None] * len(items) + same[:, i + 1 :], return_counts=True))
        if found:
            codes, where = np.unique(np.concatenate([x for x, _ in found]), return_inverse=True)
            counts = np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (items[codes // len(items)], items[codes % len(items)], counts)], ["skill_a", "skill_b", "c"])


def association_rules(bridge: DataFrame, min_support: int = 500) -> DataFrame:
    """Co-occurrence, support, both confidences and lift for every pair of frequent
    skills seen together (skill_a the lower key).  N counts all bridge respondents."""
    total = bridge.select(F.count_distinct("response_id").alias("n")).scalar()
    # Bridge pairs are distinct, so a skill's respondents are its row count.
    counts = bridge.groupBy("skill_key").agg(F.count(F.lit(1)).alias("n_s"))
    frequent = counts.filter(F.col("n_s") >= min_support)
    baskets = (
        bridge.join(frequent.select("skill_key"), "skill_key", "left_semi")
        .groupBy("response_id")
        .agg(F.sort_array(F.collect_set(F.col("skill_key").cast("bigint"))).alias("skills"))
    )
    partial = baskets.select("skills").mapInArrow(_count_pairs, "skill_a bigint, skill_b bigint, c bigint")
    pairs = partial.groupBy("skill_a", "skill_b").agg(F.sum("c").alias("c"))
    na = counts.select(F.col("skill_key").alias("skill_a"), F.col("n_s").alias("n_a"))
    nb = counts.select(F.col("skill_key").alias("skill_b"), F.col("n_s").alias("n_b"))
    rules = pairs.join(na, "skill_a").join(nb, "skill_b")
    c = F.col("c").cast("double")
    n = total.cast("double")
    return rules.select(
        "skill_a",
        "skill_b",
        F.col("c").cast("bigint").alias("co_occurrence_count"),
        round_half_up(c / n, 4).alias("support"),
        round_half_up(c / F.col("n_a"), 4).alias("confidence_a_to_b"),
        round_half_up(c / F.col("n_b"), 4).alias("confidence_b_to_a"),
        round_half_up(c * n / (F.col("n_a") * F.col("n_b")), 3).alias("lift"),
    )


def mirrored_rules(rules: DataFrame, min_count: int = 300) -> DataFrame:
    """Rules with enough co-occurrence, read both ways: (skill, partner, lift, co_occurrence_count)."""
    strong = rules.filter(F.col("co_occurrence_count") >= min_count)
    fwd = strong.select(F.col("skill_a").alias("skill"), F.col("skill_b").alias("partner"), "lift", "co_occurrence_count")
    back = strong.select(F.col("skill_b").alias("skill"), F.col("skill_a").alias("partner"), "lift", "co_occurrence_count")
    return fwd.unionByName(back)


def related_skills(rules: DataFrame, top_n: int = 5, min_count: int = 300) -> DataFrame:
    """The ``top_n`` highest-lift partners of each skill, ties to the smaller key."""
    both = mirrored_rules(rules, min_count)
    w = Window.partitionBy("skill").orderBy(F.col("lift").desc(), F.col("partner").asc())
    ranked = both.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select(
        F.col("skill").alias("skill_key"), F.col("rank").cast("int"), F.col("partner").alias("partner_key"), "lift"
    )


#: Rows of the bridge that one task turns into recommendations; each leads to dozens of candidates.
_LISTED_PER_TASK = 250_000


def recommend_skills(bridge: DataFrame, rules: DataFrame, top_n: int = 5, min_count: int = 300) -> DataFrame:
    """For every respondent: up to ``top_n`` skills they lack, scored by the best
    lift from any skill they have; ties to the smaller skill key.

    Of each skill's partners, someone with k skills needs only the best
    ``k + top_n``: they have at most k of those, so ``top_n`` are left that all
    go before the others.  Respondents are dealt to many small tasks, and their
    candidates are compared there, so candidates are neither moved nor spilled.
    """
    # Negative lifts, so that the best partner comes first and equal ones follow by key.
    partner = F.struct((-F.col("lift")).alias("cost"), "partner")
    partners = mirrored_rules(rules, min_count).groupBy("skill").agg(F.sort_array(F.collect_list(partner)).alias("partners"))
    partners = materialize(partners, "skill_partners")
    dealt = bridge.repartition(bridge.count() // _LISTED_PER_TASK + 1, "response_id")
    baskets = dealt.groupBy("response_id").agg(F.collect_set("skill_key").alias("skills"))
    asked = baskets.select("response_id", F.size("skills").alias("_known"), F.explode("skills").alias("skill")).join(partners, "skill")
    # A skill costs least for those who have it, which marks it as known.
    itself = F.array(F.struct(F.lit(float("-inf")).alias("cost"), F.col("skill").alias("partner")))
    cand = asked.select("response_id", F.inline(F.concat(itself, F.slice("partners", F.lit(1), F.col("_known") + top_n))))
    cand = cand.groupBy("response_id", "partner").agg(F.min("cost").alias("cost")).filter(F.col("cost") > float("-inf"))
    order = Window.partitionBy("response_id").orderBy("cost", "partner")
    ranked = cand.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
    return ranked.select("response_id", F.col("rank").cast("int"), F.col("partner").alias("skill_key"), (-F.col("cost")).alias("lift"))


def recommend_for_lists(lists: DataFrame, rules: DataFrame, dim_skill: DataFrame, top_n: int = 5, min_count: int = 300) -> DataFrame:
    """Up to ``top_n`` further skills for each list of skill names in ``lists`` (``list_id``, ``skills``).

    A name stands for every skill of exactly that name, in any category; an
    unknown one is ignored.  A recommended name counts once, with its largest
    lift and that rule's count (the larger one if lifts tie).
    """
    known = lists.select("list_id", F.explode("skills").alias("_name")).filter("_name is not null").distinct()
    names = dim_skill.select("skill_key", F.col("skill_name").alias("_name"))
    both = mirrored_rules(rules, min_count)
    cand = known.join(names, "_name").join(both, F.col("skill_key") == F.col("skill")).select("list_id", "partner", "lift", "co_occurrence_count")
    cand = cand.join(names, F.col("partner") == F.col("skill_key")).join(known, ["list_id", "_name"], "left_anti")
    best = cand.groupBy("list_id", "_name").agg(F.max(F.struct("lift", "co_occurrence_count")).alias("_best"))
    order = Window.partitionBy("list_id").orderBy(F.desc("_best.lift"), "_name")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_n)
    return ranked.select("list_id", F.col("rank").cast("int"), F.col("_name").alias("recommended_skill"), "_best.*")


#: Respondents whose skills one task counts by role; each has about twenty.
_PROFILED_PER_TASK = 50_000


def role_profile(bridge: DataFrame, dim_skill: DataFrame, roles: DataFrame, pay: DataFrame) -> DataFrame:
    """How much more often each role has each skill than everybody, and what those who have it earn.

    ``roles`` (``response_id``, ``dev_type``) and ``pay`` (``response_id``,
    ``pay``) hold one row per respondent at most.  Everybody means the
    respondents with both a role and a skill.

    The bridge is read and moved once, to many small tasks that each see all
    skills of their respondents.
    """
    dealt = bridge.select("response_id", "skill_key").repartition(roles.count() // _PROFILED_PER_TASK + 1, "response_id")
    baskets = dealt.groupBy("response_id").agg(F.collect_set("skill_key").alias("skills"))
    people = baskets.join(roles.filter("dev_type is not null"), "response_id").join(pay, "response_id", "left")
    # Everyone also counts once without a skill, which gives the size of each role.
    held = people.select("dev_type", "pay", F.explode(F.concat(F.array(F.lit(None)), "skills")).alias("skill_key"))
    found = held.groupBy("dev_type", "skill_key").agg(F.count(F.lit(1)).alias("n"), F.count("pay").alias("paid_n"), median("pay").alias("median_pay"))
    found = materialize(found, "role_skills")
    role_sizes = found.filter("skill_key is null").select("dev_type", F.col("n").alias("role_n"))
    total = role_sizes.select(F.sum("role_n")).scalar()
    per = found.filter("skill_key is not null")
    overall = per.groupBy("skill_key").agg((F.lit(100.0) * F.sum("n") / total).alias("pct_overall"))
    share = F.lit(100.0) * F.col("n") / F.col("role_n")
    return per.join(role_sizes, "dev_type").join(overall, "skill_key").join(dim_skill, "skill_key").select(
        "dev_type", "skill_key", "skill_name", "skill_category", "role_n", "n",
        share.alias("pct_in_role"), "pct_overall", (share / F.col("pct_overall")).alias("ratio"), "paid_n", "median_pay",
    )


def upsert_members(existing: DataFrame, incoming: DataFrame, ident: Sequence[str], key: str, order: str) -> DataFrame:
    """Existing rows unchanged with their keys, plus incoming members not present,
    keyed max(existing key) + 1, + 2, ... in ``order``; ``is_new`` marks them."""
    max_key = existing.select(F.coalesce(F.max(key), F.lit(0)).alias("m")).scalar()
    new = incoming.join(existing.select(*ident), list(ident), "left_anti")
    new = dense_key(new, [F.col(order)], "_rank")
    new = new.select((max_key + F.col("_rank")).cast("bigint").alias(key), *ident, F.lit(True).alias("is_new"))
    old = existing.select(F.col(key).cast("bigint"), *ident, F.lit(False).alias("is_new"))
    return old.unionByName(new)
