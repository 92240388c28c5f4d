"""Reports on large tables move only what they need."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from payscope.operators import quality, skills


def test_rows_without_repeats_stay_where_they_are(spark):
    rows = spark.range(20_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        found = quality.duplicate_count(rows)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert tuple(found.first()) == (20_000, 0)
        assert tuple(quality.duplicate_count(rows.unionByName(rows.filter("id < 7"))).first()) == (20_007, 7)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_role_profile_reads_the_bridge_once(spark):
    listed = {1: [1, 2], 2: [1], 3: [2, 3], 4: [1], 5: [3]}
    role = {1: "a", 2: "a", 3: "b", 5: None, 6: "a"}  # 4 has no row, 6 no skill
    paid = {1: 10.0, 2: 30.0, 3: None}
    reads = spark.sparkContext.accumulator(0)

    def seen(row):
        reads.add(1)
        return row

    pairs = [(person, skill) for person, skills_ in listed.items() for skill in skills_]
    bridge = spark.createDataFrame(spark.sparkContext.parallelize(pairs, 3).map(seen), "response_id long, skill_key long")
    dim = spark.createDataFrame([(k, f"s{k}", "Language") for k in (1, 2, 3)], "skill_key long, skill_name string, skill_category string")
    roles = spark.createDataFrame(list(role.items()), "response_id long, dev_type string")
    pay = spark.createDataFrame(list(paid.items()), "response_id long, pay double")
    found = {(r.dev_type, r.skill_key): r for r in skills.role_profile(bridge, dim, roles, pay).collect()}
    assert reads.value == len(pairs)

    people = {p: r for p, r in role.items() if r and p in listed}
    assert set(found) == {(r, s) for p, r in people.items() for s in listed[p]}
    for (dev_type, skill), r in found.items():
        having = [p for p in people if people[p] == dev_type and skill in listed[p]]
        pays = [paid[p] for p in having if paid[p] is not None]
        assert (r.n, r.paid_n, r.median_pay) == (len(having), len(pays), median(pays) if pays else None)
        assert r.role_n == sum(x == dev_type for x in people.values())
        assert abs(r.pct_overall - 100 * sum(skill in listed[p] for p in people) / len(people)) < 1e-9
