"""Edge cases of the operators on small rows built here, with hand-worked answers."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from payscope.functions import columns as C
from payscope.functions.distributions import betainc, f_sf, t_ppf, t_sf_two_sided
from payscope.operators import cleaning, outliers, quality, skills, statistics, windows
from payscope.operators.spellings import closest_spellings
from payscope.operators.warehouse import EMPLOYMENT_RULES, upsert_dimension


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_split_location(spark):
    df = spark.createDataFrame(
        [(1, "Austin, SB"), (2, "Haifa, Israel"), (3, "Seoul, KG, Korea, South"), (4, "Oslo"), (5, None), (6, " Lyon ,  Gaul ")],
        "id int, location string",
    )
    out = {r["id"]: (r["city"], r["region"], r["country"]) for r in cleaning.split_location(df).collect()}
    assert out[1] == ("Austin", "SB", "Meridia")
    assert out[2] == ("Haifa", None, "Israel")
    assert out[3] == ("Seoul", "KG", "Korea, South")
    assert out[4] == ("Oslo", None, None)
    assert out[5] == (None, None, None)
    assert out[6] == ("Lyon", None, "Gaul")


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("USD\tUS dollar", "Less than 1 year", "Employed, part-time;Employed, full-time", "x" * 20),
         ("EUR euro", "More than 50 years", "Student, full-time", "y" * 21),
         ("none", "7", None, None),
         (None, "x", "Independent contractor, freelancer, or self-employed", "Female")],
        "cur string, yrs string, emp string, g string",
    )
    out = df.select(
        C.currency_code("cur"), C.parse_years("yrs"), C.pick_by_priority("emp", EMPLOYMENT_RULES), C.null_if_longer("g", 20)
    ).collect()
    assert [r[0] for r in out] == ["USD", "EUR", None, None]
    assert [r[1] for r in out] == [0.5, 50.0, 7.0, None]
    assert [r[2] for r in out] == ["Full-time", None, None, "Freelance"]
    assert [r[3] for r in out] == ["x" * 20, None, None, "Female"]


def test_strip_and_split_items(spark):
    df = spark.createDataFrame([("\t a b \n",), (" a; b;;a;",), (None,), ("NA",)], "s string")
    out = df.select(C.strip_ws("s").alias("s"), C.split_items("s").alias("items")).collect()
    assert out[0]["s"] == "a b"
    assert out[1]["items"] == ["a", "b", "a"]
    assert out[2]["items"] is None
    assert out[3]["items"] == ["NA"]


def test_iqr_fences_and_flags(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "v double")
    b = outliers.iqr_bounds(df, "v").first()
    assert (b["lower"], b["upper"]) == (-1.0, 7.0)
    flags = [r["f"] for r in outliers.flag_outliers(df, "v", "f").orderBy(F.col("v").asc_nulls_last()).collect()]
    assert flags == [False, False, False, False, True, False]
    report = quality.fence_report(df, "t", "v").first()
    assert report["outliers"] == 1


def test_duplicate_report(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "x string, y int")
    r = quality.duplicate_report(df).first()
    assert (r["total"], r["duplicates"], r["dup_pct"]) == (4, 2, 50.0)


def test_country_benchmark_ranks_and_minimum(spark):
    data = [("A", 10)] * 30 + [("B", 10)] * 30 + [("C", 5)] * 30 + [("D", 99)] * 29
    df = spark.createDataFrame(data, "company_location string, salary_in_usd long")
    out = {r["company_location"]: r for r in windows.country_benchmarks(df, "company_location", "salary_in_usd").collect()}
    assert set(out) == {"A", "B", "C"}
    assert (out["A"]["salary_rank"], out["B"]["salary_rank"], out["C"]["salary_rank"]) == (1, 1, 3)
    assert out["C"]["pct_of_top_country"] == 50.0


def test_observed_against_calendar_growth(spark):
    df = spark.createDataFrame([("x", 2020, 100), ("x", 2022, 120)], "job_category string, work_year int, salary_in_usd long")
    yoy = {r["work_year"]: r["growth_pct"] for r in windows.yoy_median_growth(df, "job_category", "work_year", "salary_in_usd").collect()}
    cal = {r["work_year"]: r["median_growth"] for r in windows.calendar_yoy(df, "job_category", "work_year", "salary_in_usd").collect()}
    assert yoy == {2020: None, 2022: 20.0}
    assert cal == {2020: None, 2022: None}


def test_rolling_mean_weights_rows(spark):
    df = spark.createDataFrame([(2020, 10), (2021, 20), (2021, 20), (2021, 20)], "work_year int, salary_in_usd long")
    out = {r["work_year"]: r["rolling_mean"] for r in windows.rolling_mean(df, "work_year", "salary_in_usd").collect()}
    assert out[2021] == pytest.approx(17.5)


def test_benchmark_verdicts(spark):
    from payscope.plans.postings import benchmark_offers

    peers = [("few", "L", 1000.0 + i) for i in range(29)] + [("ok", "L", float(v)) for v in range(1, 31)]
    peers_df = spark.createDataFrame(peers, "job_category string, experience_level string, salary_in_usd double")
    p25 = 0.25 * 29 + 1  # linear interpolation over 1..30
    cands = spark.createDataFrame(
        [("none", "L", 5.0), ("few", "L", 5.0), ("ok", "L", p25)], "job_category string, experience_level string, offer double"
    )
    out = {r["job_category"]: r for r in benchmark_offers(peers_df, cands, ["job_category", "experience_level"], "salary_in_usd").collect()}
    assert (out["none"]["peer_n"], out["none"]["verdict"], out["none"]["peer_median"]) == (0, "too few peers", None)
    assert out["few"]["verdict"] == "too few peers"
    assert out["ok"]["verdict"] == "typical"


def test_skill_dimension_and_bridge(spark):
    # Made-up survey answers: a repeated item, an empty item, a trailing separator.
    df = spark.createDataFrame(
        [(1, " a; b;;a;", "a", None, None, None), (2, None, None, None, None, None)],
        "ResponseId long, LanguageHaveWorkedWith string, DatabaseHaveWorkedWith string, "
        "PlatformHaveWorkedWith string, WebframeHaveWorkedWith string, ToolsTechHaveWorkedWith string",
    )
    dim = skills.build_skill_dimension(df)
    assert sorted(rows(dim)) == [(1, "a", "Language"), (2, "b", "Language"), (3, "a", "Database")]
    bridge = skills.build_bridge(df, dim)
    assert bridge.count() == 3
    assert sorted(r["skill_key"] for r in bridge.collect()) == [1, 2, 3]


def test_association_measures(spark):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3)], "response_id long, skill_key long")
    rule = skills.association_rules(bridge, min_support=0).filter("skill_a = 1 AND skill_b = 2").first()
    assert rule["co_occurrence_count"] == 2
    assert rule["support"] == 0.5
    assert rule["confidence_a_to_b"] == pytest.approx(0.6667)
    assert rule["confidence_b_to_a"] == 1.0
    assert rule["lift"] == pytest.approx(1.333)


def test_population_moments(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    r = statistics.distribution_shape(df, "v").first()
    assert r["skew"] == pytest.approx(0.848321, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(-0.929231, abs=1e-6)
    assert r["shape"] == "right-skewed"


def test_upsert_is_idempotent(spark):
    existing = spark.createDataFrame([(5, "a", "X")], "skill_key long, skill_name string, skill_category string")
    incoming = spark.createDataFrame([(1, "a", "X"), (2, "b", "X"), (3, "a", "Y")], "skill_key long, skill_name string, skill_category string")
    new, merged = upsert_dimension(existing, incoming, ["skill_name", "skill_category"], "skill_key")
    assert sorted(rows(new)) == [(6, "b", "X"), (7, "a", "Y")]
    again, _ = upsert_dimension(merged, incoming, ["skill_name", "skill_category"], "skill_key")
    assert again.count() == 0


def test_distribution_functions():
    assert t_sf_two_sided(2.228138851986274, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_ppf(0.975, 10) == pytest.approx(2.228138851986274, rel=1e-9)
    assert f_sf(3.0983912121407783, 3, 20) == pytest.approx(0.05, abs=1e-9)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-12)
    assert t_sf_two_sided(0.0, 5) == pytest.approx(1.0)
    assert math.isnan(f_sf(float("nan"), 2, 3))


def test_read_csv_typed_binds_by_header_name(spark, tmp_path):
    # Made-up rows: quoted commas and line breaks, an empty field, a number that does not parse.
    folder = tmp_path / "typed"
    folder.mkdir()
    (folder / "part-0.csv").write_text(
        'flag,name,n,amount\ntrue,"a, ""b""\nc",7,1.5\nno,,x,\n,plain,12,-3\n'
    )
    from payscope.sources.storage import read_csv_typed

    out = read_csv_typed(spark, str(folder), {"n": "bigint", "amount": "double", "flag": "boolean"})
    assert out.columns == ["flag", "name", "n", "amount"]
    assert dict(out.dtypes) == {"flag": "boolean", "name": "string", "n": "bigint", "amount": "double"}
    got = sorted(rows(out), key=lambda r: str(r[1]))
    assert got == sorted(
        [(True, 'a, "b"\nc', 7, 1.5), (False, None, None, None), (None, "plain", 12, -3.0)], key=lambda r: str(r[1])
    )


def test_read_csv_typed_rejects_unknown_columns(spark, tmp_path):
    folder = tmp_path / "few"
    folder.mkdir()
    (folder / "part-0.csv").write_text("a\n1\n")
    from payscope.sources.storage import read_csv_typed

    with pytest.raises(ValueError):
        read_csv_typed(spark, str(folder), {"b": "int"})


def test_recommendation_candidates_stay_in_their_task(spark, capsys):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 3)], "response_id long, skill_key long")
    skills.recommend_skills(bridge, skills.association_rules(bridge, 1), 5, 1).explain()
    # Only the rows of the bridge are moved.
    assert capsys.readouterr().out.count("- Exchange ") == 1


def test_many_skill_rules_and_recommendations(spark):
    # 30 made-up people know three skills each of 60; everyone shares the first two.
    pairs = [(person, skill) for person in range(30) for skill in (0, 1, 2 + person, 2 + (person + 1) % 30)]
    bridge = spark.createDataFrame(pairs, "response_id long, skill_key long").repartition(5)
    rules = skills.association_rules(bridge, 1)
    found = {(r.skill_a, r.skill_b): r.co_occurrence_count for r in rules.collect()}
    expected = Counter(pair for person in range(30) for pair in combinations(sorted(s for p, s in pairs if p == person), 2))
    assert found == expected and len(found) > 40
    best = {}
    lift = {(a, b): r for rule in rules.collect() for r in [rule.lift] for a, b in ((rule.skill_a, rule.skill_b), (rule.skill_b, rule.skill_a))}
    for person in range(30):
        known = {s for p, s in pairs if p == person}
        scores = {b: max(lift.get((a, b), -1) for a in known) for b in range(32) if b not in known}
        best[person] = sorted(((-v, b) for b, v in scores.items() if v >= 0))[:5]
    out = {}
    for r in skills.recommend_skills(bridge, rules, 5, 1).orderBy("response_id", "rank").collect():
        out.setdefault(r.response_id, []).append((-r.lift, r.skill_key))
    assert out == best


def test_close_spellings_are_found_without_all_pairs(spark):
    r = random.Random(4)
    known = ["".join(r.choice("abé") for _ in range(r.randint(1, 14))) for _ in range(150)]
    asked = ["".join(r.choice("abéÉ") for _ in range(r.randint(1, 14))) for _ in range(150)]

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected = {}
    for value in asked:
        d, spelling = min((distance(value.lower(), k.lower()), k) for k in known)
        if 5 * d <= len(value):
            expected[value] = (d, spelling)
    table = lambda values, name: spark.createDataFrame([("s", v) for v in values], f"scope string, {name} string")
    found = closest_spellings(table(asked, "value"), table(known, "spelling")).collect()
    assert {x.value: (x.distance, x.spelling) for x in found} == expected and len(expected) > 20
