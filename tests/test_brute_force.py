"""Distributed operators checked against brute-force NumPy / pandas versions on built rows."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from payscope.operators import keys, ml, skills, statistics, text, windows


def _spread(spark, pdf, parts=5):
    return spark.createDataFrame(pdf).repartition(parts)


def _nulls(pdf):
    """Missing values as nulls (as Parquet stores them), not NaN."""
    return pdf.astype(object).where(pdf.notna(), None)


def test_dense_key_matches_sorting(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 500), "v": rng.permutation(500)})
    out = keys.dense_key(_spread(spark, pdf), ["g", "v"], "k").toPandas()
    expected = pdf.sort_values(["g", "v"]).reset_index(drop=True)
    expected["k"] = np.arange(1, len(pdf) + 1)
    merged = out.merge(expected, on=["g", "v"], suffixes=("", "_e"))
    assert len(merged) == 500 and (merged["k"] == merged["k_e"]).all()


def test_running_total_matches_cumsum(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"o": rng.permutation(300).astype(float), "w": rng.integers(1, 9, 300).astype(float)})
    out = keys.running_total(_spread(spark, pdf), "o", "w", "before").toPandas().sort_values("o")
    expected = pdf.sort_values("o")["w"].cumsum() - pdf.sort_values("o")["w"]
    assert np.allclose(out["before"].to_numpy(), expected.to_numpy())


def test_peer_rank_matches_window_ranks(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"id": range(400), "cat": rng.choice(["a", "b", "c"], 400, p=[0.7, 0.2, 0.1]), "pay": rng.integers(1, 40, 400)})
    out = windows.peer_rank(_spread(spark, pdf), "cat", "pay", ["id", "cat", "pay"]).toPandas().set_index("id").sort_index()
    g = pdf.groupby("cat")["pay"]
    rank_desc = g.rank(method="min", ascending=False).astype(int)
    n = g.transform("count")
    pct = (100.0 * (g.rank(method="min") - 1) / (n - 1)).where(n > 1, 0.0)
    mean = g.transform("mean")
    assert (out["salary_rank"].to_numpy() == rank_desc.to_numpy()).all()
    assert np.allclose(out["pct_rank"].to_numpy(), np.floor(pct.to_numpy() * 10 + 0.5) / 10)
    assert np.allclose(out["category_avg"].to_numpy(), np.floor(mean.to_numpy() + 0.5))


def test_anderson_darling_matches_direct_formula(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.lognormal(11, 0.4, 700), -2)  # rounding makes ties
    out = statistics.anderson_darling(_spread(spark, pd.DataFrame({"v": x})), "v").first()
    z = np.sort((x - x.mean()) / x.std(ddof=1))
    n = len(z)
    cdf = np.array([NormalDist().cdf(v) for v in z])
    i = np.arange(1, n + 1)
    a2 = -n - np.sum((2 * i - 1) * (np.log(cdf) + np.log(1 - cdf[::-1]))) / n
    assert out["statistic"] == pytest.approx(a2, rel=1e-5)
    assert out["critical_5pct"] == pytest.approx(round(0.752 / (1 + 0.75 / n + 2.25 / n / n), 3))


def test_kernel_density_matches_direct_sum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(50, 10, 800).round(1)
    out = statistics.kernel_density(_spread(spark, pd.DataFrame({"v": x})), "v", 20).toPandas().sort_values("point")
    lo, hi = np.quantile(x, [0.01, 0.99])
    c = np.clip(x, lo, hi)
    h = c.std(ddof=1) * len(c) ** -0.2
    grid = np.linspace(c.min(), c.max(), 20)
    dens = np.exp(-0.5 * ((grid[:, None] - c[None, :]) / h) ** 2).sum(axis=1) / (len(c) * h * math.sqrt(2 * math.pi))
    assert np.allclose(out["x"].to_numpy(), grid)
    assert np.allclose(out["density"].to_numpy(), dens, rtol=1e-9)


def test_welch_matches_formula(spark):
    rng = np.random.default_rng(6)
    a, b = rng.normal(10, 2, 40), rng.normal(11, 3, 25)
    pdf = pd.DataFrame({"g": ["a"] * 40 + ["b"] * 25, "v": np.concatenate([a, b])})
    r = statistics.welch_ttest(_spread(spark, pdf), "g", "a", "b", "v").first()
    va, vb = a.var(ddof=1) / 40, b.var(ddof=1) / 25
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / 39 + vb**2 / 24)
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(df)
    assert 0.0 <= r["p_value"] <= 1.0


def test_welch_largest_pair_picks_two_biggest_groups(spark):
    rng = np.random.default_rng(16)
    a, b, c = rng.normal(10, 2, 50), rng.normal(12, 4, 30), rng.normal(9, 1, 30)
    pdf = pd.DataFrame(
        {
            "g": ["big"] * 50 + ["tie_y"] * 30 + ["tie_x"] * 30 + [None, "big", "lone"],
            "v": np.concatenate([a, b, c, [5.0, np.nan, 7.0]]),
        }
    )
    r = statistics.welch_ttest_largest_pair(_spread(spark, _nulls(pdf)), "g", "v").first()
    # Equal counts go to the smaller name; a null group or null value is not counted.
    assert (r["group_a"], r["group_b"], r["n_a"], r["n_b"]) == ("big", "tie_x", 50, 30)
    va, vc = a.var(ddof=1) / 50, c.var(ddof=1) / 30
    assert r["t"] == pytest.approx((a.mean() - c.mean()) / math.sqrt(va + vc))
    assert r["df"] == pytest.approx((va + vc) ** 2 / (va**2 / 49 + vc**2 / 29))
    assert r["gap_pct"] == pytest.approx(100 * (a.mean() / c.mean() - 1))


def test_welch_largest_pair_needs_two_groups(spark):
    pdf = pd.DataFrame({"g": ["only"] * 5, "v": np.arange(5.0)})
    assert statistics.welch_ttest_largest_pair(_spread(spark, pdf), "g", "v").count() == 0


def test_anova_matches_direct_sums(spark):
    rng = np.random.default_rng(17)
    sizes = {"a": 40, "b": 35, "c": 31, "small": 10}
    pdf = pd.concat(
        [pd.DataFrame({"g": k, "v": rng.normal(10 + i, 2, n)}) for i, (k, n) in enumerate(sizes.items())],
        ignore_index=True,
    )
    r = statistics.one_way_anova(_spread(spark, pdf), "g", "v", 30).first()
    kept = pdf[pdf["g"] != "small"]
    gm = kept.groupby("g")["v"]
    ssb = (gm.count() * (gm.mean() - kept["v"].mean()) ** 2).sum()
    ssw = ((kept["v"] - gm.transform("mean")) ** 2).sum()
    f = (ssb / 2) / (ssw / (len(kept) - 3))
    all_mean = pdf["v"].mean()
    eta = (gm.count() * (gm.mean() - all_mean) ** 2).sum() / ((pdf["v"] - all_mean) ** 2).sum()
    assert r["groups"] == 3
    assert r["f_stat"] == pytest.approx(f)
    assert r["eta_squared"] == pytest.approx(eta)
    assert 0.0 <= r["p_value"] <= 1.0


def test_pearson_matches_numpy_on_complete_pairs(spark):
    rng = np.random.default_rng(18)
    x = rng.normal(0, 1, 200)
    y = 0.4 * x + rng.normal(0, 1, 200)
    x[:7] = np.nan
    y[190:] = np.nan
    r = statistics.pearson_test(_spread(spark, _nulls(pd.DataFrame({"x": x, "y": y}))), "x", "y").first()
    ok = ~(np.isnan(x) | np.isnan(y))
    assert r["n"] == ok.sum()
    assert r["r"] == pytest.approx(np.corrcoef(x[ok], y[ok])[0, 1])


def test_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(7)
    pairs = {(rid, int(s)) for rid in range(60) for s in rng.choice(8, rng.integers(1, 5), replace=False)}
    bridge = spark.createDataFrame(sorted(pairs), "response_id long, skill_key long")
    rules = skills.association_rules(bridge, min_support=0)
    got = skills.recommend_skills(bridge, rules, top_n=3, min_count=2).toPandas()
    lifts = {}
    for r in rules.collect():
        if r["co_occurrence_count"] >= 2:
            lifts[(r["skill_a"], r["skill_b"])] = r["lift"]
            lifts[(r["skill_b"], r["skill_a"])] = r["lift"]
    expected = []
    baskets = pd.DataFrame(sorted(pairs), columns=["r", "s"]).groupby("r")["s"].apply(set)
    for rid, known in baskets.items():
        score = {}
        for (a, b), v in lifts.items():
            if a in known and b not in known:
                score[b] = max(score.get(b, -1e9), v)
        best = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(rid, i + 1, k, v) for i, (k, v) in enumerate(best)]
    got_rows = sorted(tuple(x) for x in got[["response_id", "rank", "skill_key", "lift"]].itertuples(index=False))
    assert got_rows == sorted(expected)


def test_pair_counts_match_brute_force(spark):
    rng = np.random.default_rng(8)
    pairs = {(rid, int(s)) for rid in range(80) for s in rng.choice(10, rng.integers(1, 6), replace=False)}
    bridge = spark.createDataFrame(sorted(pairs), "response_id long, skill_key long")
    got = {(r["skill_a"], r["skill_b"]): r["co_occurrence_count"] for r in skills.association_rules(bridge, 0).collect()}
    baskets = pd.DataFrame(sorted(pairs), columns=["r", "s"]).groupby("r")["s"].apply(sorted)
    expected = {}
    for b in baskets:
        for i, a in enumerate(b):
            for c in b[i + 1 :]:
                expected[(a, c)] = expected.get((a, c), 0) + 1
    assert got == expected


def test_tfidf_matches_pandas(spark):
    # Made-up job titles.
    pdf = pd.DataFrame(
        {"cat": ["x", "x", "y", "y", "z"], "title": ["Data Engineer", "Senior Data Engineer", "Data Analyst of Sales", "ML Engineer", "Head of Data"]}
    )
    stops = ["of"]
    got = text.tfidf_top_terms(spark.createDataFrame(pdf), "cat", "title", 3, stop_words=stops).toPandas()
    counts = {}
    for cat, title in pdf.itertuples(index=False):
        toks = [t for t in title.lower().split() if len(t) >= 2 and t not in stops]
        for t in toks + [" ".join(p) for p in zip(toks, toks[1:])]:
            counts.setdefault(cat, {}).setdefault(t, 0)
            counts[cat][t] += 1
    n = len(counts)
    dfreq = {}
    for terms in counts.values():
        for t in terms:
            dfreq[t] = dfreq.get(t, 0) + 1
    expected = []
    for cat, terms in counts.items():
        w = {t: c * (math.log((1 + n) / (1 + dfreq[t])) + 1) for t, c in terms.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        top = sorted(w.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(cat, i + 1, t, v / norm) for i, (t, v) in enumerate(top)]
    got_rows = sorted((r.cat, r.rank, r.term, round(r.weight, 9)) for r in got.itertuples(index=False))
    assert got_rows == sorted((c, r, t, round(v, 9)) for c, r, t, v in expected)


def test_roc_area_matches_pair_count(spark):
    rng = np.random.default_rng(9)
    score = rng.random(300).round(2)
    pos = rng.random(300) < score
    pdf = pd.DataFrame({"s": score, "y": pos})
    pts = ml.roc_points(spark.createDataFrame(pdf), "s", F.col("y"), "lvl").toPandas()
    p, n = score[pos], score[~pos]
    auc = ((p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()) / (len(p) * len(n))
    assert pts["auc"].iloc[0] == pytest.approx(auc)
    ordered = pts.sort_values("threshold", ascending=False)
    assert ordered["fpr"].is_monotonic_increasing and ordered["tpr"].is_monotonic_increasing


def test_stratified_split_share(spark):
    pdf = pd.DataFrame({"id": range(6000), "g": ["a"] * 4000 + ["b"] * 1500 + ["c"] * 500})
    df = ml.stratified_split(_spread(spark, pdf), "id", "g", 0.2, 42)
    share = df.groupBy("g").agg(F.avg((F.col("split") == "test").cast("double")).alias("s")).toPandas().set_index("g")["s"]
    assert abs(share["a"] - 0.2) <= 0.01 and abs(share["b"] - 0.2) <= 0.01
    again = ml.stratified_split(_spread(spark, pdf, 3), "id", "g", 0.2, 42)
    assert df.exceptAll(again).count() == 0


def test_permutation_keeps_the_multiset(spark):
    pdf = pd.DataFrame({"id": range(200), "a": np.repeat(list("pqrs"), 50)})
    moved = ml.permuted_columns(_spread(spark, pdf), "id", ["a"], 3, 42).toPandas()
    for rep, grp in moved.groupby("rep"):
        assert sorted(grp["_new"]) == sorted(pdf["a"])
        assert sorted(grp["id"]) == list(range(200))
