"""Text and key-set operators: keyword trends, TF-IDF top terms, key set comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.functions.columns import round_half_up


def keyword_trend(df: DataFrame, text: str, time: str, keywords: Sequence[str]) -> DataFrame:
    """Percent (1 dp) of rows per period whose lower-cased text contains each keyword.

    One aggregate computes every keyword's count; null text counts in the
    base and never matches.
    """
    lowered = F.lower(F.col(text))
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.coalesce(lowered.contains(k), F.lit(False))).alias(f"_k{i}") for i, k in enumerate(keywords)
    ]
    wide = df.groupBy(time).agg(*aggs)
    entries = [
        F.struct(F.lit(k).alias("keyword"), round_half_up(F.lit(100.0) * F.col(f"_k{i}") / F.col("_n"), 1).alias("pct"))
        for i, k in enumerate(keywords)
    ]
    return wide.select(time, F.inline(F.array(*entries)))


def english_stop_words(spark) -> list[str]:
    """Spark's built-in English stop word list."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def tfidf_top_terms(df: DataFrame, by: str, text: str, k: int = 5, stop_words: Sequence[str] | None = None) -> DataFrame:
    """Top ``k`` TF-IDF terms per group, each group's texts forming one document.

    Tokens are lower-cased runs of two or more word characters with stop
    words removed; terms are unigrams and bigrams of adjacent kept tokens in
    one text.  Weight = count x (ln((1 + N)/(1 + df)) + 1), L2-normalised per
    document; ties go to the smaller term.
    """
    spark = df.sparkSession
    stops = list(stop_words) if stop_words is not None else english_stop_words(spark)
    stop_arr = F.array(*[F.lit(w) for w in stops])
    tokens = F.filter(
        F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"(?U)\w{2,}"), 0),
        lambda t: ~F.array_contains(stop_arr, t),
    )
    docs = df.filter(F.col(text).isNotNull()).select(F.col(by).alias("doc"), tokens.alias("tok"))
    bigrams = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("tok") - 1, F.lit(1))),
        lambda i: F.concat_ws(" ", F.get(F.col("tok"), i - 1), F.get(F.col("tok"), i)),
    )
    terms = F.concat(F.col("tok"), F.when(F.size("tok") >= 2, bigrams).otherwise(F.array().cast("array<string>")))
    tf = docs.select("doc", F.explode(terms).alias("term")).groupBy("doc", "term").agg(F.count(F.lit(1)).alias("tf"))
    n_docs = df.select(F.count_distinct(F.col(by)).alias("n")).scalar()
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("dfreq"))
    weighted = tf.join(dfreq, "term").withColumn(
        "w", F.col("tf") * (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("dfreq"))) + F.lit(1.0))
    )
    norm = Window.partitionBy("doc")
    scored = weighted.withColumn("weight", F.col("w") / F.sqrt(F.sum(F.col("w") * F.col("w")).over(norm)))
    w = Window.partitionBy("doc").orderBy(F.col("weight").desc(), F.col("term").asc())
    top = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select(F.col("doc").alias(by), F.col("rank").cast("int"), "term", "weight")


def set_compare(a: DataFrame, b: DataFrame) -> DataFrame:
    """Counts of keys in both, only in a, only in b, and whether the sets are equal.

    ``a`` and ``b`` hold one distinct key column named ``id``.
    """
    tagged = a.select("id", F.lit(1).alias("in_a"), F.lit(0).alias("in_b")).unionByName(
        b.select("id", F.lit(0).alias("in_a"), F.lit(1).alias("in_b"))
    )
    per = tagged.groupBy("id").agg(F.max("in_a").alias("a"), F.max("in_b").alias("b"))
    out = per.agg(
        F.count_if((F.col("a") == 1) & (F.col("b") == 1)).alias("in_both"),
        F.count_if((F.col("a") == 1) & (F.col("b") == 0)).alias("only_a"),
        F.count_if((F.col("a") == 0) & (F.col("b") == 1)).alias("only_b"),
    )
    return out.withColumn("same", (F.col("only_a") == 0) & (F.col("only_b") == 0))
