"""Spelling variants: words one character apart, found through an index of variable-length grams.

A dictionary of frequent grams cuts every word from left to right: a gram grows
while it is frequent, so each carries about as much information as any other.
Where a gram ends depends only on what precedes it.  One inserted, deleted or
replaced character therefore affects exactly one gram of a word, and all others
must stand in any word near it: what precedes that gram, and what follows it.
The index lists each word under such surroundings, and a look-up compares only
what lies between them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import batch
from payscope.sources.storage import materialize

#: Letters of Latin-1; the range holds the two signs U+00D7 and U+00F7 too.
LETTERS = r"[A-Za-z\u00C0-\u00FF]+"
#: A gram is frequent if more than this share of all places in the vocabulary hold it; so at most 300 of a length are.
FREQUENT = 1 / 300
LONGEST = 3
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
#: Distinct words that a task counts before it hands them on.
_HELD = 200_000


def word_counts(docs: DataFrame, min_chars: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """(``word``, ``n``): runs of letters in whole texts, with A-Z lower-cased, and how often each occurs.

    Shorter and rarer words are left out; a null text has none.
    """
    pattern = re.compile(LETTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for rows in batches:
            for text in rows.column(0).to_pylist():
                held.update(pattern.findall(text.encode().lower().decode()))
                if len(held) > _HELD:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    def counted(held: Counter) -> pa.RecordBatch:
        words = [w for w in held if len(w) >= min_chars]
        return batch(_COUNTS, [words, [held[w] for w in words]])

    found = docs.filter(F.col(text_col).isNotNull()).select(text_col).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def frequent_grams(words: DataFrame) -> set[str]:
    """Grams shorter than ``LONGEST`` that hold more than ``FREQUENT`` of all places; at most ``1 / FREQUENT`` of each length."""
    places = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    at = F.sequence(F.lit(1), F.char_length("word"))
    grams = F.flatten(F.transform(at, lambda i: F.array(*[F.col("word").substr(i, F.lit(n)) for n in range(1, LONGEST)])))
    counts = words.filter("word != ''").select(F.explode(grams).alias("gram")).groupBy("gram").count()
    return {row[0] for row in counts.filter(F.col("count") > places * FREQUENT).collect()}


def cut(word: str, frequent: set[str]) -> list[int]:
    """Where the grams of a word begin, and its end."""
    ends = [0]
    while ends[-1] < len(word):
        start = ends[-1]
        end = start + 1
        while end < len(word) and end - start < LONGEST and word[start:end] in frequent:
            end += 1
        ends.append(end)
    return ends


def _surroundings(frequent: set[str], look_up: bool):
    """Rows (``around``, ``gram``, ``id``, ``last``) of each word: its own grams to look up, or all that can stand there to index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("around", pa.string()), ("gram", pa.string()), ("id", pa.int64()), ("last", pa.bool_())])
        for rows in batches:
            out = []
            for key, word in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                ends = cut(word, frequent)
                if look_up:
                    spans = zip(ends, ends[1:] or [0])
                else:
                    spans = ((a, b) for a in ends for b in range(a, min(len(word), a + LONGEST + 1) + 1))
                out += [(f"{word[:a]}|{word[b:]}", word[a:b], key, b == len(word)) for a, b in spans]
            yield batch(schema, zip(*out) if out else [[]] * 4)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(``id``, ``near``): each ordered pair of words (``id``, ``word``) one inserted, deleted or replaced character apart, once."""
    frequent = frequent_grams(words)
    schema = "around string, gram string, id long, last boolean"
    own, index = (words.select("id", "word").mapInArrow(_surroundings(frequent, look_up), schema) for look_up in (True, False))
    index = index.select("around", F.col("gram").alias("other"), F.col("id").alias("near"))
    # A pair may share several surroundings; it counts under the gram with the first difference, so the other word can't go on with that gram.
    onward = F.concat("other", F.substring_index("around", "|", -1))
    first = F.col("last") | ~onward.startswith(F.col("gram"))
    return own.join(index, "around").filter(first & (F.levenshtein("gram", "other") == 1)).select("id", "near")


def spelling_variants(counts: DataFrame, dominance: int = 10) -> DataFrame:
    """Each word of (``word``, ``n``) with its near words and the commoner one that it's likely a variant of.

    ``n_near`` counts the words exactly one inserted, deleted or replaced
    character away.  ``form`` is the commonest of them (ties: smallest in
    code-point order) if it occurs at least ``dominance`` (over 1) times as
    often, with its count ``form_n``; ``root`` is where following forms ends, the
    word itself if it has none.  Null words are left out and counts of a
    repeated word added up.
    """
    if dominance <= 1:
        raise ValueError("dominance must be over 1, or forms could go round in circles")
    counts = counts.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts, "word_counts")
    # Ids follow the order of the words, so that ties need no text.
    ordered = counts.repartitionByRange("word").sortWithinPartitions("word")
    words = materialize(ordered.withColumn("id", F.monotonically_increasing_id()), "vocabulary")

    sizes = words.select(F.col("id").alias("near"), F.col("n").alias("near_n"))
    best = F.max(F.struct("near_n", F.negative("near").alias("order")))
    found = near_words(words).join(sizes, "near").groupBy("id").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = F.col("best.near_n") >= dominance * F.col("n")
    found = words.join(found, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.negative("best.order")).alias("form_id"), F.when(dominant, F.col("best.near_n")).alias("form_n"),
    )
    found = materialize(found, "near_words")

    # Counts grow by the factor at each step, which bounds the steps; each pass doubles those taken.
    roots = found.filter("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), dominance)
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("_onward"))
        roots = materialize(roots.join(onward, "root_id", "left").select("id", F.coalesce("_onward", "root_id").alias("root_id")), "root_words")

    names = words.select("id", "word")
    with_form = found.join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
    named = roots.join(names.select(F.col("id").alias("root_id"), F.col("word").alias("root")), "root_id").select("id", "root")
    return with_form.join(named, "id", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
