"""A toxicity score from logistic regression trained by follow-the-regularised-leader (FTRL-proximal).

Features are hashed words, pairs of neighbouring words and pairs with one word
between them.  Each feature has a learning rate of its own, and the L1 penalty
leaves most weights at exactly zero, so the model is a short list that reaches
every task as a broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.text import WordIds, each_text, known_id, mix, whole_text
from payscope.sources.storage import materialize

BITS = 20
#: Labelled documents to learn from, at most.
MAX_EXAMPLES = 20_000
EPOCHS = 6
#: Tasks that learn side by side, whatever the input.
TASKS = 4
#: Examples that a feature needs to count; how much more a toxic example weighs, as they are rare.
MIN_EXAMPLES, TOXIC_WEIGHT = 5, 3.0
ALPHA, BETA, L1, L2 = 3.0, 1.0, 8.0, 0.1
#: Lower-cases A-Z and turns ASCII punctuation and control characters into spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def features(text: str, ids: WordIds, bits: int = BITS) -> np.ndarray:
    """Hashed features of every word, with repeats."""
    words = ids.of(text.encode().translate(_LETTERS).split())
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    skips = mix(words[:-2] * np.uint64(5) + words[2:])
    return (np.concatenate([words, pairs, skips]) >> np.uint64(64 - bits)).astype(np.int64)


def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The model that FTRL-proximal's sums stand for: zero wherever ``z`` stays within the L1 penalty."""
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def _dense(at: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << BITS)
    out[at] = values
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a task's examples have each feature: one row per task."""
    total = np.zeros(1 << BITS, np.int32)
    for rows in batches:
        total += np.bincount(rows.column(0).flatten().to_numpy(), minlength=1 << BITS).astype(np.int32)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["n"])


def _learn(features: Broadcast, sums: Broadcast):
    """One pass over a task's examples from the sums ``z`` and ``n`` of the features; its one row says how far it moved them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, (z0, n0) = features.value, sums.value
        used, z, n = _dense(at, np.ones(len(at))) > 0, _dense(at, z0), _dense(at, n0)
        for rows in batches:
            for found, toxic in zip(rows.column(0), rows.column(1).to_pylist()):
                k = found.values.to_numpy()
                k = k[used[k]]
                w = weights(z[k], n[k])
                g = (1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - toxic) * (TOXIC_WEIGHT if toxic else 1.0)
                z[k] += g - (np.sqrt(n[k] + g * g) - np.sqrt(n[k])) / ALPHA * w
                n[k] += g * g
        moved = (z[at] - z0, n[at] - n0)
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(np.float32).tobytes()]) for x in moved], ["z", "n"])

    return run


def _of_tasks(found: DataFrame, kind: type) -> list[np.ndarray]:
    """Each column of ``found`` as a matrix: a row of numbers, ``2**BITS`` at most, from each of ``TASKS`` tasks."""
    return [np.array([np.frombuffer(x, kind) for x in column.to_pylist()]).reshape(len(column), -1) for column in found.toArrow().columns]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES, epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of the weights that aren't zero; the bias is feature 0.

    Learns from ``max_examples`` labelled documents at most, drawn by a hash of
    their id.  Examples are dealt over tasks that each make a pass from the
    shared sums; each feature then moves by the mean change of the tasks that
    met it.  Null labels are left out; without any label, every weight is zero.
    """
    chosen = labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull()).select(known_id(id_col).alias("id"), F.col(label).cast("double").alias("y"))
    chosen = chosen.groupBy("id").agg(F.max("y").alias("y")).orderBy(F.xxhash64("id"), "id").limit(max_examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for rows in batches:
            for start in range(0, rows.num_rows, 500):
                some = rows.slice(start, 500)
                found = [np.unique(np.r_[0, features(t, ids)]).astype(np.int32) for t in each_text(some.column(0))]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), some.column(1)], ["at", "y"])

    texts = docs.select(known_id(id_col).alias("id"), whole_text(text_col).alias("text")).join(F.broadcast(chosen), "id")
    examples = texts.repartition(TASKS, "id").select("text", "y").mapInArrow(extract, "at array<int>, y double")
    examples = materialize(examples, "toxicity_examples").coalesce(TASKS)
    (counts,) = _of_tasks(examples.mapInArrow(_count, "n binary"), np.int32)
    at = np.flatnonzero(counts.sum(axis=0) >= MIN_EXAMPLES).astype(np.int32)
    z, n = np.zeros(len(at)), np.zeros(len(at))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(at)  # 2**BITS numbers at most, like the sums
    for _ in range(epochs if len(at) else 0):
        sums = context.broadcast((z.astype(np.float32), n.astype(np.float32)))
        dz, dn = _of_tasks(examples.mapInArrow(_learn(shared, sums), "z binary, n binary"), np.float32)
        met = np.maximum((dn > 0).sum(axis=0), 1)
        z += dz.sum(axis=0) / met
        n += dn.sum(axis=0) / met
        sums.destroy()
    shared.destroy()
    w = weights(z, n)
    return at[w != 0], w[w != 0]


def scorer(spark: SparkSession, model: tuple[np.ndarray, np.ndarray]) -> Callable[[Column], Column]:
    """A function of a text column: the probability that the whole text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = _dense(*shared.value)
        used, ids = dense != 0, WordIds()
        for texts in batches:
            scores = []
            for text in each_text(texts):
                found = features(text, ids)
                total = dense[0] + dense[np.setdiff1d(found[used[found]], [0])].sum()
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            yield pa.array(scores, pa.float64())

    return probability


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``score``) per row: the probability that the whole text is toxic.

    A null text scores as an empty one.
    """
    return docs.select(F.col(id_col).cast("bigint").alias("id"), scorer(docs.sparkSession, model)(whole_text(text_col)).alias("score"))
