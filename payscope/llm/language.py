"""The language of a text, by error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier over
hashed byte trigrams tells the languages with a one from those with a zero.  The
predicted language is the one whose codeword loses least against all bits
together, where a bit that often errs on the examples weighs less; so a few
wrong bits don't change the answer.  Two codewords about equally near make the
text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.llm.text import batch, each_text, whole_text
from payscope.sources.storage import materialize

#: The answer for a text without any letter.
UNDETERMINED = "und"
BITS = 16
#: Labelled documents of a language to learn from, about and on average.
MAX_EXAMPLES = 5_000
#: Tasks that learn side by side, whatever the input.
TASKS = 4
#: Trigrams beyond these add nothing to how sure a bit can be.
SURE_AFTER = 50
#: A less likely answer is ambiguous.
CLEAR = 0.8
_SMOOTHING = 0.1
_PIECE = 1 << 20
#: Lower-cases A-Z and turns all other ASCII characters into spaces.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class Model:
    """``codes`` (language x bit, +1 or -1), ``weights`` (trigram x bit) and how far each bit is trusted."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language; any two rows differ in about half of all bits.

    Up to six languages get every possible split; more get the best of several
    random codes, ten bits for each doubling of their number.
    """
    if languages <= 6:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    r, best, distance = np.random.default_rng(0), None, -1
    for _ in range(50):
        code = r.choice([-1, 1], (languages, 10 * int(np.ceil(np.log2(languages)))))
        apart = code.shape[1] - code @ code.T + 4 * code.shape[1] * np.eye(languages, dtype=int)
        if apart.min() > distance:
            best, distance = code, apart.min()
    return best


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of a whole text, a piece at a time; its ends count as spaces."""
    data = b" " + text.encode().translate(_LETTERS) + b" "
    for start in range(0, max(len(data) - 2, 1), _PIECE):
        a = np.frombuffer(data[start : start + _PIECE + 2], np.uint8).astype(np.uint32)
        packed = (a[:-2] << np.uint32(16)) | (a[1:-1] << np.uint32(8)) | a[2:]
        yield (packed * np.uint32(2_654_435_761)) >> np.uint32(32 - BITS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language among a task's examples: one row per language."""
    totals: dict[str, np.ndarray] = {}
    for rows in batches:
        for text, language in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            total = totals.setdefault(language, np.zeros(1 << BITS))
            for found in trigrams(text):
                total += np.bincount(found, minlength=1 << BITS)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["language", "n"])


def evidence(text: str, weights: np.ndarray) -> np.ndarray:
    """How strongly a text speaks for a one (over 0) or a zero in each bit."""
    total, n = np.zeros(weights.shape[1]), 0
    for found in trigrams(text):
        total += weights[found].sum(axis=0)
        n += len(found)
    return total * (min(n, SURE_AFTER) / max(n, 1))


def train(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> Model:
    """Learn from the rows of ``docs`` that have a language; ``lang_col`` holds few distinct ones.

    Of each language, about ``max_examples`` rows at most are drawn by a hash of
    id and text.  Null and empty texts teach nothing.
    """
    spark = docs.sparkSession
    labelled = docs.filter(F.col(lang_col).isNotNull() & (whole_text(text_col) != "")).select(F.col(lang_col).alias("lang"), id_col, text_col)
    sizes = dict(labelled.groupBy("lang").count().collect())  # one row per language
    languages = sorted(sizes)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return Model(languages, codes, np.zeros((1 << BITS, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, max_examples / sizes[name]))])[F.col("lang")]
    drawn = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 30)) < share * (1 << 30)
    examples = materialize(labelled.filter(drawn).select(F.col(text_col).alias("text"), "lang"), "language_examples").repartition(TASKS)

    counts = np.full((len(languages), 1 << BITS), _SMOOTHING)
    for row in examples.mapInArrow(_count, "language string, n binary").toLocalIterator():  # one row per task and language
        counts[languages.index(row[0])] += np.frombuffer(row[1])
    rates = counts / counts.sum(axis=1, keepdims=True)
    ones, zeros = (codes > 0).T.astype(float), (codes < 0).T.astype(float)
    rate = [side @ rates / side.sum(axis=1, keepdims=True) for side in (ones, zeros)]
    weights = np.log(rate[0] / rate[1]).T.astype(np.float32)

    shared = spark.sparkContext.broadcast(weights)  # 2**BITS rows

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrong, n = np.zeros(codes.shape[1]), 0
        for rows in batches:
            for text, language in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                wrong += evidence(text, shared.value) * codes[languages.index(language)] <= 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array([wrong.tobytes()]), pa.array([n])], ["wrong", "n"])

    found = examples.mapInArrow(errors, "wrong binary, n long").collect()  # one row per task
    shared.destroy()
    wrong = sum(np.frombuffer(row[0]) for row in found) + 1
    error = np.minimum(wrong / (sum(row[1] for row in found) + 2), 0.49)
    trust = np.log((1 - error) / error)
    return Model(languages, codes, weights, trust / trust.mean())


def decode(found: np.ndarray, model: Model) -> tuple[str, float]:
    """The language whose codeword loses least against the ``evidence``, and its probability."""
    if not model.languages:
        return UNDETERMINED, 0.0
    loss = np.logaddexp(0, -model.codes * found) @ model.trust
    # Two codewords differ in about half of all bits; scale that to one.
    odds = np.exp((loss.min() - loss) * 2 / max(model.codes.shape[1], 1))
    return model.languages[int(loss.argmin())], float(1 / odds.sum())


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id``, ``lang``, ``score``, ``ambiguous``) per row, from its whole text.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text where ``model`` knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("id", pa.int64()), ("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for rows in batches:
            out = []
            for text in each_text(rows.column(1)):
                language, score = (UNDETERMINED, 0.0) if text is None else decode(evidence(text, known.weights), known)
                out.append((language, score, score < CLEAR))
            yield batch(schema, [rows.column(0), *(zip(*out) if out else [[]] * 3)])

    lettered = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), lettered.alias("text"))
    return rows.mapInArrow(run, "id long, lang string, score double, ambiguous boolean")
