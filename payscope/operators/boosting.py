"""Boosted regression trees over labels, with many models trained at once on counts instead of rows.

A tree over categorical features only needs, for each combination of their
values, how many rows have it and their summed target.  Spark works out these
sums over all rows; their number depends on the vocabularies of the features
and not on the rows.  Every model is then trained in a task of its own on the
same sums, which stand for all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a combination are dealt into so many parts; a tree that learns from a sample draws parts.
PARTS = 20


class Setting(NamedTuple):
    trees: int
    depth: int
    rate: float
    subsample: float


def sums_by_features(df: DataFrame, features: Sequence[str], label: str, fold: str, row_id: str) -> DataFrame:
    """(features, ``fold``, ``part``, ``n``, ``total``, ``squares``): what training needs to know of all rows."""
    part = F.pmod(F.xxhash64(row_id), F.lit(PARTS)).cast("int").alias("part")
    y = F.col(label).cast("double")
    return df.groupBy(*features, F.col(fold).cast("int").alias("fold"), part).agg(
        F.count(y).alias("n"), F.sum(y).alias("total"), F.sum(y * y).alias("squares")
    )


def grow_tree(codes: np.ndarray, width: int, n: np.ndarray, rest: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree that splits on single values: the value of each inner node (-1: none), each leaf's mean, and the leaf of each row.

    ``codes`` holds a number under ``width`` for each feature of a row, none used
    by two features; ``width`` itself stands for no value.  Rows have the weight
    ``n`` and the summed target ``rest``.
    """
    leaf, splits = np.zeros(len(codes), np.int64), []
    for level in range(depth):
        nodes = 1 << level
        at = (leaf[:, None] * (width + 1) + codes).ravel()
        count, total = (np.bincount(at, np.repeat(x, codes.shape[1]), nodes * (width + 1)).reshape(nodes, -1)[:, :width] for x in (n, rest))
        all_count, all_total = (np.bincount(leaf, x, nodes)[:, None] for x in (n, rest))
        others = all_count - count
        fair = (count > 0) & (others > 0)
        gain = np.where(fair, total**2 / np.where(fair, count, 1) + (all_total - total) ** 2 / np.where(fair, others, 1), -1.0)
        best = gain.argmax(axis=1)
        useful = gain.max(axis=1) > (all_total**2 / np.maximum(all_count, 1))[:, 0] + 1e-9
        splits.append(np.where(useful, best, -1))
        leaf = leaf * 2 + (codes == splits[-1][leaf][:, None]).any(axis=1)
    count, total = (np.bincount(leaf, x, 1 << depth) for x in (n, rest))
    return np.concatenate(splits), total / np.maximum(count, 1), leaf


def boost(codes: np.ndarray, width: int, part: np.ndarray, n: np.ndarray, total: np.ndarray, setting: Setting, seed: int) -> tuple[np.ndarray, list]:
    """Predictions for all rows, and the trees, learnt from the rows with a weight ``n`` over 0."""
    r, trees = np.random.default_rng(seed), []
    predicted = np.full(len(codes), total.sum() / max(n.sum(), 1))
    for _ in range(setting.trees):
        drawn = np.isin(part, r.permutation(PARTS)[: round(PARTS * setting.subsample)])
        splits, means, leaf = grow_tree(codes, width, n * drawn, (total - n * predicted) * drawn, setting.depth)
        predicted += setting.rate * means[leaf]
        trees.append((splits, setting.rate * means))
    return predicted, trees


def _codes(rows: pa.Table, features: Sequence[str]) -> tuple[np.ndarray, list[tuple[str, str]]]:
    """Each row's values as numbers, and the (feature, value) that each number stands for."""
    names, columns = [], []
    for feature in features:
        encoded = rows.column(feature).combine_chunks().dictionary_encode()
        columns.append((encoded.indices.to_numpy(zero_copy_only=False).astype(float) + len(names), encoded.indices.is_null().to_numpy(zero_copy_only=False)))
        names += [(feature, value) for value in encoded.dictionary.to_pylist()]
    return np.stack([np.where(null, len(names), code) for code, null in columns], axis=1).astype(np.int64), names


def _for_each(sums: DataFrame, jobs: Sequence[tuple]) -> DataFrame:
    """The sums once for each job (``model``, ``held_out``, and the setting)."""
    job = [F.struct(*[F.lit(x).alias(name) for name, x in zip(("model", "held_out", *Setting._fields), job)]) for job in jobs]
    return sums.select(F.explode(F.array(*job)).alias("job"), "*").select("job.*", *sums.columns)


def _setting(rows: pa.Table) -> Setting:
    return Setting(*(rows.column(name)[0].as_py() for name in Setting._fields))


def cross_validate(sums: DataFrame, features: Sequence[str], settings: Sequence[Setting], folds: Sequence[int], seed: int = 42) -> DataFrame:
    """(``model``, ``held_out``, ``r2``): R squared on each fold after learning from the others, for each of ``settings`` by position."""

    def score(rows: pa.Table) -> pa.Table:
        codes, names = _codes(rows, features)
        part, fold, n, total, squares = (rows.column(x).to_numpy() for x in ("part", "fold", "n", "total", "squares"))
        model, held_out = rows.column("model")[0].as_py(), rows.column("held_out")[0].as_py()
        out = fold == held_out
        predicted, _ = boost(codes, len(names), part, n * ~out, total * ~out, _setting(rows), seed)
        error = (squares - 2 * predicted * total + n * predicted**2)[out].sum()
        spread = squares[out].sum() - total[out].sum() ** 2 / max(n[out].sum(), 1)
        return pa.table({"model": [model], "held_out": [held_out], "r2": [1 - error / spread if spread > 0 else None]}, schema=found)

    found = pa.schema([("model", pa.int32()), ("held_out", pa.int32()), ("r2", pa.float64())])
    jobs = [(i, fold, *setting) for i, setting in enumerate(settings) for fold in folds]
    return _for_each(sums, jobs).groupBy("model", "held_out").applyInArrow(score, "model int, held_out int, r2 double")


def fit(sums: DataFrame, features: Sequence[str], setting: Setting, seed: int = 42) -> DataFrame:
    """The nodes of a model learnt from all rows: (``tree``, ``node``, ``feature``, ``value``, ``adds``).

    Tree 0 is the mean alone.  A row starts at node 1 and goes from node i to
    2i + 1 if its ``feature`` has ``value``, else to 2i, down to a leaf, which
    adds ``adds`` to the prediction; without a feature it goes to 2i.
    """

    def grown(rows: pa.Table) -> pa.Table:
        codes, names = _codes(rows, features)
        n, total = rows.column("n").to_numpy(), rows.column("total").to_numpy()
        _, trees = boost(codes, len(names), rows.column("part").to_numpy(), n, total, _setting(rows), seed)
        nodes = [(0, 1, None, None, float(total.sum() / max(n.sum(), 1)))]
        for tree, (splits, adds) in enumerate(trees, 1):
            nodes += [(tree, i, *(names[s] if s >= 0 else (None, None)), None) for i, s in enumerate(splits.tolist(), 1)]
            nodes += [(tree, i, None, None, x) for i, x in enumerate(adds.tolist(), len(splits) + 1)]
        return pa.table(list(map(list, zip(*nodes))), schema=found)

    found = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("feature", pa.string()), ("value", pa.string()), ("adds", pa.float64())])
    return _for_each(sums, [(0, 0, *setting)]).groupBy("model").applyInArrow(grown, "tree int, node int, feature string, value string, adds double")
