"""Quality rules for documents, with an isolation forest over the rules' statistics.

Fixed rules reject documents that are very short or mostly repeat themselves.  Others are
judged by how unusual their statistics are together.  Each tree of the forest splits the
space of statistics at random until good documents stand alone; a document far from them
reaches an empty part after few splits.  Labelled documents say from which anomaly score on
a document is rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import free_name, utf8_values

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean, anomaly double, kept boolean"


def rule_statistics(text: bytes | None) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS`` for one UTF-8 text; a null text has no words and no lines."""
    text = text or b""
    words = text.split()
    if not words:
        return 0, 0, len(text) - len(text.translate(None, SYMBOLS)), 0, 0
    solid = text.translate(None, SPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = [*zip(words, words[1:], words[2:])]
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, end = Counter(windows), 0  # words before ``end`` are counted
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (len(words), len(solid.decode()), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def base_failed(statistics: np.ndarray) -> np.ndarray:
    """Under 50 words, or over half of the words in three-word windows that repeat."""
    return (statistics[:, 0] < 50) | (100 * statistics[:, 4] > 50 * statistics[:, 0])


def features(statistics: np.ndarray) -> np.ndarray:
    """Word length, and symbols, repeated lines and repeated words for each word: none grows with the text.
    Roots spread the small values, where most documents lie."""
    words = np.maximum(statistics[:, :1], 1)
    return (statistics[:, 1:] / words) ** [1, 0.25, 0.5, 0.5]


@dataclass
class IsolationForest:
    """Trees as arrays: ``feature`` (-1: a leaf), ``split``, index of the lower ``child``, ``depth`` of leaves."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    depth: np.ndarray
    usual: float

    @staticmethod
    def usual_depth(n: int) -> float:
        """Mean splits until a search among ``n`` random values ends."""
        return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    @classmethod
    def fit(cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 100, sample: int = 256,
            seed: int = 7) -> "IsolationForest":
        """Grows trees on good ``rows``.  Splits fall anywhere between ``low`` and ``high``, the ranges of
        good and bad rows, so a statistic that is constant in good rows can still set others apart."""
        random, grown = np.random.default_rng(seed), []
        sample = min(sample, len(rows))
        deepest = int(np.ceil(np.log2(max(sample, 2))))
        for _ in range(trees):
            nodes = [[-1, 0.0, 0, 0.0]]
            todo = [(0, rows[random.choice(len(rows), sample, replace=False)], low, high, 0)]
            while todo:
                node, own, low_, high_, depth = todo.pop()
                wide = np.flatnonzero(high_ > low_)
                if depth == deepest or len(own) < 2 or not len(wide):
                    nodes[node][3] = depth + cls.usual_depth(len(own))
                    continue
                k = random.choice(wide)
                split = random.uniform(low_[k], high_[k])
                nodes[node][:3] = k, split, len(nodes)
                below, at = own[:, k] <= split, np.arange(len(low_)) == k
                todo += [(len(nodes), own[below], low_, np.where(at, split, high_), depth + 1),
                         (len(nodes) + 1, own[~below], np.where(at, split, low_), high_, depth + 1)]
                nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
            grown.append(nodes)
        most = max(map(len, grown))
        table = np.array([nodes + [[-1, 0.0, 0, 0.0]] * (most - len(nodes)) for nodes in grown])
        return cls(table[..., 0].astype(int), table[..., 1], table[..., 2].astype(int), table[..., 3], max(cls.usual_depth(sample), 1.0))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 (usual) to 1 (stands alone after few splits)."""
        tree = np.arange(len(self.feature))[None, :]
        at = np.zeros((len(rows), tree.shape[1]), dtype=int)
        while (inner := self.feature[tree, at] >= 0).any():
            value = np.take_along_axis(rows, np.maximum(self.feature[tree, at], 0), axis=1)
            at = np.where(inner, self.child[tree, at] + (value > self.split[tree, at]), at)
        return 2.0 ** (-self.depth[tree, at].mean(1) / self.usual)


@dataclass
class QualityModel:
    """``forest`` is None without labelled documents; then only the fixed rules reject."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def judge(self, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(failed the fixed rules, anomaly score, kept) for rows of ``STATISTICS``."""
        failed = base_failed(statistics)
        scores = self.forest.scores(features(statistics)) if self.forest and len(statistics) else np.zeros(len(statistics))
        return failed, scores, ~failed & (scores <= self.threshold)


def calibrated(scores: np.ndarray, good: np.ndarray, most_good_lost: float) -> float:
    """The score above which documents are rejected: it loses at most the given share of good ones
    and, within that, rejects the most bad ones with good ones counted ten times."""
    best, threshold = 0.0, 1.0
    for t in np.unique(scores)[::-1]:
        lost, caught = (scores[good] > t).mean() if good.any() else 0.0, (scores[~good] > t).mean() if (~good).any() else 0.0
        if lost > most_good_lost:
            break
        if caught - 10 * lost > best:
            best, threshold = caught - 10 * lost, float(t)
    return threshold


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in STATISTICS))
    def statistics(texts: pa.Array) -> pa.Array:
        rows = np.array([rule_statistics(t) for t in utf8_values(texts)], dtype=np.int64).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], names=STATISTICS)

    return statistics.asNondeterministic()(text)


def fit_quality(documents: DataFrame, labels: DataFrame, most_labels: int = 10_000, most_good_lost: float = 0.002) -> QualityModel:
    """Fits the forest and its threshold on at most ``most_labels`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); nulls in either are left out.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # most_labels rows are broadcast
    rows = (texts.select("doc_id", "good", _statistics_column(F.col("text")).alias("s")).select("doc_id", "good", "s.*")
            .orderBy("doc_id", *STATISTICS).limit(most_labels).toPandas())
    statistics, good = rows[STATISTICS].to_numpy(), rows["good"].to_numpy() > 0
    judged = ~base_failed(statistics)
    values, good = features(statistics[judged]), good[judged]
    if not good.any():
        return QualityModel()
    forest = IsolationForest.fit(values[good], values.min(0), values.max(0))
    return QualityModel(forest, calibrated(forest.scores(values), good, most_good_lost))


def judge_documents(documents: DataFrame, model: QualityModel, name: str = "quality") -> DataFrame:
    """``documents`` with a struct column ``name``: the statistics, ``base_failed``, ``anomaly`` and ``kept``.

    A null or empty text has no words and fails the fixed rules.  Rows that repeat are judged
    alike, and nulls in other columns don't matter.  Raises an error if there already is a
    column ``name``.
    """
    if free_name(documents.columns, name) != name:
        raise ValueError(f"documents already has a column {name}")

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        rows = np.array([rule_statistics(t) for t in utf8_values(texts)], dtype=np.int64).reshape(-1, len(STATISTICS))
        columns = [*rows.T, *model.judge(rows)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=[*STATISTICS, "base_failed", "anomaly", "kept"])

    return documents.withColumn(name, judge.asNondeterministic()(F.col("text")))  # else a filter on it would run it twice
