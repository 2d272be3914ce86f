"""Quality rules: counts per text, fixed limits, and an isolation forest that
finds texts whose counts are out of the ordinary."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.storage import saved

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_WINDOW = 5

#: Rows that the forest's trees draw from, trees, and rows per tree.
SAMPLE_ROWS, TREES, TREE_ROWS = 8192, 100, 256
_DEPTH = 8
#: Share of labelled good documents that the threshold may cost.
GOOD_LOSS = 0.005

_COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint"


def counts_of(text: str) -> tuple[int, int, int, int, int, int]:
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACE)]
    joined = raw.translate(None, _SPACE)
    windows = list(zip(*(words[i:] for i in range(_WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        starts = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        covered = np.zeros(len(words), bool)
        for i in range(_WINDOW):
            covered[i:i + len(windows)] |= starts
        repeated = int(covered.sum())
    return (len(words), len(text) - len(raw) + len(joined), len(joined) - len(joined.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(joined) - len(joined.translate(None, _CAPITALS)))


def rule_counts(text: Column) -> Column:
    """A struct of counts over the whole text; all 0 for null and empty texts.
    Words are runs of anything but ASCII white space. n_repeat_words counts the
    words in 5-word windows that occur twice or more, the first included."""

    @F.pandas_udf(_COUNTS)
    def count(texts: pd.Series) -> pd.DataFrame:
        names = [c.split()[0] for c in _COUNTS.split(", ")]
        return pd.DataFrame([counts_of(t) for t in texts], columns=names, dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def fails_limits(counts: str) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    c = F.col(counts)
    return (c.n_words < 10) | (100 * c.n_repeat_words > 20 * c.n_words)


def _features(c: pd.DataFrame) -> np.ndarray:
    """Shares and means, so that length alone makes no text an outlier."""
    words, chars = np.maximum(c.n_words, 1), np.maximum(c.word_chars, 1)
    return np.column_stack([c.word_chars / words, c.n_symbols / chars, c.n_dup_lines / words, c.n_repeat_words / words, c.n_capitals / chars])


def _usual_depth(n: float) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n


@dataclass
class Forest:
    """Trees as arrays: node i's children are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray  # path length that ends in a leaf; nan for inner nodes
    threshold: float = np.inf

    @classmethod
    def grown(cls, rows: np.ndarray, seed: int = 3) -> Forest:
        draw, nodes = np.random.default_rng(seed), 2 ** (_DEPTH + 1) - 1
        forest = cls(np.zeros((TREES, nodes), np.int64), np.zeros((TREES, nodes)), np.zeros((TREES, nodes)))

        def grow(tree: int, node: int, level: int, rows: np.ndarray) -> None:
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1),) * 2
            differing = np.flatnonzero(high > low)
            if level == _DEPTH or not len(differing):
                forest.depth[tree, node] = level + _usual_depth(len(rows))
                return
            f = draw.choice(differing)
            cut = draw.uniform(low[f], high[f])
            forest.feature[tree, node], forest.cut[tree, node], forest.depth[tree, node] = f, cut, np.nan
            grow(tree, 2 * node + 1, level + 1, rows[rows[:, f] <= cut])
            grow(tree, 2 * node + 2, level + 1, rows[rows[:, f] > cut])

        for tree in range(TREES if len(rows) else 0):
            grow(tree, 0, 0, rows[draw.permutation(len(rows))[:TREE_ROWS]])
        return forest

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; texts that few random splits set apart score high."""
        total, all_rows = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(_DEPTH):
                inner = np.isnan(depth[node])
                node = np.where(inner, 2 * node + 1 + (rows[all_rows, feature[node]] > cut[node]), node)
            total += depth[node]
        return 2.0 ** (-total / TREES / _usual_depth(TREE_ROWS))


def anomaly(forest: Forest, counts: str) -> Column:
    @F.pandas_udf("double")
    def score(c: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.scores(_features(c)))

    return score(F.col(counts))


def fitted(counted: DataFrame, labels: DataFrame) -> Forest:
    """A forest over ``counted`` (doc_id, counts), grown on the SAMPLE_ROWS rows
    that come first in a fixed random order. The threshold is the least score
    that costs at most GOOD_LOSS of the good documents in ``labels`` (doc_id,
    quality 1 or 0) that pass the fixed limits; without any, nothing is
    rejected. All labelled rows count."""
    passing = counted.where(~fails_limits("counts"))
    order = F.xxhash64("doc_id", F.lit(11))
    # Twice as many rows as needed lie below this bound, so the driver gets no more, however large the table is.
    bound = min((1 << 63) - 1, -(1 << 63) + (1 << 64) * 2 * SAMPLE_ROWS // max(1, counted.count()))
    sample = counted.where(order <= bound).orderBy(order, "doc_id").limit(SAMPLE_ROWS).select("counts.*").toPandas()
    forest = Forest.grown(_features(sample))
    scored = passing.join(labels.where("quality = 1").select("doc_id"), "doc_id").select(F.floor(anomaly(forest, "counts") * 1000).alias("score"))
    good = scored.groupBy("score").count().orderBy("score").toPandas()  # 1,001 rows at most
    if len(good):
        above = good["count"].sum() - good["count"].cumsum()
        forest.threshold = (good.score[above <= GOOD_LOSS * good["count"].sum()].iloc[0] + 1) / 1000
    return forest


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept for every row of ``docs``."""
    counted = saved(docs.select("doc_id", rule_counts(F.col("text")).alias("counts")), "counts")
    forest = fitted(counted, labels)
    scored = counted.withColumn("anomaly", anomaly(forest, "counts")).withColumn("base_failed", fails_limits("counts"))
    return scored.select("doc_id", "counts.*", "anomaly", "base_failed", (~F.col("base_failed") & (F.col("anomaly") < forest.threshold)).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns. Texts stay in
    their tasks: the counts are taken anew rather than joined."""
    counted = saved(docs.select("doc_id", rule_counts(F.col("text")).alias("counts")), "counts")
    forest = fitted(counted, labels)
    rows = docs.select(F.struct("*").alias("row"), rule_counts(F.col("text")).alias("counts"))
    return rows.where(~fails_limits("counts") & (anomaly(forest, "counts") < forest.threshold)).select("row.*")
