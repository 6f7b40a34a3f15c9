"""Reject documents whose rule statistics are anomalous, by isolation forests.

Each tree splits a small sample of documents at random values. A document that
few splits set apart from the rest is unusual. Each statistic has a forest of
its own, so that being odd in one is not outweighed by being ordinary in the
others. How unusual a document may be is read off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.rule_statistics import STATISTICS, rule_statistics
from claimlens.llm.tables import written

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
TREES = 100
TREE_SAMPLE = 256
#: At most this many labelled documents train the forest.
TRAINING_ROWS = 20_000
#: Losing one good document weighs as much as keeping this many bad ones.
GOOD_WEIGHT = 20
#: Where between good scores and worse ones a threshold lies, for forests of one and of two statistics.
#: An odd combination of two ordinary values scores far less than a value beyond all others.
LEAN = {1: 0.5, 2: 0.15}
#: Scores are compared with the threshold in steps of 1 / SCORE_STEPS.
SCORE_STEPS = 1000


def base_failed() -> Column:
    """Too short, or too much of the text inside repeated word runs."""
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def _shares() -> list[Column]:
    """What forests judge, as shares that compare documents of any length."""
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [
        share("n_symbols", "word_chars").alias("symbols"),
        share("n_marks", "n_words").alias("marks"),
        share("word_chars", "n_words").alias("word_length"),
        share("n_upper", "word_chars").alias("capitals"),
        share("n_lines", "n_words").alias("lines"),
        share("n_dup_lines", "n_lines").alias("repeated_lines"),
        share("n_repeat_words", "n_words").alias("repeated_words"),
    ]


@dataclass(frozen=True)
class Forest:
    """Trees as arrays of nodes: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # trees x nodes, -1 at leaves
    value: np.ndarray  # split value, or the expected path length at a leaf
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, sample: int = TREE_SAMPLE, seed: int = 7) -> Forest:
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        feature = np.full((trees, 2 ** (depth + 1) - 1), -1, dtype=np.int16)
        value = np.zeros(feature.shape)
        for tree in range(trees):
            open_nodes = [(0, 0, rows[random.choice(len(rows), sample, replace=False)])]
            while open_nodes:
                node, level, part = open_nodes.pop()
                low, high = (part.min(0), part.max(0)) if len(part) else (np.zeros(0), np.zeros(0))
                varied = np.flatnonzero(high > low)
                if level == depth or not len(varied):
                    value[tree, node] = level + _mean_path(len(part))
                    continue
                chosen = random.choice(varied)
                # Splits also fall outside the sample, or values far beyond it would look like its ends.
                reach = high[chosen] - low[chosen]
                cut = random.uniform(low[chosen] - reach, high[chosen] + reach)
                feature[tree, node], value[tree, node] = chosen, cut
                left = part[:, chosen] <= cut
                open_nodes += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(feature, value, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; the shorter a row's paths, the higher."""
        total = np.zeros(len(rows))
        for feature, value in zip(self.feature, self.value, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = 2 * at + 1 + (rows[inner, feature[at]] > value[at])
            total += value[node]
        return 2.0 ** (-total / len(self.feature) / max(_mean_path(self.sample), 1.0))


def _mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` rows."""
    if n <= 1:
        return 0.0
    return 2.0 * (np.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n if n > 2 else 1.0


def filter_by_statistics(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", good_col: str = "quality"
) -> DataFrame:
    """Judge every document by its rule statistics.

    The forests are fitted to at most ``TRAINING_ROWS`` labelled documents (the
    first by a hash of their id); the thresholds come from all labelled ones. A
    statistic that is the same in all of them decides nothing.
    Documents that fail the base rules take no part in either.

    Returns ``id_col``, the ``STATISTICS``, ``base_failed``, ``anomaly`` (how
    far the score of any forest is above its threshold at most, NULL if there
    are no forests) and ``kept``: false if the base rules fail or ``anomaly`` is
    above 0. NULL and empty texts fail
    the base rules. Without labelled documents only the base rules decide.
    Labels that repeat an id must agree, or the lower one counts. Other
    columns are ignored.
    """
    stats = written(rule_statistics(docs, id_col, text_col), "rule-statistics").withColumn("base_failed", base_failed())
    marks = labels.where(F.col(good_col).isNotNull()).groupBy(id_col).agg(F.min(good_col).cast("int").alias("good"))
    known = stats.where("not base_failed").join(marks, id_col).select(id_col, "good", F.array(*_shares()).alias("shares"))
    # Only about as many rows as are wanted leave their tasks, however many tasks there are.
    share = min(1.0, 1.1 * TRAINING_ROWS / max(known.count(), 1))
    drawn = known.withColumn("draw", F.xxhash64(id_col)).where(F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = drawn.orderBy("draw", id_col).limit(TRAINING_ROWS).select("shares").toPandas()
    if sample.empty:
        return stats.select(id_col, *STATISTICS, "base_failed", F.lit(None).cast("double").alias("anomaly"), (~F.col("base_failed")).alias("kept"))
    rows = np.array(sample["shares"].tolist())
    # A forest for each statistic, and for each two of them: a document may be odd only in how they go together.
    looked_at = [[i] for i in range(rows.shape[1])] + [list(pair) for pair in combinations(range(rows.shape[1]), 2)]
    forests = [Forest.fit(rows[:, columns], TREES // len(columns)) for columns in looked_at]

    @F.pandas_udf("array<double>")
    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for shares in parts:
            rows = np.array(shares.tolist()).reshape(len(shares), -1)
            yield pd.Series(list(np.stack([forest.score(rows[:, columns]) for columns, forest in zip(looked_at, forests)], 1)))

    marked = written(known.select("good", scores("shares").alias("scores")), "labelled-scores")
    thresholds: list[float] = []
    for i in range(len(forests)):
        score = F.col("scores")[i]
        counts = marked.groupBy(F.ceil(score * SCORE_STEPS).alias("step")).agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        thresholds.append(_threshold(counts.toPandas(), LEAN[len(looked_at[i])]) / SCORE_STEPS)
        # Bad documents that one statistic rejects must not make the next ones stricter.
        marked = marked.where((F.col("good") == 1) | (score <= thresholds[-1]))
    above = F.zip_with("scores", F.array(*map(F.lit, thresholds)), lambda score, threshold: score - threshold)
    return (
        stats.withColumn("scores", scores(F.array(*_shares())))
        .withColumn("anomaly", F.array_max(above))
        .select(id_col, *STATISTICS, "base_failed", "anomaly", (~F.col("base_failed") & (F.col("anomaly") <= 0)).alias("kept"))
    )


def _threshold(counts: pd.DataFrame, lean: float) -> float:
    """The cut with the least cost; between equally good cuts, ``lean`` of the way through the widest gap."""
    table = counts.set_index("step").astype(float).reindex(range(SCORE_STEPS + 1), fill_value=0.0)
    lost_good = table["good"].sum() - table["good"].cumsum()
    cost = (GOOD_WEIGHT * lost_good + table["bad"].cumsum()).to_numpy()
    best = np.flatnonzero(cost == cost.min())
    runs = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
    gap = max(runs, key=len)
    return float(gap[0] + lean * (gap[-1] - gap[0]))
