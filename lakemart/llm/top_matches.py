"""The best matches of each query, kept small in every task and ranked at the end."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class TopMatches:
    """The ``k`` best matches of each of ``size`` queries among those added so far.

    ``floor`` holds the score below which a query needs no more matches.  Equal
    scores go to the smaller id.
    """

    PENDING = 1 << 16  # matches held back before the worse ones are let go

    def __init__(self, size: int, k: int):
        self.k = k
        self.floor = np.full(size, np.iinfo(np.int64).min)
        self.kept = [np.zeros(0, np.int64)] * 3
        self.added: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.pending = 0

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.added.append((queries, ids, scores))
        self.pending += len(queries)
        if self.pending > self.PENDING:
            self.settle()

    def settle(self) -> None:
        """Let go of all but the best and raise the floors."""
        queries, ids, scores = (np.concatenate(c) for c in zip(self.kept, *self.added))
        order = np.lexsort((ids, -scores, queries))
        place = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        best = order[place < self.k]
        self.kept, self.added, self.pending = [queries[best], ids[best], scores[best]], [], 0
        last = order[place == self.k - 1]
        self.floor[queries[last]] = scores[last]

    def frame(self) -> pd.DataFrame:
        self.settle()
        return pd.DataFrame(dict(zip(("query", "id", "score"), self.kept)))


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """``matches`` of all tasks with their ``rank`` for their query, the first ``k`` of each."""
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
