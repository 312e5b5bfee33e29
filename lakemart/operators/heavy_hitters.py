"""Approximate top-k counts with a deterministic error bound.

Each input partition counts its items locally (pandas, Arrow batches) and
forwards only items whose local count exceeds ``floor(eps * n_p)``, where
``n_p`` is the partition's item count.  For a forwarded item the partition
sends ``count - threshold``; every partition also sends its threshold once.
The estimate of an item is the sum of what it received plus the sum of all
thresholds, so for every item with true count ``t``::

    t <= estimate <= t + eps * N

(each partition that dropped the item contributes its threshold instead of a
count that was at most that threshold).  Only heavy items cross the shuffle:
at most ``1 / eps`` per partition, whatever the vocabulary size.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_THRESHOLD_ITEM = None  # the per-partition threshold row carries a null item


def heavy_hitter_estimates(items: DataFrame, item_col: str, eps: float = 0.001) -> DataFrame:
    """``(item, estimate)`` for items that may be heavy, plus the error bound.

    Returns columns ``item_col``, ``estimate`` (bigint) and ``error_bound``
    (bigint, the same on every row: the sum of thresholds, at most eps * N).
    """
    def local_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        total = 0
        for pdf in batches:
            values = pdf[item_col].dropna()
            total += len(values)
            for item, c in values.value_counts().items():
                counts[item] = counts.get(item, 0) + int(c)
        threshold = int(eps * total)
        heavy = [(k, c - threshold) for k, c in counts.items() if c > threshold]
        out = pd.DataFrame(heavy, columns=[item_col, "excess"])
        yield pd.concat([out, pd.DataFrame([[_THRESHOLD_ITEM, threshold]],
                                           columns=[item_col, "excess"])], ignore_index=True)

    schema = f"{item_col} string, excess long"
    partial = items.select(F.col(item_col).cast("string").alias(item_col)).mapInPandas(local_counts, schema)
    # One aggregation: the null item collects the thresholds, so the Python
    # pass runs once and both branches read the same shuffle.
    merged = partial.groupBy(item_col).agg(F.sum("excess").alias("excess"))
    bound = merged.where(F.col(item_col).isNull()).select(F.col("excess").alias("error_bound"))
    heavy = merged.where(F.col(item_col).isNotNull())
    return _attach_bound(heavy, bound, item_col)


def _attach_bound(heavy: DataFrame, bound: DataFrame, item_col: str) -> DataFrame:
    """Add the one-row bound to every heavy item (broadcast equi-join on a constant key)."""
    keyed_heavy = heavy.withColumn("_hh", F.lit(1))
    keyed_bound = bound.withColumn("_hh", F.lit(1))
    joined = keyed_heavy.join(F.broadcast(keyed_bound), "_hh", "inner")
    return joined.select(item_col, (F.col("excess") + F.col("error_bound")).cast("bigint").alias("estimate"),
                         F.col("error_bound").cast("bigint").alias("error_bound"))


def approx_top_k(items: DataFrame, item_col: str, k: int = 100, eps: float = 0.001) -> DataFrame:
    """The ``k`` items with the largest estimates (ties by item), with estimate and bound."""
    est = heavy_hitter_estimates(items, item_col, eps)
    top = est.orderBy(F.desc("estimate"), F.asc(item_col)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("estimate"), F.asc(item_col))))
