"""Exact search for the vectors with the largest inner product.

Means and deviations of segments bound how near two vectors can be: their
distance is at least that of the means and deviations, so their product is at
most ``length * (mean * mean + deviation * deviation)``, summed over segments.
Few long segments rule out candidates cheaply, shorter ones rule out more, and
what is left is compared in full.  Nothing is approximated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.top_matches import TopMatches, ranked

SEGMENTS = (1, 4, 16)  # from coarse to fine
QUERIES_AT_ONCE = 1 << 13  # that a task compares with its candidates
CANDIDATES_AT_ONCE = 1 << 9


def _whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and components, scaled and rounded down, of the usable vectors, in one matrix for each length."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = pa.array(np.flatnonzero(lengths == length))
        values = pc.list_flatten(vectors.take(rows)).to_numpy(zero_copy_only=False)  # nulls become NaN
        whole = np.floor(values.astype(np.float64).reshape(-1, length) * scale)
        usable = np.isfinite(whole).all(axis=1)
        yield ids.take(rows).to_numpy(zero_copy_only=False)[usable], whole[usable]


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of segments; the product of two such rows bounds that of the vectors."""
    parts = np.array_split(vectors, segments, axis=1)
    weights = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([f(p, axis=1) * w for f in (np.mean, np.std) for p, w in zip(parts, weights)], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    largest = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if largest < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    if largest < 2 ** 63:
        return a.astype(np.int64) @ b.astype(np.int64).T
    raise OverflowError("Inner products of these vectors exceed 64-bit integers")


class _Queries:
    """Queries of one length with their statistics and their best matches so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.best = ids, vectors, TopMatches(len(ids), k)
        self.levels = [(n, _statistics(vectors, n)) for n in SEGMENTS if n < vectors.shape[1]]

    def compare(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in the candidates that may be among the best of some query."""
        rows, columns = np.arange(len(self.ids)), np.arange(len(ids))
        for segments, own in self.levels:
            other = _statistics(vectors[columns], segments)
            room = 1e-12 * np.abs(own[rows]).max(initial=0) * np.abs(other).max(initial=0) * own.shape[1]  # for rounding
            hope = own[rows] @ other.T + room >= self.best.floor[rows, None]
            rows, columns = rows[hope.any(axis=1)], columns[hope.any(axis=0)]
        scores = _products(self.vectors[rows], vectors[columns])
        good = (scores >= self.best.floor[rows, None]) & (self.ids[rows, None] != ids[columns])
        row, column = np.nonzero(good)
        self.best.add(rows[row], ids[columns[column]], scores[row, column])
        self.best.settle()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query, rank, id, score)``: for each query the ``k`` vectors with the largest inner product.

    Both tables have an id and a vector.  Components are multiplied by ``scale``
    and rounded down, so scores are whole numbers; ties go to the smaller id.  A
    vector isn't compared with its own id or with vectors of another length.
    Rows without an id, null or empty vectors and vectors with a null or
    non-finite component take no part.  Of queries that repeat an id the
    smallest vector counts; candidates that repeat one take a rank each.

    Queries are taken in blocks of bounded size, whose results are checkpointed.
    """
    spark = vectors.sparkSession
    candidates, wanted = (t.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
                          for t in (vectors, queries))
    wanted = wanted.groupBy("id").agg(F.min("vector").alias("vector"))
    found = spark.createDataFrame([], "query long, rank int, id long, score long")
    blocks = wanted.count() // QUERIES_AT_ONCE + 1
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        found = found.union(_search_block(candidates, part, k, scale))
    return found


def _search_block(candidates: DataFrame, queries: pa.Table, k: int, scale: int) -> DataFrame:
    columns = [queries[c].combine_chunks() for c in ("id", "vector")]
    shared = candidates.sparkSession.sparkContext.broadcast(list(_whole_vectors(*columns, scale)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length = {vectors.shape[1]: _Queries(ids, vectors, k) for ids, vectors in shared.value}
        for batch in batches:
            for ids, whole in _whole_vectors(batch["id"], batch["vector"], scale):
                if own := by_length.get(whole.shape[1]):
                    for at in range(0, len(ids), CANDIDATES_AT_ONCE):
                        own.compare(ids[at:at + CANDIDATES_AT_ONCE], whole[at:at + CANDIDATES_AT_ONCE])
        for own in by_length.values():
            matches = own.best.frame()
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"query": own.ids[matches["query"]], "id": matches["id"], "score": matches["score"]}))

    matches = candidates.mapInArrow(compare, "query long, id long, score long")
    found = ranked(matches, k).select("query", "rank", "id", "score").checkpoint()
    shared.destroy()
    return found
