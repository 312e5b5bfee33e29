"""Dimension keys without a database: new members, stable surrogate ids, insert-if-absent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.ranking import consecutive_ids


def new_members(names: DataFrame, dim: DataFrame, name_col: str) -> DataFrame:
    """Distinct non-null natural keys of ``names`` that ``dim`` does not hold yet."""
    candidates = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    return candidates.join(dim.select(name_col), name_col, "left_anti")


def max_id(dim: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty dimension): one scalar to the driver."""
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def extend_dimension(dim: DataFrame, names: DataFrame, name_col: str, id_col: str, first: str | None = None) -> DataFrame:
    """New dimension rows ``(id_col, name_col)`` for names not yet stored.

    New members get ids ``max stored id + 1, + 2, ...`` in ascending code-point
    order of the name (Spark compares strings by UTF-8 bytes, which is
    code-point order); stored ids never change.  Numbering runs through a
    range-partitioned sort, not a single-task window.

    With a column ``first`` of ``names``, members are numbered by the smallest
    value that they occur with, then by name: several batches loaded at once
    give the ids of batches loaded one by one.
    """
    fresh = new_members(names, dim, name_col)
    order = [name_col]
    if first:
        fresh = fresh.join(names.groupBy(name_col).agg(F.min(first).alias("_first")), name_col)
        order = ["_first", name_col]
    return consecutive_ids(fresh, order, id_col, start=max_id(dim, id_col) + 1) \
        .select(id_col, name_col)



def first_per_key(df: DataFrame, key_cols: list[str], order_cols: list[Column] | None = None) -> DataFrame:
    """One row per key: the smallest by ``order_cols``, then by the row's values.

    An aggregation (``min`` of a struct), so duplicates are reduced map-side
    before the shuffle and a key repeated across a large share of the rows
    never lands whole in one task.
    """
    others = [c for c in df.columns if c not in key_cols]
    order = [o.alias(f"_fk_o{i}") for i, o in enumerate(order_cols or [])]
    packed = F.struct(*order, *[F.col(c) for c in others])
    picked = df.groupBy(*key_cols).agg(F.min(packed).alias("_fk"))
    return picked.select(*[F.col(c) if c in key_cols else F.col("_fk")[c].alias(c) for c in df.columns])


def rows_to_insert(batch: DataFrame, stored: DataFrame, key_cols: list[str],
                   order_cols: list[Column] | None = None) -> DataFrame:
    """Insert-if-absent: one row per key of ``batch`` whose key is not stored yet.

    Stored rows never change, and the rows chosen within a batch follow
    ``order_cols``, so reloading the same or a changed batch adds nothing for
    keys already present.
    """
    fresh = batch.join(stored.select(*key_cols), key_cols, "left_anti")
    return first_per_key(fresh, key_cols, order_cols)
