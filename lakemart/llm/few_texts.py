"""Passes over texts in which a Python worker holds only a few of them at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_AT_ONCE = 250


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Batches in parts of a few rows; only those become Python strings."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE).to_pandas(integer_object_nulls=True)


def map_few_texts(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``rows.mapInPandas(function, schema)`` with frames of a few rows, in and out.

    Workers are used again by later steps and keep the memory that they once
    took, so a pass over whole batches would cost all that follow.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for frame in function(few_texts(batches)):
            yield pa.RecordBatch.from_pandas(frame, kinds, preserve_index=False)

    return rows.mapInArrow(run, schema)
