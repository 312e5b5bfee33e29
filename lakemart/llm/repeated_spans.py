"""Long word spans that several documents share, found as paths of a de Bruijn graph.

Edges of the graph are windows of ``window`` words, nodes the windows one word
shorter.  Only repeated edges matter, and a repeated window also repeats the
smallest hash among its shorter seeds; so a first pass compares about a quarter
of the seeds, and only windows whose seed repeats are shuffled.  A join gives
every occurrence the first document of its edge and tells whether the path
branches there; unbranched runs compact to one span with its coordinates in the
source text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.hashing import in_filter, repeated_filter, window_hashes, word_hashes, word_starts

WINDOW = 13
SEED = 7
TEXTS_AT_ONCE = 250
FILTER_BITS = 27  # of the table of repeated seeds: 16 MB, so that few windows pass by chance


def _window_seeds(words: np.ndarray, window: int, seed: int) -> np.ndarray:
    """For every window of words, the smallest hash among the seeds inside it."""
    lowest, width, reach = window_hashes(words, seed), 1, window - seed + 1
    if len(lowest) < reach:
        return lowest[:0]
    while width < reach:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Batches in parts of a few texts, so that a task holds the windows of only those at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE).to_pandas()


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts; ``text_key`` tells apart rows that share an id."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("bigint").alias("id"), _text_key(text_col).alias("text_key"), text.alias("text"))


def _text_key(text_col: str) -> Column:
    """24 bits of the text's hash: short, as every repeated window carries them through a shuffle."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).bitwiseAND(F.lit(0xFFFFFF)).cast("int")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Spans of words that also stand in a document with a smaller id.

    Returns ``(id, text_key, spans)``, one row for each document that has such
    spans: an array of ``(start, length, first_id)`` in words, ordered by start,
    where ``first_id`` is the smallest id of a document with the span.  Spans
    may overlap by up to ``window - 1`` words where a path branches.  Texts that
    are null, empty or shorter than a window have none; rows without an id are
    left out; rows that share an id don't repeat each other.
    """
    rows = _rows(docs, id_col, text_col).where("id is not null")

    def seeds(batches):
        for batch in _few_texts(batches):
            found = [np.unique(_window_seeds(word_hashes(t.encode()), window, seed)) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({"seed": np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64),
                                              "id": np.repeat(batch["id"].to_numpy(np.int64), [len(f) for f in found])})

    table = repeated_filter(rows.select("id", "text").mapInArrow(seeds, "seed long, id long"), "seed", "id", FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def edges(batches):
        for batch in _few_texts(batches):
            parts = []
            for id_, key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                words = word_hashes(text.encode())
                at = np.flatnonzero(in_filter(shared.value, _window_seeds(words, window, seed)))
                if len(at):
                    edge = window_hashes(words, window).view(np.int64)
                    # A byte of the edge before is enough to notice most branches; paths also end where the first document changes.
                    before = np.where(at > 0, edge[at - 1], 0) & 255
                    parts.append(pd.DataFrame({"edge": edge[at], "id": id_, "place": at << 32 | before << 24 | key}))
            if parts:
                yield pa.RecordBatch.from_pandas(pd.concat(parts), preserve_index=False)

    # Dealt by edge once: the first documents and the join with them read the same shuffle, as both use all its
    # columns and the rows without nulls that a join would filter on one side only.
    uses = rows.mapInArrow(edges, "edge long, id long, place long").where("edge is not null and id is not null").repartition("edge")
    before = F.shiftright("place", 24).bitwiseAND(F.lit(0xFF))
    paths = (uses.groupBy("edge").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                      F.min(before).alias("before"), F.max(before).alias("other"))
             .where("first_id < last_id")
             .select("edge", "first_id", (F.col("before") != F.col("other")).alias("branches")))
    later = (uses.join(paths, "edge").where("first_id < id")
             .select("id", F.col("place").bitwiseAND(F.lit(0xFFFFFF)).cast("int").alias("text_key"),
                     F.shiftright("place", 32).cast("int").alias("at"), "first_id", "branches"))
    # Within a text, a run of unbranched edges with the same first document is one path.
    per_text = (later.groupBy("id", "text_key")
                .agg(F.array_sort(F.collect_set(F.struct("at", "first_id", "branches"))).alias("uses"))
                .select("id", "text_key", "uses.at", "uses.first_id", "uses.branches"))

    def compact(batches):
        for batch in batches:
            spans = []
            for at, first, branches in zip(batch["at"], batch["first_id"], batch["branches"]):
                new = np.array(branches, bool)
                new[0] = True
                new[1:] |= (np.diff(at) != 1) | (np.diff(first) != 0)
                starts = np.flatnonzero(new)
                ends = np.append(starts[1:], len(at)) - 1
                spans.append([{"start": int(at[s]), "length": int(at[e] - at[s]) + window, "first_id": int(first[s])}
                              for s, e in zip(starts, ends)])
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "spans": spans})

    return per_text.mapInPandas(compact, "id long, text_key int, spans array<struct<start:int,length:int,first_id:long>>")


def cut_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with the spans of ``repeated_spans`` cut out of its text.

    The first document that has a span keeps it.  All columns stay;
    ``n_words`` and ``n_removed`` are added (replacing columns of that name).
    White space between the words that remain is kept; a null text stays null.
    """
    spans = repeated_spans(docs, id_col, text_col, window, seed) \
        .select(F.col("id").alias("_span_id"), F.col("text_key").alias("_span_key"),
                F.col("spans.start").alias("_starts"), F.col("spans.length").alias("_lengths")).checkpoint()
    kept = docs.drop("n_words", "n_removed")
    # Only texts that have spans go through the join; the others stay where they are.
    table = repeated_filter(spans.select("_span_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")), "_span_id", "side")
    marked = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def has_spans(ids: pd.Series) -> pd.Series:
        return pd.Series(in_filter(marked.value, ids.fillna(-1).to_numpy(np.int64).view(np.uint64)))

    split = kept.withColumn("_joins", has_spans(F.col(id_col).cast("bigint")))
    found = split.where("_joins").drop("_joins").join(
        spans, (F.col(id_col).cast("bigint") == F.col("_span_id")) & (_text_key(text_col) == F.col("_span_key")), "left") \
        .drop("_span_id", "_span_key")
    others = split.where("not _joins").drop("_joins").select("*", *[F.lit(None).cast("array<int>").alias(c) for c in ("_starts", "_lengths")])
    joined = found.union(others)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(*row) for row in zip(text, starts, lengths)], columns=["text", "n_words", "n_removed"])

    done = joined.withColumn("_cut", cut(F.col(text_col), F.col("_starts"), F.col("_lengths")))
    return done.select(*[F.col("_cut.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in kept.columns],
                       "_cut.n_words", "_cut.n_removed")


def _cut(text: str | None, starts: np.ndarray | None, lengths: np.ndarray | None) -> tuple[str | None, int, int]:
    if text is None:
        return None, 0, 0
    data = text.encode()
    if starts is None:
        return text, len(data.split()), 0
    begins = word_starts(data)
    change = np.zeros(len(begins) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    # Cut from the first word of each removed run to the next word that stays.
    turns = np.flatnonzero(np.diff(gone))
    begins = np.append(begins, len(data))
    pieces, at = [], 0
    for first, after in zip(turns[0::2], turns[1::2]):
        pieces.append(data[at:begins[first]])
        at = begins[after]
    return b"".join([*pieces, data[at:]]).decode(), len(begins) - 1, int(gone.sum())
