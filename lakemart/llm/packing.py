"""Packing of documents into batches for training with little padding.

Texts are cut into pieces of at most ``context`` tokens.  The histogram of piece
lengths, which has at most ``context`` entries, decides the length buckets: dynamic
programming finds the boundaries with the least padding.  Inside a bucket,
batches fill up to a token budget.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemart.llm.few_texts import map_few_texts
from lakemart.llm.piece_encoding import PieceEncoder

CONTEXT = 2048
BUCKETS = 12
BUDGET = 65536
SHARD = 50_000  # pieces that are dealt into batches together
WORD = re.compile(r"[^\x20\x09-\x0D]")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds for ascending ``lengths`` that need the least padding in all.

    ``cost[j]`` is the least size of everything up to length j, padded; adding a
    bucket tries every place where it may begin.
    """
    upper, before = np.array(lengths, float), np.concatenate(([0.0], np.cumsum(counts)))
    n = len(upper)
    cost, begins = np.where(np.arange(n + 1) > 0, np.inf, 0.0), []
    for _ in range(min(buckets, n)):
        new, begin = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            tried = cost[:j] + upper[j - 1] * (before[j] - before[:j])
            i = int(np.argmin(tried))
            if tried[i] < new[j]:
                new[j], begin[j] = tried[i], i
        cost = new
        begins.append(begin)
    bounds, j = [], n
    for begin in reversed(begins):
        if j and begin[j] >= 0:
            bounds.append(lengths[j - 1])
            j = int(begin[j])
    return bounds[::-1]


def cut_text(encoder: PieceEncoder, text: str, context: int) -> Iterator[tuple[str, int]]:
    """Consecutive parts of a text, cut where words begin, and how many tokens each has on its own: at most ``context``.

    A word with more tokens than that is cut where tokens end; only a single
    character that takes more stays whole.
    """
    words = encoder.split(text)
    if words is None:
        yield from cut_by_tokens(encoder, text, context)
        return
    counts = encoder.word_counts(words)
    if sum(counts) <= context:
        yield text, sum(counts)
        return
    reach, start = np.cumsum(counts), 0
    while start < len(words):
        # On its own, a part has one more blank in front of its first word.
        first = encoder.word_counts([" " + words[start]])[0] if start else counts[0]
        end = int(np.searchsorted(reach, reach[start] + context - first, "right"))
        if first > context:
            end = start + 1
            yield from cut_by_tokens(encoder, words[start][not start:], context)
        else:
            yield "".join(words[start:end])[not start:], first + int(reach[end - 1] - reach[start])
        start = end


def cut_by_tokens(encoder: PieceEncoder, text: str, context: int) -> Iterator[tuple[str, int]]:
    """The same with parts that end where tokens of the whole text do."""
    data, ends = text.encode(), encoder.ends(text)
    if len(ends) <= context:
        yield text, len(ends)
        return
    # Tokens of single bytes may end inside a character, where no text can be cut.
    ends = ends[np.frombuffer(data + b" ", np.uint8)[ends] & 0xC0 != 0x80]
    ends = np.unique(ends[ends > 0])
    start = first = 0
    while start < len(data):
        # A blank in front mostly takes a token of its own.
        last = max(first, min(first + context - (data[start] == 32), len(ends)) - 1)
        while True:
            part = data[start:ends[last]].decode()
            n = encoder.count(part)
            if n <= context or last == first:
                break
            last = max(first, last - (n - context))
        if n > context and len(part) > 1:  # one token of the whole text that takes more on its own
            ends = np.insert(ends, first, start + len(part[0].encode()))
            continue
        yield part, n
        start, first = int(ends[last]), last + 1


def pack_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT,
                   buckets: int = BUCKETS, budget: int = BUDGET, with_text: bool = False) -> DataFrame:
    """``(id, piece, n_tokens, bucket, batch)`` for every piece of every document, and ``text`` if asked for.

    ``model_path`` names the SentencePiece model whose tokens count.  ``bucket`` is
    the length to which the pieces of a batch are padded; a batch
    ``bucket-shard-number`` holds at most ``budget`` padded tokens, or one piece.  Only the last batch of a
    shard is not full.  Null texts and texts without a word give no piece;
    repeated rows are packed like others.
    """
    with open(model_path, "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(file.read()))

    def cut(batches):
        for batch in batches:
            out = [(id_, piece, n, part) for id_, text in zip(batch["id"], batch["text"]) if WORD.search(text)
                   for piece, (part, n) in enumerate(cut_text(encoder.value, text, context))]
            yield pd.DataFrame(out, columns=["id", "piece", "n_tokens", "text"])[columns]

    columns = ["id", "piece", "n_tokens", *(["text"] if with_text else [])]
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = map_few_texts(texts, cut, f"id {kind}, piece int, n_tokens int" + ", text string" * with_text).checkpoint()
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    if not histogram:
        return pieces.select("id", "piece", "n_tokens", F.lit(0).alias("bucket"), F.lit("").alias("batch"), *(["text"] if with_text else []))
    bounds = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    held = {b: sum(r[1] for r in histogram if low < r[0] <= b) for low, b in zip([0, *bounds], bounds)}
    bucket = F.array_min(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")))
    shards = F.create_map(*[F.lit(x) for b in bounds for x in (b, -(-held[b] // SHARD))])
    dealt = pieces.withColumn("bucket", bucket).withColumn("shard", F.pmod(F.xxhash64("id", "piece", "n_tokens"), shards[F.col("bucket")]))
    place = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("id", "piece")) - 1
    number = F.floor(place / F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("bucket"))))
    return dealt.select("id", "piece", "n_tokens", "bucket", F.concat_ws("-", "bucket", "shard", number).alias("batch"),
                        *(["text"] if with_text else []))
