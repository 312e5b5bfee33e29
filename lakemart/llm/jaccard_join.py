"""Exact Jaccard similarity join of documents over word n-grams.

The join is a sparse product of the document by n-gram incidence matrix with
itself, kept small in three steps that lose no link:

1. Documents with equal n-gram sets count as one row.  A first pass compares a
   fixed part of the hash range; a document in which too many n-grams of that
   part stand alone can't reach the threshold with any other and drops out.
2. Of the others, only the rarest n-grams are columns, as many as a size-derived
   bound asks for: two sets that reach the threshold share one of them.
3. Documents of one component needn't be compared again.  So while many pairs
   are left, a round joins every document with one that it shares columns with,
   and merges what they link, until two rounds don't halve the pairs any more.
   Only pairs between different components are then compared.  The tables of
   a round stay in as many partitions as their rows ask for: each shuffle writes
   files for every one.

Each set also has a parity map: every n-gram flips one of 2,048 bits.  Two maps
differ in no more bits than their sets differ in n-grams, so most pairs that
can't reach the threshold drop out without a look at their n-grams: already in
the join by a map folded to 256 bits, then by the whole one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components, partitions_for
from lakemart.llm.few_texts import map_few_texts
from lakemart.llm.hashing import hash_filter, in_filter, mix, repeated_filter, text_key, window_hashes, word_hashes

NGRAM = 5
PERCENT = 80
FIRST_PART = 0.35  # of the hash range that the first pass compares
HEADS_A_ROUND = 2
MOST_PAIRS_PER_CELL = 2  # with more, components are merged again before all pairs are compared
BEFORE = [f"before{i}" for i in (1, 2, 3)]  # the columns just before a cell's, in the order common to all sets
PARITY = [f"parity{i}" for i in range(4)]  # 64 bits each of the folded map


def ngram_set(text: str, ngram: int = NGRAM) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text, A-Z in lower case; a shorter text is one n-gram."""
    words = word_hashes(text.encode().lower())
    return np.unique(window_hashes(words, min(ngram, len(words)))) if len(words) else words


def _set_key(grams: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([mix(grams ^ np.uint64(len(grams))).sum()], np.uint64)).view(np.int64)[0])


def _parity_map(grams: np.ndarray) -> np.ndarray:
    """2,048 bits, of which each n-gram flips one, as 64-bit integers; folding keeps the parity."""
    flips = np.bincount((grams >> np.uint64(8) & np.uint64(2047)).astype(np.int64), minlength=2048) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def similar_document_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)``: the group of similar documents each row belongs to.

    Two documents link when their n-gram sets overlap in at least ``percent``
    of their union; a group is all that links reach, named by its smallest id.
    Texts that are null or without a word have an empty set and link with
    nothing, not even each other.  Repeated rows stay, with the same group.
    """
    grouped = _grouped(docs, id_col, text_col, ngram, percent)
    names = grouped.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(names, "component", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _grouped(docs: DataFrame, id_col: str, text_col: str, ngram: int, percent: int) -> DataFrame:
    """``(id, text_key, n_shingles, component)`` for each row; rows without a word have no component."""
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text_key(text_col).alias("text_key"), F.coalesce(text_col, F.lit("")).alias("text"))

    def sizes(batches):
        for batch in batches:
            sets = [ngram_set(t, ngram) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"], "n_shingles": [len(s) for s in sets], "set_key": [_set_key(s) for s in sets]})

    members = map_few_texts(texts, sizes, "id long, text_key long, n_shingles long, set_key long").checkpoint()
    merged = connected_components(_links(texts.select("text"), ngram, percent))
    return (members.join(merged, F.col("set_key") == F.col("node"), "left")
            .select("id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_key")).alias("component")))


def _links(texts: DataFrame, ngram: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between keys of different sets, enough to connect every group."""
    part = np.uint64(int(FIRST_PART * 2 ** 64))

    def first_part(batches):
        for batch in batches:
            sets = [ngram_set(t, ngram) for t in batch["text"]]
            low = [s[s < part] for s in sets]
            yield pd.DataFrame({"gram": np.concatenate([*low, np.zeros(0, np.uint64)]).view(np.int64),
                                "set_key": np.repeat(np.array([_set_key(s) for s in sets], np.int64), [len(s) for s in low])})

    table = repeated_filter(map_few_texts(texts, first_part, "gram long, set_key long"), "gram", "set_key")
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def candidates(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = ngram_set(text, ngram)
                alone = (~in_filter(shared.value, grams[grams < part])).sum()
                if len(grams) and 100 * alone <= (100 - percent) * len(grams):
                    whole = _parity_map(grams)
                    folded = np.bitwise_xor.reduce(whole.reshape(-1, len(PARITY)))
                    rows.append((_set_key(grams), len(grams), *folded, whole, grams.view(np.int64)))
            yield pd.DataFrame(rows, columns=["set_key", "size", *PARITY, "parity", "grams"])

    sets = (map_few_texts(texts, candidates, f"set_key long, size int, {' long, '.join(PARITY)} long, parity array<long>, grams array<long>")
            .dropDuplicates(["set_key"]).checkpoint())
    columns = _rare_columns(sets, percent).checkpoint()
    n_cells = columns.count()
    enough, parts = MOST_PAIRS_PER_CELL * n_cells, partitions_for(n_cells)
    sets, columns = sets.coalesce(parts), columns.coalesce(parts)
    sketches = sets.select("set_key", "size", *PARITY)
    groups = sketches.withColumn("component", F.col("set_key"))
    links, before, left = None, float("inf"), float("inf")
    for turn in count():
        groups = groups.checkpoint()
        cells = columns.select("gram", "set_key", "leads").join(groups.select("set_key", "component"), "set_key").coalesce(parts).checkpoint()
        earlier, before, left = before, left, _pairs_left(cells, parts)
        if left <= enough or left > earlier / 2:
            found = _verified(_remaining_pairs(columns.join(groups.drop("size"), "set_key"), percent), sets, percent, parts)
            return found if links is None else links.union(found)
        found = _verified(_closest_pairs(cells, groups, percent, turn, parts), sets, percent, parts).checkpoint()
        links = found if links is None else links.union(found)
        groups = (sketches.join(connected_components(links), F.col("set_key") == F.col("node"), "left")
                  .select("set_key", "size", *PARITY, F.coalesce("component", "set_key").alias("component")).coalesce(parts))


def _pairs_left(cells: DataFrame, parts: int) -> float:
    """Pairs of cells in one column that belong to different components."""
    per_gram = (cells.groupBy("gram", "component")
                .agg(F.count("*").cast("double").alias("n"), F.sum(F.col("leads").cast("double")).alias("m")).coalesce(parts)
                .groupBy("gram").agg((F.sum("n") * F.sum("m") - F.sum(F.col("n") * F.col("m"))).alias("pairs")).coalesce(parts))
    return per_gram.agg(F.sum("pairs")).first()[0] or 0.0


def _rare_columns(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams of each set that also stand in another: ``(gram, set_key, size, leads)``
    and the n-grams just before in the set's order.

    A set may miss ``(100 - percent)`` of a hundred of its n-grams in a similar
    one; of one more than that, in an order common to all sets, one is shared.
    In a pair of similar sets the smaller may miss only about half as many;
    ``leads`` marks the columns by which a set meets larger ones.
    """
    # Dealt by n-gram once: the counts and the join with them read the same shuffle.
    cells = sets.select("set_key", "size", F.explode("grams").alias("gram")).repartition("gram")
    counts = cells.groupBy("gram").agg(F.count("*").alias("uses"))
    ranked = (cells.join(counts, "gram").groupBy("set_key", "size")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "gram"))).alias("grams")))
    misses = F.floor(F.col("size") * (100 - percent) / 100).cast("int")
    misses_larger = F.floor(F.col("size") * (100 - percent) / (100 + percent)).cast("int")
    with_before = F.transform(F.slice("grams", F.lit(1), misses + 1), lambda g, i: F.struct(
        g["uses"].alias("uses"), g["gram"].alias("gram"), *[F.get("grams", i - n)["gram"].alias(c) for n, c in enumerate(BEFORE, 1)]))
    return (ranked.select("set_key", "size", F.posexplode(with_before).alias("place", "g"))
            .where("g.uses > 1").select("g.gram", "set_key", "size", (F.col("place") <= misses_larger).alias("leads"), *[f"g.{c}" for c in BEFORE]))


def _may_reach(a: Column, b: Column, differing: Column, percent: int) -> Column:
    """Whether two sets of sizes ``a`` and ``b`` whose maps have so many differing bits may reach the threshold."""
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differing * (100 + percent) <= (a + b) * (100 - percent))


def _cells_may_reach(a: str, b: str, percent: int) -> Column:
    """The same of two cells, by their folded maps; ``a`` and ``b`` prefix their columns."""
    differing = sum((F.bit_count(F.col(a + p).bitwiseXOR(F.col(b + p))) for p in PARITY), F.lit(0))
    return _may_reach(F.col(a + "size"), F.col(b + "size"), differing, percent)


def _closest_pairs(cells: DataFrame, sketches: DataFrame, percent: int, turn: int, parts: int) -> DataFrame:
    """A pair of each set with a random head of its columns that lies in another component.

    For each of ``HEADS_A_ROUND`` orders, which differ from round to round, a
    column's head is its first set.  A set meets the head of the first order
    that has a possible one, so that most of a group meet the same; of several
    in that order it meets the one that it shares most columns with.
    """
    orders = range(turn * HEADS_A_ROUND, (turn + 1) * HEADS_A_ROUND)
    flips = [int(mix(np.array([i + 1], np.uint64)).view(np.int64)[0]) for i in orders]  # keys are random: flipping bits shuffles them
    head = lambda flip: F.min(F.col("set_key").bitwiseXOR(F.lit(flip))).bitwiseXOR(F.lit(flip))
    heads = (cells.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.array(*map(head, flips)).alias("heads"))
             .where("low < high").select("gram", F.posexplode("heads").alias("order", "other")))
    shared = (cells.select("gram", "set_key").join(heads, "gram").where("set_key <> other").coalesce(parts)
              .groupBy("set_key", "order", "other").agg(F.count("*").alias("overlap")).coalesce(parts))
    a, b = sketches.alias("a"), sketches.alias("b")
    best = (shared.join(a, F.col("a.set_key") == shared["set_key"]).coalesce(parts).join(b, F.col("b.set_key") == F.col("other"))
            .where("a.component <> b.component").where(_cells_may_reach("a.", "b.", percent)).coalesce(parts)
            .groupBy("a.set_key").agg(F.min(F.struct("order", -F.col("overlap"), "other")).alias("best")).coalesce(parts))
    return best.select(F.least("set_key", "best.other").alias("a"), F.greatest("set_key", "best.other").alias("b")).distinct()


def _remaining_pairs(cells: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a column by which the smaller set leads and may reach the threshold."""
    return _meetings(cells, percent).distinct()


def _meetings(cells: DataFrame, percent: int) -> DataFrame:
    """The same pairs, some more than once.

    Similar sets share most columns.  Where they also share one just before,
    they have met there; at the first column that they share they always meet.
    """
    met = reduce(or_, (F.col(f"a.{x}") == F.col(f"b.{y}") for x in BEFORE for y in BEFORE))
    a, b = cells.where("leads").alias("a"), cells.alias("b")
    return (a.join(b, "gram").where("a.component <> b.component")
            .where("a.size < b.size or (a.size = b.size and a.set_key < b.set_key)")
            .where(_cells_may_reach("a.", "b.", percent)).where(~F.coalesce(met, F.lit(False)))
            .select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")))


def _with_both(pairs: DataFrame, sets: DataFrame, column: str, parts: int) -> DataFrame:
    """``pairs`` with a column of both their sets, as ``<column>_a`` and ``<column>_b``."""
    pairs = pairs.coalesce(parts)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col(column).alias(f"{column}_{side}")), side).coalesce(parts)
    return pairs


def _verified(pairs: DataFrame, sets: DataFrame, percent: int, parts: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold.

    Few sets are left in pairs once the parity maps are compared; only their
    n-grams are shuffled.
    """
    flipped = F.aggregate(F.zip_with("map_a.parity", "map_b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    likely = (_with_both(pairs, sets.select("set_key", F.struct("size", "parity").alias("map")), "map", parts)
              .where(_may_reach(F.col("map_a.size"), F.col("map_b.size"), flipped, percent)).select("a", "b").checkpoint())
    table = hash_filter(likely.select(F.explode(F.array("a", "b")).alias("set_key")), "set_key")
    marked = sets.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def in_pairs(keys: pd.Series) -> pd.Series:
        return pd.Series(in_filter(marked.value, keys.to_numpy(np.int64).view(np.uint64)))

    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (_with_both(likely, sets.where(in_pairs("set_key")), "grams", parts)
            .where(100 * both >= percent * (F.size("grams_a") + F.size("grams_b") - both)).select("a", "b"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  ngram: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of similar documents: that with the smallest id.

    Of rows with that id but different texts any one stays, always the same; of
    equal rows one.  Rows without a word and rows without an id all stay.
    """
    row = ["id", "text_key"]
    linked = _grouped(docs, id_col, text_col, ngram, percent).where("component is not null and id is not null") \
        .groupBy("component", *row).agg(F.count("*").alias("copies")).checkpoint()
    firsts = linked.groupBy("component").agg(F.min(F.struct(*row)).alias("first"))
    later = linked.join(firsts, "component").where(F.struct(*row) != F.col("first"))
    this_row = lambda rows: (F.col(id_col).cast("bigint") == rows["_id"]) & (text_key(text_col) == rows["_text_key"])
    named = lambda rows: rows.select(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"))
    later, repeated = named(later), named(linked.where("copies > 1"))
    kept = docs.join(later, this_row(later), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, this_row(repeated), "left_anti").union(kept.join(repeated, this_row(repeated), "left_semi").dropDuplicates([id_col, text_col]))
