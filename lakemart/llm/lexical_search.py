"""Ranked lexical search without a document index: one automaton of all query terms reads the texts.

The terms of all items form an Aho-Corasick automaton in which every term has a
blank on both sides, so that it matches whole terms only.  A first pass over the
texts counts documents and terms; a second one weighs each term that the
automaton reports and adds it to the items that ask for it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.top_matches import TopMatches, ranked

MOST_ITEM_BYTES = 1 << 24  # of item texts that one automaton takes; more items mean more automata
# A-Z in lower case; all other ASCII characters but digits and a-z part terms.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode().translate(_FOLDED).split()


class TermScanner:
    """Counts the terms of a set of items in texts."""

    def __init__(self, items: Iterable[tuple[int | None, str]]):
        """``items`` are ids and texts; texts of one id count as one item."""
        wanted: dict[int | None, set[bytes]] = defaultdict(set)
        for item, text in items:
            wanted[item].update(terms_of(text))
        self.items = list(wanted)
        self.terms = sorted(set().union(*wanted.values()))
        numbers = {term: n for n, term in enumerate(self.terms)}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term, n in numbers.items():
            self.automaton.add_word(self._guarded([term]), n)
        self.automaton.make_automaton()
        pairs = sorted((numbers[term], place) for place, item in enumerate(self.items) for term in wanted[item])
        self.takers = np.array([place for _, place in pairs], np.int64)  # items by term
        self.first_taker = np.searchsorted([n for n, _ in pairs], np.arange(len(self.terms) + 1))

    @staticmethod
    def _guarded(terms: list[bytes]) -> str:
        return (b" " + b" ".join(terms) + b" ").decode("latin-1")

    def count(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Length of a text in terms, the item terms that it holds, and how often it holds each."""
        own = terms_of(text)
        found = Counter(map(itemgetter(1), self.automaton.iter(self._guarded(own))))
        return len(own), np.fromiter(found.keys(), np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))

    def add_up(self, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each item the sum of the values of its terms."""
        start, takers = self.first_taker[terms], self.first_taker[terms + 1] - self.first_taker[terms]
        place = np.arange(takers.sum()) + np.repeat(start - np.cumsum(takers) + takers, takers)
        sums = np.zeros(len(self.items), np.int64)
        np.add.at(sums, self.takers[place], np.repeat(values, takers))
        return sums


def _statistics(texts: DataFrame, scanner) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and for each item term the documents that hold it."""
    size = len(scanner.value.terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, documents, length = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            for text in batch["text"]:
                n, terms, _ = scanner.value.count(text)
                holders[terms] += 1
                documents += n > 0
                length += n
        held = np.flatnonzero(holders)
        yield pd.DataFrame({"term": [-1, *held], "documents": [documents, *holders[held]], "length": [length, *[0] * len(held)]})

    rows = (texts.select("text").mapInPandas(count, "term long, documents long, length long")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).toPandas())
    holders = np.zeros(size + 1, np.int64)  # the last place is that of term -1: all documents
    holders[rows["term"]] = rows["documents"]
    return int(holders[-1]), int(rows["length"].sum()), holders[:-1]


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents that suit each item's text best.

    A term weighs the more the fewer documents hold it, and counts the less the
    longer the document is (BM25 in whole numbers).  Documents that share no
    weighty term with an item aren't listed for it, so it may have fewer than
    ``k``; equal scores go to the smaller id.  Null and empty texts have no
    terms.  Rows that share an id count as documents of their own; rows without
    an id count in the statistics but can't be listed.  Rows of one item id,
    null included, are one item with the terms of all of them.

    Items are taken in blocks of bounded size, whose results are checkpointed.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = items.select(F.col(item_col).cast("bigint").alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MOST_ITEM_BYTES + 1
    found = spark.createDataFrame([], "item long, rank int, id long, score long")
    for block in range(blocks):
        scanner = TermScanner(wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator())
        if scanner.terms:
            found = found.union(_search_block(texts, scanner, k))
    return found


def _search_block(texts: DataFrame, scanner: TermScanner, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(scanner)
    documents, length, holders = _statistics(texts, shared)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = TopMatches(len(shared.value.items), k)
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                n, terms, uses = shared.value.count(text)
                if not n:
                    continue
                damping = 10 + 90 * n * documents // length
                sums = shared.value.add_up(terms, weights[terms] * (1_000_000_000 * uses // (1000 * uses + 8 * damping)))
                good = np.flatnonzero((sums > 0) & (sums >= best.floor))
                best.add(good, np.full(len(good), doc), sums[good])
        yield best.frame()

    names = texts.sparkSession.createDataFrame(list(enumerate(scanner.items)), "query long, item long")
    matches = ranked(texts.where("id is not null").mapInPandas(score, "query long, id long, score long"), k)
    found = matches.join(F.broadcast(names), "query").select("item", "rank", "id", "score").checkpoint()
    shared.destroy()
    return found
