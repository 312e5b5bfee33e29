"""Runs: stretches of text that repeat the same words with a fixed period.

Two places of a text from which the same ``l`` words follow, preceded and
continued by different words, are a maximal pair.  When they lie ``q <= l``
words apart, the ``q + l`` words from the first on repeat with period ``q`` and
no neighbouring word goes on with it: the pair is a run.  All pairs come from
the tree of LCP intervals over the sorted suffixes, built from the bottom; an
interval holds the places that share its words.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 12


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of a text in the order of the words that follow, and how many of these each shares with the place before it."""
    n = len(codes)
    ranks = [np.append(codes, -1)]  # of the first 1, 2, 4, ... words from each place on; -1 behind the end
    while ranks[-1].max() < n - 1:
        step = 1 << (len(ranks) - 1)
        after = np.full(n, -1)
        after[:-step] = ranks[-1][step:n]
        ranks.append(np.append(np.unique(ranks[-1][:n] * (n + 1) + after, return_inverse=True)[1], -1))
    order = np.argsort(ranks[-1][:n])
    one, other, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        shared += (ranks[level][one + shared] == ranks[level][other + shared]) << level
    return order, np.append(0, shared)


def find_runs(words: list[bytes], least: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``least`` words and two periods, by start and period."""
    if len(words) < least:
        return []
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    order, shared = _sorted_suffixes(codes)
    shortest = (least + 1) // 2  # pairs that share fewer words are no runs
    inside = np.flatnonzero(shared >= shortest)
    left = [-1, *codes[:-1].tolist()]  # the class of a place: the word on its left
    periods: dict[tuple[int, int], int] = {}

    def join(depth: int) -> None:
        """Join the last two intervals, whose places share ``depth`` words; note the runs between them."""
        small, large = sorted((intervals.pop(), intervals.pop()), key=len)
        for place in small:
            at = bisect(large, place)
            # A run's places are neighbours: one between them would mean a shorter period.
            for near in large[max(at - 1, 0):at + 1]:
                period = abs(place - near)
                if left[place] != left[near] and period <= depth and period + depth >= least:
                    run = (min(place, near), period + depth)
                    periods[run] = min(period, periods.get(run, period))
        for place in small:
            insort(large, place)
        intervals.append(large)

    intervals: list[list[int]] = []
    depths: list[int] = []
    before = -1
    for at, depth in zip(inside.tolist(), shared[inside].tolist()):
        if at != before + 1 or not intervals:
            while depths:
                join(depths.pop())
            intervals = [[int(order[at - 1])]]
        while depths and depths[-1] >= depth:
            join(depths.pop())
        intervals.append([int(order[at])])
        depths.append(depth)
        before = at
    while depths:
        join(depths.pop())
    return sorted((start, length, period) for (start, length), period in periods.items())


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: of each run only its first period stays."""
    gone = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        gone[start + period] += 1
        gone[start + length] -= 1
    return [word for word, runs_here in zip(words, np.cumsum(gone)) if not runs_here] if runs else words


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``(id, n_words, runs, collapsed)``: the runs in each row's text, and its words without the repeats.

    ``runs`` is an array of ``(start, length, period)`` in words, by start and
    period; ``collapsed`` joins the words that stay by one space.  Words are
    separated by spaces and ``\\x09-\\x0D``.  Null and empty texts have no runs
    and collapse to an empty text; repeated rows and rows without an id stay.
    A text is read whole, however long; no rows are shuffled.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = text.encode().split()
                runs = find_runs(words, least)
                found.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs],
                              b" ".join(without_repeats(words, runs)).decode()))
            yield pd.DataFrame(found, columns=["n_words", "runs", "collapsed"]).assign(id=batch["id"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInPandas(scan, f"id {id_type}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))
