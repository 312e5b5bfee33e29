"""Polarity of short posts from a word lexicon.

A word with a polarity is a hit.  Words that have only an intensity, such as
``very`` or ``not``, multiply the hit that they stand directly before.  An
exclamation mark after a hit raises it by a quarter.  Each hit stays within
[-1, 1]; a post's score is the mean of its hits, 0 without any.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_OR_MARK = regex.compile(r"\p{L}+(?:['’]\p{L}+)*|!")
EXCLAMATION_FACTOR = Decimal("1.25")
MOST_WORDS = 1_000_000  # a lexicon is sent to every task, so its size is checked

# Sentiment labels by score: above 0.1 Positive, below -0.1 Negative.
POSITIVE_ABOVE = 0.1
NEGATIVE_BELOW = -0.1


def read_lexicon(table: DataFrame) -> tuple[dict[str, Decimal], dict[str, Decimal]]:
    """Polarities and modifiers by word, from a table ``(word, polarity, intensity)``."""
    rows = table.select("word", "polarity", "intensity").limit(MOST_WORDS + 1).collect()
    if len(rows) > MOST_WORDS:
        raise ValueError(f"A sentiment lexicon may have {MOST_WORDS} words at most")
    return ({r.word: r.polarity for r in rows if r.polarity is not None},
            {r.word: r.intensity for r in rows if r.polarity is None and r.intensity is not None})


def post_score(text: str, polarity: dict[str, Decimal], modifiers: dict[str, Decimal]) -> float:
    """The score of one post, computed in decimals so that limits between labels are exact."""
    values, factor, raised = [], Decimal(1), False
    for token in WORD_OR_MARK.findall(text):
        if token == "!":
            if values and not raised:
                values[-1] *= EXCLAMATION_FACTOR
                raised = True
            continue
        word = token.lower().replace("’", "'")
        if word in polarity:
            values.append(polarity[word] * factor)
            raised = False
        factor = factor * modifiers[word] if word in modifiers else Decimal(1)
    limited = [max(Decimal(-1), min(Decimal(1), v)) for v in values]
    return float(sum(limited) / len(limited)) if limited else 0.0


def sentiment_score(text: Column, lexicon: DataFrame) -> Column:
    """Score of a text column; null texts score 0."""
    polarity, modifiers = read_lexicon(lexicon)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([post_score(t or "", polarity, modifiers) for t in texts], dtype=float)

    return score(text)


def sentiment_category(score: Column) -> Column:
    """``Positive`` above 0.1, ``Negative`` below -0.1, else (and for null) ``Neutral``."""
    return F.when(score > POSITIVE_ABOVE, F.lit("Positive")) \
        .when(score < NEGATIVE_BELOW, F.lit("Negative")).otherwise(F.lit("Neutral"))
