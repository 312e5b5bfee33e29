"""String and array column functions: names, labels, post tokens, word lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, exactly as stored; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def normalize_label(col: Column) -> Column:
    """Strip surrounding white space, upper-case the first letter, lower-case the rest."""
    stripped = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(stripped, 1, 1)), F.lower(F.substring(stripped, 2, 1 << 30)))


def file_name(path: Column) -> Column:
    """Text after the last ``/`` of a path (the whole path when it has none)."""
    return F.substring_index(path, "/", -1)


# Post tokenizer.  Pieces are cut at Unicode white space, curly quotes, the
# listed punctuation and every symbol character (emoji included); hyphens,
# digits and straight apostrophes do not cut.
TOKEN_CUT_PATTERN = r"(?U)[\s‘’“”.,;:!?()\[\]\"…\p{S}]+"
EDGE_PATTERN = r"^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$"
WORD_PATTERN = r"^\p{L}{3,}$"


def tokenize(text: Column) -> Column:
    """Post text -> ``array<string>`` of lower-cased word tokens, in text order.

    Each piece is stripped of leading and trailing characters that are neither
    letters nor digits.  A piece with a straight apostrophe keeps only the text
    before it, minus a final ``n`` when the apostrophe begins ``n't``
    (``Couldn't`` -> ``could``).  Pieces of at least three letters are kept.
    """
    pieces = F.split(text, TOKEN_CUT_PATTERN)
    stripped = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, EDGE_PATTERN, "")))
    cut = F.transform(stripped, _drop_clitic)
    return F.filter(cut, lambda t: t.rlike(WORD_PATTERN))


def _drop_clitic(piece: Column) -> Column:
    """Keep the text before the first straight apostrophe; ``...n't`` also loses its ``n``."""
    before = F.substring_index(piece, "'", 1)
    begins_nt = F.substring(piece, F.length(before), 3) == F.lit("n't")
    trimmed = F.when(begins_nt, F.regexp_replace(before, "n$", "")).otherwise(before)
    return F.when(piece.contains("'"), trimmed).otherwise(piece)


def with_top_words(df: DataFrame, tokens: Column, out: str, k: int = 10) -> DataFrame:
    """Add ``out``: the ``k`` most frequent tokens with counts, ties to the token seen first.

    ``out`` is ``array<struct<word string, count bigint>>``.  Runs in
    O(n log n) per row with no shuffle: tokens are sorted with their
    positions, runs of equal tokens give each distinct token's count and first
    position, and the runs are ordered by (count desc, first position).
    Intermediate arrays are separate columns, so lambdas read them instead of
    re-evaluating them per element.
    """
    step = df.withColumn("_tw_sorted", F.array_sort(
        F.transform(tokens, lambda t, i: F.struct(t.alias("w"), i.alias("p")))))
    step = step.withColumn("_tw_n", F.size("_tw_sorted"))
    sorted_ = F.col("_tw_sorted")
    step = step.withColumn("_tw_starts", F.filter(
        F.sequence(F.lit(0), F.greatest(F.col("_tw_n") - 1, F.lit(0))),
        lambda i: (i < F.col("_tw_n")) & ((i == 0) | (F.get(sorted_, i - 1)["w"] != F.get(sorted_, i)["w"]))))
    starts = F.col("_tw_starts")
    runs = F.transform(starts, lambda s, j: F.struct(
        (F.coalesce(F.get(starts, j + 1), F.col("_tw_n")) - s).alias("count"),
        F.get(sorted_, s)["p"].alias("first"),
        F.get(sorted_, s)["w"].alias("word")))
    step = step.withColumn("_tw_runs", runs)
    best = F.slice(F.array_sort("_tw_runs", lambda a, b: F.when(a["count"] != b["count"],
                                                                   b["count"] - a["count"])
                                .otherwise(a["first"] - b["first"])), 1, k)
    result = F.transform(best, lambda r: F.struct(r["word"].alias("word"),
                                                  r["count"].cast("bigint").alias("count")))
    return step.withColumn(out, result).drop("_tw_sorted", "_tw_n", "_tw_starts", "_tw_runs")


def format_word_counts(words: Column) -> Column:
    """Word list -> the stored text form ``[('ride', 2), ('the', 1)]``."""
    entries = F.transform(words, lambda e: F.concat(
        F.lit("('"), e["word"], F.lit("', "), e["count"].cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(entries, ", "), F.lit("]"))


WORD_COUNTS_TEXT_PATTERN = r"\('((?:[^'\\]|\\.)*)', (\d+)\)"


def parse_word_counts(text: Column) -> Column:
    """Stored text form -> ``array<struct<word string, count bigint>>``.

    Entries that do not match the ``('word', n)`` shape are skipped; null
    text gives null.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_COUNTS_TEXT_PATTERN), 1)
    counts = F.regexp_extract_all(text, F.lit(WORD_COUNTS_TEXT_PATTERN), 2)
    return F.transform(F.arrays_zip(words.alias("w"), counts.alias("c")), lambda e: F.struct(
        e["w"].alias("word"), e["c"].cast("bigint").alias("count")))
