"""Quality rules with a proven limit on good documents lost, in DataFrame functions alone.

Fixed rules drop very short and very repetitive texts.  Further measures get
their cutoffs from labelled documents: for each stratum and measure the lowest
cutoff for which an exact binomial test shows that it rejects at most its share
of ``RISK``, the part of the good documents that all measures together may
reject.  The error level is shared among all tests (Bonferroni),
so with confidence ``1 - ERROR`` no chosen cutoff breaks the limit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RISK = 0.02
ERROR = 0.05
CUTOFFS = 100  # candidate cutoffs of a measure: hundredths
WINDOW = 5
GAPS = r"[\x20\x09-\x0D]+"
MEASURES = {
    "symbols": "n_symbols / word_chars",
    "dup_lines": "n_dup_lines / n_lines",
    "repeats": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
}


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with the counts that the rules use.  A null text counts as empty."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    keep = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = ["n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_words", "word_chars"]
    split = docs.select(*others, F.array_remove(F.split(text, GAPS), "").alias("words"), lines.alias("lines"),
                        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    hashed = split.select(*keep, "n_symbols", "n_capitals", F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    # Each window's hash, from its words' hashes shifted against each other.
    shifted = F.arrays_zip(*[F.slice("h", i + 1, F.greatest(F.size("h") - WINDOW + 1, F.lit(0))).alias(f"w{i}") for i in range(WINDOW)])
    windows = hashed.select(*keep, *counts, F.transform(shifted, lambda w: F.xxhash64(*[w[f"w{i}"] for i in range(WINDOW)])).alias("w"))
    # Sorted by hash, a repeated window stands next to its equal.
    placed = windows.select(*keep, *counts, F.when(
        F.size(F.array_distinct("w")) < F.size("w"),
        F.sort_array(F.transform("w", lambda w, i: F.struct(w.alias("w"), i.alias("at"))))).alias("s"))
    around = F.arrays_zip(F.col("s.w").alias("w"), F.col("s.at").alias("at"),
                          F.concat(F.array(F.lit(None).cast("long")), F.col("s.w")).alias("before"),
                          F.slice(F.col("s.w"), F.lit(2), F.size("s")).alias("after"))
    repeated = F.filter(around, lambda x: F.coalesce(x["w"] == x["before"], F.lit(False)) | F.coalesce(x["w"] == x["after"], F.lit(False)))
    at = placed.select(*keep, *counts, F.when(F.col("s").isNotNull(), F.sort_array(F.transform(repeated, lambda x: x["at"]))).alias("at"))
    steps = F.zip_with("at", F.slice("at", F.lit(2), F.size("at")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return at.select(*keep, *counts, F.when(F.col("at").isNull(), F.lit(0)).otherwise(
        F.aggregate(steps, F.lit(0), lambda a, b: a + b)).cast("long").alias("n_repeat_words"))


def _log_factorial(n: Column) -> Column:
    """Logarithm of n!, by Stirling's series from 20 on (exact to about 12 digits)."""
    m = F.greatest(n, F.lit(20)).cast("double")
    series = m * F.log(m) - m + 0.5 * F.log(2 * math.pi * m) + 1 / (12 * m) - 1 / (360 * m ** 3) + 1 / (1260 * m ** 5)
    return F.when(n < 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def at_most(k: Column, n: Column, p: float) -> Column:
    """The chance of k or fewer hits in n trials of probability p; 1 from the mean on, where no test passes.

    Terms fall from k down; what 10,000 of them leave is bounded from above.
    """
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    ratio = lambda j: j * (1 - p) / ((n - j + 1) * p)
    sums = F.aggregate(F.sequence(F.lit(0), F.least(k, F.lit(10_000)).cast("int")), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
                       lambda a, i: F.struct((a["term"] * ratio(k - i)).alias("term"), (a["sum"] + a["term"]).alias("sum")))
    return F.when(k >= n * p, F.lit(1.0)).otherwise(first * (sums["sum"] + sums["term"] / (1 - ratio(k))))


def safe_cutoffs(measured: DataFrame, good: DataFrame, id_col: str, stratum_col: str) -> DataFrame:
    """``(stratum, cutoffs)``: for each stratum a map from measure to the highest value that passes."""
    stratum = F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum")
    level = lambda rule: F.coalesce(F.ceil(F.try_divide(*[F.col(c) for c in rule.split(" / ")]) * CUTOFFS), F.lit(0)).cast("long")
    levels = measured.join(good, id_col).select(stratum, F.explode(F.create_map(
        *[x for name, rule in MEASURES.items() for x in (F.lit(name), level(rule))])).alias("measure", "level"))
    counts = levels.groupBy("stratum", "measure", "level").count()
    group = Window.partitionBy("stratum", "measure")
    tested = (counts.withColumn("n", F.sum("count").over(group))
              .withColumn("above", F.col("n") - F.sum("count").over(group.orderBy("level")))
              .crossJoin(F.broadcast(counts.agg(F.count_distinct("stratum").alias("strata")))))  # one row
    share = ERROR / (CUTOFFS * len(MEASURES))
    return (tested.where(at_most(F.col("above"), F.col("n"), RISK / len(MEASURES)) <= share / F.col("strata"))
            .groupBy("stratum", "measure").agg(F.min("level").alias("level"))
            .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "level"))).alias("cutoffs")))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang", label_col: str = "quality") -> DataFrame:
    """Id, counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    Strata without enough labelled documents for a proof keep what the fixed
    rules keep; a null stratum is one of its own.
    """
    measured = text_measures(docs.select(id_col, stratum_col, text_col), text_col).checkpoint()
    good = labels.where(F.col(label_col) == 1).select(id_col).distinct()
    cutoffs = safe_cutoffs(measured, good, id_col, stratum_col)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    beyond = F.lit(False)
    for name, rule in MEASURES.items():
        over, under = rule.split(" / ")
        beyond |= F.coalesce(F.col(over) * CUTOFFS > F.col("cutoffs")[name] * F.col(under), F.lit(False))
    return (measured.join(cutoffs, F.coalesce(F.col(stratum_col), F.lit("")) == F.col("stratum"), "left")
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~beyond).alias("kept")))
