"""Most frequent words of any period, from one small summary per month and sentiment label.

A summary is a mergeable sketch of word counts.  It keeps the same size however
many posts a month has, and summaries put together are as exact as one over all
their posts: an estimate is never below the true count ``t`` and at most
``t + 0.001 * N``, where ``N`` counts all words of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.social import TOP_WORDS_PER_GROUP, explode_words
from lakemart.storage import read_stored, replace_partitions

WORDS_TRACKED = 10_000  # keeps the error below 0.00025 * N
SUMMARIES = ("sentiment_category string, words struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>, "
             "month string")


def store_summaries(staged: DataFrame, path: str) -> None:
    """Summarise scored posts by the ``month`` and label of each; a month summarised before is replaced."""
    words = staged.select("month", "sentiment_category", explode_words("top_words").alias("w")).where("w is not null")
    summaries = words.groupBy("month", "sentiment_category").agg(F.expr(f"approx_top_k_accumulate(w.word, {WORDS_TRACKED})").alias("words"))
    replace_partitions(summaries, path, ["month"])


def top_words_by_period(spark: SparkSession, path: str, k: int = TOP_WORDS_PER_GROUP) -> DataFrame:
    """The ``k`` most frequent words per label in every quarter (``2024-Q1``) and year (``2024``), from the stored summaries alone."""
    year = F.substring("month", 1, 4)
    quarter = F.concat(year, F.lit("-Q"), F.ceil(F.substring("month", 6, 2).cast("int") / 3).cast("string"))
    merged = (read_stored(spark, path, SUMMARIES).withColumn("period", F.explode(F.array(year, quarter)))
              .groupBy("period", "sentiment_category").agg(F.expr(f"approx_top_k_combine(words, {WORDS_TRACKED})").alias("words")))
    top = merged.select("period", "sentiment_category", F.explode(F.expr(f"approx_top_k_estimate(words, {k})")).alias("top"))
    return top.select("period", "sentiment_category", F.col("top.item").alias("word"), F.col("top.count").alias("post_count_estimate"))
