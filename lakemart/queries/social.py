"""Social post queries: posts, tokens, top words, sentiment, word counts, sentiment facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.heavy_hitters import approx_top_k
from lakemart.plans import social as P
from lakemart.plans import word_summaries as W
from lakemart.queries.areas import DEFAULT_AS_OF, stage_area, stored_tables
from lakemart.queries.lake import landing
from lakemart.schemas import STAGING_TABLES
from lakemart.session import new_run_folder
from lakemart.sources.tables import LEXICON_TABLE, read_table
from lakemart.storage import Layout, read_table_or_empty, replace_table, write_csv


def _lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LEXICON_TABLE)


def _posts(spark: SparkSession, base: str) -> DataFrame:
    return P.nonblank_posts(P.collect_posts(landing(spark, base)))


def read_post_text_lines(spark: SparkSession, base: str) -> DataFrame:
    return P.read_post_text_lines(landing(spark, base))


def read_post_csv_column(spark: SparkSession, base: str) -> DataFrame:
    return P.read_post_csv_column(landing(spark, base))


def collect_posts(spark: SparkSession, base: str) -> DataFrame:
    return P.collect_posts(landing(spark, base))


def nonblank_posts(spark: SparkSession, base: str) -> DataFrame:
    return _posts(spark, base)


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    return P.post_tokens(_posts(spark, base))


def post_top_words(spark: SparkSession, base: str) -> DataFrame:
    return P.post_top_words(_posts(spark, base))


def format_top_words(spark: SparkSession, base: str) -> DataFrame:
    return P.format_top_words(P.post_top_words(_posts(spark, base)))


def word_post_counts(spark: SparkSession, base: str) -> DataFrame:
    return P.word_post_counts(P.post_top_words(_posts(spark, base)))


def top_post_words(spark: SparkSession, base: str) -> DataFrame:
    return P.top_post_words(P.word_post_counts(P.post_top_words(_posts(spark, base))))


def approx_top_post_words(spark: SparkSession, base: str, eps: float = 0.001) -> DataFrame:
    """Top 100 words by estimated post count, each estimate within ``eps * N`` above the truth."""
    words = P.post_top_words(_posts(spark, base)).select(P.explode_words("top_words.word").alias("word")) \
        .where(F.col("word").isNotNull())
    return approx_top_k(words, "word", k=P.WORD_CLOUD_SIZE, eps=eps) \
        .select("word", F.col("estimate").alias("post_count_estimate"))


def post_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return P.post_sentiment(_posts(spark, base), _lexicon(spark, base))


def sentiment_by_written_date(spark: SparkSession, base: str) -> DataFrame:
    return P.sentiment_by_written_date(P.nonblank_posts(P.posts_with_written_dates(landing(spark, base))), _lexicon(spark, base))


def sentiment_by_brand(spark: SparkSession, base: str) -> DataFrame:
    return P.sentiment_by_brand(_posts(spark, base), _lexicon(spark, base), read_table(spark, base, "brand_terms"))


def stage_social_posts(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the scored posts as table and CSV; return the stored rows."""
    name = "social_media_analysis_summary"
    layout = stage_area(spark, base, "social", as_of)
    return read_table_or_empty(spark, layout.staging(name), STAGING_TABLES[name]).drop("top_words")


def posts_with_top_words(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the posts with their top words, without scores, as table and CSV; return the stored rows."""
    layout = Layout(new_run_folder(spark, "posts"))
    path = layout.staging("posts_with_top_words")
    replace_table(P.stage_posts(_posts(spark, base), as_of).drop("top_words"), path)
    stored = spark.read.parquet(path)
    write_csv(stored, layout.export("posts_with_top_words"))
    return stored


def daily_sentiment(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return P.daily_sentiment(P.stage_posts(_posts(spark, base), as_of, _lexicon(spark, base)))


def group_top_words(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return P.group_top_words(P.stage_posts(_posts(spark, base), as_of, _lexicon(spark, base)))


def _warehouse(spark: SparkSession, base: str, as_of: dt.date, root: str | None = None) -> list[DataFrame]:
    return stored_tables(spark, base, "social", root, "fact_social_media_sentiment", "dim_sentiment_category", as_of=as_of)


def load_sentiment_facts(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _warehouse(spark, base, as_of)[0]


def word_frequency(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    return P.word_frequency(_warehouse(spark, base, as_of, root)[0])


def word_cloud_terms(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    return P.word_cloud_terms(word_frequency(spark, base, as_of, root))


def sentiment_summary(spark: SparkSession, base: str, category_name: str | None = None,
                      as_of: dt.date = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    return P.sentiment_summary(*_warehouse(spark, base, as_of, root), category_name)


def top_words_by_period(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Summarise the posts of each month in which their file arrived, then list the top words of all quarters and years."""
    path = Layout(root or new_run_folder(spark, "word-summaries")).warehouse("word_summaries")
    posts = P.nonblank_posts(P.collect_posts(landing(spark, base), keep=("modified_at",)))
    staged = P.stage_posts(posts, F.trunc("modified_at", "month"), _lexicon(spark, base))
    W.store_summaries(staged.withColumn("month", F.date_format("date_processed", "yyyy-MM")), path)
    return W.top_words_by_period(spark, path)
