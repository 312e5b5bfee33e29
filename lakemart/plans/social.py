"""Social posts: text lines and CSV columns -> scored posts -> word counts -> facts.

Per-post work (tokens, top words, sentiment) is expressed with built-in
string and higher-order array functions, so it runs inside the row with no
shuffle and no Python.  Cross-post work (word counts, per-label top words)
is aggregation with map-side partial aggregation; per-group top-k uses a
``row_number() <= k`` filter, which Spark turns into a partial group limit
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key
from lakemart.functions.files import category, extension
from lakemart.functions.sentiment import sentiment_category, sentiment_score
from lakemart.functions.text import file_name, format_word_counts, normalize_label, tokenize, with_top_words
from lakemart.sources.csv_text import csv_fields, csv_records
from lakemart.sources.landing import utf8_text

# Line breaks that end a post line: LF, CR, CRLF, VT, FF, FS, GS, RS, NEL,
# line separator and paragraph separator.
LINE_BREAK_PATTERN = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"

POST_TEXT_COLUMN = "tweet_text"
STAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
PROVENANCE = "aggregated_from_multiple_files"
TOP_WORDS_PER_POST = 10
TOP_WORDS_PER_GROUP = 50
WORD_CLOUD_SIZE = 100


def explode_words(col: str):
    """One row per list entry (null for an empty list, to be filtered).

    ``explode_outer`` rather than ``explode``: for a plain explode Spark infers
    a ``size(list) > 0`` filter and pushes it below the projections, where it
    re-evaluates the per-post word computation a second time.
    """
    return F.explode_outer(col)


def social_files(landing: DataFrame, ext: str) -> DataFrame:
    """Landing files of category social with the given extension (case ignored)."""
    name = file_name(F.col("path"))
    return landing.select("path", "modified_at", "content") \
        .where((category(name) == "social") & (extension(name) == ext))


def read_post_text_lines(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of every social text file (undecodable files give none).

    A break at the very end does not start another line; empty and
    white-space lines are kept, untrimmed.  ``keep`` names file columns to carry along.
    """
    text = utf8_text(F.col("content"))
    files = social_files(landing, "txt").select("path", *keep, text.alias("text")).where(F.col("text").isNotNull())
    parts = F.split(F.col("text"), LINE_BREAK_PATTERN)
    ends_with_break = F.col("text").rlike(f"({LINE_BREAK_PATTERN})$") | (F.col("text") == "")
    lines = F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select("path", *keep, F.posexplode_outer(lines).alias("pos", "text")).where(F.col("pos").isNotNull()) \
        .select("path", *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "text")


def read_post_csv_column(landing: DataFrame, column: str = POST_TEXT_COLUMN, stamp_column: str | None = None,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty ``tweet_text`` values of social CSV files; files without the column add nothing.

    With ``stamp_column`` each row also has that column's value as ``stamp``, null where the file lacks it.
    """
    text = utf8_text(F.col("content"))
    files = social_files(landing, "csv").select("path", *keep, csv_records(text).alias("records")) \
        .where(F.size("records") > 0)
    header = csv_fields(F.get(F.col("records"), 0))
    places = {"at": column, **({"stamp_at": stamp_column} if stamp_column else {})}
    located = files.select("path", *keep, *[F.array_position(header, F.lit(name)).alias(at) for at, name in places.items()],
                           F.slice("records", 2, 1 << 30).alias("data")) \
        .where(F.col("at") > 0)
    exploded = located.select("path", *keep, *places, F.posexplode_outer("data").alias("pos", "record")) \
        .where(F.col("pos").isNotNull())
    cell = lambda at: F.get(csv_fields(F.col("record")), (F.col(at) - 1).cast("int"))
    return exploded.select("path", *keep, (F.col("pos") + 1).cast("int").alias("record_no"), cell("at").alias("tweet_text"),
                           *([cell("stamp_at").alias("stamp")] if stamp_column else [])) \
        .where(F.col("tweet_text").isNotNull())


def collect_posts(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Posts from social text lines and CSV columns, stacked into one ``tweet_text`` column; ``keep`` names file columns to carry along."""
    lines = read_post_text_lines(landing, keep).select("path", *keep, F.col("line_no").alias("post_no"),
                                                       F.col("text").alias("tweet_text"))
    cells = read_post_csv_column(landing, keep=keep).select("path", *keep, F.col("record_no").alias("post_no"), "tweet_text")
    return lines.unionByName(cells)


def posts_with_written_dates(landing: DataFrame) -> DataFrame:
    """The posts with ``written_date``, the day on which each was written; null without a valid stamp.

    A text line opens with its stamp, followed by `` - ``; a CSV record has it in ``created_at``.
    """
    lines = read_post_text_lines(landing).select("path", F.col("line_no").alias("post_no"), F.col("text").alias("tweet_text"),
                                                 F.regexp_extract("text", rf"\A({STAMP_PATTERN}) - ", 1).alias("stamp"))
    cells = read_post_csv_column(landing, stamp_column="created_at").select(
        "path", F.col("record_no").alias("post_no"), "tweet_text", F.regexp_extract("stamp", rf"\A({STAMP_PATTERN})\z", 1).alias("stamp"))
    return lines.unionByName(cells).withColumn("written_date", F.col("stamp").try_cast("timestamp_ntz").cast("date")).drop("stamp")


def nonblank_posts(posts: DataFrame) -> DataFrame:
    """Drop null and white-space-only posts; keep duplicates and the text as is."""
    return posts.where(F.col("tweet_text").isNotNull() & F.col("tweet_text").rlike(r"(?U)\S"))


def post_tokens(posts: DataFrame) -> DataFrame:
    return posts.select("path", "post_no", tokenize(F.col("tweet_text")).alias("tokens"))


def post_top_words(posts: DataFrame, k: int = TOP_WORDS_PER_POST) -> DataFrame:
    tokens = posts.select("path", "post_no", tokenize(F.col("tweet_text")).alias("tokens"))
    return with_top_words(tokens, F.col("tokens"), "top_words", k).select("path", "post_no", "top_words")


def format_top_words(top: DataFrame) -> DataFrame:
    return top.select("path", "post_no", format_word_counts(F.col("top_words")).alias("top_words_json"))


def word_post_counts(top: DataFrame) -> DataFrame:
    """Posts whose top-ten list holds each word (a word counts once per post)."""
    return top.select(explode_words("top_words").alias("w")).where(F.col("w").isNotNull()) \
        .groupBy(F.col("w.word").alias("word")).agg(F.count(F.lit(1)).alias("post_count"))


def top_post_words(counts: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """The ``k`` words in most posts' lists, ties by word; ``rank`` from 1."""
    order = [F.desc("post_count"), F.asc("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "word", "post_count")


def post_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label of each post, by the words of ``lexicon``."""
    scored = posts.select("path", "post_no", sentiment_score(F.col("tweet_text"), lexicon).alias("sentiment_score"))
    return scored.withColumn("sentiment_category", sentiment_category(F.col("sentiment_score")))


def sentiment_by_written_date(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Post count, mean score and number of positive and negative posts per ``written_date``; undated posts form one row."""
    scored = posts.select("written_date", sentiment_score(F.col("tweet_text"), lexicon).alias("score"))
    label = sentiment_category(F.col("score"))
    return scored.groupBy("written_date").agg(
        F.count("*").alias("post_count"), F.avg("score").alias("mean_sentiment"),
        F.count_if(label == "Positive").alias("positive_count"), F.count_if(label == "Negative").alias("negative_count"))


def sentiment_by_brand(posts: DataFrame, lexicon: DataFrame, brands: DataFrame) -> DataFrame:
    """Post count and mean score per brand; a post counts once for each brand that it names.

    ``brands`` lists the terms of each brand; a term is found as a whole token, in any case.
    """
    named = posts.select(F.struct("path", "post_no").alias("post"), sentiment_score(F.col("tweet_text"), lexicon).alias("score"),
                         F.array_distinct(tokenize(F.col("tweet_text"))).alias("tokens"))
    terms = brands.select(F.lower("term").alias("token"), "brand").distinct()
    mentions = named.select("post", "score", explode_words("tokens").alias("token")).join(terms, "token")
    return (mentions.groupBy("brand", "post").agg(F.first("score").alias("score"))
            .groupBy("brand").agg(F.count("*").alias("post_count"), F.avg("score").alias("mean_sentiment")))


def stage_posts(posts: DataFrame, as_of: dt.date | Column, lexicon: DataFrame | None = None) -> DataFrame:
    """Staging rows: one per non-blank post, with top words, run date and provenance.

    With a lexicon, posts are also scored and labelled.

    Posts are dated by the run date ``as_of``, a date or a column of ``posts``
    (their own stamp prefixes are not parsed), and carry a constant provenance label.
    """
    cols = ["path", "post_no", "tweet_text"]
    tokens = posts.select(*cols, F.lit(as_of).alias("date_processed"), tokenize(F.col("tweet_text")).alias("_tokens"))
    out = with_top_words(tokens, F.col("_tokens"), "top_words", TOP_WORDS_PER_POST).drop("_tokens")
    if lexicon is not None:
        out = out.withColumn("sentiment_score", sentiment_score(F.col("tweet_text"), lexicon)) \
            .withColumn("sentiment_category", sentiment_category(F.col("sentiment_score")))
    out = out.withColumn("top_words_json", format_word_counts(F.col("top_words"))) \
        .withColumn("original_filename", F.lit(PROVENANCE))
    order = cols + (["sentiment_score", "sentiment_category"] if lexicon is not None else []) + \
        ["top_words", "top_words_json", "date_processed", "original_filename"]
    return out.select(*order)


# --------------------------------------------------------------------------
# Warehouse side
# --------------------------------------------------------------------------

def group_top_words(staged: DataFrame, k: int = TOP_WORDS_PER_GROUP) -> DataFrame:
    """Per (date_processed, sentiment_category): the ``k`` words in most posts' lists.

    Ties go to the word in code-point order.  The ``row_number() <= k``
    filter becomes a partial per-group limit before the shuffle, so only
    ``k`` words per group and partition move.
    """
    keys = ["date_processed", "sentiment_category"]
    counts = staged.select(*keys, explode_words("top_words").alias("w")).where(F.col("w").isNotNull()) \
        .groupBy(*keys, F.col("w.word").alias("word")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*keys).orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct(F.col("_rn").alias("rank"), "word", "count"))).alias("_words")) \
        .select(*keys, F.transform("_words", lambda x: F.struct(x["word"].alias("word"),
                                                                  x["count"].alias("count")))
                .alias("top_words"))


def daily_sentiment(staged: DataFrame) -> DataFrame:
    """Post count and mean score per run date and sentiment label."""
    return staged.groupBy("date_processed", "sentiment_category").agg(
        F.count("original_filename").alias("tweet_count"),
        F.avg("sentiment_score").alias("avg_sentiment_score"))


def sentiment_facts(staged: DataFrame, sentiments: DataFrame) -> DataFrame:
    """One fact per (run date, label): count, mean score, top 50 words (no row id yet).

    Labels are normalized (stripped, first letter upper-cased) before the
    dimension lookup.
    """
    norm = staged.withColumn("sentiment_category", normalize_label(F.col("sentiment_category")))
    daily = daily_sentiment(norm)
    words = group_top_words(norm)
    s = sentiments.select(F.col("category_name").alias("_cn"), "sentiment_id")
    joined = daily.join(words, ["date_processed", "sentiment_category"], "left") \
        .join(s, F.col("sentiment_category") == F.col("_cn"), "inner")
    return joined.select(date_key(F.col("date_processed")).alias("datekey"), "sentiment_id",
                         "tweet_count", "avg_sentiment_score",
                         F.coalesce("top_words", F.array().cast("array<struct<word:string,count:bigint>>"))
                         .alias("top_words_json"))


def word_frequency(facts: DataFrame) -> DataFrame:
    """Stored per-fact word counts summed into one frequency per word."""
    return facts.select(explode_words("top_words_json").alias("w")).where(F.col("w").isNotNull()) \
        .groupBy(F.col("w.word").alias("word")).agg(F.sum("w.count").alias("frequency"))


def word_cloud_terms(freq: DataFrame, k: int = WORD_CLOUD_SIZE) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return freq.orderBy(F.desc("frequency"), F.asc("word")).limit(k)


def sentiment_summary(facts: DataFrame, sentiments: DataFrame, category_name: str | None = None) -> DataFrame:
    """Total posts and count-weighted mean score per label, optionally one label."""
    s = sentiments.select("sentiment_id", F.col("category_name").alias("sentiment"))
    joined = facts.join(s, "sentiment_id", "inner")
    if category_name:
        joined = joined.where(F.col("sentiment") == F.lit(category_name))
    return joined.groupBy("sentiment").agg(
        F.sum("tweet_count").alias("total_tweets"),
        (F.sum(F.col("avg_sentiment_score") * F.col("tweet_count")) / F.sum("tweet_count"))
        .alias("average_score"))
