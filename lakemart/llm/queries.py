"""Ready-to-run reports of the text operators: each takes ``(spark, base)`` and reads ``documents``.

They apply an operator to every whole text of the table and return one row per
document, with digests in place of long results so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (fingerprints, jaccard_join, lexical_search, packing, pii, piece_encoding, quality_model, quality_rules,
                          repeated_spans, secrets, token_counts, vector_search)
from lakemart.sources.tables import read_table


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents").select("doc_id", "text")


def _words_joined(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-identical documents (five-word shingles, Jaccard 0.8) each document belongs to."""
    groups = jaccard_join.similar_document_groups(_documents(spark, base))
    return groups.withColumnRenamed("id", "doc_id")


def words_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document once passages of 13 words or more that an earlier document has are cut."""
    cut = repeated_spans.cut_repeated_spans(_documents(spark, base))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(_words_joined(F.col("text")), 256).alias("kept_sha256"))


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, base: tuple[str, ...]) -> DataFrame:
    """Counts per kind, a digest of the spans of the base kinds, and all spans."""
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    of_base = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_spans(of_base), 256).alias("base_sha256"), _spans(F.col("spans")).alias("spans"))


def packed_batches(spark: SparkSession, base: str) -> DataFrame:
    """The length bucket and batch of every document, cut to contexts of 2,048 tokens."""
    return packing.pack_documents(_documents(spark, base), tokenizer("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of documents, and how well they tell an edited copy from the next document."""
    return fingerprints.compare_with_edits(_documents(spark, base)).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in documents: assignments, access keys, long hexadecimal strings, private keys, service tokens."""
    return _span_report(secrets.find_secrets(_documents(spark, base)), tuple(r.kind for r in secrets.RULES))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """A calibrated quality score of every document, learned from ``labels``."""
    scored = quality_model.score_quality(_documents(spark, base), read_table(spark, base, "labels"))
    return scored.drop("text_key").withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact token counts of documents, and whether they exceed a context of 4,096 tokens."""
    counted = token_counts.count_tokens(_documents(spark, base), tokenizer("piece_bpe_32k.model"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rule-based quality verdict of every document, with cutoffs proven on ``labels`` per language."""
    docs = read_table(spark, base, "documents").select("doc_id", "lang", "text")
    return quality_rules.apply_quality_rules(docs, read_table(spark, base, "labels"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Digests of the SentencePiece ids of every document, their places in the source, and the decoded text."""
    encoded = piece_encoding.encode_documents(_documents(spark, base), tokenizer("piece_bpe_32k.model"), digests=True)
    return encoded.withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in documents, and words that give them away."""
    return _span_report(pii.find_personal_data(_documents(spark, base)), pii.KINDS[:-1])


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that suit each benchmark item's text best."""
    found = lexical_search.search(_documents(spark, base), read_table(spark, base, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
