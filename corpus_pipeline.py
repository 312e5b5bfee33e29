"""Corpus preparation: from raw documents to training batches.

Each stage takes all documents that the one before kept and returns the columns
of ``documents``; the last returns the packed pieces.  ``run`` writes every
stage as Parquet to the shared checkpoint folder and goes on from there, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import jaccard_join, packing, pii, quality_model, repeated_spans
from lakemart.llm.queries import tokenizer
from lakemart.session import new_run_folder
from lakemart.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality_model.score_quality(docs, read_table(spark, sf_dir, "labels"), keep=tuple(docs.columns))
    return scored.where("predicted = 1").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard_join.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; ``n_chars`` follows."""
    cut = repeated_spans.cut_repeated_spans(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows."""
    return pii.remove_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents to the context length and deal them into batches."""
    return packing.pack_documents(docs, tokenizer("piece_bpe_32k.model"), with_text=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", hide_personal_data),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
