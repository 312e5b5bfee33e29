"""Ranking and numbering at a size where rows spread over many range partitions."""

from pyspark.sql import functions as F

from lakemart.operators.ranking import consecutive_ids, rank_within_groups

ROWS = 200_000


def test_ids_are_dense_with_a_carried_column(spark):
    rows = spark.range(ROWS).select(F.xxhash64("id").alias("key"), F.col("id").alias("carried"))
    ids = consecutive_ids(rows, ["key"], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n"), F.count_distinct("carried")).first()
    assert tuple(ids) == (ROWS, 1, ROWS, ROWS)


def test_ranks_of_one_hot_name_are_distinct(spark):
    rows = spark.range(ROWS).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(0).alias("name"), F.xxhash64("id").alias("key"), "id")
    ranked = rank_within_groups(rows, ["name"], ["key"], "rank")
    hot = ranked.where("name = 0").agg(F.count("*"), F.count_distinct("rank"), F.max("rank")).first()
    assert hot[0] == hot[1] == hot[2] == ROWS * 9 // 10 + 1
