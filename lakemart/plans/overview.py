"""Reports across the areas of the warehouse, set side by side through the calendar."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.plans.sales import sales_by_month
from lakemart.plans.sensors import cold_zone_excursions
from lakemart.plans.social import sentiment_by_written_date


def monthly_area_overview(fact: DataFrame, summary: DataFrame, limits: DataFrame, posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per month with sales, a measured zone day or a dated post.

    Each area is summed up on its own before they meet, so none multiplies the
    rows of another.
    """
    month = lambda day: (F.year(day).alias("year"), F.month(day).alias("month"))
    written = sentiment_by_written_date(posts, lexicon).where("written_date is not null")
    mean = F.sum(F.col("mean_sentiment") * F.col("post_count")) / F.sum("post_count")
    areas = [
        sales_by_month(fact).select("year", "month", "total_sales"),
        summary.where("avg_temperature_c is not null").groupBy(*month("date")).agg(F.count("*").alias("zone_days")),
        cold_zone_excursions(summary, limits).groupBy(*month("measurement_date")).agg(F.count("*").alias("excursion_days")),
        written.groupBy(*month("written_date")).agg(F.sum("post_count").alias("post_count"), mean.alias("mean_sentiment")),
    ]
    together = reduce(lambda left, right: left.join(right, ["year", "month"], "full"), areas)
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return together.select("year", "month", "total_sales", *map(number, ("zone_days", "excursion_days", "post_count")), "mean_sentiment")
