"""Key checks of the temperature, sentiment and financial facts.

Parquet tables have no constraints.  These checks list what a database would
refuse: ids held by several rows, names that a dimension has twice, and fact
keys that their dimension lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The own id of each table.
LAKE_IDS = {"fact_warehouse_temperature": "fact_temp_id", "fact_social_media_sentiment": "fact_sentiment_id",
            "fact_financial": "fact_financial_id", "dim_date": "datekey", "dim_warehouse_zone": "zone_id",
            "dim_sentiment_category": "sentiment_id", "dim_company": "company_id"}
# The name that a dimension may hold once.
LAKE_NAMES = {"dim_warehouse_zone": "zone_name", "dim_sentiment_category": "category_name", "dim_company": "company_name"}
# The dimensions that each fact refers to, by the id they share.
LAKE_REFERENCES = {"fact_warehouse_temperature": ("dim_date", "dim_warehouse_zone"),
                   "fact_social_media_sentiment": ("dim_date", "dim_sentiment_category"),
                   "fact_financial": ("dim_date", "dim_company")}


def _counted(rows: DataFrame, table: str, column: str, kind: str) -> DataFrame:
    """Row count of each non-null value of a column."""
    return (rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("key_value")).agg(F.count("*").alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(kind).alias("kind"), "key_value", "row_count"))


def check_lake_fact_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per violating ``(table_name, column_name, kind, key_value)`` with the number of rows that hold it.

    ``tables`` has every table of ``LAKE_IDS``.  ``primary``: an id of several rows;
    ``unique``: a name of several dimension rows; ``foreign``: a fact's key that its
    dimension lacks.  Facts are counted per key before they meet the dimension,
    so repeated dimension rows don't change a count.  No row means clean tables.
    """
    found = [_counted(tables[t], t, c, "primary").where("row_count > 1") for t, c in LAKE_IDS.items()]
    found += [_counted(tables[t], t, c, "unique").where("row_count > 1") for t, c in LAKE_NAMES.items()]
    for fact, dimensions in LAKE_REFERENCES.items():
        for dimension in dimensions:
            key = LAKE_IDS[dimension]
            known = tables[dimension].select(F.col(key).cast("string").alias("key_value"))
            found.append(_counted(tables[fact], fact, key, "foreign").join(known, "key_value", "left_anti")
                         .select("table_name", "column_name", "kind", "key_value", "row_count"))
    return reduce(DataFrame.unionByName, found)
