"""Job queries: snapshot, sales mart, lake marts and the full refresh, each into a new folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import jobs as J
from lakemart.plans import key_checks as K
from lakemart.plans import overview as O
from lakemart.plans import sales as S
from lakemart.plans.calendar import dim_date
from lakemart.plans.lake_batches import LakeBatches
from lakemart.plans.late_sales import LateSales, last_arrival
from lakemart.plans.sensors import daily_sensor_summary, sensor_files
from lakemart.plans.social import nonblank_posts, posts_with_written_dates
from lakemart.queries import financial, sensors, social
from lakemart.queries.areas import DEFAULT_AS_OF, stored_tables
from lakemart.queries.lake import landing
from lakemart.session import new_run_folder
from lakemart.schemas import WAREHOUSE_TABLES
from lakemart.sources.tables import LEXICON_TABLE, SourceTables, read_table, run_sql
from lakemart.storage import Layout, published, read_stored


# Fact and dimension of each lake area.
AREA_TABLES = {"sensors": ("fact_warehouse_temperature", "dim_warehouse_zone"),
               "social": ("fact_social_media_sentiment", "dim_sentiment_category"),
               "financial": ("fact_financial", "dim_company")}


def _layout(spark: SparkSession, root: str | None, purpose: str) -> Layout:
    return Layout(root or new_run_folder(spark, purpose))


def snapshot_source_tables(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return J.snapshot_source_tables(spark, SourceTables(spark, base), _layout(spark, root, "snapshot"))


def build_sales_mart(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return J.build_sales_mart(spark, SourceTables(spark, base), _layout(spark, root, "sales-mart"))


def build_lake_marts(spark: SparkSession, base: str, root: str | None = None,
                     as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return J.build_lake_marts(spark, landing(spark, base), read_table(spark, base, LEXICON_TABLE), _layout(spark, root, "lake-marts"), as_of)


def check_lake_fact_keys(spark: SparkSession, base: str) -> DataFrame:
    """Load the three lake areas into new folders and list their key violations against the standard calendar."""
    tables = {"dim_date": dim_date(spark)}
    for area, names in AREA_TABLES.items():
        tables.update(zip(names, stored_tables(spark, base, area, None, *names)))
    return K.check_lake_fact_keys(tables)


def append_lake_batches(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the landing files' months that the warehouse lacks, each as a batch of its own, and report all batches."""
    batches = LakeBatches(spark, _layout(spark, root, "lake-batches"))
    batches.load(landing(spark, base), read_table(spark, base, LEXICON_TABLE))
    return batches.report()


def load_late_sales_facts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the sales of all months, each line once its dimension rows have arrived, and report rows by order and load month."""
    tables, sales = SourceTables(spark, base), LateSales(spark, _layout(spark, root, "late-sales"))
    sales.load(tables, last_arrival(tables))
    return sales.report()


def merge_corrected_order_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Merge the order lines of each month into the stored table of current lines and return that table."""
    table = S.current_lines_table(spark, _layout(spark, root, "order-lines").warehouse("current_order_lines"))
    S.merge_months(table, S.line_versions(read_table(spark, base, "raw_salesorderdetail")))
    return table.read()


def refresh_warehouse(spark: SparkSession, base: str, root: str | None = None,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return J.refresh_warehouse(spark, SourceTables(spark, base), landing(spark, base),
                               root or new_run_folder(spark, "warehouse"), as_of)


def dashboard_reports(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all dashboard reports, ``(report, label, report_date, value)``, from the stored warehouse under ``root``."""
    warehouse = published(spark, root)
    stored = lambda name: spark.read.parquet(warehouse.warehouse(name))
    nothing = F.lit(None)

    def lines(report: str, rows: DataFrame, label: str, value: str, date: Column = nothing) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), F.col(label).alias("label"), date.cast("date").alias("report_date"),
                           F.col(value).cast("decimal(38,4)").alias("value"))

    # The folder holds all that these reports need: they get no source folder.
    return (lines("sales", S.sales_by_product(stored("fact_sales"), stored("dim_product")), "product_category", "total_sales")
            .unionByName(lines("temperature", sensors.latest_zone_temperatures(spark, "", root=root), "zone_name", "avg_temperature_c",
                               F.col("latest_date")))
            .unionByName(lines("revenue", financial.select_competitors(spark, "", root=root), "company_name", "revenue", F.col("report_date")))
            .unionByName(lines("words", social.word_cloud_terms(spark, "", root=root), "word", "frequency")))


def query_warehouse(spark: SparkSession, root: str, sql: str, **values) -> DataFrame:
    """Answer SQL over the stored warehouse tables, under their own names; ``values`` fill its ``:name`` markers.

    Spark binds them as values, so nothing in them can change the statement.
    """
    warehouse = published(spark, root)
    return run_sql(spark, sql, {name: read_stored(spark, warehouse.warehouse(name), schema) for name, schema in WAREHOUSE_TABLES.items()}, values)


# Stores that sold less in a year than in the year before.
FALLING_STORES = """
SELECT storeid, storename, previous_sales, current_sales FROM (
  SELECT s.storeid, s.storename,
         CAST(sum(CASE WHEN f.datekey < :year * 10000 THEN f.totalpenjualan ELSE 0 END) AS DECIMAL(38,4)) AS previous_sales,
         CAST(sum(CASE WHEN f.datekey > :year * 10000 THEN f.totalpenjualan ELSE 0 END) AS DECIMAL(38,4)) AS current_sales
  FROM dim_store s JOIN fact_sales f ON f.storeid = s.storeid
  WHERE f.datekey BETWEEN (:year - 1) * 10000 AND (:year + 1) * 10000
  GROUP BY s.storeid, s.storename
) AS totals WHERE current_sales < previous_sales
"""


def stores_with_falling_sales(spark: SparkSession, base: str, year: int = 2025, root: str | None = None) -> DataFrame:
    """Stores whose sales fell against the year before, from the warehouse under ``root`` or a newly loaded one."""
    if root is None:
        root = new_run_folder(spark, "sales-mart")
        build_sales_mart(spark, base, root)
    return query_warehouse(spark, root, FALLING_STORES, year=year)


def monthly_area_overview(spark: SparkSession, base: str) -> DataFrame:
    """Sales, cold storage and dated posts of each calendar month side by side."""
    src = SourceTables(spark, base)
    files = landing(spark, base)
    summary = daily_sensor_summary(sensor_files(files)).checkpoint()
    posts = nonblank_posts(posts_with_written_dates(files))
    return O.monthly_area_overview(S.fact_sales_plan(S.SalesSources(src)), summary, read_table(spark, base, "zone_limits"),
                                   posts, read_table(spark, base, LEXICON_TABLE))


def serve_dashboard_reports(spark: SparkSession, base: str) -> DataFrame:
    """Load the whole warehouse into a new folder, then answer all reports from it."""
    root = new_run_folder(spark, "dashboard")
    build_sales_mart(spark, base, root)
    build_lake_marts(spark, base, root)
    return dashboard_reports(spark, root)


# SQL statements of the stored tables (DuckDB dialect).

CURRENT_ORDER_LINES_SQL = """
SELECT salesorderdetailid, salesorderid, productid, orderqty AS qtyproduct, unitprice, unitpricediscount AS unitpricedisc, modifieddate
FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM raw_salesorderdetail ORDER BY salesorderdetailid, modifieddate DESC)
"""

LATE_SALES_SQL = """
WITH customers AS (
  SELECT customerid, greatest(strftime(c.modifieddate, '%Y-%m'), strftime(p.modifieddate, '%Y-%m')) AS month
  FROM raw_customer c JOIN raw_person p ON c.personid = p.businessentityid
), employees AS (
  SELECT DISTINCT e.businessentityid AS id
  FROM raw_employee e JOIN raw_person p USING (businessentityid)
  JOIN raw_employeedepartmenthistory h ON h.businessentityid = e.businessentityid AND h.enddate IS NULL
  JOIN raw_department d ON d.departmentid = h.departmentid
), checked AS (
  SELECT strftime(h.orderdate, '%Y-%m') AS order_month, d.orderqty * (d.unitprice - d.unitpricediscount) AS amount,
         [strftime(p.modifieddate, '%Y-%m'), c.month, strftime(s.modifieddate, '%Y-%m'), strftime(v.modifieddate, '%Y-%m')] AS months,
         (d.productid IS NULL OR p.productid IS NOT NULL) AND (h.customerid IS NULL OR c.customerid IS NOT NULL)
         AND (rc.storeid IS NULL OR s.businessentityid IS NOT NULL) AND (pv.businessentityid IS NULL OR v.businessentityid IS NOT NULL)
         AND (h.salespersonid IS NULL OR e.id IS NOT NULL) AS complete
  FROM raw_salesorderdetail d JOIN raw_salesorderheader h USING (salesorderid)
  LEFT JOIN raw_customer rc ON rc.customerid = h.customerid
  LEFT JOIN raw_productvendor pv ON pv.productid = d.productid
  LEFT JOIN raw_product p ON p.productid = d.productid
  LEFT JOIN customers c ON c.customerid = h.customerid
  LEFT JOIN raw_store s ON s.businessentityid = rc.storeid
  LEFT JOIN raw_vendor v ON v.businessentityid = pv.businessentityid
  LEFT JOIN employees e ON e.id = h.salespersonid
)
SELECT order_month, CASE WHEN complete THEN greatest(order_month, list_max(months)) END AS load_month,
       count(*) AS fact_rows, CAST(sum(amount) AS DECIMAL(38,4)) AS total_sales
FROM checked GROUP BY ALL
"""
