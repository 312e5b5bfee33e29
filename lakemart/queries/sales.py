"""Sales mart queries over the raw OLTP snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.merged_table import latest
from lakemart.plans import sales as S
from lakemart.plans.calendar import calendar_covering
from lakemart.plans.jobs import SALES_DIMENSIONS, load_sales_facts
from lakemart.session import new_run_folder
from lakemart.sources.tables import SourceTables
from lakemart.storage import Layout


def _src(spark: SparkSession, base: str, **kw) -> S.SalesSources:
    return S.SalesSources(SourceTables(spark, base), **kw)


def dim_product(spark: SparkSession, base: str) -> DataFrame:
    return S.dim_product(SourceTables(spark, base).raw_product)


def dim_store(spark: SparkSession, base: str) -> DataFrame:
    return S.dim_store(SourceTables(spark, base).raw_store)


def dim_vendor(spark: SparkSession, base: str) -> DataFrame:
    return S.dim_vendor(SourceTables(spark, base).raw_vendor)


def dim_customer(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return S.dim_customer(t.raw_customer, t.raw_person)


def dim_employee(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return S.dim_employee(t.raw_employee, t.raw_person, t.raw_employeedepartmenthistory,
                          t.raw_department)


def order_lines(spark: SparkSession, base: str) -> DataFrame:
    return S.order_lines(SourceTables(spark, base).raw_salesorderdetail)


def order_headers(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return S.order_headers(t.raw_salesorderheader, t.raw_customer)


def lines_with_orders(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    return S.lines_with_orders(S.order_lines(t.raw_salesorderdetail),
                               S.order_headers(t.raw_salesorderheader, t.raw_customer))


def lines_with_vendors(spark: SparkSession, base: str) -> DataFrame:
    t = SourceTables(spark, base)
    lwo = S.lines_with_orders(S.order_lines(t.raw_salesorderdetail),
                              S.order_headers(t.raw_salesorderheader, t.raw_customer))
    return S.lines_with_vendors(lwo, t.raw_productvendor)


def fact_sales_rows(spark: SparkSession, base: str) -> DataFrame:
    """Load the sales fact and its rejects into a new folder and return the stored fact rows."""
    layout = Layout(new_run_folder(spark, "fact-sales"))
    load_sales_facts(spark, S.sales_candidates(_src(spark, base)), layout, append=True)
    return spark.read.parquet(layout.warehouse("fact_sales"))


def check_fact_sales_keys(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    dims = src.dims()
    calendar = calendar_covering(src.header(), "orderdate")
    # A repeated dimension row is a finding of its own; it must not repeat the candidates.
    once = {name: dim.dropDuplicates([SALES_DIMENSIONS[name]]) for name, dim in dims.items()}
    cands = S.sales_candidates(src, dims=once, calendar=calendar)
    return S.check_fact_sales_keys(cands, dims, calendar)


def sales_by_product(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    """Total sales per product name; a falsy ``year`` means every year."""
    if year:
        return sales_by_product_year(spark, base, year)
    src = _src(spark, base)
    return S.sales_by_product(S.fact_sales_plan(src), S.dim_product(src.tables.raw_product))


def sales_by_product_year(spark: SparkSession, base: str, year: int = 2024) -> DataFrame:
    """Total sales per product name for one order year (the filter reaches the header scan)."""
    src = _src(spark, base, order_from=dt.date(year, 1, 1), order_until=dt.date(year + 1, 1, 1))
    return S.sales_by_product(S.fact_sales_plan(src), S.dim_product(src.tables.raw_product))


def sales_by_product_by_year(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    return S.sales_by_product_by_year(S.fact_sales_plan(src), S.dim_product(src.tables.raw_product))


def sales_one_vendor(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    return S.sales_by_product(S.fact_sales_plan(src, one_vendor=True),
                              S.dim_product(src.tables.raw_product))


def sales_discount_as_rate(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    return S.sales_discount_as_rate(S.fact_sales_plan(src), S.dim_product(src.tables.raw_product))


def sales_by_month(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_by_month(S.fact_sales_plan(_src(spark, base)))


def reconcile_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    return S.reconcile_sales_fact(_src(spark, base))


def sales_by_employee(spark: SparkSession, base: str) -> DataFrame:
    return S.sales_by_employee(S.fact_sales_plan(_src(spark, base)))


def sales_by_store(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    return S.sales_by_store(S.fact_sales_plan(src), S.dim_store(src.tables.raw_store))


def sales_by_vendor(spark: SparkSession, base: str) -> DataFrame:
    src = _src(spark, base)
    return S.sales_by_vendor(S.fact_sales_plan(src), S.dim_vendor(src.tables.raw_vendor))


# --------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), over tables registered as
# views under their source names.
# --------------------------------------------------------------------------

def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products found in one order, by the current version of each order line."""
    lines = latest(S.line_versions(SourceTables(spark, base).raw_salesorderdetail), "salesorderdetailid", "modifieddate")
    return S.products_bought_together(lines)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT salesorderid, productid
  FROM (SELECT DISTINCT ON (salesorderdetailid) * FROM raw_salesorderdetail ORDER BY salesorderdetailid, modifieddate DESC)
), holders AS (SELECT productid, count(*) AS orders FROM bought GROUP BY productid)
SELECT a.productid AS productid_a, b.productid AS productid_b, count(*) AS orders_together,
       count(*) * (SELECT count(DISTINCT salesorderid) FROM bought)::DOUBLE / (any_value(ha.orders)::DOUBLE * any_value(hb.orders)) AS lift
FROM bought a JOIN bought b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
JOIN holders ha ON ha.productid = a.productid JOIN holders hb ON hb.productid = b.productid
GROUP BY a.productid, b.productid
"""

DIM_PRODUCT_SQL = "SELECT productid, name, color, size, weight FROM raw_product"

DIM_STORE_SQL = "SELECT businessentityid AS storeid, name AS storename FROM raw_store"

DIM_VENDOR_SQL = "SELECT businessentityid AS vendorid, name AS vendorname FROM raw_vendor"

DIM_CUSTOMER_SQL = """
SELECT c.customerid, p.firstname || ' ' || p.lastname AS name, p.title,
       p.additionalcontactinfo AS demographic
FROM raw_customer c JOIN raw_person p ON c.personid = p.businessentityid
"""

DIM_EMPLOYEE_SQL = """
SELECT e.businessentityid AS employeeid, p.firstname || ' ' || p.lastname AS fullname,
       e.jobtitle, d.name AS department
FROM raw_employee e
JOIN raw_person p ON e.businessentityid = p.businessentityid
JOIN raw_employeedepartmenthistory h ON e.businessentityid = h.businessentityid AND h.enddate IS NULL
JOIN raw_department d ON h.departmentid = d.departmentid
"""

ORDER_LINES_SQL = """
SELECT salesorderdetailid, salesorderid, productid, orderqty AS qtyproduct, unitprice,
       unitpricediscount AS unitpricedisc
FROM raw_salesorderdetail
"""

ORDER_HEADERS_SQL = """
SELECT h.salesorderid, h.orderdate, h.customerid, c.storeid, h.salespersonid AS employeeid
FROM raw_salesorderheader h LEFT JOIN raw_customer c ON h.customerid = c.customerid
"""

LINES_WITH_ORDERS_SQL = f"""
SELECT l.salesorderdetailid, l.salesorderid, l.productid, l.qtyproduct, l.unitprice,
       l.unitpricedisc, h.orderdate, h.customerid, h.storeid, h.employeeid
FROM ({ORDER_LINES_SQL}) l JOIN ({ORDER_HEADERS_SQL}) h ON l.salesorderid = h.salesorderid
"""

LINES_WITH_VENDORS_SQL = f"""
SELECT x.salesorderdetailid, x.salesorderid, x.productid, pv.businessentityid AS vendorid,
       x.qtyproduct, x.unitprice, x.unitpricedisc, x.orderdate, x.customerid, x.storeid,
       x.employeeid
FROM ({LINES_WITH_ORDERS_SQL}) x LEFT JOIN raw_productvendor pv ON x.productid = pv.productid
"""


def _fact_sales_cte(vendor_join: str) -> str:
    return f"""
WITH lwo AS ({LINES_WITH_ORDERS_SQL}),
pv AS ({vendor_join}),
cand AS (
  SELECT lwo.*, pv.vendorid,
         CAST(year(orderdate) * 10000 + month(orderdate) * 100 + day(orderdate) AS INTEGER) AS datekey,
         CAST(qtyproduct * (unitprice - unitpricedisc) AS DECIMAL(38,4)) AS totalpenjualan
  FROM lwo LEFT JOIN pv ON lwo.productid = pv.productid
),
cal_end AS (SELECT greatest(coalesce(max(year(orderdate)), 2025), 2025) AS y FROM raw_salesorderheader),
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey
  FROM cal_end, range(DATE '2010-01-01', make_date(cal_end.y, 12, 31) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
fact AS (
  SELECT * FROM cand
  WHERE (productid IS NULL OR productid IN (SELECT productid FROM ({DIM_PRODUCT_SQL})))
    AND (customerid IS NULL OR customerid IN (SELECT customerid FROM ({DIM_CUSTOMER_SQL})))
    AND (storeid IS NULL OR storeid IN (SELECT storeid FROM ({DIM_STORE_SQL})))
    AND (vendorid IS NULL OR vendorid IN (SELECT vendorid FROM ({DIM_VENDOR_SQL})))
    AND (employeeid IS NULL OR employeeid IN (SELECT employeeid FROM ({DIM_EMPLOYEE_SQL})))
    AND (datekey IN (SELECT datekey FROM cal))
)
"""


FACT_SALES_CTE = _fact_sales_cte(
    "SELECT productid, businessentityid AS vendorid FROM raw_productvendor")
FACT_SALES_ONE_VENDOR_CTE = _fact_sales_cte(
    "SELECT productid, min(businessentityid) AS vendorid FROM raw_productvendor GROUP BY productid")

SALES_BY_PRODUCT_SQL = FACT_SALES_CTE + """
SELECT p.name AS product_category, CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales
FROM fact f JOIN raw_product p ON f.productid = p.productid
GROUP BY p.name
"""

SALES_BY_PRODUCT_2024_SQL = FACT_SALES_CTE + """
SELECT p.name AS product_category, CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales
FROM fact f JOIN raw_product p ON f.productid = p.productid
WHERE f.datekey BETWEEN 20240101 AND 20241231
GROUP BY p.name
"""

SALES_BY_PRODUCT_BY_YEAR_SQL = FACT_SALES_CTE + """
SELECT CAST(f.datekey // 10000 AS INTEGER) AS year, p.name AS product_category,
       CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales
FROM fact f JOIN raw_product p ON f.productid = p.productid
GROUP BY 1, 2
"""

SALES_ONE_VENDOR_SQL = FACT_SALES_ONE_VENDOR_CTE + """
SELECT p.name AS product_category, CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales
FROM fact f JOIN raw_product p ON f.productid = p.productid
GROUP BY p.name
"""

SALES_DISCOUNT_AS_RATE_SQL = FACT_SALES_CTE + """
SELECT p.name AS product_category,
       CAST(sum(CAST(f.qtyproduct AS DECIMAL(10,0)) * CAST(f.unitprice AS DECIMAL(18,4))
                * CAST(1 - f.unitpricedisc AS DECIMAL(8,4))) AS DECIMAL(38,8)) AS total_sales
FROM fact f JOIN raw_product p ON f.productid = p.productid
GROUP BY p.name
"""

SALES_BY_EMPLOYEE_SQL = FACT_SALES_CTE + """
SELECT employeeid, CAST(sum(totalpenjualan) AS DECIMAL(38,4)) AS total_sales,
       count(*) AS fact_rows
FROM fact WHERE employeeid IS NOT NULL GROUP BY employeeid
"""

SALES_BY_STORE_SQL = FACT_SALES_CTE + """
SELECT f.storeid, s.name AS storename, CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales,
       count(*) AS fact_rows
FROM fact f JOIN raw_store s ON f.storeid = s.businessentityid
GROUP BY f.storeid, s.name
"""

SALES_BY_MONTH_SQL = FACT_SALES_CTE + """
SELECT CAST(datekey // 10000 AS INTEGER) AS year, CAST(datekey // 100 % 100 AS INTEGER) AS month,
       CAST(sum(totalpenjualan) AS DECIMAL(38,4)) AS total_sales, count(*) AS line_count
FROM fact GROUP BY 1, 2
"""

RECONCILE_SALES_FACT_SQL = FACT_SALES_CTE + """,
lines AS (
  SELECT *, CAST(orderqty * (unitprice - unitpricediscount) AS DECIMAL(38,4)) AS amount FROM raw_salesorderdetail
),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY salesorderdetailid ORDER BY modifieddate DESC NULLS LAST,
                               salesorderid DESC NULLS LAST, amount DESC NULLS LAST) AS version
  FROM lines
),
parts AS (
  SELECT year(h.orderdate) AS year, 'lines' AS part, v.amount FROM versions v JOIN raw_salesorderheader h USING (salesorderid)
  UNION ALL
  SELECT year(h.orderdate), 'current', v.amount FROM versions v JOIN raw_salesorderheader h USING (salesorderid) WHERE version = 1
  UNION ALL
  SELECT year(orderdate), 'candidates', totalpenjualan FROM cand
  UNION ALL
  SELECT year(orderdate), 'fact', totalpenjualan FROM fact
),
sums AS (
  SELECT year, coalesce(sum(amount) FILTER (part = 'current'), 0) AS current_total,
         coalesce(sum(amount) FILTER (part = 'lines'), 0) AS lines_total,
         coalesce(sum(amount) FILTER (part = 'candidates'), 0) AS candidates_total,
         coalesce(sum(amount) FILTER (part = 'fact'), 0) AS fact_total
  FROM parts GROUP BY year
)
SELECT year, CAST(current_total AS DECIMAL(38,4)) AS current_total, CAST(lines_total - current_total AS DECIMAL(38,4)) AS repeat_total,
       CAST(candidates_total - lines_total AS DECIMAL(38,4)) AS vendor_total,
       CAST(candidates_total - fact_total AS DECIMAL(38,4)) AS rejected_total, CAST(fact_total AS DECIMAL(38,4)) AS fact_total
FROM sums
"""

SALES_BY_VENDOR_SQL = FACT_SALES_CTE + """
SELECT f.vendorid, v.name AS vendorname, CAST(sum(f.totalpenjualan) AS DECIMAL(38,4)) AS total_sales,
       count(*) AS fact_rows
FROM fact f JOIN raw_vendor v ON f.vendorid = v.businessentityid
GROUP BY f.vendorid, v.name
"""


def sales_rejects_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Rejected fact candidates per first failing dimension key, with their sales amount."""
    cands = S.sales_candidates(_src(spark, base))
    return S.rejected_sales(cands).groupBy("reject_key").agg(
        F.count(F.lit(1)).alias("rejected_rows"),
        F.sum("totalpenjualan").cast("decimal(38,4)").alias("rejected_sales"))


def _key_violations_sql() -> str:
    dims = [("dim_product", "productid", DIM_PRODUCT_SQL), ("dim_customer", "customerid", DIM_CUSTOMER_SQL),
            ("dim_store", "storeid", DIM_STORE_SQL), ("dim_vendor", "vendorid", DIM_VENDOR_SQL),
            ("dim_employee", "employeeid", DIM_EMPLOYEE_SQL), ("dim_date", "datekey", "SELECT datekey FROM cal")]
    primary = [f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'primary' AS kind, "
               f"CAST({k} AS BIGINT) AS key_value, count(*) AS row_count FROM ({q}) GROUP BY {k} HAVING count(*) > 1"
               for t, k, q in dims]
    foreign = [f"SELECT 'fact_sales', '{k}', 'foreign', CAST({k} AS BIGINT), count(*) FROM cand "
               f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM ({q}) WHERE {k} IS NOT NULL) GROUP BY {k}"
               for _, k, q in dims]
    return FACT_SALES_CTE + "\n" + "\nUNION ALL\n".join(primary + foreign)


# Primary-key duplicates of the dimensions and fact keys missing from them.
CHECK_FACT_SALES_KEYS_SQL = _key_violations_sql()
