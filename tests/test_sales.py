"""Sales mart: every query against its SQL statement in DuckDB, plus unit cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.functions.numbers import line_total, line_total_rate
from lakemart.plans import calendar as C
from lakemart.plans import sales as S
from lakemart.queries import sales as Q
from lakemart.sources.tables import SALES_SOURCE_TABLES, SourceTables
from tests.conftest import duck_rows, rows_of

CASES = [
    (Q.dim_product, Q.DIM_PRODUCT_SQL),
    (Q.dim_store, Q.DIM_STORE_SQL),
    (Q.dim_vendor, Q.DIM_VENDOR_SQL),
    (Q.dim_customer, Q.DIM_CUSTOMER_SQL),
    (Q.dim_employee, Q.DIM_EMPLOYEE_SQL),
    (Q.order_lines, Q.ORDER_LINES_SQL),
    (Q.order_headers, Q.ORDER_HEADERS_SQL),
    (Q.lines_with_orders, Q.LINES_WITH_ORDERS_SQL),
    (Q.lines_with_vendors, Q.LINES_WITH_VENDORS_SQL),
    (Q.sales_by_product, Q.SALES_BY_PRODUCT_SQL),
    (Q.sales_by_product_year, Q.SALES_BY_PRODUCT_2024_SQL),
    (Q.sales_by_product_by_year, Q.SALES_BY_PRODUCT_BY_YEAR_SQL),
    (Q.sales_one_vendor, Q.SALES_ONE_VENDOR_SQL),
    (Q.sales_discount_as_rate, Q.SALES_DISCOUNT_AS_RATE_SQL),
    (Q.sales_by_employee, Q.SALES_BY_EMPLOYEE_SQL),
    (Q.sales_by_store, Q.SALES_BY_STORE_SQL),
    (Q.sales_by_vendor, Q.SALES_BY_VENDOR_SQL),
    (Q.sales_by_month, Q.SALES_BY_MONTH_SQL),
    (Q.reconcile_sales_fact, Q.RECONCILE_SALES_FACT_SQL),
    (Q.check_fact_sales_keys, Q.CHECK_FACT_SALES_KEYS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf_mid, query, sql):
    assert rows_of(query(spark, sf_mid)) == duck_rows(sql, sf_mid, list(SALES_SOURCE_TABLES))


def test_queries_on_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    for query, sql in CASES:
        assert rows_of(query(spark, odd)) == duck_rows(sql, odd, list(SALES_SOURCE_TABLES)), query


def test_line_totals_are_exact(spark):
    df = spark.createDataFrame([(2, Decimal("10.0000"), Decimal("0.1000"))],
                               "q int, p decimal(19,4), d decimal(19,4)")
    amount, rate = df.select(line_total(F.col("q"), F.col("p"), F.col("d")),
                             line_total_rate(F.col("q"), F.col("p"), F.col("d"))).first()
    assert amount == Decimal("19.8000")
    assert rate == Decimal("18.00000000")


def test_vendor_fan_out_repeats_lines(spark):
    lines = spark.createDataFrame(
        [(1, 10, 7, 2, Decimal("10"), Decimal("0.1"), dt.datetime(2024, 1, 1), 5, None, None)],
        "salesorderdetailid long, salesorderid long, productid long, qtyproduct int, "
        "unitprice decimal(19,4), unitpricedisc decimal(19,4), orderdate timestamp_ntz, "
        "customerid long, storeid long, employeeid long")
    pv = spark.createDataFrame([(7, 100), (7, 101)], "productid long, businessentityid long")
    out = S.lines_with_vendors(lines, pv).select("vendorid").collect()
    assert sorted(r.vendorid for r in out) == [100, 101]
    one = S.lines_with_vendors(lines, pv, one_vendor=True).select("vendorid").collect()
    assert [r.vendorid for r in one] == [100]


def test_calendar_default_and_extension(spark):
    cal = C.dim_date(spark)
    assert cal.count() == 5844
    headers = spark.createDataFrame([(dt.datetime(2026, 3, 1),)], "orderdate timestamp_ntz")
    ext = C.calendar_through_latest_year(headers, "orderdate")
    assert ext.agg(F.max("datekey")).first()[0] == 20261231


def test_rejects_plus_kept_equal_candidates(spark, sf_mid):
    src = S.SalesSources(SourceTables(spark, sf_mid))
    cands = S.sales_candidates(src)
    kept = S.kept_sales(cands).count()
    rejected = S.rejected_sales(cands)
    assert kept + rejected.count() == cands.count()
    assert rejected.filter(F.col("reject_key").isNull()).count() == 0


def test_key_check_reports_orphans_not_nulls(spark, sf_mid):
    out = Q.check_fact_sales_keys(spark, sf_mid)
    assert out.filter((F.col("kind") == "foreign") & F.col("key_value").isNull()).count() == 0
    foreign = {r.column_name for r in out.filter(F.col("kind") == "foreign").collect()}
    assert "customerid" in foreign or "employeeid" in foreign
