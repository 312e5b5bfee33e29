"""Sales mart: dimensions, the sales fact and the sales reports.

Plan shape (the only large-to-large join is order lines with order headers):

* Customer-side facts are settled at header grain, before lines are joined:
  headers pick up the customer's store and whether the customer and the store
  exist in their dimensions.  The big line table is therefore shuffled once
  (on ``salesorderid``) instead of once per dimension key it must check.
* Catalogue tables (product, vendor, product-vendor, employee, department)
  have a fixed size per scale; Spark broadcasts them through its size
  threshold (``spark.sql.autoBroadcastJoinThreshold``) and AQE, so a hot
  product (one product may carry a tenth of all lines) never meets a shuffle.
* Sums are exact decimals; partial aggregation runs before every shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key
from lakemart.functions.numbers import line_total, line_total_rate
from lakemart.functions.text import full_name
from lakemart.merged_table import MergedTable
from lakemart.plans.calendar import CALENDAR_START
from lakemart.schemas import CURRENT_ORDER_LINES
from lakemart.sources.tables import SourceTables

def date_key_of(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


# Dimension foreign keys of the sales fact, in the order rejects report them.
FACT_SALES_KEYS = ("productid", "customerid", "storeid", "vendorid", "employeeid", "datekey")

FACT_SALES_COLUMNS = ("factid", "productid", "customerid", "storeid", "vendorid", "employeeid",
                      "datekey", "qtyproduct", "unitprice", "unitpricedisc", "totalpenjualan")


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def dim_product(product: DataFrame) -> DataFrame:
    """Product dimension: id, name, color, size, weight copied as stored."""
    return product.select("productid", "name", "color", "size", "weight")


def dim_store(store: DataFrame) -> DataFrame:
    """Store dimension: ``businessentityid`` -> storeid, ``name`` -> storename."""
    return store.select(F.col("businessentityid").alias("storeid"), F.col("name").alias("storename"))


def dim_vendor(vendor: DataFrame) -> DataFrame:
    """Vendor dimension: ``businessentityid`` -> vendorid, ``name`` -> vendorname."""
    return vendor.select(F.col("businessentityid").alias("vendorid"), F.col("name").alias("vendorname"))


def dim_customer(customer: DataFrame, person: DataFrame) -> DataFrame:
    """Customers that have a person record, with full name, title and contact details."""
    c = customer.select("customerid", "personid")
    p = person.select("businessentityid", "firstname", "lastname", "title", "additionalcontactinfo")
    return (c.join(p, c.personid == p.businessentityid, "inner")
            .select("customerid", full_name(F.col("firstname"), F.col("lastname")).alias("name"),
                    "title", F.col("additionalcontactinfo").alias("demographic")))


def dim_employee(employee: DataFrame, person: DataFrame, history: DataFrame,
                 department: DataFrame) -> DataFrame:
    """Employees with their current department assignments (``enddate IS NULL``).

    One row per open assignment: an employee with two open assignments gives
    two rows, one with none is absent.
    """
    e = employee.select("businessentityid", "jobtitle")
    p = person.select(F.col("businessentityid").alias("pid"), "firstname", "lastname")
    h = history.filter(F.col("enddate").isNull()).select(
        F.col("businessentityid").alias("hid"), F.col("departmentid"))
    d = department.select(F.col("departmentid").alias("did"), F.col("name").alias("department"))
    return (e.join(p, e.businessentityid == p.pid, "inner")
            .join(h, e.businessentityid == h.hid, "inner")
            .join(d, h.departmentid == d.did, "inner")
            .select(F.col("businessentityid").alias("employeeid"),
                    full_name(F.col("firstname"), F.col("lastname")).alias("fullname"),
                    "jobtitle", "department"))


# --------------------------------------------------------------------------
# Order lines and headers
# --------------------------------------------------------------------------

def order_lines(detail: DataFrame) -> DataFrame:
    """Order lines under warehouse names; every source row, repeats included."""
    return detail.select("salesorderdetailid", "salesorderid", "productid",
                         F.col("orderqty").alias("qtyproduct"), "unitprice",
                         F.col("unitpricediscount").alias("unitpricedisc"))


def line_versions(detail: DataFrame) -> DataFrame:
    """Order lines with the time of their last change; a corrected line has a row for each version."""
    return detail.select("salesorderdetailid", "salesorderid", "productid", F.col("orderqty").alias("qtyproduct"),
                         "unitprice", F.col("unitpricediscount").alias("unitpricedisc"), "modifieddate")


def current_lines_table(spark: SparkSession, path: str, rows_per_part: int = 1 << 22) -> MergedTable:
    """The stored table of current order lines, one row per line id."""
    return MergedTable(spark, path, CURRENT_ORDER_LINES, "salesorderdetailid", "modifieddate", rows_per_part)


def merge_months(table: MergedTable, versions: DataFrame) -> None:
    """Merge line versions month by month of their last change, oldest first.

    Each month is a range of ``modifieddate`` that reaches the scan, so a month
    reads its own row groups only.
    """
    first, last = versions.agg(F.min("modifieddate"), F.max("modifieddate")).first()
    month = first and first.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while month and month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        table.merge(versions.where((F.col("modifieddate") >= _ntz(month.date())) & (F.col("modifieddate") < _ntz(following.date()))))
        month = following


def order_headers(header: DataFrame, customer: DataFrame) -> DataFrame:
    """Order headers with the customer's store and the salesperson as employee.

    Left join on ``customerid``: unknown customers keep their orders with a
    null store.
    """
    h = header.select("salesorderid", "orderdate", "customerid",
                      F.col("salespersonid").alias("employeeid"))
    c = customer.select(F.col("customerid").alias("cid"), "storeid")
    return (h.join(c, h.customerid == c.cid, "left")
            .select("salesorderid", "orderdate", "customerid", "storeid", "employeeid"))


def lines_with_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines joined to their headers; lines without a header drop out."""
    return (lines.join(headers, "salesorderid", "inner")
            .select("salesorderdetailid", "salesorderid", "productid", "qtyproduct", "unitprice",
                    "unitpricedisc", "orderdate", "customerid", "storeid", "employeeid"))


def lines_with_vendors(lines: DataFrame, productvendor: DataFrame,
                       one_vendor: bool = False) -> DataFrame:
    """Attach vendors by product; a product with n vendors repeats the line n times.

    With ``one_vendor=True`` each line takes only its product's lowest vendor id.
    Lines whose product has no vendor keep a null ``vendorid``.
    """
    pv = productvendor.select(F.col("productid").alias("pv_productid"),
                              F.col("businessentityid").alias("vendorid"))
    if one_vendor:
        pv = pv.groupBy("pv_productid").agg(F.min("vendorid").alias("vendorid"))
    return (lines.join(pv, lines.productid == pv.pv_productid, "left")
            .select("salesorderdetailid", "salesorderid", "productid", "vendorid", "qtyproduct",
                    "unitprice", "unitpricedisc", "orderdate", "customerid", "storeid",
                    "employeeid"))


# --------------------------------------------------------------------------
# Sales fact
# --------------------------------------------------------------------------

def _ntz(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


class SalesSources:
    """The raw tables the sales mart reads, optionally restricted to an order-date range.

    The date range is applied to the header scan (it reaches the Parquet
    reader as a pushed filter), so a one-year report never joins other years.
    """

    def __init__(self, tables: SourceTables, order_from: dt.date | None = None,
                 order_until: dt.date | None = None):
        self.tables = tables
        self.order_from = order_from
        self.order_until = order_until

    def header(self) -> DataFrame:
        h = self.tables.raw_salesorderheader
        # Literals typed like the column (timestamp without zone), so the
        # comparison needs no cast and reaches the Parquet scan.
        if self.order_from is not None:
            h = h.filter(F.col("orderdate") >= _ntz(self.order_from))
        if self.order_until is not None:
            h = h.filter(F.col("orderdate") < _ntz(self.order_until))
        return h

    def dims(self) -> dict[str, DataFrame]:
        t = self.tables
        return {
            "dim_product": dim_product(t.raw_product),
            "dim_customer": dim_customer(t.raw_customer, t.raw_person),
            "dim_store": dim_store(t.raw_store),
            "dim_vendor": dim_vendor(t.raw_vendor),
            "dim_employee": dim_employee(t.raw_employee, t.raw_person,
                                         t.raw_employeedepartmenthistory, t.raw_department),
        }


def _key_set(df: DataFrame, key: str, flag: str, unique: bool = False) -> DataFrame:
    """Non-null values of a dimension key with a presence flag.

    ``unique`` skips the de-duplication for dimensions whose keys are unique
    by construction (one row per source key), saving an aggregation.
    """
    keys = df.select(F.col(key).alias(f"{flag}_key")).where(F.col(f"{flag}_key").isNotNull())
    return (keys if unique else keys.distinct()).withColumn(flag, F.lit(True))


def sales_candidates(src: SalesSources, one_vendor: bool = False,
                     dims: dict[str, DataFrame] | None = None,
                     calendar: DataFrame | None = None) -> DataFrame:
    """Fact candidates at line x vendor grain, with one presence flag per dimension key.

    Columns: the fact columns (without ``factid``) plus ``in_<key>`` flags
    (true when the key is null or found).  Without an explicit calendar
    every order date counts as known, as in a calendar that covers the orders.
    ``dims`` from :meth:`SalesSources.dims` hold one row per source key,
    except the employee dimension, whose keys are de-duplicated.
    """
    t = src.tables
    dims = dims or src.dims()
    header = src.header()

    # Header grain: customer, store and employee checks (headers are far
    # smaller than lines, so these joins shuffle the small side).
    customer = t.raw_customer.select("customerid", "storeid")
    cust_keys = _key_set(dims["dim_customer"], "customerid", "ok_customer", unique=True)
    store_keys = _key_set(dims["dim_store"], "storeid", "ok_store", unique=True)
    cust = (customer.join(cust_keys, customer.customerid == cust_keys.ok_customer_key, "left")
            .join(store_keys, customer.storeid == store_keys.ok_store_key, "left")
            .select(F.col("customerid").alias("cid"), "storeid",
                    F.coalesce("ok_customer", F.lit(False)).alias("cust_found"),
                    F.coalesce("ok_store", F.lit(False)).alias("store_found")))
    h = header.select("salesorderid", "orderdate", "customerid",
                      F.col("salespersonid").alias("employeeid"))
    headers = (h.join(cust, h.customerid == cust.cid, "left")
               .select("salesorderid", "orderdate", "customerid", "storeid", "employeeid",
                       (F.col("customerid").isNull() | F.coalesce("cust_found", F.lit(False)))
                       .alias("in_customerid"),
                       (F.col("storeid").isNull() | F.coalesce("store_found", F.lit(False)))
                       .alias("in_storeid")))

    lines = order_lines(t.raw_salesorderdetail)
    joined = lines.join(headers, "salesorderid", "inner")

    pv = t.raw_productvendor.select(F.col("productid").alias("pv_productid"),
                                    F.col("businessentityid").alias("vendorid"))
    if one_vendor:
        pv = pv.groupBy("pv_productid").agg(F.min("vendorid").alias("vendorid"))
    with_vendor = joined.join(pv, joined.productid == pv.pv_productid, "left")

    small_keys = {
        "productid": _key_set(dims["dim_product"], "productid", "ok_product", unique=True),
        "vendorid": _key_set(dims["dim_vendor"], "vendorid", "ok_vendor", unique=True),
        "employeeid": _key_set(dims["dim_employee"], "employeeid", "ok_employee"),
    }
    df = with_vendor.withColumn("datekey", date_key(F.col("orderdate"))) \
        .withColumn("totalpenjualan", line_total(F.col("qtyproduct"), F.col("unitprice"),
                                                 F.col("unitpricedisc")))
    if calendar is None:
        df = df.withColumn("in_datekey", F.lit(True))
    else:
        small_keys["datekey"] = _key_set(calendar, "datekey", "ok_date", unique=True)
    for key, keys in small_keys.items():
        flag = keys.columns[1]
        df = df.join(keys, df[key] == keys[f"{flag}_key"], "left") \
            .withColumn(f"in_{key}", F.col(key).isNull() | F.coalesce(F.col(flag), F.lit(False))) \
            .drop(flag, f"{flag}_key")
    return df.select("salesorderdetailid", "salesorderid", "productid", "customerid", "storeid",
                     "vendorid", "employeeid", "datekey", "orderdate", "qtyproduct", "unitprice",
                     "unitpricedisc", "totalpenjualan",
                     *[f"in_{k}" for k in FACT_SALES_KEYS])


def failed_keys(df: DataFrame) -> Column:
    """``array<string>`` of the dimension keys a candidate row fails, in key order."""
    return F.filter(F.array(*[F.when(~F.col(f"in_{k}"), F.lit(k)) for k in FACT_SALES_KEYS]),
                    lambda x: x.isNotNull())


def kept_sales(candidates: DataFrame) -> DataFrame:
    """Candidates whose every non-null key exists in its dimension."""
    ok = F.lit(True)
    for k in FACT_SALES_KEYS:
        ok = ok & F.col(f"in_{k}")
    return candidates.filter(ok)


def rejected_sales(candidates: DataFrame) -> DataFrame:
    """Candidates with a missing dimension key, with the failing keys.

    ``reject_key`` is the first failing key; ``failed_keys`` lists them all.
    """
    bad = F.lit(False)
    for k in FACT_SALES_KEYS:
        bad = bad | ~F.col(f"in_{k}")
    fails = failed_keys(candidates)
    return candidates.filter(bad).select(
        *[c for c in candidates.columns if not c.startswith("in_")],
        fails[0].alias("reject_key"), fails.alias("failed_keys"))


def fact_sales(kept: DataFrame, id_base: int | Column = 1) -> DataFrame:
    """Kept candidates as fact rows; ``factid`` is distinct (not dense) per evaluation.

    Materialize the result once (write it, or checkpoint it) before using
    ``factid`` elsewhere: the ids come from ``monotonically_increasing_id``.
    """
    base = id_base if isinstance(id_base, Column) else F.lit(id_base)
    return kept.select((base + F.monotonically_increasing_id()).alias("factid"),
                       *[c for c in FACT_SALES_COLUMNS if c != "factid"])


def fact_sales_plan(src: SalesSources, one_vendor: bool = False) -> DataFrame:
    """Lazy sales fact without ``factid``: the rows reports aggregate."""
    return kept_sales(sales_candidates(src, one_vendor=one_vendor))


# --------------------------------------------------------------------------
# Key checks
# --------------------------------------------------------------------------

def check_fact_sales_keys(candidates: DataFrame, dims: dict[str, DataFrame],
                          calendar: DataFrame) -> DataFrame:
    """Primary-key and foreign-key violations of the sales star.

    ``primary``: a dimension key value held by more than one row.
    ``foreign``: a non-null fact key value absent from its dimension, with the
    number of candidate rows holding it.  Null foreign keys are never reported.
    Each check is one aggregation with partial aggregation before the shuffle.
    """
    dim_keys = [("dim_product", "productid"), ("dim_customer", "customerid"),
                ("dim_store", "storeid"), ("dim_vendor", "vendorid"),
                ("dim_employee", "employeeid")]
    frames = dict(dims, dim_date=calendar)
    primary = None
    for table, key in dim_keys + [("dim_date", "datekey")]:
        dup = (frames[table].groupBy(F.col(key).cast("bigint").alias("key_value")).count()
               .where(F.col("count") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                       F.lit("primary").alias("kind"), "key_value",
                       F.col("count").alias("row_count")))
        primary = dup if primary is None else primary.unionByName(dup)

    failing = F.filter(F.array(*[
        F.when(~F.col(f"in_{k}"), F.struct(F.lit(k).alias("column_name"),
                                           F.col(k).cast("bigint").alias("key_value")))
        for k in FACT_SALES_KEYS]), lambda x: x.isNotNull())
    foreign = (candidates.select(F.explode(failing).alias("f"))
               .groupBy("f.column_name", "f.key_value").count()
               .select(F.lit("fact_sales").alias("table_name"), "column_name",
                       F.lit("foreign").alias("kind"), "key_value",
                       F.col("count").alias("row_count")))
    return primary.unionByName(foreign)


# --------------------------------------------------------------------------
# Reports over the sales fact
# --------------------------------------------------------------------------

def sales_by_product(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per product name (called its category), largest first."""
    p = products.select(F.col("productid").alias("p_productid"), "name")
    return (fact.join(p, fact.productid == p.p_productid, "inner")
            .groupBy(F.col("name").alias("product_category"))
            .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"))
            .orderBy(F.desc_nulls_first("total_sales")))


def sales_by_product_by_year(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per order year and product name."""
    p = products.select(F.col("productid").alias("p_productid"), "name")
    return (fact.join(p, fact.productid == p.p_productid, "inner")
            .groupBy(F.floor(F.col("datekey") / 10000).cast("int").alias("year"),
                     F.col("name").alias("product_category"))
            .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales")))


def sales_discount_as_rate(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per product name with the discount applied as a rate."""
    p = products.select(F.col("productid").alias("p_productid"), "name")
    total = line_total_rate(F.col("qtyproduct"), F.col("unitprice"), F.col("unitpricedisc"))
    return (fact.join(p, fact.productid == p.p_productid, "inner")
            .groupBy(F.col("name").alias("product_category"))
            .agg(F.sum(total).cast("decimal(38,8)").alias("total_sales")))


def sales_by_employee(fact: DataFrame) -> DataFrame:
    """Total sales and fact row count per salesperson."""
    return (fact.where(F.col("employeeid").isNotNull()).groupBy("employeeid")
            .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"),
                 F.count(F.lit(1)).alias("fact_rows")))


def sales_by_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales and fact row count per store, with the store name.

    Aggregates first, then joins the (much smaller) per-store totals to the
    store dimension.
    """
    totals = (fact.where(F.col("storeid").isNotNull()).groupBy("storeid")
              .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"),
                   F.count(F.lit(1)).alias("fact_rows")))
    return totals.join(stores.select("storeid", "storename"), "storeid", "inner") \
        .select("storeid", "storename", "total_sales", "fact_rows")


def sales_by_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Total sales attributed to each vendor, with the vendor name."""
    totals = (fact.where(F.col("vendorid").isNotNull()).groupBy("vendorid")
              .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"),
                   F.count(F.lit(1)).alias("fact_rows")))
    return totals.join(vendors.select("vendorid", "vendorname"), "vendorid", "inner") \
        .select("vendorid", "vendorname", "total_sales", "fact_rows")


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Total sales and fact row count per calendar month of the order date."""
    return (fact.groupBy(F.floor(F.col("datekey") / 10000).cast("int").alias("year"),
                         F.floor(F.col("datekey") / 100 % 100).cast("int").alias("month"))
            .agg(F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"), F.count("*").alias("line_count")))


def reconcile_sales_fact(src: SalesSources) -> DataFrame:
    """Per order year, what leads from the current order lines to the total of the sales fact.

    ``current + repeat + vendor - rejected = fact``: repeated and outdated
    versions of a line, copies for further vendors, and rows without a known key.
    """
    detail = src.tables.raw_salesorderdetail
    orders = src.header().select("salesorderid", F.year("orderdate").alias("year"))
    amount = line_total(F.col("orderqty"), F.col("unitprice"), F.col("unitpricediscount"))
    version = F.struct("modifieddate", "salesorderid", amount.alias("amount"))
    current = detail.groupBy("salesorderdetailid").agg(F.max(version).alias("line")).select("line.salesorderid", "line.amount")
    candidates = sales_candidates(src)
    known = F.forall(F.array(*[F.col(f"in_{k}") for k in FACT_SALES_KEYS]), lambda found: found)
    parts = (current.join(orders, "salesorderid").select("year", F.lit("current").alias("part"), "amount")
             .unionByName(detail.select("salesorderid", amount.alias("amount")).join(orders, "salesorderid")
                          .select("year", F.lit("lines").alias("part"), "amount"))
             .unionByName(candidates.select(F.year("orderdate").alias("year"), F.when(known, "fact").otherwise("rejected").alias("part"),
                                            F.col("totalpenjualan").alias("amount"))))
    total = lambda part: F.coalesce(F.sum(F.when(F.col("part") == part, F.col("amount"))), F.lit(0)).cast("decimal(38,4)").alias(part)
    sums = parts.groupBy("year").agg(*map(total, ("current", "lines", "fact", "rejected")))
    as_money = lambda column, name: column.cast("decimal(38,4)").alias(name)
    return sums.select("year", as_money(F.col("current"), "current_total"), as_money(F.col("lines") - F.col("current"), "repeat_total"),
                       as_money(F.col("fact") + F.col("rejected") - F.col("lines"), "vendor_total"),
                       as_money(F.col("rejected"), "rejected_total"), as_money(F.col("fact"), "fact_total"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the number of such orders and the lift.

    ``lines`` holds each order line once.  The lift compares that number with the one
    expected if products were bought independently; above 1 they go together.
    """
    bought = lines.select("salesorderid", "productid").distinct().checkpoint()
    holders = bought.groupBy("productid").agg(F.count("*").alias("orders"))
    orders = bought.select("salesorderid").distinct().count()
    a, b = (bought.select("salesorderid", F.col("productid").alias(f"productid_{side}")) for side in "ab")
    pairs = (a.join(b, "salesorderid").where("productid_a < productid_b")
             .groupBy("productid_a", "productid_b").agg(F.count("*").alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(holders.select(F.col("productid").alias(f"productid_{side}"), F.col("orders").alias(f"orders_{side}")), f"productid_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("productid_a", "productid_b", "orders_together", lift.alias("lift"))
