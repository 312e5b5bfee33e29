"""Sales facts whose dimension rows arrive late: they wait in a reject table until they are complete.

A line sold to a customer who isn't in the customer dimension yet must neither
be lost nor loaded with a dangling key.  Every load looks at the new orders and
at the lines that still wait, adds those whose dimension rows have all arrived
to the fact, and writes the others to a new waiting table with the keys that
they lack.  A log line written last makes both valid together, so a load that
broke off changes nothing and a month loaded again adds nothing.

Months are a column: loading five years at once takes the same Spark jobs as one
month and gives the same facts in the same ``load_month``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import date_key
from lakemart.functions.numbers import line_total
from lakemart.plans import sales as S
from lakemart.schemas import FACT_SALES
from lakemart.sources.tables import SourceTables
from lakemart.storage import Layout, append_table, read_stored, replace_partitions, replace_table

CANDIDATE = ("productid bigint, customerid bigint, storeid bigint, vendorid bigint, employeeid bigint, datekey int, "
             "qtyproduct int, unitprice decimal(19,4), unitpricedisc decimal(19,4), totalpenjualan decimal(38,4)")
CANDIDATE_COLUMNS = S.FACT_SALES_COLUMNS[1:]  # all but the row id
LOAD_MONTH = "load_month"


def _month(column: str):
    return F.date_format(column, "yyyy-MM")


def arrival_months(tables: SourceTables) -> dict[str, DataFrame]:
    """For each dimension key the month in which its row arrived, as ``(key, month)``; employees are there from the start."""
    by_entity = lambda table: table.select(F.col("businessentityid").alias("key"), _month("modifieddate").alias("month"))
    people = tables.raw_person.select(F.col("businessentityid").alias("personid"), _month("modifieddate").alias("known"))
    customers = tables.raw_customer.select("customerid", "personid", _month("modifieddate").alias("month"))
    employees = S.dim_employee(tables.raw_employee, tables.raw_person, tables.raw_employeedepartmenthistory, tables.raw_department)
    return {
        "productid": tables.raw_product.select(F.col("productid").alias("key"), _month("modifieddate").alias("month")),
        "customerid": customers.join(people, "personid").select(F.col("customerid").alias("key"), F.greatest("month", "known").alias("month")),
        "storeid": by_entity(tables.raw_store),
        "vendorid": by_entity(tables.raw_vendor),
        "employeeid": employees.select(F.col("employeeid").alias("key"), F.lit("").alias("month")),
    }


def last_arrival(tables: SourceTables) -> str:
    """The month by which all orders and dimension rows have arrived."""
    months = [frame.select("month") for frame in arrival_months(tables).values()]
    orders = tables.raw_salesorderheader.select(_month("orderdate").alias("month"))
    for frame in months:
        orders = orders.unionByName(frame)
    return orders.agg(F.max("month")).first()[0] or ""


class LateSales:
    """A sales fact, partitioned by the month of the load, and the lines that wait to enter it."""

    def __init__(self, spark: SparkSession, layout: Layout):
        self.spark, self.layout = spark, layout
        self.log = layout.warehouse("fact_sales_loads")

    def loaded_through(self) -> str:
        """The last month that has been loaded, empty at the start."""
        return read_stored(self.spark, self.log, f"{LOAD_MONTH} string").agg(F.max(LOAD_MONTH)).first()[0] or ""

    def facts(self) -> DataFrame:
        return read_stored(self.spark, self.layout.warehouse("fact_sales"), f"{FACT_SALES}, {LOAD_MONTH} string") \
            .where(F.col(LOAD_MONTH) <= self.loaded_through())

    def waiting(self) -> DataFrame:
        """The lines that wait after the last load, with the keys that they lack."""
        return read_stored(self.spark, self._waiting_after(self.loaded_through()), f"{CANDIDATE}, missing_keys array<string>")

    def _waiting_after(self, month: str) -> str:
        return self.layout.rejects(f"fact_sales_waiting/{month or 'start'}")

    def load(self, tables: SourceTables, through: str) -> None:
        """Load all months after the last loaded one up to ``through`` (``yyyy-MM``).

        Orders arrive in the month of their date; one that turns up after its
        month was loaded is not read.
        """
        last = self.loaded_through()
        if through <= last:
            return
        candidates = self._new_candidates(tables, last, through).unionByName(self.waiting().drop("missing_keys"))
        lacking, months = [], [F.floor(F.col("datekey") / 100)]
        for key, arrived in arrival_months(tables).items():
            due = f"_due_{key}"
            known = arrived.where(F.col("month") <= through).groupBy(F.col("key").alias(key)).agg(F.min("month").alias(due))
            candidates = candidates.join(known, key, "left")
            lacking.append(F.when(F.col(key).isNotNull() & F.col(due).isNull(), F.lit(key)))
            months.append(F.replace(F.col(due), F.lit("-")).try_cast("bigint"))
        if last:  # what was late for an earlier load enters with this one
            months.append(F.lit(int(_next_month(last).replace("-", ""))))
        ready = F.greatest(*months).cast("string")
        checked = candidates.select(*CANDIDATE_COLUMNS, F.array_compact(F.array(*lacking)).alias("missing_keys"),
                                    F.concat_ws("-", F.substring(ready, 1, 4), F.substring(ready, 5, 2)).alias(LOAD_MONTH)).checkpoint()
        complete = F.size("missing_keys") == 0
        facts = checked.where(complete).drop("missing_keys").hint("rebalance", LOAD_MONTH) \
            .select((F.monotonically_increasing_id() + self._next_id()).alias("factid"), "*")
        replace_partitions(facts, self.layout.warehouse("fact_sales"), [LOAD_MONTH])
        replace_table(checked.where(~complete).drop(LOAD_MONTH), self._waiting_after(through))
        append_table(self.spark.range(1).select(F.lit(through).alias(LOAD_MONTH)), self.log)

    def _next_id(self) -> int:
        return (self.facts().agg(F.max("factid")).first()[0] or 0) + 1

    @staticmethod
    def _new_candidates(tables: SourceTables, last: str, through: str) -> DataFrame:
        start = dt.date.fromisoformat(f"{_next_month(last)}-01") if last else None
        src = S.SalesSources(tables, start, dt.date.fromisoformat(f"{_next_month(through)}-01"))
        lines = S.lines_with_orders(S.order_lines(tables.raw_salesorderdetail), S.order_headers(src.header(), tables.raw_customer))
        total = line_total(F.col("qtyproduct"), F.col("unitprice"), F.col("unitpricedisc"))
        rows = S.lines_with_vendors(lines, tables.raw_productvendor).withColumn("datekey", date_key(F.col("orderdate"))).withColumn("totalpenjualan", total)
        return rows.select(*CANDIDATE_COLUMNS)

    def report(self) -> DataFrame:
        """Rows and total sales per month of the order and of the load, which is null for lines that wait."""
        rows = self.facts().select("datekey", "totalpenjualan", LOAD_MONTH) \
            .unionByName(self.waiting().select("datekey", "totalpenjualan", F.lit(None).cast("string").alias(LOAD_MONTH)))
        day = F.to_date(F.col("datekey").cast("string"), "yyyyMMdd")
        return rows.groupBy(F.date_format(day, "yyyy-MM").alias("order_month"), LOAD_MONTH) \
            .agg(F.count("*").alias("fact_rows"), F.sum("totalpenjualan").cast("decimal(38,4)").alias("total_sales"))


def _next_month(month: str) -> str:
    return (dt.date.fromisoformat(f"{month}-01") + dt.timedelta(days=32)).strftime("%Y-%m")
