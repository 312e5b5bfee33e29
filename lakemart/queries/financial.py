"""Financial report queries: documents, records, staging, CSV round trip, facts, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans import financial as P
from lakemart.queries.areas import stage_area, stored_tables
from lakemart.queries.lake import landing
from lakemart.schemas import FINANCIAL_REPORTS_SUMMARY, STAGING_TABLES
from lakemart.session import new_run_folder
from lakemart.storage import read_csv_export, read_table_or_empty, write_csv


def _files(spark: SparkSession, base: str) -> DataFrame:
    return P.financial_files(landing(spark, base))


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return P.report_documents(_files(spark, base))


def report_kinds(spark: SparkSession, base: str) -> DataFrame:
    return P.report_kinds(landing(spark, base))


def read_report_texts(spark: SparkSession, base: str) -> DataFrame:
    return P.read_report_texts(_files(spark, base))


def extract_docx_texts(spark: SparkSession, base: str) -> DataFrame:
    return P.extract_docx_texts(_files(spark, base))


def extract_pdf_texts(spark: SparkSession, base: str) -> DataFrame:
    return P.extract_pdf_texts(_files(spark, base))


def extract_report_documents(spark: SparkSession, base: str) -> DataFrame:
    return P.extract_report_documents(_files(spark, base))


def competitor_records(spark: SparkSession, base: str) -> DataFrame:
    return P.competitor_records(_docs(spark, base))


def competitor_records_strict(spark: SparkSession, base: str) -> DataFrame:
    return P.competitor_records_strict(_docs(spark, base))


def narrative_records(spark: SparkSession, base: str) -> DataFrame:
    return P.narrative_records(_docs(spark, base))


def stage_financial_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the records as table and CSV, and the unreadable files; return the stored rows."""
    name = "financial_reports_summary"
    return read_table_or_empty(spark, stage_area(spark, base, "financial").staging(name), STAGING_TABLES[name])


def unreadable_report_files(spark: SparkSession, base: str) -> DataFrame:
    """Report files (of a kind with an extractor) that could not be decoded or opened."""
    _, errors = P.financial_records_from_landing(landing(spark, base))
    return errors


def export_financial_summary_csv(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the staged records as CSV (new folder) and return the read-back rows."""
    out = folder or new_run_folder(spark, "financial-csv")
    write_csv(stage_financial_reports(spark, base), out)
    return read_csv_export(spark, out, FINANCIAL_REPORTS_SUMMARY)


def _warehouse(spark: SparkSession, base: str, root: str | None = None):
    return stored_tables(spark, base, "financial", root, "fact_financial", "dim_company", "dim_date")


def load_financial_facts(spark: SparkSession, base: str) -> DataFrame:
    facts, _, _ = _warehouse(spark, base)
    return facts


def financial_summary(spark: SparkSession, base: str, exclude: list[str] | None = None,
                      root: str | None = None) -> DataFrame:
    facts, companies, calendar = _warehouse(spark, base, root)
    return P.financial_summary(facts, calendar, companies, exclude)


def competitor_revenue_trend(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return P.competitor_revenue_trend(financial_summary(spark, base, root=root))


def list_companies(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    return P.list_companies(financial_summary(spark, base, root=root))


def select_competitors(spark: SparkSession, base: str, names: list[str] | None = None,
                       root: str | None = None) -> DataFrame:
    return P.select_competitors(financial_summary(spark, base, root=root), names)


def company_financials(spark: SparkSession, base: str, company_name: str = "Competitor North",
                       root: str | None = None) -> DataFrame:
    facts, companies, calendar = _warehouse(spark, base, root)
    return P.company_financials(facts, calendar, companies, company_name)


def market_position_by_year(spark: SparkSession, base: str) -> DataFrame:
    """How each company stands per report year, by the newest figures of competitor blocks and narrative reports."""
    docs, keep = _docs(spark, base), ("path", "place")
    records = P.stage_financial_records(P.competitor_records_strict(docs, keep), P.narrative_records(docs.withColumn("place", F.lit(0)), keep=keep))
    return P.market_position_by_year(records.join(landing(spark, base).select("path", "modified_at"), "path"))
