"""Financial reports: report files -> document text -> extracted records -> facts.

Record extraction is built-in regular expressions over the document text
(``regexp_extract_all`` gives every match of each group; ``arrays_zip`` and
``inline`` turn them into rows), so it runs inside the JVM.  File names choose
the extractor before any bytes are read, and documents without the pattern's
leading word are skipped before the backtracking-prone patterns run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.dates import year_start_key
from lakemart.functions.files import category, extension, report_kind
from lakemart.functions.numbers import parse_grouped_int, parse_idr_amount, parse_year
from lakemart.functions.text import file_name
from lakemart.operators.keys import extend_dimension
from lakemart.sources.documents import extract_texts
from lakemart.sources.landing import utf8_text

# Competitor blocks, kept loose on purpose: the name may span lines and a block
# without Net Income takes the next block's figure.  Case-insensitive, dot
# matches line breaks.
COMPETITOR_PATTERN = (r"(?isU)Competitor\s+(.+?)\s+-\s+Year:\s+(\d{4}).*?Revenue:\s+IDR\s+([\d,]+)"
                      r".*?Net\s+Income:\s+IDR\s+([\d,]+)")
# Strict form: a block starts at each header and runs to the next one.
COMPETITOR_HEADER_PATTERN = r"(?iU)Competitor\s+([^\r\n]+?)\s+-\s+Year:\s+(\d{4})"
REVENUE_PATTERN = r"(?isU)Revenue:\s+IDR\s+([\d,]+)"
NET_INCOME_PATTERN = r"(?isU)Net\s+Income:\s+IDR\s+([\d,]+)"
# Indonesian narrative reports: first match of each.
FISCAL_YEAR_PATTERN = r"(?isU)tahun fiskal (\d{4})"
GROSS_REVENUE_PATTERN = r"(?isU)pendapatan kotor.*? (IDR [\d.,]+ (?:Triliun|Miliar|Juta))"
NET_PROFIT_PATTERN = r"(?isU)laba bersih.*? (IDR [\d.,]+ (?:Triliun|Miliar|Juta))"

NARRATIVE_COMPANY = "AdventureWorks"
REPORT_TYPE = "Annual"
COMPETITOR_WORD = "Competitor"

# Marker characters (private use area) that delimit strict blocks.
_BLOCK, _YEAR, _BODY = "\ue000", "\ue001", "\ue002"

RECORD_COLUMNS = ("original_filename", "company_name", "report_year", "report_type",
                  "extracted_revenue", "extracted_net_profit")


def financial_files(landing: DataFrame) -> DataFrame:
    """Landing files of category financial, with name, extension and report kind."""
    name = file_name(F.col("path"))
    return landing.select("path", name.alias("file_name"), extension(name).alias("ext"),
                          report_kind(name).alias("kind"), "content") \
        .where(category(F.col("file_name")) == "financial")


def report_kinds(landing: DataFrame) -> DataFrame:
    return financial_files(landing).select("path", "file_name", "kind")


def read_report_texts(files: DataFrame) -> DataFrame:
    """Plain-text reports decoded whole as UTF-8; invalid bytes give an error instead."""
    return _report_texts(files).select("path", "file_name", "text", "error")


def _report_texts(files: DataFrame) -> DataFrame:
    text = utf8_text(F.col("content"))
    return files.where(F.col("ext") == "txt").select(
        "path", "file_name", text.alias("text"),
        F.when(text.isNull(), F.lit("not valid UTF-8")).alias("error"), "kind")


def report_documents(files: DataFrame) -> DataFrame:
    """Financial files as ``(path, file_name, text, error, kind)``, one row per file.

    txt is decoded in the JVM; docx and pdf go through one Python pass (file
    name and kind ride along, so nothing is joined back); any other extension
    gives empty text and no error.
    """
    txt = _report_texts(files)
    binary = extract_texts(files.where(F.col("ext").isin("docx", "pdf")), carry=("file_name", "kind")) \
        .select("path", "file_name", "text", "error", "kind")
    other = files.where(~F.col("ext").isin("txt", "docx", "pdf")) \
        .select("path", "file_name", F.lit("").alias("text"), F.lit(None).cast("string").alias("error"),
                "kind")
    return txt.unionByName(binary).unionByName(other)


def extract_report_documents(files: DataFrame) -> DataFrame:
    """One text per financial file, chosen by extension; unreadable files marked with an error."""
    return report_documents(files).select("path", "file_name", "text", "error")


def extract_docx_texts(files: DataFrame) -> DataFrame:
    return extract_texts(files.where(F.col("ext") == "docx"))


def extract_pdf_texts(files: DataFrame) -> DataFrame:
    return extract_texts(files.where(F.col("ext") == "pdf"))


def competitor_name(name: Column) -> Column:
    """Strip the name and prefix ``Competitor `` unless it already holds that word."""
    stripped = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.when(F.lower(stripped).contains("competitor"), stripped) \
        .otherwise(F.concat(F.lit(f"{COMPETITOR_WORD} "), stripped))


def _competitor_docs(docs: DataFrame) -> DataFrame:
    return docs.where((F.col("kind") == "competitor") & F.col("text").isNotNull()) \
        .where(F.lower("text").contains("competitor"))


def competitor_records(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One Annual record per match of the loose competitor pattern, left to right.

    ``docs`` are :func:`report_documents` rows (with ``kind``); their columns
    named in ``keep`` (such as ``path``) are carried along.
    """
    d = _competitor_docs(docs)
    groups = [F.regexp_extract_all("text", F.lit(COMPETITOR_PATTERN), i).alias(f"g{i}") for i in (1, 2, 3, 4)]
    matches = d.select("file_name", *keep, F.arrays_zip(*groups).alias("m"))
    rows = matches.select("file_name", *keep, F.inline_outer("m")).where(F.col("g1").isNotNull())
    return rows.select(F.col("file_name").alias("original_filename"),
                       competitor_name(F.col("g1")).alias("company_name"),
                       parse_year(F.col("g2")).alias("report_year"),
                       F.lit(REPORT_TYPE).alias("report_type"),
                       parse_grouped_int(F.col("g3")).alias("extracted_revenue"),
                       parse_grouped_int(F.col("g4")).alias("extracted_net_profit"), *keep)


def competitor_records_strict(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Block-by-block competitor records: one-line names, no borrowing between blocks.

    ``keep`` names columns of ``docs`` to carry along, and ``place``, the number of the block in its text.

    Every header match (scanned left to right) is replaced by marker
    characters, so splitting on the block marker yields exactly the blocks;
    the first Revenue and Net Income inside a block give its figures.
    """
    d = _competitor_docs(docs)
    marked = F.regexp_replace("text", COMPETITOR_HEADER_PATTERN, f"{_BLOCK}$1{_YEAR}$2{_BODY}")
    carried = [c for c in keep if c != "place"]
    pieces = d.select("file_name", *carried, F.split(marked, _BLOCK).alias("pieces"))
    blocks = pieces.select("file_name", *carried, F.posexplode_outer(F.slice("pieces", 2, 1 << 30)).alias("place", "b")) \
        .where(F.col("b").isNotNull())
    name = F.substring_index("b", _YEAR, 1)
    year = F.substring_index(F.substring_index("b", _BODY, 1), _YEAR, -1)
    body = F.substring_index("b", _BODY, -1)
    revenue = F.regexp_extract(body, REVENUE_PATTERN, 1)
    income = F.regexp_extract(body, NET_INCOME_PATTERN, 1)
    parsed = blocks.select("file_name", *carried, "place", name.alias("name"), year.alias("year"),
                           revenue.alias("revenue"), income.alias("income"))
    return parsed.where((F.col("revenue") != "") & (F.col("income") != "")).select(
        F.col("file_name").alias("original_filename"),
        competitor_name(F.col("name")).alias("company_name"),
        parse_year(F.col("year")).alias("report_year"), F.lit(REPORT_TYPE).alias("report_type"),
        parse_grouped_int(F.col("revenue")).alias("extracted_revenue"),
        parse_grouped_int(F.col("income")).alias("extracted_net_profit"), *keep)


def narrative_records(docs: DataFrame, company: str = NARRATIVE_COMPANY, keep: tuple[str, ...] = ()) -> DataFrame:
    """One record per narrative report: first fiscal year, gross revenue, net profit (each nullable)."""
    d = docs.where((F.col("kind") == "narrative") & F.col("text").isNotNull())

    def first(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("text", pattern, 1), F.lit(""))

    return d.select(F.col("file_name").alias("original_filename"), F.lit(company).alias("company_name"),
                    parse_year(first(FISCAL_YEAR_PATTERN)).alias("report_year"),
                    F.lit(REPORT_TYPE).alias("report_type"),
                    parse_idr_amount(first(GROSS_REVENUE_PATTERN)).alias("extracted_revenue"),
                    parse_idr_amount(first(NET_PROFIT_PATTERN)).alias("extracted_net_profit"), *keep)


def stage_financial_records(competitor: DataFrame, narrative: DataFrame) -> DataFrame:
    """All records with a year and a revenue (profit may be null); no de-duplication."""
    return competitor.unionByName(narrative) \
        .where(F.col("report_year").isNotNull() & F.col("extracted_revenue").isNotNull())


def financial_records_from_landing(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged records, unreadable files) straight from the landing table."""
    files = financial_files(landing)
    docs = report_documents(files.where(F.col("kind") != "none"))
    staged = stage_financial_records(competitor_records(docs), narrative_records(docs))
    errors = docs.where(F.col("error").isNotNull()).select("path", "file_name", "error")
    return staged, errors


# --------------------------------------------------------------------------
# Warehouse side
# --------------------------------------------------------------------------

def extend_companies(companies: DataFrame, records: DataFrame, first: str | None = None) -> DataFrame:
    """New company rows (ids by the column ``first`` of the records, then in code-point order of the exact name)."""
    fresh = extend_dimension(companies.select("company_id", "company_name"), records,
                             "company_name", "company_id", first)
    return fresh.select("company_id", "company_name", F.lit(None).cast("string").alias("industry"),
                        F.current_timestamp().cast("timestamp_ntz").alias("modified_date"))


def financial_facts(records: DataFrame, companies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact per staged record, dated 1 January of the report year (no row id yet), with the columns ``keep``."""
    c = companies.select(F.col("company_name").alias("_cn"), "company_id")
    return records.join(c, records.company_name == c._cn, "inner").select(
        year_start_key(F.col("report_year")).alias("datekey"), "company_id",
        F.col("extracted_revenue").alias("revenue"), F.col("extracted_net_profit").alias("net_profit"),
        "report_type", *keep)


def financial_summary(facts: DataFrame, calendar: DataFrame, companies: DataFrame,
                      exclude: list[str] | None = None) -> DataFrame:
    """Revenue per company and report date; a non-empty ``exclude`` drops those exact names."""
    cal = calendar.select("datekey", F.col("fulldate").alias("report_date"))
    c = companies.select(F.col("company_id").alias("_cid"), "company_name")
    joined = facts.join(cal, "datekey", "inner").join(c, facts.company_id == c._cid, "inner")
    if exclude:
        joined = joined.where(~F.col("company_name").isin(*exclude))
    return joined.select("report_date", "company_name", "revenue")


# Companies the competitor trend leaves out.
TREND_EXCLUDED = ("AdventureWorks", "Market Report")


def competitor_revenue_trend(summary: DataFrame) -> DataFrame:
    return summary.where(~F.col("company_name").isin(*TREND_EXCLUDED)) \
        .select("company_name", "report_date", "revenue").orderBy("company_name", "report_date")


def list_companies(summary: DataFrame) -> DataFrame:
    return summary.select("company_name").distinct().orderBy("company_name")


def select_competitors(summary: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Rows of listed companies; by default every name containing 'competitor', any case."""
    if names:
        return summary.where(F.col("company_name").isin(*names))
    return summary.where(F.lower("company_name").contains("competitor"))


def company_financials(facts: DataFrame, calendar: DataFrame, companies: DataFrame,
                       company_name: str) -> DataFrame:
    cal = calendar.select("datekey", F.col("fulldate").alias("report_date"))
    c = companies.select(F.col("company_id").alias("_cid"), "company_name")
    joined = facts.join(cal, "datekey", "inner").join(c, facts.company_id == c._cid, "inner")
    return joined.where(F.col("company_name") == F.lit(company_name)) \
        .select("company_name", "report_date", "revenue", "report_type")


def market_position_by_year(records: DataFrame) -> DataFrame:
    """Revenue share, net margin and growth of each company per report year, from the newest figures.

    ``records`` also has ``modified_at`` and ``path`` of the file and the ``place``
    in its text: of several records for a year the last in that order counts.
    """
    newest = F.max(F.struct("modified_at", "path", "place", "extracted_revenue", "extracted_net_profit")).alias("last")
    figures = (records.groupBy("company_name", "report_year").agg(newest)
               .select("company_name", "report_year", F.col("last.extracted_revenue").alias("revenue"), F.col("last.extracted_net_profit").alias("net_profit"))
               .checkpoint())
    totals = figures.groupBy("report_year").agg(F.sum(F.col("revenue").cast("decimal(38,0)")).alias("year_revenue"))
    before = figures.select("company_name", (F.col("report_year") + 1).alias("report_year"), F.col("revenue").alias("revenue_before"))
    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return (figures.join(totals, "report_year").join(before, ["company_name", "report_year"], "left")
            .select("company_name", "report_year", "revenue", "net_profit", share("revenue", "year_revenue").alias("revenue_share"),
                    share("net_profit", "revenue").alias("net_margin"), (share("revenue", "revenue_before") - 1).alias("revenue_growth")))
