"""Financial reports: extraction rules, documents, records, CSV round trip, facts."""

from __future__ import annotations

import collections
import datetime as dt
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from lakemart.functions.numbers import parse_idr_amount
from lakemart.plans import financial as P
from lakemart.queries import financial as Q
from lakemart.sources.documents import docx_text, pdf_text

# Report texts made up for the test.
COMPETITOR_TEXT = ("Peer Review of Listed Competitor Companies\n"
                   "Competitor A - Year: 2022\nRevenue: IDR 1,250,000\nNet Income: IDR 300,000\n\n"
                   "Competitor B - Year: 2023\nRevenue: IDR 2,000\n\n"
                   "Competitor C - Year: 2024\nRevenue: IDR 5,000\nNet Income: IDR 700\n")
NARRATIVE_TEXT = ("Pada tahun fiskal 2023, pendapatan kotor mencapai IDR 1,5 Triliun dan laba bersih "
                  "sebesar IDR 250 Miliar.")


def _files(spark, rows):
    return spark.createDataFrame([(p, dt.datetime(2024, 1, 1), len(c), c) for p, c in rows],
                                 "path string, modified_at timestamp_ntz, size_bytes long, content binary")


def _docx(paragraphs, table_text="in a table"):
    body = "".join(f'<w:p><w:r><w:t xml:space="preserve">{p}</w:t></w:r></w:p>' for p in paragraphs)
    table = f"<w:tbl><w:tr><w:tc><w:p><w:r><w:t>{table_text}</w:t></w:r></w:p></w:tc></w:tr></w:tbl>"
    xml = ('<?xml version="1.0"?><w:document xmlns:w="http://schemas.openxmlformats.org/'
           f'wordprocessingml/2006/main"><w:body>{body}{table}</w:body></w:document>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("word/document.xml", xml)
    return buf.getvalue()


def _pdf(pages):
    objs, kids = [], []
    n = 3
    for lines in pages:
        stream = "BT\n" + "".join(f"({ln}) Tj T*\n" for ln in lines) + "ET"
        objs.append(f"{n} 0 obj\n<< /Type /Page /Parent 2 0 R /Contents {n + 1} 0 R >>\nendobj\n")
        objs.append(f"{n + 1} 0 obj\n<< /Length {len(stream)} >>\nstream\n{stream}\nendstream\nendobj\n")
        kids.append(f"{n} 0 R")
        n += 2
    head = ("%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
            f"2 0 obj\n<< /Type /Pages /Kids [{' '.join(kids)}] /Count {len(pages)} >>\nendobj\n")
    return (head + "".join(objs) + "trailer\n<< /Root 1 0 R >>\n%%EOF").encode("latin-1")


def test_amount_rule(spark):
    values = ["IDR 1,2 Triliun", "IDR 1.2 Triliun", "IDR 2,01 Juta", "IDR 1,2,3 Juta", "n/a", "IDR 250 Miliar"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.a for r in df.select(parse_idr_amount(F.col("v")).alias("a")).collect()]
    assert got == [1_200_000_000_000, 12_000_000_000_000, 2_010_000, None, None, 250_000_000_000]


def test_pdf_hex_strings_and_filters():
    page = _pdf([["shown"]])
    assert pdf_text(page.replace(b"(shown)", b"<73 68 6F77 6e>")) == "shown\n"
    assert pdf_text(page.replace(b"(shown)", b"<4>")) == "@\n"
    with pytest.raises(ValueError, match="LZWDecode"):
        pdf_text(page.replace(b"<< /Length", b"<< /Filter [/LZWDecode] /Length"))


def test_docx_and_pdf_text():
    assert docx_text(_docx(["one", "", "two &amp; three"])) == "one\n\ntwo & three"
    assert pdf_text(_pdf([["a", "", "b (x)"], ["c"]])) == "a\nb (x)\nc\n"


def test_records_loose_strict_and_narrative(spark):
    files = _files(spark, [
        ("r/competitor_report.txt", COMPETITOR_TEXT.encode()),
        ("r/laporan_adventureworks.txt", NARRATIVE_TEXT.encode()),
        ("r/laporan_adventureworks_noprofit.docx", _docx(["Untuk tahun fiskal 2021, pendapatan kotor IDR 5 Juta."])),
        ("r/competitor_scan.pdf", _pdf([["Competitor D - Year: 2020", "Revenue: IDR 10", "Net Income: IDR 1"]])),
        ("r/competitor_broken.pdf", b"not a pdf"),
        ("r/market_report.txt", b"no figures"),
    ])
    docs = P.report_documents(P.financial_files(files))
    assert {r.path: r.error is not None for r in docs.collect()}["r/competitor_broken.pdf"]
    loose = sorted(tuple(r) for r in P.competitor_records(docs).collect())
    assert ("competitor_report.txt", "Companies\nCompetitor A", 2022, "Annual", 1250000, 300000) in loose
    assert ("competitor_report.txt", "Competitor B", 2023, "Annual", 2000, 700) in loose
    assert ("competitor_scan.pdf", "Competitor D", 2020, "Annual", 10, 1) in loose
    strict = sorted(tuple(r) for r in P.competitor_records_strict(docs).collect())
    assert strict == [("competitor_report.txt", "Competitor A", 2022, "Annual", 1250000, 300000),
                      ("competitor_report.txt", "Competitor C", 2024, "Annual", 5000, 700),
                      ("competitor_scan.pdf", "Competitor D", 2020, "Annual", 10, 1)]
    narrative = sorted(tuple(r) for r in P.narrative_records(docs).collect())
    assert narrative == [("laporan_adventureworks.txt", "AdventureWorks", 2023, "Annual",
                          1_500_000_000_000, 250_000_000_000),
                         ("laporan_adventureworks_noprofit.docx", "AdventureWorks", 2021, "Annual",
                          5_000_000, None)]


def test_loose_records_match_python_re(spark, sf_mid):
    docs = {r.path: r.text for r in Q.extract_report_documents(spark, sf_mid).collect()}
    pattern = re.compile(r"Competitor\s+(.+?)\s+-\s+Year:\s+(\d{4}).*?Revenue:\s+IDR\s+([\d,]+)"
                         r".*?Net\s+Income:\s+IDR\s+([\d,]+)", re.I | re.S)
    expected = collections.Counter()
    for path, text in docs.items():
        name = path.rsplit("/", 1)[-1]
        if text is None or "competitor" not in name.lower():
            continue
        for m in pattern.finditer(text):
            n = m.group(1).strip()
            company = n if "competitor" in n.lower() else "Competitor " + n
            expected[(name, company, int(m.group(2)), "Annual", int(m.group(3).replace(",", "")),
                      int(m.group(4).replace(",", "")))] += 1
    got = collections.Counter(tuple(r) for r in Q.competitor_records(spark, sf_mid).collect())
    assert got == expected


def test_csv_round_trip_is_exact(spark, sf_mid, tmp_path):
    staged = collections.Counter(tuple(r) for r in Q.stage_financial_reports(spark, sf_mid).collect())
    back = Q.export_financial_summary_csv(spark, sf_mid, folder=str(tmp_path / "csv"))
    assert collections.Counter(tuple(r) for r in back.collect()) == staged


def test_company_ids_follow_code_points(spark, sf_mid):
    facts = Q.load_financial_facts(spark, sf_mid)
    summary = Q.financial_summary(spark, sf_mid)
    assert facts.count() == summary.count() == Q.stage_financial_reports(spark, sf_mid).count()
    names = [r.company_name for r in Q.list_companies(spark, sf_mid).collect()]
    assert names == sorted(names)
    assert all("competitor" in r.company_name.lower() for r in Q.select_competitors(spark, sf_mid).collect())
