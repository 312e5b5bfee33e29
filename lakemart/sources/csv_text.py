"""CSV records and fields from text columns, evaluated inside the JVM.

File contents arrive as one text value per file, so CSV is parsed with
built-in regular expressions and higher-order array functions instead of
Python: comma separator, double-quote quoting (a quoted field may hold commas
and line breaks; ``""`` inside it is one quote), LF, CRLF or CR line ends.
A quote that doesn't stand first in its field is an ordinary character.
Patterns use possessive runs so long fields never make the regex engine
backtrack or recurse per character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted part with what follows it, or text that doesn't begin with a quote.
FIELD = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^",\r\n][^,\r\n]*+)?+'
# One record, up to a line end.
RECORD_PATTERN = rf'({FIELD}(?:,{FIELD})*+)(?:\r\n|\n|\r|$)'
# One field, matched after a leading comma added to the record.
FIELD_PATTERN = rf',({FIELD})'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def csv_records(text: Column) -> Column:
    """``array<string>`` of the non-blank records of a CSV text, in file order."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    return F.filter(records, lambda r: r != "")


def unquote(field: Column) -> Column:
    """Remove the double quotes around a field and undouble those inside; empty -> null."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_PATTERN, 1), '""', '"')
    value = F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))).otherwise(field)
    return F.when(field != "", value)


def csv_fields(record: Column) -> Column:
    """``array<string>`` of a record's field values (unquoted; empty cells null)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def field_by_name(fields: Column, header: Column, name: str) -> Column:
    """The value under header ``name`` (exact match, first occurrence); null if absent."""
    pos = F.array_position(header, F.lit(name))
    return F.when(pos > 0, F.get(fields, (pos - 1).cast("int")))
