"""Text of report files: Word (DOCX) body paragraphs and PDF page text.

Both formats need a small per-file parser, so they run in one ``mapInPandas``
pass over the (already filtered) report rows; plain-text reports are decoded
in the JVM and never reach Python.  Only the standard library is used:
``zipfile`` and ``xml.etree`` for DOCX, ``zlib`` for compressed PDF streams.
A file that cannot be read gets null text and an error message; it never
stops the other files.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from typing import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame

WORD_NS = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def docx_text(data: bytes) -> str:
    """Body paragraphs of a DOCX package joined with newlines; tables, headers, footers ignored.

    A paragraph's text is its runs' text in order (``w:tab`` is a tab,
    ``w:br`` and ``w:cr`` a line break); an empty paragraph is an empty line.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        xml = package.read("word/document.xml")
    root = ElementTree.fromstring(xml)
    body = root.find(f"{WORD_NS}body")
    if body is None:
        raise ValueError("no document body")
    paragraphs = []
    for child in body:
        if child.tag != f"{WORD_NS}p":
            continue
        parts = []
        for node in child.iter():
            if node.tag == f"{WORD_NS}t":
                parts.append(node.text or "")
            elif node.tag == f"{WORD_NS}tab":
                parts.append("\t")
            elif node.tag in (f"{WORD_NS}br", f"{WORD_NS}cr"):
                parts.append("\n")
        paragraphs.append("".join(parts))
    return "\n".join(paragraphs)


_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_REF = rb"(\d+)\s+\d+\s+R"
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_SHOW_OPERATORS = (b"Tj", b"TJ", b"'", b'"')
_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
            b"(": b"(", b")": b")", b"\\": b"\\"}


def _unescape(raw: bytes) -> bytes:
    out = bytearray()
    i = 0
    while i < len(raw):
        c = raw[i:i + 1]
        if c != b"\\":
            out += c
            i += 1
            continue
        nxt = raw[i + 1:i + 2]
        if nxt in _ESCAPES:
            out += _ESCAPES[nxt]
            i += 2
        elif nxt.isdigit():
            j = i + 1
            while j < len(raw) and j < i + 4 and raw[j:j + 1].isdigit():
                j += 1
            out.append(int(raw[i + 1:j], 8) & 0xFF)
            i = j
        elif nxt in (b"\n", b"\r"):
            i += 2
        else:
            out += nxt
            i += 2
    return bytes(out)


def _shown_strings(content: bytes) -> list[bytes]:
    """Strings shown by text operators of a content stream, in drawing order.

    Literal strings may nest balanced parentheses and use backslash escapes;
    the strings collected since the previous operator (one for ``Tj``, all
    of a ``TJ`` array) form one shown string when a show operator follows.
    """
    shown, pending = [], []
    i, n = 0, len(content)
    while i < n:
        c = content[i]
        if c == 0x28:  # "(" opens a literal string
            depth, j, buf = 1, i + 1, bytearray()
            while j < n:
                ch = content[j]
                if ch == 0x5C:
                    buf += content[j:j + 2]
                    j += 2
                    continue
                if ch == 0x28:
                    depth += 1
                elif ch == 0x29:
                    depth -= 1
                    if depth == 0:
                        break
                buf.append(ch)
                j += 1
            pending.append(_unescape(bytes(buf)))
            i = j + 1
        elif c == 0x25:  # "%" comment to end of line
            while i < n and content[i] not in (0x0A, 0x0D):
                i += 1
        elif content[i:i + 2] == b"<<":  # a dictionary, not a string
            i += 2
        elif c == 0x3C:  # "<" opens a string of hex digits; a missing last digit is 0
            end = content.find(b">", i)
            end = n if end < 0 else end
            digits = b"".join(content[i + 1:end].split()).decode("ascii")
            pending.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
            i = end + 1
        elif chr(c).isalpha() or c in (0x27, 0x22):
            j = i + 1
            if c not in (0x27, 0x22):
                while j < n and (chr(content[j]).isalnum() or content[j] == 0x2A):
                    j += 1
            if content[i:j] in _SHOW_OPERATORS:
                shown.append(b"".join(pending))
            pending = []
            i = j
        else:
            i += 1
    return shown


def pdf_text(data: bytes) -> str:
    """Text of an uncompressed (or Flate-compressed) PDF: pages in page-tree order.

    Each shown string (``Tj``, ``'``, ``"`` or a ``TJ`` array) is one text
    line; a page's text is its non-empty lines in drawing order, each followed
    by a newline, and pages are concatenated with no separator.  Strings, literal
    or in hex digits, are read as Latin-1.  Other stream filters raise an error.
    """
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF file")
    objects = {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}
    if not objects:
        raise ValueError("no PDF objects")

    def stream_of(body: bytes) -> bytes:
        m = _STREAM.search(body)
        if not m:
            return b""
        raw = m.group(1)
        filters = re.search(rb"/Filter\s*(\[[^\]]*\]|/\w+)", body[:m.start()])
        for name in re.findall(rb"/(\w+)", filters.group(1)) if filters else []:
            if name not in (b"FlateDecode", b"Fl"):
                raise ValueError(f"unsupported PDF stream filter {name.decode()}")
            raw = zlib.decompress(raw)
        return raw

    def pages_under(num: int, seen: set[int]) -> list[int]:
        if num in seen or num not in objects:
            return []
        seen.add(num)
        body = objects[num]
        if re.search(rb"/Type\s*/Pages\b", body):
            kids = re.search(rb"/Kids\s*\[(.*?)\]", body, re.S)
            out: list[int] = []
            for ref in re.findall(_REF, kids.group(1) if kids else b""):
                out += pages_under(int(ref), seen)
            return out
        if re.search(rb"/Type\s*/Page\b", body):
            return [num]
        return []

    root = re.search(rb"/Root\s+" + _REF, data)
    catalog = objects.get(int(root.group(1))) if root else None
    if catalog is None:
        catalog = next((b for b in objects.values() if re.search(rb"/Type\s*/Catalog\b", b)), None)
    if catalog is None:
        raise ValueError("no PDF catalog")
    pages_ref = re.search(rb"/Pages\s+" + _REF, catalog)
    if not pages_ref:
        raise ValueError("no page tree")
    texts = []
    for page in pages_under(int(pages_ref.group(1)), set()):
        contents = re.search(rb"/Contents\s*(\[(?:.*?)\]|" + _REF + rb")", objects[page], re.S)
        refs = re.findall(_REF, contents.group(1)) if contents else []
        lines = []
        for ref in refs:
            content = stream_of(objects.get(int(ref), b""))
            for line in _shown_strings(content):
                if line:
                    lines.append(line.decode("latin-1") + "\n")
        texts.append("".join(lines))
    return "".join(texts)


EXTRACTORS = {"docx": docx_text, "pdf": pdf_text}

EXTRACTED_SCHEMA = "path string, text string, error string"


def extract_texts(files: DataFrame, kind_col: str = "ext", carry: tuple[str, ...] = ()) -> DataFrame:
    """``(path, text, error)`` for rows ``(path, <kind_col>, content)`` of DOCX and PDF files.

    String columns named in ``carry`` are passed through unchanged after
    ``error``, so callers need no join back by path.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts, errors = [], []
            for kind, content in zip(pdf[kind_col], pdf["content"]):
                try:
                    texts.append(EXTRACTORS[kind](bytes(content)))
                    errors.append(None)
                except Exception as exc:  # unreadable file: reported per row
                    texts.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = pd.DataFrame({"path": pdf["path"], "text": texts, "error": errors})
            for c in carry:
                out[c] = pdf[c].values
            yield out

    schema = EXTRACTED_SCHEMA + "".join(f", {c} string" for c in carry)
    cols = ["path", kind_col, "content", *[c for c in carry if c != kind_col]]
    return files.select(*cols).mapInPandas(run, schema)
