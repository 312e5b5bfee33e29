"""Personal data: patterns for direct identifiers, and words that give them away.

A word that stands near one person's mail addresses or numbers again and again,
and nearly nowhere else, discloses that person even after the numbers are gone.
Corpus counts tell: the pointwise information between a word and the person's
identifiers, and the share of the word's documents that hold one near it.  Each
identifier may be held by a single document: those near the same word count
together, unless there are too many for one person, as near the word "phone".
A name that a mail address spells out needs no second document.  Words beyond
both thresholds are reported wherever they stand, in any document, and can be
removed with the identifiers.  Case and ASCII punctuation don't tell words apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.few_texts import map_few_texts
from lakemart.llm.hashing import in_filter, repeated_filter, word_hashes, word_spans

KINDS = ("email", "ip", "card", "phone", "term")
NEAR = 5  # words on either side of an identifier
MOST_ALIKE = 5  # identifiers of one kind that a person may have
LEAST_NAME = 3  # bytes of a name in a mail address
LEAST_SHARE = 0.5  # of a word's documents that hold the identifiers near it
LEAST_BITS = 6.0
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
GAPS = bytes(b for b in range(128) if not chr(b).isalnum())


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, by their @: walking back from it keeps long runs of letters linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of all direct identifiers, by kind, then start."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(x) <= 3 and int(x or 0) <= 255 for x in (p.lstrip("0") for p in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every word, in code points."""
    data = text.encode().translate(PLAIN)
    starts, ends = word_spans(data)
    if len(data) != len(text):
        points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        starts, ends = points[starts] - 1, points[ends - 1]
    return word_hashes(data).view(np.int64), starts, ends


def _inside(found: list[tuple[int, int, int]], starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """For each identifier the range of words that it touches."""
    return [(int(np.searchsorted(ends, s, "right")), int(np.searchsorted(starts, e))) for _, s, e in found]


def _neighbours(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """The words near each identifier of a text, and the names in its mail addresses (``named``), each pair once.

    ``first_word`` and ``first_entity`` are 1 once for every word and identifier, so that their sums count documents.
    """
    if not found:
        return []
    words, starts, ends = _words(text)
    ranges, free = _inside(found, starts, ends), np.ones(len(words), bool)
    for low, high in ranges:
        free[low:high] = False
    places, pairs = np.flatnonzero(free), {}
    for (kind, start, end), (low, high) in zip(found, ranges):
        entity = int(word_hashes(text[start:end].encode().translate(PLAIN, GAPS)).view(np.int64)[0])
        before, after = np.searchsorted(places, [low, high])
        for i in places[max(0, before - NEAR):before].tolist() + places[after:after + NEAR].tolist():
            pairs.setdefault((kind, entity, int(words[i])), False)
        if kind == KINDS.index("email"):
            at = text.index("@", start)
            pairs |= {(kind, entity, int(words[i])): True for i in range(low, high) if ends[i] <= at and ends[i] - starts[i] >= LEAST_NAME}
    seen, out = set(), []
    for (kind, entity, word), named in pairs.items():
        out.append({"kind": kind, "entity": entity, "word": word, "named": named,
                    "first_word": int(("word", word) not in seen), "first_entity": int(("entity", entity) not in seen)})
        seen |= {("word", word), ("entity", entity)}
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_key, spans)``: personal data of every row as an array of ``(kind, start, end)``.

    Positions are code points, the end exclusive; order is by kind, then start.
    Kinds are direct identifiers, all of them reported, and ``term``: every
    occurrence of a word that discloses an identifier by the corpus counts.  A null or empty text
    has no spans; ``text_key`` tells apart rows that share an id or have none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))

    def search(batches):
        for batch in batches:
            found = [identifiers(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "text_key": batch["text_key"],
                                "found": [[{"kind": k, "start": s, "end": e} for k, s, e in f] for f in found],
                                "near": [_neighbours(t, f) for t, f in zip(batch["text"], found)]})

    spans = "array<struct<kind:int,start:int,end:int>>"
    found = rows.mapInPandas(search, f"id long, text_key long, found {spans}, "
                             "near array<struct<kind:int,entity:long,word:long,named:boolean,first_word:int,first_entity:int>>").checkpoint()
    terms = _disclosing(found.select("text_key", F.explode("near").alias("n")).select("text_key", "n.*"), rows)
    extra = (_occurrences(terms, rows).groupBy("id", "text_key")
             .agg(F.collect_set(F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")).alias("terms")))
    both = F.array_sort(F.concat("found", F.coalesce("terms", F.array().cast(spans))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(both, lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    extra = extra.withColumnsRenamed({"id": "_id", "text_key": "_text_key"})
    same_row = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key"))  # rows without an id too
    return found.drop("near").join(extra, same_row, "left").select("id", "text_key", named.alias("spans"))


def _marked(words: DataFrame) -> np.ndarray:
    """Bit table of the hashes in column ``word``."""
    return repeated_filter(words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")), "word", "side", bits=22)


def _documents_with(words: DataFrame, rows: DataFrame) -> DataFrame:
    """``(word, documents)``: how many rows hold each of ``words``; a few others may be counted too."""
    shared = rows.sparkSession.sparkContext.broadcast(_marked(words))

    def count(batches):
        for batch in batches:
            held = [np.unique(word_hashes(t.encode().translate(PLAIN))) for t in batch["text"]]
            word, n = np.unique(np.concatenate([h[in_filter(shared.value, h)] for h in held]), return_counts=True) if held else ([], [])
            if len(word):
                yield pd.DataFrame({"word": word.view(np.int64), "n": n})

    return map_few_texts(rows.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("documents"))


def _disclosing(near: DataFrame, rows: DataFrame) -> DataFrame:
    """The words that give a person away.

    Where the identifiers near a word are too many for one person, the one that
    most of its documents hold stands alone.  Copies of one text are no second
    document.
    """
    pairs = near.groupBy("word", "kind", "entity").agg(
        F.count("*").alias("held"), F.sum("first_word").alias("documents"), F.max("named").alias("named"),
        F.min("text_key").alias("low"), F.max("text_key").alias("high"))
    holders = near.groupBy("entity").agg(F.sum("first_entity").alias("holders"))
    most_alike = F.greatest(*[F.count_if(F.col("kind") == k) for k in range(KINDS.index("term"))])
    whole = F.struct(F.sum("documents").alias("together"), F.sum("holders").alias("holders"))
    single = F.max(F.struct(F.col("held").alias("together"), "holders"))
    words = (pairs.join(holders, "entity").groupBy("word")
             .agg(F.when(most_alike <= MOST_ALIKE, whole).otherwise(single).alias("near"),
                  F.max("named").alias("named"), F.min("low").alias("low"), F.max("high").alias("high"))
             .where("named or low < high").select("word", "near.*").checkpoint())
    share = F.col("together") / F.col("documents")
    bits = F.log2(share * F.lit(max(1, rows.count())) / F.col("holders"))
    return (words.join(_documents_with(words, rows), "word")
            .where((share >= LEAST_SHARE) & (bits >= LEAST_BITS)).select("word").checkpoint())


def _occurrences(terms: DataFrame, rows: DataFrame) -> DataFrame:
    """``(id, text_key, word, start, end)``: where the words of ``terms`` stand outside identifiers, in all rows."""
    shared = rows.sparkSession.sparkContext.broadcast(_marked(terms))

    def search(batches):
        for batch in batches:
            out = []
            for id_, key, text in zip(batch["id"], batch["text_key"], batch["text"]):
                hit = in_filter(shared.value, word_hashes(text.encode().translate(PLAIN)))
                if hit.any():
                    words, starts, ends = _words(text)
                    for low, high in _inside(identifiers(text), starts, ends):
                        hit[low:high] = False
                    out += [(id_, key, int(words[i]), int(starts[i]), int(ends[i])) for i in np.flatnonzero(hit)]
            if out:
                yield pd.DataFrame(out, columns=["id", "text_key", "word", "start", "end"])

    return map_few_texts(rows, search, "id long, text_key long, word long, start int, end int").join(terms, "word", "left_semi")


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with each piece of personal data in the text replaced by its kind, as ``<email>``.

    All columns stay; a null text stays null.
    """
    found = (find_personal_data(docs, id_col, text_col).where(F.size("spans") > 0).dropDuplicates(["id", "text_key"])
             .select(F.col("id").alias("_pii_id"), F.col("text_key").alias("_pii_key"),
                     F.col("spans.kind").alias("_kinds"), F.col("spans.start").alias("_starts"), F.col("spans.end").alias("_ends")))

    @F.pandas_udf("string")
    def replace(text: pd.Series, kinds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([t if k is None else _replaced(t, sorted(zip(s, e, k))) for t, k, s, e in zip(text, kinds, starts, ends)])

    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    joined = docs.join(found, F.col(id_col).cast("bigint").eqNullSafe(F.col("_pii_id")) & (key == F.col("_pii_key")), "left")
    return joined.withColumn(text_col, replace(F.col(text_col), F.col("_kinds"), F.col("_starts"), F.col("_ends"))).select(docs.columns)


def _replaced(text: str, spans: list[tuple[int, int, str]]) -> str:
    out, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
