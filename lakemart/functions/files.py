"""File-name column functions: lake folder type, category and report kind."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lake folders by extension; anything else lands in "others".
LAKE_FILE_TYPES = ("pdf", "csv", "txt")
OTHER_FILE_TYPE = "others"

# File categories by keywords in the lower-cased file name, in priority order:
# the first category with a keyword anywhere in the name (extension included)
# wins.
CATEGORY_KEYWORDS = (
    ("sensors", ("sensor", "gudang", "pendingin", "warehouse", "temp")),
    ("social", ("tweet", "social_media", "socmed")),
    ("financial", ("financial", "laporan", "report", "keuangan", "market", "competitor")),
)

# Financial report kinds by file name, in order: competitor blocks, then
# narrative prose; other financial files have no extractor.
REPORT_KIND_KEYWORDS = (("competitor", "competitor"), ("narrative", "adventureworks"))
NO_REPORT_KIND = "none"


def extension(name: Column) -> Column:
    """Lower-cased text after the last dot; empty when the name has no dot."""
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def file_type(name: Column) -> Column:
    """Lake folder for a file name: ``pdf``, ``csv``, ``txt`` or ``others``."""
    ext = extension(name)
    return F.when(ext.isin(*LAKE_FILE_TYPES), ext).otherwise(F.lit(OTHER_FILE_TYPE))


def category(name: Column, rules=CATEGORY_KEYWORDS) -> Column:
    """First category whose keyword occurs in the lower-cased name; null when none does."""
    lowered = F.lower(name)
    out = None
    for cat, words in rules:
        hit = F.lit(False)
        for w in words:
            hit = hit | lowered.contains(w)
        out = F.when(hit, F.lit(cat)) if out is None else out.when(hit, F.lit(cat))
    return out


def report_kind(name: Column, rules=REPORT_KIND_KEYWORDS) -> Column:
    """Which extractor applies to a financial file: competitor, narrative or none."""
    lowered = F.lower(name)
    out = None
    for kind, word in rules:
        hit = lowered.contains(word)
        out = F.when(hit, F.lit(kind)) if out is None else out.when(hit, F.lit(kind))
    return out.otherwise(F.lit(NO_REPORT_KIND))


def split_name(name: Column) -> tuple[Column, Column]:
    """(stem, ext) where ext is the last dot and what follows, empty without a dot."""
    has_dot = name.contains(".")
    ext = F.when(has_dot, F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    stem = F.substring(name, F.lit(1), F.length(name) - F.length(ext))
    return stem, ext
