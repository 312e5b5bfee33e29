"""Document fingerprints from prefix polynomial hashes.

A prefix array holds the polynomial hash of every prefix of a text modulo a
prime.  Differences of two entries give the hash of any span, so equality of
spans is one comparison and the longest common extension of two places a binary
search.  A fingerprint joins the hash of the whole text with the smallest
hashes of its spans of ``SPAN`` characters, which estimate how much two texts share.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (911382323, 972663749)
SPAN = 24
SKETCH = 64
_powers: dict[int, np.ndarray] = {}


def _reduce(x: np.ndarray) -> np.ndarray:
    """Values modulo the Mersenne prime, without a division."""
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    x = (x & np.uint64(PRIME)) + (x >> np.uint64(31))
    return np.where(x == PRIME, np.uint64(0), x)


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, by doubling."""
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < n:
        have = np.concatenate([have, _reduce(have * np.uint64(pow(base, len(have), PRIME)))])
    _powers[base] = have
    return have[:n]


class PrefixHashes:
    """Hashes of all spans of one text, by code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(self.codes)
        self._prefix = []
        for base in BASES:
            prefix = np.zeros(self.size + 1, np.uint64)
            np.cumsum(_reduce(self.codes * _powers_of(base, self.size)), out=prefix[1:])
            self._prefix.append(_reduce(prefix))

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """The hash of a span, equal for equal spans wherever they stand."""
        return tuple((int(p[start + length]) - int(p[start])) * pow(base, -start, PRIME) % PRIME
                     for p, base in zip(self._prefix, BASES))

    def spans(self, length: int) -> np.ndarray:
        """The hashes of all spans of that length under the first base."""
        n = self.size - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        prefix = self._prefix[0]
        differences = _reduce(prefix[length:] + np.uint64(PRIME) - prefix[:n])
        return _reduce(differences * _powers_of(pow(BASES[0], -1, PRIME), n))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Length and hash of the whole text, then its sketch: the ``SKETCH`` smallest distinct span hashes."""
    spans = hashes.spans(SPAN) if hashes.size >= SPAN else np.array([hashes.span(0, hashes.size)[0]] * (hashes.size > 0), np.uint64)
    spans = (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)  # spread, so that the smallest are a fair sample
    limit = max(1, 4 * SKETCH * (1 << 32) // max(1, len(spans)))
    while True:
        low = np.unique(spans[spans < limit])
        if len(low) >= SKETCH or limit >= 1 << 32:
            break
        limit *= 8
    whole = "".join(f"{x:08x}" for x in hashes.span(0, hashes.size))
    return f"{hashes.size:x}-{whole}-{low[:SKETCH].astype('>u4').tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """The share of spans that two fingerprinted texts have in common: 1 for equal texts, 0 for unrelated ones.

    An empty text is like another empty text only.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f.rpartition("-")[2]), ">u4") for f in (a, b))
    if not len(x) or not len(y):
        return 0.0
    union = np.union1d(x, y)[:max(len(x), len(y), min(SKETCH, len(x) + len(y)))]
    union = union[:SKETCH]
    shared = np.isin(union, x) & np.isin(union, y)
    jaccard = shared.sum() / len(union)
    return float(2 * jaccard / (1 + jaccard))


def successive_pairs(docs: DataFrame, id_col: str, text_col: str, schema: str, prepare, make) -> DataFrame:
    """Apply ``make(id, text, next_text)`` to every document and the one with the next smaller id.

    ``prepare`` turns each text into what ``make`` takes for it, once for both places.

    The smallest id is followed by the largest.  Ids are cut into ranges at
    quantiles, a number that follows the shuffle partitions and not the data; a
    row that opens a range also goes to the end of the range before, so each
    task walks its range alone and holds two texts at a time.  Null texts count
    as empty; rows without an id come first, in one range; rows that share an id
    follow each other by text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", F.array(*[F.lit(i / ranges) for i in range(1, ranges)]), 100 * ranges).alias("cuts"),
                    F.max("id").alias("top")).first()
    opening = np.array(sorted({*(cuts["cuts"] or []), *([cuts["top"]] if cuts["top"] is not None else [])}), np.int64)

    @F.pandas_udf("array<int>")
    def targets(ids: pd.Series) -> pd.Series:
        """The row's range, counted from the top, and with it the range that it closes."""
        known = ids.notna().to_numpy()
        values = ids.fillna(0).to_numpy(np.int64)
        if not len(opening):
            return pd.Series([[0, -1]] * len(ids))
        place = np.searchsorted(opening, values)  # of the smallest opening id at or above it
        last = len(opening) - 1
        return pd.Series([[last - p if k else 0,
                           (last if p == last else last - p - 1) if k and opening[p] == v else -1]
                          for p, v, k in zip(np.minimum(place, last), values, known)])

    spread = rows.withColumn("to", targets("id"))
    dealt = (spread.select("id", "text", F.posexplode("to").alias("closes", "range")).where("range >= 0")
             .repartition("range")
             .sortWithinPartitions("range", "closes", F.col("id").desc_nulls_first(), "text"))

    def walk(batches):
        held = None
        out = []
        for batch in batches:
            for range_, closes, id_, text in zip(batch["range"], batch["closes"], batch["id"], map(prepare, batch["text"])):
                if held is not None and held[0] == range_:
                    out.append(make(held[1], held[2], text))
                held = None if closes else (range_, None if pd.isna(id_) else int(id_), text)
            if out:
                yield pd.DataFrame(out)
                out = []

    return dealt.mapInPandas(walk, schema)


def edited(text: str, next_text: str) -> str:
    """The text with its later half replaced by as much of the start of the next one."""
    half = len(text) // 2
    return text[:len(text) - half] + next_text[:half]


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edit of it that takes in half of the next document.

    ``next_start`` counts the characters that the document and the next one have
    in common from their starts on.
    """
    def prepare(text):
        hashes = PrefixHashes(text)
        return text, hashes, fingerprint(hashes)

    def make(id_, this, following):
        (text, hashes, own), (next_text, next_hashes, next_own) = this, following
        changed = edited(text, next_text)
        other = fingerprint(PrefixHashes(changed))
        return {"id": id_, "n_chars": hashes.size, "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                "fingerprint": own, "edited_fingerprint": other, "near_edited": likeness(own, other),
                "near_next": likeness(own, next_own), "next_start": hashes.common_extension(0, next_hashes, 0)}

    return successive_pairs(docs, id_col, text_col, "id long, n_chars long, edited_sha256 string, fingerprint string, "
                            "edited_fingerprint string, near_edited double, near_next double, next_start long", prepare, make)
