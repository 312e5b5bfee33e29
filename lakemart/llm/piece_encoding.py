"""SentencePiece encoding that keeps every piece's place in the source text.

Normalisation replaces the longest matching prefix by the model's compiled
character map, character for character, and records which source bytes each
normalised byte comes from.  Pieces are found per word of the normalised text,
remembered by each task, and projected back to byte spans of the source.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_KEPT = 200_000  # words remembered by a task
MOST_CHARACTERS = 1 << 22  # of these words: scripts without blanks have words as long as texts
WORD = re.compile(" +[^ ]*")


def _fields(message: bytes) -> dict[int, bytes | int]:
    """The fields of a serialized protocol buffer message; of repeated ones the last."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            found[key >> 3] = number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            found[key >> 3] = message[at:at + size]
            at += size
    return found


class CharacterMap:
    """The compiled map of a model: a double-array trie of source strings, then their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest_prefix(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``data`` has at ``at``."""
        if not self.units:
            return None
        found = None
        unit = self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(0, start)]
        return found


def character_map(model: bytes) -> CharacterMap:
    """The map by which a SentencePiece model normalises texts."""
    return CharacterMap(_fields(_fields(model)[3]).get(2) or bytes(4))


class WordCounts(dict):
    """Number of pieces of each word, worked out when first asked for.

    When the words reach their bounds, those asked for since the last time
    replace the ones before, so common words are never forgotten.
    """

    def __init__(self, pieces: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.pieces, self.characters, self.before = pieces, 0, {}

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_KEPT or self.characters > MOST_CHARACTERS:
            self.before, self.characters = dict(self), 0
            self.clear()
        n = self.before.get(word)
        if n is None:  # a last space alone is a piece, though what follows it is an empty text
            n = 1 if word == " " else len(self.pieces.encode(word[1:]))
        self.characters += len(word)
        self[word] = n
        return n


class PieceEncoder:
    """Encodes texts with a SentencePiece BPE model and aligns the pieces with the source."""

    def __init__(self, model: bytes):
        self.model = model
        self._load()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.model = model
        self._load()

    def _load(self) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        rules = _fields(_fields(self.model)[3])
        if not rules.get(3, 1) or rules.get(4, 1):
            raise ValueError("the model must put a space in front and keep repeated spaces")
        self.map = character_map(self.model)
        self.sizes = [1 if self.pieces.is_byte(i) else len(self.pieces.id_to_piece(i).replace("▁", " ").encode())
                      for i in range(self.pieces.vocab_size())]
        self.lengths = np.array(self.sizes)
        self.names = list(map(str, range(len(self.sizes))))
        self.words: dict[str, tuple[str, bytes, str]] = {}
        self.before = self.words
        self.counts = WordCounts(self.pieces)
        self.characters = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text as the model sees it, with a space in front, and the source byte where each of its bytes ends.

        Without an alignment every byte but the first stands for itself.
        """
        if not self.map.units and "▁" not in text:
            return " " + text, None
        data, out, ends, at = text.encode(), [b" "], [0], 0
        while at < len(data):
            size, new = self.map.longest_prefix(data, at) or (0, b"")
            if not size:
                size = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
                new = data[at:at + size]
            new = b" " if new == "▁".encode() else new
            at += size
            out.append(new)
            # A piece that ends inside a character ends after as many of its bytes.
            ends += [at - max(0, len(new) - 1 - i) if size == len(new) else at for i in range(len(new))]
        return b"".join(out).decode(), np.array(ends)

    def _remember(self, words: set[str]) -> None:
        """Encode the words of a text that aren't remembered: ids as text, bytes of each piece, decoded text.

        When the words reach their bounds, those asked for since the last time
        replace the ones before, so common words are never forgotten.
        """
        if len(self.words) > MOST_KEPT or self.characters > MOST_CHARACTERS:
            self.before, self.words, self.characters = self.words, {}, 0
        missing = words.difference(self.words)
        new = missing.difference(self.before)
        self.characters += sum(map(len, missing))
        for word in missing - new:
            self.words[word] = self.before[word]
        ids = self.pieces.encode([w[1:] for w in new], num_threads=1)
        for word, own, decoded in zip(new, ids, self.pieces.decode(ids, num_threads=1) if ids else []):
            if word == " ":  # a last space, which the model would take for an empty text
                own = [self.pieces.piece_to_id("▁")]
            self.words[word] = ",".join(map(self.names.__getitem__, own)), bytes(map(self.sizes.__getitem__, own)), decoded

    def encode(self, text: str) -> tuple[str, int, np.ndarray, str]:
        """Ids joined by commas, their number, the source byte where each piece ends, and the decoded text.

        A piece begins where the one before ends.
        """
        if not text:
            return "", 0, np.zeros(0, np.int64), ""
        seen, ends = self.normalise(text)
        words = WORD.findall(seen)
        self._remember(set(words))
        ids, sizes, decoded = zip(*map(self.words.__getitem__, words))
        reach = np.cumsum(np.frombuffer(b"".join(sizes), np.uint8), dtype=np.int64) - 1
        return ",".join(ids), len(reach), reach if ends is None else ends[reach], " ".join(decoded)

    def count(self, text: str) -> int:
        """Number of pieces of a text."""
        return len(self.pieces.encode(text))

    def split(self, text: str) -> list[str] | None:
        """The text with a space in front as words that are encoded apart; None if normalising changes it."""
        return None if self.map.units or "▁" in text else WORD.findall(" " + text) if text else []

    def word_counts(self, words: list[str]) -> list[int]:
        """Number of pieces of each word as ``split`` gives them."""
        return list(map(self.counts.__getitem__, words))

    def ends(self, text: str) -> np.ndarray:
        """The source byte where each piece ends."""
        ids = self.pieces.encode(text)
        if not ids:
            return np.zeros(0, np.int64)
        reach, ends = np.cumsum(self.lengths[ids]) - 1, self.normalise(text)[1]
        return reach if ends is None else ends[reach]


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                     digests: bool = False) -> DataFrame:
    """``(id, ids, ends, decoded)`` for every row's whole text: piece ids, byte ends in the source, decoded text.

    With ``digests``: ``(id, n_tokens, ids_sha256, decoded_sha256, ends_sha256)``
    instead, for comparing runs without storing the pieces.  A null or empty
    text has no pieces.
    """
    with open(model_path, "rb") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(PieceEncoder(file.read()))

    def sha(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    def encode(batches):
        for batch in batches:
            rows = [(i, *encoder.value.encode(t)) for i, t in zip(batch["id"], batch["text"])]
            if digests:
                yield pd.DataFrame([(i, n, sha(ids.encode()), sha(text.encode()), sha(ends.astype("<i8").tobytes()))
                                    for i, ids, n, ends, text in rows],
                                   columns=["id", "n_tokens", "ids_sha256", "decoded_sha256", "ends_sha256"])
            else:
                yield pd.DataFrame([(i, [int(x) for x in ids.split(",") if x], ends, text) for i, ids, n, ends, text in rows],
                                   columns=["id", "ids", "ends", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ends_sha256 string" if digests
                         else f"id {kind}, ids array<int>, ends array<long>, decoded string"))
