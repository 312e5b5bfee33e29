"""Exact token counts of a byte-pair vocabulary without tokenizing.

The vocabulary compiles into a deterministic transducer over characters whose
transitions carry the number of tokens that become certain there.  A state
holds every way in which the characters read last can still belong to a token;
states are worked out when a text first needs them.  A blank after a word ends
all open tokens, so whatever state a stretch of text begins in, it leaves that
point in the same one: the state maps of chunks compose, and long texts are
counted chunk by chunk and combined pairwise.
"""

from __future__ import annotations

import re

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.piece_encoding import character_map

MOST_KEPT = 200_000  # states, token pairs and words remembered by a task
LONGEST_KEPT = 64  # characters of such a word: scripts without blanks have words as long as texts
CHUNK = 1 << 16
SEGMENT = re.compile(" +[^ ]*|[^ ]+")
WORD_END = re.compile("[^ ](?= )")
NEVER = float("inf")


class _State:
    __slots__ = ("open", "done", "moves")

    def __init__(self, open_: tuple, done: int):
        self.open, self.done, self.moves = open_, done, {}


class TokenTransducer:
    """Counts the tokens of a vocabulary's byte-pair encoding; blanks in tokens are spaces."""

    def __init__(self, model: bytes):
        if character_map(model).units:
            raise ValueError("models that normalise characters aren't supported")
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        usable.sort(key=lambda i: -sp.get_score(i))
        self.rank = {sp.id_to_piece(i).replace("▁", " "): r for r, i in enumerate(usable)}
        if any(re.search("[^ ] ", piece) for piece in self.rank):
            raise ValueError("tokens that reach past the end of a word aren't supported")
        self.parts = {piece: self._last_merge(piece) for piece in self.rank if len(piece) > 1}
        self.beginnings = {piece[:n] for piece in self.rank for n in range(1, len(piece) + 1)}
        self._clear()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("pairs", "states", "words", "start")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._clear()

    def _clear(self) -> None:
        self.pairs, self.states, self.words = {}, {}, {}
        self.start = _State((("", "", 0),), 0)

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two tokens that merge into ``piece``; none if its own encoding is another."""
        parts = list(piece)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda i: self.rank.get(parts[i] + parts[i + 1], NEVER))
            if parts[best] + parts[best + 1] not in self.rank:
                return None
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return tuple(parts)

    def _can_follow(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those that build them."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self._stay_apart(left, right)
            if len(self.pairs) > MOST_KEPT:
                self.pairs.clear()
            self.pairs[left, right] = known
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        # The tokens at the border over time, from single characters up.
        lefts, rights = [left], [right]
        while len(lefts[-1]) > 1:
            lefts.append(self.parts[lefts[-1]][1])
        while len(rights[-1]) > 1:
            rights.append(self.parts[rights[-1]][0])
        while True:
            across = self.rank.get(lefts[-1] + rights[-1], NEVER)
            next_left = self.rank[lefts[-2]] if len(lefts) > 1 else NEVER
            next_right = self.rank[rights[-2]] if len(rights) > 1 else NEVER
            if across < next_left and across <= next_right and across < NEVER:
                return False
            if len(lefts) == len(rights) == 1:
                return True
            (lefts if next_left <= next_right else rights).pop()

    def _move(self, state: _State, char: str) -> tuple[_State, int]:
        """Where ``char`` leads and how many tokens it makes certain."""
        if char not in self.rank:  # spelled in bytes, which never merge
            step = self.start, state.done + len(char.encode())
        else:
            ways, done = [], None
            for begun, before, count in state.open:
                token = begun + char
                if token in self.beginnings:
                    ways.append((token, before, count))
                    if (token in self.rank and (len(token) == 1 or self.parts[token])
                            and (not before or self._can_follow(before, token))):
                        done = (token, count + 1)
            ways.append(("", done[0], done[1]))
            least = min(count for _, _, count in ways)
            key = tuple((begun, before, count - least) for begun, before, count in ways)
            if key not in self.states:
                if len(self.states) > MOST_KEPT:
                    self.states.clear()
                    self.start.moves.clear()
                self.states[key] = _State(key, done[1] - least)
            step = self.states[key], least
        state.moves[char] = step
        return step

    def _count_word(self, word: str) -> int:
        state, total = self.start, 0
        for char in word:
            state, certain = state.moves.get(char) or self._move(state, char)
            total += certain
        return total + state.done

    def _count_whole(self, text: str) -> int:
        """Tokens of a text that ends where a word does."""
        words, total = self.words, 0
        for word in SEGMENT.findall(text):
            count = words.get(word)
            if count is None:
                if len(words) > MOST_KEPT:
                    words.clear()
                count = self._count_word(word)
                if len(word) <= LONGEST_KEPT:
                    words[word] = count
            total += count
        return total

    def chunk_map(self, chunk: str) -> tuple[str, int, str | None]:
        """What a chunk does to any state: text up to its first word end, tokens between, text after its last.

        Without a word end inside, all of it stays open.
        """
        ends = WORD_END.search(chunk)
        if not ends:
            return chunk, 0, None
        last = len(chunk.rstrip(" ")) if chunk[-1] == " " else len(chunk[:chunk.rindex(" ")].rstrip(" "))
        return chunk[:ends.end()], self._count_whole(chunk[ends.end():last]), chunk[last:]

    def compose(self, a: tuple, b: tuple) -> tuple[str, int, str | None]:
        """The map of two chunks that follow each other."""
        if a[2] is None and b[2] is None:
            return self.chunk_map(a[0] + b[0])
        if a[2] is None:
            return a[0] + b[0], b[1], b[2]
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._count_whole(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        text = " " + text.replace("▁", " ")
        if len(text) <= CHUNK:
            return self._count_whole(text)
        maps = [self.chunk_map(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, between, tail = maps[0]
        return self._count_whole(head) + between + self._count_whole(tail or "")


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row's whole text; null counts as empty.

    ``model_path`` names a SentencePiece BPE model with byte fallback, read on
    the driver and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        transducer = docs.sparkSession.sparkContext.broadcast(TokenTransducer(file.read()))

    def count(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "n_bytes": [len(t.encode()) for t in batch["text"]],
                                "n_tokens": [transducer.value.count(t) for t in batch["text"]]})

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(count, f"id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_tokens long"))
