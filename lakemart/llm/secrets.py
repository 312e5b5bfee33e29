"""Secret scanning by one combined deterministic automaton.

The rules' regular expressions become one nondeterministic automaton, which
subset construction and minimisation turn into a table of transitions.  One pass over
a text's bytes tells which rules match anywhere; only for those are the exact
spans worked out, with small automata of the single rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` then ``value``; matches whose value is shorter than ``least`` are dropped.

    ``rest`` follows the value and belongs to the secret, but isn't needed to tell that there is one.
    """

    kind: str
    head: str
    value: str
    least: int
    rest: str = ""


ASSIGNMENT = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
RULES = (
    Rule("assign", ASSIGNMENT + r"[\"']?\x20*[:=]\x20*[\"']?", "[A-Za-z0-9+/_.=-]+", 6),
    Rule("access", "", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "", "[0-9a-f]+", 24),
)
KEY_LINE = "([A-Z]+ )*PRIVATE KEY( BLOCK)?-----"
# Up to the END line; of a key without one, the lines that are surely its own.
KEY_BODY = rf"((-?[\x00-,.-\x7F])*-----END {KEY_LINE}|([\x09-\x0D\x20]*[A-Za-z0-9+/=]{{16,}})*)"
MORE_RULES = (
    Rule("private_key", "", f"-----BEGIN {KEY_LINE}", 16, KEY_BODY),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
)


class _Nfa:
    """Thompson construction over bytes from the standard library's parse of a pattern."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree: Iterable, at: int) -> int:
        """Append a parsed pattern after state ``at``; returns where it ends."""
        for op, arg in tree:
            if op in (sre.LITERAL, sre.IN):
                after = self.state()
                self.moves[at].append((_members(op, arg), after))
                at = after
            elif op is sre.SUBPATTERN:
                at = self.add(arg[-1], at)
            elif op is sre.BRANCH:
                after = self.state()
                for way in arg[1]:
                    self.free[self.add(way, at)].append(after)
                at = after
            elif op is sre.MAX_REPEAT:
                low, high, part = arg
                for _ in range(low):
                    at = self.add(part, at)
                if high is sre.MAXREPEAT:
                    start = self.state()
                    self.free[at].append(start)
                    self.free[self.add(part, start)].append(start)
                    at = start
                else:
                    skips = [at]
                    for _ in range(high - low):
                        at = self.add(part, at)
                        skips.append(at)
                    after = self.state()
                    for x in skips:
                        self.free[x].append(after)
                    at = after
            else:
                raise ValueError(f"a rule can't hold {op}")
        return at

    def closed(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def _members(op, arg) -> frozenset[int]:
    """The ASCII characters of a literal or class."""
    found = set()
    for kind, value in ([(op, arg)] if op is sre.LITERAL else arg):
        if kind not in (sre.LITERAL, sre.RANGE):
            raise ValueError(f"a rule's class can't hold {kind}")
        found |= {value} if kind is sre.LITERAL else set(range(value[0], value[1] + 1))
    if max(found) > 127:
        raise ValueError("rules are ASCII")
    return frozenset(found)


class Automaton:
    """Deterministic automaton of several patterns; ``labels`` holds the patterns that end in a state.

    With ``search`` a match may start anywhere.
    """

    def __init__(self, patterns: list[str], search: bool):
        nfa = _Nfa()
        starts = [nfa.state() for _ in patterns]
        ends = [nfa.add(sre_parser.parse(p), s) for p, s in zip(patterns, starts)]
        classes = self._byte_classes(nfa)
        samples = [int(np.flatnonzero(classes == c)[0]) for c in range(classes.max() + 1)]
        first = nfa.closed(starts)
        numbers, table, labels, todo = {first: 0}, [], [], [first]
        for threads in todo:
            labels.append(sum(1 << k for k, end in enumerate(ends) if end in threads))
            moves = [move for x in threads for move in nfa.moves[x]]
            row = []
            for byte in samples:
                after = {to for chars, to in moves if byte in chars}
                key = nfa.closed(after | set(starts) if search else after)
                if key not in numbers:
                    numbers[key] = len(numbers)
                    todo.append(key)
                row.append(numbers[key])
            table.append(row)
        self._minimise(np.array(table), np.array(labels), classes)

    @staticmethod
    def _byte_classes(nfa: _Nfa) -> np.ndarray:
        """Bytes that no transition tells apart share a number."""
        sets = {chars for moves in nfa.moves for chars, _ in moves}
        marks = np.array([[b in chars for chars in sets] for b in range(256)])
        return np.unique(marks, axis=0, return_inverse=True)[1].reshape(-1)

    def _minimise(self, table: np.ndarray, labels: np.ndarray, classes: np.ndarray) -> None:
        """Merge states that no input tells apart, by refining a partition until it holds."""
        part = np.unique(labels, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].reshape(-1)
            if finer.max() == part.max():
                break
            part = finer
        keep = np.unique(part, return_index=True)[1]
        # States that end a match come last; a state is the offset of its row, so a step is one addition and one look-up.
        order = np.argsort(labels[keep] > 0, kind="stable")
        place = np.argsort(order)
        width, part, keep = len(table[0]), place[part], keep[order]
        self.classes = bytes(classes.astype(np.uint8))
        self.table = (part[table[keep]] * width).reshape(-1).tolist()
        self.labels = dict(zip((np.arange(len(keep)) * width).tolist(), labels[keep].tolist()))
        self.first_end = int((labels[keep] == 0).sum()) * width
        self.start = int(part[0]) * width
        self.dead = {s for s in self.labels if not self.labels[s] and set(self.table[s:s + width]) == {s}}

    def matched(self, data: bytes) -> int:
        """Bits of the patterns that a search finds in ``data``, in one pass over its bytes."""
        state, table, first_end, found = self.start, self.table, self.first_end, 0
        for c in data.translate(self.classes):
            state = table[state + c]
            if state >= first_end:
                found |= self.labels[state]
        return found

    def longest(self, data: bytes, start: int, stop: int) -> int:
        """End of the longest match that begins at ``start``, or -1."""
        state, table, labels, dead, classes, end = self.start, self.table, self.labels, self.dead, self.classes, -1
        if labels[state]:
            end = start
        for at in range(start, stop):
            state = table[state + classes[data[at]]]
            if state in dead:
                break
            if labels[state]:
                end = at + 1
        return end


class SecretScanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: Iterable[Rule] = RULES + MORE_RULES):
        self.rules = tuple(rules)
        self.search = Automaton([self._sign(r) for r in self.rules], search=True)
        self.heads = [Automaton([r.head], search=False) for r in self.rules]
        self.whole = [Automaton([r.head + r.value + r.rest], search=False) for r in self.rules]
        self.first = [re.compile(b"[" + b"".join(re.escape(bytes([b])) for b in range(128) if self._can_start(w, b)) + b"]") for w in self.whole]

    @staticmethod
    def _sign(rule: Rule) -> str:
        """A pattern that matches wherever the rule does.

        A value that is one class alone must be counted out, or it would match
        nearly everywhere; for the others their first characters are rare enough.
        """
        alone = not rule.head and re.fullmatch(r"\[[^\]]*\]\+", rule.value)
        return f"{rule.value[:-1]}{{{rule.least}}}" if alone else rule.head + rule.value.removesuffix("+")

    @staticmethod
    def _can_start(whole: Automaton, byte: int) -> bool:
        return whole.table[whole.start + whole.classes[byte]] not in whole.dead

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in code points, in order; leftmost longest matches of a rule don't overlap."""
        data = text.encode()
        hit = self.search.matched(data)
        found = [(s, e, k) for k in range(len(self.rules)) if hit >> k & 1 for s, e in self._of_rule(data, k)]
        if len(data) == len(text):
            return sorted(found, key=lambda x: (x[0], x[2]))
        points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        point = lambda at: int(points[at - 1]) if at else 0
        return sorted(((point(s), point(e), k) for s, e, k in found), key=lambda x: (x[0], x[2]))

    def _of_rule(self, data: bytes, k: int) -> Iterator[tuple[int, int]]:
        rule, whole, head, at = self.rules[k], self.whole[k], self.heads[k], 0
        while start := self.first[k].search(data, at):
            end = whole.longest(data, start.start(), len(data))
            if end < 0:
                at = start.start() + 1
                continue
            if end - head.longest(data, start.start(), end) >= rule.least:
                yield start.start(), end
            at = end


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES + MORE_RULES) -> DataFrame:
    """``(id, spans)``: for each row the secrets in its text, as an array of ``(kind, start, end)`` by start.

    Positions are code points, the end exclusive.  A null or empty text has none;
    repeated rows are kept.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    kinds = [r.kind for r in rules]

    def scan(batches):
        for batch in batches:
            found = [[{"kind": kinds[k], "start": s, "end": e} for s, e, k in scanner.value.spans(t)] for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "spans": found})

    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInPandas(scan, f"id {docs.schema[id_col].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>"))
