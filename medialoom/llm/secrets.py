"""Finding credentials by pattern, and by a grammar learned from those that patterns find.

Patterns find assignments to names such as `password`, access keys and long hexadecimal digests. The
values they find are labelled examples of their kind: a prefix tree of their characters, in which
statistically compatible states are merged, becomes a small probabilistic automaton of the kind's
format. Every other long string with digits is then scored by these automata, and one that is as
likely as the examples is reported too.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..lake import read_table
from .spans import Span, digest, joined
from .tasks import flat_map_rows, map_rows, stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")

#: Bound on the examples of each kind that an automaton is inferred from.
EXAMPLES = 1_000
#: Confidence of the test that keeps two states apart.
ALPHA = 0.01
#: Share of a kind's examples that may score below, and above, what counts as likely.
MISSED = 0.02


def secret_spans(text: str) -> list[Span]:
    """Spans of the first three kinds; a match that is too short is dropped, not tried again."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def classes(value: str) -> str:
    """The value with characters of a class made equal: digits, and letters up to f and beyond, by case."""
    return re.sub("[G-Z]", "G", re.sub("[A-F]", "A", re.sub("[g-z]", "g", re.sub("[a-f]", "a", DIGIT.sub("0", value)))))


class Automaton:
    """A probabilistic automaton of a format: for each state, how often each symbol follows, and an end."""

    def __init__(self, examples: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [defaultdict(int)]
        for value in examples:
            state = 0
            for symbol in [*value, ""]:
                self.count[state][symbol] += 1
                if symbol:
                    if symbol not in self.next[state]:
                        self.next[state][symbol] = len(self.next)
                        self.next.append({})
                        self.count.append(defaultdict(int))
                    state = self.next[state][symbol]
        self._merge()
        scores = sorted(self.score(value) for value in examples)
        self.range = (scores[int(len(scores) * MISSED)], scores[-1 - int(len(scores) * MISSED)]) if scores else (0, -1)

    def _alike(self, a: int, b: int) -> bool:
        """Whether the states and all that follow them differ by no more than chance (Hoeffding's bound)."""
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            bound = math.sqrt(math.log(2 / ALPHA) / 2) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.count[a].get(s, 0) / n - self.count[b].get(s, 0) / m) > bound for s in {*self.count[a], *self.count[b]}):
                return False
            waiting += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        waiting = [(into, state)]
        while waiting:
            into, state = waiting.pop()
            for symbol, n in self.count[state].items():
                self.count[into][symbol] += n
            for symbol, following in self.next[state].items():
                if symbol in self.next[into]:
                    waiting.append((self.next[into][symbol], following))
                else:
                    self.next[into][symbol] = following

    def _merge(self) -> None:
        """Takes states in order from the root; each joins the first settled state it is alike, or settles."""
        settled, fringe = [0], list(self.next[0].items())
        edges = [(0, symbol) for symbol, _ in fringe]
        while edges:
            source, symbol = edges.pop(0)
            state = self.next[source][symbol]
            if state in settled:
                continue
            match = next((other for other in settled if self._alike(other, state)), None)
            if match is None:
                settled.append(state)
                edges += [(state, s) for s in self.next[state]]
            else:
                self.next[source][symbol] = match
                known = set(self.next[match])
                self._fold(match, state)
                edges += [(match, s) for s in self.next[match] if s not in known]
                edges += [(s, x) for s in settled for x, to in self.next[s].items() if to not in settled and (s, x) not in edges]

    def score(self, value: str) -> float:
        """Mean log-probability of the symbols and the end; minus infinity if the format excludes it."""
        state, total = 0, 0.0
        for symbol in [*value, ""]:
            n = self.count[state].get(symbol, 0)
            if not n:
                return -math.inf
            total += math.log(n / sum(self.count[state].values()))
            state = self.next[state].get(symbol, 0)
        return total / (len(value) + 1)

    def accepts(self, value: str) -> bool:
        return self.range[0] <= self.score(value) <= self.range[1]


def _value(text: str, span: Span) -> str:
    start, kind, end = span
    return ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]


def _found(doc: int | None, text: str | None) -> tuple:
    """The document's spans with their formats, then its other long strings with digits."""
    text = text or ""
    spans = secret_spans(text)
    rows = [(start, kind, end, classes(_value(text, (start, kind, end)))) for start, kind, end in spans]
    for m in CANDIDATE.finditer(text):
        if DIGIT.search(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in spans):
            rows.append((m.start(), 3, m.end(), classes(m[0])))
    return doc, [dict(zip(("start", "kind", "end", "format"), row)) for row in rows]


def secrets(documents: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """One row for each row of `documents` (doc_id, text): counts of each kind of secret and its spans.

    base_sha256 is the digest of the spans that patterns found, written as in `spans`: kind, start
    and end in characters; `format` spans come from the automata, inferred from at most `examples`
    values of each kind. A null or empty text has none. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = stored(map_rows(texts, _found, "doc_id long, found array<struct<start:int,kind:int,end:int,format:string>>"))
    labelled = found.select(F.inline("found")).filter("kind < 3").select("kind", "format")
    automata = []
    for kind in range(3):
        chosen = labelled.filter(F.col("kind") == kind).groupBy("format").count().orderBy(F.xxhash64("format"), "format").limit(examples)
        automata.append(Automaton([row.format for row in chosen.collect()]))
    known = documents.sparkSession.sparkContext.broadcast(automata)

    def judged(doc, rows):
        every = [(r["start"], r["kind"], r["end"]) for r in rows if r["kind"] < 3 or any(a.accepts(r["format"]) for a in known.value)]
        base = [s for s in every if s[1] < 3]
        return doc, *(sum(s[1] == kind for s in base) for kind in range(3)), digest(base, KINDS), joined(every, KINDS)

    return map_rows(found, judged, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secrets(read_table(spark, root, "documents"))
