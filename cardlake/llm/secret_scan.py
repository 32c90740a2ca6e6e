"""Find secrets in texts with regular expressions, guided by a trigram index.

Every rule's pattern is turned into a Boolean query over trigrams that any
match must contain. Each block of documents gets an inverted index of the
trigrams that occur in such queries; intersecting and uniting its postings
leaves the documents worth searching with the pattern itself. A rule whose
pattern forces no trigram searches every document.

The index is built where the documents are read, block by block: nothing is
shuffled, and a block holds a bounded number of bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _constants as code
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardlake.llm.batches import map_texts, texts, with_column

MOST_STRINGS = 64
SEPARATOR = b"\xff"  # occurs in no UTF-8 text, so no trigram spans two documents
SEGMENT = 1 << 20

# A clause is a set of alternatives, an alternative a set of trigrams; one alternative of every clause must hold.
Query = tuple[frozenset[frozenset[bytes]], ...]


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the part ``group`` must be."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    ignore_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        # With re.ASCII only A-Z and a-z count as two cases of one letter.
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost non-overlapping matches; those that are too short are dropped after matching."""
        return [m.span() for m in self.regex.finditer(text) if m.end(self.group) - m.start(self.group) >= self.min_length]


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=12, ignore_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<kind:string,start:int,end:int>>"


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` contains.

    Neighbouring parts that stand for few strings are multiplied out; any
    other part ends the current run of strings. Empty: nothing is certain.
    """
    clauses: list[frozenset[frozenset[bytes]]] = []

    def close(strings: set[str]) -> None:
        words = [s.encode().lower() for s in strings]  # A-Z only, as in the texts
        options = {frozenset(w[i:i + 3] for i in range(len(w) - 2)) for w in words}
        if frozenset() not in options:
            clauses.append(frozenset(a for a in options if not any(b < a for b in options)))

    def strings_of(item) -> set[str] | None:
        """All strings that one part of a pattern can match, if they are few."""
        kind, value = item
        if kind is code.LITERAL:
            return {chr(value)}
        if kind is code.IN and all(k is code.LITERAL for k, _ in value):
            return {chr(v) for _, v in value}
        if kind is code.SUBPATTERN:
            return product(value[-1])
        if kind is code.BRANCH:
            parts = [product(branch) for branch in value[1]]
            return None if None in parts else set().union(*parts)
        if kind is code.MAX_REPEAT and value[1] <= 4:
            once = product(value[2])
            if once is None:
                return None
            result, power = set(), {""}
            for times in range(value[1] + 1):
                result |= power if times >= value[0] else set()
                power = {a + b for a in power for b in once}
                if len(power) > MOST_STRINGS:
                    return None
            return result
        return None

    def product(items) -> set[str] | None:
        found = {""}
        for item in items:
            part = strings_of(item)
            if part is None or len(found) * len(part) > MOST_STRINGS:
                return None
            found = {a + b for a in found for b in part}
        return found

    run = {""}
    for item in parser.parse(pattern):
        part = strings_of(item)
        if part is not None and len(run) * len(part) <= MOST_STRINGS:
            run = {a + b for a in run for b in part}
        else:
            close(run)
            run = part if part is not None and len(part) <= MOST_STRINGS else {""}
    close(run)
    return tuple(clauses)


class TrigramIndex:
    """Postings of chosen trigrams over a block of texts, as one bit row of documents per trigram."""

    def __init__(self, trigrams: set[bytes]):
        self.slots = {t: i + 1 for i, t in enumerate(sorted(trigrams))}
        self.table = np.zeros(1 << 24, np.uint16)
        for trigram, slot in self.slots.items():
            self.table[int.from_bytes(trigram, "big")] = slot
        self.postings = np.zeros((len(self.slots) + 1, 0), bool)

    def fill(self, documents: list[str]) -> None:
        raw = [d.encode().lower() for d in documents]
        ends = np.cumsum([len(r) + 1 for r in raw])
        data = np.frombuffer(SEPARATOR.join(raw) + SEPARATOR, np.uint8)
        self.postings = np.zeros((len(self.slots) + 1, len(documents)), bool)
        for start in range(0, len(data) - 2, SEGMENT):
            part = data[start:start + SEGMENT + 2].astype(np.int32)
            slots = self.table[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            found = np.flatnonzero(slots)
            self.postings[slots[found], np.searchsorted(ends, found + start, "right")] = True

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the documents that satisfy the query; all of them when it is empty."""
        keep = np.ones(self.postings.shape[1], bool)
        for clause in query:
            keep &= np.any([np.all([self.postings[self.slots[t]] for t in option], axis=0) for option in clause], axis=0)
        return np.flatnonzero(keep)


class Scanner:
    """Applies a set of rules to blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.index = TrigramIndex({t for r in rules for clause in r.query for option in clause for t in option})

    def scan(self, documents: list[str]) -> list[list[tuple[str, int, int]]]:
        """Per document the (kind, start, end) of its secrets by start, then by the order of the rules."""
        self.index.fill(documents)
        found: list[list[tuple[int, int, int]]] = [[] for _ in documents]
        for order, rule in enumerate(self.rules):
            for i in self.index.candidates(rule.query):
                found[i] += [(start, order, end) for start, end in rule.spans(documents[i])]
        return [[(self.rules[order].kind, start, end) for start, order, end in sorted(f)] for f in found]


_scanners: dict[tuple[Rule, ...], Scanner] = {}


def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One scanner per worker process and rule set: its lookup table takes 32 MB."""
    if rules not in _scanners:
        _scanners.clear()
        _scanners[rules] = Scanner(rules)
    return _scanners[rules]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``.

    Positions are code points, the end is exclusive. A null or empty text
    has no spans; repeated rows and ids give a row each. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    docs = docs.select("doc_id", "text")

    def scan(block: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[{"kind": k, "start": s, "end": e} for k, s, e in found] for found in _scanner(rules).scan(texts(block))]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs, scan, f"doc_id {id_type}, spans {SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret's text replaced by ``mark``.

    Overlapping secrets are replaced together. All columns stay; null texts
    stay null. ``n_chars``, where the table has it, follows the new text.
    """
    has_length = "n_chars" in docs.columns

    def redact(block: pa.RecordBatch) -> pa.RecordBatch:
        originals = block.column("text").to_pylist()
        changed = {}
        for i, spans in enumerate(_scanner(rules).scan([t or "" for t in originals])):
            if spans:
                parts, at = [], 0
                for _, start, end in spans:
                    if start >= at:
                        parts += [originals[i][at:start], mark]
                    at = max(at, end)
                changed[i] = "".join(parts) + originals[i][at:]
        if not changed:
            return block
        block = with_column(block, "text", pa.array([changed.get(i, t) for i, t in enumerate(originals)], block.schema.field("text").type))
        if has_length:
            lengths = block.column("n_chars").to_pylist()
            block = with_column(block, "n_chars", pa.array(
                [len(changed[i]) if i in changed else n for i, n in enumerate(lengths)], block.schema.field("n_chars").type))
        return block

    return map_texts(docs, redact, docs.schema)
