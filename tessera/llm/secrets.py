"""Secrets in texts: rules as regular expressions, behind an inverted index of trigrams.

From each rule's expression follows which trigrams any match must hold, as a Boolean query.
Each slice of documents gets an index from the queries' trigrams to the documents that have
them; only documents that answer a rule's query are searched with its expression.  A rule
whose matches need no trigram is searched for in every document.

A null text is empty and has no secrets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tessera.llm.slices import as_strings, bounded, map_slices

#: Alternatives that a query tells apart; beyond them it demands less.
ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost and not overlapping, whose ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=12, group=2),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: A private key from its first line to its last.  Where that is missing, the key ends with its last long run of
#: base64 characters, and a shorter one that has the next line for itself.  Line breaks may be written as \\n.
PRIVATE_KEY = (r"-----BEGIN(?: [A-Z]+)* PRIVATE KEY-----(?:\s*+(?:Proc-Type|DEK-Info): [^\n]*+)*+"
               r"(?:(?:[A-Za-z0-9+/=\s]|\\[nr])*-----END(?: [A-Z]+)* PRIVATE KEY-----"
               r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)*+(?:\r?\n[A-Za-z0-9+/=]++(?=\s*(?:\n|\Z)))?)")
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
)

#: A query: None asks for nothing; a string for a trigram; ("all", ...) and ("any", ...) for queries.
Query = None | str | tuple


def _all(parts: list[Query]) -> Query:
    parts = [p for p in dict.fromkeys(parts) if p is not None]
    return ("all", *parts) if len(parts) > 1 else parts[0] if parts else None


def _any(parts: list[Query]) -> Query:
    parts = list(dict.fromkeys(parts))
    return None if None in parts or not parts else ("any", *parts) if len(parts) > 1 else parts[0]


def _holds(texts: set[str]) -> Query:
    """Asks that one of ``texts`` stands in the document."""
    return _any([_all([text[i:i + 3] for i in range(len(text) - 2)]) for text in sorted(texts)])


def _pieces(tree) -> Iterator[set[str] | Query]:
    """What a match is made of, in order: sets of possible texts, or queries where they are unknown."""
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            yield {chr(value).lower()}
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            yield {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            yield from _pieces(value[-1])
        elif name == "BRANCH":
            ways = [_joined(way) for way in value[1]]
            yield (set().union(*(texts for texts, _ in ways)) if all(texts is not None for texts, _ in ways)
                   else _any([query for _, query in ways]))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, inner = value
            texts, query = _joined(inner)
            if (least, most) == (0, 1) and texts is not None:
                yield {"", *texts}
            else:
                yield query if least else None
        elif name not in ("AT", "ASSERT_NOT"):
            yield None


def _joined(tree) -> tuple[set[str] | None, Query]:
    """All texts that match, if they are few and known, and the query that any match answers."""
    texts, asked, known = {""}, [], True
    for piece in _pieces(tree):
        longer = {a + b for a in texts for b in piece} if isinstance(piece, set) else None
        if longer is not None and len(longer) <= ALTERNATIVES:
            texts = longer
            continue
        asked.append(_holds(texts))
        known = False
        texts = piece if isinstance(piece, set) and len(piece) <= ALTERNATIVES else {""}
        if not isinstance(piece, set):
            asked.append(piece)
    query = _all([*asked, _holds(texts)])
    return (texts if known else None), query


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that a text must have for ``pattern`` to match in it."""
    return _joined(regex_parser.parse(pattern))[1]


def _trigrams(query: Query) -> set[str]:
    if query is None:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1:]))


class SecretScanner:
    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.trigrams = sorted({t for query in self.queries for t in _trigrams(query) if t.isascii()})

    def postings(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Which texts have each trigram that a rule asks for, A-Z taken as a-z."""
        data = pc.fill_null(texts, "").cast(pa.large_binary())
        sizes = pc.binary_length(data).to_numpy(zero_copy_only=False)
        raw = np.frombuffer(b"".join(data.to_pylist()).lower(), np.uint8).astype(np.uint32)
        ends = np.cumsum(sizes)
        out = {t: np.zeros(len(texts), bool) for t in self.trigrams}
        if len(raw) < 3 or not self.trigrams:
            return out
        codes = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
        number = np.zeros(1 << 24, np.uint8 if len(self.trigrams) < 255 else np.uint32)
        for i, trigram in enumerate(self.trigrams):
            number[int.from_bytes(trigram.encode(), "big")] = i + 1
        found = number[codes]
        at = np.flatnonzero(found)
        text = np.searchsorted(ends, at, side="right")
        inside = at + 2 < ends[text]
        for pair in np.unique(text[inside].astype(np.int64) << 32 | found[at[inside]]).tolist():
            out[self.trigrams[(pair & 0xFFFFFFFF) - 1]][pair >> 32] = True
        return out

    def candidates(self, query: Query, postings: dict[str, np.ndarray], count: int) -> np.ndarray:
        if query is None or isinstance(query, str):
            return postings.get(query, np.ones(count, bool))
        parts = [self.candidates(part, postings, count) for part in query[1:]]
        return np.logical_and.reduce(parts) if query[0] == "all" else np.logical_or.reduce(parts)

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int, int]]]:
        """For each text: start, number of the rule, end, and start of the secret part of each match, in order."""
        postings, strings = self.postings(texts), as_strings(texts)
        out: list[list[tuple[int, int, int, int]]] = [[] for _ in strings]
        for number, (rule, query, pattern) in enumerate(zip(self.rules, self.queries, self.patterns)):
            for i in np.flatnonzero(self.candidates(query, postings, len(strings))).tolist():
                out[i] += [(m.start(), number, m.end(), m.start(rule.group)) for m in pattern.finditer(strings[i])
                           if m.end(rule.group) - m.start(rule.group) >= rule.least]
        return [sorted(spans) for spans in out]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start and end (exclusive, in characters) of each match.

    Spans are ordered by start, then as ``rules`` lists their kinds.
    """
    scanner = SecretScanner(rules)
    kinds = [rule.name for rule in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def work(part: pa.RecordBatch) -> list:
        found = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b, _ in spans]
                 for spans in scanner.scan(part["text"])]
        return [part["doc_id"], pa.array(found, pa.list_(span))]

    return map_slices(documents.select("doc_id", "text"), "text", work,
                      "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """All documents with all their columns; ``mask`` stands for each secret in ``text``.

    ``n_chars``, if there is one, is set to the new length of texts that change.
    """
    scanner = SecretScanner(rules)

    def clean(text: str, spans: list[tuple[int, int, int, int]]) -> str:
        out, done = [], 0
        for start, end in sorted((secret, end) for _, _, end, secret in spans):
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, "text"):
                found = scanner.scan(part["text"])
                changed = [clean(text, spans) if spans else None
                           for text, spans in zip(part["text"].to_pylist(), found)]
                place = part.schema.get_field_index("text")
                fresh = pa.array(changed, pa.string())
                part = part.set_column(place, part.schema.field(place), pc.coalesce(fresh, part["text"]))
                if "n_chars" in part.schema.names:
                    place = part.schema.get_field_index("n_chars")
                    kind = part.schema.field(place)
                    part = part.set_column(place, kind, pc.coalesce(pc.utf8_length(fresh).cast(kind.type), part[place]))
                yield part

    return documents.mapInArrow(run, documents.schema)


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts of each base kind, a digest of the base spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    names = [rule.name for rule in BASE_RULES]
    of = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return find_secrets(documents).select(
        "doc_id", *map(of, names),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(names))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
