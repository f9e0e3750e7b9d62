"""Boolean trigram queries for regular expressions, and inverted indexes to answer them."""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser

import numpy as np

from .arrow import row_slices

MOST_STRINGS = 64

# A query is a list of clauses that must all hold; a clause lists sets of trigrams, one of which
# must be there whole. An empty query holds for every text.
Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    """Trigrams that every text matching ``pattern`` must hold, in lower case."""
    clauses: Query = []
    _walk(parser.parse(pattern), [""], clauses, flush=True)
    return clauses


def _walk(parts, strings: list[str], clauses: Query, flush: bool = False) -> list[str]:
    """Extends the strings that can stand here by ``parts``; breaks them where they can't be listed."""
    for kind, what in parts:
        longer = _strings(kind, what)
        if longer is not None and len(longer) * len(strings) <= MOST_STRINGS:
            strings = [x + y for x in strings for y in longer]
            continue
        _close(strings, clauses)
        strings = [""]
        if kind is op.SUBPATTERN:
            _walk(what[3], [""], clauses, flush=True)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and what[0]:
            _walk(what[2], [""], clauses, flush=True)
    if flush:
        _close(strings, clauses)
    return strings


def _strings(kind, what) -> list[str] | None:
    """All strings that one part can match, if they can be listed."""
    if kind is op.LITERAL:
        return [chr(what).lower()]
    if kind is op.AT:
        return [""]
    if kind is op.IN and all(k is op.LITERAL for k, _ in what):
        return sorted({chr(x).lower() for _, x in what})
    if kind is op.SUBPATTERN:
        return _listed(what[3])
    if kind is op.BRANCH:
        found = [_listed(x) for x in what[1]]
        return None if None in found else sorted({y for x in found for y in x})
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and what[1] in (0, 1):
        found = _listed(what[2])
        return None if found is None else sorted({*found, *([""] if not what[0] else [])})
    return None


def _listed(parts) -> list[str] | None:
    strings = [""]
    for kind, what in parts:
        longer = _strings(kind, what)
        if longer is None or len(longer) * len(strings) > MOST_STRINGS:
            return None
        strings = [x + y for x in strings for y in longer]
    return strings


def _close(strings: list[str], clauses: Query) -> None:
    needed = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
    if needed and all(needed) and all(x.isascii() for s in needed for x in s):
        clauses.append(sorted(needed, key=sorted))


class TrigramIndex:
    """Postings of the trigrams that some queries use, over rows of UTF-8 text."""

    def __init__(self, queries: list[Query]):
        self.trigrams = sorted({x for query in queries for clause in query for one in clause for x in one})
        self.codes = np.sort(np.array([(ord(a) << 16) + (ord(b) << 8) + ord(c) for a, b, c in self.trigrams], np.int64))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[[self._hash(code >> 16, code >> 8 & 255, code & 255) for code in self.codes.tolist()]] = True
        self.lower = np.arange(256, dtype=np.uint16)
        self.lower[65:91] += 32

    @staticmethod
    def _hash(a, b, c):
        return a * 961 + b * 31 + c & 0xFFFF

    def add(self, data: np.ndarray, bounds: np.ndarray) -> None:
        """Indexes rows, in place of those indexed before."""
        self.rows = len(bounds) - 1
        found: list[list[np.ndarray]] = [[] for _ in self.codes]
        for first, last in row_slices(bounds):
            begin = bounds[first]
            text = self.lower[data[begin : bounds[last]]]
            if len(text) < 3 or not len(self.codes):
                continue
            at = np.flatnonzero(self.maybe[self._hash(text[:-2], text[1:-1], text[2:])])
            codes = (text[at].astype(np.int64) << 16) + (text[at + 1].astype(np.int64) << 8) + text[at + 2]
            which = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            row = np.searchsorted(bounds, at + begin, "right") - 1
            real = (self.codes[which] == codes) & (at + begin + 2 < bounds[row + 1])
            pairs = np.unique(which[real] * np.int64(self.rows) + row[real])
            for k, rows in enumerate(np.split(pairs % self.rows, np.searchsorted(pairs // self.rows, np.arange(1, len(self.codes))))):
                found[k].append(rows)
        self.postings = {x: np.concatenate(found[k]) if found[k] else np.zeros(0, np.int64) for k, x in enumerate(self.trigrams)}

    def rows_for(self, query: Query) -> np.ndarray:
        """Rows that may match: postings intersected within alternatives and between clauses."""
        rows = np.arange(self.rows)
        for clause in query:
            either = np.zeros(0, np.int64)
            for needed in clause:
                both = rows
                for trigram in sorted(needed, key=lambda x: len(self.postings[x])):
                    both = np.intersect1d(both, self.postings[trigram], assume_unique=True)
                either = np.union1d(either, both)
            rows = either
        return rows
