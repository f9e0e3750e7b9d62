"""Secrets in texts, found by rules whose candidates come from a trigram index."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import of_texts, text_buffer
from .spans import SPANS, in_order
from .trigrams import TrigramIndex, trigram_query


@dataclass(frozen=True)
class Rule:
    """A match counts if its ``group`` has at least ``least`` characters; others are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    base: bool = False


# A private key runs from its heading to its END line. Where that line is missing, as in a text cut
# short, it ends with the last of the headers and lines of base64, of which only the last two may be
# short. Line breaks can be written out as \n, as in JSON.
_BREAK = r"""(?:[\s>"'+,]|\\[nr])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash):[^\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{16,}}+)*+"
    rf"""(?:{_BREAK}[A-Za-z0-9+/=]++(?:(?<==)|(?=[^\S\n]*(?:[\n\\"']|\Z)))){{0,2}}+)"""
)

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20, 0, True),
    Rule("hex", r"[0-9a-f]{24,}", 24, 0, True),
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("login_url", r"://[^/\s:@]{1,200}:[^/\s:@]{1,200}@"),
)
KINDS = [rule.kind for rule in RULES]
BASE_KINDS = [rule.kind for rule in RULES if rule.base]


@lru_cache(maxsize=2)
def _compiled(rules: tuple[Rule, ...]):
    queries = [trigram_query(rule.pattern) for rule in rules]
    return TrigramIndex(queries), [(rule, query, re.compile(rule.pattern, re.ASCII)) for rule, query in zip(rules, queries, strict=True)]


def find(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``: the spans that ``rules`` find in ``text``.

    Each Arrow batch of texts is one segment of the index. A rule's regular expression gives the
    trigrams that a match must hold; their postings are intersected and only the texts left are
    searched. A rule without such trigrams searches every text. Each kind's spans don't overlap;
    null and empty texts have none. A column named ``secrets`` is replaced, other columns stay.

    With ``mask``, a column ``masked`` has the texts as ``masked()`` gives them. They are cut where they are
    searched, so a task needs one Python process and sends each text there once.
    """

    @F.arrow_udf(SPANS if mask is None else f"struct<secrets: {SPANS}, masked: string>")
    def scan(texts: pa.Array) -> pa.Array:
        index, searches = _compiled(rules)
        index.add(*text_buffer(texts))
        found: list[list[tuple]] = [[] for _ in range(len(texts))]
        kept: dict[int, str] = {}
        for rule, query, pattern in searches:
            for row in index.rows_for(query).tolist():
                text = kept.get(row) if query else texts[row].as_py()
                if text is None:
                    text = texts[row].as_py() or ""
                    if query:
                        kept[row] = text
                found[row] += [(rule.kind, *m.span(), rule.base) for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least]
        kinds = [rule.kind for rule in rules]
        ordered = [in_order(spans, kinds) for spans in found]
        secrets = pa.array(ordered, _spans_type())
        if mask is None:
            return secrets
        changed = [_cut(text.as_py(), spans, mask) if spans else None for text, spans in zip(texts, ordered, strict=True)]
        return pa.StructArray.from_arrays([secrets, pa.array(changed, pa.string())], ["secrets", "masked"])

    scanned = of_texts(docs).withColumn("secrets", scan("text"))
    if mask is None:
        return scanned
    return scanned.withColumns({"masked": F.coalesce("secrets.masked", "text"), "secrets": F.col("secrets.secrets")})


def _spans_type() -> pa.DataType:
    return pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with ``mask`` in place of each secret; spans that touch or overlap become one."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), found.to_pylist(), strict=True)
        return pa.array([_cut(text, spans, mask) if spans else text for text, spans in pairs], pa.string())

    return F.when(F.size(spans) > 0, cut(text, spans)).otherwise(text)


def _cut(text: str, spans: list[dict], mask: str) -> str:
    parts, end = [], 0
    for span in spans:
        if span["start"] > end or not parts:
            parts += [text[end : span["start"]], mask]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])
