"""Quality rules over texts as a short-circuit cascade, with built-in functions only."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import materialize
from .mixing import WORD

SAMPLE = 1_000
REPEATS = 16

# What each rule rejects, as SQL over the text and its measures: markup and tables, joined or cut-up
# words, boilerplate lines, shouting, teasers that end in dots, and bare lists.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 25 * n_words",
    "repeated_lines": "n_dup_lines > 2 and 10 * n_dup_lines > 3 * size(split(text, '\\n', -1))",
    "capitals": "2 * char_length(regexp_replace(text, '[^\\\\p{Lu}]', '')) > char_length(text)",
    "cut_off_lines": "10 * regexp_count(text, '(\\\\.\\\\.\\\\.|…)[ \\t]*(\\n|$)') > 3 * size(split(text, '\\n', -1))",
    "list_marks": "10 * regexp_count(text, '(^|\\n)[ \\t]*[-•*] ') > 9 * size(split(text, '\\n', -1))",
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, width: int) -> Column:
    """Words within windows of ``width`` words that are found twice or more, the first included."""
    starts = F.sequence(F.lit(0), F.size(words) - width)

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, k: F.struct(x.alias("hash"), k.alias("at"))))
        twice = _let(placed, lambda all_: F.filter(all_, lambda x, k: (x["hash"] == F.get(all_, k - 1)["hash"]) | (x["hash"] == F.get(all_, k + 1)["hash"])))
        at = F.sort_array(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last"))
        return F.aggregate(at, start, lambda sum_, x: F.struct((sum_["n"] + F.least(F.lit(width), x - sum_["last"])).alias("n"), x.alias("last")), lambda sum_: sum_["n"])

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    windows = F.transform(starts, lambda k: F.xxhash64(*(F.get(words, k + j) for j in range(width))))
    return F.when(F.size(words) > width, _let(windows, count)).otherwise(0)


def measured(docs: DataFrame, width: int = 5) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``; all 0 for null."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words, width).cast("long").alias("n_repeat_words"))

    found = docs.withColumn("_measures", _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measures))
    return found.withColumns({
        "n_words": F.col("_measures.n_words"), "word_chars": F.col("_measures.word_chars"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_measures.n_repeat_words")}).drop("_measures")


def rule_order(docs: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rules by the share of texts they reject for each second they take, best first; then the quickest.

    Both are estimated on the documents that the base rules keep of about ``SAMPLE`` from all over the
    table. A first pass counts rejections and warms up. A second one runs each rule over the sample
    ``REPEATS`` times, so that the rule and not the job takes the time, less what a rule that does
    nothing takes.
    """
    part = measured(docs.sample(min(1.0, SAMPLE / max(1, docs.count())), seed=0)).where(~base_failed())
    part = materialize(part.select("text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"), "rule-sample")
    often = part.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

    def share(texts: DataFrame, rule: str) -> float:
        return texts.agg(F.avg(F.coalesce(F.expr(rule), F.lit(False)).cast("int"))).first()[0] or 0.0

    def seconds(rule: str) -> float:
        began = time.perf_counter()
        share(often, rule)
        return time.perf_counter() - began

    rejected = {name: share(part, rule) for name, rule in rules.items()}
    idle = "char_length(text) < 0"
    start = min(seconds(idle) for _ in range(2))
    cost = {name: max(seconds(rule) - start, 1e-3) for name, rule in rules.items()}
    return sorted(rules, key=lambda x: (-rejected[x] / cost[x], cost[x]))


def base_failed() -> Column:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with their measures, ``base_failed`` and ``kept``.

    The rules run one after another until one rejects, in the order that ``rule_order`` finds; the
    order changes the work, never the verdict. Null and empty texts fail the base rules. Columns named
    like a measure or verdict are replaced.
    """
    rules = RULES if rules is None else rules
    order = rule_order(docs, rules) if len(rules) > 1 else list(rules)
    verdict = F.when(F.col("base_failed"), False)
    for name in order:
        verdict = verdict.when(F.expr(rules[name]), False)
    return measured(docs).withColumn("base_failed", base_failed()).withColumn("kept", verdict.otherwise(True))
