"""Raw feed files stored as lines: header checks, CSV parsing and typed validation.

The ``feed_lines`` table holds raw export files one text line per row (``file_id, feed,
line_no, text``); line 1 of a file is its header. Parsing is done with Spark's regular
expressions on each line. Lines are matched with their file's header in ``PARTS`` parts, so
no file is ever gathered into one task:

* a header matches when, after one leading byte-order mark is removed, it splits on commas
  into exactly the feed's column names, in order and case;
* data lines split into fields separated by commas, each either unquoted or enclosed in
  double quotes with inner quotes doubled; an empty field is null and nothing is trimmed;
* typed fields must parse exactly: dates as ISO ``yyyy-mm-dd`` calendar days, integers as
  optionally signed decimal digits within the column's range.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEEDS, FeedSpec
from ..operators.dictionary import KNOWN

# One field: either a quoted field (doubled inner quotes) ending at a comma or the line's
# end, or any run of non-comma characters.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# A file's lines meet its header in this many parts, so that a large file fills many tasks.
PARTS = 64


def header_names(text: Column) -> Column:
    """The header's names: one leading U+FEFF removed, split on every comma."""
    return F.split(F.regexp_replace(text, "^\ufeff", ""), ",", -1)


def expected_names(feed: Column) -> Column:
    """The contract's column list of a feed name, as an array (null for an unknown feed)."""
    pairs = chain.from_iterable(
        (F.lit(name), F.array(*[F.lit(c) for c in spec.columns])) for name, spec in FEEDS.items()
    )
    return F.create_map(*pairs)[feed]


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file header: ``file_id, feed, expected, found, ok``."""
    expected = expected_names(F.col("feed"))
    found = header_names(F.col("text"))
    return lines.where(F.col("line_no") == 1).select(
        "file_id",
        "feed",
        expected.alias("expected"),
        found.alias("found"),
        F.coalesce(expected == found, F.lit(False)).alias("ok"),
    )


def split_fields(text: Column) -> Column:
    """The line's raw fields (quotes still on), as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(",(" + _FIELD + ")"), 1)


def decode_field(raw: Column) -> Column:
    """A raw field's value: quotes removed and inner quotes undoubled; empty is null."""
    inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(raw.rlike(_QUOTED), inner).otherwise(raw)
    return F.when(value != "", value)


_INT_RANGES = {
    T.IntegerType: ("int", -(2**31), 2**31 - 1),
    T.LongType: ("bigint", -(2**63), 2**63 - 1),
}


def parse_integer(value: Column, data_type: T.DataType) -> Column:
    """Optionally signed decimal digits within range; null when it does not parse."""
    sql_type = _INT_RANGES[type(data_type)][0]
    return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast(sql_type))


def parse_date(value: Column) -> Column:
    """An ISO ``yyyy-mm-dd`` calendar day; null when it does not parse."""
    return F.when(
        value.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(value, "yyyy-MM-dd")
    )


def parse_data_lines(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Parses data lines of one feed (header lines excluded by the caller).

    Returns ``file_id, line_no, text``, the typed feed columns, and ``reason``: null for an
    accepted line, else ``field_count``, ``date`` or ``integer`` (first failing test wins).

    The work is staged in projections (split, decode, type, judge) so that each field is
    decoded and typed once per line; the optimizer keeps such projections apart rather
    than repeating their regular expressions in every expression that reads them.
    """
    keep = ("file_id", "line_no", "text")
    n = len(spec.columns)
    raw = "_v{}"
    staged = lines.select(*keep, split_fields(F.col("text")).alias("_f"))
    decoded = staged.select(
        *keep,
        (F.size("_f") == n).alias("_count_ok"),
        *[decode_field(F.get("_f", i)).alias(raw.format(i)) for i in range(n)],
    )
    typed: dict[str, Column] = {}
    bad_date: list[Column] = []
    bad_int: list[Column] = []
    for i, f in enumerate(spec.schema.fields):
        v = F.col(raw.format(i))
        if isinstance(f.dataType, T.DateType):
            typed[f.name] = parse_date(v)
            bad_date.append(v.isNotNull() & F.col(f.name).isNull())
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            typed[f.name] = parse_integer(v, f.dataType)
            bad_int.append(v.isNotNull() & F.col(f.name).isNull())
        else:
            typed[f.name] = v
    converted = decoded.select(
        *keep,
        "_count_ok",
        *[raw.format(i) for i in range(n)],
        *[typed[c].alias(c) for c in spec.columns],
    )
    count_ok = F.col("_count_ok")
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(_any(bad_date), F.lit("date"))
        .when(_any(bad_int), F.lit("integer"))
    )
    return converted.select(
        *keep,
        *[F.when(count_ok, F.col(c)).alias(c) for c in spec.columns],
        reason.alias("reason"),
    )


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | c
    return out


def good_files(lines: DataFrame) -> DataFrame:
    """``file_id`` of files whose header matches their feed's contract."""
    return header_check(lines).where(F.col("ok")).select("file_id")


def lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files`` (one row per file with its ``file_id``, and ``feed`` if given)."""
    parts = files.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = lines.withColumn("_part", F.pmod("line_no", F.lit(PARTS)))
    return dealt.join(parts, parts.columns, "left_semi").select(*lines.columns)


def feed_data_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Data lines (line 2 on) of the feed's files whose header matches."""
    mine = lines.where(F.col("feed") == feed)
    return lines_of(mine.where(F.col("line_no") > 1), good_files(mine))


def load_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Accepted data lines of matching files as typed rows: ``file_id, line_no, *columns``."""
    spec = FEEDS[feed]
    parsed = parse_data_lines(feed_data_lines(lines, feed), spec)
    return parsed.where(F.col("reason").isNull()).select(
        "file_id", F.col("line_no").cast("int").alias("line_no"), *spec.columns
    )


def line_reason(fields: Column, spec: FeedSpec) -> Column:
    """Why a data line of ``spec``'s feed cannot be loaded, from its raw fields; null if it can.

    The same tests, in the same order, as ``parse_data_lines``: field count, then dates,
    then integers.
    """
    bad_date: list[Column] = []
    bad_int: list[Column] = []
    for i, f in enumerate(spec.schema.fields):
        v = decode_field(F.get(fields, i))
        if isinstance(f.dataType, T.DateType):
            bad_date.append(v.isNotNull() & parse_date(v).isNull())
        elif isinstance(f.dataType, (T.IntegerType, T.LongType)):
            bad_int.append(v.isNotNull() & parse_integer(v, f.dataType).isNull())
    return (
        F.when(F.size(fields) != len(spec.columns), F.lit("field_count"))
        .when(_any(bad_date), F.lit("date"))
        .when(_any(bad_int), F.lit("integer"))
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines of matching files that cannot be loaded, with the reason and raw text.

    One scan of the lines serves every feed: data lines are kept when their file's header
    matches its feed, and each line is judged by its own feed's contract.
    """
    good = header_check(lines).where(F.col("ok")).select("file_id", "feed")
    data = lines_of(lines.where(F.col("line_no") > 1), good)
    fields = split_fields(F.col("text")).alias("_f")
    staged = data.select("file_id", "line_no", "feed", "text", fields)
    feed = F.col("feed")
    reason = None
    for name, spec in FEEDS.items():
        judged = line_reason(F.col("_f"), spec)
        if reason is None:
            reason = F.when(feed == name, judged)
        else:
            reason = reason.when(feed == name, judged)
    return staged.select("file_id", "line_no", "feed", reason.alias("reason"), "text").where(
        F.col("reason").isNotNull()
    )


def unknown_names_in_files(lines: DataFrame, dictionary) -> DataFrame:
    """Unknown vaccine names in 10-field data lines of matching dose files, before loading.

    Per name: the lines holding it and the number of files holding it.
    """
    data = feed_data_lines(lines, "doses").select(
        "file_id", split_fields(F.col("text")).alias("_f")
    )
    name = decode_field(F.get("_f", 2))
    named = data.where(F.size("_f") == len(FEEDS["doses"].columns)).select(
        "file_id", name.alias("vakcina")
    )
    # Lines are first reduced to one row per (name, file), so the dictionary lookup (a join
    # for large dictionaries) only sees distinct pairs, never every line.
    per_file = named.where(F.col("vakcina").isNotNull()).groupBy("vakcina", "file_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        dictionary.attach(per_file)
        .where(~F.col(KNOWN))
        .groupBy("vakcina")
        .agg(F.sum("_n").alias("n_lines"), F.count("file_id").alias("n_files"))
        .orderBy("vakcina")
    )
