"""Property tests: CSV fields written by Python's csv module split back exactly, and fields
quoted by the report writer read back exactly (random text, including quotes and commas)."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedtally.functions.columns import csv_field
from feedtally.sources.feed_lines import decode_field, split_fields

# Line breaks cannot occur inside a stored line, so they are left out of the alphabet.
FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\tčŽ\'x1')), max_size=8)
ROWS = st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def written(fields: list[str]) -> str:
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@SETTINGS
@given(ROWS)
def test_split_fields_inverts_the_csv_writer(spark, rows):
    lines = [(i, written(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, text string")
    parsed = df.select("i", F.transform(split_fields(F.col("text")), decode_field).alias("f"))
    got = {r.i: list(r.f) for r in parsed.collect()}
    for i, fields in enumerate(rows):
        assert got[i] == [f if f != "" else None for f in fields]


@SETTINGS
@given(st.lists(st.one_of(st.none(), FIELD_TEXT), min_size=1, max_size=40))
def test_csv_field_round_trips_through_the_csv_reader(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", csv_field(F.col("v"), T.StringType()).alias("t")).collect()
    for r in out:
        back = next(csv.reader([r.t])) if r.t != "" else [""]
        original = values[r.i]
        assert back == [original if original is not None else ""]
