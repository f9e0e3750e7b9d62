"""The stored aggregate after signed changes, against one rebuilt from the feed."""

from __future__ import annotations

import random

import pytest

from feedtally.feeds import DOSES
from feedtally.operators.checks import UnknownValuesError
from feedtally.operators.dictionary import Dictionary
from feedtally.plans import doses as dose_reports
from feedtally.plans.stored import merge_difference, read_aggregate, store_aggregate

from .helpers import rows_of, same_rows
from .tables import DICTIONARY, DICTIONARY_SCHEMA, PRAHA, USTI, D, dose_row


def test_changes_give_the_aggregate_of_a_rebuild(spark, scratch):
    dictionary, rng = Dictionary(spark.createDataFrame(DICTIONARY, DICTIONARY_SCHEMA)), random.Random(8)
    made = lambda month: dose_row(D(2021, month, rng.randint(1, 4)), rng.choice(["Vaxa", "Kapa", "KAPA", None]), rng.choice([1, 2, None]),
                                  rng.choice([PRAHA, USTI, None]), rng.choice([0, 3, None]))
    table = lambda rows: spark.createDataFrame(rows, DOSES.schema)
    rebuilt = lambda rows: dose_reports.shared_aggregate(dose_reports.dose_cube(table(rows), dictionary))
    feed = [made(rng.randint(1, 4)) for _ in range(200)]
    store_aggregate(rebuilt(feed), scratch)
    # Repeated, removed and corrected rows, a new month, no change at all, and a month that loses all rows.
    steps = [feed + feed[:30], feed[20:], [*feed[20:], *(made(6) for _ in range(9))], None, [row for row in feed if row[1].month != 2]]
    for step in steps:
        new = feed if step is None else step
        months = merge_difference(spark, table(feed), table(new), dictionary, scratch)
        assert bool(months) == (step is not None)
        assert same_rows(rows_of(read_aggregate(spark, scratch)), rows_of(rebuilt(new)))
        feed = new
    before = rows_of(read_aggregate(spark, scratch))
    with pytest.raises(UnknownValuesError, match="vaxa"):
        merge_difference(spark, table([]), table([dose_row(D(2021, 1, 1), "vaxa", 1, PRAHA, 1)]), dictionary, scratch)
    assert same_rows(rows_of(read_aggregate(spark, scratch)), before)
