"""Checks that must fail the job, and a failed check that must write nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from feedtally.feeds import DOSES
from feedtally.operators.checks import ColumnContractError, FirstDateError, UnknownValuesError
from feedtally.plans import doses, refresh
from feedtally.plans.doses import clean_doses, load_dictionary

from .tables import DOSE_ROWS, PRAHA, dose_row, write_tables

D = dt.date


def test_unknown_and_miscased_names_fail_naming_all(spark, tmp_path):
    rows = DOSE_ROWS + [dose_row(D(2020, 12, 28), "vaxa", 1, PRAHA, 1),
                        dose_row(D(2020, 12, 28), "Kappa", 1, PRAHA, 1)]
    folder = write_tables(spark, str(tmp_path), doses=rows)
    with pytest.raises(UnknownValuesError) as e:
        doses.doses_by_region(spark, folder)
    assert "vaxa" in str(e.value) and "Kappa" in str(e.value)
    with pytest.raises(UnknownValuesError):
        doses.doses_clean(spark, folder)
    unknown = {r.vakcina: r.n_rows for r in doses.unknown_vaccine_names(spark, folder).collect()}
    assert unknown == {"vaxa": 1, "Kappa": 1}


def test_null_vaccine_is_dropped_without_failure(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    assert doses.doses_by_region(spark, folder).count() == 3


@pytest.mark.parametrize("first", [D(2020, 12, 26), D(2020, 12, 28)])
def test_wrong_first_date_fails_and_refresh_writes_nothing(spark, tmp_path, first):
    rows = [r for r in DOSE_ROWS if r[1] != D(2020, 12, 27)]
    rows.append(dose_row(first, "Vaxa", 1, PRAHA, 1))
    folder = write_tables(spark, str(tmp_path / "in"), doses=rows)
    with pytest.raises(FirstDateError):
        doses.doses_national_series(spark, folder)
    out = str(tmp_path / "out")
    with pytest.raises(FirstDateError):
        refresh.refresh_doses(spark, folder, out)
    assert not os.path.exists(out)
    report = doses.first_date_check(spark, folder).collect()[0]
    assert report.ok is False and report.first_date == min(first, D(2020, 12, 28))


def test_header_but_no_rows_fails_the_first_date_check(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), doses=[])
    with pytest.raises(FirstDateError):
        doses.doses_national_series(spark, folder)


def test_no_booster_doses_gives_zero_booster_columns(spark, tmp_path):
    rows = [r for r in DOSE_ROWS if r[4] not in (3, 4)]
    folder = write_tables(spark, str(tmp_path), doses=rows)
    series = doses.doses_national_series(spark, folder).collect()
    assert all(r.people_boosted_1 == 0 and r.people_boosted_2 == 0 for r in series)


def test_swapped_columns_fail_naming_both_lists(spark, tmp_path):
    swapped = T.StructType([DOSES.schema[c] for c in
                            ["id", "datum", "vakcina", "vakcina_kod", "poradi_davky",
                             "kraj_nuts_kod", "kraj_nazev", "orp_bydliste",
                             "orp_bydliste_kod", "pocet_davek"]])
    rows = [(r[0], r[1], r[2], r[3], r[4], r[6], r[5], r[7], r[8], r[9]) for r in DOSE_ROWS]
    folder = write_tables(spark, str(tmp_path), doses=rows, doses_schema=swapped)
    with pytest.raises(ColumnContractError) as e:
        doses.doses_by_region(spark, folder)
    assert "expected" in str(e.value) and "found" in str(e.value)
    with pytest.raises(ColumnContractError):
        refresh.refresh_doses(spark, folder, str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out")


def test_cleaning_twice_fails_because_labels_are_not_raw_names(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    dictionary = load_dictionary(spark, folder)
    once = clean_doses(doses.load_doses(spark, folder), dictionary)
    with pytest.raises(UnknownValuesError):
        clean_doses(once, dictionary)


def test_every_one_of_many_unknown_names_is_named(spark, tmp_path):
    rows = DOSE_ROWS + [dose_row(D(2020, 12, 28), f"name {k}", 1, PRAHA, 1) for k in range(1_500)]
    folder = write_tables(spark, str(tmp_path), doses=rows)
    with pytest.raises(UnknownValuesError) as e:
        doses.doses_by_region(spark, folder)
    assert all(f"'name {k}'" in str(e.value) for k in range(1_500))


def test_validation_reports_a_renamed_column_without_failing(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "in"))
    renamed = str(tmp_path / "renamed")
    for name in ("doses", "registrations", "reservations", "vaccine_names"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        table.withColumnRenamed("vakcina", "Vakcina").write.parquet(f"{renamed}/{name}.parquet")
    found = {(r.feed, r.check): r.ok for r in doses.feed_validation_report(spark, renamed).collect()}
    assert found[("doses", "columns")] is False and found[("doses", "vaccine_names")] is False
    assert found[("registrations", "columns")] is True
