"""Every report against its DuckDB expected-result statement on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from feedtally.plans import doses, feed_files, refresh, registrations, reservations, stored
from feedtally.plans import doses_sql as dsql
from feedtally.plans import records_sql as rsql
from feedtally.streaming import jobs as streams

from .conftest import duck_over
from .helpers import rows_of, same_rows, sql_rows

CASES = [
    (doses.doses_clean, dsql.CLEAN_DOSE_ROWS),
    (doses.vaccine_name_recode, dsql.VACCINE_COLUMN_RECODED),
    (doses.doses_by_manufacturer, dsql.DAILY_DOSES_PER_LABEL_WITH_RUNNING_TOTAL),
    (doses.doses_by_date_and_region, dsql.DOSE_ROWS_BY_DATE_AND_REGION),
    (doses.doses_sum_by_date_and_region, dsql.DOSE_SUMS_BY_DATE_AND_REGION),
    (doses.doses_by_region, dsql.DOSES_PER_REGION),
    (doses.doses_national_series, dsql.NATIONAL_CUMULATIVE_SERIES),
    (doses.doses_national_series_administered, dsql.NATIONAL_CUMULATIVE_SERIES_ADMINISTERED),
    (doses.doses_daily_measures, dsql.NATIONAL_DAILY_MEASURES),
    (doses.doses_single_dose_completion, dsql.SINGLE_DOSE_COMPLETION),
    (doses.doses_running_by_region, dsql.RUNNING_DOSE_ROWS_BY_REGION),
    (doses.doses_by_date_vaccine_dose, dsql.DOSES_BY_DATE_LABEL_AND_DOSE_NUMBER),
    (doses.doses_by_region_and_dose, dsql.DOSES_BY_REGION_AND_DOSE_NUMBER),
    (doses.doses_without_vaccine, dsql.ROWS_WITHOUT_VACCINE_PER_DATE),
    (doses.doses_by_regime, dsql.DOSES_BY_REGIME),
    (doses.doses_by_region_normalized, dsql.DOSES_BY_NORMALIZED_REGION),
    (doses.unknown_vaccine_names, dsql.UNKNOWN_VACCINE_NAMES),
    (doses.first_date_check, dsql.FIRST_DATE_OF_NATIONAL_SERIES),
    (doses.feed_validation_report, dsql.FEED_VALIDATION),
    (doses.vaccine_labels_by_region, dsql.LABELS_PER_REGION),
    (doses.doses_by_district_and_dose, dsql.DOSES_BY_DISTRICT_AND_DOSE_NUMBER),
    (doses.doses_running_by_district, dsql.RUNNING_DOSES_BY_DISTRICT),
    (doses.dose_repeated_ids, dsql.REPEATED_IDS),
    (stored.doses_dedup_by_id, dsql.ONE_ROW_PER_ID),
    (stored.dose_shared_aggregate, dsql.SHARED_DOSE_AGGREGATE),
    (stored.reports_from_shared_aggregate, dsql.SHARED_AGGREGATE_REPORT_ROW_COUNTS),
    (refresh.dose_reports_refresh, dsql.DOSE_REPORT_ROW_COUNTS),
    (refresh.registration_reports_refresh, rsql.REGISTRATION_REPORT_ROW_COUNTS),
    (refresh.reservation_reports_refresh, rsql.RESERVATION_REPORT_ROW_COUNTS),
    (refresh.daily_refresh_all, rsql.ALL_FEEDS_REPORT_ROW_COUNTS),
    (refresh.csv_report_write, dsql.REGION_REPORT_FILE_LINES),
    (refresh.csv_matrix_write, rsql.REGISTRATION_MATRIX_FILE_LINES),
    (registrations.registrations_checked, rsql.REGISTRATIONS_AS_STORED),
    (registrations.registrations_by_date, rsql.REGISTRATIONS_PER_DATE),
    (registrations.registrations_by_region, rsql.REGISTRATIONS_PER_REGION),
    (registrations.registrations_by_date_and_region, rsql.REGISTRATION_CELLS_BY_DATE_AND_REGION),
    (registrations.registrations_by_date_and_age_group, rsql.REGISTRATION_CELLS_BY_DATE_AND_AGE_GROUP),
    (registrations.registrations_running_total, rsql.RUNNING_REGISTRATIONS),
    (registrations.registrations_running_by_region, rsql.RUNNING_REGISTRATIONS_BY_REGION),
    (registrations.registrations_blocked_by_reason, rsql.BLOCKED_REGISTRATIONS_BY_REASON),
    (registrations.registrations_reservation_lag, rsql.RESERVATION_LAG_DISTRIBUTION),
    (registrations.registrations_reservation_rate, rsql.RESERVATION_RATE_BY_REGION_AND_AGE),
    (registrations.registrations_by_site, rsql.REGISTRATIONS_PER_SITE),
    (reservations.reservations_checked, rsql.RESERVATIONS_AS_STORED),
    (reservations.reservations_by_date, rsql.RESERVATIONS_PER_DATE),
    (reservations.reservations_by_region, rsql.RESERVATIONS_PER_REGION),
    (reservations.reservations_by_date_and_region, rsql.RESERVATION_CELLS_BY_DATE_AND_REGION),
    (reservations.reservations_by_date_and_calendar, rsql.RESERVATION_CELLS_BY_DATE_AND_CALENDAR),
    (reservations.reservations_capacity_by_date_and_region, rsql.CAPACITY_BY_DATE_AND_REGION),
    (reservations.reservations_utilization_by_date_and_region,
     rsql.UTILIZATION_BY_DATE_AND_REGION),
    (registrations.registrations_by_priority_group, rsql.REGISTRATIONS_PER_PRIORITY_GROUP),
    (doses.doses_by_vaccine_code, dsql.DOSES_PER_VACCINE_CODE),
    (doses.doses_by_region_code, dsql.DOSES_PER_REGION_CODE),
    (doses.doses_weekly_by_region, dsql.DOSES_PER_WEEK_AND_REGION),
    (registrations.registrations_by_week_and_region, rsql.REGISTRATIONS_PER_WEEK_AND_REGION),
    (reservations.reservations_capacity_series, rsql.CAPACITY_SERIES_WITH_WEEKLY_MEANS),
    (streams.doses_by_region_stream, dsql.DOSES_PER_REGION),
    (streams.doses_by_date_and_region_stream, dsql.NONEMPTY_DOSE_ROW_CELLS),
    (streams.doses_by_manufacturer_stream, dsql.DAILY_DOSES_PER_LABEL_WITH_RUNNING_TOTAL),
    (streams.doses_national_series_stream, dsql.NATIONAL_CUMULATIVE_SERIES),
    (streams.unknown_vaccine_names_stream, dsql.UNKNOWN_VACCINE_NAMES),
    (streams.doses_clean_stream, dsql.CLEAN_DOSE_ROWS),
    (streams.registrations_by_region_stream, rsql.REGISTRATIONS_PER_REGION),
    (streams.registrations_by_date_stream, rsql.REGISTRATIONS_PER_DATE),
    (streams.registrations_by_date_and_region_stream, rsql.NONEMPTY_REGISTRATION_CELLS),
    (streams.reservations_by_date_stream, rsql.RESERVATIONS_PER_DATE),
]

# Reports whose row order is part of the result.
ORDERED = {
    doses.doses_by_manufacturer,
    doses.doses_by_region,
    doses.doses_national_series,
    doses.doses_without_vaccine,
    registrations.registrations_by_site,
    registrations.registrations_blocked_by_reason,
    registrations.registrations_reservation_lag,
    registrations.registrations_by_priority_group,
    doses.doses_by_vaccine_code,
    doses.doses_by_region_code,
    doses.doses_weekly_by_region,
    registrations.registrations_by_week_and_region,
    reservations.reservations_capacity_series,
    refresh.csv_report_write,
    refresh.csv_matrix_write,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, duck001, job, sql):
    df = job(spark, sf001)
    got = rows_of(df)
    cols, expected = sql_rows(duck001, sql)
    assert df.columns == cols
    if job in ORDERED:
        assert got == expected
    else:
        assert same_rows(got, expected)


def test_raw_feed_jobs_run(spark, sf001):
    for job in (
        feed_files.feed_header_check,
        feed_files.dose_feed_csv_load,
        feed_files.feed_rejected_lines,
    ):
        assert job(spark, sf001).count() > 0


BATCH_CASES = [c for c in CASES if c[0].__module__ != streams.__name__]


@pytest.mark.parametrize("job,sql", BATCH_CASES, ids=[c[0].__name__ for c in BATCH_CASES])
def test_matches_expected_sql_on_dirty_tables(spark, data_root, job, sql):
    """The same statements over the small copy with extra nulls, repeated rows and keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables")
    con = duck_over(folder)
    df = job(spark, folder)
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert same_rows(rows_of(df), expected)
