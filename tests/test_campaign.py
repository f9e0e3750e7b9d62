"""Sheets that compare the feeds: against SQL, by hand, and by the laws that they keep."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedtally.feeds import REGISTRATIONS, RESERVATIONS
from feedtally.operators.checks import UnknownValuesError
from feedtally.plans import campaign
from feedtally.plans import campaign_sql as sql

from .conftest import duck_over
from .helpers import rows_of, same_rows, sql_rows
from .tables import D, write_tables

CASES = [
    (campaign.registrations_waiting_by_date_and_region, sql.WAITING_BY_DATE_AND_REGION),
    (campaign.campaign_overview_by_date_and_region, sql.CAMPAIGN_BY_DATE_AND_REGION),
    (campaign.vaccination_coverage_by_region_and_age, sql.COVERAGE_BY_REGION_AND_AGE),
    (campaign.dose_exports_reconciliation, sql.EXPORTS_RECONCILED),
    (campaign.dose_age_report_refresh, sql.CUMULATIVE_DOSES_BY_AGE),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_sheet_equals_its_sql(spark, sf0001, job, statement):
    found = job(spark, sf0001)
    columns, expected = sql_rows(duck_over(sf0001), statement)
    assert found.columns == columns and same_rows(rows_of(found), expected)


def person(day, region="R1", reserved="0", leaves=None, site="s1"):
    return (day, site, None, region, None, None, None, None, reserved, leaves, None, None, None, None)


def offer(day, places, region="R1", site="s1", most=5):
    return (day, site, None, region, None, places, most, None)


def test_the_waiting_list_by_hand(spark):
    people = [
        person(D(2021, 2, 1), reserved="1", leaves="2021-02-03"), person(D(2021, 2, 1), reserved="1", leaves="5.2.2021"), person(D(2021, 2, 2)),
        person(D(2021, 2, 2), "R2", "1", "1.1.2022"),
        # Left out: no day, same day, earlier day, unreadable or impossible day.
        person(None), *(person(D(2021, 2, 2), reserved="1", leaves=x) for x in ("2021-02-02", "1.2.2021", "soon", "30.2.2021", None, "")),
    ]
    found = campaign.waiting_by_region(spark.createDataFrame(people, REGISTRATIONS.schema))
    assert rows_of(found) == [
        (D(2021, 2, 1), "R1", 2, 0, 2), (D(2021, 2, 2), "R1", 1, 0, 3), (D(2021, 2, 2), "R2", 1, 0, 1),
        (D(2021, 2, 3), "R1", 0, 1, 2), (D(2021, 2, 5), "R1", 0, 1, 1), (D(2022, 1, 1), "R2", 0, 1, 0)]


def test_queues_at_sites_equal_serving_day_by_day(spark):
    rng = random.Random(7)
    days = [D(2021, 3, 1) + dt.timedelta(k) for k in range(30)]
    people = [person(rng.choice([*days, None]), site=rng.choice("abc"), reserved=rng.choice("0012")) for _ in range(300)]
    offers = [offer(rng.choice(days), rng.choice([None, -4, 0, 3, 9, 20]), site=rng.choice("abcd")) for _ in range(60)]
    joined = Counter((row[1], row[0]) for row in people if row[0] and row[8] != "1")
    places, waiting, expected = Counter(), defaultdict(int), []
    for row in offers:
        places[row[1], row[0]] += max(row[5] or 0, 0)
    for site, day in sorted(set(joined) | set(places)):
        served = min(waiting[site] + joined[site, day], places[site, day])
        waiting[site] += joined[site, day] - served
        expected.append((site, day, joined[site, day], places[site, day], served, waiting[site], places[site, day] - served))
    found = campaign.backlog_by_site(spark.createDataFrame(people, REGISTRATIONS.schema), spark.createDataFrame(offers, RESERVATIONS.schema))
    assert rows_of(found) == expected


def test_no_feed_multiplies_another(spark, sf0001):
    sheet = campaign.campaign_overview_by_date_and_region(spark, sf0001)
    totals = sheet.agg(*(F.sum(c) for c in sheet.columns[2:])).first()
    con = duck_over(sf0001)
    keyed = "WHERE datum IS NOT NULL AND kraj_nuts_kod IS NOT NULL"
    assert tuple(totals) == (
        *con.execute(f"SELECT SUM(pocet_davek)::BIGINT FROM doses {keyed} AND vakcina IS NOT NULL").fetchone(),
        *con.execute(f"SELECT COUNT(*) FROM registrations {keyed}").fetchone(),
        *con.execute(f"SELECT SUM(volna_kapacita)::BIGINT, SUM(maximalni_kapacita)::BIGINT FROM reservations {keyed}").fetchone())


def test_an_unknown_vaccine_stops_the_sheet_before_it_is_written(spark, scratch):
    write_tables(spark, scratch, dictionary=[("Vaxa", "Pi/Bio", False)])
    with pytest.raises(UnknownValuesError, match="KAPA.*Valo"):
        campaign.campaign_overview_by_date_and_region(spark, scratch)


def test_coverage_keeps_regions_without_doses_and_empty_ones(spark):
    cube = spark.createDataFrame(
        [("R1", "a", 1, False, 30), ("R1", "a", 2, False, 10), ("R1", "a", 1, True, 5), ("R1", "a", 2, True, 99), ("R3", "a", 1, False, 7), ("R9", "a", 1, False, 1)],
        "kraj_nuts_kod string, vekova_skupina string, poradi_davky int, single boolean, dose_sum long")
    people = spark.createDataFrame([("R1", "a", 20), ("R2", "a", 50), ("R3", "a", 0)], "kraj_nuts_kod string, vekova_skupina string, pocet_obyvatel long")
    assert rows_of(campaign.coverage(cube, people)) == [
        ("R1", "a", 20, 35, 15, 175.0, 75.0), ("R2", "a", 50, 0, 0, 0.0, 0.0), ("R3", "a", 0, 7, 0, None, None)]


def test_copies_are_told_apart_from_the_exports_difference(spark, sf0001):
    sheet = campaign.dose_exports_reconciliation(spark, sf0001)
    found = sheet.agg(F.sum(F.col("doses") + F.col("repeated_doses"))).first()[0]
    assert found == duck_over(sf0001).execute("SELECT SUM(pocet_davek)::BIGINT FROM doses").fetchone()[0]
    assert sheet.where("repeated_doses > 0").count() > 0


def test_district_doses_stay_whole_when_spread_over_ages(spark, sf0001):
    found = campaign.doses_by_district_and_age_estimate(spark, sf0001).groupBy("orp_bydliste_kod", "poradi_davky").agg(F.round(F.sum("doses"), 6))
    _, expected = sql_rows(duck_over(sf0001), "SELECT orp_bydliste_kod, poradi_davky, SUM(COALESCE(pocet_davek, 0))::DOUBLE FROM doses GROUP BY ALL")
    assert same_rows(rows_of(found), expected)


def test_shares_follow_the_regions_ages(spark):
    day, kinds = D(2021, 5, 1), "datum date, vakcina string, poradi_davky int, kraj_nuts_kod string, {} string, pocet_davek long"
    doses = [(day, "V", 1, "R", "d1", 10), (day, "V", 1, "R", "d1", 2), (day, "V", 2, "R", "d1", 5), (day, None, 1, "R", "d1", 4), (day, "V", 3, "R", None, None)]
    ages = [(day, "V", 1, "R", "old", 3), (day, "V", 1, "R", None, 1), (day, "V", 1, "R", "new", 0), (day, "V", 2, "R", "old", 0), (day, None, 1, "R", "old", 9)]
    found = campaign.doses_by_district_and_age(
        spark.createDataFrame(doses, kinds.format("orp_bydliste_kod")), spark.createDataFrame(ages, kinds.format("vekova_skupina")))
    assert same_rows(rows_of(found), [("d1", 1, "old", 9.0), ("d1", 1, None, 7.0), ("d1", 1, "new", 0.0), ("d1", 2, None, 5.0), (None, 3, None, 0.0)])
