"""Laws between reports, approximate answers within their bounds, and plan shape."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from feedtally.plans import doses, registrations
from feedtally.plans.doses import by_manufacturer, dose_cube, load_dictionary, load_doses

from .helpers import rows_of


def test_matrix_margins_equal_the_one_key_reports(spark, sf001):
    cells = doses.doses_sum_by_date_and_region(spark, sf001)
    by_region = {r.region: r.pocet_davek for r in doses.doses_by_region(spark, sf001).collect()}
    margins = {r.region: r.s for r in cells.groupBy("region").agg(F.sum("doses").alias("s")).collect()}
    assert margins == by_region


def test_last_running_total_equals_the_grouped_sum(spark, sf001):
    manu = doses.doses_by_manufacturer(spark, sf001)
    last = manu.groupBy("vaccine").agg(
        F.max_by("total_vaccinations", "date").alias("last"), F.sum("pocet_davek").alias("sum")
    )
    assert all(r.last == r.sum for r in last.collect())
    series = doses.doses_national_series(spark, sf001).collect()
    daily = doses.doses_daily_measures(spark, sf001).agg(F.sum("people_vaccinated")).collect()[0][0]
    assert series[-1].people_vaccinated == daily


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    feed = load_doses(spark, sf001)
    dictionary = load_dictionary(spark, sf001)
    one = rows_of(by_manufacturer(dose_cube(feed.coalesce(1), dictionary)))
    many = rows_of(by_manufacturer(dose_cube(feed.repartition(7, "id"), dictionary)))
    assert one == many


def test_sites_per_day_estimate_within_five_percent(spark, sf001):
    approx = {r.datum: r.n_sites for r in
              registrations.registrations_sites_per_day_approx(spark, sf001).collect()}
    exact = {
        r.datum: r.n
        for r in registrations.load_registrations(spark, sf001)
        .where(F.col("datum").isNotNull())
        .groupBy("datum")
        .agg(F.countDistinct("ockovaci_misto_id").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(approx[d] >= 1 and abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_daily_quantiles_within_one_percent_of_rank(spark, sf001):
    cube, _ = doses.checked_cube(spark, sf001)
    daily = (
        cube.where(F.col("kraj_nazev").isNotNull())
        .groupBy(F.col("kraj_nazev").alias("region"), "datum")
        .agg(F.sum("dose_sum").alias("d"))
    )
    totals: dict[str, list[int]] = {}
    for r in daily.collect():
        totals.setdefault(r.region, []).append(r.d)
    for r in doses.doses_daily_quantiles_approx(spark, sf001).collect():
        values = sorted(totals[r.region])
        n = len(values)
        assert r.n_days == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * n)
            lo, hi = values[max(0, rank - 1 - slack)], values[min(n - 1, rank - 1 + slack)]
            assert lo <= got <= hi


def test_report_plans_stay_in_the_jvm(spark, sf001):
    for job in (doses.doses_by_region, doses.doses_national_series, doses.doses_by_manufacturer):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_region_normalizer_runs_on_reduced_rows_only(spark, sf001):
    plan = doses.doses_by_region_normalized(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_reports_from_the_stored_aggregate_equal_the_direct_reports(spark, sf001, scratch):
    from feedtally.plans import stored

    aggregate = stored.dose_shared_aggregate(spark, sf001)
    dictionary = load_dictionary(spark, sf001)
    pairs = [
        (doses.by_manufacturer(aggregate), doses.doses_by_manufacturer(spark, sf001)),
        (doses.date_region_cells(aggregate, f"{scratch}/cells.csv"), doses.doses_by_date_and_region(spark, sf001)),
        (doses.by_region(aggregate), doses.doses_by_region(spark, sf001)),
        (doses.national_series(aggregate, dictionary), doses.doses_national_series(spark, sf001)),
    ]
    for derived, direct in pairs:
        assert rows_of(derived) == rows_of(direct)


def test_rejected_lines_of_all_feeds_take_one_scan_of_the_lines(spark, sf001):
    from feedtally.plans import feed_files
    from feedtally.sources import feed_lines

    lines = feed_files.load_lines(spark, sf001)
    plan = feed_lines.rejected_lines(lines)._jdf.queryExecution().executedPlan().toString()
    # One scan for the data lines and one for the header lines they are checked against.
    assert plan.count("FileScan parquet") == 2
