"""The KPI report's rows, from facts small enough to count by hand."""

import datetime as dt

from motorlens.plans import reports

day = dt.date


def test_report_rows_and_changes(spark):
    monthly = "month date, avg_stock double, vpd double, opd double, i2b_gross double, i2b_unique double, cr_opp_booking double, str_net double, net_deliveries long"
    funnel = spark.createDataFrame(
        [(day(2026, 1, 1), 10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 50.0, 4), (day(2026, 2, 1), 15.0, 1.0, 1.0, 1.0, 1.0, 1.0, 40.0, 0),
         (day(2026, 4, 1), 30.0, 1.0, 1.0, 1.0, 1.0, 1.0, None, 2)], monthly,
    )
    outcomes = spark.createDataFrame(
        [(day(2026, 1, 5), day(2026, 1, 12), None), (day(2026, 1, 11), day(2026, 1, 14), day(2026, 1, 18)), (day(2026, 1, 12), None, None)],
        "booked_on date, delivered_final date, returned_on date",
    )
    listings = spark.createDataFrame([(100, 90.0, None), (300, 110.0, 80.0)], "list_price int, to_market double, to_guide_sale double")
    partners = spark.createDataFrame(
        [(day(2026, 1, 1), 7, 2.0, 10, 1, 1, 100.0), (day(2026, 2, 1), 7, 3.0, 5, 0, 0, None), (day(2026, 2, 1), None, 1.0, 8, 0, 0, None)],
        "month date, dealer_id long, avg_cars double, views long, bookings long, deliveries long, str_net double",
    )
    report = reports.kpi_report(funnel, reports.weekly_bookings(outcomes), reports.pricing_snapshot(listings, day(2026, 5, 1)), partners)
    rows = {(r.section, r.period, r.key, r.metric): (r.value, r.prev_value, r.change_pct) for r in report.collect()}

    assert len(rows) == report.count() == 3 * 8 + 2 * 4 + 4 + 3 * 5
    assert rows["monthly", day(2026, 1, 1), None, "avg_stock"] == (10, None, None)
    assert rows["monthly", day(2026, 2, 1), None, "avg_stock"] == (15, 10, 50)
    assert rows["monthly", day(2026, 2, 1), None, "net_deliveries"] == (0, 4, -100)
    assert rows["monthly", day(2026, 4, 1), None, "avg_stock"] == (30, None, None)  # nothing from March
    week = [(m, rows["weekly", day(2026, 1, 12), None, m]) for m in ("bookings", "deliveries", "returns", "net_deliveries")]
    assert week == [("bookings", (1, 2, -50)), ("deliveries", (2, 0, None)), ("returns", (1, 0, None)), ("net_deliveries", (1, 0, None))]
    price = [rows["pricing", day(2026, 5, 1), "all", m] for m in ("cars", "mean_list_price", "mean_to_market", "mean_to_guide_sale")]
    assert price == [(2, None, None), (200, None, None), (100, None, None), (80, None, None)]
    assert rows["partners", day(2026, 2, 1), "7", "views"] == (5, 10, -50)
    assert rows["partners", day(2026, 2, 1), None, "views"] == (8, None, None)
