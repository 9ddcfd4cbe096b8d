"""Small operators on hand-built rows: periods, snapshots, exclusions, recoding, channel
definitions and the normalized dealer chain."""

import datetime as dt

from pyspark.sql import functions as F

from motorlens.operators.filters import exclude_internal, in_period, ordered_extract, recode, trailing
from motorlens.operators.joins import federated_join, join_latest, join_periods, missing_from, restrict_to, snapshot_on_date
from motorlens.operators.sets import union_keys
from motorlens.plans.bookings import channel_universe, dealer_map
from motorlens.sources.tables import load_table

d = dt.date


def test_join_periods_is_inclusive(spark):
    df = spark.createDataFrame([(d(2025, 1, 31),), (d(2025, 2, 1),), (d(2025, 3, 5),)], "day date")
    periods = spark.createDataFrame([("jan", d(2025, 1, 1), d(2025, 1, 31)), ("feb", d(2025, 2, 1), d(2025, 2, 28))],
                                    "period string, start date, end date")
    got = sorted((r["day"], r["period"]) for r in join_periods(df, periods, "day").collect())
    assert got == [(d(2025, 1, 31), "jan"), (d(2025, 2, 1), "feb")]


def test_snapshot_on_exact_day_only(spark):
    b = spark.createDataFrame([("b1", "s1", d(2025, 1, 2)), ("b2", "s1", d(2025, 1, 4))], "booking_id string, stock_id string, booked_on date")
    s = spark.createDataFrame([("s1", d(2025, 1, 2), "CDMX"), ("s1", d(2025, 1, 3), "GDL")], "stock_id string, day date, region string")
    got = sorted((r["booking_id"], r["region"]) for r in snapshot_on_date(b, s, "stock_id", "booked_on").collect())
    assert got == [("b1", "CDMX"), ("b2", None)]


def test_exclude_internal_variants(spark):
    # Made-up addresses, staff and customers.
    df = spark.createDataFrame([(" Ana@Staff.Example ",), ("bo@example.com",), (None,), ("Cy@example.com",)], "email string")
    keep = sorted(r[0] or "" for r in exclude_internal(df, "email", ["staff.example"], ["cy@example.com"]).collect())
    assert keep == ["", "bo@example.com"]
    strict = exclude_internal(df, "email", ["staff.example"], ["Cy@example.com"], keep_null=False, case_sensitive=True)
    assert sorted(r[0] for r in strict.collect()) == [" Ana@Staff.Example ", "bo@example.com"]
    long_deny = [f"x{i}@example.com" for i in range(1500)] + ["bo@example.com"]
    assert sorted(r[0] or "" for r in exclude_internal(df, "email", [], long_deny).collect()) == ["", " Ana@Staff.Example ", "Cy@example.com"]


def test_periods_and_recode(spark):
    df = spark.createDataFrame([(d(2025, 1, 1), "Rodar Lomas"), (d(2025, 6, 30), "HQ Centro"), (d(2025, 7, 1), None)],
                               "day date, hub string")
    assert in_period(df, "day", d(2025, 1, 1), d(2025, 6, 30)).count() == 2
    assert trailing(df, "day", d(2025, 7, 1), 6).count() == 2
    assert trailing(df, "day", d(2025, 7, 2), 6).count() == 2
    hub = recode(F.col("hub"), [("%rodar%", "own"), ("hq%", "own")], "partner")
    assert [r[0] for r in df.select(hub).collect()] == ["own", "own", "partner"]
    same = recode(F.col("hub"), [("Rodar Lomas", "Lomas")], F.col("hub"), how="equals")
    assert [r[0] for r in df.select(same).collect()] == ["Lomas", "HQ Centro", None]


def test_channel_universe_variants(spark):
    bookings = spark.createDataFrame(
        [("CH-1", "1", "V1", 0), ("b2", "2", "V2", 1), ("b3", "3", "VX", 1), ("b4", "9", None, 0)],
        "booking_id string, stock_id string, vin string, b2b int",
    )
    listings = spark.createDataFrame(
        [(1, "third_party", '{"vin": "V1"}'), (5, "fbk", '{"vin": "V2"}')], "stock_id bigint, business_module string, details string"
    )
    purchased = spark.createDataFrame([("2",), ("3",)], "stock_id string")

    def ids(variant, **kw):
        return sorted(r[0] for r in channel_universe(bookings, variant, listings, purchased, **kw).select("booking_id").collect())

    assert ids("current") == ["CH-1", "b2"]
    assert ids("current", id_prefix="b4") == ["CH-1", "b2", "b4"]
    assert ids("ledger") == ["CH-1", "b2"]
    assert ids("legacy") == ["CH-1"]


def test_dealer_map_walks_the_chain(spark):
    stocks = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "stock_id bigint, listing_id bigint")
    listings = spark.createDataFrame([(10, 100, '{"vin": "v1"}'), (20, 200, "{bad"), (30, 999, '{"vin": "v3"}')],
                                     "listing_id bigint, zone_id bigint, details string")
    zones = spark.createDataFrame([(100, 7), (200, 8)], "zone_id bigint, company_id bigint")
    companies = spark.createDataFrame([(7, 5001), (8, 5002)], "company_id bigint, dealer_id bigint")
    dealers = spark.createDataFrame([(5001, "Fleet"), (5002, "Agency")], "dealer_id bigint, name string")
    inner = sorted((tuple(r) for r in dealer_map(stocks, listings, zones, companies, dealers).collect()), key=repr)
    assert inner == sorted([("V1", "1", 5001, 100), (None, "2", 5002, 200)], key=repr)
    left = dealer_map(stocks, listings, zones, companies, dealers, how="left")
    assert left.count() == 3


def test_masked_vendor_falls_back_to_dealer_prefix(spark):
    from motorlens.plans.bookings import purchased_stocks

    # Made-up ledger lines: a named buyback vendor, a masked vendor and a plain one.
    ledger = spark.createDataFrame(
        [(1, "Vehiculo 11 A", None, "Rodar Mexico Operaciones", "1150 Inventario Vehiculos", "ItemRcpt", "Cliente Consignacion", d(2025, 1, 1)),
         (2, "Vehiculo 12 B", 12.0, "Rodar Mexico Operaciones", "1150 Inventario Vehiculos", "ItemRcpt", "*****", d(2025, 1, 2)),
         (3, "Vehiculo 13 C", 13.0, "Rodar Mexico Operaciones", "1150 Inventario Vehiculos", "ItemRcpt", "*****", d(2025, 1, 3))],
        "line_id bigint, item_name string, stock_id double, subsidiary string, account string, transaction_type string, vendor string, received_on date",
    )
    listings = spark.createDataFrame(
        [(12, dt.datetime(2025, 1, 1), 1, " Arrendadora Norte "), (13, dt.datetime(2025, 1, 1), 2, "Otro")],
        "stock_id bigint, updated_at timestamp_ntz, listing_id bigint, dealer_name string",
    )
    plain = {r["stock_id"]: r["from_consignment"] for r in purchased_stocks(ledger).collect()}
    assert plain == {"11": True, "12": False, "13": False}
    fallback = {r["stock_id"]: r["from_consignment"] for r in purchased_stocks(ledger, listings=listings, dealer_prefix="arrendadora").collect()}
    assert fallback == {"11": True, "12": True, "13": False}


def test_key_operators_with_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), (None, 4)], "k string, n int")
    keys = spark.createDataFrame([("b",), ("b",), ("c",), (None,)], "k string")

    def found(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    assert found(restrict_to(rows, keys, ["k"])) == [("b", 2), ("b", 3)]
    assert found(missing_from(rows, keys, ["k"])) == [("a", 1), (None, 4)]
    assert found(union_keys(keys, rows.select("k"))) == [("a",), ("b",), ("c",)]
    log = spark.createDataFrame([("b", 1, "old"), ("b", 2, "new"), ("c", 9, "x")], "k string, at int, v string")
    assert found(join_latest(rows, log, "k", ["at"], ["v"])) == [("a", 1, None), ("b", 2, "new"), ("b", 3, "new"), (None, 4, None)]
    assert found(federated_join(rows, log.where("at = 1").drop("at"), ["k"])) == [("a", 1, None), ("b", 2, "old"), ("b", 3, "old"), (None, 4, None)]
    assert [r.n for r in ordered_extract(rows, [F.desc("n")], limit=2).collect()] == [4, 3]


def test_loaded_table_takes_the_logical_schema(spark, tmp_path):
    spark.createDataFrame([("7", "x"), ("no number", "y")], "Id string, other string").write.parquet(str(tmp_path / "t"))
    schema = spark.createDataFrame([], "listing_id long, status string").schema
    got = load_table(spark, str(tmp_path / "t"), schema, {"Id": "listing_id"})
    assert got.schema.simpleString() == schema.simpleString() and sorted(map(tuple, got.collect()), key=str) == [(7, None), (None, None)]
