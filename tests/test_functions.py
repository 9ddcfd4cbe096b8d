"""Column functions on small hand-written rows, odd values included."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from motorlens.functions.keys import email_key, is_internal_email, parse_flag, stock_key, stock_key_from_item_name, vin_key
from motorlens.functions.numeric import pct
from motorlens.functions.sheets import sheet_date, sheet_money, sheet_timestamp
from motorlens.functions.time import business_date


def test_stock_key_text_and_double(spark):
    df = spark.createDataFrame(
        [("1234567.0", 1234567.0), (" 42 ", 10025279.0), ("12.5", 12.5), ("abc", None), (None, 3.0), ("", 0.0)],
        "s string, d double",
    )
    rows = df.select(stock_key(F.col("s"), df.schema["s"].dataType).alias("s"),
                     stock_key(F.col("d"), df.schema["d"].dataType).alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("1234567", "1234567"), ("42", "10025279"), (None, None), (None, None), (None, "3"), (None, "0"),
    ]


def test_item_name_second_word(spark):
    df = spark.createDataFrame([("Vehiculo 1000015 Pelko",), ("Vehiculo X1 Pelko",), ("Solo",), (None,)], "n string")
    got = [r[0] for r in df.select(stock_key_from_item_name(F.col("n"))).collect()]
    assert got == ["1000015", None, None, None]


def test_flags_emails_vins(spark):
    df = spark.createDataFrame(
        [(" TRUE ", " A@Staff.Example ", " ab12 "), ("0", "x@example.com", ""), ("maybe", None, None), ("1", "", "v")],
        "f string, e string, v string",
    )
    rows = df.select(
        parse_flag(F.col("f")), email_key(F.col("e")), vin_key(F.col("v")),
        is_internal_email(F.col("e"), ["staff.example"], ["x@example.com"]),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, "a@staff.example", "AB12", True), (False, "x@example.com", None, True),
        (None, None, None, False), (True, None, "V", False),
    ]


def test_business_date_follows_zone_rules(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 3, 0),), (dt.datetime(2025, 1, 1, 7, 0),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(business_date(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 12, 31), dt.date(2025, 1, 1)]


def test_pct_rounds_half_up_and_nulls_zero_denominator(spark):
    df = spark.createDataFrame([(36, 90), (35, 90), (1, 16), (5, 0)], "a int, b int")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [40.0, 38.9, 6.3, None]


def test_sheet_cells(spark):
    df = spark.createDataFrame(
        [("3/4/2026", "4/3/2026 9:05", "$1,234.50"), ("nan", "NaT", ""), ("31/2/2026", "13/1/2026 10:00", "abc"),
         ("05/12/2025 extra", "12/5/2025 10:00:59", " 99 ")],
        "d string, t string, m string",
    )
    rows = df.select(sheet_date(F.col("d"), "dmy"), sheet_timestamp(F.col("t"), "mdy"), sheet_money(F.col("m"))).collect()
    assert tuple(rows[0]) == (dt.date(2026, 4, 3), dt.datetime(2026, 4, 3, 9, 5), decimal.Decimal("1234.50"))
    assert tuple(rows[1]) == (None, None, None)
    assert tuple(rows[2]) == (None, None, None)
    assert tuple(rows[3]) == (dt.date(2025, 12, 5), dt.datetime(2025, 12, 5, 10, 0, 59), decimal.Decimal("99.00"))
