"""Service fees on made-up deliveries, against the rule written out in Python."""

import datetime as dt
import decimal

from motorlens.config import MarketplaceConfig
from motorlens.plans.booking_prices import service_fees

FLAT = {7: 5000.0}
TIERS = [(0.0, 1.0), (90.0, 2.0), (100.0, 3.0)]


def _expected(row, listing_status, loan_vins):
    booking_id, dealer, payment, returned, vin, stock, to_adj, price = row
    if returned == 1:
        return booking_id, 0, "returned"
    if payment and payment.strip().lower() in ("financiamiento", "financing"):
        return booking_id, 0, "financed"
    if vin in loan_vins:
        return booking_id, 0, "loan"
    if (listing_status.get(stock) or "").upper() == "SOLD_BY_DEALER":
        return booking_id, 0, "direct"
    if dealer not in FLAT and dealer != 5001:
        return booking_id, 0, "no_contract"
    if dealer == 5001:
        pct = None
        for bound, p in TIERS:
            if to_adj is not None and to_adj >= bound:
                pct = p
        fee = decimal.Decimal(0) if pct is None or price is None else (decimal.Decimal(price) * decimal.Decimal(str(pct)) / 100)
        return booking_id, fee.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP), None
    return booking_id, decimal.Decimal(str(FLAT[dealer])).quantize(decimal.Decimal("0.01")), None


def test_fees_follow_the_rule(spark):
    rows = [
        ("b1", 5001, "Contado", 0, "V1", "1", 95.0, 333333.33),
        ("b2", 5001, " FINANCING ", 0, "V2", "2", 95.0, 100000.0),
        ("b3", 7, "Contado", 1, "V3", "3", None, None),
        ("b4", 7, None, 0, "V4", "4", None, None),
        ("b5", 8, "CASH", 0, "V5", "5", None, None),
        ("b6", 5001, "CASH", 0, "LOAN1", "6", 120.0, 50000.0),
        ("b7", 5001, "CASH", 0, "V7", "7", -5.0, 50000.0),
        ("b8", 5001, "CASH", 0, "V8", "8", None, 50000.0),
        ("b9", 7, "CASH", 0, "V9", "9", 100.0, 80000.0),
        ("b10", None, "CASH", 0, "V10", "10", 100.0, 80000.0),
    ]
    delivered = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows],
        "booking_id string, dealer_id bigint, payment_method string, returned int, vin string, stock_id string",
    )
    indexed = spark.createDataFrame(
        [(int(r[5]), 9000 + int(r[5]), r[6], None if r[7] is None else decimal.Decimal(str(r[7]))) for r in rows],
        "stock_id bigint, listing_id bigint, to_adjusted double, list_price decimal(20,2)",
    )
    status = {"9": "SOLD_BY_DEALER"}
    listings = spark.createDataFrame(
        [(int(r[5]), dt.datetime(2026, 1, 1), 9000 + int(r[5]), status.get(r[5], "SOLD")) for r in rows],
        "stock_id bigint, updated_at timestamp_ntz, listing_id bigint, status string",
    )
    loans = {"LOAN1"}
    formalization = spark.createDataFrame([(" loan1 ",)], "vin string")
    out = service_fees(delivered, indexed, listings, formalization, FLAT, TIERS, cfg=MarketplaceConfig())
    got = sorted((r["booking_id"], r["fee"], r["excluded_reason"]) for r in out.collect())
    want = sorted(_expected(r, status, loans) for r in rows)
    want = [(b, decimal.Decimal(f).quantize(decimal.Decimal("0.01")), why) for b, f, why in want]
    assert got == want
