"""Tables written by jobs, read back and compared with reference SQL on sf0.001."""

import tempfile

import pytest
from oracle import assert_same, duck

from motorlens.jobs import operations as jo
from motorlens.plans import table_sql as q


@pytest.fixture(scope="module")
def duck_small(sf0001):
    return duck(sf0001)


def test_clean_bookings(spark, sf0001, duck_small):
    assert_same(jo.clean_bookings(spark, sf0001, tempfile.mkdtemp(prefix="cb-")), duck_small, q.CLEAN_BOOKINGS_SQL)


def test_booking_stream_equals_clean_bookings(spark, sf0001, duck_small):
    out = jo.stream_booking_upsert(spark, sf0001, tempfile.mkdtemp(prefix="bs-"))
    assert_same(out, duck_small, q.CLEAN_BOOKINGS_SQL)


def test_page_view_stream(spark, sf0001, duck_small):
    out = jo.stream_daily_views(spark, sf0001, tempfile.mkdtemp(prefix="vs-"))
    assert_same(out, duck_small, q.STREAM_DAILY_VIEWS_SQL)


def test_snapshot_merge(spark, sf0001, duck_small):
    out = jo.inventory_snapshot_upsert(spark, sf0001, tempfile.mkdtemp(prefix="im-") + "/t")
    cols = ["stock_id", "day", "published", "is_booked", "list_price", "status"]
    assert_same(out.select(*cols), duck_small, q.INVENTORY_SNAPSHOT_UPSERT_SQL, cols)
