"""One declared schema per logical table.

Tables are read with these schemas instead of inferring them, so a changed file fails
loudly at the boundary instead of silently changing a type downstream.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

from pyspark.sql.types import StructType

MONEY = "decimal(20,2)"
KM = "decimal(18,2)"
TS = "timestamp_ntz"


@lru_cache(maxsize=None)
def _parse(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _schema(ddl: str) -> str:
    return ddl


class _Schemas(Mapping):
    """Table name to ``StructType``; DDL is parsed on first use, once a session exists."""

    def __init__(self, ddl: dict[str, str]):
        self._ddl = ddl

    def __getitem__(self, name: str) -> StructType:
        return _parse(self._ddl[name])

    def __iter__(self) -> Iterator[str]:
        return iter(self._ddl)

    def __len__(self) -> int:
        return len(self._ddl)


SCHEMAS: Mapping[str, StructType] = _Schemas({
    "listings": _schema(
        f"listing_id bigint, stock_id bigint, sku string, zone_id bigint, company_id bigint, "
        f"company_name string, dealer_id bigint, dealer_name string, business_module string, "
        f"status string, published boolean, details string, created_at {TS}, updated_at {TS}"
    ),
    "offers": _schema(
        f"listing_id bigint, details string, created_at {TS}, updated_at {TS}"
    ),
    "guide_prices": _schema(
        f"sku string, sale_price {MONEY}, buy_price {MONEY}, created_at {TS}"
    ),
    "inventory_history": _schema(
        f"stock_id string, day date, status string, published int, hub string, region string, "
        f"sku string, km {KM}, market_price {MONEY}, list_price {MONEY}, country string"
    ),
    "page_views": _schema(
        f"stock_id string, viewed_at {TS}, path_prefix string, merged_id string, "
        f"visitor_id string, user_id bigint, device_id string"
    ),
    "opportunities": _schema(
        f"opportunity_id string, account_id string, email string, stage string, status string, "
        f"record_type string, is_b2b string, payment_code string, created_at {TS}, "
        f"closed_on date, country string, is_deleted string"
    ),
    "interests": _schema(
        f"interest_id string, opportunity_id string, stock_id string, vin string, created_at {TS}"
    ),
    "appointments": _schema(
        f"event_id string, opportunity_id string, stock_id string, record_type string, "
        f"type string, status string, hub string, created_at {TS}, activity_at {TS}, "
        f"confirmed_at {TS}, is_deleted boolean"
    ),
    "booking_history": _schema(
        f"booking_id string, opportunity_id string, stock_id double, vin string, email string, "
        f"customer_name string, b2b int, car_type string, payment_method string, hub string, "
        f"created_at {TS}, cancelled_on date, declared_sale_on date, delivered_on date, "
        f"completed_on date, sale_cancelled_on date, returned_on date, is_deleted string, "
        f"country string"
    ),
    "ledger_lines": _schema(
        "line_id bigint, item_name string, stock_id double, vin string, subsidiary string, "
        "account string, transaction_type string, vendor string, received_on date, "
        "offer_type string, supply_type string, deal_name string"
    ),
    "leads": _schema(
        f"lead_id string, agency_id string, user_id string, asset_id string, contract_id string, "
        f"project string, origin_on date, profiling_status string, state string, "
        f"first_resolution string, resolved_at {TS}, identity_checked_at {TS}, "
        f"given_names string, surnames string, account_manager string, financing_manager string"
    ),
    "formalization": _schema(
        f"contract_id string, vin string, make string, model string, year int, price {MONEY}, "
        f"invoice_registered_first_at {TS}, invoice_registered_last_at {TS}, "
        f"invoice_validated_last_at {TS}, down_payment_validated_at {TS}, "
        f"contract_generated_first_at {TS}, contract_signed_first_at {TS}, "
        f"contract_signed_last_at {TS}, three_lights_at {TS}, second_key_at {TS}, "
        f"gps_validated_at {TS}, signoff_at {TS}, disbursed_first_at {TS}, disbursed_last_at {TS}"
    ),
    "skus": _schema("sku string, make string, model_line string, model string, year int"),
    "sale_invoices": _schema(f"invoice_id bigint, stock_id string, vin string, kind string, amount {MONEY}, invoiced_on date"),
    "commission_sheets": _schema(
        f"line_id bigint, sheet string, vin string, project string, contract_on string, disbursed_on string, loaded_on string, "
        f"commission {MONEY}, file_status string, invoice_requested string, invoice_requested_on string, invoice_received string, "
        f"invoice_received_on string, payment string, paid_on string, released_on string"
    ),
    "vehicle_files": _schema(
        f"file_id bigint, asset_id string, status string, created_at {TS}, changed_at {TS}, "
        f"reviews array<struct<status: string, reason: string, created_at: {TS}, reviewed_at: {TS}>>, "
        f"events array<struct<event_name: string, happened_at: {TS}>>"
    ),
})

# Manual return corrections kept as a CSV file: ids stay text, the date is typed.
RETURN_OVERRIDES_DDL = "stock_id string, email string, returned_on date, dealer string"


def return_overrides() -> StructType:
    return _parse(RETURN_OVERRIDES_DDL)
