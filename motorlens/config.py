"""Business constants with their defaults. Every job takes these as parameters."""

from __future__ import annotations

from dataclasses import dataclass, field

# Time zone in which business dates are reported.
BUSINESS_TZ = "America/Mexico_City"

# Opportunity stage prefixes (lower-cased) that mark a won or a lost sale.
WON_PREFIXES = ("closed won", "cerrada ganada")
LOST_PREFIXES = ("closed lost", "cerrada perdida")

# Payment-method labels that mean the car was financed (compared trimmed, lower-cased).
FINANCED_LABELS = ("financiamiento", "financing")


@dataclass(frozen=True)
class MarketplaceConfig:
    """Parameters of the marketplace jobs."""

    country: str = "MX"
    fleet_dealer_id: int = 5001
    lessor_dealer_ids: tuple[int, ...] = ()
    test_dealer_ids: tuple[int, ...] = (5059, 5060)
    staff_domains: tuple[str, ...] = ("staff.example",)
    email_denylist: tuple[str, ...] = ()
    subsidiary: str = "Rodar Mexico Operaciones"
    inventory_account: str = "1150 Inventario Vehiculos"
    buyback_vendor_pattern: str = "consignacion"
    financed_labels: tuple[str, ...] = FINANCED_LABELS
    guide_price_floor: int = 10_000
    km_per_year: int = 20_000
    own_hub_brand: str = "rodar"
    maturity_days: int = 60
    aging_alert_days: int = 120
    dealer_regions: dict[int, str] = field(default_factory=dict)
    hub_patterns: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class LendingConfig:
    """Parameters of the lending jobs."""

    projects: tuple[str, ...] = ("PARTNER DEALERS", "FLEET LEASING", "ONLINE CONSIGNMENT")
    assets: tuple[str, ...] = ()
    agencies: tuple[str, ...] = ()
    excluded_project: str = "CREDIT BROKER"
    test_agencies: tuple[str, ...] = ()
    approval_window_days: int = 14


MARKETPLACE = MarketplaceConfig()
LENDING = LendingConfig()
