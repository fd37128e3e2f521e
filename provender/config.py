"""Settings that replace the hard-coded values of the original reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Daily position: a snapshot stands for at most this many days after its date.
    lookback_days: int = 10
    # Item master and latest-price reports only look at dates on or after this.
    cutoff: dt.date = dt.date(2018, 1, 1)
    # Label for a crosswalk key that is NULL or ''.
    placeholder: str = "UNMAPPED"
    # Label for a purchase order number that is NULL or ''.
    po_placeholder: str = "UNKNOWN"
    # Country value that selects the Canadian operator, currency and factor.
    canada: str = "CANADA"
    operator_canada: str = "OPERATOR CANADA"
    operator_default: str = "OPERATOR USA"
    currency_canada: str = "CAD"
    currency_default: str = "USD"
    # Item universe exclusions on category level 2 (SQL LIKE patterns).
    excluded_category_l2: tuple[str, ...] = ("BTL", "%-3", "%-4", "FWH PENDING%")
    # Market code text that means "no market".
    missing_market: str = "NULL"
    # Sellers and DCs matching this LIKE pattern are redistributors.
    redistributor_pattern: str = "%RE%"
    # Store filters for store counts and market names.
    store_countries: tuple[str, ...] = ("UNITED STATES", "CANADA")
    open_status_pattern: str = "%Open%"
    operating_status: str = "Open and Operating"
    parent_market_pattern: str = "%-0%"
    parent_market_suffix: str = "-0"
    compartment_label: str = "NA"
    # Invoices that arrive more than this many days after their date are late.
    late_days: int = 7
    # Buckets of the stored upsert tables written by the streaming jobs.
    store_buckets: int = field(default=64)


DEFAULT = Settings()
