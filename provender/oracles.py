"""Reference SQL for DuckDB, one statement per query, composed from the ``.sql`` files beside the code.

Each statement reads the input tables as views named after them and states,
in plain join form, what the matching Spark job returns. Tests run both and
compare the rows.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent

FILES = {
    "live_invoices": "operators/live_invoices.sql",
    "live_snapshots": "operators/live_snapshots.sql",
    "invoice_contract_value": "operators/invoice_contract_value.sql",
    "monthly_landed_cost": "operators/monthly_landed_cost.sql",
    "monthly_delivered_price": "operators/monthly_delivered_price.sql",
    "adjacent_month_prices": "operators/adjacent_month_prices.sql",
    "price_change_history": "operators/price_change_history.sql",
    "latest_fob": "operators/latest_fob.sql",
    "parent_market": "operators/parent_market.sql",
    "compartment_type": "operators/compartment_type.sql",
    "open_store_count": "operators/open_store_count.sql",
    "market_names": "operators/market_names.sql",
    "country_labels": "operators/country_labels.sql",
    "reporting_calendar": "operators/reporting_calendar.sql",
    "carried_snapshots": "operators/carried_snapshots.sql",
    "balance_on_hand": "operators/balance_on_hand.sql",
    "stock_measures": "operators/stock_measures.sql",
    "sales_repair_audit": "operators/sales_repair_audit.sql",
    "daily_item_sales": "operators/daily_item_sales.sql",
    "crosswalk_gaps": "operators/crosswalk_gaps.sql",
    "tombstone_audit": "operators/tombstone_audit.sql",
    "duplicate_invoice_lines": "operators/duplicate_invoice_lines.sql",
    "late_invoice_lines": "operators/late_invoice_lines.sql",
    "purchase_order_slippage": "operators/purchase_order_slippage.sql",
    "replenishment_plan": "operators/replenishment_plan.sql",
    "crosswalk_suggestions": "operators/crosswalk_suggestions.sql",
    "invoice_price_outliers": "operators/invoice_price_outliers.sql",
    "weekly_demand_smoothing": "operators/weekly_demand_smoothing.sql",
    "invoice_fact": "plans/invoice_fact.sql",
    "stream_hourly_load_volume": "streaming/stream_hourly_load_volume.sql",
    "stream_latest_snapshot": "streaming/stream_latest_snapshot.sql",
}

# Queries stated over the invoice fact or the live invoices.
OVER_FACT = {
    "latest_cogs": "operators/latest_cogs.sql",
    "dc_category_monthly_sales": "operators/dc_category_monthly_sales.sql",
    "contract_price_coverage": "operators/contract_price_coverage.sql",
    "store_monthly_spend": "operators/store_monthly_spend.sql",
    "store_demand_by_market": "operators/store_demand_by_market.sql",
}
OVER_LIVE = {"heavy_items_per_dc": "operators/heavy_items_per_dc.sql"}
# Queries whose result equals another query's.
SAME_AS = {
    "invoice_fact_refresh": "invoice_fact",
    "stream_live_invoices": "live_invoices",
    "stream_daily_item_sales": "daily_item_sales",
}


def _read(rel: str) -> str:
    lines = (HERE / rel).read_text().splitlines()
    body = [ln for ln in lines if not ln.startswith("--")]
    return "\n".join(body).strip().rstrip(";")


def with_view(name: str, definition: str, body: str) -> str:
    """``body`` with ``name`` defined as a common table expression."""
    head = f"WITH {name} AS (\n{definition}\n)"
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body


@cache
def oracle_queries() -> dict[str, str]:
    out = {name: _read(rel) for name, rel in FILES.items()}
    fact, live = out["invoice_fact"], out["live_invoices"]
    out.update({n: with_view("invoice_fact", fact, _read(r)) for n, r in OVER_FACT.items()})
    out.update({n: with_view("live_invoices", live, _read(r)) for n, r in OVER_LIVE.items()})
    out["stockout_episodes"] = with_view(
        "item_days", _read("operators/item_days.sql"), _read("operators/stockout_episodes.sql"))
    out["stored_invoices_since"] = with_view(
        "invoice_fact", fact, "SELECT * FROM invoice_fact WHERE invoice_date >= DATE '2018-01-01'")
    for name, same in SAME_AS.items():
        out[name] = out[same]
    return out
