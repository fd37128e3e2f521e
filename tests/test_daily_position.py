"""Hand-computed cases for the daily stock position and the values built on it.

Names, quantities and prices are made up for the tests. 8 January 2024 is a Monday.
"""

from __future__ import annotations

from provender import jobs
from tests.tables import D, line, snap, write_tables

DC = {"trading_partner_number": "DC1", "trading_partner_name": "Depot", "shipping_country": "CANADA"}
PARTNERS = [DC, *[DC | {"trading_partner_number": "DC2", "trading_partner_name": "Twice"}] * 2,
            *[DC | {"trading_partner_number": "DC3", "trading_partner_name": n} for n in ("New", "Old")]]
ITEMS = {1: ("P1", "DC1"), 2: ("P2", "DC1"), 3: ("P3", "DC1"), 4: ("P4", "DC1"), 5: ("P1", "DC2"), 6: ("P1", "DC3"), 7: ("P5", "DC1"), 8: ("P5", "DC1"), 9: ("P6", "DC1")}
CATEGORIES = {"P2": "LIDS"}


def tables(spark, snapshots, **more):
    """The snapshots with a sale of 5 of every item (7 of item 8) on the Monday."""
    products = sorted({p for p, _ in ITEMS.values()})
    return write_tables(spark, {
        "dc_inventory": snapshots, "dc_item_mapping": [{"asdcitemid": i, "extid": p, "dcextid": dc} for i, (p, dc) in ITEMS.items()],
        "dc_customer_mapping": [{"ascustomerid": 1, "extid": "S1"}], "trading_partner_details": PARTNERS,
        "product_details": [{"product_number": p, "category_l4": CATEGORIES.get(p, "CUPS")} for p in products],
        "dc_invoice_transaction": [line(item=i, qty=7 if i == 8 else 5, date=D(2024, 1, 8)) for i in ITEMS]} | more)


def values(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def stock(day=D(2024, 1, 9), **kw):
    return snap(date=day, **({"total_wtd_sales_qty": 0, "pack": "6x1"} | kw))


def test_rows_equal_on_every_column_merge_and_their_invoiced_sales_add_up(spark):
    root = tables(spark, [
        stock(), stock(), stock(item=2), stock(item=2, pack="12x1"), stock(item=3, week_2_sales=1), stock(item=3, week_3_sales=1),
        stock(item=4, total_wtd_sales_qty=3), stock(item=4, total_wtd_sales_qty=3), stock(item=5), stock(item=6),
        stock(item=7), stock(item=8), stock(item=9, commit_qty=None, total_wtd_sales_qty=4), stock(item=9, commit_qty=0, total_wtd_sales_qty=4)])
    both = [("Depot", "P1", 10.0), ("Depot", "P2", 5.0), ("Depot", "P2", 5.0), ("Depot", "P3", 5.0), ("Depot", "P3", 5.0), ("Depot", "P4", 3.0),
            ("New", "P1", 5.0), ("Old", "P1", 5.0), ("Twice", "P1", 10.0)]  # a partner listed twice counts twice
    columns = ("dc_name", "product_number", "total_wtd_sales_qty")
    by_item = [("Depot", "P5", 5.0), ("Depot", "P5", 7.0), ("Depot", "P6", 4.0), ("Depot", "P6", 4.0)]
    assert values(jobs.inventory_daily(spark, root), *columns) == sorted(both + by_item)
    assert values(jobs.inventory_daily_po(spark, root), *columns) == sorted([*both, ("Depot", "P5", 12.0), ("Depot", "P6", 4.0)])


def test_prices_and_factor_come_with_the_carried_day(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "CAD", "start_date": D(2024, m, 3), "delivered_price": v} for m, v in ((1, 2), (2, 3))]
    factors = [{"cal_date": D(2024, 1, 9), "moving_seasonal_factor": 1.0, "cad_moving_seasonal_factor": 1.5}]
    root = tables(spark, [stock(total_on_hand_qty=10), stock(D(2024, 1, 12), item=2)], contract_pricing_ew=prices, seasonal_factor=factors)
    columns = ("inventory_date", "last_reported", "product_number", "lcr_delivered_price", "lcr_delivered_price_nm", "lcr_delivered_price_pm", "inventory_value", "latest_day")
    daily = jobs.inventory_daily(spark, root).collect()
    assert sorted(tuple(r[c] for c in columns) for r in daily) == [
        (D(2024, 1, 9), D(2024, 1, 9), "P1", 2.0, 3.0, 0.0, 20.0, "N"), (D(2024, 1, 12), D(2024, 1, 9), "P1", 2.0, 3.0, 0.0, 20.0, "Y"),
        (D(2024, 1, 12), D(2024, 1, 12), "P2", 0.0, 0.0, 0.0, 0.0, "Y")]
    assert {r.moving_seasonal_factor for r in daily if r.product_number == "P1"} == {1.5}


def test_stock_values_per_dc_and_month_end(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "CAD", "start_date": D(2024, 1, 3), "delivered_price": 2}]
    root = tables(spark, [stock(D(2024, 1, 31), total_on_hand_qty=10, boh_qty=4), stock(D(2024, 1, 31), item=2, total_on_hand_qty=6, commit_qty=1, unavailable_qty=2),
                          stock(D(2024, 2, 1), total_on_hand_qty=1, boh_qty=1)], contract_pricing_ew=prices)
    assert values(jobs.daily_stock_value(spark, root), "inventory_date", "dc_number", "inventory_value", "boh", "on_hand", "products") == [
        (D(2024, 1, 31), "DC1", 20.0, 7.0, 16.0, 2), (D(2024, 2, 1), "DC1", 0.0, 4.0, 7.0, 2)]
    assert values(jobs.month_end_stock_value(spark, root), "inventory_date", "category_l4", "inventory_value", "on_hand", "boh", "rows") == [
        (D(2024, 1, 31), "CUPS", 20.0, 10.0, 4.0, 1), (D(2024, 1, 31), "LIDS", 0.0, 6.0, 3.0, 1)]
