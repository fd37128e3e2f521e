"""Hand-computed cases for the behaviour the reports must keep, however odd.

Dates are in 2024, when 7 January is a Sunday.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from provender import jobs
from tests.tables import D, line, snap, write_tables

ITEM_MAP = [{"asdcitemid": 1, "extid": "P1", "dcextid": "DC1"}]
CUST_MAP = [{"ascustomerid": 1, "extid": "S1"}]
PRODUCTS = [{"product_number": "P1", "category_l1": "FOOD", "category_l2": "FOOD", "category_l3": "C3",
             "category_l4": "G1"}]
PARTNERS = [{"trading_partner_number": "DC1", "trading_partner_name": "Dc One", "shipping_country": "UNITED STATES"}]


def base(**extra):
    t = {"dc_item_mapping": ITEM_MAP, "dc_customer_mapping": CUST_MAP, "product_details": PRODUCTS,
         "trading_partner_details": PARTNERS}
    t.update(extra)
    return t


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_two_currencies_double_an_invoice_line(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "USD", "start_date": D(2024, 1, 5),
               "landed_cost_total": 10},
              {"procurer_number": "DC1", "product_number": "P1", "currency": "CAD", "start_date": D(2024, 1, 20),
               "landed_cost_total": 13}]
    root = write_tables(spark, base(dc_invoice_transaction=[line(qty=2)], contract_pricing_ew=prices))
    f = jobs.invoice_fact(spark, root)
    assert rows(f, "lcr_inventory_value") == [(20.0,), (26.0,)]


@pytest.mark.parametrize("tombstones,expected", [(1, 5.0), (2, 10.0)])
def test_tombstoned_lines_leave_the_fact_but_count_in_wtd(spark, tombstones, expected):
    ln = line(qty=5, date=D(2024, 1, 8))
    deletes = [{"asinvoiceid": ln["asinvoiceid"], "deleted_at": ln["loaded_at"]}] * tombstones
    root = write_tables(spark, base(dc_invoice_transaction=[ln], dc_invoice_delete=deletes,
                                    dc_inventory=[snap(date=D(2024, 1, 9), total_wtd_sales_qty=0)]))
    assert jobs.invoice_fact(spark, root).count() == 0
    assert rows(jobs.inventory_daily(spark, root), "total_wtd_sales_qty") == [(expected,)]


def test_landed_cost_is_a_mean_of_distinct_values_and_delivered_price_a_plain_mean(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "USD", "start_date": D(2024, 1, d),
               "landed_cost_total": v, "delivered_price": v} for d, v in ((2, 10), (3, 10), (4, 20), (5, None))]
    root = write_tables(spark, base(contract_pricing_ew=prices))
    assert rows(jobs.monthly_landed_cost(spark, root), "contract_delivered_price") == [(10.0,)]
    got = jobs.monthly_delivered_price(spark, root).first()["contract_delivered_price"]
    assert got == pytest.approx(40 / 3)


def test_price_applies_only_in_the_month_it_starts(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "USD", "start_date": D(2024, 1, 31),
               "landed_cost_total": 10}]
    root = write_tables(spark, base(dc_invoice_transaction=[line(qty=2, date=D(2024, 2, 1))],
                                    contract_pricing_ew=prices))
    assert rows(jobs.invoice_fact(spark, root), "lcr_delivered_price", "lcr_inventory_value") == [(0.0, 0.0)]


def test_missing_crosswalk_drops_and_blank_key_keeps_placeholder(spark):
    im = ITEM_MAP + [{"asdcitemid": 2, "extid": "", "dcextid": "DC1"}]
    tx = [line(item=1), line(item=2), line(item=3)]
    snaps = [snap(item=2, date=D(2024, 1, 9)), snap(item=3, date=D(2024, 1, 9))]
    root = write_tables(spark, base(dc_item_mapping=im, dc_invoice_transaction=tx, dc_inventory=snaps))
    assert rows(jobs.invoice_fact(spark, root), "product_number") == [("P1",), ("UNMAPPED",)]
    daily = jobs.inventory_daily(spark, root)
    assert rows(daily, "product_number", "dc_number") == [(None, "DC1")]


def test_calendar_is_the_raw_feed_and_deleted_rows_count(spark):
    s8, s10 = snap(date=D(2024, 1, 8)), snap(date=D(2024, 1, 10))
    deletes = [{"asdcinventoryid": s10["asdcinventoryid"], "deleted_at": s10["loaded_at"]}]
    root = write_tables(spark, base(dc_inventory=[s8, s10], dc_inventory_delete=deletes))
    got = rows(jobs.inventory_daily(spark, root), "inventory_date", "last_reported", "latest_day")
    assert got == [(D(2024, 1, 8), D(2024, 1, 8), "N"), (D(2024, 1, 10), D(2024, 1, 8), "Y")]


def test_look_back_is_inclusive(spark):
    im = ITEM_MAP + [{"asdcitemid": 2, "extid": "P2", "dcextid": "DC1"}]
    snaps = [snap(item=1, date=D(2024, 1, 1)), snap(item=2, date=D(2024, 1, 11)), snap(item=2, date=D(2024, 1, 12))]
    root = write_tables(spark, base(dc_item_mapping=im, dc_inventory=snaps))
    cf = jobs.carry_forward_days(spark, root).where(F.col("product_number") == "P1")
    assert rows(cf, "inventory_date", "last_reported") == [(D(2024, 1, 1), D(2024, 1, 1)),
                                                           (D(2024, 1, 11), D(2024, 1, 1))]


def test_carry_forward_is_per_product_and_dc_not_per_item(spark):
    im = ITEM_MAP + [{"asdcitemid": 2, "extid": "P1", "dcextid": "DC1"}]
    snaps = [snap(item=1, date=D(2024, 1, 8)), snap(item=2, date=D(2024, 1, 8)), snap(item=2, date=D(2024, 1, 9))]
    root = write_tables(spark, base(dc_item_mapping=im, dc_inventory=snaps))
    got = rows(jobs.carried_snapshots(spark, root), "inventory_date", "asdcitemid")
    assert got == [(D(2024, 1, 8), 1), (D(2024, 1, 8), 2), (D(2024, 1, 9), 2)]


def test_prices_follow_last_reported(spark):
    prices = [{"procurer_number": "DC1", "product_number": "P1", "currency": "USD", "start_date": d,
               "delivered_price": v} for d, v in ((D(2023, 12, 5), 9), (D(2024, 1, 5), 10), (D(2024, 2, 5), 11))]
    root = write_tables(spark, base(contract_pricing_ew=prices,
                                    dc_inventory=[snap(date=D(2024, 1, 31)), snap(item=99, date=D(2024, 2, 1))]))
    got = rows(jobs.inventory_daily(spark, root).where(F.col("inventory_date") == D(2024, 2, 1)),
               "lcr_delivered_price", "lcr_delivered_price_pm", "lcr_delivered_price_nm")
    assert got == [(10.0, 9.0, 11.0)]


def test_balance_on_hand_subtracts_before_zero_filling(spark):
    a = snap(boh_qty=0, total_on_hand_qty=100, commit_qty=30, unavailable_qty=5)
    b = snap(boh_qty=0, total_on_hand_qty=100, commit_qty=30, unavailable_qty=None)
    root = write_tables(spark, {"dc_inventory": [a, b]})
    got = dict(rows(jobs.balance_on_hand(spark, root), "asdcinventoryid", "boh_qty"))
    assert got == {a["asdcinventoryid"]: 65.0, b["asdcinventoryid"]: 0.0}


def test_identical_snapshots_merge_and_their_invoiced_wtd_adds_up(spark):
    s = snap(date=D(2024, 1, 10), total_wtd_sales_qty=0)
    root = write_tables(spark, base(dc_inventory=[s, dict(s)],
                                    dc_invoice_transaction=[line(qty=5, date=D(2024, 1, 8))]))
    assert rows(jobs.inventory_daily(spark, root), "total_wtd_sales_qty") == [(10.0,)]


def test_fob_takes_the_latest_day_before_dropping_redistributors(spark):
    cp = [{"buyer_number": "DC1", "buyer_name": "Dc One", "seller_number": "M1", "category_l4": "G1",
           "pricing_start_date": D(2024, 1, 5), "delivered_price": 10},
          {"buyer_number": "DC1", "buyer_name": "Dc One", "seller_number": "RE4", "category_l4": "G1",
           "pricing_start_date": D(2024, 2, 5), "delivered_price": 12}]
    root = write_tables(spark, {"contract_pricing_ew_mvw": cp})
    assert jobs.latest_fob(spark, root).count() == 0


def test_parent_market_replaces_every_occurrence_of_the_last_two_characters(spark):
    stores = [{"restaurant_number_w_sat": f"S{i}", "faf_market": m}
              for i, m in enumerate(["123-4", "123-12", "1-1-1", "7", ""])]
    root = write_tables(spark, {"restaurant_details": stores})
    got = dict(rows(jobs.parent_market(spark, root), "market_number", "parent_market"))
    assert got == {"123-4": "123-0", "123-12": "-03--0", "1-1-1": "1-0-0", "7": "-0", "": ""}


def _store(n, market, status="Open and Operating", country="UNITED STATES", dc="DC1", name="North"):
    return {"restaurant_number_w_sat": n, "faf_market": market, "restaurant_status": status,
            "restaurant_country": country, "restaurant_primary_dc_id": dc, "market_region": name}


def test_store_count_key_drops_the_first_two_characters(spark):
    stores = [_store("S1", "123-4"), _store("S2", "00123")]
    root = write_tables(spark, base(restaurant_details=stores, dc_invoice_transaction=[line(date=D(2024, 1, 10))],
                                    dc_customer_mapping=[{"ascustomerid": 1, "extid": "S1"}]))
    got = rows(jobs.item_master(spark, root), "market_number", "store_count")
    assert got == [("123-0", 1)]


def test_compartment_label_is_always_na(spark):
    products = [{"product_number": f"P{i}", "category_l4": f"G{i}", "qms_type": q}
                for i, q in enumerate(["FROZEN", "%%", None])]
    root = write_tables(spark, {"product_details": products})
    assert {r[1] for r in rows(jobs.compartment_type(spark, root), "category_l4", "compartmenttype")} == {"NA"}


def test_market_names_keep_text_null_and_blank_dc_ids(spark):
    stores = [_store("S1", "1-0", dc="NULL", name="A"), _store("S2", "2-0", dc="", name="B"),
              _store("S3", "3-0", dc=None, name="C")]
    root = write_tables(spark, {"restaurant_details": stores})
    assert rows(jobs.market_names(spark, root), "market_number") == [("1-0",), ("2-0",)]


def test_two_market_names_give_two_item_master_rows(spark):
    stores = [_store("S1", "123-4", name="North"), _store("S2", "123-0", name="North"),
              _store("S3", "123-0", name="Northern")]
    root = write_tables(spark, base(restaurant_details=stores, dc_invoice_transaction=[line()]))
    assert rows(jobs.item_master(spark, root), "market_name") == [("North",), ("Northern",)]


def test_unknown_store_line_sets_sell_price_but_adds_no_universe_row(spark):
    cm = CUST_MAP + [{"ascustomerid": 2, "extid": "S404"}]
    stores = [_store("S1", "123-4")]
    tx = [line(customer=1, date=D(2024, 1, 5), qty=1, cost=10), line(customer=2, date=D(2024, 1, 9), qty=2, cost=50)]
    root = write_tables(spark, base(dc_customer_mapping=cm, restaurant_details=stores, dc_invoice_transaction=tx))
    got = rows(jobs.item_master(spark, root), "market_number", "avgsellprice")
    assert got == [("123-0", 25.0)]


def test_invoice_week_changes_on_monday_and_week_start_on_sunday(spark):
    root = write_tables(spark, base(dc_invoice_transaction=[line(date=D(2024, 1, 7)), line(date=D(2024, 1, 8))]))
    got = rows(jobs.invoice_fact(spark, root), "invoice_date", "invoice_week", "week_start_date")
    assert got == [(D(2024, 1, 7), 1, D(2024, 1, 7)), (D(2024, 1, 8), 2, D(2024, 1, 7))]


def test_market_region_is_blank_and_the_store_region_is_the_market_name(spark):
    root = write_tables(spark, base(restaurant_details=[_store("S1", "1-4", name="North")],
                                    dc_invoice_transaction=[line()]))
    assert rows(jobs.invoice_fact(spark, root), "market_name", "market_region") == [("North", "")]


def test_w1_and_wtd_fall_back_to_invoices(spark):
    tx = [line(qty=q, date=D(2024, 1, d)) for q, d in ((4, 6), (2, 7), (3, 8), (9, 10))]
    root = write_tables(spark, base(dc_invoice_transaction=tx,
                                    dc_inventory=[snap(date=D(2024, 1, 9), week_1_sales=0, total_wtd_sales_qty=0)]))
    assert rows(jobs.inventory_daily(spark, root), "week_1_sales", "total_wtd_sales_qty") == [(4.0, 5.0)]
    assert rows(jobs.prior_week_sales(spark, root), "week_1_sales") == [(4.0,)]
    assert rows(jobs.week_to_date_sales(spark, root), "total_wtd_sales_qty") == [(5.0,)]


@pytest.mark.parametrize("lines,expected", [(((1, 10), (3, 60)), 17.5), (((2, 20), (-2, -20)), 0.0)])
def test_sell_price_is_total_cost_over_total_quantity(spark, lines, expected):
    tx = [line(qty=q, cost=c, date=D(2024, 1, 10)) for q, c in lines]
    root = write_tables(spark, base(dc_invoice_transaction=tx))
    assert rows(jobs.latest_sell_price(spark, root), "avgsellprice") == [(expected,)]


def test_po_variant_counts_only_mapped_invoices(spark):
    tx = [line(customer=9, qty=5, date=D(2024, 1, 8))]
    root = write_tables(spark, base(dc_invoice_transaction=tx, dc_inventory=[snap(date=D(2024, 1, 9))]))
    assert rows(jobs.inventory_daily(spark, root), "total_wtd_sales_qty") == [(5.0,)]
    assert rows(jobs.inventory_daily_po(spark, root), "total_wtd_sales_qty") == [(0.0,)]


def test_repeated_lines_without_an_id_are_reported(spark):
    lines = [line(asinvoiceid=None, qty=1), line(asinvoiceid=None, qty=2), line(asinvoiceid=-1), line(asinvoiceid=-1), line()]
    root = write_tables(spark, base(dc_invoice_transaction=lines))
    found = jobs.duplicate_invoice_lines(spark, root).select("asinvoiceid", "row_count", "identical", "quantity_changed")
    assert {tuple(r) for r in found.collect()} == {(None, 2, False, True), (-1, 2, True, False)}
    copies = jobs.duplicate_invoice_lines(spark, write_tables(spark, base(dc_invoice_transaction=[line(asinvoiceid=None)] * 2)))
    assert rows(copies, "asinvoiceid", "row_count", "identical") == [(None, 2, True)]
