"""Hand-computed cases for stock-outs, moving purchase orders, order plans and crosswalk suggestions.

Feeds, names and order numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from provender import jobs
from tests.tables import D, T0, line, snap, write_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def stock(day, balance, **kw):
    return snap(date=D(2024, 1, day), boh_qty=balance, **kw)


def test_episodes_end_with_stock_or_a_long_gap(spark):
    days = [stock(1, 5), stock(2, -1), stock(3, None), stock(4, -2), stock(6, 3), stock(8, -1), stock(19, -4)]
    days.append(stock(6, -9, loaded_at=T0 - dt.timedelta(hours=1)))  # an earlier load of the same day
    root = write_tables(spark, {"dc_inv_po": days + days[:3]})
    assert rows(jobs.stockout_episodes(spark, root)) == [
        (1, D(2024, 1, 19), D(2024, 1, 19), None, 1),
        (1, D(2024, 1, 2), D(2024, 1, 4), D(2024, 1, 6), 3),
        (1, D(2024, 1, 8), D(2024, 1, 8), None, 1)]


def test_order_numbers_match_without_case_and_blanks(spark):
    feed = [snap(date=D(2024, 1, 1), po1_num="po7 ", po1_qty=4, po2_num=" "),
            snap(date=D(2024, 1, 2), po3_num="PO7", po3_dlv_date=D(2024, 1, 9)),
            snap(date=D(2024, 1, 5), po1_num="PO7", po1_qty=6, po1_dlv_date=D(2024, 1, 7))]
    gone = snap(date=D(2024, 1, 8), po1_num="PO7")
    root = write_tables(spark, {"dc_inv_po": [*feed, gone], "dc_inventory_delete": [
        {"asdcinventoryid": gone["asdcinventoryid"], "deleted_at": T0}]})
    assert rows(jobs.purchase_order_slippage(spark, root)) == [
        (1, "PO7", D(2024, 1, 1), D(2024, 1, 5), D(2024, 1, 9), D(2024, 1, 7), -2, 4, 6)]


def test_plan_covers_four_weeks_less_stock_and_open_orders(spark):
    feed = [stock(9, 10, week_1_sales=0, week_2_sales=20, week_3_sales=10, po1_num="A", po1_qty=5, po2_num=" ", po2_qty=99),
            stock(10, None, week_2_sales=1), stock(10, 1, item=2), stock(20, 70, item=3, week_1_sales=1)]
    mapping = [{"asdcitemid": i, "extid": "P", "dcextid": ""} for i in (1, 1, 2, 3)]
    root = write_tables(spark, {"dc_inv_po": feed[:3], "dc_item_mapping": mapping})
    assert rows(jobs.replenishment_plan(spark, root)) == [
        (1, "P", "UNMAPPED", D(2024, 1, 9), 10.0, 5.0, 15.0, 45.0), (2, "P", "UNMAPPED", D(2024, 1, 10), 1.0, 0.0, 0.0, 0.0)]
    root = write_tables(spark, {"dc_inv_po": feed, "dc_item_mapping": mapping})  # by the 20th, item 1 is out of date
    assert [r[0] for r in rows(jobs.replenishment_plan(spark, root))] == [2, 3]


def test_suggestions_rank_products_by_shared_words(spark):
    lines = [line(item=1, dc_product_name=" Sliced  TURKEY breast"), line(item=1, dc_product_name=None),
             line(item=2, dc_product_name="turkey breast")]
    products = [("B", "breast turkey SLICED"), ("A", "turkey breast sliced"), ("C", "turkey breast"), ("D", "turkey"),
                ("E", "turkey sliced breast smoked"), ("F", "  ")]
    root = write_tables(spark, {
        "dc_invoice_transaction": lines, "dc_item_mapping": [{"asdcitemid": 1, "extid": ""}, {"asdcitemid": 2, "extid": "C"}],
        "product_details": [{"product_number": n, "product_name": name} for n, name in products]})
    assert rows(jobs.crosswalk_suggestions(spark, root)) == [(1, 1, "A", 1.0), (1, 2, "B", 1.0), (1, 3, "E", 0.75)]
