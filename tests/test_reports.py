"""One small set of feeds with the result of every report over it, worked out by hand.

Names, numbers and prices are made up for the tests. 7 January 2024 is a Sunday.
"""

from __future__ import annotations

import datetime as dt

import pytest

from provender import jobs
from tests.tables import D, T0, line, snap, write_tables

JAN, FEB, MAR, APR = (D(2024, m, 1) for m in range(1, 5))


def day(n):
    return D(2024, 1, n)


@pytest.fixture(scope="module")
def root(spark):
    def price(product, month, landed, delivered):
        return {"procurer_number": "DC1", "product_number": product, "currency": "USD", "start_date": D(2024, month, 3), "landed_cost_total": landed, "delivered_price": delivered}

    return write_tables(spark, {
        "dc_item_mapping": [{"asdcitemid": i, "extid": p, "dcextid": dc} for i, p, dc in ((1, "P1", "DC1"), (2, "P2", "DC1"), (3, "", "DC2"))],
        "dc_customer_mapping": [{"ascustomerid": i, "extid": s} for i, s in ((1, "S1"), (2, "S2"), (3, ""))],
        "restaurant_details": [{"restaurant_number_w_sat": s, "faf_market": m} for s, m in (("S1", "123-4"), ("S2", "123-9"))],
        "product_details": [{"product_number": p, "category_l4": c} for p, c in (("P1", "CUPS"), ("P2", "LIDS"))],
        "trading_partner_details": [{"trading_partner_number": n, "trading_partner_name": "Depot", "shipping_country": c} for n, c in (("DC1", "Canada"), ("DC9", "CANADA"))],
        "contract_pricing_ew": [price("P1", 1, 10, 12), price("P2", 1, 3, None), price("P1", 3, 20, 15), price("P1", 4, 20, 18)],
        "dc_invoice_transaction": [
            line(date=day(6), qty=2, cost=20, invoice_number="A"), line(customer=2, date=day(7), qty=3, cost=33, invoice_number="B"),
            line(item=2, date=day(8), qty=4, cost=8, invoice_number="A"), line(date=FEB, qty=1, cost=9, invoice_number="C"),
            line(date=day(7), qty=100, asinvoiceid=-5), line(item=9, date=day(7), qty=None),
            line(customer=3, date=day(8), qty=1, cost=11, asinvoiceid=-7, loaded_at=dt.datetime(2024, 1, 20, 8))],
        "dc_invoice_delete": [{"asinvoiceid": i, "deleted_at": T0} for i in (-5, -5, -999)],
        "dc_inventory": [
            snap(date=day(9), total_on_hand_qty=10, commit_qty=1, unavailable_qty=2, po1_num="X", po2_num="", po2_qty=5, total_wtd_sales_qty=0, week_1_sales=0, asdcinventoryid=-1),
            snap(item=2, date=day(25), total_on_hand_qty=6, boh_qty=4, week_1_sales=3, asdcinventoryid=-2), snap(item=3, date=day(31), asdcinventoryid=-3)]})


def test_prices_far_from_the_usual_one_are_outliers(spark):
    lines = [line(price=p) for p in (10, 10, 11, 11, 12, 12, 100)] + [line(item=2, price=p) for p in (5, 5, 5, 50)]
    root = write_tables(spark, {"dc_invoice_transaction": lines, "dc_customer_mapping": [{"ascustomerid": 1, "extid": "S1"}],
                                "dc_item_mapping": [{"asdcitemid": i, "extid": "P1", "dcextid": "DC1"} for i in (1, 2)]})
    (row,) = jobs.invoice_price_outliers(spark, root).collect()
    assert (row.asdcitemid, row.unit_price, row.median_price) == (1, 100, 11) and row.z == pytest.approx(89 / 1.4826)
