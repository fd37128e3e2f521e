"""Hand-computed cases for margins, price lists, orders during stock-outs, delivery records and stock accounts.

Names, numbers and prices are made up for the tests. 7 January 2024 is a Sunday.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from provender import jobs
from provender.operators.temporal_joins import join_latest, join_overlapping
from tests.tables import D, T0, line, snap, write_tables


def rows(df):
    return sorted((tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in df.collect()), key=str)


def price(day, value, **kw):
    return {"procurer_number": "DC1", "product_number": "P1", "currency": "USD", "start_date": day, "delivered_price": value} | kw


def test_margin_takes_the_latest_price_in_force(spark):
    lines = [line(qty=2, cost=50, date=D(2024, 3, d), asinvoiceid=d) for d in (1, 10, 11)]
    lines += [line(qty=2, cost=50, date=D(2024, 6, 8), asinvoiceid=40), line(qty=2, cost=50, date=D(2024, 6, 9), asinvoiceid=41),
              line(qty=None, cost=5, date=D(2024, 3, 10), asinvoiceid=50), line(qty=1, cost=5, date=None, asinvoiceid=51),
              line(qty=1, cost=5, item=2, asinvoiceid=60), line(qty=1, cost=9, date=D(2024, 3, 10), item=3, asinvoiceid=70)]
    prices = [price(D(2024, 2, 20), 9), price(D(2024, 3, 10), 10, currency="usd"), price(D(2024, 3, 10), 20), price(D(2024, 3, 11), None),
              price(D(2024, 3, 9), 1, currency="CAD"), price(D(2024, 3, 1), 4, procurer_number="DC2", currency="cad"), price(D(2024, 3, 2), 7, procurer_number="DC2")]
    mapping = [{"asdcitemid": i, "extid": "P1", "dcextid": dc} for i, dc in ((1, "DC1"), (1, "DC1"), (3, "DC2"))]
    partners = [{"trading_partner_number": "DC1", "shipping_country": "Canada"}, {"trading_partner_number": "DC2", "shipping_country": "CANADA"}]
    root = write_tables(spark, {"dc_invoice_transaction": lines + lines[:2], "contract_pricing_ew": prices, "dc_item_mapping": mapping, "trading_partner_details": partners})
    found = {r.asinvoiceid: (r.currency, r.price_date, r.contract_price, r.contract_value, r.margin) for r in jobs.invoice_line_margin(spark, root).collect()}
    assert found == {
        1: ("USD", D(2024, 2, 20), 9.0, 18.0, 32.0), 10: ("USD", D(2024, 3, 10), 15.0, 30.0, 20.0), 11: ("USD", D(2024, 3, 10), 15.0, 30.0, 20.0),
        40: ("USD", D(2024, 3, 10), 15.0, 30.0, 20.0), 41: ("USD", None, None, None, None), 50: ("USD", D(2024, 3, 10), 15.0, None, None),
        51: ("USD", None, None, None, None), 70: ("CAD", D(2024, 3, 1), 4.0, 4.0, 5.0)}


@pytest.mark.parametrize("max_age", [0, 3, 40])
def test_latest_event_equals_a_search_of_all_events(spark, max_age):
    rng, day = random.Random(max_age), D(2024, 1, 1)
    asked = [(rng.choice(["a", "b", None]), day + dt.timedelta(rng.randrange(200))) for _ in range(300)] + [("a", None)]
    events = sorted({(rng.choice(["a", "b", "c"]), day + dt.timedelta(rng.randrange(200))) for _ in range(40)})
    held = spark.createDataFrame([(k, d, i) for i, (k, d) in enumerate(events)], "key string, at date, value int")
    found = join_latest(spark.createDataFrame(asked, "key string, day date"), held, ["key"], "day", "at", max_age)

    def latest(key, when):
        fits = [(at, i) for i, (k, at) in enumerate(events) if when and k == key and 0 <= (when - at).days <= max_age]
        return max(fits, default=(None, None))

    assert rows(found) == sorted(((k, d, *latest(k, d)) for k, d in asked), key=str)


def test_overlaps_equal_a_comparison_of_all_periods(spark):
    rng, day = random.Random(5), D(2023, 12, 1)

    def periods(n):
        starts = [(rng.choice([1, 2]), i, day + dt.timedelta(rng.randrange(150))) for i in range(n)]
        return [(k, i, a, a + dt.timedelta(rng.choice([0, 3, 90]))) for k, i, a in starts]

    left, right = periods(60), periods(60)
    found = join_overlapping(spark.createDataFrame(left, "k int, i int, a date, b date"), spark.createDataFrame(right, "k int, j int, c date, d date"), "k", ("a", "b"), ("c", "d"))
    shared = {(i, j): (min(b, d) - max(a, c)).days + 1 for k, i, a, b in left for k2, j, c, d in right if k == k2 and max(a, c) <= min(b, d)}
    assert rows(found.select("i", "j", "shared_days")) == sorted(((*pair, n) for pair, n in shared.items()), key=str)


def test_price_list_names_every_role(spark):
    partners = [{"trading_partner_number": n, "trading_partner_name": name} for n, name in (("DC1", "Depot"), ("DC1", "Depot"), ("M1", "Mill"), ("M1", "Old Mill"), ("S1", None))]
    products = [{"product_number": "P1", "manufacturer_number": "M1", "product_name": x} for x in "ab"]
    prices = [price(D(2024, 1, 1), 5, seller_number="S1"), price(D(2024, 1, 1), 5, seller_number="S1"), price(None, 6, product_number=None, procurer_number="X", seller_number="DC1")]
    root = write_tables(spark, {"contract_pricing_ew": prices, "product_details": products, "trading_partner_details": partners})
    assert rows(jobs.contract_price_list(spark, root)) == [
        ("DC1", "Depot", "S1", None, "P1", "M1", "Mill", "USD", D(2024, 1, 1), None, 5.0),
        ("DC1", "Depot", "S1", None, "P1", "M1", "Old Mill", "USD", D(2024, 1, 1), None, 5.0),
        ("X", None, "DC1", "Depot", None, None, None, "USD", None, None, 6.0)]


def order(day, number, delivery=None, quantity=None, balance=1, **kw):
    return snap(date=day, boh_qty=balance, po1_num=number, po1_dlv_date=delivery, po1_qty=quantity, **kw)


def test_orders_open_during_a_stock_out(spark):
    feed = [order(D(2024, 1, 1), "A", D(2024, 1, 3)), order(D(2024, 1, 3), "A", balance=-2), order(D(2024, 1, 5), "B", D(2024, 1, 9), balance=-1),
            order(D(2024, 1, 6), "C"), order(D(2024, 1, 8), None, balance=-1), order(D(2024, 1, 3), "D", item=2)]
    root = write_tables(spark, {"dc_inv_po": feed})
    assert rows(jobs.stockout_open_orders(spark, root)) == [
        (1, D(2024, 1, 3), D(2024, 1, 5), "A", 1, D(2024, 1, 3), True), (1, D(2024, 1, 3), D(2024, 1, 5), "B", 1, D(2024, 1, 9), False),
        (1, D(2024, 1, 8), D(2024, 1, 8), None, None, None, None)]


def test_delivery_record_counts_an_order_once_per_manufacturer(spark):
    feed = [order(D(2024, 1, 1), "A", D(2024, 1, 10), 8), order(D(2024, 1, 2), "A", D(2024, 1, 14), 5), order(D(2024, 1, 1), "B", D(2024, 1, 20), 5, item=2),
            order(D(2024, 1, 2), "B", D(2024, 1, 19), 6, item=2), order(D(2024, 1, 2), "C", item=3)]
    mapping = [{"asdcitemid": i, "extid": p} for i, p in ((1, "P1"), (1, "P1"), (1, "P2"), (2, "P1"), (3, "P9"))]
    products = [{"product_number": p, "manufacturer_number": m} for p, m in (("P1", "M1"), ("P1", "M1"), ("P2", "M2"), ("P1", None))]
    root = write_tables(spark, {"dc_inv_po": feed, "dc_item_mapping": mapping, "product_details": products})
    assert rows(jobs.manufacturer_delivery_record(spark, root)) == [
        ("M1", D(2024, 1, 1), 2, 1, 1, 1.5), ("M2", D(2024, 1, 1), 1, 1, 1, 4.0), (None, None, 1, 0, 0, None)]


def test_stock_account_explains_a_week(spark):
    def stock(day, on_hand, received, sold, **kw):
        return snap(date=D(2024, 1, day), total_on_hand_qty=on_hand, total_rcvd_wtd=received, total_wtd_sales_qty=sold, **kw)

    feed = [stock(7, 100, 0, 5), stock(9, 50, 0, 0), stock(13, 70, 20, 45), stock(13, 1, 1, 1, loaded_at=T0 - dt.timedelta(hours=1)), stock(14, 9, 0, 1), stock(15, 9, None, 3)]
    root = write_tables(spark, {"dc_inv_po": [*feed, feed[0]]})
    assert rows(jobs.stock_reconciliation(spark, root)) == [(1, D(2024, 1, 7), D(2024, 1, 7), D(2024, 1, 13), 100.0, 70.0, 20.0, 40.0, -10.0)]
