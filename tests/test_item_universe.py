"""Which invoice lines make up the item universe, and in which order they are listed."""

from __future__ import annotations

import datetime as dt

import pytest

from provender.operators.items import UNIVERSE_KEYS, item_universe, item_universe_ordered

GOOD = {"invoice_date": dt.date(2024, 1, 5), "market_number": "123-4", "category_l2": "FOOD", "dc_number": "D1", "dc_name": "One"}


def fact(spark, *changes):
    columns = [*UNIVERSE_KEYS, "invoice_date", "market_number", "product_number", "product_name"]
    schema = ", ".join(f"{c} {'date' if c == 'invoice_date' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple((GOOD | change).get(c, "x") for c in columns) for change in changes], schema)


@pytest.mark.parametrize("change", [
    {"invoice_date": dt.date(2017, 12, 31)}, {"invoice_date": None}, {"category_l2": "BTL"}, {"category_l2": "CUPS-3"},
    {"category_l2": "LIDS-4"}, {"category_l2": "FWH PENDING REVIEW"}, {"category_l2": None}, {"market_number": "NULL"}, {"market_number": None}])
def test_excluded_lines(spark, change):
    assert item_universe(fact(spark, change)).count() == 0


@pytest.mark.parametrize("change", [{"invoice_date": dt.date(2018, 1, 1)}, {"category_l2": "BTLS"}, {"category_l2": "A-30"}, {"market_number": ""}])
def test_kept_lines(spark, change):
    assert item_universe(fact(spark, change)).count() == 1


def test_markets_of_one_parent_are_one_row(spark):
    found = item_universe(fact(spark, {}, {}, {"market_number": "123-5"})).collect()
    assert [r.market_number for r in found] == ["123-0"]


def test_listing_is_ordered_by_date_dc_number_and_dc_name(spark):
    days = [dt.date(2024, 1, 6), dt.date(2024, 1, 5)]
    rows = [{"invoice_date": d, "dc_number": n, "dc_name": m} for d in days for n in ("D2", "D1", None) for m in ("b", "a")]
    found = [(r.invoice_date, r.dc_number or "~", r.dc_name) for r in item_universe_ordered(fact(spark, *rows)).collect()]
    assert found == sorted(found) and len(found) == 12
