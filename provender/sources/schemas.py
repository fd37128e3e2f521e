"""Declared schemas of the input feeds.

All fields are nullable: no key of any feed is promised unique, and "missing"
arrives as NULL, '', ' ' or the text 'NULL'. Text is kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 4)


def _s(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


def _many(t: T.DataType, *names: str) -> list[tuple[str, T.DataType]]:
    return [(n, t) for n in names]


S, L, D, TS, DB = T.StringType(), T.LongType(), T.DateType(), T.TimestampType(), T.DoubleType()

INVOICE_TRANSACTION = _s(
    ("asinvoiceid", L), ("ascustomerid", L), ("asdcitemid", L), ("invoice_date", D),
    ("invoice_number", S), ("po_number", S),
    ("delivered_quantity", DEC), ("unit_price", DEC), ("delivered_cost", DEC), ("case_multiplier", DEC),
    ("quantityuom", S), ("dc_product_number", S), ("dc_product_name", S), ("loaded_at", TS),
)

INVOICE_DELETE = _s(("asinvoiceid", L), ("deleted_at", TS))

_po = []
for _n in range(1, 6):
    _po += [(f"po{_n}_num", S), (f"po{_n}_qty", DEC), (f"po{_n}_req_date", D), (f"po{_n}_dlv_date", D)]

INVENTORY = _s(
    ("asdcinventoryid", L), ("asdcitemid", L), ("inventory_date", D), ("dc_week_start_date", D),
    ("firstdayofweek", S), ("inventory_status", S), ("max_allowed_qty", DEC), ("number_of_stores", L),
    ("total_wtd_sales_qty", DEC),
    *_many(DEC, *[f"week_{i}_sales" for i in range(1, 14)]),
    *_many(DEC, "quantityreceived", "adjustments", "commit_qty", "total_on_hand_qty", "unavailable_qty",
           "boh_qty", "boh_cs_store", "days_on_hand", "days_on_hand_on_order", "total_on_order"),
    *_po,
    ("total_rcvd_wtd", DEC), ("last_rcvd_qty", DEC), ("last_rcvd_date", D), ("last_rcvd_trx_date", D),
    ("days_until_appt", DEC), ("doh_days_until_appt", DEC),
    ("dc_product_number", S), ("mfr_product_number", S), ("pack", S), ("pack_size", S), ("loaded_at", TS),
)

INVENTORY_DELETE = _s(("asdcinventoryid", L), ("deleted_at", TS))

ITEM_MAPPING = _s(("asdcitemid", L), ("extid", S), ("dcextid", S))

CUSTOMER_MAPPING = _s(("ascustomerid", L), ("extid", S))

RESTAURANT_DETAILS = _s(*_many(
    S, "restaurant_number_w_sat", "restaurant_address1", "restaurant_address2", "restaurant_city",
    "restaurant_state", "restaurant_zip", "restaurant_country", "restaurant_state_code", "restaurant_type",
    "restaurant_status", "faf_market", "market_region", "faf_dash_group", "restaurant_da_id",
    "restaurant_da_name", "restaurant_region", "restaurant_primary_dc_name", "restaurant_primary_dc_id",
))

PRODUCT_DETAILS = _s(
    *_many(S, "product_number", "gtin", "brand_name", "product_name", "product_group", "category_l1",
           "category_l2", "category_l3", "category_l4", "category_l5", "product_deleted", "product_country",
           "manufacturer_number", "manufacturer_name", "ipc_pack_size", "qms_type"),
    ("net_weight_lb", DEC), ("ipc_pk_qty", DEC), ("product_del_date", D), ("inactive_date", D),
)

TRADING_PARTNER_DETAILS = _s(
    *_many(S, "trading_partner_number", "trading_partner_type", "is_active", "trading_partner_par_name",
           "trading_partner_name", "shipping_city", "shipping_state", "shipping_zip", "shipping_country"),
    ("shipping_longitude", DB), ("shipping_latitude", DB),
    *_many(S, "ipc_region", "ipc_zone", "ipc_zdm", "ipc_rdm", "gln"),
)

CONTRACT_PRICING = _s(
    ("procurer_number", S), ("seller_number", S), ("product_number", S), ("currency", S),
    ("start_date", D), ("landed_cost_total", DEC), ("delivered_price", DEC),
)

CONTRACT_PRICING_BY_CATEGORY = _s(
    ("buyer_number", S), ("buyer_name", S), ("seller_number", S), ("category_l4", S),
    ("pricing_start_date", D), ("delivered_price", DEC),
)

SEASONAL_FACTOR = _s(("cal_date", D), ("moving_seasonal_factor", DB), ("cad_moving_seasonal_factor", DB))

SCHEMAS: dict[str, T.StructType] = {
    "dc_invoice_transaction": INVOICE_TRANSACTION,
    "dc_invoice_delete": INVOICE_DELETE,
    "dc_inventory": INVENTORY,
    "dc_inv_po": INVENTORY,
    "dc_inventory_delete": INVENTORY_DELETE,
    "dc_item_mapping": ITEM_MAPPING,
    "dc_customer_mapping": CUSTOMER_MAPPING,
    "restaurant_details": RESTAURANT_DETAILS,
    "product_details": PRODUCT_DETAILS,
    "trading_partner_details": TRADING_PARTNER_DETAILS,
    "contract_pricing_ew": CONTRACT_PRICING,
    "contract_pricing_ew_mvw": CONTRACT_PRICING_BY_CATEGORY,
    "seasonal_factor": SEASONAL_FACTOR,
}
