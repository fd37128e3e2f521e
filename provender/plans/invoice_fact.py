"""Enriched invoice fact: live invoice lines with store, DC, product and contract cost.

Dimensions are joined on the raw crosswalk keys (so a blank key finds no
dimension row but keeps its placeholder), and the month's landed-cost groups
are joined through the dimension keys without the currency: two currencies
give two rows per line. Lookup tables are left to the planner, which broadcasts
them while they are measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import blank_default, month_start, week_start
from provender.operators.feeds import live_invoices
from provender.operators.pricing import monthly_landed_cost
from provender.sources.tables import Tables

PLAN_VERSION = 1  # goes up when the same inputs give another fact; stored copies are then built anew
STORE_COLUMNS = [
    ("restaurant_address1", "restaurant_address1"), ("restaurant_address2", "restaurant_address2"),
    ("restaurant_city", "restaurant_city"), ("restaurant_state", "restaurant_state"),
    ("restaurant_zip", "restaurant_zip"), ("restaurant_country", "restaurant_country"),
    ("restaurant_state_code", "restaurant_state_code"), ("restaurant_type", "restaurant_type"),
    ("faf_market", "market_number"), ("market_region", "market_name"),
]
STORE_COLUMNS_2 = [
    ("faf_dash_group", "market_dash_group"), ("restaurant_da_id", "restaurant_da_number"),
    ("restaurant_da_name", "restaurant_da_name"), ("restaurant_region", "restaurant_region"),
    ("restaurant_primary_dc_name", "restaurant_primary_dc_name"),
    ("restaurant_primary_dc_id", "restaurant_primary_dc_id"),
]
DC_COLUMNS = [
    ("trading_partner_type", "trading_partner_type"), ("is_active", "dc_active"),
    ("trading_partner_par_name", "dc_parent_name"), ("trading_partner_name", "dc_name"),
    ("shipping_city", "dc_city"), ("shipping_state", "dc_state"), ("shipping_zip", "dc_zip"),
    ("shipping_country", "dc_country"), ("shipping_longitude", "dc_longitude"),
    ("shipping_latitude", "dc_latitude"), ("ipc_region", "ipc_region"), ("ipc_zone", "ipc_zone"), ("gln", "gln"),
]
PRODUCT_COLUMNS = [
    "gtin", "product_name", "net_weight_lb", "product_group", "category_l1", "category_l2", "category_l3",
    "category_l4", "category_l5", "product_deleted", "product_del_date", "inactive_date",
    "manufacturer_number", "manufacturer_name",
]


def _zero():
    return F.lit(0).cast("decimal(18,4)")


def priced_invoice_lines(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Live invoice lines with ``invoice_month`` and the month's landed-cost groups (left join).

    A group reaches a line only when the line's product and DC have rows in
    the product and partner tables; otherwise the price is NULL. Two currencies
    give two rows.
    """
    live = live_invoices(t.invoices, t.customer_mapping, t.item_mapping, t.invoice_deletes, settings)
    known_dc = t.partners.select(F.col("trading_partner_number").alias("procurer_number")).distinct()
    cost = (
        monthly_landed_cost(t.prices, t.products)
        .where(F.col("product_number").isNotNull())
        .join(known_dc, "procurer_number", "left_semi")
        .select(F.col("procurer_number").alias("_c_dc"), F.col("product_number").alias("_c_product"),
                F.col("reporting_month").alias("_c_month"), "contract_delivered_price")
    )
    return (
        live.withColumn("invoice_month", month_start(F.col("invoice_date")))
        .join(cost, (F.col("product_key") == F.col("_c_product")) & (F.col("dc_key") == F.col("_c_dc"))
              & (F.col("invoice_month") == F.col("_c_month")), "left")
        .withColumn("lcr_delivered_price", F.coalesce(F.col("contract_delivered_price"), F.lit(0.0)))
        .withColumn("lcr_inventory_value",
                    F.coalesce(F.col("contract_delivered_price") * F.col("delivered_quantity"), F.lit(0.0)))
    )


def build_invoice_fact(t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """The 63-column enriched invoice fact plus the ``invoice_month`` storage column."""
    return with_lookup_columns(priced_invoice_lines(t, settings), t, settings)


def with_lookup_columns(lines: DataFrame, t: Tables, settings: Settings = DEFAULT) -> DataFrame:
    """Priced invoice lines with the columns of their store, product and DC.

    These make up most of a row, so lines are best brought into place before.
    """
    stores = t.stores.select("restaurant_number_w_sat", *[c for c, _ in STORE_COLUMNS + STORE_COLUMNS_2])
    products = t.products.select(F.col("product_number").alias("_p_number"), *PRODUCT_COLUMNS,
                                 "ipc_pk_qty", "ipc_pack_size")
    partners = t.partners.select(F.col("trading_partner_number").alias("_t_number"),
                                 *[c for c, _ in DC_COLUMNS])
    f = (
        lines
        .join(stores, F.col("store_key") == F.col("restaurant_number_w_sat"), "left")
        .join(products, F.col("product_key") == F.col("_p_number"), "left")
        .join(partners, F.col("dc_key") == F.col("_t_number"), "left")
    )
    return f.select(
        *[F.col(c).alias(a) for c, a in STORE_COLUMNS],
        F.lit("").alias("market_region"),
        *[F.col(c).alias(a) for c, a in STORE_COLUMNS_2],
        *[F.col(c).alias(a) for c, a in DC_COLUMNS],
        *PRODUCT_COLUMNS,
        "invoice_date",
        F.weekofyear("invoice_date").alias("invoice_week"),
        week_start(F.col("invoice_date")).alias("week_start_date"),
        "invoice_number",
        F.coalesce(F.col("delivered_quantity"), _zero()).alias("delivered_quantity"),
        F.coalesce(F.col("unit_price"), _zero()).alias("unit_price"),
        F.coalesce(F.col("delivered_cost"), _zero()).alias("delivered_cost"),
        blank_default(F.col("po_number"), settings.po_placeholder).alias("po_number"),
        "case_multiplier",
        F.col("quantityuom").alias("quantity_uom"),
        "dc_product_number", "dc_product_name",
        F.col("ipc_pk_qty").alias("pack_quantity"),
        F.col("ipc_pack_size").alias("pack_size"),
        "lcr_delivered_price", "lcr_inventory_value",
        "restaurant_number", "product_number", "dc_number",
        "invoice_month",
    )


FACT_COLUMNS_DROP = ["invoice_month"]


def invoice_fact_columns(df: DataFrame) -> DataFrame:
    """The 63 report columns of a built or stored fact."""
    return df.drop(*FACT_COLUMNS_DROP)
