"""Item master: one row per category path, DC and parent market.

The item universe is left-joined to the latest FOB, COGS and sell price, the
compartment label, the open-store count and the market names. Names are
grouped on but not joined on, so two names of a DC, buyer or market give
two rows each; the final DISTINCT removes only exact repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import base_currency
from provender.operators.items import compartment_type, item_universe, market_names, open_store_count
from provender.operators.pricing import latest_fob, latest_invoice_day_prices


def item_master(fact: DataFrame, category_prices: DataFrame, products: DataFrame, stores: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    di = item_universe(fact, settings)
    fob = latest_fob(category_prices, settings).select(
        F.col("buyer_number").alias("_fob_dc"), F.col("category_l4").alias("_fob_cat"), "fob")
    day = latest_invoice_day_prices(fact, settings)
    cogs = day.select(F.col("dc_number").alias("_cogs_dc"), F.col("category_l4").alias("_cogs_cat"), "cogs")
    sell = day.select(F.col("dc_number").alias("_sell_dc"), F.col("category_l4").alias("_sell_cat"),
                      "avgsellprice")
    pd_ = compartment_type(products, settings).select(F.col("category_l4").alias("_pd_cat"), "compartmenttype")
    counts = open_store_count(stores, settings).select(
        F.col("dc_number").alias("_r1_dc"),
        F.concat(F.col("mkt_key"), F.lit(settings.parent_market_suffix)).alias("_r1_market"), "store_count")
    names = market_names(stores, settings).select(F.col("market_number").alias("_r2_market"), "market_name")
    c = F.col
    joined = (
        di.join(fob, (c("dc_number") == c("_fob_dc")) & (c("category_l4") == c("_fob_cat")), "left")
        .join(cogs, (c("dc_number") == c("_cogs_dc")) & (c("category_l4") == c("_cogs_cat")), "left")
        .join(pd_, c("category_l4") == c("_pd_cat"), "left")
        .join(sell, (c("dc_number") == c("_sell_dc")) & (c("category_l4") == c("_sell_cat")), "left")
        .join(counts, (c("dc_number") == c("_r1_dc")) & (c("market_number") == c("_r1_market")), "left")
        .join(names, c("market_number") == c("_r2_market"), "left")
    )
    return joined.select(
        c("category_l4").alias("item"),
        c("dc_number").alias("whse"),
        "dc_name", "dc_country",
        F.coalesce(c("store_count"), F.lit(0)).cast("long").alias("store_count"),
        "market_number", "market_name",
        F.concat(c("category_l4"), F.lit(","), c("dc_number")).alias("display_name"),
        "category_l1", "category_l2", "category_l3",
        c("category_l4").alias("product_group"),
        F.coalesce(c("avgsellprice"), F.lit(0.0)).alias("avgsellprice"),
        F.coalesce(c("cogs"), F.lit(0.0)).alias("cogs"),
        F.coalesce(c("fob"), F.lit(0.0)).alias("fob"),
        base_currency(c("dc_country"), settings).alias("unit_base_currency"),
        "compartmenttype",
    ).distinct()
