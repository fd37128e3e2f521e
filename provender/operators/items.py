"""Item master building blocks: item universe, markets, stores and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from provender.config import DEFAULT, Settings
from provender.functions.columns import not_like_all, parent_market

UNIVERSE_KEYS = ["category_l1", "category_l2", "category_l3", "category_l4",
                 "dc_number", "dc_name", "dc_country"]


def parent_markets(stores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Each distinct non-NULL store market code with its parent market."""
    return (
        stores.select(F.col("faf_market").alias("market_number"))
        .where(F.col("market_number").isNotNull())
        .distinct()
        .withColumn("parent_market", parent_market(F.col("market_number"), settings))
    )


def universe_lines(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched invoice lines that qualify for the item universe.

    On or after the cutoff, category level 2 not excluded, market not the text
    'NULL'. NOT LIKE drops NULL categories and markets too. Adds ``parent_market``.
    """
    keep = (
        (F.col("invoice_date") >= F.lit(settings.cutoff))
        & not_like_all(F.col("category_l2"), settings.excluded_category_l2)
        & not_like_all(F.col("market_number"), (settings.missing_market,))
    )
    return fact.where(keep).withColumn("parent_market", parent_market(F.col("market_number"), settings))


def item_universe(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct category path, DC and parent market combinations invoiced since the cutoff."""
    return (
        universe_lines(fact, settings)
        .select(*UNIVERSE_KEYS, F.col("parent_market").alias("market_number"))
        .distinct()
    )


def item_universe_ordered(fact: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The distinct qualifying rows behind the universe, in invoice date, DC number and DC name order."""
    return (
        universe_lines(fact, settings)
        .select(*UNIVERSE_KEYS, "invoice_date", "market_number", "parent_market", "product_number",
                "product_name")
        .distinct()
        .orderBy(F.col("invoice_date").asc_nulls_last(), F.col("dc_number").asc_nulls_last(),
                 F.col("dc_name").asc_nulls_last())
    )


def compartment_type(products: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One storage label per level-4 category; the label is the same for every product."""
    return products.select("category_l4").distinct().withColumn(
        "compartmenttype", F.lit(settings.compartment_label))


def open_store_count(stores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Open US and Canadian stores per primary DC and market key.

    The market key drops the first two characters of the market code.
    """
    return (
        stores.where(F.col("restaurant_status").like(settings.open_status_pattern)
                     & F.col("restaurant_country").isin(*settings.store_countries))
        .groupBy(F.col("restaurant_primary_dc_id").alias("dc_number"),
                 F.substring(F.col("faf_market"), 3, 1 << 30).alias("mkt_key"))
        .agg(F.count("restaurant_number_w_sat").alias("store_count"))
    )


def market_names(stores: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct parent market code and name of operating US and Canadian stores with a primary DC."""
    return (
        stores.where(F.col("restaurant_country").isin(*settings.store_countries)
                     & F.col("faf_market").like(settings.parent_market_pattern)
                     & (F.col("restaurant_status") == F.lit(settings.operating_status))
                     & F.col("restaurant_primary_dc_id").isNotNull())
        .select(F.col("faf_market").alias("market_number"), F.col("market_region").alias("market_name"))
        .distinct()
    )
